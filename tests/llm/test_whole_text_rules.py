"""Periodic runs, quality rules and source divergence against plain Python, on rows made up here."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm.divergence import _share, folded_stripes, source_divergence
from tillroll.llm.periodic_runs import find_runs, periodic_runs, run_digests
from tillroll.llm.quality_rules import MEASURES, RULES, Rule, drop_low_quality, judge_quality, ordered_rules
from tillroll.llm.words import mix, slices

# Columns whose names clash with those of the results.
SCHEMA = "doc_id long, text string, lang string, source string, kept int, runs string, failed int, term string, value int"
WORD = re.compile("[^\x20\x09-\x0D]+")


def corpus():
    """Made-up texts with loops, repeated lines and passages, nulls, empty and very long texts."""
    rng = random.Random(3)
    texts = [None, "", " \n\t", "one", "a a a a a", "a a a a a a", "A a A a A a A a", "x\x1cy x\x1cy", "é é\n\n\né é\n"]
    for k in range(60):
        words = [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.choice([5, 30, 200]))]
        loop = [rng.choice(["né", "um", "#"]) for _ in range(rng.randint(1, 6))]
        at = rng.randrange(len(words))
        words[at:at] = (loop * 9)[:rng.randint(1, 9 * len(loop))]
        text = "".join(w + rng.choice([" ", " ", "  ", "\n", "\t"]) for w in words)
        texts += [text] * rng.choice([1, 1, 3]) + ([text + "\n" + text] if k % 9 == 0 else [])
    texts.append("".join(rng.choice(["la la la la la la ", "lo ", "li\n"]) for _ in range(20_000)))
    rows = [(i, t, [None, "en", "de"][i % 3] if i % 7 else "en", [None, "a", "b", "ß"][i % 4], 1, "x", 1, "x", 1)
            for i, t in enumerate(texts)]
    # Rows loaded twice, an id that is missing, and a group without terms.
    return rows + rows[10:14] + [(None, "so so so so so so", "en", "a", 1, "x", 1, "x", 1), (900, "12 34", "en", "only digits", 1, "x", 1, "x", 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def runs_of(words):
    """All maximal runs by trying every period."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        at = 0
        while at + period < n:
            if words[at] != words[at + period]:
                at += 1
                continue
            start = at
            while at + period < n and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period - start), period)
    return sorted((start, size, period) for (start, size), period in found.items())


def test_runs_of_random_sequences():
    rng = random.Random(5)
    for _ in range(300):
        texts = []
        for _ in range(rng.randint(1, 5)):
            text = []
            while len(text) < rng.randint(0, 90):
                part = [rng.randint(0, rng.choice([1, 2, 40])) for _ in range(rng.randint(1, 8))]
                text += (part * 7)[:rng.randint(1, 7 * len(part))]
            texts.append(text)
        rows = np.cumsum([0, *map(len, texts)])
        words = mix(np.array([w for t in texts for w in t], np.uint64) + np.uint64(9))
        found = defaultdict(list)
        for row, *run in zip(*(x.tolist() for x in find_runs(words, rows)), strict=True):
            found[row].append(tuple(run))
        assert [found[n] for n in range(len(texts))] == [runs_of(t) for t in texts]


def test_runs_that_fill_long_texts():
    loop = np.arange(3000, dtype=np.uint64)
    for words, want in ((np.tile(loop, 7), (0, 21000, 3000)), (np.zeros(50_000, np.uint64), (0, 50_000, 1))):
        assert [tuple(int(x[0]) for x in find_runs(mix(words + np.uint64(1)), np.array([0, len(words)]))[1:])] == [want]


def test_periodic_runs(docs, no_docs):
    # The longest text is left to the test above: trying every period takes too long.
    short = docs.where("text is null or length(text) < 20000")
    want = Counter()
    for doc_id, text, *_ in corpus():
        words = WORD.findall(text or "")
        if len(text or "") >= 20000:
            continue
        runs = runs_of(words)
        gone = {i for start, size, period in runs for i in range(start + period, start + size)}
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (
            "".join(f"{s},{size},{p}\n" for s, size, p in runs), " ".join(w for i, w in enumerate(words) if i not in gone))]
        want[doc_id, len(runs), *best, best[1] and 1000 * best[1] // best[2], *digests] += 1
    assert Counter(tuple(r) for r in run_digests(short).collect()) == want
    assert periodic_runs(docs).count() == len(corpus())
    assert run_digests(no_docs).collect() == []


def measured(text):
    words, seen, lines = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            lines += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    twice = {k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(twice)


def test_quality_rules(docs, no_docs):
    want = Counter()
    for doc_id, text, *_ in corpus():
        own = measured(text or "")
        values = dict(zip(MEASURES, own, strict=True))
        kept = not any(rule.rejects(*(np.array(values[m]) for m in rule.measures)) for rule in RULES)
        want[doc_id, kept, *own] += 1
    judged = judge_quality(docs, report=tuple(MEASURES))
    assert Counter(tuple(r) for r in judged.drop("failed").collect()) == want
    assert judged.where("kept = (failed is not null)").count() == 0
    left = drop_low_quality(docs)
    assert left.columns == docs.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter(k[0] for k in want.elements() if k[1])
    assert judge_quality(no_docs).collect() == [] and drop_low_quality(no_docs).collect() == []


def test_rules_run_by_rejections_for_their_cost(docs, no_docs):
    never = Rule("never", ("n_repeat_words",), lambda n: n < 0)
    always = Rule("always", ("n_words",), lambda n: n >= 0)
    assert ordered_rules(docs, (never, always)) == (always, never)
    assert {r.failed for r in judge_quality(docs, (never, always)).collect()} == {"always"}
    assert ordered_rules(no_docs) == RULES


def divergence(rows, least):
    """The definition, term by term."""
    letters, lower = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+"), {c: c + 32 for c in range(65, 91)}
    documents, counts, sources = Counter(), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = letters.findall((text or "").translate(lower))
        sources[lang].add(source)
        documents.update((lang, t) for t in set(terms))
        counts[lang, source].update(terms)
    out = set()
    for lang, names in sources.items():
        kept = [t for (own, t), n in documents.items() if own == lang and n >= least]

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        every = shares(sum((counts[lang, s] for s in names), Counter()))
        own = {s: shares(counts[lang, s]) for s in names}
        for s in names:
            pairs = [(-sum(apart(own[s][t], own[o][t]) for t in kept), o.encode()) for o in names - {s}]
            terms = [(-apart(own[s][t], every[t]), t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > every[t]]
            out |= {(lang, s, "pair", o.decode(), -v, n) for n, (v, o) in enumerate(sorted(pairs), 1)}
            out |= {(lang, s, "term", t.decode(), -v, n) for n, (v, t) in enumerate(sorted(terms)[:10], 1)}
    return out


@pytest.mark.parametrize("least", [2, 10, 1000])
def test_source_divergence(docs, least):
    found = source_divergence(docs, least).collect()
    assert {tuple(r) for r in found} == divergence(corpus(), least) and len(found) == len(divergence(corpus(), least))


def test_source_divergence_of_no_documents(no_docs):
    assert source_divergence(no_docs).collect() == []


def test_stripes_passed_on_early_give_the_same():
    rows = [(lang or "", source or "", text or "") for _, text, lang, source, *_ in corpus()]
    batches = pa.table([list(c) for c in zip(*rows, strict=True)], ["lang", "source", "text"]).to_batches(20)

    def sums(limit):
        found, passed = Counter(), 0
        for batch in folded_stripes(batches, limit):
            passed += 1
            for lang, term, *counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for source, documents, occurrences in zip(*counts, strict=True):
                    found[lang, term, source, "documents"] += documents
                    found[lang, term, source] += occurrences
        return found, passed

    whole, once = sums(1 << 20)
    parts, often = sums(5)
    assert parts == whole and often > once == 1


def test_shares_of_very_large_counts():
    count, total = 3 * 10**14, 8 * 10**14 + 7
    assert _share(np.array([count]), total)[0] == 1 + 10**9 * (count + 2) // total


def test_slices_keep_every_row():
    batch = pa.RecordBatch.from_arrays([pa.array(["a" * 10, None, "b" * 50, "", "c"])], ["text"])
    parts = list(slices(batch, 0, 12))
    assert [len(p) for p in parts] == [2, 1, 2] and pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
