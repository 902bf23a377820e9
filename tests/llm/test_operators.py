"""Each text operator against a brute-force version, on rows made up here."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm.decontamination import drop_contaminated, leaked_items, tiles
from tillroll.llm.labelled import held_out
from tillroll.llm.language_model import PRIOR, PRIOR_POWER, Trie, _packed, _unpacked, score_texts
from tillroll.llm.mixing import mix_documents
from tillroll.llm.near_duplicates import drop_near_duplicates, near_duplicates
from tillroll.llm.quality import _dictionary, score_quality, train_quality
from tillroll.llm.repeats import _seeds, without_repeats
from tillroll.llm.secret_scan import find_secrets, redact_secrets, train_tagger
from tillroll.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tillroll.llm.url_filter import judge_urls
from tillroll.llm.vector_duplicates import near_duplicate_vectors

SCHEMA = "doc_id long, text string, lang string, source string, kept int, score string"


def words(rng, n):
    return [rng.choice("abcdefgh") + rng.choice("aeiou") + rng.choice("klmnprst") * rng.randint(1, 2) for _ in range(n)]


def corpus():
    """Texts with exact and near copies, shared passages, nulls, empty and long texts."""
    rng = random.Random(7)
    passage = " ".join(words(rng, 40))
    texts = [None, "", "  \n", "one", "One", "two words", "é" * 150, "ab" * 200]
    for k in range(40):
        text = words(rng, rng.choice([6, 30, 120]))
        texts.append(" ".join(text))
        if k % 4 == 0:
            for _ in range(rng.choice([1, 5])):
                near = list(text)
                near[rng.randrange(len(near))] = "changed"
                texts.append(" ".join(near))
            texts.append(" ".join(text))
        if k % 7 == 0:
            texts.append(" ".join(text[:20]) + " " + passage)
    texts.append(" ".join(words(rng, 30_000)))
    return [(i, t, "en", f"s{i % 3}", 1, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("docs") / "documents")
    spark.createDataFrame(corpus(), SCHEMA).repartition(3).write.parquet(folder)
    return spark.read.parquet(folder)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text):
    own = (text or "").lower().split()
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def components(nodes, linked):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_near_duplicates(docs, no_docs):
    sets = {r[0]: shingle_set(r[1]) for r in corpus()}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    assert linked
    want = components(sets, linked)
    got = {r.doc_id: r for r in near_duplicates(docs, 85).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), want[i], want[i] == i) for i, s in sets.items()}
    assert near_duplicates(no_docs).count() == 0
    kept = drop_near_duplicates(docs, 85)
    assert kept.columns == docs.columns and kept.count() == len(set(want.values()))


def test_repeats(docs, no_docs):
    seen, want = set(), {}
    for i, text, *_ in corpus():
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 99):
            if raw[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(raw[k:k + 100])
        want[i] = (len(raw), sum(gone), bytes(b for b, g in zip(raw, gone) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in without_repeats(docs).collect()}
    assert got == want and any(w[1] for w in want.values())
    assert without_repeats(no_docs).count() == 0


def test_repeats_in_rows_loaded_twice(spark):
    rng = random.Random(8)
    one, two, three = (" ".join(words(rng, 60)) for _ in range(3))
    rows = [(1, one), (1, one), (2, one), (3, two), (3, three), (4, three)]
    got = sorted((r.doc_id, r.n_bytes, r.n_removed) for r in
                 without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    size = [len(t) for t in (one, two, three)]
    assert got == sorted([(1, size[0], 0), (1, size[0], 0), (2, size[0], size[0]), (3, size[1], 0), (3, size[2], 0),
                          (4, size[2], size[2])])


def test_repeats_within_a_task_are_not_sent_to_be_compared():
    batch = pa.record_batch([pa.array([1, 2]), pa.array([0, 0]), pa.array(["-" * 50_000] * 2)], ["id", "variant", "text"])
    sent = [len(x) // 8 for part in _seeds(4)(iter([batch])) for x in part.column(1).to_pylist() if x]
    assert 0 < sum(sent) < 10


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_language_model(docs, no_docs, order):
    tokens = {r[0]: [*(r[1] or "").lower().split(), None] for r in corpus()}
    counts = Counter()
    for i, own in tokens.items():
        padded = [None] * (order - 1) + own
        if i % 2:
            counts.update(tuple(padded[at - n + 1:at + 1]) for at in range(order - 1, len(padded)) for n in range(1, order + 1))
    total, size = sum(c for gram, c in counts.items() if len(gram) == 1), sum(len(gram) == 1 for gram in counts)
    texts = counts[None,]

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.1) / (total + 0.1 * (size + 1))
        before = counts[gram[:-1]] if any(gram[:-1]) else texts
        prior = PRIOR * (1 + before) ** PRIOR_POWER
        return (counts[gram] + prior * chance(gram[1:])) / (before + prior)

    for r in score_texts(docs, "doc_id % 2 = 1", order).collect():
        own = tokens[r.doc_id]
        padded = [None] * (order - 1) + own
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t,] > 0 for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10(chance((t,))) for t in own))
        want = sum(math.log10(chance(tuple(padded[at:at + order]))) for at in range(len(own)))
        # Counts above 11 are rounded, so that no probability is overstated.
        assert want - 0.002 * len(own) - 0.1 <= r.score <= want + 1e-6 * len(own)
    assert score_texts(no_docs, order=order).count() == 0


def test_trie_finds_what_it_holds():
    rng = np.random.default_rng(4)
    keys = np.unique(rng.integers(0, 1 << 44, 50_000, dtype=np.uint64) & ~np.uint64(0x3F << 24))
    values = rng.integers(1, 256, len(keys)).astype(np.uint8)
    trie = Trie(keys[::2], values[::2])
    assert (trie.find(keys[::2]) == values[::2]).all() and not trie.find(keys[1::2]).any()
    assert (_unpacked(np.frombuffer(_packed(keys), np.uint8)) == keys).all()


def test_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(scale=0.25, size=8)).tolist(), i % 2) for i in range(120)]
    rows += [(200 + i, rows[0][1], 0) for i in range(5)]
    rows += [(300, None, 1), (301, [0.0] * 8, 1), (302, [float("nan")] * 8, 1), (303, rows[1][1], None), (304, [], 0)]
    sound = {i: (np.array(v) / np.linalg.norm(v), lab) for i, v, lab in rows if i < 300}
    linked = [(a, b) for a in sound for b in sound if a < b and sound[a][1] == sound[b][1] and sound[a][0] @ sound[b][0] >= 0.93]
    want, links = components([r[0] for r in rows], linked), Counter(x for pair in linked for x in pair)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(frame).collect()}
    assert got == {i: (links[i], want[i]) for i in want}
    assert near_duplicate_vectors(frame.limit(0)).count() == 0


def test_tiles_and_leaks(spark, docs):
    item = np.arange(1, 21, dtype=np.uint64)
    moved = np.concatenate([item[10:], [np.uint64(99)], item[:10]])
    assert sorted(tiles(moved, item)) == [(0, 10, 10), (11, 0, 10)]
    rng = random.Random(11)
    test = words(rng, 24)
    rows = [(1, " ".join(test)), (2, "Before. " + " ".join(test[12:] + test[:12])), (3, " ".join(test[:12])), (4, None), (5, "")]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, coverage int")
    items = spark.createDataFrame([(7, " ".join(test)), (8, None), (9, "")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in leaked_items(frame, items).collect()) == [(1, 7), (2, 7)]
    assert leaked_items(frame, items.limit(0)).count() == 0


def test_null_and_repeated_ids_are_dropped_like_others(spark):
    rng = random.Random(12)
    one, two, three = (" ".join(words(rng, 40)) for _ in range(3))
    rows = [(1, one), (1, one), (None, one), (None, two), (None, two), (3, three), (3, two + " more"), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in drop_near_duplicates(frame).collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (3, three), (3, two + " more"), (None, None)], key=str)
    items = spark.createDataFrame([(7, two)], "item_id long, text string")
    kept = [tuple(r) for r in drop_contaminated(frame, items).collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (1, one), (None, one), (3, three), (None, None)], key=str)


def test_secrets(spark):
    # Keys and passwords here are made up for the test.
    rng = random.Random(5)
    rows = []
    for i in range(60):
        own = words(rng, 60)
        if i % 3 == 0:
            own[30] = "password=" + "".join(rng.choice("0123456789abcdef") for _ in range(20))
        rows.append((i, " ".join(own)))
    rows += [(100, None), (101, ""), (102, "é token: short AKIA" + "A1" * 8)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    tagger = train_tagger(frame)
    got = {r.doc_id: r for r in find_secrets(frame, tagger).collect()}
    assert all(got[i].n_assign == (i % 3 == 0) for i in range(60))
    assert got[102].spans == "access:15:35" and got[100].spans == got[101].spans == ""
    clean = {r.doc_id: r.text for r in redact_secrets(frame, tagger).collect()}
    assert clean[102] == "é token: short [SECRET]" and clean[100] is None and "password" not in clean[0]
    assert find_secrets(frame.limit(0), train_tagger(frame.limit(0))).count() == 0


def test_secrets_without_a_pattern(spark):
    # Keys and addresses here are made up for the test.
    rng = random.Random(15)
    letters = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789"

    def key():
        return "".join(rng.choice(letters) for _ in range(28))

    def text(*inserted):
        own = words(rng, 60)
        return " ".join([*own[:30], *inserted, *own[30:]])

    hexes = ["".join(rng.choice("0123456789abcdef") for _ in range(32)) for _ in range(60)]
    known = [(i, text(f'token = "{h}"') if i % 2 else text("mail", f"ab.{i}@mail.example.com", "10.20.30.40")) for i, h in enumerate(hexes)]
    tagger = train_tagger(spark.createDataFrame(known, "doc_id long, text string"))
    keys = [key() for _ in range(40)]
    hidden = [(i, text("bearer", k)) for i, k in enumerate(keys)]
    clean = [(100 + i, text("Mail", f"cd.{i}@mail.example.com", "on", "2024-05-17", "or", "555-0199", "WORLDWIDE", "10.1.2.3")) for i in range(40)]
    got = {r.doc_id: r for r in find_secrets(spark.createDataFrame(hidden + clean, "doc_id long, text string"), tagger).collect()}
    found = 0
    for i, whole in hidden:
        at = whole.index(keys[i])
        assert got[i].n_assign + got[i].n_access + got[i].n_hex == 0
        found += f"tagged:{at}:{at + len(keys[i])}" == got[i].spans
    assert found >= 38
    assert sum(got[i].spans != "" for i, _ in clean) <= 1


def test_mixture_reaches_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * 9 + "w", rng.choice("aaaab"), rng.choice(["x", "x", None])) for i in range(6000)]
    frame = spark.createDataFrame([*rows, (9000, None, "a", "x")], "doc_id long, text string, source string, lang string")
    goal = spark.createDataFrame([("a", 0.6), ("b", 0.4)], "value string, share double")
    got = mix_documents(frame, ["source", "lang"], {"source": goal}, size=0.4).collect()
    assert len(got) == pytest.approx(2400, rel=0.08)
    assert sum(r.source == "b" for r in got) / len(got) == pytest.approx(0.4, abs=0.04)
    assert mix_documents(frame.limit(0), ["source", "lang"]).count() == 0


@pytest.mark.parametrize("train, score, label", [(train_toxicity, score_toxicity, "toxic"), (train_quality, score_quality, "quality")])
def test_classifiers_on_held_out_texts(spark, train, score, label):
    rng = random.Random(2)
    texts, marks = [], []
    for i in range(600):
        own = words(rng, 50)
        if i % 2:
            for at in range(0, 50, 6):
                own[at] = rng.choice(["zwox", "quiffy", "vvorp"])
        texts.append((i, " ".join(own)))
        marks.append((i, i % 2))
    frame = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame(marks, f"doc_id long, {label} int")
    model = train(frame, labels.where(~held_out("doc_id", 5)))
    got = {r.doc_id: r.score for r in score(frame, model).collect()}
    held = [r.doc_id for r in labels.where(held_out("doc_id", 5)).collect()]
    assert np.mean([(got[i] >= 0.5) == i % 2 for i in held]) > 0.9
    assert 0 <= got[900] == got[901] <= 1
    assert score(frame.limit(0), model).count() == 0
    if label == "toxic":
        assert drop_toxic(frame, model).count() == sum(s < 0.5 for s in got.values())
    assert set(v.score for v in score(frame, train(frame, labels.limit(0))).collect()) == {0.5}


def test_rare_toxic_words_count(spark):
    # Texts and toxic words are made up for the test; each toxic word occurs in 33 texts only.
    rng = random.Random(4)
    texts = []
    for i in range(800):
        own = words(rng, 40)
        if i % 2:
            own[rng.randrange(40)] = f"{'zyxwvutsrqpn'[i // 2 % 12] * 5}ish"
        texts.append((i, " ".join(own), i % 2))
    frame = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = train_toxicity(frame, frame.where(~held_out("doc_id", 5)))
    got = score_toxicity(frame.where(held_out("doc_id", 5)), model).collect()
    assert np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in got]) > 0.9


def test_dictionary_learns_from_the_end_of_long_texts():
    rng = random.Random(6)
    texts = [(" ".join(words(rng, 2500)) + " typical closing words" * 100).encode() for _ in range(20)]
    assert min(t.index(b"typical") for t in texts) > 10_000
    assert b"typical closing words" in _dictionary(texts)


def test_urls(spark):
    rules = [("org", "/", "allow"), ("bad.org", "/", "block")]
    rows = [(i, f"http://{h}/page{i}?q#x", "<p>good cats dogs spam pills</p>") for i, h in
            enumerate(["gooddogs.org", "A.GoodCats.org", "spampills.bad.org", "pillsspam.bad.org", "goodcats.net", "spampills.net"])]
    rows += [(50, None, None), (51, "no url", ""), (52, "http://bad.org", None)]
    got = defaultdict(tuple, {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in
                              judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()})
    assert got[1] == ("a.goodcats.org", "/page1", "org/", "allow") and got[2][2:] == ("bad.org/", "block")
    assert got[4][2:] == (None, "allow") and got[5][2:] == (None, "block")
    assert got[50][:3] == got[51][:3] == ("", "", None) and got[52][:3] == ("bad.org", "", None)


def test_language_model_scores_rows_loaded_twice(spark, tmp_path):
    row = [(1, "one two three"), (2, "two three")]
    for _ in range(2):
        spark.createDataFrame(row, "doc_id long, text string").coalesce(1).write.mode("append").parquet(str(tmp_path / "docs"))
    got = sorted(tuple(r) for r in score_texts(spark.read.parquet(str(tmp_path / "docs"))).collect())
    assert [r[0] for r in got] == [1, 1, 2, 2] and got[0] == got[1] and got[2] == got[3]
    assert got[0][3] == 2 * (4 + 3)


def test_mixture_keeps_columns_of_any_name(spark):
    rows = [(i, "some words here", "a", 1, 2, 3) for i in range(50)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, _tokens int, _source int, __tokens int")
    got = mix_documents(frame, ["source"], size=1.0)
    assert got.columns == [*frame.columns, "probability"]
    assert {tuple(r)[3:6] for r in got.collect()} == {(1, 2, 3)}


@pytest.mark.parametrize("piece", [3, 4, 5])
def test_leaks_in_small_pieces(spark, piece):
    rng = random.Random(13)
    test = [f"{w}{i}" for i, w in enumerate(words(rng, 24))]
    parts = [test[i:i + piece] for i in range(0, 24, piece)]
    rng.shuffle(parts)
    mixed = [w for part in parts for w in [*part, "between"]]
    frame = spark.createDataFrame([(1, " ".join(mixed)), (2, " ".join(test[:12] * 3))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(test))], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in leaked_items(frame, items).collect()] == [(1, 7)]
