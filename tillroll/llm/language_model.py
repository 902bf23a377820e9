"""Scoring texts with an n-gram model whose counts lie in Elias-Fano tries.

The model covers the whole corpus and grows with it, so it is never gathered in
one place. Tasks count the n-grams of their own texts and send them to hash
ranges. Each range adds up its counts, stores them as a compact trie in memory-
mapped levels, and answers the tasks that asked, one byte for each n-gram. The
answers meet the texts again and give every token its smoothed probability.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shards import exchange, shard_count, shard_edges
from tillroll.llm.storage import stored
from tillroll.llm.words import mix, words_of

END = np.uint64(0x5DEECE66D)
# Tokens whose n-grams a task counts together.
BATCH = 2_000_000
# Strength of the single-word distribution against the successors of a word.
PRIOR, PRIOR_POWER = 20.0, 0.6
# Successors of one word are dealt over this many trie nodes, as a frequent word has very many.
FAN = 16
# Counts that one byte can stand for; others are rounded down, so that no probability is overstated.
LEVELS = np.unique(np.floor(1.09 ** np.arange(400)))[:255]
AT_LEAST = np.concatenate([[0], LEVELS])
AT_MOST = np.concatenate([[0], LEVELS[1:] - 1, LEVELS[-1:]])


class Trie:
    """Successors of contexts, with a one-byte value each.

    A context's 20-bit node points to its successors' 24-bit codes. Pointers
    are a monotone sequence in Elias-Fano form (one bit for each node and each
    successor). All levels are memory-mapped.
    """

    NODES = 1 << 20

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        """``keys`` are ascending 44-bit codes: node, then successor."""
        bits = np.zeros(len(keys) + self.NODES, bool)
        bits[(keys >> np.uint64(24)).astype(np.int64) + np.arange(len(keys))] = True
        low = (keys & np.uint64(0xFFFFFF)).astype(np.uint32)
        self.pointers = self._mapped(np.packbits(bits))
        self.successors = self._mapped((low >> 8).astype(np.uint16)), self._mapped(low.astype(np.uint8))
        self.values = self._mapped(values)
        self.size = len(keys)

    @staticmethod
    def _mapped(level: np.ndarray) -> np.ndarray:
        with tempfile.TemporaryFile() as file:
            level.tofile(file)
            file.flush()
            return np.memmap(file, level.dtype, "r", shape=level.shape) if len(level) else level

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The values of ``keys``, 0 where there is none, by a search among each node's successors."""
        if not self.size:
            return np.zeros(len(keys), np.uint8)
        ends = np.flatnonzero(np.unpackbits(self.pointers, count=self.size + self.NODES) == 0) - np.arange(self.NODES)
        node, want = (keys >> np.uint64(24)).astype(np.int64), (keys & np.uint64(0xFFFFFF)).astype(np.int64)
        stop = ends[node]
        low, high = np.where(node > 0, ends[node - 1], 0), stop.copy()
        for _ in range(int((high - low).max(initial=0)).bit_length()):
            middle = np.minimum((low + high) >> 1, self.size - 1)
            less = (self._successor(middle) < want) & (low < high)
            low, high = np.where(less, middle + 1, low), np.where(less, high, np.minimum(high, middle))
        at = np.minimum(low, self.size - 1)
        return np.where((low < stop) & (self._successor(at) == want), self.values[at], 0).astype(np.uint8)

    def _successor(self, at: np.ndarray) -> np.ndarray:
        return self.successors[0][at].astype(np.int64) << 8 | self.successors[1][at]


def _gram_keys(tokens: np.ndarray, ends: np.ndarray, order: int, shards: int) -> np.ndarray:
    """Key of each token after the ``order - 1`` before it: hash range, 20-bit node of the context, 24-bit token.

    Nothing reaches back beyond a text: there, ends take the place of words.
    """
    word = mix(tokens + np.uint64(7))
    context = word % np.uint64(FAN)
    place = _places(ends)
    for back in range(1, order):
        before = np.full(len(tokens), END)
        before[back:] = np.where(place[back:] >= back, tokens[:-back], END)
        context = mix(context + mix(before + np.uint64(back + 2)))
    nodes = shards * Trie.NODES
    node = np.minimum((context >> np.uint64(11)).astype(np.float64) * (nodes / 2 ** 53), nodes - 1).astype(np.uint64)
    return node << np.uint64(24) | word >> np.uint64(40)


def _places(ends: np.ndarray) -> np.ndarray:
    """Each token's place in its text, from 0."""
    size = np.diff(ends, prepend=0)
    return np.arange(ends[-1]) - np.repeat(ends - size, size)


def _packed(codes: np.ndarray) -> bytes:
    """Ascending 44-bit codes as their gaps, equal bytes side by side, which the shuffle compresses well."""
    return np.diff(codes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)[:, :6].T.tobytes()


def _unpacked(data: np.ndarray) -> np.ndarray:
    gaps = np.zeros((len(data) // 6, 8), np.uint8)
    gaps[:, :6] = data.reshape(6, -1).T
    return np.cumsum(gaps.view(np.uint64).ravel(), dtype=np.uint64)


def _token_batches(batches: Iterator[pa.RecordBatch]):
    """Token hashes, row ends, ids and learning flags of about ``BATCH`` tokens, with a name for the group.

    The name comes from the group's place, which tells equal groups apart, and from its content, which shows
    whether a second reading finds the same.
    """
    held: list[tuple] = []
    task, groups = TaskContext.get().partitionId(), count()

    def out() -> tuple:
        tokens, ends, ids, learn = (np.concatenate(x) for x in zip(*held, strict=True))
        places = np.arange(len(tokens), dtype=np.uint64)
        place = mix(np.array([(task << 32) + next(groups)], np.uint64))
        name = int(np.concatenate([mix(tokens + places), mix(ids.astype(np.uint64)), place]).sum() >> np.uint64(1))
        return name, tokens, np.cumsum(ends), ids, learn

    size = 0
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            words = words_of(part.column(1))
            tokens = np.insert(words.hashes, words.rows[1:], END)
            held.append((tokens, np.diff(words.rows) + 1, part.column(0).fill_null(-1).to_numpy(),
                         part.column(2).to_numpy(zero_copy_only=False).astype(bool)))
            size += len(tokens)
            if size >= BATCH:
                yield out()
                held.clear()
                size = 0
    if held:
        yield out()


def _grams(tokens: np.ndarray, ends: np.ndarray, longest: int, shards: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct keys of each order, ascending, and each token's place among them."""
    for order in range(1, longest + 1):
        yield order, *np.unique(_gram_keys(tokens, ends, order, shards) if order > 1 else tokens, return_inverse=True)


def _ask(longest: int, shards: int):
    """Each group's distinct n-grams with their learnt counts, by hash range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, tokens, ends, _, learn in _token_batches(batches):
            weight = np.repeat(learn, np.diff(np.concatenate([[0], ends]))).astype(np.float64)
            for order, keys, place in _grams(tokens, ends, longest, shards):
                counts = np.bincount(place, weight, len(keys)).astype(np.uint32)
                if order > 1:
                    edges = np.searchsorted(keys, np.arange(shards + 1, dtype=np.uint64) << np.uint64(44))
                    keys &= np.uint64((1 << 44) - 1)
                else:
                    edges = shard_edges(keys, shards)
                full = np.flatnonzero(np.diff(edges))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full.astype(np.int32)), pa.array(np.full(len(full), name)), pa.array(np.full(len(full), order, np.int32)),
                     *(pa.array([pack(x[edges[s]:edges[s + 1]]) for s in full], pa.binary())
                       for x, pack in ((keys, _packed if order > 1 else np.ndarray.tobytes), (counts, np.ndarray.tobytes)))],
                    ["shard", "name", "order", "keys", "counts"])
    return run


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of a hash range and answer every group that asked."""
    asked: dict[tuple[int, int], list] = {}
    for batch in batches:
        for shard, name, order, keys, counts in zip(*batch.columns, strict=True):
            asked.setdefault((shard.as_py(), order.as_py()), []).append(
                (name.as_py(), keys.as_buffer(), np.frombuffer(counts.as_buffer(), np.uint32)))
    for shard, order in sorted(asked):
        read = _unpacked if order > 1 else lambda keys: keys.view(np.uint64)
        group = [(name, read(np.frombuffer(keys, np.uint8)), counts) for name, keys, counts in asked.pop((shard, order))]
        every, place = np.unique(np.concatenate([g[1] for g in group]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([g[2] for g in group]), len(every))
        every, counts = every[counts > 0], counts[counts > 0]
        if order > 1:
            trie = Trie(every, np.searchsorted(LEVELS, counts, "right").astype(np.uint8))
        for n, (name, keys, _) in enumerate(group):
            if order > 1:
                found = trie.find(keys)
            else:
                at = np.minimum(np.searchsorted(every, keys), max(0, len(every) - 1))
                found = np.where(every[at] == keys, counts[at], 0).astype(np.int64) if len(every) else np.zeros(len(keys), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.array([order], pa.int32()), pa.array([shard], pa.int32()), pa.array([found.tobytes()]),
                 pa.array([int(counts.sum()) if order == 1 and not n else 0]),
                 pa.array([len(every) if order == 1 and not n else 0])],
                ["name", "order", "shard", "found", "tokens", "types"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each group's tokens in compact form, to meet the answers."""
    for name, tokens, ends, ids, _ in _token_batches(batches):
        every, place, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        rank = np.argsort(np.argsort(-counts, kind="stable"), kind="stable")
        place = rank[place].astype(np.uint32)
        planes = np.stack([(place >> s).astype(np.uint8) for s in (0, 8, 16, 24)]).tobytes()
        ordered = every[np.argsort(rank)]
        packed = [pa.compress(x, codec="zstd", asbytes=True) for x in (planes, ends.tobytes(), ids.tobytes())]
        yield pa.RecordBatch.from_arrays(
            [pa.array([name]), pa.array([0], pa.int32()), pa.array([len(tokens)], pa.int32()), pa.array([packed[0]]),
             pa.array([len(ids)]), pa.array([len(every)]), pa.array([ordered.tobytes()]), pa.array([packed[1]]), pa.array([packed[2]])],
            ["name", "order", "shard", "found", "tokens", "types", "words", "ends", "ids"])


def _score(total: int, types: int, longest: int, shards: int):
    """Smoothed log-probabilities of a group's texts from the answers to its n-grams."""
    def run(table: pa.Table) -> pa.Table:
        orders = table["order"].to_pylist()
        text = table.slice(orders.index(0), 1).to_pylist()[0]
        size, rows = text["shard"], text["tokens"]
        planes = np.frombuffer(pa.decompress(text["found"], 4 * size, "zstd", asbytes=True), np.uint8).reshape(4, size)
        place = sum(p.astype(np.int64) << s for p, s in zip(planes, (0, 8, 16, 24), strict=True))
        tokens = np.frombuffer(text["words"], np.uint64)[place]
        ends = np.frombuffer(pa.decompress(text["ends"], 8 * rows, "zstd", asbytes=True), np.int64)
        ids = np.frombuffer(pa.decompress(text["ids"], 8 * rows, "zstd", asbytes=True), np.int64)
        answers = {order: [] for order in range(1, longest + 1)}
        for row in table.select(["order", "shard", "found"]).to_pylist():
            if row["order"]:
                answers[row["order"]].append((row["shard"], row["found"]))
        found = {}
        for order, keys, place in _grams(tokens, ends, longest, shards):
            own = np.frombuffer(b"".join(x for _, x in sorted(answers[order])), np.int64 if order == 1 else np.uint8)
            if len(own) != len(keys):
                raise ValueError("the documents came in another order when read again; store them first")
            found[order] = own[place]
        single = found[1]
        base = (single + 0.1) / (total + 0.1 * (types + 1))
        chance, context, opening = base, single, _places(ends) == 0
        for order in range(2, longest + 1):
            # How often the words before were seen; before a text's first word stand ends, as often as there are texts.
            before = np.where(opening, single[ends[-1] - 1], np.roll(context, 1)).astype(np.float64)
            prior = PRIOR * (1 + before) ** PRIOR_POWER
            chance = (AT_LEAST[found[order]] + prior * chance) / (before + prior)
            context = AT_MOST[found[order]]
        sums = [np.concatenate([[0], np.cumsum(x)]) for x in (single > 0, np.log10(base), np.log10(chance))]
        start = np.concatenate([[0], ends[:-1]])
        known, plain, score = (s[ends] - s[start] for s in sums)
        return pa.table({"doc_id": pa.array(ids, mask=ids == -1), "n_tokens": ends - start, "n_known": known.astype(np.int64),
                         "train_tokens": np.full(rows, total), "base_score": plain, "score": score})
    return run


def score_texts(docs: DataFrame, learn: str = "true", order: int = 3) -> DataFrame:
    """Log10 probability of every whole text under an n-gram model of the corpus.

    A token's probability given the ``order - 1`` tokens before it is interpolated
    with that given one token less, down to single words. Counts of longer n-grams
    are exact up to 11 and else at most 9 % low, so no probability is overstated.

    The model learns from the rows where the SQL condition ``learn`` holds and
    scores all rows: ``doc_id``, ``n_tokens`` (words and one end), ``n_known``
    (tokens that were learnt), ``train_tokens``, ``base_score`` (single words
    with 0.1 added to each count) and ``score``.

    Null and empty texts consist of their end. Ids are 0 or more, or null, and
    may repeat. The documents are read twice and must come in the same order,
    as those of a stored table do; a difference raises an error. Other columns
    are ignored.
    """
    shards = shard_count(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"),
                        F.coalesce(F.expr(learn), F.lit(False)).alias("learn"))
    asked = texts.mapInArrow(_ask(order, shards), "shard int, name long, order int, keys binary, counts binary")
    answers = stored(exchange(asked, shards).mapInArrow(
        _answer, "name long, order int, shard int, found binary, tokens long, types long"))
    total, types = answers.agg(F.sum("tokens"), F.sum("types")).first()
    compact = texts.mapInArrow(_texts, "name long, order int, shard int, found binary, tokens long, types long, "
                                       "words binary, ends binary, ids binary")
    return compact.unionByName(answers, allowMissingColumns=True).groupBy("name").applyInArrow(
        _score(total or 0, types or 0, order, shards),
        "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
