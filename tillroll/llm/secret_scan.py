"""Secrets in texts: exact patterns, and a conditional random field for the rest.

The patterns find credentials with a known form. A linear-chain conditional
random field then tags words as the beginning of a secret, its inside, or
outside, from each word's shape, its neighbours and the document it stands in.
It learns from what the patterns find in a bounded sample. Each of these secrets
is also shown in disguise, with another value and without the sign or the name
that gave it away, so that the field learns to tell secrets no pattern matches.
"""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored
from tillroll.llm.words import Words, text_bytes, words_of

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "tagged")

# Documents that the random field learns from, at most; secrets taken from one document, picked by a hash;
# and windows with secrets, and twice as many without, that the weights are fitted to.
SAMPLE, PER_TEXT, WINDOWS = 20_000, 8, 1_000
# Words on either side of a training secret. Each document also gives a window around any word and one
# around a word with digits; these stand for many that are not sampled.
SIDE, STANDS_FOR = 8, 30
OUTSIDE, BEGIN, INSIDE = range(3)

# A word's shape: its length, which kinds of characters it holds and how often they change.
_KIND = np.zeros(256, np.uint8)
_KIND[0x61:0x7B] = 1
_KIND[0x41:0x5B] = 2
_KIND[0x30:0x3A] = 4
_KIND[[ord(c) for c in "=:"]] = 8
_KIND[[ord(c) for c in "+/_.-\"'"]] = 16
_LENGTHS = np.array([3, 8, 12, 16, 24, 48])
_CHANGES = np.array([2, 5, 9])
SHAPES = 32 * 7 * 4
_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey", "key", "auth", "bearer", "credentials")
_LETTERS = string.ascii_letters + string.digits
# Characters on either side of a secret that are shown with its disguise.
AROUND = 150
_SHARES = np.array([0.001, 0.01, 0.05, 0.2])


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of the secrets that the patterns find, in order; kind indexes ``KINDS``."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def joined(spans: list[tuple[int, int, int]]) -> str:
    """``kind:start:end`` of each span, comma-joined."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def shapes(data: np.ndarray, words: Words) -> np.ndarray:
    """Shape code of each word."""
    if not len(words.start):
        return np.zeros(0, np.int64)
    kind = _KIND[data]
    held = np.bitwise_or.reduceat(kind, words.start)
    # ``reduceat`` runs up to the next word; the blanks between add no kind.
    change = np.zeros(len(data) + 1, np.int32)
    np.cumsum(kind[1:] != kind[:-1], out=change[2:])
    turns = change[words.end] - change[words.start + 1]
    size = np.searchsorted(_LENGTHS, words.end - words.start, "right")
    return (held.astype(np.int64) * 7 + size) * 4 + np.searchsorted(_CHANGES, turns, "right")


_NAME_HASHES = np.sort(words_of(pa.array(list(_NAMES))).hashes)


def features(data: np.ndarray, words: Words) -> np.ndarray:
    """Codes of each word: own shape, shape before and after, name before or here, and its document."""
    own = shapes(data, words)
    at = np.minimum(np.searchsorted(_NAME_HASHES, words.hashes), len(_NAME_HASHES) - 1)
    name = _NAME_HASHES[at] == words.hashes
    own = np.where(name, 0, own)
    row = words.row_of()
    before, after = np.full(len(own), 1), np.full(len(own), 1)
    before[1:] = np.where(row[1:] == row[:-1], own[:-1], 1)
    after[:-1] = np.where(row[1:] == row[:-1], own[1:], 1)
    digits = np.concatenate([[0], np.cumsum((own >> 2) // 7 & 4 > 0)])
    n = np.maximum(1, np.diff(words.rows))
    share = np.searchsorted(_SHARES, (digits[words.rows[1:]] - digits[words.rows[:-1]]) / n, "right")
    return np.column_stack([own, before + SHAPES, after + 2 * SHAPES, share[row] + 3 * SHAPES])


# One more code stands for places beyond a text.
BEYOND = 3 * SHAPES + len(_SHARES) + 1
CODES = BEYOND + 1


@dataclass
class SecretTagger:
    """Weights of a linear-chain conditional random field over three tags."""

    emission: np.ndarray
    transition: np.ndarray

    def surely_outside(self, weight: np.ndarray) -> np.ndarray:
        """Words that no best path can tag as part of a secret.

        Tagging such a word as outside, and a secret's rest after it as a new
        secret, gains more by their own weights than three moves can cost.
        """
        own = weight[:, OUTSIDE] - np.maximum(weight[:, BEGIN], weight[:, INSIDE])
        after = np.zeros(len(weight))
        after[:-1] = np.maximum(0, weight[1:, INSIDE] - weight[1:, BEGIN])
        moves = np.delete(self.transition.ravel(), 3 * OUTSIDE + INSIDE)
        return own - after > 3 * (moves.max() - moves.min())

    def decode(self, codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Best tags by Viterbi.

        Words that are surely outside part the text into short stretches, and
        all stretches advance together, so the result is that of the whole text.
        """
        tags = np.zeros(len(codes), np.int8)
        weight = sum(self.emission[column] for column in codes.T)
        open_ = np.flatnonzero(~self.surely_outside(weight))
        if not len(open_):
            return tags
        starts = np.zeros(len(codes) + 1, bool)
        starts[rows] = True
        new = np.ones(len(open_), bool)
        new[1:] = (np.diff(open_) > 1) | starts[open_[1:]]
        first = np.flatnonzero(new)
        length = np.diff(np.append(first, len(open_)))
        order = np.argsort(-length, kind="stable")
        first, length = first[order], length[order]
        weight = weight[open_]
        back = np.zeros((len(open_), 3), np.int8)
        best = self.transition[OUTSIDE] + weight[first]
        for step in range(1, length[0]):
            live = np.searchsorted(-length, -step, "left")
            at = first[:live] + step
            each = best[:live, :, None] + self.transition
            back[at] = each.argmax(axis=1)
            best[:live] = each.max(axis=1) + weight[at]
        tag = (best + self.transition[:, OUTSIDE]).argmax(axis=1)
        for step in range(length[0] - 1, -1, -1):
            live = np.searchsorted(-length, -step, "left")
            at = first[:live] + step
            tags[open_[at]] = tag[:live]
            tag[:live] = back[at, tag[:live]]
        return tags


def _allowed() -> np.ndarray:
    moves = np.zeros((3, 3))
    moves[OUTSIDE, INSIDE] = -50
    return moves


def fit_tagger(codes: np.ndarray, tags: np.ndarray, steps: int = 300, rate: float = 1.0) -> SecretTagger:
    """Maximise the likelihood of windows (windows x words x codes, and their tags) by gradient steps."""
    emission = np.zeros((CODES, 3))
    emission[:, OUTSIDE] = 0.1
    transition = _allowed()
    if not len(codes):
        emission[:, OUTSIDE] = 100
        return SecretTagger(emission, transition)
    n, size, _ = codes.shape
    truth = np.eye(3)[tags]
    share = np.where(tags.any(axis=1), 1.0, STANDS_FOR)
    share /= share.sum()
    seen = np.einsum("n,nti,ntj->ij", share, truth[:, :-1], truth[:, 1:])
    flat = codes.reshape(n * size, -1)
    memory = [np.zeros_like(emission), np.zeros_like(transition)]
    for _ in range(steps):
        weight = emission[codes].sum(axis=2)
        # Each word's weights and each step are scaled, which leaves the chances of the tags as they are.
        word, move = np.exp(weight - weight.max(axis=2, keepdims=True)), np.exp(transition)
        forward, backward = word.copy(), np.ones((n, size, 3))
        for t in range(1, size):
            step = forward[:, t - 1] @ move * word[:, t]
            forward[:, t] = step / step.sum(axis=1, keepdims=True)
        for t in range(size - 2, -1, -1):
            step = (word[:, t + 1] * backward[:, t + 1]) @ move.T
            backward[:, t] = step / step.sum(axis=1, keepdims=True)
        chance = forward * backward
        chance /= chance.sum(axis=2, keepdims=True)
        later = (word * backward)[:, 1:]
        every = (forward[:, :-1] @ move * later).sum(axis=2)
        pairs = np.tensordot(forward[:, :-1] * (share[:, None] / every)[:, :, None], later, ([0, 1], [0, 1])) * move
        miss = (share[:, None, None] * (truth - chance)).reshape(-1, 3)
        slope = np.stack([sum(np.bincount(column, miss[:, k], CODES) for column in flat.T) for k in range(3)], axis=1)
        # Moves are kept small, so that most words can be settled by their own weights.
        for value, part, kept, pace in ((emission, slope - 1e-6 * emission, memory[0], rate),
                                        (transition, seen - pairs - 0.01 * transition, memory[1], rate / 10)):
            kept += part ** 2
            value += pace * part / np.sqrt(kept + 1e-8)
        transition[OUTSIDE, INSIDE] = -50
    return SecretTagger(emission, transition)


def _byte_at(text: str, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """Byte positions of spans given in characters."""
    if text.isascii():
        return np.array([s[:2] for s in spans], np.int64).reshape(-1, 2)
    return np.array([[len(text[:p].encode()) for p in s[:2]] for s in spans], np.int64).reshape(-1, 2)


def _tags(words: Words, spans: np.ndarray) -> np.ndarray:
    """Tag of each word, given the byte positions of the secrets in ascending order."""
    tags = np.zeros(len(words.start), np.int8)
    for start, end in spans:
        one, last = np.searchsorted(words.end, start, "right"), np.searchsorted(words.start, end)
        fresh = tags[one:last] == OUTSIDE
        tags[one:last][fresh] = INSIDE
        if len(fresh) and fresh[0]:
            tags[one] = BEGIN
    return tags


def _disguised(text: str, start: int, end: int) -> tuple[str, int, int]:
    """The surroundings of a secret with a made-up value in its place, and where that value lies.

    A checksum of the secret settles the value's characters, whether it keeps some
    name before it, and which.
    """
    seed = hashlib.sha256(text[start:end].encode()).digest()
    letters = "".join(_LETTERS[b % len(_LETTERS)] for b in (seed + hashlib.sha256(seed).digest())[:12 + seed[0] % 37])
    name = f"{_NAMES[seed[1] % len(_NAMES)]} " if seed[2] % 3 else ""
    before, after = text[max(0, start - AROUND):start].rstrip("\"'"), text[end:end + AROUND].lstrip("\"'")
    lead = f"{before} {name}"
    return f"{lead}{letters} {after}", len(lead), len(lead) + len(letters)


def _windows(codes: np.ndarray, tags: np.ndarray, rows: np.ndarray, middle: np.ndarray) -> Iterator[tuple[bytes, bytes]]:
    """Codes and tags of the words around each word of ``middle``; places beyond its text count as outside."""
    row = np.searchsorted(rows, middle, "right") - 1
    at = middle[:, None] + np.arange(-SIDE, SIDE + 1)
    within = (at >= rows[row][:, None]) & (at < rows[row + 1][:, None])
    at = np.where(within, at, 0)
    for c, t in zip(np.where(within[:, :, None], codes[at], BEYOND).astype(np.int32), np.where(within, tags[at], OUTSIDE).astype(np.int8),
                    strict=True):
        yield c.tobytes(), t.tobytes()


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of words around known secrets, the same in disguise, and two of other text for each document."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            column = batch.column(0).slice(at, 256)
            data, offsets = text_bytes(column)
            words = words_of(column)
            codes = features(data, words)
            spans, disguised, owner = [np.zeros((0, 2), np.int64)], [], []
            middle = []
            digits = (codes[:, 0] >> 2) // 7 & 4 > 0
            for row, text in enumerate(column.to_pylist()):
                low, high = words.rows[row], words.rows[row + 1]
                if low == high:
                    continue
                found = known_secrets(text)
                own = _byte_at(text, found) + offsets[row]
                spans.append(own)
                picked = sorted(range(len(found)), key=lambda i: zlib.crc32(text[found[i][0]:found[i][1]].encode()))[:PER_TEXT]
                middle += np.searchsorted(words.end, own[picked, 0], "right").tolist()
                disguised += [_disguised(text, *found[i][:2]) for i in picked]
                owner += [low] * len(picked)
                number = np.flatnonzero(digits[low:high]) + low
                for some in (np.arange(low, high), number):
                    if len(some):
                        middle.append(int(some[words.hashes[low] % np.uint64(len(some))]))
            out = list(_windows(codes, _tags(words, np.concatenate(spans)), words.rows, np.array(middle, np.int64)))
            if disguised:
                shown = pa.array([d[0] for d in disguised])
                data, offsets = text_bytes(shown)
                words = words_of(shown)
                places = np.concatenate([_byte_at(d[0], [d[1:]]) + o for d, o in zip(disguised, offsets, strict=False)])
                again = features(data, words)
                # The document's own share of words with digits, not that of the few words shown.
                again[:, 3] = codes[np.array(owner), 3][words.row_of()]
                out += _windows(again, _tags(words, places), words.rows, np.searchsorted(words.end, places[:, 0], "right"))
            yield pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], pa.binary()) for k in (0, 1)], ["codes", "tags"])


def train_tagger(docs: DataFrame, sample: int = SAMPLE) -> SecretTagger:
    """Learn from what the patterns find in at most ``sample`` documents, picked by a hash of their id.

    The driver receives at most 3 * ``WINDOWS`` windows of a few words each, also picked by a hash.
    """
    ids = docs.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id")).limit(sample)
    texts = docs.select("doc_id", F.col("text").cast("string")).where("text is not null").join(
        F.broadcast(ids), "doc_id")  # at most ``sample`` ids
    found = stored(texts.select("text").mapInArrow(_examples, "codes binary, tags binary").withColumn(
        "secret", F.col("tags") != F.lit(bytes(2 * SIDE + 1))))
    order = [F.xxhash64("codes", "tags"), "codes", "tags"]
    parts = [found.where("secret").orderBy(*order).limit(WINDOWS), found.where("not secret").orderBy(*order).limit(2 * WINDOWS)]
    size = 2 * SIDE + 1
    codes, tags = [], []
    for rows in (part.toArrow() for part in parts):
        codes.append(np.frombuffer(b"".join(rows["codes"].to_pylist()), np.int32).reshape(-1, size, 4))
        tags.append(np.frombuffer(b"".join(rows["tags"].to_pylist()), np.int8).reshape(-1, size))
    if not len(codes[0]):
        return fit_tagger(codes[0], tags[0])
    plain = max(500, 2 * len(codes[0]))
    return fit_tagger(np.concatenate([codes[0], codes[1][:plain]]), np.concatenate([tags[0], tags[1][:plain]]))


def _scan(known):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = known.value
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                data, offsets = text_bytes(part.column(1))
                words = words_of(part.column(1))
                tags = tagger.decode(features(data, words), words.rows)
                begin = np.flatnonzero(tags == BEGIN)
                stop = np.append(np.flatnonzero(tags != INSIDE), len(tags))
                last = stop[np.searchsorted(stop, begin, "right")] - 1
                row = np.searchsorted(words.rows, begin, "right") - 1
                tagged: dict[int, list] = {}
                for r, one, end in zip(row.tolist(), begin, np.minimum(last, words.rows[row + 1] - 1), strict=True):
                    tagged.setdefault(r, []).append((words.start[one] - offsets[r], words.end[end] - offsets[r]))
                base, spans = [], []
                for r, text in enumerate(part.column(1).to_pylist()):
                    found = known_secrets(text or "")
                    base.append(found)
                    raw, more = (text or "").encode() if r in tagged else b"", []
                    for start, end in tagged.get(r, ()):
                        start, end = len(raw[:start].decode()), len(raw[:end].decode())
                        if all(end <= s or start >= e for s, e, _ in found):
                            more.append((start, end, 3))
                    spans.append(sorted(found + more, key=lambda s: (s[0], s[2])))
                count = [pa.array([sum(s[2] == k for s in b) for b in base], pa.int64()) for k in range(3)]
                digest = [hashlib.sha256(joined(b).encode()).hexdigest() for b in base]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *count, pa.array(digest), pa.array([joined(s) for s in spans])],
                    ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])
    return run


def find_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """Secrets in every whole text, a row for each input row.

    ``n_assign``, ``n_access`` and ``n_hex`` count what the patterns find and
    ``base_sha256`` digests those spans. ``spans`` lists all secrets as
    ``kind:start:end`` in characters, end exclusive; kind ``tagged`` marks those
    that only the random field found. Null and empty texts hold no secret.
    Repeated rows are each scanned; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_scan(docs.sparkSession.sparkContext.broadcast(tagger)),
                            "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact_secrets(docs: DataFrame, tagger: SecretTagger, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret replaced by ``mark``; all rows and columns stay."""
    known = docs.sparkSession.sparkContext.broadcast(tagger)
    schema, at = docs.schema, docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                rows = pa.RecordBatch.from_arrays([pa.nulls(part.num_rows, pa.int64()), part.column(at)], ["doc_id", "text"])
                clean = []
                (found,) = _scan(known)(iter([rows]))
                for text, spans in zip(part.column(at).to_pylist(), found.column(5).to_pylist(), strict=True):
                    done, out = 0, []
                    for span in filter(None, spans.split(",")):
                        start, end = map(int, span.split(":")[1:])
                        if start >= done:
                            out += [text[done:start], mark]
                        done = max(done, end)
                    clean.append("".join([*out, text[done:]]) if spans else text)
                yield part.set_column(at, part.schema.field(at), pa.array(clean, part.schema.field(at).type))

    return docs.mapInArrow(run, schema)
