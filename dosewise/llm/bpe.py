"""Byte-level BPE by prefix dynamic programming: encoding, decoding, appending and editing."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from dosewise.llm.pretokens import SPLIT, units
from dosewise.llm.shingles import BYTE_CODE, U64, SpanHashes, mixed, text_runs

CACHED_UNITS = 250_000  # pieces of text whose ids a Python worker remembers
ARRAY_BYTES = 32  # longest match that is encoded together with others


class Lookup:
    """A fixed map from 64-bit hashes to numbers that answers arrays of keys; -1 for unknown ones."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values, self.levels = keys, values, []
        left = np.arange(len(keys))
        while len(left):
            slots = np.full(1 << 19, -1, np.int32)
            at = self._slot(keys[left], len(self.levels))
            slots[at] = left
            self.levels.append(slots)
            left = left[slots[at] != left]

    @staticmethod
    def _slot(keys: np.ndarray, level: int) -> np.ndarray:
        return (keys * U64(2 * level * 0x9E3779B1 + 1)) >> U64(45)

    def get(self, keys: np.ndarray) -> np.ndarray:
        out, ask = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, slots in enumerate(self.levels):
            found = slots[self._slot(keys[ask], level)]
            ask, found = ask[found >= 0], found[found >= 0]  # an empty slot ends the search
            same = self.keys[found] == keys[ask]
            out[ask[same]] = self.values[found[same]]
            ask = ask[~same]
            if not len(ask):
                break
        return out


class Vocabulary:
    """Ranked byte-level BPE tokens, with the last merge that makes each of them."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ids = {token: i for i, token in enumerate(tokens)}
        self.longest = max(map(len, tokens), default=0)
        self.merge: dict[tuple[int, int], int] = {}
        self.parts: list[tuple[int, int] | None] = []
        self.known: dict[str, bytes] = {}
        for i, token in enumerate(tokens):
            self.parts.append(None)
            for cut in range(1, len(token)):
                pair = self.ids.get(token[:cut], i), self.ids.get(token[cut:], i)
                if max(pair) < i and self.neighbours(*pair):
                    self.parts[i] = pair
                    self.merge[pair] = i
                    break

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Reads a rank file: one base64 token and its rank a line; ranks count up from 0."""
        with open(os.path.expandvars(path), "rb") as lines:
            ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
        if [rank for rank, _ in ranked] != list(range(len(ranked))):
            raise ValueError(f"{path}: ranks are not 0, 1, 2, ...")
        return cls([token for _, token in ranked])

    def neighbours(self, left: int, right: int) -> bool:
        """Whether BPE leaves the two tokens side by side instead of merging across their border.

        Undoes the merges on both sides of the border, latest first. The tokens are not stable
        if, at some moment, a merge across the border had a lower rank than the next one due.
        """
        due = len(self.tokens)
        while True:
            if self.merge.get((left, right), due) < due:
                return False
            if left > right and self.parts[left] or self.parts[right] is None:
                if self.parts[left] is None:
                    return True
                due, left = left, self.parts[left][1]
            else:
                due, right = right + 1, self.parts[right][0]

    def _arrays(self) -> None:
        """Builds the tables that ``encode_matches`` works with."""
        if hasattr(self, "sizes"):
            return
        self.sizes = np.array([len(token) for token in self.tokens])
        ends = np.cumsum(self.sizes)
        spans = SpanHashes(np.frombuffer(b"".join(self.tokens), np.uint8), BYTE_CODE)
        self.by_hash = Lookup(spans.of(ends - self.sizes, ends), np.arange(len(ends)))
        pairs = np.array(list(self.merge), dtype=np.int64).reshape(-1, 2)
        self.by_pair = Lookup(self._pair_hash(pairs[:, 0], pairs[:, 1]), np.array(list(self.merge.values()), dtype=np.int64))
        self.halves = np.array([pair or (-1, -1) for pair in self.parts])

    @staticmethod
    def _pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return mixed((left.astype(U64) << U64(32)) | right.astype(U64))

    def _all_neighbours(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``neighbours`` for arrays of tokens."""
        stable, at = np.zeros(len(left), bool), np.arange(len(left))
        due = np.full(len(left), len(self.tokens))
        while len(at):
            merged = self.by_pair.get(self._pair_hash(left, right))
            open_ = (merged < 0) | (merged >= due)
            left, right, due, at = left[open_], right[open_], due[open_], at[open_]
            inner_left, inner_right = self.halves[left, 1], self.halves[right, 0]
            undo_left = ((left > right) & (inner_left >= 0)) | (inner_right < 0)
            done = undo_left & (inner_left < 0)
            stable[at[done]] = True
            due = np.where(undo_left, left, right + 1)
            left, right = np.where(undo_left, inner_left, left), np.where(undo_left, right, inner_right)
            left, right, due, at = left[~done], right[~done], due[~done], at[~done]
        return stable

    def encode_matches(self, matches: list[bytes]) -> list[bytes]:
        """Ids of many short byte strings: the last token of all their prefixes, one length after the other."""
        self._arrays()
        sizes = np.array([len(match) for match in matches], dtype=np.int64)
        begins = np.cumsum(sizes) - sizes
        spans = SpanHashes(np.frombuffer(b"".join(matches), np.uint8), BYTE_CODE)
        last = np.full(int(sizes.sum()), -1)
        for end in range(1, int(sizes.max(initial=0)) + 1):
            begin = begins[sizes >= end]
            for size in range(min(end, self.longest), 0, -1):
                token = self.by_hash.get(spans.of(begin + (end - size), begin + end))
                fits = token >= 0
                if size < end:
                    held = np.flatnonzero(fits)
                    fits[held] = self._all_neighbours(last[begin[held] + (end - size - 1)], token[held])
                last[begin[fits] + (end - 1)] = token[fits]
                begin = begin[~fits]
                if not len(begin):
                    break
        # Walk back from the ends; each step finds one more token of every string still open.
        steps, open_, at = [], np.arange(len(matches)), begins + sizes - 1
        count = np.zeros(len(matches), np.int64)
        while len(open_):
            token = last[at]
            steps.append((open_, token))
            count[open_] += 1
            at = at - self.sizes[token]
            more = at >= begins[open_]
            open_, at = open_[more], at[more]
        ends = np.cumsum(count)
        ids = np.zeros(int(count.sum()), "<u4")
        for back, (which, token) in enumerate(steps, 1):
            ids[ends[which] - back] = token
        data, edges = ids.tobytes(), [0, *(ends * 4).tolist()]
        return [data[a:b] for a, b in zip(edges, edges[1:])]

    def _learn(self, new: set[str]) -> None:
        """Encodes pieces of text that aren't known yet."""
        split = {unit: [match.encode() for match in SPLIT.findall(unit)] for unit in new}
        matches = {match for found in split.values() for match in found}
        ids = {match: np.array([self.ids[match]], "<u4").tobytes() for match in matches if match in self.ids}
        short = [match for match in matches if match not in ids and len(match) <= ARRAY_BYTES]
        ids.update(zip(short, self.encode_matches(short)))
        for match in matches - ids.keys():
            ids[match] = np.array(Prefixes(self, match).ids(), "<u4").tobytes()
        for unit, found in split.items():
            self.known[unit] = ids[found[0]] if len(found) == 1 else b"".join(map(ids.__getitem__, found))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, as little-endian unsigned 32-bit integers."""
        cut = [units(text) for text in texts]
        if len(self.known) > CACHED_UNITS:
            self.known.clear()
        self._learn(set().union(*cut) - self.known.keys())
        return [b"".join(map(self.known.__getitem__, found)) for found in cut]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class Prefixes:
    """The encoding of every prefix of some bytes, kept as the last token of each.

    A prefix has one valid last token: the one that BPE leaves beside the last token of what
    precedes it. So bytes can be appended without encoding anything again, the encoding of
    any prefix can be read off, and an edit changes last tokens only until they agree again.
    """

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def _last_token(self, end: int) -> int:
        v, data = self.vocabulary, self.data
        for start in range(max(0, end - v.longest), end):
            token = v.ids.get(data[start:end])
            if token is not None and (start == 0 or v.neighbours(self.last[start - 1], token)):
                return token
        raise ValueError(f"no token ends at byte {end}; the vocabulary lacks single bytes")

    def append(self, data: bytes) -> None:
        self.data += data
        for end in range(len(self.last) + 1, len(self.data) + 1):
            self.last.append(self._last_token(end))

    def replace(self, start: int, end: int, data: bytes) -> None:
        """Puts ``data`` in place of the bytes from ``start`` to ``end``."""
        rest, old = self.data[end:], self.last[end:]
        self.data, self.last = self.data[:start], self.last[:start]
        self.append(data)
        self.data += rest
        same = 0
        for i, before in enumerate(old):
            if same >= self.vocabulary.longest:  # later tokens only look back this far
                self.last.extend(old[i:])
                break
            self.last.append(self._last_token(len(self.last) + 1))
            same = same + 1 if self.last[-1] == before and i >= len(self.vocabulary.tokens[before]) else 0

    def ids(self, end: int | None = None) -> list[int]:
        """Token ids of the first ``end`` bytes (all by default)."""
        at, out = len(self.last) if end is None else end, []
        while at:
            out.append(self.last[at - 1])
            at -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, id_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in text_runs(batch.column(1)):
            ids = pa.array(vocabulary.encode(texts.to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), ids], names=[id_col, "ids"])
            at += len(texts)


def _decoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, at: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
            texts = [vocabulary.decode(ids or b"") for ids in part.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=[*part.schema.names, "decoded"])


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes whole texts with a byte-level BPE vocabulary, without special tokens.

    Returns one row per document: the id and ``ids``, a binary of little-endian unsigned
    32-bit token ids. A null text counts as empty and has no ids. The rank file is read where
    this is called and sent to the executors.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(rank_file))
    rows = docs.select(id_col, text_col)
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _encoded(batches, vocabulary.value, id_col), f"`{id_col}` {kind}, ids binary")


def decode(encoded: DataFrame, rank_file: str, ids_col: str = "ids") -> DataFrame:
    """Adds ``decoded``, the bytes that the token ids stand for, to the rows of ``encode``."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(Vocabulary.read(rank_file))
    kept = encoded.drop("decoded")
    at = kept.columns.index(ids_col)
    return kept.mapInArrow(
        lambda batches: _decoded(batches, vocabulary.value, at), StructType([*kept.schema.fields, StructField("decoded", BinaryType())]))


def round_trip(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``encode`` with ``decoded``, made from the ids: ``decode(encode(docs))`` in one pass.

    One Python worker does both for its rows, so each task holds the vocabulary once.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(rank_file))
    rows = docs.select(id_col, text_col)
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(
        lambda batches: _decoded(_encoded(batches, vocabulary.value, id_col), vocabulary.value, 1), f"`{id_col}` {kind}, ids binary, decoded binary")
