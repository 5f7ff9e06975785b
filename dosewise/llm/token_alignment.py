"""Which tokens of one tokenizer stand for the same text as which tokens of another.

Every text is encoded whole by a byte-level BPE tokenizer (A) and by a piece model (B). Places
where both have a token border cut it into groups. Most texts repeat the same words, so the
work is done in windows: both streams are cut where a token that starts with a space begins in
both of them, and the groups of a window are worked out once for its token ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosewise.llm.pretokens import SPLIT
from dosewise.llm.shingles import text_runs

KEPT_TOKENS = 1_500_000  # tokens of all windows that a Python worker keeps at a time
SENT_PAIRS = 400_000  # most frequent pairs of tokens that every worker gets with their counts

# Neither tokenizer merges over a single space between two words.
_BORDER = re.compile(r"(?<=\S)(?= \S)")
_OTHER_SPACES = re.compile(r"\s\s|^\s|\s$|\0")


def _words(text: str) -> list[str]:
    """A space and the text, cut before single spaces between words."""
    if _OTHER_SPACES.search(text):
        return _BORDER.split(" " + text)
    return (" " + text).replace(" ", "\0 ").split("\0")[1:] if text else []


def _letter_bytes() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Rows:
    """Short arrays of numbers, one for each window, kept end to end."""

    def __init__(self):
        self.values, self.ends = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def add(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes))
        self.values = np.append(self.values, values)

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The arrays of some windows end to end, and their sizes."""
        sizes = self.ends[rows + 1] - self.ends[rows]
        return self.values[spans(self.ends[rows], sizes)], sizes


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges that begin at ``starts``, in order."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


class Aligner:
    """Both vocabularies, with what was found so far for words and for windows of token ids."""

    def __init__(self, tokenizer: str, pieces: bytes):
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        letters, piece = _letter_bytes(), self.b.id_to_piece
        vocabulary = json.loads(tokenizer)["model"]["vocab"]
        ranks = {bytes(map(letters.get, token)): i for token, i in vocabulary.items() if letters.keys() >= set(token)}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
        self.bytes_a = {i: token for token, i in ranks.items()}
        self.bytes_b = [
            bytes([int(piece(i)[3:5], 16)]) if self.b.is_byte(i) else piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        self.size_a = max(self.bytes_a) + 1
        self.long_a = np.array([len(self.bytes_a.get(i, b"")) for i in range(self.size_a)])
        self.long_b = np.array([*map(len, self.bytes_b)])
        # How an id is written: before another one of its side of the group, and as the last one.
        self.written = pa.array(
            [f"{i}{mark}" for i in range(self.size_a) for mark in ",|"] + [f"{i}{mark}" for i in range(len(self.bytes_b)) for mark in ",;"], pa.large_string())
        self._forget()

    def _forget(self) -> None:
        self.words: dict[str, int] = {}
        self.windows: dict[tuple, int] = {(): 0}  # the first one stands for words that can't be spelled
        self.sizes, self.tokens, self.pairs = Rows(), Rows(), Rows()
        self._learn([((), ())])

    def _encode(self, words: list[str]) -> list[tuple]:
        """Token ids of each word in both vocabularies; empty where their bytes differ from the word's."""
        keys = list(zip(map(tuple, map(self.a.encode_ordinary, words)), map(tuple, self.b.encode([w[1:] for w in words], num_threads=1))))
        spelled = lambda some: [b"".join(map(table.__getitem__, chain.from_iterable(k[side] for k in some))) for side, table in ((0, self.bytes_a), (1, self.bytes_b))]
        if spelled(keys) != ["".join(words).encode()] * 2:
            keys = [key if spelled([key]) == [word.encode()] * 2 else () for key, word in zip(keys, words)]
        return keys

    def _numbers(self, words: list[str]) -> np.ndarray:
        """The number of each word's window; new words are encoded and new windows aligned first."""
        new = list(set(words).difference(self.words))
        keys = self._encode(new)
        windows = list({k for k in keys if k not in self.windows})
        if windows:
            self.windows.update(zip(windows, range(len(self.windows), len(self.windows) + len(windows))))
            self._learn(windows)
        self.words.update(zip(new, map(self.windows.get, keys)))
        return np.fromiter(map(self.words.get, words), np.int64, len(words))

    def _learn(self, windows: list[tuple]) -> None:
        """Aligns new windows, all of them at once: both sides of each spell the same bytes."""
        count_a, count_b = (np.array([len(w[side]) for w in windows], np.int64) for side in (0, 1))
        a, b = (np.fromiter(chain.from_iterable(w[side] for w in windows), np.int64) for side in (0, 1))
        ends_a, ends_b = np.cumsum(self.long_a[a]), np.cumsum(self.long_b[b])
        last_a, last_b = np.isin(ends_a, ends_b), np.isin(ends_b, ends_a)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        first_a, first_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        window_a = np.repeat(np.arange(len(windows)), count_a)

        written = np.zeros(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + first_b[group_a]] = 2 * a + last_a
        written[np.arange(len(b)) + (first_a + in_a)[group_b]] = 2 * (self.size_a + b) + last_b
        self.tokens.add(written, count_a + count_b)
        partners = in_b[group_a]
        self.pairs.add(np.repeat(a, partners) * len(self.bytes_b) + b[spans(first_b[group_a], partners)], np.bincount(window_a, partners, len(windows)).astype(np.int64))
        groups = np.bincount(window_a, last_a, len(windows)).astype(np.int64)
        self.sizes.add(np.stack([count_a, count_b, groups], axis=1).ravel(), np.full(len(windows), 3))

    def align(self, texts: list[str]) -> list[tuple]:
        """Per text: tokens in A and in B, groups, the groups as text, distinct linked pairs and how often each is linked."""
        if len(self.tokens.values) > KEPT_TOKENS:
            self._forget()
        cut = [_words(text) for text in texts]
        numbers, at, out = self._numbers(list(chain.from_iterable(cut))), 0, []
        for words in cut:
            held = numbers[at : at + len(words)]
            at += len(words)
            if not len(held) or not held.all():
                held = held[:0]
            n_a, n_b, groups = self.sizes.take(held)[0].reshape(-1, 3).sum(axis=0).tolist()
            written = self.written.take(pa.array(self.tokens.take(held)[0])).buffers()[2]
            out.append((n_a, n_b, groups, written.to_pybytes()[:-1].decode() if groups else "", *np.unique(self.pairs.take(held)[0], return_counts=True)))
        return out


def align(docs: DataFrame, tokenizer_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Aligns the tokens of whole texts in two vocabularies.

    ``tokenizer_file`` is a byte-level BPE tokenizer (``tokenizers`` JSON), ``piece_file`` a
    ``sentencepiece`` model. A space is put before each text, as the piece model does; special
    tokens are neither added nor recognised. Returns one row per document: the id, ``n_a`` and ``n_b``
    (tokens), ``n_groups``, ``groups`` (``a1,a2|b1;a3|b2``: ids in order, a group between semicolons),
    ``pairs`` (the distinct pairs of linked tokens, see ``pair_counts``) and ``times`` (how often each is
    linked). A text that is null or empty, or that a vocabulary can't spell exactly, has no tokens.
    """
    with open(os.path.expandvars(tokenizer_file), encoding="utf-8") as f:
        tokenizer = f.read()
    with open(os.path.expandvars(piece_file), "rb") as f:
        pieces = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizer, pieces)
        kinds = pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())
        for batch in batches:
            at = 0
            for texts in text_runs(batch.column(1)):
                found = zip(*aligner.align(texts.to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), *(pa.array(x, kind) for x, kind in zip(found, kinds))],
                    names=["id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])
                at += len(texts)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"id {kind}, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>").withColumnRenamed("id", id_col)


def pair_counts(aligned: DataFrame, piece_file: str) -> DataFrame:
    """How many documents link each pair of tokens: ``pair``, ``a``, ``b``, ``docs``, ``best``.

    ``best`` marks the pairs that no other pair of the same A token exceeds. An A token has at most
    as many pairs as B has pieces.
    """
    size = sentencepiece.SentencePieceProcessor(model_file=os.path.expandvars(piece_file)).get_piece_size()
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs"))
    counts = counts.select("pair", F.expr(f"pair div {size}").cast("int").alias("a"), (F.col("pair") % size).cast("int").alias("b"), "docs")
    return counts.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))


def link_support(aligned: DataFrame, counts: DataFrame, id_col: str = "doc_id", sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """How usual the links of each document are: ``n_links``, ``n_best`` and ``count_sum``.

    ``n_best`` counts the links whose pair is the most usual one of its A token, ``count_sum`` adds up the
    documents of all links' pairs. The ``sent_pairs`` most frequent pairs go to the workers, all
    others are joined by a shuffle. Documents without links have no row.
    """
    level = F.floor(F.log2("docs")).cast("int")
    held, lowest = 0, 64
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row["count"]
        if held > sent_pairs:
            break
        lowest = row["level"]
    counts = counts.select("pair", "docs", "best")
    common, rare = F.broadcast(counts.where(level >= lowest)), counts.where(level < lowest)
    links = aligned.select(id_col, F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        id_col, F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = [
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("docs")).alias("count_sum")]
    usual = links.join(common, "pair").groupBy(id_col).agg(*sums)
    others = links.join(common, "pair", "left_anti").join(rare, "pair").groupBy(id_col).agg(*sums)
    return usual.unionByName(others).groupBy(id_col).agg(*(F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")))
