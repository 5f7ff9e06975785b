"""Toxicity: disguised words are restored by a noisy-channel decoder, then learned terms are looked up."""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosewise.llm.shingles import text_runs

TRAINING_ROWS = 20_000  # labelled documents that terms are learned from, at most
LEAST_DOCS = 5  # toxic documents that a term must explain
COMMON = 0.02  # a term in this share of toxic documents is taken in any case
LEAST_SHARE = 0.95  # share of toxic ones among the documents with a term
PREFIX_LENGTHS = (4, 5)
CACHED_LENGTH = 100  # longer disguises rarely come back, so they are restored anew
CACHED_WORDS = 200_000  # restored words that a Python worker remembers
SLOTS = (1 << 19) - 1  # answers of the character model that it remembers; a prime, so that keys spread

# Letters that digits and signs stand for in disguised words.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e",
}
_WORD = re.compile(r"[^\W\d_]+")
_DOUBLED = re.compile(r"([^\W\d_])\1")
_SPACED = re.compile(r"(?<![^\W_])(?:[^\W_]|[@$!|€])(?:[ ._*-](?:[^\W_]|[@$!|€])){2,}(?![^\W_])")
_GAPS = " ._*-'"
ORDER = 5  # letters in the longest n-grams, borders between words included
_BITS = 12  # of each letter in an n-gram's key
_LETTER = (1 << _BITS) - 1
_STATE = (1 << _BITS * (ORDER - 1)) - 1
_SHORTER = math.log(0.4)  # for each letter that the model has to leave out of what came before
_UNSEEN = -14.0
# Log-probabilities of the channel: dropping a letter of a pair, one of a longer run, and a digit or sign.
_DROP_PAIRED, _DROP_REPEAT, _DROP_OTHER = -6.0, -1.0, -9.0


def _code(letter: str) -> int:
    """A letter's number in keys; everything else is a border, 0. Rare scripts share numbers."""
    return ord(letter) % _LETTER + 1 if letter.isalpha() else 0


@lru_cache(1)
def _codes() -> np.ndarray:
    return np.fromiter((_code(chr(c)) for c in range(0x110000)), np.int16, 0x110000)


def count_ngrams(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of all letter n-grams of the greatest length; borders in a row count as one."""
    joined = " ".join(["", *(text or "" for text in texts), " "]).lower()
    codes = _codes()[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)]
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
    codes = np.append(codes, np.zeros(ORDER - 1, np.int16))
    keys = np.zeros(len(codes) - ORDER + 1, np.int64)
    for i in range(ORDER):
        keys = keys << _BITS | codes[i : i + len(keys)]
    return np.unique(keys, return_counts=True)


class CharacterModel:
    """Log-probabilities of a letter after those before it, by the longest n-gram that was seen."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.tables = []  # from single letters to the longest n-grams
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        while len(self.tables) < ORDER:
            shorter, first = np.unique(keys >> _BITS, return_index=True)
            sums = np.add.reduceat(counts, first) if len(counts) else counts
            before = np.repeat(sums, np.diff(np.append(first, len(keys))))
            self.tables.insert(0, (keys, np.log(counts / before).astype(np.float32)))
            keys, counts = shorter, sums
        self._forget()

    def __getstate__(self):
        return self.tables

    def __setstate__(self, tables):
        self.tables = tables
        self._forget()

    def _forget(self) -> None:
        """Empties the memory of answers: 16 bytes for each slot, which holds the latest key that falls in it."""
        self.asked, self.answers = array("q", [-1]) * SLOTS, array("d", [0.0]) * SLOTS

    def after(self, key: int) -> float:
        """Of the last letter in a key, given the others."""
        slot = key % SLOTS
        if self.asked[slot] != key:
            self.asked[slot], self.answers[slot] = key, self._after(key)
        return self.answers[slot]

    def _after(self, key: int) -> float:
        for left_out in range(ORDER):
            keys, scores = self.tables[ORDER - 1 - left_out]
            wanted = key & ((1 << _BITS * (ORDER - left_out)) - 1)
            at = keys.searchsorted(wanted)
            if at < len(keys) and keys[at] == wanted:
                return float(scores[at]) + left_out * _SHORTER
        return _UNSEEN


def character_model(docs: DataFrame, text_col: str = "text") -> CharacterModel:
    """Learns from the whole texts of all documents; n-grams are counted on the executors."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_runs(batch.column(0)):
                keys, n = count_ngrams(texts.to_pylist())
                yield pa.RecordBatch.from_pydict({"key": keys, "n": n})

    found = docs.select(text_col).mapInArrow(counts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    return CharacterModel(found.column("key").to_numpy(), found.column("n").to_numpy())


class Decoder:
    """Restores disguised words: the likeliest letters behind digits, signs, gaps and repeats."""

    def __init__(self, model: CharacterModel, name: str = ""):
        self.model, self.name = model, name or uuid4().hex
        self.restored: dict[str, str] = {}

    def __reduce__(self):
        return _loaded, (self.model, self.name)

    def restore(self, written: str) -> str:
        """The likeliest text behind a disguise; those that come back are searched for once."""
        text = self.restored.get(written)
        if text is None:
            text = self._restore(written)
            if len(written) <= CACHED_LENGTH:
                if len(self.restored) >= CACHED_WORDS:
                    self.restored.clear()
                self.restored[written] = written if text == written else text  # one string instead of two equal ones
        return text

    def _restore(self, written: str) -> str:
        """Viterbi search over the lattice of letters that each character may stand for.

        A gap is nothing or a border between words. Texts are chains of letters, each linked to
        the one before, so that the time is linear in the length.
        """
        after = self.model.after
        states = {0: (0.0, None)}  # by the last letters
        for char, run in groupby(written):
            size = len(list(run))
            for place in range(size):
                if char in _GAPS:
                    options = [("", 0, 0.0), (" ", 0, 0.0)]
                else:
                    options = [(letter, _code(letter), 0.0) for letter in STANDS_FOR.get(char, char if char.isalpha() else "")]
                    if place:
                        options.append(("", 0, _DROP_REPEAT if size > 2 else _DROP_PAIRED))
                    elif not char.isalpha():
                        options.append(("", 0, _DROP_OTHER))
                no_choice = len(states) == len(options) == 1  # so there is nothing to compare
                reached: dict[int, tuple[float, tuple | None]] = {}
                for before, (score, text) in states.items():
                    for letter, code, cost in options:
                        state, total = before, score + cost
                        if code or letter and before & _LETTER:  # a border after a border adds nothing
                            key = before << _BITS | code
                            state, total = key & _STATE, total if no_choice else total + after(key)
                        if state not in reached or total > reached[state][0]:
                            reached[state] = total, (text, letter) if letter else text
                states = reached
        text = max(((score + after(before << _BITS), text) for before, (score, text) in states.items()), key=lambda end: end[0])[1]
        letters = []
        while text:
            text, letter = text
            letters.append(letter)
        return "".join(reversed(letters))

    def words(self, text: str) -> set[str]:
        """The words of a whole text in lower case, with restored ones added."""
        text = text.lower()
        words = set(_WORD.findall(text))
        disguised = {word for word in words if _DOUBLED.search(word)}
        for word in set(text.split()):
            if not word.isalpha():
                word = word.strip(".,;:?\"')[]").rstrip("!#$%&*|")
                if len(word) > 2 and not word.isalpha() and not word.isdigit():
                    disguised.add(word)
        disguised.update(found[0] for found in _SPACED.finditer(text))
        for word in disguised:
            words.update(self.restore(word).split())
        return words


_LOADED: dict[str, Decoder] = {}


def _loaded(model: CharacterModel, name: str) -> Decoder:
    """The decoder that earlier tasks of this process used, with the words it has restored, or a new one."""
    if name not in _LOADED:
        _LOADED.clear()
        _LOADED[name] = Decoder(model, name)
    return _LOADED[name]


def _terms(words: set[str]) -> set[str]:
    """Words, and the beginnings of longer ones (marked with a hyphen)."""
    return words.union(word[:n] + "-" for n in PREFIX_LENGTHS for word in words if len(word) > n)


@dataclass
class Lexicon:
    """Terms with the share of toxic documents among those that hold them, and the share among the others."""

    terms: dict[str, float]
    base: float

    def score(self, words: set[str]) -> float:
        clean = 1 - self.base
        for term in self.terms.keys() & _terms(words):
            clean *= 1 - self.terms[term]
        return 1 - clean


def choose_terms(counts: dict[str, tuple[int, int]], toxic_docs: list[set[str]], n_clean: int) -> Lexicon:
    """Picks the terms of many toxic documents, then those that explain most of the others.

    Near copies of a toxic document share all its rare words, which would look toxic too. They
    are passed over, as the document is explained by then.
    """
    weight = lambda term: (counts[term][0] + 0.5) / (sum(counts[term]) + 1)
    chosen = {term: weight(term) for term in counts if counts[term][0] >= max(LEAST_DOCS, COMMON * len(toxic_docs))}
    left = [held for held in toxic_docs if not held & chosen.keys()]
    while True:
        most = Counter(term for held in left for term in held)
        best = max(most, key=lambda term: (most[term], -counts[term][1], len(term), term), default=None)
        if best is None or most[best] < LEAST_DOCS:
            break
        chosen[best] = weight(best)
        left = [held for held in left if best not in held]
    return Lexicon(chosen, (len(left) + 0.5) / (len(left) + n_clean + 1))


def train(
    docs: DataFrame, labels: DataFrame, decoder: Decoder, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "toxic", max_rows: int = TRAINING_ROWS,
) -> Lexicon:
    """Learns toxic terms from labelled documents (1 toxic, 0 clean; null labels are left out).

    If there are more than ``max_rows`` labels, an even sample by a hash of the id is used. Exact
    copies count once. Terms are counted on the executors; only those that mark toxic documents reach the driver.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    parts = 1_000_000
    share = int(parts * min(1.0, max_rows / max(1, known.count())))
    sample = known.where(F.pmod(F.xxhash64("_id"), F.lit(parts)) < share)
    rows = docs.join(F.broadcast(sample), docs[id_col] == sample["_id"]).select(docs[text_col].alias("text"), sample["_label"]).distinct()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                (toxic if label == 1 else clean).update(_terms(decoder.words(text or "")))
        terms = list(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_pydict({
            "term": pa.array(terms, pa.string()), "toxic": pa.array([toxic[t] for t in terms], pa.int64()), "clean": pa.array([clean[t] for t in terms], pa.int64())})

    sums = rows.mapInArrow(counted, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    marks = sums.where((F.col("toxic") >= LEAST_DOCS) & (F.col("toxic") >= LEAST_SHARE * (F.col("toxic") + F.col("clean"))))
    counts = {r["term"]: (r["toxic"], r["clean"]) for r in marks.collect()}

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list(counts.keys() & _terms(decoder.words(text or ""))) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_pydict({"terms": pa.array(found, pa.list_(pa.string()))})

    toxic_docs = rows.where(F.col("_label") == 1).select("text").mapInArrow(held, "terms array<string>").collect()
    return choose_terms(counts, [set(r["terms"]) for r in toxic_docs], sample.where(F.col("_label") != 1).count())


def score(docs: DataFrame, decoder: Decoder, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores whole texts: the id and ``score``, the probability of being toxic given the terms found.

    A null text counts as empty and gets the score of a text without toxic terms.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [lexicon.score(decoder.words(text)) for texts in text_runs(batch.column(1)) for text in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=[id_col, "score"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, score double")
