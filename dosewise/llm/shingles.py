"""Word shingles of whole texts as 64-bit hashes, computed with numpy over Arrow buffers.

Words are maximal runs of bytes other than ASCII white space (``[\\x20\\x09-\\x0D]``), with
``A-Z`` lower-cased. Every byte, word and shingle is hashed by array operations over many
texts at once; a text is never cut, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
CHUNK_BYTES = 1 << 20  # bytes hashed at once; bounds the working arrays, not the texts

_rng = np.random.default_rng(20210104)
BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=U64)
_FOLDED_CODE = BYTE_CODE.copy()
_FOLDED_CODE[65:91] = BYTE_CODE[97:123]  # A-Z hash like a-z
_BASE = U64(0x9E3779B97F4A7C15)
_INVERSE = U64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PLACE = _rng.integers(1, 2**63, 64, dtype=U64) | U64(1)
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[32, 9, 10, 11, 12, 13]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole word (a multiply-xorshift finaliser)."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, end to end, and each text's offsets; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return held, at - at[0]


def text_runs(texts: pa.Array, size: int = 1_000_000) -> Iterator[pa.Array]:
    """A text column in runs of rows of about ``size`` bytes; null comes as empty, a longer text ends its run."""
    texts = texts.fill_null("")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    run = (np.cumsum(sizes) - sizes) // size
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(texts)]
    for low, high in zip(cuts, cuts[1:]):
        yield texts.slice(low, high - low)


class SpanHashes:
    """Hashes of any spans of some bytes: polynomials in the bytes, read off one running sum."""

    def __init__(self, data: np.ndarray, codes: np.ndarray):
        power = np.cumprod(np.full(len(data), _BASE, dtype=U64), dtype=U64)
        self.total = np.zeros(len(data) + 1, dtype=U64)
        np.cumsum(codes[data] * power, out=self.total[1:])
        self.inverse = np.cumprod(np.full(len(data), _INVERSE, dtype=U64), dtype=U64)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.total[ends] - self.total[starts]) * self.inverse[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word (one more at the end)."""
    hashes, firsts = [], [np.zeros(0, np.int64)]
    low = 0
    edges = offsets[1:-1][offsets[1:-1] < len(data)]
    while low < len(data):
        high = min(len(data), low + CHUNK_BYTES)
        while high < len(data):  # end the chunk behind a separator, so that no word is cut
            gaps = np.flatnonzero(_SEPARATOR[data[low:high]])
            if len(gaps):
                high = low + int(gaps[-1]) + 1
                break
            high = min(len(data), high + CHUNK_BYTES)
        piece = data[low:high]
        inside = ~_SEPARATOR[piece]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cuts = edges[np.searchsorted(edges, low) : np.searchsorted(edges, high)] - low
        begins[cuts] |= inside[cuts]  # a text's end ends its last word
        starts = np.flatnonzero(begins)
        stops = ~inside
        stops[cuts] = True
        stop_at = np.append(np.flatnonzero(stops), len(piece))
        ends = stop_at[np.searchsorted(stop_at, starts, side="right")]
        hashes.append(SpanHashes(piece, _FOLDED_CODE).of(starts, ends))
        firsts.append(starts + low)
        low = high
    first_word = np.searchsorted(np.concatenate(firsts), offsets)
    return (np.concatenate(hashes) if hashes else np.zeros(0, U64)), first_word


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text, in order.

    A text with fewer than ``size`` words has its whole word sequence as one shingle; a
    null text or one without words has an empty set.
    """
    words, first = word_hashes(*text_bytes(texts))
    for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
        held = words[low:high]
        width = min(size, len(held))
        if not width:
            yield held
            continue
        total = np.full(len(held) - width + 1, width, dtype=U64)
        for j in range(width):
            total += held[j : len(held) - width + 1 + j] * _PLACE[j]
        total = np.sort(mixed(total))
        keep = np.ones(len(total), dtype=bool)
        keep[1:] = total[1:] != total[:-1]
        yield total[keep]
