"""Cutting texts where a byte-level BPE tokenizer never merges."""

from __future__ import annotations

import re

import regex

# The split pattern of the tokenizer: BPE runs inside each match separately.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_SPACES = re.compile(r"\s\s|^\s|\s$|\0")


def units(text: str) -> list[str]:
    """Consecutive pieces of a text whose tokens don't depend on their neighbours.

    A single space before a word always starts a new match of the split pattern, so texts
    are cut there, which is many times faster than matching. A text with other runs of
    white space is cut into the matches themselves. Joined, the pieces give the text.
    """
    if _SPACES.search(text):
        return SPLIT.findall(text)
    return text.replace(" ", "\0 ").split("\0") if text else []
