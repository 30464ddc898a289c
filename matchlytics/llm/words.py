"""Vectorized splitting of texts into lowercase words."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from matchlytics.llm.arrays import sizes_to_offsets

LETTERS = r"[\p{L}\p{M}]"
LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as ranges in one array of lowercase code points.

    Non-word characters are 0 in ``codes``. The words of text ``i`` are those from
    ``offsets[i]`` up to, but not including, ``offsets[i + 1]``.
    """

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: str) -> "Words":
        """Split texts into maximal runs of the regex class ``alphabet``. Texts must be non-null."""
        strings = texts.to_pylist()
        joined = " ".join(["", *strings, ""]).encode("utf-32-le")
        codes = _build_case_folding_table(alphabet).take(np.frombuffer(joined, "<u4"))
        is_word_char = codes != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        text_starts = sizes_to_offsets(
            np.fromiter(map(len, strings), np.int64, len(strings)) + 1
        )
        return cls(
            codes,
            boundaries[::2],
            boundaries[1::2],
            np.searchsorted(boundaries[::2], text_starts),
        )


@cache
def _build_case_folding_table(alphabet: str) -> np.ndarray:
    """Build a lookup table mapping code points in the alphabet to lowercase, and others to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.zeros(len(code_points), np.uint32)
    for match in regex.finditer(f"{alphabet}+", characters):
        table[match.start() : match.end()] = code_points[match.start() : match.end()]
    for upper_char in regex.findall(r"[\p{Lu}\p{Lt}]", characters):
        table[ord(upper_char)] = ord(upper_char.lower()[0])
    return table
