"""Pre-tokenization for byte-level BPE. Merges never cross chunk boundaries."""

from __future__ import annotations

import sys
from collections.abc import Collection
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex


class Chunker:
    """Splits text on special tokens and between runs of letters, digits and other characters.

    Character classes depend on the Unicode version. The ``regex`` module may recognize newer
    letters and digits that ``tokenizers``, which defines the vocabulary format, treats as other
    characters. Excluding them halves throughput, so it is only done for texts that contain one.
    """

    def __init__(self, special_tokens: Collection[str]) -> None:
        self._special = frozenset(special_tokens)
        special_pattern = "|".join(
            map(regex.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._at_special = regex.compile(
            f"({special_pattern})" if special_pattern else "(?!)"
        )
        self._newer = unsupported = _unsupported_char_class()
        self._usual = _chunk_pattern(r"\p{L}", r"\p{N}")
        self._wary = _chunk_pattern(
            rf"[\p{{L}}--{unsupported}]", rf"[\p{{N}}--{unsupported}]"
        )

    def cut(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into chunks that concatenate back to the original."""
        has_unsupported = pc.match_substring_regex(texts, self._newer).to_pylist()
        return pa.array(
            map(self._chunks_of, texts.to_pylist(), has_unsupported),
            pa.list_(pa.string()),
        )

    def _chunks_of(self, text: str, has_unsupported: bool) -> list[str]:
        pattern = self._wary if has_unsupported else self._usual
        chunks = []
        for part in self._at_special.split(text):
            chunks += [part] if part in self._special else pattern.findall(part)
        return chunks


def _chunk_pattern(letter_class: str, digit_class: str) -> regex.Pattern:
    run_pattern = (
        rf" ?{letter_class}+| ?{digit_class}+| ?[^\s{letter_class}{digit_class}]+"
    )
    return regex.compile(
        rf"'s|'t|'re|'ve|'m|'ll|'d|{run_pattern}|\s+(?!\S)|\s+", regex.VERSION1
    )


@cache
def _unsupported_char_class() -> str:
    """Return a character class of the letters and digits that ``tokenizers`` does not recognize."""
    # Import lazily: executors receive the compiled patterns and do not need to load tokenizers.
    from tokenizers import Regex, normalizers

    alnum = r"[\p{L}\p{N}]+"
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    unsupported = normalizers.Replace(Regex(alnum), "").normalize_str(
        "".join(regex.findall(alnum, all_chars))
    )
    # Append the last code point, a permanent noncharacter, so the class is never empty.
    code_points = np.array([*map(ord, unsupported), sys.maxunicode])
    ranges = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(f"{chr(span[0])}-{chr(span[-1])}" for span in ranges) + "]"
