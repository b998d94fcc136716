"""Word tokenization and hashing. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count
from xxhash import xxh3_64_intdigest

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("bigint")


class Words:
    """Dictionary-encoded words for a batch of texts, in their original order.

    ``codes`` holds each word's index in ``vocabulary``, and ``owners`` the index of its source
    text. ``counts`` holds the word count of each text.
    """

    def __init__(self, texts: pa.Array) -> None:
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.owners: np.ndarray = pc.list_parent_indices(token_lists).to_numpy()[
            is_word
        ]
        self.counts: np.ndarray = np.bincount(self.owners, minlength=len(texts))

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, deterministic across tasks."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.cumsum(self.counts)[self.owners] - np.arange(len(self.owners))

    def window_hashes(self, word_hashes: np.ndarray, width: int) -> np.ndarray:
        """Hash the ``width``-word window starting at each word, truncated at its text's end."""
        remaining, hashes = self.remaining(), word_hashes
        for offset in range(1, width):
            extended_hashes = mix64(hashes) + np.roll(word_hashes, -offset)
            hashes = np.where(remaining > offset, extended_hashes, hashes)
        return mix64(hashes)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.bincount(self.owners, values, len(self.counts)).astype(np.int64)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct ``width``-word shingle hashes of each ASCII-lowercased text.

    A text with fewer than ``width`` words forms a single shingle; a text with no words has none.
    """
    words = Words(pc.ascii_lower(texts))
    hashes = words.window_hashes(words.vocabulary_hashes()[words.codes], width)
    hash_sets = []
    for text_hashes in np.split(hashes, np.cumsum(words.counts)[:-1]):
        shingles = np.sort(text_hashes[: max(len(text_hashes) - width + 1, 1)])
        hash_sets.append(
            np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )
    return hash_sets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
