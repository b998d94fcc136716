"""Exact BPE encoding without replaying merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding the pair's concatenated text yields the same pair. At each position, the
encoder picks the longest token compatible with the previous one and backtracks if there is none.
Dead-end positions are never revisited, so it runs in linear time (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023; van Antwerpen and Neubeck, 2024).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import chain
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.tasks import lengths_to_offsets

_NONE = -1
# A full compatibility table would have billions of entries, so use a fixed cache of prime size.
_PAIR_CACHE_SIZE = 1_048_573
# Chunks are searched in lockstep, so longer ones are encoded separately to avoid stragglers.
_LONG_CHUNK_BYTES = 100


class BacktrackingEncoder:
    """BPE encoder built from ``token_bytes`` and rank-ordered ``merges`` (left, right, result)."""

    def __init__(
        self, token_bytes: Sequence[bytes], merges: Sequence[tuple[int, int, int]]
    ) -> None:
        self._lengths = np.array(list(map(len, token_bytes)))
        self._pair_ranks = {merge[:2]: rank for rank, merge in enumerate(merges)}
        self._known_pairs = np.full(_PAIR_CACHE_SIZE, _NONE)
        # Map each reachable token to its merge (rank, left, right). Single bytes rank first.
        self._origins = dict.fromkeys(
            np.flatnonzero(self._lengths == 1).tolist(), (-1, 0, 0)
        )
        for rank, (left, right, token) in enumerate(merges):
            parts_reachable = left in self._origins and right in self._origins
            if parts_reachable and self._stay_apart(left, right, until=rank):
                self._origins.setdefault(token, (rank, left, right))

        # One- and two-byte tokens match almost everywhere, so use a lookup table for them. The
        # automaton reports longer tokens by end offset, so scan in reverse to get start offsets.
        vocab = {token_bytes[token]: token for token in self._origins}
        self._short_tokens = np.full((256, 256), _NONE, np.int32)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._shorter = np.full(len(token_bytes), _NONE)
        for text, token in vocab.items():
            if len(text) <= 2:
                self._short_tokens[tuple(text)] = token
            else:
                self._automaton.add_word(_decode_reversed(text), token)
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._shorter[token] = next(
                (vocab[p] for p in prefixes if p in vocab), _NONE
            )
        self._automaton.make_automaton()

    def encode(self, chunks: pa.StringArray) -> pa.ListArray:
        """Encode each chunk as a list of token ids."""
        bounds = lengths_to_offsets(pc.binary_length(chunks).to_numpy())
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(chunks)], chunks), "")
        longest = self._longest_matches(joined[0].as_py().encode())

        starts, ends = bounds[:-1], bounds[1:]
        is_long = ends - starts > _LONG_CHUNK_BYTES
        token_by_end = self._search_together(longest, starts[~is_long], ends[~is_long])
        for start, end in zip(starts[is_long], ends[is_long]):
            tokens = self._search_alone(longest[start:end].tolist())
            token_by_end[start + np.cumsum(self._lengths[tokens])] = tokens
        is_end = token_by_end != _NONE
        offsets = np.cumsum(is_end, dtype=np.int32)[bounds]
        return pa.ListArray.from_arrays(offsets, token_by_end[is_end])

    def _longest_matches(self, data: bytes) -> np.ndarray:
        """Return the longest token starting at each byte offset, followed by a sentinel."""
        codes = np.frombuffer(data + b"\0", np.uint8)
        longest = np.append(self._short_tokens[codes[:-1], codes[1:]], np.int32(0))
        if len(self._automaton):
            matches = chain.from_iterable(self._automaton.iter(_decode_reversed(data)))
            reverse_offsets, tokens = np.fromiter(matches, np.int32).reshape(-1, 2).T
            is_longest = np.diff(reverse_offsets, prepend=-1) > 0
            longest[len(data) - 1 - reverse_offsets[is_longest]] = tokens[is_longest]
        if (longest == _NONE).any():
            raise ValueError("The vocabulary lacks a byte of the text")
        return longest

    def _search_alone(self, longest: list[int]) -> list[int]:
        """Encode a single chunk by backtracking, given the longest match at each position."""
        length_of = self._lengths.item
        is_compatible = cache(self._stay_apart)
        end = len(longest)
        tokens = []
        dead_ends = set()
        pos = 0
        token = longest[0]
        while pos < end:
            next_pos = pos + length_of(token)
            is_valid = next_pos <= end and next_pos not in dead_ends
            if is_valid and (not tokens or is_compatible(tokens[-1], token)):
                tokens.append(token)
                pos, token = next_pos, longest[next_pos % end]
            elif (token := self._shorter.item(token)) == _NONE:
                dead_ends.add(pos)
                token = tokens.pop()
                pos -= length_of(token)
        return tokens

    def _search_together(
        self, longest: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Run a vectorized search over chunks. Return the token ending at each offset, if any."""
        token_by_end = np.full(len(longest), _NONE, np.int32)
        is_dead_end = np.zeros(len(longest), bool)
        pos, token = start, longest[start]
        while len(pos):
            token_end = pos + self._lengths[token]
            next_pos = np.minimum(token_end, end)
            is_valid = (token_end <= end) & ~is_dead_end[next_pos]
            to_check = np.flatnonzero(is_valid & (pos > start))
            is_valid[to_check] = self._compatible(
                token_by_end[pos[to_check]], token[to_check]
            )

            token_by_end[next_pos[is_valid]] = token[is_valid]
            pos = np.where(is_valid, next_pos, pos)
            token = np.where(is_valid, longest[next_pos], self._shorter[token])

            if len(to_backtrack := np.flatnonzero(token == _NONE)):
                dead_ends = pos[to_backtrack]
                token[to_backtrack] = token_by_end[dead_ends]
                token_by_end[dead_ends], is_dead_end[dead_ends] = _NONE, True
                pos[to_backtrack] -= self._lengths[token[to_backtrack]]
            active = np.flatnonzero(pos < end)
            start = start[active]
            end = end[active]
            pos = pos[active]
            token = token[active]
        return token_by_end

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check pair compatibility. Each cache entry packs a pair with its result in the low bit."""
        pairs = left.astype(np.int64) * len(self._lengths) + right
        entries = self._known_pairs[pairs % _PAIR_CACHE_SIZE]
        if len(cache_misses := np.flatnonzero(entries >> 1 != pairs)):
            keys, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            results = [
                self._stay_apart(*divmod(key, len(self._lengths)))
                for key in keys.tolist()
            ]
            self._known_pairs[keys % _PAIR_CACHE_SIZE] = new_entries = (
                2 * keys + results
            )
            entries[cache_misses] = new_entries[inverse]
        return entries & 1 == 1

    def _stay_apart(self, left: int, right: int, until: float = inf) -> bool:
        """Return whether no merge ranked below ``until`` crosses the boundary between two tokens.

        Undoes their merges in reverse order to visit every pair of subtokens that was adjacent at
        the boundary. When two merges have the same rank, the left one is applied first.
        """
        while self._pair_ranks.get((left, right), inf) >= until:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                left, until = left_suffix, left_rank
            elif right_rank >= 0:
                right, until = right_prefix, right_rank + 1
            else:
                return True
        return False


def _decode_reversed(data: bytes) -> str:
    """Reverse the bytes and decode them as Latin-1 for the Aho-Corasick automaton."""
    return data[::-1].decode("latin-1")
