"""One shard of a trigram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

The three levels hold the previous word, the words that followed it, and the words that preceded
each such bigram. A node's children are stored as their token ids offset by the last value of the
preceding node, which makes each level one monotonic sequence. A child is found by a successor
search from that offset.

Each order is smoothed towards the next lower one with a Dirichlet prior (MacKay and Peto, 1995)::

    P(w | h)    = (c(h w) + pair_prior * P(w)) / (c(h) + pair_prior)
    P(w | g h)  = (P(w | h) + c(g h w) / triple_prior) * triple_prior / (c(g h) + triple_prior)

The last factor depends only on the context, so it is applied one token early, where ``g h`` is the
current bigram. So is the backoff ``pair_prior / (c(h) + pair_prior)``, and the trie stores each
n-gram's gain over the backoff times ``P(w)``. Scoring a token then needs only the shard with its
bigram ``h w``. A bigram of two very frequent words spans several shards, each holding its full
count and a subset of the words ``g``.

Frequent words use the lexicon's token ids. A shard assigns subsequent ids to its other words, in
hash order, so every word has a distinct id however small the lexicon is.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from xxhash import xxh3_64_intdigest

from tallymill.llm.elias_fano import Buffer, EliasFano, PackedInts
from tallymill.llm.tasks import new_file, lengths_to_offsets
from tallymill.llm.words import Words

# Reserved token ids. END marks both the start and the end of a text. RARE is the placeholder for a
# word known only by its hash; it is never stored in a trie, and its count is 0.
END, RARE = 0, 1
# END is counted under the hash of the empty word, which no text contains.
END_HASH = xxh3_64_intdigest(b"")
# Log10 factors are quantized to integer multiples of this step, taking about ten bits each.
QUANTIZATION_STEP = 1 / 128


@dataclass(frozen=True)
class Settings:
    """Training corpus size, smoothing priors and number of shards."""

    tokens: int
    distinct: int
    pair_prior: float
    triple_prior: float
    shards: int

    @property
    def denominator(self) -> int:
        """The total unigram count after add-one smoothing, including the unknown word."""
        return self.tokens + self.distinct + 1


class Lexicon:
    """The vocabulary shared by all tasks, built from frequent word hashes, most frequent first."""

    def __init__(
        self, hashes: np.ndarray, counts: np.ndarray, settings: Settings
    ) -> None:
        self.settings = settings
        is_word = hashes != END_HASH
        self._hashes = hashes[is_word]
        self.counts = np.concatenate([[counts[~is_word].sum(), 0], counts[is_word]])

    def __len__(self) -> int:
        return len(self.counts)

    def tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's text index, its trigram, and the hashes of the rare words.

        The trigram rows are (previous, current, earlier). Token ids beyond the lexicon refer to the
        rare words, in the order of the returned hashes.
        """
        words = Words(pc.ascii_lower(texts))
        hashes = words.vocabulary_hashes().view(np.int64)
        token_ids = (
            pc.index_in(hashes, pa.array(self._hashes)).fill_null(RARE - 2).to_numpy()
            + 2
        )
        is_rare = token_ids == RARE
        token_ids[is_rare] = len(self) + np.arange(is_rare.sum())
        current = np.insert(
            token_ids[words.codes].astype(np.int64), np.cumsum(words.counts), END
        )
        previous = np.roll(current, 1)
        earlier = np.where(previous == END, END, np.roll(current, 2))
        text_indices = np.repeat(np.arange(len(texts)), words.counts + 1)
        return text_indices, np.stack([previous, current, earlier]), hashes[is_rare]

    def shard_of(self, trigrams: np.ndarray, rare_hashes: np.ndarray) -> np.ndarray:
        """Assign each trigram a shard by its bigram, salting hot bigrams with the earlier word."""
        shards = self.first_shard_of(trigrams, rare_hashes)
        fanouts = self.widths_of(trigrams)
        hot = np.flatnonzero(fanouts > 1)
        salts = np.append(np.arange(len(self)), rare_hashes)[trigrams[2, hot]]
        shards[hot] = (shards[hot] + salts % fanouts[hot]) % self.settings.shards
        return shards

    def widths_of(self, bigrams: np.ndarray) -> np.ndarray:
        """Return how many shards each bigram spans: enough to hold its rarer word's occurrences."""
        shards_per_word = self.counts * (
            self.settings.shards / max(self.settings.tokens, 1)
        )
        fanouts = (
            np.append(np.ceil(shards_per_word), 1)
            .clip(1, self.settings.shards)
            .astype(np.int32)
        )
        return fanouts.take(bigrams[:2], mode="clip").min(axis=0)

    def first_shard_of(
        self, trigrams: np.ndarray, rare_hashes: np.ndarray
    ) -> np.ndarray:
        """Return the first shard of each trigram's bigram.

        Bigrams of frequent words are range-partitioned by equal probability mass, which splits a
        hot context. Any other bigram is hash-partitioned by its last rare word, so one shard sees
        every occurrence of a rare word and has its full count.
        """
        num_shards = self.settings.shards
        probs = (self.counts + 1) / (self.counts + 1).sum()
        # A rare word has a zero-width range at the midpoint of its shard.
        starts = np.append(
            (np.cumsum(probs) - probs) * num_shards, rare_hashes % num_shards + 0.5
        )
        probs = np.append(probs, np.zeros(len(rare_hashes)))
        previous, current = trigrams[:2]
        position = starts[current]
        position = np.where(
            current < len(self), starts[previous] + probs[previous] * position, position
        )
        return np.minimum(position, num_shards - 1).astype(np.int64)


def distinct_trigrams(trigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams sorted by trie path, and each input's index among them."""
    vocab_size = int(trigrams.max(initial=0)) + 1
    bigram_keys = np.ravel_multi_index(trigrams[:2], (vocab_size, vocab_size))
    if vocab_size**3 > 2**63:
        # Three token ids would overflow one key, so use the bigram's rank, which preserves order.
        bigram_keys = np.unique(bigram_keys, return_inverse=True)[1]
    keys, inverse = np.unique(
        bigram_keys * vocab_size + trigrams[2], return_inverse=True
    )
    unique_indices = np.empty(len(keys), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return trigrams.take(unique_indices, axis=1), inverse


class Shard:
    """One partition of the trigrams, along with the rare words they contain."""

    def __init__(self, buffers: Sequence[Buffer], lexicon: Lexicon) -> None:
        self._lexicon = lexicon
        self._levels = [_Level(*buffers[start : start + 4]) for start in (0, 4, 8)]
        self._pair_logs, self._context_logs, self._triple_logs = map(
            PackedInts, buffers[12:15]
        )
        self._rare_words = np.frombuffer(buffers[15], "<i8")
        self._rare_counts = PackedInts(buffers[16])

    @staticmethod
    def write(
        folder_uri: str,
        shard_id: int,
        trigrams: tuple[np.ndarray, np.ndarray],
        rare_words: tuple[np.ndarray, np.ndarray],
        lexicon: Lexicon,
    ) -> int:
        """Write sorted trigrams and rare words, both with counts, and return the size in bytes.

        A rare word's count is required only if the word is part of a bigram.
        """
        settings, (paths, counts) = lexicon.settings, trigrams
        word_counts = np.append(lexicon.counts, rare_words[1])
        levels = (_, contexts), (context_idx, words), (bigram_idx, _) = _build_levels(
            paths
        )
        previous = contexts[context_idx]
        bigram_counts = np.bincount(bigram_idx, counts)
        pseudocounts = (
            settings.pair_prior * (word_counts[words] + 1) / settings.denominator
        )
        totals = word_counts[previous] + settings.pair_prior
        backoff_probs = pseudocounts / totals
        bigram_probs = (bigram_counts + pseudocounts) / totals
        context_factors = settings.triple_prior / (
            bigram_counts * (words != END) + settings.triple_prior
        )
        trigram_scores = (
            bigram_probs[bigram_idx]
            + counts * (previous[bigram_idx] != END) / settings.triple_prior
        )

        buffers = [buffer for level in levels for buffer in _Level.encode(*level)]
        for factors in (
            bigram_probs / backoff_probs,
            context_factors,
            trigram_scores / backoff_probs[bigram_idx],
        ):
            buffers.append(
                PackedInts.encode(np.rint(np.log10(factors) / QUANTIZATION_STEP))
            )
        buffers += [
            rare_words[0].astype("<i8").tobytes(),
            PackedInts.encode(rare_words[1]),
        ]
        batch = pa.record_batch({"buffer": pa.array(buffers, pa.large_binary())})
        with new_file(folder_uri, _file_name(shard_id)) as sink:
            with pa.ipc.new_file(sink, batch.schema) as writer:
                writer.write_batch(batch)
        return batch.nbytes

    @classmethod
    def open(cls, folder_uri: str, shard_id: int, lexicon: Lexicon) -> Shard:
        """Memory-map a local shard, or read it into memory from any other filesystem."""
        filesystem, path = fs.FileSystem.from_uri(
            f"{folder_uri}/{_file_name(shard_id)}"
        )
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        ) as source:
            buffers = pa.ipc.open_file(source).get_batch(0)["buffer"]
        return cls([memoryview(buffer.as_buffer()) for buffer in buffers], lexicon)

    def symbols_of(self, rare_hashes: np.ndarray) -> np.ndarray:
        """Return the shard-local token id for each hash, or ``RARE`` if it is not in this shard."""
        if not len(self._rare_words):
            return np.full(len(rare_hashes), RARE)
        idx = np.minimum(
            np.searchsorted(self._rare_words, rare_hashes), len(self._rare_words) - 1
        )
        return np.where(
            self._rare_words[idx] == rare_hashes, len(self._lexicon) + idx, RARE
        )

    def counts_of(self, token_ids: np.ndarray) -> np.ndarray:
        """Return each word's training count. Each word must end a bigram routed to this shard."""
        is_rare = token_ids >= len(self._lexicon)
        counts = self._lexicon.counts[np.where(is_rare, RARE, token_ids)]
        counts[is_rare] = self._rare_counts[token_ids[is_rare] - len(self._lexicon)]
        return counts

    def gains(self, trigrams: np.ndarray) -> np.ndarray:
        """Return each token's additive adjustment to its text's unigram log10 probability."""
        prior = self._lexicon.settings.pair_prior
        paths, inverse = distinct_trigrams(trigrams)
        (root, contexts), (context_idx, words), (bigram_idx, earlier) = _build_levels(
            paths
        )
        bigram_nodes = self._levels[1].find(
            self._levels[0].find(root, contexts)[context_idx], words
        )
        trigram_nodes = self._levels[2].find(bigram_nodes[bigram_idx], earlier)

        backoff = np.log10(prior / (self.counts_of(words) + prior))
        bigram_logs = _fill_stored_logs(
            self._pair_logs, bigram_nodes, np.zeros(len(bigram_nodes))
        )
        context_logs = (
            _fill_stored_logs(
                self._context_logs, bigram_nodes, np.zeros(len(bigram_nodes))
            )
            + backoff
        )
        trigram_logs = _fill_stored_logs(
            self._triple_logs, trigram_nodes, bigram_logs[bigram_idx]
        )
        return (trigram_logs + context_logs[bigram_idx])[inverse]


class _Level:
    """One trie level, holding the children of all nodes in the level above."""

    def __init__(self, *buffers: Buffer) -> None:
        self._pointers = EliasFano(*buffers[:2])
        self._values = EliasFano(*buffers[2:])

    @staticmethod
    def encode(parents: np.ndarray, token_ids: np.ndarray) -> tuple[bytes, ...]:
        is_first = np.diff(parents, prepend=-1) > 0
        values = lengths_to_offsets(
            np.where(is_first, token_ids + 1, np.diff(token_ids, prepend=0))
        )
        pointers = lengths_to_offsets(np.bincount(parents, minlength=1))
        return *EliasFano.encode(pointers), *EliasFano.encode(values)

    def find(self, parents: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
        """Look up each parent's child by token id. -1 marks a missing node in input and output."""
        nodes = np.full(len(parents), -1)
        valid = np.flatnonzero(parents >= 0)
        begin = self._pointers[parents[valid]]
        end = self._pointers[parents[valid] + 1]
        position, is_equal = self._values.successor(
            self._values[begin] + token_ids[valid] + 1
        )
        nodes[valid] = np.where(is_equal & (position <= end), position - 1, -1)
        return nodes


def _build_levels(paths: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each trie level as (parent indices, token ids), given sorted distinct trigrams."""
    levels = []
    for depth in (2, 1):
        is_first = np.diff(paths[:depth], prepend=-1).any(axis=0)
        levels.append((np.cumsum(is_first) - 1, paths[depth]))
        paths = paths[:depth].compress(is_first, axis=1)
    return [(np.zeros_like(paths[0]), paths[0]), *levels[::-1]]


def _fill_stored_logs(
    stored: PackedInts, nodes: np.ndarray, logs: np.ndarray
) -> np.ndarray:
    """Overwrite ``logs`` in place with the dequantized stored values wherever a node exists."""
    logs[nodes >= 0] = stored[nodes[nodes >= 0]] * QUANTIZATION_STEP
    return logs


def _file_name(shard_id: int) -> str:
    return f"shard-{shard_id:06d}.arrow"
