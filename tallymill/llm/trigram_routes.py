"""Route trigrams from blocks of texts to their shards, and route the partial sums back.

A block sends one message per shard. With very many shards those messages would be tiny, so it sends
one per shard group instead. A relay unpacks a group's messages from many blocks and repartitions
them by shard. To the shards, the relay acts as a single block holding all of its senders' texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from tallymill.llm.ngram_trie import RARE, Lexicon
from tallymill.llm.parcels import batch_records, pack_by_shard, pack, unpack

# A block's trigram counts for a shard, and the hashes of the rare words replaced by placeholders.
COUNTS_SCHEMA = pa.schema(
    {"shard": pa.int64(), "trigrams": pa.binary(), "rare": pa.binary()}
)
# A block's requests to a shard, or the sums for its texts. The block's own state uses shard -1.
REQUESTS_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "block": pa.int64(),
        "trigrams": pa.binary(),
        "rare": pa.binary(),
        "sums": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "senders": pa.binary(),
    }
)
# Metrics summed per text. The gain is the amount the trigrams add to its base score.
SUM_COLUMNS = ("n_tokens", "n_known", "base_score", "gain")

Batches = Iterator[pa.RecordBatch]


def build_messages(
    trigrams: np.ndarray,
    rare: np.ndarray,
    values: np.ndarray,
    lexicon: Lexicon,
    group_size: int = 1,
) -> list[dict]:
    """Pack trigrams and their values into one message per group of ``group_size`` shards.

    Rare words are replaced with the ``RARE`` placeholder and sent alongside as hashes.
    """
    shards = lexicon.shard_of(trigrams, rare) // group_size
    is_rare = trigrams >= len(lexicon)
    trigrams_by_shard = pack_by_shard(
        shards, *np.where(is_rare, RARE, trigrams), values
    )
    rare_idx = np.flatnonzero(is_rare)
    rare_by_shard = pack_by_shard(
        shards[rare_idx % len(shards)], rare[trigrams.take(rare_idx) - len(lexicon)]
    )
    return [
        {"shard": shard, "trigrams": packed, "rare": rare_by_shard.get(shard)}
        for shard, packed in trigrams_by_shard.items()
    ]


def iter_messages(batches: Batches) -> Iterator[dict]:
    """Iterate over the messages in a task's input batches."""
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def unpack_messages(messages: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the messages' concatenated arrays, rare-word hashes (row-major) and end offsets."""
    arrays = [unpack(message["trigrams"], 4) for message in messages]
    hashes = []
    for message, rows in zip(messages, arrays):
        rare_counts = [np.count_nonzero(row == RARE) for row in rows[:2]]
        hashes.append(np.split(unpack(message["rare"], 1)[0], np.cumsum(rare_counts)))
    end_offsets = np.cumsum([rows.shape[1] for rows in arrays])
    return np.hstack(arrays), np.concatenate(list(chain(*zip(*hashes)))), end_offsets


def sum_responses(replies: pa.Table, n_texts: int) -> list[np.ndarray]:
    """Sum each metric per text, adding in shard order so that results are deterministic."""
    packed = replies.sort_by("shard")["sums"].to_pylist()
    text_ids, *columns = np.hstack(
        [unpack(sums, len(SUM_COLUMNS) + 1) for sums in packed]
    )
    return [
        np.bincount(text_ids, column.view(np.float64), n_texts) for column in columns
    ]


def route_counts_to_shards(batches: Batches, lexicon: Lexicon) -> Batches:
    """Split the counts sent to shard groups into per-shard messages."""
    for messages in batch_records(iter_messages(batches)):
        rows, rare, _ = _unpack_with_rare_symbols(messages, lexicon)
        yield pa.RecordBatch.from_pylist(
            build_messages(rows[:3], rare, rows[3], lexicon), COUNTS_SCHEMA
        )


def relay_questions(batches: Batches, lexicon: Lexicon) -> Batches:
    """Forward requests from shard groups to individual shards. Relays use negative block IDs."""
    relay_ids = count(~(TaskContext.get().partitionId() << 32), -1)
    for group, requests in groupby(iter_messages(batches), itemgetter("shard")):
        for batch, relay_id in zip(batch_records(requests), relay_ids):
            if group >= 0:
                batch = [
                    row | {"block": relay_id}
                    for row in _forward_requests(batch, lexicon)
                ]
            yield pa.RecordBatch.from_pylist(batch, REQUESTS_SCHEMA)


def return_sums(replies: pa.Table) -> pa.Table:
    """Aggregate a relay's replies into one per sender. A block's own message passes through."""
    if replies["block"][0].as_py() >= 0:
        return replies
    groups, blocks, text_ids = unpack(replies["senders"].drop_null()[0].as_py(), 3)
    totals = (total.view(np.int64) for total in sum_responses(replies, len(text_ids)))
    sums_by_block = pack_by_shard(blocks, text_ids, *totals).items()
    rows = [
        {"shard": groups[0], "block": block, "sums": sums}
        for block, sums in sums_by_block
    ]
    return pa.Table.from_pylist(rows, REQUESTS_SCHEMA)


def _forward_requests(requests: list[dict], lexicon: Lexicon) -> list[dict]:
    rows, rare, end_offsets = _unpack_with_rare_symbols(requests, lexicon)
    request_ids = np.repeat(np.arange(len(requests)), np.diff(end_offsets, prepend=0))
    text_keys, text_ids = np.unique(request_ids << 32 | rows[3], return_inverse=True)
    origins = np.array([(request["shard"], request["block"]) for request in requests])
    senders = pack(np.vstack([origins[text_keys >> 32].T, text_keys % 2**32]))
    return [
        *build_messages(rows[:3], rare, text_ids, lexicon),
        {"shard": -1, "senders": senders},
    ]


def _unpack_with_rare_symbols(
    messages: list[dict], lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack messages, replacing each ``RARE`` placeholder with a unique symbol ID."""
    rows, rare, end_offsets = unpack_messages(messages)
    rows.put(np.flatnonzero(rows[:3] == RARE), len(lexicon) + np.arange(len(rare)))
    return rows, rare, end_offsets
