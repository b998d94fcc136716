"""Train a trigram language model on a full corpus and score texts with it.

The model grows with the corpus, so it is sharded rather than broadcast. Each block of texts sends
its trigrams to the shards that hold them and receives per-text sums in return. Requests and
responses are shuffled as compressed messages (``trigram_routes``).

Every word and n-gram is counted individually. Words that account for at least about a millionth of
all tokens are in the broadcast lexicon and are encoded as short symbols. The remaining rare words
are sent as hashes and mapped to symbols by the shard. The lexicon size does not affect scores.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict
from functools import partial
from itertools import groupby
from math import ceil, sqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.functions.numbers import sum_or_zero
from tallymill.llm.frames import checkpoint, freeing_shuffle_files
from tallymill.llm.ngram_trie import (
    END_HASH,
    RARE,
    Lexicon,
    Settings,
    Shard,
    distinct_trigrams,
)
from tallymill.llm.parcels import batch_records, pack, unpack
from tallymill.llm.tasks import (
    BATCH_BYTES,
    as_text,
    new_file,
    lengths_to_offsets,
    iter_slices,
    prepare_workers,
    task_uri,
)
from tallymill.llm.trigram_routes import (
    COUNTS_SCHEMA,
    REQUESTS_SCHEMA,
    SUM_COLUMNS,
    Batches,
    unpack_messages,
    iter_messages,
    build_messages,
    route_counts_to_shards,
    relay_questions,
    return_sums,
    sum_responses,
)
from tallymill.llm.words import Words
from tallymill.sources import filesystem
from tallymill.sources.scratch import create_scratch_folder

# Limits the size of the broadcast lexicon, not the vocabulary.
MOST_SYMBOLS = 2**20
# Above this shard count, messages are routed through relays. This does not affect scores.
MOST_DIRECT_SHARDS = 8_192
# Format version stored with the model. Shards in another format would silently give wrong scores.
_FORMAT = 3

# Each row is a word whose count a shard is missing, or its partial count of a pair that spans
# ``width`` shards.
_MISSING_COUNTS_SCHEMA = pa.schema(
    dict.fromkeys(("shard", "word", "pair", "width", "count"), pa.int64())
)


class LanguageModel:
    """A sharded trigram language model stored in ``folder``.

    Tokens are words, with A-Z lowercased and identified by a 64-bit hash, plus one end-of-text
    token per text.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings | None = None
    ) -> None:
        self.folder = folder
        self.settings = settings or _read_settings(spark, folder)
        is_frequent = col("count") >= max(2, self.settings.tokens / MOST_SYMBOLS)
        vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        frequent = vocabulary.where(is_frequent | (col("word") == END_HASH)).toArrow()
        frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
        lexicon = Lexicon(
            frequent["word"].to_numpy(), frequent["count"].to_numpy(), self.settings
        )
        num_shards = self.settings.shards
        self._group = 1 if num_shards <= MOST_DIRECT_SHARDS else ceil(sqrt(num_shards))
        self._vocabulary = vocabulary
        self._lexicon = spark.sparkContext.broadcast(lexicon)
        self._shards_uri = task_uri(spark, f"{folder}/shards")
        prepare_workers(spark)

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        folder: str | None = None,
        bigram_prior: float = 1_000,
        trigram_prior: float = 100,
        tokens_per_shard: int = 1_500_000,
    ) -> LanguageModel:
        """Count all tokens and trigrams in ``text`` and write the model to a new ``folder``.

        ``folder`` defaults to a scratch folder. A null text is treated as empty and contributes only
        its end-of-text token. Rows are not deduplicated. A model trained on empty input gives every
        text a score of 0.
        """
        spark = documents.sparkSession
        folder = folder or create_scratch_folder(spark, "language-model").path
        texts = documents.select(as_text("text").alias("text"))
        prepare_workers(spark)
        partial_counts = texts.mapInArrow(_count_words, "word bigint, count bigint")
        with freeing_shuffle_files(spark):
            word_counts = partial_counts.groupBy("word").agg(
                F.sum("count").alias("count")
            )
            word_counts.write.parquet(f"{folder}/vocabulary")
        vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        num_tokens, vocab_size = vocabulary.agg(
            sum_or_zero("count"), count("*")
        ).first()

        num_shards = max(
            ceil(num_tokens / tokens_per_shard), spark.sparkContext.defaultParallelism
        )
        model = cls(
            spark,
            folder,
            Settings(num_tokens, vocab_size, bigram_prior, trigram_prior, num_shards),
        )
        sizes = model._write_shards(texts)
        metadata_json = json.dumps(
            {"format": _FORMAT, "settings": asdict(model.settings), **sizes}
        )
        filesystem.write_text(spark, f"{folder}/model.json", metadata_json)
        return model

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under a
        unigram model with add-one smoothing. ``n_known`` counts the tokens seen in training. Only
        ``doc_id`` and ``text`` are read. A null text is treated as empty. Each row is scored
        independently, even if its id is null or duplicated. Empty input returns no rows.
        """
        lexicon = self._lexicon
        uri = self._shards_uri
        group_size = self._group
        message_schema = from_arrow_schema(REQUESTS_SCHEMA)

        def map_by_shard(
            rows: DataFrame, handler: Callable[[Batches, Lexicon], Batches]
        ) -> DataFrame:
            # Any number of tasks can serve one shard, so rebalance to split skewed partitions.
            sorted_rows = rows.hint("rebalance", "shard").sortWithinPartitions(
                "shard", "block"
            )
            return sorted_rows.mapInArrow(
                lambda batches: handler(batches, lexicon.value), message_schema
            )

        requests = (
            documents.select(
                col("doc_id").cast("bigint"), as_text("text").alias("text")
            )
            # A retried task must produce the same blocks regardless of input row order.
            .sortWithinPartitions("doc_id", "text").mapInArrow(
                lambda batches: _build_shard_requests(
                    batches, lexicon.value, group_size
                ),
                message_schema,
            )
        )
        if group_size == 1:
            responses = map_by_shard(
                requests, partial(_process_shard_requests, uri=uri)
            )
        else:
            shard_responses = map_by_shard(
                map_by_shard(requests, relay_questions),
                partial(_process_shard_requests, uri=uri),
            )
            responses = shard_responses.groupBy("block").applyInArrow(
                return_sums, message_schema
            )
        return (
            responses.groupBy("block")
            .applyInArrow(
                _aggregate_responses,
                ", ".join(["doc_id bigint", *(f"{n} double" for n in SUM_COLUMNS)]),
            )
            .select(
                "doc_id",
                col("n_tokens").cast("bigint"),
                col("n_known").cast("bigint"),
                "base_score",
                (col("base_score") + col("gain")).alias("score"),
            )
        )

    def _write_shards(self, texts: DataFrame) -> dict[str, int]:
        """Stage each shard's trigram counts as a draft, fill in missing counts, and write the shard."""
        spark = texts.sparkSession
        group_size = self._group
        lexicon = self._lexicon
        uri = self._shards_uri
        num_shards = self.settings.shards
        drafts = filesystem.TempFolder(spark, self.folder, "drafts")
        drafts_uri = task_uri(spark, drafts.path)

        def write_draft(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Batches:
            yield from _write_draft_shard(
                batches, key[0].as_py(), drafts_uri, lexicon.value
            )

        def write_final(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Batches:
            yield _finalize_shard(
                batches, key[0].as_py(), drafts_uri, uri, lexicon.value
            )

        def group_by_shard(rows: DataFrame) -> GroupedData:
            rows = rows.unionByName(
                spark.range(num_shards).toDF("shard"), allowMissingColumns=True
            )
            # A shard is expensive to process even with few input rows, so give each its own task.
            keyed = rows.withColumn("shard", col("shard").cast("int"))
            return keyed.repartitionById(num_shards, "shard").groupBy("shard")

        counts_schema = from_arrow_schema(COUNTS_SCHEMA)
        messages = texts.mapInArrow(
            lambda batches: _count_trigrams(batches, lexicon.value, group_size),
            counts_schema,
        )
        if group_size > 1:
            relay_input = messages.hint("rebalance", "shard").sortWithinPartitions(
                "shard"
            )
            messages = relay_input.mapInArrow(
                lambda batches: route_counts_to_shards(batches, lexicon.value),
                counts_schema,
            )
        try:
            draft_output = group_by_shard(messages).applyInArrow(
                write_draft, from_arrow_schema(_MISSING_COUNTS_SCHEMA)
            )
            missing_counts = checkpoint(draft_output, "lacking-counts")
            global_counts = self._whole_counts(missing_counts.rows)
            shard_stats = group_by_shard(global_counts).applyInArrow(
                write_final, "trigrams bigint, bytes bigint"
            )
            size_metrics = {name: F.sum(name) for name in shard_stats.columns}
            write_result = checkpoint(shard_stats, "shards", **size_metrics)
        finally:
            drafts.remove()
        missing_counts.discard()
        write_result.discard()
        return write_result.figures

    def _whole_counts(self, lacking: DataFrame) -> DataFrame:
        """Return the global ``count`` of each ``word`` a shard is missing and each ``pair`` it shares."""
        words = lacking.select("shard", "word").join(self._vocabulary, "word")
        pairs = (
            lacking.dropna(subset="pair")
            .groupBy("pair", "shard", "width")
            .agg(F.sum("count").alias("count"))
            .withColumn("step", explode(sequence(lit(0), col("width") - 1)))
            .withColumn("shard", (col("shard") + col("step")) % self.settings.shards)
        )
        return words.unionByName(pairs.drop("width", "step"), allowMissingColumns=True)


def _read_settings(spark: SparkSession, folder: str) -> Settings:
    metadata_json = filesystem.read_text(spark, f"{folder}/model.json")
    if not metadata_json:
        raise FileNotFoundError(f"{folder} holds no finished model")
    metadata = json.loads(metadata_json)
    if metadata.get("format") != _FORMAT:
        raise ValueError(f"{folder} holds a model of another format: train it again")
    return Settings(**metadata["settings"])


def _blocks(batches: Batches) -> Batches:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], BATCH_BYTES)
    )


def _count_words(batches: Batches) -> Batches:
    for block in _blocks(batches):
        words = Words(pc.ascii_lower(block["text"]))
        hashes = np.append(words.vocabulary_hashes().view(np.int64), END_HASH)
        counts = np.append(np.bincount(words.codes), len(block))
        yield pa.record_batch({"word": hashes, "count": counts})


def _count_trigrams(batches: Batches, lexicon: Lexicon, group_size: int = 1) -> Batches:
    for block in _blocks(batches):
        _, trigrams, rare = lexicon.tokenize(block["text"])
        trigrams, inverse = distinct_trigrams(trigrams)
        messages = build_messages(
            trigrams, rare, np.bincount(inverse), lexicon, group_size
        )
        yield pa.RecordBatch.from_pylist(messages, COUNTS_SCHEMA)


def _merge_counts(
    batches: Batches, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's sorted trigrams, their merged counts, and their sorted rare-word hashes."""
    trigrams, counts, rare = np.empty((3, 0), np.int64), *np.empty((2, 0), np.int64)
    for message_batch in batch_records(
        filter(itemgetter("trigrams"), iter_messages(batches))
    ):
        rows, hashes, _ = unpack_messages(message_batch)
        num_seen = len(rare)
        rare, inverse = np.unique(np.append(rare, hashes), return_inverse=True)
        symbol_map = np.append(
            np.arange(len(lexicon)), len(lexicon) + inverse[:num_seen]
        )
        rows.put(np.flatnonzero(rows[:3] == RARE), len(lexicon) + inverse[num_seen:])
        trigrams, inverse = distinct_trigrams(
            np.hstack([symbol_map[trigrams], rows[:3]])
        )
        counts = np.bincount(inverse, np.append(counts, rows[3])).astype(np.int64)
    return trigrams, counts, rare


def _write_draft_shard(
    batches: Batches, number: int, uri: str, lexicon: Lexicon
) -> Batches:
    """Write a shard's local counts and return the words and pairs that need global counts."""
    trigrams, counts, rare = _merge_counts(batches, lexicon)
    lexicon_size = len(lexicon)
    rare_counts = np.bincount(trigrams[1], counts, lexicon_size + len(rare))[
        lexicon_size:
    ].astype(np.int64)
    for name, rows in (("trigrams", [trigrams, counts]), ("rare", [rare, rare_counts])):
        with new_file(uri, f"{name}-{number}") as sink:
            sink.write(pack(np.vstack(rows)))
    is_context = (
        np.bincount(trigrams[0], minlength=lexicon_size + len(rare))[lexicon_size:] > 0
    )
    missing_words = rare[is_context & (rare_counts == 0)]
    words = pa.table(
        {"shard": np.full(len(missing_words), number), "word": missing_words}
    )

    is_hot = lexicon.widths_of(trigrams) > 1
    keys, inverse = np.unique(
        trigrams[0, is_hot] * lexicon_size + trigrams[1, is_hot], return_inverse=True
    )
    hot_pairs = np.array(np.divmod(keys, lexicon_size))
    pairs = pa.table(
        {
            "shard": lexicon.first_shard_of(hot_pairs, rare),
            "pair": keys,
            "width": lexicon.widths_of(hot_pairs).astype(np.int64),
            "count": np.bincount(inverse, counts[is_hot]).astype(np.int64),
        }
    )
    return iter(
        pa.concat_tables([words, pairs], promote_options="default").to_batches()
    )


def _finalize_shard(
    batches: Batches, number: int, drafts_uri: str, uri: str, lexicon: Lexicon
) -> pa.RecordBatch:
    """Write the final shard from its draft and missing counts, and return its size statistics."""
    drafts_fs, drafts_path = fs.FileSystem.from_uri(drafts_uri)

    def read_draft(name: str, rows: int) -> np.ndarray:
        with drafts_fs.open_input_file(f"{drafts_path}/{name}-{number}") as source:
            return unpack(source.read(), rows)

    rows, (rare, rare_counts) = read_draft("trigrams", 4), read_draft("rare", 2).copy()
    global_counts = pa.Table.from_batches(batches)
    words, pairs = (
        global_counts.select([name, "count"]).drop_null() for name in ("word", "pair")
    )
    rare_counts[np.searchsorted(rare, words["word"].to_numpy())] = words[
        "count"
    ].to_numpy()
    trigrams = _add_cross_shard_pair_counts(
        rows, pairs.sort_by("pair"), len(lexicon), len(rare)
    )
    size = Shard.write(
        uri, number, (trigrams[:3], trigrams[3]), (rare, rare_counts), lexicon
    )
    return pa.record_batch({"trigrams": [rows.shape[1]], "bytes": [size]})


def _add_cross_shard_pair_counts(
    rows: np.ndarray, pairs: pa.Table, lexicon_size: int, rare: int
) -> np.ndarray:
    """Insert each pair's count from other shards as a trigram with an unused sentinel symbol."""
    previous, current = np.divmod(pairs["pair"].to_numpy(), lexicon_size)
    sentinel = lexicon_size + rare
    keys = rows[0] * sentinel + rows[1]
    lookup_keys = previous * sentinel + current
    starts, ends = (
        np.searchsorted(keys, lookup_keys, side) for side in ("left", "right")
    )
    cumulative_counts = lengths_to_offsets(rows[3])
    remote_counts = pairs["count"].to_numpy() - (
        cumulative_counts[ends] - cumulative_counts[starts]
    )
    return np.insert(
        rows,
        ends,
        [previous, current, np.full(len(current), sentinel), remote_counts],
        axis=1,
    )


def _build_shard_requests(
    batches: Batches, lexicon: Lexicon, group_size: int
) -> Batches:
    """Yield each block's shard requests, plus a message with its ids and locally computed sums."""
    log_probs = np.log10((lexicon.counts + 1) / lexicon.settings.denominator)
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, block in enumerate(_blocks(batches), first_block_id):
        doc_indices, trigrams, rare = lexicon.tokenize(block["text"])
        # Rare words are scored as out-of-vocabulary here, and their shards add the correction.
        symbols = np.where(trigrams[1] < len(lexicon), trigrams[1], RARE)
        is_known = lexicon.counts[symbols] > 0
        sums = _sum_per_text(
            doc_indices, n_tokens=None, n_known=is_known, base_score=log_probs[symbols]
        )

        rows = build_messages(trigrams, rare, doc_indices, lexicon, group_size)
        rows.append(
            {"shard": -1, "sums": pack(sums), "doc_ids": block["doc_id"].to_pylist()}
        )
        yield pa.RecordBatch.from_pylist(
            [row | {"block": block_id} for row in rows], REQUESTS_SCHEMA
        )


def _process_shard_requests(batches: Batches, lexicon: Lexicon, uri: str) -> Batches:
    """Yield a response with partial sums for each request. Input must be sorted by shard."""
    for shard_id, requests in groupby(iter_messages(batches), itemgetter("shard")):
        shard = Shard.open(uri, shard_id, lexicon) if shard_id >= 0 else None
        for request_batch in batch_records(requests):
            responses = (
                _build_responses(request_batch, shard) if shard else request_batch
            )
            yield pa.RecordBatch.from_pylist(responses, REQUESTS_SCHEMA)


def _build_responses(parcels: list[dict], shard: Shard) -> list[dict]:
    rows, rare, ends = unpack_messages(parcels)
    is_rare = rows[1] == RARE
    rows.put(np.flatnonzero(rows[:3] == RARE), shard.symbols_of(rare))
    columns = (
        np.split(row, ends)
        for row in (rows[1], rows[3], is_rare, shard.gains(rows[:3]))
    )
    responses = []
    for request, words, doc_indices, is_rare, gains in zip(parcels, *columns):
        counts = shard.counts_of(words[is_rare])
        rare_word_sums = _sum_per_text(
            doc_indices[is_rare], n_known=counts > 0, base_score=np.log10(counts + 1)
        )
        sums = pack(np.hstack([_sum_per_text(doc_indices, gain=gains), rare_word_sums]))
        responses.append(
            {"shard": request["shard"], "block": request["block"], "sums": sums}
        )
    return responses


def _aggregate_responses(parcels: pa.Table) -> pa.Table:
    doc_ids = pc.list_flatten(parcels["doc_ids"])
    return pa.table(
        [doc_ids, *sum_responses(parcels, len(doc_ids))], ["doc_id", *SUM_COLUMNS]
    )


def _sum_per_text(doc_indices: np.ndarray, **values: np.ndarray | None) -> np.ndarray:
    """Sum each of ``values`` per text. A value of None counts occurrences instead.

    Returns a row of the distinct ``doc_indices``, followed by one row of float sums per entry in
    ``SUM_COLUMNS``, bit-cast to int64.
    """
    unique_docs = np.flatnonzero(np.bincount(doc_indices))
    sums = np.zeros((len(SUM_COLUMNS), len(unique_docs)))
    for name, weights in values.items():
        sums[SUM_COLUMNS.index(name)] = np.bincount(doc_indices, weights)[unique_docs]
    return np.vstack([unique_docs, sums.view(np.int64)])
