"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR

Each stage consumes the previous stage's output, and all but the last preserve the ``documents``
schema. Columns outside that schema are dropped, regardless of their names.
Every stage accepts an empty table, and texts are never truncated.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, size

from tallymill import build_session
from tallymill.llm.bpe import BytePairCodec
from tallymill.llm.frames import checkpoint
from tallymill.llm.language_id import (
    calibrate_margin,
    identify_language,
    train_dictionaries,
)
from tallymill.llm.mixing import Mixer
from tallymill.llm.near_duplicates import drop_near_duplicates
from tallymill.llm.quality import score_quality, train_line_labeller
from tallymill.llm.queries import SOURCE_WEIGHTS, default_tokenizer
from tallymill.llm.tables import DOCUMENTS, read_labels
from tallymill.sources.inputs import read_table
from tallymill.sources.scratch import scratch_space

logger = logging.getLogger(__name__)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages labelled in the corpus.

    Drops null texts, texts without letters and texts where two languages tie. A null ``lang`` is
    filled with the prediction; other nulls and duplicate rows are preserved. If the corpus has no
    language labels to train on, logs a warning and keeps every row.
    """
    corpus = read_table(spark, sf_dir, DOCUMENTS)
    if not (dictionaries := train_dictionaries(corpus)):
        logger.warning(
            "No text in %s has a lang, so none is dropped for its language", sf_dir
        )
        return docs.select(*DOCUMENTS.columns)
    scored = identify_language(
        docs, dictionaries, calibrate_margin(corpus, dictionaries)
    )
    accepted = scored.filter("accepted")
    return accepted.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENTS.columns
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate.

    Drops null and empty texts. Keeps other nulls, duplicate rows and texts exactly at a threshold.
    """
    corpus = read_table(spark, sf_dir, DOCUMENTS)
    labels = read_labels(spark, sf_dir)
    scored = score_quality(docs, train_line_labeller(corpus, labels))
    return scored.filter("kept").select(*DOCUMENTS.columns)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing at least 80% of their five-word shingles; keep the lowest id.

    Null ids sort last, and duplicate rows collapse to one. Null and empty texts are kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENTS.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to weights of 1, 2 and 3, assigned round-robin.

    The total word count is roughly preserved, and no row appears more than three times. Null is a
    separate source, null texts count as zero words, and duplicate rows are sampled identically.
    Weights are assigned in source name order, so there are no ties, and sampling is deterministic.
    """
    mixer = Mixer(docs.select(*DOCUMENTS.columns))
    return mixer.mix(mixer.plan(mixer.weights_in_turn(SOURCE_WEIGHTS), max_epochs=3))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` and flag whether they decode back to the original.

    All rows are preserved, including duplicates. Null text is treated as empty and has no tokens.
    """
    round_trip = BytePairCodec(spark, default_tokenizer()).round_trip("text")
    return docs.select(
        "doc_id",
        "lang",
        "source",
        size(round_trip["token_ids"]).cast("bigint").alias("n_tokens"),
        round_trip["token_ids"].alias("token_ids"),
        (round_trip["decoded"] == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an
    executor only requires rerunning its tasks for the current stage.
    """
    # Fail fast on missing tokenizer config rather than hours later in the last stage.
    default_tokenizer()
    docs = read_table(spark, sf_dir, DOCUMENTS)
    current = None
    for name, stage in STAGES:
        previous = current
        current = checkpoint(stage(spark, docs, sf_dir), name)
        docs = current.rows
        if previous:
            previous.discard()
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="a new Parquet folder for the token ids")
    options = parser.parse_args()
    spark = build_session()
    with scratch_space(spark):
        run(spark, options.data_dir).write.parquet(options.out_dir)


if __name__ == "__main__":
    main()
