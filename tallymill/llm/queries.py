"""Queries that run each operator on a full table in a data directory and return a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, sha2, size

from tallymill.llm.bpe import BytePairCodec
from tallymill.llm.chat import format_chats
from tallymill.llm.divergence import source_divergence
from tallymill.llm.jaccard_join import jaccard_join
from tallymill.llm.language_id import (
    calibrate_margin,
    identify_language,
    train_dictionaries,
)
from tallymill.llm.language_model import LanguageModel
from tallymill.llm.minhash import Similarity
from tallymill.llm.mixing import Mixer
from tallymill.llm.near_duplicates import near_duplicate_groups
from tallymill.llm.quality import score_quality, train_line_labeller
from tallymill.llm.tables import CONVERSATIONS, DOCUMENTS, in_fold, read_labels
from tallymill.sources.inputs import read_table

SOURCE_WEIGHTS = (1, 2, 3)


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary under ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "Set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their word bigrams."""
    documents = read_table(spark, data_dir, DOCUMENTS)
    return near_duplicate_groups(documents, Similarity(shingle_words=2))


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each document is sampled in a mixture the same size as the corpus.

    Source weights cycle through 1, 2 and 3, and each source is capped at three epochs.
    """
    mixer = Mixer(read_table(spark, data_dir, DOCUMENTS))
    return mixer.takings(
        mixer.plan(mixer.weights_in_turn(SOURCE_WEIGHTS), max_epochs=3)
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML after a minimum-cost repair of its roles."""
    return format_chats(read_table(spark, data_dir, CONVERSATIONS))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the corpus ``held_out`` for evaluation."""
    documents = read_table(spark, data_dir, DOCUMENTS).withColumn(
        "held_out", in_fold(1, 3)
    )
    train_df = documents.filter(~col("held_out"))
    dictionaries = train_dictionaries(train_df)
    predicted = identify_language(
        documents, dictionaries, calibrate_margin(train_df, dictionaries)
    )
    return predicted.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def token_report(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return SHA-256 digests of the token IDs and text."""
    codec = BytePairCodec(spark, tokenizer or default_tokenizer())
    round_trip = codec.round_trip("text", packed=True)
    return read_table(spark, data_dir, DOCUMENTS).select(
        "doc_id",
        (length(round_trip["token_ids"]) / 4).cast("bigint").alias("n_tokens"),
        sha2(round_trip["token_ids"], 256).alias("ids_sha256"),
        sha2(round_trip["decoded"], 256).alias("decoded_sha256"),
    )


def likelihood_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on all but a ``held_out`` seventh."""
    documents = read_table(spark, data_dir, DOCUMENTS)
    held_out = in_fold(2, 7)
    model = LanguageModel.train(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.settings.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a line labeller trained on the ``labels`` table."""
    documents = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    labeller = train_line_labeller(documents, read_labels(spark, data_dir))
    scored = score_quality(documents, labeller)
    report = scored.withColumn(
        "n_boilerplate_lines", size("boilerplate_lines").cast("bigint")
    )
    return report.drop("text", "boilerplate_lines")


def jaccard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all documents that share at least 80% of their five-word shingles, and group them."""
    return jaccard_join(read_table(spark, data_dir, DOCUMENTS))


def divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source, rank the other sources in its language and its top 50 overused terms."""
    return source_divergence(read_table(spark, data_dir, DOCUMENTS))
