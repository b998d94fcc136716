"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary built from its words with the highest document
frequency. A text is compressed with every dictionary, and the language with the smallest output is
predicted. Texts are compressed in short segments, because on a long input the compressor would
soon match against the text itself instead of the dictionary.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat,
    desc,
    explode,
    lit,
    lower,
    md5,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallymill.llm.frames import (
    checkpoint,
    freeing_shuffle_files,
    skew_safe_join,
    with_udf_columns,
)
from tallymill.llm.tasks import map_texts, build_struct_array
from tallymill.operators.statistics import describe

UNDETERMINED = "und"
# Minimum fraction of bytes saved over the runner-up for a prediction to count as confident.
MIN_MARGIN = 0.01

_SEGMENT_BYTES = 512
# Matches a dictionary entry: a word, or a run of letters in scripts written without spaces.
_ENTRY = "[^ ]{1,24}"
# Each language's words are first ranked within this many hash buckets, so no task sorts them all.
_VOCABULARY_PARTS = 64


def train_dictionaries(
    examples: DataFrame,
    sample_size: int | None = None,
    dictionary_bytes: int = 32_768,
    seed: int = 0,
    most_languages: int | None = None,
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang`` from the words in all of its texts.

    Rows with no language or no letters are ignored, and duplicate texts count once. Empty input
    returns no dictionaries. For a quick trial, ``sample_size`` limits the number of texts per
    language; ``seed`` and ``doc_id`` are inputs to the sampling hash.

    Each language adds ``dictionary_bytes`` to the model held by every task. If ``lang`` may contain
    invalid values, set ``most_languages`` to fail fast when it has more distinct values than that.
    """
    labelled = _select_labelled(examples)
    if (
        most_languages is not None
        and labelled.select("lang").distinct().count() > most_languages
    ):
        raise ValueError(f"The examples name more than {most_languages} languages")
    if sample_size is not None:
        labelled = _sample_per_language(labelled, sample_size, seed)

    def select_top_entries(
        counts: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        order = desc("count"), xxhash64("entry"), "entry"
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        cumulative_bytes = F.sum(octet_length("entry") + 1).over(window)
        return counts.withColumn("filled", cumulative_bytes).filter(
            col("filled") < dictionary_bytes
        )

    entries = array_distinct(regexp_extract_all("text", lit(_ENTRY), 0))
    top_entries = (
        _normalize_examples(labelled)
        .distinct()
        .select("lang", explode(entries).alias("entry"))
        .groupBy("lang", "entry")
        .count()
        # Prune per bucket first: a word that misses the size limit there also misses it overall.
        .transform(
            select_top_entries, "lang", pmod(F.hash("entry"), lit(_VOCABULARY_PARTS))
        )
        .transform(select_top_entries, "lang")
        .groupBy("lang")
        # Matches at the end of a dictionary are cheapest to encode, so the most common words go last.
        .agg(sort_array(collect_list(struct("filled", "entry")), asc=False)["entry"])
    )
    with freeing_shuffle_files(examples.sparkSession):
        return {
            lang: f" {' '.join(words)} ".encode()
            for lang, words in sorted(top_entries.collect())
        }


def calibrate_margin(
    examples: DataFrame, dictionaries: Mapping[str, bytes], rejection_rate: float = 0.95
) -> float:
    """Return the ``min_margin`` that rejects about ``rejection_rate`` of unknown-language texts.

    Each example is scored as if its language had no dictionary, which requires at least three
    languages. Duplicate texts count once, and quantiles are exact. To limit false rejections of
    known languages, the result is capped at a quarter of their median margin, but is never below
    ``MIN_MARGIN``.
    """

    def compute_margins(sizes: np.ndarray, _: Sequence[str]) -> pa.Array:
        first, second, third = np.sort(
            np.hstack([sizes, sizes.max(axis=1, keepdims=True)])
        ).T[:3]
        return build_struct_array(
            known=_margin(first, second), unknown=_margin(second, third)
        )

    margins_col = _score_by_compression(
        compute_margins, col("text"), dictionaries, "known double, unknown double"
    )
    # Deduplicate on a digest so that only the margins are shuffled, not the texts.
    scored = _normalize_examples(_select_labelled(examples)).select(
        "lang", unhex(md5("text")).alias("digest"), margins_col.alias("margins")
    )
    margins = checkpoint(scored.distinct().select("margins.*"), "margins")
    quantiles = {"usual": 0.5, "rejected": rejection_rate}
    known, unknown = sorted(
        describe(margins.rows, ["known", "unknown"], quantiles).collect()
    )
    margins.discard()
    return max(min(unknown.rejected or 0, (known.usual or 0) / 4), MIN_MARGIN)


def identify_language(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted``, replacing any existing columns with those names.

    Only ``text`` is read, and it is never truncated. ``score`` is the fraction of bytes the best
    language saves over the runner-up, and a row is accepted if it is at least ``min_margin``. With a
    single language, the baseline is compression without a dictionary. Ties go to the first language
    by name and score 0. A text that is null or has no letters is labelled ``und``, as is every text
    if there are no dictionaries; it scores 0 and is not accepted. Rows are classified independently,
    so duplicates get the same result. Empty input returns no rows.
    """

    def classify(sizes: np.ndarray, languages: Sequence[str]) -> pa.Array:
        labels = np.array([*languages, UNDETERMINED], dtype=object)
        best_index = sizes[:, : max(len(languages), 1)].argmin(axis=1)
        best = sizes[np.arange(len(sizes)), best_index]
        runner_up = np.sort(sizes, axis=1)[:, 1]
        lang = pa.array(
            np.where(best > 0, labels[best_index], UNDETERMINED), pa.string()
        )
        return build_struct_array(lang=lang, margin=_margin(best, runner_up))

    def build_output_columns(prediction: Column) -> dict[str, Column]:
        is_accepted = (prediction["margin"] >= min_margin) & (
            prediction["lang"] != UNDETERMINED
        )
        return {
            "lang_pred": prediction["lang"],
            "score": prediction["margin"],
            "accepted": is_accepted,
        }

    prediction_col = _score_by_compression(
        classify, _normalize_text("text"), dictionaries, "lang string, margin double"
    )
    return with_udf_columns(documents, prediction_col, build_output_columns)


def _select_labelled(examples: DataFrame) -> DataFrame:
    return examples.select("doc_id", "text", col("lang").cast("string")).dropna(
        subset="lang"
    )


def _normalize_examples(labelled: DataFrame) -> DataFrame:
    """Return ``lang`` and normalized ``text``, dropping texts that have no letters."""
    return labelled.filter(_has_letter("text")).select(
        "lang", _normalize_text("text").alias("text")
    )


def _sample_per_language(labelled: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample at most ``size`` rows per ``lang``."""
    lang_counts = checkpoint(labelled.groupBy("lang").count(), "languages")
    # Downsample to about twice the sample size first, to avoid shuffling all of a large language.
    sample_key = xxhash64(lit(seed), "doc_id", "text") / 2.0**64 + 0.5
    return (
        skew_safe_join(labelled, lang_counts.rows, "lang")
        .filter(sample_key <= 2 * size / col("count"))
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy(sample_key))
        )
        .filter(col("place") <= size)
    )


def _score_by_compression(
    score_fn: Callable[[np.ndarray, Sequence[str]], pa.Array],
    normalized_text: Column,
    dictionaries: Mapping[str, bytes],
    return_type: str,
) -> Column:
    """Apply ``score_fn`` to the texts' compressed sizes, padding with empty dictionaries up to two."""
    broadcast_dicts = SparkSession.active().sparkContext.broadcast(
        dict(sorted(dictionaries.items()))
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        contents = [*broadcast_dicts.value.values(), b"", b""][
            : max(len(broadcast_dicts.value), 2)
        ]
        return score_fn(
            _compressed_sizes(texts, list(map(_compressor, contents))),
            list(broadcast_dicts.value),
        )

    return map_texts(score_batch, normalized_text, return_type)


def _margin(best: np.ndarray, runner_up: np.ndarray) -> np.ndarray:
    return (runner_up - best) / np.maximum(runner_up, 1)


def _has_letter(text_col: str) -> Column:
    return col(text_col).rlike(r"\p{L}")


def _normalize_text(text_col: str) -> Column:
    """Return the text's lowercased letter runs surrounded by single spaces, or null if it has none."""
    padded = concat(lit(" "), lower(text_col), lit(" "))
    return when(_has_letter(text_col), regexp_replace(padded, r"[^\p{L}\p{M}]+", " "))


def _compressor(content: bytes) -> Callable[[bytes], bytes]:
    params = zstandard.ZstdCompressionParameters.from_level(
        6,
        source_size=_SEGMENT_BYTES,
        dict_size=32_768,
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.ljust(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


def _compressed_sizes(
    texts: pa.Array, compressors: Sequence[Callable[[bytes], bytes]]
) -> np.ndarray:
    """Return each text's compressed size in bytes for each compressor, or 0 for an empty text."""
    sizes = np.zeros((len(texts), len(compressors)), np.int64)
    for row, text in zip(sizes, texts.cast(pa.large_binary()).to_pylist()):
        # Without padding, a very short segment would be stored uncompressed with every dictionary.
        segments = [
            text[start : start + _SEGMENT_BYTES].ljust(_SEGMENT_BYTES, b"\0")
            for start in range(0, len(text), _SEGMENT_BYTES)
        ]
        row[:] = [sum(map(len, map(compress, segments))) for compress in compressors]
    return sizes
