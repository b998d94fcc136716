"""Quality filtering with count-based heuristics and a content/boilerplate line classifier.

A document is kept if it passes the heuristics and enough of its characters are in content lines.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, greatest, lit, size, xxhash64

from tallymill.llm.common_lines import CommonLines, SpreadLookup
from tallymill.llm.line_crf import LineCrf
from tallymill.llm.tasks import build_list_array, build_struct_array
from tallymill.llm.words import Words, mix64

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

# Line features and their prior weights, used before any training. Features named after a word type
# are the fraction of the line's words of that type. A fragment is a short line without terminal
# punctuation. The site phrase feature saturates at one phrase per twenty words. The spread is the
# line's document frequency, tracked only for common lines.
PRIOR_WEIGHTS = {
    "constant": 1.0,
    "log_words": 0.3,
    "ends_sentence": 1.0,
    "repeats_line": -1.0,
    "symbol_words": -8.0,
    "digit_words": -4.0,
    "upper_case_words": -5.0,
    "exclaimed_words": -4.0,
    "stuttered_words": -8.0,
    "is_fragment": -2.0,
    "site_phrases": -8.0,
    "near_edge": -0.5,
    "log_spread": -3.0,
}
PRIOR = LineCrf(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[0.0, -1.0], [-1.0, 0.0]])
)

# Phrases typical of website notices and footers.
SITE_PHRASE = (
    r"(?i)all rights reserved|©|privacy policy|terms (of (use|service)|and conditions)"
    r"|cookie (policy|settings)|(uses?|use of|accept|accept all) cookies|our newsletter"
    r"|skip to (main )?content|enable javascript|follow us on"
)
# A synthetic boilerplate-only page. Every fit includes it, since labelled data often lacks one.
BOILERPLATE_SAMPLE = """Home
About us
Products
Contact
Log in
Search this site
This site uses cookies to improve your experience.
Sign up for our newsletter and never miss an offer.
Copyright 2020 Example Ltd. All rights reserved.
Back to top"""

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SEQUENCE_LINES, _FRAGMENT_WORDS = 16, 5


@dataclass(frozen=True)
class LineLabeller:
    """A conditional random field (CRF) paired with the common lines of its target corpus."""

    crf: LineCrf = PRIOR
    common: CommonLines = CommonLines()


UNTRAINED = LineLabeller()


def train_line_labeller(
    documents: DataFrame, labels: DataFrame, sample_size: int = 4_000, seed: int = 0
) -> LineLabeller:
    """Count common lines across all ``documents`` and fit the labeller on those with ``labels``.

    A line is treated as boilerplate if it is common or its document's ``quality`` is 0, and as
    content otherwise. The model trains on sequences of up to 16 consecutive lines of a document.
    ``sample_size`` caps both the number of documents and the number of sequences. Null and
    conflicting labels are ignored; if no labels remain, the prior weights are used.
    """
    common_lines = CommonLines.find(documents)
    sampled_labels = (
        labels.select("doc_id", (col("quality") > 0).cast("int").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
        .orderBy(xxhash64(lit(seed), "doc_id"))
        .limit(sample_size)
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    starts = F.sequence(lit(0), size("lines"), lit(_SEQUENCE_LINES))
    samples = (
        common_lines.examine(
            labelled, _line_features, "array<array<double>>", lambda x: {"lines": x}
        )
        .withColumn("start", explode(starts))
        .filter(col("start") < size("lines"))
        .withColumn("run", F.slice("lines", col("start") + 1, _SEQUENCE_LINES))
        .select(xxhash64(lit(seed), "doc_id", "start").alias("draw"), "run", "label")
        .orderBy("draw", "run")
        .limit(sample_size)
        .collect()
    )
    if not samples:
        return LineLabeller(PRIOR, common_lines) if common_lines.count else UNTRAINED

    def append_labels(features: np.ndarray, label: int) -> np.ndarray:
        is_common = features[:, list(PRIOR_WEIGHTS).index("log_spread")] > 0
        return np.column_stack([features, label * ~is_common])

    boilerplate = _Lines(
        pa.array([BOILERPLATE_SAMPLE]), lambda x: np.ones(len(x))
    ).features()
    sequences = [
        append_labels(np.array(sequence), label) for _, sequence, label in samples
    ]
    boilerplate_sequences = [append_labels(line[None], 0) for line in boilerplate]
    return LineLabeller(PRIOR.fitted(sequences + boilerplate_sequences), common_lines)


def score_quality(
    documents: DataFrame,
    labeller: LineLabeller,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Add the following quality columns, replacing any existing columns with the same names.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points and ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in a 5-gram that occurs more than once in the text.
    - ``base_failed``: whether there are too few words, or too many of them are repeated.
    - ``boilerplate_lines``: zero-based indices of the lines labelled as boilerplate.
    - ``content_share``: fraction of ``word_chars`` in the remaining lines.
    - ``kept``: whether the base rules pass and ``content_share`` is at least ``min_content_share``.

    Only ``text`` is used, without truncation. Blank lines are not labelled. Null or empty text has
    zero counts and fails. Rows are scored independently, so duplicate rows get the same result,
    and empty input produces no rows.
    """

    def build_columns(metrics: Column) -> dict[str, Column]:
        words = metrics["n_words"]
        failed = (words < min_words) | (
            100 * metrics["n_repeat_words"] > max_repeat_percent * words
        )
        content_share = metrics["content_chars"] / greatest(
            metrics["word_chars"], lit(1)
        )
        return {
            **{name: metrics[name] for name in COUNTS},
            "base_failed": failed,
            "kept": ~failed & (content_share >= min_content_share),
            "content_share": content_share,
            "boilerplate_lines": metrics["lines"],
        }

    fields = [
        *(f"{name} bigint" for name in COUNTS),
        "content_chars bigint",
        "lines array<int>",
    ]
    compute_metrics = partial(_compute_quality_metrics, crf=labeller.crf)
    return labeller.common.examine(
        documents, compute_metrics, ", ".join(fields), build_columns
    )


class _Lines:
    """The non-blank lines of a batch of texts, each with the index of its parent text."""

    def __init__(self, texts: pa.Array, spread_of: SpreadLookup) -> None:
        lines_by_text = pc.split_pattern(texts, "\n")
        all_lines = lines_by_text.flatten()
        nonblank_indices = np.flatnonzero(
            pc.binary_length(pc.ascii_trim_whitespace(all_lines))
        )
        lines = all_lines.take(nonblank_indices)
        self.owners = pc.list_parent_indices(lines_by_text).to_numpy()[nonblank_indices]
        self.numbers = nonblank_indices - lines_by_text.offsets.to_numpy()[self.owners]
        self.words = Words(lines)
        self.spreads = spread_of(pc.ascii_trim_whitespace(lines))
        self.site_phrases = pc.count_substring_regex(lines, SITE_PHRASE).to_numpy()
        self.symbols = self.of_words(
            pc.count_substring_regex(self.words.vocabulary, SYMBOL)
        )

        dedup_keys = (
            self.owners * len(lines) + lines.dictionary_encode().indices.to_numpy()
        )
        self.is_repeat = np.ones(len(lines), bool)
        self.is_repeat[np.unique(dedup_keys, return_index=True)[1]] = False

    def of_words(self, vocab_values: pa.Array) -> np.ndarray:
        """Expand one value per vocabulary entry to one value per word occurrence."""
        return vocab_values.to_numpy(zero_copy_only=False)[self.words.codes]

    def features(self) -> np.ndarray:
        """Return the feature matrix: one row per line, with columns in ``PRIOR_WEIGHTS`` order."""
        words, vocab = self.words, self.words.vocabulary

        def word_fraction(word_mask: np.ndarray) -> np.ndarray:
            return words.total(word_mask) / words.counts

        last_words = vocab.take(words.codes[np.cumsum(words.counts) - 1])
        repeats_prev = (
            np.diff(words.codes, prepend=-1) | np.diff(words.owners, prepend=-1)
        ) == 0
        ends_sentence = pc.match_substring_regex(
            last_words, r"[.!?。][\p{Pe}\p{Pf}\"']?$"
        )
        line_indices = np.arange(len(self.owners))
        lines_before = line_indices - np.searchsorted(self.owners, self.owners)
        lines_after = (
            np.searchsorted(self.owners, self.owners, "right") - 1 - line_indices
        )
        columns = {
            "constant": np.ones(len(self.owners)),
            "log_words": np.log(words.counts),
            "ends_sentence": ends_sentence,
            "repeats_line": self.is_repeat,
            "symbol_words": word_fraction(self.symbols > 0),
            "digit_words": word_fraction(
                self.of_words(pc.match_substring_regex(vocab, "[0-9]"))
            ),
            "upper_case_words": word_fraction(self.of_words(pc.utf8_is_upper(vocab))),
            "exclaimed_words": word_fraction(self.of_words(pc.ends_with(vocab, "!"))),
            "stuttered_words": word_fraction(repeats_prev),
            "is_fragment": (words.counts <= _FRAGMENT_WORDS)
            & ~np.asarray(ends_sentence, bool),
            "site_phrases": np.minimum(20 * self.site_phrases / words.counts, 1),
            "near_edge": 1 / (1 + np.minimum(lines_before, lines_after)),
            "log_spread": np.log(self.spreads),
        }
        return np.column_stack(
            [np.asarray(columns[name], float) for name in PRIOR_WEIGHTS]
        )

    def in_repeated_window(self) -> np.ndarray:
        """Return a mask of the words covered by an n-gram that repeats within the same text."""
        text_ids = self.owners[self.words.owners]
        span = REPEAT_WINDOW - 1
        starts = np.flatnonzero(text_ids[:-span] == text_ids[span:])
        hashes = text_ids[starts].astype(np.uint64)
        for offset in range(REPEAT_WINDOW):
            hashes = mix64(~hashes) + self.words.codes[starts + offset].astype(
                np.uint64
            )
        _, ngram_ids, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        covered = np.zeros(len(text_ids), bool)
        covered[starts[counts[ngram_ids] > 1, None] + np.arange(REPEAT_WINDOW)] = True
        return covered


def _line_features(texts: pa.Array, spread_of: SpreadLookup) -> pa.Array:
    lines = _Lines(texts, spread_of)
    rows = build_list_array(
        np.full(len(lines.owners), len(PRIOR_WEIGHTS)), lines.features().ravel()
    )
    return build_list_array(np.bincount(lines.owners, minlength=len(texts)), rows)


def _compute_quality_metrics(
    texts: pa.Array, spread_of: SpreadLookup, crf: LineCrf
) -> pa.Array:
    lines = _Lines(texts, spread_of)
    words = lines.words
    is_content = crf.decode(lines.features(), np.diff(lines.owners, prepend=-1) > 0)
    char_counts = words.total(lines.of_words(pc.utf8_length(words.vocabulary)))

    def sum_by_text(line_values: np.ndarray) -> np.ndarray:
        return np.bincount(lines.owners, line_values, len(texts)).astype(np.int64)

    return build_struct_array(
        n_words=sum_by_text(words.counts),
        word_chars=sum_by_text(char_counts),
        n_symbols=sum_by_text(words.total(lines.symbols)),
        n_dup_lines=sum_by_text(lines.is_repeat),
        n_repeat_words=sum_by_text(words.total(lines.in_repeated_window())),
        content_chars=sum_by_text(char_counts * is_content),
        lines=build_list_array(
            sum_by_text(~is_content), lines.numbers[~is_content].astype(np.int32)
        ),
    )
