"""Quality filters with adaptive per-language and per-source thresholds, using only native Spark functions.

Values that are normal for one source, such as symbols in code or long words in German, indicate low
quality in another. Each signal's quartiles are therefore estimated with KLL sketches per language
and source, and documents outside the interquartile range (IQR) fences are rejected. Unlike a fixed
percentile cutoff, this rejects nothing in a group that has no outliers.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.llm.frames import (
    left_join_columns,
    broadcast_if_small,
    bind_once,
    text_or_empty,
    with_struct_fields,
)
from paytally.sources.workspace import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_SKETCH_SIZE = 2048


@dataclass(frozen=True)
class QualitySignal:
    """A quality metric defined as the ratio of two count columns from ``compute_text_stats``."""

    name: str
    count: str
    per: str
    min_spread: float
    """Lower bound on the IQR, since the observed IQR is often zero."""
    two_sided: bool = False

    def value(self) -> Column:
        """Return ``count / per``, or null if the denominator is zero."""
        return F.try_divide(self.count, self.per)


QUALITY_SIGNALS = (
    QualitySignal(
        "word_length", "word_chars", "n_words", min_spread=1.0, two_sided=True
    ),
    QualitySignal("symbols", "n_symbols", "n_words", min_spread=0.04),
    QualitySignal("capitals", "n_capitals", "word_chars", min_spread=0.08),
    QualitySignal("exclamations", "n_exclamations", "n_words", min_spread=0.08),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", min_spread=0.125),
)


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Add count columns computed over the full ``text``; all are 0 for null or empty text.

    ``word_chars`` counts the code points in words, ``n_lines`` the non-blank lines, ``n_dup_lines``
    those that duplicate an earlier line, and ``n_repeat_words`` the words covered by a repeated
    5-gram. ``base_failed`` flags texts that are too short or too repetitive regardless of the fitted
    thresholds. Duplicate rows and other columns are preserved.
    """
    text = text_or_empty()

    def build_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_exclamations": F.octet_length(text)
            - F.octet_length(F.replace(text, F.lit("!"))),
        }
        return F.struct(
            *(stat.cast("bigint").alias(name) for name, stat in stats.items())
        )

    tokenized = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    stats_df = with_struct_fields(
        docs,
        bind_once(tokenized, lambda parts: build_stats(parts["words"], parts["lines"])),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return stats_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def fit_thresholds(
    stats_df: DataFrame,
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS,
    iqr_multiplier: float = 4.0,
    min_documents: int = 50,
) -> DataFrame:
    """Compute ``fences``, each signal's ``low`` and ``high`` bounds, per ``lang`` and ``source``.

    The bounds lie ``iqr_multiplier`` times the IQR beyond the quartiles of the documents that pass
    the base rules. Groups with fewer than ``min_documents`` fall back to language-level and then
    corpus-level bounds; both are computed by merging the group sketches, which avoids another scan.
    A null language or source is treated as a regular grouping value.
    """
    sketches = stage(
        stats_df.where(~F.col("base_failed"))
        .groupBy("lang", "source")
        .agg(
            F.count("*").alias("documents"),
            *_build_signal_columns(
                signals,
                lambda signal: F.kll_sketch_agg_double(signal.value(), _SKETCH_SIZE),
            ),
        )
    )
    merge_aggs = [
        F.sum("documents").alias("documents"),
        *_build_signal_columns(
            signals, lambda signal: F.kll_merge_agg_double(signal.name, _SKETCH_SIZE)
        ),
    ]
    bounds = F.struct(
        *_build_signal_columns(
            signals, lambda signal: _compute_iqr_bounds(signal, iqr_multiplier)
        )
    )
    reliable_bounds = F.when(F.col("documents") >= min_documents, bounds)
    lang_sketches = sketches.groupBy(F.struct("lang").alias("key")).agg(*merge_aggs)
    corpus_bounds = (
        lang_sketches.agg(*merge_aggs)
        .select(F.when(F.col("documents") > 0, bounds))
        .scalar()
    )
    lang_bounds_df = lang_sketches.select("key", reliable_bounds.alias("of_language"))
    group_bounds_df = sketches.select("lang", "source", reliable_bounds.alias("own"))
    return left_join_columns(
        group_bounds_df, F.struct("lang"), lang_bounds_df, ["of_language"]
    ).select(
        "lang",
        "source",
        F.coalesce("own", "of_language", corpus_bounds).alias("fences"),
    )


def apply_rules(
    stats_df: DataFrame,
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS,
    **fit_kwargs
) -> DataFrame:
    """Add ``fences``, ``broken_rules`` and ``kept`` columns to the output of ``compute_text_stats``.

    Bounds are inclusive, and duplicate rows each count toward the thresholds. The input is
    materialized once, so drop ``text`` first unless it is needed downstream. ``fit_kwargs`` are
    passed to ``fit_thresholds``.
    """
    stats_df = stage(stats_df)
    join_key = F.struct("lang", "source")
    thresholds = stage(
        fit_thresholds(stats_df, signals, **fit_kwargs).withColumn("key", join_key)
    )
    row_bytes = (
        F.octet_length(F.concat_ws("", "lang", "source")) + 64 + 32 * len(signals)
    )
    joined_df = left_join_columns(
        stats_df, join_key, broadcast_if_small(thresholds, row_bytes), ["fences"]
    )

    def flag_violation(signal: QualitySignal) -> Column:
        bounds = F.col("fences")[signal.name]
        return F.when(
            ~signal.value().between(bounds["low"], bounds["high"]), signal.name
        )

    flagged_df = joined_df.withColumn(
        "broken_rules", F.array_compact(F.array(*map(flag_violation, signals)))
    )
    return flagged_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    )


def filter_quality_documents(docs: DataFrame, **fit_kwargs) -> DataFrame:
    """Return the documents that pass ``apply_rules``, with their original columns."""
    packed_df = docs.select(F.struct("*").alias("document"), "text", "lang", "source")
    flagged_df = apply_rules(compute_text_stats(packed_df).drop("text"), **fit_kwargs)
    return flagged_df.where("kept").select("document.*")


def _build_signal_columns(
    signals: Sequence[QualitySignal], expr_fn: Callable[[QualitySignal], Column]
) -> list[Column]:
    return [expr_fn(signal).alias(signal.name) for signal in signals]


def _compute_iqr_bounds(signal: QualitySignal, iqr_multiplier: float) -> Column:
    q1, q3 = (
        F.kll_sketch_get_quantile_double(signal.name, F.lit(q)) for q in (0.25, 0.75)
    )
    margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(signal.min_spread))
    low = q1 - margin if signal.two_sided else F.lit(0.0)
    return F.struct(low.alias("low"), (q3 + margin).alias("high"))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, sorting their 64-bit hashes within each row to avoid a shuffle."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_repeated(ngram: Column, index: Column) -> Column:
            return ngram["hash"].isin(
                *(F.get(sorted_ngrams, index + offset)["hash"] for offset in (-1, 1))
            )

        def get_word_positions(ngram: Column) -> Column:
            return F.sequence(ngram["at"], ngram["at"] + REPEAT_WINDOW - 1)

        spans = F.transform(F.filter(sorted_ngrams, is_repeated), get_word_positions)
        return F.size(F.array_distinct(F.flatten(spans)))

    def count_from_hashes(hashes: Column) -> Column:
        indexed_ngrams = F.transform(
            hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))
        )
        has_repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_repeats, bind_once(F.sort_array(indexed_ngrams), count_covered_words)
        ).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, bind_once(hashes, count_from_hashes)
    ).otherwise(0)
