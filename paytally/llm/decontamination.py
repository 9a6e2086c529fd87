"""Detect and remove benchmark contamination in training text, using only built-in Spark functions.

The benchmark's word n-grams are broadcast as a hash table. Each document's n-grams probe it during
the scan, and hash matches are verified against the actual words, so only matches are shuffled. If
the benchmark's measured size is too large to broadcast, a Bloom filter is broadcast instead, and
only the n-grams that pass it are shuffled for verification.

Words are runs of digits, letters and non-ASCII characters, with only A to Z lowercased. Null or
empty text has no words, and long text is never truncated. Duplicate rows get identical results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.llm.bloom import apply_bloom_filter
from paytally.llm.frames import (
    left_join_columns,
    broadcast_if_small,
    document_key,
    is_broadcastable,
    bind_once,
    filter_documents_by_key,
    text_or_empty,
    unique_column_name,
)
from paytally.sources.workspace import stage

WINDOW_WORDS = 10

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"
# Number of hash buckets for the first words of n-grams, which bounds the size of their broadcast.
_OPENING_SLOTS = 1 << 17


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Replace the ``text`` column with ``n_words``, ``hit_words`` and ``item_ids``.

    ``hit_words`` holds the zero-based positions of words in any match of ``window`` consecutive
    words of a benchmark item, or of the whole item if it is shorter. ``item_ids`` holds the matched
    items' ids as sorted, distinct strings; an item with a null id still contributes to
    ``hit_words`` but is not listed. Other columns pass through unchanged.
    """
    key_col = unique_column_name(docs, "_document")
    n_words = F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("bigint")
    counts_df = docs.withColumns({key_col: document_key(), "n_words": n_words}).drop(
        "text"
    )
    array_cols = ["hit_words", "item_ids"]
    row_bytes = 4 * F.size("hit_words") + _estimate_row_bytes(F.col("item_ids"))
    matches_df = broadcast_if_small(
        stage(_find_ngram_matches(docs, benchmark, window)), row_bytes
    )
    joined_df = left_join_columns(
        counts_df, F.col(key_col), matches_df, array_cols
    ).drop(key_col)
    return joined_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in array_cols}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents with no benchmark match, with their columns unchanged."""
    return filter_documents_by_key(
        docs, stage(_find_ngram_matches(docs, benchmark, window).select("key")), "anti"
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, keeping all documents."""
    hit_col = unique_column_name(docs, "_hit_words")
    matches_df = stage(
        _find_ngram_matches(docs, benchmark, window).select(
            "key", F.col("hit_words").alias(hit_col)
        )
    )
    joined_df = left_join_columns(
        docs,
        document_key(),
        broadcast_if_small(matches_df, 64 + 4 * F.size(hit_col)),
        [hit_col],
    )

    def join_unmatched_tokens(tokens: Column) -> Column:
        clean_positions = F.array_except(
            F.sequence(F.lit(0), F.size(tokens) - 1), F.col(hit_col)
        )
        return F.array_join(F.transform(clean_positions, lambda pos: tokens[pos]), "")

    prefix = F.regexp_extract("text", rf"\A[{_SEPARATORS}]*", 0)
    tokens = F.regexp_extract_all("text", F.lit(f"{_WORD}[{_SEPARATORS}]*"), 0)
    clean_text = F.when(
        F.col(hit_col).isNotNull(),
        F.concat(prefix, bind_once(tokens, join_unmatched_tokens)),
    )
    return joined_df.withColumn("text", clean_text.otherwise(F.col("text"))).drop(
        hit_col
    )


def _words() -> Column:
    lowercased = F.translate(text_or_empty(), _ALPHABET.upper(), _ALPHABET)
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0).alias("words")


def _estimate_row_bytes(strings: Column) -> Column:
    return 64 + 16 * F.size(strings) + F.octet_length(F.array_join(strings, ""))


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct benchmark n-gram as ``passage``, with its ``hash`` and ``items``."""
    items_df = benchmark.select(F.col("item_id").cast("string"), _words()).where(
        F.size("words") > 0
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (
        items_df.withColumn("start", F.explode(starts))
        .groupBy(F.slice("words", F.col("start"), window).alias("passage"))
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
        .withColumn("hash", F.xxhash64("passage"))
    )


def _build_candidate_ngrams(docs: DataFrame, benchmark_ngrams: DataFrame) -> DataFrame:
    """Return each document's candidate n-grams as ``window``, with their start positions as ``at``.

    Each word is expanded only to the lengths of the benchmark n-grams that start in its hash
    bucket, so a few short items do not cost an extra pass over the corpus per distinct length.
    """

    def hash_bucket(word: Column) -> Column:
        return F.pmod(F.xxhash64(word), F.lit(_OPENING_SLOTS))

    lengths_df = benchmark_ngrams.groupBy(
        hash_bucket(F.col("passage")[0]).alias("slot")
    ).agg(F.collect_set(F.size("passage")).alias("lengths"))
    # Use a generator: unlike a plain projection, Spark never defers it into the per-n-gram loop.
    tokenized_df = docs.select(
        F.inline(F.array(F.struct(document_key().alias("key"), _words())))
    )
    return (
        tokenized_df.select("*", F.posexplode("words").alias("at", "word"))
        .join(F.broadcast(lengths_df), hash_bucket(F.col("word")) == F.col("slot"))
        .withColumn("length", F.explode("lengths"))
        .select(
            "key", "at", F.slice("words", F.col("at") + 1, "length").alias("window")
        )
    )


def _find_ngram_matches(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return ``hit_words`` and ``item_ids`` for each contaminated document ``key``."""
    benchmark_ngrams = stage(_build_benchmark_ngrams(benchmark, window))
    doc_ngrams = _build_candidate_ngrams(docs, benchmark_ngrams)
    ngram_hash = F.xxhash64("window")
    if is_broadcastable(
        benchmark_ngrams, _estimate_row_bytes(F.concat("passage", "items"))
    ):
        benchmark_ngrams = F.broadcast(benchmark_ngrams)
    else:
        # Force a sort-merge join: Spark estimates the exploded n-grams at the size of their source
        # documents, and neither side is safe to broadcast.
        doc_ngrams = apply_bloom_filter(doc_ngrams, ngram_hash, benchmark_ngrams)
        benchmark_ngrams = benchmark_ngrams.hint("merge")
    # Use between(), since an equality would add the words to the join key and slow every probe.
    words_match = F.col("window").between(F.col("passage"), F.col("passage"))
    matches_df = doc_ngrams.join(
        benchmark_ngrams, (ngram_hash == F.col("hash")) & words_match
    )

    def collect_sorted_union(arrays: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

    positions = F.sequence("at", F.col("at") + F.size("passage") - 1)
    return matches_df.groupBy("key").agg(
        collect_sorted_union(positions).alias("hit_words"),
        collect_sorted_union(F.col("items")).alias("item_ids"),
    )
