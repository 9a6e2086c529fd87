"""Predefined queries that run each operator on a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns one compact row per document or page, with long
outputs replaced by digests. Tokenizer files are loaded from ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm.byte_bpe import encode_texts
from paytally.llm.decontamination import find_contamination
from paytally.llm.frames import text_or_empty
from paytally.llm.html_extraction import extract_main_text
from paytally.llm.jaccard_blocks import SimilarityConfig
from paytally.llm.jaccard_join import JaccardJoin
from paytally.llm.language_id import fit_language_model, identify_languages
from paytally.llm.pii import BASE_KINDS, detect_pii
from paytally.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    with_labels,
)
from paytally.llm.quality_rules import apply_rules, compute_text_stats
from paytally.llm.sharding import assign_shards, with_size_and_hash
from paytally.llm.token_files import read_token_files, write_token_files
from paytally.llm.vocabulary import get_tokenizer_path
from paytally.sources.workspace import new_temp_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained with 20% of the documents held out."""
    docs = _read_texts(spark, data_dir)
    is_held_out = _assign_fold(5) == 0
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    model = fit_quality_model(with_labels(docs.where(~is_held_out), labels, "quality"))
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of four-word shingles."""
    jaccard_join = JaccardJoin(
        _read_texts(spark, data_dir), SimilarityConfig(width=4, percent=85)
    )
    return jaccard_join.components().select(
        "doc_id", "n_shingles", "component_id", "class_id"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with 25% of the documents held out."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = _assign_fold(4) == 2
    model = fit_language_model(
        docs.where(~is_held_out), get_tokenizer_path(MULTILINGUAL_RANKS)
    )
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with a count for each base kind."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return F.concat_ws(":", span["kind"], span["start"], span["end"])

        return F.array_join(F.transform(spans, format_span), ",")

    return detect_pii(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    return encode_texts(
        _read_texts(spark, data_dir), get_tokenizer_path(BYTE_RANKS), decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards balanced by byte size."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", "lang", "source")
    sized_df = with_size_and_hash(docs).withColumn(
        "text_crc32", F.crc32(text_or_empty())
    )
    return assign_shards(sized_df.drop("text"), shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    output_dir = new_temp_path(spark, "tokens")
    write_token_files(
        _read_texts(spark, data_dir),
        output_dir,
        get_tokenizer_path(WORD_TOKENIZER),
        end_id=2,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rules for its language and source."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", "lang", "source")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    flagged_df = apply_rules(compute_text_stats(docs).drop("text"))
    return flagged_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "broken_rules"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")


def _assign_fold(num_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id`` as a string, treating null as the empty string."""
    return F.crc32(text_or_empty("doc_id")) % num_folds
