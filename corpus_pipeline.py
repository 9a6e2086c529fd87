"""Pipeline that converts raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and
is materialized as Parquet, so a failure loses at most one stage. All stages but the last preserve
the input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm.byte_bpe import encode_texts
from paytally.llm.decontamination import drop_contaminated
from paytally.llm.jaccard_join import JaccardJoin
from paytally.llm.pii import redact_personal_data
from paytally.llm.quality_rules import filter_quality_documents
from paytally.llm.queries import BYTE_RANKS, read_corpus_table
from paytally.llm.vocabulary import get_tokenizer_path
from paytally.sources.workspace import stage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive or outliers for their language and source."""
    return filter_quality_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of 5-word shingles, keeping each group's lowest id."""
    return JaccardJoin(docs).deduplicated()


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a 10-gram of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and recompute ``n_chars``. Null text stays null."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``ids`` and ``n_tokens``. Null text produces no tokens."""
    encoded_df = encode_texts(docs, get_tokenizer_path(BYTE_RANKS)).drop("text")
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
