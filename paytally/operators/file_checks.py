"""File-level checks that detect duplicate or wrong-month submissions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.functions.dates import extract_file_month
from paytally.model import RUN_KEY
from paytally.operators.routing import arrival_sort_key, is_ledger
from paytally.operators.skew import lookup_join
from paytally.sources.tables import FILE_COLUMNS
from paytally.sources.workspace import checkpoint


def compute_file_fingerprints(workbooks: DataFrame) -> DataFrame:
    """Return each file's metadata with the size and SHA-256 digest of its content."""
    return workbooks.select(
        *FILE_COLUMNS,
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )


def find_duplicate_workbooks(workbooks: DataFrame) -> DataFrame:
    """Find files that are exact duplicates of an earlier file from the same employer.

    The contents are read once, and only their digests are shuffled.
    """
    dedup_keys = ["empresa_id", "size_bytes", "sha256"]
    files = checkpoint(
        compute_file_fingerprints(workbooks).where(F.col("size_bytes") > 0)
    )
    originals = (
        files.groupBy(dedup_keys)
        .agg(
            F.min(arrival_sort_key("ciclo")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    return (
        lookup_join(files, originals, dedup_keys)
        .where(F.col("file_id") != F.col("original.file_id"))
        .select(
            "file_id",
            *RUN_KEY,
            "file_name",
            F.col("original.file_id").alias("original_file_id"),
            F.col("original.ciclo").alias("original_ciclo"),
            (F.col("ciclo") != F.col("original.ciclo")).alias("other_cycle"),
        )
    )


def check_ledger_months(active_files: DataFrame) -> DataFrame:
    """Check whether the month in each active ledger's file name matches its billing month."""
    file_month = F.col("name_ciclo")
    verdict = F.when(file_month.isNull(), "no_month").when(
        file_month == F.col("ciclo"), "match"
    )
    return (
        active_files.where(is_ledger())
        .select(
            *RUN_KEY,
            "file_id",
            extract_file_month(F.col("file_name")).alias("name_ciclo"),
        )
        .withColumn("verdict", verdict.otherwise("mismatch"))
    )
