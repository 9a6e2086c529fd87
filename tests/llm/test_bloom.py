"""Test that the Bloom filter has no false negatives and few false positives."""

import pytest
from pyspark.sql import functions as F

from paytally.llm import bloom
from tests.llm.corpus import with_conflicting_columns


@pytest.mark.parametrize(
    "max_blocks, most_others", [(1 << 19, 95), (100, 5000), (1, 95_000)]
)
def test_no_false_negatives_at_any_saturation(
    spark, monkeypatch, max_blocks, most_others
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    df = with_conflicting_columns(spark.range(100_000), "_block", "_word0")
    members_df = spark.range(5000).select(F.xxhash64("id").alias("hash"))
    filtered_df = bloom.apply_bloom_filter(df, F.xxhash64("id"), members_df)
    true_positives, false_positives = filtered_df.agg(
        F.count_if(df.id < 5000), F.count_if(df.id >= 5000)
    ).first()
    assert filtered_df.columns == df.columns
    assert true_positives == 5000 and false_positives <= most_others


def test_empty_filter_rejects_all_rows(spark):
    assert bloom.apply_bloom_filter(
        spark.range(100), F.xxhash64("id"), spark.range(0).toDF("hash")
    ).isEmpty()
