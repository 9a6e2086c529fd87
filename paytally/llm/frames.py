"""DataFrame helpers shared by the operators. None of them run Python on the executors."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 << 20


def is_broadcastable(staged_df: DataFrame, row_bytes: Column | int = 64) -> bool:
    """Return whether a materialized DataFrame's measured size is within the broadcast limit."""
    return (
        staged_df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def broadcast_if_small(staged_df: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size is within the limit.

    Larger DataFrames fall back to a shuffle join, where adaptive query execution handles key skew.
    """
    return (
        F.broadcast(staged_df) if is_broadcastable(staged_df, row_bytes) else staged_df
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the struct's fields as top-level columns, replacing any columns with the same names."""
    struct_col = unique_column_name(df, "_fields")
    df = df.withColumn(struct_col, struct)
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: F.col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )


def document_key() -> Column:
    """Build a join key that distinguishes documents even when their ids are null or duplicated.

    Only duplicate rows share a key. The key is null-safe, since structs compare equal in a join
    even when their fields are null.
    """
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def left_join_columns(
    df: DataFrame, key: Column, table: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Left join ``table`` on ``key`` and add its ``columns``, which are null for unmatched rows."""
    columns, key_col = list(columns), unique_column_name(df, "_key")
    values_col = unique_column_name(df, "_found")
    lookup_df = table.select(
        F.col("key").alias(key_col), F.struct(*columns).alias(values_col)
    )
    joined_df = df.join(lookup_df, key == F.col(key_col), "left")
    return joined_df.withColumns(
        {name: F.col(values_col)[name] for name in columns}
    ).drop(key_col, values_col)


def filter_documents_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter by ``document_key`` with a ``semi`` or ``anti`` join on the materialized ``keys``."""
    key_col = unique_column_name(docs, "_key")
    keys_df = broadcast_if_small(keys.select(F.col("key").alias(key_col)))
    return docs.join(keys_df, document_key() == F.col(key_col), how)


def text_or_empty(name: str = "text") -> Column:
    """Cast the column to a string, replacing null with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def bind_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return F.transform(F.array(value), func)[0]
