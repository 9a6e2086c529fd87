"""Helpers for building small test corpora. All texts are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "\x00 \x01 \x1c\x1f",
    "İstanbul ÉCOLE straße ΟΔΟΣ é K",
    "no break em 　wide \u0085next  ",
    "日本語のテキスト 😀😀 👩‍👩‍👧",
    "it's they'RE we'll   12,345.6\n\n\n  end  ",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
    "a" * 1001,
]
# Column names that the operators use internally, plus some that are tricky to quote.
CONFLICTING_COLUMN_NAMES = (
    "key _key _found _fields _document _serial _unit row document words hash window at length "
    "digest tag first position group host label count a.b"
).split()


def create_documents_df(spark, texts, ids=None, lang="en", source="web") -> DataFrame:
    """Create a documents DataFrame. ``lang`` and ``source`` take a scalar or a per-row list."""
    texts = list(texts)

    def to_string_array(values) -> pa.Array:
        return pa.array(
            values if isinstance(values, list) else [values] * len(texts), pa.string()
        )

    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": to_string_array(texts),
        "lang": to_string_array(lang),
        "source": to_string_array(source),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns))


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, *output_columns)}
    )


def assert_conflicting_columns_preserved(rows) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMN_NAMES} == {"mine"}


def generate_words(
    random: Random, count: int, syllables: str = "ba ko mi ren tu sal vo di"
) -> list[str]:
    syllable_list = syllables.split()
    return [
        "".join(random.choices(syllable_list, k=random.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(random: Random, count: int, **word_options) -> str:
    return " ".join(generate_words(random, count, **word_options))
