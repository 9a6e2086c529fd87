"""Test the size of the Arrow batches sent to Python workers for tables of long texts."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paytally.llm.byte_bpe import encode_texts
from paytally.llm.jaccard_join import JaccardJoin
from paytally.llm.pii import redact_personal_data
from paytally.llm.queries import BYTE_RANKS
from paytally.llm.vocabulary import get_tokenizer_path


def encode(docs):
    return encode_texts(docs, get_tokenizer_path(BYTE_RANKS))


def measure_output_batch_sizes(operator, session) -> list[int]:
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [batch.nbytes]})

    ids_df = session.range(0, 3000, numPartitions=1)
    docs = ids_df.select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 2000).alias("text")
    )
    operator(docs.where("doc_id = 0"))
    return [
        row.bytes for row in docs.mapInArrow(measure_batches, "bytes bigint").collect()
    ]


@pytest.mark.parametrize("operator", [encode, redact_personal_data, JaccardJoin])
def test_operators_limit_arrow_batch_size_for_long_texts(spark, operator):
    batch_sizes = measure_output_batch_sizes(operator, spark.newSession())
    assert sum(batch_sizes) > 30_000_000
    assert max(batch_sizes) < 5_000_000


def test_preserves_session_batch_size_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 500_000)
    assert max(measure_output_batch_sizes(redact_personal_data, session)) < 600_000
