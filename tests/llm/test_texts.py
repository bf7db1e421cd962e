"""Tests that texts reach Python workers intact, in size-bounded Arrow batches."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import array, inline

from emberline.llm.texts import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    map_chunks,
    map_texts,
    struct_array,
)

TEXT_BYTES = 100_000
N_TEXTS = 300


@pytest.fixture
def long_texts(spark):
    return spark.range(N_TEXTS, numPartitions=1).selectExpr(
        f"rpad(id, {TEXT_BYTES}, 'x') AS text"
    )


def test_task_buffer_size_is_bounded_by_batch_size(long_texts):
    def measure_sizes(texts):
        buffer_sizes = [texts.get_total_buffer_size()] * len(texts)
        return struct_array(length=pc.binary_length(texts), held=pa.array(buffer_sizes))

    def measure_chunks(chunks):
        return (
            pa.RecordBatch.from_struct_array(measure_sizes(chunk["text"]))
            for chunk in chunks
        )

    schema = "length int, held bigint"
    map_texts_df = long_texts.select(
        inline(array(map_texts(measure_sizes, schema, "text")))
    )
    for sizes_df in (map_texts_df, map_chunks(long_texts, measure_chunks, schema)):
        lengths, buffer_sizes = zip(*sizes_df.collect())
        assert lengths == (TEXT_BYTES,) * N_TEXTS
        assert max(buffer_sizes) <= BATCH_BYTES + 2 * TEXT_BYTES


def test_preserves_batch_size_from_session_config(spark, configure):
    configure({BATCH_BYTES_CONFIG_KEY: 12345})
    map_texts(pc.binary_length, "int", "text")
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "12345"
