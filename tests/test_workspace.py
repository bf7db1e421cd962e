"""Test cleanup of staging tables in the shared directory."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import pytest

from emberline.streaming.batches import for_each_batch
from emberline.workspace import stage, temporary_stages


def get_staging_dir(staged_df):
    return Path(urlparse(staged_df.inputFiles()[0]).path).parent


def test_temporary_stages_cleans_up_only_its_own_dirs_on_failure(spark):
    existing_df = stage(spark.range(3))
    with pytest.raises(OSError, match="simulated stop"), temporary_stages():
        scoped_dir = get_staging_dir(stage(existing_df))
        with ThreadPoolExecutor(1) as pool:
            other_thread_df = pool.submit(stage, existing_df).result()
        assert scoped_dir.exists()
        raise OSError("simulated stop")
    assert not scoped_dir.exists()
    assert (
        existing_df.count()
        == other_thread_df.count()
        == stage(existing_df).count()
        == 3
    )


def test_stream_cleans_up_staging_dirs(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "result")
    staging_dirs = []

    def write_batch(batch_df, batch_id):
        staged_df = stage(batch_df)
        staging_dirs.append(get_staging_dir(staged_df))
        staged_df.write.mode("append").parquet(output_dir)

    spark.range(0, 10, numPartitions=2).write.parquet(input_dir)
    stream_df = (
        spark.readStream.schema("id bigint")
        .option("maxFilesPerTrigger", 1)
        .parquet(input_dir)
    )
    writer = for_each_batch(stream_df, str(tmp_path), write_batch)
    writer.trigger(availableNow=True).start().awaitTermination()
    assert [staging_dir.exists() for staging_dir in staging_dirs] == [False, False]
    assert spark.read.parquet(output_dir).count() == 10
