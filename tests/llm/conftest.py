"""Corpus fixtures shared across test modules."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import EDGE_CASE_ROWS, make_df, with_conflicting_columns


@pytest.fixture
def odd_docs(spark: SparkSession) -> DataFrame:
    """Return documents with nulls, empty and long texts, duplicates and conflicting columns."""
    return with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark: SparkSession) -> DataFrame:
    return make_df(spark, [])


@pytest.fixture(scope="session")
def corpus_dir(samples: Path) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def corpus_rows(corpus_dir: str) -> list[dict]:
    """Return the sample corpus documents sorted by ``doc_id``."""
    return (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="session")
def corpus_labels(corpus_dir: str) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    }
