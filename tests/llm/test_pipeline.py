"""Tests that each corpus pipeline stage's output propagates to the next stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from emberline.workspace import stage
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMA,
    make_document,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import expected_chunks


def test_applies_every_stage_to_edge_case_rows(spark):
    # The email address is synthetic.
    pii_text = f"{generate_text(7, 90)} write to someone@mail.example"
    rows = [
        *EDGE_CASE_ROWS,
        make_document(200, pii_text, source="mail"),
        make_document(201, f"{pii_text} soon"),
    ]
    docs = with_conflicting_columns(make_df(spark, rows))
    results = {}
    input_dtypes = docs.dtypes
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, "unused"))
        results[name] = docs.collect()

    id_counts = {
        name: Counter(row.doc_id for row in result) for name, result in results.items()
    }
    input_id_counts = Counter(row["doc_id"] for row in rows)
    assert input_id_counts - id_counts["language_id"] == Counter([0, 1, 2, 5, None])
    assert id_counts["language_id"] - id_counts["near_dedup"] == Counter([101, 201])
    masked_rows = set(results["pii"]) - set(results["near_dedup"])
    assert [row.text for row in masked_rows] == [
        f"{generate_text(7, 90)} write to <EMAIL>"
    ]
    assert id_counts["pii"] == id_counts["near_dedup"] and id_counts["mixing"][200] == 3
    assert_same_rows(
        [row[:5] for row in results["packing"]], expected_chunks(results["mixing"])
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    pq.write_table(pa.Table.from_pylist([], SCHEMA), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
