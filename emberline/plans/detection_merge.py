"""Upsert overlapping exports into a table holding the latest version of each detection.

Export rows take precedence over raw table rows. Export rows are ranked by file name, then line
position, and raw rows by load order. The latest row supplies all column values, including nulls.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, expr, lit, row_number

from emberline.operators.key_filter import KeyBloomFilter
from emberline.operators.repair import get_load_order_columns
from emberline.operators.validation import has_identity_columns, normalize_detections
from emberline.plans.raw_load import append_new_files, iter_pending_exports
from emberline.schema import DETECTION_KEY, DETECTION_TYPES
from emberline.sources.tables import TableLayout, Table
from emberline.workspace import stage

MERGED_TYPES = {
    "detected_at": "timestamp_ntz",
    **{name: DETECTION_TYPES[name] for name in DETECTION_KEY[1:]},
    **{name: dtype for name, dtype in DETECTION_TYPES.items() if name != "datahora"},
    "origin": "string",
}
MERGED_LAYOUT = TableLayout(
    MERGED_TYPES | {"winning_export": "string"}, key=DETECTION_KEY
)
UNIDENTIFIED_LAYOUT = TableLayout({"source_file": "string", **DETECTION_TYPES})


def merge_exports(
    raw_df: DataFrame, folder: str, table_path: str, quarantine_path: str
) -> Table:
    """Upsert a folder's new exports into the table, initializing it from ``raw_df`` on first run.

    ``origin`` records a detection's source: ``stored`` (the raw table), ``export`` or ``both``.
    Rows with an incomplete detection key are quarantined.
    """
    spark = raw_df.sparkSession
    table = Table.create(spark, table_path, MERGED_LAYOUT)
    quarantine = Table.create(spark, quarantine_path, UNIDENTIFIED_LAYOUT)
    has_key = coalesce(has_identity_columns(), lit(False))
    if table.is_new():
        detections_df = normalize_detections(raw_df)
        quarantine.replace(detections_df.filter(~has_key))
        latest_df = _deduplicate_keep_latest(
            detections_df.filter(has_key), get_load_order_columns(detections_df)
        )
        table.replace(
            latest_df.selectExpr("*", "'stored' AS origin", "NULL AS winning_export")
        )

    for file_names, exports in iter_pending_exports(spark, folder, table):
        detections_df = stage(normalize_detections(exports.detections()), compact=True)
        append_new_files(quarantine, detections_df.filter(~has_key), file_names)
        incoming_df = stage(
            _deduplicate_keep_latest(
                detections_df.filter(has_key), get_load_order_columns(detections_df)
            ),
            compact=True,
        )
        table.upsert(
            _select_rows_to_upsert(incoming_df, table.read()), source_files=file_names
        )
    return table


def _deduplicate_keep_latest(df: DataFrame, order_columns: Sequence[str]) -> DataFrame:
    """Keep the latest row per detection key. For unique keys, only a hash is shuffled."""
    duplicate_filter = KeyBloomFilter(df, DETECTION_KEY, min_rows=2)
    latest_first_window = Window.partitionBy(*DETECTION_KEY).orderBy(
        *map(desc, order_columns)
    )
    ranked_df = duplicate_filter.candidates(df).withColumn(
        "age", row_number().over(latest_first_window)
    )
    return duplicate_filter.others(df).union(ranked_df.filter("age = 1").drop("age"))


def _select_rows_to_upsert(incoming_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return incoming rows that are new or supersede a target row, with an updated ``origin``."""
    candidates_df = KeyBloomFilter(incoming_df, DETECTION_KEY).candidates(target_df)
    return (
        incoming_df.join(
            candidates_df.select(*DETECTION_KEY, "origin", "winning_export"),
            list(DETECTION_KEY),
            "left",
        )
        .filter("winning_export IS NULL OR source_file >= winning_export")
        .withColumn(
            "origin", expr("if(origin IN ('stored', 'both'), 'both', 'export')")
        )
        .withColumn("winning_export", col("source_file"))
    )
