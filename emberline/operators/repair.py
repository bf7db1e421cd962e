"""Repair rejected detections by nearest-neighbour imputation from a valid detection (the donor).

The donor is the nearest valid detection with the same day and municipality as the rejected row.
Ties are broken by load order. Repaired rows are never used as donors.
"""

import operator
from collections.abc import Sequence
from enum import StrEnum
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    isnotnull,
    lit,
    min_by,
    when,
)

from emberline.functions.values import is_faulty, is_usable
from emberline.operators.joins import lookup_join
from emberline.operators.proximity import find_nearest_site
from emberline.operators.validation import (
    has_faulty_reading,
    is_complete,
    is_rejected,
    is_repairable,
    is_valid,
    normalize_detections,
    with_detection_time,
)
from emberline.schema import (
    COORDINATE_COLUMNS,
    DAY_KEY,
    DETECTION_KEY,
    FAULT_SENTINEL,
    MEASURE_COLUMNS,
)
from emberline.workspace import stage

REPAIR_RADIUS_KM = 5.0


class RepairMode(StrEnum):
    """Controls which rejected detections are recovered when a donor is available."""

    OFF = "off"
    STRICT = "strict"  # rows that are valid after imputation
    PERMISSIVE = (
        "permissive"  # all rows with no missing values, even if they remain invalid
    )


# The predicate that selects the rows eligible for repair in each mode.
REPAIR_CONDITION_BY_MODE = {
    RepairMode.OFF: lambda: lit(False),
    RepairMode.STRICT: is_repairable,
    RepairMode.PERMISSIVE: lambda: is_complete() & is_rejected(),
}


def get_load_order_columns(detections: DataFrame) -> list[str]:
    """Return the columns that define load order, or the detection key for merged detections."""
    if "hotspot_id" in detections.columns:
        return ["hotspot_id"]
    if "line_position" in detections.columns:
        return ["source_file", "line_position"]
    return list(DETECTION_KEY)


class ClassifiedDetections:
    """Raw detections, parsed and classified once into a narrow table for all downstream steps.

    ``rows`` holds the keys, coordinates, measures and ``keep`` columns of every raw row, plus the
    ``is_valid`` and ``needs_donor`` flags. Ties between equidistant donors are broken by
    ``tie_order``, which defaults to load order.
    """

    def __init__(
        self,
        raw_df: DataFrame,
        mode: RepairMode = RepairMode.STRICT,
        keys: Sequence[str] = DAY_KEY,
        keep: Sequence[str] = (),
        tie_order: Sequence[str] = (),
    ) -> None:
        self._mode = mode
        self._keys = keys
        self._tie_order = tie_order or get_load_order_columns(raw_df)
        self._columns = [*keep, *keys, *MEASURE_COLUMNS, *COORDINATE_COLUMNS]
        flagged_df = with_detection_time(raw_df).select(
            *dict.fromkeys([*self._columns, *self._tie_order]),
            is_valid().alias("is_valid"),
            REPAIR_CONDITION_BY_MODE[mode]().alias("needs_donor"),
        )
        self.rows = (
            flagged_df if mode == RepairMode.OFF else stage(flagged_df, compact=True)
        )

    def recovered(self, radius_km: float = REPAIR_RADIUS_KM) -> DataFrame:
        """Return the rejected rows recovered by repair."""
        rejected_df = self.rows.filter("needs_donor").select(*self._columns)
        return repair_from_donors(
            rejected_df,
            self.rows.filter("is_valid"),
            self._keys,
            radius_km,
            self._tie_order,
        )

    def usable(self, radius_km: float = REPAIR_RADIUS_KM) -> DataFrame:
        """Return the union of valid and recovered rows; ``replaced`` is null for valid rows."""
        valid_df = self.rows.filter("is_valid").selectExpr(
            *self._columns, "int(NULL) AS replaced"
        )
        if self._mode == RepairMode.OFF:
            return valid_df
        return valid_df.unionByName(self.recovered(radius_km), allowMissingColumns=True)


def repair_from_donors(
    rejected_df: DataFrame,
    donors: DataFrame,
    keys: Sequence[str] = DAY_KEY,
    radius_km: float = REPAIR_RADIUS_KM,
    tie_order: Sequence[str] = (),
) -> DataFrame:
    """Return the rejected rows that have a donor in range, with faulty readings imputed from it.

    Adds ``replaced``, the number of imputed readings, and ``donor_id`` if the donors have ids.
    Both inputs are scanned more than once, so they should be materialized.
    """
    donor_columns = {f"donor_{name}": name for name in MEASURE_COLUMNS}
    if "hotspot_id" in donors.columns:
        donor_columns["donor_id"] = "hotspot_id"
    matched_df = find_nearest_site(
        rejected_df,
        donors,
        keys,
        tie_order=tie_order or get_load_order_columns(donors),
        take=donor_columns,
        radius_km=radius_km,
    )
    return _impute_faulty_readings(matched_df).drop("distance_km")


def get_recovered_detections(
    raw_df: DataFrame,
    mode: RepairMode = RepairMode.STRICT,
    keys: Sequence[str] = DAY_KEY,
    keep: Sequence[str] = (),
    radius_km: float = REPAIR_RADIUS_KM,
) -> DataFrame:
    """Return the recovered rows with their keys, coordinates, measures and ``keep`` columns."""
    return ClassifiedDetections(raw_df, mode, keys, keep).recovered(radius_km)


def get_usable_detections(
    raw_df: DataFrame,
    mode: RepairMode = RepairMode.STRICT,
    keys: Sequence[str] = DAY_KEY,
    keep: Sequence[str] = (),
    radius_km: float = REPAIR_RADIUS_KM,
) -> DataFrame:
    """Return the union of valid and recovered rows; ``replaced`` is null for valid rows."""
    return ClassifiedDetections(raw_df, mode, keys, keep).usable(radius_km)


def repair_from_same_point(raw_df: DataFrame) -> DataFrame:
    """Impute from other detections with the same day and exact location, without validating rows.

    Each faulty reading is replaced by the first usable value of that measure in the group. Returns
    only the rows that had faulty readings and were fully repaired.
    """
    location_key = [*DAY_KEY, *COORDINATE_COLUMNS]
    detections = normalize_detections(raw_df).dropna(subset=location_key)
    first_usable_exprs = (
        min_by(name, when(is_usable(name), col("hotspot_id"))).alias(f"donor_{name}")
        for name in MEASURE_COLUMNS
    )
    donor_values = (
        detections.groupBy(*location_key)
        .agg(
            *first_usable_exprs,
            (bool_or(has_faulty_reading()) & (count("*") > 1)).alias("is_wanted"),
        )
        .filter("is_wanted")
        .drop("is_wanted")
    )
    imputable_conditions = (
        ~is_faulty(name) | isnotnull(f"donor_{name}") for name in MEASURE_COLUMNS
    )
    matched_df = lookup_join(
        detections.filter(has_faulty_reading()), donor_values, location_key, "inner"
    )
    return _impute_faulty_readings(
        matched_df.filter(reduce(operator.and_, imputable_conditions))
    )


def _impute_faulty_readings(matched_df: DataFrame) -> DataFrame:
    replaced_count = expr(
        " + ".join(f"int({name} <=> {FAULT_SENTINEL})" for name in MEASURE_COLUMNS)
    )
    imputed_columns = {
        name: expr(f"if({name} = {FAULT_SENTINEL}, donor_{name}, {name})")
        for name in MEASURE_COLUMNS
    }
    return (
        matched_df.withColumn("replaced", replaced_count)
        .withColumns(imputed_columns)
        .drop(*(f"donor_{name}" for name in MEASURE_COLUMNS))
    )
