"""Diagnostics for choosing a repair rule: donor availability, imputation error and label impact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, expr, lit

from emberline.functions.geo import MILLIMETRES_PER_KM, km_to_millimetres
from emberline.functions.risk import risk_class
from emberline.operators.joins import lookup_join
from emberline.operators.proximity import find_nearest_site, totals_within
from emberline.operators.repair import (
    REPAIR_CONDITION_BY_MODE,
    REPAIR_RADIUS_KM,
    RepairMode,
    get_load_order_columns,
    repair_from_donors,
)
from emberline.operators.validation import (
    has_valid_coordinates,
    is_rejected,
    is_valid,
    filter_valid_detections,
    with_finite_numbers,
    with_detection_time,
)
from emberline.schema import COORDINATE_COLUMNS, DAY_KEY, MEASURE_COLUMNS
from emberline.workspace import stage

_DAY_LOCATION_COLUMNS = (*DAY_KEY, *COORDINATE_COLUMNS)


def count_donors(raw_df: DataFrame, radius_km: float = REPAIR_RADIUS_KM) -> DataFrame:
    """For each rejected row, count the valid rows with the same day and municipality.

    ``candidates`` counts them all, ``in_range`` those within the radius, and ``same_point`` those
    with identical coordinates.
    """
    locations = _materialize_locations(raw_df)
    valid_df = locations.filter("is_valid")
    rejected_df = locations.filter("NOT is_valid").drop("is_valid")
    daily_counts = valid_df.groupBy(*DAY_KEY).agg(count("*").alias("candidates"))
    same_point_counts = (
        locations.filter(has_valid_coordinates())
        .groupBy(*_DAY_LOCATION_COLUMNS)
        .agg(count_if("is_valid").alias("same_point"), count("*").alias("detections"))
        .filter("same_point BETWEEN 1 AND detections - 1")
        .drop("detections")
    )
    donors = valid_df.withColumn("in_range", lit(1))
    in_range_counts = totals_within(
        rejected_df, donors, DAY_KEY, radius_km, {"in_range": F.sum}
    )
    return (
        lookup_join(
            lookup_join(rejected_df, daily_counts, DAY_KEY),
            same_point_counts,
            _DAY_LOCATION_COLUMNS,
        )
        .select("hotspot_id", "candidates", "same_point")
        .join(in_range_counts.select("hotspot_id", "in_range"), "hotspot_id", "left")
        .select("hotspot_id", "candidates", "in_range", "same_point")
        .fillna(0)
    )


def find_nearest_donors(
    raw_df: DataFrame, radius_km: float = REPAIR_RADIUS_KM
) -> DataFrame:
    """Find each rejected row's nearest donor at any distance, and flag whether it is in range."""
    locations = _materialize_locations(raw_df)
    matched_df = find_nearest_site(
        locations.filter("NOT is_valid"),
        locations.filter("is_valid"),
        DAY_KEY,
        tie_order=["hotspot_id"],
        take={"donor_id": "hotspot_id"},
    )
    is_in_range = km_to_millimetres(col("distance_km")) <= km_to_millimetres(
        lit(radius_km)
    )
    return matched_df.select(
        "hotspot_id", "donor_id", "distance_km", is_in_range.alias("accepted")
    )


def compute_repair_error_by_distance(
    raw_df: DataFrame, radius_km: float = REPAIR_RADIUS_KM
) -> DataFrame:
    """Estimate mean absolute imputation error per 1 km distance band.

    Each valid row is compared with its nearest valid neighbour.
    """
    valid_df = stage(
        filter_valid_detections(raw_df).select(
            "hotspot_id", *_DAY_LOCATION_COLUMNS, *MEASURE_COLUMNS
        )
    )
    pairs = find_nearest_site(
        valid_df,
        valid_df,
        DAY_KEY,
        tie_order=["hotspot_id"],
        take={f"neighbour_{name}": name for name in MEASURE_COLUMNS},
        radius_km=radius_km,
        other_than="hotspot_id",
    )
    km_band = ceil(km_to_millimetres(col("distance_km")) / MILLIMETRES_PER_KM).cast(
        "int"
    )
    return pairs.groupBy(km_band.alias("km_band")).agg(
        count("*").alias("pairs"),
        *(
            expr(f"avg(abs({name} - neighbour_{name})) AS {name}_error")
            for name in MEASURE_COLUMNS
        ),
    )


def compare_risk_classes_by_mode(
    raw_df: DataFrame, radius_km: float = REPAIR_RADIUS_KM
) -> DataFrame:
    """Count municipality-days for each combination of risk classes across the three repair modes.

    A row's donor does not depend on the mode, so the donor search runs only once.
    """
    modes = [mode.value for mode in RepairMode]
    mode_flags = (
        predicate().alias(mode.value)
        for mode, predicate in REPAIR_CONDITION_BY_MODE.items()
    )
    parsed_df = with_detection_time(raw_df).filter("municipio IS NOT NULL")
    columns = dict.fromkeys(
        [*get_load_order_columns(raw_df), *_DAY_LOCATION_COLUMNS, *MEASURE_COLUMNS]
    )
    flagged_df = stage(
        parsed_df.select(*columns, *mode_flags, is_valid().alias("is_valid"))
    )
    valid_df = flagged_df.filter("is_valid")
    rejected_df = flagged_df.filter(" OR ".join(modes)).select(
        *_DAY_LOCATION_COLUMNS, *MEASURE_COLUMNS, *modes
    )
    repaired_df = repair_from_donors(rejected_df, valid_df, radius_km=radius_km)
    usable_df = valid_df.selectExpr(
        *DAY_KEY, "frp", *(f"true AS {mode}" for mode in modes)
    ).union(repaired_df.select(*DAY_KEY, "frp", *modes))
    daily_df = usable_df.groupBy(*DAY_KEY).agg(
        *(expr(f"sum(frp) FILTER (WHERE {mode}) AS frp_{mode}") for mode in modes)
    )
    class_columns = [risk_class(f"frp_{mode}").alias(f"class_{mode}") for mode in modes]
    return daily_df.groupBy(*class_columns).agg(count("*").alias("municipality_days"))


def _materialize_locations(raw_df: DataFrame) -> DataFrame:
    """Materialize each row's id, day, municipality, coordinates and ``is_valid`` flag."""
    flagged_df = with_detection_time(raw_df).select(
        "hotspot_id", *_DAY_LOCATION_COLUMNS, (~is_rejected()).alias("is_valid")
    )
    return stage(with_finite_numbers(flagged_df))
