"""Exact nearest-neighbour and radius joins between two point sets with common join keys.

*Probes* are the query points and *sites* are the points being searched. Both have ``latitude`` and
``longitude``. Rows with a null key or coordinate never match.

Group sizes are computed first, and groups with no probes or no sites are skipped. Groups with few
probe-site pairs, which is nearly all of them, are joined on their keys and aggregated in the same
task. Large groups are searched with a :class:`~emberline.operators.cell_tree.CellTree`, so no
single task processes an entire skewed group and the cost is not quadratic in the group size.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
)

from emberline.functions.geo import (
    AXES,
    chord_to_arc_km,
    max_chord_km,
    km_to_millimetres,
    to_cartesian,
)
from emberline.operators.cell_tree import (
    CellTree,
    Aggregations,
    chord_to_site,
    apply_aggregations,
)
from emberline.operators.joins import LookupTable
from emberline.operators.key_filter import KeyBloomFilter
from emberline.schema import COORDINATE_COLUMNS
from emberline.tuning import GROUP_LIMIT
from emberline.workspace import materialize


class _JoinInputs(NamedTuple):
    probes: DataFrame
    sites: DataFrame


def find_nearest_site(
    probes: DataFrame,
    sites: DataFrame,
    keys: Sequence[str],
    *,
    tie_order: Sequence[str],
    take: Mapping[str, str],
    radius_km: float = math.inf,
    other_than: str | None = None,
) -> DataFrame:
    """Return the probes that have a site in range, with ``distance_km`` to the nearest one.

    ``take`` maps output column names to the numeric columns to copy from that site. Distance ties
    are broken by ascending ``tie_order``. For a self-join, ``other_than`` names the id column used
    to exclude self-matches.
    """
    site_columns = [f"{column} AS {name}" for name, column in take.items()]
    site_columns.append(f"struct({', '.join(tie_order)}) AS tie_order")
    if other_than:
        site_columns.append(f"{other_than} AS site_id")
    sites = sites.selectExpr(*keys, *COORDINATE_COLUMNS, *site_columns)
    small_groups, large_groups = _split_by_group_size(probes, sites, keys)

    search = _NearestSearch(
        probes.columns, [*take, "distance_km"], radius_km, other_than
    )
    matched_df = search.by_join(small_groups, keys)
    return (
        matched_df
        if large_groups is None
        else matched_df.union(search.by_tree(large_groups))
    )


def totals_within(
    probes: DataFrame,
    sites: DataFrame,
    keys: Sequence[str],
    radius_km: float,
    aggregations: Aggregations,
) -> DataFrame:
    """Return the probes that have a site in range, with ``aggregations`` applied to those sites.

    To count sites, sum a column of ones.
    """
    max_chord = max_chord_km(radius_km)
    small_groups, large_groups = _split_by_group_size(
        probes, sites.select(*keys, *COORDINATE_COLUMNS, *aggregations), keys
    )
    matched_df = (
        small_groups.probes.join(small_groups.sites, list(keys))
        .filter(chord_to_site() <= max_chord)
        .groupBy("probe_id", *probes.columns)
        .agg(*apply_aggregations(aggregations))
        .drop("probe_id")
    )
    if large_groups is None:
        return matched_df

    position_totals = large_groups.sites.groupBy("group_id", *AXES).agg(
        *apply_aggregations(aggregations)
    )
    tree = CellTree(position_totals, _leaf_size(position_totals), aggregations)
    tree_matched_df = large_groups.probes.join(
        tree.totals_within(large_groups.probes, max_chord), "probe_id"
    )
    return matched_df.union(tree_matched_df.select(*probes.columns, *aggregations))


@dataclass(frozen=True)
class _NearestSearch:
    """Join- and tree-based nearest-site search. Both return the probe and result columns."""

    probe_columns: Sequence[str]
    found_columns: Sequence[str]
    radius_km: float
    own_id: str | None

    def by_join(self, small_groups: _JoinInputs, keys: Sequence[str]) -> DataFrame:
        # Encode distance and tie-break rank as one number so Spark can aggregate without sorting.
        sort_key = f"distance_mm * {_pair_limit(small_groups.sites)} + tie_place"
        nearest_exprs = (
            expr(f"min_by({name}, {sort_key}) AS {name}") for name in self.found_columns
        )
        candidates = small_groups.probes.join(
            _with_tiebreak_rank(small_groups.sites, keys), list(keys)
        )
        by_probe = self._measured(candidates).groupBy("probe_id", *self.probe_columns)
        return by_probe.agg(*nearest_exprs).drop("probe_id")

    def by_tree(self, large_groups: _JoinInputs) -> DataFrame:
        # Among co-located sites only the first can match, or the second if the first is the probe.
        eligible_sites = (
            _with_tiebreak_rank(large_groups.sites, ["group_id", *AXES])
            .filter(col("tie_place") <= (2 if self.own_id else 1))
            .drop("tie_place")
        )
        tree = CellTree(eligible_sites, _leaf_size(eligible_sites))
        max_chord = max_chord_km(self.radius_km)
        candidates = self._measured(
            tree.nearest_candidates(large_groups.probes, max_chord, self.own_id)
        )
        nearest_expr = min_by(
            struct(*self.found_columns), struct("distance_mm", "tie_order")
        )
        nearest_sites = candidates.groupBy("probe_id").agg(nearest_expr.alias("winner"))
        return large_groups.probes.join(nearest_sites, "probe_id").select(
            *self.probe_columns, "winner.*"
        )

    def _measured(self, candidates: DataFrame) -> DataFrame:
        if self.own_id:
            candidates = candidates.filter(col(self.own_id) != col("site_id"))
        return (
            candidates.filter(chord_to_site() <= max_chord_km(self.radius_km))
            .withColumn("distance_km", chord_to_arc_km(chord_to_site()))
            .withColumn("distance_mm", km_to_millimetres(col("distance_km")))
        )


def _with_tiebreak_rank(sites: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    tiebreak_window = Window.partitionBy(*partition_keys).orderBy("tie_order")
    return sites.withColumn("tie_place", row_number().over(tiebreak_window))


def _leaf_size(sites: DataFrame) -> int:
    # A probe scans several leaves, so keep them smaller than a group that is joined directly.
    return max(2, GROUP_LIMIT.value(sites.sparkSession) // 4)


def _pair_limit(sites: DataFrame) -> int:
    return GROUP_LIMIT.value(sites.sparkSession) ** 2 // 4


def _split_by_group_size(
    probes: DataFrame, sites: DataFrame, keys: Sequence[str]
) -> tuple[_JoinInputs, _JoinInputs | None]:
    """Add Cartesian coordinates to both sides and split them into small and large groups.

    The second element is ``None`` if there are no large groups.
    """
    not_null_sql = " AND ".join(
        f"{name} IS NOT NULL" for name in (*keys, *COORDINATE_COLUMNS)
    )
    probes = probes.filter(not_null_sql)
    sites = sites.filter(not_null_sql)
    group_sizes = LookupTable(
        probes.selectExpr(*keys, "true AS is_probe")
        .union(sites.selectExpr(*keys, "false"))
        .groupBy(*keys)
        .agg(expr("double(count_if(is_probe)) * count_if(NOT is_probe) AS pairs"))
        .filter("pairs > 0"),
        keys,
    )
    # Pruning sites that share no key with a probe is only worthwhile if it adds no shuffle.
    if group_sizes.is_broadcast():
        candidate_sites = group_sizes.attach_to(sites, "left_semi")
    else:
        candidate_sites = KeyBloomFilter(group_sizes.table, keys).candidates(sites)
    large_keys = group_sizes.table.filter(f"pairs > {_pair_limit(sites)}")
    if large_keys.isEmpty():
        return (
            _with_cartesian_positions(
                probes.repartition(*keys), candidate_sites.repartition(*keys)
            ),
            None,
        )
    large_group_ids = LookupTable(
        large_keys.selectExpr(*keys, "monotonically_increasing_id() AS group_id"), keys
    )
    small_groups = _with_cartesian_positions(
        large_group_ids.attach_to(probes, "left_anti").repartition(*keys),
        large_group_ids.attach_to(candidate_sites, "left_anti").repartition(*keys),
    )
    large_groups = _with_cartesian_positions(
        large_group_ids.attach_to(probes, "inner"),
        large_group_ids.attach_to(sites, "inner"),
    )
    return small_groups, _JoinInputs(
        materialize(large_groups.probes), large_groups.sites.drop(*keys)
    )


def _with_cartesian_positions(probes: DataFrame, sites: DataFrame) -> _JoinInputs:
    """Add Cartesian coordinates to both sides. They compress poorly, so add them post-shuffle."""
    return _JoinInputs(
        _with_probe_id(probes.withColumns(to_cartesian("probe_"))),
        sites.withColumns(to_cartesian()).drop(*COORDINATE_COLUMNS),
    )


def _with_probe_id(probes: DataFrame) -> DataFrame:
    """Add a unique ``probe_id`` to distinguish duplicate probes.

    The ids are non-deterministic across task retries, so they must either be assigned after the
    last shuffle of the search or be materialized.
    """
    return probes.withColumn("probe_id", monotonically_increasing_id())
