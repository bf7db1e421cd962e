"""Exact spatial search for groups that are too large for pairwise comparison.

Each group's sites (the indexed points) are aggregated into nested cubic cells, each level eight
times finer than the last. Probes (the query points) are joined level by level, pruning cells that
cannot affect the result, so each probe scans a few small cells instead of its entire group.

Sites have the columns ``group_id``, ``x``, ``y`` and ``z``. Probes have ``group_id``, ``probe_id``,
``probe_x``, ``probe_y`` and ``probe_z``, and must be materialized. Distances are chords in km.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, nullif

from emberline.functions.geo import AXES, MILLIMETRES_PER_KM, vector_norm
from emberline.operators.joins import LookupTable
from emberline.operators.partitioning import repartition_by_keys
from emberline.workspace import materialize, stage

# Maps a column to an aggregate that can also merge its partial results, such as sum, min or max.
Aggregations = Mapping[str, Callable[[str], Column]]

# Cell sizes range from 1,024 km to a millimetre. Powers of two nest without rounding error.
_CELLS_PER_KM = [8**level / 1024 for level in range(11)]

# Sites within this margin of the nearest distance may still tie with the nearest site.
_TIE_MARGIN_KM = 2 / MILLIMETRES_PER_KM

# Well above the floating-point error of a distance, and well below a millimetre.
_FLOAT_MARGIN_KM = 1e-9

_PROBE_COLUMNS = ("probe_id", "probe_x", "probe_y", "probe_z")


def chord_to_site() -> Column:
    """Return the chord distance from a probe to a site."""
    return vector_norm("{axis} - probe_{axis}")


def bounding_sphere_aggregates() -> list[Column]:
    """Return aggregates for a bounding sphere's ``centre`` and ``radius``, and a ``sample`` point."""
    radius = vector_norm("max({axis}) - min({axis})") / 2 + _FLOAT_MARGIN_KM
    return [
        *(expr(f"(min({axis}) + max({axis})) / 2 AS centre_{axis}") for axis in AXES),
        *(expr(f"first({axis}) AS sample_{axis}") for axis in AXES),
        radius.alias("radius"),
    ]


def apply_aggregations(aggregations: Aggregations) -> list[Column]:
    """Apply each aggregate to its column, keeping the column's name."""
    return [agg_func(name).alias(name) for name, agg_func in aggregations.items()]


class CellTree:
    """A hierarchical grid index, subdivided until each cell has at most ``leaf_size`` sites.

    Sites with identical coordinates cannot be split across cells, so merge them beforehand.
    """

    def __init__(
        self, sites: DataFrame, leaf_size: int, aggregations: Aggregations | None = None
    ) -> None:
        self._totals = aggregations or {}
        self._levels: list[LookupTable] = []
        sites = materialize(sites)
        agg_exprs = [
            count("*").alias("size"),
            *bounding_sphere_aggregates(),
            *apply_aggregations(self._totals),
        ]
        cell_key = _cell_key(0)
        for cells_per_km in _CELLS_PER_KM:
            child_key = _cell_key(cells_per_km)
            children = sites.groupBy(
                cell_key.alias("cell"), child_key.alias("child")
            ).agg(*agg_exprs)
            self._levels.append(LookupTable(children, ["cell"]))
            cell_key = child_key
            if self._levels[-1].table.filter(f"size > {leaf_size}").isEmpty():
                break
        self._leaves = LookupTable(
            sites.withColumn("cell", cell_key).drop("group_id"), ["cell"]
        )

    def nearest_candidates(
        self, probes: DataFrame, max_chord: float, self_id_column: str | None = None
    ) -> DataFrame:
        """Return a few candidate sites per probe, including the nearest site and all ties.

        Each probe's search radius (``reach``) shrinks to the closest sample seen so far, and cells
        beyond it are pruned. If the probes are also sites, pass ``self_id_column``: that column is
        carried through, and the candidates also include the nearest site at a different position.
        """
        min_distance = _chord_to_centre() - col("radius")
        sample_distance = vector_norm("sample_{axis} - probe_{axis}")
        probe_columns = _PROBE_COLUMNS
        if self_id_column:
            probe_columns = (*_PROBE_COLUMNS, self_id_column)
            sample_distance = nullif(sample_distance, lit(0.0))
        min_sample_distance = F.min("to_sample").over(Window.partitionBy("probe_id"))

        frontier = _start_at_root(probes, probe_columns).withColumn(
            "reach", lit(max_chord)
        )
        for level in self._levels:
            frontier = (
                _expand_cells(frontier, level)
                .select(
                    *probe_columns,
                    "reach",
                    "child",
                    min_distance.alias("gap"),
                    sample_distance.alias("to_sample"),
                )
                .filter("gap <= reach")
                .withColumn(
                    "reach", least("reach", min_sample_distance + _TIE_MARGIN_KM)
                )
                .filter("gap <= reach")
                .selectExpr(*probe_columns, "reach", "child AS cell")
            )
        return _expand_cells(frontier, self._leaves).filter(
            chord_to_site() <= col("reach")
        )

    def totals_within(self, probes: DataFrame, max_chord: float) -> DataFrame:
        """Aggregate the sites within ``max_chord`` of each ``probe_id``.

        Cells entirely in range use their precomputed aggregates; only boundary cells are expanded.
        """
        signed_distance = _chord_to_centre() - max_chord
        is_inside = signed_distance < -col("radius")
        is_on_boundary = F.abs(signed_distance) <= col("radius")

        frontier = _start_at_root(probes, _PROBE_COLUMNS)
        matches = []
        for level in self._levels:
            children = _expand_cells(frontier, level)
            matches.append(children.filter(is_inside))
            frontier = children.filter(is_on_boundary).selectExpr(
                *_PROBE_COLUMNS, "child AS cell"
            )
        matches.append(
            _expand_cells(frontier, self._leaves).filter(chord_to_site() <= max_chord)
        )
        return self._per_probe(reduce(DataFrame.union, map(self._per_probe, matches)))

    def _per_probe(self, df: DataFrame) -> DataFrame:
        return df.groupBy("probe_id").agg(*apply_aggregations(self._totals))


def _cell_key(cells_per_km: float, prefix: str = "") -> Column:
    """Return the key of the cell containing a point. At 0 cells per km, a group is one cell."""
    indexes = ", ".join(
        f"floor({prefix}{axis} * {cells_per_km}D) AS {axis}" for axis in AXES
    )
    return expr(f"struct(group_id, {indexes})")


def _expand_cells(frontier: DataFrame, level: LookupTable) -> DataFrame:
    """Join each probe to the child cells or sites of its frontier cells."""
    # A shuffle lookup reads its input twice, which would recompute the search of all higher levels.
    # A checkpoint would propagate the size estimate, whose digit count triples with every level.
    return level.attach_to(
        frontier if level.is_broadcast() else stage(frontier), "inner"
    )


def _chord_to_centre() -> Column:
    return vector_norm("centre_{axis} - probe_{axis}")


def _start_at_root(probes: DataFrame, columns: Sequence[str]) -> DataFrame:
    return repartition_by_keys(probes, "probe_id").select(
        *columns, _cell_key(0, "probe_").alias("cell")
    )
