"""Cluster detections into connected components by spatial and temporal proximity.

Space is divided into cubes whose diagonal is the link radius, so all points in a cube are connected
without pairwise comparisons, and the graph has one node per cube rather than per detection.
A cube has a bounded number of neighbours regardless of detection density.

Neighbouring cubes are first linked using one sample point each, which yields partial components
(the ``piece`` column). The remaining points are compared only where a link could still merge two
different partial components.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from emberline.functions.geo import AXES, max_chord_km, to_cartesian, vector_norm
from emberline.operators.cell_tree import bounding_sphere_aggregates
from emberline.operators.components import connected_components
from emberline.operators.joins import lookup_join, selective_lookup_join
from emberline.operators.proximity import find_nearest_site
from emberline.schema import COORDINATE_COLUMNS
from emberline.workspace import materialize, stage

CUBE_COLUMNS = ("cube_x", "cube_y", "cube_z")

# Keep the cube diagonal slightly below the radius to allow for floating-point error.
_EDGE_PER_RADIUS = 0.999 / math.sqrt(3)

# The neighbour search joins cubes by block; connected components are first computed per region.
_CUBES_PER_BLOCK = 12
_BLOCKS_PER_REGION = 21


def with_cube(detections: DataFrame, radius_km: float) -> DataFrame:
    """Add Cartesian coordinates and ``CUBE_COLUMNS``.

    Any two points in the same cube are within the radius of each other.
    """
    cube_indexes = {f"cube_{axis}": expr(_cube_index(axis, radius_km)) for axis in AXES}
    return detections.withColumns(to_cartesian()).withColumns(cube_indexes)


def with_component(
    detections: DataFrame, keys: Sequence[str], radius_km: float, days_apart: int
) -> DataFrame:
    """Add a ``component`` id that detections share if and only if they are transitively linked.

    Two detections are linked if they match on ``keys``, lie within the radius, and their dates
    differ by at most ``days_apart``. Keys and coordinates must not be null.
    """
    cube_key = [*keys, "data", *CUBE_COLUMNS]
    points = stage(with_cube(detections, radius_km).drop(*AXES), compact=True)
    by_cube = points.withColumns(to_cartesian()).groupBy(*cube_key)
    cubes = materialize(
        by_cube.agg(F.min("hotspot_id").alias("node"), *bounding_sphere_aggregates())
    )
    neighbours = stage(
        _find_neighbouring_cubes(cubes, keys, radius_km, days_apart), compact=True
    )

    partial_components = connected_components(
        neighbours.filter("is_linked"), locality="region"
    )
    cubes = stage(
        cubes.join(partial_components, "node", "left").selectExpr(
            *cube_key, "node", "coalesce(component, node) AS piece"
        ),
        compact=True,
    )
    merged_components = connected_components(
        _verify_candidate_links(
            points, cubes, neighbours.filter("NOT is_linked"), cube_key, radius_km
        )
    )
    components = lookup_join(
        cubes, merged_components.toDF("piece", "component"), ["piece"]
    ).selectExpr(*cube_key, "coalesce(component, piece) AS component")
    return lookup_join(points, components, cube_key, "inner").select(
        *detections.columns, "component"
    )


def _cube_index(coordinate: str, radius_km: float) -> str:
    return f"floor(({coordinate}) / {radius_km * _EDGE_PER_RADIUS}D)"


def _block_index(coordinate: str, radius_km: float) -> str:
    return f"floor({_cube_index(coordinate, radius_km)} / {_CUBES_PER_BLOCK})"


def _find_neighbouring_cubes(
    cubes: DataFrame, keys: Sequence[str], radius_km: float, days_apart: int
) -> DataFrame:
    """Return each distinct cube pair (``a``, ``b``) whose bounding spheres are within the radius.

    ``is_linked`` is true if their sample points are also within the radius; the other pairs are
    candidate links that still need verification.
    """
    max_chord = max_chord_km(radius_km)
    geometry_columns = [
        f"{prefix}_{axis}" for prefix in ("centre", "sample") for axis in AXES
    ]
    days_per_block = 2 * days_apart + 1
    block_ranges = {
        f"block_{axis}": [
            _block_index(f"centre_{axis} {sign} (radius + {max_chord / 2}D)", radius_km)
            for sign in "-+"
        ]
        for axis in AXES
    }
    block_ranges["block_days"] = [
        f"floor((unix_date(data) + {offset}) / {days_per_block})"
        for offset in (0, days_apart)
    ]

    # Cubes in range overlap once each is padded by half the range, so they share a block. Both
    # sides of the self-join are then identical and are shuffled only once. To deduplicate pairs,
    # keep only their first shared block: the one where there is no dimension in which both cubes
    # extend from an earlier block (tracked by the ``continued`` bitmask).
    blocked_df = cubes.selectExpr(
        *keys, "node", "data", "radius", *geometry_columns, "0 AS continued"
    )
    for block, (first, last) in block_ranges.items():
        blocked_df = blocked_df.withColumn(
            block, expr(f"explode(sequence({first}, {last}))")
        )
        blocked_df = blocked_df.withColumn(
            "continued", expr(f"2 * continued + int({block} > {first})")
        )

    min_distance = vector_norm("a.centre_{axis} - b.centre_{axis}") - expr(
        "a.radius + b.radius"
    )
    sample_distance = vector_norm("a.sample_{axis} - b.sample_{axis}")
    region_sql = ", ".join(f"block_{axis} DIV {_BLOCKS_PER_REGION}" for axis in AXES)
    return (
        blocked_df.alias("a")
        .join(blocked_df.alias("b").hint("merge"), [*keys, *block_ranges])
        .filter("a.node < b.node AND (a.continued & b.continued) = 0")
        .filter(
            expr(f"abs(datediff(a.data, b.data)) <= {days_apart}")
            & (min_distance <= max_chord)
        )
        .select(
            col("a.node").alias("a"),
            col("b.node").alias("b"),
            expr(f"xxhash64({region_sql}, trunc(a.data, 'month')) AS region"),
            (sample_distance <= max_chord).alias("is_linked"),
        )
    )


def _verify_candidate_links(
    points: DataFrame,
    cubes: DataFrame,
    candidate_links: DataFrame,
    cube_key: Sequence[str],
    radius_km: float,
) -> DataFrame:
    """Verify, at point level, the candidate links that would merge two partial components."""
    partial_components = cubes.select("node", "piece")
    cross_component_links = materialize(
        candidate_links.join(partial_components.toDF("a", "piece_a"), "a")
        .join(partial_components.toDF("b", "piece_b"), "b")
        .filter("piece_a != piece_b")
        .select("a", "b")
    )
    source_cubes = selective_lookup_join(
        cubes, cross_component_links.toDF("node", "asked"), ["node"]
    )
    target_cubes = selective_lookup_join(
        cubes.withColumnRenamed("node", "asked"),
        cross_component_links.selectExpr("b AS asked").distinct(),
        ["asked"],
    )
    matched_df = find_nearest_site(
        materialize(
            selective_lookup_join(points, source_cubes, cube_key).select(
                "asked", "piece", *COORDINATE_COLUMNS
            )
        ),
        materialize(
            selective_lookup_join(points, target_cubes, cube_key).drop(*cube_key)
        ),
        ["asked"],
        tie_order=["hotspot_id"],
        take={"other_piece": "piece"},
        radius_km=radius_km,
    )
    return matched_df.selectExpr("piece AS a", "other_piece AS b").distinct()
