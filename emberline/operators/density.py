"""DBSCAN clustering for groups that are small enough for pairwise comparison."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from emberline.functions.geo import AXES, max_chord_km, to_cartesian
from emberline.operators.components import Batches, make_root_finder


def cluster_small_groups(
    points: DataFrame, keys: Sequence[str], radius_km: float, min_points: int
) -> DataFrame:
    """Assign each ``hotspot_id`` a ``point_kind`` and ``cluster_id`` within its group.

    Each point is shuffled once. Point pairs are generated only inside a task, one batch at a time.
    """
    z_window = Window.partitionBy(*keys).orderBy("z")
    sorted_points = (
        points.repartition(*keys)
        .withColumns(to_cartesian())
        .withColumn("opens_group", row_number().over(z_window) == 1)
        .sortWithinPartitions(*keys, "z")
        .select("hotspot_id", "opens_group", *AXES)
    )
    id_type = dict(points.dtypes)["hotspot_id"]
    return sorted_points.mapInArrow(
        _make_clusterer(max_chord_km(radius_km), min_points),
        f"hotspot_id {id_type}, point_kind string, cluster_id {id_type}",
    )


def _make_clusterer(max_chord: float, min_points: int) -> Callable[[Batches], Batches]:
    """Build the ``mapInArrow`` function as a closure, so workers don't need this package."""
    find_roots = make_root_finder()

    def find_neighbour_pairs(points: pa.Table) -> np.ndarray:
        """Pair each row with later rows in range, stopping once the ``z`` difference is too large."""
        group = np.cumsum(points["opens_group"].to_numpy())
        x, y, z = (points[axis].to_numpy() for axis in AXES)
        a, pairs = np.arange(len(points), dtype=np.int32), []
        while len(a):
            offset = len(pairs) + 1
            a = a[a + offset < len(points)]
            a = a[(group[a] == group[a + offset]) & (z[a + offset] - z[a] <= max_chord)]
            in_range = a[
                np.sqrt(sum((axis[a] - axis[a + offset]) ** 2 for axis in (x, y, z)))
                <= max_chord
            ]
            pairs.append(np.stack([in_range, in_range + offset]))
        return np.concatenate(pairs, axis=1)

    def cluster_points(points: pa.Table) -> list[pa.RecordBatch]:
        # Rank points by id so that each cluster is labelled with its smallest core point id.
        size = len(points)
        id_order = pc.sort_indices(points["hotspot_id"]).to_numpy()
        a, b = np.argsort(id_order).astype(np.int32)[find_neighbour_pairs(points)]
        is_core = (
            1 + np.bincount(a, minlength=size) + np.bincount(b, minlength=size)
            >= min_points
        )
        is_core_edge = is_core[a] & is_core[b]
        labels = np.where(
            is_core, find_roots(size, a[is_core_edge], b[is_core_edge]), size
        )
        for src, dst in ((a, b), (b, a)):
            is_border_edge = is_core[src] & ~is_core[dst]
            np.minimum.at(labels, dst[is_border_edge], labels[src[is_border_edge]])

        ids = points["hotspot_id"].take(id_order)
        is_noise = labels == size
        kinds = pa.array(["core", "border", "noise"]).take(
            np.where(is_core, 0, 1 + is_noise)
        )
        cluster_ids = ids.take(pa.array(labels, mask=is_noise))
        return pa.table(
            {"hotspot_id": ids, "point_kind": kinds, "cluster_id": cluster_ids}
        ).to_batches()

    def cluster_partition(batches: Batches) -> Batches:
        pending_group = []
        for batch in batches:
            points = pa.Table.from_batches([*pending_group, batch])
            last_group_start = np.flatnonzero(points["opens_group"].to_numpy()).max(
                initial=0
            )
            pending_group = points.slice(last_group_start).to_batches()
            if last_group_start:
                yield from cluster_points(points.slice(0, last_group_start))
        if pending_group:
            yield from cluster_points(pa.Table.from_batches(pending_group))

    return cluster_partition
