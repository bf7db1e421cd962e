"""Compare spatial joins with a brute-force reference under each execution strategy."""

import math
import random

import pytest
from pyspark.sql import functions as F

from emberline.functions.geo import max_chord_km, to_cartesian
from emberline.operators.cell_tree import CellTree
from emberline.operators.proximity import find_nearest_site, totals_within
from emberline.tuning import BROADCAST_BYTES, GROUP_LIMIT, ROWS_PER_SALT
from tests.comparison import assert_same_rows

SCHEMA = "id bigint, place string, latitude double, longitude double"
STRATEGIES = {
    "direct": {},
    "tree": {GROUP_LIMIT.key: 60},
    "salted tree": {GROUP_LIMIT.key: 60, BROADCAST_BYTES.key: 0, ROWS_PER_SALT.key: 40},
}


@pytest.fixture(params=STRATEGIES)
def strategy(request, configure):
    configure(STRATEGIES[request.param])


def make_random_points(seed):
    """Generate points on a grid, at one location, across the date line, near a pole and worldwide."""
    rng = random.Random(seed)
    distributions = [
        (200, "grid", lambda: (rng.randint(-9, 9) / 64, rng.randint(-9, 9) / 64)),
        (100, "grid", lambda: (0.0, 0.0)),
        (80, "date line", lambda: (rng.gauss(0, 0.05), rng.choice([-179.99, 179.98]))),
        (80, "pole", lambda: (rng.uniform(89.9, 90), rng.uniform(-180, 180))),
        (80, "globe", lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180))),
        (20, "sparse", lambda: (rng.gauss(-5, 0.03), rng.gauss(-55, 0.03))),
        (70, f"only in {seed}", lambda: (0.0, 0.0)),
        (3, "grid", lambda: (None, 0.0)),
        (3, None, lambda: (0.0, 0.0)),
    ]
    points = [
        (place, *sample())
        for count, place, sample in distributions
        for _ in range(count)
    ]
    rng.shuffle(points)
    return [(point_id, *point) for point_id, point in enumerate(points)]


PROBES = make_random_points(1)
SITES = make_random_points(2)


def sites_by_distance(probe, radius_km):
    """Return (km, id) for each site in the probe's place within `radius_km`, nearest first."""
    candidates = []
    for site in SITES:
        if site[1] == probe[1] and None not in (*probe, *site):
            lat_a, lon_a, lat_b, lon_b = map(math.radians, (*probe[2:], *site[2:]))
            lon_term = (
                math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
            )
            km = (
                2
                * 6371
                * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
            )
            candidates.append((round(km, 6), site[0], km))
    return [
        (km, site_id)
        for rounded_km, site_id, km in sorted(candidates)
        if rounded_km <= radius_km
    ]


def collect_nearest_sites(spark, probes, **options):
    probes, sites = (spark.createDataFrame(rows, SCHEMA) for rows in (probes, SITES))
    nearest_df = find_nearest_site(
        probes, sites, ["place"], tie_order=["id"], take={"site": "id"}, **options
    )
    return nearest_df.select("id", "distance_km", "site").collect()


@pytest.mark.usefixtures("strategy")
def test_nearest_site_at_any_distance(spark):
    expected = [
        (p[0], *nearest)
        for p in PROBES
        for nearest in sites_by_distance(p, math.inf)[:1]
    ]
    assert_same_rows(collect_nearest_sites(spark, PROBES), expected)


@pytest.mark.usefixtures("strategy")
def test_nearest_site_within_radius_excludes_self(spark):
    neighbors = {
        p[0]: [hit for hit in sites_by_distance(p, 3) if hit[1] != p[0]] for p in SITES
    }
    expected = [(probe_id, *hits[0]) for probe_id, hits in neighbors.items() if hits]
    assert_same_rows(
        collect_nearest_sites(spark, SITES, radius_km=3, other_than="id"), expected
    )


@pytest.mark.usefixtures("strategy")
def test_aggregates_sites_within_radius(spark):
    probes = spark.createDataFrame(PROBES, SCHEMA)
    sites = spark.createDataFrame(SITES, SCHEMA).selectExpr(
        "*", "1 AS sites", "id AS lowest"
    )
    totals_df = totals_within(
        probes, sites, ["place"], 5, {"sites": F.sum, "lowest": F.min}
    )
    site_ids_by_probe = {
        p[0]: [site_id for _, site_id in sites_by_distance(p, 5)] for p in PROBES
    }
    expected = [
        (probe_id, len(ids), min(ids))
        for probe_id, ids in site_ids_by_probe.items()
        if ids
    ]
    assert_same_rows(totals_df.select("id", "sites", "lowest").collect(), expected)


def test_candidates_per_probe_are_bounded_in_dense_regions(spark):
    def make_dense_points(size, seed):
        return spark.range(size).selectExpr(
            "id AS probe_id",
            "0L AS group_id",
            f"-5 + rand({seed}) / 50 AS latitude",
            f"-55 + rand({seed + 100}) / 50 AS longitude",
        )

    tree = CellTree(
        make_dense_points(20_000, 1).withColumns(to_cartesian()).drop("probe_id"),
        leaf_size=32,
    )
    candidates = tree.nearest_candidates(
        make_dense_points(500, 500).withColumns(to_cartesian("probe_")), max_chord_km(5)
    )
    candidate_counts = [
        row["count"] for row in candidates.groupBy("probe_id").count().collect()
    ]
    assert len(candidate_counts) == 500
    assert max(candidate_counts) <= 64
