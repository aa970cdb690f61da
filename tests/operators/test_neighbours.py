import numpy as np
import pytest

from tablework.operators.neighbours import search as searching
from tablework.operators.neighbours import tiles
from tablework.operators.neighbours.cells import KDTreePartitioner
from tablework.operators.neighbours.search import ProbeLimits, find_nearest_neighbours
from tablework.operators.neighbours.tiles import LEAF_POINTS, LeafIndex
from tests.support import collect_dicts

RNG = np.random.default_rng(8)
POINT_CLOUDS = {
    "smooth": RNG.normal(size=(900, 5)),
    "lattice with ties": RNG.integers(6, size=(900, 3)) / 3 + 0.1,
    "a third are copies": np.vstack([np.ones((300, 2)), RNG.normal(size=(600, 2))]),
    "far from the origin, with outliers": RNG.standard_cauchy(size=(900, 2)) + 1e6,
    "no axis to cut": np.eye(120)[RNG.integers(120, size=900)],
}


@pytest.fixture
def search(frame):
    def run_search(
        queries: np.ndarray, points: np.ndarray, k: int, **options
    ) -> list[dict]:
        queries_df = frame(
            enumerate(queries.tolist()), "query int, vector array<double>"
        )
        points_df = frame(
            [(n, -n, v) for n, v in enumerate(points.tolist())],
            "id int, label int, vector array<double>",
        )
        return collect_dicts(
            find_nearest_neighbours(queries_df, points_df, k, **options), "query"
        )

    return run_search


@pytest.mark.parametrize("cell_rows", [16, 10_000])
@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_neighbours_match_brute_force_search(search, cloud, cell_rows):
    queries = POINT_CLOUDS[cloud][::4]
    points = POINT_CLOUDS[cloud][1:]
    results = search(queries, points, 7, cell_rows=cell_rows)
    assert len(results) == len(queries)
    for query, row in zip(queries, results):
        distances = np.linalg.norm(points - query, axis=1)
        nearest = np.argsort(distances.round(9), kind="stable")[:7]
        assert row["ids"] == nearest.tolist() and row["labels"] == (-nearest).tolist()
        assert row["distances"] == pytest.approx(distances[nearest])


@pytest.mark.parametrize("cell_rows", [16, 10_000])
def test_more_probes_improve_recall_at_any_cell_size(search, cell_rows):
    queries = POINT_CLOUDS["smooth"][:200]
    points = POINT_CLOUDS["smooth"][200:]
    kth_distances = np.array(
        [np.sort(np.linalg.norm(points - query, axis=1))[4] for query in queries]
    )

    def compute_recall(probes: ProbeLimits) -> float:
        results = search(queries, points, 5, probes=probes, cell_rows=cell_rows)
        assert all(len(set(row["ids"])) == 5 for row in results)
        return np.mean(
            [row["distances"] for row in results] <= kth_distances[:, None] + 1e-9
        )

    assert (
        compute_recall(ProbeLimits(cells=1, leaves=1))
        < 0.9
        < compute_recall(ProbeLimits(cells=8, leaves=5))
    )


def test_probe_limit_bounds_comparisons_per_query():
    points = RNG.normal(size=(20_000, 14))
    result = LeafIndex(points).search(
        points[:100], 5, np.full(100, np.inf), 0, probes=10
    )
    assert result.comparisons <= 100 * 10 * LEAF_POINTS


@pytest.mark.parametrize("point_count, cell_rows", [(0, 16), (3, 16), (30, 4)])
def test_returns_all_points_when_fewer_than_k(search, point_count, cell_rows):
    (row,) = search(
        np.zeros((1, 1)),
        np.arange(float(point_count))[:, None],
        50,
        cell_rows=cell_rows,
    )
    assert row["ids"] == list(range(point_count))


def test_radius_search_prunes_most_cells():
    points = RNG.random((20_000, 2))
    partitioner = KDTreePartitioner.fit(points, 50)
    cell_ids = partitioner.locate(points)
    nonempty_cells = np.unique(cell_ids)
    boxes = partitioner.boxes(
        nonempty_cells,
        *(
            np.array([agg(points[cell_ids == cell], 0) for cell in nonempty_cells])
            for agg in (np.min, np.max)
        ),
    )
    query_indices, _ = partitioner.within_reach(
        boxes, points, np.full(len(points), 0.01)
    )
    assert len(nonempty_cells) > 400 and len(query_indices) < 3 * len(points)


@pytest.mark.parametrize("query_count", [0, 1])
def test_skips_cells_without_queries(search, query_count):
    points = POINT_CLOUDS["smooth"]
    assert [
        row["ids"] for row in search(points[:query_count], points, 1, cell_rows=16)
    ] == [[0]] * query_count


def test_query_fan_out_stays_bounded_as_point_count_grows(search, monkeypatch):
    original_plan_visits = searching._PartitionedPoints.plan_visits
    visit_counts = []

    def plan_visits_spy(*args):
        visits_df = original_plan_visits(*args)
        visit_counts.append(visits_df.count())
        return visits_df

    monkeypatch.setattr(searching._PartitionedPoints, "plan_visits", plan_visits_spy)
    points = np.random.default_rng(9).normal(size=(280_000, 14))
    for count in (70_000, 280_000):
        results = search(points[:50], points[:count], 30)
        assert (
            results[7]["ids"]
            == np.argsort(np.linalg.norm(points[:count] - points[7], axis=1))[
                :30
            ].tolist()
        )
    assert visit_counts[1] < 1.5 * visit_counts[0]


@pytest.mark.parametrize("cloud", ["smooth", "lattice", "outliers"])
def test_large_tile_search_is_exact_with_few_comparisons(cloud, monkeypatch):
    monkeypatch.setattr(tiles, "_MOST_CANDIDATES", 500)
    rng = np.random.default_rng(10)
    shape = (30_000, 4)
    clouds = (
        rng.normal(size=shape),
        rng.integers(12, size=shape) / 3,
        rng.standard_cauchy(size=shape) + 1e6,
    )
    points = dict(zip(["smooth", "lattice", "outliers"], clouds))[cloud]
    result = tiles.PointTree(points[200:]).search(
        points[:200], 9, np.full(200, np.inf), 1e-9
    )
    for query_index, query in enumerate(points[:200]):
        distances = np.linalg.norm(points[200:] - query, axis=1)
        nearest_with_ties = np.flatnonzero(distances <= np.sort(distances)[8] + 1e-9)
        assert (
            sorted(result.point[result.query == query_index])
            == nearest_with_ties.tolist()
        )
    assert result.comparisons < 200 * len(points) / 10


def test_merge_partition_count_scales_with_neighbour_count(frame, monkeypatch):
    monkeypatch.setattr(searching, "_NEIGHBOURS_PER_TASK", 9)
    rows = [(n, n, vector) for n, vector in enumerate(POINT_CLOUDS["smooth"].tolist())]
    points_df = frame(rows, "id int, label int, vector array<double>")
    result_df = find_nearest_neighbours(
        points_df.selectExpr("id as query", "vector"), points_df, 3, cell_rows=300
    )
    assert result_df.rdd.getNumPartitions() == 300


def test_search_partition_count_scales_with_cell_visits(spark):
    def count_partitions(visit_count: int) -> int:
        visits_df = spark.range(visit_count).selectExpr(
            "id as query", "int(id % 100) as cell"
        )
        return partitioned.meet(
            visits_df, lambda queries, _: queries, visits_df.schema.toDDL()
        ).rdd.getNumPartitions()

    points_df = spark.range(20_000).selectExpr(
        "id", "id as label", "array(double(id)) as vector"
    )
    partitioned = searching._PartitionedPoints(points_df, 20_000, 8192)
    baseline_partitions = count_partitions(100)
    assert count_partitions(baseline_partitions * 300_000) > baseline_partitions
