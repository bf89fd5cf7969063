"""Test each distributed operator against a simple Python reference implementation."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from listing_lake.operators import neighbours
from listing_lake.operators import set_systems
from listing_lake.operators.components import connected_components, label_components
from listing_lake.operators.latest import get_latest_records, top_n_per_key
from listing_lake.operators.mutations import delete_where, update_where, upsert
from listing_lake.operators.ordered import compute_average_ranks, with_row_index
from listing_lake.operators.profile import profile_columns
from listing_lake.operators.projection import RANGE_BLOCK_SIZE, explode_range
from listing_lake.operators.quantiles import exact_quantiles, overall_median
from listing_lake.operators.regression import compute_scatter_matrix
from listing_lake.operators.schemas import align
from listing_lake.operators.set_systems import greedy_set_cover, count_shared_elements
from listing_lake.operators.skyline import pareto_front
from listing_lake.sources.literals import create_local_df
from tests.support import assert_rows_equal, get_physical_plan, collect_dicts


@pytest.fixture
def rng():
    return random.Random(7)


def group_rows(rows):
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return groups


def test_get_latest_records_ranks_nulls_lowest_and_preserves_null_values(spark):
    rows = [
        (1, None, "z", 1),
        (1, "a", None, 2),
        (1, "a", "b", None),
        (None, None, None, 4),
    ]
    df = create_local_df(spark, rows, "key int, first string, second string, value int")
    result_df = get_latest_records(
        df, ["key"], ["first", "second"], keep=["value"], rows=count("*")
    )
    assert_rows_equal(result_df, [(1, None, 3), (None, 4, 1)])


def test_exact_quantiles_match_numpy(spark, rng):
    samplers = [
        lambda: rng.lognormvariate(9, 1),
        lambda: 5 + rng.random() * 1e-9,
        lambda: 1.0,
    ]
    samplers += [lambda: float(rng.randint(-3, 3)), lambda: rng.uniform(-1e300, 1e300)]
    cases = product(enumerate(samplers), (1, 2, 7, 900))
    rows = [
        (f"{index}-{size}", sampler())
        for (index, sampler), size in cases
        for _ in range(size)
    ]
    rows += [(None, 1.0), (None, 4.0)]
    df = create_local_df(
        spark, [*rows, (None, None), ("void", None)], "key string, value double"
    )
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "odd": 0.937, "high": 1.0}
    assert_rows_equal(
        exact_quantiles(df, ["key"], "value", "n", **probabilities),
        [
            (
                key,
                len(values),
                *map(float, np.quantile(values, list(probabilities.values()))),
            )
            for key, values in group_rows(rows).items()
        ],
    )


@pytest.mark.parametrize(
    "values", [[], [3], [1, 1000], [5, 5, 5, 9], [-7, 9998, 9999, 10002, 10003, 10**9]]
)
def test_overall_median(spark, values):
    df = create_local_df(spark, [(value,) for value in (*values, None)], "value bigint")
    assert overall_median(df, "value") == (np.median(values) if values else None)


def test_with_row_index_handles_dense_sparse_and_extreme_integers(spark, rng):
    ids = {
        -(2**63),
        2**63 - 1,
        *range(65_000, 66_000),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    }
    rows = [(rng.choice(["a", "a", None]), value) for value in ids]
    result_df = with_row_index(
        create_local_df(spark, rows, "key string, id bigint"), ["key"], "id", "n"
    )
    sorted_ids = {key: sorted(values) for key, values in group_rows(rows).items()}
    assert_rows_equal(
        result_df, [(key, value, sorted_ids[key].index(value)) for key, value in rows]
    )


def test_tied_values_get_average_rank(spark):
    df = create_local_df(
        spark, [(v,) for v in (-2.0, 0.0, -0.0, 7.0, 7.0, 7.0, 7.0001)], "value double"
    )
    assert_rows_equal(
        compute_average_ranks(df, [], "value", "rank"),
        [(-2.0, 1.0), (0.0, 2.5), (7.0, 5.0), (7.0001, 7.0)],
    )


def test_explode_range_emits_every_value_across_blocks(spark):
    last = 2 * RANGE_BLOCK_SIZE + 1
    exploded_df = explode_range(
        create_local_df(spark, [(1,), (last,)], "last int"), "last", "n"
    )
    stats_df = exploded_df.groupBy("last").agg(
        count("*"), count_distinct("n"), F.min("n"), F.max("n")
    )
    assert_rows_equal(stats_df, [(1, 1, 1, 1, 1), (last, last, last, 1, last)])


@pytest.mark.parametrize("chunk_size", [5, 1_000_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, rng, chunk_size):
    chain = rng.sample(range(1000, 2000), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((2500, leaf) for leaf in range(2000, 2200)),
    ]
    edges += [
        (rng.randrange(-150, 150), rng.randrange(-150, 150)) for _ in range(150)
    ] + [(2**62, 2**62)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    components_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint"), "a", "b", chunk_size
    )
    nodes_df = create_local_df(spark, [(node,) for node in components], "id bigint")
    assert_rows_equal(
        label_components(nodes_df, "id", components_df),
        [(n, min(c), len(c)) for n, c in components.items()],
    )


@pytest.mark.parametrize(
    ("k", "grade", "max_distance"),
    [
        (1, None, math.inf),
        (6, None, math.inf),
        (3, None, 0.5),
        (1, np.floor, math.inf),
        (6, np.floor, 2),
    ],
)
def test_knn_matches_brute_force_across_tiles_and_densities(
    spark, rng, monkeypatch, k, grade, max_distance
):
    monkeypatch.setattr(neighbours, "SAMPLES_PER_TILE", 8)
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 40)
    samplers = [
        lambda: [rng.uniform(-9, 9) for _ in range(3)],
        lambda: [rng.gauss(5, 1e-3) for _ in range(3)],
        lambda: [float(rng.randint(0, 3)) for _ in range(3)],
        lambda: [1.0, 1.0, 1.0],
    ]
    targets = [(rng.choice("aaab"), n, rng.choice(samplers)()) for n in range(1200)] + [
        ("rare", -1, [0.0] * 3)
    ]
    queries = [
        (rng.choice(["a", "a", "b", "rare", "absent"]), n, rng.choice(samplers)())
        for n in range(500)
    ]
    queries += [("a", -n, [1e6, rng.random(), 0.0]) for n in range(1, 20)]

    candidates_df = neighbours.find_knn_candidates(
        create_local_df(spark, queries, "group string, id int, point array<double>"),
        create_local_df(spark, targets, "group string, other int, point array<double>"),
        "other",
        k,
        grade,
        max_distance,
        tile_points=32,
    )
    expected = []
    for query_group, query_id, query_point in queries:
        distances = (
            (
                math.sqrt(
                    sum(
                        (a - b) ** 2
                        for a, b in zip(query_point, target_point, strict=True)
                    )
                ),
                target_id,
            )
            for target_group, target_id, target_point in targets
            if target_group == query_group
        )
        distances = [
            (float(grade(d)) if grade else d, target_id) for d, target_id in distances
        ]
        expected += [
            (query_id, target_id, d)
            for d, target_id in sorted(distances)[:k]
            if d <= max_distance
        ]
    in_range_df = candidates_df.filter(col("distance") <= max_distance)
    nearest_df = top_n_per_key(in_range_df, ["id"], ["distance", "other"], k, "rank")
    assert_rows_equal(nearest_df.select("id", "other", "distance"), expected)
    assert candidates_df.count() < len(queries) * len(targets) / 10


def test_pareto_front(spark, rng):
    rows = []
    for row_id in range(900):
        cost = rng.randint(1, 40)
        steps = rng.choice([rng.randint(0, 40), 2**62])
        gain = float(cost + min(steps, 41) + rng.randint(0, 3))
        rows.append((row_id, rng.choice(["a", None]), cost, steps, gain))

    def dominates(left, right):
        no_worse = left[2] <= right[2] and left[3] <= right[3] and left[4] >= right[4]
        return left[1] == right[1] and no_worse and left[2:] != right[2:]

    df = create_local_df(
        spark, rows, "id int, key string, cost bigint, steps bigint, gain double"
    )
    expected = [row for row in rows if not any(dominates(other, row) for other in rows)]
    assert_rows_equal(pareto_front(df, ["key"], "cost", "steps", "gain"), expected)


@pytest.fixture
def sets(rng):
    chained_sets = {
        f"chain{n}": set(range(1000 + 10 * n, 1011 + 10 * n)) for n in range(8)
    }
    random_sets = {
        f"{'zé'[n % 2]}{n}": {0, *rng.sample(range(120), rng.randint(0, 9))}
        for n in range(40)
    }
    return chained_sets | random_sets


def members_of(spark, sets):
    rows = [(name, element) for name, elements in sets.items() for element in elements]
    return create_local_df(spark, rows, "set string, element bigint")


@pytest.mark.parametrize("block_size", [3, 256])
def test_count_shared_elements(spark, sets, block_size):
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if sets[a] & sets[b]
    ]
    assert_rows_equal(
        count_shared_elements(members_of(spark, sets), block_size), expected
    )


def test_the_cover_is_that_of_the_sequential_greedy_rule(spark, sets):
    uncovered, expected = set().union(*sets.values()), []
    while uncovered:
        best_set = min(sets, key=lambda name: (-len(sets[name] & uncovered), name))
        expected.append((best_set, len(sets[best_set] & uncovered)))
        uncovered -= sets[best_set]
    assert_rows_equal(greedy_set_cover(members_of(spark, sets)), expected)


@pytest.mark.parametrize("component_rows", [set_systems.MAX_ROWS_PER_COMPONENT, 560])
def test_set_cover_converges_in_few_iterations_on_long_chain(
    spark, monkeypatch, component_rows
):
    monkeypatch.setattr(set_systems, "MAX_ROWS_PER_COMPONENT", component_rows)
    calls, original_fn = [], set_systems._leading_sets
    monkeypatch.setattr(
        set_systems, "_leading_sets", lambda df: calls.append(df) or original_fn(df)
    )
    sets = {
        f"s{n:03d}": {-n - 1, -n - 2, *range(1000 * n, 1000 * n + 400 - 2 * n)}
        for n in range(192)
    }
    test_the_cover_is_that_of_the_sequential_greedy_rule(spark, sets)
    assert len(calls) == (3 if component_rows > 560 else 6)


def test_set_cover_stays_distributed_when_one_set_overlaps_all_others(spark):
    sets = {
        f"town{n}": {n, *range(1000 + 300 * n, 1300 + 300 * n)} for n in range(20)
    } | {"all": set(range(21))}
    cover_df = greedy_set_cover(members_of(spark, sets))
    assert_rows_equal(cover_df, [("all", 1), *((f"town{n}", 301) for n in range(20))])
    assert "Window" not in get_physical_plan(
        cover_df
    ) and "FlatMapGroups" not in get_physical_plan(cover_df)


def test_least_squares_within_groups(spark):
    np_rng = np.random.default_rng(0)
    group = np_rng.integers(0, 30, 2000)
    x = np.column_stack(
        [
            np_rng.normal(100, 1, 2000),
            np_rng.integers(0, 2, 2000),
            group * 0.1,
            np.zeros(2000),
        ]
    )
    y = x @ [0.5, -2, 0, 0] + np.sin(group) + np_rng.normal(0, 0.1, 2000)
    rows = np.column_stack([group, x, y]).tolist()
    df = create_local_df(
        spark, rows, "g double, a double, b double, c double, d double, y double"
    )

    scatter = compute_scatter_matrix(
        df, [col(name) for name in "abcd"], col("y"), within=["g"]
    )
    expected_coefs, expected_sse, *_ = np.linalg.lstsq(
        np.column_stack([x[:, :2], np.eye(30)[group]]), y
    )
    assert scatter.rows == 2000
    assert scatter.solve() == pytest.approx([*expected_coefs[:2], 0, 0], abs=1e-8)
    assert scatter.squared_error(scatter.solve()) == pytest.approx(expected_sse[0])


def test_profile_columns_compares_typed_values_not_string_representations(spark):
    rows = [
        ("", 0.0, ["a, b"], None),
        ("a", -0.0, ["a", "b"], None),
        ("A", math.nan, [], None),
    ]
    rows += [("a", math.nan, [None], None), (None, math.nan, ["null"], None)]
    df = create_local_df(
        spark, rows, "`The.Text` string, number double, list array<string>, void int"
    )
    expected = [
        ("the.text", 5, 1, 1, 3, 2),
        ("number", 5, 0, 0, 2, 3),
        ("list", 5, 0, 1, 5, 1),
    ]
    assert_rows_equal(profile_columns(df), [*expected, ("void", 5, 5, 0, 0, 0)])
    assert Counter(
        row["table_rows"] for row in collect_dicts(profile_columns(df.limit(0)))
    ) == {0: 4}


def test_upsert_replaces_entire_rows_and_widens_schema(spark):
    target = [(1, 100, "a"), (2, 200, "b"), (2, 201, "b"), (None, 5, "n")]
    target = create_local_df(spark, target, "id int, Price bigint, tag string")
    source = create_local_df(
        spark, [(2, None, 4), (3, 300.5, None)], "ID bigint, price double, floor int"
    )
    merged = upsert(target, source, ["id"])
    expected = [
        (1, 100.0, "a", None),
        (None, 5.0, "n", None),
        (2, None, None, 4),
        (3, 300.5, None, None),
    ]
    assert merged.columns == ["id", "Price", "tag", "floor"]
    assert_rows_equal(merged, expected)
    assert_rows_equal(upsert(merged, source, ["id"]), expected)
    assert_rows_equal(upsert(merged, source.limit(0), ["id"]), expected)


def test_schema_alignment_is_lossless(spark):
    target = spark.sql(
        "SELECT true AS a, array(1) AS b, array(1) AS c, array(named_struct('x', 1)) AS d"
    )
    source = spark.sql(
        "SELECT 2 a, 'text' b, array(1.5D) c, array(named_struct('y', 'z'), NULL) d"
    )
    target, source = align(target, source)
    assert_rows_equal(target, [("true", "[1]", [1.0], [{"x": 1, "y": None}])])
    assert_rows_equal(source, [("2", "text", [1.5], [{"x": None, "y": "z"}, None])])


def test_update_and_delete_skip_rows_where_condition_is_null(spark):
    df = create_local_df(spark, [(1, 2), (0, 5), (None, 7)], "a int, b int")
    swapped_df = update_where(
        df, col("a") > 0, {"a": col("b"), "b": col("a")}, "updated"
    )
    assert_rows_equal(swapped_df, [(2, 1, True), (0, 5, False), (None, 7, False)])
    assert_rows_equal(delete_where(df, col("a") > 0), [(0, 5), (None, 7)])
