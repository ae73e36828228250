"""Tests for skew-resistant operators, which spread a hot key across tasks, against brute force."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from civiclake.operators.fuzzy import find_similar_text_pairs
from civiclake.operators.graphs import (
    cluster_by_shared_groups,
    connected_components,
    count_group_neighbours,
)
from civiclake.operators.groups import with_group_aggregates
from civiclake.operators.latest import latest_percentage
from civiclake.operators.neighbours import nearest_neighbours
from civiclake.operators.sequences import build_validity_intervals, with_previous_row
from civiclake.session import create_small_dataframe
from tests.comparing import assert_rows_equal

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

EVENT_SCHEMA = "key int, time timestamp_ntz, value string"


def _make_skewed_events():
    """Return sorted events for a hot key and a few small keys, with 0, 1, 2 or many per day."""
    rng = random.Random(3)
    hours_by_key = {
        0: rng.sample(range(1500), 400),
        1: [5],
        2: [1, 2],
        3: range(0, 200, 30),
    }
    values = [None, "a", "a", "a", "b"]
    return [
        (key, datetime(2024, 1, 1) + timedelta(hours=hour), rng.choice(values))
        for key, hours in hours_by_key.items()
        for hour in sorted(hours)
    ]


def _largest_partition_share(df):
    sizes = Counter(
        partition_id
        for (partition_id,) in df.selectExpr("spark_partition_id()").collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("stretch", [None, "date(time)"])
def test_with_previous_row_crosses_bucket_boundaries(spark, stretch):
    events = _make_skewed_events()
    result_df = with_previous_row(
        create_small_dataframe(spark, events, EVENT_SCHEMA),
        ["key"],
        ["time"],
        ["time"],
        stretch,
    )
    expected = [
        (*event, previous[1] if previous and previous[0] == event[0] else None)
        for previous, event in pairwise([None, *events])
    ]
    assert_rows_equal(
        result_df.select("key", "time", "value", "previous.time"), expected
    )


def test_validity_intervals_merge_across_days(spark):
    events = _make_skewed_events()
    runs = [list(run) for _, run in groupby(events, lambda event: (event[0], event[2]))]
    expected = [
        (
            key,
            start,
            next_run[0][1] if next_run and next_run[0][0] == key else None,
            value,
            len(run),
        )
        for run, next_run in pairwise([*runs, None])
        for key, start, value in run[:1]
    ]
    assert_rows_equal(
        build_validity_intervals(
            create_small_dataframe(spark, events, EVENT_SCHEMA), "key", "time", "value"
        ),
        expected,
    )


def test_latest_percentage_handles_full_timestamp_range(spark):
    midpoint = datetime(5000, 1, 1)
    microsecond = timedelta(microseconds=1)
    times = [
        datetime.min,
        datetime.min + microsecond,
        midpoint - microsecond,
        midpoint,
        datetime.max,
    ]
    rows = [
        (key, value, time)
        for key, (earlier, later) in enumerate(pairwise(times))
        for value, time in ((100, earlier), (key, later), (0, later))
    ]
    df = create_small_dataframe(spark, rows, "key int, value int, time timestamp_ntz")
    expected = [(key, key, time) for key, time in enumerate(times[1:])]
    assert_rows_equal(latest_percentage(df, ["key"], "value", "time"), expected)


def test_group_aggregates_are_added_to_every_row_without_partition_skew(spark):
    df = spark.range(3000).selectExpr("id", "if(id < 2900, NULL, id DIV 2) AS key")
    result_df = with_group_aggregates(df, ["key"], size="count(*)")
    assert_rows_equal(result_df.groupBy("size").count(), [(2900, 2900), (2, 100)])
    assert _largest_partition_share(result_df) < 0.3


@pytest.mark.parametrize(
    ("both_roles", "small_group"), [(True, 8), (True, 4), (False, 2)]
)
def test_group_neighbours_are_counted_once(spark, both_roles, small_group):
    rng = random.Random(5)
    memberships = {
        (rng.choice([0, 0, 1, 1, *range(25)]), rng.randrange(60)) for _ in range(160)
    }
    memberships |= {(group, 0) for group in range(5, 40)} | {(99, 98)}
    rows = [
        (group, n, both_roles or n % 2 == 0, both_roles or n % 2 == 1)
        for group, n in memberships
    ]
    members_by_source = {}
    for group, source_id, is_source, _ in rows:
        members = {
            n
            for other_group, n, _, is_member in rows
            if other_group == group and is_member
        }
        if is_source and members - {source_id}:
            members_by_source.setdefault(source_id, set()).update(members)
    df = create_small_dataframe(
        spark, rows, "group int, id int, is_seeker boolean, is_member boolean"
    )
    expected = [
        (n, len(members - {n}), min(members))
        for n, members in members_by_source.items()
    ]
    assert_rows_equal(count_group_neighbours(df, small_group), expected)


def test_two_large_overlapping_groups_are_counted_without_pair_explosion(spark):
    memberships_df = spark.sql("""SELECT 1 AS group, id FROM range(0, 200000)
           UNION ALL SELECT 2, id FROM range(100000, 300000)""")
    counts_df = count_group_neighbours(
        memberships_df.selectExpr("*", "true AS is_seeker", "true AS is_member")
    )
    assert_rows_equal(
        counts_df.groupBy("n_others").count(), [(199999, 200000), (299999, 100000)]
    )


@pytest.mark.parametrize("n_groups", [3, 5])
def test_mutually_overlapping_groups_are_counted_without_pair_explosion(
    spark, n_groups
):
    group_pairs = list(map(list, combinations(range(n_groups), 2)))
    overlap_size = 100_000 // (n_groups - 1)
    groups = F.lit(group_pairs)[(F.col("id") % len(group_pairs)).cast("int")]
    memberships_df = spark.range(overlap_size * len(group_pairs)).select(
        F.explode(groups).alias("group"), "id"
    )
    counts_df = count_group_neighbours(
        memberships_df.selectExpr("*", "true AS is_seeker", "true AS is_member")
    )
    assert_rows_equal(
        counts_df.groupBy("n_others").count(),
        [(199_999 - overlap_size, overlap_size * len(group_pairs))],
    )


def test_connected_components_merges_edges_across_partitions(spark):
    edges_df = spark.range(400).selectExpr(
        "xxhash64(id) AS child", "xxhash64(id + 1) AS parent"
    )
    components_df = connected_components(edges_df, ties_per_task=50)
    assert [
        n_children
        for _, n_children in components_df.groupBy("parent").count().collect()
    ] == [400]


def test_long_chains_cycles_and_stars_each_form_one_cluster(spark):
    chain = [(f"c{n}", member) for n in range(300) for member in (n, n + 1)]
    cycle = [(f"o{n}", -1 - member % 20) for n in range(20) for member in (n, n + 1)]
    star = [("star", 2**62 + n) for n in range(200)]
    memberships = [*chain, *cycle, *star, ("alone", 999)]
    memberships_df = create_small_dataframe(
        spark, memberships, "group string, member bigint"
    )
    expected = [
        *((n, 0, 301) for n in range(301)),
        *((n, -20, 20) for n in range(-20, 0)),
        *((2**62 + n, 2**62, 200) for n in range(200)),
    ]
    assert_rows_equal(cluster_by_shared_groups(memberships_df), expected)


def _edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        previous_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            substitution_cost = previous_costs[column] + (left_char != right_char)
            costs.append(
                min(costs[-1] + 1, previous_costs[column + 1] + 1, substitution_cost)
            )
    return costs[-1]


@pytest.mark.parametrize(
    ("segments", "crowded_above"), [(3, 256), (5, 256), (8, 256), (5, 1)]
)
def test_similar_text_pairs_match_brute_force(spark, segments, crowded_above):
    rng, texts = random.Random(segments), set()
    for original in ["", "ab", "abab🌻", "ana maria de lima", "aaaaaaaaaaab"] * 60:
        chars = list(original)
        for _ in range(rng.randrange(4)):
            position = rng.randint(0, len(chars))
            chars[position : position + rng.randrange(2)] = rng.choice(
                ["", "a", "é", " "]
            )
        texts.add("".join(chars))
    df = create_small_dataframe(
        spark, [(1, text) for text in texts] + [(2, "ab")], "block int, name string"
    )
    distances = (
        (a, b, _edit_distance(a, b)) for a, b in combinations(sorted(texts), 2)
    )
    expected = [(1, *pair) for pair in distances if pair[2] <= 2]
    assert_rows_equal(
        find_similar_text_pairs(df, ["block"], "name", segments, crowded_above),
        expected,
    )


def test_texts_with_long_common_prefix_are_not_compared_pairwise(spark):
    prefix = "A VERY LONG AND VERY COMMON BEGINNING "
    names_df = spark.range(30_000).selectExpr(
        f"'{prefix}' || left(md5(string(id)), 20) AS name"
    )
    original_name = names_df.first().name
    df = names_df.union(
        create_small_dataframe(spark, [(original_name + "x",)], "name string")
    )
    pairs_df = find_similar_text_pairs(
        df.selectExpr("1 AS block", "name"), ["block"], "name"
    )
    assert_rows_equal(pairs_df, [(1, original_name, original_name + "x", 1)])


def _neighbour_distances(spark, points, k, **options):
    vectors_df = create_small_dataframe(
        spark, enumerate(points.tolist()), "id bigint, vector array<double>"
    )
    result_pdf = nearest_neighbours(vectors_df, k, **options).toPandas()
    result_pdf = result_pdf.sort_values(["id", "neighbour_rank"])
    assert not result_pdf.duplicated(["id", "neighbour_id"]).any()
    assert (result_pdf.id != result_pdf.neighbour_id).all()
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    assert np.allclose(
        result_pdf.distance, distances[result_pdf.id, result_pdf.neighbour_id]
    )
    return (
        result_pdf.distance.to_numpy().reshape(len(points), -1),
        np.sort(distances)[:, 1 : k + 1],
    )


def _make_points_with_dense_cluster():
    points = np.random.default_rng(1).normal(50, 15, (1500, 5)).round()
    points[:500] = points[0]
    points[-1] = 1000
    return points


def test_exact_neighbours_are_found_across_cells(spark):
    actual, expected = _neighbour_distances(
        spark, _make_points_with_dense_cluster(), 5, cell_size=40
    )
    assert np.allclose(actual, expected)


def test_approximate_neighbours_are_within_error_bound(spark):
    points = _make_points_with_dense_cluster()
    actual, exact = _neighbour_distances(
        spark, points, 5, ratio=1.2, margin=1, cell_size=40
    )
    assert (actual <= 1.2 * exact + 1).all()


def test_all_other_vectors_are_neighbours_when_fewer_than_k(spark):
    actual, expected = _neighbour_distances(spark, np.array([[0.0], [3.0], [3.0]]), 5)
    assert np.array_equal(actual, expected)
