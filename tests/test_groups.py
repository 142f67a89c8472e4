"""Verify that skew handling distributes hot keys across tasks without changing the results."""

import random

import pytest
from pyspark.sql import functions as F

from recension.plans import along
from recension.plans.components import connected_components
from recension.plans.groups import (
    MAX_GROUP_ROWS_SETTING,
    HOT_KEY_BYTES_SETTING,
    SkewAwareGroups,
    top_n_per_group,
)
from recension.plans.ordered import with_global_window_columns
from tests.helpers import (
    assert_same_rows,
    create_df,
    sort_rows,
    get_query_plan,
    collect_sorted_rows,
    settings,
)


@pytest.fixture(scope="module")
def skewed_rows() -> list[dict]:
    rng = random.Random(0)
    keys = ["hot"] * 150 + [None] * 60 + [f"cold {i // 2}" for i in range(90)]
    sort_keys = rng.sample(range(-1000, 1000), len(keys))
    return [
        {
            "k": key,
            "place": sort_key,
            "v": rng.randrange(9) if rng.random() < 0.1 else None,
        }
        for key, sort_key in zip(keys, sort_keys, strict=True)
    ]


@pytest.fixture
def skewed(spark, skewed_rows):
    return create_df(spark, skewed_rows, "k string, place int, v int")


def test_skew_aware_windows_match_full_group_scan(skewed, skewed_rows, as_if_large):
    windowed_df = SkewAwareGroups(skewed, ["k"]).scan(
        skewed,
        ["place"],
        position=along.position(),
        size=along.group_size(),
        highest=along.group_aggregate(F.max, "v"),
        known=along.last_non_null("v"),
        before=along.previous_row("place"),
        after=along.following("place"),
    )
    expected = []
    for key in {row["k"] for row in skewed_rows}:
        group = sorted(
            (row["place"], row["v"]) for row in skewed_rows if row["k"] == key
        )
        padded_rows = [None, *({"place": sort_key} for sort_key, _ in group), None]
        max_value = max((v for _, v in group if v is not None), default=None)
        last_non_null = None
        for i, (sort_key, v) in enumerate(group):
            expected.append(
                (
                    key,
                    sort_key,
                    v,
                    i + 1,
                    len(group),
                    max_value,
                    last_non_null,
                    padded_rows[i],
                    padded_rows[i + 2],
                )
            )
            last_non_null = last_non_null if v is None else v
    assert_same_rows(collect_sorted_rows(windowed_df), expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    right_rows = [
        {"k": key, "w": i}
        for i, key in enumerate(["hot", "hot", None, "cold 1", "absent"])
    ]
    right_df = create_df(spark, right_rows, "k string, w int")
    assert collect_sorted_rows(
        SkewAwareGroups(skewed, ["k"]).join(skewed, right_df, how)
    ) == collect_sorted_rows(skewed.join(right_df, "k", how))


def test_hot_key_is_split_across_partitions(spark, as_if_large):
    df = spark.range(60_000, numPartitions=24).selectExpr(
        "IF(id % 3 = 0, -1, id) AS k", "id * id AS place"
    )
    with settings(
        spark, {MAX_GROUP_ROWS_SETTING: 1000, "spark.sql.adaptive.enabled": False}
    ):
        groups = SkewAwareGroups(df, ["k"])
        windowed_df = groups.scan(df, ["place"], n=along.position())
        joined_df = groups.join(
            df, spark.range(-1, 5).selectExpr("id AS k", "id AS n"), "left"
        )
        for result_df in (windowed_df, joined_df):
            partition_stats = (
                result_df.groupBy(F.spark_partition_id())
                .agg(F.count("*"), F.max("n"))
                .collect()
            )
            assert max(row[1] for row in partition_stats) < 15_000


@pytest.mark.parametrize("hot_bytes", [10**9, -1], ids=["broadcast", "shuffled"])
def test_many_hot_groups_are_all_split(spark, as_if_large, hot_bytes):
    df = spark.range(1500 * 200, numPartitions=16).selectExpr(
        "id % 1500 AS k", "id DIV 1500 AS place"
    )
    with settings(
        spark, {HOT_KEY_BYTES_SETTING: hot_bytes, "spark.sql.adaptive.enabled": False}
    ):
        groups = SkewAwareGroups(df, ["k"])
        windowed_df = groups.scan(df, ["place"], n=along.position())
        joined_df = groups.join(df, spark.range(1500).selectExpr("id AS k")).selectExpr(
            "*", "place + 1 AS n"
        )
        for result_df in (windowed_df, joined_df):
            assert ("Broadcast" in get_query_plan(result_df)) == (hot_bytes > 0)
            grouped = result_df.withColumn("task", F.spark_partition_id()).groupBy("k")
            group_stats = collect_sorted_rows(
                grouped.agg(F.count_distinct("task"), F.expr("count_if(n = place + 1)"))
            )
            assert len(group_stats) == 1500 and all(
                num_partitions > 1 and num_correct == 200
                for _, num_partitions, num_correct in group_stats
            )


def test_chained_scans_do_not_duplicate_upstream_shuffle(skewed, as_if_large):
    groups = SkewAwareGroups(skewed, ["k"])
    chained_df = groups.scan(
        groups.scan(skewed, ["place"], n=along.position()),
        ["-n"],
        back=along.position(),
    )
    assert get_query_plan(chained_df).count("Exchange hashpartitioning") == 1


def test_global_window_is_range_partitioned(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        columns = {
            "total": along.running_sum("id"),
            "before": along.previous_row("id"),
            "size": along.group_size(),
        }
        windowed_df = with_global_window_columns(
            spark.range(1000).repartition(5), ["id"], **columns
        )
        rows = collect_sorted_rows(
            windowed_df.select(
                "id", "total", "before.id", "size", F.spark_partition_id()
            )
        )
    assert [row[:4] for row in rows] == [
        (n, n * (n + 1) // 2, n - 1 if n else None, 1000) for n in range(1000)
    ]
    assert len({row[4] for row in rows}) > 3


def test_top_n_per_group(skewed, skewed_rows):
    expected = [
        (key, sort_key, rank)
        for key in {row["k"] for row in skewed_rows}
        for rank, sort_key in enumerate(
            sorted(row["place"] for row in skewed_rows if row["k"] == key)[:3], start=1
        )
    ]
    assert collect_sorted_rows(
        top_n_per_group(skewed, ["k"], ["place"], 3, "rank"), "k", "place", "rank"
    ) == sort_rows(expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    shuffled_nodes = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:], strict=False),
        *((node, node + 1) for node in range(1000, 1200)),
        *((2100, leaf) for leaf in range(2000, 2100)),
        *[(3000, 3000), (-1, -2), (-2, -1), (-1, -2)],
    ]
    expected_components = [
        range(300),
        range(1000, 1201),
        range(2000, 2101),
        range(-2, 0),
    ]
    result_df = connected_components(
        create_df(spark, [{"a": a, "b": b} for a, b in edges], "a bigint, b bigint")
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (node, nodes[0]) for nodes in expected_components for node in nodes[1:]
    )
