"""Tests that joins and ordered operators give exact results on skewed data and spread hot keys across partitions."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flowlens.operators.joins import (
    BROADCAST_LIMIT_CONFIG_KEY,
    BloomFilter,
    HotKeys,
    RepeatedJoin,
    measure_size_bytes,
    skew_join,
)
from flowlens.operators.ordered import forward_fill, median_from_ranks, with_ranks
from tests.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.tables import frame


def _make_skewed_tables(spark, hot_key: str = "0"):
    """Return a DataFrame with a third of its rows keyed by the `hot_key` expression, and a lookup table of even keys."""
    skewed_df = spark.range(30_000, numPartitions=12).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    return skewed_df, spark.range(0, 30_000, 2).selectExpr(
        "id AS key", "string(id) AS name"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained_spark, how):
    skewed_df, lookup_df = _make_skewed_tables(strained_spark)
    assert collect_rows(skew_join(skewed_df, lookup_df, ["key"], how)) == collect_rows(
        skewed_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_hot_key_is_spread_across_partitions(spark, hot_key):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    joined_df = skew_join(*_make_skewed_tables(session, hot_key), ["key"])
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 3_500
    )


def test_hot_key_detection_depends_on_shuffle_partition_count(spark):
    session = spark.newSession()
    keys_df = session.range(3_000_000).selectExpr("if(id % 2 = 0, id % 600, id) AS key")
    for num_partitions, expected_count in ((8, 0), (1000, 300)):
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        assert len(HotKeys(keys_df).hashes) == expected_count


def test_lookup_table_is_broadcast_only_within_size_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "0")
    skewed_df, lookup_df = _make_skewed_tables(session)
    session.conf.set(BROADCAST_LIMIT_CONFIG_KEY, measure_size_bytes(lookup_df))
    assert "BroadcastHashJoin" in get_physical_plan(
        skew_join(skewed_df, lookup_df, ["key"])
    )
    session.conf.set(BROADCAST_LIMIT_CONFIG_KEY, measure_size_bytes(lookup_df) - 1)
    assert "Broadcast" not in get_physical_plan(
        skew_join(skewed_df, lookup_df, ["key"])
    )


def test_measured_size_includes_strings_in_nested_types(spark):
    def measure_size(length: int) -> int:
        text_expr = f"repeat('é', {length})"
        return measure_size_bytes(
            spark.range(10).selectExpr(
                f"{text_expr} AS a",
                f"map(1, array(struct({text_expr} AS c), NULL)) AS b",
            )
        )

    assert measure_size(1000) - measure_size(0) == 10 * 2 * 2000


def test_repeated_join_is_reusable_across_lookup_tables(strained_spark):
    skewed_df, lookup_df = _make_skewed_tables(strained_spark)
    with RepeatedJoin(skewed_df, ["key"]) as join:
        for right_df in (lookup_df, lookup_df.filter("key < 100")):
            assert collect_rows(
                join(right_df, measure_size_bytes(right_df))
            ) == collect_rows(skewed_df.join(right_df, "key"))


@pytest.mark.parametrize("hot_key", ["0", "id"])
def test_repeated_join_shuffles_only_lookup_table_with_or_without_skew(
    strained_spark, hot_key
):
    left_df, lookup_df = _make_skewed_tables(strained_spark, hot_key)
    with RepeatedJoin(left_df, ["key"]) as join:
        assert collect_rows(
            join(lookup_df, measure_size_bytes(lookup_df))
        ) == collect_rows(left_df.join(lookup_df, "key"))
        assert (
            get_physical_plan(join(lookup_df, measure_size_bytes(lookup_df))).count(
                "ENSURE_REQUIREMENTS"
            )
            == 1
        )


def test_medians_are_exact_across_partitions(strained_spark):
    rng = random.Random(0)
    groups = {
        "large": [rng.randrange(500) for _ in range(2000)],
        "tied": [1] * 700 + [2] * 700,
        "single": [9],
    }
    df = frame(
        strained_spark,
        "name string, x int",
        [(name, x) for name, values in groups.items() for x in values],
    )
    ranked_df = with_ranks(df.groupBy("name", "x").count(), ["name"], "x")
    assert all(
        count_below == sum(v < x for v in groups[name])
        for name, x, count_below in collect_rows(ranked_df, "name", "x", "below")
    )
    medians_df = ranked_df.groupBy("name").agg(median_from_ranks(F.col("x")))
    assert_rows_equal(
        medians_df,
        [(name, statistics.median(values)) for name, values in groups.items()],
    )


def test_forward_fill_crosses_partitions_but_not_keys(strained_spark):
    rows = [("a", 0, 1), ("b", 0, None), ("b", 1, 2)] + [
        ("b", n, None) for n in range(2, 900)
    ]
    rows += [("b", 900, 3), ("b", 901, None), ("c", 0, None)]
    latest_by_key = defaultdict(lambda: None)
    expected = []
    for key, position, value in rows:
        latest_by_key[key] = value or latest_by_key[key]
        expected.append((key, position, latest_by_key[key]))
    df = frame(strained_spark, "key string, place int, x int", rows)
    assert_rows_equal(forward_fill(df, "key", ["place"], "x"), expected)


@pytest.mark.parametrize(
    ("broadcast_bytes", "most_strangers"), [(2**20, 200), (3000, 4000), (0, 19_000)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, broadcast_bytes, most_strangers
):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_CONFIG_KEY, broadcast_bytes)
    df = session.range(20_000).selectExpr("string(id) AS key", "id % 20 = 0 AS listed")
    flagged_df = BloomFilter(df.filter("listed").select("key"), 1000).mark(
        df, "key", "suspect"
    )
    positive_counts = dict(
        collect_rows(flagged_df.filter("suspect").groupBy("listed").count())
    )
    assert flagged_df.columns == ["key", "listed", "suspect"]
    assert (
        positive_counts[True] == 1000
        and positive_counts.get(False, 0) <= most_strangers
    )
