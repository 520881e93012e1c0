import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from ebbline.operators import skew
from ebbline.operators.numbering import get_next_key, add_row_numbers
from ebbline.operators.skew import SlicedWindow, lookup_join
from tests.support import to_multiset, frame, ids, physical_plan, shuffles

SCHEMA = "key string, place int, value int"


@pytest.fixture(scope="module")
def lopsided():
    """Return skewed rows: 40% share one hot key and 20% have a null key. ``place`` is unique."""
    rng = random.Random(1)
    keys = ["hot"] * 160 + [None] * 80 + [f"key {i % 40}" for i in range(160)]
    positions = rng.sample(range(1000), len(keys))
    return [
        (key, position, rng.choice([None, *range(50)]))
        for key, position in zip(keys, positions)
    ]


def reference_window_aggregates(rows):
    for key, position, value in rows:
        partition_rows = [row for row in rows if row[0] == key and row[2] is not None]
        preceding = [row[2] for row in partition_rows if row[1] < position]
        following = [row[2] for row in partition_rows if row[1] > position]
        total = sum(row[2] for row in partition_rows)
        yield key, position, value, max(preceding, default=None), min(
            following, default=None
        ), sum(preceding), total


def all_window_aggregates():
    agg_funcs = (skew.max_before, skew.min_after, skew.sum_before, skew.sum_of_all)
    return {func.__name__: func(col("value")) for func in agg_funcs}


def test_distinct_and_scan_share_one_shuffle_without_hot_keys(spark, lopsided):
    df = frame(spark, SCHEMA, lopsided + lopsided[::3])
    window = SlicedWindow.measure(df, ["key"], ["place"])
    result_df = window.scan(window.distinct(df), all_window_aggregates())
    assert shuffles(result_df) == 1
    assert to_multiset(result_df) == to_multiset(
        list(reference_window_aggregates(lopsided))
    )


def test_sliced_window_matches_reference(spark, fine_slices, lopsided):
    df = frame(spark, SCHEMA, lopsided + lopsided[::3])
    window = SlicedWindow.measure(df, ["key"], ["place"])
    assert len(window.cuts) > 10
    assert to_multiset(
        window.scan(window.distinct(df), all_window_aggregates())
    ) == to_multiset(list(reference_window_aggregates(lopsided)))


def test_slice_size_is_bounded_on_skewed_data(spark, fine_slices, lopsided):
    df = frame(spark, SCHEMA, lopsided)
    sliced_df = SlicedWindow.measure(df, ["key"], ["place"]).distinct(df)
    assert (
        max(to_multiset(sliced_df.drop("place", "value")).values())
        <= len(lopsided) / 20
    )


def test_slice_boundaries_from_other_data_do_not_affect_results(
    spark, fine_slices, lopsided
):
    other_df = frame(
        spark,
        SCHEMA,
        [
            (key, position, 0)
            for key in ("hot", "key 3")
            for position in range(400, 500)
        ],
    )
    window = SlicedWindow.measure(other_df, ["key"], ["place"])
    result_df = window.scan(frame(spark, SCHEMA, lopsided), all_window_aggregates())
    assert to_multiset(result_df) == to_multiset(
        list(reference_window_aggregates(lopsided))
    )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, fine_slices, lopsided, how, nulls_match):
    df = frame(spark, SCHEMA, lopsided)
    lookup_df = frame(
        spark,
        "key string, label int",
        [("hot", 1), (None, 2), ("key 3", 3), ("other", 4)],
    )
    condition = expr("key <=> twin" if nulls_match else "key = twin")
    expected_df = df.join(
        lookup_df.withColumnRenamed("key", "twin"), condition, how
    ).drop("twin")
    result_df = lookup_join(df, lookup_df, ["key"], how, nulls_match=nulls_match)
    assert "Union" in physical_plan(result_df)
    assert to_multiset(result_df) == to_multiset(expected_df)


def test_salted_join_matches_plain_join(spark, fine_slices, lopsided):
    left_df = frame(spark, SCHEMA, lopsided)
    labels = [(key, label) for key in ("hot", "key 3", None) for label in range(30)] + [
        ("key 4", 0)
    ]
    right_df = frame(spark, "key string, label int", labels)
    joined_df = skew.salted_join(left_df, right_df, ["key"])
    assert "_left_salt" in physical_plan(joined_df) and "_right_salt" in physical_plan(
        joined_df
    )
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key"))


def test_hot_key_matches_across_integer_types(spark, fine_slices):
    df = frame(spark, "key bigint", [(7,)] * 50)
    assert (
        lookup_join(df, frame(spark, "key int", [(7,)]), ["key"], "semi").count() == 50
    )


@pytest.mark.parametrize("copies", [1, 150])
def test_row_numbers_are_consecutive_in_sort_order(spark, fine_slices, copies):
    values = [None, *range(200), *[77] * copies]
    df = frame(spark, "value int", [(value,) for value in values])
    expected = enumerate([None, *sorted(values[1:])], 1000)
    assert to_multiset(
        add_row_numbers(df, ["value"], "id", 1000).select("id", "value")
    ) == Counter(expected)


@pytest.mark.parametrize("payload", ["id", "0"], ids=["different", "copies"])
def test_tied_rows_are_numbered_across_partitions_regardless_of_payload(spark, payload):
    df = spark.range(100_000).selectExpr(
        "1 AS tie", f"parse_json(string({payload})) AS body", "map(1, 2) AS tags"
    )
    original_setting = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result = (
            add_row_numbers(df, ["tie"], "id")
            .select("id", spark_partition_id().alias("task"))
            .toArrow()
        )
    finally:
        spark.conf.set(
            "spark.sql.adaptive.coalescePartitions.enabled", original_setting
        )
    assert sorted(result["id"].to_pylist()) == list(range(1, 100_001))
    assert max(Counter(result["task"].to_pylist()).values()) < 50_000


def test_next_key_exceeds_max_key_across_tables(spark):
    live_df, archive_df, empty_df = (
        frame(spark, "id int", rows) for rows in ([(3,)], [(9,)], [])
    )
    assert (get_next_key("id", live_df, archive_df), get_next_key("id", empty_df)) == (
        10,
        1,
    )


def test_repeat_rows_spreads_large_counts_across_partitions(spark, fine_slices):
    df = frame(spark, "id int, times bigint", [(1, 0), (2, 4), (3, 41), (4, -1)])
    repeated_df = skew.repeat_rows(df, "times", "copy")
    assert to_multiset(repeated_df) == to_multiset(
        [(2, i) for i in range(4)] + [(3, i) for i in range(41)]
    )
    assert (
        len(
            set(
                ids(
                    repeated_df.filter("id = 3").select(
                        spark_partition_id().alias("id")
                    )
                )
            )
        )
        > 1
    )


def test_struct_join_keys_can_differ_in_nullability(spark, fine_slices):
    df = spark.range(40).selectExpr("struct(0L AS part) AS key")
    lookup_df = frame(spark, "key struct<part: bigint>, value int", [({"part": 0}, 7)])
    assert ids(lookup_join(df, lookup_df, ["key"]), "value") == [7] * 40
