"""Operators that mitigate data skew by distributing hot keys across tasks."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, spark_partition_id

from foldwise.operators import ordering
from foldwise.operators.joins import (
    LookupTable,
    has_hot_key,
    in_large_group,
    salted_join,
)
from tests.support import assert_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half its rows in the null group and a quarter in one other group."""
    return spark.range(4_000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN NULL WHEN id % 4 = 1 THEN 50 ELSE id % 101 END AS grp",
        "pmod(hash(id), 1000) AS value",
    )


def test_window_partitions_are_balanced_under_skew(skewed, many_slices):
    scanned_df = ordering.scan_groups(
        skewed, ["grp"], ["id"], place=ordering.row_position()
    )
    sizes = Counter(
        partition
        for _, partition in scanned_df.select("place", spark_partition_id()).collect()
    )
    assert len(sizes) == 8 and max(sizes.values()) < 4_000 / 8 * 1.5


def test_large_group_detection_is_exact(skewed):
    large_groups = (
        skewed.filter(in_large_group(skewed, ["grp"], 500)).select("grp").distinct()
    )
    assert_rows(large_groups, [(None,), (50,)])
    assert in_large_group(skewed, ["grp"], 2_001) is None


@pytest.mark.parametrize("by", [["grp"], []])
def test_scan_groups_matches_native_window_functions(skewed, many_slices, by):
    value, sort_key = col("value"), col("id")
    scanned_df = ordering.scan_groups(
        skewed,
        by,
        [sort_key.desc()],
        place=ordering.row_position(),
        running=ordering.running_sum(value),
        total=ordering.group_total(value),
        record=ordering.preceding_max(value),
        following=ordering.next_value(value, sort_key),
    )
    window = Window.partitionBy(*by).orderBy(sort_key.desc())
    expected_df = skewed.select(
        "*",
        F.row_number().over(window),
        F.sum(value).over(window),
        F.sum(value).over(window.rowsBetween(*ordering.ALL_ROWS)),
        F.max(value).over(window.rowsBetween(*ordering.PRECEDING_ROWS)),
        lead(value).over(window),
    )
    assert_rows(scanned_df, expected_df.collect())


@pytest.mark.parametrize("top", [3, 1_500, None])
def test_rank_groups_matches_row_number_for_any_limit(skewed, many_slices, top):
    row_number = F.row_number().over(Window.partitionBy("grp").orderBy("value", "id"))
    expected_df = skewed.withColumn("place", row_number).filter(
        col("place") <= (top or 4_000)
    )
    assert_rows(
        ordering.rank_groups(skewed, ["grp"], ["value", "id"], top=top),
        expected_df.collect(),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [10, 1_000])
def test_lookup_join_matches_native_join_above_and_below_broadcast_limit(
    frame, skewed, how, limit
):
    lookup_df = frame(
        [(50, "a"), (50, "b"), (3, "c"), (None, "d"), (-1, "e")], "grp INT, tag STRING"
    )
    lookup = LookupTable(lookup_df, ["grp"], max_broadcast_bytes=limit)
    joined_df = lookup.join_to(skewed, how, spread_by=["id"])
    assert lookup.is_small == (limit == 1_000)
    assert_rows(joined_df, skewed.join(lookup_df, "grp", how).collect())


def test_hot_key_is_split_across_tasks_above_broadcast_limit(spark, many_slices):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup = LookupTable(
        spark.range(30_000).toDF("key"), ["key"], max_broadcast_bytes=0
    )
    joined_df = lookup.join_to(df, spread_by=["id"]).withColumn(
        "task", spark_partition_id()
    )
    sizes = [size for _, size in joined_df.groupBy("task").count().collect()]
    assert sum(sizes) == 30_000 and max(sizes) < 7_500
    assert lookup.table.filter(has_hot_key(df, ["key"])).count() <= 1_000


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError):
        salted_join(skewed, skewed, ["grp"], "full", spread_by=["id"])
