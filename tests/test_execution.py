"""Test that exceeding a size threshold switches execution strategy without changing results."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from meterline.execution import (
    cached,
    collect_bounded,
    materialize_summary,
    run_concurrently,
)
from meterline.operators import joins
from meterline.session import get_checkpoint_dir
from tests.support import assert_rows_equal, get_physical_plan, settings

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "max_rows, source", [(10, "LocalTableScan"), (9, "ExistingRDD")]
)
def test_large_summary_is_checkpointed_without_truncation(spark, max_rows, source):
    summary_df = materialize_summary(spark.range(10), max_rows)
    assert source in get_physical_plan(summary_df)
    assert_rows_equal(summary_df, zip(range(10)))


def test_bounded_collect_fails_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 9 numbers"):
        collect_bounded(spark.range(10), 9, "numbers")


def test_only_outermost_cache_context_unpersists(spark):
    with cached(spark.range(11)) as outer_df:
        with cached(spark.range(11)):
            pass
        assert outer_df.storageLevel.useMemory
    assert not outer_df.storageLevel.useMemory


def test_run_concurrently_returns_results_and_propagates_exceptions(spark):
    assert run_concurrently(spark, {"a": spark.range(2).count, "b": lambda: 5}) == {
        "a": 2,
        "b": 5,
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"a": lambda: 1 / 0})


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize(
    "listed, broadcast, strategy",
    [(3, 3, " IN "), (2, 3, "BroadcastHashJoin"), (2, 2, "salt")],
)
def test_filter_by_keys_returns_all_rows_for_skewed_key(
    spark, monkeypatch, listed, broadcast, strategy
):
    monkeypatch.setattr(joins, "LISTED_KEYS", listed)
    monkeypatch.setattr(joins, "BROADCAST_KEYS", broadcast)
    skewed_df = spark.range(900).withColumn(
        "key", F.greatest(F.col("id") - 300, F.lit(0))
    )
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        filtered_df = joins.filter_by_keys(
            skewed_df, spark.range(3).toDF("key"), spread_by="id"
        )
        assert strategy in get_physical_plan(filtered_df)
        assert_rows_equal(filtered_df, skewed_df.filter("key < 3").collect())


@pytest.mark.parametrize(
    "limit, strategy", [(5, "BroadcastHashJoin"), (4, "SortMergeJoin")]
)
def test_split_by_ids_separates_matched_and_unmatched_rows(
    spark, monkeypatch, limit, strategy
):
    monkeypatch.setattr(joins, "BROADCAST_IDS", limit)
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        matched_df, unmatched_df = joins.split_by_ids(
            spark.range(30), spark.range(10, 20, 2)
        )
        assert strategy in get_physical_plan(matched_df)
        assert_rows_equal(matched_df, zip(range(10, 20, 2)))
        assert_rows_equal(matched_df.union(unmatched_df), zip(range(30)))


def test_filter_by_keys_uses_anti_join_when_few_keys_are_excluded(spark, monkeypatch):
    monkeypatch.setattr(joins, "LISTED_KEYS", 1)
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 2)
    filtered_df = joins.filter_by_keys(
        spark.range(9), spark.range(7), "id", others=spark.range(7, 9)
    )
    assert "LeftAnti" in get_physical_plan(filtered_df)
    assert_rows_equal(filtered_df, zip(range(7)))


def test_large_summary_is_computed_once(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    assert (
        materialize_summary(
            spark.range(10).mapInArrow(count_rows, "id long"), max_rows=3
        ).count()
        == 10
    )
    assert rows_processed.value == 10
