"""Test that incrementally loaded tables handle replays and recover from interrupted writes."""

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from meterline.jobs.archive import TripArchive
from meterline.jobs.trip_table import TripTable
from meterline.sources import stored, versioned
from meterline.sources.stored import (
    SPAN_BATCHES,
    BatchTable,
    CountLog,
    UpdateLog,
    save_table,
)
from tests.support import (
    CSV_HEADER,
    Stopped,
    assert_rows_equal,
    make_csv_line,
    make_file_rows,
    create_table_df,
    make_message,
    numbered,
    fail_before_batch_write,
    make_trip,
)


def test_existing_table_is_never_overwritten(spark, tmp_path):
    saved_df = save_table(spark.range(3), f"{tmp_path}/table")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save_table(spark.range(5), f"{tmp_path}/table")
    assert saved_df.count() == 3


def test_batch_writes_are_idempotent_and_uncommitted_batches_are_ignored(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty() and table.next_batch() == 0
    table.write(2, spark.range(2))
    table.write(2, spark.range(2))
    table.write(10, spark.range(1))
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    spark.range(9).write.options(**no_success_marker).parquet(
        f"{tmp_path}/batch=11/attempt=unfinished"
    )

    assert table.batches() == [2, 10]
    assert_rows_equal(table.read(), [(0, 2), (1, 2), (0, 10)])
    assert (table.read_last().count(), table.read_last(before=10).count()) == (1, 2)


def test_update_log_skips_batches_before_latest_snapshot(spark, tmp_path):
    log = UpdateLog(
        BatchTable(spark, str(tmp_path), "id bigint, v int"), ["id"], whole_every=2
    )
    assert log.read().isEmpty()
    for batch_id, num_ids in [(0, 4), (1, 3), (2, 2), (2, 2), (3, 1)]:
        log.update(batch_id, spark.range(num_ids).withColumn("v", F.lit(batch_id)))
    assert_rows_equal(log.read(), [(0, 3), (1, 2), (2, 1), (3, 0)])
    assert_rows_equal(log.entries().select("batch").distinct(), [(2,), (3,)])


def test_archive_loads_each_file_exactly_once_after_failure(spark, tmp_path):
    next_day_line = make_csv_line(
        tpep_pickup_datetime="2016-02-02 08:00:00",
        tpep_dropoff_datetime="2016-02-02 08:01:00",
    )
    initial_files = {
        "a/yellow_tripdata_1.csv": [
            CSV_HEADER,
            make_csv_line(),
            make_csv_line(),
            make_csv_line(extra=None),
        ]
    }
    new_files = {
        "b/yellow_tripdata_1.csv": [CSV_HEADER, make_csv_line(), next_day_line],
        "b/yellow_tripdata_2.csv": [make_csv_line(), make_csv_line()],
    }
    initial_lines, all_lines = (
        create_table_df(spark, "trip_file_lines", make_file_rows(files))
        for files in (initial_files, initial_files | new_files)
    )
    archive = TripArchive(spark, str(tmp_path))
    assert archive.trips().isEmpty()

    archive.load(initial_lines)
    with fail_before_batch_write("ledger"), pytest.raises(Stopped):
        archive.load(all_lines)
    assert archive.trips().count() == 2
    archive.load(all_lines)
    archive.load(all_lines)

    assert_rows_equal(
        archive.daily_totals(),
        [(date(2016, 2, 1), 3, 2, 37.5, 2700), (date(2016, 2, 2), 1, 1, 12.5, 60)],
    )
    assert_rows_equal(
        archive.files().groupBy("status").count(), [("loaded", 2), ("refused", 1)]
    )
    assert (tmp_path / "trips" / "pickup_date=2016-02-02").is_dir()


NOON = datetime(2016, 3, 1, 12)
EVENING = datetime(2016, 3, 1, 18)
BATCHES = [
    [
        make_message(1, 0, None, fare_amount=1.0),
        make_message(2, 7, NOON),
        make_message(9, None, NOON),
    ],
    [
        make_message(3, 7, EVENING),
        make_message(3, 7, EVENING),
        make_message(8, 8, None),
        make_message(9, None, NOON),
    ],
    [
        make_message(4, 7, EVENING, fare_amount=None),
        make_message(5, 7, None),
        make_message(6, 8, NOON),
    ],
]
EXPECTED_MERGED_ROWS = [(0, 1, 1.0), (1, None, 12.5), (7, 4, None), (8, 6, 12.5)]


def initialize_trip_table(spark, table_dir) -> TripTable:
    table = TripTable(spark, str(table_dir))
    table.create(
        create_table_df(spark, "yellow_trips", numbered([make_trip(), make_trip()]))
    )
    return table


def assert_merged(table: TripTable) -> None:
    assert_rows_equal(
        table.read().select("trip_id", "message_id", "fare_amount"),
        EXPECTED_MERGED_ROWS,
    )
    assert_rows_equal(table.quarantined().select("message_id"), [(9,)])


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_upsert_keeps_latest_version_regardless_of_batch_order(spark, tmp_path, order):
    table = initialize_trip_table(spark, tmp_path)
    for batch_index in order:
        table.upsert(create_table_df(spark, "meter_feed", BATCHES[batch_index]))
    assert_merged(table)


def test_merged_rows_are_unaffected_by_failures_replays_and_compaction(spark, tmp_path):
    old_df, new_df = (
        create_table_df(spark, "meter_feed", rows)
        for rows in (BATCHES[0], BATCHES[1] + BATCHES[2])
    )
    table = initialize_trip_table(spark, tmp_path)
    with fail_before_batch_write("changes"), pytest.raises(Stopped):
        table.upsert(new_df)

    table = initialize_trip_table(spark, tmp_path)
    table.upsert(new_df)
    table.compact()
    table.upsert(old_df)
    table.upsert(new_df)
    assert_merged(initialize_trip_table(spark, tmp_path))


def test_upsert_requires_existing_table(spark, tmp_path):
    with pytest.raises(ValueError, match="create it first"):
        TripTable(spark, str(tmp_path)).upsert(create_table_df(spark, "meter_feed", []))


def test_upsert_of_distant_trip_ids_skips_unaffected_blocks(spark, tmp_path):
    table = TripTable(spark, f"{tmp_path}/a b", block_rows=100, pending_batches=2)
    table.create(create_table_df(spark, "yellow_trips", numbered([make_trip()] * 1000)))
    block_files = set(table.read().inputFiles())
    updates_df = create_table_df(
        spark, "meter_feed", [make_message(1, 3, NOON), make_message(2, 998, NOON)]
    )
    assert len(block_files) >= 10 and len(table.around(updates_df).inputFiles()) == 2

    table.upsert(updates_df)
    assert block_files < set(table.read().inputFiles())
    table.upsert(
        create_table_df(
            spark,
            "meter_feed",
            [make_message(3, -5, NOON), make_message(4, 5000, NOON)],
        )
    )
    compacted_files = set(table.read().inputFiles())
    assert len(block_files - compacted_files) == 2 and all(
        "/blocks/" in file for file in compacted_files
    )

    table.upsert(
        create_table_df(
            spark, "meter_feed", [make_message(9, 3, None), make_message(5, 100, None)]
        )
    )
    current_df = table.read().select("trip_id", "message_id")
    assert current_df.count() == current_df.select("trip_id").distinct().count() == 1002
    assert_rows_equal(
        current_df.dropna(), [(3, 1), (998, 2), (-5, 3), (5000, 4), (100, 5)]
    )


def test_large_batches_shuffle_once_and_compact_only_above_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "BROADCAST_IDS", 1)
    table = TripTable(spark, str(tmp_path))
    trips = numbered([make_trip()] * 40)
    table.create(create_table_df(spark, "yellow_trips", [*trips, trips[7], trips[30]]))
    block_files = set(table.read().inputFiles())
    for batch in BATCHES:
        table.upsert(create_table_df(spark, "meter_feed", batch))
    current_df = table.read().select("trip_id", "message_id", "fare_amount")
    assert block_files < set(current_df.inputFiles())
    assert (
        current_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    unchanged_rows = [(i, None, 12.5) for i in [*range(2, 7), *range(9, 40), 30]]
    assert_rows_equal(current_df, EXPECTED_MERGED_ROWS + unchanged_rows)

    table.upsert(
        create_table_df(
            spark, "meter_feed", [make_message(i, i, NOON) for i in range(50, 60)]
        )
    )
    current_df = table.read().select("trip_id", "message_id", "fare_amount")
    assert all("/blocks/" in file for file in current_df.inputFiles())
    assert_rows_equal(
        current_df,
        EXPECTED_MERGED_ROWS + unchanged_rows + [(i, i, 12.5) for i in range(50, 60)],
    )


def test_recent_batches_are_found_without_listing_old_ones(
    spark, tmp_path, monkeypatch
):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    listed_paths = []
    find_paths = stored.find_paths
    for batch_id in (0, 2 * SPAN_BATCHES, 10 * SPAN_BATCHES):
        table.write(batch_id, spark.range(batch_id, batch_id + 1))
    assert_rows_equal(table.read_last(before=10 * SPAN_BATCHES), [(2 * SPAN_BATCHES,)])

    def spy_find_paths(*args):
        listed_paths.extend(find_paths(*args))
        return find_paths(*args)

    monkeypatch.setattr(stored, "find_paths", spy_find_paths)
    assert_rows_equal(table.read_last(), [(10 * SPAN_BATCHES,)])
    assert not any("batch=0" in path for path in listed_paths)


def test_count_log_sums_deltas_across_batches(spark, tmp_path):
    log = CountLog(
        BatchTable(spark, str(tmp_path), "id bigint, trips bigint"), ["id"], 2
    )
    for batch_id, num_ids, delta in [
        (0, 3, 1),
        (1, 2, 1),
        (2, 1, -2),
        (2, 1, -2),
        (3, 3, 0),
    ]:
        log.update(
            batch_id,
            spark.range(num_ids).withColumn("trips", F.lit(delta).cast("long")),
        )
    assert_rows_equal(log.read(), [(1, 2), (2, 1)])
