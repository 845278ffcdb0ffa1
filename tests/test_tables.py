from datetime import date, timedelta
from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from ringlake.concurrency import run_concurrently
from ringlake.operators.joins import build_key_range_filter
from ringlake.schemas import BIGINT, TIME, schema
from ringlake.sources.datasets import save_result
from ringlake.sources.layouts import Layout, by_day, days_within
from ringlake.sources.state import KeyedState
from ringlake.sources.tables import BatchTable, Step, Table
from tests.support.frames import (
    list_data_files,
    get_physical_plan,
    count_scanned_rows,
    collect_sorted_tuples,
    values,
)
from tests.support.rows import NOON

_LAYOUT = Layout(schema(id=BIGINT, at=TIME), by_day("at"))
_TODAY = "2025-03-18"
_NEXT_NOON = NOON + timedelta(days=1)


@pytest.fixture
def table(spark, target):
    return Table(spark, target, _LAYOUT)


@pytest.fixture
def batches(spark, target):
    return BatchTable(spark, target, _LAYOUT)


@pytest.fixture
def rows(spark):
    def create_df(*ids, at=NOON):
        timestamp_col = F.lit(at and at.isoformat()).cast(TIME)
        return (
            spark.range(10)
            .filter(F.col("id").isin(*ids))
            .withColumn("at", timestamp_col)
        )

    return create_df


def test_missing_table_reads_as_empty_with_declared_schema(table):
    assert table.read().dtypes == [("id", "bigint"), ("at", "timestamp_ntz")]
    assert table.read().isEmpty()


def test_parquet_reader_infers_declared_schema_of_empty_table(spark, table):
    assert spark.read.parquet(table.create().path).dtypes == [
        ("id", "bigint"),
        ("at", "timestamp_ntz"),
    ]


def test_read_raises_on_schema_mismatch(spark, table):
    table.create()
    with pytest.raises(ValueError, match="holds"):
        Table(spark, table.path, Layout(schema(id=BIGINT))).read()


def test_append_is_idempotent_per_step(spark, batches, rows):
    batches.append(rows(1), Step("a", 0))
    BatchTable(spark, batches.path, _LAYOUT).append(rows(2), Step("a", 0))
    batches.append(rows(3), Step("b", 0))
    assert (
        values(batches.read(), "id")
        == values(spark.read.parquet(batches.path), "id")
        == [1, 3]
    )


def test_retry_overwrites_step_without_commit_marker(batches, rows):
    batches.append(rows(1), Step("a", 0))
    with mock.patch.object(batches, "mark"):
        batches.append(rows(2).union(rows(3, at=_NEXT_NOON)), Step("a", 1))
    assert values(batches.read(before=Step("a", 1)), "id") == [1]
    batches.append(rows(2), Step("a", 1))
    assert values(batches.read(), "id") == [1, 2]


def test_commit_marker_size_does_not_grow_with_table_history(batches, rows):
    for batch_id in range(3):
        batches.append(rows(batch_id), Step("a", batch_id))
    assert [
        marker.stat().st_size for marker in Path(batches.path).glob("_steps/a*")
    ] == [0, 0, 0]


def test_partition_overwrite_removes_old_rows_and_preserves_other_partitions(
    spark, table, rows
):
    table.replace(rows(1).union(rows(2, at=_NEXT_NOON)).union(rows(3, at=None)))
    other_partitions = table.partitions() - {_TODAY}
    original_files = set(table.read(other_partitions).inputFiles())
    table.replace(rows(4), [_TODAY])
    assert values(spark.read.parquet(table.path), "id") == [2, 3, 4]
    table.replace(rows(), [_TODAY])
    assert values(spark.read.parquet(table.path), "id") == [2, 3]
    assert set(table.read(other_partitions).inputFiles()) == original_files
    single_day_df = spark.read.parquet(table.path).filter(f"day = '{_TODAY}'")
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(single_day_df)


def test_upsert_updates_inserts_and_deletes(table, rows):
    evening = NOON + timedelta(hours=6)
    table.replace(rows(1, 2, 3))
    for _ in range(2):
        table.upsert(rows(2, 4, at=evening), ["id"], scope=rows(2, 3, 4))
        assert collect_sorted_tuples(table.read()) == [
            (1, NOON),
            (2, evening),
            (4, evening),
        ]


def test_failed_write_preserves_existing_rows(table, rows):
    table.replace(rows(1))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(rows(2, 9).withColumn("id", F.expr("id div (9 - id)")))
    assert values(table.read(), "id") == [1]


def test_concurrent_appends_do_not_lose_rows(spark, batches, rows):
    run_concurrently(
        *(
            partial(BatchTable(spark, batches.path, _LAYOUT).append, rows(row_id))
            for row_id in range(8)
        )
    )
    assert values(batches.read(), "id") == list(range(8))


def test_release_only_removes_batches_written_by_same_instance(spark, batches, rows):
    BatchTable(spark, batches.path, _LAYOUT).append(rows(1), Step("a", 0))
    batches.append(rows(2), Step("a", 1))
    batches.release(*batches.steps())
    assert values(batches.read(), "id") == [1]


def test_compaction_keeps_latest_row_per_key_and_lists_stale_files_without_deleting(
    spark, target, rows
):
    state = KeyedState(spark, target, _LAYOUT.schema, ["id"], exists="at IS NOT NULL")
    state.update(rows(1, 2, 3), Step("a", 0))
    state.update(rows(2, at=_NEXT_NOON).union(rows(3, at=None)), Step("a", 1))
    state.compact(Step("a", 2), from_batches=2)
    assert len(list_data_files(state.read())) == 1
    state.update(rows(1, at=_NEXT_NOON), Step("a", 2))
    assert collect_sorted_tuples(state.lookup(rows(1, 3), Step("a", 2))) == [(1, NOON)]
    assert collect_sorted_tuples(state.read()) == [(1, _NEXT_NOON), (2, _NEXT_NOON)]
    assert [Path(folder).exists() for folder in state.unused_folders()] == [True]


def test_lookup_scans_only_matching_key_ranges(spark, target):
    state = KeyedState(spark, target, schema(id=BIGINT), ["id"])
    state.update(
        spark.range(1_000_000, numPartitions=1).selectExpr("id * 7919 % 1000000 AS id"),
        Step("a", 0),
    )
    matched_df = state.lookup(spark.range(5, 1_000_000, 600_000), Step("a", 1))
    assert count_scanned_rows(matched_df) <= 40_000
    assert values(matched_df, "id") == [5, 600_005]


def test_lookup_without_prior_steps_does_not_evaluate_keys(spark, target):
    state = KeyedState(spark, target, schema(id=BIGINT), ["id"])
    state.update(spark.range(3), Step("a", 0))
    keys_df = spark.range(3).selectExpr(
        "bigint(raise_error('the keys were computed')) AS id"
    )
    assert collect_sorted_tuples(state.lookup(keys_df, Step("a", 0))) == []


@pytest.mark.parametrize("count", [0, 3, 500, 5000])
def test_key_range_filter_matches_all_input_keys(spark, count):
    keys_df = spark.range(count).selectExpr("nullif(xxhash64(id), xxhash64(1L)) AS key")
    assert keys_df.filter(build_key_range_filter(keys_df, "key")).count() == count


def test_saved_result_is_readable_without_explicit_schema(spark, target, rows):
    save_result(rows(1), target)
    save_result(rows(2), target)
    assert collect_sorted_tuples(spark.read.parquet(target), "id", "at") == [(2, NOON)]


def test_only_unbounded_date_range_includes_undated_partition():
    days = {"2025-03-17", _TODAY, "undated"}
    assert days_within(days, None, None) == days
    assert days_within(days, date(2025, 3, 18)) == {_TODAY}
    assert days_within(days, None, date(2025, 3, 17)) == {"2025-03-17"}
