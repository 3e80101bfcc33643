"""Tests for incrementally written batch tables and the file inventory built on them."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from scenelake.plans.inventory import Inventory
from scenelake.queries import catalog_sql
from scenelake.sinks.batches import BatchTable, KeyedTable
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import DATES, frame


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert not table.has_batch(0) and table.read().isEmpty()
    table.write(spark.range(2), 0)
    with pytest.raises(PySparkException):
        table.write(
            spark.range(8).selectExpr("IF(id < 7, id, raise_error('lost')) AS id"), 1
        )
    assert table.has_batch(0) and not table.has_batch(1)
    table.write(spark.range(1), 1)
    table.write(spark.range(1), 1)
    assert sorted(table.read().collect()) == [(0,), (0,), (1,)]
    assert sorted(table.read(before=1).collect()) == [(0,), (1,)]


def test_keyed_table_deduplicates_by_precedence_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(BatchTable, "FAN_IN", 2)
    schema = "key string, version int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], ["version"])
    for batch_id, rows in zip(
        (8, 9, 10), ([("a", 5), ("b", 1)], [("a", 2), ("b", 3)], [("a", 4), ("c", 0)])
    ):
        table.write(spark.createDataFrame(rows, schema), batch_id)
        table.compact(batch_id)
    assert sorted(table.read().collect()) == [("a", 5), ("b", 3), ("c", 0)]
    assert sorted(table.read(before=9).collect()) == [("a", 5), ("b", 1)]
    assert len(table.folders()) == 2 and not set(table.folders(before=9)) & set(
        table.folders()
    )


def test_compaction_and_bucket_pruning_limit_files_read_for_one_tile(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "tile string, batch int", bucket_by="tile")
    for batch_id in range(18):
        table.write(
            spark.range(40).selectExpr("'T' || id AS tile", f"{batch_id} AS batch"),
            batch_id,
        )
        table.compact(batch_id)
    pruned_df = table.read(near=spark.sql("SELECT 'T7' AS tile"))
    assert sorted(pruned_df.filter("tile = 'T7'").collect()) == [
        ("T7", batch_id) for batch_id in range(18)
    ]
    assert len(pruned_df.inputFiles()) == len(table.folders()) == 4
    assert len({Path(path).parent.name for path in pruned_df.inputFiles()}) == 1
    assert (
        max(len(list(node.iterdir())) for node in tmp_path.rglob("[0-7]"))
        == BatchTable.FAN_IN + 1
    )


def test_inventory_is_independent_of_batch_order_and_replays(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(BatchTable, "FAN_IN", 2)
    for batch_id in (3, 0, 2, 0, 4, 1):
        Inventory(spark, str(tmp_path)).merge(
            awkward.events.filter(f"pmod(event_id, 5) = {batch_id}"), batch_id
        )
    assert_same_rows(
        Inventory(spark, str(tmp_path)).files(),
        run_sql(awkward.folder, catalog_sql.FILE_INVENTORY_MERGE),
    )


def test_late_put_is_applied_but_does_not_restore_deleted_file(spark, tmp_path):
    inventory = Inventory(spark, str(tmp_path))
    inventory.merge(
        frame(spark, "file_events", [(1, "gone", "delete", None, DATES[3], DATES[3])]),
        0,
    )
    late_events = [
        (2, "gone", "put", 5, DATES[0], DATES[4]),
        (3, "late", "put", 7, DATES[1], DATES[1]),
    ]
    inventory.merge(frame(spark, "file_events", late_events), 1)
    assert inventory.files().collect() == [("late", 3, DATES[1], 7)]
