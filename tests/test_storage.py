"""Tests for tables, keyed tables and scratch storage."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pytest

from millrace.operators.merge_rules import KeepLatest, CombineAggregates
from millrace.storage.keyed import KeyedTable
from millrace.storage.scratch import (
    materialize,
    materialize_with_count,
    get_scratch_root,
    scratch_scope,
)
from millrace.storage.tables import BatchTable, ResetNotAllowedError, Table
from millrace.storage.warehouse import Warehouse
from tests.support import create_df, local_path, rows_of, count_shuffled_rows

READINGS_SCHEMA = "id int, seq int, text string"


def simulate_catalog_loss(warehouse: Warehouse) -> Warehouse:
    return Warehouse(
        warehouse.spark,
        warehouse.root,
        warehouse.database,
        prefix=f"{warehouse.prefix}again_",
    )


def test_table_can_be_replaced_with_data_derived_from_itself(spark, warehouse):
    table = Table(
        warehouse, "numbers", comment="It's a test", properties={"quality": "gold"}
    )
    original_df = table.replace(spark.range(3))
    table.replace(original_df.selectExpr("id * 2 AS id"))
    assert rows_of(spark.table(table.catalog_name)) == [(0,), (2,), (4,)]
    assert rows_of(original_df) == [(0,), (1,), (2,)]
    assert table.replace(
        original_df.selectExpr("string(id) AS `other name`")
    ).dtypes == [("other name", "string")]
    assert table.stored_properties()["quality"] == "gold"
    assert spark.catalog.getTable(table.catalog_name).description == "It's a test"
    assert Table(simulate_catalog_loss(warehouse), "numbers").read().count() == 3


def test_warehouse_path_can_contain_spaces(spark, warehouse):
    warehouse_with_spaces = Warehouse(
        spark, warehouse.root / "my tables", "spaced", warehouse.prefix
    )
    Table(warehouse_with_spaces, "numbers").replace(spark.range(3))
    assert Table(warehouse_with_spaces, "numbers").replace(spark.range(5)).count() == 5


def test_failed_replace_leaves_table_unchanged(spark, warehouse):
    table = Table(warehouse, "numbers")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="boom"):
        table.replace(
            spark.range(9).selectExpr("IF(id = 7, raise_error('boom'), id) AS id")
        )
    assert table.read().count() == 3


def test_replace_rejects_table_registered_at_another_location(spark, warehouse):
    Table(warehouse, "numbers").replace(spark.range(3))
    other_warehouse = Warehouse(
        spark, warehouse.root / "elsewhere", warehouse.database, warehouse.prefix
    )
    with pytest.raises(ValueError, match="does not belong"):
        Table(other_warehouse, "numbers").replace(spark.range(1))
    assert Table(warehouse, "numbers").read().count() == 3


def test_table_name_rejects_path_traversal(warehouse):
    with pytest.raises(ValueError, match="not a table name"):
        Table(warehouse, "../outside")


def test_stored_property_controls_whether_reset_is_allowed(spark, warehouse):
    Table(warehouse, "kept", reset_allowed=False).replace(spark.range(3))
    with pytest.raises(ResetNotAllowedError):
        Table(warehouse, "kept", reset_allowed=True).reset()
    with pytest.raises(ResetNotAllowedError):
        Table(simulate_catalog_loss(warehouse), "kept").reset()
    assert Table(warehouse, "kept").read().count() == 3


def test_batch_append_is_idempotent(spark, warehouse):
    table = BatchTable(warehouse, "log")
    table.declare(spark.range(1).schema)
    for batch_id in (0, 1, 1, 0):
        table.append(spark.range(2), batch_id)
    assert table.read().count() == 4


@pytest.mark.parametrize("small_segment_bytes", [0, 2**26])
def test_keyed_table_merge_is_independent_of_order_and_batching(
    spark, warehouse, small_segment_bytes
):
    rng = random.Random(small_segment_bytes)
    rows = [
        (rng.choice([7, rng.randrange(400)]), seq, rng.randbytes(40).hex())
        for seq in range(900)
    ]
    expected = sorted({row[0]: row for row in rows}.values())
    rng.shuffle(rows)
    table = KeyedTable(
        warehouse,
        "latest",
        KeepLatest(["id"], ["seq"]),
        small_segment_bytes=small_segment_bytes,
    )
    for batch_id, batch in enumerate(
        [rows[:700], rows[700:800], [], rows[800:880], rows[860:]]
    ):
        table.merge(create_df(spark, batch, READINGS_SCHEMA), batch_id)
    assert (
        rows_of(spark.table(table.catalog_name))
        == rows_of(table.stored_rows())
        == expected
    )
    assert (
        rows_of(
            KeyedTable(simulate_catalog_loss(warehouse), "latest", table.rule).read()
        )
        == expected
    )
    assert any("_segment=1/" in path for path in table.stored_rows().inputFiles()) == (
        small_segment_bytes == 0
    )


def test_merge_on_read_with_small_segment_shuffles_only_affected_rows(spark, warehouse):
    table = KeyedTable(
        warehouse, "latest", KeepLatest(["id"], ["seq"]), small_segment_bytes=0
    )
    table.merge(
        spark.range(20_000).selectExpr(
            "nullif(int(id), 0) AS id", "1 AS seq", "md5(string(id)) AS text"
        ),
        0,
    )
    table.merge(
        create_df(
            spark,
            [(5, 2, "newer"), (6, 0, "older"), (None, 2, "no key"), (-1, 0, "added")],
            READINGS_SCHEMA,
        ),
        1,
    )
    result = table.read()
    texts = {row.id: row.text for row in result.collect()}
    assert (result.count(), texts[5], len(texts[6]), texts[None], texts[-1]) == (
        20_001,
        "newer",
        32,
        "no key",
        "added",
    )
    assert 0 < count_shuffled_rows(result) <= 7


def test_ties_keep_existing_row_unless_no_sequence_columns(spark, warehouse):
    for name, sequence_cols, expected_text in (
        ("by_sequence", ["seq"], "stored"),
        ("by_write", [], "incoming"),
    ):
        table = KeyedTable(warehouse, name, KeepLatest(["id"], sequence_cols))
        table.merge(create_df(spark, [(1, 5, "stored")], READINGS_SCHEMA), 0)
        table.merge(create_df(spark, [(1, 5, "incoming")], READINGS_SCHEMA), 1)
        assert rows_of(table.read()) == [(1, 5, expected_text)]


def test_aggregate_merge_is_idempotent_per_feed_and_batch(spark, warehouse):
    table = KeyedTable(
        warehouse, "totals", CombineAggregates(["id"], {"seq": "sum", "text": "max"})
    )
    for feed, batch_id in (("a", 0), ("a", 1), ("b", 0), ("a", 1), ("b", 0)):
        table.merge(
            create_df(spark, [(1, 10, feed), (1, None, None)], READINGS_SCHEMA),
            batch_id,
            feed,
        )
    assert rows_of(table.read()) == [(1, 30, "b")]


def test_readers_are_isolated_from_failed_and_later_merges(spark, warehouse):
    table = KeyedTable(warehouse, "latest", KeepLatest(["id"]))
    table.merge(spark.range(4).selectExpr("id", "'old' AS text"), 0)
    snapshot_df = table.read()
    with pytest.raises(Exception, match="boom"):
        table.merge(
            spark.range(4).selectExpr(
                "id", "IF(id = 3, raise_error('boom'), 'new') AS text"
            ),
            1,
        )
    assert set(rows_of(table.read(), "text")) == {("old",)}
    table.merge(spark.range(4).selectExpr("id", "'new' AS text"), 1)
    assert set(rows_of(table.read(), "text")) == {("new",)}
    assert set(rows_of(snapshot_df, "text")) == {("old",)}


def test_only_compacted_segments_from_current_run_are_deleted(spark, warehouse):
    df = create_df(spark, [(1, 1, "x")], READINGS_SCHEMA)
    KeyedTable(warehouse, "latest", KeepLatest(["id"])).merge(df, 0)
    table = KeyedTable(warehouse, "latest", KeepLatest(["id"]), reader_grace_seconds=0)
    for batch_id in (1, 2, 3):
        table.merge(df, batch_id)
    assert table.segments.data.child_names() == [
        "_segment=1",
        "_segment=3",
        "_segment=4",
    ]
    assert [folder.name for folder in table.retired_folders()] == [
        "_segment=1",
        "_segment=3",
    ]
    table.reset()
    assert [folder.name for folder in table.retired_folders()] == ["generation-0"]


def test_scratch_data_is_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3), "outside")
    with scratch_scope(spark):
        scoped_df, n_rows = materialize_with_count(spark.range(5), "inside")
        path = local_path(get_scratch_root(spark).resolve(scoped_df.inputFiles()[0]))
        assert n_rows == 5 and path.exists()
    assert not path.exists()
    assert outer_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://nn/shared"}, sparkContext=context
    )
    assert get_scratch_root(configured_session).path.startswith("hdfs://nn/shared/")
