from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from isotherm.plans.adhoc import query_warehouse, superseded_folders
from isotherm.session import run_concurrently
from isotherm.sources import parts
from isotherm.sources.keyed_table import KeyedLayout
from isotherm.sources.scratch import (
    MaterializationScope,
    materialize,
    get_shared_folder,
)
from isotherm.sources.warehouse import TableExistsError, TableNotFoundError, Warehouse
from tests.support import assert_same_rows, collect_rows, stop_at_write, unreadable

TABLE_NAME = "modeled.numbers"
LAYOUT = KeyedLayout(
    "live.values",
    StructType().add("key", "string").add("time", "integer").add("value", "integer"),
    key=("key",),
    recency=("time",),
    value="value",
    period="coalesce(length(key), 0)",
)


def changes(spark, *rows):
    return spark.createDataFrame(list(rows), LAYOUT.schema).coalesce(1)


def part_names(paths) -> list[str]:
    return [
        f"{kind}-{int(number)}"
        for kind, number, _ in (Path(p).name.split("-") for p in paths)
    ]


def test_overwriting_table_requires_replace_flag(spark, warehouse):
    original_df = warehouse.store(TABLE_NAME, spark.range(3))
    with pytest.raises(TableExistsError):
        warehouse.store(TABLE_NAME, spark.range(1))
    warehouse.store(TABLE_NAME, spark.range(2), replace=True)
    assert (
        warehouse.table(TABLE_NAME).count()
        == spark.table(warehouse.catalog_name(TABLE_NAME)).count()
        == 2
    )
    assert original_df.count() == 3


def test_explicit_schema_is_applied_to_table_and_catalog(spark, warehouse):
    warehouse.store(TABLE_NAME, spark.range(1))
    df = spark.range(1).selectExpr(
        "'7' AS value", "id AS key", "'spare' AS other", "1L AS time"
    )
    assert (
        warehouse.store(TABLE_NAME, df, schema=LAYOUT.schema, replace=True).schema
        == LAYOUT.schema
    )
    assert collect_rows(spark.table(warehouse.catalog_name(TABLE_NAME))) == [
        ("0", 1, 7)
    ]


def test_failed_overwrite_preserves_existing_table(spark, warehouse):
    warehouse.store(TABLE_NAME, spark.range(3))
    failing_df = spark.range(0, 800, 1, 8).selectExpr(
        "if(id < 799, id, raise_error('stop')) AS id"
    )
    with pytest.raises(PySparkException):
        warehouse.store(TABLE_NAME, failing_df, replace=True)
    with stop_at_write("numbers"):
        warehouse.store(TABLE_NAME, spark.range(9), replace=True)
    assert (
        warehouse.table(TABLE_NAME).count()
        == spark.table(warehouse.catalog_name(TABLE_NAME)).count()
        == 3
    )
    assert warehouse.store(TABLE_NAME, spark.range(5), replace=True).count() == 5


def test_append_is_idempotent_per_batch_id(spark, warehouse):
    for batch_id in (0, 1, 1):
        warehouse.append(TABLE_NAME, spark.range(batch_id, batch_id + 1), batch_id)
    assert_same_rows(warehouse.table(TABLE_NAME), [(0,), (1,)])
    assert_same_rows(spark.table(warehouse.catalog_name(TABLE_NAME)), [(0, 0), (1, 1)])


def test_missing_table_or_invalid_name_raises(warehouse):
    with pytest.raises(TableNotFoundError):
        warehouse.table(TABLE_NAME)
    with pytest.raises(ValueError, match="not a table name"):
        warehouse.table("../elsewhere")


def test_sql_resolves_tables_not_registered_in_catalog(spark, warehouse):
    warehouse.store(TABLE_NAME, spark.range(3))
    warehouse.append("staging.events", spark.range(2, 9), 0)
    prefix = f"again_{warehouse.prefix}"
    query = (
        f"SELECT id FROM {prefix}{TABLE_NAME} JOIN {prefix}staging.events USING (id)"
    )
    query_warehouse(
        query, Warehouse(spark, warehouse.root, prefix), store_as="analysis.shared"
    )
    assert collect_rows(warehouse.table("analysis.shared")) == [(2,)]


def test_only_replaced_folders_are_listed_as_superseded(spark, warehouse):
    for batch_id in range(2):
        warehouse.store(TABLE_NAME, spark.range(1), replace=True)
        warehouse.append("staging.events", spark.range(1), batch_id)
        warehouse.keyed(LAYOUT).merge(changes(spark, ("a", batch_id, 1)))
    assert part_names(superseded_folders(warehouse)) == ["version-1"]


@pytest.mark.parametrize("parts_per_fold", [2, 8])
def test_merge_keeps_latest_change_regardless_of_arrival_order(
    spark, warehouse, monkeypatch, parts_per_fold
):
    monkeypatch.setattr(parts, "PARTS_PER_FOLD", parts_per_fold)
    table = warehouse.keyed(LAYOUT)
    initial_df = changes(
        spark, ("kept", 0, 1), ("updated", 0, 1), ("deleted", 0, 1), (None, 0, 1)
    )
    newer_df = changes(
        spark, ("updated", 2, 2), ("deleted", 2, None), ("new", 2, 2), (None, 2, 2)
    )
    stale_df = changes(spark, ("updated", 1, 7), ("deleted", 1, 7), ("new", 1, None))
    for batch_df in (initial_df, newer_df, stale_df, newer_df, stale_df):
        table.merge(batch_df)
    assert_same_rows(
        table.read(), [("kept", 0, 1), ("updated", 2, 2), ("new", 2, 2), (None, 2, 2)]
    )


def test_failed_merge_leaves_table_unchanged(spark, warehouse):
    table = warehouse.keyed(LAYOUT)
    table.merge(changes(spark, ("a", 0, 1), ("b", 0, 1)))
    with stop_at_write("values"):
        table.merge(changes(spark, ("a", 1, None)))
    table.merge(changes(spark, ("b", 1, 2)))
    assert_same_rows(table.read(), [("a", 0, 1), ("b", 1, 2)])


def test_merge_compaction_skips_unaffected_partitions(spark, warehouse, monkeypatch):
    monkeypatch.setattr(parts, "PARTS_PER_FOLD", 2)
    table = warehouse.keyed(LAYOUT)
    table.merge(changes(spark, ("a", 0, 0), ("other", 0, 0)), 0)
    with unreadable(warehouse, "live/values/*/period=5"):
        for batch_id in (1, 2, 2, 3, 4, 5):
            table.merge(changes(spark, ("a", batch_id, batch_id)), batch_id)
        assert collect_rows(table.winners([1])) == [("a", 5, 5)]
    assert_same_rows(table.read(), [("a", 5, 5), ("other", 0, 0)])
    assert part_names(part.path for part in table.parts()) == [
        "changes-0",
        "fold-4",
        "changes-5",
    ]
    superseded_parts = ["changes-1", "changes-2", "fold-2", "changes-3", "changes-4"]
    assert part_names(superseded_folders(warehouse)) == superseded_parts


def test_materialization_scope_deletes_intermediate_files(spark):
    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    with MaterializationScope(spark) as scope:
        first_df = scope.store(spark.range(3))
        second_df = scope.replace(first_df, first_df.filter("id > 0"))
        assert (
            exists_on_disk(first_df),
            exists_on_disk(second_df),
            second_df.count(),
        ) == (False, True, 2)
    assert not exists_on_disk(second_df)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert {
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    } == {True}


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
