import threading

import pytest
from pyspark.sql import functions as F

from coldtrail.concurrency import map_concurrently
from coldtrail.errors import JobError
from coldtrail.storage import scratch
from coldtrail.storage.appendonly import AppendOnlyTable
from coldtrail.storage.scratch import materialize
from coldtrail.storage.versions import superseded_versions
from coldtrail.storage.warehouse import Warehouse
from tests.support import to_multiset


def make_failing_df(spark):
    return spark.range(0, 4, 1, 4).selectExpr(
        "if(id = 3, raise_error('disk full'), id) AS id"
    )


def test_table_can_be_overwritten_from_its_own_data(spark, folder):
    warehouse = Warehouse(folder)
    original_df = warehouse.replace("numbers", spark.range(2))
    warehouse.replace("numbers", original_df.selectExpr("id + 10 AS id"))
    assert to_multiset(warehouse.read("numbers")) == to_multiset([(10,), (11,)])
    assert to_multiset(original_df) == to_multiset([(0,), (1,)])


def test_failed_write_leaves_table_unchanged(spark, folder):
    warehouse = Warehouse(folder)
    warehouse.replace("numbers", spark.range(1))
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace("numbers", make_failing_df(spark))
    assert warehouse.read("numbers").collect() == [(0,)]
    assert superseded_versions(folder / "numbers") == []

    assert warehouse.replace("numbers", spark.range(5)).count() == 5
    assert len(superseded_versions(folder / "numbers")) == 2


def test_partitions_are_replaced_atomically(spark, folder):
    warehouse = Warehouse(folder)
    partition_expr = F.expr("string(id DIV 10)")
    warehouse.replace_parts("numbers", spark.range(30), partition_expr)
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace_parts(
            "numbers", make_failing_df(spark), partition_expr, keep=["1"]
        )
    with pytest.raises(ValueError, match="to be kept: 1"):
        warehouse.replace_parts("numbers", spark.range(15), partition_expr, keep=["1"])
    assert warehouse.read("numbers").count() == 30

    stored_df = warehouse.replace_parts(
        "numbers",
        spark.range(2),
        partition_expr,
        ["1"],
        lambda df: {"written": df.count()},
    )
    assert sorted(row.id for row in stored_df.collect()) == [0, 1, *range(10, 20)]
    assert (warehouse.parts("numbers"), warehouse.notes("numbers")) == (
        ["0", "1"],
        {"written": 2},
    )
    assert warehouse.read("numbers", without=["0", "1"]).collect() == []


def test_find_returns_none_and_read_raises_for_missing_table(folder):
    assert Warehouse(folder).find("numbers") is None
    with pytest.raises(LookupError):
        Warehouse(folder).read("numbers")


def test_append_once_is_atomic_and_idempotent(spark, folder):
    table = AppendOnlyTable(folder, "id bigint")
    with pytest.raises(Exception, match="disk full"):
        table.append_once("a", make_failing_df(spark))
    assert table.read().count() == 0
    for partition in ("a", "a", "b"):
        table.append_once(partition, spark.range(3))
    assert (table.parts(), table.read().count(), table.read(["b"]).count()) == (
        ["a", "b"],
        6,
        3,
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_materialize_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert materialize(spark.range(3)).count() == 3
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(JobError, match="all executors"):
        materialize(spark.range(3))


def test_map_concurrently_runs_in_parallel_and_preserves_order_and_job_group(spark):
    start_barrier = threading.Barrier(3, timeout=30)

    def action(item):
        start_barrier.wait()
        return item, spark.sparkContext.getLocalProperty("spark.jobGroup.id")

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert map_concurrently(spark, action, "abc") == [
            (item, "nightly") for item in "abc"
        ]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_map_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda number: 1 / number, [1, 0, 2])
