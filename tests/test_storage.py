"""Tests for layers, versioned tables, load logs and scratch directories, with a focus on interrupted writes."""

from datetime import date, datetime
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from ordermill.schemas import BIGINT, MART_SCHEMAS, build_schema
from ordermill.session import create_local_df
from ordermill.sources.export import export_table
from ordermill.sources.files import Folder
from ordermill.sources.loads import ConcurrentLoadError, LoadLog, TableSpec
from ordermill.sources.scratch import CHECKPOINT_SETTING, materialize, get_scratch_root
from ordermill.sources.tables import (
    BlueGreenLayer,
    IncompleteTableError,
    Layer,
    MissingTableError,
)
from ordermill.sources.versions import VersionedTable
from tests.compare import assert_rows, get_parquet_mtimes

SPARK_ERRORS = (Py4JJavaError, PySparkException)

PAIR_SCHEMA = build_schema(id=BIGINT, value=BIGINT)
SPECS = {
    "appended": TableSpec(PAIR_SCHEMA),
    "keyed": TableSpec(PAIR_SCHEMA, keys=["id"]),
}


def make_failing_df(spark):
    """Return a DataFrame whose last task fails after other tasks have written their files."""
    return spark.range(8, numPartitions=4).selectExpr(
        "if(id = 7, raise_error('made-up failure'), id) AS id"
    )


def make_yearly_orders(spark, rows):
    return create_local_df(spark, rows, "order_year int, order_id string")


def test_folder_lists_only_numeric_suffixes_for_prefix(spark, tmp_path):
    folder = Folder(spark, tmp_path / "odd, name")
    assert (folder.numbers("run-"), folder.next_number("run-")) == ([], 0)
    for name in ("run-10", "run-2", "run-x", "run-3.bak", "rerun-4"):
        folder.create(name, "Décor")
    assert (
        folder.numbers("run-"),
        folder.next_number("run-"),
        folder.read_text("run-2"),
    ) == ([2, 10], 11, "Décor")
    with pytest.raises(FileExistsError):
        folder.create("run-2")


@pytest.mark.parametrize("rows", [[], [(None, "undated")], [(2023, "a"), (None, "b")]])
def test_partitioned_table_preserves_schema(spark, tmp_path, rows):
    layer = Layer(spark, tmp_path)
    layer.write("fact_orders", make_yearly_orders(spark, [(1999, "replaced")]))
    stored_df = layer.store("fact_orders", make_yearly_orders(spark, rows))
    assert stored_df.dtypes == [("order_year", "int"), ("order_id", "string")]
    assert_rows(stored_df, rows)


def test_read_or_empty_falls_back_only_for_missing_table(spark, tmp_path):
    layer = Layer(spark, tmp_path)
    schema = MART_SCHEMAS["dim_products"]
    assert layer.read_or_empty("absent", schema).schema == schema
    with pytest.raises(MissingTableError):
        layer.read("absent")

    with pytest.raises(SPARK_ERRORS):
        layer.write("unfinished", make_failing_df(spark))
    with pytest.raises(IncompleteTableError):
        layer.read_or_empty("unfinished", schema)

    layer.write("corrupt", spark.range(3))
    # Simulate a corrupt Parquet file.
    (tmp_path / "corrupt" / "part-9.parquet").write_text("not Parquet at all")
    with pytest.raises(SPARK_ERRORS):
        layer.read_or_empty("corrupt", schema).count()


def test_layer_reads_tables_written_by_other_spark_jobs(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "foreign"))
    assert_rows(Layer(spark, tmp_path).read("foreign"), [(0,), (1,)])


@pytest.mark.parametrize("name", ["", "..", "a/../..", "_state"])
def test_layer_rejects_unsafe_table_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="not a table name"):
        Layer(spark, tmp_path).path_of(name)


def test_replace_partition_overwrites_or_clears_only_target_partition(spark, tmp_path):
    layer = Layer(spark, tmp_path)
    layer.write(
        "fact_orders",
        make_yearly_orders(spark, [(2022, "a"), (2023, "b"), (None, "c")]),
    )
    mtimes_before = get_parquet_mtimes(tmp_path / "fact_orders" / "order_year=2022")

    layer.replace_partition(
        "fact_orders", 2023, make_yearly_orders(spark, [(2023, "d"), (2022, "e")])
    )
    assert_rows(layer.read("fact_orders"), [(2022, "a"), (2023, "d"), (None, "c")])
    layer.replace_partition(
        "fact_orders", 2023, make_yearly_orders(spark, [(2022, "e")])
    )
    assert_rows(layer.read("fact_orders"), [(2022, "a"), (None, "c")])
    assert (
        get_parquet_mtimes(tmp_path / "fact_orders" / "order_year=2022")
        == mtimes_before
        != {}
    )


def test_layer_is_incomplete_until_rewrite_succeeds(spark, tmp_path):
    layer = Layer(spark, tmp_path)
    with pytest.raises(InterruptedError), layer.rewriting():
        raise InterruptedError
    with pytest.raises(IncompleteTableError):
        layer.require_complete()
    with layer.rewriting():
        layer.write("numbers", spark.range(1))
    layer.require_complete()


def test_blue_green_layer_switches_tables_atomically(spark, tmp_path):
    layer = BlueGreenLayer(spark, tmp_path)
    assert not layer.current().exists("first")
    for num_rows in (1, 2, 3):
        with layer.rewriting() as standby_layer:
            standby_layer.write("first", spark.range(num_rows))
            standby_layer.write("second", spark.range(num_rows))
    with pytest.raises(SPARK_ERRORS), layer.rewriting() as standby_layer:
        standby_layer.write("first", spark.range(9))
        standby_layer.write("second", make_failing_df(spark))
    assert [layer.current().read(name).count() for name in ("first", "second")] == [
        3,
        3,
    ]


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_earlier_versions_stay_readable(spark, tmp_path, file_format):
    table = VersionedTable(spark, tmp_path, file_format=file_format)
    with pytest.raises(MissingTableError):
        table.read()
    assert table.publish(spark.range(4, numPartitions=2)) == 0
    assert table.publish(table.read().filter("id < 0")) == 1
    assert (table.stats(0), table.stats()[:3], table.versions()) == (
        (4, 1, 0, 2),
        (0, 1, 1),
        [0, 1],
    )
    with pytest.raises(MissingTableError, match="no version 2"):
        table.read(2)


def test_failed_or_rejected_publish_is_not_visible_to_readers(spark, tmp_path):
    def fail_validation(df):
        raise ValueError(f"{df.count()} rows are too many")

    table = VersionedTable(spark, tmp_path)
    table.publish(spark.range(1))
    with pytest.raises(SPARK_ERRORS):
        table.publish(make_failing_df(spark))
    with pytest.raises(ValueError, match="5 rows"):
        table.publish(spark.range(5), check=fail_validation)
    assert_rows(table.read(), [(0,)])
    assert table.publish(spark.range(2)) == 3
    assert table.versions() == [0, 3]


def test_incremental_loads_append_or_upsert_by_key(spark, tmp_path):
    log = LoadLog(spark, tmp_path, SPECS)
    batches = [
        [(1, 10), (1, 11), (None, 20), (3, 30)],
        [],
        [(1, 12), (None, 21), (None, 22)],
    ]
    initial_snapshot = log.snapshot()
    for rows in batches:
        with log.new_load() as load:
            for name in SPECS:
                load.add(name, create_local_df(spark, rows, PAIR_SCHEMA))
    latest_rows = [(1, 12), (None, 21), (None, 22), (3, 30)]
    assert_rows(initial_snapshot.read("appended"), [])
    assert_rows(log.snapshot().read("appended"), sum(batches, []))
    assert_rows(log.snapshot().read("keyed"), latest_rows)
    assert_rows(log.snapshot().read("keyed", among=spark.range(2)), [(1, 12)])

    for _ in range(2):
        log.compact(max_loads=1)
    assert log.snapshot().loads == {"appended": [0, 3], "keyed": [3]}
    assert_rows(log.snapshot().read("appended"), sum(batches, []))
    assert_rows(log.snapshot().read("keyed"), latest_rows)


def test_interrupted_or_conflicting_load_is_not_committed(spark, tmp_path):
    log = LoadLog(spark, tmp_path, SPECS)
    with pytest.raises(InterruptedError), log.new_load() as interrupted_load:
        interrupted_load.add("appended", create_local_df(spark, [(1, 1)], PAIR_SCHEMA))
        raise InterruptedError
    with pytest.raises(ConcurrentLoadError), log.new_load() as conflicting_load:
        conflicting_load.add("appended", create_local_df(spark, [(2, 2)], PAIR_SCHEMA))
        with log.new_load() as successful_load:
            successful_load.add(
                "appended", create_local_df(spark, [(3, 3)], PAIR_SCHEMA)
            )
    assert_rows(log.snapshot().read("appended"), [(3, 3)])


def test_export_converts_only_timestamps_to_strings(spark, tmp_path):
    rows = [
        (datetime(2023, 1, 15, 0, 0, 0, 900000), date(2023, 1, 15), 1.5),
        (None, None, None),
    ]
    df = create_local_df(
        spark, rows, "`seen.at` timestamp_ntz, day date, amount double"
    )
    exported_df = export_table(df, Layer(spark, tmp_path), "sightings")
    assert exported_df.columns == df.columns
    assert_rows(
        exported_df,
        [("2023-01-15 00:00:00", date(2023, 1, 15), 1.5), (None, None, None)],
    )


def test_materialize_writes_to_scratch_root(spark):
    assert all(
        get_scratch_root(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    checkpoint_dirs = []
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(
            make_cluster_session(
                {"spark.sql.warehouse.dir": "file:/home/someone/spark-warehouse"}
            )
        )
    assert (
        [get_scratch_root(make_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared"}))]
        == checkpoint_dirs
        == ["hdfs:///shared"]
    )


def test_scratch_root_defaults_to_warehouse_subdirectory(spark, tmp_path):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    conf = {"spark.sql.warehouse.dir": f"file:{tmp_path}"}
    scratch_root = get_scratch_root(
        SimpleNamespace(
            sparkContext=context, conf=conf, _jvm=spark._jvm, _jsc=spark._jsc
        )
    )
    assert (
        [scratch_root]
        == checkpoint_dirs
        == [f"file:{path}" for path in tmp_path.iterdir()]
    )
