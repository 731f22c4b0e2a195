"""Tests for the ingest, model, quality gate and publish jobs in isolation."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from ordermill.models.queries import stg_orders
from ordermill.plans import queries
from ordermill.plans.gate import EmptyFactError, inspect_fact, require_non_empty_fact
from ordermill.plans.ingest import InvalidSourceError, ingest, read_landed
from ordermill.plans.model import STAGING_TABLES, build_models, build_staging
from ordermill.plans.warehouse import Warehouse
from ordermill.schemas import MART_SCHEMAS
from ordermill.sources.raw import Sources
from ordermill.sources.tables import Layer
from ordermill.sources.versions import PublishedArea
from tests.compare import (
    assert_matches_reference,
    assert_rows,
    assert_same_rows,
    get_parquet_mtimes,
)
from tests.shops import (
    make_customer,
    make_order,
    make_product,
    source,
    make_clean_tables,
    write_shop,
)


def build_modelled_warehouse(spark, source_dir, warehouse_dir) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    build_models(Sources(spark, source_dir).raw_tables(), warehouse)
    return warehouse


@pytest.fixture(scope="module")
def tidy_mart(spark, tmp_path_factory) -> Layer:
    source_dir = write_shop(tmp_path_factory.mktemp("tidy"), **make_clean_tables())
    return build_modelled_warehouse(
        spark, source_dir, tmp_path_factory.mktemp("warehouse")
    ).mart


@pytest.fixture(scope="module")
def messy_warehouse(spark, messy_shop, tmp_path_factory) -> Warehouse:
    return build_modelled_warehouse(
        spark, messy_shop, tmp_path_factory.mktemp("warehouse")
    )


def test_rejected_ingest_reports_all_errors_and_writes_nothing(
    spark, tidy_shop, tmp_path
):
    valid_sources = Sources(spark, tidy_shop)
    landed = Warehouse(spark, tmp_path / "warehouse").landed
    ingest(valid_sources, landed)
    mtimes_before = get_parquet_mtimes(tmp_path / "warehouse")

    invalid_sources = Sources(spark, tmp_path / "bad")
    raw = valid_sources.raw_tables()
    raw.orders.drop("amount", "order_date").replace("C2", None).write.parquet(
        invalid_sources.path_of("raw_orders")
    )
    raw.customers.limit(0).write.parquet(invalid_sources.path_of("raw_customers"))
    raw.products.write.parquet(invalid_sources.path_of("raw_products"))
    with pytest.raises(InvalidSourceError) as exc_info:
        ingest(invalid_sources, landed)

    assert exc_info.value.reports == [
        (
            "raw_orders",
            4,
            ["lacks the columns amount, order_date", "has 2 rows without customer_id"],
        ),
        ("raw_customers", 0, ["has no rows"]),
        ("raw_products", 2, []),
    ]
    assert get_parquet_mtimes(tmp_path / "warehouse") == mtimes_before
    for stored, original in zip(read_landed(landed), raw):
        assert_same_rows(stored, original)


def test_valid_batch_overwrites_landed_tables(spark, tmp_path):
    feeds = {
        "order_feed": [make_order(9)],
        "customer_updates": [make_customer(9)],
        "product_updates": [make_product(9)],
    }
    result = queries.ingest_rejected_delivery(
        spark, write_shop(tmp_path, **make_clean_tables(), **feeds)
    )
    assert_rows(result.drop("table_name"), [(1, 0, True, 1)] * 3)


def test_ingest_handles_custom_paths_type_casts_and_missing_ingest_seq(
    spark, tidy_shop, tmp_path
):
    files = {
        "monday": [make_order(0, "O2"), make_order(0, "O1", status="pending")],
        "tuesday": [make_order(0, "O1")],
    }
    for name, rows in files.items():
        casts = {
            "order_date": F.to_timestamp_ntz("order_date"),
            "quantity": F.col("quantity").cast("int"),
        }
        orders = source(spark, "raw_orders", rows).drop("ingest_seq").withColumns(casts)
        orders.coalesce(1).write.parquet(str(tmp_path / "orders" / name))

    landed = Warehouse(spark, tmp_path / "warehouse").landed
    ingest(
        Sources(spark, tidy_shop, paths={"raw_orders": f"{tmp_path}/orders/*"}), landed
    )
    midnight = "2023-01-15 00:00:00"
    assert_rows(
        read_landed(landed).orders.select(
            "ingest_seq", "order_id", "status", "order_date", "quantity"
        ),
        [
            (0, "O2", "completed", midnight, 1),
            (1, "O1", "pending", midnight, 1),
            (2, "O1", "completed", midnight, 1),
        ],
    )


def test_ingest_rejects_and_reports_malformed_numbers(spark, tidy_shop, tmp_path):
    string_casts = {
        "quantity": F.expr("if(order_id = 'O3', 'n/a', string(quantity))"),
        "amount": F.expr("string(amount)"),
    }
    Sources(spark, tidy_shop).read("raw_orders").withColumns(
        string_casts
    ).write.parquet(str(tmp_path / "orders"))
    with pytest.raises(InvalidSourceError) as exc_info:
        ingest(
            Sources(spark, tidy_shop, paths={"raw_orders": f"{tmp_path}/orders"}),
            Warehouse(spark, tmp_path).landed,
        )
    assert [report.errors for report in exc_info.value.reports] == [
        ["has 1 unreadable values in quantity"],
        [],
        [],
    ]


def test_ingest_reads_versioned_source_table(spark, tidy_shop, tmp_path):
    orders = PublishedArea(spark, tmp_path / "archive").table("raw_orders")
    for order_id in ("older", "newer"):
        orders.publish(source(spark, "raw_orders", [make_order(1, order_id)]))
    landed = Warehouse(spark, tmp_path / "warehouse").landed
    ingest(Sources(spark, tidy_shop, paths={"raw_orders": orders.path_of()}), landed)
    assert_rows(read_landed(landed).orders.select("order_id"), [("newer",)])


def test_staging_and_mart_tables_match_reference(messy_warehouse, messy_shop):
    for layer, names in (
        (messy_warehouse.staging, STAGING_TABLES),
        (messy_warehouse.mart, MART_SCHEMAS),
    ):
        for name in names:
            assert_matches_reference(layer.read(name), name, messy_shop)
    assert get_parquet_mtimes(
        Path(messy_warehouse.mart.path_of("fact_orders")) / "order_year=2023"
    )


def test_staging_counts_duplicates_separately_from_invalid_orders_and_is_idempotent(
    spark, tmp_path
):
    orders = [
        make_order(1, "a", amount=-1.0),
        make_order(2, "a"),
        make_order(3, None),
        make_order(4, None),
        make_order(5, "b", status=None),
    ]
    raw = Sources(
        spark,
        write_shop(
            tmp_path / "sources", raw_orders=orders, raw_products=[make_product(1)]
        ),
    ).raw_tables()
    for _ in range(2):
        report = build_staging(raw, Layer(spark, tmp_path / "staging"))
        assert report == ({"stg_orders": 1, "stg_customers": 0, "stg_products": 1}, 2)


def test_quality_gate_distinguishes_missing_from_empty_fact_table(
    spark, tidy_mart, tmp_path
):
    assert require_non_empty_fact(tidy_mart) == (3, "ok")
    empty_mart = Layer(spark, tmp_path)
    assert inspect_fact(empty_mart) == (None, "missing")
    empty_mart.write("fact_orders", tidy_mart.read("fact_orders").limit(0))
    with pytest.raises(EmptyFactError, match="empty"):
        require_non_empty_fact(empty_mart)


def test_table_stats_cover_only_latest_version(spark, tidy_shop):
    expected = [
        ("raw_orders", 4, 12, 0, 1),
        ("raw_customers", 2, 10, 0, 1),
        ("raw_products", 2, 9, 1, 1),
    ]
    assert_rows(queries.table_stats(spark, tidy_shop), expected)
