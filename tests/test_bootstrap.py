"""Tests for bootstrapping raw tables with synthetic data."""

import numpy as np
import pytest

from ordermill.plans.bootstrap import ShopSize, bootstrap
from ordermill.plans.ingest import validate_sources
from ordermill.plans.queries import bootstrap_raw_tables
from ordermill.schemas import SOURCE_SCHEMAS
from ordermill.session import settings
from ordermill.sources import synthetic
from ordermill.sources.raw import RAW_TABLES, Sources
from tests.compare import (
    assert_rows,
    assert_same_rows,
    get_parquet_mtimes,
    collect_sorted_rows,
)
from tests.shops import make_customer, make_product, write_rows


@pytest.fixture(scope="module")
def invented(spark, tmp_path_factory) -> Sources:
    sources = Sources(spark, tmp_path_factory.mktemp("invented"))
    assert sorted(bootstrap(sources)) == sorted(RAW_TABLES)
    return sources


def test_default_tables_have_expected_row_counts_and_pass_validation(invented):
    stored = {table: invented.read_as_stored(table) for table in RAW_TABLES}
    assert all(stored[table].schema == SOURCE_SCHEMAS[table] for table in RAW_TABLES)
    reports = validate_sources(stored)
    assert reports == [
        ("raw_orders", 100_000, []),
        ("raw_customers", 500, []),
        ("raw_products", 100, []),
    ]


def test_values_match_expected_ranges_and_distributions(invented):
    orders, customers, products = (
        table.toArrow().to_pandas() for table in invented.raw_tables()
    )
    assert orders.order_id.is_unique
    assert set(orders.customer_id) == set(customers.customer_id)
    assert (
        orders.unit_price
        == orders.product_id.map(products.set_index("product_id").price)
    ).all()
    assert (
        orders.amount
        == np.round(orders.unit_price * orders.quantity * (1 - orders.discount), 2)
    ).all()
    assert orders[["order_date", "quantity", "discount"]].agg(
        ["min", "max"]
    ).to_numpy().tolist() == [
        ["2022-01-01", 1, 0.0],
        ["2023-12-31", 5, 0.3],
    ]
    for column, weights in (
        (orders.status, synthetic.STATUS_WEIGHTS),
        (orders.payment_method, synthetic.PAYMENT_METHOD_WEIGHTS),
    ):
        assert column.value_counts(normalize=True).to_dict() == pytest.approx(
            weights, abs=0.01
        )

    assert set(zip(customers.city, customers.region)) == synthetic.CITY_REGIONS.items()
    assert customers.segment.value_counts(normalize=True).to_dict() == pytest.approx(
        synthetic.SEGMENT_WEIGHTS, abs=0.07
    )
    assert products.price.between(50, 50_000).all()
    assert (products.cost / products.price).between(0.299, 0.701).all()


def test_same_seed_generates_same_rows_regardless_of_partition_count(spark, tmp_path):
    def generate_tables(seed, n_partitions):
        sources = Sources(spark, tmp_path / f"{seed}-{n_partitions}")
        with settings(
            spark, {"spark.sql.leafNodeDefaultParallelism": str(n_partitions)}
        ):
            bootstrap(sources, ShopSize(300, 20, 10), seed)
        return sources.raw_tables()

    for baseline, repartitioned, reseeded in zip(
        generate_tables(1, 1), generate_tables(1, 7), generate_tables(2, 1)
    ):
        assert_same_rows(baseline, repartitioned)
        assert collect_sorted_rows(baseline) != collect_sorted_rows(reseeded)


def test_existing_tables_are_preserved_and_referenced_by_generated_orders(
    spark, tmp_path
):
    write_rows(
        tmp_path / "raw_customers.parquet",
        "raw_customers",
        [make_customer(1), make_customer(2), make_customer(3, None)],
    )
    write_rows(
        tmp_path / "raw_products.parquet",
        "raw_products",
        [make_product(2, price=1.0), make_product(1, price=7.0)],
    )
    sources = Sources(spark, tmp_path)
    assert bootstrap(sources, ShopSize(orders=20)) == ["raw_orders"]
    assert (
        collect_sorted_rows(
            sources.read("raw_orders"), "customer_id", "product_id", "unit_price"
        )
        == [("C1", "P1", 7.0)] * 20
    )

    mtimes_before = get_parquet_mtimes(tmp_path)
    assert bootstrap(sources) == []
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_synthetic_tables_match_source_row_counts_and_cities(
    spark, messy_shop, tmp_path
):
    assert_rows(
        bootstrap_raw_tables(spark, messy_shop, str(tmp_path)),
        [
            ("raw_orders", True, 900, 900),
            ("raw_customers", True, 70, 70),
            ("raw_products", True, 60, 60),
        ],
    )
    cities = (
        Sources(spark, tmp_path)
        .read("raw_customers")
        .select("city", "region")
        .distinct()
    )
    assert_same_rows(cities, Sources(spark, messy_shop).read("city_regions"))
