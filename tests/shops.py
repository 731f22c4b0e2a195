"""Test data factories for the source tables. All people, addresses and invalid values are synthetic."""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ordermill.schemas import SOURCE_SCHEMAS

NAN = float("nan")


def make_order(seq: int, order_id: str | None = "O1", **overrides) -> dict:
    return {
        "ingest_seq": seq,
        "batch_date": date(2024, 1, 1),
        "order_id": order_id,
        "customer_id": "C1",
        "product_id": "P1",
        "order_date": "2023-01-15",
        "quantity": 1,
        "unit_price": 100.0,
        "discount": 0.0,
        "amount": 100.0,
        "status": "completed",
        "payment_method": "Card",
        "created_at": "2023-01-15 10:00:00",
    } | overrides


def make_customer(seq: int, customer_id: str | None = "C1", **overrides) -> dict:
    return {
        "ingest_seq": seq,
        "batch_date": date(2024, 1, 1),
        "customer_id": customer_id,
        "customer_name": "Ana Lind",
        "email": f"{customer_id}@shop.example".lower(),
        "city": "Portsea",
        "region": "Coast",
        "segment": "Standard",
        "signup_date": "2021-05-01",
        "is_active": True,
        "created_at": "2021-05-01 09:00:00",
    } | overrides


def make_product(seq: int, product_id: str | None = "P1", **overrides) -> dict:
    return {
        "ingest_seq": seq,
        "batch_date": date(2024, 1, 1),
        "product_id": product_id,
        "product_name": "Desk speaker",
        "category": "Audio",
        "price": 100.0,
        "cost": 60.0,
        "brand": "Hush",
        "is_available": True,
        "created_at": "2021-01-01 09:00:00",
    } | overrides


def _to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SOURCE_SCHEMAS[table]))


def source(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using the source table's declared schema."""
    return spark.createDataFrame(_to_arrow_table(table, rows), SOURCE_SCHEMAS[table])


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_shop(folder: Path, **tables: list[dict]) -> str:
    """Write all seven source tables as Parquet; omitted tables are written empty."""
    for table in SOURCE_SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_clean_tables() -> dict[str, list[dict]]:
    """Return three raw tables that pass every validation check."""
    return {
        "raw_orders": [
            make_order(
                1, "O1", quantity=2, unit_price=500.0, discount=0.1, amount=900.0
            ),
            make_order(
                2,
                "O2",
                customer_id="C2",
                product_id="P2",
                order_date="2022-02-21",
                status="pending",
            ),
            make_order(
                3,
                "O3",
                customer_id="C2",
                order_date="2023-03-10 08:30:00",
                status="cancelled",
            ),
            make_order(4, "O1", status="refunded"),
        ],
        "raw_customers": [
            make_customer(1, "C1"),
            make_customer(
                2, "C2", city="Fellgate", region="Highlands", segment="Trade"
            ),
        ],
        "raw_products": [
            make_product(1, "P1", price=500.0, cost=300.0),
            make_product(2, "P2", category="Garden", cost=None),
        ],
    }


def make_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small tables with frequent nulls, NaNs, ties, duplicate keys and unparseable dates.

    ``batch_date`` does not follow ingestion order, and ``ingest_seq`` overlaps between tables.
    """
    rng = random.Random(seed)

    def sample_value(common_values, *edge_cases):
        return (
            rng.choice(edge_cases) if rng.random() < 0.25 else rng.choice(common_values)
        )

    def random_key(prefix, n_keys):
        return sample_value(
            [f"{prefix}{n}" for n in range(n_keys)],
            None,
            f"{prefix}1",
            f"{prefix.lower()}1",
            f"{prefix}1 ",
            "",
        )

    def random_timestamp():
        day = date(2022, 1, 1) + timedelta(days=rng.randrange(0, 800, 9))
        malformed = (
            "n/a",
            "",
            "2023-02-30",
            "31/12/2022",
            " 2023-01-15",
            "2023-01-15\n",
            "2023-01-15 24:00:00",
            "2023",
        )
        boundary_values = (
            "1970-01-01",
            "2099-12-31",
            "2023-03-12 02:30:00",
            "2023-06-30 23:59:59.999999",
            "2023-12-31T23:59:59",
        )
        return sample_value(
            [str(day), f"{day} 13:05:09", f"{day}T00:00:00.25"],
            None,
            *malformed,
            *boundary_values,
        )

    def random_batch_date():
        return sample_value(
            [date(2024, 1, 25) + timedelta(days=n) for n in range(12)],
            date(2022, 1, 1),
            date(2021, 6, 1),
        )

    def random_order(seq, n_keys):
        return make_order(
            seq,
            random_key("O", n_keys),
            batch_date=random_batch_date(),
            customer_id=random_key("C", 34),
            product_id=random_key("P", 26),
            order_date=random_timestamp(),
            quantity=sample_value([1, 2, 3], None, 0, -1, 100, 155),
            unit_price=sample_value([100.0, 250.5, 19999.99], None, NAN, 0.0),
            discount=sample_value(
                [0.0, 0.1, 0.2, 0.35], None, NAN, -0.1, 1.0, 1.5, -0.0
            ),
            amount=sample_value(
                [100.0, 90.25, 10000.0, 54321.09], None, NAN, -5.0, 0.0, 2e6
            ),
            status=sample_value(
                ["completed"] * 4 + ["pending", "cancelled", "refunded"],
                None,
                "",
                "Completed",
                "pending",
            ),
            payment_method=sample_value(
                ["Card", "Wallet", "Voucher"], None, "", "card", "Wallet "
            ),
        )

    def random_customer(seq, n_keys):
        edge_case_names = (
            "\to'neil MARY-jane 4b\n",
            " ÉLODIE  du pré　",
            "иван ПЕТРОВ",
            "ΟΔΟΣ",
            "a😀b",
            " ",
            "",
        )
        return make_customer(
            seq,
            random_key("C", n_keys),
            batch_date=sample_value(
                [date(2022, 1, 1) + timedelta(days=n) for n in range(0, 800, 45)],
                random_batch_date(),
            ),
            customer_name=sample_value(["Ana Lind", "bo berg"], None, *edge_case_names),
            email=sample_value(
                [f"m{n}@shop.example" for n in range(400)],
                None,
                " ",
                " M1@Shop.example\t",
            ),
            city=sample_value(["Portsea", "Fellgate"], None, "", "PORTSEA", "Nowhere"),
            region=sample_value(["Coast", "Highlands"], None, "", "coast"),
            segment=sample_value(["Standard", "Trade"], None, "", "trade"),
            signup_date=random_timestamp(),
            is_active=rng.choice([True, False, None]),
        )

    def random_product(seq, n_keys):
        return make_product(
            seq,
            random_key("P", n_keys),
            batch_date=random_batch_date(),
            product_name=sample_value(["Desk speaker"], None, 'a "b",\nc'),
            category=sample_value(["Audio", "Décor", "Garden"], None, "", "audio"),
            price=sample_value(
                [100.0, 250.5, 19999.99], None, NAN, -3.0, 0.0, 600000.0
            ),
            cost=sample_value([60.0, 99.875], None, NAN, -1.0, 30000.0),
            brand=sample_value(["Hush", "Loam"], None, ""),
            is_available=rng.choice([True, True, False, None]),
        )

    def generate_rows(row_factory, n_rows, n_keys, n_duplicates=0):
        rows = [
            row_factory(seq, n_keys)
            for seq in rng.sample(range(-50, 10 * n_rows), n_rows)
        ]
        return rows + rng.choices(rows, k=n_duplicates)

    return {
        "raw_orders": generate_rows(random_order, 900, 1200),
        "raw_customers": generate_rows(random_customer, 70, 30),
        "raw_products": generate_rows(random_product, 60, 22),
        "order_feed": generate_rows(random_order, 700, 1500, n_duplicates=60),
        "customer_updates": generate_rows(random_customer, 160, 33, n_duplicates=20),
        "product_updates": generate_rows(random_product, 50, 25, n_duplicates=10),
        "city_regions": [
            {"city": "Portsea", "region": "Coast"},
            {"city": "Fellgate", "region": "Highlands"},
        ],
    }
