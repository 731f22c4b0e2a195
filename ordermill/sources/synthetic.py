"""Synthetic raw tables of any size for demos and load tests. Output is deterministic for a given seed."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.draws import SeededRandom
from ordermill.functions.money import round_money
from ordermill.operators.dedup import first_copies
from ordermill.operators.joins import lookup
from ordermill.operators.ordering import with_row_number
from ordermill.schemas import SOURCE_SCHEMAS
from ordermill.session import create_local_df

DEFAULT_SEED = 42

# Synthetic reference data: city regions, categories, and sampling weights for segments, statuses and payment methods.
CITY_REGIONS = {
    "Bangalore": "South",
    "Mumbai": "West",
    "Delhi": "North",
    "Chennai": "South",
    "Hyderabad": "South",
    "Pune": "West",
    "Kolkata": "East",
    "Ahmedabad": "West",
    "Jaipur": "North",
    "Surat": "West",
}
CATEGORIES = (
    "Electronics",
    "Clothing",
    "Books",
    "Home & Kitchen",
    "Sports",
    "Beauty",
    "Toys",
    "Automotive",
    "Grocery",
    "Furniture",
)
SEGMENT_WEIGHTS = {"VIP": 0.10, "Regular": 0.60, "New": 0.30}
STATUS_WEIGHTS = {
    "completed": 0.70,
    "pending": 0.15,
    "cancelled": 0.10,
    "refunded": 0.05,
}
PAYMENT_METHOD_WEIGHTS = {
    "UPI": 0.35,
    "Credit Card": 0.25,
    "Debit Card": 0.20,
    "NetBanking": 0.10,
    "COD": 0.10,
}


def _generate_ids(spark: SparkSession, num_rows: int) -> DataFrame:
    return spark.range(1, num_rows + 1)


def _random_date(
    rng: SeededRandom, name: str, start_date: date, num_days: int
) -> Column:
    return F.date_add(
        F.lit(start_date), rng.integer(name, 0, num_days - 1).cast("int")
    ).cast("string")


def _join_random_row(
    df: DataFrame, lookup_df: DataFrame, key: str, rng: SeededRandom
) -> DataFrame:
    """Join each row to a random row of ``lookup_df``, which must be unique on ``key`` and may be of any size."""
    candidates_df = lookup_df.filter(F.col(key).isNotNull())
    num_candidates = candidates_df.count()
    if not num_candidates and not df.isEmpty():
        raise ValueError(f"there is no {key} to choose from")
    indexed_df = df.withColumn("position", rng.integer(key, 1, num_candidates))
    return lookup(
        indexed_df, with_row_number(candidates_df, [key]), "position", how="inner"
    ).drop("position")


def _as_raw_table(df: DataFrame, table: str, created_at: datetime) -> DataFrame:
    raw_df = df.withColumns(
        {
            "ingest_seq": F.col("id"),
            "created_at": F.lit(f"{created_at:%Y-%m-%d %H:%M:%S}"),
        }
    )
    return raw_df.to(SOURCE_SCHEMAS[table])


def default_city_regions(spark: SparkSession) -> DataFrame:
    """Return the default city-to-region lookup table for synthetic data."""
    return create_local_df(spark, CITY_REGIONS.items(), SOURCE_SCHEMAS["city_regions"])


def generate_customers(
    city_regions: DataFrame,
    num_rows: int,
    created_at: datetime,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate customers distributed uniformly over the given cities, with signups in the 900 days from 2021-01-01."""
    rng = SeededRandom(seed)
    df = _join_random_row(
        _generate_ids(city_regions.sparkSession, num_rows), city_regions, "city", rng
    )
    columns = {
        "customer_id": F.format_string("CUST_%05d", "id"),
        "customer_name": F.format_string("Customer_%d", "id"),
        "email": F.format_string("customer_%d@email.com", "id"),
        "segment": rng.weighted("segment", SEGMENT_WEIGHTS),
        "signup_date": _random_date(rng, "signup_date", date(2021, 1, 1), 900),
        "is_active": rng.fraction("is_active") < 0.85,
    }
    return _as_raw_table(df.withColumns(columns), "raw_customers", created_at)


def generate_products(
    spark: SparkSession, num_rows: int, created_at: datetime, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate products across 20 brands, priced from 50 to 50,000, with costs of 30% to 70% of the price."""
    rng = SeededRandom(seed)
    category = rng.choice("category", CATEGORIES)
    price = round_money(rng.real("price", 50, 50_000))
    columns = {
        "product_id": F.format_string("PROD_%04d", "id"),
        "product_name": F.format_string("%s_Product_%d", category, "id"),
        "category": category,
        "price": price,
        "cost": round_money(price * rng.real("cost", 0.3, 0.7)),
        "brand": F.format_string("Brand_%d", rng.integer("brand", 1, 20)),
        "is_available": rng.fraction("is_available") < 0.90,
    }
    return _as_raw_table(
        _generate_ids(spark, num_rows).withColumns(columns), "raw_products", created_at
    )


def generate_orders(
    raw_customers: DataFrame,
    raw_products: DataFrame,
    num_rows: int,
    created_at: datetime,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate 2022-2023 orders for the given customers, each for one to five units at up to 30% off list price."""
    rng = SeededRandom(seed)
    df = _generate_ids(raw_customers.sparkSession, num_rows)
    df = _join_random_row(
        df, raw_customers.select("customer_id").distinct(), "customer_id", rng
    )
    prices_df = first_copies(raw_products, "product_id").selectExpr(
        "product_id", "price AS unit_price"
    )
    df = _join_random_row(df, prices_df, "product_id", rng)
    quantity = rng.integer("quantity", 1, 5)
    discount = round_money(rng.real("discount", 0, 0.30))
    columns = {
        "order_id": F.format_string("ORD_%07d", "id"),
        "order_date": _random_date(rng, "order_date", date(2022, 1, 1), 730),
        "quantity": quantity,
        "discount": discount,
        "amount": round_money(F.col("unit_price") * quantity * (1 - discount)),
        "status": rng.weighted("status", STATUS_WEIGHTS),
        "payment_method": rng.weighted("payment_method", PAYMENT_METHOD_WEIGHTS),
    }
    return _as_raw_table(df.withColumns(columns), "raw_orders", created_at)
