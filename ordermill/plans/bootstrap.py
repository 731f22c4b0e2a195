"""Seed a new installation with synthetic raw tables."""

import logging
import uuid
from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from ordermill.session import run_concurrently
from ordermill.sources import synthetic
from ordermill.sources.files import Folder
from ordermill.sources.raw import Sources

log = logging.getLogger(__name__)


class ShopSize(NamedTuple):
    """Number of rows to generate for each raw table."""

    orders: int = 100_000
    customers: int = 500
    products: int = 100


def _create_if_absent(
    sources: Sources, table: str, generate: Callable[[], DataFrame]
) -> bool:
    """Create a missing table via a temporary path, so that a partial write is not mistaken for an existing table."""
    parent, _, name = sources.path_of(table).rpartition("/")
    folder = Folder(sources.spark, parent)
    if folder.exists(name):
        return False
    temp_name = f"draft-{uuid.uuid4().hex}"
    generate().write.save(folder.path_of(temp_name), sources.file_format)
    folder.move(temp_name, folder, name)
    return True


def bootstrap(
    sources: Sources,
    size: ShopSize = ShopSize(),
    seed: int = synthetic.DEFAULT_SEED,
    created_at: datetime = datetime(2024, 1, 1),
    city_regions: DataFrame | None = None,
) -> list[str]:
    """Generate any missing raw tables and return their names.

    Existing tables are never modified. Orders reference the stored customers and products, synthetic or not.
    """
    spark = sources.spark
    cities = (
        synthetic.default_city_regions(spark) if city_regions is None else city_regions
    )
    generators = {
        "raw_customers": lambda: synthetic.generate_customers(
            cities, size.customers, created_at, seed
        ),
        "raw_products": lambda: synthetic.generate_products(
            spark, size.products, created_at, seed
        ),
        "raw_orders": lambda: synthetic.generate_orders(
            sources.read("raw_customers"),
            sources.read("raw_products"),
            size.orders,
            created_at,
            seed,
        ),
    }
    created = []
    for tables in (["raw_customers", "raw_products"], ["raw_orders"]):
        was_created = run_concurrently(
            spark,
            lambda table: _create_if_absent(sources, table, generators[table]),
            tables,
        )
        created += filter(was_created.get, tables)
    log.info("bootstrap: created %s", ", ".join(created) or "nothing")
    return created
