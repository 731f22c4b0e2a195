"""Run the incremental jobs on a folder of source tables: write the initial table, then apply each batch.

Jobs store their state in ``work_dir``, or in a new scratch folder if none is given.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.money import money_sum
from ordermill.incremental.monthly_revenue import IncrementalMonthlyRevenue
from ordermill.models import queries as model
from ordermill.models.dimensions import TRACKED_COLUMNS
from ordermill.models.fact import CUSTOMER_ATTRIBUTES, PRODUCT_ATTRIBUTES
from ordermill.models.staging import clean_orders
from ordermill.operators.dedup import first_copies
from ordermill.session import run_concurrently
from ordermill.sources.raw import Sources, read_source
from ordermill.sources.scratch import materialize, create_scratch_folder
from ordermill.sources.tables import Layer
from ordermill.sources.versions import VersionedTable


def materialize_lookups(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Materialize the staged ``customers`` and ``products`` columns that enrich orders, for reuse across loads."""
    lookups = {
        "customers": model.stg_customers(spark, source_dir).select(
            "customer_id", *CUSTOMER_ATTRIBUTES
        ),
        "products": model.stg_products(spark, source_dir).select(
            "product_id", *PRODUCT_ATTRIBUTES, "cost"
        ),
    }
    return run_concurrently(spark, lambda name: materialize(lookups[name]), lookups)
