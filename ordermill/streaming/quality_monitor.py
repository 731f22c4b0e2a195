"""Data quality monitoring for daily order deliveries."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import date_literal
from ordermill.incremental.job import IncrementalJob
from ordermill.models.staging import has_known_status
from ordermill.quality.rules import nan_as_null
from ordermill.quality.suites import ORDER_RANGE_RULES, REQUIRED_ORDER_COLUMNS
from ordermill.schemas import BIGINT, BOOLEAN, DATE, STRING, build_schema
from ordermill.sources.loads import LoadTransaction, TableSpec

_BATCH_DATE_SCHEMA = build_schema(batch_date=DATE)
_COUNTS_SCHEMA = build_schema(
    row_count=BIGINT,
    missing_required=BIGINT,
    unknown_status=BIGINT,
    out_of_range=BIGINT,
)


class QualityMonitor(IncrementalJob):
    """Counts data quality violations per batch date. Violations are recorded and never stop the stream.

    A date's files may span several micro-batches, with duplicate ids across them. Counts are therefore stored
    per date and order id, and each micro-batch re-aggregates only the affected dates.
    """

    tables = {
        "order_counts": TableSpec(
            build_schema(_BATCH_DATE_SCHEMA, _COUNTS_SCHEMA, order_id=STRING)
        ),
        "verdicts": TableSpec(
            build_schema(
                _BATCH_DATE_SCHEMA,
                _COUNTS_SCHEMA,
                duplicate_ids=BIGINT,
                source_valid=BOOLEAN,
            ),
            keys=_BATCH_DATE_SCHEMA.names,
        ),
    }

    def merge(self, load: LoadTransaction, batch_df: DataFrame) -> None:
        order_counts_df = (
            nan_as_null(batch_df)
            .groupBy("batch_date", "order_id")
            .agg(
                F.expr("count(*) AS row_count"),
                F.count_if(reduce(or_, map(F.isnull, REQUIRED_ORDER_COLUMNS))).alias(
                    "missing_required"
                ),
                F.count_if(~has_known_status()).alias("unknown_status"),
                F.count_if(
                    reduce(or_, (rule.is_broken() for rule in ORDER_RANGE_RULES))
                ).alias("out_of_range"),
            )
        )
        appended_df = load.add(
            "order_counts", order_counts_df.sortWithinPartitions("batch_date")
        )
        affected_dates = appended_df.agg(F.collect_set("batch_date")).first()[0]
        if not affected_dates:
            return
        daily_metrics_df = (
            load.read("order_counts")
            .filter(F.col("batch_date").isin(*map(date_literal, affected_dates)))
            .groupBy("batch_date")
            .agg(
                *(F.expr(f"sum({name}) AS {name}") for name in _COUNTS_SCHEMA.names),
                F.expr(
                    "sum(row_count) - count(DISTINCT order_id) - int(any(order_id IS NULL)) AS duplicate_ids"
                ),
                F.expr("sum(missing_required) = 0 AS source_valid"),
            )
        )
        load.add("verdicts", daily_metrics_df)

    def read(self) -> DataFrame:
        return self.log.snapshot().read("verdicts")
