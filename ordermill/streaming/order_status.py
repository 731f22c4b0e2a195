"""Streaming jobs that track order status changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import combine_money, split_money
from ordermill.incremental.job import IncrementalJob
from ordermill.incremental.upserts import newest_orders
from ordermill.models.staging import ORDER_STATUSES, has_known_status
from ordermill.operators.joins import lookup
from ordermill.operators.totals import add_up
from ordermill.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, INT, STRING, build_schema
from ordermill.session import create_local_df
from ordermill.sources.loads import LoadTransaction, TableSpec

_STATUS_TOTALS_SCHEMA = build_schema(
    status=STRING, order_count=BIGINT, amount_units=DOUBLE, amount_micros=DOUBLE
)


class StatusDistribution(IncrementalJob):
    """Maintains the current order count and total amount per status.

    Each batch looks up the previous state of only its own orders. An updated order is subtracted from
    its old status and added to the new one using exact arithmetic, so the totals never drift.
    """

    tables = {
        "order_states": TableSpec(
            build_schema(
                order_id=STRING,
                ingest_seq=BIGINT,
                status=STRING,
                amount=DOUBLE,
                old_status=STRING,
                old_amount=DOUBLE,
            ),
            keys=["order_id"],
            sorted_by="order_id",
        ),
        "status_totals": TableSpec(_STATUS_TOTALS_SCHEMA),
    }

    def merge(self, load: LoadTransaction, batch_df: DataFrame) -> None:
        previous_df = load.read("order_states", among=batch_df).selectExpr(
            "order_id",
            "ingest_seq AS old_seq",
            "status AS old_status",
            "amount AS old_amount",
        )
        updates_df = lookup(newest_orders(batch_df), previous_df, "order_id").filter(
            "old_seq IS NULL OR old_seq < ingest_seq"
        )
        deltas_df = (
            load.add("order_states", updates_df)
            .selectExpr(
                "stack(2, status, 1L, amount, old_status, -1L, -old_amount) AS (status, order_count, amount)"
            )
            .filter("status IS NOT NULL")
            .select("status", "order_count", *split_money("amount", "amount"))
        )
        load.replace(
            "status_totals", add_up(["status"], load.read("status_totals"), deltas_df)
        )

    def read(self) -> DataFrame:
        zeros_df = create_local_df(
            self.spark,
            [(status, 0, 0.0, 0.0) for status in ORDER_STATUSES],
            _STATUS_TOTALS_SCHEMA,
        )
        totals_df = add_up(
            ["status"], self.log.snapshot().read("status_totals"), zeros_df
        )
        return totals_df.select(
            "status", "order_count", combine_money("amount").alias("total_amount")
        )


class OrderSettlement(IncrementalJob):
    """Tracks the settlement date and outcome of orders that first arrived as pending.

    Spark's state store holds each order's first pending and first non-pending event, and only the orders
    updated by a micro-batch are emitted. The job can therefore only run as a stream.
    """

    tables = {
        "settlements": TableSpec(
            build_schema(
                order_id=STRING,
                pending_date=DATE,
                outcome=STRING,
                settled_date=DATE,
                days_pending=INT,
                began_pending=BOOLEAN,
            ),
            keys=["order_id"],
        )
    }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        event = "struct(ingest_seq, batch_date, status)"
        return (
            stream_df.filter(F.isnotnull("order_id") & has_known_status())
            .groupBy("order_id")
            .agg(
                F.expr(f"min(if(status = 'pending', {event}, NULL)) AS pending"),
                F.expr(f"min(if(status <> 'pending', {event}, NULL)) AS settled"),
            )
        )

    def merge(self, load: LoadTransaction, batch_df: DataFrame) -> None:
        settlements_df = batch_df.filter("pending IS NOT NULL").selectExpr(
            "order_id",
            "pending.batch_date AS pending_date",
            "coalesce(settled.status, pending.status) AS outcome",
            "settled.batch_date AS settled_date",
            "datediff(settled.batch_date, pending.batch_date) AS days_pending",
            "coalesce(pending.ingest_seq < settled.ingest_seq, true) AS began_pending",
        )
        load.add("settlements", settlements_df)

    def read(self) -> DataFrame:
        return (
            self.log.snapshot()
            .read("settlements")
            .filter("began_pending")
            .drop("began_pending")
        )
