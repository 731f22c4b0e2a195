"""Ingest stage: validate the orders, customers and products, and land all three atomically."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from ordermill.plans.warehouse import Refusal
from ordermill.quality.rules import FAILED, HasColumn, NonEmpty, NotNull, check_tables
from ordermill.quality.suites import SOURCE_RULES
from ordermill.schemas import SOURCE_SCHEMAS
from ordermill.session import run_concurrently
from ordermill.sources.raw import (
    RAW_TABLES,
    ShopTables,
    Sources,
    count_cast_failures,
    with_ingest_seq,
    with_declared_types,
)
from ordermill.sources.tables import BlueGreenLayer

log = logging.getLogger(__name__)

LANDED_TABLES = ("orders_raw", "customers_raw", "products_raw")


class SourceReport(NamedTuple):
    """Validation results for one source table."""

    table_name: str
    row_count: int
    errors: list[str]


class InvalidSourceError(Refusal):
    """At least one source is invalid, so nothing was landed. ``reports`` covers all sources."""

    outcome = "invalid_source"

    def __init__(self, reports: Sequence[SourceReport]):
        super().__init__(
            "; ".join(
                f"{report.table_name} {error}"
                for report in reports
                for error in report.errors
            )
        )
        self.reports = reports


def _build_source_report(
    table_name: str, findings: Sequence[Row], cast_failures: Mapping[str, int]
) -> SourceReport:
    def get_failures(rule_name: str) -> list[Row]:
        return [
            finding
            for finding in findings
            if finding.rule == rule_name and finding.status == FAILED
        ]

    errors = ["has no rows" for _ in get_failures(NonEmpty.name)]
    if missing_columns := get_failures(HasColumn.name):
        errors.append(
            f"lacks the columns {', '.join(finding.column_name for finding in missing_columns)}"
        )
    errors += [
        f"has {finding.violations} rows without {finding.column_name}"
        for finding in get_failures(NotNull.name)
    ]
    errors += [
        f"has {count} unreadable values in {column}"
        for column, count in cast_failures.items()
    ]
    return SourceReport(table_name, findings[0].row_count, errors)


def validate_sources(tables: Mapping[str, DataFrame]) -> list[SourceReport]:
    """Validate each source table as stored, and report all rule violations and cast failures."""
    typed_tables = {name: with_declared_types(df, name) for name, df in tables.items()}
    findings = check_tables(typed_tables, SOURCE_RULES).collect()
    return [
        _build_source_report(
            name,
            [finding for finding in findings if finding.table_name == name],
            count_cast_failures(df, name),
        )
        for name, df in tables.items()
    ]


def ingest(
    sources: Sources, landed: BlueGreenLayer, table_names: Sequence[str] = RAW_TABLES
) -> list[SourceReport]:
    """Replace the landed tables from the sources. ``table_names`` lists orders, customers and products, in that order.

    Rows are landed unchanged, with an ingest sequence number. If any source is invalid, nothing is written
    and :class:`InvalidSourceError` is raised. The previous tables also remain active if a write fails.
    """
    spark = sources.spark
    source_tables = run_concurrently(
        spark, lambda name: with_ingest_seq(sources.read_as_stored(name)), table_names
    )
    reports = validate_sources(source_tables)
    if any(report.errors for report in reports):
        error = InvalidSourceError(reports)
        log.warning("ingest: nothing landed: %s", error)
        raise error

    typed_tables = dict(
        zip(
            LANDED_TABLES,
            map(with_declared_types, source_tables.values(), source_tables),
            strict=True,
        )
    )
    with landed.rewriting() as target_layer:
        run_concurrently(
            spark,
            lambda name: target_layer.write(name, typed_tables[name]),
            typed_tables,
        )
    for report in reports:
        log.info("ingest: landed %d rows of %s", report.row_count, report.table_name)
    return reports


def read_landed(landed: BlueGreenLayer) -> ShopTables:
    """Read the three landed tables with their declared schemas."""
    layer = landed.current()
    return ShopTables(
        *(
            layer.read(name, SOURCE_SCHEMAS[source])
            for name, source in zip(LANDED_TABLES, RAW_TABLES)
        )
    )
