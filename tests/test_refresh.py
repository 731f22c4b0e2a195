"""Tests for refresh restarts, retries and lease-based locking."""

import time
from datetime import date

import pytest

from ordermill.operators.history import END_OF_TIME
from ordermill.plans.lock import Lease, LeaseHeldError
from ordermill.plans.refresh import RefreshError, RefreshOptions, refresh
from ordermill.plans.warehouse import Warehouse
from ordermill.schemas import MART_SCHEMAS
from ordermill.session import create_local_df
from ordermill.sources.files import Folder
from ordermill.sources.raw import Sources
from tests.compare import assert_rows, get_parquet_mtimes
from tests.shops import make_customer, make_order, make_clean_tables, write_shop


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


def make_failing_hook(stage: str, table: str, times: int = 1):
    """Return a progress hook that raises after each of the first `times` writes of `table` by `stage`."""
    pending_errors = [OSError("made-up outage")] * times

    def on_stored(*event):
        if event == (stage, table) and pending_errors:
            raise pending_errors.pop()

    return on_stored


def get_outcomes(results) -> list[str]:
    return [result.outcome for result in results]


def test_stage_is_limited_to_three_attempts_across_restarts(spark, tmp_path, warehouse):
    sources = Sources(spark, tmp_path / "sources")
    with pytest.raises(RefreshError, match="PATH_NOT_FOUND"):
        refresh(sources, warehouse, "monday")
    with pytest.raises(RefreshError, match="PATH_NOT_FOUND"):
        refresh(sources, warehouse, "monday", RefreshOptions(retry_after=0))
    assert warehouse.folder.subfolder("_runs/run-monday").numbers(
        "ingest-attempt-"
    ) == [1, 2, 3]

    write_shop(tmp_path / "sources", **make_clean_tables())
    with pytest.raises(RefreshError, match="attempts are used up"):
        refresh(sources, warehouse, "monday")


def test_empty_fact_fails_without_retry_and_fixed_source_publishes_with_same_run_id(
    spark, tmp_path, warehouse
):
    source_dir = write_shop(
        tmp_path / "sources",
        **make_clean_tables() | {"raw_orders": [make_order(1, status="shipped")]}
    )
    with pytest.raises(RefreshError) as exc_info:
        refresh(
            Sources(spark, source_dir),
            warehouse,
            "monday",
            RefreshOptions(retry_after=0),
        )
    assert (exc_info.value.stage, exc_info.value.outcome) == ("gate", "empty_fact")
    assert warehouse.folder.subfolder("_runs/run-monday").numbers("gate-attempt-") == [
        1
    ]
    assert not warehouse.published.folder.exists()

    fixed_source_dir = write_shop(tmp_path / "mended", **make_clean_tables())
    assert (
        get_outcomes(refresh(Sources(spark, fixed_source_dir), warehouse, "monday"))
        == ["done"] * 4
    )
    assert warehouse.published.table("fact_orders").read().count() == 3


def test_restart_does_not_publish_fact_emptied_after_validation(
    spark, tidy_shop, warehouse
):
    sources = Sources(spark, tidy_shop)
    with pytest.raises(RefreshError):
        refresh(
            sources,
            warehouse,
            "monday",
            on_stored=make_failing_hook("publish", "fact_orders"),
        )
    warehouse.mart.write(
        "fact_orders", create_local_df(spark, [], MART_SCHEMAS["fact_orders"])
    )
    with pytest.raises(RefreshError, match="empty_fact"):
        refresh(sources, warehouse, "monday")
    assert warehouse.published.table("fact_orders").read().count() == 3


def test_retried_run_preserves_and_updates_customer_history(
    spark, tidy_shop, tmp_path, warehouse
):
    refresh(
        Sources(spark, tidy_shop),
        warehouse,
        options=RefreshOptions(history_as_of=date(2024, 1, 1)),
    )
    updated_source_dir = write_shop(
        tmp_path / "later",
        **make_clean_tables()
        | {"raw_customers": [make_customer(1, "C1", city="Fellgate")]}
    )
    change_date = date(2024, 2, 1)
    options = RefreshOptions(strict=True, history_as_of=change_date, retry_after=0)
    refresh(
        Sources(spark, updated_source_dir),
        warehouse,
        options=options,
        on_stored=make_failing_hook("model", "stg_orders", times=2),
    )
    assert_rows(
        warehouse.published.table("dim_customers")
        .read()
        .select("customer_id", "city", "valid_from", "valid_to"),
        [
            ("C1", "Portsea", date(2022, 1, 1), change_date),
            ("C1", "Fellgate", change_date, END_OF_TIME),
            ("C2", "Fellgate", date(2022, 1, 1), END_OF_TIME),
        ],
    )


def test_warehouse_lease_prevents_concurrent_refresh(spark, tidy_shop, warehouse):
    with warehouse.lease("the night run"), pytest.raises(
        LeaseHeldError, match="the night run"
    ):
        refresh(Sources(spark, tidy_shop), warehouse)
    assert not get_parquet_mtimes(warehouse.folder.path)


def test_lease_is_renewed_until_released(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    with Lease(folder, "first", seconds=2):
        time.sleep(3)
        with pytest.raises(LeaseHeldError), Lease(folder, "second", seconds=2):
            pass
    with Lease(folder, "second", seconds=2) as second_lease:
        second_lease.require_held()


def test_expired_lease_can_be_acquired_by_another_holder(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    with Lease(folder, "frozen") as stale_lease:
        time.sleep(0.2)
        with Lease(folder, "next", seconds=0.1), pytest.raises(
            LeaseHeldError, match="has lost"
        ):
            stale_lease.require_held()
