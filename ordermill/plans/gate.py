"""Quality gate between modelling and publishing: a missing or empty fact table must never replace a valid one."""

from typing import NamedTuple

from ordermill.plans.warehouse import Refusal
from ordermill.sources.tables import Layer


class FactCheckResult(NamedTuple):
    """The fact table's row count (None if it is missing) and check status: ``missing``, ``empty`` or ``ok``."""

    row_count: int | None
    verdict: str

    @property
    def may_publish(self) -> bool:
        return self.verdict == "ok"


class EmptyFactError(Refusal):
    """Raised when the mart layer has no orders to publish."""

    outcome = "empty_fact"

    def __init__(self, result: FactCheckResult):
        super().__init__(f"the stored fact is {result.verdict}")
        self.found = result


def inspect_fact(mart: Layer) -> FactCheckResult:
    """Check whether the stored fact table exists and has rows. Counting reads only the file footers."""
    mart.require_complete()
    if not mart.exists("fact_orders"):
        return FactCheckResult(None, "missing")
    row_count = mart.read("fact_orders").count()
    return FactCheckResult(row_count, "ok" if row_count else "empty")


def require_non_empty_fact(mart: Layer) -> FactCheckResult:
    """Raise :class:`EmptyFactError` unless the stored fact table has rows."""
    result = inspect_fact(mart)
    if not result.may_publish:
        raise EmptyFactError(result)
    return result
