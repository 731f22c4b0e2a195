"""Seeded random values that are deterministic across repartitioning and task retries."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_PRECISION_BITS = 53


@dataclass(frozen=True)
class SeededRandom:
    """Generator of deterministic random columns, keyed by the ``row_id`` column.

    Each value is a hash of the seed, a name and the row id, so different names give independent values.
    ``rand(seed)`` would change with the number of partitions.
    """

    seed: int
    row_id: str = "id"

    def fraction(self, name: str) -> Column:
        """Sample a double uniformly from [0, 1)."""
        hash_value = F.xxhash64(F.lit(self.seed).cast("long"), F.lit(name), self.row_id)
        return F.shiftrightunsigned(hash_value, 64 - _DOUBLE_PRECISION_BITS) / float(
            2**_DOUBLE_PRECISION_BITS
        )

    def real(self, name: str, low: float, high: float) -> Column:
        """Sample a double uniformly between ``low`` and ``high``."""
        return low + self.fraction(name) * (high - low)

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        return low + F.floor(self.fraction(name) * (high - low + 1))

    def choice(self, name: str, values: Sequence) -> Column:
        """Sample one of ``values`` with equal probability."""
        return F.element_at(
            F.lit(list(values)), self.integer(name, 1, len(values)).cast("int")
        )

    def weighted(self, name: str, weights: Mapping[object, float]) -> Column:
        """Sample a key of ``weights`` with probability proportional to its weight."""
        cum_weights = list(accumulate(weights.values()))
        sample = self.fraction(name) * cum_weights[-1]
        *others, last = weights
        return F.coalesce(
            *(
                F.when(sample < bound, value)
                for value, bound in zip(others, cum_weights)
            ),
            F.lit(last)
        )
