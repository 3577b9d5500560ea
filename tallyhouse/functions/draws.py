"""Deterministic random values derived from a seed and a row key, reproducible across runs and task retries."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeyedRandom:
    """Per-row random number generator keyed on the ``key`` columns. Draws with different salts are independent."""

    seed: int
    key: tuple[str, ...]

    def uniform(self, salt: str) -> Column:
        """Draw a uniform value from the open interval (0, 1)."""
        hash_value = F.xxhash64(F.lit(str(self.seed)), F.lit(salt), *self.key)
        return (F.shiftrightunsigned(hash_value, 12) + 0.5) / 2**52

    def integer(self, salt: str, low: Column | int, high: Column | int) -> Column:
        """Draw a uniform integer between ``low`` and ``high``, inclusive."""
        return (F.floor(self.uniform(salt) * (F.lit(high) - low + 1)) + low).cast("int")

    def normal(self, salt: str, mean: Column | float, stddev: float) -> Column:
        """Draw a normally distributed value using the Box-Muller transform."""
        radius = F.sqrt(-2 * F.ln(self.uniform(f"{salt} radius")))
        angle = self.uniform(f"{salt} angle")
        return radius * F.cos(angle * math.tau) * stddev + mean
