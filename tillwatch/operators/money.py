"""Fixed-point integer encoding of amounts, so that addition and subtraction are exact and order-independent.

Normal amounts are encoded as a single integer in cents. If a table contains an outlier that could overflow
a sum, all its amounts get additional base-2**32 digits. A corrupt transaction then neither fails the job nor
affects sums that exclude it.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rint

from tillwatch.functions.numbers import finite

DIGIT_BITS = 32
BASE = 2.0**DIGIT_BITS


@dataclass(frozen=True)
class MoneyEncoding:
    """Encodes amounts as `n_digits` integers: the amount modulo `BASE` in cents, then one per power of `BASE`."""

    n_digits: int = 1

    @classmethod
    def sized_for(cls, df: DataFrame, amount_col: str = "amount") -> Self:
        """Create an encoding wide enough for `amount_col`. Without outliers, Parquet statistics avoid a full scan."""
        outliers = df.filter(~col(amount_col).between(1 - BASE, BASE - 1))
        largest = (
            outliers.select(F.abs(finite(amount_col)).alias("size"))
            .orderBy(desc("size"))
            .first()
        )
        return cls(
            math.ceil(math.frexp(largest.size)[1] / DIGIT_BITS)
            if largest and largest.size
            else 1
        )

    def names(self, name: str) -> list[str]:
        """Return the digit column names for the amount called `name`."""
        return [f"_{name}_{power}" for power in range(self.n_digits)]

    def split(self, amount: Column | str, name: str) -> dict[str, Column]:
        """Encode an amount as digit columns, keyed by column name. Digits are null for non-finite amounts."""
        value = finite(amount)
        cents = rint((value if self.n_digits == 1 else value % BASE) * 100)
        digits = [
            cents,
            *(value / BASE**power % BASE for power in range(1, self.n_digits)),
        ]
        return {
            column: digit.cast("long")
            for column, digit in zip(self.names(name), digits, strict=True)
        }

    def joined(self, name: str) -> Column:
        """Decode the digit columns for `name`, or their sums, back into an amount."""
        cents, *higher_digits = map(col, self.names(name))
        return sum(
            (digit * BASE**power for power, digit in enumerate(higher_digits, 1)),
            cents / 100,
        )
