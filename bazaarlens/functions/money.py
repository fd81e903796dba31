"""Money as exact cents.

Amounts are stored as doubles exact to the cent. Sums are taken in
DECIMAL(18,2), so a total does not depend on the order in which partitions
are added, and a difference of exactly 0.05 stays exactly 0.05.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def to_money(x) -> Column:
    """Round a double amount to the cent and hold it as DECIMAL(18,2)."""
    return F.round(_c(x), 2).cast(MONEY)


def money_sum(x, null_as_zero: bool = True) -> Column:
    """Exact-cent sum of an amount column (0.00 over no non-null value when asked)."""
    s = F.sum(to_money(x))
    s = F.coalesce(s, F.lit(0).cast(MONEY)) if null_as_zero else s
    return s.cast(MONEY)


def cents(x) -> Column:
    """An amount as whole cents (BIGINT), the exact integer key used for ranking money."""
    return F.round(_c(x) * 100).cast("bigint")
