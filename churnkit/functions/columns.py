"""Column expressions shared by the feature jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed in fixed point: each amount is split into whole cents and a
# sub-cent remainder in units of 1e-10, both 64-bit integers. Integer sums are
# exact, so a total does not depend on the order in which partial sums meet
# and a rerun gives bit-identical output, and they stay in the fixed-width
# hash-aggregate path (a wide decimal buffer would not).
CENTS_PER_UNIT = 100
SUBCENTS_PER_CENT = 10**8


def flag(column: Column, value: int) -> Column:
    """1 when ``column`` equals ``value``, else 0 (NULL included)."""
    return F.when(column == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def flags(column: str, values: Iterable[int], prefix: str | None = None) -> list[Column]:
    """One 0/1 flag column per value, named ``{prefix}_{value}``."""
    prefix = prefix or column
    return [flag(F.col(column), v).alias(f"{prefix}_{v}") for v in values]


def count_equal(column: Column, value: int) -> Column:
    """Number of rows in the group whose ``column`` equals ``value`` (BIGINT)."""
    return F.count_if(column == F.lit(value))


def money_cents(amount: Column) -> Column:
    """Whole cents of a DOUBLE amount (BIGINT); NaN counts as missing."""
    return F.round(F.nanvl(amount, F.lit(None).cast("double")) * F.lit(float(CENTS_PER_UNIT))).cast("long")


def money_subcents(amount: Column) -> Column:
    """The remainder below a cent, in units of 1e-10 (BIGINT); 0 for whole cents."""
    scaled = F.nanvl(amount, F.lit(None).cast("double")) * F.lit(float(CENTS_PER_UNIT))
    return F.round((scaled - F.round(scaled)) * F.lit(float(SUBCENTS_PER_CENT))).cast("long")


def money_value(cents: Column, subcents: Column) -> Column:
    """The DOUBLE amount of summed cents and sub-cents; NULL when there were none."""
    return cents.cast("double") / F.lit(float(CENTS_PER_UNIT)) + subcents.cast("double") / F.lit(
        float(CENTS_PER_UNIT * SUBCENTS_PER_CENT)
    )


def exact_sum(column: Column) -> Column:
    """Order-independent sum of a DOUBLE money column; NULL over no values."""
    return money_value(F.sum(money_cents(column)), F.sum(money_subcents(column)))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as DOUBLE, 0 when it is undefined or infinite."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def ratio_zero_when_nothing_returned(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` where x/0 is 0 and 0/0 or NULL/x stay NULL.

    This is the spend-per-returned-receipt rule: a customer who bought but
    returned nothing scores 0, one with nothing bought has no defined value.
    """
    num = numerator.cast("double")
    den = denominator.cast("double")
    return (
        F.when(num.isNull(), F.lit(None).cast("double"))
        .when(den != 0, num / den)
        .when(num != 0, F.lit(0.0))
        .otherwise(F.lit(None).cast("double"))
    )
