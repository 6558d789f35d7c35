"""Purchase and return features of every customer at many past dates, from one pass.

Each line belongs to the first date at which it counts. Lines are summed up per
receipt and date, and the features at a date follow from the sums up to it, so
the cost hardly depends on the number of dates:

* Totals and counts add up over the dates.
* A receipt's spend and size can still grow when later lines arrive. Its last
  state holds for good and joins the running minimum, maximum and mean of its
  customer. Earlier states hold only until the next one, and count at just the
  dates in between. Few receipts have any.
* A receipt counts as returned from the date on at which one of its products is
  both bought and returned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnkit import schemas
from churnkit.functions.columns import money_value
from churnkit.operators.activity import SALES_COUNTS, P, R, line_sums

K = schemas.KEY
#: The number of the first date after a line, from 0 on.
SEEN = "seen"
_TOTALS = ["lines", "cents", "subcents", "items", *SALES_COUNTS, "source_id_10", "sum_returns", "counted_returns"]


def first_seen(lines: DataFrame, dates: list[dt.date]) -> DataFrame:
    """``lines`` with the number of the first of the sorted ``dates`` after them; those after all dates are left out."""
    midnight = [F.lit(d).cast("timestamp_ntz") for d in dates]
    passed = sum((F.col("signal_date") >= m).cast("int") for m in midnight)
    return lines.where(F.col("signal_date") < midnight[-1]).withColumn(SEEN, passed)


def _matched_from() -> Column:
    """The date from which a receipt's product is both bought and returned."""
    product = Window.partitionBy(K, R, P)
    bought = F.min(F.when(F.col("lines") > 0, F.col(SEEN))).over(product)
    returned = F.min(F.when(F.col("returns") > 0, F.col(SEEN))).over(product)
    keyed = F.col(R).isNotNull() & F.col(P).isNotNull()
    return F.when(keyed & bought.isNotNull() & returned.isNotNull(), F.greatest(bought, returned))


def _receipt_states(receipts: DataFrame) -> DataFrame:
    """``receipts`` with their spend and size up to each date, and the date of the next change to them (``until``).

    ``state`` tells whether the receipt changed: rows of returns only, or without a receipt id, are no states.
    """
    whole = Window.partitionBy(K, R)
    so_far = whole.orderBy(SEEN)
    state = F.col(R).isNotNull() & (F.col("lines") > 0)
    later = so_far.rowsBetween(1, Window.unboundedFollowing)
    states = receipts.select(
        K, SEEN, *_TOTALS, state.alias("state"),
        F.when(state, F.min(F.when(F.col("lines") > 0, F.col(SEEN))).over(later)).alias("until"),
        (F.col(SEEN) == F.min("matched").over(whole)).alias("first_returned"),
        *(F.sum(c).over(so_far).alias(f"{c}_so_far") for c in ("cents", "subcents", "items")),
    )
    return states.withColumn("spend", money_value(F.col("cents_so_far"), F.col("subcents_so_far")))


def _statistics(prefix: str, counted: Column) -> list[Column]:
    """Statistics over the spend and size of the ``counted`` states."""
    of = lambda c: F.when(counted, F.col(c))
    items = of("items_so_far")
    named = {
        "n": F.count(F.when(counted, 1)),
        "cents": F.sum(of("cents_so_far")), "subcents": F.sum(of("subcents_so_far")), "n_spend": F.count(of("spend")),
        "min_order": F.min(of("spend")), "max_order": F.max(of("spend")),
        "items": F.sum(items), "n_items": F.count(items), "min_item_qty": F.min(items), "max_item_qty": F.max(items),
    }
    return [column.alias(f"{prefix}_{name}") for name, column in named.items()]


def changes_by_date(sums: DataFrame) -> DataFrame:
    """Per customer and date, what changed since the date before, from :func:`line_sums` by ``seen``.

    If ``sums`` are dealt out by receipt, only the result is shuffled, after each task has summed up its part.
    """
    receipts = sums.withColumn("matched", _matched_from()).groupBy(K, R, SEEN).agg(
        *(F.sum(c).alias(c) for c in _TOTALS), F.min("matched").alias("matched")
    )
    # A passing state counts at each date until the next; all else counts once.
    dates = F.sequence(F.col(SEEN), F.coalesce(F.col("until") - 1, F.col(SEEN)))
    dated = _receipt_states(receipts).withColumn("date", F.explode(dates))
    new = F.col("date") == F.col(SEEN)
    return dated.groupBy(K, F.col("date").alias(SEEN)).agg(
        *(F.sum(F.when(new, F.col(c))).alias(f"all_{c}") for c in _TOTALS),
        *_statistics("lasting", F.col("state") & F.col("until").isNull()),
        *_statistics("passing", F.col("state") & F.col("until").isNotNull()),
        F.sum(F.when(new & F.col("first_returned"), 1)).alias("returned_receipts"),
    )


def activity_at_dates(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """``profiles`` (one row per customer and ``seen``) with the activity columns of each date.

    The columns are those of :func:`churnkit.operators.activity.activity_aggregates`. If both
    inputs are dealt out by customer, nothing is shuffled.
    """
    # Joined by customer alone, as Spark would deal out all rows anew for a join by customer and date.
    theirs = changes.withColumnsRenamed({K: "_customer", SEEN: "_seen"})
    same = (F.col(K) == F.col("_customer")) & F.col(SEEN).between(F.col("_seen"), F.col("_seen"))
    so_far = Window.partitionBy(K).orderBy(SEEN)
    total = lambda c: F.sum(f"all_{c}").over(so_far)

    def both(name: str, combine, running) -> Column:
        """A statistic over receipts in their last state and those in a passing one."""
        return combine(running(f"lasting_{name}").over(so_far), F.col(f"passing_{name}"))

    def added(name: str) -> Column:
        sums = both(name, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), F.sum)
        return sums

    with_sums = profiles.join(theirs, same, "left").select(
        *profiles.columns,
        money_value(total("cents"), total("subcents")).alias("sum_orders"),
        both("min_order", F.least, F.min).alias("min_order"),
        F.try_divide(money_value(added("cents"), added("subcents")), added("n_spend")).alias("mean_order"),
        both("max_order", F.greatest, F.max).alias("max_order"),
        F.when(added("n") > 0, added("n_spend")).alias("count_orders"),
        total("items").alias("sum_item_qty"),
        both("min_item_qty", F.least, F.min).alias("min_item_qty"),
        F.try_divide(added("items").cast("double"), added("n_items")).alias("mean_item_qty"),
        both("max_item_qty", F.greatest, F.max).alias("max_item_qty"),
        *(F.when(total("lines") > 0, total(c)).alias(c) for c in SALES_COUNTS),
        *(total(c).alias(c) for c in ("source_id_10", "sum_returns", "counted_returns")),
        F.sum("returned_receipts").over(so_far).alias("receipts_with_returns"),
    )
    return with_sums


__all__ = ["SEEN", "activity_at_dates", "changes_by_date", "first_seen", "line_sums"]
