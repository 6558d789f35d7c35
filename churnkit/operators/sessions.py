"""Web-session features: visit counts and per-counter statistics.

All 37 statistics come out of one aggregate over the sessions, grouped by
customer and combined map-side (a bot-like account with very many visits is
reduced inside each task before the shuffle). Only then is the result, one
row per customer, semi-joined to the customer master, so the join moves
customers, not visits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit import schemas

K = schemas.KEY


def _counter_stats(counter: str, stats: tuple[str, ...]) -> list[Column]:
    c = F.col(counter)
    out: list[Column] = []
    for stat in stats:
        if stat == "min":
            out.append(F.min(c).alias(f"min_{counter}"))
        elif stat == "mean":
            out.append(F.avg(c).alias(f"mean_{counter}"))
        elif stat == "max":
            out.append(F.max(c).alias(f"max_{counter}"))
        elif stat == "p_not0":
            share = F.count_if(c != 0) / F.count(F.lit(1))
            out.append(share.cast("double").alias(f"p_not0_{counter}"))
    return out


def session_aggregates(
    web_sessions: DataFrame, stats: tuple[str, ...] = ("min", "mean", "max", "p_not0")
) -> DataFrame:
    """Per customer id with sessions: ``nb_sessions`` and the chosen statistics."""
    exprs = [F.count(F.lit(1)).alias("nb_sessions")]
    for counter in schemas.SESSION_COUNTERS:
        exprs.extend(_counter_stats(counter, stats))
    return web_sessions.where(F.col(K).isNotNull()).groupBy(K).agg(*exprs)


def session_features(
    customer_keys: DataFrame,
    web_sessions: DataFrame,
    stats: tuple[str, ...] = ("min", "mean", "max", "p_not0"),
) -> DataFrame:
    """Session statistics of known customers that have at least one session."""
    return session_aggregates(web_sessions, stats).join(customer_keys, K, "left_semi")


def known_customer_sessions(customer_keys: DataFrame, web_sessions: DataFrame) -> DataFrame:
    """Session rows of known customers, unchanged; duplicate customers do not multiply them."""
    return web_sessions.join(customer_keys, K, "left_semi")
