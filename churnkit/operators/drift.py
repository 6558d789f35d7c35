"""Distribution of every feature of a table, and how two tables differ in it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = {"q05": 0.05, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95}
#: A quantile's rank is off by at most one in so many rows.
ACCURACY = 1000


def feature_profile(table: DataFrame, features: list[str]) -> DataFrame:
    """position, feature, rows, null_share, mean and quantiles of each of ``features`` (numbers), from one pass.

    NaN counts as missing. The table is turned into pairs of feature and value,
    which each task sums up into one small sketch per feature. Sketches of a
    feature are merged in one task, so the features share the work and no task
    merges all of them. An empty table has a row per feature as well.
    """
    values = table.select(F.posexplode(F.array(*[F.col(c).cast("double") for c in features])).alias("place", "value"))
    value = F.nanvl("value", F.lit(None).cast("double"))
    sketch = F.percentile_approx(value, list(QUANTILES.values()), ACCURACY)
    found = values.groupBy("place").agg(
        F.count(F.lit(1)).alias("rows"), F.count(value).alias("present"), F.avg(value).alias("mean"), sketch.alias("quantiles")
    )
    names = table.sparkSession.createDataFrame(list(enumerate(features)), "place int, feature string")
    return names.join(found, "place", "left").select(
        (F.col("place") + 1).alias("position"),
        "feature",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        (1 - F.col("present") / F.col("rows")).alias("null_share"),
        "mean",
        *(F.get("quantiles", F.lit(i)).alias(name) for i, name in enumerate(QUANTILES)),
    )


def compare_profiles(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Two feature profiles side by side, one row per feature of either."""
    keys = ["position", "feature"]
    named = lambda df, prefix: df.select(*keys, *(F.col(c).alias(f"{prefix}_{c}") for c in df.columns if c not in keys))
    return named(previous, "previous").join(named(current, "current"), keys, "full")
