"""Reports over the stored order feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import reference_sql, schemas
from churnkit.operators.customers import binary_label
from churnkit.plans import feature_tables
from churnkit.sources import storage

# Tenure bands, in whole years of membership at the cut-off.
TENURE_BANDS = [(0, 1), (1, 2), (2, 5), (5, 10)]


def _tenure_band():
    years = F.col("tenure_days") / F.lit(365.25)
    band = F.when(F.col("tenure_days").isNull(), F.lit("unknown"))
    for low, high in TENURE_BANDS:
        band = band.when((years >= low) & (years < high), F.lit(f"{low}-{high}y"))
    return band.when(years < 0, F.lit("after cut-off")).otherwise(F.lit(f"{TENURE_BANDS[-1][1]}y+"))


def _tier():
    tier = F.lit("none")
    for i in reversed(schemas.PREMIER_TIERS):
        tier = F.when(F.col(f"premier_{i}") == 1, F.lit(str(i))).otherwise(tier)
    return tier


def _gender():
    return F.when(F.col("male") == 1, F.lit("M")).when(F.col("female") == 1, F.lit("F")).otherwise(F.lit("other"))


def churn_by_segment(order_table: DataFrame) -> DataFrame:
    """Customers, churners and churn rate per loyalty tier, gender and tenure band.

    One aggregate with grouping sets: one row per value of each dimension,
    plus the overall row, all from a single pass over the table.
    """
    labelled = order_table.select(
        _tier().alias("premier"), _gender().alias("gender"), _tenure_band().alias("tenure"),
        binary_label().alias("label"),
    )
    grouped = labelled.groupingSets(
        [["premier"], ["gender"], ["tenure"], []], "premier", "gender", "tenure"
    ).agg(F.count(F.lit(1)).alias("customers"), F.sum("label").cast("long").alias("churned"))
    dimension = (
        F.when(F.col("premier").isNotNull(), F.lit("premier"))
        .when(F.col("gender").isNotNull(), F.lit("gender"))
        .when(F.col("tenure").isNotNull(), F.lit("tenure"))
        .otherwise(F.lit("all"))
    )
    value = F.coalesce(F.col("premier"), F.col("gender"), F.col("tenure"), F.lit("all"))
    return grouped.select(
        dimension.alias("dimension"),
        value.alias("segment"),
        "customers",
        "churned",
        (F.col("churned") / F.col("customers")).alias("churn_rate"),
    )


def churn_rate_by_segment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Churn rate of the stored order feature table by tier, gender and tenure band."""
    out_dir = out_dir or storage.work_dir(spark, data_dir, "churn_rate_by_segment")
    return churn_by_segment(feature_tables.order_feature_table(spark, data_dir, out_dir))


def _segment_sql() -> str:
    bands = " ".join(
        f"WHEN tenure_days / 365.25 >= {lo} AND tenure_days / 365.25 < {hi} THEN '{lo}-{hi}y'"
        for lo, hi in TENURE_BANDS
    )
    tier = " ".join(f"WHEN premier_{i} = 1 THEN '{i}'" for i in schemas.PREMIER_TIERS)
    labelled = f"""
        SELECT CASE {tier} ELSE 'none' END AS premier,
               CASE WHEN male = 1 THEN 'M' WHEN female = 1 THEN 'F' ELSE 'other' END AS gender,
               CASE WHEN tenure_days IS NULL THEN 'unknown' {bands}
                    WHEN tenure_days < 0 THEN 'after cut-off' ELSE '{TENURE_BANDS[-1][1]}y+' END AS tenure,
               CASE WHEN churn_label = 2 THEN 1 ELSE 0 END AS label
        FROM ({reference_sql.load("order_feature_table")})
    """
    parts = [
        f"SELECT '{d}' AS dimension, {d} AS segment, count(*) AS customers, sum(label) AS churned FROM l GROUP BY {d}"
        for d in ("premier", "gender", "tenure")
    ] + ["SELECT 'all', 'all', count(*), sum(label) FROM l"]
    return f"""
        WITH l AS ({labelled})
        SELECT dimension, segment, CAST(customers AS BIGINT) AS customers, CAST(churned AS BIGINT) AS churned,
               churned / customers AS churn_rate
        FROM ({" UNION ALL ".join(parts)})
    """


REFERENCE_SQL = {"churn_rate_by_segment": _segment_sql()}
