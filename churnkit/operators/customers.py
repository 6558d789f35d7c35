"""Customer master: key checks, de-duplication and the ten profile features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit import schemas
from churnkit.functions.columns import flags
from churnkit.functions.timeparse import parse_time_text, whole_days_between

K = schemas.KEY


class ConflictingCustomerRows(ValueError):
    """The customer master holds two different rows for one customer id."""


def as_of_timestamp(as_of: str | dt.datetime) -> Column:
    """The cut-off as a ``TIMESTAMP_NTZ`` literal (folded to a constant by Catalyst)."""
    return F.lit(str(as_of)).cast("timestamp_ntz")


def as_of_year(as_of: str | dt.datetime) -> int:
    return int(str(as_of)[:4])


def shopper_key_report(shoppers: DataFrame) -> DataFrame:
    """Customer ids on two or more rows, with ``rows`` and distinct ``versions``.

    Two-level aggregate: distinct full rows first (NULL equals NULL in
    grouping), then a per-id count. Both levels combine map-side, so one hot id
    never lands whole on a single task before being reduced.
    """
    versions = shoppers.groupBy(*shoppers.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy(K)
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") > 1)
        .select(K, "rows", "versions")
    )


def require_consistent_keys(shoppers: DataFrame) -> None:
    """Fail when some customer id has rows that differ; identical copies are fine."""
    conflicts = shopper_key_report(shoppers).where(F.col("versions") > 1)
    bad = conflicts.select(K).limit(5).collect()
    if bad:
        ids = ", ".join(str(r[K]) for r in bad)
        raise ConflictingCustomerRows(
            f"customer key is not usable: conflicting rows for customer_id {ids}"
        )


def customer_keys(shoppers: DataFrame) -> DataFrame:
    """The distinct known customer ids."""
    return shoppers.where(F.col(K).isNotNull()).select(K).distinct()


def dated_profiles(shoppers: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Key, ``snapshot_date``, churn label and the ten profile features for each customer and date.

    The customer master has no history, so only age and tenure differ between dates.
    """
    facts = shoppers.where(F.col(K).isNotNull()).select(
        K, "churn_label", *premier_flags(), "year_of_birth", *gender_flags(), created_at()
    )
    # Copies of a customer are identical, so one row per id is left before the dates multiply them.
    each = facts.dropDuplicates([K]).withColumn("snapshot_date", F.explode(F.array(*map(F.lit, dates))))
    since = whole_days_between(F.col("created_at"), F.col("snapshot_date").cast("timestamp_ntz"))
    years = F.year("snapshot_date") - F.col("year_of_birth")
    return each.withColumn("age", years.cast("int")).withColumn("tenure_days", since).select(
        "snapshot_date", K, "churn_label", *schemas.PROFILE_COLUMNS
    )


def premier_flags() -> list[Column]:
    return flags("premier", schemas.PREMIER_TIERS)


def gender_flags() -> list[Column]:
    """Exact, case-sensitive match: only 'M' and 'F' set a flag."""
    return [flag_text(F.col("gender"), "M").alias("male"), flag_text(F.col("gender"), "F").alias("female")]


def flag_text(column: Column, value: str) -> Column:
    return F.when(column == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def age(as_of: str) -> Column:
    """Year of the cut-off minus birth year; implausible years are kept as they are."""
    return (F.lit(as_of_year(as_of)) - F.col("year_of_birth")).cast("int").alias("age")


def created_at() -> Column:
    return parse_time_text(F.col("date_created")).alias("created_at")


def tenure_days(as_of: str) -> Column:
    return whole_days_between(parse_time_text(F.col("date_created")), as_of_timestamp(as_of)).alias(
        "tenure_days"
    )


def profile_features(customers: DataFrame, as_of: str = schemas.DEFAULT_AS_OF) -> DataFrame:
    """The ten profile features per customer: tier flags, age, gender flags, tenure.

    ``customers`` holds one row per customer id (see :func:`distinct_profiles`).
    The output keeps ``churn_label`` beside the key for the feature tables.
    """
    return customers.select(
        K,
        "churn_label",
        *premier_flags(),
        age(as_of),
        *gender_flags(),
        tenure_days(as_of),
    )


def distinct_profiles(shoppers: DataFrame, as_of: str = schemas.DEFAULT_AS_OF) -> DataFrame:
    """Key, churn label and the ten profile features, one row per customer id.

    The features are derived per row first and the integer rows are then
    de-duplicated on the key: copies of a customer are identical, so they
    give identical features, and an aggregate over integer columns runs as a
    hash aggregate (string columns would force a sort-based one).
    """
    return profile_features(shoppers.where(F.col(K).isNotNull()), as_of).dropDuplicates([K])


def binary_label(column: str = "churn_label") -> Column:
    """1.0 for the churn code, 0.0 for anything else, NULL included."""
    return F.when(F.col(column) == F.lit(schemas.CHURN_CODE), F.lit(1.0)).otherwise(F.lit(0.0))


__all__ = [
    "ConflictingCustomerRows",
    "age",
    "as_of_timestamp",
    "binary_label",
    "created_at",
    "customer_keys",
    "dated_profiles",
    "distinct_profiles",
    "gender_flags",
    "premier_flags",
    "profile_features",
    "require_consistent_keys",
    "shopper_key_report",
    "tenure_days",
]
