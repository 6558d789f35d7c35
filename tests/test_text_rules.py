"""White space and line ends in feed fields and times, on values made up for the tests."""

from pyspark.sql import functions as F

from churnkit.functions.timeparse import parse_time_text
from churnkit.sources import feeds


def test_patterns_match_to_the_very_end(spark):
    rows = [("3", True), ("3\r", False), ("3\n", False), ("-4", True)]
    found = spark.createDataFrame(rows, "text string, whole boolean").withColumn("found", F.col("text").rlike(feeds.INTEGER_TEXT))
    assert all(r.whole == r.found for r in found.collect())


def test_one_carriage_return_is_removed(spark):
    lines = spark.createDataFrame([("1\t2\r",), ("1\t2\r\r",)], "line string")
    assert [r._fields for r in feeds._split(lines).select("_fields").collect()] == [["1", "2"], ["1", "2\r"]]


def test_times_are_trimmed_of_all_white_space(spark):
    rows = [("\t2015-01-01 ", 2015), ("\n2015-01-01T10:00:00Z\r\n", 2015), ("2015 -01-01", None), ("  ", None)]
    times = spark.createDataFrame(rows, "text string, year int")
    assert all(r.year == r.found for r in times.select("year", F.year(parse_time_text(F.col("text"))).alias("found")).collect())
