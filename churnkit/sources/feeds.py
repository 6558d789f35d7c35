"""Raw tab-separated feeds: typed loading, quarantine of bad lines, file inventory.

A feed is a directory of headerless, tab-separated part files. Only files
whose names start with ``0`` are data; checksums, READMEs and other writers'
output in the same directory are ignored. Within a data file:

* one trailing carriage return is removed, and empty lines are skipped;
* a field that is empty or exactly ``\\N`` is NULL, and nothing is trimmed;
* a line is accepted when it has exactly as many fields as the feed's schema
  and every non-NULL field converts: integers are an optional ``-`` and
  digits within the type's range, money is ``-?digits(.digits)?``, times are
  ``YYYY-MM-DD HH:MM:SS`` with optional fractional seconds, text is kept;
* any other non-empty line is rejected with reason ``field_count`` (wrong
  number of fields) or ``bad_value`` (a field does not convert).

The lines come either from the ``feed_lines`` table (one row per line, with
file name and line number) or straight from a feed directory via
:func:`read_feed_directory`. Parsing is a single projection of built-in
expressions (split, regular expressions, ``try_cast``), so it runs inside
whole-stage code generation with no Python per line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from churnkit import schemas

DATA_FILE_PREFIX = "0"

# \z is the very end; $ would also match before a last line terminator.
INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"

ACCEPTED = "accepted"
REJECTED = "rejected"
BLANK = "blank"


def is_data_file(file_name: Column) -> Column:
    return file_name.startswith(DATA_FILE_PREFIX)


def _field_value(raw: Column) -> Column:
    """The field text, NULL when empty or ``\\N``."""
    return F.when(~raw.isin("", "\\N"), raw)


def _convert(text: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """``(typed value, converts)`` for one non-NULL field text."""
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        typed = F.when(text.rlike(INTEGER_TEXT), text.try_cast(data_type))
    elif isinstance(data_type, T.DoubleType):
        typed = F.when(text.rlike(DECIMAL_TEXT), text.try_cast(data_type))
    elif isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        typed = F.when(text.rlike(TIME_TEXT), text.try_cast(T.TimestampNTZType()))
    else:
        return text, F.lit(True)
    return typed, typed.isNotNull()


def _split(lines: DataFrame) -> DataFrame:
    body = F.regexp_replace(F.col("line"), r"\r\z", "")
    return lines.withColumn("_body", body).withColumn("_fields", F.split(F.col("_body"), "\t", -1))


def _typed_fields(schema: T.StructType) -> tuple[list[Column], Column, Column]:
    """Typed field expressions, whether every field converts, whether the count is right."""
    typed_cols: list[Column] = []
    converts: list[Column] = []
    for i, field in enumerate(schema.fields):
        text = _field_value(F.get(F.col("_fields"), i))
        typed, ok = _convert(text, field.dataType)
        typed_cols.append(typed.cast(field.dataType))
        converts.append(text.isNull() | ok)
    right_count = F.size("_fields") == F.lit(len(schema.fields))
    return typed_cols, right_count, reduce(lambda a, b: a & b, converts)


def _status_and_reason(schema: T.StructType) -> tuple[Column, Column]:
    _, right_count, all_convert = _typed_fields(schema)
    blank = F.col("_body") == ""
    status = (
        F.when(blank, F.lit(BLANK))
        .when(right_count & all_convert, F.lit(ACCEPTED))
        .otherwise(F.lit(REJECTED))
    )
    reason = (
        F.when(blank, F.lit(None).cast("string"))
        .when(~right_count, F.lit("field_count"))
        .when(~all_convert, F.lit("bad_value"))
    )
    return status, reason


def parse_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Classify and type the lines of one feed.

    ``lines`` has ``file_name``, ``line_no`` and ``line``. The result keeps
    them and adds ``status`` (accepted / rejected / blank), ``reason`` for
    rejected lines and one typed column per schema field, set on accepted
    lines only.
    """
    typed_cols, right_count, all_convert = _typed_fields(schema)
    status, reason = _status_and_reason(schema)
    parsed = _split(lines).select(
        "*",
        status.alias("status"),
        reason.alias("reason"),
        *[F.when(right_count & all_convert, c).alias(n) for c, n in zip(typed_cols, schema.fieldNames())],
    )
    return parsed.drop("_body", "_fields")


def _converts(text: Column, kind: Column) -> Column:
    """Whether one field text is NULL or converts to the type named by ``kind``."""
    typed = lambda name, pattern: (kind == name) & text.rlike(pattern) & text.try_cast(name).isNotNull()
    return (
        text.isin("", "\\N")
        | (kind == "string")
        | typed("bigint", INTEGER_TEXT)
        | typed("int", INTEGER_TEXT)
        | typed("double", DECIMAL_TEXT)
        | typed("timestamp_ntz", TIME_TEXT)
    )


def classify(feed_lines: DataFrame) -> DataFrame:
    """Every line of every feed with ``status`` and ``reason``, from one scan.

    Each line's fields are held against its feed's list of types. Lines of
    non-data files and of unknown feeds have a NULL status.
    """
    kinds = F.lit(None).cast("array<string>")
    for feed, schema in schemas.FEED_SCHEMAS.items():
        own = F.array(*[F.lit(f.dataType.simpleString()) for f in schema.fields])
        kinds = F.when(is_data_file(F.col("file_name")) & (F.col("feed") == feed), own).otherwise(kinds)
    right_count = F.size("_fields") == F.size("_kinds")
    all_convert = F.forall(F.zip_with("_fields", "_kinds", _converts), lambda ok: ok)
    verdict = (
        F.when(F.col("_kinds").isNull(), F.lit(None).cast("string"))
        .when(F.col("_body") == "", F.lit(BLANK))
        .when(~right_count, F.lit("field_count"))
        .when(~all_convert, F.lit("bad_value"))
        .otherwise(F.lit(ACCEPTED))
    )
    judged = _split(feed_lines).withColumn("_kinds", kinds).withColumn("_verdict", verdict)
    rejected = F.col("_verdict").isin("field_count", "bad_value")
    return judged.select(
        "feed", "file_name", "line_no", "line",
        F.when(rejected, F.lit(REJECTED)).otherwise(F.col("_verdict")).alias("status"),
        F.when(rejected, F.col("_verdict")).alias("reason"),
    )


def data_lines(feed_lines: DataFrame, feed: str) -> DataFrame:
    """Lines of one feed's data files (file names starting with ``0``)."""
    return feed_lines.where((F.col("feed") == F.lit(feed)) & is_data_file(F.col("file_name")))


def load_feed(feed_lines: DataFrame, feed: str) -> DataFrame:
    """Accepted lines of ``feed`` as typed rows: file_name, line_no, then the schema columns."""
    schema = schemas.FEED_SCHEMAS[feed]
    parsed = parse_lines(data_lines(feed_lines, feed), schema)
    return parsed.where(F.col("status") == ACCEPTED).select(
        "file_name", "line_no", *schema.fieldNames()
    )


def quarantine(feed_lines: DataFrame, feeds: list[str] | None = None) -> DataFrame:
    """Every non-empty data line rejected by its feed's loader, with the reason."""
    if feeds is not None:
        feed_lines = feed_lines.where(F.col("feed").isin(*feeds))
    rejected = classify(feed_lines).where(F.col("status") == REJECTED)
    return rejected.select("feed", "file_name", "line_no", "line", "reason")


def inventory(feed_lines: DataFrame) -> DataFrame:
    """Per (feed, file): whether it is data, and lines read, accepted, rejected, blank."""
    return classify(feed_lines).groupBy("feed", "file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == ACCEPTED).alias("accepted"),
        F.count_if(F.col("status") == REJECTED).alias("rejected"),
        F.count_if(F.col("status") == BLANK).alias("blank"),
    ).select(
        "feed", "file_name", is_data_file(F.col("file_name")).alias("is_data"),
        "lines", "accepted", "rejected", "blank",
    )


def directory_lines(reader: DataFrameReader | DataStreamReader, path: str, feed: str, file_glob: str = "0*") -> DataFrame:
    """The lines of a feed directory's files that match ``file_glob``, read by ``spark.read`` or ``spark.readStream``.

    Subfolders are not read. Files are read in parallel pieces, so ``line_no`` is NULL.
    """
    text = reader.option("lineSep", "\n").option("pathGlobFilter", file_glob).text(path)
    return text.select(
        F.lit(feed).alias("feed"),
        F.col("_metadata.file_name").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )


def read_feed_directory(spark: SparkSession, path: str, feed: str, file_glob: str = "0*") -> DataFrame:
    """Accepted lines of a feed directory as typed rows, by the same rules as :func:`load_feed`.

    :func:`parse_lines` over :func:`directory_lines` also gives the rejected ones.
    """
    schema = schemas.FEED_SCHEMAS[feed]
    parsed = parse_lines(directory_lines(spark.read, path, feed, file_glob), schema)
    return parsed.where(F.col("status") == ACCEPTED).select(*schema.fieldNames())
