"""Drop lines that a web site repeats on many of its pages.

A line's share is the number of the site's pages that hold it, divided by all
pages of the site. Counting is by (site, line), so a large site is spread over
many tasks. What has to be dropped is small: with r the largest allowed share,
a site has at most 1/r times as many such lines as an average page has lines.
One array for each site therefore reaches its pages by a single join, and the
texts are never taken apart and put together again by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import tables

MAX_SHARE = 0.1
#: A line on fewer pages stays, however small the site is.
MIN_COPIES = 3

_UNSEEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->"
_INLINE = r"(?i)</?(?:a|b|i|u|em|strong|span|small|sub|sup|code)(?:\s[^>]*)?>"


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without user and port; null if it has none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    return F.when(host != "", host)


def text_lines_of(html: Column) -> Column:
    """Visible text of a page with one line for each block element."""
    visible = F.regexp_replace(F.regexp_replace(html, _UNSEEN, ""), _INLINE, "")
    lines = F.transform(F.split(F.regexp_replace(visible, r"<[^>]*>", "\n"), "\n"), F.trim)
    return F.array_join(F.filter(lines, lambda x: x != ""), "\n")


def _digest(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def drop_boilerplate(
    docs: DataFrame, site: str, text: str = "text", max_share: float = MAX_SHARE, min_copies: int = MIN_COPIES
) -> DataFrame:
    """``docs`` without the lines that stand on more than ``max_share`` of their site's rows, and on ``min_copies`` at least.

    Lines are compared without spaces around them; blank lines are kept and
    never counted. A line counts once for each row, and each repeated row
    counts. Rows without a site form a site of their own. A null text stays
    null; a text that has only such lines becomes empty. All columns are kept.
    """
    lines = F.split(F.col(text), "\n")
    hashes = F.array_distinct(F.transform(F.filter(lines, lambda x: F.trim(x) != ""), _digest))
    rows = docs.select(F.col(site).alias("__site"), hashes.alias("__lines"))
    # One pass counts both: the row itself is counted under a null line.
    counts = (
        rows.select("__site", F.explode(F.concat(F.array(F.lit(None).cast("long")), F.coalesce("__lines", F.array()))).alias("__line"))
        .groupBy("__site", "__line")
        .agg(F.count("*").alias("__rows"))
    )
    counts = tables.stored(counts.filter((F.col("__rows") >= min_copies) | F.col("__line").isNull()))
    pages = counts.filter("__line IS NULL").select(F.col("__site").alias("__of"), F.col("__rows").alias("__pages"))
    repeated = (
        counts.filter("__line IS NOT NULL")
        .join(pages, F.col("__site").eqNullSafe(F.col("__of")))
        .filter(F.col("__rows") > max_share * F.col("__pages"))
        .groupBy("__of")
        .agg(F.collect_list("__line").alias("__repeated"))
    )
    kept = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains("__repeated", _digest(x)))
    cleaned = F.when(F.col("__repeated").isNull(), F.col(text)).when(
        F.col(text).isNotNull(), F.array_join(kept, "\n")
    )
    return docs.join(tables.stored(repeated), docs[site].eqNullSafe(F.col("__of")), "left").select(
        *[cleaned.alias(c) if c == text else docs[c] for c in docs.columns]
    )


def clean_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every page of the ``pages`` table without its site's boilerplate lines."""
    pages = tables.pages(spark, data_dir).select(
        "page_id", host_of(F.col("url")).alias("host"), text_lines_of(F.col("html")).alias("text")
    )
    return drop_boilerplate(pages.withColumn("n_lines", _line_count("text")), "host").select(
        "page_id", "host", "n_lines", (F.col("n_lines") - _line_count("text")).alias("n_dropped"), "text"
    )


def _line_count(text: str) -> Column:
    lines = F.filter(F.split(F.col(text), "\n"), lambda x: F.trim(x) != "")
    return F.coalesce(F.size(lines), F.lit(0)).cast("long")
