"""Turn a folder of documents into token sequences for training a language model.

Five stages, each on all rows that the one before it kept:

1. quality: documents that are too short or repeat themselves go.
2. lines: lines that a source repeats on many of its documents go.
3. duplicates: one document of each group of near copies stays.
4. mix: sources are repeated or thinned out to their target weights.
5. tokens: texts become token ids.

``run(spark, data_dir)`` reads ``documents.parquet`` in ``data_dir``. Stage
results are written under the folder that ``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.llm import tables
from churnkit.llm.boilerplate_lines import drop_boilerplate
from churnkit.llm.near_duplicates import drop_near_duplicates
from churnkit.llm.repetition_rules import keep_unrepetitive
from churnkit.llm.source_mixing import mix_sources
from churnkit.llm.token_automaton import encode

#: A source is far larger than a web site, so a line it repeats has a smaller share of its documents.
SOURCE_SHARE = 0.01
SOURCE_COPIES = 10


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the rules on length and repetition; null, empty and short texts go, repeated rows are judged alike."""
    return keep_unrepetitive(docs)


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that their source repeats. A null text stays null, a null source is a source of its own."""
    return drop_boilerplate(docs, site="source", max_share=SOURCE_SHARE, min_copies=SOURCE_COPIES)


def duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies. Texts without words are no copies of each other and stay."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's target asks; a null source is a source of its own."""
    return mix_sources(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with ``token_ids`` in place of ``text``; null and empty texts have none."""
    return encode(docs)


STAGES = [("quality", quality), ("lines", lines), ("duplicates", duplicates), ("mix", mix), ("tokens", tokens)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, lang, source, n_chars and token_ids of the prepared corpus."""
    docs = tables.documents(spark, data_dir)
    for _, stage in STAGES:
        docs = tables.stored(stage(spark, docs, data_dir))
    return docs
