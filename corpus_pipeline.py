"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes a session, the documents that
the step before it left, and the folder of the landed tables, and returns a
DataFrame; :func:`run` writes each step's result and hands the next one what it
reads back.

The documents have the columns ``doc_id``, ``text``, ``lang`` and ``source``, and
may have others, which all stages but the last keep.  A null text counts as
empty; texts without words go with the quality rules.  Of rows that are repeated
as they are one is left.  Empty tables pass through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportlake.llm.mixing import mix_documents
from sportlake.llm.near_duplicates import near_duplicates
from sportlake.llm.packing import pack_documents
from sportlake.llm.quality import judge_quality
from sportlake.llm.queries import MIXTURE, with_topic
from sportlake.llm.scratch import Scratch
from sportlake.llm.substrings import drop_repeated_passages


def _join(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join documents to ``keys``, rows of a doc_id and a text hash, under names that no column of documents has."""
    names = ("corpus pipeline: doc_id", "corpus pipeline: text")
    same = F.expr(f"doc_id <=> `{names[0]}` AND xxhash64(text) = `{names[1]}`")
    return docs.join(keys.toDF(*names), same, how)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id and text hash are in ``rejected(doc_id, text_key)``."""
    return _join(docs, rejected, "left_anti")


def quality_rules(spark: SparkSession, docs: DataFrame, landing: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return _without(docs, judge_quality(docs).where("not kept").select("doc_id", "text_key").distinct())


def near_copies(spark: SparkSession, docs: DataFrame, landing: str) -> DataFrame:
    """Keep one document of each group of near copies, at 80 percent common runs of five words."""
    scratch = Scratch(spark, "near-copies")
    found = scratch.store(near_duplicates(docs).select("doc_id", "text_key", "kept"))
    left = _without(docs, found.where("not kept").select("doc_id", "text_key").distinct())
    # Rows repeated as they are have the same doc_id, and so are kept together so far.
    again = scratch.store(found.where("kept").groupBy("doc_id", "text_key").count().where("count > 1")
                          .select("doc_id", "text_key"))
    if again.isEmpty():
        return left
    one = _join(left, again, "left_semi").dropDuplicates(["doc_id", "text"])
    return _without(left, again).union(one)


def repeated_text(spark: SparkSession, docs: DataFrame, landing: str) -> DataFrame:
    """Cut passages that an earlier document has too; documents left without words go."""
    return drop_repeated_passages(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def target_mixture(spark: SparkSession, docs: DataFrame, landing: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target shares, and keep as many as these allow."""
    # The documents may have columns named like those that the mixture adds.
    held = docs.select("doc_id", "text", "source", "lang", F.struct("*").alias("document"))
    return mix_documents(with_topic(held), MIXTURE).where("sampled").select("document.*")


def training_sequences(spark: SparkSession, docs: DataFrame, landing: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_copies),
    ("repeated passages", repeated_text),
    ("target mixture", target_mixture),
    ("packing", training_sequences),
]


def run(spark: SparkSession, landing: str) -> DataFrame:
    """All stages over the landed documents; returns the packed pieces."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{landing}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, landing))
    return docs
