"""Prepares a table of documents for training: filters, removes copies, redacts and packs.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)`` and
returns the rows that the next step reads; all but the last keep the columns of
``docs``.  ``run`` applies them to the whole ``documents`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import exact_text, near_text, packing, personal_data, toxicity
from tidewater.llm.common import materialize, rows_at_once, split_by_ids
from tidewater.sources.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labels of ``data_dir``, does not reject."""
    return toxicity.remove_toxic(docs, load(spark, data_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose texts differ in white space at most."""
    return exact_text.remove_exact_duplicates(docs)


def _without_near_copies(docs: DataFrame) -> DataFrame:
    dropped = materialize(near_text.near_duplicates(docs).where("NOT kept").select("doc_id"), "near-copies")
    alone, others = split_by_ids(docs, "doc_id", dropped)
    return alone.union(others.join(dropped.toDF("dropped_id"), F.col("doc_id") == F.col("dropped_id"), "left_anti"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles.

    Rows are told apart by ``doc_id``; where ids repeat, by numbers given for the purpose.
    """
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return _without_near_copies(docs).select(docs.columns)
    numbered = docs.select(F.monotonically_increasing_id().alias("doc_id"), "text", F.struct("*").alias("row"))
    return _without_near_copies(materialize(numbered, "numbered")).select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents with personal data replaced by its kind."""
    return personal_data.redact_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences for training, with the ids of each piece."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written to the shared folder and read again."""
    docs = load(spark, data_dir, "documents")
    with rows_at_once(spark, 1_000):  # whole texts travel to Python and back
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
