"""Exact duplicate documents through recipes of content-defined chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import materialize, split_by_ids
from tidewater.sources.tables import load

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# A chunk ends at the first sentence mark after 512 characters; text without
# such marks is cut after 4,608 characters.
CHUNK = r"(?s).{512,4096}?[.!?。]|.{1,4608}"


def _identifier(chunk: Column, seed: int) -> Column:
    return F.unhex(F.md5(F.concat(F.lit(f"{seed}:"), chunk)))


def _are_verified(chunks: DataFrame, seed: int) -> bool:
    """Whether no two different chunks share an identifier."""
    different = chunks.select(_identifier(F.col("chunk"), seed).alias("id"), "chunk").distinct()
    return different.groupBy("id").count().where("count > 1").isEmpty()


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose texts are equal once ASCII white space is deleted.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``keep_id`` (the row of its group
    that stays: most code points in the original text, then smallest ``doc_id``),
    ``group_size``, ``kept`` and ``text_sha256`` of the text without white space.

    Texts are cut where their content says so, and every distinct chunk gets an
    identifier which is checked to belong to that chunk alone; identifiers are
    drawn anew with another seed if two chunks ever share one.  From there on a
    document is its ordered list of identifiers, so grouping and joining never
    move its text again.

    A null text counts as empty, and empty texts equal each other.  Repeated rows
    are copies like any other; of rows with equal ``doc_id`` and text each is
    marked as kept if one is.  An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    cleaned = documents.select("doc_id", F.length(text).alias("n_chars"), F.regexp_replace(text, WHITE_SPACE, "").alias("clean"))
    cut = cleaned.withColumn("chunks", F.regexp_extract_all("clean", F.lit(CHUNK), F.lit(0)))
    seed = 0
    while not _are_verified(cut.select(F.explode("chunks").alias("chunk")), seed):
        seed += 1
    recipe = F.transform("chunks", lambda chunk: _identifier(chunk, seed))
    recipes = materialize(cut.select("doc_id", "n_chars", recipe.alias("recipe"), F.sha2(F.encode("clean", "UTF-8"), 256).alias("text_sha256")), "recipes")
    best = F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("doc")))
    groups = recipes.groupBy("recipe").agg(F.count("*").alias("group_size"), F.bitwise_not(best["doc"]).alias("keep_id"))
    # Written first: Spark can then split the join where one text has very many copies.
    groups = materialize(groups.where("group_size > 1"), "copied-recipes")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return recipes.join(groups, "recipe", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"), F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256"
    )


def remove_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that ``exact_duplicates`` keeps, with their columns.

    Of repeated rows with equal ``doc_id`` and text one stays.
    """
    groups = exact_duplicates(documents)
    kept = materialize(groups.where("group_size > 1").groupBy("doc_id", "text_sha256").agg(F.max("kept").alias("kept"), F.count("*").alias("n")), "copies")
    digest = F.sha2(F.encode(F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, ""), "UTF-8"), 256)
    repeated = kept.where("kept AND n > 1")
    alone, others = split_by_ids(documents, "doc_id", kept.where("NOT kept OR n > 1").select("doc_id"))
    # Whole rows travel as one value, so their columns may have any names.
    rows = others.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"), digest.alias("digest"))
    same = F.col("row_id").eqNullSafe(F.col("doc_id")) & (F.col("digest") == F.col("text_sha256"))
    left = rows.join(kept.where("NOT kept"), same, "left_anti")
    if not repeated.isEmpty():
        once = left.join(repeated, same, "left_semi").dropDuplicates(["row_id", "digest"])
        left = left.join(repeated, same, "left_anti").union(once)
    return alone.union(left.select("row.*"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-copy groups of the whole ``documents`` table."""
    return exact_duplicates(load(spark, data_dir, "documents"))
