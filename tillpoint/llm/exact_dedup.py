"""Find texts that are identical, whatever the size of a group of copies.

Copies are combined in three steps, each grouping by the whole text next to its digest, so that
equal digests alone never merge two texts: within each task, within salted groups, and over the
salts. A text with copies in a third of all rows thus reaches the last step as one row per salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.session import saved

SALTS = 16


def groups_of_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per different text: text_sha256, text, keep_id (largest doc_id), group_size."""
    rows = docs.select("doc_id", text_or_empty().alias("text"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
    rows = rows.withColumn("text_sha256", F.sha2("text", 256))
    # Spark combines the rows of each task before it shuffles them.
    salted = rows.groupBy("text_sha256", "text", "salt").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return salted.groupBy("text_sha256", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def mark_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """For every row, which row of its group of identical texts stays.

    Columns: doc_id, keep_id, group_size, kept, text_sha256. The largest doc_id stays. NULL
    counts as the empty text. A NULL doc_id stays only if its whole group has none. Rows that
    repeat doc_id and text are all marked alike.
    """
    found = saved(groups_of_copies(docs, salts)
                  .withColumn("length", F.octet_length("text"))
                  .withColumn("check", F.xxhash64("text")).drop("text"), "copies")
    # Different texts that agree in digest, length and second hash would need their texts here.
    names = ["text_sha256", "length", "check"]
    if not found.groupBy(names).count().where("count > 1").isEmpty():
        raise ValueError("different texts share a SHA-256 digest, a length and a 64-bit hash")
    text = text_or_empty()
    rows = docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"),
                       F.octet_length(text).alias("length"), F.xxhash64(text).alias("check"))
    return rows.join(found, names).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def drop_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """The rows of ``docs`` whose text no row with a larger doc_id repeats, with all columns.

    Of rows that repeat both doc_id and text, one stays.
    """
    marks = saved(mark_copies(docs, salts).select("doc_id", "text_sha256", "kept"), "copy-marks")
    digest = F.sha2(text_or_empty(), 256)
    dropped = marks.where("not kept").select(F.col("doc_id").alias("dropped id"),
                                             F.col("text_sha256").alias("dropped text"))
    left = docs.join(dropped, docs["doc_id"].eqNullSafe(F.col("dropped id"))
                     & (digest == F.col("dropped text")), "left_anti")
    if marks.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1").isEmpty():
        return left
    mark = "text_sha256 of the row"
    return left.withColumn(mark, digest).dropDuplicates(["doc_id", mark]).drop(mark)
