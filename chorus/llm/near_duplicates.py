"""Near-duplicate documents: groups of texts that share most of their word runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.similar_texts import group_similar


def _groups(documents: DataFrame, words: int, threshold: float, recall: float) -> DataFrame:
    """The groups of rows told apart by doc_id and text: key, group and links."""
    keyed = documents.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"), "text")
    return group_similar(keyed, words, threshold, recall)


def near_duplicates(documents: DataFrame, words: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Return every document's group and number of near copies.

    One row per row of ``documents``: doc_id, group_id (smallest doc_id that
    links lead to), n_links (other documents at ``threshold`` or more) and kept
    (the row stands for its group). Documents without words are their own group.
    Rows that repeat a doc_id with other texts are documents of their own; of
    rows equal in both, all are kept or none is. A null doc_id is the smallest.
    """
    return _groups(documents, words, threshold, recall).select(
        "key.doc_id", F.col("group.doc_id").alias("group_id"), F.col("links").alias("n_links"),
        F.col("key").eqNullSafe(F.col("group")).alias("kept"))


def drop_near_duplicates(documents: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Keep one document of each group, the one with the smallest doc_id.

    Rows equal in doc_id and text fold into one; rows that repeat a doc_id with
    unlike texts all stay. Rows without a doc_id are all kept.
    """
    leaving = (_groups(documents, words, threshold, recall=0.999).where(~F.col("key").eqNullSafe(F.col("group")))
               .select("key.doc_id", F.col("key.text_hash").alias("_hash")).distinct())
    known = documents.where("doc_id is not null").withColumn("_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "_hash"])
    return (known.join(leaving, ["doc_id", "_hash"], "left_anti").select(documents.columns)
            .union(documents.where("doc_id is null")))
