"""From raw documents to packed training windows, in five stages.

Each stage is a function of the session, the documents that the stage before
kept, and the folder with the other tables. ``run`` writes what each stage
returns as Parquet and reads it again for the next, so a failed run loses no
more than the stage it was in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm.decontamination import drop_contaminated
from chorus.llm.line_templates import drop_template_lines
from chorus.llm.near_duplicates import drop_near_duplicates
from chorus.llm.packing import pack_documents
from chorus.llm.quality import score_quality, train_quality_model
from chorus.llm.queries import VOCABULARY
from chorus.llm.scratch import stored
from chorus.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    model = train_quality_model(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return score_quality(docs, model).where("predicted = 1").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines, and documents that consist of nothing else."""
    kept = drop_template_lines(docs).where("n_dropped = 0 or trim(text) <> ''")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
                               .otherwise(F.col("n_chars")))
    return kept.select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return drop_near_duplicates(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that hold benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training windows, mixed by source."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality", keep_good),
    ("boilerplate lines", drop_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("benchmark items", drop_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
