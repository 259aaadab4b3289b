"""A training corpus from raw documents: clean, deduplicate, cut repeated passages and pack.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the
last return the columns of ``documents``.  ``run`` writes every stage's result
as Parquet to the shared work folder and reads it back for the next, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import queries, repeats, simhash, toxicity
from rillet.sources.tables import new_run_dir, read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents scored as toxic by a model learned from the labels table."""
    return toxicity.remove_toxic(docs, read_table(spark, tables_dir, "labels"))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return simhash.keep_one_per_group(docs, width=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out passages of 35 words or more that occur elsewhere; texts that lose nothing stay as they are."""
    cut = repeats.remove_repeated_passages(docs, span=35, as_is=True)
    cut = cut.withColumnRenamed("kept_text", "text").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of every document in training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", keep_one_near_duplicate),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
