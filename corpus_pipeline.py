"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir), works on all rows that the stage before it kept,
and returns a DataFrame, which is stored as Parquet and read again for the next one.
All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import decontamination, near_duplicates, packing, quality_rules
from orderlens.llm.tokens import vocabulary_path
from orderlens.paths import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    # the rows travel whole, so that no column of theirs clashes with those of the verdict
    rows = docs.select("text", F.struct("*").alias("row"))
    return quality_rules.judge(rows).where("kept").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each class of near copies: the one with the smallest doc_id, or any if none has one.

    Rows are told apart by a key of their own, because a doc_id can be missing or repeated.
    """
    keyed = docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("row"))
    keyed = materialize(keyed, "keyed-documents")
    classes = near_duplicates.near_duplicate_classes(keyed.select(F.col("row_key").alias("doc_id"), "row.text"))
    placed = keyed.select("row_key", "row.doc_id").join(classes.withColumnRenamed("doc_id", "row_key"), "row_key")
    placed = materialize(placed, "row-classes")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))
    kept = placed.groupBy("class_id").agg(first.alias("first")).select("first.row_key")
    copies = placed.join(kept, "row_key", "left_anti").select("row_key")
    return keyed.join(copies, "row_key", "left_anti").select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.without_contaminated(docs, benchmark)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of tokens."""
    return packing.with_checksums(packing.pack(docs, vocabulary_path()))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
