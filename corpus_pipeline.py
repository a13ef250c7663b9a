"""Clean a corpus of documents and pack it for training.

Stages run in order.  Each takes all documents that the one before kept, and its result is written as
Parquet before the next begins, so a failed run repeats one stage at most.  Rows pass whole through
the stages and are never looked up by doc_id, which may be null or repeated.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.benchmarks import find_items
from tidemark.llm.lines import drop_shared_lines
from tidemark.llm.neardup import without_near_duplicates
from tidemark.llm.packing import pack, token_pieces
from tidemark.llm.quality import judge_quality
from tidemark.sources.catalog import checkpoint_dir, delete_folder, intermediate_tables
from tidemark.sources.files import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def passing_columns(stage: Stage) -> Stage:
    """A stage that uses these four columns and passes on all, whatever the others are called."""
    used = ("doc_id", "text", "lang", "n_chars")

    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = {c: f"_column_{i}" for i, c in enumerate(docs.columns) if c not in used}
        return stage(spark, docs.withColumnsRenamed(names), sf_dir).withColumnsRenamed({n: c for c, n in names.items()})

    return run


@passing_columns
def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules learnt from the labels."""
    return judge_quality(docs, read_table(spark, sf_dir, "labels"), docs.columns).where("kept").select(*docs.columns)


@passing_columns
def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents, each without the lines that a later one keeps; those left without a word go."""
    left = drop_shared_lines(docs, by_text=True).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


@passing_columns
def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies."""
    return without_near_duplicates(docs)


@passing_columns
def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return find_items(docs, read_table(spark, sf_dir, "benchmark")).where("size(hits) = 0").select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of the documents with its place in a training sequence."""
    return pack(token_pieces(docs))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark decontamination", decontaminate),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`; only the last one's result stays in the checkpoint folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), f"{checkpoint_dir(spark).rstrip('/')}/{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        with intermediate_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
        if i:
            delete_folder(spark, f"{folder}/{i - 1}")
    return docs
