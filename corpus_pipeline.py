"""Prepare a document corpus for training: drop junk, cut repeated lines, keep
one of each group of near-duplicates, mix the sources and pack token windows.

``run(spark, base_dir)`` applies the stages to ``documents``. Each stage's
result is written below the shared checkpoint folder and read again, so a lost
executor repeats at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm import line_dedup, mixing, packing, rules, simhash
from orchard.session import stored


def _measured(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a text that a stage has cut."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_junk(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return rules.keep_good_texts(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier one."""
    return _measured(line_dedup.without_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return simhash.keep_first_of_each(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often, and as far, as the mix of sources takes them; a
    document that is taken twice has two rows."""
    return _measured(mixing.mixed_documents(docs, weights=(5, 2, 1)))


def pack_windows(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in windows."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [("quality rules", drop_junk), ("line dedup", cut_repeated_lines), ("near-duplicates", drop_near_duplicates),
          ("source mix", mix_by_source), ("packing", pack_windows)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
