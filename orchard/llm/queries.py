"""Jobs over a folder of tables: each applies one operator to a whole table.

``documents`` holds (doc_id, text, source, ...), ``labels`` (doc_id, quality,
toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html),
each as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm import (jaccard, line_dedup, lloyd, mixing, nbsvm, nearest, packing, periodic, ppm, rules, simhash, toxicity,
                         warc)
from orchard.llm.text import id_remainder


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def text_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and the rules' verdict for every document."""
    return rules.quality_report(_table(spark, base_dir, "documents"))


def text_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document; a third of the ids is held out
    from training."""
    docs, fold = _table(spark, base_dir, "documents"), id_remainder("doc_id", 3)
    model = nbsvm.train(docs, _table(spark, base_dir, "labels"), "quality", fold != 1)
    return (nbsvm.score_texts(docs, model)
            .select("doc_id", (fold == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 5, 2
    and 1 in turn."""
    return (mixing.mix_sources(_table(spark, base_dir, "documents"), weights=(5, 2, 1))
            .select("doc.doc_id", "size", "source_size", "target", "taken"))


def text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """log10 probability of every document under a byte model and a word
    model; a tenth of the ids is held out from training."""
    docs, fold = _table(spark, base_dir, "documents"), id_remainder("doc_id", 10)
    corpus = ppm.count_corpus(docs.where(fold != 0))
    return ppm.score_texts(docs, corpus).select(
        "doc_id", (fold == 0).alias("held_out"), "n_tokens", "n_known", F.lit(corpus.n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return nearest.nearest_vectors(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(_table(spark, base_dir, "documents"))


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and list the records as read back."""
    return warc.archived_pages(_table(spark, base_dir, "pages"))


def packed_sequences(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in windows of 1024 tokens, with
    a checksum of its ids. ``tokenizers`` defaults to ``TOKENIZER_DIR``."""
    pieces = packing.pack(_table(spark, base_dir, "documents"), tokenizers or os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document, with the labelled examples that
    speak for it; a fifth of the ids is held out from training."""
    docs, fold = _table(spark, base_dir, "documents"), id_remainder("doc_id", 5)
    model = toxicity.train(docs, _table(spark, base_dir, "labels"), "toxic", fold != 0)
    return (toxicity.score_texts(docs, model)
            .select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents' texts without the lines that nearly repeat an earlier
    line of the corpus."""
    return line_dedup.without_repeated_lines(_table(spark, base_dir, "documents").select("doc_id", "text"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of texts whose three-word shingles agree to nine
    tenths."""
    return jaccard.similar_groups(_table(spark, base_dir, "documents"))


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight clusters of the embeddings with 64 components."""
    return lloyd.cluster_vectors(_table(spark, base_dir, "embeddings"))


def periodic_summary(docs: DataFrame) -> DataFrame:
    """For every document, how many periodic runs it has, the one with most
    periods (then the first one), and checksums of all runs and of the text
    without its repeats."""
    turns = lambda a, b: a["length"] * b["period"] - b["length"] * a["period"]
    order = lambda a, b: (F.when(turns(a, b) != 0, -F.signum(turns(a, b))).when(a["start"] != b["start"], F.signum(a["start"] - b["start"]))
                          .otherwise(F.signum(a["period"] - b["period"])).cast("int"))
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    top = F.get(F.array_sort("runs", order), 0)
    return (periodic.periodic_runs(docs).withColumn("top", top)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
                    F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
