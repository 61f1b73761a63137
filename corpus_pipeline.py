"""From raw documents to training sequences, in five stages.

Each stage works on all that the one before has kept. ``run`` writes every
stage's result as Parquet under the shared work folder and reads it back, so a lost executor
costs a part of one stage, not of all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopline.llm.decontamination import find_benchmark
from shopline.llm.near_duplicates import drop_near_duplicates
from shopline.llm.packing import pack_documents
from shopline.llm.queries import tokenizer_path
from shopline.llm.repeats import remove_repeats
from shopline.llm.toxicity import fit_toxicity, score_toxicity
from shopline.session import new_work_folder

#: About forty words. Shorter strings, such as notices and headings, may stand in many documents.
PASSAGE_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a network trained on the labelled ones doesn't find toxic."""
    network = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, network).where("toxicity < 0.5").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs).select(*docs.columns)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without the passages that earlier ones have. Null texts become empty.

    A character that a cut splits goes too, and with it any replacement characters (U+FFFD) of that text.
    """
    cut = remove_repeats(docs, PASSAGE_BYTES)
    kept = F.col("kept").cast("string")
    # built-in functions, as a Python UDF here would take a second Python process for every running task
    text = F.when(F.is_valid_utf8(kept), kept).otherwise(F.replace(F.make_valid_utf8(kept), F.lit("\ufffd"), F.lit("")))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no item of the benchmark."""
    leaks = find_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2048."""
    return pack_documents(docs, tokenizer_path(), with_ids=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("repeated_passages", cut_passages),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in the folder; returns the last one's result."""
    folder = new_work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
