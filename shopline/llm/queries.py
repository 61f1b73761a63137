"""The corpus jobs over a folder of tables: each function takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopline.llm.chats import maximal_conversations
from shopline.llm.collocations import collocations
from shopline.llm.decontamination import find_benchmark
from shopline.llm.licenses import notice_templates, scan_licenses
from shopline.llm.near_duplicates import near_duplicates
from shopline.llm.ngram_scores import score_texts
from shopline.llm.packing import pack_documents
from shopline.llm.repeated_lines import drop_repeated_lines
from shopline.llm.repeats import remove_repeats
from shopline.llm.toxicity import fit_toxicity, score_toxicity
from shopline.llm.vector_links import vector_links

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int):
    """Which of so many parts of the documents a row is in, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from training."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    network = fit_toxicity(documents.where(_fold(5) != 0), _table(spark, folder, "labels"))
    score = F.col("toxicity")
    return score_toxicity(documents, network).select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the strings of 50 bytes that earlier documents have."""
    cut = remove_repeats(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def rendered_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that isn't the beginning of a longer one, as text with role markers."""
    return maximal_conversations(_table(spark, folder, "conversations"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document under a model of six sevenths of them."""
    documents = _table(spark, folder, "documents").withColumn("train", _fold(7) != 2)
    return score_texts(documents).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in every document."""
    return scan_licenses(_table(spark, folder, "documents"), notice_templates(spark))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates, and whether it is the one that stays."""
    groups = near_duplicates(_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("group_id"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens in training sequences of 2048."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_path(), with_ids=False)


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's number of near-duplicates and their component."""
    return vector_links(_table(spark, folder, "embeddings"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items."""
    return find_benchmark(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the lines that at least five have; the last document with a line keeps it."""
    cut = drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases whose words belong together most."""
    return collocations(_table(spark, folder, "documents"))
