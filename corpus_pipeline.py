"""Clean a document table for training and pack it into token sequences.

Each stage takes the session, the documents that the one before kept, and the
folder of tables. All but the last return documents with all their columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import decontamination, near_duplicates, packing, secret_scan, toxicity
from caseflow.llm.queries import read, toxicity_fold
from caseflow.llm.storage import saved

#: Probability from which on a document is rejected as toxic.
TOXIC = 0.3


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the toxic ones."""
    labelled = read(spark, sf_dir, "documents")
    model = toxicity.learn(labelled, read(spark, sf_dir, "labels"), toxicity_fold() != 2)
    return docs.where(toxicity.scorer(model)(F.col("text").cast("string")) < TOXIC)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near duplicates; repeated rows count as copies."""
    return near_duplicates.keep_first_of_groups(docs)


def reject_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that hold a benchmark item."""
    items = decontamination.question_and_answer(read(spark, sf_dir, "benchmark"))
    # What a text holds depends on the text alone; a doc_id may be null or repeated.
    text_hash = F.xxhash64(F.col("text").cast("string"))
    found = decontamination.find_items(docs.select(text_hash.alias("doc_id"), "text"), items)
    leaked = saved(found.select(F.col("doc_id").alias("_text")).distinct(), "leaked")
    return docs.withColumn("_text", text_hash).join(leaked, "_text", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    scanned = secret_scan.scan(docs)
    masked = secret_scan.redact(F.col("text"), F.col("spans"))
    changed = F.size("spans") > 0
    columns = {"text": masked}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(changed, F.char_length(masked).cast("long")).otherwise(F.col("n_chars"))
    return scanned.withColumns(columns).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences."""
    return packing.pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", reject_leaked),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each result written before the next stage reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
