"""Corpus queries: each applies one operator, with its production settings, to whole tables.

Every function takes the session and a folder of tables (``documents.parquet``,
``benchmark.parquet``, ``labels.parquet``, ...).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.llm import (
    alignment,
    decontamination,
    language_model,
    licenses,
    near_duplicates,
    packing,
    quality,
    repeated_passages,
    resharding,
    secret_scan,
    toxicity,
)
from caseflow.llm.storage import new_folder, saved


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents packed into training sequences of 4096 tokens."""
    return packing.pack_documents(read(spark, sf_dir, "documents")).drop("ids")


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their spans, and all spans."""
    documents = read(spark, sf_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan(documents)
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    found_kinds = F.transform("spans", lambda span: span["kind"])
    counts = [F.size(F.filter(found_kinds, F.lit(kind).eqNullSafe)).cast("long").alias(f"n_{kind}") for kind in kinds]
    base = F.filter("spans", lambda span: span["kind"].isin(kinds))
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secret_scan.spans_text(base), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("spans")).alias("spans"),
    )


def resharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents, stored so far in 16 shards by source, moved to 24 shards of near-equal bytes."""
    documents = read(spark, sf_dir, "documents").select("doc_id", "text", "source")
    old_shard = F.pmod(F.xxhash64("source"), F.lit(16))
    plan = saved(resharding.plan_shards(documents, old_shard, 16, 24), "shard-plan")
    files = resharding.rewrite_shards(documents, old_shard, plan, new_folder(spark, "shards"))
    stored = files.select(
        "doc_id",
        resharding.text_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        "shard",
        "first_slot",
        "old_shard",
        "block",
    )
    within = Window.partitionBy("old_shard", "block").orderBy("doc_id", "text_crc32")
    return stored.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("first_slot") + F.row_number().over(within) - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in every document."""
    return licenses.find_licenses(read(spark, sf_dir, "documents"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts of every document, and whether to keep it.

    Documents of under 50 words, or of which over half the words are repeats, go
    in any case; the rest by the probability that the voting rules give.
    """
    judged = quality.judge(read(spark, sf_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("quality") >= 0.5)).alias("kept"),
        "quality",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    items = decontamination.question_and_answer(read(spark, sf_dir, "benchmark"))
    return decontamination.find_items(read(spark, sf_dir, "documents"), items)


def toxicity_fold() -> Column:
    """Remainder that sets apart the documents no label is learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    documents = read(spark, sf_dir, "documents")
    model = toxicity.learn(documents, read(spark, sf_dir, "labels"), toxicity_fold() != 2)
    score = toxicity.scorer(model)(F.col("text").cast("string"))
    return documents.select("doc_id", score.alias("score")).select(
        "doc_id",
        (toxicity_fold() == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = language_model.score_texts(read(spark, sf_dir, "documents"), ~held_out)
    own = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), *own)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.group_near_duplicates(read(spark, sf_dir, "documents"))


def token_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alignment of two tokenizers over every document, with a digest of its groups of tokens."""
    aligned = alignment.align_tokenizers(read(spark, sf_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return aligned.select(*aligned.columns[:-1], digest)


def unrepeated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without passages of 13 or more words that an earlier one holds."""
    kept = repeated_passages.remove_repeated_passages(read(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
