"""Jobs that apply each text operator to its whole stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideview.llm.decontamination import find_benchmark_items
from tideview.llm.html_text import page_texts
from tideview.llm.jaccard_join import jaccard_groups
from tideview.llm.license_scan import license_scan
from tideview.llm.line_dedup import line_dedup
from tideview.llm.mixing import mix_sources
from tideview.llm.quality import quality_rules
from tideview.llm.secret_scan import secret_scan
from tideview.llm.substring_dedup import substring_dedup
from tideview.llm.toxicity import fit_toxicity, score_toxicity

# One in this many documents, by checksum of the id, is kept out of training to measure accuracy.
HELD_OUT = 5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, likelihood ratio and verdict of every document."""
    return quality_rules(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out documents' labels."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT == 0, F.lit(False))
    model = fit_toxicity(documents, labels.where(~held_out))
    scored = score_toxicity(documents.select("doc_id", "text"), model)
    predicted = (F.col("toxicity") >= 0.5).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), predicted.alias("predicted"))


def label_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_scan(_table(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in each document, edits allowed."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_items(documents, _table(spark, folder, "benchmark"))
    return found.select("doc_id", (F.size("items") > 0).alias("contaminated"), "items")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mix_sources(_table(spark, folder, "documents"))


def find_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per kind, a digest of the open ones, and all spans."""
    found = secret_scan(_table(spark, folder, "documents"))
    digest = F.sha2(F.col("open_spans"), 256).alias("base_sha256")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", digest, "spans")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stay once passages of earlier documents are removed, as a digest."""
    kept = substring_dedup(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept"), 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicate texts that each document belongs to."""
    return jaccard_groups(_table(spark, folder, "documents"))


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every document without line runs that an earlier one holds."""
    return line_dedup(_table(spark, folder, "documents").select("doc_id", "text"))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    texts = page_texts(_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
