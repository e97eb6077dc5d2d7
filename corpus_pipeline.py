"""Clean a document table for training: filter, deduplicate, decontaminate and mix.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the stored tables.  Its result is written and read again as the next
stage's input.  All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideview.llm.decontamination import find_benchmark_items
from tideview.llm.jaccard_join import jaccard_groups
from tideview.llm.line_dedup import line_dedup
from tideview.llm.mixing import mix_sources
from tideview.llm.toxicity import fit_toxicity, score_toxicity
from tideview.session import run_folder


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all other columns in one, so that no operator meets their names."""
    return docs.select("doc_id", "text", F.struct("doc_id", *_others(docs)).alias("rest"))


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    others = {c: F.col(f"rest.`{c}`").alias(c) for c in docs.columns}
    return packed.select(*({**others, "doc_id": "doc_id", "text": "text"}[c] for c in docs.columns))


def _others(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects; learned from all labels."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _unpacked(score_toxicity(_packed(docs), model).where("toxicity < 0.5"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated line runs; documents stay, with their new length."""
    cut = line_dedup(_packed(docs))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        length = F.when(F.size("removed_lines") > 0, F.char_length("text").cast(kind)).otherwise(F.col("rest.n_chars"))
        cut = cut.withColumn("rest", F.col("rest").withField("n_chars", length))
    return _unpacked(cut, docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Of rows with equal id and text one stays.  Different texts under one id count as
    one document: they all stay, or all go if one of them is near a smaller id's text.
    """
    heads = jaccard_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(heads, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = find_benchmark_items(_packed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _unpacked(found.where(F.size("items") == 0), docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Words that the final mix takes from every document."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
