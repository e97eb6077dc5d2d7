"""Mix sources to target weights with hash thresholds, without sorting documents.

Every document has a fixed hash.  Word counts are summed per source and hash
bucket, and the running sums show in which bucket a source's budget ends.  Only
that bucket is split again, by further hash bits, until the threshold is exact.
A document is then taken when its hash is below its source's threshold.
Budgets above one pass take whole passes first and the rest by threshold, so
smaller budgets always take a subset of what larger ones take.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideview.session import run_folder

LEVEL_BITS = 10
LEVELS = 6
# Parts that a source's documents are split into when they meet their source's row.
PARTS = 64
MAX_PASSES = 3
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_passes: int) -> DataFrame:
    """Word target per source from (source, source_size).

    Sources in code-point order, null last, take the weights in turn and share
    the sum of all sizes.  A target stops at ``max_passes`` times its source's
    size, and the others share the excess by weight.  Sorted by the share at
    which each source is full, the full ones are a prefix, so one running sum
    settles all of them.
    """
    in_order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int") + 1)
    limit = F.col("source_size") * F.lit(float(max_passes))
    ranked = sizes.withColumn("weight", weight).withColumn("limit", limit)
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    share = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    level = ranked.withColumn("share", share).withColumn("open", F.col("share") * F.col("weight") < F.col("limit"))
    final = F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), F.col("share")))).over(everything)["share"]
    target = F.least("limit", F.coalesce(final * F.col("weight"), F.col("limit")))
    return level.select("source", "source_size", target.alias("target"))


def _with_source(sized: DataFrame, sources: DataFrame, on: str = "true") -> DataFrame:
    """Documents (d) with their source's row (e), a large source spread over ``PARTS`` keys."""
    spread = sources.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    placed = sized.withColumn("part", F.pmod("hash", F.lit(PARTS)).cast("int"))
    return placed.alias("d").join(spread.alias("e"), F.expr(f"d.source <=> e.source and d.part = e.part and {on}"))


def _digit(level: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - LEVEL_BITS * (level + 1)).bitwiseAND((1 << LEVEL_BITS) - 1)


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_passes: int = MAX_PASSES) -> DataFrame:
    """How many words of each document the mix takes.

    ``documents`` has doc_id, text and source.  Returns doc_id, size (words),
    source_size, target (of the source) and taken: the document's size times the
    number of passes that hold it.  A source misses its target by at most half of
    the document on its threshold.  Null and empty texts have size 0; a null
    source is a source of its own; rows with equal ids are taken together.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "mixing")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    documents.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id").alias("hash")).write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")

    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_passes).withColumn(
        "passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    )
    # Each level keeps, per source, the bucket where the budget ends and what is left of the budget there.
    edges = targets.withColumn("left", F.col("target") - F.col("passes") * F.col("source_size"))
    edges = edges.withColumn("prefix", F.lit(0).cast("long"))
    for level in range(LEVELS):
        edges.write.parquet(f"{folder}/edges-{level}")
        edges = spark.read.parquet(f"{folder}/edges-{level}")
        prefix = F.shiftrightunsigned("hash", 64 - LEVEL_BITS * level) if level else F.lit(0).cast("long")
        inside = _with_source(sized.withColumn("prefix", prefix), edges, "d.prefix = e.prefix")
        sums = inside.groupBy("e.source", _digit(level).alias("digit")).agg(F.sum("size").alias("words"))
        upto = Window.partitionBy("source").orderBy("digit")
        running = sums.withColumn("upto", F.sum("words").over(upto))
        ends = running.alias("r").join(edges.alias("e"), F.expr("r.source <=> e.source")).where("upto > left")
        first = ends.groupBy("e.source").agg(F.min(F.struct("digit", "upto", "words")).alias("edge"))
        following = edges.alias("e").join(first.alias("f"), F.expr("e.source <=> f.source"), "left")
        # Without such a bucket the budget reaches the end of the range, which only rounding can cause.
        digit = F.coalesce(F.col("edge.digit"), F.lit((1 << LEVEL_BITS) - 1))
        edges = following.select(
            "e.source", "source_size", "target", "passes",
            F.coalesce(F.col("left") - (F.col("edge.upto") - F.col("edge.words")), F.lit(0.0)).alias("left"),
            (F.shiftleft("prefix", LEVEL_BITS) + digit).alias("prefix"),
            F.col("edge.words").alias("edge_words"),
        )
    # The last bucket holds one id's rows: take it when that comes nearer to the target.
    limits = edges.select("source", "source_size", "target", "passes", "prefix", F.expr("left * 2 >= edge_words").alias("with_edge"))
    rank = F.shiftrightunsigned("hash", 64 - LEVEL_BITS * LEVELS)
    limits.write.parquet(f"{folder}/limits")
    joined = _with_source(sized, spark.read.parquet(f"{folder}/limits"))
    extra = (rank < F.col("prefix")) | ((rank == F.col("prefix")) & F.coalesce("with_edge", F.lit(False)))
    passes = F.least(F.col("passes") + extra.cast("long"), F.lit(max_passes))
    return joined.select("doc_id", "size", "source_size", "target", (F.col("size") * passes).cast("long").alias("taken"))
