"""Near-duplicate documents: an exact Jaccard join of word n-gram sets.

A document's tokens are its distinct n-grams.  Two documents link when their
token sets have a Jaccard similarity of ``threshold`` or more.

1. Documents with equal sets form one class, and one of them stands for it.
2. A linked document shares at least ``threshold`` of its tokens, so also many of
   its tokens with the smallest hashes.  Documents that share too few of those
   with any other document have no link and leave here.
3. The tokens of the rest are put in one global order, rarest first.  Two linked
   documents share ``k`` of the first ``n - ceil(threshold * n) + k`` tokens of
   each.  ``k`` adapts: documents whose prefix would meet many candidates take a
   longer prefix and ask for more shared tokens, which few other documents have.
4. Candidates are compared in full.  Documents with a common token in a long list
   are first compared with the list's most typical document only; pairs that this
   leaves in different components are then compared as well.  So a group of
   thousands of copies costs one comparison per copy, and no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideview.llm.components import connected_components
from tideview.llm.shared_keys import id_column, key_groups, shared_keys
from tideview.llm.tokens import read_words, text_bytes, text_chunks
from tideview.session import run_folder

NGRAM = 5
THRESHOLD = 0.75
SKETCH = 64
# A document with a linked partner shares at least this many of its 64 smallest tokens,
# but for a chance below 2**-64 at a threshold of 0.75 (binomial tail).
SKETCH_SHARED = 13
# Documents that may share a token before its pairs go through a typical document.
SHORT_LIST = 8
# Candidates that a prefix may meet before it is lengthened, and the longest extension.
CANDIDATE_COST = 64
MOST_MATCHES = 4


def ngram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a shorter text is one n-gram."""
    for start, stop in text_chunks(texts):
        words = read_words(*text_bytes(texts.slice(start, stop - start)), lower=True)
        grams, whole = words.phrases(size)
        grams = grams.view(np.int64)
        short = {k: words.phrases(k)[0].view(np.int64) for k in range(1, size)}
        for a, b in zip(words.first[:-1], words.first[1:]):
            if b - a >= size:
                yield np.unique(grams[a : b - size + 1])
            else:
                yield short[b - a][a : a + 1] if b > a else grams[:0]


def _sketches(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, keys = [], [], []
            for tokens in ngram_sets(batch["text"], size):
                counts.append(len(tokens))
                spread = tokens.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                spread ^= spread >> np.uint64(31)
                sums = (tokens.view(np.uint64).sum(), (spread * spread).sum())
                digests.append(b"".join(int(x).to_bytes(8, "little") for x in sums))
                keys.append(tokens[:SKETCH].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.binary())],
                ["id", "n", "digest", "keys"],
            )

    return sketch


def _token_lists(size: int):
    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [x.tolist() for x in ngram_sets(batch["text"], size)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sets, pa.list_(pa.int64()))], ["id", "tokens"])

    return lists


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose token sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("tokens").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("tokens").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    percent = round(100 * threshold)
    return pairs.join(left, "a").join(right, "b").where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def jaccard_groups(documents: DataFrame, size: int = NGRAM, threshold: float = THRESHOLD) -> DataFrame:
    """Group the rows of ``documents`` (doc_id, text) by chains of similar texts.

    Words are split at ASCII white space, A-Z lower-cased.  Returns doc_id,
    n_shingles (size of the token set) and component_id, the smallest id reachable
    by links.  Null and empty texts link with nothing.  Rows with equal ids count
    as one document whose texts all link for it; rows without an id share one
    group number, the largest long.  ``threshold`` must be 0.75 or more.
    """
    if threshold < THRESHOLD:
        raise ValueError(f"the prefilter holds for thresholds of {THRESHOLD} or more")
    spark = documents.sparkSession
    folder = run_folder(spark, "jaccard")
    source = documents.select(id_column().alias("id"), "text")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketched = stored(source.mapInArrow(_sketches(size), "id long, n long, digest binary, keys binary"), "sketches")
    classes = sketched.where("n > 0").groupBy("digest", "n").agg(F.min("id").alias("head"), F.max("keys").alias("keys"))
    heads = classes.select(F.col("head").alias("id"), "n", "keys")

    shared = shared_keys(heads.select("id", "keys"), key_groups(documents), earlier=False)
    n_shared = F.aggregate("shared", F.lit(0), lambda total, part: total + (F.octet_length(part) / 8).cast("int"))
    needed = F.least(F.lit(SKETCH_SHARED), F.ceil(F.col("n") * threshold))
    # A token settled in its batch may be listed twice, which only lets more documents through.
    linked = stored(shared.join(heads.select("id", "n"), "id").where(n_shared >= needed).select("id").distinct(), "candidates")
    sets = stored(source.join(linked, "id", "left_semi").mapInArrow(_token_lists(size), "id long, tokens array<long>"), "sets")

    links = _similar_pairs(sets, threshold, stored)
    components = connected_components(links)
    members = sketched.select("id", "n", "digest").join(
        classes.select("digest", "n", "head").join(components.select(F.col("id").alias("head"), "component"), "head", "left"),
        ["digest", "n"], "left",
    )
    groups = members.groupBy("id").agg(F.max("n").alias("n"), F.min(F.coalesce("component", "head", "id")).alias("component"))
    ids = documents.select("doc_id", id_column().alias("id"))
    return ids.join(groups, "id").select("doc_id", F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def _similar_pairs(sets: DataFrame, threshold: float, stored) -> DataFrame:
    """Links that connect the same documents as all similar pairs do."""
    tokens = sets.select("id", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    frequent = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    ranked = tokens.join(frequent, "token").groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("common"))
    # Tokens of one document alone come first in the order and match nothing, so only their number counts.
    least = F.ceil(F.col("n") * threshold - 1e-9)
    lone = F.col("n") - F.size("common")
    base = F.greatest(F.lit(0), F.col("n") - least + 1 - lone).cast("int")
    cost = F.aggregate(F.slice("common", 1, F.col("base")), F.lit(0).cast("long"), lambda total, t: total + t["df"])
    matches = F.when(F.col("cost") <= CANDIDATE_COST, 1).otherwise(F.least(F.lit(MOST_MATCHES), least)).cast("int")
    prefixes = (
        ranked.where(F.size("common") >= least).withColumn("base", base).where("base > 0").withColumn("cost", cost)
        .withColumn("matches", matches)
        .select("id", "n", "matches", F.size("common").alias("m"), F.posexplode(F.slice("common", 1, F.col("base") + F.col("matches") - 1)))
        .select("id", "n", "m", "matches", "pos", F.col("col.token").alias("token"), F.col("col.df").alias("df"))
    )
    prefixes = stored(prefixes, "prefixes")

    # At most m tokens of either document can be shared, which bounds the similarity of the pair.
    best = "least(l.m - l.pos, r.m - r.pos) + least(l.pos, r.pos)"
    possible = f"{best} >= {threshold} * (l.n + r.n - ({best}))"
    lists = prefixes.groupBy("token").agg(
        F.count("*").alias("held"), F.max_by("id", F.struct(F.col("m") / F.col("n"), -F.col("id"))).alias("typical")
    )
    rare = prefixes.join(lists.where(f"held between 2 and {SHORT_LIST}").select("token"), "token", "left_semi")
    met = rare.alias("l").join(rare.alias("r"), "token").where(f"l.id < r.id and {possible}")
    few = (
        met.groupBy(F.col("l.id").alias("a"), F.col("r.id").alias("b"))
        .agg(F.count("*").alias("common"), F.min(F.least("l.matches", "r.matches")).alias("matches"))
        .where("common >= matches").select("a", "b")
    )
    long = lists.where(f"held > {SHORT_LIST}")
    starred = prefixes.join(long, "token").where("id <> typical").select(F.least("id", "typical").alias("a"), F.greatest("id", "typical").alias("b"))
    links = stored(_verified(few.unionByName(starred).distinct(), sets, threshold), "links")

    # What a long list still holds in different components is compared pair by pair.
    parts = connected_components(links)
    placed = prefixes.join(long.select("token"), "token").join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    left = placed.join(split.select("token"), "token", "left_semi")
    order = left.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("df", "token")))["token"].alias("order"))
    open_lists = stored(left.join(order, "id"), "open")
    rest = _open_pairs(open_lists, possible, threshold)
    more = _verified(rest, sets, threshold)
    return stored(links.unionByName(more), "all-links")


def _open_pairs(lists: DataFrame, possible: str, threshold: float) -> DataFrame:
    """Pairs (a, b) of different components that meet in a token list and may be similar.

    A pair is met at its first common token here.  Before it the two share fewer tokens than
    were needed for a comparison, so ``reach`` bounds all that they share.  The smaller
    document of a similar pair needs a reach near its own size.  Texts that only have a
    template in common lack it and leave before any pair is formed.  Sizes are joined by
    bands, as similar documents lie in one band or in neighbouring ones.
    """
    percent = round(100 * threshold)
    reach = F.least("m", F.col("m") - F.col("pos") + MOST_MATCHES - 1)
    # Slightly wider than the largest ratio of sizes, so that rounding loses no pair.
    band = F.floor(F.log("n") / (1.001 * math.log(1 / threshold))).cast("int") if threshold < 1 else F.col("n")
    placed = lists.withColumn("reach", reach).withColumn("band", band)
    larger = placed.where(F.col("reach") >= threshold * F.col("n") - 1e-9)
    smaller = placed.where((100 + percent) * F.col("reach") >= 2 * percent * F.col("n"))
    smaller = smaller.withColumn("band", F.explode(F.array("band", F.col("band") + 1)))
    at_first = "element_at(array_intersect(l.order, r.order), 1) = l.token"
    met = smaller.alias("l").join(larger.alias("r"), F.expr(f"""
        l.token = r.token and l.band = r.band and (l.n < r.n or l.n = r.n and l.id < r.id) and l.component <> r.component
        and {100 + percent} * least(l.reach, r.reach) >= {percent} * (l.n + r.n) and {possible} and {at_first}
    """))
    return met.select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b"))
