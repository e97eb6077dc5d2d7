"""Fingerprint texts by their paragraphs and tell which paragraphs two versions differ in.

A fingerprint is an invertible Bloom lookup sketch.  The digest of each paragraph goes
into one cell of each third of the sketch; a cell keeps the number of its digests,
their XOR and the XOR of their check values.  Subtracting two sketches leaves only the
paragraphs that one version has and the other lacks.  A cell with a single digest
gives it away; taking it out of its other cells frees more, until all are empty.

Fingerprints have a fixed size, which is enough for small edits.  When peeling stops
early, the digests of both versions are dealt out to larger sketches of many parts,
in proportion to their number; parts that fail again grow and are dealt anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideview.session import run_folder

# A paragraph is a line; in a long line it ends with a sentence, after this many characters.
LEAST_PARAGRAPH = 100
# Cells in each third of a fingerprint.
CELLS = 4
# Digests that a part of a larger sketch gets on average, and its cells in each third.
PART_DIGESTS, PART_CELLS = 12, 8
PEEL_ROUNDS = 12

CELL = "struct<place: int, n: int, keys: bigint, checks: bigint>"


def paragraphs(text: Column) -> Column:
    """Digests of the distinct paragraphs of a text; null and empty texts have none."""
    long_line = f"[^\\n]{{{LEAST_PARAGRAPH},}}?[.!?](?=\\s)|[^\\n]+"
    found = F.regexp_extract_all(F.coalesce(text.cast("string"), F.lit("")), F.lit(long_line), F.lit(0))
    return F.array_distinct(F.transform(found, lambda p: F.xxhash64(p)))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(1)).bitwiseAND(F.lit(0xFFFFFFFF))


def _place(digest: Column, third: int, cells: int, seed: int) -> Column:
    """Cell of a digest in one third of a sketch."""
    return (F.pmod(F.xxhash64(digest, F.lit(2 + third + 3 * seed)), F.lit(cells)) + third * cells).cast("int")


def sketch(digests: Column) -> Column:
    """The cells of a fingerprint: an array of place, n, keys and checks."""
    placed = F.transform(digests, lambda d: F.struct(d.alias("d"), F.array(*[_place(d, k, CELLS, 0) for k in range(3)]).alias("places")))

    def cell(held: Column, place: int) -> Column:
        mine = F.filter(held, lambda x: F.element_at(x["places"], place // CELLS + 1) == place)
        zero = F.struct(F.lit(place).alias("place"), F.lit(0).alias("n"), F.lit(0).cast("long").alias("keys"), F.lit(0).cast("long").alias("checks"))
        return F.aggregate(mine, zero.cast(CELL), lambda s, x: F.struct(
            s["place"].alias("place"), (s["n"] + 1).alias("n"),
            s["keys"].bitwiseXOR(x["d"]).alias("keys"), s["checks"].bitwiseXOR(_check(x["d"])).alias("checks"),
        ).cast(CELL))

    return _let(placed, lambda held: F.array(*[cell(held, place) for place in range(3 * CELLS)]))


def fingerprint(cells: Column) -> Column:
    """A sketch as text: count, keys and checks of each cell in hexadecimal."""
    return F.array_join(F.transform(cells, lambda c: F.concat_ws(":", F.hex(c["n"]), F.hex(c["keys"]), F.hex(c["checks"]))), " ")


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def subtract(before: Column, after: Column) -> Column:
    """Cells that hold only what the two sketches differ in."""
    return F.zip_with(before, after, lambda a, b: F.struct(
        a["place"].alias("place"), (a["n"] - b["n"]).alias("n"),
        a["keys"].bitwiseXOR(b["keys"]).alias("keys"), a["checks"].bitwiseXOR(b["checks"]).alias("checks"),
    ).cast(CELL))


def peel(cells: Column, per_third: int, seed: int) -> Column:
    """Recover the differing digests as a struct: ``cells`` left over, ``before`` and ``after``.

    ``before`` and ``after`` count the digests that only one side has.  All remaining
    cells are empty if every digest was recovered.
    """
    def pure(left: Column) -> Column:
        single = F.filter(left, lambda c: (F.abs(c["n"]) == 1) & (c["checks"] == _check(c["keys"])))
        return F.array_distinct(F.transform(single, lambda c: F.struct(
            c["n"].alias("n"), c["keys"].alias("keys"), c["checks"].alias("checks"),
            F.array(*[_place(c["keys"], k, per_third, seed) for k in range(3)]).alias("places"),
        )))

    def without(cell: Column, found: Column) -> Column:
        return F.aggregate(F.filter(found, lambda p: F.array_contains(p["places"], cell["place"])), cell, lambda c, p: F.struct(
            c["place"].alias("place"), (c["n"] - p["n"]).alias("n"),
            c["keys"].bitwiseXOR(p["keys"]).alias("keys"), c["checks"].bitwiseXOR(p["checks"]).alias("checks"),
        ).cast(CELL))

    def step(state: Column, _: Column) -> Column:
        def take_out(found: Column) -> Column:
            left = F.filter(F.transform(state["cells"], lambda c: without(c, found)), _filled)
            before = F.size(F.filter(found, lambda p: p["n"] > 0))
            return F.struct(left.alias("cells"), (state["before"] + before).alias("before"), (state["after"] + F.size(found) - before).alias("after"))

        return F.when(F.size(state["cells"]) == 0, state).otherwise(_let(pure(state["cells"]), take_out))

    start = F.struct(F.filter(cells, _filled).alias("cells"), F.lit(0).alias("before"), F.lit(0).alias("after"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PEEL_ROUNDS)), start, step)


def _filled(cell: Column) -> Column:
    return (cell["n"] != 0) | (cell["keys"] != 0) | (cell["checks"] != 0)


def _deal(rows: DataFrame, attempt: int) -> DataFrame:
    """Peel larger sketches of the digests in ``rows`` (row, version, part, digest, side), part by part."""
    cells, part = PART_CELLS << attempt, ["row", "version", "part"]
    placed = rows.withColumn("place", F.explode(F.array(*[_place(F.col("digest"), k, cells, attempt + 1) for k in range(3)])))
    summed = placed.groupBy(*part, "place").agg(
        F.sum("side").cast("int").alias("n"), F.bit_xor("digest").alias("keys"), F.bit_xor(_check(F.col("digest"))).alias("checks")
    )
    parts = summed.where(_filled({c: F.col(c) for c in ("n", "keys", "checks")})).groupBy(*part).agg(
        F.collect_list(F.struct("place", "n", "keys", "checks").cast(CELL)).alias("cells")
    )
    return parts.select(*part, peel(F.col("cells"), cells, attempt + 1).alias("peeled"))


def _differing(texts: DataFrame, folder: str) -> DataFrame:
    """Number of digests that a text and each of its versions don't share, as (row, version, differing).

    ``texts`` has row, ``digests`` and ``versions``: an array of (version, digests).  All
    digests of a row lie in one partition, in as many parts as they need; each part
    is a sketch of its own.
    """
    spark, part = texts.sparkSession, ["row", "version", "part"]

    def deal_out(texts: DataFrame) -> DataFrame:
        pairs = texts.repartition("row").select("row", "digests", F.inline("versions").alias("version", "others"))
        parts = F.ceil((F.size("digests") + F.size("others")) / PART_DIGESTS).alias("parts")
        sides = F.array(F.struct(F.lit(1).alias("side"), F.col("digests").alias("held")), F.struct(F.lit(-1).alias("side"), F.col("others").alias("held")))
        rows = pairs.select("row", "version", parts, F.inline(sides)).select("row", "version", "parts", "side", F.explode("held").alias("digest"))
        return rows.select("row", "version", F.pmod(F.xxhash64("digest"), F.col("parts")).alias("part"), "digest", "side")

    rows, attempt, found = deal_out(texts), 0, None
    while True:
        _deal(rows, attempt).write.parquet(f"{folder}/{attempt}")
        dealt = spark.read.parquet(f"{folder}/{attempt}")
        whole = dealt.where(F.size("peeled.cells") == 0).select("row", "version", (F.col("peeled.before") + F.col("peeled.after")).alias("differing"))
        found = whole if found is None else found.unionByName(whole)
        # Stored, so that Spark knows its size and moves only the texts concerned.
        dealt.where(F.size("peeled.cells") > 0).select(*part).write.parquet(f"{folder}/failed{attempt}")
        failed = spark.read.parquet(f"{folder}/failed{attempt}")
        if failed.isEmpty():
            return found.groupBy("row", "version").agg(F.sum("differing").alias("differing"))
        rows, attempt = deal_out(texts.join(failed, "row", "left_semi")).join(failed, part, "left_semi"), attempt + 1


def compare_fingerprints(documents: DataFrame, versions: list[str]) -> DataFrame:
    """Fingerprint every text and say how alike it is to other versions of it.

    ``documents`` has doc_id, ``text`` and one text column for each name in
    ``versions``.  Returns doc_id, ``n_chars`` and ``fingerprint`` of the text, and for each
    version ``v`` its ``v_sha256``, ``v_fingerprint`` and ``near_v``: the share of both
    texts' distinct paragraphs that they have in common, from 0 to 1.  Null counts as
    an empty text; two texts without paragraphs are alike.  Each row gives one row,
    also where ids or texts repeat.  Other columns are not read.
    """
    spark, folder, names = documents.sparkSession, run_folder(documents.sparkSession, "versions"), ["text", *versions]
    texts = documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in names]
    )
    texts = texts.select("*", *[paragraphs(F.col(c)).alias(f"{c}_digests") for c in names])
    texts = texts.select("*", *[sketch(F.col(f"{c}_digests")).alias(f"{c}_cells") for c in names])
    texts.select(
        "row", "doc_id", F.char_length("text").cast("long").alias("n_chars"), fingerprint(F.col("text_cells")).alias("fingerprint"),
        F.col("text_digests").alias("digests"),
        F.array(*[F.struct(F.lit(k).alias("version"), F.col(f"{v}_digests").alias("digests")) for k, v in enumerate(versions)]).alias("versions"),
        *[F.struct(
            F.sha2(v, 256).alias("sha256"), fingerprint(F.col(f"{v}_cells")).alias("fingerprint"),
            (F.size("text_digests") + F.size(f"{v}_digests")).alias("n"),
            peel(subtract(F.col("text_cells"), F.col(f"{v}_cells")), CELLS, 0).alias("peeled"),
        ).alias(f"version{k}") for k, v in enumerate(versions)],
    ).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    # Versions that the fingerprints can't tell apart from the text paragraph by paragraph.
    more = [F.size(f"version{k}.peeled.cells") > 0 for k in range(len(versions))]
    open_versions = F.filter("versions", lambda v: F.get(F.array(*more), v["version"]))
    _differing(texts.select("row", "digests", open_versions.alias("versions")).where(F.size("versions") > 0), folder).groupBy("row").agg(
        F.map_from_entries(F.collect_list(F.struct("version", "differing"))).alias("differing")
    ).write.parquet(f"{folder}/differing")
    rows, columns = texts.drop("digests", "versions").join(spark.read.parquet(f"{folder}/differing"), "row", "left"), []
    for k, v in enumerate(versions):
        version = F.col(f"version{k}")
        small = F.when(F.size(version["peeled"]["cells"]) == 0, version["peeled"]["before"] + version["peeled"]["after"])
        # Larger sketches that cancel fully have nothing left to peel.
        differing = F.coalesce(small, F.try_element_at("differing", F.lit(k)), F.lit(0))
        near = F.when(version["n"] == 0, F.lit(1.0)).otherwise(1 - differing / version["n"])
        columns += [version["sha256"].alias(f"{v}_sha256"), version["fingerprint"].alias(f"{v}_fingerprint"), near.alias(f"near_{v}")]
    return rows.select("doc_id", "n_chars", "fingerprint", *columns)
