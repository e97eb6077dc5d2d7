"""Stored rows that only ever grow by what a batch adds.

A row set is a list of segments: folders that are written once and never changed.
Each batch adds one segment.  When several neighbouring segments have merged equally
often, they are merged into one, so a row is rewritten a logarithmic number of times
and readers open few folders.  A commit record, written last, names the segments
that count; folders of a batch that failed midway are never read.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Neighbouring segments of one level that are merged into one.
MERGED_AT_ONCE = 8


class SegmentStore:
    """Row sets under one folder, each with a fixed schema, committed together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._record: dict | None = None

    def record(self) -> dict:
        """The last commit: version, batch_id, segments of each row set, and what the caller added."""
        if self._record is None:
            self._record = {"version": -1, "batch_id": -1, "segments": {}}
            try:
                commits = self.spark.read.schema("version long, record string").json(f"{self.root}/commits/*")
            except AnalysisException:
                return self._record
            last = commits.where("record is not null").orderBy(F.desc("version")).first()
            if last is not None:
                self._record = json.loads(last["record"])
        return self._record

    def read(self, name: str, schema: T.StructType, segments: list | None = None) -> DataFrame:
        """Rows of the given segments, or of all committed ones."""
        segments = self.record()["segments"].get(name, []) if segments is None else segments
        if not segments:
            return self.spark.createDataFrame([], schema)
        base = f"{self.root}/{name}"
        reader = self.spark.read.schema(schema).option("basePath", base)
        return reader.parquet(*[f"{base}/segment={folder}" for folder, _ in segments]).select(*schema.names)

    def values(self, name: str, schema: T.StructType, segment: list, part: str) -> list[str]:
        """Values of the partition column ``part`` in a segment, from the names of its files; no row is read."""
        files = self.read(name, schema, [segment]).inputFiles()
        return sorted({value for file in files for value in re.findall(f"/segment={segment[0]}/(?:.*/)?{part}=([^/]*)/", file)})

    def write(self, name: str, rows: DataFrame, parts: list[str], level: int = 0) -> list:
        """Write a segment; it counts once a commit names it."""
        folder = f"s{uuid.uuid4().hex}"
        rows.write.partitionBy(*parts).parquet(f"{self.root}/{name}/segment={folder}")
        return [folder, level]

    def extend(self, name: str, schema: T.StructType, new: list, parts: list[str], merge: Callable[[DataFrame], DataFrame] | None = None) -> list:
        """The committed segments and ``new``, with full levels merged (and reduced by ``merge``)."""
        segments = [*self.record()["segments"].get(name, []), new]
        while len(segments) >= MERGED_AT_ONCE and len({level for _, level in segments[-MERGED_AT_ONCE:]}) == 1:
            last = segments[-MERGED_AT_ONCE:]
            rows = self.read(name, schema, last)
            merged = self.write(name, merge(rows) if merge else rows, parts, last[0][1] + 1)
            segments = [*segments[:-MERGED_AT_ONCE], merged]
        return segments

    def commit(self, batch_id: int, segments: dict[str, list], **more) -> None:
        """Make the given segments the current state."""
        record = {"version": self.record()["version"] + 1, "batch_id": batch_id, "segments": segments, **more}
        row = self.spark.createDataFrame([(record["version"], json.dumps(record))], "version long, record string")
        row.coalesce(1).write.json(f"{self.root}/commits/{uuid.uuid4().hex}")
        self._record = record
