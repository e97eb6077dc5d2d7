"""Find which 64-bit keys of a document also stand in other documents.

Keys travel in packed arrays, one per batch and key group, which takes a third of
the space of one row per key.  The number of groups follows the amount of text,
so that one group fits in a task's memory.  A key found in many documents of a
batch is settled inside that batch and sends one entry on, so a key held by a
third of all documents adds one entry per batch to its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text that fills one key group; its keys take up to half of that.
TEXT_PER_GROUP = 64 << 20
LEAST_GROUPS = 16
NO_ID = (1 << 63) - 1


def id_column():
    """Document id as a long; rows without an id share the largest one."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))


def key_groups(documents: DataFrame) -> int:
    """Number of key groups for these texts."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(LEAST_GROUPS, -(-size // TEXT_PER_GROUP))


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of the run of equal keys for each entry of a sorted array, and the run starts."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(new)
    return np.repeat(starts, np.diff(np.append(starts, len(keys)))), starts


def _settle(keys: np.ndarray, owners: np.ndarray, earlier: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sort by key and owner; mark entries known to be shared, and the first entry of each key."""
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    if not len(keys):
        return keys, owners, np.zeros(0, bool), np.zeros(0, np.int64)
    start, starts = _runs(keys)
    shared = owners > owners[start]
    if not earlier:
        several = np.logical_or.reduceat(shared, starts)
        shared = np.repeat(several, np.diff(np.append(starts, len(keys))))
    return keys, owners, shared, starts


def _pack(group: np.ndarray, keys: np.ndarray, owners: np.ndarray, settled: bool) -> list[tuple]:
    order = np.lexsort((owners, group))
    group, keys, owners = group[order], keys[order], owners[order]
    _, starts = _runs(group)
    ends = np.append(starts[1:], len(group))
    return [(int(group[a]), settled, keys[a:b].tobytes(), owners[a:b].tobytes()) for a, b in zip(starts, ends)]


def shared_keys(keyed: DataFrame, groups: int, earlier: bool) -> DataFrame:
    """Keys of each document that stand in another one too.

    ``keyed`` has ``id`` (long) and ``keys`` (int64 values as bytes).  With
    ``earlier`` only keys that stand in a document with a smaller id count.
    Returns id and ``shared``, an array of byte strings; documents without shared
    keys have no row.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.frombuffer(x, np.int64) for x in batch["keys"].to_pylist()]
            ids = batch["id"].to_numpy()
            if not parts:
                continue
            keys, owners = np.concatenate(parts), np.repeat(ids, [len(p) for p in parts])
            keys, owners, shared, starts = _settle(keys, owners, earlier)
            if not len(keys):
                continue
            rows = _pack(keys[starts] % groups, keys[starts], owners[starts], False)
            if shared.any():
                rows += _pack(owners[shared] % groups, keys[shared], owners[shared], True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.bool_(), pa.binary(), pa.binary()))],
                ["part", "settled", "keys", "owners"],
            )

    def gather(table: pa.Table) -> pa.Table:
        settled = np.asarray(table["settled"].to_pylist(), bool)
        keys = [np.frombuffer(x, np.int64) for x in table["keys"].to_pylist()]
        owners = [np.frombuffer(x, np.int64) for x in table["owners"].to_pylist()]
        join = lambda parts, keep: np.concatenate([np.zeros(0, np.int64), *(p for p, s in zip(parts, settled) if s == keep)])
        open_keys, open_owners, shared, _ = _settle(join(keys, False), join(owners, False), earlier)
        all_keys = np.concatenate([open_keys[shared], join(keys, True)])
        all_owners = np.concatenate([open_owners[shared], join(owners, True)])
        order = np.argsort(all_owners, kind="stable")
        all_keys, all_owners = all_keys[order], all_owners[order]
        starts = _runs(all_owners)[1] if len(all_owners) else np.zeros(0, np.int64)
        ends = np.append(starts[1:], len(all_owners))
        found = [all_keys[a:b].tobytes() for a, b in zip(starts, ends)]
        return pa.table({"id": pa.array(all_owners[starts], pa.int64()), "found": pa.array(found, pa.binary())})

    packed = keyed.mapInArrow(split, "part long, settled boolean, keys binary, owners binary")
    found = packed.groupBy("part").applyInArrow(gather, "id long, found binary")
    return found.groupBy("id").agg(F.collect_list("found").alias("shared"))
