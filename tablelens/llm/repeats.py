"""Find keys that occur more than once across a corpus, and share texts out evenly.

Texts are dealt into parts of a bounded number of bytes. A part sends its keys, sorted and
packed, to the bucket each key belongs to, at most twice each, and gets back those that
occur again. So a key found in every text costs one entry a part, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes that one task works on at once.
PART_BYTES = 16 << 20

KEYS_SCHEMA = "bucket long, part long, keys binary"
_KEYS_ARROW = pa.schema([("bucket", pa.int64()), ("part", pa.int64()), ("keys", pa.binary())])


def text_bytes(documents: DataFrame, text: str) -> int:
    """UTF-8 bytes of all texts."""
    return documents.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0


def deal(documents: DataFrame, by: str | list[str], total_bytes: int) -> DataFrame:
    """Add ``part``: a number fixed by the row's values in ``by``, each with about PART_BYTES of text.

    With the text in ``by``, rows that share an id, or have none, are spread as well.
    """
    parts = total_bytes // PART_BYTES + 1
    return documents.withColumn("part", F.pmod(F.xxhash64(*([by] if isinstance(by, str) else by)), F.lit(parts)))


def packed_rows(part: int, buckets: np.ndarray, keys: np.ndarray) -> pa.Table:
    """One row for each bucket: its keys in order, those that repeat twice."""
    order = np.lexsort((keys, buckets))
    buckets, keys = buckets[order], keys[order]
    third = np.zeros(len(keys), bool)
    third[2:] = (keys[2:] == keys[:-2]) & (buckets[2:] == buckets[:-2])
    buckets, keys = buckets[~third], keys[~third]
    cuts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])[: len(keys)])
    return _packed(buckets[cuts], np.full(len(cuts), part), keys, np.append(cuts, len(keys)))


def _packed(buckets: np.ndarray, parts: np.ndarray, keys: np.ndarray, bounds: np.ndarray) -> pa.Table:
    data = np.ascontiguousarray(keys)
    offsets = (bounds * data.itemsize).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(parts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pa.table([pa.array(buckets, pa.int64()), pa.array(parts, pa.int64()), packed], _KEYS_ARROW)


def unpack(column: pa.ChunkedArray, kind: type) -> Iterator[np.ndarray]:
    """The key array of each row."""
    for value in column:
        yield np.frombuffer(value.as_buffer(), kind)


def repeated_keys(keys: DataFrame, kind: type) -> DataFrame:
    """Of each part's keys, those that occur at least twice in all parts together.

    ``keys`` and the result have KEYS_SCHEMA; ``kind`` is the numpy type of a key. A key is
    known by its bucket and value.
    """

    def count(table: pa.Table) -> pa.Table:
        rows = list(unpack(table["keys"], kind))
        flat = np.concatenate(rows) if rows else np.zeros(0, kind)
        order = np.argsort(flat, kind="stable")
        ranked = flat[order]
        same = ranked[1:] == ranked[:-1]
        again = np.zeros(len(flat), bool)
        again[order[1:]] |= same
        again[order[:-1]] |= same
        row = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
        again[1:] &= (flat[1:] != flat[:-1]) | (row[1:] != row[:-1])
        bounds = np.concatenate([[0], np.cumsum(np.bincount(row[again], minlength=len(rows)))])
        return _packed(table["bucket"].to_numpy(), table["part"].to_numpy(), flat[again], bounds)

    return keys.groupBy("bucket").applyInArrow(count, KEYS_SCHEMA)


class KeySet:
    """Membership in a set of 64-bit hashes; a bit table spares most values the search."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        bits = max(int(len(self.keys)).bit_length() + 3, 8)
        self.shift = np.uint64(64 - bits)
        self.seen = np.zeros(1 << bits, bool)
        self.seen[self.keys >> self.shift] = True

    def __contains__(self, value: int) -> bool:
        return bool(self.holds(np.array([value], np.uint64))[0])

    def holds(self, values: np.ndarray) -> np.ndarray:
        out = self.seen[values >> self.shift]
        at = np.flatnonzero(out)
        if len(at):
            found = np.minimum(np.searchsorted(self.keys, values[at]), len(self.keys) - 1)
            out[at] = self.keys[found] == values[at]
        return out
