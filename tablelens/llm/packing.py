"""Pack texts into training sequences, each into the fullest one that still suits it.

A sequence has room for a fixed number of tokens. It takes no two texts of one source, nor
two of one group of duplicates, so that no sequence repeats itself. Open sequences are kept
in order of the room they have left, each with a bitmap of its sources and one of its
duplicate groups. A text goes to the first one from its own length upwards whose bitmaps
share no bit with it; if there is none, a new one is opened.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts that one task packs.
SHARD_ROWS = 20_000
SOURCE_BITS, GROUP_BITS = 256, 1 << 12

_PACKED = "id {id}, piece int, n_tokens int, sequence_id string, position int"


def pack_sequences(
    documents: DataFrame,
    capacity: int = 2048,
    id_column: str = "doc_id",
    tokens: str = "n_tokens",
    source: str = "source",
    group: str = "duplicate_group",
) -> DataFrame:
    """Give every text a place in a sequence of ``capacity`` tokens.

    Returns a row for each piece of a text: its id, ``piece`` (from 0), ``n_tokens``,
    ``sequence_id`` and ``position`` (the token of the sequence at which it begins). A text
    longer than ``capacity`` fills sequences of its own, and what is left over is packed like
    a text. Texts without tokens, or with a null count, have one piece of length 0 in no
    sequence. A null ``source`` or ``group`` conflicts with nothing. Sources and groups are
    told apart by hashed bits: two that share a bit keep apart as well, which can cost room
    but never lets a conflict through.

    Texts are dealt by a hash of their row into shards that are packed one by one, so a
    source with a third of all rows is spread over all shards.
    """
    rows = documents.select(
        F.col(id_column).alias("id"),
        F.greatest(F.coalesce(F.col(tokens).cast("long"), F.lit(0)), F.lit(0)).alias("n_tokens"),
        F.when(F.col(source).isNotNull(), F.pmod(F.xxhash64(source), F.lit(SOURCE_BITS))).cast("int").alias("source"),
        F.when(F.col(group).isNotNull(), F.pmod(F.xxhash64(group), F.lit(GROUP_BITS))).cast("int").alias("group"),
    )
    shards = rows.count() // SHARD_ROWS + 1
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("id", "n_tokens", F.lit("shard")), F.lit(shards)))
    kind = dict(rows.dtypes)["id"]

    def pack(table: pa.Table) -> pa.Table:
        return _pack_shard(table, capacity)

    packed = dealt.groupBy("shard").applyInArrow(pack, _PACKED.format(id=kind))
    return packed.withColumnRenamed("id", id_column)


def _pack_shard(table: pa.Table, capacity: int) -> pa.Table:
    """Best fit over one shard, longest piece first."""
    length = table["n_tokens"].to_numpy()
    source, group = (table[x].to_pylist() for x in ("source", "group"))
    full, rest = length // capacity, length % capacity
    shard = table["shard"][0].as_py() if len(table) else 0
    row = np.repeat(np.arange(len(table)), full)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(full) - full, full)
    place = np.zeros(len(table), np.int64)
    bins = np.full(len(table), -1)
    room: list[tuple[int, int]] = []
    seen: list[list[int]] = []
    made = len(row)
    for i in np.lexsort((np.arange(len(table)), -rest)).tolist():
        size = int(rest[i])
        if not size:
            continue
        sources = 1 << source[i] if source[i] is not None else 0
        groups = 1 << group[i] if group[i] is not None else 0
        at = bisect_left(room, (size, -1))
        while at < len(room) and (seen[room[at][1]][0] & sources or seen[room[at][1]][1] & groups):
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, len(seen)
            seen.append([0, 0])
        seen[chosen][0] |= sources
        seen[chosen][1] |= groups
        bins[i], place[i] = made + chosen, capacity - left
        if left > size:
            insort(room, (left - size, chosen))
    tail = np.flatnonzero((rest > 0) | (length == 0))
    rows = np.concatenate([row, tail])
    sequence = np.concatenate([np.arange(len(row)), bins[tail]])
    return pa.table(
        {
            "id": table["id"].take(pa.array(rows)),
            "piece": pa.array(np.concatenate([piece, full[tail]]), pa.int32()),
            "n_tokens": pa.array(np.concatenate([np.full(len(row), capacity), rest[tail]]), pa.int32()),
            "sequence_id": pa.array([f"{shard}-{x}" if x >= 0 else None for x in sequence.tolist()], pa.string()),
            "position": pa.array(np.concatenate([np.zeros(len(row), np.int64), place[tail]]), pa.int32()),
        }
    )
