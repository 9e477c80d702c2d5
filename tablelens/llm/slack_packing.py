"""Pack tokenized texts into training sequences so that next to nothing is padding.

A text longer than a sequence gives full sequences and a rest. The rests are chosen for each
sequence together: a subset-sum search over their lengths finds the combination that comes
closest to the room there is. Texts are cut only where no combination fills a sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.repeats import text_bytes
from tablelens.llm.tokens import encode_texts, load_encoding
from tablelens.llm.words import text_slices

#: Text bytes whose rests are packed together.
SHARD_BYTES = 16 << 20

_PIECES = "id {id}, start long, length long, tokens binary, doc_tokens long"


def pack_tokens(
    documents: DataFrame,
    ranks: str,
    capacity: int = 1024,
    end_token: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Place the tokens of every text in sequences of at most ``capacity`` tokens.

    ``ranks`` is the content of a byte-level BPE rank file (see
    :func:`tablelens.llm.tokens.load_encoding`). Each text ends with ``end_token``; a null text
    is empty, so it has that token only.

    Returns a row for each piece: the id, ``start`` (tokens of its text before it), ``length``,
    ``tokens`` (little-endian unsigned 32-bit ids, as training loaders map them),
    ``doc_tokens`` (of the whole text), ``sequence_id`` and ``offset`` (tokens of the sequence
    before it). Every row of ``documents`` is packed, also repeated ones and those without an id.

    All sequences are full but for the last few of each shard. Those get lengths that are powers
    of two, which need no padding either. Texts are dealt into shards by a hash of their pieces,
    so the same table always packs the same way.
    """
    kind = dict(documents.select(F.col(id_column).alias("id")).dtypes)["id"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        for batch in batches:
            at = 0
            for texts in text_slices(batch["text"]):
                tokens, bounds = encode_texts(encoding, texts, end_token)
                yield _cut(batch["id"].slice(at, len(texts)), tokens, bounds, capacity)
                at += len(texts)

    rows = documents.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text"))
    pieces = rows.mapInArrow(cut, _PIECES.format(id=kind))
    shards = text_bytes(documents, text) // SHARD_BYTES + 1
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("id", "start", "tokens"), F.lit(shards)))

    def pack(table: pa.Table) -> pa.Table:
        return _pack_shard(table, capacity)

    packed = dealt.groupBy("shard").applyInArrow(pack, _PIECES.format(id=kind) + ", sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_column)


def _cut(ids: pa.Array, tokens: np.ndarray, bounds: np.ndarray, capacity: int) -> pa.RecordBatch:
    """Cut texts, given by their bounds in ``tokens``, into pieces of ``capacity`` and a rest."""
    size = np.diff(bounds)
    count = -(-size // capacity)
    row = np.repeat(np.arange(len(size)), count)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * capacity
    length = np.minimum(size[row] - start, capacity)
    offsets = np.append(bounds[row] + start, bounds[-1]).astype(np.int32) * 4
    binary = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(tokens.astype("<u4"))])
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(row)), pa.array(start), pa.array(length), binary, pa.array(size[row])],
        ["id", "start", "length", "tokens", "doc_tokens"],
    )


def _pack_shard(table: pa.Table, capacity: int) -> pa.Table:
    """Give each piece of a shard its sequence and offset, cutting pieces where that fills one."""
    tokens = [x.as_py() for x in table["tokens"]]
    start = table["start"].to_numpy()
    ids = table["id"].to_pylist()
    # A fixed order, whatever the order in which the rows arrive.
    order = sorted(range(len(tokens)), key=lambda i: (tokens[i], start[i], ids[i] is None, ids[i] or 0))
    waiting: dict[int, list[tuple[int, int]]] = {}
    for i in order:
        waiting.setdefault(len(tokens[i]) // 4, []).append((i, 0))
    placed = []
    for sequence, members in enumerate(fill_sequences(waiting, capacity)):
        offset = 0
        for i, skipped, length in members:
            placed.append((i, skipped, length, sequence, offset))
            offset += length
    rows, skipped, length, sequence, offset = (np.array(x, np.int64) for x in (zip(*placed) if placed else [[]] * 5))
    shard = table["shard"][0].as_py() if len(table) else 0
    return pa.table(
        {
            "id": table["id"].take(pa.array(rows)),
            "start": start[rows] + skipped,
            "length": length,
            "tokens": pa.array([tokens[i][4 * a : 4 * (a + n)] for i, a, n in zip(rows.tolist(), skipped.tolist(), length.tolist())], pa.binary()),
            "doc_tokens": table["doc_tokens"].take(pa.array(rows)),
            "sequence_id": (shard << 32) + sequence,
            "offset": offset,
        }
    )


def fill_sequences(waiting: dict[int, list[tuple[int, int]]], capacity: int) -> Iterator[list[tuple[int, int, int]]]:
    """Use up all waiting pieces, one sequence after the other.

    ``waiting`` lists, for each length, the pieces of that length as ``(number, skipped)``, where
    ``skipped`` counts the tokens cut off before. Sequences are lists of ``(number, skipped,
    length)``. When fewer tokens than ``capacity`` are left, the room becomes the greatest power
    of two that they fill.
    """
    left = sum(length * len(pieces) for length, pieces in waiting.items())
    while left:
        room = min(capacity, 1 << left.bit_length() - 1) if left < capacity else capacity
        chosen = closest_lengths({length: len(pieces) for length, pieces in waiting.items()}, room)
        times = min((len(waiting[length]) // count for length, count in chosen), default=1)
        slack = room - sum(length * count for length, count in chosen)
        for _ in range(1 if slack else times):
            members = [(*waiting[length].pop(), length) for length, count in chosen for _ in range(count)]
            for length, _ in chosen:
                if not waiting[length]:
                    del waiting[length]
            if slack:
                # Whatever is left is longer than the slack: else the search had taken it.
                length = max(waiting)
                number, skipped = waiting[length].pop()
                if not waiting[length]:
                    del waiting[length]
                members.append((number, skipped, slack))
                waiting.setdefault(length - slack, []).append((number, skipped + slack))
            left -= room
            yield members


def closest_lengths(counts: dict[int, int], room: int) -> list[tuple[int, int]]:
    """The multiset of lengths, as ``(length, count)``, whose sum comes closest to ``room`` from below.

    ``reached`` has bit s set if some choice among the lengths seen so far sums to s. Lengths
    are added from the longest down, in lots of 1, 2, 4, ... copies, until the room is met
    exactly. Going back over the lots tells how many copies make up the best sum.
    """
    reached, lots = 1, []
    within = (1 << room + 1) - 1
    for length in sorted(counts, reverse=True):
        copies, lot = min(counts[length], room // length), 1
        while copies > 0 and not reached >> room:
            lot = min(lot, copies)
            lots.append((length, lot, reached))
            reached |= reached << length * lot & within
            copies -= lot
            lot *= 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, lot, before in reversed(lots):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + lot
            total -= length * lot
    return list(chosen.items())
