"""Substring dedup: take out every word that lies in a passage found elsewhere too.

A passage is a window of consecutive words. Sorting all windows of a corpus would move many
times its text, so a count-min sketch goes first:

1. Each window is counted under its anchor, the eight-word run of least hash inside it.
   Equal windows have equal anchors at different places, so an anchor occurs at least as
   often as any of its windows, and only about one word in fourteen starts an anchor.
2. Each part of the corpus sketches its anchors in two rows of counters. The partial
   sketches are summed range by range. The sketch is as wide as the corpus has words, so
   its error stays the same at any size, and no machine holds it whole.
3. Windows whose anchor is estimated to occur twice are grouped exactly, by 64 hash bits
   within a bucket that further, independent bits choose. The others can't repeat.

Collisions in the sketch only send more windows to the exact step, and none is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.repeats import KEYS_SCHEMA, KeySet, deal, packed_rows, repeated_keys, text_bytes, unpack
from tablelens.llm.words import mix, split_words, text_slices, whole_windows, window_hashes

ANCHOR_WORDS = 8
#: Counters of the sketch that one task sums.
RANGE_CELLS = 1 << 22
#: Windows that one task groups exactly, if all of them were estimated to repeat.
BUCKET_WINDOWS = 4 << 20
BYTES_PER_WORD = 6
_ROW_SEEDS = np.array([0x243F6A8885A308D3, 0x13198A2E03707344], np.uint64)


def _sliding(best: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """Least or greatest of each ``size`` consecutive values."""
    count, length = len(values) - size + 1, 1
    if count <= 0:
        return values[:0]
    while 2 * length <= size:
        values, length = best(values[:-length], values[length:]), 2 * length
    return best(values[:count], values[size - length :][:count])


class _Sketch:
    """Where keys count in a count-min sketch of two rows with ``ranges`` ranges of cells each."""

    def __init__(self, total_bytes: int):
        self.ranges = total_bytes // BYTES_PER_WORD // RANGE_CELLS + 1

    def cells(self, keys: np.ndarray) -> list[np.ndarray]:
        width = np.uint64(self.ranges * RANGE_CELLS)
        return [mix(keys ^ seed) % width + np.uint64(row) * width for row, seed in enumerate(_ROW_SEEDS)]


def remove_repeated_passages(
    documents: DataFrame, window: int = 35, text: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """Remove each word covered by a ``window``-word passage that also starts anywhere else.

    Elsewhere includes the same text. Windows are judged on the texts as given, so every
    copy goes, the first one too. Returns all columns of ``documents``, with the words and
    the white space after them cut from ``text``, and ``n_words`` and ``n_removed`` (long),
    which replace input columns of these names. Texts without a repeated passage stay as
    they are, byte for byte; texts under ``window`` words always do. A null text stays null
    with no words. Repeated rows count as copies of each other. An empty table gives an
    empty result. ``window`` must be at least 8.
    """
    if window < ANCHOR_WORDS:
        raise ValueError(f"window must be at least {ANCHOR_WORDS} words")
    documents = documents.drop("n_words", "n_removed")
    names = documents.columns
    plain = documents.toDF(*(f"c{i}" for i in range(len(names))))
    text_at, id_name = f"c{names.index(text)}", f"c{names.index(id_column)}"
    plain = plain.withColumn(text_at, F.col(text_at).cast("string"))
    total = text_bytes(plain, text_at)
    sketch, buckets = _Sketch(total), total // BYTES_PER_WORD // BUCKET_WINDOWS + 1
    dealt = deal(plain, [id_name, text_at], total)
    span = window - ANCHOR_WORDS + 1

    def anchors(table: pa.Table) -> pa.Table:
        found = []
        for texts in _slices(table[text_at]):
            runs = window_hashes(split_words(texts).hashes, ANCHOR_WORDS)
            least = _sliding(np.minimum, runs, span)
            edge = np.zeros(span - 1, np.uint64)
            found.append(runs[_sliding(np.maximum, np.concatenate([edge, least, edge]), span) == runs] if len(least) else runs[:0])
        cells = np.concatenate(sketch.cells(np.concatenate(found))) if found else np.zeros(0, np.uint64)
        ranges, inside = np.divmod(cells, np.uint64(RANGE_CELLS))
        return packed_rows(table["part"][0].as_py(), ranges.astype(np.int64), inside.astype(np.uint32))

    def candidates(table: pa.Table, counted: pa.Table) -> pa.Table:
        if not len(table) or not len(counted):
            return packed_rows(0, np.zeros(0, np.int64), np.zeros(0, np.uint64))
        starts = counted["bucket"].to_numpy().astype(np.uint64) * np.uint64(RANGE_CELLS)
        full = KeySet(mix(np.concatenate([a + x for a, x in zip(starts, unpack(counted["keys"], np.uint32))])))
        homes, keys = [], []
        for texts in _slices(table[text_at]):
            words = split_words(texts)
            least = _sliding(np.minimum, window_hashes(words.hashes, ANCHOR_WORDS), span)
            at = whole_windows(words.first, window)
            change = np.flatnonzero(np.diff(least[at], prepend=np.uint64(0)) != 0)
            if not len(at):
                continue
            change = np.union1d(change, [0])
            hit = np.logical_and(*(full.holds(mix(x)) for x in sketch.cells(least[at][change])))
            at = at[np.repeat(hit, np.diff(change, append=len(at)))]
            keys.append(window_hashes(words.hashes, window)[at])
            homes.append((window_hashes(words.hashes, window, 1)[at] % np.uint64(buckets)).astype(np.int64))
        empty = np.zeros(0, np.uint64)
        return packed_rows(
            table["part"][0].as_py(), np.concatenate([empty.astype(np.int64), *homes]), np.concatenate([empty, *keys])
        )

    def cut(table: pa.Table, repeated: pa.Table) -> pa.Table:
        again = KeySet(np.concatenate([np.zeros(0, np.uint64), *unpack(repeated["keys"], np.uint64)]))
        texts, totals, removed = [], [], []
        for piece in _slices(table[text_at]):
            kept, n_words, n_removed = _cut_texts(piece, window, again)
            texts.append(kept)
            totals.append(n_words)
            removed.append(n_removed)
        table = table.drop_columns(["part"])
        if texts:
            table = table.set_column(table.column_names.index(text_at), text_at, pa.chunked_array(texts).cast(pa.string()))
        flat = lambda x: pa.array(np.concatenate([np.zeros(0, np.int64), *x]), pa.int64())
        return table.append_column("n_words", flat(totals)).append_column("n_removed", flat(removed))

    groups = dealt.groupBy("part")
    few = dealt.select("part", text_at)
    counted = repeated_keys(few.groupBy("part").applyInArrow(anchors, KEYS_SCHEMA), np.uint32)
    windows = few.groupBy("part").cogroup(counted.groupBy("part")).applyInArrow(candidates, KEYS_SCHEMA)
    repeated = repeated_keys(windows, np.uint64)
    schema = plain.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return groups.cogroup(repeated.groupBy("part")).applyInArrow(cut, schema).toDF(*names, "n_words", "n_removed")


def _slices(column: pa.ChunkedArray):
    for chunk in column.chunks:
        yield from text_slices(chunk)


def _cut_texts(texts: pa.Array, window: int, again: KeySet) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The texts without the words of repeated windows; words and removed words of each."""
    words = split_words(texts)
    n_words = np.diff(words.first)
    at = whole_windows(words.first, window)
    hit = at[again.holds(window_hashes(words.hashes, window)[at])]
    texts = texts.cast(pa.large_string())
    if not len(hit):
        return texts, n_words, np.zeros(len(texts), np.int64)
    depth = np.zeros(len(words.begin) + 1, np.int64)
    depth[hit] += 1
    depth[hit + window] -= 1
    gone = np.cumsum(depth)[:-1] > 0
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(size)])
    until = np.append(words.begin[1:], len(words.data) - 8)
    last = words.first[1:][n_words > 0] - 1
    until[last] = bounds[1:][n_words > 0]
    edges = np.zeros(len(words.data) - 7, np.int8)
    edges[words.begin[gone]] += 1
    np.subtract.at(edges, until[gone], 1)
    keep = np.cumsum(edges, dtype=np.int8)[:-1] == 0
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    offsets = kept_before[bounds].astype(np.int64)
    data = np.ascontiguousarray(words.data[:-8][keep])
    mask = None if not texts.null_count else pa.array(texts.is_valid()).buffers()[1]
    out = pa.Array.from_buffers(pa.large_string(), len(texts), [mask, pa.py_buffer(offsets), pa.py_buffer(data)])
    removed = np.add.reduceat(np.append(gone, False).astype(np.int64), np.minimum(words.first[:-1], len(gone)))
    return out, n_words, np.where(n_words > 0, removed, 0)
