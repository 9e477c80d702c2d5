"""Find how the wording of sources differs within each language, and which terms set them apart.

A group is all texts of one language and source. It gives each term of the language a share of
its words, smoothed so that no share is zero, and the distance of two shares p and q is
``(p - q)^2 / (p + q)``. Shares are integers, in billionths, so results do not depend on the
order of additions.

Most terms occur in few groups. So the groups' counts are kept as arrays of the terms that do
occur, and two groups are compared by merging their arrays: terms of both, terms of one, and
all remaining terms of the language at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.llm.words import text_slices
from tablelens.sources.checkpoint import reuse

#: Counts, over all groups of a language, that one task compares.
BUCKET_COUNTS = 1 << 20
#: Groups of one language on each side of a task.
TILE_GROUPS = 32

UNIT = 10**9
_COUNTED = "lang string, source string, term string, count long, documents long"
_TERM_BYTE = np.arange(256) >= 128
_TERM_BYTE[[*range(65, 91), *range(97, 123)]] = True


def source_divergence(documents: DataFrame, least_documents: int = 10, terms_listed: int = 10) -> DataFrame:
    """Compare the sources of each language by the terms of their texts.

    Terms are runs of ASCII letters and non-ASCII characters, with A to Z in lower case. A
    language keeps those found in at least ``least_documents`` of its rows (repeated rows count
    as often as they occur). Null text, lang and source count as empty strings. A group of
    languages ``lang`` and ``source`` takes part even if it has no terms.

    Returns ``(lang, source, part, item, value, rank)``. Part ``pair`` has a row for every other
    source of the language with the summed distance to it over all kept terms (0 if there are
    none); part ``term`` has the ``terms_listed`` terms of most distance among those that the
    group uses more than its language does. Ranks start at 1; ties go to the smaller item in
    UTF-8 order. An empty table gives no rows.
    """
    named = documents.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("text", "lang", "source")])
    counts = named.mapInArrow(_count_terms, _COUNTED).groupBy("lang", "source", "term").agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents")
    )
    term = Window.partitionBy("lang", "term")
    counts = counts.withColumns({"lang_count": F.sum("count").over(term), "lang_documents": F.sum("documents").over(term)})
    counts = reuse(counts.where(F.col("lang_documents") >= least_documents).drop("documents", "lang_documents"))

    own = counts.groupBy("lang", "source").agg(F.sum("count").alias("group_total"))
    whole = counts.groupBy("lang", "term").agg(F.first("lang_count").alias("n")).groupBy("lang").agg(
        F.sum("n").alias("lang_total"), F.count("*").alias("terms")
    )
    groups = named.select("lang", "source").distinct().join(own, ["lang", "source"], "left").join(whole, "lang", "left")
    groups = reuse(groups.fillna(0, ["group_total", "lang_total", "terms"]))

    shared = _share_column(F.col("count"), F.col("group_total"), F.col("terms"))
    usual = _share_column(F.col("lang_count"), F.col("lang_total"), F.col("terms"))
    terms = counts.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), shared.alias("p"), usual.alias("q"))
    terms = terms.where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", _distance_column(F.col("p"), F.col("q")).alias("value"))
    ranks = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = terms.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= terms_listed)
    return _pair_distances(counts, groups).withColumn("rank", F.row_number().over(ranks)).unionByName(ranked)


def _share_column(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(UNIT * (count + 2) / (total + 2 * terms))``, in two steps that keep within 64 bits."""
    whole = total + 2 * terms
    first = (count + 2) * 10**6
    return 1 + F.call_function("div", first, whole) * 1000 + F.call_function("div", first % whole * 1000, whole)


def _distance_column(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _shares(count: np.ndarray | int, total: int, terms: int) -> np.ndarray | int:
    """As :func:`_share_column`."""
    whole = max(total + 2 * terms, 1)
    first = (count + 2) * 10**6
    return 1 + first // whole * 1000 + first % whole * 1000 // whole


def _distances(p: np.ndarray | int, q: np.ndarray | int) -> np.ndarray | int:
    return (p - q) * (p - q) // (p + q)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and rows that have it, for each lang and source of a run of rows."""
    for batch in batches:
        at = 0
        for texts in text_slices(batch["text"]):
            lang, source = (batch[name].slice(at, len(texts)).dictionary_encode() for name in ("lang", "source"))
            at += len(texts)
            row, terms = split_terms(texts)
            terms = terms.dictionary_encode()
            size = max(len(terms.dictionary), 1)
            pairs, count = np.unique(row * size + terms.indices.to_numpy(), return_counts=True)
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            keys, cell = np.unique(group[pairs // size] * size + pairs % size, return_inverse=True)
            group = keys // size
            columns = [
                lang.dictionary.take(pa.array(group // max(len(source.dictionary), 1))),
                source.dictionary.take(pa.array(group % max(len(source.dictionary), 1))),
                terms.dictionary.take(pa.array(keys % size)).cast(pa.string()),
                pa.array(np.bincount(cell, count, len(keys)).astype(np.int64)),
                pa.array(np.bincount(cell, minlength=len(keys))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "documents"])


def split_terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All terms of some texts in order, and the number of the text that each is from."""
    # A blank after each text ends its last term.
    texts = pc.binary_join_element_wise(texts, " ", "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    inside = _TERM_BYTE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    begin, end = edges[::2], edges[1::2]
    kept = data[inside]
    kept = kept + 32 * ((kept >= 65) & (kept <= 90)).astype(np.uint8)
    offsets = np.concatenate([[0], np.cumsum(end - begin)])
    terms = pa.Array.from_buffers(pa.large_string(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
    return np.searchsorted(bounds - bounds[0], begin, "right") - 1, terms


def _pair_distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed distance of every two sources of a language, a row for each of the two."""
    # Terms are dealt over buckets, and numbered within each, so that no task holds a whole language.
    buckets = counts.count() // BUCKET_COUNTS + 1
    dealt = counts.withColumn("bucket", F.pmod(F.xxhash64("term"), F.lit(buckets)))
    number = F.dense_rank().over(Window.partitionBy("lang", "bucket").orderBy("term"))
    listed = dealt.withColumn("entry", F.struct(number.alias("id"), "count"))
    arrays = listed.groupBy("lang", "bucket", "source").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    arrays = arrays.select("lang", "bucket", "source", F.col("entries.id").alias("ids"), F.col("entries.count").alias("counts"))

    # Every group has a row in every bucket, if need be with empty arrays.
    places = groups.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    arrays = places.join(arrays, ["lang", "source", "bucket"], "left").withColumns(
        {"ids": F.coalesce("ids", F.array().cast("array<int>")), "counts": F.coalesce("counts", F.array().cast("array<long>"))}
    )

    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    tiles = most // TILE_GROUPS + 1
    arrays = arrays.withColumn("tile", F.pmod(F.xxhash64("source"), F.lit(tiles)))
    keys = ["lang", "bucket", "low", "high"]
    low = arrays.withColumnRenamed("tile", "low").withColumn("high", F.explode(F.sequence("low", F.lit(tiles - 1))))
    # New columns for the other side, as Spark cannot tell those of a table from its own.
    high = arrays.select(*[F.col(name).alias("high" if name == "tile" else name) for name in arrays.columns])
    high = high.withColumn("low", F.explode(F.sequence(F.lit(0), "high")))
    schema = "lang string, a string, b string, value long, found long, terms long, unseen long"
    priced = low.groupBy(*keys).cogroup(high.groupBy(*keys)).applyInArrow(_merge_tiles, schema)
    rest = (F.first("terms") - F.sum("found")) * F.first("unseen")
    priced = priced.groupBy("lang", "a", "b").agg((F.sum("value") + rest).alias("value"))
    ways = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))
    both = priced.select("lang", F.explode(ways).alias("way"), "value")
    return both.select("lang", "way.source", F.lit("pair").alias("part"), "way.item", "value")


def _merge_tiles(low: pa.Table, high: pa.Table) -> pa.Table:
    """Price the terms found in either group, for every two groups of two tiles."""
    left, right = _groups(low), _groups(high)
    one_tile = low.num_rows > 0 and high.num_rows > 0 and low["low"][0] == high["high"][0]
    out = {name: [] for name in ("lang", "a", "b", "value", "found", "terms", "unseen")}
    for a in left:
        for b in right:
            if one_tile and a["source"] >= b["source"]:
                continue
            value, found = merge_distance(a, b)
            unseen = _distances(*[_shares(0, x["group_total"], x["terms"]) for x in (a, b)])
            for column, x in zip(out.values(), (a["lang"], a["source"], b["source"], value, found, a["terms"], unseen)):
                column.append(x)
    return pa.table([pa.array(x, pa.string() if name in ("lang", "a", "b") else pa.int64()) for name, x in out.items()], list(out))


def _groups(table: pa.Table) -> list[dict]:
    """The rows of a tile, with their lists as numpy arrays."""
    rows = table.drop_columns(["ids", "counts"]).to_pylist()
    for name in ("ids", "counts"):
        for row, values in zip(rows, table[name]):
            row[name] = np.asarray(values.values)
    return rows


def merge_distance(a: dict, b: dict) -> tuple[int, int]:
    """Summed distance over the terms that occur in either group, and their number.

    Every term is first priced as if the other group lacked it; those of both are then corrected.
    """
    p, q = (_shares(x["counts"], x["group_total"], x["terms"]) for x in (a, b))
    no_p, no_q = (_shares(0, x["group_total"], x["terms"]) for x in (a, b))
    alone_p, alone_q = _distances(p, no_q), _distances(no_p, q)
    i, j = common_positions(a["ids"], b["ids"])
    both = _distances(p[i], q[j]) - alone_p[i] - alone_q[j]
    return int(alone_p.sum() + alone_q.sum() + both.sum()), len(p) + len(q) - len(i)


def common_positions(a: np.ndarray, b: np.ndarray, run: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Positions in two sorted arrays of the values that both hold.

    The shorter array is taken in runs. For each, steps of doubling length through the longer
    one find where the run's values end, and only that stretch is searched.
    """
    if len(a) > len(b):
        j, i = common_positions(b, a, run)
        return i, j
    found_a, found_b, at = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for start in range(0, len(a), run):
        part = a[start : start + run]
        step = run
        while at + step < len(b) and b[at + step] < part[-1]:
            step *= 2
        stretch = b[at : at + step + 1]
        if not len(stretch):
            break
        place = np.searchsorted(stretch, part)
        hit = np.flatnonzero(stretch[np.minimum(place, len(stretch) - 1)] == part)
        found_a.append(start + hit)
        found_b.append(at + place[hit])
        at += int(place[-1])
    return np.concatenate(found_a), np.concatenate(found_b)
