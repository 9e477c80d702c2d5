"""N-gram Jaccard join: link texts that share most of their word n-grams.

Equal sets are taken together first; one text stands for each. The rest runs in five steps,
none of which can lose a link:

1. **Heads.** Each set gives the first few of its n-grams in hash order. Similar sets share an
   eighth of their members within these heads, so a set whose head is found hardly anywhere
   else ends here. Only the texts that are left are read again.
2. **Repeated n-grams.** An n-gram found in one set only is in no intersection. A set of
   which too few n-grams occur elsewhere links with nothing, and most texts end here.
2. **Pieces.** A long set is cut by hash into pieces of about a thousand n-grams. If two
   sets are similar, so is at least one pair of their pieces. Cost stays in proportion to
   length. Sizes are banded by powers of two, and a set that can match one of the next band
   is cut for that band too.
4. **Candidates.** Two similar pieces share an n-gram among the first few of each, in an
   order that starts with the n-grams found nowhere else. Pieces meet at these n-grams, with
   a 512-bit parity signature each. Differing bits bound the overlap from above, and pairs
   that pass connect candidate groups.
5. **Exact links.** Within a candidate group, sets of one size band meet in tiles of bounded
   size, pass the bit count again and are intersected as sorted arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.components import connected_components, spanning_links
from tablelens.llm.repeats import KEYS_SCHEMA, KeySet, deal, packed_rows, repeated_keys, text_bytes, unpack
from tablelens.llm.words import mix, split_words, text_slices, whole_windows, window_hashes
from tablelens.sources.checkpoint import reuse

#: Least and greatest size of the pieces that long sets are cut to, as powers of two.
PIECE_BITS = 10
SIGNATURE_WORDS = 8
#: N-grams that one bucket counts, and that one tile of exact comparison holds of a group.
BUCKET_KEYS = 8 << 20
TILE_KEYS = 4 << 20
BYTES_PER_WORD = 6
#: Text bytes for each task that compares pieces or sets.
GROUP_BYTES = 4 << 20
#: Larger groups of pieces at one n-gram are searched item by item.
SMALL_GROUP = 12

#: Ids of texts to read again that are sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 1 << 20

_SETS = "id long, n long, mark_a long, mark_b long, head binary"


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of each text's distinct ``size``-word runs in order, and where each set begins.

    Letters A to Z are folded. A text with fewer words has its whole sequence as one run.
    """
    for piece in text_slices(texts):
        words = split_words(piece, lower=True)
        at = whole_windows(words.first, size)
        owner = np.searchsorted(words.first, at, "right") - 1
        hashes = window_hashes(words.hashes, size)[at]
        for short in range(1, size):
            few = np.flatnonzero(np.diff(words.first) == short)
            if len(few):
                owner = np.append(owner, few)
                hashes = np.append(hashes, window_hashes(words.hashes, short, short)[words.first[few]])
        order = np.argsort(hashes)
        order = order[np.argsort(owner[order].astype(np.uint16 if len(piece) < 1 << 16 else np.int64), kind="stable")]
        owner, hashes = owner[order], hashes[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        yield hashes[new], np.searchsorted(owner[new], np.arange(len(piece) + 1))


def similar_text_groups(
    documents: DataFrame, size: int = 5, percent: int = 80, text: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """Group texts whose sets of ``size``-word runs have a Jaccard similarity of ``percent`` / 100 or more.

    Returns a row for each row of ``documents``: the id, ``n_shingles`` (size of its set) and
    ``component_id`` (smallest id that links reach from it, itself included). Texts that are
    null or have no word have an empty set and link with nothing. Rows with a null id take
    no part and get a null component. Rows that share an id count as one node. Needs a
    long id; other columns are not read.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100")
    plain = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    sets = reuse(plain.mapInArrow(lambda batches: _marks(batches, size, percent), _SETS))
    grouped = sets.where("n > 0 and id is not null").groupBy("mark_a", "mark_b", "n")
    alike = grouped.agg(F.min("id").alias("first"))
    total = text_bytes(plain, "text")
    likely = reuse(_with_shared_heads(grouped.agg(F.min("id").alias("id"), F.first("head").alias("head")), total, percent))
    again = F.broadcast(likely) if likely.count() <= BROADCAST_IDS else likely
    survivors = reuse(_with_partners(plain.join(again, "id", "left_semi"), likely, total, size, percent))
    groups = total // GROUP_BYTES + 1
    tokens = survivors.mapInArrow(lambda batches: _first_tokens(batches, percent, groups), _TOKENS)
    rough = connected_components(
        tokens.groupBy("bucket").applyInArrow(lambda table: _candidate_links(table, percent), "a long, b long")
    )
    exact = connected_components(_exact_links(survivors, reuse(rough), percent, groups))
    named = sets.join(alike.withColumnRenamed("n", "m"), ["mark_a", "mark_b"], "left")
    named = named.select("id", "n", F.when(F.col("n") > 0, F.col("first")).otherwise(F.col("id")).alias("first"))
    named = named.join(exact.withColumnRenamed("id", "first"), "first", "left")
    group = F.when(F.col("id").isNotNull(), F.coalesce("component", "first")).alias("component_id")
    return named.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), group)


def _least_match(n: np.ndarray, percent: int) -> np.ndarray:
    """Size of the smallest set that a set of ``n`` can match; also the least overlap with any."""
    return -(-percent * n // 100)


def _marks(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Size, 128-bit fingerprint and head of each text's set.

    Of the o members that two similar sets share, the i-th in hash order has at most n - o others
    of a set before it. So the first n - least overlap + n // 8 + 1 members of both sets have the
    first n // 8 + 1 common ones, where n is the smaller of the two sizes.
    """
    for batch in batches:
        n, marks, heads = [], ([], []), []
        for hashes, first in shingle_sets(batch["text"], size):
            own = np.diff(first)
            n.append(own)
            length = np.minimum(own - _least_match(own, percent) + own // 8 + 1, own)
            bounds = np.concatenate([[0], np.cumsum(length)])
            members = hashes[np.repeat(first[:-1] - bounds[:-1], length) + np.arange(bounds[-1])]
            heads.append(pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer((8 * bounds).astype(np.int32)), pa.py_buffer(members)]))
            for seed, out in enumerate(marks, 1):
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(seed)), dtype=np.uint64)])
                out.append(np.diff(sums[first]).view(np.int64))
        if n:
            numbers = [pa.array(np.concatenate(x), pa.int64()) for x in (n, *marks)]
            yield pa.record_batch([batch["id"], *numbers, pa.concat_arrays(heads)], ["id", "n", "mark_a", "mark_b", "head"])


def _place(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each n-gram, and the key that it has there."""
    return (mix(hashes) % np.uint64(buckets)).astype(np.int64), (hashes >> np.uint64(32)).astype(np.uint32)


def _placed(bucket: np.ndarray, key: np.ndarray) -> np.ndarray:
    """One number for a bucket and key."""
    return mix((bucket.astype(np.uint64) << np.uint64(32)) | key)


def _key_set(marks: pa.Table) -> KeySet:
    """The keys that packed rows list."""
    known = [_placed(np.full(len(keys), bucket), keys) for bucket, keys in zip(marks["bucket"].to_numpy(), unpack(marks["keys"], np.uint32))]
    return KeySet(np.concatenate([np.zeros(0, np.uint64), *known]))


def _with_shared_heads(sets: DataFrame, total: int, percent: int) -> DataFrame:
    """Ids of the sets of which enough head members are in the heads of others."""
    buckets = total // BYTES_PER_WORD // BUCKET_KEYS + 1
    dealt = deal(sets.select("id", "n", "head"), "id", total).groupBy("part")

    def keys(table: pa.Table) -> pa.Table:
        heads = np.concatenate([np.zeros(0, np.uint64), *unpack(table["head"], np.uint64)])
        return packed_rows(table["part"][0].as_py(), *_place(heads, buckets))

    def keep(table: pa.Table, marks: pa.Table) -> pa.Table:
        again, heads = _key_set(marks), list(unpack(table["head"], np.uint64))
        bounds = np.cumsum([0, *map(len, heads)])
        hits = again.holds(_placed(*_place(np.concatenate([np.zeros(0, np.uint64), *heads]), buckets)))
        count = np.diff(np.concatenate([[0], np.cumsum(hits)])[bounds])
        likely = count > _least_match(table["n"].to_numpy(), percent) // 8
        return table.select(["id"]).filter(pa.array(likely))

    counted = repeated_keys(dealt.applyInArrow(keys, KEYS_SCHEMA), np.uint32)
    return dealt.cogroup(counted.groupBy("part")).applyInArrow(keep, "id long").distinct()


def _with_partners(plain: DataFrame, likely: DataFrame, total: int, size: int, percent: int) -> DataFrame:
    """Those texts of the ``likely`` ids of which enough n-grams occur in others of them.

    Returns id, n, the sorted set and a flag for each member that tells whether it repeats.
    """
    buckets = total // BYTES_PER_WORD // BUCKET_KEYS + 1
    chosen = deal(likely, "id", total)
    dealt = deal(plain, "id", total).where("id is not null").groupBy("part")

    def sets_of(table: pa.Table, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The chosen texts' sets; of rows that share an id each distinct one."""
        table = table.filter(pa.array(np.isin(table["id"].to_numpy(), ids)))
        names, at = table["id"].to_numpy(), 0
        for chunk in table["text"].chunks:
            for hashes, first in shingle_sets(chunk, size):
                for a, b in zip(first, first[1:]):
                    if b > a:
                        yield names[at], hashes[a:b]
                    at += 1

    def keys(table: pa.Table, ids: pa.Table) -> pa.Table:
        found = [hashes for _, hashes in sets_of(table, ids["id"].to_numpy())]
        part = table["part"][0].as_py() if len(table) else 0
        return packed_rows(part, *_place(np.concatenate([np.zeros(0, np.uint64), *found]), buckets))

    def keep(table: pa.Table, marks: pa.Table) -> pa.Table:
        chosen_ids = np.concatenate([np.zeros(0, np.int64), *unpack(marks["keys"].filter(pc.equal(marks["bucket"], -1)), np.int64)])
        again = _key_set(marks.filter(pc.not_equal(marks["bucket"], -1)))
        out: dict[str, list] = {"id": [], "n": [], "hashes": [], "repeats": []}
        for name, hashes in sets_of(table, chosen_ids):
            repeats = again.holds(_placed(*_place(hashes, buckets)))
            if 100 * repeats.sum() >= percent * len(hashes):
                for column, value in zip(out.values(), (name, len(hashes), hashes.tobytes(), np.packbits(repeats).tobytes())):
                    column.append(value)
        return pa.table(out, pa.schema([("id", pa.int64()), ("n", pa.int64()), ("hashes", pa.binary()), ("repeats", pa.binary())]))

    def pack_ids(table: pa.Table) -> pa.Table:
        ids = np.unique(table["id"].to_numpy())
        return packed_rows(table["part"][0].as_py(), np.full(len(ids), -1), ids.view(np.uint64))

    chosen = chosen.groupBy("part")
    counted = repeated_keys(dealt.cogroup(chosen).applyInArrow(keys, KEYS_SCHEMA), np.uint32)
    marks = counted.unionAll(chosen.applyInArrow(pack_ids, KEYS_SCHEMA))
    return dealt.cogroup(marks.groupBy("part")).applyInArrow(keep, "id long, n long, hashes binary, repeats binary")


def _bands(n: int, percent: int) -> set[int]:
    """Bands, by powers of two, in which a set of ``n`` meets all sets that it can match."""
    return {n.bit_length(), (100 * n // percent).bit_length()}


_TOKENS = "bucket long, token long, id long, n long, piece int, bits binary"


def _first_tokens(batches: Iterator[pa.RecordBatch], percent: int, groups: int) -> Iterator[pa.RecordBatch]:
    """The n-grams at which each piece of each set meets others, with the piece's signature."""
    for batch in batches:
        rows: list[tuple] = []
        for name, n, hashes, repeats in zip(*(batch[x].to_pylist() for x in ("id", "n", "hashes", "repeats"))):
            hashes = np.frombuffer(hashes, np.uint64)
            repeats = np.unpackbits(np.frombuffer(repeats, np.uint8), count=n).astype(bool)
            for level in {max(x - PIECE_BITS, 0) for x in _bands(n, percent)}:
                piece = hashes >> np.uint64(64 - level) if level else np.zeros(n, np.uint64)
                cuts = np.searchsorted(piece, np.arange((1 << level) + 1, dtype=np.uint64))
                for a, b in zip(cuts, cuts[1:]):
                    size, own = int(b - a), hashes[a:b]
                    common = own[repeats[a:b]]
                    meet = len(common) - -(-percent * size // 100) + 1
                    if size and meet > 0:
                        first = mix(np.sort(mix(common))[:meet] + np.uint64(level)).view(np.int64)
                        rows.append((first, name, n, size, _signature(own, SIGNATURE_WORDS).tobytes()))
        for k in range(0, len(rows), 2000):
            some = rows[k : k + 2000]
            times = [len(x[0]) for x in some]
            token = np.concatenate([x[0] for x in some])
            spread = lambda i, kind: pa.array([x[i] for x in some], kind).take(pa.array(np.repeat(np.arange(len(some)), times)))
            yield pa.record_batch(
                [pa.array((token.view(np.uint64) % np.uint64(groups)).astype(np.int64)), pa.array(token), spread(1, pa.int64()), spread(2, pa.int64()), spread(3, pa.int32()), spread(4, pa.binary())],
                ["bucket", "token", "id", "n", "piece", "bits"],
            )


def _signature(hashes: np.ndarray, words: int) -> np.ndarray:
    """Parity of the number of members at each of 64 * ``words`` hashed bits."""
    odd = np.bincount((mix(hashes) % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _may_match(n: np.ndarray, m: np.ndarray, differ: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of sizes n and m can be similar: each differing bit takes a member from the overlap."""
    return (100 + percent) * (n + m - differ) >= 2 * percent * (n + m)


def _candidate_links(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect the pieces at each n-gram whose sizes and signatures allow a match."""
    token, name, n, size = (table[x].to_numpy() for x in ("token", "id", "n", "piece"))
    order = np.lexsort((name, token))
    token, name, n, size = token[order], name[order], n[order], size[order].astype(np.int64)
    bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(-1, SIGNATURE_WORDS)[order]

    def near(i, j):
        differ = np.bitwise_count(bits[i] ^ bits[j]).sum(-1, dtype=np.int64)
        fits = 100 * np.minimum(n[i], n[j]) >= percent * np.maximum(n[i], n[j])
        return fits & _may_match(size[i], size[j], differ, percent)

    cuts = np.flatnonzero(np.diff(token, prepend=token[0] - 1 if len(token) else 0, append=0) != 0) if len(token) else np.zeros(0, int)
    cuts = np.unique(np.append(cuts[cuts < len(token)], len(token)))
    count = np.diff(cuts)
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    left = np.repeat(np.where(count <= SMALL_GROUP, cuts[1:], 0), count)
    for step in range(1, SMALL_GROUP):
        i = np.flatnonzero(np.arange(len(token)) + step < left)
        i = i[near(i, i + step)]
        a.append(name[i])
        b.append(name[i + step])
    for start, many in zip(cuts[:-1][count > SMALL_GROUP], count[count > SMALL_GROUP]):
        for item, found in spanning_links(many, lambda i, others, start=start: near(start + i, start + others)):
            a.append(np.full(len(found), name[start + item]))
            b.append(name[start + found])
    pairs = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1)
    return pa.table({"a": pairs[0], "b": pairs[1]})


def _exact_links(survivors: DataFrame, rough: DataFrame, percent: int, groups: int) -> DataFrame:
    """Exact links within candidate groups, enough of them to connect what all links connect.

    A group beyond TILE_KEYS is salted, and every two salts meet in a tile of their own.
    """
    members = survivors.drop("repeats").join(rough, "id")
    salts = (F.col("keys") / F.lit(TILE_KEYS)).cast("int") + 1
    sizes = rough.join(survivors.select("id", "n"), "id").groupBy("component").agg(F.sum("n").alias("keys"))
    members = members.join(sizes.select("component", salts.alias("salts")), "component")
    length = lambda n: F.length(F.bin(n))
    bands = F.array_distinct(F.array(length(F.col("n")), length(F.floor(F.col("n") * 100 / percent).cast("long"))))
    own = F.pmod(F.xxhash64("id"), F.col("salts"))
    tiles = F.transform(F.sequence(F.lit(0).cast("long"), F.col("salts").cast("long") - 1), lambda x: F.struct(F.least(x, own).alias("s"), F.greatest(x, own).alias("t")))
    members = members.withColumn("band", F.explode(bands)).withColumn("tile", F.explode(tiles))
    members = members.select("id", "hashes", F.xxhash64("component", "band", "tile").alias("tile"))
    dealt = members.withColumn("bucket", F.pmod("tile", F.lit(groups)))
    return dealt.groupBy("bucket").applyInArrow(lambda table: _tile_links(table, percent), "a long, b long")


def _tile_links(table: pa.Table, percent: int) -> pa.Table:
    """Links of each tile, by size, bit count and then intersection of the sorted sets."""
    table = table.sort_by([("tile", "ascending"), ("id", "ascending")])
    tile, name, sets = table["tile"].to_numpy(), table["id"].to_numpy(), list(unpack(table["hashes"], np.uint64))
    n = np.array([len(x) for x in sets], np.int64)
    cuts = np.unique(np.append(np.flatnonzero(np.append(True, tile[1:] != tile[:-1])), len(tile))) if len(tile) else [0]
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start, end in zip(cuts, cuts[1:]):
        if end - start < 2:
            continue
        words = max(1 << int(n[start:end].max() // 128).bit_length(), 1)
        bits = np.stack([_signature(sets[i], words) for i in range(start, end)])

        def linked(i: int, others: np.ndarray) -> np.ndarray:
            differ = np.bitwise_count(bits[i] ^ bits[others]).sum(-1, dtype=np.int64)
            size, sizes = n[start + i], n[start + others]
            out = _may_match(size, sizes, differ, percent)
            at = np.flatnonzero(out)
            if len(at):
                flat = np.concatenate([sets[start + k] for k in others[at]])
                found = np.minimum(np.searchsorted(sets[start + i], flat), size - 1)
                both = np.add.reduceat((sets[start + i][found] == flat).astype(np.int64), np.cumsum(sizes[at]) - sizes[at])
                out[at] = 100 * both >= percent * (size + sizes[at] - both)
            return out

        for item, found in spanning_links(end - start, linked):
            a.append(np.full(len(found), name[start + item]))
            b.append(name[start + found])
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})
