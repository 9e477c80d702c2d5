"""Embedding search and near-duplicates: exact top-k by blocks, and an inverted multi-index."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.llm.components import connected_components, spanning_links
from tablelens.llm.sampling import bounded_sample
from tablelens.sources.checkpoint import reuse

#: Rows of a block that is scored or skipped as a whole, of a shard of blocks, queries that meet a
#: shard in one task, and those whose bounds it holds at once.
BLOCK_ROWS, SHARD_ROWS, QUERY_ROWS, BOUND_ROWS = 64, 16_384, 65_536, 4096
SCALE = 1024
#: Vectors for fitting codebooks, least and most codewords of each half, and the share of near pairs to find.
SAMPLE_ROWS, CODEWORDS, MOST_CODEWORDS, RECALL = 4000, 16, 400, 0.98
#: Vectors that an average cell of the grid holds, and vectors on each side of one comparison.
CELL_ROWS, TILE_ROWS = 4000, 8000


def usable(vector: Column) -> Column:
    """Whether a vector has components, and all of them finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    size = pc.list_value_length(column).to_numpy().astype(np.int64)
    flat = np.asarray(pc.list_flatten(column), np.float64)
    out = np.zeros((len(size), int(size.max(initial=0))))
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)] = flat
    return out


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, vector: str = "embedding", id_column: str = "vec_id") -> DataFrame:
    """The ``k`` other vectors with the greatest integer inner product, for each query row.

    Components become floor(1024 * x). Ties go to the smaller id. Returns ``query_id``, ``rank``
    (from 1), the id and ``score``. Vectors that are null, empty or hold a null or non-finite
    component take no part, nor do rows with a null id. Repeated rows count once. Rows that share
    the query's id are not candidates; other vectors of one id each count. If several vectors have
    a query's id, the least of them asks. Shorter vectors are padded with 0.

    Rows are dealt into shards; in each, similar rows stand together in blocks. A block's
    bound for a query adds up the most that each component can contribute. Blocks are scored
    from the highest bound down until the next bound is under the query's k-th score. Every
    shard gives k rows a query at most, of which the best are kept.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(usable(F.col("v")) & F.col("id").isNotNull())
    count, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, groups = count // SHARD_ROWS + 1, asked // QUERY_ROWS + 1
    number = lambda many: F.sequence(F.lit(0), F.lit(many - 1))
    home = lambda many: F.pmod(F.xxhash64("id"), F.lit(many)).cast("int")
    stored = rows.select("id", "v", home(shards).alias("shard"), F.explode(number(groups)).alias("group"))
    asking = rows.where("asks").groupBy("id").agg(F.min("v").alias("v")).select("id", "v", F.explode(number(shards)).alias("shard"), home(groups).alias("group"))
    found = stored.groupBy("shard", "group").cogroup(asking.groupBy("shard", "group")).applyInArrow(
        lambda table, queries: _best_of_shard(table, queries, k), "query_id long, id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _without_repeats(ids: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id's different vectors; ``ids`` are sorted."""
    same = np.append(False, ids[1:] == ids[:-1])
    if same.any():
        shared = same | np.append(same[1:], False)
        _, first = np.unique(np.column_stack([np.cumsum(~same)[shared], x[shared]]), axis=0, return_index=True)
        kept = np.sort(np.append(np.flatnonzero(~shared), np.flatnonzero(shared)[first]))
        return ids[kept], x[kept]
    return ids, x


def _best_of_shard(table: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    out: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 3]
    if len(table) and len(queries):
        table = table.sort_by("id")
        ids, x = _without_repeats(table["id"].to_numpy(), np.floor(_matrix(table["v"]) * SCALE))
        asks = np.floor(_matrix(queries["v"]) * SCALE)
        width = max(x.shape[1], asks.shape[1])
        x, asks = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (x, asks))
        pivots = x[:: max(len(x) // 64, 1)]
        near = (x @ pivots.T - (pivots**2).sum(1) / 2).argmax(1)
        order = np.argsort(near, kind="stable")
        ids, x = ids[order], x[order]
        cuts = np.arange(0, len(x), BLOCK_ROWS)
        high, low = np.maximum.reduceat(x, cuts), np.minimum.reduceat(x, cuts)
        bounds = (
            bound
            for some in np.split(asks, range(BOUND_ROWS, len(asks), BOUND_ROWS))
            for bound in np.maximum(some, 0) @ high.T + np.minimum(some, 0) @ low.T
        )
        for name, ask, bound in zip(queries["id"].to_pylist(), asks, bounds):
            scores, names, least = np.zeros(0), np.zeros(0, np.int64), -np.inf
            ranked, step = np.argsort(-bound), 4
            at = 0
            while at < len(ranked) and bound[ranked[at]] >= least:
                blocks = ranked[at : at + step]
                blocks = blocks[bound[blocks] >= least]
                rows = (blocks[:, None] * BLOCK_ROWS + np.arange(BLOCK_ROWS)).ravel()
                rows = rows[rows < len(x)]
                rows = rows[ids[rows] != name]
                scores, names = np.append(scores, x[rows] @ ask), np.append(names, ids[rows])
                best = np.lexsort((names, -scores))[:k]
                scores, names = scores[best], names[best]
                least = scores[-1] if len(scores) == k else -np.inf
                at, step = at + step, 2 * step
            out.append((np.full(len(names), name), names, scores.astype(np.int64)))
    return pa.table([np.concatenate(x) for x in zip(*out)], ["query_id", "id", "score"])


def _means(x: np.ndarray, count: int, turns: int = 12) -> np.ndarray:
    """Codebook of ``count`` words at most, by k-means."""
    centres = np.unique(x[np.random.default_rng(7).permutation(len(x))[:count]], axis=0)
    for _ in range(turns):
        near = _distances(x, centres).argmin(1)
        used = np.unique(near)
        centres = np.stack([x[near == c].mean(0) for c in used])
    return centres


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(1)[:, None] - 2 * x @ centres.T + (centres**2).sum(1), 0)


def nearest_cells(left: np.ndarray, right: np.ndarray, count: int) -> Iterator[int]:
    """Cells of the product grid by growing sum of the distances to their two codewords.

    Multi-sequence traversal: a cell follows once both its neighbours nearer by one are out.
    """
    a, b = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    heap, seen = [(left[a[0]] + right[b[0]], 0, 0)], {(0, 0)}
    for _ in range(min(count, len(a) * len(b))):
        _, i, j = heappop(heap)
        yield int(a[i]) * len(b) + int(b[j])
        for p, q in ((i + 1, j), (i, j + 1)):
            if p < len(a) and q < len(b) and (p, q) not in seen:
                seen.add((p, q))
                heappush(heap, (left[a[p]] + right[b[q]], p, q))


def _fit_index(sample: np.ndarray, least: float, codewords: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Codebooks of both halves, and how many cells to visit to find RECALL of near pairs.

    The pairs are the sample's own and, so that rare ones count as well, each sampled vector
    with one moved to the limit of similarity in a random direction.
    """
    half = sample.shape[1] // 2
    books = _means(sample[:, :half], codewords), _means(sample[:, half:], codewords)
    some = sample[:500]
    noise = np.random.default_rng(8).normal(size=some.shape)
    noise -= (noise * some).sum(1, keepdims=True) * some
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    moved = least * some + np.sqrt(1 - least**2) * noise
    homes = _distances(moved[:, :half], books[0]).argmin(1) * len(books[1]) + _distances(moved[:, half:], books[1]).argmin(1)
    sides = _distances(some[:, :half], books[0]), _distances(some[:, half:], books[1])
    cells = len(books[0]) * len(books[1])
    places = sorted(next(n for n, cell in enumerate(nearest_cells(a, b, cells), 1) if cell == home) for a, b, home in zip(*sides, homes))
    return *books, places[min(int(RECALL * len(places)), len(places) - 1)]


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95, vector: str = "embedding", id_column: str = "vec_id") -> DataFrame:
    """Link vectors with a cosine of ``least`` or more, found through an inverted multi-index.

    Equal vectors are taken together first; one stands for each. Two codebooks, one for each
    half of a vector, span a grid of cells that grows with the table. Each vector lives in one
    cell and visits the nearest cells, as many as a bounded sample needs for RECALL of the
    pairs at the very limit; closer pairs are found more often. All pairs that meet are checked
    in double precision. A cell with many vectors is salted: each part of its own vectors meets
    each part of its visitors in a tile of bounded size.

    Returns the id, ``n_links``, ``component_id`` (smallest id that links reach) and ``kept``
    (whether that is the row's own). Vectors that are null, zero, or hold null or non-finite
    components have no links. Rows with a null id take no part and have a null component. A
    repeated row counts once; rows that share an id but not a vector share their links.
    """
    plain = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    takes_part = usable(F.col("v")) & F.col("id").isNotNull() & F.exists("v", lambda x: x != 0)
    marks = [F.when(takes_part, F.xxhash64(F.lit(seed), "v")).alias(f"mark_{seed}") for seed in (1, 2)]
    rows = plain.select("id", "v", *marks)
    alike = rows.where("mark_1 is not null").groupBy("mark_1", "mark_2").agg(
        F.min("id").alias("first"), F.count_distinct("id").alias("weight"), F.any_value("v").alias("v")
    )
    alike = reuse(alike)
    sample = bounded_sample(alike.select(F.col("first").alias("id"), "v"), F.col("id"), SAMPLE_ROWS).toArrow()
    if not len(sample):
        return plain.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.col("id").isNotNull().alias("kept"))
    unit = _unit(_matrix(sample.sort_by("id")["v"]))
    width, half = unit.shape[1], unit.shape[1] // 2
    codewords = min(max(CODEWORDS, int((alike.count() / CELL_ROWS) ** 0.5)), MOST_CODEWORDS)
    first, second, visits = _fit_index(unit, least, codewords)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                x = _unit(_matrix(part["v"]))
                x = np.pad(x, ((0, 0), (0, max(width - x.shape[1], 0))))
                sides = _distances(x[:, :half], first), _distances(x[:, half:width], second)
                cells = [list(nearest_cells(a, b, visits)) for a, b in zip(*sides)]
                yield pa.record_batch(
                    [part["first"], part["weight"], pa.array([row.tobytes() for row in x], pa.binary()), pa.array(cells, pa.list_(pa.int64()))],
                    ["id", "weight", "v", "visits"],
                )

    placed = reuse(alike.select("first", "weight", "v").mapInArrow(visit, "id long, weight long, v binary, visits array<long>"))
    visiting = placed.withColumn("cell", F.explode("visits"))
    # One row for each cell of the grid, so at most MOST_CODEWORDS squared.
    salts = visiting.groupBy("cell").agg((F.count("*") / TILE_ROWS).cast("long").alias("last"))
    visiting = visiting.join(F.broadcast(salts), "cell").withColumn("part", F.pmod(F.xxhash64("id", "v"), F.col("last") + 1))
    every = F.explode(F.sequence(F.lit(0).cast("long"), "last"))
    spread = visiting.withColumn("home", F.col("visits")[0]).withColumn("other", every)
    carried = ["id", "weight", "v", "home"]
    asking = spread.select("cell", F.col("other").alias("s"), F.col("part").alias("t"), *carried, F.lit(None).cast("array<long>").alias("visits"))
    stored = spread.where("cell = home").select("cell", F.col("part").alias("s"), F.col("other").alias("t"), *carried, "visits")
    tiles = stored.unionAll(asking).groupBy("cell", "s", "t")
    met = reuse(tiles.applyInArrow(lambda table: _links_in_tile(table, least), "a long, b long, n long"))
    groups = connected_components(met.where("b is not null").select(F.col("a"), F.col("b"))).withColumnRenamed("id", "first")
    links = met.where("n > 0").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))

    named = alike.join(links, "first", "left").join(groups, "first", "left").select(
        "mark_1", "mark_2", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "first").alias("component")
    )
    out = rows.drop("v").join(named, ["mark_1", "mark_2"], "left")
    group = F.coalesce("component", "id")
    return out.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), group.alias("component_id"), F.coalesce(group == F.col("id"), F.lit(False)).alias("kept"))


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.maximum(np.abs(x).max(1, keepdims=True, initial=0), 1e-300)
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def _links_in_tile(table: pa.Table, least: float) -> pa.Table:
    """Links between vectors that live in a cell (they have ``visits``) and its visitors.

    Returns how many links each vector gains here (b null), and links that connect all that
    meet (n = 0). If each of a pair visits the other's cell, the pair is met twice, and each
    side counts it as a visitor. A vector counts as often as its ``weight``.
    """
    table = table.sort_by("id")
    ids, weight, home = (table[name].to_numpy() for name in ("id", "weight", "home"))
    x = np.frombuffer(b"".join(table["v"].to_pylist()), np.float64).reshape(len(ids), -1)
    lives = table["visits"].is_valid().to_numpy()
    own, guests = np.flatnonzero(lives), np.flatnonzero(~lives)
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    if len(own) and len(guests):
        homes, place = np.unique(home[guests], return_inverse=True)
        visited = np.stack([np.isin(homes, row) for row in table["visits"].take(pa.array(own)).to_pylist()])
        gained = np.zeros(len(ids), np.int64)
        for at in range(0, len(guests), 1000):
            some = guests[at : at + 1000]
            near = (x[some] @ x[own].T >= least) & (ids[some, None] != ids[own])
            gained[some] += near @ weight[own]
            gained[own] += weight[some] @ (near & ~visited.T[place[at : at + 1000]])
        some = np.flatnonzero(gained)
        out.append((ids[some], np.full(len(some), -1), gained[some]))
        linked = lambda i, others: (x[others] @ x[i] >= least) & (lives[i] | lives[others])
        for item, found in spanning_links(len(ids), linked):
            out.append((np.full(len(found), ids[item]), ids[found], np.zeros(len(found), np.int64)))
    a, b, n = (np.concatenate(x) for x in zip(*out))
    return pa.table([pa.array(a), pa.array(b, mask=n > 0), pa.array(n)], ["a", "b", "n"])
