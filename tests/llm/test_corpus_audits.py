"""Filter audit, source differences and token packing against brute force and round trips.

All texts and labels are made up for these tests.
"""

from __future__ import annotations

import os
import re
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablelens.llm import divergence, slack_packing
from tablelens.llm.divergence import common_positions, source_divergence
from tablelens.llm.filters import audit_filters, document_failures, survivors
from tablelens.llm.queries import source_differences
from tablelens.llm.slack_packing import closest_lengths, fill_sequences, pack_tokens

from ..sql_compare import assert_same, duck

PROSE = "one two three four five six seven eight nine ten " * 6
TEXTS = [
    " ".join(f"w{i}" for i in range(60)), PROSE, PROSE, PROSE + "SHOUTING WORDS", "50 % off", "", None, " \t\n", "é è 漢字",
    "x" * 70_000, "a " * 30_000, " ".join(f"W{i}" for i in range(60)), "A" * 51, "| " + " ".join(f"w{i}" for i in range(60)),
]


def document_rows() -> list[tuple]:
    """Every text in two sources, with repeated rows, repeated and missing ids, and missing sources."""
    rows = [(i, text, ["web", "books", None, ""][i % 4]) for i, text in enumerate(TEXTS * 2)]
    return [*rows, rows[1], rows[5], (3, "other text", "web"), (None, PROSE, "web"), (None, None, None)]


def test_failures_and_orders_match_brute_force(spark):
    rows = document_rows()
    schema = "doc_id long, text string, source string, digest int, is_first int, part int"
    documents = spark.createDataFrame([(*row, 1, 2, 3) for row in rows], schema)
    least = {}
    for i, text, _ in rows:
        if i is not None:
            least[text or ""] = min(least.get(text or "", i), i)
    failures = []
    for i, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and least[text] < i,
        }
        failures.append((i, source, fails))
    found = document_failures(documents)
    expected = sorted(((i, source, *fails.values()) for i, source, fails in failures), key=repr)
    assert sorted(map(tuple, found.collect()), key=repr) == expected

    audited = audit_filters(found, {x: F.col(x) for x in "ABCDE"}, F.col("source"), {"odd": F.col("doc_id") % 2 == 1})
    got = {(r["part"], r["filter_order"], r["step"]): r for r in audited.collect()}
    assert len(got) == 3 * 120 * 5
    total = dict.fromkeys([(part, x) for part in ("web", "books", "") for x in "ABCDE"], 0)
    for part in ("web", "books", ""):
        here = [(i, fails) for i, source, fails in failures if (source or "") == part]
        for order in permutations("ABCDE"):
            left = here
            for step, x in enumerate(order, 1):
                gone, left = [r for r in left if r[1][x]], [r for r in left if not r[1][x]]
                total[part, x] += len(gone)
                row = got[part, "".join(order), step]
                assert (row["filter"], row["kept"], row["removed"]) == (x, len(left), len(gone))
                assert row["redundant"] == sum(fails[x] for _, fails in here) - len(gone)
                assert row["unique_fails"] == sum(fails[x] and sum(fails.values()) == 1 for _, fails in here)
                assert row["odd_lost"] == sum((i or 0) % 2 for i, _ in gone)
    assert all(row["shapley"] == total[key[0], row["filter"]] for key, row in got.items())
    assert audit_filters(found.limit(0), {"A": F.col("A")}, F.col("source"), {}).count() == 0


def test_survivors_of_every_subset():
    masks, weights = np.arange(16), np.arange(32).reshape(16, 2) + 1
    got = survivors(masks, weights, 4)
    for subset in range(16):
        assert got[subset].tolist() == weights[(masks & subset) == 0].sum(axis=0).tolist()


def expected_divergence(rows: list[tuple], least: int, listed: int) -> set[tuple]:
    """The definition, computed with whole numbers in plain Python."""
    split = [(lang or "", source or "", re.findall(r"[a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))) for text, lang, source in rows]
    out = set()
    for lang in {x[0] for x in split}:
        here = [(source, terms) for x, source, terms in split if x == lang]
        kept = sorted({t for _, terms in here for t in terms if sum(t in other for _, other in here) >= least})

        def shares(groups):
            count = [sum(terms.count(t) for source, terms in here if source in groups) for t in kept]
            return count, [1 + 10**9 * (c + 2) // (sum(count) + 2 * len(kept)) for c in count]

        sources = {source for source, _ in here}
        _, usual = shares(sources)
        for source in sources:
            count, own = shares({source})
            pairs = [(-sum((p - q) ** 2 // (p + q) for p, q in zip(own, shares({other})[1])), other) for other in sources - {source}]
            terms = [(-((p - q) ** 2 // (p + q)), t) for t, c, p, q in zip(kept, count, own, usual) if c and p > q]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda x: (x[0], x[1].encode()))
                ranked = ranked[:listed] if part == "term" else ranked
                out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


def test_source_divergence_matches_brute_force(spark, monkeypatch):
    letters = ["ab", "AB", "c", "Éa", "éa", "漢字", "b-c", "x1y"]
    rows = [(" ".join(letters[(i * j) % 8] for j in range(i % 9)), ["en", "de"][i % 2], "abcde"[i % 5]) for i in range(60)]
    rows += [(None, "en", "only"), ("", None, None), ("solo", "fr", "x"), ("ab", "fr", None), rows[3], rows[3]]
    documents = spark.createDataFrame([(*row, 1, 2) for row in rows], "text string, lang string, source string, count int, p int")
    expected = expected_divergence(rows, 3, 4)
    assert {tuple(r) for r in source_divergence(documents, 3, 4).collect()} == expected
    monkeypatch.setattr(divergence, "BUCKET_COUNTS", 7)
    monkeypatch.setattr(divergence, "TILE_GROUPS", 2)
    assert {tuple(r) for r in source_divergence(documents, 3, 4).collect()} == expected
    assert source_divergence(documents.limit(0)).count() == 0


def test_common_positions_of_sorted_arrays():
    draw = np.random.default_rng(3)
    for size in (0, 1, 5, 300, 5000):
        a, b = (np.unique(draw.integers(0, 6000, n)) for n in (size, 2000))
        for x, y in ((a, b), (b, a)):
            i, j = common_positions(x, y, run=16)
            assert x[i].tolist() == y[j].tolist() == np.intersect1d(x, y).tolist()


def test_source_differences_match_sql(spark, odd_dir):
    sql = Path(divergence.__file__).with_name("source_differences.sql").read_text()
    assert_same(source_differences(spark, odd_dir), duck(odd_dir), sql)


def test_packed_tokens_give_back_every_text(spark, monkeypatch):
    folder = Path(os.environ["TOKENIZER_DIR"])
    tokenizer = Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    texts = [*TEXTS, "it's  \n two<|endoftext|> spaces ", "　wide blanks\x85", "na " * 5000]
    rows = [(i, text, 1, "x") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, length int, tokens string")
    monkeypatch.setattr(slack_packing, "SHARD_BYTES", 40_000)
    packed = pack_tokens(documents, (folder / "byte_bpe_50k.tiktoken").read_text(), capacity=64).collect()
    pieces, sequences = {}, {}
    for row in packed:
        tokens = np.frombuffer(row["tokens"], "<u4").tolist()
        assert len(tokens) == row["length"] > 0
        pieces.setdefault(row["doc_id"], []).append((row["start"], tokens, row["doc_tokens"]))
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for i, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        parts = sorted(pieces[i])
        assert [start for start, _, _ in parts] == np.cumsum([0, *[len(tokens) for _, tokens, _ in parts]])[:-1].tolist()
        assert sum((tokens for _, tokens, _ in parts), []) == expected
        assert {total for _, _, total in parts} == {len(expected)}
    for members in sequences.values():
        offsets, lengths = zip(*sorted(members))
        total = sum(lengths)
        assert list(offsets) == np.cumsum([0, *lengths])[:-1].tolist()
        assert total == 64 or total < 64 and total & (total - 1) == 0

    again = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None)], "doc_id int, text string")
    ranks = (folder / "byte_bpe_50k.tiktoken").read_text()
    assert pack_tokens(again, ranks).agg(F.sum("length")).first()[0] == 3 * 3 + 1
    assert pack_tokens(again.limit(0), ranks).count() == 0


@pytest.mark.parametrize("room", [1, 7, 64])
def test_closest_lengths_are_the_best_choice(room):
    draw = np.random.default_rng(room)
    for _ in range(60):
        counts = {int(n): int(draw.integers(1, 4)) for n in draw.integers(1, 30, 5)}
        sums = {0}
        for length, count in counts.items():
            sums = {s + k * length for s in sums for k in range(count + 1)}
        chosen = closest_lengths(counts, room)
        assert sum(length * count for length, count in chosen) == max(s for s in sums if s <= room)
        assert all(0 < count <= counts[length] for length, count in chosen)


def test_texts_are_cut_only_where_nothing_fits():
    whole = {700: [(i, 0) for i in range(3)], 324: [(i, 0) for i in range(3, 6)]}
    assert [len(members) for members in fill_sequences(whole, 1024)] == [2, 2, 2]
    sequences = list(fill_sequences({700: [(0, 0), (1, 0)]}, 1024))
    assert [sum(length for _, _, length in members) for members in sequences] == [1024, 256, 64, 32, 16, 8]
