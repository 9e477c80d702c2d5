"""Corpus operators against brute force, round trips and held-out rows.

All texts, labels and vectors are made up for these tests.
"""

from __future__ import annotations

import glob
import math
import os
import random
import tempfile
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.llm import vectors
from tablelens.llm.language import fit_language_model, identify_language
from tablelens.llm.mixing import mixing_rates, take_at_rates
from tablelens.llm.packing import pack_sequences
from tablelens.llm.pages import PRIOR, extract_main_text, fit_page_model, main_text, read_page
from tablelens.llm.passages import remove_repeated_passages
from tablelens.llm.quality import fit_quality_model, score_quality
from tablelens.llm.queries import packed_documents
from tablelens.llm.sampling import bounded_sample
from tablelens.llm.shingles import similar_text_groups
from tablelens.llm.suffix_tree import score_texts
from tablelens.llm.vectors import top_products

DRAW = random.Random(5)
VOCABULARY = {
    "en": ["the", "and", "water", "house", "with", "then", "small", "river"],
    "de": ["der", "und", "wasser", "haus", "mit", "dann", "klein", "fluss"],
}


def words(count: int, lang: str = "en") -> list[str]:
    return [DRAW.choice(VOCABULARY[lang]) + DRAW.choice(["", "s", "er", "ly"]) for _ in range(count)]


def corpus() -> list[tuple[int, str | None]]:
    """Plain texts, near and exact copies, a shared passage, one word many times, and odd rows."""
    texts = [" ".join(words(DRAW.randint(1, 90))) for _ in range(30)]
    shared = " ".join(words(20))
    texts += [f"{' '.join(words(9))} {shared}\n{' '.join(words(9))}" for _ in range(3)]
    texts += [texts[0], texts[0].upper(), texts[1] + " end", "na " * 40, " ", "", " \t\n", "one", "ONE", None, "x" * 3000]
    return list(enumerate(texts))


def test_passages_match_brute_force(spark):
    rows, size = corpus(), 10
    split = {i: (text or "").encode().split() for i, text in rows}
    seen = Counter(tuple(w[k : k + size]) for w in split.values() for k in range(len(w) - size + 1))
    documents = spark.createDataFrame([(i, text, 7) for i, text in rows], "doc_id long, text string, n_words int")
    got = {row["doc_id"]: row for row in remove_repeated_passages(documents, window=size).collect()}
    for i, text in rows:
        gone = set()
        for k in range(len(split[i]) - size + 1):
            if seen[tuple(split[i][k : k + size])] > 1:
                gone.update(range(k, k + size))
        kept = [w for k, w in enumerate(split[i]) if k not in gone]
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(split[i]), len(gone))
        assert (got[i]["text"] or "").encode().split() == kept
        assert gone or got[i]["text"] == text
    assert remove_repeated_passages(documents.limit(0)).count() == 0


def test_similar_texts_match_brute_force(spark):
    rows, size, percent = corpus(), 4, 80
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(max(len(w) - size + 1, min(len(w), 1)))}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {tuple(row) for row in similar_text_groups(documents, size, percent).collect()}
    assert got == {(i, len(sets[i]), group[i]) for i in sets}


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 6)).round(2)
    x[7] = x[8]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None), (301, [1.0, None]), (302, [float("nan")] * 6)]
    got = top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, k=5).collect()
    q = np.floor(x * 1024).astype(int)
    expected = set()
    for i in range(0, 300, 50):
        best = sorted((-int(q[i] @ q[j]), j) for j in range(300) if j != i)[:5]
        expected |= {(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)}
    assert {tuple(row) for row in got} == expected


def test_repeated_vectors_change_no_neighbour(spark, monkeypatch):
    """Rows that repeat, queries among them, and queries that are compared a few at a time."""
    rng = np.random.default_rng(9)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(120, 5)))]
    best = lambda rows: {tuple(r) for r in top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, k=10).collect()}
    once = best(rows)
    assert len(once) == 120 and best(rows + rows[:40] + rows[:5]) == once
    monkeypatch.setattr(vectors, "BOUND_ROWS", 5)
    assert best(rows) == once


def test_samples_are_bounded_and_stable(spark):
    rows = spark.range(20_000)
    drawn = sorted(row["id"] for row in bounded_sample(rows, F.col("id"), 300).collect())
    assert len(drawn) == 300
    assert drawn == sorted(row["id"] for row in bounded_sample(rows.repartition(7), F.col("id"), 300).collect())
    assert bounded_sample(rows.limit(50), F.col("id"), 300).count() == 50
    assert bounded_sample(rows.limit(0), F.col("id"), 300).count() == 0


@pytest.mark.parametrize("tile_rows", [8000, 7])
def test_near_vectors_are_found(spark, monkeypatch, tile_rows):
    """Also with small tiles, which split every cell, and with equal vectors."""
    monkeypatch.setattr(vectors, "TILE_ROWS", tile_rows)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 16))
    x[100:130] = x[0] + 0.05 * rng.normal(size=(30, 16))
    x[150:170] = x[5]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200, [0.0] * 16), (201, None)]
    found_rows = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    got = {row["vec_id"]: row for row in found_rows}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    found = np.array([got[i]["n_links"] for i in range(200)])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum()
    assert (found[150:170] == links[150:170]).all()
    assert len(found_rows) == 202 and got[200]["n_links"] == 0 and got[201]["kept"]
    assert got[110]["component_id"] == 0 and got[160]["component_id"] == 5


def test_language_model_names_held_out_texts(spark):
    rows = [(i, " ".join(words(12, lang)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    documents = spark.createDataFrame(rows + [(500, None, None), (501, "12 !", None), (502, "", "en")], "doc_id long, text string, lang string")
    named = identify_language(documents, fit_language_model(documents.where("doc_id < 80"))).collect()
    held = [row for row in named if 80 <= row["doc_id"] < 500]
    assert sum(row["lang_pred"] == row["lang"] for row in held) >= 0.9 * len(held)
    assert {row["lang_pred"] for row in named if row["doc_id"] >= 500} == {"und"}


def test_texts_in_other_languages_are_rejected(spark):
    letters = {"en": "abcdef", "de": "ghijkl", "fr": "mnopqr", "es": "stuvwx", "other": "yz0123"}
    text = lambda lang: " ".join("".join(DRAW.choices(letters[lang] + "aeiost", k=5)) for _ in range(40))
    rows = [(i, text(lang), lang) for i, lang in enumerate([*letters] * 80)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    named = identify_language(documents, fit_language_model(documents.where("doc_id < 300 and lang != 'other'"))).where("doc_id >= 300").collect()
    kept = Counter(row["lang"] for row in named if row["accepted"])
    assert kept["other"] <= 2 and sum(kept.values()) - kept["other"] >= 78


def test_quality_model_tells_held_out_texts(spark):
    rows = [(i, " ".join(w + "!!" * (1 - i % 2) for w in words(20)), i % 2) for i in range(200)]
    documents = spark.createDataFrame(rows + [(500, None, None)], "doc_id long, text string, quality int")
    scored = score_quality(documents, fit_quality_model(documents.where("doc_id < 120"))).collect()
    held = [row for row in scored if 120 <= row["doc_id"] < 500]
    assert sum(row["predicted"] == row["quality"] for row in held) >= 0.9 * len(held)
    assert all(0 <= row["score"] <= 1 for row in scored)


def test_word_counts_and_model_scores(spark):
    rows = [(i, text, i % 3 > 0) for i, text in corpus()]
    got = {row["doc_id"]: row for row in score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).collect()}
    tokens = {i: [*(text or "").encode().lower().split(), None] for i, text, _ in rows}
    counts = Counter(t for i, _, learn in rows if learn for t in tokens[i])
    total, kinds = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in own)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert math.isclose(got[i]["base_score"], base, rel_tol=1e-9) and -1e6 < got[i]["score"] < 0


def test_tree_scores_equal_a_tree_built_by_hand(spark):
    # After "a b c d e" the fifth word before tells what follows, and no shorter context does.
    texts = [f"{first} a b c d {last}" for first, last in (("x", "one"), ("y", "two")) for _ in range(40)]
    rows = [(i, text, True) for i, text in enumerate(texts)] + [(100, "x a b c d one", False), (101, "x a b c d two", False), (102, None, False)]
    got = {row["doc_id"]: row["score"] for row in score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).collect()}

    learnt = [("^", *text.split(), "$") for text in texts]
    root = Counter(word for text in learnt for word in text[1:])
    total = sum(root.values())

    def chance(before, word):
        p = (root[word] + 0.1) / (total + 0.1 * (len(root) + 1))
        state = {w: (root[w] + 0.1) / (total + 0.1 * (len(root) + 1)) for w in root}
        for length in (1, 2, 3, 4, 5, 7):
            if length > len(before):
                break
            after = Counter(t[i] for t in learnt for i in range(length, len(t)) if t[i - length : i] == before[-length:])
            n, kinds = sum(after.values()), len(after)
            smooth = {w: (after[w] + kinds * state[w]) / (n + kinds) for w in state} if n else state
            if n > 1 and sum(c * math.log(smooth[w] / state[w]) for w, c in after.items()) > 2 * kinds:
                state = smooth
            if kinds < 2:
                break
        return state.get(word, p)

    for i, text in ((100, "x a b c d one"), (101, "x a b c d two"), (102, "")):
        words = ("^", *text.split(), "$")
        want = sum(math.log10(chance(words[:k], words[k])) for k in range(1, len(words)))
        assert math.isclose(got[i], want, rel_tol=1e-5)
    assert got[100] > got[101] + 1


def test_scoring_leaves_little_on_disk(spark):
    draw = random.Random(1)
    rows = [(i, " ".join(map(str, draw.choices(range(3000), k=500))), True) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    folder = os.environ.get("SPARK_LOCAL_DIRS", tempfile.gettempdir())
    stored = lambda: {path: os.path.getsize(path) for path in glob.glob(f"{folder}/blockmgr-*/*/shuffle_*.data")}
    before, adaptive = stored(), spark.conf.get("spark.sql.adaptive.enabled")
    assert score_texts(documents).count() == len(rows)
    time.sleep(3)  # files are removed in the background
    left = sum(size for path, size in stored().items() if path not in before)
    assert left < 0.2 * sum(len(text) for _, text, _ in rows)
    assert spark.conf.get("spark.sql.adaptive.enabled") == adaptive


def test_main_text_leaves_page_furniture(spark):
    page = (
        "<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav>{open}<h1>Fish &amp; chips</h1><p>A <b>long</b>er story\n with words."
        "<p>And more of it.<script>x='<p>'</script>{close}<section class='comments'><p>Nice!</p></section><footer>&copy; us</footer></body></html>"
    )
    rows = [(i, page.format(open="<article>", close="</article>")) for i in range(20)]
    rows += [(20, page.format(open="<div id=content>", close="</div>")), (21, None), (22, "")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    texts = {row["page_id"]: row["text"] for row in extract_main_text(pages, fit_page_model(pages)).collect()}
    assert texts[0] == texts[20] == "Fish & chips A longer story with words. And more of it."
    assert texts[21] == texts[22] == ""


@pytest.mark.parametrize(
    "inside, text",
    [
        ("<p title=don't>One</p><p>Two isn't</p>", "One Two isn't"),
        ("<p title=don't>One</p><p>Two</p>", "One Two"),
        ('<p title="a > b" data-x=\'<p>\'>One</p>3 < 4', "One 3 < 4"),
        ('<p>One <b title="open>two</b> three', "One two three"),
        ("<p>One<!-- <p>no</p> --><br/>two</p></div></p>", "One two"),
    ],
)
def test_quotes_and_signs_in_markup(inside, text):
    assert main_text(f"<body><article>{inside}</article>", PRIOR) == text


def test_page_reading_takes_time_in_proportion():
    """Unclosed quotes, made up for this test; a page four times as long may take ten times as long."""
    def seconds(count: int) -> float:
        page = "<article>" + "<p a=\"b 'c " * count
        began = time.process_time()
        read_page(page)
        return time.process_time() - began

    assert seconds(80_000) < 10 * seconds(20_000) + 0.5


def test_mix_reaches_its_targets(spark):
    rows = [(i, " ".join(words(30, "de" if i % 4 == 0 else "en")), "de" if i % 4 == 0 else "en") for i in range(200)] + [(900, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    rates = mixing_rates(documents, documents, {"en": 0.5, "de": 0.5}, domain="lang")
    taken = take_at_rates(documents, rates)
    share = rates.join(documents, "doc_id").groupBy("lang").agg(F.sum(F.col("rate") * F.col("n_tokens")).alias("n"))
    n = {row["lang"]: row["n"] for row in share.collect()}
    assert abs(n["de"] / (n["de"] + n["en"]) - 0.5) < 0.05
    assert taken.columns == documents.columns and taken.where("doc_id = 900").count() == 1


def test_packing_keeps_every_token_and_no_conflict(spark):
    rows = [(i, DRAW.choice([0, 3, 40, 99, 100, 250]), DRAW.choice(["a", "b", "c", None]), i // 2) for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, n_tokens int, source string, duplicate_group int")
    packed = pack_sequences(documents, capacity=100).collect()
    size, filled, held = Counter(), {}, Counter()
    for row in packed:
        size[row["doc_id"]] += row["n_tokens"]
        filled.setdefault(row["sequence_id"], []).append((row["position"], row["n_tokens"]))
        held[row["sequence_id"], rows[row["doc_id"]][2]] += 1
    assert all(size[i] == n for i, n, _, _ in rows)
    for name, pieces in filled.items():
        if name is not None:
            at = 0
            for position, n in sorted(pieces):
                assert position == at
                at += n
            assert at <= 100
    assert all(n == 1 for (name, source), n in held.items() if name is not None and source is not None)


def test_near_copies_are_packed_apart(spark, scratch_dir):
    """Near copies from different sources, which differ in one word."""
    rows = []
    for i in range(12):
        text = words(60)
        rows += [(2 * i, " ".join(text), f"a{i}", "en"), (2 * i + 1, " ".join([*text[:-1], "changed"]), f"b{i}", "en")]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(f"{scratch_dir}/documents.parquet")
    place = {row["doc_id"]: row["sequence_id"] for row in packed_documents(spark, scratch_dir).collect()}
    assert len(place) == 24 and all(place[2 * i] != place[2 * i + 1] for i in range(12))
