"""Stages of the corpus pipeline on rows that are easy to lose.

All texts are made up for these tests.
"""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(lang: str, count: int, seed: int) -> str:
    draw = random.Random(f"{lang}{seed}")
    return " ".join(f"{lang}{draw.randint(0, 40)}" for _ in range(count))


def rows(*wanted: tuple[str, int]) -> list[tuple]:
    texts = [(lang, prose(lang, 40, i)) for lang, count in wanted for i in range(count)]
    return [(i, text, lang, "s", len(text)) for i, (lang, text) in enumerate(texts)]


def test_mix_keeps_every_document(spark):
    """Also if a language has far more than its target, or has no target."""
    given = rows(("en", 60), ("de", 100), ("fr", 20), ("es", 20), ("it", 30))
    mixed = corpus_pipeline.language_mix(spark, spark.createDataFrame(given, SCHEMA), "").collect()
    assert {row["doc_id"] for row in mixed} == {row[0] for row in given}
    assert len(mixed) <= 2.2 * len(given)
    share = {lang: n / len(mixed) for lang, n in Counter(row["lang"] for row in mixed).items()}
    assert share["en"] > 60 / 230 and share["de"] < 100 / 230
    assert abs(share["it"] - 30 / 230) < 0.05


def test_repeated_rows_and_rows_without_id_stay_once(spark):
    texts = [prose("en", 60, i) for i in range(6)]
    ids = [(1, 0), (1, 0), (2, 1), (3, 1), (4, 2), (None, 2), (None, 3), (None, 3), (None, 4), (5, 5), (5, 0)]
    given = [(i, texts[k], "en", "s", len(texts[k])) for i, k in ids]
    given[-1] = (5, "short", "en", "s", 5)
    docs = spark.createDataFrame(given, SCHEMA)
    single = corpus_pipeline.one_of_each_group(spark, docs, "")
    left = corpus_pipeline.fresh_passages(spark, single, "").collect()
    found = sorted((row["doc_id"] or 0, texts.index(row["text"])) for row in left)
    assert found == [(0, 3), (0, 4), (1, 0), (2, 1), (4, 2), (5, 5)]


def test_run_packs_every_kept_document(spark, scratch_dir):
    """All stages on a table whose own columns have names that the stages use inside."""
    given = [(*row, 0.5, 7, row[0], True) for row in rows(("en", 30), ("de", 30), ("fr", 30), ("es", 30))]
    given += [(900, given[0][1], *given[0][2:]), (901, "12 34", *given[0][2:]), (902, None, *given[0][2:])]
    own = ", score double, n_words int, node long, accepted boolean"
    docs = spark.createDataFrame(given, SCHEMA + own)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.schema.names == docs.schema.names, name
        assert {(r["score"], r["n_words"], r["accepted"]) for r in kept.collect()} == {(0.5, 7, True)}, name
    language = dict(corpus_pipeline.STAGES)["language"]
    found = {row["doc_id"] for row in language(spark, docs, "").collect()}
    assert not found & {901, 902} and len(found) > 100

    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    ids = {row["doc_id"] for row in packed}
    assert 900 not in ids and len(ids) > 100
    filled = Counter()
    for row in packed:
        filled[row["sequence_id"]] += row["n_tokens"]
    assert max(filled.values()) <= 2048


def test_run_on_an_empty_table(spark, scratch_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
