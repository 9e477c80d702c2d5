"""Counts stored batch by batch add up, from few files, also when a batch is repeated."""

from __future__ import annotations

from collections import Counter

from tablelens.streaming.generations import CountGenerations


def test_few_tables_hold_all_batches(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("tablelens.streaming.generations.MERGED", 3)
    store = CountGenerations(spark, scratch_dir, "value string, cnt bigint")
    assert store.read().count() == 0 and store.tables() == []
    expected = Counter()
    for batch in range(14):
        counts = {"all": 1, f"v{batch % 4}": batch + 1}
        expected.update(counts)
        rows = spark.createDataFrame(list(counts.items()), store.schema)
        store.add(rows, batch)
        if batch in (2, 8):
            store.add(rows, batch)
        if batch in (0, 1, 2, 8, 13):
            assert {row["value"]: row["cnt"] for row in store.read().collect()} == expected
            assert len(store.tables()) <= 2 * 3
