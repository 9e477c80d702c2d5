"""Mix a corpus to target weights when texts belong to domains only in part.

A classifier fitted on labelled texts gives every text a chance of belonging to each
domain: Naive Bayes over the presence of the words that mark each domain best. Projected-gradient least squares then finds a rate for each text, zero or more, such
that the expected tokens of each domain come to the target weights. Both are plain
aggregates and column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tablelens.llm.sampling import bounded_sample
from tablelens.sources.checkpoint import reuse

#: Words by which each domain is known, and labelled texts from which they are chosen.
MARKERS_PER_DOMAIN = 20
SAMPLE_ROWS = 4000


def words_of(text: Column) -> Column:
    """Words of a text in order; none if it is null."""
    for blank in "\t\n\v\f\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.coalesce(F.array_remove(F.split(text, " "), ""), F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """Number of words; null counts as none."""
    return F.size(words_of(text)).cast("long")


def _marker_words(sample: DataFrame) -> list[str]:
    """Words found in the largest share of one domain's texts compared with the others'."""
    sizes = sample.groupBy("domain").agg(F.count("*").alias("texts"))
    words = sample.select("domain", F.explode(F.array_distinct(words_of(F.lower("text")))).alias("word"))
    shares = words.groupBy("domain", "word").agg(F.count("*").alias("n")).join(sizes, "domain")
    shares = shares.select("domain", "word", (F.col("n") / F.col("texts")).alias("share"))
    total = shares.groupBy("word").agg(F.sum("share").alias("total"), F.max("share").alias("most"), F.max_by("domain", F.struct("share", "domain")).alias("domain"))
    lead = F.col("most") * (2 * F.col("most") - F.col("total"))
    ranked = total.withColumn("place", F.row_number().over(Window.partitionBy("domain").orderBy(lead.desc(), "word")))
    return sorted(row["word"] for row in ranked.where(F.col("place") <= MARKERS_PER_DOMAIN).collect())


def mixing_rates(
    documents: DataFrame,
    labelled: DataFrame,
    targets: Mapping[str, float],
    text: str = "text",
    id_column: str = "doc_id",
    domain: str = "domain",
    turns: int = 30,
    tolerance: float = 1e-4,
    least: float = 0.0,
) -> DataFrame:
    """Rate at which to take each text so that domains weigh as ``targets`` says.

    ``labelled`` has texts with their ``domain``; ``targets`` gives each domain's share of the
    tokens of the result, domains it leaves out get none. Returns the id, ``n_tokens`` (words),
    ``domain_weights`` (a map from domain to chance) and ``rate``: 2.5 means two copies and a
    half chance of a third. No rate is under ``least``. The total of expected tokens stays that
    of the input.

    Texts without words have rate 1. A target domain that no labelled row names can't be
    filled and raises ValueError, unless ``documents`` is empty. Equal texts get equal rates.
    """
    plain = documents.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text"))
    known = labelled.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text"), F.col(domain).cast("string").alias("domain"))
    sample = reuse(bounded_sample(known.where("text is not null and domain is not null"), F.col("id"), SAMPLE_ROWS))
    words = _marker_words(sample)
    markers = F.array(*map(F.lit, words)).cast("array<string>")
    counts = [F.count_if(F.array_contains("holds", word)).alias(f"w{i}") for i, word in enumerate(words)]
    found = sample.select("domain", F.array_intersect(words_of(F.lower("text")), markers).alias("holds")).groupBy("domain").agg(F.count("*").alias("texts"), *counts).orderBy("domain").collect()
    names = [row["domain"] for row in found]
    if missing := {name for name, weight in targets.items() if weight > 0} - set(names):
        if plain.isEmpty():
            return plain.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_tokens"), F.create_map(F.lit(""), F.lit(0.0)).alias("domain_weights"), F.lit(1.0).alias("rate"))
        raise ValueError(f"no labelled text of {sorted(missing)}")
    read = lambda words: F.struct(F.size(words).cast("long").alias("n_tokens"), F.array_intersect(words, markers).alias("holds"))
    rows = plain.select("id", _once(words_of(F.lower("text")), read).alias("read")).select("id", "read.*")
    rows = reuse(rows.select("id", "n_tokens", _chances(found, words).alias("chances")))

    wanted = [max(targets.get(name, 0.0), 0.0) for name in names]
    wanted = [weight / (sum(wanted) or 1.0) for weight in wanted]
    tokens = F.col("n_tokens").cast("double")
    sums = lambda rate: [F.sum(rate * tokens * F.col("chances")[k]).alias(f"d{k}") for k in range(len(names))]
    pairs = [(j, k) for j in range(len(names)) for k in range(len(names))]
    both = [F.sum(tokens * F.col("chances")[j] * F.col("chances")[k]).alias(f"g{j}_{k}") for j, k in pairs]
    first = rows.agg(F.sum(tokens).alias("all"), *sums(F.lit(1.0)), *both).first()
    total = first["all"] or 1.0
    overlap = np.array([(first[f"g{j}_{k}"] or 0.0) / total for j, k in pairs]).reshape(len(names), -1)
    metric = np.linalg.pinv(overlap, rcond=1e-9)
    slopes: list[list[float]] = []
    held = [(first[f"d{k}"] or 0.0) / total for k in range(len(names))]
    for _ in range(turns):
        if max((abs(a - b) for a, b in zip(held, wanted)), default=0.0) < tolerance:
            break
        slopes.append((metric @ np.subtract(held, wanted)).tolist())
        now = rows.agg(*sums(_rate(slopes, least))).first()
        held = [(now[f"d{k}"] or 0.0) / total for k in range(len(names))]
    weights = F.map_from_arrays(F.array(*(F.lit(name) for name in names)), F.col("chances"))
    rate = F.when(F.col("n_tokens") > 0, _rate(slopes, least)).otherwise(1.0)
    return rows.select(F.col("id").alias(id_column), "n_tokens", weights.alias("domain_weights"), rate.alias("rate"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out a single time."""
    return F.transform(F.array(value), use)[0]


def _chances(found: list[Row], words: list[str]) -> Column:
    """Chance of each domain by the marker words that a text holds, as smoothed Naive Bayes."""
    if not found or not words:
        return F.array(*(F.lit(1 / len(found)) for _ in found)).cast("array<double>")
    total = sum(row["texts"] for row in found)
    seen = np.array([[row[f"w{i}"] + 0.5 for i in range(len(words))] for row in found])
    logs = np.log(seen / seen.sum(1, keepdims=True))
    table = F.create_map(*(x for i, word in enumerate(words) for x in (F.lit(word), F.lit(logs[:, i].tolist()))))
    prior = F.lit([math.log(row["texts"] / total) for row in found])
    scores = F.aggregate("holds", prior, lambda sums, word: F.zip_with(sums, table[word], lambda a, b: a + b))
    against = lambda all, x: F.aggregate(all, F.lit(0.0), lambda a, y: a + F.exp(F.least(y - x, F.lit(700.0))))
    return _once(scores, lambda all: F.transform(all, lambda x: 1 / against(all, x)))


def _rate(slopes: list[list[float]], least: float) -> Column:
    """A text's rate after the given gradient steps, each cut off at ``least``.

    The surplus of the domains is measured by how they overlap, which makes a full step safe
    and one or two of them enough unless many rates are cut off. A text's gradient is its
    chances times that surplus, so the surplus of each turn is all that has to be kept.
    """
    if not slopes:
        return F.lit(1.0)
    steps = F.array(*(F.array(*map(F.lit, slope)) for slope in slopes))
    product = lambda slope: F.aggregate(F.zip_with(slope, F.col("chances"), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    return F.aggregate(steps, F.lit(1.0), lambda rate, slope: F.greatest(rate - product(slope), F.lit(least)))


def reachable_targets(present: Mapping[str, float], targets: Mapping[str, float], growth: float) -> dict[str, float]:
    """Targets that domains can reach if no text is left out and tokens grow ``growth`` times at most.

    ``present`` has the tokens of each domain now. Targets of domains without tokens are shared
    out among the others. If a domain has too much for its target, all targets move towards the
    present shares, just as far as that domain needs.
    """
    names = [name for name in targets if present.get(name, 0) > 0]
    held, wanted = sum(present[name] for name in names), sum(targets[name] for name in names)
    shares = {name: (present[name] / held, targets[name] / (wanted or 1.0)) for name in names}
    moved = max((((now / growth - goal) / (now - goal)) for now, goal in shares.values() if now / growth > goal), default=0.0)
    return {name: goal + moved * (now - goal) for name, (now, goal) in shares.items()}


def take_at_rates(documents: DataFrame, rates: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Repeat each row of ``documents`` as its rate says; the part below one is a draw by id.

    Rates come from :func:`mixing_rates`. Rows without a rate are taken once. Column names
    are kept. Copies of a text hold the same values, its id included.
    """
    names = documents.columns
    plain = documents.toDF(*(f"c{i}" for i in range(len(names))))
    key = f"c{names.index(id_column)}"
    rates = rates.groupBy(F.col(id_column).alias("id")).agg(F.max("rate").alias("rate"))
    draw = F.pmod(F.xxhash64(key, F.lit("draw")), F.lit(1 << 20)) / F.lit(1 << 20)
    copies = F.floor(F.coalesce("rate", F.lit(1.0)) + draw).cast("int")
    taken = plain.join(rates, plain[key] == rates["id"], "left").withColumn("copies", copies)
    taken = taken.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return taken.select(*plain.columns).toDF(*names)
