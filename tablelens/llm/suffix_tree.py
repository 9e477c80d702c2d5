"""Language-model scores from a probabilistic suffix tree of words, beside plain word counts.

The tree predicts each word, and a text's end, from the words before it. A context has a state
of its own if what follows it in the training texts differs enough from what follows its longest
suffix with a state; each word is predicted by the longest state that matches. The root holds the
plain word counts, and every state is smoothed towards its suffix's.

A context is made longer for as long as a longer one could still pass that test, back to the
beginning of the text. Contexts of up to four words grow word by word, longer ones by half.

The tree is never in one place. Parts of the corpus send their contexts, each with the next word,
to the bucket that owns the context, and get back the counts from which its state's probability
follows. The next round sends longer contexts, only from places where they can matter. The last one
sends all remaining lengths at once; they share their last four words and so their bucket.

What a round sends is gone from disk when its answers are stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.repeats import text_bytes
from tablelens.llm.words import mix, split_words, text_slices
from tablelens.sources.checkpoint import checkpoint_dir

#: A state is kept if it explains its texts so many nats better than its suffix, for each
#: different word seen after it.
GAIN_PER_WORD = 2.0
#: Times that a context must occur in training: one occurrence tells nothing about what varies.
LEAST_COUNT = 2
#: Added to each word's count.
ADDED = 0.1
#: Text bytes whose words one task works on at once, and whose contexts meet in one.
PART_BYTES = 12 << 20
BUCKET_BYTES = 20 << 20
#: Rounds that test contexts of one length: 1, 2 and 3 words.
SINGLE_ROUNDS = 3
#: Rounds after which the state of each part is stored, when most places are settled.
SETTLED_ROUNDS = 2
#: Stands for the round of that state.
_SETTLED = -1
_END = np.uint64(0x452821E638D01377)
_BASE = 0x9E3779B97F4A7C15
_ODD = np.uint64(_BASE)
_HALF = np.uint64(32)
#: Bits of a hash below those that order it into buckets.
_TAIL = np.uint64(40)

_MESSAGES = "bucket long, part long, contexts binary, longer binary, words binary, chances binary, counts binary"
_ANSWERS = "round int, bucket long, part long, found binary, totals binary, kinds binary"
#: Settings for queries whose result is stored: their shuffle files go when they end, and the stored
#: table is known to be dealt by part, which adaptive plans forget.
_STORING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.adaptive.enabled": "false"}


class _Sent(NamedTuple):
    """Places that ask for a longer context and the distinct question of each; of each question one
    place, its context, the longer ones, and the chance so far."""

    places: np.ndarray
    question: np.ndarray
    one: np.ndarray
    contexts: np.ndarray
    longer: list[np.ndarray]
    chances: np.ndarray


class Tested(NamedTuple):
    """What a test tells of each row: the word's chance after its context, how often both occur
    together, whether a longer context could pass, and the occurrences of the context and of
    different words after it. ``total`` is 0 if the context has no state of its own."""

    chances: np.ndarray
    together: np.ndarray
    further: np.ndarray
    total: np.ndarray
    kinds: np.ndarray


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each value among the distinct ones in order, and a place of each distinct one.

    Sorts the values' leading bits together with their places, several times faster than argsort;
    values that differ only further on are put in order afterwards.
    """
    if not len(values):
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    bits = len(values).bit_length()
    low = np.uint64(max(int(values.max()).bit_length() + bits - 64, 0))
    lead = values >> low << np.uint64(bits)
    lead |= np.arange(len(values), dtype=np.uint64)
    lead.sort()
    order = (lead & np.uint64((1 << bits) - 1)).view(np.int64)
    ranked = values[order]
    new = np.ones(len(values), bool)
    np.not_equal(ranked[1:], ranked[:-1], out=new[1:])
    if low:
        lead >>= np.uint64(bits)
        mixed = np.flatnonzero(new[1:] & (lead[1:] == lead[:-1]))
        if len(mixed):
            starts = np.unique(np.searchsorted(lead, lead[mixed]))
            sizes = np.searchsorted(lead, lead[starts], side="right") - starts
            at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            again = np.argsort(ranked[at], kind="stable")
            order[at], ranked[at] = order[at][again], ranked[at][again]
            np.not_equal(ranked[1:], ranked[:-1], out=new[1:])
    number = np.empty(len(values), np.int32)
    number[order] = np.cumsum(new) - 1
    return number, order[new]


def tested_contexts(contexts: np.ndarray, words: np.ndarray, counts: np.ndarray, chances: np.ndarray) -> Tested:
    """Test contexts, given each word's ``chances`` after a shorter one.

    ``counts`` are training occurrences; rows may repeat. ``words`` are below 2 ** 32.
    """
    owner = _numbered(contexts)[0]
    pair, one = _numbered(owner.astype(np.uint64) << _HALF | words)
    n, before, of = np.bincount(pair, counts), chances[one], owner[one]
    seen = n > 0
    total, kinds = np.bincount(of, n), np.bincount(of, seen)
    smooth = (n + kinds[of] * before) / np.maximum(total + kinds, 1)[of]
    gain = np.bincount(of[seen], n[seen] * np.log(smooth[seen] / before[seen]), len(total))
    kept = (total >= LEAST_COUNT) & (gain > GAIN_PER_WORD * kinds)
    after = np.where(kept[of], smooth, before)
    # A longer context tells most if one word alone follows it, as often as it follows here.
    most = np.where(seen, n * np.log((n + after) / ((n + 1) * after)), 0) > GAIN_PER_WORD
    further = (np.bincount(of, most) > 0) & (kinds > 1)
    return Tested(after[pair], n[pair], further[owner], np.where(kept, total, 0)[owner], kinds[owner])


def _runs(contexts: np.ndarray) -> np.ndarray:
    """Where a context differs from the one before it."""
    return np.concatenate([np.ones(min(len(contexts), 1), bool), contexts[1:] != contexts[:-1]])


class _Part:
    """The tokens of some texts in a row, each text ended by ``_END``, with what is known of each."""

    def __init__(self, row: dict[str, pa.Scalar]):
        self.length = row["lengths"].values.to_numpy(zero_copy_only=False)
        self.keys, self.code = _array(row["keys"], np.uint64), _array(row["codes"], np.int32)
        self.first = np.cumsum(self.length) - self.length
        self.learn = np.repeat(row["learn"].values.to_numpy(zero_copy_only=False).astype(bool), self.length)

    def word_counts(self) -> np.ndarray:
        return np.bincount(self.code, self.learn, len(self.keys)).astype(np.int64)

    def start(self, counts: np.ndarray, tokens: int, kinds: int) -> None:
        """Begin at the root: plain word counts."""
        self.known = counts
        self.chance = ((counts + ADDED) / (tokens + ADDED * (kinds + 1)))[self.code]
        self.settled = np.zeros(len(self.length))
        self.further = np.ones(len(self.code), bool)
        self.often = (counts >= LEAST_COUNT)[self.code]
        self.before = (np.arange(len(self.code)) - np.repeat(self.first, self.length)).astype(np.int32)
        # With an end before the first text, each text's beginning is the end of the one before it.
        power = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(self.code), _ODD)]))
        self.undo = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(self.code), np.uint64(pow(_BASE, -1, 1 << 64)))]))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(np.concatenate([[_END], self.keys[self.code]]) * power, dtype=np.uint64)])

    def contexts(self, places: np.ndarray, length: int) -> np.ndarray:
        """Hash of so many tokens before each place."""
        return mix((self.sums[places + 1] - self.sums[places + 1 - length]) * self.undo[places + 1 - length])

    def repeated(self) -> np.ndarray:
        """Whether the longest context tested before each place can occur again with one more word."""
        often = np.concatenate([[True], self.often[:-1]])
        often[self.first] = True
        return often

    def open(self, number: int) -> np.ndarray:
        """Places at which a context of so many words can still matter."""
        return self.further & self.repeated() & (self.before + 1 >= number)

    def settle(self, number: int) -> dict[str, np.ndarray]:
        """What later rounds need: chances at open places, and each text's sum over the others."""
        places = self.open(number)
        settled = np.add.reduceat(np.where(places, 0, np.log10(self.chance)), self.first)
        return {"found": self.chance[places].astype(np.float32), "totals": settled, "kinds": np.packbits([places, self.often])}

    def go_on(self, chances: np.ndarray, settled: np.ndarray, marks: np.ndarray) -> None:
        """Take up what ``settle`` gave."""
        self.further, self.often = np.unpackbits(marks, count=2 * len(self.code)).astype(bool).reshape(2, -1)
        self.chance, self.settled = np.ones(len(self.code)), settled
        self.chance[self.further] = chances

    def ask(self, number: int) -> _Sent:
        """Questions of a round, in the order of their contexts."""
        places = np.flatnonzero(self.open(number))
        contexts = self.contexts(places, number)
        longer, length = [], number + 1
        while number > SINGLE_ROUNDS and len(places) and length <= self.before[places].max() + 1:
            fits = self.before[places] + 1 >= length
            # Only contexts with the same ending are told apart by these, so half a hash is enough.
            hashes = np.zeros(len(places), np.uint32)
            hashes[fits] = self.contexts(places[fits], length) >> _HALF | np.uint64(1)
            longer.append(hashes)
            length += length // 2
        words = self.keys[self.code[places]] >> _HALF
        same = reduce(lambda key, more: mix(key * _ODD + more), [*longer, words], contexts)
        del words
        question, one = _numbered(contexts >> _TAIL << _TAIL | same >> (np.uint64(64) - _TAIL))
        return _Sent(places, question, places[one], contexts[one], [x[one] for x in longer], self.chance[places[one]])

    def message(self, sent: _Sent) -> dict[str, np.ndarray]:
        """What a bucket has to know of each question."""
        size = len(sent.contexts)
        return {
            "contexts": sent.contexts,
            "longer": np.stack(sent.longer, 1) if sent.longer else np.zeros((size, 0), np.uint32),
            "words": (self.keys[self.code[sent.one]] >> _HALF).astype(np.uint32),
            "chances": sent.chances.astype(np.float32),
            "counts": np.bincount(sent.question, self.learn[sent.places], size).astype(np.int32),
        }

    def hear(self, sent: _Sent, together: np.ndarray, totals: np.ndarray, kinds: np.ndarray) -> None:
        """Take the answers of a round that tested one length."""
        run = np.cumsum(_runs(sent.contexts)) - 1
        total, further, kinds = totals[run], (kinds & 1 > 0)[run], (kinds >> 1)[run]
        chance = np.where(total > 0, (together + kinds * sent.chances) / np.maximum(total + kinds, 1), sent.chances)
        self.chance[sent.places] = chance[sent.question]
        self.further[:] = False
        self.further[sent.places] = further[sent.question]
        self.often &= self.repeated()
        self.often[sent.places] = (together >= LEAST_COUNT)[sent.question]


def _small(values: np.ndarray) -> bytes:
    """The bytes of an array, compressed, after their number."""
    data = np.ascontiguousarray(values).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _array(value: pa.Scalar, kind: type) -> np.ndarray:
    data = value.as_py()
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"), kind)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each part of about PART_BYTES: its texts as numbers of its distinct words."""
    part, held, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        at = 0
        for texts in text_slices(batch["text"]):
            words = split_words(texts, lower=True)
            tokens = np.insert(words.hashes, words.first[1:], _END)
            held.append((tokens, np.diff(words.first) + 1, batch["id"].slice(at, len(texts)), batch["learn"].slice(at, len(texts))))
            at, size = at + len(texts), size + len(words.data)
            if size >= PART_BYTES:
                yield _packed(part, held)
                part, held, size = part + 1, [], 0
    if held:
        yield _packed(part, held)


def _packed(part: int, held: list[tuple]) -> pa.RecordBatch:
    tokens, lengths, ids, learn = zip(*held)
    coded = pa.array(np.concatenate(tokens)).dictionary_encode()
    lists = [pa.concat_arrays(x) for x in (ids, learn, [pa.array(n, pa.int64()) for n in lengths])]
    columns = [pa.array([part]), *[pa.ListArray.from_arrays([0, len(x)], x) for x in lists]]
    columns += [pa.array([_small(x.to_numpy())], pa.binary()) for x in (coded.dictionary, coded.indices)]
    return pa.record_batch(columns, ["part", "ids", "learn", "lengths", "keys", "codes"])


def _rows(bucket: np.ndarray, part: int, columns: dict[str, np.ndarray]) -> pa.Table:
    """One row for each run of equal buckets, with the columns' bytes."""
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    packed = {name: pa.array([_small(x) for x in np.split(values, cuts[1:])][: len(cuts)], pa.binary()) for name, values in columns.items()}
    return pa.table({"bucket": pa.array(bucket[cuts], pa.int64()), "part": pa.array(np.full(len(cuts), part), pa.int64()), **packed})


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each hash; never falls as the hash grows."""
    return ((hashes >> _TAIL) * np.uint64(buckets) >> (np.uint64(64) - _TAIL)).astype(np.int64)


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *[_array(x, kind) for x in column]])


def _sizes(column: pa.ChunkedArray) -> list[int]:
    """Number of 64-bit values in each row."""
    return [int.from_bytes(x.as_py()[:8], "little") // 8 for x in column]


def _cut(values: np.ndarray, sizes: list[int]) -> pa.Array:
    return pa.array([_small(x) for x in np.split(values, np.cumsum(sizes)[:-1])], pa.binary())


def _add_up(table: pa.Table) -> pa.Table:
    """Total count of each word of a bucket, given back to every part that sent it."""
    sizes = _sizes(table["keys"])
    _, place = np.unique(_joined(table["keys"], np.uint64), return_inverse=True)
    total = np.bincount(place, _joined(table["counts"], np.int64)).astype(np.int64)
    first = np.arange(len(sizes)) == 0
    tokens, kinds = pa.array(first * int(total.sum())), pa.array(first * int((total > 0).sum()))
    return pa.table([table["bucket"], table["part"], _cut(total[place], sizes), tokens, kinds], ["bucket", "part", "found", "tokens", "kinds"])


def _answer(number: int):
    def answer(table: pa.Table) -> pa.Table:
        """Test the contexts of a bucket, from the shortest to the longest."""
        contexts, words = _joined(table["contexts"], np.uint64), _joined(table["words"], np.uint32)
        chances, counts = _joined(table["chances"], np.float32).astype(float), _joined(table["counts"], np.int32)
        sizes = _sizes(table["contexts"])
        tested = tested_contexts(contexts, words, counts, chances)
        if number <= SINGLE_ROUNDS:
            starts = np.cumsum([0, *sizes[:-1]])
            first = _runs(contexts)
            first[starts] = True
            runs = np.add.reduceat(first, starts, dtype=np.int64)
            # Without a state it only matters whether both occur together often enough.
            together = np.where(tested.total > 0, tested.together, np.minimum(tested.together, LEAST_COUNT)).astype(np.uint32)
            kinds = np.where(tested.total > 0, tested.kinds, 0)[first].astype(np.int64) << 1 | tested.further[first]
            found = [_cut(together, sizes), _cut(tested.total[first].astype(np.int64), runs), _cut(kinds, runs)]
        else:
            chances, further = tested.chances, tested.further
            longer = [_array(x, np.uint32).reshape(size, -1) for x, size in zip(table["longer"], sizes)]
            for step in range(max(x.shape[1] for x in longer)):
                hashes = np.concatenate([x[:, step] if step < x.shape[1] else np.zeros(len(x), np.uint32) for x in longer])
                at = np.flatnonzero(further & (hashes > 0))
                if not len(at):
                    break
                further[:] = False
                contexts[at] = mix(contexts[at] * _ODD + hashes[at])
                tested = tested_contexts(contexts[at], words[at], counts[at], chances[at])
                chances[at], further[at] = tested.chances, tested.further
            found = [_cut(chances.astype(np.float32), sizes), *[pa.nulls(len(sizes), pa.binary())] * 2]
        numbers = pa.array(np.full(len(sizes), number), pa.int32())
        return pa.table([numbers, table["bucket"], table["part"], *found], ["round", "bucket", "part", "found", "totals", "kinds"])

    return answer


@contextmanager
def _storing(spark: SparkSession) -> Iterator[None]:
    """Run queries with the settings for stored tables, then put back the session's own."""
    before = {name: spark.conf.get(name, None) for name in _STORING}
    try:
        for name, value in _STORING.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def score_texts(documents: DataFrame, learn: str = "learn", text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Score every text with models learnt from the rows in which ``learn`` is true.

    Letters A to Z are folded; a text is its words and an end. Returns the id, ``learn``,
    ``n_tokens`` (words and the end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by word counts, each with 0.1 added) and ``score``
    (log10 probability by the suffix tree). Null texts count as empty; a null ``learn`` as
    false. Without any training text all counts are 0 and the tree has only its root.
    """
    plain = documents.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    kind = dict(plain.dtypes)["id"]
    total = text_bytes(plain, "text")
    buckets = total // BUCKET_BYTES + 1
    packed = plain.mapInArrow(_pack, f"part long, ids array<{kind}>, learn array<boolean>, lengths array<long>, keys binary, codes binary")
    spread = 4 * (total // PART_BYTES + 1)

    def by_part(table: DataFrame) -> DataFrame:
        """Keep a table dealt by part, so that no later round shuffles it again."""
        with _storing(table.sparkSession):
            dealt = table.repartition(spread, "part")
            return dealt.checkpoint() if checkpoint_dir(table.sparkSession) else dealt.persist(StorageLevel.DISK_ONLY)

    parts = by_part(packed)

    def send_words(table: pa.Table) -> pa.Table:
        row = {name: table[name][0] for name in table.column_names}
        part = _Part(row)
        order = np.argsort(part.keys)
        return _rows(_bucket(part.keys[order], buckets), row["part"].as_py(), {"keys": part.keys[order], "counts": part.word_counts()[order]})

    sent = parts.groupBy("part").applyInArrow(send_words, "bucket long, part long, keys binary, counts binary")
    counted = by_part(sent.groupBy("bucket").applyInArrow(_add_up, "bucket long, part long, found binary, tokens long, kinds long"))
    tokens, kinds = (x or 0 for x in counted.agg(F.sum("tokens"), F.sum("kinds")).first())
    none = F.lit(None).cast("binary")
    answers = word_counts = counted.select(F.lit(0).alias("round"), "bucket", "part", "found", none.alias("totals"), none.alias("kinds"))

    def resume(table: pa.Table, answers: pa.Table, rounds: int) -> tuple[dict[str, pa.Scalar], _Part]:
        """A part as it stands after so many rounds."""
        row = {name: table[name][0] for name in table.column_names}
        part, answers = _Part(row), answers.sort_by([("round", "ascending"), ("bucket", "ascending")])
        number = answers["round"].to_numpy()

        def told(k: int, **kinds: type) -> list[np.ndarray]:
            rows = answers.slice(int(np.searchsorted(number, k)), int((number == k).sum()))
            return [_joined(rows[name], kind) for name, kind in kinds.items()]

        counts = np.empty(len(part.keys), np.int64)
        counts[np.argsort(part.keys)] = told(0, found=np.int64)[0]
        part.start(counts, tokens, kinds)
        settled = SETTLED_ROUNDS if rounds >= SETTLED_ROUNDS and _SETTLED in number else 0
        if settled:
            part.go_on(*told(_SETTLED, found=np.float32, totals=np.float64, kinds=np.uint8))
        for k in range(settled + 1, rounds + 1):
            asked = part.ask(k)
            if k <= SINGLE_ROUNDS:
                part.hear(asked, *told(k, found=np.uint32, totals=np.int64, kinds=np.int64))
            else:
                part.chance[asked.places] = told(k, found=np.float32)[0][asked.question]
        return row, part

    def send_contexts(number: int):
        def send(table: pa.Table, answers: pa.Table) -> pa.Table:
            row, part = resume(table, answers, number - 1)
            asked = part.ask(number)
            return _rows(_bucket(asked.contexts, buckets), row["part"].as_py(), part.message(asked))

        return send

    def settle(table: pa.Table, answers: pa.Table) -> pa.Table:
        row, part = resume(table, answers, SETTLED_ROUNDS)
        found = {name: pa.array([_small(x)], pa.binary()) for name, x in part.settle(SETTLED_ROUNDS + 1).items()}
        return pa.table({"round": pa.array([_SETTLED], pa.int32()), "bucket": pa.array([0]), "part": pa.array([row["part"].as_py()]), **found})

    def with_parts(answers: DataFrame):
        return parts.groupBy("part").cogroup(answers.groupBy("part"))

    for number in range(1, SINGLE_ROUNDS + 2):
        asked = with_parts(answers).applyInArrow(send_contexts(number), _MESSAGES)
        answered = answers.unionByName(by_part(asked.groupBy("bucket").applyInArrow(_answer(number), _ANSWERS)))
        if number == SETTLED_ROUNDS:
            # Later rounds start from here instead of going through the first ones again.
            answered = by_part(with_parts(answered).applyInArrow(settle, _ANSWERS)).unionByName(word_counts)
        answers = answered

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        row, part = resume(table, answers, SINGLE_ROUNDS + 1)
        base = np.log10(part.known + ADDED) - np.log10(tokens + ADDED * (kinds + 1))
        each = ((part.known > 0).astype(np.int64)[part.code], base[part.code], np.log10(part.chance))
        sums = [np.add.reduceat(x, part.first) for x in each]
        sums[-1] += part.settled
        columns = [row["ids"].values, row["learn"].values, pa.array(part.length), *map(pa.array, sums)]
        return pa.table(columns, ["id", "learn", "n_tokens", "n_known", "base_score", "score"])

    schema = f"id {kind}, learn boolean, n_tokens long, n_known long, base_score double, score double"
    scored = with_parts(answers).applyInArrow(score, schema)
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long")).withColumnRenamed("id", id_column)
