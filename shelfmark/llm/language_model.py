"""Log-probabilities of whole texts under a log-bilinear model learned from the corpus.

- Words are counted over all training texts, by Spark.  The most frequent ones are
  the classes of the neural model, and all others share one class more.
- The model predicts the class of a word from the two words before it: both words'
  vectors, weighted by place, are summed and multiplied with the class's own vector.
  It is trained in numpy by noise-contrastive estimation.  Every task learns from its
  own texts and the results are averaged, a few rounds long, each over texts of its own.
- Within the shared class, a word's probability comes from its count.

Scores are normalised over all words: as the model is bilinear, the normalisers of all
pairs of words before are one product of two matrices.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.storage import TEXT_ROWS, stored

CLASSES = 2048
DIMENSIONS = 32
ROUNDS = 4  # of averaging; a training text belongs to one of them
BATCH = 8192  # words
NOISE = 32  # noise words, shared by a batch
STEP = 0.03

# Words whose counts every task has at hand, at most; the rest are joined.  Longer
# words are never among them, so that the table's bytes are bounded too.
COMMON_WORDS = 1 << 18
COMMON_BYTES = 64
COUNTED_WORDS = 1 << 19  # that a task counts before it hands them on

END = b""  # no word is empty
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))  # A-Z to a-z


def words_of(text: str | None) -> list[bytes]:
    """The words of a whole text, and the end."""
    return [*(text or "").encode().translate(LOWER).split(), END]


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n, n_all``: uses in training texts and in all; ``texts`` has ``text, held_out``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emptied() -> Iterator[pa.RecordBatch]:
            for held_out, words in found.items():
                n = np.fromiter(words.values(), np.int64, len(words))
                columns = {"word": pa.array(list(words), pa.binary()), "n": n * (not held_out), "n_all": n}
                yield from pa.table(columns).to_batches(1 << 16)
                words.clear()

        found = {False: Counter(), True: Counter()}
        for batch in batches:
            for text, held_out in zip(batch["text"], batch["held_out"].to_pylist()):
                found[held_out].update(words_of(text.as_py()))
            if sum(map(len, found.values())) > COUNTED_WORDS:
                yield from emptied()
        yield from emptied()

    counted = texts.select("text", "held_out").mapInArrow(count, "word binary, n long, n_all long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_all").alias("n_all"))


@dataclass(frozen=True)
class Totals:
    """Of the training words: how many, how many different, how many in the shared
    class, different there, and those there that were used once and twice."""

    words: int
    distinct: int
    shared: int
    shared_distinct: int
    once: int
    twice: int

    def base(self, n, log10=np.log10):
        """Log10 probability of a word used ``n`` times, whatever stands before it."""
        return log10((n + 1) / float(self.words + self.distinct + 1))

    def within_shared(self, n, known, log10=np.log10):
        """Log10 probability of a word of the shared class in it; ``known`` is 1 if ``n`` > 0, else 0.

        Every count is lowered by the same discount.  What this frees is dealt out
        evenly over all known words and one unknown.
        """
        if not self.shared:
            return n * 0.0
        discount = self.once / (self.once + 2 * self.twice) if self.once else 0.5
        even = discount * self.shared_distinct / (self.shared_distinct + 1)
        return log10((n - known * discount + even) / float(self.shared))


class Vocabulary:
    """The common words with their counts; the first ones are classes of their own.

    Class 0 is the end of a text, the last class is shared by all other words.
    """

    def __init__(self, words: list[bytes], n: np.ndarray, classes: int):
        self.words, self.n = b"\n".join(words), n  # words have no line feeds
        self.shared = min(classes - 1, max(1, int((n > 0).sum())))

    def codes(self) -> dict[bytes, int]:
        return dict(zip(self.words.split(b"\n"), range(len(self.n))))

    def class_counts(self, words: int) -> np.ndarray:
        own = self.n[: self.shared]
        return np.append(own, words - own.sum())


def vocabulary(counts: DataFrame, classes: int = CLASSES) -> tuple[Vocabulary, Totals]:
    """The most frequent of the counted words, and sums over all of them."""
    level = F.floor(F.log2("n_all") * 16)
    short = counts.filter(F.length("word") <= COMMON_BYTES)
    levels = short.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()  # some hundreds
    fitting = np.cumsum([r["count"] for r in levels]) <= COMMON_WORDS
    least = min((r.level for r, fits in zip(levels, fitting) if fits), default=0)
    found = short.filter((level >= least) | (F.col("word") == END)).select("word", "n").collect()
    ranked = sorted(((bytes(r.word), r.n) for r in found if r.word), key=lambda r: (-r[1], r[0]))
    ends = sum(r.n for r in found if not r.word)
    common = Vocabulary([END, *(w for w, _ in ranked)], np.array([ends, *(n for _, n in ranked)], np.int64), classes)
    uses = [F.count_if(c) for c in (F.col("n") > 0, F.col("n") == 1, F.col("n") == 2)]
    words, distinct, once, twice = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), *uses).first()
    own = common.n[: common.shared]
    return common, Totals(
        words, distinct, words - int(own.sum()), distinct - int((own > 0).sum()), once - int((own == 1).sum()), twice - int((own == 2).sum())
    )


ENCODED = "n_tokens long, n_known long, base double, shared double, classes binary, rare map<binary,long>"


def encoded(texts: DataFrame, common: Vocabulary, totals: Totals) -> DataFrame:
    """``texts`` with their words as classes, sums over the common ones, and the rare words.

    Column ``text`` is left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = common.codes().get
        known = common.n > 0
        base = totals.base(common.n)
        within = totals.within_shared(common.n, known)
        within[: common.shared] = 0.0
        for batch in batches:
            columns = {name: [] for name in ("n_tokens", "n_known", "base", "shared", "classes", "rare")}
            for text in batch["text"]:
                words = words_of(text.as_py())
                codes = np.fromiter(map(find, words, repeat(-1)), np.int32, len(words))
                own = codes[codes >= 0]
                columns["n_tokens"].append(len(words))
                columns["n_known"].append(int(known[own].sum()))
                columns["base"].append(float(base[own].sum()))
                columns["shared"].append(float(within[own].sum()))
                columns["classes"].append(np.where(codes < 0, common.shared, np.minimum(codes, common.shared)).astype(np.uint16).tobytes())
                columns["rare"].append(list(Counter(words[i] for i in np.flatnonzero(codes < 0).tolist()).items()))
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.map_(pa.binary(), pa.int64())]
            made = [pa.array(values, kind) for values, kind in zip(columns.values(), kinds)]
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, *made], [*rest.schema.names, *columns])

    rest = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema if f.name != "text")
    return texts.mapInArrow(encode, f"{rest}, {ENCODED}")


class Model:
    """Word vectors before and after, weights of the two places before, and biases, in one array."""

    def __init__(self, values: np.ndarray, classes: int, dimensions: int):
        self.values, self.classes, self.dimensions = values, classes, dimensions
        size = classes * dimensions
        self.before = values[:size].reshape(classes, dimensions)
        self.after = values[size : 2 * size].reshape(classes, dimensions)
        self.places = values[2 * size : 2 * size + 2 * dimensions].reshape(2, dimensions)
        self.bias = values[2 * size + 2 * dimensions :]

    def __reduce__(self):
        return Model, (self.values, self.classes, self.dimensions)

    @classmethod
    def untrained(cls, share: np.ndarray, dimensions: int) -> Model:
        """Gives each class its share, whatever stands before."""
        model = cls(np.zeros(len(share) * (2 * dimensions + 1) + 2 * dimensions, np.float32), len(share), dimensions)
        model.before[:] = np.random.default_rng(1).normal(0, 0.1, model.before.shape)
        model.places[:] = 1
        model.bias[:] = np.log(share)
        return model

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of every class after every class at each place, and the normalisers of all pairs."""
        near, far = ((self.before * place) @ self.after.T for place in self.places)
        tops = [scores.max(axis=1, keepdims=True) for scores in (near, far)]
        mass = np.exp(near - tops[0] + self.bias) @ np.exp(far - tops[1]).T
        return near, far, np.log(np.maximum(mass, np.finfo(mass.dtype).tiny)) + tops[0] + tops[1].T


def contexts(classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class before each one, and the one before that; before a text stand two ends."""
    one = np.where(first, 0, np.roll(classes, 1))
    return one, np.where(first, 0, np.roll(one, 1))


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The classes of several texts in a row, and where each text begins."""
    texts = [np.frombuffer(classes.as_py(), np.uint16) for classes in column]
    lengths = np.array([len(t) for t in texts], np.int64)
    return np.concatenate(texts).astype(np.int64), np.cumsum(lengths) - lengths


def _add_rows(target: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each of ``rows`` to the row of ``target`` it belongs to; several may share one."""
    width = target.shape[1]
    np.add.at(target.reshape(-1), (at[:, None] * width + np.arange(width)).ravel(), rows.ravel())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.exp(-x)
    x += 1
    return np.reciprocal(x, out=x)


def learn(model: Model, squares: np.ndarray, share: np.ndarray, words: np.ndarray, one: np.ndarray, two: np.ndarray, noise: np.ndarray) -> None:
    """One step: tell the words that follow ``one`` and ``two`` from noise words.

    ``squares`` are the sums of squared gradients, which set the size of each value's step.
    """
    # Equal rows of three words have equal gradients, so each is worked out once.
    rows, times = np.unique((one * model.classes + two) * model.classes + words, return_counts=True)
    before, words = np.divmod(rows, model.classes)
    one, two = np.divmod(before, model.classes)
    times = times.astype(np.float32)
    step = Model(np.zeros_like(model.values), model.classes, model.dimensions)
    expected = np.log(share * len(noise)).astype(np.float32)
    near, far, after, others = model.before[one], model.before[two], model.after[words], model.after[noise]
    context = near * model.places[0] + far * model.places[1]
    real = times * (1 - _sigmoid(np.einsum("ij,ij->i", context, after) + model.bias[words] - expected[words]))
    false = _sigmoid(context @ others.T + (model.bias[noise] - expected[noise]))
    false *= -times[:, None]
    after *= real[:, None]
    after += false @ others  # the gradient of the context
    _add_rows(step.after, words, real[:, None] * context)
    _add_rows(step.after, noise, false.T @ context)
    step.bias += np.bincount(words, real, model.classes) + np.bincount(noise, false.sum(axis=0), model.classes)
    step.places[:] = np.einsum("ij,ij->j", after, near), np.einsum("ij,ij->j", after, far)
    _add_rows(step.before, one, after * model.places[0])
    _add_rows(step.before, two, after * model.places[1])
    squares += step.values**2
    model.values += STEP * step.values / np.sqrt(squares)


PART = 1 << 14  # values that are averaged together


def train(texts: DataFrame, counts: np.ndarray, dimensions: int = DIMENSIONS, rounds: int = ROUNDS) -> Model:
    """Fit a model to ``texts`` (``round, classes``); ``counts`` are the classes' uses in them.

    In every round each task goes on from the same model, over its texts of that round.
    """
    share = (counts + 0.5) / (counts + 0.5).sum()
    model = Model.untrained(share, dimensions)
    squares = np.ones_like(model.values)

    def teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sums = Model(model.values.copy(), model.classes, dimensions), squares.copy()
        # Noise of its own for every task, and the same again if the task is repeated.
        random, seen, edges = np.random.default_rng([number, TaskContext.get().partitionId()]), 0, np.cumsum(share)
        for batch in batches:
            if not batch.num_rows:
                continue
            words, starts = joined(batch["classes"])
            first = np.zeros(len(words), bool)
            first[starts] = True
            one, two = contexts(words, first)
            for at in range(0, len(words), BATCH):
                some = slice(at, at + BATCH)
                noise = np.minimum(np.searchsorted(edges, random.random(NOISE)), len(share) - 1)
                learn(own, sums, share, words[some], one[some], two[some], noise)
            seen += len(words)
        if seen:
            values = np.concatenate([own.values, sums])
            parts = [values[i : i + PART].tobytes() for i in range(0, len(values), PART)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts))), pa.array([seen] * len(parts)), pa.array(parts)], ["part", "words", "content"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for part, words, content in zip(*(batch.column(i).to_pylist() for i in range(3))):
                total = sums.setdefault(part, [0, 0.0])
                total[0] += words
                total[1] += words * np.frombuffer(content, np.float32).astype(float)
        means = [(total / words).astype(np.float32).tobytes() for words, total in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(means, pa.binary())], ["part", "content"])

    for number in range(rounds):
        taught = texts.filter(F.col("round") == number).select("classes").mapInArrow(teach, "part long, words long, content binary")
        means = taught.repartition("part").mapInArrow(average, "part long, content binary").collect()  # one model
        if means:
            values = np.frombuffer(b"".join(bytes(r.content) for r in sorted(means)), np.float32)
            model, squares = Model(values[: len(squares)].copy(), model.classes, dimensions), values[len(squares) :].copy()
    return model


def class_scores(texts: DataFrame, model: Model) -> DataFrame:
    """``row, log10``: the log10 probability of each text's row of classes."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, far, normaliser = model.tables()
        for batch in batches:
            if not batch.num_rows:
                continue
            words, starts = joined(batch["classes"])
            first = np.zeros(len(words), bool)
            first[starts] = True
            one, two = contexts(words, first)
            logs = (near[one, words] + far[two, words] + model.bias[words] - normaliser[one, two]).astype(float)
            sums = np.add.reduceat(logs, starts) / np.log(10)
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(sums)], ["row", "log10"])

    return texts.select("row", "classes").mapInArrow(score, "row long, log10 double")


def text_scores(docs: DataFrame, held_out: Column, rounds: int = ROUNDS) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of each of ``docs``.

    The model learns from the texts for which ``held_out`` isn't true.  ``n_known`` counts
    the words (and the end) that occur there, ``train_tokens`` all of them.  ``base_score`` is the text's log10
    probability by the words' counts alone, ``score`` the model's.  All unknown words are one word to both.

    A null text is an empty one, which has only its end.  Rows that repeat an id are scored each by its own text.
    """
    plain = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("string"))
    counts = stored(word_counts(plain), "word-counts", TEXT_ROWS)
    common, totals = vocabulary(counts)
    learning = F.when(~F.col("held_out"), F.pmod(F.xxhash64("text"), F.lit(rounds)).cast("int"))
    rows = encoded(plain.withColumn("round", learning), common, totals).withColumn("row", F.monotonically_increasing_id())
    texts = stored(rows, "texts-as-classes", TEXT_ROWS)
    model = train(texts, common.class_counts(totals.words), rounds=rounds)

    n, times = F.col("n"), F.col("times")
    known = (n > 0).cast("long")
    rare = (
        texts.select("row", F.explode("rare").alias("word", "times"))
        .join(counts, "word")
        .groupBy("row")
        .agg(
            F.sum(times * known).alias("rare_known"),
            F.sum(times * totals.base(n, F.log10)).alias("rare_base"),
            F.sum(times * totals.within_shared(n, known, F.log10)).alias("rare_shared"),
        )
    )
    none = F.lit(0)
    return (
        texts.drop("classes", "rare")
        .join(class_scores(texts, model), "row")
        .join(rare, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_known") + F.coalesce("rare_known", none)).alias("n_known"),
            F.lit(totals.words).cast("long").alias("train_tokens"),
            (F.col("base") + F.coalesce("rare_base", none)).alias("base_score"),
            (F.col("log10") + F.col("shared") + F.coalesce("rare_shared", none)).alias("score"),
        )
    )
