"""Scoring documents by masked pseudo-likelihood.

A small network predicts every word from the two words on either side, as if it were masked. A document's
score is the sum of the log-probabilities that its words get. Words are classed: frequent ones stand for
themselves, others share a class with words of like endings. The network predicts a class in two
steps, first its group and then the class in the group, which keeps both layers small. The probability of a
word is that of its class times the word's share of the class, which word counts give.

Word counts come from all documents. They grow with the corpus, so those of rare words stay in a table that
the words of the documents are joined to by hash. Training starts on a bounded sample, which gives all tasks the same
first weights; then each task trains on every document of its partition, and the weights are
averaged by the number of words behind them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.llm.common import raw_texts, sampled, saved, slices
from feedforge.llm.substrings import word_bounds, word_hashes

GROUPS, GROUP = 32, 32
CLASSES = GROUPS * GROUP
#: Classes of rare words, by their last three bytes; class 0 stands outside the text.
ENDINGS = 256
FREQUENT = CLASSES - ENDINGS - 1
WIDTH = 16
OFFSETS = (-2, -1, 1, 2)
#: Documents for the first weights, and passes over them.
SAMPLE_DOCS, SAMPLE_PASSES = 500, 4
STEP_WORDS = 4096
RATE = 0.1
_SHAPES = {"near": (len(OFFSETS), CLASSES, WIDTH), "group": (WIDTH + 1, GROUPS), "inner": (GROUPS, WIDTH + 1, GROUP)}


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, ending, count``: how often all documents together have each word, by its hash, and its class if it is rare."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = np.frombuffer(b"\n".join(raw_texts(batch.column(0))), np.uint8)
            starts, ends = word_bounds(data)
            words, first, counts = np.unique(word_hashes(data, starts, ends), return_index=True, return_counts=True)
            columns = words.view(np.int64), ending_classes(data, starts[first], ends[first]), counts
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["word", "ending", "count"])

    counts = docs.select("text").mapInArrow(run, "word bigint, ending bigint, count bigint")
    return counts.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("count").alias("count"))


def frequent_words(counts: DataFrame) -> np.ndarray:
    """Sorted hashes of the most frequent words."""
    top = counts.orderBy(F.desc("count"), "word").limit(FREQUENT).collect()
    return np.sort(np.array([row.word for row in top], np.int64).view(np.uint64))


def rare_shares(counts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``word, share``: the log of each rare word's share of all words in its class."""
    rare = counts.where(~F.col("word").isin(frequent.view(np.int64).tolist()))
    totals = rare.groupBy("ending").agg(F.sum("count").alias("total"))
    return rare.join(F.broadcast(totals), "ending").select("word", F.log(F.col("count") / F.col("total")).alias("share"))


def ending_classes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Classes of the words as rare ones."""
    ending = np.zeros(len(starts), np.uint32)
    for back in (1, 2, 3):
        ending = ending * np.uint32(257) + np.where(ends - back >= starts, data[ends - back], 0).astype(np.uint32)
    return 1 + FREQUENT + ((ending * np.uint32(2654435761)) >> np.uint32(24)).astype(np.int64)


def classed(texts: list[bytes], frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all words, with two zeros before each text and after the last; and where each text begins."""
    return _classed_words(texts, frequent)[:2]


def _classed_words(texts: list[bytes], frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``classed`` returns, and the hashes of all words."""
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    starts, ends = word_bounds(data)
    words = word_hashes(data, starts, ends)
    classes = ending_classes(data, starts, ends)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
        classes = np.where(frequent[at] == words, 1 + at, classes)
    upto = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts]))
    begins = np.concatenate(([0], upto)) + 2 * np.arange(1, len(texts) + 2)
    padded = np.zeros(len(words) + 2 * len(texts) + 2, np.int64)
    padded[np.arange(len(words)) + np.repeat(begins[:-1] - np.concatenate(([0], upto[:-1])), np.diff(upto, prepend=0))] = classes
    return padded, begins, words


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(np.minimum(x, 60))  # the hidden layer is bounded, so this only guards against overflow
    return x / (x @ np.ones((x.shape[1], 1), x.dtype))


class Network:
    """The window network; ``flat`` holds all weights."""

    def __init__(self, flat: np.ndarray | None = None):
        sizes = [int(np.prod(shape)) for shape in _SHAPES.values()]
        self.flat = np.random.default_rng(0).normal(0, 0.1, sum(sizes)).astype(np.float32) if flat is None else flat.astype(np.float32)
        parts = np.split(self.flat, np.cumsum(sizes)[:-1])
        self.near, self.group, self.inner = (part.reshape(shape) for part, shape in zip(parts, _SHAPES.values()))
        self.seen = {name: np.full(shape, 1e-2, np.float32) for name, shape in _SHAPES.items()}

    def _forward(self, classes: np.ndarray, at: np.ndarray) -> tuple:
        hidden = np.ones((len(at), WIDTH + 1), np.float32)
        hidden[:, :-1] = np.tanh(sum(self.near[i][classes[at + offset]] for i, offset in enumerate(OFFSETS)))
        return hidden, _softmax(hidden @ self.group)

    def log_probabilities(self, classes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Of the words at these places, each given its neighbours."""
        out = np.zeros(len(at))
        for begin in range(0, len(at), 1 << 15):
            some = at[begin : begin + (1 << 15)]
            some = some[order := np.argsort((classes[some] // GROUP).astype(np.uint8), kind="stable")]
            hidden, groups = self._forward(classes, some)
            group, member = np.divmod(classes[some], GROUP)
            found = np.log(groups[np.arange(len(some)), group] + 1e-12)
            bounds = np.searchsorted(group, np.arange(GROUPS + 1))
            for g, (a, b) in enumerate(zip(bounds, bounds[1:])):
                if a < b:
                    found[a:b] += np.log(_softmax(hidden[a:b] @ self.inner[g])[np.arange(b - a), member[a:b]] + 1e-12)
            out[begin + order] = found
        return out

    def _update(self, name: str, part, change: np.ndarray) -> None:
        """An Adagrad step on a part of the weights."""
        seen = self.seen[name]
        seen[part] += change * change
        getattr(self, name)[part] -= RATE * change / np.sqrt(seen[part])

    def train(self, classes: np.ndarray, at: np.ndarray) -> None:
        """One pass over the words at these places."""
        for begin in range(0, len(at), STEP_WORDS):
            some = at[begin : begin + STEP_WORDS]
            some = some[np.argsort((classes[some] // GROUP).astype(np.uint8), kind="stable")]
            hidden, error = self._forward(classes, some)
            group, member = np.divmod(classes[some], GROUP)
            error[np.arange(len(some)), group] -= 1
            back = error @ self.group.T
            self._update("group", slice(None), hidden.T @ error / len(some))
            bounds = np.searchsorted(group, np.arange(GROUPS + 1))
            for g, (a, b) in enumerate(zip(bounds, bounds[1:])):
                if a < b:
                    wrong = _softmax(hidden[a:b] @ self.inner[g])
                    wrong[np.arange(b - a), member[a:b]] -= 1
                    back[a:b] += wrong @ self.inner[g].T
                    self._update("inner", g, hidden[a:b].T @ wrong / len(some))
            back = (back * (1 - hidden * hidden))[:, :-1] / len(some)
            for i, offset in enumerate(OFFSETS):
                near = classes[some + offset]
                order = np.argsort(near.astype(np.uint16), kind="stable")
                words, first = np.unique(near[order], return_index=True)
                self._update("near", (i, words), np.add.reduceat(back[order], first))


def _places(begins: np.ndarray) -> np.ndarray:
    """Places of the words, given where texts begin and two zeros lie between them."""
    inside = np.ones(begins[-1], bool)
    inside[:2] = False
    for back in (1, 2):
        inside[begins[1:] - back] = False
    return np.flatnonzero(inside)


def train_network(docs: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """Weights trained on all documents."""
    start = Network()
    texts = [(row.text or "").encode() for row in sampled(docs, SAMPLE_DOCS).select("text").collect()]
    if not texts:
        return start.flat
    classes, begins = classed(texts, frequent)
    for _ in range(SAMPLE_PASSES):
        start.train(classes, np.random.default_rng(1).permutation(_places(begins)))
    first = start.flat

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, words = Network(first.copy()), 0
        for batch in batches:
            for part in slices(batch):
                classes, begins = classed(raw_texts(part.column(0)), frequent)
                places = _places(begins)
                network.train(classes, np.random.default_rng(len(places)).permutation(places))
                words += len(places)
        if words:
            columns = np.arange(len(first)), network.flat.astype(float) * words, np.full(len(first), words)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["i", "weight", "words"])

    trained = docs.select("text").mapInArrow(run, "i bigint, weight double, words bigint")
    mean = trained.groupBy("i").agg((F.sum("weight") / F.sum("words")).alias("weight")).toArrow()
    weights = first.copy()
    weights[mean["i"].to_numpy()] = mean["weight"].to_numpy()
    return weights


def _rare_words(words: np.ndarray, classes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct rare words: the text, the word's hash, and how often the text has it."""
    rare = np.flatnonzero(classes > FREQUENT)
    words, owners = words[rare], owners[rare]
    order = np.lexsort((words, owners))
    words, owners = words[order], owners[order]
    first = np.flatnonzero(np.concatenate(([True], (words[1:] != words[:-1]) | (owners[1:] != owners[:-1])))[: len(words)])
    return owners[first], words[first], np.diff(first, append=len(words))


def score_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, log_likelihood, per_word`` of every row, by a network trained on the same documents.

    ``log_likelihood`` sums the log-probability of each word given the words beside it; ``per_word`` is its mean.
    A text without words, null among them, has the sum 0 and a null mean.
    """
    counts = saved(word_counts(docs))
    frequent = frequent_words(counts)
    weights = train_network(docs, frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A record of each text with the score of its classes, and one of each rare word in it with its count."""
        network, row = Network(weights), TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch):
                classes, begins, words = _classed_words(raw_texts(part.column(1)), frequent)
                places = _places(begins)
                sums = np.concatenate(([0.0], np.cumsum(network.log_probabilities(classes, places))))
                ends = np.searchsorted(places, begins)
                rows = row + np.arange(part.num_rows)
                row += part.num_rows
                # A text's own record has no word to be joined by; its number spreads such records over the tasks.
                columns = [pa.array(rows), pa.array(rows), part.column(0), pa.array(np.diff(ends)), pa.array(np.diff(sums[ends]))]
                yield pa.RecordBatch.from_arrays(columns, names)
                owners, rare, times = _rare_words(words, classes[places], np.repeat(rows, np.diff(ends)))
                nothing = pa.nulls(len(rare), pa.int64())
                columns = [pa.array(owners), pa.array(rare.view(np.int64)), nothing, nothing, pa.array(times.astype(float))]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["row", "word", "doc_id", "n_words", "amount"]
    records = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "row bigint, word bigint, doc_id bigint, n_words bigint, amount double")
    joined = records.join(rare_shares(counts, frequent), "word", "left")
    part = F.when(F.col("n_words").isNull(), F.col("amount") * F.col("share")).otherwise(F.col("amount"))
    scored = joined.select("row", "doc_id", "n_words", part.alias("part")).groupBy("row")
    scored = scored.agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.sum("part").alias("log_likelihood")).drop("row")
    return scored.withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
