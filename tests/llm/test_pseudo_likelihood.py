"""Masked pseudo-likelihood scores: of order and disorder, of rare words, and of unseen documents."""

import random

import numpy as np
from pyspark.sql import functions as F

from feedforge.llm.pseudo_likelihood import CLASSES, Network, _places, classed, frequent_words, score_documents, train_network, word_counts


def test_places_point_at_the_words():
    texts = [b"", b"a bb ccc", b" ", b"dd e"]
    classes, begins = classed(texts, np.zeros(0, np.uint64))
    places = _places(begins)
    assert len(places) == 5 and (classes[places] > 0).all() and np.count_nonzero(classes) == 5
    assert np.diff(np.searchsorted(places, begins)).tolist() == [0, 3, 0, 2]


def test_ordered_text_scores_higher(spark):
    rng = random.Random(4)
    sentence = "the cat sat on a mat while one dog ran to the old red barn".split()
    texts = [" ".join(sentence * 6) for _ in range(600)] + [" ".join(rng.sample(sentence * 6, 90)) for _ in range(20)]
    table = spark.createDataFrame([*enumerate(texts), (-1, None), (-2, " "), (None, "the cat")], "doc_id bigint, text string").repartition(2)
    rows = {r.doc_id: r for r in score_documents(table).collect()}
    assert len(rows) == 623 and rows[-1][1:] == (0, 0.0, None) == rows[-2][1:]
    good, bad = (np.mean([rows[i].per_word for i in ids]) for ids in (range(600), range(600, 620)))
    assert good > bad + 1 and good > -np.log(CLASSES) / 2
    assert abs(rows[0].log_likelihood - rows[0].n_words * rows[0].per_word) < 1e-6


def test_rare_words_count_by_their_own_frequency(spark):
    # Invented words: all end alike, so they share a class once 800 more frequent words stand for themselves.
    frequent = [f"w{i}" for i in range(800)]
    texts = [" ".join(frequent)] * 40 + ["so station"] * 20 + ["so xqzvation"]
    rows = score_documents(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string").repartition(3)).collect()
    scores = {r.doc_id: r.log_likelihood for r in rows}
    assert len(rows) == 61 and abs(scores[40] - scores[60] - np.log(20)) < 1e-6


def test_empty_table(spark):
    assert score_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_neighbours_help_on_unseen_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    unseen = F.pmod(F.xxhash64("text"), F.lit(10)) == 0  # equal texts fall on the same side
    seen, tested = docs.where(~unseen), docs.where(unseen)
    frequent = frequent_words(word_counts(seen))
    known, _ = classed([(r.text or "").encode() for r in seen.select("text").collect()], frequent)
    classes, begins = classed([(r.text or "").encode() for r in tested.select("text").collect()], frequent)
    counts = np.bincount(known[known > 0], minlength=CLASSES) + 0.5
    by_frequency = np.log(counts / counts.sum())[classes[_places(begins)]].mean()
    by_network = Network(train_network(seen, frequent)).log_probabilities(classes, _places(begins)).mean()
    assert by_network > by_frequency + 0.2
