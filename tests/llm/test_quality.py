"""Quality rules: counts compared with plain Python, and verdicts on labelled documents. Small texts are made up for the test."""

import random
import re

from feedforge.llm.quality import MEASURES, distance, fit_references, judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    duplicates = sum(line in lines[:i] for i, line in enumerate(lines))
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, duplicates, len(repeated), failed


def test_counts_equal_plain_python(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "a b c d e a b c d e", "é\x0b€ 𝄞\x0c|x\x85y\xa0z", "a b c d e f a b c d e", "x\n\nx\n \nx \nx"]
    texts += ["".join(rng.choice(["a", "b", "é ", " ", "\n", "# ", "b "]) for _ in range(rng.randrange(120))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id int, text string, lang string")
    rows = judge_quality(docs, fit_references(docs)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (*(r[m] for m in MEASURES), r.base_failed) == by_hand(texts[r.doc_id])
        assert r.kept == (not r.base_failed)  # without labels there is nothing to compare with


def test_clean_text_stays_and_junk_goes(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    labels = spark.read.parquet(f"{sf}/labels.parquet")
    references = fit_references(docs)
    judged = judge_quality(docs, references).join(labels, "doc_id").toPandas()
    assert judged[judged.quality == 1].kept.mean() > 0.95
    assert judged[judged.quality == 0].kept.mean() < 0.2


def test_long_and_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(300_000))
    rows = [(1, long, "en-GB"), (1, long, "en-GB"), (None, "the " * 3, "EN"), (2, "\0 x" * 40, "??")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    references = fit_references(docs)
    assert list(references) == ["en"]
    found = judge_quality(docs, references).collect()
    assert [r.n_words for r in found] == [300_000, 300_000, 3, 41] and found[0] == found[1]
    assert judge_quality(docs.limit(0), fit_references(docs.limit(0))).collect() == []


def test_distance_bounds():
    import numpy as np

    p, q = np.array([[0.5, 0.5, 0], [0, 0, 1.0]]), np.array([0.5, 0.5, 0])
    assert distance(p, q).tolist() == [0, 1]
