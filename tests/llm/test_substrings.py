"""Repeated passages, against a plain search of every window."""

import random

import numpy as np

from feedforge.llm.substrings import WINDOW, FirstHolders, cut_repeats, settled


def expected(docs):
    """For each row: its words, and which of them a window covers that an earlier document has."""
    windows = {}
    words = {d: (text or "").encode().split() for d, text in docs}
    for doc_id in sorted(words):
        for i in range(len(words[doc_id]) - WINDOW + 1):
            windows.setdefault(tuple(words[doc_id][i : i + WINDOW]), doc_id)
    result = {}
    for doc_id, own in words.items():
        gone = set()
        for i in range(len(own) - WINDOW + 1):
            if windows[tuple(own[i : i + WINDOW])] < doc_id:
                gone |= set(range(i, i + WINDOW))
        result[doc_id] = (len(own), len(gone), [w.decode() for i, w in enumerate(own) if i not in gone])
    return result


def check(spark, docs):
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    got = {r.doc_id: (r.n_words, r.n_removed, [w.decode() for w in (r.text or "").encode().split()]) for r in cut_repeats(table).collect()}
    assert got == expected(docs)


def test_random_passages(spark):
    rng = random.Random(5)
    passages = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(5, 40))] for _ in range(12)]
    docs = []
    for doc_id in range(150):
        words = [w for _ in range(rng.randint(0, 4)) for w in rng.choice(passages)[rng.randint(0, 5) :]]
        docs.append((doc_id * 7 - 300, "".join(w + rng.choice([" ", "\n", "  ", "\t"]) for w in words)))
    check(spark, docs)


def test_a_task_sends_a_common_window_on_only_while_its_first_document_is_new():
    rng = np.random.default_rng(2)
    for slots in (1, 7, 1000):
        holders, first, sent = FirstHolders(slots), {}, {}
        for _ in range(60):
            windows, ids = rng.integers(0, 40, 30).astype(np.uint64), rng.integers(-50, 5000, 30)
            windows[:5] = 3
            for window, doc_id in zip(windows.tolist(), ids.tolist()):
                first[window] = min(first.get(window, doc_id), doc_id)
            found, owners, start = settled(windows, ids, np.arange(30, dtype=np.int32), holders)
            assert sorted(np.where(start < 0, -1 - start, start)) == list(range(30))
            for window, doc_id in zip(found[start >= 0].tolist(), owners[start >= 0].tolist()):
                sent.setdefault(window, []).append(doc_id)
        assert {window: min(ids) for window, ids in sent.items()} == first
        assert slots < 1000 or len(sent[3]) < 15


def test_common_passage_over_many_slices(spark):
    shared = " ".join(f"s{i}" for i in range(20))
    order = random.Random(8).sample(range(1500), 1500)
    check(spark, [(i, f"own{i} {shared} tail{i % 40}") for i in order])


def test_odd_texts(spark):
    shared = " ".join(f"w{i}" for i in range(13))
    long = " ".join(f"x{i % 5000}" for i in range(60_000))
    docs = [(1, None), (2, ""), (3, " \n "), (4, shared), (5, f"é {shared}　ß"), (6, shared + " " + shared), (7, long), (8, "y " + long), (9, "z" * 200_000), (10, shared[:-1])]
    check(spark, docs)


def test_keeps_rows_and_clashing_columns(spark):
    text = " ".join(str(i) for i in range(20))
    table = spark.createDataFrame([(1, text, 5, "a"), (None, text, 6, "b"), (1, text, 7, None), (2, text, 8, "c")], "doc_id bigint, text string, n_words bigint, starts string")
    got = cut_repeats(table)
    assert got.columns == ["doc_id", "text", "n_words", "starts", "n_removed"]
    assert sorted((r.doc_id or 0, r.n_removed, r.starts or "") for r in got.collect()) == [(0, 0, "b"), (1, 0, ""), (1, 0, "a"), (2, 20, "c")]


def test_counts_replace_columns_in_any_case_and_other_columns_stay(spark):
    text = " ".join(str(i) for i in range(20))
    rows = [(["x"], text, "old", 1, 2.5), (None, text + " end", None, 2, None)]
    table = spark.createDataFrame(rows, "`a.b` array<string>, text string, N_Removed string, doc_id int, score double")
    got = cut_repeats(table)
    assert got.columns == ["a.b", "text", "n_removed", "doc_id", "score", "n_words"]
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[3]) == [(["x"], text, 0, 1, 2.5, 20), (None, "end", 20, 2, None, 21)]


def test_empty_table(spark):
    assert cut_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
