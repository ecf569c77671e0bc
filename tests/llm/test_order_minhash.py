"""Order MinHash fingerprints: equal for equal texts, sensitive to edits and to order."""

import random

import numpy as np

from feedforge.llm.order_minhash import SLOTS, fingerprint, likeness, order_minhash


def alike(a, b):
    return np.mean(np.frombuffer(order_minhash(a), "u2") == np.frombuffer(order_minhash(b), "u2"))


def words(rng, n):
    return [f"{rng.randrange(10**6)}".encode() for _ in range(n)]


def test_likeness_falls_with_edits_and_with_reordering():
    rng = random.Random(1)
    base = words(rng, 400)
    few, many = base[:], base[:]
    for i in range(0, 400, 80):
        few[i] = b"edited"
    for i in range(0, 400, 5):
        many[i] = b"edited"
    moved = base[:]
    rng.shuffle(moved)
    text, near, far, shuffled, other = (b" ".join(x) for x in (base, few, many, moved, words(rng, 400)))
    assert alike(text, text) == 1
    assert alike(text, near) > 0.8 > alike(text, far) > 0.1 > alike(text, other)
    assert alike(text, near) > alike(text, shuffled)


def test_no_jump_at_any_length():
    text = np.random.default_rng(4).integers(97, 123, (1 << 24) - 20, np.uint8).tobytes()
    assert alike(text, text + b"a hundred bytes more" * 5) > 0.9


def test_column_and_odd_texts(spark):
    texts = [None, "", "a", "é", "aaaaaaaa", "a" * 300_000, "short text", "short text"]
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("print", fingerprint("text"))
    found = {r.id: bytes(r.print) for r in table.collect()}
    assert {len(x) for x in found.values()} == {2 * SLOTS}
    assert found[0] == found[1] and found[6] == found[7] and found[2] != found[3]
    pair = spark.createDataFrame([(found[6], found[6], found[2])], "a binary, b binary, c binary")
    assert pair.select(likeness(pair.a, pair.b), likeness(pair.a, pair.c)).first()[:] == (1.0, 0.0)
