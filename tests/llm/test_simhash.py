"""SimHash fingerprints and their groups, against plain Python over all pairs."""

import random
from itertools import combinations

import xxhash

from feedforge.llm import simhash
from feedforge.llm.components import connected_components
from feedforge.llm.simhash import near_duplicates, position_triples, without_near_duplicates


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def plain_groups(prints, most_bits=4):
    group = {d: d for d in prints}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= most_bits:
            x, y = sorted((root(a), root(b)))
            group[y] = x
    return {d: root(d) for d in prints}


def test_any_four_positions_contain_an_indexed_triple():
    triples = [set(t) for t in position_triples()]
    assert len(triples) == 20
    assert all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LIST_BLOCK", 16)
    rng = random.Random(3)
    docs = [(0, None), (1, ""), (2, " \t"), (3, "One two"), (4, "ONE two"), (5, "Éa ßb c　d e")]
    for family in range(12):
        words = [f"w{rng.randint(0, 999)}" for _ in range(120)]
        for _ in range(rng.choice([1, 3, 60])):
            words = words[:]
            words[rng.randrange(120)] = f"n{rng.randint(0, 99)}"
            docs.append((len(docs), " ".join(words)))
    rng.shuffle(docs)
    got = near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5)).collect()
    prints = {d: plain_fingerprint(text) for d, text in docs}
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == plain_groups(prints)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(50))
    docs = spark.createDataFrame([(5, text, 1), (3, text.upper(), 2), (3, text.upper(), 2), (8, "other words", 3), (None, text, 4)], "doc_id bigint, text string, component_id int")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.component_id) for r in kept.collect()) == [(0, 4), (3, 2), (8, 3)]


def test_other_texts_under_a_repeated_doc_id_stay(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(50)) for x in ("first", "second", "third"))
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (2, b), (3, b), (3, c), (None, c)], "doc_id bigint, text string")
    kept = [(r.doc_id, r.text) for r in without_near_duplicates(docs).collect()]
    assert sorted(text for doc_id, text in kept if doc_id) == sorted([a, b, c]) and (None, c) in kept


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(1, None), (2, 2)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 40)}}
