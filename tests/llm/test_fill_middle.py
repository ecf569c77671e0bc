"""Fill-in-the-middle: compared with a plain cut by regular expression. All texts are made up for the test."""

import hashlib
import random
import re

from feedforge.llm.fill_middle import fill_in_middle, restored

ROWS = [None, "", "\n", "\n\n\n", "one", "one\n", "a\nb", "é\nüü\n\n\r\nz", "has <S> in it\nx", "x" * 9 + "\n" + "y" * 7, "<P", "a<\n<S\n>\n" * 3]


def by_hand(doc_id, text, percent=100, suffix_first=50):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= percent:
        return text, len(units), "plain", None, None
    if h4 % 100 < suffix_first:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", len(units), "spm", len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", len(units), "psm", len(prefix), len(middle)


def test_equals_a_plain_cut(spark):
    rng = random.Random(5)
    texts = ROWS + ["".join(rng.choice("ab\né\n€𝄞<SPM> ") for _ in range(rng.randrange(60))) for _ in range(400)] + ["long line é\n" * 200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for percent in (100, 60):
        made = fill_in_middle(docs, percent=percent)
        rows = made.withColumn("back", restored(made.text, made.form)).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert (r.text, r.n_lines, r.form, r.prefix_chars, r.middle_chars) == by_hand(r.doc_id, texts[r.doc_id], percent)
            assert r.back == (texts[r.doc_id] or "")


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a\nb\n", "x", 1), (None, "a\nb\n", "x", 1), (3, None, None, None)], "doc_id bigint, text string, form string, draw_key int")
    made = fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "draw_key", "n_lines", "form", "prefix_chars", "middle_chars"]
    rows = made.collect()
    assert rows[0] == rows[1] and rows[0].draw_key == 1 and rows[2].text == "" and rows[2].form == "plain"
    assert fill_in_middle(docs.limit(0)).collect() == []
