"""Language identification: held-out accuracy, the weight of context, and odd rows."""

import os

from pyspark.sql import functions as F

from feedforge.llm.jobs import declared_language
from feedforge.llm.language import fit_languages, identify_languages, keep_known_languages, text_evidence


def test_held_out_accuracy(spark, sf):
    docs = spark.read.parquet(os.path.join(sf, "documents.parquet"))
    held_out = F.xxhash64(F.lit("test"), "doc_id") % 2 == 0
    model = fit_languages(docs.where(~held_out))
    rows = docs.where(held_out).withColumn("id", F.col("doc_id"))
    nothing = F.lit(None).cast("string")
    found = identify_languages(rows, model, F.col("text"), nothing, nothing).join(rows, "id")
    right, total = found.select(F.count_if(F.col("language") == F.col("lang")), F.count("*")).first()
    assert total > 400 and right / total > 0.97


def test_context_decides_ambiguous_text(spark):
    labelled = [(i, lang, f"{word} same words here {word}") for i, (lang, word) in enumerate([("en", "the and"), ("de", "und nicht")] * 30)]
    model = fit_languages(spark.createDataFrame(labelled, "doc_id bigint, lang string, text string"))
    rows = [(i, "und nicht und nicht", "de", "a.de") for i in range(20)] + [(20 + i, "the and the and", "en", "b.com") for i in range(20)]
    rows += [(100, "same words", None, "a.de"), (101, "same words", None, "b.com"), (102, "same words", "de-AT", None), (103, None, "de", "a.de"), (104, "一" * 900, "xx", "a.de"), (100, "same words", None, "a.de")]
    table = spark.createDataFrame(rows, "id bigint, text string, said string, site string")
    found = [(r.id, r.language) for r in identify_languages(table, model, F.col("text"), F.col("said"), F.col("site")).collect()]
    assert sorted(x for x in found if x[0] >= 100) == [(100, "de"), (100, "de"), (101, "en"), (102, "de"), (103, "und"), (104, "und")]


def test_rare_languages_are_known(spark):
    docs = [(i, "en", "the and of the people") for i in range(3000)] + [(9000 + i, "nl", "het een van de mensen") for i in range(2)]
    languages, table = fit_languages(spark.createDataFrame(docs, "doc_id bigint, lang string, text string"), 20)
    assert languages == ["en", "nl", "und"]
    evidence = text_evidence([b"het een van de mensen", b"the and of the people"], table)
    assert evidence.argmax(axis=1).tolist() == [1, 0]


def test_variants_of_a_label_are_one_language(spark):
    docs = [(i, label, "the and of the people") for i, label in enumerate(["en", "EN", "en-US", " en_GB", "?", "", None])]
    assert fit_languages(spark.createDataFrame(docs, "doc_id bigint, lang string, text string"))[0] == ["en", "und"]


def test_rows_without_or_with_repeated_doc_id_get_their_own_language(spark):
    texts = {"en": "the and of the people with that", "de": "und nicht der die das mit ein"}
    docs = [(100 + i, lang, texts[lang], "a.com") for i in range(40) for lang in texts] + [(None, "en", texts["en"], "a.com"), (7, "en", texts["en"], None), (7, "de", texts["de"], None)]
    kept = keep_known_languages(spark.createDataFrame(docs, "doc_id bigint, lang string, text string, source string"))
    assert sorted((r.doc_id or 0, r.lang) for r in kept.collect() if (r.doc_id or 0) < 100) == [(0, "en"), (7, "de"), (7, "en")]


def test_declaration_after_a_long_beginning(spark):
    comment = "<!-- " + "made for <html lang='fr'> pages " * 40 + "-->"
    pages = [f"<!DOCTYPE html>\n{comment}\n<html class='a' lang=\"de-AT\">", " " * 900 + "<HTML LANG=en>", "<html><p>a</p><html lang='es'>", "<p lang='it'>", None]
    table = spark.createDataFrame([*enumerate(pages)], "id int, html string")
    assert [r[0] for r in table.orderBy("id").select(declared_language(F.col("html"))).collect()] == ["de-AT", "en", "", "", None]


def test_filter_keeps_columns_and_prose(spark, sf):
    docs = spark.read.parquet(os.path.join(sf, "documents.parquet"))
    # Without a label: a labelled text would be taken as an example of its language.
    odd = spark.createDataFrame([(-1, "漢字" * 99, None, "src0", 1), (-2, None, None, None, None), (None, "x", "en", "src0", 1)], docs.schema)
    kept = keep_known_languages(docs.union(odd))
    assert kept.columns == docs.columns
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() > 0.97 * docs.count()
    assert keep_known_languages(docs.where("false")).count() == 0
