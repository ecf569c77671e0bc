"""Ready-made corpus jobs over a folder of Parquet tables, one function ``(spark, tables_dir)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge import storage
from feedforge.jobs.common import table
from feedforge.llm.bpe import encode_documents, read_vocabulary
from feedforge.llm.fill_middle import fill_in_middle, restored
from feedforge.llm.language import fit_languages, identify_languages
from feedforge.llm.licenses import known_licenses, scan_licenses
from feedforge.llm.mixing import mix
from feedforge.llm.pseudo_likelihood import score_documents
from feedforge.llm.quality import MEASURES, fit_references, judge_quality
from feedforge.llm.simhash import near_duplicates
from feedforge.llm.substrings import cut_repeats
from feedforge.llm.token_files import read_token_files, write_token_files
from feedforge.llm.vector_search import top_k

#: Which sources make up each domain of the training mix; all others are "web".
DOMAINS = {"reference": ["src1", "src2", "src3", "src4"], "forum": ["src5", "src6", "src7", "src8"]}
#: Target weights of the training mix, by path in the tree of domains, languages and sources.
WEIGHTS = {("web",): 0.5, ("reference",): 0.3, ("forum",): 0.2} | {
    (domain, language): weight for domain in ("web", "reference", "forum") for language, weight in (("en", 0.55), ("de", 0.15), ("fr", 0.15), ("es", 0.15))
}


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint, in hexadecimal, and its group of near duplicates."""
    found = near_duplicates(table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def cut_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat earlier documents, and a digest of the words it keeps."""
    cut = cut_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def encode_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of the text decoded from them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_documents(docs, read_vocabulary(), decode=True)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token files and reports, from those files, where each one lies and its checksum."""
    folder = storage.new_run_dir(spark, "tokens")
    write_token_files(table(spark, tables_dir, "documents"), folder, read_vocabulary())
    found = read_token_files(spark, folder)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document declares."""
    return scan_licenses(table(spark, tables_dir, "documents"), known_licenses(spark))


def mixed(docs: DataFrame) -> DataFrame:
    """The documents of a training mix as large as ``docs``, by ``WEIGHTS``; ``epoch`` counts a document's repeats."""
    domain = F.lit("web")
    for name, sources in DOMAINS.items():
        domain = F.when(F.col("source").isin(sources), name).otherwise(domain)
    return mix(docs, [domain, F.col("lang"), F.col("source")], WEIGHTS)


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of the training mix, once for each epoch."""
    return mixed(table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")).drop("text")


def score_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document's words are, given their neighbours."""
    return score_documents(table(spark, tables_dir, "documents"))


def declared_language(html: Column) -> Column:
    """The language that a page's first ``<html>`` tag outside comments declares, wherever the tag stands; else the empty string."""
    tag = F.regexp_extract(F.regexp_replace(html, r"(?s)<!--.*?-->", " "), r"(?i)<html\b[^>]*", 0)
    return F.regexp_extract(tag, r"(?i)\blang\s*=\s*[\"']?([A-Za-z-]+)", 1)


def page_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each web page, from its text, its markup and its address."""
    pages = table(spark, tables_dir, "pages").withColumn("id", F.col("page_id"))
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    host = F.regexp_extract("url", r"^[A-Za-z]+://(?:[^/@]*@)?([^/:?#]+)", 1)
    model = fit_languages(table(spark, tables_dir, "documents"))
    return identify_languages(pages, model, text, declared_language(F.col("html")), host).withColumnRenamed("id", "page_id")


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return top_k(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts that the rules use."""
    docs = table(spark, tables_dir, "documents")
    return judge_quality(docs, fit_references(docs)).select("doc_id", *MEASURES, "base_failed", "kept")


def fill_middle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle, with digests of the new text and of the text rebuilt from it."""
    made = fill_in_middle(table(spark, tables_dir, "documents").select("doc_id", "text"))
    digests = {"output_sha256": F.col("text"), "restored_sha256": restored(F.col("text"), F.col("form"))}
    return made.select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", *(F.sha2(c.cast("binary"), 256).alias(name) for name, c in digests.items())
    )
