"""Language identification that weighs the text against what the page and its host declare.

The text's likelihood in each language comes from byte 4-grams. Three kinds of context join it by Bayes'
rule: the language that the markup declares, and the languages usual at the host, whose counts are
smoothed by those of its address suffix and these by all pages'. All counts are grouped aggregations
over the whole table. One more class, ``und``, stands for text in no known language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.llm.common import free_name, language_of, raw_texts, saved, slices

#: Labelled documents of each language that the text model is fitted on, about; all of them where there are fewer.
LANGUAGE_DOCS = 1000
UNKNOWN = "und"
#: Pages of weight that the wider level adds to the counts of a host or an address suffix.
PRIOR_PAGES = 5.0
_BITS = 16
#: Overlapping 4-grams repeat each other, so each counts as a part of an observation.
_PART = 0.1


def grams(text: np.ndarray) -> np.ndarray:
    """Bucket of each 4-gram of UTF-8 bytes."""
    if len(text) < 4:
        return np.zeros(0, np.int64)
    window = np.ndarray((len(text) - 3,), "<u4", np.ascontiguousarray(text), strides=(1,))
    return ((window * np.uint32(2654435761)) >> np.uint32(32 - _BITS)).astype(np.int64)


def fit_languages(docs: DataFrame, most: int = LANGUAGE_DOCS) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities of each 4-gram, from the labels ``lang`` of about ``most`` documents each.

    Every language that a label names counts, however rare; "en-US" and "EN" are "en". The last language is ``und``, in which every 4-gram
    is equally likely.
    """
    labelled = docs.select("doc_id", language_of(F.col("lang")).alias("lang"), "text").where("lang <> '' and text is not null")
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    counts = np.full((len(languages), 1 << _BITS), 0.05)
    if languages:
        shares = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, most / sizes[lang]))))
        chosen = labelled.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < shares[F.col("lang")] * (1 << 30))
        found = chosen.select("lang", "text").mapInArrow(_count_grams, "lang string, gram bigint, count bigint")
        found = found.groupBy("lang", "gram").agg(F.sum("count").alias("count")).toArrow()
        at = np.searchsorted(languages, found["lang"].to_pylist()) if found.num_rows else np.zeros(0, np.int64)
        counts[at, found["gram"].to_numpy()] += found["count"].to_numpy()
    table = np.log(counts / counts.sum(axis=1, keepdims=True))
    return [*languages, UNKNOWN], np.vstack([table, np.full(1 << _BITS, -_BITS * np.log(2))]).astype(np.float32)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the texts of each language have each 4-gram."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), raw_texts(batch.column(1))):
            found = grams(np.frombuffer(text.decode(errors="replace").lower().encode(), np.uint8))
            np.add.at(counts.setdefault(language, np.zeros(1 << _BITS, np.int64)), found, 1)
    for language, count in counts.items():
        seen = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(seen), pa.string()), pa.array(seen), pa.array(count[seen])], ["lang", "gram", "count"])


def text_evidence(texts: list[bytes], table: np.ndarray) -> np.ndarray:
    """Log-likelihood of each text in each language, less that of its best one."""
    found = np.zeros((len(texts), len(table)))
    for i, text in enumerate(texts):
        buckets = grams(np.frombuffer(text.decode(errors="replace").lower().encode(), np.uint8))
        for at in range(0, len(buckets), 1 << 16):
            found[i] += table[:, buckets[at : at + (1 << 16)]].sum(axis=1)
    return _PART * (found - found.max(axis=1, keepdims=True))


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], text: Column, declared: Column, host: Column) -> DataFrame:
    """``id, language, confidence`` of every row; ``docs`` has the bigint column ``id``.

    ``declared`` is the language that markup or metadata give (only its first part counts: "en-GB" is
    "en"), ``host`` the site; both may be null. The row itself doesn't count towards the habits of its
    host. A text without 4-grams, null among them, is ``und`` with confidence 1. Repeated rows each get a row.
    """
    languages, table = model
    n = len(languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = raw_texts(part.column(3))
                evidence = text_evidence(texts, table)
                evidence[[len(t) < 4 for t in texts]] = [-1000.0] * (n - 1) + [0.0]
                values = pa.FixedSizeListArray.from_arrays(pa.array(evidence.ravel()), n).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], values], ["id", "declared", "host", "evidence"])

    said = F.lower(F.regexp_extract(declared, r"^\s*([A-Za-z]{2,3})", 1))
    said = F.when(said.isin(languages[:-1]), said)
    columns = docs.select(F.col("id"), said.alias("declared"), F.coalesce(F.lower(host), F.lit("")).alias("host"), text.alias("text"))
    rows = columns.mapInArrow(run, "id bigint, declared string, host string, evidence array<double>")
    rows = saved(rows.withColumn("suffix", F.substring_index("host", ".", -1)).withColumn("share", _shares(F.col("evidence"))))

    sums = [F.sum(F.col("share")[i]).alias(f"n{i}") for i in range(n)]
    hosts = rows.groupBy("suffix", "host").agg(*sums)
    suffixes = hosts.groupBy("suffix").agg(*(F.sum(f"n{i}").alias(f"s{i}") for i in range(n)))
    total = hosts.agg(*(F.sum(f"n{i}") for i in range(n))).first()
    everywhere = [((x or 0) + 1) / (sum(y or 0 for y in total) + n) for x in total]
    usual = _smoothed([F.col(f"s{i}") for i in range(n)], [F.lit(x) for x in everywhere])
    hosts = hosts.join(suffixes.select("suffix", F.array(*usual).alias("usual")), "suffix")
    hosts = hosts.select("host", F.array(*(f"n{i}" for i in range(n))).alias("counts"), "usual")

    said_in = {(row.declared, i): row[i + 1] for row in rows.groupBy("declared").agg(*sums).collect() for i in range(n)}
    meant = {d: [_log_share(said_in, d, i, languages) for i in range(n)] for d in [None, *languages[:-1]]}
    markup = F.array(*map(F.lit, meant[None]))
    for language in languages[:-1]:
        markup = F.when(F.col("declared") == language, F.array(*map(F.lit, meant[language]))).otherwise(markup)

    joined = rows.join(hosts, "host").withColumn("markup", markup)
    others = [F.greatest(F.col("counts")[i] - F.col("share")[i], F.lit(0.0)) for i in range(n)]
    prior = _smoothed(others, [F.col("usual")[i] for i in range(n)])
    fused = F.array(*(F.col("evidence")[i] + F.log(prior[i]) + F.col("markup")[i] for i in range(n)))
    result = joined.withColumn("posterior", _shares(fused)).withColumn("confidence", F.array_max("posterior"))
    language = F.element_at(F.array(*map(F.lit, languages)), F.array_position("posterior", F.col("confidence")).cast("int"))
    return result.select("id", language.alias("language"), "confidence")


def _shares(logs: Column) -> Column:
    """Probabilities from log-likelihoods that lack a common factor."""
    raised = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def _smoothed(counts: list[Column], wider: list[Column]) -> list[Column]:
    """Shares of the counts after adding ``PRIOR_PAGES`` pages spread like the wider level."""
    total = sum(counts, F.lit(PRIOR_PAGES))
    return [(count + PRIOR_PAGES * share) / total for count, share in zip(counts, wider)]


def _log_share(said_in: dict, declared: str | None, i: int, languages: list[str]) -> float:
    """Log-probability that text in language ``i`` comes with this declaration."""
    own = said_in.get((declared, i)) or 0.0
    return float(np.log((own + 1) / (sum(said_in.get((d, i)) or 0.0 for d in [None, *languages[:-1]]) + len(languages))))


def keep_known_languages(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without documents in no known language; ``lang`` becomes the identified one.

    The documents' own ``lang`` serves as labels and as declared language, ``source`` as host. A row is found again by
    the hash of these, its text and its doc_id, any of which may be null or repeated.
    """
    key, new = free_name(docs, "row_key"), free_name(docs, "found")
    rows = docs.withColumn(key, F.xxhash64("doc_id", "text", "lang", "source"))
    found = identify_languages(rows.select(F.col(key).alias("id"), "text", "lang", "source"), fit_languages(docs), F.col("text"), F.col("lang"), F.col("source"))
    kept = found.where((F.col("language") != UNKNOWN) & (F.col("confidence") >= least)).select(F.col("id").alias(key), F.col("language").alias(new))
    joined = rows.join(kept.dropDuplicates([key]), key)
    return joined.select(*(F.col(new).alias(name) if name == "lang" else F.col(f"`{name}`") for name in docs.columns))
