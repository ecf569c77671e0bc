"""Quality rules: how far a text's characters and common words lie from those of its language.

Every language has a reference: the shares of kinds of characters, and of its commonest words, in all documents
that are labelled with it. A text's own shares are compared with the references by Jensen-Shannon distance; the
nearest language counts, so text with a wrong label is not punished. Short texts have few words to
count, so their distances say little: below a minimum length no text is rejected for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedforge.llm.common import language_of, raw_texts, slices

SYMBOLS = b"#*$%&|<>"
#: Words in a window whose repetition inside a text counts, and words that a text needs.
WINDOW, LEAST_WORDS = 5, 10
#: Repeated words a text may have, in percent of all.
MOST_REPEATED = 20
#: Common words in a language's reference.
COMMON = 64
#: Words that a text needs for its characters and for its common words to be compared.
LEAST_FOR_CHARACTERS, LEAST_FOR_WORDS = 30, 60
#: Largest Jensen-Shannon distance, from 0 to 1, of kinds of characters and of common words.
MOST_CHARACTERS, MOST_WORDS = 0.2, 0.4
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

#: Kind of each byte: lower case, upper case, digit, white space, punctuation of prose, other ASCII, the first byte of a longer character.
KINDS = 7
_KIND = np.full(256, 6, np.uint8)
_KIND[:128] = 5
for _number, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), [32, *range(9, 14)], b".,;:'\"-()?")):
    _KIND[list(_bytes)] = _number
_KIND[128:192] = KINDS  # bytes inside a character


def kinds(text: bytes) -> np.ndarray:
    """How many characters of each kind a UTF-8 text has."""
    return np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=KINDS)[:KINDS]


def plain_words(words: pa.Array) -> list[str]:
    """Words in lower case, without punctuation at their ends."""
    return [word.strip(_PUNCTUATION).decode(errors="replace").lower() for word in words.to_pylist()]


def numbered(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of all texts in a row: number of each in the list of distinct words, words by text, and that list."""
    found = [text.split() for text in texts]
    words = pa.array([word for part in found for word in part], pa.binary()).dictionary_encode()
    return words.indices.to_numpy(), np.array([len(part) for part in found], np.int64), words.dictionary


def repeated_words(words: np.ndarray, sizes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """For each text, its words that lie in a window of words which the text has twice or more."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    if len(words) < window:
        return np.zeros(len(sizes), np.int64)
    # Windows get a number that is equal for equal words in one text: first single words, then one more at a time.
    number = np.unique(owner * (int(words.max()) + 1) + words, return_inverse=True)[1]
    single, inside = number, owner[window - 1 :] == owner[: len(owner) - window + 1]
    for step in range(1, window):
        longer = number[:-1] * (int(single.max()) + 1) + single[step:]
        number = np.unique(longer, return_inverse=True)[1]
    again = inside & (np.bincount(number)[number] > 1)
    # Windows over the end of a text can equal none inside, as their first word belongs to one text and their last to another.
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, np.flatnonzero(again), 1)
    np.add.at(change, np.flatnonzero(again) + window, -1)
    covered = np.cumsum(change[:-1]) > 0
    return np.bincount(owner[covered], minlength=len(sizes))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def fit_references(docs: DataFrame, common: int = COMMON) -> dict[str, tuple[np.ndarray, dict[str, float]]]:
    """For each language, the share of each kind of character and of each common word, over all documents.

    Only labels that begin with two or three letters count ("en-GB" is "en"), so there are at most 18,252 languages
    whatever the table holds. Words are counted without case and punctuation.
    """
    labelled = docs.select(language_of(F.col("lang")).alias("lang"), "text").where("lang <> '' and text is not null")
    counts = labelled.mapInArrow(_count, "lang string, word string, kind int, n bigint").groupBy("lang", "word", "kind").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.col("kind").asc_nulls_last(), F.desc("n"), "word")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= common + KINDS + 1)
    found: dict[str, tuple[np.ndarray, dict[str, float]]] = {}
    for row in top.collect():
        characters, words = found.setdefault(row.lang, (np.zeros(KINDS + 1), {}))
        if row.kind is None:
            words[row.word] = row.n
        else:
            characters[row.kind] = row.n
    # The last of the counted kinds is the number of words.
    return {
        lang: (characters[:KINDS] / max(characters[:KINDS].sum(), 1), {word: n / characters[KINDS] for word, n in words.items()})
        for lang, (characters, words) in sorted(found.items())
    }


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language in a batch, its characters by kind, its number of words (kind ``KINDS``) and its count of each word."""
    names = ["lang", "word", "kind", "n"]
    for part in (part for batch in batches for part in slices(batch, 1024)):
        langs, texts = np.array(part.column(0).to_pylist()), raw_texts(part.column(1))
        for lang in np.unique(langs):
            own = [text for text, x in zip(texts, langs == lang) if x]
            words, sizes, distinct = numbered(own)
            sums = [*kinds(b"".join(own)).tolist(), int(sizes.sum())]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(sums)), pa.nulls(len(sums), pa.string()), pa.array(range(len(sums)), pa.int32()), pa.array(sums)], names)
            plain = plain_words(distinct)
            used = np.array([bool(word) for word in plain], bool)
            counts = pa.array(np.bincount(words, minlength=len(plain))[used])
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts), pa.string()), pa.array([word for word in plain if word], pa.string()), pa.nulls(len(counts), pa.int32()), counts], names
            )


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of distributions in the last axis: 0 for equal ones, 1 for ones without common values."""
    middle = (p + q) / 2

    def divergence(x: np.ndarray) -> np.ndarray:
        return np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=-1)

    return np.sqrt(np.clip((divergence(p) + divergence(q)) / 2, 0, 1))


class References:
    """Language references as tables, to compare many texts at once."""

    def __init__(self, references: dict[str, tuple[np.ndarray, dict[str, float]]]):
        self.common = {word: i for i, word in enumerate(sorted({word for _, words in references.values() for word in words}))}
        self.characters = [characters for characters, _ in references.values()]
        self.words = []
        for _, words in references.values():
            at = np.array([self.common[word] for word in words], np.int64)
            shares = np.array(list(words.values()))
            self.words.append((at, np.append(shares, max(0.0, 1 - shares.sum()))))

    def distances(self, characters: np.ndarray, owner: np.ndarray, words: np.ndarray, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Distance of each text's kinds of characters and common words from those of the language with the nearest words."""
        number = np.array([self.common.get(word, -1) for word in plain_words(distinct)], np.int64)[words] if len(words) else words
        counts = np.zeros((len(characters), len(self.common)))
        np.add.at(counts, (owner[number >= 0], number[number >= 0]), 1)
        total = np.maximum(np.bincount(owner, minlength=len(characters)), 1)
        best = np.full((2, len(characters)), np.inf)
        shares = characters / np.maximum(characters.sum(axis=1, keepdims=True), 1)
        for reference, (at, expected) in zip(self.characters, self.words):
            own = counts[:, at] / total[:, None]
            by_words = distance(np.column_stack((own, 1 - own.sum(axis=1))), expected)
            nearer = by_words < best[1]
            best[0] = np.where(nearer, distance(shares, reference), best[0])
            best[1] = np.where(nearer, by_words, best[1])
        return best[0], best[1]


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge_quality(docs: DataFrame, references: dict[str, tuple[np.ndarray, dict[str, float]]]) -> DataFrame:
    """``doc_id``, the ``MEASURES``, ``base_failed``, ``char_distance``, ``word_distance`` and ``kept`` of every row.

    ``base_failed`` texts have fewer than ``LEAST_WORDS`` words or repeat more than ``MOST_REPEATED`` percent of
    them. ``kept`` is false for these and for texts too far from every language. Distances are null where a text is
    too short to compare or where there are no references; such a text passes. Null text has no words.
    """
    using = References(references)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            texts = raw_texts(part.column(1))
            words, sizes, distinct = numbered(texts)
            owner = np.repeat(np.arange(len(texts)), sizes)
            characters = np.array([kinds(text) for text in texts])
            # Words are all but the white space.
            measures = [sizes, characters.sum(axis=1) - characters[:, 3], np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts])]
            measures += [np.array([repeated_lines(text) for text in texts]), repeated_words(words, sizes)]
            failed = (sizes < LEAST_WORDS) | (100 * measures[-1] > MOST_REPEATED * sizes)
            by_characters, by_words = using.distances(characters, owner, words, distinct)
            few = [(sizes < least) | np.isinf(by_words) for least in (LEAST_FOR_CHARACTERS, LEAST_FOR_WORDS)]
            far = (~few[0] & (by_characters > MOST_CHARACTERS)) | (~few[1] & (by_words > MOST_WORDS))
            distances = [pa.array(by_characters, mask=few[0]), pa.array(by_words, mask=few[1])]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(m, pa.int64()) for m in measures), pa.array(failed), *distances, pa.array(~failed & ~far)],
                ["doc_id", *MEASURES, "base_failed", "char_distance", "word_distance", "kept"],
            )

    schema = ", ".join(["doc_id bigint", *(f"{m} bigint" for m in MEASURES), "base_failed boolean, char_distance double, word_distance double, kept boolean"])
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)
