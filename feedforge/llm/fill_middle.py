"""Fill-in-the-middle: texts cut at line ends into prefix, middle and suffix, and put in a new order.

Line ends are found without going through the text byte by byte. Eight bytes at a time are read as one 64-bit word,
arithmetic marks the bytes that end a line, and the marks of each word are counted. A search in the running
counts gives the word that holds the wanted line end, and the marks inside it give the byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedforge.llm.common import free_name, raw_texts, slices

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_LOW, _HIGH = np.uint64(0x7F7F7F7F7F7F7F7F), np.uint64(0x8080808080808080)
_ONES = np.uint64(0x0101010101010101)


def line_ends(words: np.ndarray) -> np.ndarray:
    """The top bit of each byte that is a line feed."""
    differ = words ^ (_ONES * np.uint64(10))
    return ~(((differ & _LOW) + _LOW) | differ | _LOW)


def later_bytes(words: np.ndarray) -> np.ndarray:
    """The top bit of each byte that continues a UTF-8 character."""
    return words & ~(words << np.uint64(1)) & _HIGH


class Marks:
    """Marked bytes of a text, with counts that answer how many come before a place and where the n-th one is."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.upto = np.cumsum(np.bitwise_count(marks), dtype=np.int64)

    def before(self, places: np.ndarray) -> np.ndarray:
        """How many marked bytes come before each place."""
        word, byte = places >> 3, (places & 7).astype(np.uint64)
        inside = self.marks[word] & ((np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1))
        return np.where(word > 0, self.upto[word - 1], 0) + np.bitwise_count(inside)

    def behind(self, numbers: np.ndarray) -> np.ndarray:
        """The place behind each marked byte; the first one has number 1."""
        word = np.searchsorted(self.upto, numbers)
        left = numbers - np.where(word > 0, self.upto[word - 1], 0)
        marks = self.marks[word]
        for step in range(1, 8):
            marks = np.where(left > step, marks & (marks - np.uint64(1)), marks)
        lowest = marks & (~marks + np.uint64(1))
        return 8 * word + (np.bitwise_count(lowest - np.uint64(1)) >> 3) + 1


def cut_texts(texts: list[bytes], draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines of each text, the two places where it is cut, and the characters before the first and between both.

    ``draws`` has two numbers for each text; modulo the number of possible cuts they say behind which lines to cut.
    """
    ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
    starts = np.concatenate(([0], ends[:-1]))
    words = np.frombuffer(b"".join(texts).ljust(int(ends[-1]) // 8 * 8 + 8, b"\0"), "<u8")
    lines, later = Marks(line_ends(words)), Marks(later_bytes(words))
    first = lines.before(starts)
    full = lines.before(ends) - first
    n = full + [bool(text) and not text.endswith(b"\n") for text in texts]
    cuts = np.sort(draws % (n[:, None] + 1), axis=1)
    # The cut behind all lines is the end of the text, whether or not a line feed is there.
    inner = (cuts > 0) & (cuts < n[:, None])
    places = np.where(cuts > 0, ends[:, None], starts[:, None])
    places[inner] = lines.behind((first[:, None] + cuts)[inner])
    bounds = np.column_stack((starts, places))
    characters = np.diff(bounds - np.column_stack([later.before(column) for column in bounds.T]), axis=1)
    return n, places - starts[:, None], characters


def draws_for(doc_id: int | None, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on seed and document alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[at : at + 4], "big") for at in range(0, 16, 4)]


def fill_in_middle(docs: DataFrame, percent: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """``docs`` with ``text`` in its new order, and with ``n_lines, form, prefix_chars, middle_chars``.

    Of all texts, ``percent`` in a hundred are cut behind two lines drawn from the seed and the doc_id; of these,
    ``suffix_first`` in a hundred put the suffix before the prefix (form ``spm``), the others begin with the
    prefix (``psm``). The rest stay as they are (``plain``, lengths null), and so do empty texts, null among them,
    and texts that already hold one of the markers. Rows without doc_id share one draw; repeated rows are treated
    alike. New columns replace those of the same name.
    """
    added = {"n_lines": T.LongType(), "form": T.StringType(), "prefix_chars": T.LongType(), "middle_chars": T.LongType()}
    kept = [field for field in docs.schema.fields if field.name.lower() not in added]
    types = T.StructType([*kept, *(T.StructField(name, kind) for name, kind in added.items())])
    at = [field.name.lower() for field in kept].index("text")
    key = free_name(docs, "draw_key")
    marks = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, 64)):
            texts = raw_texts(part.column(at))
            draws = np.array([draws_for(x, seed) for x in part.column(part.num_columns - 1).to_pylist()], np.int64)
            n, places, characters = cut_texts(texts, draws[:, :2])
            made, forms = [], []
            for text, (a, b), (_, _, rate, order) in zip(texts, places.tolist(), draws.tolist()):
                plain = not text or rate % 100 >= percent or any(mark in text for mark in marks)
                forms.append("plain" if plain else "spm" if order % 100 < suffix_first else "psm")
                prefix, middle, suffix = marks[0] + text[:a], marks[2] + text[a:b], marks[1] + text[b:]
                made.append({"plain": text, "psm": prefix + suffix + middle, "spm": suffix + prefix + middle}[forms[-1]])
            plain = np.array([form == "plain" for form in forms])
            columns = part.columns[:-1]
            columns[at] = pa.array(made, pa.binary()).cast(pa.string())
            lengths = [pa.array(column, pa.int64(), mask=plain) for column in characters.T]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n), pa.array(forms), *lengths], types.names)

    return docs.select(*(F.col(f"`{field.name}`") for field in kept), F.col("doc_id").cast("bigint").alias(key)).mapInArrow(run, types)


def restored(text: Column, form: Column) -> Column:
    """The text as it was before :func:`fill_in_middle`."""

    def between(begin: str, end: str | None) -> Column:
        rest = F.substr(text, F.instr(text, F.lit(begin)) + len(begin))
        return F.substring_index(rest, end, 1) if end else rest

    psm = F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(text)
