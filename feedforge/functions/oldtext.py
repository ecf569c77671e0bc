"""Reading the old dialect: where its records and fields begin and end.

A field that begins with a double quote ends at the next double quote without a 0x00 byte before it, and may hold
delimiters and line breaks; inside it, 0x00 and a quote mean a quote. Any other field ends at the next delimiter or LF.
An LF outside quotes ends a record.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

#: A quoted field, with whatever follows its closing quote before the next delimiter.
_QUOTED = r'"[^"]*+(?:(?<=\x00)"[^"]*+)*+"'


@lru_cache(maxsize=8)
def _patterns(delimiter: str) -> tuple[re.Pattern, re.Pattern]:
    """Patterns of one record with its LF, and of one field."""
    d = re.escape(delimiter)
    field = rf'(?:{_QUOTED}[^{d}\n]*+|(?!")[^{d}\n]*+)'
    return re.compile(rf"{field}(?:{d}{field})*+\n".encode()), re.compile(field.encode())


def whole_records(data: bytes, delimiter: str = "|", at: int = 0) -> Iterator[bytes]:
    """The complete records in ``data`` from ``at`` on, each with its final LF."""
    record = _patterns(delimiter)[0]
    while found := record.match(data, at):
        yield found[0]
        at = found.end()


def records(chunks: Iterable[bytes], delimiter: str = "|") -> Iterator[bytes]:
    """The complete records of a stream, each with its final LF. What follows the last of them is left out.

    Only an unfinished record is kept between chunks. It is looked at again when as much text has come again, so
    a record that spans many chunks takes no more than a few passes.
    """
    held, size, wanted = [], 0, 0
    for chunk in chunks:
        held.append(chunk)
        size += len(chunk)
        if size < wanted:
            continue
        data, done = b"".join(held), 0
        for record in whole_records(data, delimiter):
            yield record
            done += len(record)
        held, size = [data[done:]], len(data) - done
        wanted = 0 if done else 2 * size
    if len(held) > 1:
        yield from whole_records(b"".join(held), delimiter)


def field_texts(record: bytes, delimiter: str = "|") -> list[str | None]:
    """The values of a record: ``None`` for an empty field, quotes resolved, everything else as it stands."""
    field, at, values = _patterns(delimiter)[1], 0, []
    while True:
        found = field.match(record, at)
        text = found[0]
        if text.startswith(b'"'):
            close = re.match(_QUOTED.encode(), text).end()
            text = text[1 : close - 1].replace(b'\0"', b'"') + text[close:]
            values.append(text.decode("utf-8", "replace"))
        else:
            values.append(text.decode("utf-8", "replace") or None)
        at = found.end()
        if at >= len(record) or record[at : at + 1] == b"\n":
            return values
        at += len(delimiter.encode())


def safe_field(value: str | None, delimiter: str = "|") -> str:
    """A value as the safe dialect writes it: null is empty, the empty string is two quotes, inner quotes are doubled."""
    if value is None:
        return ""
    if value == "" or any(mark in value for mark in (delimiter, '"', "\n", "\r")):
        return '"' + value.replace('"', '""') + '"'
    return value
