"""Text dialects of a delimited feed.

Two dialects exist:

* ``compat`` reproduces the text of the original feeds: values are trimmed of leading and
  trailing characters up to U+0020, a value holding the delimiter, a double quote, LF or CR is
  quoted, each inner quote is preceded by a 0x00 byte, and NULL and the empty string both give an
  empty field. It cannot be read back faithfully.
* ``safe`` keeps every string exactly: nothing is trimmed, the empty string is written as ``""``
  so that it stays distinct from NULL, and inner quotes are doubled.
"""

from __future__ import annotations

from dataclasses import dataclass

COMPAT = "compat"
SAFE = "safe"


def normalize_delimiter(raw: str) -> str:
    """Read a configured delimiter: the two characters backslash and ``t`` mean one TAB."""
    if raw is None:
        raise ValueError("delimiter is not set")
    return raw.replace("\\t", "\t")


@dataclass(frozen=True)
class Dialect:
    """How values become delimited text.

    ``time_zone`` is the zone in which timestamps are written, independent of the session zone.
    """

    name: str = SAFE
    delimiter: str = "|"
    time_zone: str = "UTC"

    def __post_init__(self):
        if self.name not in (COMPAT, SAFE):
            raise ValueError(f"unknown dialect {self.name!r}")
        if not self.delimiter:
            raise ValueError("empty delimiter")

    @classmethod
    def compat(cls, delimiter: str = "|", time_zone: str = "UTC") -> "Dialect":
        return cls(COMPAT, normalize_delimiter(delimiter), time_zone)

    @classmethod
    def safe(cls, delimiter: str = "|", time_zone: str = "UTC") -> "Dialect":
        return cls(SAFE, normalize_delimiter(delimiter), time_zone)

    @property
    def is_compat(self) -> bool:
        return self.name == COMPAT

    @property
    def single_char(self) -> bool:
        return len(self.delimiter) == 1

    def with_delimiter(self, delimiter: str) -> "Dialect":
        return Dialect(self.name, normalize_delimiter(delimiter), self.time_zone)

    def reader_options(self) -> dict:
        """Options for ``spark.read.csv`` that parse this dialect back (safe only is exact).

        ``nullValue`` is left unset on purpose: Spark then reads an unquoted empty field as NULL
        and a quoted empty field as the empty string, which is the safe dialect's contract.
        """
        opts = {
            "sep": self.delimiter,
            "quote": '"',
            "escape": "\x00" if self.is_compat else '"',
            "multiLine": "true",
            "lineSep": "\n",
            "timeZone": self.time_zone,
            "timestampFormat": "yyyy-MM-dd HH:mm:ss",
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
            "dateFormat": "yyyy-MM-dd",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "mode": "FAILFAST",
        }
        if not self.is_compat:
            # With quote and escape both '"', the reader's default escape-of-escape is 0x00, which
            # swallows a NUL byte standing before a quote; '"' itself keeps every value exact.
            opts["charToEscapeQuoteEscaping"] = '"'
        return opts
