"""Rendering of rows as delimited text, entirely as Spark column expressions.

Every value becomes a non-null string field; a row becomes the fields joined by the delimiter.
All of it runs inside whole-stage code generation on the executors: there is no Python per row.

Rules shared by both dialects:

* integers and decimals as Spark casts them to text (decimals keep their scale: ``-3.10``);
* doubles in Java's shortest form: ``0.1``, ``1.0E-4``, ``1.23456789E7``, ``NaN``;
* dates as ``yyyy-MM-dd``; timestamps as ``yyyy-MM-dd HH:mm:ss`` in the dialect's time zone with
  the fraction cut, whatever the session time zone is; booleans as ``true``/``false``;
* NULL of any type is an empty field.

Strings follow the dialect, see :mod:`feedforge.functions.dialect`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedforge.functions.dialect import Dialect

# Characters the old writer strips from both ends of a string value: code points U+0000 to U+0020.
TRIMMED_CHARS = "".join(chr(code) for code in range(0x21))

# Characters that force a string value into double quotes, besides the delimiter.
QUOTE_TRIGGERS = ('"', "\n", "\r")

# Characters that can occur in the text of a number.
_NUMBER_CHARS = set("0123456789.-+EeNaInfinity")


class UnsupportedTypeError(ValueError):
    """An extract has columns a delimited text feed cannot carry."""

    def __init__(self, columns):
        self.columns = list(columns)
        super().__init__(
            "columns a delimited feed cannot carry: "
            + ", ".join(f"{name} {dtype}" for name, dtype in self.columns)
        )


def is_supported(dtype: T.DataType) -> bool:
    """Arrays, maps, structs and the untyped NULL type have no delimited text form."""
    return not isinstance(dtype, (T.ArrayType, T.MapType, T.StructType, T.NullType, T.VariantType))


def unsupported_columns(schema: T.StructType):
    return [(f.name, f.dataType.simpleString()) for f in schema.fields if not is_supported(f.dataType)]


def require_supported(schema: T.StructType) -> None:
    bad = unsupported_columns(schema)
    if bad:
        raise UnsupportedTypeError(bad)


def _contains_any(c: Column, needles) -> Column:
    cond = None
    for needle in needles:
        test = F.contains(c, F.lit(needle))
        cond = test if cond is None else (cond | test)
    return cond


def _quote_triggers(dialect: Dialect):
    return (dialect.delimiter,) + QUOTE_TRIGGERS


def string_field(c: Column, dialect: Dialect) -> Column:
    """Field text of a string column (never NULL)."""
    triggers = _quote_triggers(dialect)
    if dialect.is_compat:
        rest = F.ltrim(c, F.lit(TRIMMED_CHARS))
        core = F.rtrim(rest, F.lit(TRIMMED_CHARS))
        quoted = F.concat(F.lit('"'), F.replace(core, F.lit('"'), F.lit('\x00"')), F.lit('"'))
        return F.when(c.isNull(), F.lit("")).when(_contains_any(rest, triggers), quoted).otherwise(core)
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return (
        F.when(c.isNull(), F.lit(""))
        .when(c == F.lit(""), F.lit('""'))
        .when(_contains_any(c, triggers), quoted)
        .otherwise(c)
    )


def _floor_div_small(x: Column, n: int) -> Column:
    """Floor division of a non-huge integral column by a positive constant, exact."""
    return ((x - F.pmod(x, F.lit(n))) / F.lit(n)).cast("long")


def timestamp_text(c: Column, time_zone: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an instant in ``time_zone``, fraction cut, session zone ignored."""
    shifted = c if time_zone.upper() in ("UTC", "Z", "+00:00", "GMT") else F.from_utc_timestamp(c, time_zone)
    secs = F.unix_seconds(shifted)
    second_of_day = F.pmod(secs, F.lit(86400))
    days = ((secs - second_of_day) / F.lit(86400)).cast("int")
    hours = _floor_div_small(second_of_day, 3600)
    minutes = _floor_div_small(F.pmod(second_of_day, F.lit(3600)), 60)
    seconds = F.pmod(second_of_day, F.lit(60))
    return F.concat(
        F.date_from_unix_date(days).cast("string"),
        F.lit(" "),
        F.lpad(hours.cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(minutes.cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(seconds.cast("string"), 2, "0"),
    )


def _bytes_text(c: Column) -> Column:
    """Bytes as the old writer puts them: ``[41 42]``, or ``[]`` for none."""
    return F.concat(F.lit("["), F.rtrim(F.regexp_replace(F.hex(c), "(..)", "$1 ")), F.lit("]"))


def _plain_text(c: Column, dtype: T.DataType, dialect: Dialect) -> Column:
    if isinstance(dtype, T.TimestampType):
        return timestamp_text(c, dialect.time_zone)
    if isinstance(dtype, T.TimestampNTZType):
        return F.substring_index(c.cast("string"), ".", 1)
    if isinstance(dtype, T.BinaryType):
        return _bytes_text(c) if dialect.is_compat else F.hex(c)
    return c.cast("string")


def _may_need_quotes(dtype: T.DataType, dialect: Dialect) -> bool:
    if isinstance(dtype, (T.NumericType, T.BooleanType)):
        return bool(set(dialect.delimiter) & _NUMBER_CHARS) or dialect.delimiter in ("true", "false")
    return True


def field_text(c: Column, dtype: T.DataType, dialect: Dialect) -> Column:
    """Field text of a column of any supported type (never NULL)."""
    if isinstance(dtype, (T.StringType, T.CharType, T.VarcharType)):
        return string_field(c, dialect)
    if not is_supported(dtype):
        raise UnsupportedTypeError([("?", dtype.simpleString())])
    text = _plain_text(c, dtype, dialect)
    if _may_need_quotes(dtype, dialect):
        escaped = F.replace(text, F.lit('"'), F.lit('\x00"' if dialect.is_compat else '""'))
        text = F.when(
            _contains_any(text, _quote_triggers(dialect)), F.concat(F.lit('"'), escaped, F.lit('"'))
        ).otherwise(text)
    return F.coalesce(text, F.lit(""))


def positional(df: DataFrame) -> DataFrame:
    """Rename columns to ``_c0``, ``_c1``, ... so odd or repeated names cannot clash."""
    return df.toDF(*[f"_c{i}" for i in range(len(df.columns))])


def line_expr(schema: T.StructType, dialect: Dialect, names=None) -> Column:
    """One row as one delimited line, without its final LF.

    ``names`` are the column names to read, by default the schema's own.
    """
    names = names or [f.name for f in schema.fields]
    fields = [field_text(F.col(_quoted(n)), f.dataType, dialect) for n, f in zip(names, schema.fields)]
    return F.concat_ws(dialect.delimiter, *fields)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sort_columns(names) -> list:
    """Ascending, NULLs first, left to right: the row order of every feed."""
    return [F.col(_quoted(n)).asc_nulls_first() for n in names]


def render_lines(df: DataFrame, dialect: Dialect, keep=(), ordered: bool = False) -> DataFrame:
    """Rows of ``df`` as a ``line`` column, next to the ``keep`` columns.

    With ``ordered``, rows are sorted by all columns first; Spark range-partitions the sort, so the
    partitions, and the part files written from them, follow the feed order.
    """
    require_supported(df.schema)
    pos = positional(df)
    names = pos.columns
    src = pos.orderBy(*sort_columns(names)) if ordered else pos
    kept = [F.col(names[df.columns.index(n)]).alias(n) for n in keep]
    return src.select(*kept, line_expr(df.schema, dialect, names).alias("line"))


def header_text(columns, dialect: Dialect) -> str:
    """Header line with its final LF. Names are quoted only in the safe dialect, when needed."""
    return dialect.delimiter.join(_name_field(n, dialect) for n in columns) + "\n"


def _name_field(text: str, dialect: Dialect) -> str:
    if dialect.is_compat:
        return text
    if any(ch in text for ch in _quote_triggers(dialect)):
        return '"' + text.replace('"', '""') + '"'
    return text


def ddl_lines(schema: T.StructType, dialect: Dialect):
    """``name<delimiter>type`` per column, types in Spark's lower-case short form."""
    return [
        _name_field(f.name, dialect) + dialect.delimiter + _name_field(f.dataType.simpleString(), dialect)
        for f in schema.fields
    ]


def ddl_text(schema: T.StructType, dialect: Dialect) -> str:
    """The DDL file: one line per column, joined by LF, with no final LF."""
    return "\n".join(ddl_lines(schema, dialect))
