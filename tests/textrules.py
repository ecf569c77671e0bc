"""Plain-Python statement of the feed text rules, used as the brute-force side of the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

TRIM = "".join(chr(c) for c in range(0x21))


def java_double(d: float) -> str:
    if d != d:
        return "NaN"
    if math.isinf(d):
        return "Infinity" if d > 0 else "-Infinity"
    if d == 0:
        return "-0.0" if math.copysign(1, d) < 0 else "0.0"
    sign = "-" if d < 0 else ""
    t = decimal.Decimal(repr(abs(d))).as_tuple()
    digits = "".join(map(str, t.digits)).rstrip("0") or "0"
    point = len(t.digits) + t.exponent
    if 1e-3 <= abs(d) < 1e7:
        if point <= 0:
            s = "0." + "0" * (-point) + digits
        elif point >= len(digits):
            s = digits + "0" * (point - len(digits)) + ".0"
        else:
            s = digits[:point] + "." + digits[point:]
    else:
        s = digits[0] + "." + (digits[1:] or "0") + "E" + str(point - 1)
    return sign + s


def field(v, delim: str, compat: bool) -> str:
    if v is None:
        return ""
    if isinstance(v, str):
        triggers = (delim, '"', "\n", "\r")
        if compat:
            rest = v.lstrip(TRIM)
            core = rest.rstrip(TRIM)
            if any(t in rest for t in triggers):
                return '"' + core.replace('"', '\x00"') + '"'
            return core
        if v == "":
            return '""'
        if any(t in v for t in triggers):
            return '"' + v.replace('"', '""') + '"'
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        return java_double(v)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc)
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.strftime("%Y-%m-%d")
    return str(v)


def line(row, delim: str, compat: bool) -> str:
    return delim.join(field(v, delim, compat) for v in row)
