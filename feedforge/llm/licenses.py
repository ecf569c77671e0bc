"""Licence texts and notices in documents, found by digests of their canonical form."""

from __future__ import annotations

import json
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that count as equal when licences are compared; the left form becomes the right one.
SPELLINGS = {
    "licence": "license",
    "sub license": "sublicense",
    "copyright owner": "copyright holder",
    "non commercial": "noncommercial",
    "acknowledgement": "acknowledgment",
    "judgement": "judgment",
    "whilst": "while",
    "wilful": "willful",
    "fulfil ": "fulfill ",
    "per cent": "percent",
    "programme": "program",
    "isation": "ization",
    "ise ": "ize ",
    "ised ": "ized ",
    "favour": "favor",
    "merchantibility": "merchantability",
}

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use,
copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"""
_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_ISC = f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n\n{_ISC_WARRANTY}"
_0BSD = f"{_ISC_GRANT}.\n\n{_ISC_WARRANTY}"

#: Short licence texts, and the notices by which documents commonly declare a licence.
KNOWN = [
    ("MIT", _MIT_GRANT),
    ("MIT", "MIT License\n\n" + _MIT_GRANT),
    ("MIT", "The MIT License (MIT)\n\n" + _MIT_GRANT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", _ISC),
    ("ISC", "ISC License\n\n" + _ISC),
    ("ISC", "The ISC License\n\n" + _ISC),
    ("0BSD", _0BSD),
    ("0BSD", "BSD Zero Clause License\n\n" + _0BSD),
    ("0BSD", "Zero-Clause BSD\n\n" + _0BSD),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
]

#: Further licences that source files name in a line "SPDX-License-Identifier: ...".
SPDX_IDS = """0BSD AGPL-3.0-only AGPL-3.0-or-later BSD-2-Clause BSD-3-Clause BSL-1.0 CC0-1.0 CC-BY-4.0 CC-BY-SA-4.0 EPL-2.0 GPL-2.0-only
GPL-2.0-or-later GPL-3.0-or-later ISC LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0-only LGPL-3.0-or-later MPL-2.0 Unlicense Zlib""".split()


#: How texts begin that have a copyright line first: "Copyright", "(c)", the sign, "All rights reserved" or "Portions copyright".
COPYRIGHT_BEGINS = ["co", "c", "©", "al", "po"]
#: Lines that say who holds the rights. A name counts only after "Copyright (c)" or the sign: licences have
#: lines that begin with the word "copyright", and items called (c).
COPYRIGHT_LINES = (
    r"(?m)^(?:(?!\(c\)|©)[^\w\n])*+(?:portions[ \t]+)?"
    r"(?:(?:copyright|\(c\)|©)[ \t]*(?:\(c\)|©)?[ \t]*[\d<\[]|(?:copyright[ \t]*(?:\(c\)|©)|©)[ \t]*\S).*$"
    r"|^[^\w\n]*+all rights reserved[^\w\n]*+$"
)


def canonical(text: Column) -> Column:
    """Lower-case words joined by single spaces, without copyright lines and with one spelling for each word."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINES, " ")
    text = F.concat(F.lit(" "), F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for other, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(other), F.lit(usual))
    return text


def whole_licenses() -> list[tuple[str, str]]:
    """Name and text of the common longer licences, from ``license_texts.jsonl``: each text alone and below each of its titles."""
    lines = files("feedforge.llm").joinpath("license_texts.jsonl").read_text("utf-8").splitlines()
    entries = [json.loads(line) for line in lines]
    return [(entry["license_id"], title + entry["text"]) for entry in entries for title in ["", *(f"{title}\n\n" for title in entry["titles"])]]


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license_id, license_text`` of the licences that this module knows."""
    named = [(name, f"SPDX-License-Identifier: {name}") for name in SPDX_IDS]
    return spark.createDataFrame(KNOWN + named + whole_licenses(), "license_id string, license_text string")


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, license_id, whole_text, lines``: the known licences that each document declares.

    A document matches when its whole text (``whole_text``), or a whole line of it, has the canonical digest
    of a known text; ``lines`` counts such lines. Documents without a match, null texts among them, have no
    row; rows that share a doc_id count together. Texts in ``known`` without words match nothing.
    """
    texts = F.explode(F.array("license_text", canonical(F.col("license_text"))))  # a copyright line may be missing in a document
    begins = [row[0] for row in known.select(texts.alias("text")).select(_beginning(F.col("text"))).distinct().collect()]
    digests = known.select("license_id", canonical(F.col("license_text")).alias("text")).where("trim(text) <> ''")
    digests = digests.select("license_id", F.sha2(F.col("text").cast("binary"), 256).alias("digest")).distinct()
    lines = F.transform(F.split("text", "\n"), lambda line: F.struct(F.lit(False).alias("whole"), line.alias("text")))
    pieces = F.concat(F.array(F.struct(F.lit(True).alias("whole"), F.col("text"))), lines)
    likely = F.filter(pieces, lambda piece: _beginning(piece["text"]).isin([*begins, *COPYRIGHT_BEGINS]))
    pieces = docs.where("text is not null").select("doc_id", F.explode(likely).alias("piece"))
    found = pieces.select("doc_id", "piece.whole", F.sha2(canonical(F.col("piece.text")).cast("binary"), 256).alias("digest")).join(digests, "digest")
    return found.groupBy("doc_id", "license_id").agg(F.bool_or("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("lines"))


def _beginning(text: Column) -> Column:
    """The first two letters of the first word, which no spelling changes; a digit stands for any number,
    and a copyright sign before the first word for itself.

    A text that begins otherwise than every known one can't equal one, so it needs no digest.
    """
    return F.regexp_replace(F.lower(F.left(F.regexp_extract(text, r"©|[\p{L}\p{N}]+", 0), F.lit(2))), r"^\p{N}.*", "0")
