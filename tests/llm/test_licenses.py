"""Licence texts and notices, as whole documents and as lines."""

import time

from feedforge.llm.licenses import KNOWN, known_licenses, scan_licenses, whole_licenses


def test_variants_are_found(spark):
    mit = KNOWN[0][1]
    docs = [
        (1, "Copyright (c) 2020 Someone\n\n" + mit.upper().replace("SUBLICENSE", "SUB-LICENCE").replace('"', "'")),
        (2, "Some prose.\n  * licensed under the apache licence, version 2.0\nMore prose.\nLicensed under the Apache License Version 2.0"),
        (3, "Released under the MIT License."),
        (4, "It was released under the MIT License, they said."),
        (5, None), (6, ""), (7, "© 2021 A. Person\n" + mit), (8, mit + " And more."),
        (None, "Licensed under CC BY-NC 4.0."), (3, "Licensed under CC BY-NC 4.0."),
    ]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, license_id string")
    found = {(r.doc_id, r.license_id, r.whole_text, r.lines) for r in scan_licenses(table, known_licenses(spark)).collect()}
    assert found == {
        (1, "MIT", True, 0), (2, "Apache-2.0", False, 2), (3, "MIT", True, 1), (7, "MIT", True, 0),
        (None, "CC-BY-NC-4.0", True, 1), (3, "CC-BY-NC-4.0", True, 1),
    }


def test_holders_without_a_year(spark):
    mit = KNOWN[0][1]
    heads = ["Copyright (c) Microsoft Corporation.", "© Some Holder", "Copyright © Some Holder\nAll rights reserved.", "All rights reserved.\n\nCopyright (c) 2020 Someone",
             "MIT License\n\nCopyright (c) Some Holder. All rights reserved."]
    docs = [(i, f"{head}\n\n{mit}") for i, head in enumerate(heads)] + [(-1, f"(c) You must keep this.\n{mit}"), (-2, f"All rights reserved by them.\n{mit}")]
    found = scan_licenses(spark.createDataFrame(docs, "doc_id bigint, text string"), known_licenses(spark)).where("whole_text")
    assert sorted((r.doc_id, r.license_id) for r in found.collect()) == [(i, "MIT") for i in range(len(heads))]


def test_many_blank_lines_take_no_time(spark):
    table = spark.createDataFrame([(1, "(\n" * 1_000_000 + "Copyright (c) 2020 Someone"), (2, "c" + " \n" * 1_000_000)], "doc_id bigint, text string")
    begun = time.monotonic()
    assert scan_licenses(table, known_licenses(spark)).collect() == []
    assert time.monotonic() - begun < 60


def test_headers_and_known_texts_with_a_copyright_line(spark):
    mit = KNOWN[0][1]
    docs = [
        'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file', "# SPDX-License-Identifier: BSD-3-Clause", "// SPDX-License-Identifier: GPL-2.0-only",
        "Portions Copyright (c) 2020 Someone\n" + mit, "Free for everyone to use.",
    ]
    known = known_licenses(spark).union(spark.createDataFrame([("own", "Copyright (c) 2001 Somebody\nFree for everyone to use.")]))
    found = scan_licenses(spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string"), known).collect()
    assert {(r.doc_id, r.license_id) for r in found} == {(0, "Apache-2.0"), (1, "BSD-3-Clause"), (2, "GPL-2.0-only"), (3, "MIT"), (4, "own")}


def test_every_known_text_is_found_whole(spark):
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(KNOWN)], "doc_id bigint, text string")
    found = {(r.doc_id, r.license_id) for r in scan_licenses(table, known_licenses(spark)).where("whole_text").collect()}
    assert found == {(i, name) for i, (name, _) in enumerate(KNOWN)}


def test_long_licenses_are_found_whole(spark):
    texts = whole_licenses()
    names = {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "Unlicense"}
    assert names <= {name for name, _ in texts}
    table = spark.createDataFrame([(i, "Copyright (c) 2020 Someone\n\n" + text) for i, (_, text) in enumerate(texts)], "doc_id bigint, text string")
    found = [(r.doc_id, r.license_id) for r in scan_licenses(table, known_licenses(spark)).where("whole_text").collect()]
    assert sorted(found) == [(i, name) for i, (name, _) in enumerate(texts)]


def test_runs_no_python_on_executors(spark):
    table = spark.range(3).selectExpr("id as doc_id", "'x' as text")
    plan = scan_licenses(table, spark.sql("select 'a' as license_id, 'b' as license_text"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
