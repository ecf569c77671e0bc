"""Staged parts parsed back: cut records, quoted line ends and repeated parts. All content is made up for the test."""

from feedforge.plans.package import parse_staged_rows, parseable_parts

CONTENT = {
    "s3://b/x/part-0.csv": b'1|"say \0"hi\0""|k\n2|"two\nlines"|k\n3|cut o',
    "s3://b/x/part-1.csv": b"4|plain|k\n",
    "s3://b/x/part-2.csv": b"4|plain|k\n",
    "s3://b/x/part-3.csv": b'5|"cut behind a line end\n',
    "s3://b/x/_temporary/0/part-4.csv": b"6|left over|k\n",
}


def test_complete_records_are_kept(spark, tmp_path):
    listing = spark.createDataFrame([(p, len(c), bytearray(c)) for p, c in CONTENT.items()], "path string, length bigint, content binary")
    paths = {}
    for row in parseable_parts(listing).collect():
        file = tmp_path / row.path.rsplit("/", 1)[1]
        file.write_bytes(row.content)
        paths[row.path] = str(file)
    rows = parse_staged_rows(spark, paths, "id|int\nnote|string\nday|string").collect()
    assert sorted((r.id, r.note, r.day, r.part_path[-5]) for r in rows) == [(1, 'say "hi"', "k", "0"), (2, "two\nlines", "k", "0"), (4, "plain", "k", "1")]
