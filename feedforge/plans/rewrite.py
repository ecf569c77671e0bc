"""Bundles rewritten after their delivery: in another dialect, or without the records of one account."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.functions.naming import renewed_control
from feedforge.functions.oldtext import field_texts, records, safe_field
from feedforge.operators.assemble import ship_python_code
from feedforge.operators.deliver import write_bundle
from feedforge.sources.landed import data_of, inflated, landed_bundles, verified_bundles
from feedforge.storage import saved

_RESULT = [("stem", pa.string()), ("removed", pa.int64()), ("row_count", pa.int64()), ("data_total_records", pa.int64()), ("checksum", pa.string())]
_RESULT_TYPES = "stem string, removed bigint, row_count bigint, data_total_records bigint, checksum string"


def _rewritten(row: dict, folder: str, texts: Iterator[bytes], counts: dict, ddl: str) -> pa.RecordBatch:
    """Deliver ``texts`` in place of a bundle's feed. ``counts`` has the records written and removed, once ``texts`` has run."""
    digest = write_bundle(folder, row["stem"], texts, lambda lines, md5: renewed_control(row["control"], lines, md5), ddl)
    found = {"stem": row["stem"], "data_total_records": digest.lines, "checksum": digest.md5.hexdigest(), **counts}
    return pa.RecordBatch.from_pylist([found], schema=pa.schema(_RESULT))


def convert_bundles_to_safe(listing: DataFrame, folder: str, delivery_dir: str) -> DataFrame:
    """Deliver every verified bundle of ``folder`` again in ``delivery_dir``, in the safe dialect; the old ones stay.

    Values keep their text. One row per bundle: ``stem, row_count, data_total_records, checksum`` of the new feed.
    """
    ship_python_code()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            counts = {"row_count": -1, "removed": 0}

            def texts() -> Iterator[bytes]:
                for record in records(inflated(row["content"])):
                    yield ("|".join(map(safe_field, field_texts(record))) + "\n").encode("utf-8") if counts["row_count"] >= 0 else record
                    counts["row_count"] += 1

            yield _rewritten(row, delivery_dir, texts(), counts, row["ddl"])

    made = data_of(listing, verified_bundles(listing, folder), "stem", "control", "ddl").mapInArrow(run, _RESULT_TYPES)
    return saved(made).drop("removed")


def erase_account_from_bundles(listing: DataFrame, folder: str, account: str, delivery_dir: str, column: str = "account_id") -> DataFrame:
    """Rewrite, in ``delivery_dir``, the verified bundles of ``folder`` that have records of the account, without these.

    ``delivery_dir`` is the folder as the tasks reach it. All other bytes of a feed stay as they are. One row per rewritten
    bundle (``action`` is ``rewritten``), and one per bundle whose data can't be relied on (``unverified``, left as it is).
    """
    ship_python_code()
    bundles = saved(landed_bundles(listing, folder))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            found = records(inflated(row["content"]))
            header = field_texts(next(found, b"\n"))
            at = header.index(column) if column in header else None

            def theirs(record: bytes) -> bool:
                values = field_texts(record) if wanted in record else []
                return at < len(values) and values[at] == account

            wanted = account.encode()
            if at is None or not any(map(theirs, found)):
                continue
            counts = {"row_count": -1, "removed": 0}

            def texts() -> Iterator[bytes]:
                for record in records(inflated(row["content"])):
                    gone = counts["row_count"] >= 0 and theirs(record)
                    counts["removed" if gone else "row_count"] += 1
                    if not gone:
                        yield record

            yield _rewritten(row, delivery_dir, texts(), counts, row["ddl"])

    made = saved(data_of(listing, bundles.where("reason is null"), "stem", "control", "ddl").mapInArrow(run, _RESULT_TYPES))
    made = made.select("stem", F.lit("rewritten").alias("action"), *(c for c in made.columns if c != "stem"), (F.col("row_count") > 0).alias("ready"))
    unsure = bundles.where("reason is not null and data_path is not null").select("stem", F.lit("unverified").alias("action"))
    return made.unionByName(unsure, allowMissingColumns=True)
