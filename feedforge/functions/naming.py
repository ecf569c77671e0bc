"""Names of the four files of a bundle, all derived from one stem.

``stem = <output name>_back_feed_<yyMMddHHmm of the run time>``. The data file is
``<stem>.txt.gz``, the control file ``ctl_<stem>.txt``, the DDL file ``ddl_<stem>.txt`` and the
ready marker ``<stem>.ok``. Every name is built from the whole stem, so dots, case and spaces in
an output name are kept and never cut a name short.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

STEM_INFIX = "_back_feed_"

# Field names of the control record, in file order.
CONTROL_FIELDS = (
    "data_filename",
    "data_total_records",
    "run_rk",
    "aws_insert_ts",
    "snap_dt",
    "business_date",
    "checksum",
)


def parse_run_ts(value) -> datetime:
    """A run time as an aware UTC datetime; naive values and ``yyyy-MM-dd HH:mm:ss`` text are UTC."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    text = str(value).strip().removesuffix("UTC").strip()
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)


def run_stamp(run_ts) -> str:
    """``yyMMddHHmm`` of the run time: the ``run_rk`` of every bundle of the run."""
    return parse_run_ts(run_ts).astimezone(timezone.utc).strftime("%y%m%d%H%M")


@dataclass(frozen=True)
class BundleNames:
    output_name: str
    run_rk: str
    insert_ts: str
    run_date: str

    @property
    def stem(self) -> str:
        return f"{self.output_name}{STEM_INFIX}{self.run_rk}"

    @property
    def data_file(self) -> str:
        return f"{self.stem}.txt.gz"

    @property
    def ctl_file(self) -> str:
        return f"ctl_{self.stem}.txt"

    @property
    def ddl_file(self) -> str:
        return f"ddl_{self.stem}.txt"

    @property
    def ok_file(self) -> str:
        return f"{self.stem}.ok"


def bundle_names_for(output_name: str, run_ts) -> BundleNames:
    ts = parse_run_ts(run_ts).astimezone(timezone.utc)
    return BundleNames(output_name, ts.strftime("%y%m%d%H%M"), ts.strftime("%Y-%m-%d %H:%M:%S"), ts.strftime("%Y-%m-%d"))


def bundle_name_columns(output_name: Column, run_ts) -> dict:
    """The bundle file names as Spark columns, for a column of output names."""
    stem = F.concat(output_name, F.lit(STEM_INFIX + run_stamp(run_ts)))
    return {
        "stem": stem,
        "data_file": F.concat(stem, F.lit(".txt.gz")),
        "ctl_file": F.concat(F.lit("ctl_"), stem, F.lit(".txt")),
        "ddl_file": F.concat(F.lit("ddl_"), stem, F.lit(".txt")),
        "ok_file": F.concat(stem, F.lit(".ok")),
    }


def control_values(names: BundleNames, records: int, checksum: str) -> list:
    return [names.data_file, str(records), names.run_rk, names.insert_ts, names.run_date, names.run_date, checksum]


def renewed_control(text: str, records: int, checksum: str) -> str:
    """A control file's text with another record count and checksum; its other values and its form stay."""
    head, values = text.split("\n")[:2]
    delimiter = head[len(CONTROL_FIELDS[0]) : head.index(CONTROL_FIELDS[1])]
    fields = values.split(delimiter)
    fields[1], fields[6] = str(records), checksum
    return "\n".join([head, delimiter.join(fields), *text.split("\n")[2:]])


def control_text(names: BundleNames, records: int, checksum: str, delimiter: str) -> str:
    """Two lines, the field names and their values, with no final LF."""
    return delimiter.join(CONTROL_FIELDS) + "\n" + delimiter.join(control_values(names, records, checksum))
