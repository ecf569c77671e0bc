"""feedforge: export tables and SQL extracts as verifiable delimited data feeds on Spark.

A feed bundle is one gzipped delimited data file with a header line, a DDL file listing the
extract's columns, a control file with the record count and MD5 checksum, and a zero-byte ready
marker that is written last and only for an extract that returned rows.

Querying, rendering, compression, hashing and auditing all run on Spark executors through the
DataFrame API inside the caller's session. The driver handles only names, schemas and one
statistics row per extract.
"""

from feedforge.functions.dialect import Dialect, normalize_delimiter
from feedforge.functions.naming import BundleNames, bundle_names_for, run_stamp

__all__ = ["Dialect", "normalize_delimiter", "BundleNames", "bundle_names_for", "run_stamp"]
