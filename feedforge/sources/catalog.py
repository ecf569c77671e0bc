"""Extract sources: whole catalog tables and SQL text run by Spark.

The engine adds no SQL of its own: an extract is any query the session accepts, so joins,
aggregates, windows and set operations all come from Spark SQL with Catalyst's optimisations
(predicate pushdown, partition pruning, column pruning).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedforge.functions.paths import expand

_ATTACHED = "feedforge.attached_path"


def qualified_name(db, table: str, env: str = "") -> str:
    """``<db>.<table>`` with ``{ENV}`` expanded; the database is always given (never implied)."""
    if not db:
        raise ValueError(f"no database configured for table {table!r}")
    return f"{db}.{expand(table, {'ENV': env})}"


def table_extract(spark: SparkSession, table: str, db: str = None, env: str = "") -> DataFrame:
    """Every row and column of a catalog table, qualified by its database."""
    return spark.read.table(qualified_name(db, table, env))


def sql_extract(spark: SparkSession, sql: str, params: dict = None) -> DataFrame:
    """The rows of one SQL extract. Values are bound through ``params``, never spliced in."""
    return spark.sql(sql, args=params) if params else spark.sql(sql)


def attach_parquet_tables(spark: SparkSession, tables: dict, database: str, location: str) -> None:
    """Expose Parquet data as external tables ``<database>.<name>`` of the session catalog.

    ``tables`` maps table names to Parquet paths. The database is created under ``location`` if
    missing. A table this function attached earlier is re-pointed when its path changed; a table
    that exists for another reason is left alone.
    """
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{os.path.join(location, database)}'")
    for name, path in tables.items():
        full = f"`{database}`.`{name}`"
        if spark.catalog.tableExists(f"{database}.{name}"):
            props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {full}").collect()}
            if props.get(_ATTACHED) == path:
                continue
            if _ATTACHED not in props:
                continue
            spark.sql(f"DROP TABLE {full}")
        spark.sql(
            f"CREATE TABLE {full} USING parquet OPTIONS (path '{path}') "
            f"TBLPROPERTIES ('{_ATTACHED}' = '{path}')"
        )
