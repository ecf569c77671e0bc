"""Ready-made jobs over a folder of Parquet tables, one function ``(spark, tables_dir)`` each.

Each job reads the exposure tables and feed configuration from ``tables_dir`` and runs one feed
operation with the parameters a scheduled run of the exposure feeds uses. Jobs that deliver files
do so under a fresh folder of the session's checkpoint folder, with configured cloud URLs mapped
below it.
"""
