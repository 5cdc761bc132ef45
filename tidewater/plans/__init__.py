"""End-to-end jobs over the event tables.

Each job is a function ``(spark, tables_dir, ...)`` returning a DataFrame;
``tables_dir`` is the folder holding one Parquet file per table.  Jobs that
write to a store or run a stream keep their checkpoints and outputs in a fresh
folder under ``spark.checkpoint.dir``.
"""
