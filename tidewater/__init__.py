"""tidewater: batch and streaming event analytics on Spark DataFrames.

Operators are plain functions from DataFrames to DataFrames; they accept bounded
tables and unbounded streams alike where Spark allows it.  ``tidewater.plans``
holds the end-to-end jobs, each a function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
