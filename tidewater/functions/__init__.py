"""Column expressions: decoders, parsers and text helpers.

Every function here returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so it runs inside whole-stage code generation on the JVM.
"""
