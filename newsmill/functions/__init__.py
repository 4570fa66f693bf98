"""Column-level building blocks. Every function returns a ``pyspark.sql.Column`` built from
Spark's native expressions, so it stays inside the JVM and works in batch and streaming plans."""
