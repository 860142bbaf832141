"""Clickstream sessions and engagement reports as composable Spark DataFrame jobs.

Every operator takes and returns a ``pyspark.sql.DataFrame`` and is lazy: it
only builds a plan, which Spark runs when the caller writes or collects it.
"""

__version__ = "0.4.0"
