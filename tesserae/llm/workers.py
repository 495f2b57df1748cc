"""How the Python functions of this package reach the executors and receive their rows."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tesserae.session import ship_by_value

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 1000


def prepare_workers(spark: SparkSession, module: str) -> None:
    """Send a module's functions by value, and keep batches small for the rest of the session.

    Documents are long: at Spark's default of 10,000 rows, the copies of a batch in the
    JVM and in Python take hundreds of megabytes for each running task. A smaller limit
    that is set already stays.
    """
    ship_by_value(module)
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= TEXTS_PER_BATCH:
        spark.conf.set(BATCH_ROWS, str(TEXTS_PER_BATCH))
