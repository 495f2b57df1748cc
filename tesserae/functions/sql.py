"""Calendar functions callable from Spark SQL.

They are SQL-bodied temporary functions, so the optimizer inlines them and no Python
worker is involved. The ``epoch_*`` family takes epoch milliseconds, the ``ts_*``
family a timestamp. Results are integers computed in UTC; NULL in gives NULL out.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# name suffix -> SQL expression over a timestamp `t`
_PARTS = {
    "hour": "hour(t)",
    "day": "dayofmonth(t)",
    "week": "weekofyear(t)",
    "month": "month(t)",
    "year": "year(t)",
    "dayofweek": "weekday(t)",
}


def register_calendar_functions(spark: SparkSession) -> list[str]:
    """Register ``epoch_<part>(ms BIGINT)`` and ``ts_<part>(t TIMESTAMP)`` for each part."""
    names = []
    for part, body in _PARTS.items():
        epoch_body = body.replace("(t)", "(timestamp_millis(ms))")
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION epoch_{part}(ms BIGINT) "
                  f"RETURNS INT RETURN CAST({epoch_body} AS INT)")
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION ts_{part}(t TIMESTAMP) "
                  f"RETURNS INT RETURN CAST({body} AS INT)")
        names += [f"epoch_{part}", f"ts_{part}"]
    return names
