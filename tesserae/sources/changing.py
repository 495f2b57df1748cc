"""JSON files whose fields come, go and change their type over time.

Records are read as VARIANT values, so no schema has to fit all files. What the files hold
is learned from the records themselves and reported; a field is then read by name and
converted from whatever type a file gave it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILE_DAY = r"([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*(/[^/]*)?$"


def scan_json_variant(spark: SparkSession, path: str, glob: str = "*.json*") -> DataFrame:
    """Rows (record, day) of all JSON lines under a folder; the day is in the file's name or its folder's.

    A line that isn't JSON gives a NULL record.
    """
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob).text(path)
    day = F.regexp_extract(F.col("_metadata.file_path"), FILE_DAY, 1).try_cast("date")
    return lines.select(F.try_parse_json("value").alias("record"), day.alias("day"))


def describe_fields(records: DataFrame) -> DataFrame:
    """Per field and JSON type: the SQL type that holds all its values, first and last day, and rows."""
    fields = records.lateralJoin(records.sparkSession.tvf.variant_explode(F.col("record").outer()))
    sql_type = F.schema_of_variant("value")
    json_type = (F.when(sql_type == "STRING", "text").when(sql_type == "BOOLEAN", "boolean").when(sql_type == "VOID", "null")
                 .when(sql_type.startswith("OBJECT"), "object").when(sql_type.startswith("ARRAY"), "array").otherwise("number"))
    return (fields.groupBy(F.col("key").alias("field"), json_type.alias("json_type"))
            .agg(F.schema_of_variant_agg("value").alias("sql_type"), F.min("day").alias("first_day"),
                 F.max("day").alias("last_day"), F.count(F.lit(1)).alias("rows")))


def read_fields(records: DataFrame, found: Mapping[str, str], schema: T.StructType) -> dict[str, Column]:
    """A column for each field of the schema, whatever types the files gave it.

    ``found`` maps lower-case names to the names in the files. A field that no file has,
    or a value that doesn't fit, is NULL.
    """
    def column(field: T.StructField) -> Column:
        name = found.get(field.name.lower())
        if name is None:
            return F.lit(None).cast(field.dataType)
        return F.try_variant_get("record", f"$['{name}']", field.dataType.simpleString())
    return {field.name: column(field) for field in schema.fields}
