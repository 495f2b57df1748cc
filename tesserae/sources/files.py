"""File readers for CSV and JSON inputs.

All of them are plain ``DataFrameReader`` calls, so the scan is split across tasks by
file and block. Pipelines pass a schema wherever one is known: inference costs an
extra pass over the input.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    """Quotes are escaped by doubling them, values may span lines, and white space is kept."""
    return (spark.read.option("escape", '"').option("multiLine", True).option("recursiveFileLookup", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def _header_orders(lines: DataFrame, names: Sequence[str]) -> dict[tuple[str, ...], list[str]]:
    """Files by the order of the columns in their header; fails if a file lacks such a header."""
    cells = F.transform(F.split("value", ","), lambda cell: F.lower(F.btrim(cell, F.lit('"'))))
    headers = (lines.select(F.col("_metadata.file_path").alias("file"), cells.alias("cells"))
               .where(F.array_sort("cells") == F.array(*[F.lit(n) for n in sorted(names)])).distinct().collect())
    orders: dict[tuple[str, ...], list[str]] = {}
    for row in headers:
        orders.setdefault(tuple(row.cells), []).append(unquote(row.file))
    if len({row.file for row in headers}) < len(lines.inputFiles()):
        raise ValueError(f"not every CSV file has a header with the columns {', '.join(names)}")
    return orders


def scan_csv_dir(spark: SparkSession, path: str, schema: T.StructType, glob: str = "*.csv*",
                 file_column: str | None = None) -> DataFrame:
    """Every CSV file under a folder, recursively, its columns found by header name, ignoring case.

    The order of the columns may differ between files: files with the same order are
    scanned together. ``file_column`` adds the path of each row's file.
    """
    fields = {f.name.lower(): f for f in schema.fields}
    frames = []
    for order, files in _header_orders(_lines(spark, path, glob), list(fields)).items():
        reader = _csv_reader(spark).option("header", True).option("enforceSchema", False)
        rows = reader.schema(T.StructType([fields[name] for name in order])).csv(files)
        frames.append(rows.select(*schema.names, *_file(file_column)))
    if not frames:
        columns = [*schema.fields, *([T.StructField(file_column, T.StringType())] if file_column else [])]
        return spark.createDataFrame([], T.StructType(columns))
    return reduce(DataFrame.unionByName, frames)


# Numbers as files should write them: no plus sign, leading zeros, outer spaces or exponents.
_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?$"
_WIDTHS = ("bigint", "double", "string")


def _whole(value: Column) -> Column:
    """The 64-bit whole number that a number's text stands for (18.0 is 18), or NULL."""
    return F.regexp_replace(value, r"\.0+$", "").try_cast("bigint")


def infer_column_types(rows: DataFrame, file: str) -> DataFrame:
    """The narrowest type of each text column that fits all files, from one pass over the values.

    One row per column: its type, the number of files, of those without a value in it and
    of those whose values alone would fit a narrower type. NULL and empty text are no
    values; a column without any is text. ``file`` names the column with each row's file.
    """
    def width(name: str) -> Column:
        value = F.col(f"`{name}`")
        return (F.when(F.coalesce(value, F.lit("")) == "", None).when(~value.rlike(_NUMBER), 2)
                .when(_whole(value).isNull(), 1).otherwise(0))

    columns = [c for c in rows.columns if c != file]
    per_file = rows.groupBy(file).agg(*[F.max(width(c)).alias(c) for c in columns])
    by_width = [F.count_if(F.col("width") == k).alias(f"n{k}") for k in range(len(_WIDTHS))]
    found = (per_file.unpivot([file], [F.col(f"`{c}`") for c in columns], "column_name", "width").groupBy("column_name")
             .agg(F.max("width").alias("width"), F.count(F.lit(1)).alias("files"), F.count_if(F.col("width").isNull()).alias("empty_files"), *by_width))
    narrower = F.when(F.col("width") == 2, F.col("n0") + F.col("n1")).when(F.col("width") == 1, F.col("n0")).otherwise(0)
    return found.select("column_name", F.coalesce(F.get(F.array(*map(F.lit, _WIDTHS)), "width"), F.lit("string")).alias("type"),
                        "files", "empty_files", narrower.cast("bigint").alias("narrower_files"))


def scan_csv_inferred(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """CSV files with headers, typed by all of their values, and the report of ``infer_column_types``.

    Empty text becomes NULL. Headers that disagree with each other fail. A file without
    rows isn't counted.
    """
    rows = _csv_reader(spark).option("header", True).option("enforceSchema", False).csv(path)
    report = infer_column_types(rows.select("*", F.col("_metadata.file_path").alias("__file")), "__file")
    types = {row.column_name: row.type for row in report.collect()}

    def typed(name: str) -> Column:
        value = F.nullif(F.col(f"`{name}`"), F.lit(""))
        kind = types.get(name, "string")
        return _whole(value) if kind == "bigint" else value.cast(kind)

    return rows.select(*[typed(name).alias(name) for name in rows.columns]), report


def scan_csv_headerless(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV files without a header: columns are named and typed by position."""
    return _csv_reader(spark).option("header", False).schema(schema).csv(path)


def empty_as_null(df: DataFrame) -> DataFrame:
    """Empty text becomes NULL in every text column, as CSV files can't tell the two apart."""
    return df.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f.name) for f in df.schema.fields])


def scan_json_schema(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON records read against a fixed schema; absent fields are NULL."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).json(path)


def scan_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with an inferred schema."""
    return spark.read.json(path)


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A Parquet dataset; partition columns are recovered, typed by the schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _lines(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    return spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob).text(path)


def _file(column: str | None) -> list[Column]:
    return [F.col("_metadata.file_path").alias(column)] if column else []


def stage_json_by_name(spark: SparkSession, path: str, schema: T.StructType,
                       names: Mapping[str, str] | None = None) -> DataFrame:
    """Bulk-load JSON lines, matching keys to columns by name, ignoring case.

    Each record is parsed once into a map of text values, so a value of the wrong JSON
    type still arrives as text and is then cast with ``try_cast``: bad values become
    NULL instead of failing the load. ``names`` maps lower-cased JSON keys to column
    names where they differ (e.g. ``sessionid`` -> ``session_id``).
    """
    names = {k.lower(): v for k, v in (names or {}).items()}
    wanted = {f.name: f.dataType for f in schema.fields}
    record = F.transform_keys(
        F.from_json(F.col("value"), T.MapType(T.StringType(), T.StringType())),
        lambda k, v: F.lower(k))
    parsed = _lines(spark, path).select(record.alias("r"))
    columns = []
    for field in schema.fields:
        keys = [k for k, v in names.items() if v == field.name] or [field.name.lower()]
        raw = F.coalesce(*[F.col("r").getItem(k) for k in keys]) if len(keys) > 1 else F.col("r").getItem(keys[0])
        columns.append(_typed(raw, wanted[field.name]).alias(field.name))
    return parsed.select(*columns)


def stage_json_by_path(spark: SparkSession, path: str, mapping: Mapping[str, str], schema: T.StructType,
                       glob: str = "*", file_column: str | None = None) -> DataFrame:
    """Bulk-load JSON lines through an explicit mapping of JSON paths to columns.

    A path names the keys from the outside in, like ``$.user.id``; keys that hold a dot
    can't be named. Absent and bad values become NULL. Timestamp columns are read from
    epoch milliseconds. ``file_column`` adds the path of each row's file.
    """
    keys = {column: json_path.removeprefix("$.").split(".") for json_path, column in mapping.items()}
    record = F.from_json(F.col("value"), _text_struct(keys.values())).alias("r")
    parsed = _lines(spark, path, glob).select(record, *_file(file_column))
    types = {f.name: f.dataType for f in schema.fields}
    columns = [_typed(reduce(Column.getField, names, F.col("r")), types[column]).alias(column)
               for column, names in keys.items()]
    return parsed.select(*columns, *([file_column] if file_column else []))


def _text_struct(paths: Iterable[Sequence[str]]) -> T.StructType:
    """The nested record that holds a text value at the end of each path."""
    inner: dict[str, list[Sequence[str]]] = {}
    for first, *rest in paths:
        inner.setdefault(first, []).extend([rest] if rest else [])
    return T.StructType([T.StructField(name, _text_struct(rest) if rest else T.StringType())
                         for name, rest in inner.items()])


def _numeric_text(raw):
    # Numbers in scientific notation (1.54112E+12) are read through a decimal first.
    return F.when(raw.rlike("[eE]"), raw.try_cast("decimal(38,6)").cast("string")).otherwise(raw)


def _typed(raw, data_type: T.DataType):
    if isinstance(data_type, T.StringType):
        return raw
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType)):
        return F.when(F.trim(raw).rlike("^-?[0-9]+$"), raw.try_cast(data_type))
    if isinstance(data_type, T.TimestampType):
        return F.timestamp_millis(_numeric_text(raw).try_cast("bigint"))
    return raw.try_cast(data_type)
