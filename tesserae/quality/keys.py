"""Finding the columns that identify a row, where the declared keys don't hold."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.plans.music.common import load_catalog, load_log
from tesserae.plans.music.star import artists_dimension, songplays_matched, songs_dimension, time_from_fact, users_from_plays
from tesserae.plans.output import write_and_read

# Rows that are searched for repeats first. A repeat among some rows is one among all, so most sets need no more.
PROBE_ROWS = 100_000


def _columns(df: DataFrame, names: frozenset[str]) -> list[Column]:
    return [F.col(f"`{c}`") for c in df.columns if c in names]


def _hash(df: DataFrame, names: frozenset[str]) -> Column:
    """Equal for rows that agree in these columns, and very rarely for others."""
    columns = _columns(df, names)
    return F.xxhash64(*columns, *[c.isNull() for c in columns])


def _agreeing_sets(df: DataFrame, sets: list[frozenset[str]]) -> set[frozenset[str]]:
    """Those column sets in which at least two rows agree, by comparing the values themselves."""
    if not sets:
        return set()
    # grouping_id has a bit for each column, set where the column isn't part of the group.
    ids = {sum(1 << i for i, c in enumerate(reversed(df.columns)) if c not in s): s for s in sets}
    groups = (df.groupingSets([_columns(df, s) for s in sets], *_columns(df, frozenset(df.columns)))
              .agg(F.grouping_id().alias("__set"), F.count(F.lit(1)).alias("__rows")))
    return {ids[row["__set"]] for row in groups.where("__rows > 1").select("__set").distinct().collect()}


def repeated_sets(df: DataFrame, sets: Iterable[frozenset[str]]) -> set[frozenset[str]]:
    """Those column sets in which at least two rows agree; NULL agrees with NULL.

    Most sets hold a row or two of each value, so grouping by the values would keep nearly
    all of them in memory. Their hashes are grouped instead: a set without a repeated hash
    has no repeated row. For any other set, the rows of one repeated hash are compared.
    """
    sets = list(sets)
    if not sets:
        return set()
    hashes = df.select(F.posexplode(F.array(*[_hash(df, s) for s in sets])).alias("__set", "__hash"))
    # Moved first: grouping within the tasks that read the table would hardly merge any.
    found = (hashes.repartition("__set", "__hash").groupBy("__set", "__hash").agg(F.count(F.lit(1)).alias("__rows"))
             .where("__rows > 1").groupBy("__set").agg(F.min("__hash").alias("__hash")).collect())
    if not found:
        return set()
    same = reduce(lambda a, b: a | b, [_hash(df, sets[row["__set"]]) == row["__hash"] for row in found])
    doubtful = [sets[row["__set"]] for row in found]
    agreeing = _agreeing_sets(df.where(same), doubtful)
    return agreeing | _agreeing_sets(df, [s for s in doubtful if s not in agreeing])


def minimal_keys(df: DataFrame) -> list[frozenset[str]]:
    """All minimal sets of columns in which no two rows agree. ``df`` is read several times: pass written data.

    A column whose removal leaves repeated rows is part of every key. The search starts
    from these columns and adds others, fewest first, skipping whatever contains a key.
    """
    probe = df.limit(PROBE_ROWS)

    def repeated(sets: list[frozenset[str]]) -> set[frozenset[str]]:
        found = repeated_sets(probe, sets)
        return found | repeated_sets(df, [s for s in sets if s not in found])

    columns = frozenset(df.columns)
    without = {columns - {c}: c for c in df.columns} if len(columns) > 1 else {}
    needed = frozenset(without[s] for s in repeated(list(without)))
    keys: list[frozenset[str]] = []
    for more in range(0 if needed else 1, len(columns - needed) + 1):
        candidates = [needed | set(extra) for extra in combinations(sorted(columns - needed), more)]
        candidates = [c for c in candidates if not any(key <= c for key in keys)]
        if not candidates:
            break
        again = repeated(candidates)
        keys += [c for c in candidates if c not in again]
    return keys


def find_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """One row (table_name, key_columns, has_nulls) per table and minimal key.

    Key columns are listed in binary order. A key with NULLs can't be declared as primary key.
    """
    frames = []
    for name, table in tables.items():
        df = write_and_read(table, f"keys_of_{name}")
        keys = [sorted(key) for key in minimal_keys(df)]
        if keys:
            empty = F.array(*[F.struct(F.lit(", ".join(key)).alias("key_columns"),
                                       F.coalesce(F.bool_or(reduce(lambda a, b: a | b, [F.col(f"`{c}`").isNull() for c in key])),
                                                  F.lit(False)).alias("has_nulls")) for key in keys])
            frames.append(df.agg(empty.alias("keys")).select(F.lit(name).alias("table_name"), F.inline("keys")))
    if not frames:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([], "table_name string, key_columns string, has_nulls boolean")
    return reduce(DataFrame.unionByName, frames)


def find_table_keys(spark: SparkSession, root: str) -> DataFrame:
    """The minimal keys of the warehouse tables."""
    log, catalog = load_log(spark, root), load_catalog(spark, root)
    fact = songplays_matched(log, catalog)
    return find_keys({"songplays": fact, "users": users_from_plays(log), "songs": songs_dimension(catalog),
                      "artists": artists_dimension(catalog), "time": time_from_fact(fact)})
