"""Erasing listeners who cancelled their account from every stored table that holds their activity."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.plans.music.common import load_catalog, load_log, user_id
from tesserae.plans.music.histories import TABLES, listening_extract, session_item_table
from tesserae.plans.music.staging import stage_events
from tesserae.plans.music.star import songplays_all, users_from_plays
from tesserae.plans.output import write_and_read
from tesserae.quality.checks import QualityCheckError
from tesserae.session import scratch_path
from tesserae.sinks.tables import qualified, replace_table, reset_tables

CANCELLED_PAGE = "Cancellation Confirmation"
# The query table without a user id; its positions are traced through the log.
SESSION_TABLE = "history_session_item"
LISTENER_TABLES = ("staging_events", "songplays", "users", *TABLES)


def cancelled_listeners(log: DataFrame) -> DataFrame:
    """Ids of the listeners who confirmed that they cancel."""
    return (log.where(F.col("page") == CANCELLED_PAGE).select(user_id().alias("user_id"))
            .where(F.col("user_id").isNotNull()).distinct())


def store_listener_tables(log: DataFrame, catalog: DataFrame, database: str) -> None:
    """Build the tables that hold listeners' activity and store them in an existing database."""
    extract = listening_extract(log)
    tables = {"staging_events": stage_events(log), "songplays": songplays_all(log, catalog), "users": users_from_plays(log),
              **{name: build(extract) for name, build in TABLES.items()}}
    for name in LISTENER_TABLES:
        replace_table(tables[name], database, name)


def session_items_without(stored: DataFrame, log: DataFrame, listeners: DataFrame) -> DataFrame:
    """The session table without the listeners' plays.

    Session ids are reused, so another listener may have played at the same position in an
    earlier file. Positions that an erased listener touched are therefore filled again from
    the remaining rows of the log; all others stay as stored.
    """
    extract = listening_extract(log).withColumn("user_id", user_id())
    touched = (extract.join(listeners, "user_id", "left_semi")
               .select(F.col("sessionId").alias("session"), F.col("itemInSession").alias("item")).distinct())
    others = (extract.join(listeners, "user_id", "left_anti")
              .join(touched, F.expr("sessionId <=> session AND itemInSession <=> item"), "left_semi"))
    untouched = stored.join(touched, F.expr("session_id <=> session AND item_in_session <=> item"), "left_anti")
    return untouched.unionByName(session_item_table(others))


def _row_counts(tables: dict[str, DataFrame], column: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [rows.agg(F.count(F.lit(1)).alias(column)).select(F.lit(name).alias("table_name"), column)
                                          for name, rows in tables.items()])


def erase_listeners(log: DataFrame, listeners: DataFrame, database: str) -> DataFrame:
    """Rewrite the stored tables without the listeners (user_id); one row (table_name, rows_before, rows_after) each.

    ``log`` is the log that the tables were built from. Rows without a user id stay. Each
    table is replaced once its new content is complete, so a run that broke off can simply
    be repeated. What stays keeps its order, so the query tables aren't sorted again. Fails if a listener's id is still in a table afterwards.
    """
    spark = log.sparkSession
    stored = lambda: {name: spark.table(qualified(database, name)) for name in LISTENER_TABLES}
    listeners = write_and_read(listeners.select("user_id").distinct(), "erased_listeners")
    before = write_and_read(_row_counts(stored(), "rows_before"), "rows_before_erasure")
    for name, rows in stored().items():
        kept = (session_items_without(rows, log, listeners) if name == SESSION_TABLE
                else rows.join(listeners, "user_id", "left_anti").select(*rows.columns))
        replace_table(kept, database, name)
    left = [name for name, rows in stored().items()
            if name != SESSION_TABLE and not rows.join(listeners, "user_id", "left_semi").isEmpty()]
    if left:
        raise QualityCheckError(f"erased listeners are still in {', '.join(left)}")
    return before.join(_row_counts(stored(), "rows_after"), "table_name")


def erase_cancelled_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Store the six tables of listeners' activity, then delete everyone who cancelled from them."""
    log, database = load_log(spark, root), f"listeners_{uuid.uuid4().hex[:12]}"
    reset_tables(spark, database, [], location=scratch_path(spark, "listener_tables"))
    store_listener_tables(log, load_catalog(spark, root), database)
    return erase_listeners(log, cancelled_listeners(log), database)
