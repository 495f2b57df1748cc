"""Keyed query tables of listening history and the lookups they serve.

One table per access pattern, each holding one row per key with the last write
winning: plays by (session, item), plays by (user, session, item) and listeners by
(song, user). Tables are range-partitioned on their partition key and sorted by the
clustering key, so a lookup reads few files and row groups (Parquet min/max
statistics), with no directory per key. A key with very many rows spans several files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.functions import whole_number
from tesserae.plans.music.common import is_play, load_log
from tesserae.plans.output import write_and_read
from tesserae.session import scratch_path
from tesserae.sinks.files import sink_csv_quoted
from tesserae.sinks.tables import upsert_by_key

EXTRACT_COLUMNS = ("artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
                   "location", "sessionId", "song", "userId")


def listening_extract(log: DataFrame) -> DataFrame:
    """Rows that name an artist, with the eleven columns the query tables need."""
    return log.where(F.col("artist").isNotNull() & (F.col("artist") != F.lit("")))


def strict_user_id() -> Column:
    """userId as an integer; any other text fails the job instead of being skipped."""
    parsed = whole_number(F.col("userId"), "int")
    return F.when(parsed.isNull(), F.raise_error(F.concat(F.lit("user id is not an integer: "),
                                                            F.coalesce(F.col("userId"), F.lit("NULL")))))\
        .otherwise(parsed)


def laid_out(df: DataFrame, key: list[str]) -> DataFrame:
    """Ranges include the clustering key, so one very active user fills several files."""
    return df.repartitionByRange(*key).sortWithinPartitions(*key)


def _last_by_key(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The last write of each key, laid out by key.

    That is done before the last write is chosen, so the rows are moved only once.
    """
    return upsert_by_key(None, laid_out(rows, key), key, order).drop(*order).sortWithinPartitions(*key)


def session_item_table(rows: DataFrame) -> DataFrame:
    t = rows.select(F.col("sessionId").alias("session_id"),
                    F.col("itemInSession").cast("int").alias("item_in_session"),
                    "artist", "song", "length", "file_date")
    return _last_by_key(t, ["session_id", "item_in_session"], ["file_date"])


def user_session_table(rows: DataFrame) -> DataFrame:
    t = rows.select(strict_user_id().alias("user_id"), F.col("sessionId").alias("session_id"),
                    F.col("itemInSession").cast("int").alias("item_in_session"), "artist", "song",
                    F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "file_date")
    return _last_by_key(t, ["user_id", "session_id", "item_in_session"], ["file_date"])


def song_listeners_table(rows: DataFrame) -> DataFrame:
    t = rows.select("song", strict_user_id().alias("user_id"), F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), "ts", "file_date")
    return _last_by_key(t, ["song", "user_id"], ["ts", "file_date"])


# Query table -> how it is built.
TABLES = {
    "history_session_item": session_item_table,
    "history_user_session": user_session_table,
    "history_song_listeners": song_listeners_table,
}


def _write_table(df: DataFrame, name: str, partition_key: list[str] | None = None, clustering: list[str] | None = None,
                 path: str | None = None) -> DataFrame:
    """Store a query table and read it back; rows that aren't laid out yet come with their keys."""
    return write_and_read(laid_out(df, [*partition_key, *(clustering or [])]) if partition_key else df, name, path=path)


def _stored_table(spark: SparkSession, root: str, name: str, path: str | None = None) -> DataFrame:
    """A query table: the one stored at ``path`` or, without a path, built and written from the raw log."""
    if path is not None:
        return spark.read.parquet(path)
    return _write_table(TABLES[name](listening_extract(load_log(spark, root))), name)


def history_session_item(spark: SparkSession, root: str) -> DataFrame:
    """Plays keyed by (session, item), partitioned by session, sorted by item."""
    return _stored_table(spark, root, "history_session_item").orderBy("session_id", "item_in_session")


def history_user_session(spark: SparkSession, root: str) -> DataFrame:
    """Plays keyed by (user, session, item), partitioned by user, sorted by session and item."""
    return _stored_table(spark, root, "history_user_session").orderBy("user_id", "session_id", "item_in_session")


def history_song_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Listeners keyed by (song, user), partitioned by song, sorted by user."""
    return _stored_table(spark, root, "history_song_listeners").orderBy("song", "user_id")


# ---------------------------------------------------------------- lookups
# All of them read a stored query table. The key is a filter of its scan, which skips the
# files and row groups of other keys.

def lookup_session_item(spark: SparkSession, root: str, session_id: int = 338, item: int = 4, table: str | None = None) -> DataFrame:
    """Artist, song and length heard at one session position, from the table stored at ``table``."""
    stored = _stored_table(spark, root, "history_session_item", table)
    return (stored.where((F.col("session_id") == F.lit(session_id)) & (F.col("item_in_session") == F.lit(item)))
            .select("artist", "song", "length"))


def lookup_user_session(spark: SparkSession, root: str, user: int = 39, session_id: int | None = None,
                        table: str | None = None) -> DataFrame:
    """A user's plays in one session, in item order, from the table stored at ``table``.

    Without a session id, the user's session with the most plays is used (ties: the smallest id).
    """
    plays = _stored_table(spark, root, "history_user_session", table).where(F.col("user_id") == F.lit(user))
    if session_id is None:
        most = (plays.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
                .orderBy(F.col("n").desc(), F.col("session_id").asc()).first())
        session_id = most and most["session_id"]
    return (plays.where(F.col("session_id") == F.lit(session_id))
            .select("item_in_session", "artist", "song", "first_name", "last_name")
            .orderBy("item_in_session"))


def lookup_song_listeners(spark: SparkSession, root: str, title: str | None = None, table: str | None = None) -> DataFrame:
    """Everyone who played a title, one row per listener id, from the table stored at ``table``.

    Without a title, the title with the most play rows in the raw log is used (ties: smallest title).
    """
    if title is None:
        most = (listening_extract(load_log(spark, root)).where(is_play()).groupBy("song").agg(F.count(F.lit(1)).alias("n"))
                .orderBy(F.col("n").desc(), F.col("song").asc()).first())
        title = most and most["song"]
    stored = _stored_table(spark, root, "history_song_listeners", table)
    return stored.where(F.col("song") == F.lit(title)).select("user_id", "first_name", "last_name")


def build_listening_histories(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Extract plays with an artist, write it as compressed quoted CSV, and build the three query tables.

    Returns the extract. A non-integer user id fails the build.
    """
    base = out or scratch_path(spark, "listening_histories")
    extract = listening_extract(load_log(spark, root))
    sink_csv_quoted(extract.select(*EXTRACT_COLUMNS), f"{base}/extract_csv", compression="gzip")
    for name, build in TABLES.items():
        _write_table(build(extract), name, path=f"{base}/{name}")
    return extract.select(*EXTRACT_COLUMNS)
