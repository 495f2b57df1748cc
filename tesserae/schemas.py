"""Schemas of the raw inputs and specifications of the warehouse tables.

One specification per table drives table creation, typed loads and the quality checks
(declared keys, NOT NULL columns and text widths).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Raw activity log: one JSON object per client event, camelCase field names.
ACTIVITY_LOG = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.LongType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.DoubleType()),
    T.StructField("sessionId", T.LongType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("userId", T.StringType()),
    T.StructField("file_date", T.DateType()),
])

# Song catalogue: one JSON object per song file.
SONG_CATALOG = T.StructType([
    T.StructField("num_songs", T.LongType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.LongType()),
])

TENNIS_PLAYERS = T.StructType([
    T.StructField("playerId", T.LongType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("hand", T.StringType()),
    T.StructField("bornDate", T.LongType()),
    T.StructField("country", T.StringType()),
])

TENNIS_RANKINGS = T.StructType([
    T.StructField("ranking_date", T.LongType()),
    T.StructField("rank", T.LongType()),
    T.StructField("player", T.LongType()),
    T.StructField("points", T.LongType()),
])

_SERVE_COUNTS = ("ace", "df", "svpt", "1stIn", "1stWon", "2ndWon", "SvGms", "bpSaved", "bpFaced")


def _person(role: str) -> str:
    return (f"{role}_id long, {role}_seed long, {role}_entry string, {role}_name string, {role}_hand string, "
            f"{role}_ht long, {role}_ioc string, {role}_age double")


_MATCH_TYPES = {"string": T.StringType(), "long": T.LongType(), "double": T.DoubleType()}
# Season files of matches, full width.
TENNIS_MATCHES = T.StructType([T.StructField(name, _MATCH_TYPES[kind]) for name, kind in map(str.split, ", ".join([
    "tourney_id string, tourney_name string, surface string, draw_size long, tourney_level string",
    "tourney_date long, match_num long", _person("winner"), _person("loser"),
    "score string, best_of long, round string, minutes long",
    *[f"{side}_{count} long" for side in "wl" for count in _SERVE_COUNTS],
    "winner_rank long, winner_rank_points long, loser_rank long, loser_rank_points long"]).split(", "))])

# Per-player match detail columns the match fact leaves out; 'lSvGms' is a known
# misspelling of 'l_SvGms' in some source files and is dropped as well.
MATCH_DETAIL_COLUMNS = (
    "winner_seed", "winner_entry", "winner_ioc", "loser_seed", "loser_entry",
    "w_ace", "l_ace", "w_svpt", "l_svpt", "w_1stIn", "l_1stIn", "w_SvGms", "l_SvGms",
    "w_bpSaved", "w_bpFaced", "l_bpSaved", "l_bpFaced", "lSvGms",
)

RAW_SCHEMAS = {
    "activity_log": ACTIVITY_LOG,
    "song_catalog": SONG_CATALOG,
    "tennis_players": TENNIS_PLAYERS,
    "tennis_rankings": TENNIS_RANKINGS,
    "tennis_matches": TENNIS_MATCHES,
}

# Raw log field -> staged column, matched ignoring case.
STAGED_LOG_NAMES = {
    "artist": "artist", "auth": "auth", "firstname": "first_name", "gender": "gender",
    "iteminsession": "item_in_session", "lastname": "last_name", "length": "length",
    "level": "level", "location": "location", "method": "method", "page": "page",
    "registration": "registration", "sessionid": "session_id", "song": "song",
    "status": "status", "ts": "ts", "useragent": "user_agent", "userid": "user_id",
    "file_date": "load_date",
}

STAGING_EVENTS = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("item_in_session", T.IntegerType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.DoubleType()),
    T.StructField("session_id", T.IntegerType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("load_date", T.DateType()),
])

STAGING_SONGS = T.StructType([
    T.StructField("num_songs", T.IntegerType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
])


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: schema, declared key, NOT NULL columns and text widths."""

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()


SONGPLAYS = TableSpec(
    "songplays",
    T.StructType([
        T.StructField("songplay_id", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("level", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("session_id", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]),
    key=("songplay_id",),
    not_null=("songplay_id", "start_time", "user_id"),
)

USERS = TableSpec(
    "users",
    T.StructType([
        T.StructField("user_id", T.IntegerType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("level", T.StringType()),
    ]),
    key=("user_id",),
    not_null=("user_id",),
)

SONGS = TableSpec(
    "songs",
    T.StructType([
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("duration", T.DoubleType()),
    ]),
    key=("song_id",),
    not_null=("song_id",),
)

ARTISTS = TableSpec(
    "artists",
    T.StructType([
        T.StructField("artist_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]),
    key=("artist_id",),
    not_null=("artist_id",),
)

TIME = TableSpec(
    "time",
    T.StructType([
        T.StructField("start_time", T.TimestampType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
    ]),
    key=("start_time",),
    not_null=("start_time",),
)

STAGING_EVENTS_SPEC = TableSpec("staging_events", STAGING_EVENTS, partition_by=("load_date",))
STAGING_SONGS_SPEC = TableSpec("staging_songs", STAGING_SONGS)

# The seven tables of the music warehouse, in load order.
WAREHOUSE_TABLES = (STAGING_EVENTS_SPEC, STAGING_SONGS_SPEC, SONGPLAYS, USERS, SONGS, ARTISTS, TIME)

# Declared text width of every staged text column.
TEXT_WIDTH = 256
LOG_TEXT_COLUMNS = ("artist", "auth", "firstName", "gender", "lastName", "level", "location",
                    "method", "page", "song", "userAgent", "userId")
CATALOG_TEXT_COLUMNS = ("artist_id", "artist_name", "artist_location", "song_id", "title")
