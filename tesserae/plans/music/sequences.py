"""Songs that listeners often play in the same order."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.plans.music.activity import once_per_position
from tesserae.plans.music.common import load_log, plays
from tesserae.plans.output import write_and_read

LEAST_SESSIONS = 5
LEAST_SHARE = 1 / 200


def song_sequences(log: DataFrame, least: int = LEAST_SESSIONS, share: float = LEAST_SHARE) -> DataFrame:
    """Lists of two or more titles that enough sessions play in this order, others in between or not.

    ``least`` is the smallest number of sessions, ``share`` the smallest share of all
    sessions; both must be reached. Re-sent events count once, as first delivered. The
    search extends frequent sequences only, and titles that few sessions play are left out first.
    """
    events = once_per_position(log.select("sessionId", "itemInSession", "file_date", "page", "song"))
    heard = plays(events).where(F.col("song").isNotNull())
    in_order = F.sort_array(F.collect_list(F.struct("itemInSession", "song")))
    sessions = write_and_read(heard.groupBy("sessionId").agg(
        F.transform(in_order, lambda play: F.array(play["song"])).alias("sequence")).select("sequence"), "session_songs")
    count = sessions.count()
    if not count:
        return log.sparkSession.createDataFrame([], "songs array<string>, sessions bigint")
    # Half a session less, as the search rounds its product with the number of sessions up.
    needed = max(least, -(-count * share // 1)) - 0.5
    longest = sessions.agg(F.max(F.size("sequence"))).first()[0]
    found = PrefixSpan(minSupport=min(needed / count, 1.0), maxPatternLength=longest).findFrequentSequentialPatterns(sessions)
    return (found.where((F.size("sequence") > 1) & (F.col("freq") > needed))
            .select(F.flatten("sequence").alias("songs"), F.col("freq").alias("sessions")))


def frequent_song_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Song sequences that at least five sessions, and one in 200, have in common."""
    return song_sequences(load_log(spark, root))
