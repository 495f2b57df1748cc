"""Streaming jobs over small made-up day files: restarts neither repeat nor lose rows."""

import datetime as dt
import json
import os

import pytest

from tesserae.plans.music.activity import activity_sessions
from tesserae.plans.music.star import songplays_all
from tesserae.schemas import ACTIVITY_LOG
from tesserae.streaming import sessions

DAY_MS = 86_400_000
START = 1_614_556_800_000  # 2021-03-01 00:00 UTC


def event(day, item, session, ts, page="NextSong", level="free", user="7"):
    return {"artist": "Band", "auth": "Logged In", "firstName": "Ann", "gender": "F", "itemInSession": item,
            "lastName": "Lee", "length": 200.2, "level": level, "location": "Town, ST", "method": "PUT", "page": page,
            "registration": 1.5e12, "sessionId": session, "song": "Song", "status": 200, "ts": ts,
            "userAgent": "agent", "userId": user}


# Made-up day files: day 2 re-sends an event of day 1 and carries a row from day 1 (late).
DAYS = {
    "2021-03-01": [event(1, 0, 1, START + 1000), event(1, 1, 1, START + 2000, level="paid")],
    "2021-03-02": [event(2, 1, 1, START + 2000, level="paid"), event(2, 0, 2, START + DAY_MS + 5),
                   event(2, 2, 1, START + 3000, page="Home")],
    "2021-03-03": [event(3, 0, 3, START + 2 * DAY_MS + 7, user="8"), event(3, 1, 2, START + 2000 - 1500, level="free")],
}


def land(folder, days):
    for day in days:
        os.makedirs(folder / f"file_date={day}", exist_ok=True)
        with open(folder / f"file_date={day}" / "part-0.json", "w") as f:
            for row in DAYS[day]:
                f.write(json.dumps(row) + "\n")
        stamp = 1_600_000_000 + list(DAYS).index(day) * 60
        os.utime(folder / f"file_date={day}" / "part-0.json", (stamp, stamp))


def batch_log(spark):
    rows = []
    for day, events in DAYS.items():
        for e in events:
            rows.append(tuple(e.get(f) for f in ACTIVITY_LOG.names[:-1]) + (dt.date.fromisoformat(day),))
    return spark.createDataFrame(rows, ACTIVITY_LOG)


def _land_rows(folder, day, rows):
    path = folder / f"file_date=2021-03-{day:02}" / "part-0.json"
    path.parent.mkdir(parents=True)
    path.write_text("".join(json.dumps(row) + "\n" for row in rows))
    os.utime(path, (1_600_000_000 + day * 60,) * 2)
    return path


def _log(spark, deliveries):
    rows = [tuple(e.get(f) for f in ACTIVITY_LOG.names[:-1]) + (dt.date(2021, 3, day),)
            for day, events in deliveries.items() for e in events]
    return spark.createDataFrame(rows, ACTIVITY_LOG)


def test_sessions_are_corrected_by_later_files_alone(spark, tmp_path):
    # Made-up deliveries: a late event of day 2 joins two sessions of day 1, another extends one to the front.
    minute = 60_000
    deliveries = {
        1: [event(1, 0, 1, START + 50 * minute), event(1, 1, 1, START + 100 * minute, page="Home"),
            event(1, 2, 1, START + 300 * minute), event(1, 3, 1, START + 5 * minute, user="8"), event(1, 4, 1, START, user="")],
        2: [event(2, 5, 1, START + 75 * minute), event(2, 6, 1, START + 270 * minute), event(2, 0, 1, START + 50 * minute),
            event(2, 7, 1, START + 5 * minute + 30 * minute, user="8"), event(2, 8, 1, START + 9 * DAY_MS)],
        12: [event(12, 0, 2, START + 12 * DAY_MS), event(12, 1, 2, START + 12 * DAY_MS + 30 * minute + 1)]}
    folders = [str(tmp_path / name) for name in ("landing", "out", "checkpoint")]
    done = {}
    for day, rows in deliveries.items():
        path, done[day] = _land_rows(tmp_path / "landing", day, rows), rows
        found = sessions.stream_activity_sessions(spark, *folders)
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, activity_sessions(_log(spark, done)).collect()))
        path.write_text("made unreadable, as no later run may need it\n")
