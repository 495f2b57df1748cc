"""Key and number helpers shared by the loads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str, type_name: str = "int") -> Column:
    """Text holding a whole number as an integer; '' or any other text gives NULL."""
    text = _col(c)
    return F.when(text.rlike("^[0-9]+$"), text.try_cast(type_name))


def round_to_whole(c: Column | str) -> Column:
    """Round to whole units, halves away from zero (a scale-0 decimal column)."""
    return F.round(_col(c), 0)


def surrogate_key(session_id: Column | str, start_time: Column | str) -> Column:
    """MD5 hex of the session id's decimal text followed by the start second.

    The start time is formatted ``yyyy-MM-dd HH:mm:ss`` with no separator before it.
    NULL when either part is NULL.
    """
    return F.md5(F.concat(_col(session_id).cast("string"),
                          F.date_format(_col(start_time), "yyyy-MM-dd HH:mm:ss")))
