"""Parsing and formatting of post creation times.

Posts carry their creation time as text in one of two shapes:

* the archive shape ``Sat Feb 14 21:03:44 +0000 2026`` (the weekday is
  ignored: Spark's parser rejects ``EEE``, and a wrong weekday must not
  void the time), and
* the wire shape ``2026-02-14 21:03:44+00:00`` with an optional fraction of
  up to six digits.

Both must be at offset zero and are read as instants; formatting always renders UTC, whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ARCHIVE_FORMAT = "MMM dd HH:mm:ss Z yyyy"
WIRE_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]xxx"


def parse_wire_time(s: Column) -> Column:
    """Timestamp of a wire-shape time text, null if unreadable."""
    return F.when(s.endswith("+00:00"), F.try_to_timestamp(s, F.lit(WIRE_FORMAT)))


def parse_created_at(s: Column) -> Column:
    """Timestamp of a creation time in either shape, null if unreadable."""
    return F.coalesce(
        F.when(s.contains(" +0000 "), F.try_to_timestamp(F.substring(s, 5, 1 << 20), F.lit(ARCHIVE_FORMAT))),
        parse_wire_time(s),
    )


def format_utc(ts: Column) -> Column:
    """Render an instant as ``yyyy-MM-dd HH:mm:ss+00:00`` in UTC."""
    # Counted from the epoch: the session's wall time repeats an hour when clocks go back.
    since_epoch = F.make_dt_interval(secs=F.unix_seconds(ts))
    utc_wall = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + since_epoch
    return F.concat(F.left(utc_wall.cast("string"), F.lit(19)), F.lit("+00:00"))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts`` (independent of the session zone)."""
    return F.window(ts, "1 hour").start
