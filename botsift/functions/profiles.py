"""Profile attributes derived from raw ``users`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def follower_ratio(friends: Column | str = "friends_count", followers: Column | str = "followers_count") -> Column:
    """Friends per follower; null when the account has no followers."""
    fo = _col(followers)
    return F.when(fo != 0, _col(friends).cast("double") / fo.cast("double"))


def weekday_utc(ts: Column | str) -> Column:
    """Day of week of a timestamp in UTC: 1 Monday to 7 Sunday."""
    utc = F.to_utc_timestamp(_col(ts), F.current_timezone())
    return (F.weekday(utc) + 1).cast("int")


def date_utc(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 UTC (zone-independent)."""
    return F.unix_seconds(_col(ts).cast("timestamp"))


def image_type(url: Column | str = "profile_background_image_url") -> Column:
    """Lower-cased file type after the last '.' of an image address; 'none' if absent."""
    u = _col(url)
    return F.when(u.isNull(), F.lit("none")).otherwise(F.lower(F.substring_index(u, ".", -1)))
