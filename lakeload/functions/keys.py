"""Landing keys: ``<database>/<table>/datahub_ds=yyyyMMdd/datahub_ts=HHmmss/<name>``.

Everything is a column expression, so parsing runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FOLDER = "datahub_ds="
TIME_FOLDER = "datahub_ts="


def segments(key: Column | str) -> Column:
    """The key split on '/', keeping empty segments (a trailing '/' ends an empty last segment)."""
    return F.split(F.col(key) if isinstance(key, str) else key, "/", -1)


def segment(segs: Column, n: int) -> Column:
    """Segment ``n`` (1-based) or NULL when the key has fewer segments."""
    return F.get(segs, n - 1)


def text_after(value: Column, marker: str) -> Column:
    """The text after ``marker`` when ``value`` starts with exactly that marker, else NULL."""
    return F.when(value.startswith(marker), F.substr(value, F.lit(len(marker) + 1)))


def delivery_of(key: Column) -> Column:
    """The delivery a key belongs to: its first four segments."""
    return F.substring_index(key, "/", 4)


def base_name(key: Column) -> Column:
    """The text after the last '/', empty for a key ending in '/'."""
    return F.substring_index(key, "/", -1)


def landing_key_parts(key: Column | str) -> dict[str, Column]:
    """Database, table, arrival day and time, delivery prefix and base name of a landing key."""
    key = F.col(key) if isinstance(key, str) else key
    segs = segments(key)
    return {
        "database": segment(segs, 1),
        "table_name": segment(segs, 2),
        "arrival_ds": text_after(segment(segs, 3), DAY_FOLDER),
        "arrival_ts": text_after(segment(segs, 4), TIME_FOLDER),
        "delivery_prefix": F.when(F.size(segs) >= 5, F.concat_ws("/", F.slice(segs, 1, 4))),
        "base_name": base_name(key),
    }


def feed_prefix(database: Column, table_prefix: Column) -> Column:
    """``<database>/<table_prefix>/``, the folder every object of a feed sits under."""
    return F.concat(database, F.lit("/"), table_prefix, F.lit("/"))


def relative_key(key: Column, database: Column, table_prefix: Column) -> Column:
    """A key with its feed prefix removed."""
    return F.substr(key, F.length(feed_prefix(database, table_prefix)) + 1)
