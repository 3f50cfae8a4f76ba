"""Column-level rules: sentiment classes, event times, row ids, phrase lists.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores at or beyond +-0.05 are positive or negative; the rest are neutral.
SENTIMENT_THRESHOLD = 0.05

# White space at both ends, in the Unicode sense (Spark's trim removes only
# the space character).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def classify_sentiment(score: Column | str, threshold: float = SENTIMENT_THRESHOLD) -> Column:
    """'positive' if score >= t, 'negative' if <= -t, 'neutral' between, null if null."""
    s = col_of(score).cast("double")
    return (F.when(s >= threshold, F.lit("positive"))
            .when(s <= -threshold, F.lit("negative"))
            .when(s.isNotNull(), F.lit("neutral")))


def count_class(score: Column | str, cls: str, threshold: float = SENTIMENT_THRESHOLD) -> Column:
    """Aggregate: the number of rows whose score falls in class ``cls``."""
    return F.count_if(classify_sentiment(score, threshold) == F.lit(cls))


def event_time(epoch: Column | str, precision: str = "exact") -> Column:
    """Epoch seconds to a timestamp in whole seconds.

    ``precision='exact'`` floors the value.  ``precision='float32'`` first
    rounds it to the nearest single-precision float (ties to even), as a
    feed that carries epoch seconds as float32 does; for present-day times
    that is a multiple of 128 seconds.
    """
    e = col_of(epoch).cast("double")
    if precision == "float32":
        e = e.cast("float").cast("double")
    elif precision != "exact":
        raise ValueError(f"unknown precision {precision!r}")
    return F.timestamp_seconds(F.floor(e))


def row_id(comment_id: Column | str) -> Column:
    """A stable row id: the MD5 of the comment id, as 8-4-4-4-12 hex groups."""
    h = F.md5(F.encode(col_of(comment_id), "UTF-8"))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def split_keywords(keywords: Column | str) -> Column:
    """A stored comma-joined phrase list as a clean array.

    Pieces are stripped of white space and lower-cased; empty pieces are
    dropped, order and repeats kept; null gives an empty array.
    """
    pieces = F.transform(F.split(col_of(keywords), ","), lambda p: F.lower(strip_space(p)))
    return F.coalesce(F.filter(pieces, lambda p: p != F.lit("")), F.array().cast("array<string>"))


def join_keywords(phrases: Column | str) -> Column:
    """A phrase array as a comma-joined string; null when empty or null."""
    arr = col_of(phrases)
    return F.when(F.size(arr) > 0, F.array_join(arr, ","))


def initcap_first(word: Column | str) -> Column:
    """First character upper-cased, the rest lower-cased."""
    w = col_of(word)
    return F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))


def with_row_id(df, id_col: str = "id", out: str = "uuid", deterministic: bool = True):
    """Add a row id: the stable MD5 form of ``id_col`` by default, a random UUID if asked.

    Random ids change when a batch is replayed; stable ones do not.
    """
    return df.withColumn(out, row_id(id_col) if deterministic else F.expr("uuid()"))


def with_ingest_time(df, at=None, out: str = "ingest_timestamp"):
    """Stamp rows with the processing time, or with the fixed time ``at``."""
    return df.withColumn(out, F.current_timestamp() if at is None else F.to_timestamp(F.lit(at)))


def with_event_time(df, epoch_col: str = "timestamp", precision: str = "exact", out: str = "api_timestamp"):
    """Replace the epoch seconds column by the event timestamp (see :func:`event_time`)."""
    return df.withColumn(out, event_time(epoch_col, precision)).drop(epoch_col)
