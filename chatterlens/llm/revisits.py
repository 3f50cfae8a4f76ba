"""Resolve "not modified" records of a web archive to the full response that they stand for.

A crawler that fetches an unchanged page again stores a revisit: the headers of
the server's 304 answer without a body.  Each revisit is joined as of its time
to the latest earlier full response of the same canonical URL.  If the
validators agree, the stored response's headers are taken over, updated by
those that a 304 may change (RFC 9111, section 3.2); the body is named by
reference, not copied.

The join runs in two steps, within a day and from earlier days, so that an
archive in which one URL has a large part of all captures is still spread over
many tasks.

Defined results: a revisit without an earlier full response is ``orphan``, one
whose validators differ is ``changed``, one that shares no validator with the
response is ``unverified``; a response of the same instant is not an earlier one;
of several responses at one instant the largest ``record_id`` counts; records
without a URL or time resolve to nothing; repeated revisits are resolved each;
an empty table gives an empty result; other columns are not used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe the stored body or one connection; a 304 answer does not change them.
FIXED_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                 "proxy-authenticate", "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade")
# Query parameters that only say where a visitor came from.
TRACKING = r"^(utm_[a-z]+|fbclid|gclid|ref)(=|$)"


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, ``www.``, default port, fragment, tracking parameters, parameter order and last slash."""
    rest = F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://", "")
    rest = F.regexp_replace(rest, r"#.*$", "")
    host = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r":(80|443)$", ""), r"^www\.", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~F.rlike(p, F.lit(TRACKING)))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&"))).otherwise(""))


def lower_names(headers: Column) -> Column:
    """The headers with names in lower case; of names that differ in case only, the last counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    return F.aggregate(entries, F.create_map().cast("map<string,string>"), lambda done, e: F.map_concat(
        F.map_filter(done, lambda k, _: k != F.lower(e["key"])), F.create_map(F.lower(e["key"]), e["value"])))


def merged_headers(stored: Column, fresh: Column) -> Column:
    """``stored`` updated by what ``fresh``, from a 304 answer, may change."""
    allowed = F.map_filter(fresh, lambda name, _: ~name.isin(*FIXED_HEADERS))
    return F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(allowed, name)), allowed)


def validated(stored: Column, fresh: Column) -> Column:
    """Whether the validators agree: the entity tags (compared weakly), else the modification dates; null if none is shared."""
    tag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    return F.coalesce(tag(stored) == tag(fresh), stored["last-modified"] == fresh["last-modified"])


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``(record_id, url, captured_at, refers_to, outcome, headers)`` for every revisit in ``records``.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``status`` and
    ``headers`` (a map).  A record with status 200 is a full response, one with
    304 a revisit; others are neither.
    """
    events = records.filter(F.col("status").isin(200, 304)).select(
        "record_id", "url", "captured_at", (F.col("status") == 304).alias("revisit"), lower_names(F.col("headers")).alias("headers"),
        canonical_url(F.col("url")).alias("page"), F.to_date("captured_at").alias("day"))
    response = F.when(~F.col("revisit"), F.struct("captured_at", "record_id"))
    # Within a day: revisits come before the responses of their own instant.
    so_far = Window.partitionBy("page", "day").orderBy(F.col("captured_at"), F.desc("revisit"), "record_id").rowsBetween(
        Window.unboundedPreceding, -1)
    same_day = events.withColumn("latest", F.last(response, ignorenulls=True).over(so_far)).filter("revisit")
    # From earlier days: one row per page and day.
    days = events.groupBy("page", "day").agg(F.max(response).alias("last"))
    earlier = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("page", "day", F.last("last", ignorenulls=True).over(earlier).alias("before")).filter("before IS NOT NULL")
    dated = (same_day.join(before, ["page", "day"], "left")
             .withColumn("refers_to", F.when(F.col("page").isNotNull() & F.col("captured_at").isNotNull(),
                                             F.coalesce("latest.record_id", "before.record_id"))))
    stored = events.filter("NOT revisit").groupBy(F.col("record_id").alias("refers_to")).agg(F.first("headers").alias("stored"))
    agree = validated(F.col("stored"), F.col("headers"))
    outcome = (F.when(F.col("refers_to").isNull(), "orphan").when(agree.isNull(), "unverified")
               .when(agree, "resolved").otherwise("changed"))
    return (dated.join(stored, "refers_to", "left").withColumn("outcome", outcome)
            .select("record_id", "url", "captured_at",
                    F.when(F.col("outcome").isin("resolved", "unverified"), F.col("refers_to")).alias("refers_to"), "outcome",
                    F.when(F.col("outcome").isin("resolved", "unverified"), merged_headers(F.col("stored"), F.col("headers")))
                    .otherwise(F.col("headers")).alias("headers")))
