"""From fetched API records to feed messages, and from messages to comments.

The wire record is a JSON object with ten fields.  A message is *good* when
its value, decoded as UTF-8 (bad bytes become U+FFFD), is a JSON object whose
``id`` and ``timestamp`` are present and not null and whose listed fields are
each null or of the declared JSON type.  Anything else is *bad*; bad messages
are set aside rather than stopping a job.

Types are checked on a VARIANT parse of the value, because a typed
``from_json`` would silently turn an object or a number into a string field.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.functions.columns import col_of
from chatterlens.operators.dims import small

# The wire schema: field name and declared type, in wire order.
WIRE_FIELDS = [
    ("id", "string"), ("name", "string"), ("author", "string"), ("body", "string"),
    ("subreddit", "string"), ("upvotes", "int"), ("downvotes", "int"),
    ("over_18", "boolean"), ("timestamp", "double"), ("permalink", "string"),
]
WIRE_SCHEMA = ", ".join(f"{n} {t}" for n, t in WIRE_FIELDS)

# The nine fields the fetcher publishes (``name`` is declared but never sent).
PUBLISHED_FIELDS = ["id", "author", "body", "subreddit", "upvotes", "downvotes",
                    "over_18", "timestamp", "permalink"]


def _field_type(v: Column, field: str) -> Column:
    """The JSON type of one top-level field: NULL when absent, VOID for null."""
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def _type_ok(v: Column, field: str, declared: str) -> Column:
    t = _field_type(v, field)
    absent_or_null = t.isNull() | (t == "VOID")
    if declared == "string":
        return absent_or_null | (t == "STRING")
    if declared == "boolean":
        return absent_or_null | (t == "BOOLEAN")
    if declared == "int":
        value = F.try_variant_get(v, f"$.{field}", "bigint")
        return absent_or_null | ((t == "BIGINT") & value.between(-(2 ** 31), 2 ** 31 - 1))
    if declared == "double":
        return absent_or_null | t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    raise ValueError(declared)


_NUMBER = r"(?:BIGINT|DOUBLE|FLOAT|DECIMAL\([0-9]+,[0-9]+\))"
_JSON_TYPES = {"string": "STRING", "int": "BIGINT", "boolean": "BOOLEAN", "double": _NUMBER}


def _usual_schema() -> str:
    """A pattern of the schemas of objects with good wire fields only; a schema lists the fields by name."""
    fields = [f"{n}: {_JSON_TYPES[t]}, " if n in ("id", "timestamp") else f"(?:{n}: (?:{_JSON_TYPES[t]}|VOID), )?" for n, t in sorted(WIRE_FIELDS)]
    return f"^OBJECT<{''.join(fields)}>$"


def _checked(v: Column) -> Column:
    """``struct(good, <wire fields>)`` of one parsed message."""
    # One look at the whole schema settles most messages; the others are checked field by field.
    schema = F.regexp_replace(F.schema_of_variant(v), ">$", ", >")
    in_range = [F.coalesce(F.try_variant_get(v, f"$.{n}", "bigint").between(-(2 ** 31), 2 ** 31 - 1), F.lit(True)) for n, t in WIRE_FIELDS if t == "int"]
    usual = reduce(Column.__and__, in_range, schema.rlike(_usual_schema()))
    good = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    for field in ("id", "timestamp"):
        t = _field_type(v, field)
        good = good & t.isNotNull() & (t != "VOID")
    for field, declared in WIRE_FIELDS:
        good = good & _type_ok(v, field, declared)
    good = F.when(usual, F.lit(True)).otherwise(F.coalesce(good, F.lit(False)))
    return F.struct(good.alias("__good"),
                    *[F.try_variant_get(v, f"$.{n}", t).alias(n) for n, t in WIRE_FIELDS])


def message_text(messages: DataFrame, value_col: str = "value") -> Column:
    """The message value as text; bytes that are not UTF-8 become U+FFFD."""
    if dict(messages.dtypes)[value_col] == "binary":
        return F.expr(f"make_valid_utf8(cast({value_col} as string))")
    return F.col(value_col)


# Closes the array that a message is parsed in; no message contains it.
_END = "\u2404 end of message"


def whole_json(text: Column) -> Column:
    """The parse of ``text`` as one JSON value, inside an array that ends with a marker.

    The parser ignores what follows a complete value, so a broken message such
    as ``{...} garbage`` would pass.  Inside the array it is an error, or the
    marker is not the second element.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def with_checked(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """The message columns plus ``__good`` and the ten typed wire fields.

    The value is parsed once, in a projection; the type checks and field
    extraction read that one parse inside a single generator row, so a
    filter on the result stays above it instead of being pushed down with a
    copy of the parse for every check.
    """
    parsed = messages.withColumn("__array", whole_json(message_text(messages, value_col)))
    complete = F.try_variant_get("__array", "$[1]", "string") == _END
    parsed = parsed.withColumn("__v", F.when(complete, F.try_variant_get("__array", "$[0]", "variant")))
    return parsed.select(*messages.columns, F.inline(F.array(_checked(F.col("__v")))))


def parse_comments(messages: DataFrame, keep: tuple[str, ...] = ("msg_offset", "published_at"),
                   value_col: str = "value") -> DataFrame:
    """Good messages, flattened to the ten wire fields (text kept exactly)."""
    checked = with_checked(messages, value_col)
    return checked.filter(F.col("__good")).select(*keep, *[n for n, _ in WIRE_FIELDS])


def flag_bad_records(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Every message with all its columns plus ``is_bad``."""
    return with_checked(messages, value_col).select(*messages.columns, (~F.col("__good")).alias("is_bad"))


# ---------------------------------------------------------------------------
# Fetched API records


def normalize_comments(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Project API records onto the published wire fields.

    ``author`` is the author's name, or ``'deleted'`` when the author is
    missing; ``subreddit`` is the community's display name; votes and the
    creation time are renamed.  Values are kept unchanged, as are the columns in ``keep``.
    """
    return raw.select(
        "fetch_seq",
        "id",
        F.when(F.col("author").isNull(), F.lit("deleted")).otherwise(F.col("author.name")).alias("author"),
        "body",
        F.col("subreddit.display_name").alias("subreddit"),
        F.col("ups").alias("upvotes"),
        F.col("downs").alias("downvotes"),
        "over_18",
        F.col("created_utc").alias("timestamp"),
        "permalink",
        *(keep or []),
    )


def community_of(raw: DataFrame) -> Column:
    """The lower-cased (not trimmed) community name of an API record."""
    return F.lower(F.col("subreddit.display_name"))


def filter_communities(df: DataFrame, communities: DataFrame, name: Column | str) -> DataFrame:
    """Keep rows whose lower-cased community name is configured.

    A semi join against the (broadcast) community list; white space is
    significant, case is not.
    """
    names = small(communities.select(F.col("community").alias("__community")).distinct())
    return df.join(names, F.lower(col_of(name)) == F.col("__community"), "left_semi")


# Buckets for the first, parallel round of the per-community top-n.
TOP_N_BUCKETS = 64


def newest_per_group(df: DataFrame, group: str, order: list[Column], n: int,
                     tie_cols: list[str], rank_col: str = "rank",
                     buckets: int = TOP_N_BUCKETS) -> DataFrame:
    """The first ``n`` rows of each group under ``order``, with their rank.

    Two rounds keep any group from landing whole in one task: rows are first
    ranked within (group, hash bucket) and cut to ``n``, which is exact
    because a group's top ``n`` lies inside the union of its buckets' top
    ``n``; the second round ranks at most ``n * buckets`` rows per group.
    Both windows are followed by a rank filter, which Spark turns into a
    partial per-task limit before each shuffle.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in tie_cols]), F.lit(buckets))
    staged = df.withColumn("__bucket", bucket)
    w1 = Window.partitionBy(group, "__bucket").orderBy(*order)
    first = staged.withColumn("__r1", F.row_number().over(w1)).filter(F.col("__r1") <= n)
    w2 = Window.partitionBy(group).orderBy(*order)
    return (first.withColumn(rank_col, F.row_number().over(w2))
            .filter(F.col(rank_col) <= n).drop("__bucket", "__r1"))


def recent_comments(raw: DataFrame, n: int = 20000) -> DataFrame:
    """The newest ``n`` records per lower-cased community, as a start-up backfill.

    Ranked by creation time descending, then id and fetch number ascending.
    """
    staged = raw.withColumn("community", community_of(raw))
    order = [F.col("created_utc").desc(), F.col("id").asc(), F.col("fetch_seq").asc()]
    return newest_per_group(staged, "community", order, n, ["id", "fetch_seq"])


def first_fetch_per_id(df: DataFrame, cols: list[str], seq: str = "fetch_seq") -> DataFrame:
    """One row per id: the row with the lowest fetch number.

    ``min_by`` is combined map-side, so a much-repeated id shrinks to one row
    per task before the shuffle.
    """
    payload = F.struct(*[F.col(c) for c in cols if c != "id"])
    picked = df.groupBy("id").agg(F.min_by(payload, F.col(seq)).alias("__p"))
    return picked.select("id", "__p.*")


def merge_history_and_live(raw: DataFrame) -> DataFrame:
    """One feed from backfill ('recent') and live ('stream') fetches, first fetch wins."""
    return first_fetch_per_id(raw, ["id", "fetch_seq", "fetch_mode", "ups"])


def ingest_api_comments(raw: DataFrame, communities: DataFrame, backfill_cap: int | None = None) -> DataFrame:
    """The fetcher as a batch job: filter, cap backfill if asked to, dedupe, normalize.

    Keeps configured communities, every live record and every backfill record
    (with ``backfill_cap``, the newest so many per community), then the first
    fetch of each id, projected onto the published wire fields.
    """
    kept = filter_communities(raw, communities, F.col("subreddit.display_name"))
    backfill = kept.filter(F.col("fetch_mode") == "recent")
    if backfill_cap is not None:
        backfill = recent_comments(backfill, backfill_cap).drop("community", "rank")
    live = kept.filter(F.col("fetch_mode") == "stream")
    merged = backfill.unionByName(live)
    normalized = normalize_comments(merged)
    return first_fetch_per_id(normalized, normalized.columns).select(*normalized.columns)


def encode_comments(comments: DataFrame, key: str = "fetch_seq",
                    fields: list[str] | None = None) -> DataFrame:
    """Serialize comments as JSON feed messages, nulls included."""
    fields = fields or PUBLISHED_FIELDS
    value = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    return comments.select(key, value.alias("value"))
