"""Topic dictionaries and topic labels.

A saved dictionary is a JSON object ``{topic: [keyword, ...]}``.  Inverted,
it maps each keyword (stripped and lower-cased) to a topic, a later topic
winning a repeated keyword.  A comment's stored phrases are matched against
it by whole-phrase equality: keyword ``solar`` does not match ``solar panels``.

Two labelling rules exist: the live rule (:func:`assign_topics_all`) keeps
every match, comma-joined; the relabelling rule (:func:`assign_topic_first`)
keeps the best-ranked match.  Both fall back to ``('other', null)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.functions.columns import split_keywords, strip_space

OTHER_TOPIC = "other"
TOPIC_JSON_SCHEMA = "map<string,array<string>>"

# Up to this many keywords, labels are computed inside each comment row
# with the dictionary as a map value (a map lookup scans its keys, so the
# bound stays small); beyond it, phrases are exploded and joined to the
# dictionary.
INLINE_DICTIONARY_MAX = 1000


def read_topics(versions: DataFrame, json_col: str = "topic_json", id_col: str = "version_id") -> DataFrame:
    """Every saved dictionary as rows ``(version_id, topic, topic_pos, keyword_pos, keyword)``.

    Topic and keyword order follow the JSON text; keywords are kept exactly
    as written and a topic with an empty list gives no rows.
    """
    topics = versions.select(id_col, F.posexplode(F.from_json(json_col, TOPIC_JSON_SCHEMA))
                             .alias("topic_pos", "topic", "__kws"))
    return topics.select(id_col, "topic", "topic_pos",
                         F.posexplode("__kws").alias("keyword_pos", "keyword"))


def topic_names(versions: DataFrame, json_col: str = "topic_json", id_col: str = "version_id") -> DataFrame:
    """``(version_id, topic_pos, topic)`` for every topic name, empty topics included."""
    return versions.select(id_col, F.posexplode(F.map_keys(F.from_json(json_col, TOPIC_JSON_SCHEMA)))
                           .alias("topic_pos", "topic"))


def latest_version(versions: DataFrame, id_col: str = "version_id") -> DataFrame:
    """The saved dictionary with the greatest version id (one row)."""
    return versions.agg(F.max_by(F.struct(*versions.columns), F.col(id_col)).alias("__v")).select("__v.*") \
        .filter(F.col(id_col).isNotNull())


def dictionary_by_version(versions: DataFrame, id_col: str = "version_id") -> DataFrame:
    """``(version_id, keyword, topic)``: each version's inverted dictionary.

    Keywords are stripped and lower-cased, empty ones dropped; a repeated
    keyword takes the topic of its last occurrence.
    """
    entries = read_topics(versions, id_col=id_col).withColumn("__key", F.lower(strip_space("keyword"))) \
        .filter(F.col("__key") != "")
    return entries.groupBy(id_col, "__key").agg(
        F.max_by("topic", F.struct("topic_pos", "keyword_pos")).alias("topic")) \
        .select(id_col, F.col("__key").alias("keyword"), "topic")


def topic_dictionary(versions: DataFrame, id_col: str = "version_id", collapse_to_first: bool = False) -> DataFrame:
    """``(keyword, topic)`` of the current (latest) dictionary.

    ``collapse_to_first=True`` names every keyword after the dictionary's
    first topic, as a relabelling that only knows one topic name does.
    """
    current = latest_version(versions, id_col)
    dictionary = dictionary_by_version(current, id_col)
    if collapse_to_first:
        first = topic_names(current, id_col=id_col).filter(F.col("topic_pos") == 0) \
            .select(id_col, F.col("topic").alias("__first"))
        dictionary = dictionary.join(first, id_col).select(id_col, "keyword", F.col("__first").alias("topic"))
    return dictionary.drop(id_col)


def define_topics(requests: DataFrame) -> DataFrame:
    """Submitted topics as dictionary rows ``(request_id, topic, keyword_pos, keyword)``.

    The suggested reply is split on every comma; pieces are kept exactly,
    empty ones included.
    """
    return requests.select("request_id", "topic",
                           F.posexplode(F.split(F.col("reply"), ",", -1)).alias("keyword_pos", "keyword"))


def submission_json(requests: DataFrame) -> DataFrame:
    """The dictionary a submission saves: the newest request's topic and its pieces."""
    newest = requests.agg(F.max_by(F.struct("request_id", "topic", "reply"), F.struct("requested_at", "request_id"))
                          .alias("r")).select("r.*")
    rows = define_topics(newest)
    return rows.groupBy("request_id", "topic").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("keyword_pos", "keyword"))),
                    lambda x: x["keyword"]).alias("keywords")) \
        .select("request_id", F.to_json(F.create_map(F.col("topic"), F.col("keywords"))).alias("topic_json"))


def _labels_from_matches(matches: Column, first_only: bool) -> tuple[Column, Column]:
    has = F.size(matches) > 0
    if first_only:
        head = F.get(matches, 0)
        return (F.when(has, head["topic"]).otherwise(F.lit(OTHER_TOPIC)),
                F.when(has, head["keyword"]))
    return (F.when(has, F.array_join(F.transform(matches, lambda m: m["topic"]), ","))
            .otherwise(F.lit(OTHER_TOPIC)),
            F.when(has, F.array_join(F.transform(matches, lambda m: m["keyword"]), ",")))


def _assign(df: DataFrame, dictionary: DataFrame, keywords_col: str, key: str | None,
            first_only: bool) -> DataFrame:
    size = dictionary.limit(INLINE_DICTIONARY_MAX + 1).count()
    phrases = split_keywords(keywords_col)
    if size > INLINE_DICTIONARY_MAX and key is None:
        raise ValueError(f"a dictionary of more than {INLINE_DICTIONARY_MAX} keywords needs a unique key column")
    if size <= INLINE_DICTIONARY_MAX:
        # The dictionary is a scalar subquery: computed once per query and
        # shipped with the plan, so labelling needs no shuffle at all.
        dmap = dictionary.select(F.map_from_entries(F.collect_list(F.struct("keyword", "topic")))).scalar()
        matches = F.filter(F.transform(phrases, lambda p: F.struct(
            p.alias("keyword"), F.try_element_at(F.col("__dmap"), p).alias("topic"))),
            lambda m: m["topic"].isNotNull())
        topic, matched = _labels_from_matches(F.col("__m"), first_only)
        return (df.withColumn("__dmap", dmap).withColumn("__m", matches)
                .withColumn("topic", topic).withColumn("matched_keyword", matched).drop("__dmap", "__m"))
    exploded = df.select(key, F.posexplode(phrases).alias("__pos", "__kw"))
    found = exploded.join(dictionary.select(F.col("keyword").alias("__kw"), F.col("topic").alias("__topic")),
                          "__kw")
    collected = found.groupBy(key).agg(F.transform(
        F.sort_array(F.collect_list(F.struct("__pos", "__kw", "__topic"))),
        lambda m: F.struct(m["__kw"].alias("keyword"), m["__topic"].alias("topic"))).alias("__m"))
    joined = df.join(collected, key, "left").withColumn(
        "__m", F.coalesce("__m", F.array().cast("array<struct<keyword:string,topic:string>>")))
    topic, matched = _labels_from_matches(F.col("__m"), first_only)
    return joined.withColumn("topic", topic).withColumn("matched_keyword", matched).drop("__m")


def assign_topics_all(df: DataFrame, dictionary: DataFrame, keywords_col: str = "keywords",
                      key: str | None = None) -> DataFrame:
    """Add ``topic`` and ``matched_keyword``: every matching phrase, in list order, comma-joined."""
    return _assign(df, dictionary, keywords_col, key, first_only=False)


def assign_topic_first(df: DataFrame, dictionary: DataFrame, keywords_col: str = "keywords",
                       key: str | None = None) -> DataFrame:
    """Add ``topic`` and ``matched_keyword`` of the best-ranked matching phrase."""
    return _assign(df, dictionary, keywords_col, key, first_only=True)


def topic_content(versions: DataFrame, id_col: str = "version_id") -> DataFrame:
    """``(version_id, mapping, names, first_name)``: what a version means for labelling."""
    mapping = dictionary_by_version(versions, id_col).groupBy(id_col).agg(
        F.sort_array(F.collect_list(F.struct("keyword", "topic"))).alias("mapping"))
    names = topic_names(versions, id_col=id_col).groupBy(id_col).agg(
        F.sort_array(F.collect_set("topic")).alias("names"),
        F.min_by("topic", "topic_pos").alias("first_name"))
    return versions.select(id_col).join(mapping, id_col, "left").join(names, id_col, "left").select(
        id_col,
        F.coalesce("mapping", F.array().cast("array<struct<keyword:string,topic:string>>")).alias("mapping"),
        F.coalesce("names", F.array().cast("array<string>")).alias("names"),
        "first_name")
