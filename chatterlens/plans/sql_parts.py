"""DuckDB SQL building blocks that state what the jobs return.

The statements built from these parts (``*_SQL`` constants beside each job)
read the same tables as views named after them and serve as an independent
check of the Spark jobs.  They favour plainness over speed.
"""

# Good feed messages: a JSON object with id and timestamp present and not
# null, and each listed field null or of its declared type.
GOOD_MESSAGES = r"""
decoded AS (
  SELECT msg_offset, published_at, try(decode(value)) AS s FROM comment_messages
),
objects AS (
  SELECT *, coalesce(CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' END, false) AS is_obj FROM decoded
),
safe AS (
  SELECT msg_offset, published_at, is_obj, CASE WHEN is_obj THEN s ELSE '{}' END AS s FROM objects
),
checked AS (
  SELECT *, is_obj
      AND coalesce(json_type(s, '$.id'), 'NULL') = 'VARCHAR'
      AND coalesce(json_type(s, '$.timestamp'), 'NULL') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
      AND coalesce(json_type(s, '$.name'), 'NULL') IN ('NULL', 'VARCHAR')
      AND coalesce(json_type(s, '$.author'), 'NULL') IN ('NULL', 'VARCHAR')
      AND coalesce(json_type(s, '$.body'), 'NULL') IN ('NULL', 'VARCHAR')
      AND coalesce(json_type(s, '$.subreddit'), 'NULL') IN ('NULL', 'VARCHAR')
      AND coalesce(json_type(s, '$.permalink'), 'NULL') IN ('NULL', 'VARCHAR')
      AND coalesce(json_type(s, '$.over_18'), 'NULL') IN ('NULL', 'BOOLEAN')
      AND (coalesce(json_type(s, '$.upvotes'), 'NULL') = 'NULL'
           OR (json_type(s, '$.upvotes') IN ('BIGINT', 'UBIGINT')
               AND try_cast(json_extract_string(s, '$.upvotes') AS INTEGER) IS NOT NULL))
      AND (coalesce(json_type(s, '$.downvotes'), 'NULL') = 'NULL'
           OR (json_type(s, '$.downvotes') IN ('BIGINT', 'UBIGINT')
               AND try_cast(json_extract_string(s, '$.downvotes') AS INTEGER) IS NOT NULL)) AS good
  FROM safe
),
good AS (
  SELECT msg_offset, published_at,
    json_extract_string(s, '$.id') AS id,
    json_extract_string(s, '$.name') AS name,
    json_extract_string(s, '$.author') AS author,
    json_extract_string(s, '$.body') AS body,
    json_extract_string(s, '$.subreddit') AS subreddit,
    CAST(json_extract_string(s, '$.upvotes') AS INTEGER) AS upvotes,
    CAST(json_extract_string(s, '$.downvotes') AS INTEGER) AS downvotes,
    CAST(json_extract_string(s, '$.over_18') AS BOOLEAN) AS over_18,
    CAST(json_extract_string(s, '$.timestamp') AS DOUBLE) AS "timestamp",
    json_extract_string(s, '$.permalink') AS permalink
  FROM checked WHERE good
)"""

# Every saved dictionary as (version_id, topic, topic_pos, keyword_pos, keyword).
TOPIC_ENTRIES = r"""
topic_nodes AS (
  SELECT v.version_id, t.key AS topic, t.value AS kws,
         row_number() OVER (PARTITION BY v.version_id ORDER BY t.id) - 1 AS topic_pos
  FROM topic_versions v, json_each(v.topic_json) t
),
topic_entries AS (
  SELECT n.version_id, n.topic, n.topic_pos,
         row_number() OVER (PARTITION BY n.version_id, n.topic_pos ORDER BY k.id) - 1 AS keyword_pos,
         json_extract_string(k.value, '$') AS keyword
  FROM topic_nodes n, json_each(n.kws) k
),
versioned_dictionary AS (
  SELECT version_id, lower(regexp_replace(keyword, '^\s+|\s+$', '', 'g')) AS keyword,
         arg_max(topic, topic_pos * 1000000 + keyword_pos) AS topic
  FROM topic_entries
  WHERE lower(regexp_replace(keyword, '^\s+|\s+$', '', 'g')) <> ''
  GROUP BY ALL
),
latest_version AS (SELECT max(version_id) AS version_id FROM topic_versions),
dictionary AS (
  SELECT keyword, topic FROM versioned_dictionary WHERE version_id = (SELECT version_id FROM latest_version)
),
current_topic AS (
  SELECT topic FROM topic_nodes WHERE version_id = (SELECT version_id FROM latest_version)
  ORDER BY topic_pos LIMIT 1
)"""

# Current comment versions labelled with their best-ranked matching phrase.
RELABELLED = r"""
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_timestamp DESC, uuid DESC) AS rn
    FROM comment_history) WHERE rn = 1
),
phrase_lists AS (
  SELECT id, list_filter(list_transform(string_split(coalesce(keywords, ''), ','),
                                        lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))),
                         lambda x: x <> '') AS phrases
  FROM latest
),
phrases AS (
  SELECT id, unnest(phrases) AS phrase, unnest(range(len(phrases))) AS pos FROM phrase_lists
),
first_match AS (
  SELECT p.id, arg_min(d.topic, p.pos) AS topic, arg_min(p.phrase, p.pos) AS matched_keyword
  FROM phrases p JOIN dictionary d ON d.keyword = p.phrase GROUP BY p.id
),
relabelled AS (
  SELECT l.id, l.country, l.sentiment_score, l.api_timestamp,
         coalesce(f.topic, 'other') AS topic, f.matched_keyword
  FROM latest l LEFT JOIN first_match f USING (id)
),
country_sentiment AS (
  SELECT country, topic, api_timestamp,
    CAST(count(*) FILTER (WHERE CAST(sentiment_score AS DOUBLE) >= 0.05) AS BIGINT) AS positive_count,
    CAST(count(*) FILTER (WHERE CAST(sentiment_score AS DOUBLE) <= -0.05) AS BIGINT) AS negative_count,
    CAST(count(*) FILTER (WHERE CAST(sentiment_score AS DOUBLE) > -0.05
                          AND CAST(sentiment_score AS DOUBLE) < 0.05) AS BIGINT) AS neutral_count,
    avg(CAST(sentiment_score AS DOUBLE)) AS sentiment_score_avg
  FROM relabelled GROUP BY ALL
),
country_summary AS (
  SELECT s.country, s.topic, c.iso_code, s.api_timestamp,
    CAST(sum(s.positive_count) AS BIGINT) AS total_positive,
    CAST(sum(s.negative_count) AS BIGINT) AS total_negative,
    CAST(sum(s.neutral_count) AS BIGINT) AS total_neutral,
    avg(s.sentiment_score_avg) AS sentiment_score_avg
  FROM country_sentiment s LEFT JOIN country_codes c ON c.country = s.country GROUP BY ALL
),
keyword_summary AS (
  SELECT topic, country, coalesce(matched_keyword, 'unknown') AS matched_keyword, api_timestamp,
         CAST(count(*) AS BIGINT) AS comment_count
  FROM relabelled GROUP BY ALL
)"""

# The dashboard's period; both ends are excluded.
PERIOD = ("api_timestamp > TIMESTAMPTZ '2026-03-01 00:00:00+00' "
          "AND api_timestamp < TIMESTAMPTZ '2026-03-31 00:00:00+00'")


def with_ctes(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts)
