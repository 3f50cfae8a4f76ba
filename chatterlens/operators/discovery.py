"""Topic discovery from stored phrases: related keywords and hot subjects.

Both work on (comment, phrase) pairs of the current comments, so their cost
grows with the corpus and every step is a join or aggregate.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.functions.columns import initcap_first, split_keywords, strip_space
from chatterlens.operators.dims import small
from chatterlens.operators.ingest import newest_per_group


def comment_phrases(comments: DataFrame, keywords_col: str = "keywords") -> DataFrame:
    """Distinct ``(id, phrase)`` pairs of the comments' phrase lists."""
    return comments.select("id", F.explode(split_keywords(keywords_col)).alias("phrase")).distinct()


def phrases_containing(phrases: DataFrame, seeds: DataFrame, max_words: int) -> DataFrame:
    """``(phrase, seed)`` where the phrase holds the seed's words as a contiguous run.

    Each distinct phrase emits its runs of up to ``max_words`` words, which
    equi-join the seed list; no phrase is compared with every seed.
    """
    words = phrases.select("phrase", F.split("phrase", " ").alias("__w")).withColumn("__n", F.size("__w"))
    starts = words.select("phrase", "__w", "__n", F.explode(F.sequence(F.lit(0), F.col("__n") - 1)).alias("__i"))
    runs = starts.select("phrase", F.explode(F.sequence(F.lit(1), F.least(F.lit(max_words),
                                                                          F.col("__n") - F.col("__i"))))
                         .alias("__len"), "__w", "__i")
    runs = runs.select("phrase", F.array_join(F.slice("__w", F.col("__i") + 1, F.col("__len")), " ").alias("seed"))
    return runs.join(small(seeds.select("seed").distinct()), "seed").select("phrase", "seed").distinct()


def expand_topic(comments: DataFrame, seeds: DataFrame, k: int = 20, min_both: int = 3) -> DataFrame:
    """Up to ``k`` keywords per seed: the seed, then phrases by co-occurrence.

    A comment is about a seed when one of its phrases holds the seed's
    words.  Each other phrase scores ``both / (about + having - both)`` in
    distinct comments, needing ``both >= min_both``; ties go to the phrase
    that sorts first.  ``seeds`` has one column, ``seed``.
    """
    pairs = comment_phrases(comments)
    max_words = seeds.agg(F.max(F.size(F.split("seed", " ")))).first()[0] or 1
    distinct_phrases = pairs.select("phrase").distinct()
    holders = phrases_containing(distinct_phrases, seeds, max_words)
    about = pairs.join(holders, "phrase").select("seed", "id").distinct()
    about_n = about.groupBy("seed").agg(F.count(F.lit(1)).alias("__about"))
    having_n = pairs.groupBy("phrase").agg(F.count(F.lit(1)).alias("__having"))
    both = about.join(pairs, "id").filter(F.col("phrase") != F.col("seed")) \
        .groupBy("seed", "phrase").agg(F.count(F.lit(1)).alias("__both")) \
        .filter(F.col("__both") >= min_both)
    scored = both.join(about_n, "seed").join(having_n, "phrase").withColumn(
        "score", F.col("__both") / (F.col("__about") + F.col("__having") - F.col("__both")))
    order = [F.col("score").desc(), F.col("phrase").asc()]
    top = newest_per_group(scored, "seed", order, k - 1, ["phrase"], rank_col="__r")
    related = top.select("seed", F.col("phrase").alias("keyword"), (F.col("__r") + 1).cast("int").alias("rank"),
                         "score")
    itself = seeds.select("seed", F.col("seed").alias("keyword"), F.lit(1).alias("rank"),
                          F.lit(None).cast("double").alias("score")).distinct()
    return itself.unionByName(related)


def request_seeds(requests: DataFrame) -> DataFrame:
    """Distinct typed topics, stripped and lower-cased, empty ones dropped."""
    return requests.select(F.lower(strip_space("topic")).alias("seed")).filter(F.col("seed") != "").distinct()


def hot_topics(comments: DataFrame, start: str, end: str, k: int = 5) -> DataFrame:
    """The ``k`` one-word phrases in the most distinct comments of the period, capitalized."""
    t = F.col("api_timestamp")
    period = comments.filter((t > F.to_timestamp(F.lit(start))) & (t < F.to_timestamp(F.lit(end))))
    words = comment_phrases(period).filter(~F.col("phrase").rlike(r"(?U)\s"))
    counts = words.groupBy("phrase").agg(F.count(F.lit(1)).alias("comment_count"))
    # The top k is cut per task before anything is merged, so the ranking
    # window below sees only k rows.
    top = counts.orderBy(F.col("comment_count").desc(), F.col("phrase").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("comment_count").desc(), F.col("phrase").asc())))
    return ranked.select(F.col("rank").cast("int"), initcap_first("phrase").alias("topic"), "comment_count")


def discover_topics(comments: DataFrame, k: int = 5, keywords: int = 10, support: float = 1e-4) -> DataFrame:
    """Learn ``k`` subjects from which phrases occur together: ``(topic, rank, keyword, correlation)``.

    Every phrase counts that is in at least two comments and the ``support``
    part of them, but not in most.  A subject is named by the most frequent
    phrase that does not go with the subjects before it, by correlation over
    all comments, and every phrase belongs to the subject it goes with best.
    Fewer such phrases than subjects give no rows.
    """
    spark = comments.sparkSession
    lists = comments.select(F.array_distinct(split_keywords("keywords")).alias("phrases")).filter("size(phrases) > 0")
    lists = lists.persist(StorageLevel.MEMORY_AND_DISK)
    heads: list[tuple[str, int]] = []
    try:
        n = lists.count()
        while True:
            both = [F.array_contains("phrases", head).cast("long").alias(f"__{i}") for i, (head, _) in enumerate(heads)]
            counts = (lists.select(F.explode("phrases").alias("phrase"), *both).groupBy("phrase")
                      .agg(F.count(F.lit(1)).alias("count"), *[F.sum(f"__{i}").alias(f"__{i}") for i in range(len(heads))])
                      .filter((F.col("count") >= max(2, support * n)) & (F.col("count") <= n / 2)))
            having = F.col("count").cast("double")
            scores = [(n * F.col(f"__{i}") - having * size) / F.sqrt(having * (n - having) * size * (n - size))
                      for i, (_, size) in enumerate(heads)]
            if len(heads) == k:
                break
            nearest = F.array_max(F.array(F.lit(0.0), *scores))
            head = (counts.filter(~F.col("phrase").isin([h for h, _ in heads]))
                    .orderBy(nearest, F.col("count").desc(), "phrase").select("phrase", "count").first())
            if head is None:
                return spark.createDataFrame([], "topic string, rank int, keyword string, correlation double")
            heads.append(tuple(head))
        names = F.array(*[F.lit(head) for head, _ in heads])
        itself = F.array_position(names, F.col("phrase")).cast("int")
        scored = counts.select("phrase", F.array(*scores).alias("scores"), itself.alias("itself"))
        best = F.array_position("scores", F.array_max("scores")).cast("int")
        scored = scored.withColumn("of", F.when(F.col("itself") > 0, F.col("itself")).otherwise(best))
        scored = scored.select("phrase", "of", "itself", F.element_at("scores", F.col("of")).alias("correlation"))
        order = [F.col("itself").desc(), F.col("correlation").desc(), F.col("phrase").asc()]
        top = newest_per_group(scored.filter("correlation > 0 OR itself > 0"), "of", order, keywords, ["phrase"], rank_col="rank")
        found = [(heads[r["of"] - 1][0], r["rank"], r["phrase"], r["correlation"])
                 for r in sorted(top.collect(), key=lambda r: (r["of"], r["rank"]))]
    finally:
        lists.unpersist()
    return spark.createDataFrame(found, "topic string, rank int, keyword string, correlation double")
