"""Find license notices in documents by an exact set-similarity join.

Texts are cut into overlapping blocks of words, for each template twice as long
as it is, so that a notice lies within a block wherever it stands.  A block
matches if it contains at least the template's ``threshold`` part of distinct words.
The join is exact but looks at few blocks: a template's words are ordered from
the rarest in the corpus to the most frequent.  A matching block must hold at
least two words of the template's rare prefix, and enough words at all, and
what its prefix words leave possible must still reach the threshold.  Only
these blocks are compared word by word.

Phrases are templates that must match wholly; their exact places are then
listed.

Defined results: null and empty texts have no words, places or labels and score
0; a row without a ``doc_id`` is judged like any other; rows with a repeated one are
kept apart by their text, and equal rows get equal results; an empty table gives an empty result; other columns are not
used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatterlens.llm.common import ascii_lower, broadcast_if_small, row_key
from chatterlens.sources.store import saved
from chatterlens.sources.tables import read_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A block begins every so many words, or as many as the template has if these are more, and is two steps long.
BLOCK_STEP = 32

# Phrases that name a license, with its label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Notices by which texts are put under a license, with its label.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license version": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under a creative commons attribution license": "cc-by",
    "all rights reserved": "all-rights-reserved",
}
# Whole notices and license texts, with their labels.
TEXTS = {
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
    persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
    this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
    "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
    MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
    HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
    ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""": "mit",
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
    the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
    applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
    WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
    governing permissions and limitations under the License.""": "apache",
    """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
    License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
    version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
    implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
    details.""": "gpl",
    """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution.""": "bsd",
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.""": "isc",
}


def words(text: Column) -> Column:
    return F.coalesce(F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def template_table(spark: SparkSession, threshold: float = 0.9) -> DataFrame:
    """``(template, words, label, phrase, need)``: ``need`` distinct words must be present."""
    rows = [F.struct(F.lit(text).alias("template"), words(F.lit(text)).alias("words"), F.lit(label).alias("label"),
                     F.lit(phrase).alias("phrase"), F.lit(1.0 if phrase else threshold).alias("part"))
            for phrase, listed in ((True, PHRASES), (False, NOTICES | TEXTS)) for text, label in listed.items()]
    table = spark.range(1).select(F.inline(F.array(*rows)))
    return table.withColumn("need", F.ceil(F.col("part") * F.size(F.array_distinct("words")) - 1e-9).cast("int")).drop("part")


def rare_prefixes(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """``(template, word, length, size, prefix, need)``: each template's rarest words, by their count in ``docs(words)``."""
    listed = templates.select("template", "need", F.size("words").alias("length"), F.explode(F.array_distinct("words")).alias("word"))
    known = broadcast_if_small(listed.select("word").distinct(), row_bytes=64)
    counts = docs.select(F.explode("words").alias("word")).join(known, "word").groupBy("word").count()
    # One template's words per window.
    order = Window.partitionBy("template").orderBy(F.coalesce("count", F.lit(0)), "word")
    size = F.count("*").over(Window.partitionBy("template"))
    ranked = (listed.join(counts, "word", "left")
              .withColumns({"rank": F.row_number().over(order), "size": size})
              .withColumn("prefix", F.least(F.col("size"), F.col("size") - F.col("need") + 2)))
    return ranked.filter("rank <= prefix").select("template", "word", "length", "size", "prefix", "need")


def matching_blocks(docs: DataFrame, templates: DataFrame, prefixes: DataFrame, step: int = BLOCK_STEP) -> DataFrame:
    """``(key, template, block, overlap)`` for every block of ``docs(key, words)`` that matches a template; ``key`` tells rows apart."""
    step = F.greatest(F.lit(step), F.col("length"))
    at = F.floor(F.col("pos") / step)
    candidates = (docs.select("key", F.size("words").alias("n"), F.posexplode("words").alias("pos", "word"))
                  .join(broadcast_if_small(prefixes, row_bytes=256), "word")
                  .withColumn("block", F.explode(F.array(at, at - 1)))
                  .filter((F.col("block") >= 0) | (F.col("pos") < step))
                  .withColumn("block", F.greatest("block", F.lit(0)))
                  .groupBy("key", "n", "block", "template", "length", "size", "prefix", "need")
                  .agg(F.count_distinct("word").alias("shared")))
    longest = F.least(2 * step, F.col("n") - F.col("block") * step)
    possible = F.col("shared") + F.col("size") - F.col("prefix")
    candidates = candidates.filter((longest >= F.col("need")) & (possible >= F.col("need")))
    block = F.slice("words", (F.col("block") * step + 1).cast("int"), (2 * step).cast("int"))
    return (candidates.select("key", "block", "template", "length")
            .join(docs.dropDuplicates(["key"]), "key")
            .join(broadcast_if_small(templates.withColumnRenamed("words", "wanted"), row_bytes=8192), "template")
            .withColumn("overlap", F.size(F.array_intersect(block, "wanted")))
            .filter("overlap >= need"))


def scan_licenses(docs: DataFrame, templates: DataFrame, step: int = BLOCK_STEP) -> DataFrame:
    """One row per row of ``docs(doc_id, text)`` with the places of phrases, the labels and the best containment."""
    counted = docs.select("doc_id", row_key("doc_id", "text").alias("key"), words(F.col("text")).alias("words"))
    prefixes = saved(rare_prefixes(counted, templates), "license-prefixes")
    # The prefixes' words are as few as the templates; texts without any of them are not looked at again.
    rare = F.array(*[F.lit(r["word"]) for r in prefixes.select("word").distinct().collect()]).cast("array<string>")
    sized = saved(counted.select("doc_id", "key", F.size("words").cast("long").alias("n_words"),
                                 F.when(F.arrays_overlap("words", rare), F.col("words")).alias("words")), "license-words")
    candidates = sized.filter("words IS NOT NULL").select("key", "words")
    blocks = matching_blocks(candidates, templates, prefixes, step)

    phrase = F.size("wanted")
    places = F.filter(F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("words") - phrase)),
                      lambda i: F.slice("words", i + 1, phrase) == F.col("wanted"))
    matched = (blocks.groupBy("key", "template", "label", "phrase", "wanted")
               .agg(F.max("overlap").alias("overlap"), F.first("words").alias("words"))
               .withColumn("places", F.when(F.col("phrase"), places))
               .filter("NOT phrase OR size(places) > 0"))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    found = matched.groupBy("key").agg(
        F.sum(F.when(F.col("phrase"), F.size("places"))).cast("long").alias("n_base"),
        F.min(F.array_min("places")).cast("long").alias("first_word"),
        F.max(F.array_max("places")).cast("long").alias("last_word"),
        joined(F.collect_set(F.when(F.col("phrase"), F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"),
        F.max(F.col("overlap") / F.size(F.array_distinct("wanted"))).alias("score"))
    return (sized.select("doc_id", "key", "n_words").join(found, "key", "left").drop("key")
            .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}))


def scan_licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license phrases and notices of every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"), template_table(spark)).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
