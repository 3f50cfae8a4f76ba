"""Identify a document's language in two steps: its language family, then the language within it.

Both steps are one-versus-one linear support vector machines over hashed letter
trigrams of the whole text, so that closely related languages are told apart by
machines that only ever saw those two.

Defined results: a null text or one without letters is ``und`` with score 0;
languages missing from ``FAMILIES`` are families of their own; with a single
learned language every text with letters gets it; with none all are ``und``;
repeated rows get equal results; other columns are not used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from chatterlens.sources.store import saved

from chatterlens.sources.tables import read_table

# Language families of common written languages, by ISO 639-1 code.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "semitic": "ar he mt",
    "iranian": "fa ku ps tg",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "austronesian": "id ms tl",
}
FAMILY_OF = {lang: family for family, langs in FAMILIES.items() for lang in langs.split()}
BUCKETS = 2048
UNDETERMINED = "und"
_LETTERS = re.compile(r"[^\W\d_]+")


def trigram_profile(text: str | None, buckets: int = BUCKETS) -> np.ndarray | None:
    """Unit-length counts of hashed letter trigrams, word ends included; None if there is no letter."""
    found = _LETTERS.findall((text or "").lower())
    # Raised and circled numbers count as parts of words there, but are no letters.
    words = [w for w in (f if f.isalpha() else "".join(filter(str.isalpha, f)) for f in found) if w]
    if not words:
        return None
    points = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "replace"), dtype="<u4")
    codes = ((points[:-2] * np.uint32(961) + points[1:-1] * np.uint32(31) + points[2:]) * np.uint32(2654435761)) >> np.uint32(16)
    counts = np.bincount(codes % buckets, minlength=buckets).astype(np.float64)
    return counts / np.sqrt((counts ** 2).sum())


@dataclass
class PairwiseMachines:
    """One linear machine for each pair of classes; a positive margin votes for the second."""

    classes: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, BUCKETS)))
    biases: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def decide(self, profile: np.ndarray) -> tuple[str, float]:
        """The class that wins most pairs (ties by margin) and its mean confidence in its own pairs."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        sure = 1 / (1 + np.exp(-2 * np.clip(self.weights @ profile + self.biases, -30, 30)))
        votes, trust = np.zeros(len(self.classes)), np.zeros(len(self.classes))
        for (a, b), p in zip(combinations(range(len(self.classes)), 2), sure):
            votes[b if p > 0.5 else a] += 1
            trust[a] += 1 - p
            trust[b] += p
        best = int(np.lexsort((trust, votes))[-1])
        return self.classes[best], float(trust[best] / (len(self.classes) - 1))


def fit_pairwise(samples: DataFrame, label: str, classes: list[str]) -> PairwiseMachines:
    """Fit a machine for each pair of ``classes`` on ``samples(features, <label>)``."""
    machines = PairwiseMachines(classes)
    if len(classes) < 2:
        return machines
    fitted = []
    for a, b in combinations(classes, 2):
        pair = samples.filter(F.col(label).isin(a, b)).select(
            "features", (F.col(label) == b).cast("double").alias("label"))
        fitted.append(LinearSVC(maxIter=30, regParam=1e-3, standardization=False).fit(pair))
    machines.weights = np.array([m.coefficients.toArray() for m in fitted])
    machines.biases = np.array([m.intercept for m in fitted])
    return machines


@dataclass
class LanguageModel:
    families: PairwiseMachines
    languages: dict[str, PairwiseMachines]

    def predict(self, text: str | None) -> tuple[str, float]:
        profile = trigram_profile(text) if self.languages else None
        if profile is None:
            return UNDETERMINED, 0.0
        family, sure = self.families.decide(profile)
        lang, within = self.languages[family].decide(profile)
        return lang, sure * within


def train(labelled: DataFrame, per_language: int = 600) -> LanguageModel:
    """Learn from ``labelled(text, lang)``, on about ``per_language`` texts of each language.

    The sample is bounded whatever the size of the table: different texts are
    taken by their hash, at the rate that their number in a language gives, and
    copies of a text count once.
    """
    labelled = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").withColumn("__key", F.xxhash64("text", F.lit(1)))
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.approx_count_distinct("__key").alias("n")).collect()}
    if not counts:
        return LanguageModel(PairwiseMachines([]), {})
    rates = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])

    @F.arrow_udf("array<double>")
    def profiles(texts: pa.Array) -> pa.Array:
        return pa.array((trigram_profile(t.as_py()) for t in texts), pa.list_(pa.float64()))

    family = F.create_map(*[F.lit(x) for lang in counts for x in (lang, FAMILY_OF.get(lang, lang))])
    sample = (labelled.filter(F.pmod("__key", F.lit(1_000_003)) < rates[F.col("lang")] * 1_000_003)
              .dropDuplicates(["lang", "__key"])
              .select("lang", family[F.col("lang")].alias("family"), profiles("text").alias("profile"))
              .filter("profile IS NOT NULL"))
    sample = saved(sample, "language-sample").withColumn("features", array_to_vector("profile")).drop("profile").persist()
    found = sorted((r["family"], r["lang"]) for r in sample.select("family", "lang").distinct().collect())
    members = {f: [lang for g, lang in found if g == f] for f, _ in found}
    model = LanguageModel(fit_pairwise(sample, "family", list(members)),
                          {f: fit_pairwise(sample, "lang", langs) for f, langs in members.items()})
    sample.unpersist()
    return model


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row; the text is all that the model sees."""

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:  # one text at a time becomes a Python string
            found = [model.predict(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays([pa.array((lang for lang, _ in found), pa.string()),
                                              pa.array((score for _, score in found), pa.float64())], ["lang_pred", "score"])

    found = docs.drop("lang_pred", "score").withColumn("__found", predict(F.col(text)))
    return found.withColumns({"lang_pred": F.col("__found.lang_pred"), "score": F.col("__found.score")}).drop("__found")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, kept out of training."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def identify_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, from a model that never saw the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    model = train(docs.filter(~F.col("held_out")).select("text", "lang"))
    return identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
