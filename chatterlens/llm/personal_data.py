"""Find and redact personal data: e-mail addresses, IP addresses, card and phone numbers.

Four strict patterns with their checks (``BASE``) are always redacted.  Wider
patterns then propose further candidates, which may overlap: addresses with
``(at)`` or with letters outside ASCII, phone numbers without a country code,
card numbers with other separators.  Boosted trees judge each candidate by its
format and by the words around it, and it is redacted if its probability
reaches the threshold of its kind.  Trees and thresholds are learned from
examples generated from templates, the thresholds on a part kept out of
training, so that nearly all of what they select is personal data.

Everything runs on a document's own row, without a shuffle.

Defined results: null and empty texts hold nothing; repeated rows get equal
results; other columns are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from chatterlens.sources.store import saved

from chatterlens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# Strict patterns. A match may start only where a run of its first characters
# starts (or where the last match ended) and repeats never give back what they
# took: the matches are the same as without this, in linear time.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a pattern to be tried.
HINTS = {"email": "@", "ip": ".", "phone": "+"}
# Wide patterns: candidates for the trees.
WIDE = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+\s?(?:@|[\[(]\s?(?:at|@)\s?[\])])\s?"
             r"[\p{L}\p{N}-]{1,63}(?:\s?(?:\.|[\[(]\s?(?:dot|\.)\s?[\])])\s?[\p{L}\p{N}-]{1,63}){1,6}",
    "card": r"(?<![\p{L}\p{N}])[0-9]{4}(?:[\x20./-]{1,3}[0-9]{4}){2}[\x20./-]{1,3}[0-9]{1,7}(?![\p{L}\p{N}])",
    "phone": r"(?<![\p{L}\p{N}.])(?:\(?0|\([0-9]|[0-9]{3}[\x20/.-])[0-9()\x20/.-]{5,20}[0-9](?![\p{L}\p{N}])",
}
CONTEXT = 24

# Words that stand near personal data, and near numbers that are none.
PERSONAL_CUES = "call|card|cell|contact|e-?mail|fax|mail|mobile|phone|reach|tel|text|visa|whatsapp|write"
OTHER_CUES = "art|batch|build|chapter|code|date|id|invoice|isbn|item|no|number|order|page|parcel|part|ref|section|serial|shipment|ticket|total|tracking|version|years"
# Example formats by kind and whether they are personal data; 9 stands for any digit, x for any letter.
FORMATS = [
    ("email", 1, "xxxxx.xxxx(at)xxxxxxx.xxx"), ("email", 1, "xxxxx [at] xxxxxx [dot] xxx"), ("email", 1, "xxxx99 (at) xxxx.xxxxx.xx"),
    ("email", 1, "xéxxx@xxxxxx.xxx"), ("email", 1, "xxxx(at)xxxxx(dot)xx"), ("email", 0, "x @ 9.99"), ("email", 0, "9 @ 99.9"),
    ("email", 0, "99 @ 9.9.9"), ("email", 0, "999 @ 9.99"),
    ("card", 1, "9999.9999.9999.9999"), ("card", 1, "9999/9999/9999/9999"), ("card", 1, "9999 - 9999 - 9999 - 9999"),
    ("card", 0, "9999 9999 9999 9"), ("card", 0, "9999-9999-9999-99"), ("card", 0, "9999.9999.9999.9"),
    ("phone", 1, "(099) 999-9999"), ("phone", 1, "099/9999999"), ("phone", 1, "999-999-9999"), ("phone", 1, "0999 999999"),
    ("phone", 1, "099 99 99 99 99"), ("phone", 1, "(999) 999-9999"), ("phone", 0, "099.99.99"), ("phone", 0, "999.999.999"),
    # These may be either; the words around them tell.
    ("phone", 0, "999-999-9999"), ("phone", 0, "0999 999999"), ("phone", 0, "099/9999999"), ("phone", 0, "999 999 9999"),
    ("phone", 1, "999 999 9999"), ("phone", 1, "999.999.9999"), ("phone", 0, "999.999.9999"), ("card", 0, "9999.9999.9999.9999"),
    ("card", 0, "2099 2099 2099 2099"), ("card", 0, "2099-2099-2099-2099"), ("card", 0, "2099/2099/2099/2099"),
    ("phone", 0, "999 999 999 999"), ("phone", 0, "099-9-99-999999-9"), ("phone", 0, "099-99-99"), ("phone", 0, "999-99-99"),
]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    figures = F.split(F.reverse(number), "")
    value = lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (d.cast("int") * 2) - F.when(d.cast("int") > 4, 9).otherwise(0))
    return F.aggregate(F.transform(figures, value), F.lit(0), lambda total, v: total + v) % 10 == 0


def _passes(kind: str, found: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: part.cast("double") <= 255)
    size = F.length(_digits(found))
    if kind == "card":
        return F.when(size.between(14, 19), luhn(_digits(found))).otherwise(False)
    return size.between(10, 15) if kind == "phone" else F.lit(True)


# The order of the fields is the order of the spans: by start, then kind.
_SPAN = "array<struct<start:int,kind:int,end:int,found:string,left:string,right:string>>"


def running(items: Column, first: Column, moved, seen) -> Column:
    """For each item the number ``seen(state, item)``, while ``moved`` carries a number from item to item.

    The numbers are gathered as text: an array in the state would be copied, item by item, at every step.
    """
    start = F.struct(first.alias("state"), F.lit("").alias("listed"))
    step = lambda acc, item: F.struct(moved(acc["state"], item).alias("state"),
                                      F.concat(acc["listed"], seen(acc["state"], item).cast("string"), F.lit(" ")).alias("listed"))
    return F.array_remove(F.split(F.aggregate(items, start, step)["listed"], " "), "").cast("array<int>")


def spans_of(text: Column, kind: str, pattern: str, keep=lambda found: F.lit(True)) -> Column:
    """All leftmost non-overlapping matches that pass ``keep``, with their places in code points.

    ``left`` and ``right`` are the text next to a match, up to the next one.
    """
    gaps = F.split(text, pattern, -1)
    parts = F.arrays_zip(gaps.alias("gap"), F.slice(gaps, 2, F.greatest(F.lit(0), F.size(gaps) - 1)).alias("next"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    size = lambda part: F.coalesce(F.length(part["found"]), F.lit(0))
    starts = running(parts, F.lit(0), lambda at, part: at + F.length(part["gap"]) + size(part), lambda at, part: at + F.length(part["gap"]))
    placed = F.filter(F.arrays_zip(parts.alias("part"), starts.alias("start")),
                      lambda p: p["part"]["found"].isNotNull() & keep(p["part"]["found"]))
    return F.transform(placed, lambda p: F.struct(
        p["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (p["start"] + size(p["part"])).alias("end"),
        p["part"]["found"].alias("found"), F.right(p["part"]["gap"], F.lit(CONTEXT)).alias("left"),
        F.left(p["part"]["next"], F.lit(CONTEXT)).alias("right")))


def _where(hint: Column, spans: Column) -> Column:
    return F.when(hint, spans).otherwise(F.array().cast(_SPAN))


def base_spans(text: Column) -> Column:
    """The spans of all four strict patterns, by start and then kind."""
    found = []
    for kind, pattern in BASE.items():
        hint = F.contains(text, F.lit(HINTS[kind])) if kind in HINTS else F.lit(True)
        if kind != "email":
            hint = hint & F.rlike(text, F.lit("[0-9]"))
        # The first match of a pattern is cheaper to find than all their places.
        hint = hint & F.rlike(text, F.lit(pattern))
        found.append(_where(hint, spans_of(text, kind, pattern, lambda x, k=kind: _passes(k, x))))
    return F.array_sort(F.concat(*found))


def candidates(text: Column) -> Column:
    """The spans that the wide patterns propose; they may overlap each other and the base spans."""
    real = {"card": lambda found: luhn(_digits(found))}
    return F.concat(*[_where(F.rlike(text, F.lit(p)), spans_of(text, kind, p, *[real[k] for k in real if k == kind]))
                      for kind, p in WIDE.items()])


def features(span: Column) -> list[Column]:
    """What the trees see of a candidate: its format and the words around it, never its digits' values."""
    found, left, right = span["found"], span["left"], span["right"]
    digits = F.length(_digits(found))
    cue = lambda words: F.rlike(left, F.lit(rf"(?i)(?<![\p{{L}}])({words})[\p{{L}}]{{0,2}}[^\p{{L}}\p{{N}}]{{0,4}}$"))
    count = lambda pattern: F.regexp_count(found, F.lit(pattern))
    flags = [span["kind"], digits, F.length(found), count(r"\p{L}"), count(r"[0-9]+"), count(r"\."), count(r"[-]"), count("/"),
             count(r"\s"), F.length(F.regexp_extract(found, "^[^0-9]*([0-9]*)", 1)), F.length(F.regexp_extract(found, "[0-9]*$", 0)),
             F.startswith(found, F.lit("0")), F.startswith(found, F.lit("(")), cue(PERSONAL_CUES), cue(OTHER_CUES),
             F.rlike(right, F.lit(r"^\s?[%$€£°:]")), count(r"(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])")]
    return [f.cast("double") for f in flags]


def examples(spark: SparkSession, rows: int = 4000) -> DataFrame:
    """``(span, label)``: candidates made up from ``FORMATS`` in contexts that fit their label more often than not."""
    formats = F.array(*[F.struct(F.lit(KINDS.index(k)).alias("kind"), F.lit(y).alias("label"), F.lit(f).alias("format")) for k, y, f in FORMATS])
    draw = lambda salt, n: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    cues = [F.array(*[F.lit(w) for w in ("", *listed.replace("-?", "").split("|"))]) for listed in (OTHER_CUES, PERSONAL_CUES)]
    chosen = spark.range(rows).select("id", F.get(formats, draw("format", len(FORMATS))).alias("f"))
    filled = F.array_join(F.transform(F.split("f.format", ""), lambda c, i: F.when(
        c == "9", F.pmod(F.xxhash64("id", i), F.lit(10)).cast("string")).when(
        c == "x", F.char(97 + F.pmod(F.xxhash64("id", i), F.lit(26)))).otherwise(c)), "")
    fits = (draw("fits", 20) < 19).cast("int") == F.col("f.label")
    cue = F.when(fits, F.get(cues[1], draw("cue", 17) % F.size(cues[1]))).otherwise(F.get(cues[0], draw("cue", 17) % F.size(cues[0])))
    span = F.struct(F.col("f.kind").alias("kind"), filled.alias("found"),
                    F.concat(F.lit("and then "), cue, F.lit(" ")).alias("left"), F.lit(" and more").alias("right"))
    return chosen.select("id", span.alias("span"), F.col("f.label").cast("double").alias("label"))


@dataclass
class SpanJudge:
    trees: list[tuple[float, tuple]]
    thresholds: dict[str, float]

    def probability(self, span: Column) -> Column:
        seen = features(span)

        def value(node: tuple) -> Column:
            if len(node) == 1:
                return F.lit(node[0])
            feature, cut, low, high = node
            return F.when(seen[feature] <= cut, value(low)).otherwise(value(high))

        margin = sum((value(tree) * weight for weight, tree in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))

    def selects(self, span: Column) -> Column:
        least = F.lit(2.0)
        for kind, threshold in self.thresholds.items():
            least = F.when(span["kind"] == KINDS.index(kind), F.lit(threshold)).otherwise(least)
        return self.probability(span) >= least


def _nodes(node) -> tuple:
    """A fitted tree as nested tuples: ``(value,)`` or ``(feature, cut, low, high)``."""
    if node.subtreeDepth() == 0:
        return (float(node.prediction()),)
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _nodes(node.leftChild()), _nodes(node.rightChild())


def train(labelled: DataFrame, precision: float = 0.98, trees: int = 12, depth: int = 3) -> SpanJudge:
    """Boost trees on three quarters of ``labelled(id, span, label)`` and set each kind's threshold on the rest.

    A threshold is the lowest probability from which on at least ``precision``
    of the held-out candidates are personal data; a kind without one is never
    selected.
    """
    seen = features(F.col("span"))
    names = [f"f{i}" for i in range(len(seen))]
    rows = saved(labelled.select("id", "label", F.col("span.kind").alias("kind"), *[f.alias(n) for f, n in zip(seen, names)]), "pii-examples")
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows).coalesce(1).persist()
    kept_out = F.pmod(F.xxhash64("id", F.lit("held out")), F.lit(4)) == 0
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=5).fit(rows.filter(~kept_out))
    step = F.floor(vector_to_array("probability")[1] * 50)
    bins = (model.transform(rows.filter(kept_out)).groupBy("kind", step.alias("step"))
            .agg(F.sum("label").alias("right"), F.count("*").alias("n")).collect())
    rows.unpersist()
    thresholds = {}
    for k, kind in enumerate(KINDS):
        for least in range(25, 50):
            above = [b for b in bins if b["kind"] == k and b["step"] >= least]
            if above and sum(b["right"] for b in above) >= precision * sum(b["n"] for b in above):
                thresholds[kind] = least / 50
                break
    return SpanJudge([(float(w), _nodes(t._java_obj.rootNode())) for w, t in zip(model.treeWeights, model.trees)], thresholds)


def find_spans(docs: DataFrame, judge: SpanJudge) -> DataFrame:
    """Add ``base`` and ``spans`` (the base spans and what the judge adds) to ``docs(text)``.

    A selected candidate that overlaps a base span is left out, and so is one
    that overlaps a candidate that starts before it.
    """
    tagged = lambda spans, wide: F.transform(spans, lambda s: F.struct(s.alias("span"), F.lit(wide).alias("wide")))
    spans = F.array_sort(F.concat(tagged("base", False), tagged(F.filter("__wide", judge.selects), True)))

    def free(spans: Column, first: int, fits, bound) -> Column:
        """The spans without the candidates that do not fit the bound set by the spans before them."""
        keep = lambda state, s: ~s["wide"] | fits(s["span"], state)
        flags = running(spans, F.lit(first), lambda state, s: F.when(keep(state, s), bound(s, state)).otherwise(state),
                        lambda state, s: keep(state, s).cast("int"))
        kept = F.filter(F.arrays_zip(spans.alias("s"), flags.alias("keep")), lambda z: z["keep"] == 1)
        return F.transform(kept, lambda z: z["s"])

    # From the right: clear of the base spans that start later; then from the left: clear of all that start before.
    clear = free(F.reverse(spans), 2**31 - 1, lambda s, state: s["end"] <= state,
                 lambda s, state: F.when(s["wide"], state).otherwise(s["span"]["start"]))
    merged = F.transform(free(F.reverse(clear), 0, lambda s, state: s["start"] >= state,
                              lambda s, state: F.greatest(state, s["span"]["end"])), lambda s: s["span"])
    return (docs.drop("base", "spans", "__wide").withColumn("base", F.coalesce(base_spans(F.col("text")), F.array().cast(_SPAN)))
            .withColumn("__wide", F.coalesce(candidates(F.col("text")), F.array().cast(_SPAN)))
            .withColumn("spans", F.when(F.size("__wide") > 0, merged).otherwise(F.col("base"))).drop("__wide"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    name = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        fresh = s["start"] >= acc["at"]
        before = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(acc["out"], before, F.get(name, s["kind"]))).otherwise(acc["out"]).alias("out"))

    done = F.aggregate(spans, start, step, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def find_personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number and places of e-mail addresses, IP addresses, card and phone numbers in every document."""
    found = find_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"), train(examples(spark)))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
                        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
