"""Allow or block pages by their URL: explicit rules first, a learned judgement for the rest.

The judgement is a logistic regression over hashed character n-grams of host
and path, trained from a small table of labelled URLs.

Defined results: a null URL or one without ``://`` has an empty host and path,
fits no rule and is judged like any other; an empty rule or label table leaves
everything to the other part (without labels, everything else is allowed);
repeated rows get equal results; other columns are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.llm.common import ascii_lower
from chatterlens.sources.tables import read_table

# Rules as host and path prefix; the longest that fits a URL decides.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# Labelled URLs. Blocked: advertising, gambling, adult, counterfeit and scam sites.
BLOCKED_URLS = """
spam-mail.example/offer
spam-links.example/en/12
link-farm.example/page/3
linkfarm.example/seo
content-farm.example/articles/99
cheap-meds.example/buy
cheap-watches.example/sale
cheap-tickets-now.example/deal
buy-pills-online.example/order
diet-pills.example/now
pills-without-prescription.example/shop
viagra-store.example/cheap
online-pharmacy-discount.example/pills
casino-bonus.example/play
online-casino.example/slots
free-slots.example/jackpot
poker-win.example/bonus
betting-tips.example/win
xxx-videos.example/watch
adult-cams.example/live
sex-dates.example/tonight
porn-tube.example/new
free-money.example/claim
payday-loans.example/apply
fast-loans.example/credit
crypto-doubler.example/invest
get-rich-quick.example/join
replica-watches.example/rolex
fake-passports.example/order
warez-downloads.example/crack
torrent-cracks.example/keygen
free-followers.example/likes
click-here-win.example/prize
you-won-prize.example/claim
malware-scan.example/download
seo-backlinks.example/buy
ad-server.example/banner
ads-delivery.example/click
click-tracker.example/pixel
tracking-pixel.example/visit
popup-ads.example/show
betking.example/odds
superbet.example/live
bet-on-football.example/tips
slots-palace.example/spin
jackpot-city.example/roulette
hot-escorts.example/girls
camgirls.example/nude
sexy-singles.example/chat
quick-cash-loans.example/apply
miracle-weight-loss.example/pills
designer-replica-bags.example/outlet
win-free-iphone.example/survey
""".split()
# Allowed: ordinary blogs, news, reference, shops and institutions.
ALLOWED_URLS = """
blog.hannah.example/2024/05/garden
www.dailynews.example/world/article
news.theherald.example/en/512
en.encyclopedia.example/wiki/river
docs.library.example/manual/intro
www.university.example/research/physics
m.weather.example/today
www.museum.example/exhibitions
blog.mountain.example/en/204
www.recipes.example/soup
forum.bicycle.example/thread/77
www.cityhall.example/services
www.hospital.example/contact
school.example/timetable
www.orchestra.example/concerts/8
history.example/es/331
travel.example/fr/lyon
books.example/reviews/16
www.theatre.example/programme
blog.teacher.example/de/90
science.example/articles/moon
www.railway.example/stations
photo.example/albums/lake
www.parliament.example/debates
art.example/painters
music.example/albums/12
www.harbour.example/ships
nature.example/birds
blog.engineer.example/en/639
www.theatlas.example/maps
gardening.example/roses
www.bakery.example/bread
chess.example/openings
stories.example/en/47
www.academy.example/courses
trains.example/tickets
www.forest.example/paths
harvest.example/calendar
www.village.example/council
m.tennis.example/results
www.observatory.example/stars
cheap-flights.example/lisbon
better-homes.example/kitchen
alphabet.example/letters
www.sussex.example/towns
spam-filter-manual.example/setup
www.adventure.example/hikes
www.bank.example/accounts
pharmacy-school.example/courses
free-software.example/licenses
winter-sports.example/results
shopping-guide.example/shoes
clocks-and-watches.example/repair
""".split()


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; then the path up to ``?`` or ``#``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.coalesce(ascii_lower(host), F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is ``host`` or above it and whose path starts ``path``; null if none fits."""
    rule = F.lit(None).cast("string")
    for text in sorted(rules, key=len):  # the last that fits is the longest
        name, _, start = text.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit("/" + start))
        rule = F.when(fits, F.lit(text)).otherwise(rule)
    return rule


def _grams(host: Column, path: Column) -> Column:
    """Distinct character n-grams (3 to 5) of the host's name and the path, digits alike.

    The host counts without its top-level label, which says nothing of the site.
    """
    name = F.regexp_replace(host, r"\.[a-z]+$", "")
    whole = F.concat(F.lit("."), name, F.lit("."), F.regexp_replace(ascii_lower(path), "[0-9]+", "0"), F.lit(" "))

    def of(n: int) -> Column:
        last = F.length(whole) - n + 1
        return F.when(last >= 1, F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(whole, i, F.lit(n)))
                      ).otherwise(F.array().cast("array<string>"))

    return F.array_distinct(F.concat(of(3), of(4), of(5)))


@dataclass
class UrlJudge:
    model: PipelineModel | None
    threshold: float

    def blocked(self, urls: DataFrame) -> DataFrame:
        """Add ``p_block``, the learned probability, to ``urls(host, path)``."""
        if self.model is None:
            return urls.withColumn("p_block", F.lit(0.0))
        scored = self.model.transform(urls.withColumn("__grams", _grams(F.col("host"), F.col("path"))))
        return (scored.withColumn("p_block", vector_to_array("__probability")[1])
                .drop("__grams", "__features", "__probability", "__margin", "__class"))


def train(labelled: DataFrame, threshold: float = 0.6, buckets: int = 1 << 16) -> UrlJudge:
    """Fit the regression on ``labelled(host, path, blocked)``, a table small enough to label by hand."""
    if labelled.select("blocked").distinct().count() < 2:
        return UrlJudge(None, threshold)
    grams = labelled.select(_grams(F.col("host"), F.col("path")).alias("__grams"), F.col("blocked").cast("double").alias("label"))
    model = Pipeline(stages=[
        HashingTF(inputCol="__grams", outputCol="__features", numFeatures=buckets, binary=True),
        LogisticRegression(featuresCol="__features", labelCol="label", predictionCol="__class",
                           probabilityCol="__probability", rawPredictionCol="__margin", regParam=0.02, maxIter=50,
                           standardization=False),
    ]).fit(grams)
    return UrlJudge(model, threshold)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The package's labelled URLs as ``(host, path, blocked)``.

    Each is also listed under common host prefixes and page names, the same for
    both classes, so that those say nothing.
    """
    urls = F.array(*[F.struct(F.lit(u).alias("url"), F.lit(b).alias("blocked"))
                     for b, listed in ((1, BLOCKED_URLS), (0, ALLOWED_URLS)) for u in listed])
    prefix = F.array(*[F.lit(f"http://{p}") for p in ("", "www.", "m.", "blog.")])
    suffix = F.array(*[F.lit(s) for s in ("", "/en/1", "/de/1.html", "/fr/1/", "/es/1")])
    listed = (spark.range(1).select(F.explode(urls).alias("u"), prefix.alias("p"), suffix.alias("s"))
              .select("u", F.explode("p").alias("p"), "s").select("u", "p", F.explode("s").alias("s")))
    host, path = host_and_path(F.concat("p", F.regexp_replace("u.url", "^(www|m|blog)[.]", ""), "s"))
    return listed.select(host.alias("host"), path.alias("path"), F.col("u.blocked").alias("blocked"))


def judge_urls(pages: DataFrame, rules: dict[str, str], judge: UrlJudge) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``p_block`` to ``pages(url)``; a map over rows."""
    host, path = host_and_path(F.col("url"))
    known = pages.drop("host", "path", "rule", "verdict", "p_block").withColumns({"host": host, "path": path})
    known = judge.blocked(known.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)))
    verdict = F.when(F.col("p_block") >= judge.threshold, "block").otherwise("allow")
    for text, decision in rules.items():
        verdict = F.when(F.col("rule") == text, decision).otherwise(verdict)
    return known.withColumn("verdict", verdict)


def judge_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return (judge_urls(pages, RULES, train(labelled_urls(spark)))
            .select("page_id", "host", "path", "rule", "verdict", "p_block"))
