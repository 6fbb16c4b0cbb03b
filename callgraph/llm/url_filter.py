"""URL filtering: rules for hosts and paths, and a classifier for the rest."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgraph.llm.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (verdict, host, path): fits the host and its subdomains where the path begins so.
RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/")]

#: Labelled URLs, invented, as host and path: what a corpus should leave out, and what it wants.
UNWANTED = """888casino.test/en/bonus grandcasino.test/slots/free casinoworld.test/register mycasino.test/roulette/live
livecasino.test/blackjack bestcasinos.test/reviews/top-10 slotmachines.test/win/jackpot megajackpot.test/lottery/win
pokerroom.test/bonus/deposit pokerstrategy.test/casino betting-tips.test/football/odds sportsbetting.test/live/odds
bet-online.test/signup onlinebets.test/free/bonus bingo-bonus.test/win/money roulette-tricks.test/casino/win
viagra-online.test/order cheapviagra.test/pills/buy genericpills.test/cialis/cheap pharmacy-discount.test/no-prescription
buy-cialis.test/cheap onlinepharmacy.test/viagra/buy weightloss-pills.test/buy/now dietpills.test/order/cheap
miracle-pills.test/free/trial xxxmovies.test/free freeporn.test/videos/xxx pornvideos.test/adult/free sexchat.test/live/cams
adultdating.test/sex/tonight hotsex.test/xxx/videos livesexcams.test/adult nudegirls.test/porn/pics escort-girls.test/adult
adserver.test/banner/click clicktracker.test/ads/redirect bannerads.test/click/popup popads.test/ads/banner
adclick.test/redirect/ads cheap-loans.test/payday/apply quickloans.test/bad-credit/cash paydaycash.test/loans/fast
instantcash.test/loans/cheap easymoney.test/earn/fast getrichfast.test/money/win earn-money.test/from-home/cash
crypto-doubler.test/free/money cheapwatches.test/replica/buy replicabags.test/cheap/order fakewatches.test/replica
crackedgames.test/download/keygen serialkeys.test/crack/free warezworld.test/full/crack keygen-download.test/serial
buyfollowers.test/cheap/likes backlinks-cheap.test/seo/buy seospam.test/links/buy buybacklinks.test/cheap/seo
www.casinobonus.test/en/4410 blog.betsforfree.test/de/872.html adsnetwork.test/en/5812 m.trackads.test/es/2290
spammail.test/fr/3107 farmspam.test/en/661 www.adultshop.test/en/15 adultvideos.test/de/7044 pillshop.test/es/930.html
cheapmeds.test/fr/1268 m.freespins.test/en/3391 loansfast.test/de/5026 www.xxxcams.test/fr/418""".split()
WANTED = """university.test/en/research/physics college.test/departments/history school.test/timetable/2021
library.test/catalogue/4711 citylibrary.test/en/opening-hours museum.test/en/exhibitions/bronze-age archive.test/letters/1848
newspaper.test/world/2023/05/12/election dailynews.test/en/politics/88231 localnews.test/article/30411.html
weather.test/forecast/tomorrow radio.test/programmes/science magazine.test/issues/2019/travel journal.test/articles/10234
encyclopedia.test/wiki/Volcano dictionary.test/en/word/river atlas.test/maps/europe history.test/en/roman-roads
astronomy.test/planets/saturn biology.test/cells/membrane chemistry.test/elements/iron mathematics.test/theorems/5
geology.test/rocks/granite medicine.test/en/heart/anatomy hospital.test/departments/children health.test/advice/sleep
government.test/forms/passport parliament.test/debates/2020 court.test/decisions/1977 cityhall.test/de/services
railway.test/timetable/north airport.test/arrivals harbour.test/es/history mountains.test/fr/hiking/12 lakes.test/en/walks
cooking.test/recipes/lentil-soup bakery.test/bread/rye garden.test/plants/roses farming.test/soil/compost
woodwork.test/projects/chair knitting.test/patterns/3 photography.test/lenses/portrait painting.test/artists/baroque
music.test/albums/1969 orchestra.test/concerts/spring theatre.test/fr/programme cinema.test/films/silent
literature.test/poems/autumn novels.test/authors/k bookshop.test/new/history football.test/results/2018
chess.test/openings/e4 cycling.test/routes/coast climbing.test/en/knots software.test/docs/install.html
programming.test/tutorial/loops database.test/manual/en/indexes opensource.test/projects/editor forum.test/threads/90121
blog.thinker.test/2022/07/on-reading notes.teacher.test/en/1204 www.family.test/photos/summer company.test/about
engineering.test/bridges/steel architecture.test/es/churches www.village.test/de/news/17 birds.test/species/owl
m.traveller.test/fr/6210 www.northwind.test/en/2950.html theother.test/es/377 nation.test/en/5108
www.harvest.test/en/4417 blog.lantern.test/en/879.html orchard.test/fr/5816 m.meadow.test/es/2297 winter.test/de/3101
station.test/en/668 marble.test/fr/14 www.pepper.test/de/7049 cabin.test/es/937.html island.test/en/1263
m.copper.test/fr/3398 window.test/de/5021 blog.river.test/en/411 silver.test/es/7702
physics.test/en/waves economics.test/lectures/trade language.test/grammar/verbs translation.test/de/guide
children.test/stories/bear animals.test/en/fox weaving.test/patterns insects.test/species/bee forest.test/trees/oak
ocean.test/currents desert.test/en/climate kitchen.test/recipes/bread pottery.test/glazes sailing.test/knots
observatory.test/stars/names statistics.test/tables/2022 elections.test/results/north surveys.test/en/methods
standards.test/documents/811 patents.test/en/search laboratory.test/projects workshop.test/tools/plane""".split()


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://`` or for null."""
    found = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(found, "://([^/?#]*)", 1), UPPER, LOWER),
            F.regexp_extract(found, "://[^/?#]*([^?#]*)", 1))


def _letters(host: Column, path: Column) -> Column:
    """Host and path as single characters between boundary marks."""
    return F.split(F.concat(F.lit("^"), host, F.translate(path, UPPER, LOWER), F.lit("$")), "")


def fit_url_model(urls: DataFrame, features: int = 1 << 14) -> PipelineModel:
    """Logistic regression on hashed runs of four characters, from
    ``host``, ``path`` and ``label`` (1: unwanted)."""
    rows = urls.select(_letters(F.col("host"), F.col("path")).alias("letters"), F.col("label").cast("double"))
    steps = [NGram(n=4, inputCol="letters", outputCol="grams"),
             HashingTF(numFeatures=features, binary=True, inputCol="grams", outputCol="features"),
             LogisticRegression(regParam=0.01, maxIter=50)]
    return Pipeline(stages=steps).fit(rows)


def example_urls(spark: SparkSession) -> DataFrame:
    """The small labelled table the model learns from."""
    rows = [(*u.partition("/")[::2], label) for urls, label in ((UNWANTED, 1), (WANTED, 0)) for u in urls]
    return spark.createDataFrame([(host, "/" + path, label) for host, path, label in rows],
                                 "host string, path string, label int")


def judge_urls(pages: DataFrame, model: PipelineModel, rules: list[tuple[str, str, str]] = RULES,
               url_column: str = "url", threshold: float = 0.4) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decided (null if none
    did) and the ``verdict``, allow or block.

    The longest fitting rule wins, and of two equally long ones the one that
    allows. Without a rule the model decides. A null url has an empty host and
    path, which no rule fits. ``rules`` is configuration and travels in the plan;
    columns of ``pages`` with the names of the new ones are replaced, all others
    stay as they are.
    """
    host, path = url_parts(F.col(url_column))
    fits = [F.when(((F.col("host") == h) | F.col("host").endswith("." + h)) & F.col("path").startswith(p),
                   F.struct(F.lit(len(h + p)).alias("length"), F.lit(verdict == "allow").alias("allows"),
                            F.lit(h + p).alias("rule")))
            for verdict, h, p in rules]
    parts = pages.select(
        *[c for c in pages.columns if c not in ("host", "path", "rule", "verdict")],
        host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("__rule", F.array_max(F.array(*fits)) if fits else
                             F.lit(None).cast("struct<length:int,allows:boolean,rule:string>"))
    # The model adds columns of its own, so those of the pages stand aside.
    scored = model.transform(ruled.select(F.struct(*parts.columns).alias("page"), "__rule",
                                          _letters(F.col("host"), F.col("path")).alias("letters")))
    unwanted = vector_to_array("probability")[1] >= threshold
    return scored.select(
        "page.*", F.col("__rule.rule").alias("rule"),
        F.when(F.coalesce("__rule.allows", ~unwanted), "allow").otherwise("block").alias("verdict"))


def verdicts_on_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, fit_url_model(example_urls(spark))).drop("url")
