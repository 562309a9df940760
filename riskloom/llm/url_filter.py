"""URL filtering: explicit rules first, then a logistic regression on character n-grams of host and path.

The regression is fitted on a small table of labelled URLs and reads nothing but the URL. Everything is column
expressions and Spark ML stages, so a page table is filtered in one scan without a shuffle.
"""

from __future__ import annotations

from importlib import resources
from itertools import cycle

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.tables import read_table

#: (host, path, verdict): a rule covers its host and all subdomains where the path begins with the rule's.
DEFAULT_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
NGRAM_SIZES = (3, 4, 5)
N_FEATURES = 1 << 14
#: Each labelled URL is learned under all of these, as the end of a host tells little about what it serves.
HOST_ENDINGS = (".com", ".net", ".org", ".info")
#: Ordinary words of four languages. Harmless hosts and paths are made of such words, so they are learned as harmless.
ORDINARY_WORDS = """
account animal apartment arrival autumn balance basket between blanket bottle branch breakfast bridge brother building butter
candle carpenter ceiling century chapter children chimney choice citizen climate coffee collection common company complete
corner cotton country courage course culture curtain customer danger daughter decision degree different dinner direction
distance doctor education electric engine evening exercise experience family farmer father festival finger flower
forest freedom friend furniture garden general glass government grammar harvest health history holiday hospital industry
island journey justice kitchen knowledge ladder language laundry leather letter library machine market material measure
medicine memory method minute morning mother mountain museum nation nature neighbour number office opinion orange origin
painting paper pattern pencil people picture planet pocket practice present problem question railway reason recipe region
river science season shoulder silver sister society station street student summer teacher theory together tomorrow village
arbeit bahnhof bildung brücke fenster garten geschichte gesundheit kirche mädchen nachbar reise schule sprache verein werkstatt
atelier bibliothèque boulangerie campagne château enfants histoire jardin lumière maison médecin semaine travail voyage
abuela camino ciudad cocina escuela familia iglesia jardín libro mañana montaña pueblo salud tierra trabajo ventana
"""
#: Words that gambling, adult, drug, advertising, loan and piracy sites put into their hosts and paths.
UNWANTED_WORDS = """
casino poker roulette blackjack jackpot slots bingo betting bets gamble lottery wager odds freespins bonus
porn xxx sex adult nude naked erotic escorts camgirls webcams hookup milf hentai fetish teens
viagra cialis levitra pills pharmacy steroids painkillers slimming
ads adserver adtech advert banner popup popunder clicks affiliate sponsored tracker tracking
payday loans cash forex crypto bitcoin getrich giveaway prizes claim cheap discount outlet replica
crack keygen serial warez torrent pirate hack cheats malware spam backlinks followers phishing
"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; empty where there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _grams(text: Column, mark: str) -> Column:
    """The n-grams of a text with its ends marked, each prefixed with ``mark``; all digits count as one."""
    bounded = F.concat(F.lit("^"), F.regexp_replace(text, "[0-9]+", "0"), F.lit("$"))

    def of_size(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(bounded) - size + 1, F.lit(1)))
        return F.transform(starts, lambda at: F.concat(F.lit(mark), F.substring(bounded, at, F.lit(size))))

    return F.concat(*map(of_size, NGRAM_SIZES))


def _features(urls: DataFrame, host: Column, path: Column) -> DataFrame:
    host = F.regexp_replace(host, r"^www\.", "")
    grams = urls.withColumn("_grams", F.concat(_grams(host, "host "), _grams(path, "path ")))
    hashed = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=N_FEATURES, binary=True).transform(grams)
    return hashed.drop("_grams")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled URLs that come with the library, and ones made of ordinary and of unwanted words: (url, verdict)."""
    lines = resources.files(__package__).joinpath("url_labels.txt").read_text("utf-8").split("\n")
    pairs = [line.split(" ", 1) for line in lines if line]
    ordinary, unwanted = ORDINARY_WORDS.split(), UNWANTED_WORDS.split()
    pairs += [("allow", f"https://{word}.org/{other}") for word, other in zip(ordinary, reversed(ordinary), strict=True)]
    # One unwanted word outweighs the ordinary ones around it.
    around = zip(cycle(unwanted), ordinary, reversed(ordinary))
    pairs += [("block", f"https://{word}-{first}.{second}.org/{first}") for word, first, second in around]
    pairs += [("block", f"https://{word}.org/{other}") for word, other in zip(unwanted, reversed(unwanted), strict=True)]
    rows = F.array(*[F.struct(F.lit(url).alias("url"), F.lit(verdict).alias("verdict")) for verdict, url in pairs])
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def fit_url_model(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit on (url, verdict) rows, each under several host endings; class 1 is ``block``."""
    endings = [F.regexp_replace("url", r"^([^/?#]*://[^/?#]*)\.[^./?#]+", f"$1{ending}") for ending in HOST_ENDINGS]
    labelled = labelled.select(F.explode(F.array("url", *endings)).alias("url"), "verdict")
    rows = _features(labelled, url_host(F.col("url")), url_path(F.col("url")))
    rows = rows.select("_features", (F.col("verdict") == "block").cast("double").alias("_block"))
    return LogisticRegression(
        featuresCol="_features", labelCol="_block", predictionCol="_verdict", probabilityCol="_probability",
        rawPredictionCol="_raw", regParam=0.001, standardization=False, maxIter=100,
    ).fit(rows)


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null where none fits."""
    names, verdicts = [F.lit(None).cast("string")], [F.lit(None).cast("string")]
    for rule_host, rule_path, verdict in sorted(rules, key=lambda rule: -len(rule[0] + rule[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        names.insert(-1, F.when(fits, F.lit(rule_host + rule_path)))
        verdicts.insert(-1, F.when(fits, F.lit(verdict)))
    return F.coalesce(*names), F.coalesce(*verdicts)


def filter_urls(pages: DataFrame, model: LogisticRegressionModel, rules: tuple[tuple[str, str, str], ...] = DEFAULT_RULES,
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The id, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` of every row.

    A rule decides where one fits, else the model. A null URL or one without ``://`` has an empty host and path,
    which no rule fits. Repeated rows are judged alike; other columns are not read.
    """
    urls = pages.select(F.col(id_col).alias("_id"), url_host(F.col(url_col)).alias("_host"), url_path(F.col(url_col)).alias("_path"))
    judged = model.transform(_features(urls, F.col("_host"), F.col("_path")))
    rule, verdict = rule_for(F.col("_host"), F.col("_path"), rules)
    from_model = F.when(F.col("_verdict") == 1, "block").otherwise("allow")
    return judged.select(
        F.col("_id").alias(id_col), F.col("_host").alias("host"), F.col("_path").alias("path"), rule.alias("rule"),
        F.coalesce(verdict, from_model).alias("verdict"), vector_to_array("_probability")[1].alias("block_probability"),
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL under the default rules and labelled URLs."""
    return filter_urls(read_table(spark, tables_dir, "pages"), fit_url_model(labelled_urls(spark)))
