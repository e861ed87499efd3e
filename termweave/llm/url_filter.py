"""Judge page addresses by rules, and by a small text model where no rule fits.

A rule names a host and the start of a path; it fits the host and all its
subdomains, and the longest fitting rule decides. Every other address gets the
verdict of a logistic regression on hashed character n-grams of its host and
path, fitted on a small table of labelled addresses. The model is one array of
weights, so scoring is a column expression over the scan and shuffles nothing.

An address that is null or has no ``://`` has an empty host and path; no rule
fits it and the model judges the empty address.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WEIGHTS = 1 << 12  # hashed features
GRAM_LENGTHS = (3, 4)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words that name what a site offers. The training addresses are made up from
# them. The second list holds words that contain or resemble those of the first.
UNWANTED_WORDS = """
    pills viagra cialis pharmacy meds steroids casino poker slots jackpot roulette blackjack betting bets bookmaker lottery
    loans payday cash credit debt forex porn xxx sex adult escort nude cams hookup dating replica knockoff cheap discount
    bonus free win winner prizes spins giveaway spam seo backlinks traffic popunder ads adserver banner tracker clicks
    crack keygen warez torrent cheats hacks ringtones weightloss miracle
"""
ORDINARY_WORDS = """
    library museum school weather news garden kitchen recipes river bridge physics history university college council town
    village church theatre cinema music guitar piano chess football cricket cycling running hiking mountain forest ocean
    sailing fishing birds horses dogs science maths biology chemistry medicine hospital clinic dentist nursing health law
    court police fire station railway travel hotel camping maps atlas language grammar poetry novels letters archive journal
    press magazine radio photo paint craft wood stone metal motors cars bikes software docs linux data code forum blog wiki
    market bakery coffee tea wine cheese farm orchard flowers energy solar water climate planet space family kids parents
    pillow medal mediation essex sussex sextant adelaide address badge roads headsup freedom freeway window winter windmill
    alphabet better cashmere creditable update candid slate lottie camera camp expert escarpment trafford clicker seoul
    pharaoh spinning wool loaning crackers bonsai charity support research society studio design furniture building
"""
HOST_STARTS = ("www.", "", "m.", "blog.", "", "en.", "")
HOST_ENDS = (".com", ".org", ".net", ".info", ".co.uk", ".de", ".biz", ".example", ".io", ".fr", ".eu")
PATHS = ("/", "", "/en/12", "/de/377.html", "/index.php", "/about", "/fr/940/", "/2023/05/notes", "/item/81")


def _addresses(words: list[str], others: list[str], each: int) -> list[str]:
    """``each`` addresses per word, joined with words of ``others`` in turn. The
    starts, ends and paths are dealt alike for all, so that the words decide."""
    made = []
    for n in range(each * len(words)):
        word, other = words[n % len(words)], others[(7 * n + n // len(words)) % len(others)]
        name = (word, f"{word}-{other}", f"{other}{word}", f"{other}-{word}", f"{word}{other}")[n % 5]
        made.append(f"https://{HOST_STARTS[n % len(HOST_STARTS)]}{name}{HOST_ENDS[n % len(HOST_ENDS)]}{PATHS[n % len(PATHS)]}")
    return made


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The default training table: ``url`` and ``blocked`` (1.0 or 0.0). Half of
    the blocked names join two unwanted words, half an unwanted and an ordinary one."""
    unwanted, ordinary = UNWANTED_WORDS.split(), ORDINARY_WORDS.split()
    blocked = _addresses(unwanted, unwanted, 4) + _addresses(unwanted, ordinary, 4)
    rows = [(u, 1.0) for u in blocked] + [(u, 0.0) for u in _addresses(ordinary, ordinary, 6)]
    return spark.createDataFrame(rows, "url string, blocked double").coalesce(1)


def host_and_path(url: Column) -> tuple[Column, Column]:
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    known = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(known, pattern, 1), UPPER, LOWER), F.regexp_extract(known, pattern, 2)


def _grams(value: Column, length: int, part: str) -> Column:
    """Hashed numbers of the n-grams of ``value``; a shorter value is one gram."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(value) - (length - 1), F.lit(1)))
    return F.transform(starts, lambda i: F.pmod(F.xxhash64(F.lit(part), F.substring(value, i, F.lit(length))), F.lit(WEIGHTS)).cast("int"))


def _features(host: Column, path: Column) -> Column:
    """Distinct features of an address; host and path n-grams are told apart."""
    ends = {"host": F.concat(F.lit("^"), host, F.lit("$")), "path": F.concat(path, F.lit("$"))}
    return F.array_distinct(F.concat(*[_grams(value, n, part) for part, value in ends.items() for n in GRAM_LENGTHS]))


def fit_weights(labelled: DataFrame, regularization: float = 0.02) -> tuple[list[float], float]:
    """Weights and intercept from a labelled table (``url``, ``blocked``)."""
    parts = [part.alias(name) for part, name in zip(host_and_path(F.col("url")), ("host", "path"), strict=True)]
    rows = labelled.select(F.col("blocked").cast("double").alias("label"), *parts)
    rows = rows.select("label", _features(F.col("host"), F.col("path")).cast("array<string>").alias("grams"))
    # With the numbers themselves as vocabulary, feature i is gram number i.
    numbers = CountVectorizerModel.from_vocabulary([str(i) for i in range(WEIGHTS)], "grams", "features")
    rows = numbers.transform(rows).select("label", "features").cache()
    model = LogisticRegression(regParam=regularization, maxIter=50, standardization=False).fit(rows)
    rows.unpersist()
    return [float(w) for w in model.coefficients], float(model.intercept)


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    labelled: DataFrame | None = None,
    url_col: str = "url",
    id_col: str = "page_id",
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (null where none fits),
    ``verdict`` (``allow`` or ``block``) and ``block_score`` of the model.

    ``rules`` are (verdict, host and path) pairs such as
    ``("block", "example.com/en/")``.
    """
    weights, intercept = fit_weights(labelled if labelled is not None else labelled_urls(pages.sparkSession))
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))

    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        rule_host, _, rule_path = rule.partition("/")
        inside = (F.col("host") == rule_host) | F.col("host").endswith(f".{rule_host}")
        found = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(inside & F.col("path").startswith(f"/{rule_path}"), found))
    decided = F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")

    # One constant, folded before the scan, rather than an expression per weight.
    table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    margin = F.aggregate(_features(F.col("host"), F.col("path")), F.lit(intercept), lambda total, i: total + F.get(table, i))
    scored = rows.withColumn("found", decided).withColumn("block_score", 1 / (1 + F.exp(-margin)))
    by_model = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce(F.col("found.verdict"), by_model).alias("verdict"), "block_score"
    )
