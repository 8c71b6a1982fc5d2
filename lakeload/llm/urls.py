"""Filter URLs by rules and, where no rule fits, by the ratio of two character language models.

One variable-order Markov model is trained on the URLs that the rules accept and one on those they
reject. Both predict a character from the characters before it, smoothed by blending every order
with the next shorter one (Witten-Bell). A URL's score is the difference of the two log-likelihoods
per character, and the threshold lies between the mean scores of accepted and rejected URLs, closer
to the mean of the group that scatters less.

The table of log-ratios keeps every gram of the URLs. Scoring looks up each distinct gram once and
sums the ratios of each URL.

Defined results: a null URL, or one without ``://``, has an empty host and path and no rule; a null
or empty URL has score 0;
if rules accept or reject nothing, both models agree on everything and every other URL is allowed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.tables import keys, stored
from lakeload.tables import read_table

# Verdict and rule; a rule is a host suffix followed by a path prefix.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
ORDER = 4
ALPHABET = 256

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_parts(pages: DataFrame) -> DataFrame:
    """page_id, the whole URL as address, its lower-case host and its path; these are empty where there is no ``://``."""
    url = F.coalesce("url", F.lit(""))
    return pages.select("page_id", url.alias("address"),
                        F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER).alias("host"),
                        F.regexp_extract(url, _PARTS, 2).alias("path"))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule whose host is this one or a parent domain and whose path begins this path."""
    found = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


def _gram(text: Column, end: Column, length: int) -> Column:
    return text.substr(end - (length - 1), F.lit(length))


def _gram_counts(urls: DataFrame) -> DataFrame:
    """Per gram of 1 to ORDER characters: how often it occurs in accepted and in rejected URLs."""
    ends = F.sequence(F.lit(1), F.length("address"))
    grams = F.flatten(F.transform(ends, lambda end: F.array(*[
        F.when(end >= n, _gram(F.col("address"), end, n)) for n in range(1, ORDER + 1)])))
    return (urls.where("accepted is not null")
            .select("accepted", "n", F.explode(grams).alias("gram"))
            .where("gram is not null")
            .groupBy("gram")
            .agg(F.sum(F.when(F.col("accepted"), F.col("n")).otherwise(0)).alias("n_accepted"),
                 F.sum(F.when(F.col("accepted"), 0).otherwise(F.col("n"))).alias("n_rejected")))


def log_ratios(counts: DataFrame) -> DataFrame:
    """gram and ratio: log of accepted over rejected probability of a gram's last character."""
    kinds = ("accepted", "rejected")
    counts = counts.withColumn("context", F.expr("left(gram, length(gram) - 1)"))
    contexts = counts.groupBy("context").agg(
        *[F.sum(f"n_{k}").alias(f"all_{k}") for k in kinds],
        *[F.sum((F.col(f"n_{k}") > 0).cast("long")).alias(f"kinds_{k}") for k in kinds])
    known = stored(counts.join(contexts, "context"), "url-grams")
    shorter = None
    levels = []
    for length in range(1, ORDER + 1):
        level = known.where(F.length("gram") == length).withColumn("suffix", F.expr("substring(gram, 2)"))
        if shorter is None:
            level = level.withColumns({f"shorter_{k}": F.lit(1.0 / ALPHABET) for k in kinds})
        else:
            level = level.join(shorter.select(F.col("gram").alias("suffix"),
                                              *[F.col(f"p_{k}").alias(f"shorter_{k}") for k in kinds]), "suffix")
        blended = {
            f"p_{k}": F.when(F.col(f"all_{k}") == 0, F.col(f"shorter_{k}")).otherwise(
                (F.col(f"n_{k}") + F.col(f"kinds_{k}") * F.col(f"shorter_{k}"))
                / (F.col(f"all_{k}") + F.col(f"kinds_{k}")))
            for k in kinds}
        shorter = level.withColumns(blended).select("gram", *blended)
        levels.append(shorter)
    return reduce(DataFrame.union, levels).select(
        "gram", (F.log("p_accepted") - F.log("p_rejected")).alias("ratio"))


def scored(urls: DataFrame, ratios: DataFrame) -> DataFrame:
    """``urls`` (with a unique id and an address) with their mean log-ratio per character.

    Each character's ratio is that of the longest gram ending there that ``ratios`` has, or else 0.
    """
    ends = F.sequence(F.lit(1), F.length("address"))
    grams = urls.where(F.length("address") > 0).select("id", F.explode(F.transform(ends, lambda end: F.col("address").substr(
        F.greatest(end - (ORDER - 1), F.lit(1)), F.least(end, F.lit(ORDER))))).alias("gram"))
    known = stored(
        grams.select("gram").distinct()
        .select("gram", F.explode(F.expr("transform(sequence(1, length(gram)), k -> substring(gram, -k, k))")).alias("suffix"))
        .join(ratios.withColumnRenamed("gram", "suffix"), "suffix")
        .groupBy("gram").agg(F.max_by("ratio", F.length("suffix")).alias("ratio")), "known-grams")
    sums = grams.join(keys(known), "gram").groupBy("id").agg(F.sum("ratio").alias("total"))
    return (urls.join(sums, "id", "left")
            .withColumn("score", F.coalesce(F.col("total") / F.length("address"), F.lit(0.0))).drop("id", "total"))


def judge(pages: DataFrame, rules=RULES) -> DataFrame:
    """page_id, host, path, rule, score and verdict (``allow`` or ``block``) of every page."""
    verdicts = F.create_map(*[F.lit(x) for verdict, rule in rules for x in (rule, verdict)])
    parts = (with_parts(pages)
             .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
             .withColumn("ruled", verdicts[F.col("rule")]))
    urls = stored(
        parts.groupBy("address", (F.col("ruled") == "allow").alias("accepted"))
        .agg(F.count("*").alias("n")).withColumn("id", F.monotonically_increasing_id()), "urls")
    scores = stored(scored(urls, stored(log_ratios(_gram_counts(urls)), "url-ratios")), "url-scores")
    means = scores.where("accepted is not null").agg(*[
        f.alias(f"{name}_{kind}") for kind, is_kind in (("a", F.col("accepted")), ("r", ~F.col("accepted")))
        for name, f in (
            ("n", F.sum(F.when(is_kind, F.col("n")))),
            ("s", F.sum(F.when(is_kind, F.col("n") * F.col("score")))),
            ("q", F.sum(F.when(is_kind, F.col("n") * F.col("score") * F.col("score")))))])
    spread = {k: F.sqrt(F.greatest(F.col(f"q_{k}") / F.col(f"n_{k}") - F.pow(F.col(f"s_{k}") / F.col(f"n_{k}"), 2),
                                   F.lit(1e-12))) for k in "ar"}
    threshold = means.select(F.coalesce(
        (F.col("s_a") / F.col("n_a") * spread["r"] + F.col("s_r") / F.col("n_r") * spread["a"])
        / (spread["a"] + spread["r"]), F.lit(float("-inf")))).scalar()
    judged = (scores.where("accepted is null")
              .select("address", "score", F.when(F.col("score") >= threshold, "allow").otherwise("block").alias("modelled")))
    ruled = parts.where("ruled is not null").select(
        "page_id", "host", "path", "rule", F.lit(None).cast("double").alias("score"), F.col("ruled").alias("verdict"))
    unruled = (parts.where("ruled is null").join(judged, "address")
               .select("page_id", "host", "path", "rule", "score", F.col("modelled").alias("verdict")))
    return ruled.unionByName(unruled)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every crawled page's URL."""
    return judge(read_table(spark, tables_dir, "pages"))
