"""Judging URLs by listed rules, and by token combinations mined from what those judged.

The listed rules label the URLs they fit. Frequent-pattern growth finds which
combinations of URL tokens go with a verdict; pruned by support and confidence,
they judge the URLs that no listed rule fits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
VERDICTS = ("allow", "block")
MIN_SUPPORT = 0.02
MIN_CONFIDENCE = 0.8


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"^(?s:.*?)://", ""))


def url_host(url: Column) -> Column:
    """What follows the first :// up to /, ?, # or the end, A-Z lower-cased; empty without ://."""
    host = F.regexp_extract(_after_scheme(url), "^([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ?, # or the end."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest rule, written host/path, that fits a URL; null if none does.

    A rule fits its host and all subdomains where the path begins with its own.
    """
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens: host labels, path segments and the names of query fields, each with its kind."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^?#]*\?([^#]*)", 1)
    fields = F.transform(F.split(query, "&"), lambda x: F.regexp_extract(x, "^([^=]*)", 1))
    return F.array_distinct(
        F.concat(
            _tagged("host:", F.split(host, r"\.")), _tagged("path:", F.split(path, "/")), _tagged("query:", fields)
        )
    )


def _tagged(kind: str, parts: Column) -> Column:
    return F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(kind), x))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """tokens, verdict, confidence and support of combinations that go with a verdict.

    labelled has distinct tokens and a verdict. A combination is left out if a part
    of it predicts the same verdict at least as surely.
    """
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    mined = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = mined.associationRules.where(F.col("consequent")[0].startswith("verdict:")).select(
        F.array_sort("antecedent").alias("tokens"),
        F.regexp_replace(F.col("consequent")[0], "^verdict:", "").alias("verdict"),
        "confidence",
        "support",
    )
    rules = stored(rules, "url-rules")
    shorter = rules.select(F.col("tokens").alias("part"), F.col("verdict").alias("same"), F.col("confidence").alias("sure"))
    implied = (
        (F.col("verdict") == F.col("same"))
        & (F.size("part") < F.size("tokens"))
        & (F.size(F.array_except("part", "tokens")) == 0)
        & (F.col("sure") >= F.col("confidence"))
    )
    # The first token of a part is one of the whole's, so parts are looked up by it.
    begun = shorter.withColumn("begin", F.col("part")[0])
    whole = rules.withColumn("begin", F.explode("tokens"))
    longer = whole.join(begun, "begin").where(implied).select("tokens", "verdict").distinct()
    return rules.join(longer, ["tokens", "verdict"], "left_anti")


def mined_verdicts(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """tokens, verdict and mined_rule for distinct token sets that a mined rule fits.

    Rules are found by an inverted index: each is listed under its tokens and fits
    a set that meets it under all of them. The surest rule decides, then the one of
    wider support, then the longer one.
    """
    named = rules.withColumn("size", F.size("tokens")).withColumnRenamed("tokens", "mined_rule")
    index = named.withColumn("token", F.explode("mined_rule"))
    met = token_sets.withColumn("token", F.explode("tokens")).join(index, "token")
    fitting = met.groupBy("tokens", "mined_rule", "verdict", "size", "confidence", "support").count()
    rank = F.struct("confidence", "support", "size", F.col("verdict"), "mined_rule")
    best = fitting.where("count = size").groupBy("tokens").agg(F.max(rank).alias("best"))
    return best.select("tokens", "best.verdict", "best.mined_rule")


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str],
    otherwise: str = "allow",
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Allows or blocks every URL.

    rules maps host/path to a verdict; the longest that fits decides. Else the
    mined token combinations do, and where none fits, `otherwise`. Returns
    page_id, host, path, rule (null where no listed rule fits), verdict and
    mined_rule (the tokens that decided). A null URL, or one without ://, has an
    empty host and path. Repeated rows and ids are judged row by row; without any
    labelled URL nothing is mined. Other columns are left out.
    """
    if wrong := {*rules.values(), otherwise} - {*VERDICTS}:
        raise ValueError(f"verdicts are allow and block, not {sorted(wrong)}")
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("_url"))
    url = F.col("_url")
    parted = rows.withColumn("host", url_host(url)).withColumn("path", url_path(url))
    parted = parted.withColumn("rule", listed_rule(rules, F.col("host"), F.col("path")))
    by_rule = reduce(lambda rest, r: F.when(F.col("rule") == r, F.lit(rules[r])).otherwise(rest), rules, F.lit(None).cast("string"))
    judged = parted.withColumn("listed", by_rule).withColumn("tokens", url_tokens(url, F.col("host"), F.col("path")))
    judged = stored(judged.drop("_url"), "url-tokens")
    labelled = judged.where("listed is not null").select("tokens", F.col("listed").alias("verdict"))
    mined = mine_rules(labelled, min_support, min_confidence)
    # Tokens that no rule names can't matter, and without them few different sets are left.
    # Each rule's tokens are frequent, so there are at most (tokens of a URL) / min_support of them.
    known = [row[0] for row in mined.select(F.explode("tokens")).distinct().collect()]
    telling = F.array_sort(F.array_intersect("tokens", F.array(*map(F.lit, known)).cast("array<string>")))
    open_ones = judged.withColumn("tokens", F.when(F.col("listed").isNull(), telling))
    verdicts = mined_verdicts(open_ones.where("listed is null").select("tokens").distinct(), mined)
    return open_ones.join(verdicts, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("listed", "verdict", F.lit(otherwise)).alias("verdict"), "mined_rule"
    )
