"""URL filters: written rules first, then association rules mined from URLs whose verdict is known."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncforge.llm.storage import stored

# Prefixes of host and path with their verdict.  They hold for all subdomains; the longest one decides.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
# A combination must occur in this share of the labelled URLs, and foretell its verdict this surely.
MIN_SUPPORT, MIN_CONFIDENCE = 0.005, 0.6
_VERDICT = "verdict="


def host_of(url: Column | str) -> Column:
    """What stands between the first ``://`` and the path, A to Z in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def written_rule(host: str, path: str, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, rest = rule.partition("/")
        fits = (F.col(host) == domain) | F.endswith(F.col(host), F.lit(f".{domain}"))
        found.append(F.when(fits & F.startswith(F.col(path), F.lit(slash + rest)), F.lit(rule)))
    return F.coalesce(*found) if found else F.lit(None).cast("string")


def url_tokens(url: str, host: str, path: str) -> Column:
    """What mining looks at: the host and its parents, the words of the path, and the names of parameters."""
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.concat(
        F.lit("host="), F.array_join(F.slice(labels, k, F.size(labels)), ".")))
    words = F.transform(F.regexp_extract_all(path, F.lit(r"[^/.\d]+"), 0), lambda w: F.concat(F.lit("path="), w))
    names = F.transform(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), 1), lambda w: F.concat(F.lit("name="), w))
    return F.array_distinct(F.concat(parents, words, F.coalesce(names, F.array().cast("array<string>"))))


def mined_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``items``, ``foretold``, ``confidence`` and ``support`` of rules from ``tokens`` and ``verdict``."""
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit(_VERDICT), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    return model.associationRules.where(F.startswith(F.col("consequent")[0], F.lit(_VERDICT))).select(
        F.col("antecedent").alias("items"), F.substring_index(F.col("consequent")[0], "=", -1).alias("foretold"),
        "confidence", "support")


def judged(pages: DataFrame, rules: dict[str, str] = RULES, otherwise: str = "allow") -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` of each page's URL.

    URLs that a written rule decides serve as labels.  For the others, each
    mined rule is looked up by its rarest token and then compared whole; the
    surest one that fits decides, then the one with more support.  A URL that
    no rule fits gets ``otherwise``; a null URL has an empty host and path.
    """
    pages = pages.select("page_id", "url").withColumn("host", host_of("url")).withColumn("path", path_of("url"))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.lit(None)
    pages = pages.withColumn("rule", written_rule("host", "path", rules))
    pages = stored(pages.withColumn("ruled", verdicts[F.col("rule")] if rules else F.lit(None).cast("string"))
                   .withColumn("tokens", url_tokens("url", "host", "path")), "urls")
    labelled = pages.where("ruled is not null").select("tokens", F.col("ruled").alias("verdict"))
    mined = stored(mined_rules(labelled), "mined_rules")

    often = labelled.select(F.explode("tokens").alias("token")).groupBy("token").count()
    rarest = Window.partitionBy("items", "foretold").orderBy("count", "token")
    index = (mined.withColumn("token", F.explode("items")).join(often, "token")
             .withColumn("place", F.row_number().over(rarest)).where("place = 1").drop("place", "count"))
    # URLs with the same tokens share a verdict.
    unruled = pages.where("ruled is null").select("tokens").distinct()
    best = F.max_by("foretold", F.struct("confidence", "support", F.size("items"), "items"))
    foretold = (unruled.withColumn("token", F.explode("tokens")).join(index, "token")
                .where(F.size(F.array_except("items", "tokens")) == 0).groupBy("tokens").agg(best.alias("foretold")))
    return pages.join(foretold, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "foretold", F.lit(otherwise)).alias("verdict"))
