"""URL filtering by host and path lists, extended by association rules mined from labelled URLs.

Listed rules decide the URLs they cover. For all others, Spark's FP-growth
finds combinations of URL tokens that go with unwanted pages often enough
(support) and almost always (confidence). What is unwanted comes from labels of
the pages themselves: the lists' own decisions would only teach the tokens that
the lists test, such as a top-level domain, and block every page that has them.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKED = "=block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or a URL without ``://``."""
    after = r"://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, after, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def tokens(host: str = "host", path: str = "path") -> Column:
    """Distinct host labels (``.com``) and words of the path (``/en``); all numbers are one token."""
    labels = F.transform(F.filter(F.split(host, r"\."), lambda x: x != ""), lambda x: F.concat(F.lit("."), x))
    words = F.filter(F.split(F.regexp_replace(F.lower(path), r"\d+", "0"), r"[^\p{L}0]+"), lambda x: x != "")
    return F.array_distinct(F.concat(labels, F.transform(words, lambda x: F.concat(F.lit("/"), x))))


def _covers(rule: str) -> Column:
    host, _, path = rule.partition("/")
    return ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit("/" + path))


def mine(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Token sets that go with blocking. ``labelled`` has items (tokens, plus the label if blocked)."""
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(labelled)
    return (model.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCKED)))
            .select(F.array_sort("antecedent").alias("antecedent"), "confidence", "support"))


def judge(pages: DataFrame, rules: dict[str, str], labelled: DataFrame, min_support: float = 0.02,
          min_confidence: float = 0.9) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``mined`` (the deciding token set) per row.

    ``rules`` maps ``host/path`` to allow or block: a rule covers its host and
    all subdomains where the path starts with the rule's, and the longest one
    wins. Elsewhere a page is blocked if all tokens of a rule mined from
    ``labelled`` (``url``, and ``unwanted`` as a boolean) are in its URL, else allowed. Null and malformed URLs have no tokens and are allowed.
    """
    host, path = url_parts()
    longest_first = sorted(rules, key=lambda r: (-len(r), r))
    pick = lambda value: F.coalesce(*(F.when(_covers(r), F.lit(value(r))) for r in longest_first), F.lit(None))
    urls = (pages.select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("rule", pick(str).cast("string")).withColumn("listed", pick(rules.get).cast("string"))
            .withColumn("tokens", tokens()))
    blocked = F.when(F.col("unwanted"), F.array(F.lit(BLOCKED))).otherwise(F.array().cast("array<string>"))
    found = mine(labelled.select(host.alias("host"), path.alias("path"), "unwanted")
                 .select(F.concat(tokens(), blocked).alias("items")), min_support, min_confidence)
    # The index files each rule under one token; URLs that differ only in numbers are matched once.
    index = found.withColumn("token", F.element_at("antecedent", 1))
    kinds = urls.where("listed is null").select("tokens").distinct()
    hits = (kinds.withColumn("token", F.explode("tokens")).join(index, "token")
            .where(F.size(F.array_except("antecedent", "tokens")) == 0)
            .groupBy(F.col("tokens").alias("of")).agg(F.max(F.struct("confidence", "support", "antecedent")).alias("best")))
    return (urls.join(hits, (F.col("tokens") == F.col("of")) & F.col("listed").isNull(), "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("listed", F.when(F.col("of").isNotNull(), "block").otherwise("allow")).alias("verdict"),
                    F.col("best.antecedent").alias("mined")))
