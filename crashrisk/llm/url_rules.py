"""URL filters: listed rules first, then rules mined from the addresses that these cover.

A listed rule allows or blocks a host with its subdomains, from a path on. What
the list says about an address is its label. Frequent-pattern mining finds
combinations of host labels and path words most of whose addresses are blocked, or
allowed; an address that no listed rule fits follows the surest combination it
has. Addresses that the list doesn't cover count against a combination, so a word isn't
held to be bad just because the list names only bad pages with it. All work is
done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashrisk.workspace import materialize

BLOCK, ALLOW = "block", "allow"
#: Different addresses that rules are mined from, at most about; picked by hash.
MINED_URLS = 200_000
#: Words of an address that take part in mining, so that one with very many words can't have endless combinations.
MINED_WORDS = 12
#: Least share and least number of the addresses that have a combination, and least share of these with its verdict.
SUPPORT, LEAST_URLS, CONFIDENCE = 0.01, 20, 0.6


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in small letters; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest fitting rule, as a struct of ``rule`` and ``verdict``; null if none fits.

    ``rules`` has the verdict by host and path, like ``{"example.org/shop/": "block"}``. Of rules of one length, the first by code point is taken.
    """
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        fitting.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))))
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule: string, verdict: string>"))


def url_words(host: Column, path: Column) -> Column:
    """The different labels of a host (``.org``) and words of a path (``/shop``)."""
    labels = F.transform(F.split(host, r"\."), lambda w: F.concat(F.lit("."), w))
    words = F.transform(F.split(F.lower(path), r"[^\p{L}\p{N}]+"), lambda w: F.concat(F.lit("/"), w))
    return F.array_distinct(F.filter(F.concat(labels, words), lambda w: F.length(w) > 1))


def mined_rules(urls: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """``words``, ``verdict``, ``confidence``, ``support`` and ``key`` of the combinations that tell a verdict.

    ``urls`` has the ``words`` of each different address, and its ``listed`` verdict or null. ``key`` is
    the rarest of a rule's words, by which an address finds it.
    """
    found = max(urls.count(), 1)
    support = min(max(support, LEAST_URLS / min(found, MINED_URLS)), 1.0)
    picked = urls.where(F.shiftrightunsigned(F.xxhash64("words", "listed"), 11) / F.lit(float(2**53)) < MINED_URLS / found)
    some = F.slice(F.array_sort(F.transform("words", lambda w: F.struct(F.xxhash64(w), w.alias("word")))), 1, MINED_WORDS)["word"]
    items = F.concat(some, F.when(F.col("listed").isNotNull(), F.array("listed")).otherwise(F.array().cast("array<string>")))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(picked.select(items.alias("items")))
    rules = model.associationRules.select("antecedent", F.col("consequent")[0].alias("verdict"), "confidence", "support")
    rules = rules.where(F.col("verdict").isin(BLOCK, ALLOW)).select(F.array_sort("antecedent").alias("words"), "verdict", "confidence", "support")
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("word"), "freq")
    keys = rules.select("words", F.explode(F.array_distinct("words")).alias("word")).distinct().join(single, "word")
    return rules.join(keys.groupBy("words").agg(F.min(F.struct("freq", "word"))["word"].alias("key")), "words")


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` of every row, with the mined ``words`` that decided and their ``confidence``.

    ``rule`` is the listed rule that fits, if any. Else the mined rule with the
    highest confidence decides; if none fits, the address is allowed. A null
    address, or one without ``://``, has neither host nor path and is allowed.
    Repeated rows are judged alike, and mining counts an address once.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    rows = rows.select("id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rows = rows.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
    places = materialize(rows.select("host", "path", F.col("listed.verdict").alias("listed")).distinct().withColumn("words", url_words(F.col("host"), F.col("path"))))
    mined = materialize(mined_rules(places.where("host != ''").select("words", "listed")))
    open_places = places.where("listed is null").select("host", "path", F.col("words").alias("has"), F.explode("words").alias("key"))
    fitting = open_places.join(mined, "key").where(F.size(F.array_except("words", "has")) == 0)
    surest = F.max(F.struct("confidence", "support", "verdict", "words")).alias("mined")
    found = rows.join(fitting.groupBy("host", "path").agg(surest), ["host", "path"], "left")
    return found.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", "mined.verdict", F.lit(ALLOW)).alias("verdict"),
        "mined.words",
        "mined.confidence",
    )
