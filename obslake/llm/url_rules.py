"""URL filter: given host/path rules first, then rules mined from labelled URLs.

Frequent-pattern mining (FP-growth) finds combinations of URL tokens that mostly occur in URLs
labelled bad. Rules below a support or confidence, and rules that a shorter one already covers,
are dropped. Each remaining rule is filed under its rarest token, so a URL is compared only with
rules filed under a token it has. Tokens that always occur together count as one.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.llm.tables import written
from obslake.operators.joins import bounded_broadcast

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BAD = "label=bad"


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """What a URL is made of: host labels, words of the path, names of query parameters.

    Numbers are left out, as they tell single pages apart, not kinds of pages.
    """
    words = lambda text, split, kind: F.transform(
        F.filter(F.split(text, split), lambda t: (t != "") & ~t.rlike("^[0-9]+$")), lambda t: F.concat(F.lit(kind), t)
    )
    query = F.coalesce(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit(""))
    return F.array_distinct(
        F.concat(
            words(url_host(url), r"[.:\-]", "host="), words(url_path(url), r"[/._\-]+", "path="), words(F.regexp_replace(query, "=[^&]*", ""), "&", "query=")
        )
    )


def given_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, else null.

    A rule ``host/path`` fits that host and its subdomains, where the URL's path starts with the
    rule's path, slash included.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _token_items(baskets: DataFrame, min_confidence: float, min_urls: int) -> DataFrame:
    """(token, item, urls, bad, sure) of every token in at least ``min_urls`` bad URLs.

    Tokens that occur in exactly the same URLs, told by sums of hashes, are one item, named by the
    least of them. ``sure`` tokens mark bad URLs by themselves.
    """
    url = F.xxhash64("number").cast("decimal(20,0)")
    counts = baskets.select("number", "bad", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count("*").alias("urls"), F.count_if("bad").alias("bad"), F.sum(url).alias("same")
    ).where(F.col("bad") >= min_urls)
    names = counts.groupBy("urls", "bad", "same").agg(F.min("token").alias("item"))
    return counts.join(names, ["urls", "bad", "same"]).select("token", "item", "urls", "bad", (F.col("bad") >= min_confidence * F.col("urls")).alias("sure"))


def mine_rules(labelled: DataFrame, min_confidence: float, min_urls: int) -> tuple[DataFrame, DataFrame]:
    """Items that mark bad URLs together, as (items, confidence, support, key), and the item of each token, as (token, item).

    ``labelled`` has ``url`` and a boolean ``bad``. A combination counts if it occurs, with the
    bad label, in at least ``min_urls`` URLs, however many there are. Items that are enough by
    themselves are counted, not mined: a longer rule with one of them would match nothing more.
    So words that always come together, as in a common slug, don't multiply.
    """
    spark = labelled.sparkSession
    urls = labelled.where("url is not null and bad is not null").select("url", "bad", url_tokens(F.col("url")).alias("tokens")).where("size(tokens) > 0")
    baskets = written(urls.select("bad", "tokens", F.monotonically_increasing_id().alias("number")), "url-tokens")
    total = baskets.count()
    items = written(_token_items(baskets, min_confidence, min_urls), "url-items")
    known = items.select("item", "urls", "bad", "sure").distinct()
    alone = known.where("sure").select(F.array("item").alias("items"), (F.col("bad") / F.col("urls")).alias("confidence"), (F.col("bad") / F.lit(total)).alias("support"), F.col("item").alias("key"))
    tokens = items.select("token", "item")
    open_items = bounded_broadcast(items.where("not sure").select("token", "item"))
    mined = baskets.select("number", "bad", F.explode("tokens").alias("token")).join(open_items, "token").groupBy("number", "bad").agg(F.collect_set("item").alias("items"))
    mined = written(mined.select(F.concat("items", F.when(F.col("bad"), F.array(F.lit(_BAD))).otherwise(F.array().cast("array<string>"))).alias("items")), "url-items")
    if not (count := mined.count()):
        return alone, tokens
    # Half a URL less, as Spark rounds the number up again.
    model = FPGrowth(minSupport=min(1.0, (min_urls - 0.5) / count), minConfidence=min_confidence).fit(mined)
    rules = model.associationRules.where(F.array_contains("consequent", _BAD)).select(F.col("antecedent").alias("items"), "confidence", (F.col("support") * count / F.lit(total)).alias("support"))
    # A longer rule is of no use where a shorter one matches all that it does.
    short = rules.select(F.col("items").alias("fewer"), F.explode("items").alias("item"))
    covered = rules.withColumn("item", F.explode("items")).join(short, "item").where((F.size("fewer") < F.size("items")) & (F.size(F.array_except("fewer", "items")) == 0))
    rules = rules.join(covered.select("items").distinct(), "items", "left_anti")
    rarest = rules.withColumn("item", F.explode("items")).join(known, "item").groupBy("items").agg(F.min_by("item", F.struct("urls", "item")).alias("key"))
    return alone.unionByName(rules.join(rarest, "items").select("items", "confidence", "support", "key")), tokens


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: dict[str, str],
    min_confidence: float = 0.6,
    min_urls: int = 20,
) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, mined_tokens.

    ``rules`` maps ``host/path`` to ``allow`` or ``block`` and goes before what is mined. Where no
    given rule fits, a page is blocked if a mined rule matches (the most confident one is
    returned, each token standing for those that always come with it) and allowed otherwise. A null URL or one without ``://`` has an empty host and path.
    Other columns of ``pages`` are ignored; with no labels nothing is mined.
    """
    url = F.col("url")
    judged = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), url_tokens(url).alias("tokens"))
    judged = judged.withColumn("rule", given_rule(F.col("host"), F.col("path"), rules))
    mined, items = mine_rules(labelled, min_confidence, min_urls)
    mined = written(mined.withColumnRenamed("items", "needs"), "url-rules")
    kinds = judged.where("rule is null and tokens is not null").select("tokens").distinct()
    kinds = kinds.withColumn("token", F.explode("tokens")).join(bounded_broadcast(items), "token").groupBy("tokens").agg(F.collect_set("item").alias("items"))
    hits = (
        kinds.withColumn("key", F.explode("items")).join(bounded_broadcast(mined), "key")
        .where(F.size(F.array_except("needs", "items")) == 0)
        .groupBy("tokens").agg(F.max_by("needs", F.struct("confidence", "support", "needs")).alias("mined_tokens"))
    )
    given = F.create_map([F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map().cast("map<string,string>")
    judged = judged.join(bounded_broadcast(hits), "tokens", "left")
    mined_tokens = F.when(F.col("rule").isNull(), F.col("mined_tokens"))
    verdict = F.coalesce(given[F.col("rule")], F.when(mined_tokens.isNotNull(), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), mined_tokens.alias("mined_tokens"))
