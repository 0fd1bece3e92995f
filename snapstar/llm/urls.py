"""URL filtering by association rules.

Spark's FP-growth mines combinations of URL tokens that go with a verdict in labelled
URLs. Rules below a confidence or support are pruned. To judge a URL, the rules are
looked up by one token of each, their key, and a rule matches if the URL has all of its
tokens; the most confident match decides. Explicit rules for domains and paths come
first, and the URLs that they judge are the labels from which the others are mined.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapstar.sources.storage import materialize

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.9


class DomainRule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


DOMAIN_RULES = (
    DomainRule("block", "net", "/"),
    DomainRule("allow", "example.net", "/en/"),
    DomainRule("block", "example.com", "/de/"),
    DomainRule("allow", "org", "/fr/"),
)


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z
    lower-cased; empty for null and for URLs without ``://``."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path(url: Column) -> Column:
    """What follows the host, up to the first ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens(url: Column) -> Column:
    """The distinct words of the host, path and query, marked by where they stand; numbers
    are left out, as they name single pages."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\?([^#]*)", 1)
    parts = [("host", host(url)), ("path", path(url)), ("query", query)]
    words = [F.transform(F.regexp_extract_all(_lower(part), F.lit(r"([^\x00-\x60\x7B-\x7F]+)"), 1), lambda w, mark=mark: F.concat(F.lit(f"{mark}:"), w)) for mark, part in parts]
    return F.array_sort(F.array_distinct(F.concat(*words)))


def domain_rule(host: Column, path: Column, rules: tuple[DomainRule, ...]) -> Column:
    """The longest rule that fits, as a struct of verdict and name, or null. A rule fits
    its host and all subdomains, if the path starts with the rule's."""
    fitting = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        fitting = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.name).alias("name"))).otherwise(fitting)
    return fitting


def _frequent_tokens(labelled: DataFrame) -> tuple[DataFrame, int]:
    """``(token, n, n_verdict, verdict, places)`` of the tokens with enough support, and the
    number of labelled URLs. ``verdict`` is the one that goes with the token most often;
    tokens that occur in the same URLs, and no others, have the same ``places``.

    There are at most 1 / MIN_SUPPORT times as many as a URL has tokens on average.
    """
    distinct = labelled.groupBy("tokens", "verdict").agg(F.count("*").alias("n"))
    total = labelled.count()
    each = distinct.select(F.explode("tokens").alias("token"), "verdict", "n", F.xxhash64("tokens", "verdict").alias("a"), F.xxhash64("verdict", "tokens").alias("b"))
    per_verdict = each.groupBy("token", "verdict").agg(F.sum("n").alias("n"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    most = F.max(F.struct("n", "verdict"))
    found = per_verdict.groupBy("token").agg(F.sum("n").alias("n"), most.alias("most"), F.struct(F.sum("n"), F.bit_xor("a"), F.bit_xor("b")).alias("places"))
    return found.where(F.col("n") >= MIN_SUPPORT * total).select("token", "n", F.col("most.n").alias("n_verdict"), "most.verdict", "places"), total


def tokens_for_others(labelled: DataFrame) -> dict[str, str]:
    """Of tokens that always occur together in labelled URLs, one stands for the others:
    rules can't tell them apart. Without this, each of their combinations would be mined."""
    groups = _frequent_tokens(labelled)[0].groupBy("places").agg(F.array_sort(F.collect_list("token")).alias("tokens")).where(F.size("tokens") > 1)
    return {token: row.tokens[0] for row in groups.collect() for token in row.tokens[1:]}


def _merged(tokens: Column, others: dict[str, str]) -> Column:
    if not others:
        return tokens
    table = F.create_map(*[F.lit(x) for pair in others.items() for x in pair])
    return F.array_sort(F.array_distinct(F.transform(tokens, lambda t: F.coalesce(F.try_element_at(table, t), t))))


def mine_rules(labelled: DataFrame) -> DataFrame:
    """``(tokens, key, verdict, confidence, support)`` from ``(tokens, verdict)``.

    A rule is left out if one with a token less has the same verdict and at least its
    confidence: that one matches the same URLs and decides them alike. A token that always
    goes with one verdict is therefore a rule by itself, and no others with it are mined.
    What is left grows with the combinations of tokens that really occur in different ways.
    """
    frequent, total = _frequent_tokens(labelled)
    alone = materialize(frequent.where("n = n_verdict"), "deciding-tokens")
    decided = alone.select(F.array("token").alias("tokens"), F.col("token").alias("key"), "verdict", F.lit(1.0).alias("confidence"), (F.col("n") / max(total, 1)).alias("support"))
    deciding = F.array(*[F.lit(r.token) for r in alone.select("token").collect()]).cast("array<string>")
    labelled = labelled.withColumn("tokens", F.array_except("tokens", deciding))
    return _mine_combinations(labelled).unionByName(decided)


def _mine_combinations(labelled: DataFrame) -> DataFrame:
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    mined = FPGrowth(minSupport=MIN_SUPPORT, minConfidence=MIN_CONFIDENCE).fit(baskets).associationRules
    verdict = F.regexp_extract(F.element_at("consequent", 1), "^verdict:(.*)$", 1)
    rules = mined.where(F.element_at("consequent", 1).startswith("verdict:"))
    rules = materialize(rules.select(F.array_sort("antecedent").alias("tokens"), verdict.alias("verdict"), "confidence", "support"), "mined-rules")
    parts = rules.where(F.size("tokens") > 1).withColumn("part", F.explode(F.transform("tokens", lambda t: F.array_remove("tokens", t))))
    shorter = rules.select(F.col("tokens").alias("part"), "verdict", F.col("confidence").alias("reached"))
    needless = parts.join(shorter, ["part", "verdict"]).where("reached >= confidence").select("tokens", "verdict").distinct()
    longest = F.array_max(F.transform("tokens", lambda t: F.struct(F.length(t), t.alias("token"))))["token"]
    return rules.join(needless, ["tokens", "verdict"], "left_anti").select("tokens", longest.alias("key"), "verdict", "confidence", "support")


def judge(pages: DataFrame, keep: list[str], rules: tuple[DomainRule, ...] = DOMAIN_RULES) -> DataFrame:
    """The columns ``keep`` of every row of ``pages`` as struct ``row``, with ``host``,
    ``path``, ``rule`` (the domain rule that fits, or null) and ``verdict``.

    ``pages`` needs ``url``. Where no domain rule fits, the mined rules decide; equally
    confident ones by support, then block before allow. A URL that none matches, such as
    a null or empty one, is allowed.
    """
    urls = pages.select(F.struct(*keep).alias("row"), host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), tokens(F.col("url")).alias("tokens"))
    urls = materialize(urls.withColumn("fitting", domain_rule(F.col("host"), F.col("path"), rules)), "urls")
    labelled = urls.where("fitting is not null").select("tokens", "fitting.verdict")
    others = tokens_for_others(labelled)
    mined = materialize(mine_rules(labelled.withColumn("tokens", _merged(F.col("tokens"), others))), "url-rules")

    # Many URLs have the same tokens; each combination is looked up once.
    combinations = urls.where("fitting is null").select("tokens").distinct()
    keyed = combinations.select(F.col("tokens").alias("all"), _merged(F.col("tokens"), others).alias("held")).withColumn("key", F.explode("held"))
    matches = keyed.join(mined, "key").where(F.size(F.array_except("tokens", "held")) == 0)
    best = F.max(F.struct("confidence", "support", "verdict"))["verdict"].alias("mined")
    verdicts = matches.groupBy("all").agg(best)
    judged = urls.join(verdicts, urls.tokens == F.col("all"), "left")
    return judged.select("row", "host", "path", F.col("fitting.name").alias("rule"), F.coalesce("fitting.verdict", "mined", F.lit("allow")).alias("verdict"))


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Per page: the parts of its URL that rules look at, the domain rule and the verdict."""
    return judge(spark.read.parquet(f"{root}/pages.parquet"), ["page_id"]).select("row.page_id", "host", "path", "rule", "verdict")
