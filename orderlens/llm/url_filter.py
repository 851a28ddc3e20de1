"""Allow or block URLs by host and path rules, and by a classifier where no rule fits.

URLs that a rule decides are the labelled examples. Gradient-boosted trees learn from
lexical features of a bounded sample of the distinct ones and judge the rest. The share of blocked
URLs of each domain, one of the features, is taken from all examples. Features are built-in
SQL functions and the trees are Spark MLlib's, so no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.columns import let, lower_ascii, text_of
from orderlens.paths import materialize

TRAINING_ROWS = 50_000
SEED = 1


@dataclass(frozen=True)
class UrlRule:
    """Applies to a host, all its subdomains, and every path that starts with ``path``."""

    host: str
    path: str
    allow: bool

    def __str__(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("com", "/", True),
    UrlRule("example.com", "/en/", False),
    UrlRule("www.example.com", "/en/", True),
    UrlRule("net", "/es/", False),
    UrlRule("net", "/fr/", False),
)

FEATURES = (
    "url_length", "host_length", "path_depth", "host_labels", "digit_ratio", "hyphens",
    "parameters", "entropy", "top_level_blocked", "domain_blocked",
)


def with_parts(urls: DataFrame) -> DataFrame:
    """``urls`` with host (A to Z in lower case) and path; both are empty without ``://``."""
    whole = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = text_of("url")
    return urls.withColumns(
        {"host": lower_ascii(F.regexp_extract(url, whole, 1)), "path": F.regexp_extract(url, whole, 2)}
    )


def rule_of(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as a struct of rule and allow; null if none does."""
    longest_first = sorted(rules, key=lambda r: (-len(str(r)), str(r)))
    fits = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(str(r)).alias("rule"), F.lit(r.allow).alias("allow")),
        )
        for r in longest_first
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,allow:boolean>"))


def _entropy(url: Column) -> Column:
    """Bits per character of the characters' own distribution."""
    n = F.length(url)

    def bits(character: Column) -> Column:
        share = (n - F.length(F.replace(url, character, F.lit("")))) / n
        return -share * F.log2(share)

    characters = F.filter(F.array_distinct(F.split(url, "")), lambda c: c != "")
    return F.aggregate(characters, F.lit(0.0), lambda total, c: total + bits(c))


def with_features(urls: DataFrame) -> DataFrame:
    """Rows with url, host and path, and the lexical features that need no training."""
    url = text_of("url")

    def count(text: Column, kept: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{kept}]+", "")).cast("double")

    return urls.withColumns(
        {
            "url_length": F.length(url).cast("double"),
            "host_length": F.length("host").cast("double"),
            "path_depth": count(F.col("path"), "/"),
            "host_labels": count(F.col("host"), "."),
            "digit_ratio": F.when(F.length(url) > 0, count(url, "0-9") / F.length(url)).otherwise(0.0),
            "hyphens": count(F.col("host"), "-"),
            "parameters": count(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), "="),
            "entropy": let(url, _entropy),
            "top_level": F.substring_index("host", ".", -1),
            "domain": F.substring_index("host", ".", -2),
        }
    )


def _blocked_shares(labelled: DataFrame, suffix: str, labels: int, prior: float) -> DataFrame:
    """The smoothed share of blocked URLs for each suffix, the last ``labels`` labels of a host."""
    share = (F.sum("label") + 5 * prior) / (F.count("*") + 5)
    shares = labelled.groupBy(F.substring_index("host", ".", -labels).alias(suffix)).agg(share.alias(f"{suffix}_blocked"))
    return materialize(shares, f"{suffix}-shares")


def training_sample(labelled: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """At most ``most`` distinct URLs of ``labelled`` (url, host, path, label), half for each label.

    A hash of the url chooses them, so a URL counts once however often it is repeated. ``weight`` makes
    up for a label of which a smaller share was taken.
    """
    spread = 1 << 30
    hashed = labelled.withColumn("spot", F.pmod(F.xxhash64("url"), F.lit(spread)))
    taken = []
    for label, n in hashed.groupBy("label").agg(F.count_distinct(F.xxhash64("url"))).collect():
        limit = max(most // 2, 1)
        # twice the wanted share of all hashes, so that enough are there for the exact limit
        near = hashed.where((F.col("label") == label) & (F.col("spot") <= spread * min(1.0, 2 * limit / n)))
        some = near.select("url", "host", "path", "label", "spot").distinct().orderBy("spot").limit(limit)
        taken.append(some.withColumn("weight", F.lit(max(1.0, n / limit))).drop("spot"))
    return reduce(DataFrame.unionByName, taken, labelled.select("url", "host", "path", "label").limit(0).withColumn("weight", F.lit(1.0)))


def judge(urls: DataFrame, rules: tuple[UrlRule, ...] = RULES, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Every row of ``urls`` (page_id, url) with host, path, rule, verdict and blocked_score.

    ``rule`` is null where the classifier decided, and blocked_score its probability
    of a block. A null url has an empty host and path; repeated rows get equal verdicts. At most
    ``training_rows`` examples train the classifier (see ``training_sample``). If the rules label
    no URL, or all alike, there is nothing to tell apart: the rest gets that label, or allow.
    """
    parts = with_parts(urls.select("page_id", "url"))
    ruled = parts.withColumn("ruled", rule_of(F.col("host"), F.col("path"), rules))
    labelled = ruled.where("ruled is not null").withColumn("label", (~F.col("ruled.allow")).cast("double"))
    prior = labelled.agg(F.avg("label")).first()[0]
    if prior in (None, 0.0, 1.0):
        judged = ruled.withColumn("blocked_score", F.lit(prior or 0.0))
    else:
        examples = materialize(with_features(training_sample(labelled, training_rows)), "url-examples")
        suffixes = {s: _blocked_shares(labelled, s, n, prior) for s, n in (("top_level", 1), ("domain", 2))}
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")

        def vectors(rows: DataFrame) -> DataFrame:
            for suffix, shares in suffixes.items():
                rows = rows.join(shares, suffix, "left").fillna(prior, [f"{suffix}_blocked"])
            return assembler.transform(rows)

        training = materialize(vectors(examples).select("features", "label", "weight"), "url-vectors")
        trees = GBTClassifier(weightCol="weight", maxIter=15, maxDepth=4, stepSize=0.2, seed=SEED).fit(training)
        judged = trees.transform(vectors(with_features(ruled))).withColumn(
            "blocked_score", F.element_at(vector_to_array("probability"), 2)
        )
    allowed = F.coalesce("ruled.allow", F.col("blocked_score") < 0.5)
    return judged.select(
        "page_id", "host", "path", F.col("ruled.rule").alias("rule"),
        F.when(allowed, "allow").otherwise("block").alias("verdict"), "blocked_score",
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judge(spark.read.parquet(f"{folder}/pages.parquet"))
