"""Allow or block urls by rules and, where none fits, by a learned classifier.

The classifier is a logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled urls. Urls are only read through DataFrame
expressions and Spark's own feature and model stages.
"""

from __future__ import annotations

import string

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_SIZES = (3, 4, 5)
BINS = 1 << 16
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, A-Z in lower case.

    Empty for a null url and one without ``://``.
    """
    host = F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end; empty where ``host_of`` finds no ``://``."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def character_grams(host: Column, path: Column) -> Column:
    """All n-grams of host and path, marked with where they stand; each part begins and ends with a sign of its own."""
    def grams(part: Column, mark: str, size: int) -> Column:
        whole = F.concat(F.lit("^"), part, F.lit("$"))
        starts = F.filter(F.sequence(F.lit(1), F.greatest(F.length(whole) - (size - 1), F.lit(1))), lambda at: at + (size - 1) <= F.length(whole))
        return F.transform(starts, lambda at: F.concat(F.lit(mark), F.substring(whole, at, F.lit(size))))

    return F.concat(*[grams(part, mark, size) for part, mark in ((host, "h"), (path, "p")) for size in GRAM_SIZES])


def fit_classifier(labelled: DataFrame, url: str = "url", blocked: str = "blocked") -> PipelineModel:
    """A classifier learned from urls with a boolean ``blocked``; rows where that is null are left out.

    The table is meant to be small: it is trained on in one piece.
    """
    rows = labelled.select(character_grams(host_of(F.col(url)), path_of(F.col(url))).alias("grams"),
                           F.col(blocked).cast("double").alias("label")).where("label is not null")
    # Counts stay as they are: scaled to one length, what all urls share would tell how long they are.
    stages = [HashingTF(inputCol="grams", outputCol="features", numFeatures=BINS),
              LogisticRegression(regParam=0.01, standardization=False)]
    return Pipeline(stages=stages).fit(rows.coalesce(1))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    A rule such as ``example.com/ads/`` fits its host and all subdomains where the path
    begins with the rule's path. Of equally long rules the alphabetically first wins. Every
    url is compared with every rule, so ``rules`` is a short list.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (-len(r), r), reverse=True):  # the last one tested comes first
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))).otherwise(found)
    return found


def judge_urls(urls: DataFrame, labelled: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url",
               threshold: float = 0.5) -> DataFrame:
    """One row per row of ``urls``: ``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``verdict`` is that of the longest rule that fits, otherwise ``block`` where the
    classifier's ``score`` is at least ``threshold`` and else ``allow``. Null, empty and
    malformed urls have an empty host and path and are judged like any other; repeated rows
    stay. Without labelled urls every score is 0.
    """
    read = urls.select(F.col(key).alias(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    if labelled.isEmpty():
        scored = read.withColumn("score", F.lit(0.0))
    else:
        grams = read.withColumn("grams", character_grams(F.col("host"), F.col("path")))
        scored = fit_classifier(labelled).transform(grams).withColumn("score", F.get(vector_to_array("probability"), 1))
    scored = scored.withColumn("by_rule", longest_rule(F.col("host"), F.col("path"), rules))
    learned = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    return scored.select(key, "host", "path", "by_rule.rule", F.coalesce("by_rule.verdict", learned).alias("verdict"), "score")
