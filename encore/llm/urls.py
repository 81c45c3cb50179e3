"""Which web pages to leave out, by their url alone.

Rules name hosts, with all their subdomains, and the beginning of a path; the longest one that fits
decides. Urls without a rule are judged by a logistic regression on hashed runs of characters of
host and path, learned from a small table of labelled urls. So a new address of a known kind
("best-casino77...") is told by its parts.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 16
RUNS = (3, 4, 5)
SMOOTHING = 0.01
# Host up to the path, and path up to the query or fragment.
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_address(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add host (A-Z in lower case) and path; both are empty for a null url or one without `://`."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, URL, group), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), ascii_uppercase, ascii_lowercase), "path": part(2)})


def _runs(text: Column, length: int) -> Column:
    """All runs of this many characters; none of a shorter text."""
    starts = F.sequence(F.lit(1), F.length(text) - (length - 1))
    return F.when(F.length(text) >= length, F.transform(starts, lambda at: F.substring(text, at, F.lit(length)))
                  ).otherwise(F.array().cast("array<string>"))


def _features(addresses: DataFrame) -> DataFrame:
    """Hashed runs of characters; marks tell where host and path begin and end."""
    host, path = F.concat(F.lit("^"), "host", F.lit("$")), F.concat("path", F.lit("$"))
    runs = F.concat(*[_runs(text, length) for text in (host, path) for length in RUNS])
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="_runs", outputCol="_features").transform(
        addresses.withColumn("_runs", runs)).drop("_runs")


def learn_urls(labelled: DataFrame, smoothing: float = SMOOTHING) -> LogisticRegressionModel | None:
    """Learn from (url, blocked boolean). Rows with a null are left out; without rows there is no model."""
    rows = with_address(labelled.select("url", F.col("blocked").cast("double").alias("label"))).dropna()
    if rows.isEmpty():
        return None
    return LogisticRegression(featuresCol="_features", labelCol="label", regParam=smoothing,
                              maxIter=50).fit(_features(rows.select("label", "host", "path")))


def with_probability(addresses: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add `blocked_probability`, how likely the model takes an address to be unwanted; 0 without a model."""
    if model is None:
        return addresses.withColumn("blocked_probability", F.lit(0.0))
    model = model.copy().setProbabilityCol("_probability").setPredictionCol("").setRawPredictionCol("")
    return model.transform(_features(addresses)).withColumn(
        "blocked_probability", vector_to_array("_probability")[1]).drop("_probability", "_features")


def rules_of_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, rules): the rules for each host and the domains above it, the longest first."""
    labels = F.split("host", r"\.")
    domains = hosts.select("host", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda at: F.array_join(F.slice(labels, at, F.size(labels)), "."))).alias("domain"))
    rules = rules.select(F.col("host").alias("domain"), F.col("path").alias("begins"), "verdict")
    name = F.concat("domain", "begins")
    found = domains.join(rules, "domain").groupBy("host").agg(F.collect_set(
        F.struct(F.length(name).alias("length"), name.alias("rule"), "begins", "verdict")).alias("rules"))
    return found.withColumn("rules", F.sort_array("rules", asc=False))


def judge_pages(pages: DataFrame, rules: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict (`allow` or `block`), blocked_probability.

    rules holds (host, path, verdict). A rule fits a url on its host or a subdomain whose path begins
    with the rule's; the longest text of host and path wins, and `block` wins between equal rules. rule is null where the model decides, which blocks from a probability of a half.
    Pages with a null or odd url have an empty host and path. Other columns of pages are not read.
    """
    addresses = with_address(pages.select("page_id", "url")).drop("url")
    known = rules_of_hosts(addresses.select("host").distinct(), rules)
    fits = F.get(F.filter("rules", lambda rule: F.startswith("path", rule["begins"])), F.lit(0))
    judged = with_probability(addresses.join(known, "host", "left").withColumn("_rule", fits).drop("rules"), model)
    guess = F.when(F.col("blocked_probability") >= 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"),
                         F.coalesce("_rule.verdict", guess).alias("verdict"), "blocked_probability")


__all__ = ["judge_pages", "learn_urls", "with_address", "with_probability"]
