"""Judging URLs by hand-kept rules and, where none applies, by a trained filter.

The filter is a set of gradient-boosted trees on what a URL looks like:
lengths, depth, digits, hyphens, entropy, parameters, and how often URLs under
the same host suffix were blocked. It learns from labelled URLs; here those
that the rules decide. URLs that no rule covers are taken for good examples: most
are, and so the filter blocks only what looks like blocked URLs and unlike the
rest. A rule for a path says nothing about the rest of its host, so only labels
that hold for whole hosts count in the suffix statistics.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.staging import stage

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
TRAINING_ROWS = 20_000
TREES = 8
DEPTH = 3
PRIOR = 20.0
FEATURES = ["url_length", "host_length", "host_labels", "depth", "digit_ratio", "hyphens", "entropy", "parameters",
            "suffix_blocked", "suffix_urls"]


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is NULL or has no ``://``."""
    full = F.coalesce(F.col(url).cast("string"), F.lit(""))
    rest = F.when(F.contains(full, F.lit("://")), F.substr(full, F.locate("://", full) + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest rule that fits, or NULL.

    A rule is a host and the beginning of a path. It fits URLs on that host
    and all of its subdomains whose path begins so.
    """
    fitting = [F.lit(None).cast("string")]
    for rule in sorted(rules, key=lambda r: (len(r), r.index("/"))):
        of_host, slash, of_path = rule.partition("/")
        fits = ((host == of_host) | host.endswith(f".{of_host}")) & path.startswith(slash + of_path)
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*reversed(fitting))


def _entropy(text: Column) -> Column:
    """Bits per character of a text's own character frequencies."""
    size = F.greatest(F.length(text), F.lit(1))

    def add(total: Column, char: Column) -> Column:
        share = (F.length(text) - F.length(F.replace(text, char, F.lit("")))) / size
        return total - F.when(share > 0, share * F.log2(share)).otherwise(0.0)

    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), add)


def with_features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add the lexical features of ``url``, ``host`` and ``path`` and those of the host's suffix."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    digits = F.length(url) - F.length(F.translate(url, string.digits, ""))
    known = urls.withColumn("suffix", F.substring_index("host", ".", -2)).join(suffixes, "suffix", "left")
    return known.select("*", *[value.cast("double").alias(name) for name, value in {
        "url_length": F.length(url),
        "host_length": F.length("host"),
        "host_labels": F.size(F.split("host", r"\.")),
        "depth": F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit(""))),
        "digit_ratio": digits / F.greatest(F.length(url), F.lit(1)),
        "hyphens": F.length("host") - F.length(F.replace("host", F.lit("-"), F.lit(""))),
        "entropy": _entropy(url),
        "parameters": F.when(F.contains(url, F.lit("?")), F.size(F.split(F.substring_index(url, "?", -1), "[&;]"))).otherwise(0),
        "suffix_blocked": F.coalesce("blocked_share", F.lit(0.5)),
        "suffix_urls": F.log1p(F.coalesce("labelled_urls", F.lit(0))),
    }.items()]).drop("suffix", "blocked_share", "labelled_urls")


def score_urls(urls: DataFrame, labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Add ``score``, the filter's chance that a URL is to be blocked.

    Both tables have url, host and path; ``labelled`` also has ``blocked`` (0
    or 1) and ``whole_host``, whether the label holds for all URLs of the host.
    Suffix statistics cover all labels of whole hosts; the trees are trained on
    about ``max_rows`` of them, chosen by a hash of the URL. Without examples
    of both kinds, the score is the share of blocked ones (0 if there are none).
    """
    labelled = labelled.withColumn("suffix", F.substring_index("host", ".", -2))
    # Stored first: Spark splits a join on a common suffix only if neither side is still to be grouped by it.
    suffixes = stage(labelled.where("whole_host").groupBy("suffix").agg(
        ((F.sum("blocked") + PRIOR / 2) / (F.count(F.lit(1)) + PRIOR)).alias("blocked_share"),
        F.count(F.lit(1)).alias("labelled_urls")), "url-suffixes")
    n, blocked = labelled.agg(F.count(F.lit(1)), F.sum("blocked")).first()
    if not n or blocked in (0, n):
        return urls.withColumn("score", F.lit(float(bool(blocked))))
    drawn = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, max_rows / n))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    # Half of the suffixes are trained on as if nothing were known of them, so that unknown hosts are judged by their looks.
    rows = with_features(labelled.where(drawn).drop("suffix"), suffixes.where(F.pmod(F.xxhash64("suffix"), F.lit(2)) == 0))
    training = stage(rows.select(*FEATURES, F.col("blocked").cast("double")), "url-training")
    trees = GBTClassifier(labelCol="blocked", maxIter=TREES, maxDepth=DEPTH, seed=7).fit(assembler.transform(training))
    scored = trees.transform(assembler.transform(with_features(urls, suffixes)))
    return scored.select(*[urls[f"`{c}`"] for c in urls.columns], vector_to_array("probability")[1].alias("score"))


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Decide for every page whether its URL is to be blocked.

    Returns (page_id, url, host, path, rule, score, verdict), a row for each
    row of ``pages``, of which only page_id and url are read. ``verdict`` is
    that of the longest matching rule or, without one, ``block`` if the
    trained filter's score is 0.5 or more, else ``allow``.
    """
    rules = RULES if rules is None else rules
    host, path = host_and_path("url")
    urls = pages.select("page_id", F.col("url").cast("string").alias("url")) \
        .select("page_id", "url", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", matching_rule(rules, F.col("host"), F.col("path")))
    verdicts = F.create_map(*[F.lit(x) for item in rules.items() for x in item]).cast("map<string,string>")
    of_rule, whole = F.try_element_at(verdicts, F.col("rule")), F.col("rule").isin([r for r in rules if r.index("/") == len(r) - 1])
    labelled = urls.select("url", "host", "path", F.coalesce(of_rule == "block", F.lit(False)).cast("int").alias("blocked"),
                           F.coalesce(whole, F.lit(False)).alias("whole_host"))
    by_score = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return score_urls(urls, labelled, max_rows).withColumn("verdict", F.coalesce(of_rule, by_score))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict on the URL of every page, with the rule that decided it."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet")).select("page_id", "host", "path", "rule", "verdict")
