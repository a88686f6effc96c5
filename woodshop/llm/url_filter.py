"""URL filter: allow and block rules, and gradient-boosted trees for the URLs
that no rule decides.

A rule names a host and the start of a path. It fits the host and all its
subdomains, and the longest fitting rule wins. URLs that a rule decides are the
labelled examples: at most `TRAINING_URLS` different ones, spread evenly over
the corpus by the hash of the URL, train the trees. Features are lexical: length,
path depth, digit ratio, character entropy, number of parameters, and how often
labelled URLs of the same host suffix are blocked, counted over all of them and
drawn towards the overall share where a suffix has few. Where the examples are all of one kind, their
verdict holds for every other URL; without examples all are allowed. A null URL
and one without `://` have an empty host and path.
"""

from __future__ import annotations

from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from woodshop.llm.storage import written

TRAINING_URLS = 20_000
TREES, DEPTH = 15, 4
SUFFIX_WEIGHT = 20  # examples that the overall share of blocked URLs counts as

FEATURES = ["url_length", "depth", "digit_ratio", "entropy", "parameters", "suffix_blocked"]


class Rule(NamedTuple):
    verdict: str  # "allow" or "block"
    host: str
    path: str  # starts with a slash

    @property
    def text(self) -> str:
        return self.host + self.path


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host(url: Column) -> Column:
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), upper, lower), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix(host_col: Column) -> Column:
    """The host's last two names."""
    return F.substring_index(host_col, ".", -2)


def matching_rule(host_col: Column, path_col: Column, rules: list[Rule]) -> Column:
    """The text of the longest rule that fits, or null."""
    fitting = [
        F.when(
            ((host_col == r.host) | host_col.endswith("." + r.host)) & path_col.startswith(r.path), F.lit(r.text)
        )
        for r in sorted(rules, key=lambda r: -len(r.text))
    ]
    return F.coalesce(*fitting, F.lit(None).cast("string"))


@F.pandas_udf(DoubleType())
def entropy(texts: pd.Series) -> pd.Series:
    """Bits for each character by the text's own character counts."""
    import numpy as np

    def one(text):
        if not text:
            return 0.0
        counts = np.unique(np.frombuffer(text.encode("utf-32-le"), np.uint32), return_counts=True)[1]
        share = counts / counts.sum()
        return float(-(share * np.log2(share)).sum())

    return texts.map(one)


def with_features(urls: DataFrame, url_col: str = "url", host_col: str = "host", path_col: str = "path") -> DataFrame:
    """`urls` with the lexical features and the host's suffix."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    length = F.length(url).cast("double")
    query = F.substring_index(F.regexp_extract(url, r"\?([^#]*)", 1), "#", 1)
    return urls.withColumns(
        {
            "url_length": length,
            "depth": F.size(F.filter(F.split(F.col(path_col), "/"), lambda s: s != "")).cast("double"),
            "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(length, F.lit(1.0)),
            "entropy": entropy(url),
            "parameters": F.size(F.filter(F.split(query, "&"), lambda s: s != "")).cast("double"),
            "suffix": suffix(F.col(host_col)),
        }
    )


def judge(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url",
          training_urls: int = TRAINING_URLS) -> DataFrame:
    """`page_id`, `host`, `path`, `rule` (null where none fits) and `verdict`."""
    verdicts = {r.text: r.verdict for r in rules}
    blocking = [text for text, verdict in verdicts.items() if verdict == "block"]
    urls = (
        pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
        .withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
        .withColumn("label", F.when(F.col("rule").isNotNull(), F.col("rule").isin(blocking).cast("double")))
    )
    decided = urls.where("rule is not null")
    by_suffix = written(
        decided.groupBy(suffix(F.col("host")).alias("suffix")).agg(F.sum("label").alias("blocked"), F.count("*").alias("n")), "suffixes"
    )
    blocked, n = by_suffix.agg(F.coalesce(F.sum("blocked"), F.lit(0.0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    out = ["page_id", "host", "path", "rule"]
    if blocked in (0, n):
        other = F.lit("block" if blocked else "allow")
        return urls.select(*out, F.when(F.col("label") == 1, "block").when(F.col("label") == 0, "allow").otherwise(other).alias("verdict"))

    share = blocked / n
    rates = by_suffix.select("suffix", ((F.col("blocked") + SUFFIX_WEIGHT * share) / (F.col("n") + SUFFIX_WEIGHT)).alias("rate"))
    different = decided.select("url", "host", "path", "label").distinct()
    examples = with_features(different.orderBy(F.xxhash64("url"), "url").limit(training_urls))
    examples = _with_rates(examples, rates, share).persist()
    model = _train(examples)
    examples.unpersist()
    judged = model.transform(_with_rates(with_features(urls), rates, share))
    return judged.select(
        *out,
        F.when(F.coalesce(F.col("label"), F.col("prediction")) == 1, "block").otherwise("allow").alias("verdict"),
    )


def _with_rates(urls: DataFrame, rates: DataFrame, share: float) -> DataFrame:
    return urls.join(rates, "suffix", "left").withColumn("suffix_blocked", F.coalesce("rate", F.lit(share)))


def _train(examples: DataFrame):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler

    trees = GBTClassifier(
        labelCol="label", featuresCol="features", maxIter=TREES, maxDepth=DEPTH, seed=1, maxBins=64
    )
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(examples)
