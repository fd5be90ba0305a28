"""URL filter: host and path rules first, a trained classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host
and path, fitted on a small table of labelled URLs. Everything runs as
DataFrame expressions inside the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BUCKETS = 1 << 14
SIZES = (3, 4, 5)
# (verdict, host, path): a rule fits its host, all subdomains, and paths that start with its path.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in
    lower case; empty for a null or a URL without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), CAPITALS, CAPITALS.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None)
    for verdict, own, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(own + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(text: Column) -> Column:
    """All character n-grams of a text, with a mark at either end."""
    marked = F.concat(F.lit("^"), text, F.lit("$"))
    return F.flatten(F.array(*[
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(marked) - (n - 1), F.lit(1))),
                    lambda i: F.substring(marked, i, F.lit(n))) for n in SIZES]))


def _features(host: Column, path: Column) -> Column:
    """N-grams of host and path, told apart by a prefix."""
    return F.concat(F.transform(_grams(host), lambda g: F.concat(F.lit("h"), g)),
                    F.transform(_grams(path), lambda g: F.concat(F.lit("p"), g)))


def fit_urls(labelled: DataFrame, url_col: str = "url", label_col: str = "bad") -> PipelineModel:
    """Fit on a small table of URLs with label 1 (to block) or 0."""
    rows = labelled.select(_features(host_of(F.col(url_col)), path_of(F.col(url_col))).alias("grams"),
                           F.col(label_col).cast("double").alias("label")).where("label in (0, 1)")
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="counts", numFeatures=BUCKETS, binary=True),
        LogisticRegression(featuresCol="counts", regParam=0.0005, standardization=False),
    ]).fit(rows)


def judge_urls(pages: DataFrame, model: PipelineModel, id_col: str = "page_id", url_col: str = "url",
               rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's
    ``bad_score`` for every input row. A null URL has no host and no path, so
    only the model judges it. Null ids and repeated rows are kept."""
    parts = pages.select(pages[id_col].alias("page_id"), host_of(pages[url_col]).alias("host"),
                         path_of(pages[url_col]).alias("path"))
    scored = model.transform(parts.withColumn("grams", _features(F.col("host"), F.col("path"))))
    bad = vector_to_array("probability")[1]
    return scored.select("page_id", "host", "path", rule_for(F.col("host"), F.col("path"), rules).alias("r"),
                         bad.alias("bad_score")).select(
        "page_id", "host", "path", "r.rule",
        F.coalesce("r.verdict", F.when(F.col("bad_score") >= 0.5, "block").otherwise("allow")).alias("verdict"),
        "bad_score")
