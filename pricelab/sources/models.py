"""The stored best-model map, one JSON object from series key to model label.

Each entry has its own line, in key order, and the braces and commas stand in
the lines too. So the part files, read in name order, form one JSON object
however many there are. Series keys are written as JSON arrays
(``["Onion",null,null]``) so null parts survive; a plain crop name is read as a
national series.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_best_models_json(best: DataFrame, path: str, keys: list[str]) -> str:
    entries = best.select(F.to_json(F.array(*[F.col(k) for k in keys])).alias("k"), F.col("model").alias("v"))
    first = entries.agg(F.min("k")).first()[0]
    pair = F.to_json(F.create_map("k", "v"))
    lines = entries.select(F.lit(1).alias("place"), "k", F.concat(
        F.when(F.col("k") == F.lit(first), "").otherwise(","), F.substring(pair, 2, F.length(pair) - 2)).alias("value"))
    braces = best.sparkSession.createDataFrame([(0, "", "{"), (2, "", "}")], lines.schema)
    lines.unionByName(braces).orderBy("place", "k").select("value").write.mode("overwrite").text(path)
    return path


def read_best_models_json(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Read a best-model map into one row per series; an absent file gives no rows."""
    schema = ", ".join(f"{k} string" for k in keys) + ", model string"
    try:
        raw = spark.read.text(path).select("value")
        raw.schema
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    # A line holds one entry or many, with or without the braces around them.
    inner = F.regexp_replace(F.trim("value"), r"^[{,]|[,}]\z", "")
    entries = F.from_json(F.concat(F.lit("{"), inner, F.lit("}")), "map<string,string>")
    kv = raw.select(F.explode(entries).alias("k", "model"))
    is_array = F.startswith(F.col("k"), F.lit("["))
    parts = F.from_json(F.col("k"), "array<string>")
    cols = [F.when(is_array, parts[i]).otherwise(F.col("k") if i == 0 else F.lit(None).cast("string")).alias(k)
            for i, k in enumerate(keys)]
    return kv.select(*cols, "model")
