"""Reading and writing stage tables.

Stages hand tables to each other as Parquet (typed, columnar, pushdown);
CSV with a header is offered for export, with missing values as empty fields.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelab.sources.tables import PRICE_QUOTES

# The publisher's headers of batch quote files and the fields they hold.
QUOTE_HEADERS = {
    "STATE": "state", "District Name": "district", "Market Name": "market", "Commodity": "commodity",
    "Variety": "variety", "Grade": "grade", "Min_Price": "min_price", "Max_Price": "max_price",
    "Modal_Price": "modal_price", "Price Date": "price_date",
}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", order_by: list[str] | None = None,
                partition_by: list[str] | None = None, mode: str = "overwrite",
                split_ties: bool = False) -> str:
    """Write ``df`` to ``path``, optionally globally ordered or partitioned.

    ``order_by`` sorts with a range-partitioned shuffle, so the part files
    hold consecutive key ranges and read back in order. A range boundary
    cannot fall inside a run of equal sort keys, so a hot key (one market's
    day, or many exact copies of a row) would be written by one task. With
    ``split_ties`` the remaining columns and then a row id break the ties,
    which refines the order without changing it and lets such a run spread
    over several partitions. The row id follows the input's partitions, so
    use it only on input read straight from files, where it is the same on
    every retry.
    """
    if order_by:
        keys = [F.col(c).asc_nulls_last() for c in order_by]
        if split_ties:
            rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in order_by]
            cols = df.columns
            df = (df.withColumn("_row_id", F.monotonically_increasing_id())
                  .orderBy(*keys, *rest, F.col("_row_id")).select(*cols))
        else:
            df = df.orderBy(*keys)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).option("emptyValue", "").csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def read_stored(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                missing_ok: bool = True) -> DataFrame:
    """Read a stored table with its schema; an absent table gives an empty typed one."""
    try:
        reader = spark.read.schema(schema)
        if fmt == "csv":
            return reader.option("header", True).csv(path)
        df = reader.format(fmt).load(path)
        df.schema  # resolve now so a missing path raises here
        return df
    except AnalysisException as exc:
        if missing_ok and "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_headed_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read CSV files that share one header line, all columns as text.

    Text keeps its outer spaces, quotes and line breaks; only empty text is null.
    Files whose header differs from the first one's stop the read.
    """
    df = spark.read.csv(path, header=True, multiLine=True, lineSep="\n", escape='"', enforceSchema=False,
                        maxCharsPerColumn=-1)
    return df.select(*[F.nullif(df[f"`{c}`"], F.lit("")).alias(c) for c in df.columns])


def read_quotes_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read batch quote files under their publisher's headers as the raw quote
    table that cleaning expects.

    Headers are matched by exact name in any order, and other columns are
    dropped. A missing header raises ``ValueError`` naming it.
    """
    df = read_headed_csv(spark, path)
    if missing := [h for h in QUOTE_HEADERS if h not in df.columns]:
        raise ValueError(f"missing headers: {', '.join(missing)}")
    source = {field: header for header, field in QUOTE_HEADERS.items()}
    return df.select(*[df[source[f.name]].cast(f.dataType).alias(f.name) for f in PRICE_QUOTES.fields])
