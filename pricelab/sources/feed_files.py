"""Refresh files whose headers drift from delivery to delivery."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.operators.feed import HEADER_RULES, missing_fields, resolve_column_names
from pricelab.sources.io import read_headed_csv

LOG = logging.getLogger(__name__)
FIELDS = [target for target, _ in HEADER_RULES]


def feed_file_layouts(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The CSV files under ``folder`` by their header line.

    One Spark job reads all headers. In a session of its own, every piece of a
    file is a task that ends after its first line, so the work follows the
    number of deliveries and not their size.
    """

    def first_line(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.slice(0, 1)
                return  # which stops the task's reader

    own = spark.newSession()
    own.conf.set("spark.sql.files.openCostInBytes", own.conf.get("spark.sql.files.maxPartitionBytes"))
    own.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    lines = own.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(folder).select(
        "_metadata.file_path", "_metadata.file_block_start", "value")
    first = lines.mapInArrow(first_line, "path string, start long, header string").where("start = 0")
    return {r.header: sorted(r.paths) for r in first.groupBy("header").agg(F.collect_list("path").alias("paths")).collect()}


def load_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the usable files under ``folder``, with standard columns as text.

    Each file's headers are resolved on their own, and files of equal headers are
    read together. A file without a required field gives no rows and is logged
    with the fields it lacks; other missing fields are null. ``landing_month``
    comes from the file's folder, ``landing_month=yyyy-MM``.
    """
    rows = spark.createDataFrame([], ", ".join(f"{c} string" for c in ["landing_month", *FIELDS]))
    for paths in feed_file_layouts(spark, folder).values():
        df = read_headed_csv(spark, paths)
        if missing := missing_fields(df.columns):
            for path in paths:
                LOG.warning("%s gives no rows, it has no column for %s", path, ", ".join(missing))
            continue
        source = dict(resolve_column_names(df.columns))
        month = F.regexp_extract(F.input_file_name(), "landing_month=([0-9]{4}-[0-9]{2})", 1)
        rows = rows.unionByName(df.select(month.alias("landing_month"), *[
            (df[f"`{source[c]}`"] if source[c] else F.lit(None).cast("string")).alias(c) for c in FIELDS]))
    return rows.select("landing_month", "commodity", "price_date", "modal_price", "min_price", "max_price", "state", "market")
