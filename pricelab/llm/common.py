"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from pricelab.operators.forecast import ship_package
from pricelab.sources.workspace import job_dir

# Texts go through NumPy in slices of about this many bytes, so that a task's
# memory follows the longest text and not the batch size.
SLICE_BYTES = 1 << 20
MAX_BROADCAST = 4_000_000


def words_of(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8 bytes: runs without space, tab or line breaks.

    ``bytes.split`` cuts at exactly the ASCII characters 0x20 and 0x09-0x0D.
    """
    return text.encode("utf-8", "surrogatepass").split() if text else []


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator needs, under fixed names, so that no
    other column of ``docs`` can clash with the operator's own."""
    return docs.select(docs[id_col].cast("long").alias("doc_id"),
                       F.coalesce(docs[text_col], F.lit("")).alias("text"))


def per_batch(df: DataFrame, make: Callable[[pa.RecordBatch], pa.RecordBatch],
              schema: str | T.StructType) -> DataFrame:
    """Apply ``make`` to slices of each Arrow batch of ``df``.

    A slice ends once it holds ``SLICE_BYTES``; one longer row is a slice of
    its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            step = max(1, int(n * SLICE_BYTES / max(batch.nbytes, 1)))
            for at in range(0, n, step):
                out = make(batch.slice(at, step))
                if out.num_rows:
                    yield out

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def with_text_column(df: DataFrame, text_col: str, name: str, make: Callable[[list], list],
                     kind: str) -> tuple[DataFrame, str]:
    """``df`` with a column that ``make`` derives from the texts of a slice.

    All other columns pass through unchanged. Returns the DataFrame and the
    column's name, which gets underscores in front while ``df`` has it already.
    """
    while name in df.columns:
        name = f"_{name}"
    at, dtype = df.columns.index(text_col), T._parse_datatype_string(kind)
    arrow = to_arrow_type(dtype)

    def add(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = pa.array(make(batch.column(at).to_pylist()), arrow)
        return pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, name])

    return per_batch(df, add, T.StructType([*df.schema.fields, T.StructField(name, dtype)])), name


def packed(df: DataFrame) -> DataFrame:
    """``df`` with its column ``text`` compressed, for joins that shuffle whole
    texts: about half of what the shuffle's own codec leaves."""
    squeeze = lambda texts: [zstandard.compress(t.encode("utf-8", "surrogatepass"), 3) for t in texts]
    found, name = with_text_column(df, "text", "packed", squeeze, "binary")
    return found.drop("text").withColumnRenamed(name, "text")


def unpacked(column: pa.Array) -> list[str]:
    """The texts of a column made by ``packed``."""
    return [zstandard.decompress(t).decode("utf-8", "surrogatepass") for t in column.to_pylist()]


def small_or_shuffled(keys: DataFrame, most: int = MAX_BROADCAST) -> DataFrame:
    """The stored table ``keys`` as one side of a join. Up to ``most`` rows are sent
    to every executor, so the other side is never shuffled; more rows are joined
    by a shuffle."""
    return F.broadcast(keys) if keys.count() <= most else keys


def with_known(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is in the long column ``key`` of the stored
    table ``keys``, which is joined as in ``small_or_shuffled``."""
    known = small_or_shuffled(keys)
    return df.join(known, df[column] == known["key"], "left_semi")


def staged(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read
    it back: the lineage ends there, and no lost executor can take it along."""
    path = job_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
