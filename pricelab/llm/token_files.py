"""Token ids of a corpus in ORC files that can be read in parts.

Documents lie in ascending id order over the files and within each. ORC packs
integers by runs and bit widths, keeps the least and greatest id of every
stripe and row group, and adds Bloom filters on the id, so a reader of a few
documents skips all other row groups, and a reader of everything takes one
stripe per task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelab.llm.common import SLICE_BYTES, id_and_text, per_batch
from pricelab.llm.encoding import encoder, tokenizer_file
from pricelab.operators.forecast import ship_package
from pricelab.sources.tables import read_table
from pricelab.sources.workspace import job_dir

FILE_SCHEMA = "doc_id long, start_in_file long, tokens array<int>"
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(16 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def _encode_rows(tokenizer: str, end_id: int):
    """Encoder of one task's rows, which keeps count of the ids so far."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, before, end = encoder(tokenizer).encode, 0, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            step = max(1, int(batch.num_rows * SLICE_BYTES / max(batch.nbytes, 1)))
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                ids = [x + end for x in encode(part.column(1).to_pylist())]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                  pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(before + ends[:-1]), tokens],
                                                 ["doc_id", "start_in_file", "tokens"])
                before += int(ends[-1])

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the ids under ``path``.

    Null texts count as empty and hold only the end id. Rows with a null id
    come first; repeated ids stay next to each other.
    """
    ship_package(docs.sparkSession)
    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_encode_rows(tokenizer, end_id), FILE_SCHEMA).write.options(**ORC_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (ids of all documents before
    it) and ``tokens``. A filter on ``doc_id`` reaches the stripes' statistics
    and Bloom filters."""
    stored = spark.read.schema(FILE_SCHEMA).orc(path).withColumn("file", F.col("_metadata.file_path"))
    # One row per file, as many as the writing job had tasks.
    files = stored.groupBy(F.col("file").alias("name")).agg(
        F.min("doc_id").alias("first"), F.sum(F.size("tokens")).alias("n"))
    before = Window.orderBy(F.col("first").asc_nulls_first(), "name").rowsBetween(Window.unboundedPreceding, -1)
    based = files.select("name", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return stored.join(F.broadcast(based), F.col("file") == F.col("name")).select(
        "doc_id", (F.col("base") + F.col("start_in_file")).alias("start"), "tokens")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the CRC-32 of the
    ids as little-endian unsigned 32-bit integers."""

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch.column(2)
        ends, flat = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4", copy=False)
        sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"])

    return per_batch(tokens.select("doc_id", "start", "tokens"), make,
                     "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the stored documents' ids in id order, and sum up what the files hold."""
    path = job_dir(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return with_checksums(read_tokens(spark, path))
