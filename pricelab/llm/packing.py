"""Training sequences of one document each, by powers of two.

The token count of a document is written in binary, and the document is cut
into pieces of those lengths, longest first. Pieces of equal length form a
bucket from which batches are drawn, so no sequence crosses a document and
none is padded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.llm.common import id_and_text, per_batch
from pricelab.llm.encoding import encoder, tokenizer_file
from pricelab.sources.tables import read_table

MAX_TOKENS = 4096


def binary_lengths(n: int, longest: int = MAX_TOKENS) -> list[int]:
    """Powers of two that add up to ``n``: as many of the longest as fit, then
    one for each bit of the rest."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                 longest: int = MAX_TOKENS) -> DataFrame:
    """Pieces of every document: ``doc_id``, ``start``, ``length``, ``doc_tokens``,
    ``sequence_id`` and ``ids`` (little-endian unsigned 32-bit integers).

    Every piece is a sequence of its own. Null texts count as empty and hold
    only the end id; repeated rows are cut each by itself.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    end = np.array([end_id], "<u4").tobytes()

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode(batch.column(1).to_pylist())):
            ids, at = ids + end, 0
            for length in binary_lengths(len(ids) // 4, longest):
                rows.append((doc, at, length, len(ids) // 4, ids[4 * at:4 * (at + length)]))
                at += length
        kinds = [pa.int64()] * 4 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          ["doc_id", "start", "length", "doc_tokens", "ids"])

    pieces = per_batch(id_and_text(docs, id_col, text_col), make,
                       "doc_id long, start long, length long, doc_tokens long, ids binary")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write one folder per length, ready to draw batches of equal shape from."""
    pieces.write.option("compression", "zstd").partitionBy("length").parquet(path)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece lies, with the checksum of its ids."""
    pieces = token_pieces(docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         F.lit(0).cast("long").alias("offset"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every stored document into sequences of at most 4,096 tokens."""
    return packed_pieces(read_table(spark, data_dir, "documents"))
