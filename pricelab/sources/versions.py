"""Tables that are replaced as a whole, one folder per version.

A writer fills a new folder and then publishes it: one small file beside the
folders names the current version and is replaced by a rename. Readers look at
that file and one version only, however many there were. A version that was
not written to its end is never published, and one that a reader still uses
stays where it is. Folders other than the current one may be deleted at any time
when nobody reads them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER = "_current"


def new_version(label: str = "") -> str:
    """A folder name that no other version has."""
    return f"{label}-{uuid.uuid4().hex}".lstrip("-")


def _file_context(spark: SparkSession, path: str):
    """Hadoop's file access for ``path``, whose renames can replace a file, and
    its path class."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop.FileContext.getFileContext(hadoop.Path(path).toUri(), conf) if ":" in path.split("/")[0] \
        else hadoop.FileContext.getFileContext(conf), hadoop


def current_version(spark: SparkSession, store: str) -> str | None:
    """The published version of ``store``, if any."""
    files, hadoop = _file_context(spark, store)
    pointer = hadoop.Path(f"{store}/{POINTER}")
    if not files.util().exists(pointer):
        return None
    stream = files.open(pointer)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish(spark: SparkSession, store: str, version: str) -> None:
    """Make ``version`` the current one."""
    jvm = spark.sparkContext._jvm
    files, hadoop = _file_context(spark, store)
    written = hadoop.Path(f"{store}/{POINTER}-{uuid.uuid4().hex}")
    flags = jvm.java.util.EnumSet.of(hadoop.CreateFlag.CREATE)
    options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$CreateOpts"), 1)
    options[0] = getattr(hadoop, "Options$CreateOpts").createParent()
    stream = files.create(written, flags, options)
    stream.write(bytearray(version.encode()))
    stream.close()
    rename = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    rename[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    files.rename(written, hadoop.Path(f"{store}/{POINTER}"), rename)


def files_of(spark: SparkSession, path: str) -> DataFrame:
    """``path``, ``length`` and ``modificationTime`` of the files that hold a table.
    Their content is not read."""
    return spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")


def source_state(spark: SparkSession, path: str) -> tuple[str, int]:
    """A tag that changes with any file of a table, and their total size."""
    one = files_of(spark, path).agg(
        F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))), F.count("*"), F.sum("length")).first()
    return f"{one[0]}-{one[1]}", one[2] or 0
