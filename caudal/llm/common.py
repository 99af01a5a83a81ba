"""Shared pieces of the text operators: inputs, Arrow batches, written intermediates."""

from __future__ import annotations

import gc
import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from caudal.sources.zones import shared_dir
from caudal.workers import ship_package

#: Texts handed to a Python function at once: whichever bound is met first.
SLICE_ROWS = 2000
SLICE_BYTES = 8 << 20

#: Turns ASCII punctuation into spaces.
_SPACES = bytes.maketrans(bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 127)),
                          b" " * 32)


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents table below ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns every operator works on, named doc_id and text; a null text is empty.

    Other columns are left out at once, so none of them can clash with a result column.
    """
    return docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"),
                       F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece stays below SLICE_ROWS rows and about SLICE_BYTES of text.

    A text longer than the bound is a piece of its own. An empty batch gives nothing.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(text)).to_pylist()
        start, size = 0, 0
        for i, n in enumerate(sizes):
            if i > start and (size + (n or 0) > SLICE_BYTES or i - start >= SLICE_ROWS):
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n or 0
        if start < batch.num_rows:
            yield batch.slice(start)


def map_texts(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
              text: str = "text") -> DataFrame:
    """Apply ``function`` to slices of ``df`` on the executors, cut by the size of column ``text``."""
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "10000":
        # Arrow batches are bounded by rows only; at Spark's default a batch of long texts takes gigabytes.
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(SLICE_ROWS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, text):
            yield function(piece)

    return df.mapInArrow(run, schema)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder below the session's shared folder and read it back.

    Later steps, and retries after a lost executor, read the files instead of
    computing ``df`` again.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/caudal-llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    free_shuffles(spark)
    return spark.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished queries now.

    It does so once Python and the JVM have collected their plans, which may take half
    an hour on a driver with little to do. Files that a live DataFrame may still read stay.
    """
    gc.collect()
    spark.sparkContext._jvm.java.lang.System.gc()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def words(text: str) -> list[bytes]:
    """Lower-case words of a text; ASCII punctuation separates words like white space."""
    return text.lower().encode().translate(_SPACES).split()
