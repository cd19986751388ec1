"""Store a corpus as a single stream of token ids in bit-packed files, written and read on the executors.

The directory also contains a ``manifest`` Parquet table that maps each ``file`` to its ``start`` offset in the
stream. The manifest is committed last, and files not listed in it are ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from veilflow.llm.bit_packing import TokenReader, TokenWriter
from veilflow.llm.corpus import DOCUMENT_KEY, with_document_key
from veilflow.llm.tokenizing import SharedTokenizer
from veilflow.storage import files

_MANIFEST_SCHEMA = "file string, n_docs long, n_tokens long, start long"
_IDS_PER_BATCH = 1 << 21


def write_token_files(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    token_dir: str,
    ids_per_file: int = 1 << 28,
) -> DataFrame:
    """Tokenize ``text``, write the token ids in ascending ``doc_id`` order and return the manifest.

    Each task writes one range partition and rolls over to a new file after about ``ids_per_file`` tokens. File writes
    are atomic and idempotent: a retried task produces the same names and content. ``token_dir`` must be on a
    filesystem accessible to both Spark and pyarrow. The write fails if it already contains a manifest.

    Every row is written, including duplicates. Null or empty text is encoded as just the end id. Null ``doc_id``
    values sort first, and ties are broken by text hash. Empty input produces no token files. Other columns are ignored.
    """
    spark = docs.sparkSession
    uri = files.to_arrow_uri(spark, token_dir)
    bit_width = max(1, tokenizer.largest_id.bit_length())

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        fs.create_dir(root)
        encoded_batches = tokenizer.encode(batches)
        for file_idx, first_batch in enumerate(encoded_batches):
            filename = (
                f"tokens-{TaskContext.get().partitionId():07d}-{file_idx:05d}.bin"
            )
            temp_path = f"{root}/.{filename}.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                writer = TokenWriter(stream, bit_width)
                for batch in chain([first_batch], encoded_batches):
                    writer.add(*batch)
                    if writer.n_tokens >= ids_per_file:
                        break
                writer.finish()
            fs.move(temp_path, f"{root}/{filename}")
            yield pa.record_batch(
                {
                    "file": [filename],
                    "n_docs": [writer.n_docs],
                    "n_tokens": [writer.n_tokens],
                }
            )

    # Use the input partition id as a tiebreaker so that even duplicate rows are spread across tasks.
    ordered = (
        with_document_key(docs)
        .select(*DOCUMENT_KEY, "text", spark_partition_id().alias("origin"))
        .repartitionByRange(*DOCUMENT_KEY, "origin")
        .sortWithinPartitions(*DOCUMENT_KEY)
    )
    file_stats = ordered.select("doc_id", "text").mapInArrow(
        write_partition, "file string, n_docs long, n_tokens long"
    )
    start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    file_stats.withColumn("start", start).write.parquet(f"{token_dir}/manifest")
    return read_manifest(spark, token_dir)


def read_manifest(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{token_dir}/manifest")


def read_token_files(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 values.
    """
    uri = files.to_arrow_uri(spark, token_dir)

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as stream:
                reader = TokenReader(stream)
                _, batch_starts = np.unique(
                    reader.bounds[:-1] // _IDS_PER_BATCH, return_index=True
                )
                for start, stop in pairwise([*batch_starts, len(reader.doc_ids)]):
                    offsets = reader.bounds[start : stop + 1]
                    byte_offsets = (4 * (offsets - offsets[0])).astype(np.int32)
                    buffers = [
                        None,
                        pa.py_buffer(byte_offsets),
                        pa.py_buffer(reader.ids(offsets[0], offsets[-1])),
                    ]
                    yield pa.record_batch(
                        {
                            "doc_id": reader.doc_ids[start:stop],
                            "start": entry["start"] + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": pa.Array.from_buffers(
                                pa.binary(), stop - start, buffers
                            ),
                        }
                    )

    manifest = read_manifest(spark, token_dir)
    repartitioned = manifest.repartition(max(1, manifest.count()))
    return repartitioned.mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )
