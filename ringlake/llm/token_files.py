"""Read and write a tokenized corpus as compressed binary shards (`pfor`).

Sorted by file name, the shards in a folder hold the documents in ascending `doc_id` order. Executors read and
write them directly, so the folder must be on a file system that Arrow can open from every node: a shared mount,
HDFS, S3 or GCS. A Parquet manifest, which Spark commits last, lists the valid shards. Writes are idempotent: a
retried task writes the same bytes to the same file names.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    row_ranges,
    split_batches,
)
from ringlake.llm.corpus import texts_by_id
from ringlake.llm.pfor import Shard
from ringlake.llm.tasks import Batches, map_batches, store
from ringlake.llm.tokenizing import TokenizerFile, library_encoder
from ringlake.sources.files import Folder

_MANIFEST = "manifest"
_IDS_PER_BATCH = 2**20
_TEXT_BYTES_PER_BATCH = 2**22


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: TokenizerFile,
    end_id: int = 0,
    shard_ids: int = 2**22,
    percentile: float = 0.9,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and write shards of about `shard_ids` tokens to a new folder.

    Documents are never split across shards. A null or empty text is stored as just `end_id`. See `corpus` for how
    document ids are handled. Returns the manifest, which is empty for an empty corpus: `file`, `first_doc_id`,
    `n_documents`, `n_ids`, `n_bytes` and `start`, the total number of tokens in all preceding files.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.exists(f"{_MANIFEST}/_SUCCESS"):
        raise FileExistsError(f"{path} already holds token files")
    sorted_texts = (
        texts_by_id(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    schema = "task int, file string, first_doc_id long, n_documents long, n_ids long, n_bytes long, start long"
    options = {
        "file": tokenizer,
        "end_id": end_id,
        "shard_ids": shard_ids,
        "percentile": percentile,
    }
    shards = store(
        map_batches(
            sorted_texts,
            _write_shards,
            schema,
            folder=folder.absolute_path(),
            **options,
        )
    )
    task_totals = shards.groupBy("task").agg(F.sum("n_ids").alias("total"))
    task_offsets = task_totals.selectExpr(
        "task", "sum(total) OVER (ORDER BY task) - total AS earlier"
    )
    manifest = (
        shards.join(task_offsets, "task")
        .withColumn("start", F.expr("start + earlier"))
        .drop("task", "earlier")
    )
    manifest.write.parquet(f"{folder.path}/{_MANIFEST}")
    return spark.read.parquet(f"{folder.path}/{_MANIFEST}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset) and `ids` (packed as little-endian uint32)."""
    folder = Folder(spark, path)
    shards = spark.read.parquet(f"{folder.path}/{_MANIFEST}").select("file", "start")
    # Each row represents a whole file, so Spark must not coalesce these partitions even though they look small.
    shards = shards.repartitionByRange(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "start"
    )
    return map_batches(
        shards,
        _read_shards,
        "doc_id long, start long, ids binary",
        folder=folder.absolute_path(),
    )


def _write_shards(
    batches: Batches,
    folder: str,
    file: TokenizerFile,
    end_id: int,
    shard_ids: int,
    percentile: float,
) -> Batches:
    filesystem, root = _open_folder(folder)
    filesystem.create_dir(root)
    partition_id = TaskContext.get().partitionId()
    start = 0
    for shard_index, (doc_ids, lengths, token_ids) in enumerate(
        _shard_contents(batches, file, end_id, shard_ids)
    ):
        name = f"{partition_id:07d}-{shard_index:06d}.pfor"
        data = Shard.compress(doc_ids, lengths, token_ids, percentile).to_bytes()
        temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(data)
        filesystem.move(temp_path, f"{root}/{name}")
        stats = {
            "n_documents": [len(doc_ids)],
            "n_ids": [len(token_ids)],
            "n_bytes": [len(data)],
            "start": [start],
        }
        yield pa.record_batch(
            {
                "task": np.int32([partition_id]),
                "file": [name],
                "first_doc_id": doc_ids[:1],
                **stats,
            }
        )
        start += len(token_ids)


def _shard_contents(
    batches: Batches, file: TokenizerFile, end_id: int, shard_ids: int
) -> Iterator[list[np.ndarray]]:
    """Yield the document ids, document lengths and token ids of each shard."""
    chunks, num_tokens = [], 0
    for batch in split_batches(batches, min(shard_ids, _TEXT_BYTES_PER_BATCH)):
        token_ids, offsets = library_encoder(file).encode_documents(
            batch["text"], end_id
        )
        chunks.append((batch["doc_id"].to_numpy().copy(), np.diff(offsets), token_ids))
        num_tokens += len(token_ids)
        if num_tokens >= shard_ids:
            contents, chunks, num_tokens = (
                [np.concatenate(column) for column in zip(*chunks)],
                [],
                0,
            )
            yield contents
    if chunks:
        yield [np.concatenate(column) for column in zip(*chunks)]


def _read_shards(batches: Batches, folder: str) -> Batches:
    filesystem, root = _open_folder(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with filesystem.open_input_file(f"{root}/{entry['file']}") as stream:
            shard = Shard.parse(stream.read())
        offsets = lengths_to_offsets(shard.documents["length"])
        for row_range in row_ranges(offsets, _IDS_PER_BATCH):
            batch_offsets = offsets[row_range.start : row_range.stop + 1]
            token_ids = binary_array(
                shard.read(batch_offsets[0], batch_offsets[-1]),
                batch_offsets - batch_offsets[0],
            )
            doc_ids = shard.documents["doc_id"][row_range].copy()
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": entry["start"] + batch_offsets[:-1],
                    "ids": token_ids,
                }
            )


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style folder URI to an Arrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
