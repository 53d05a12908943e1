"""Sinks that accept records in size-limited batches."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyarrow import csv, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motefield.shipping import runs_on_executors


@runs_on_executors
class BatchId(NamedTuple):
    """Identifies a batch by its ``delivery``, its ``series`` (such as a location) and its 1-based ``number``."""

    delivery: str
    series: str
    number: int

    @property
    def name(self) -> str:
        """A filename-safe identifier. Within a series, names sort by batch number."""
        digest = hashlib.blake2b(
            repr((self.delivery, self.series)).encode(), digest_size=16
        ).hexdigest()
        return f"{digest}-{self.number:012d}"


class BatchSink(Protocol):
    """A sink called on the executors, concurrently by many tasks and again on task retries.

    Call order is not guaranteed, so a sink must order each series by batch number and preserve row order within a batch.
    Writes must be idempotent: writing the same batch ID again overwrites the earlier batch.
    """

    def put(self, batch_id: BatchId, records: pa.RecordBatch) -> None:
        """Write a batch atomically, or raise :class:`OSError`."""


@dataclass
class FolderSink:
    """Writes each batch as one compressed CSV file under a directory URI accessible to all executors.

    Files are hash-sharded across ``levels`` levels of 256 subdirectories; two levels suit hundreds of millions of batches.
    """

    folder: str
    levels: int = 1

    def put(self, batch_id: BatchId, records: pa.RecordBatch) -> None:
        """Write to a hidden temporary file and then rename it, so readers never see a partial batch."""
        (filesystem, root), batch_name = self._location, batch_id.name
        shard_dir = f"{root}/{zlib.crc32(batch_name.encode()).to_bytes(4)[: self.levels].hex('/')}"
        if shard_dir not in self._made:
            filesystem.create_dir(shard_dir)
            self._made.add(shard_dir)
        csv_buffer = pa.BufferOutputStream()
        indexed_records = records.add_column(
            0, "place", pa.array(np.arange(len(records)))
        )
        csv.write_csv(
            indexed_records, csv_buffer, csv.WriteOptions(include_header=False)
        )
        temp_path = f"{shard_dir}/.{batch_name}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(
                pa.Codec("gzip", compression_level=1).compress(csv_buffer.getvalue())
            )
        filesystem.move(temp_path, f"{shard_dir}/{batch_name}.csv.gz")

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read all written records with their ``batch_id``. Sort by ``batch_no`` and ``place`` to order a series."""
        filesystem, root = fs.FileSystem.from_uri(self.folder)
        filesystem.create_dir(root)
        indexed_df = spark.read.schema(f"place INT, {schema.toNullable().toDDL()}").csv(
            self.folder,
            escape='"',
            multiLine=True,
            lineSep="\n",
            nullValue="\0",
            recursiveFileLookup=True,
        )
        batch_name = F.substring_index("_metadata.file_name", ".", 1)
        batch_number = F.substring_index(batch_name, "-", -1).cast("long")
        return indexed_df.select(
            *schema.names,
            batch_name.alias("batch_id"),
            batch_number.alias("batch_no"),
            "place",
        )

    @cached_property
    def _location(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.folder)

    @cached_property
    def _made(self) -> set[str]:
        return set()
