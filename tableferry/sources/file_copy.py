"""Distributed byte-for-byte file copying on Spark executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tableferry.sources.files import HadoopFiles


def can_copy(spark: SparkSession, *folders: str) -> bool:
    """Return whether PyArrow, which performs the copy, can access all of these existing folders."""
    try:
        resolved_paths = [
            fs.FileSystem.from_uri(arrow_uri(spark, folder)) for folder in folders
        ]
        return all(
            filesystem.get_file_info(path).type == fs.FileType.Directory
            for filesystem, path in resolved_paths
        )
    except (pa.ArrowException, OSError):
        return False


def copy_files(spark: SparkSession, source: str, destination: str) -> None:
    """Copy the data files in ``source`` to a new folder. Spark assigns files to tasks by size."""
    source_uri = arrow_uri(spark, source)
    destination_uri = arrow_uri(spark, destination)

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source_fs, source_path = fs.FileSystem.from_uri(source_uri)
        destination_fs, destination_path = fs.FileSystem.from_uri(destination_uri)
        for batch in batches:
            for file_name in batch.column(0).to_pylist():
                # Each attempt writes to its own hidden temp file, so task retries never expose a partial file.
                temp_path = f"{destination_path}/.{uuid.uuid4().hex}.tmp"
                with (
                    source_fs.open_input_stream(
                        f"{source_path}/{file_name}", compression=None
                    ) as input_stream,
                    destination_fs.open_output_stream(
                        temp_path, compression=None
                    ) as output_stream,
                ):
                    while chunk := input_stream.read_buffer(1 << 23):
                        output_stream.write(chunk)
                destination_fs.move(temp_path, f"{destination_path}/{file_name}")
            yield batch

    HadoopFiles(spark).make_folder(destination)
    files_df = (
        spark.read.format("binaryFile")
        .load(source)
        .select(F.substring_index("path", "/", -1).alias("name"))
    )
    files_df.mapInArrow(copy_partition, files_df.schema).write.format("noop").mode(
        "append"
    ).save()


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Hadoop path to a PyArrow-compatible URI."""
    uri = HadoopFiles(spark).uri_of(path)
    return "s3:" + uri.removeprefix("s3a:") if uri.startswith("s3a:") else uri
