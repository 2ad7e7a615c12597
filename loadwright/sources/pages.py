"""Readers for exported JSON pages: from a table of pages, or straight from files."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.session import fresh_run_dir
from loadwright.sources.tables import read_table

BYTES_PER_TASK = 64 << 20
FILES = "path string, is_folder boolean, byte_size bigint, modified timestamp"


def read_api_pages(spark: SparkSession, root: str) -> DataFrame:
    """The ``api_pages`` table: one row per exported file (page_path, body, landed_at, byte_size)."""
    return read_table(spark, root, "api_pages")


def file_system(url: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URL, and the path on it, for use inside tasks."""
    return fs.FileSystem.from_uri(url) if "://" in url else (fs.LocalFileSystem(), url.removeprefix("file:"))


def list_files(spark: SparkSession, export_root: str) -> DataFrame:
    """Every file at any depth under ``export_root``: ``path`` below the root, ``byte_size``, ``modified``.

    Tasks list the folders of one depth side by side, then those that they found in them. Names that begin with '_'
    or '.' and empty files count like all others, which Spark's own file sources leave out.
    """
    out, root = fresh_run_dir(spark, "file-list"), export_root.rstrip("/")

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = file_system(root)
        for batch in batches:
            for folder in batch["path"].to_pylist():
                found = store.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/")))
                columns = [[f.path[len(base) + 1 :] for f in found], [f.type == fs.FileType.Directory for f in found],
                           [f.size for f in found], [f.mtime for f in found]]
                kinds = [pa.string(), pa.bool_(), pa.int64(), pa.timestamp("us", "UTC")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["path", "is_folder", "byte_size", "modified"])

    folders, depth = spark.createDataFrame([("",)], "path string"), 0
    while not folders.isEmpty():
        folders.mapInArrow(list_folders, FILES).write.parquet(f"{out}/depth={depth}")
        found = spark.read.schema(FILES).parquet(f"{out}/depth={depth}")
        folders = found.where("is_folder").select("path").repartition(spark.sparkContext.defaultParallelism, "path")
        depth += 1
    return spark.read.schema(f"{FILES}, depth int").parquet(out).where("not is_folder").drop("depth", "is_folder")


def scan_json_pages(spark: SparkSession, export_root: str, files: DataFrame | None = None) -> DataFrame:
    """Every file under ``export_root`` as one page; its path below the root is the page's, character for character.

    ``landed_at`` is the file's modification time. A file that isn't UTF-8 has a null body. ``files`` may give the
    files to read, as ``list_files`` returns them.
    """
    root = export_root.rstrip("/")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = file_system(root)
        for batch in batches:
            for i, path in enumerate(batch["path"].to_pylist()):
                with store.open_input_stream(f"{base}/{path}") as file:
                    content = pa.array([file.read()], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, content], names=[*batch.schema.names, "content"])

    files = files if files is not None else list_files(spark, root)
    # Dealt out by path, so that many tasks read the pages of one folder, each about as much as fits in memory.
    size = files.agg(F.sum("byte_size")).first()[0] or 0
    dealt = files.select("path", "byte_size", "modified").repartition(max(size // BYTES_PER_TASK, spark.sparkContext.defaultParallelism), "path")
    found = dealt.mapInArrow(read, "path string, byte_size bigint, modified timestamp, content binary")
    return found.select(
        F.col("path").alias("page_path"), F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
        F.to_timestamp_ntz(F.date_format("modified", "yyyy-MM-dd HH:mm:ss.SSSSSS")).alias("landed_at"), "byte_size",
    )
