"""Collections of JSON documents: replaced as a whole, and looked up by key without reading all of them.

A collection is written through Spark's data source interface, so any target that has a writer of its own can take
the place of :class:`DocumentFiles`.  Tasks write files of a new name; the commit then lists them in a manifest, which
readers go by.  If a task fails, the manifest stays as it was, and so does the collection.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

MANIFEST = "manifest.json"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), os.path.abspath(folder))


@dataclass
class WrittenFile(WriterCommitMessage):
    """One task's file and the number of documents in it."""

    name: str
    documents: int


class DocumentWriter(DataSourceWriter):
    """Writes the column ``document`` as lines of one file for each task."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator) -> WrittenFile:
        store, path = _store(self.folder)
        store.create_dir(path, recursive=True)
        name, count = f"{uuid.uuid4().hex}.jsonl", 0
        with store.open_output_stream(f"{path}/{name}") as out:
            for row in iterator:
                out.write(row["document"].encode() + b"\n")
                count += 1
        return WrittenFile(name, count)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        store, path = _store(self.folder)
        files = {m.name: m.documents for m in messages if m and m.documents}
        # A rename puts the new list in the place of the old one in a single step.
        store.create_dir(path, recursive=True)
        new = f"{path}/{uuid.uuid4().hex}.manifest"
        with store.open_output_stream(new) as out:
            out.write(json.dumps({"version": uuid.uuid4().hex, "files": files}).encode())
        store.move(new, f"{path}/{MANIFEST}")

    def abort(self, messages: list[WrittenFile | None]) -> None:
        """Remove what this write has left; the collection is as before."""
        store, path = _store(self.folder)
        for message in messages:
            if message:
                store.delete_file(f"{path}/{message.name}")


class DocumentFiles(DataSource):
    """``df.write.format("document_files").mode("overwrite").save(folder)`` replaces a collection."""

    @classmethod
    def name(cls) -> str:
        return "document_files"

    def writer(self, schema: StructType, overwrite: bool) -> DocumentWriter:
        if not overwrite:
            raise ValueError("a collection can only be replaced as a whole: use mode overwrite")
        return DocumentWriter(self.options["path"])


def _manifest(folder: str) -> tuple[str, dict[str, int]]:
    """The collection's version, and the paths of its files with the number of documents in each."""
    store, path = _store(folder)
    with store.open_input_stream(f"{path}/{MANIFEST}") as f:
        found = json.loads(f.read())
    return found["version"], {f"{folder.rstrip('/')}/{name}": n for name, n in found["files"].items()}


def _read(spark: SparkSession, files: list[str]) -> DataFrame:
    if not files:
        return spark.createDataFrame([], "document string")
    return spark.read.text(files).withColumnRenamed("value", "document")


def count_documents(folder: str) -> int:
    """Number of documents in a collection, from its manifest."""
    return sum(_manifest(folder)[1].values())


def read_collection(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a collection, as the column ``document``."""
    return _read(spark, list(_manifest(folder)[1]))


def index_collection(spark: SparkSession, folder: str, fields: list[str]) -> None:
    """Store which files hold which values of each field, in the order of the values.

    An index belongs to one version of the collection; the next version needs its own.
    """
    version, files = _manifest(folder)
    if files and fields:
        pairs = [F.struct(F.lit(f).alias("field"), F.get_json_object("document", f"$.{f}").alias("key")) for f in fields]
        entries = _read(spark, list(files)).select(F.col("_metadata.file_path").alias("file"), F.inline(F.array(*pairs)))
        entries.where("key is not null").distinct().repartitionByRange("field", "key").sortWithinPartitions("field", "key") \
            .write.parquet(f"{folder}/index-{version}")


def files_with(spark: SparkSession, folder: str, field: str, key: str) -> list[str]:
    """The files that hold documents whose ``field`` is ``key``; all files if the field has no index."""
    version, files = _manifest(folder)
    try:
        index = spark.read.parquet(f"{folder}/index-{version}").where(F.col("field") == field)
    except AnalysisException:
        return list(files)
    return [r["file"] for r in index.where(F.col("key") == key).select("file").collect()] if index.head(1) else list(files)


def look_up(spark: SparkSession, folder: str, field: str, key: str) -> DataFrame:
    """The documents whose ``field`` is ``key``, from the files that hold such documents."""
    return _read(spark, files_with(spark, folder, field, key)).where(F.get_json_object("document", f"$.{field}") == key)
