"""Token ids as flat binary files that training jobs map into memory.

A corpus is a folder of parts in document order.  Part ``n`` has three files without headers:

* ``n.ids``: the token ids of its documents one after the other, unsigned 16-bit integers if the
  vocabulary has at most 65,536 ids, else 32-bit ones, little-endian;
* ``n.offsets``: for each document the position in ``n.ids`` where it ends, as 64-bit integers;
* ``n.docs``: the documents' ids, as 64-bit integers.

The position of a part within the corpus is the sum of the ids in the parts before it.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.session import ship_library, work_dir
from tarmac.sources.tables import read_table

#: Words whose ids a Python worker remembers; it starts anew when there are more.
REMEMBERED_WORDS = 1_000_000


class WordIds(dict):
    """Token ids of words, as bytes, worked out when a word is first asked for.

    Only for tokenizers that drop white space and never join what it separates: a text's ids are then
    its words' ids in a row.  Punctuation after a word's last letter is also a piece of its own there.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def __missing__(self, word: bytes) -> bytes:
        bare = word.rstrip(b".,;:!?")
        if bare != word and bare[-1:].isalpha():
            ids = self[bare] + self[word[len(bare):]]
        else:
            encoded = self.tokenizer.encode(word.decode(), add_special_tokens=False)
            ids = np.array(encoded.ids, self.dtype).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def _word_ids(tokenizer_file: str) -> WordIds:
    return WordIds(tokenizer_file)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def _read(folder: str, name: str, dtype: str) -> np.ndarray:
    """A file as an array: mapped into memory where the folder is mounted, else read from the store."""
    store, path = _open(folder)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", dtype, "r") if os.path.getsize(f"{path}/{name}") else np.empty(0, dtype)
    with store.open_input_file(f"{path}/{name}") as f:
        return np.frombuffer(f.read(), dtype)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def with_token_counts(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add ``length``, the number of token ids of each whole ``text``; a column of this name is replaced.

    No end id is counted.  NULL and blank texts have none.
    """
    ship_library(docs.sparkSession)
    tokenizer_file = tokenizer_file or default_tokenizer()

    def count(texts: pa.Array) -> pa.Array:
        words = _word_ids(tokenizer_file)
        return pa.array([len(words.encode(t.as_py())) // words.dtype.itemsize for t in texts], pa.int64())

    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.withColumn("length", F.arrow_udf(count, "long")(text))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode all texts and write them to ``folder`` in ascending doc_id order.

    ``docs`` has ``doc_id, text``; other columns are ignored.  Every document ends with ``end_id``;
    NULL and blank texts consist of it alone.  Rows that repeat a doc_id stay documents of their
    own, in the order of their texts; a NULL doc_id is stored as -1.  ``folder`` is a path or address that all executors reach.
    Returns the list of parts, in order: ``part, file, width, documents, ids, base``, where ``base``
    is the number of ids in the parts before.  An empty table gives no parts.

    A task that runs again writes files of a new name, so the list never names half-written ones.
    """
    ship_library(docs.sparkSession)
    ordered = (docs.select(F.coalesce("doc_id", F.lit(-1)).cast("long").alias("doc_id"),
                           F.coalesce("text", F.lit("")).cast("binary").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer_file)
        end = np.array([end_id], words.dtype).tobytes()
        part, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        store, path = _open(folder)
        store.create_dir(path, recursive=True)
        doc_ids, ends, at = [], [], 0
        with store.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in batches:
                doc_ids.append(batch.column("doc_id").to_numpy())
                for text in batch.column("text"):
                    ids = words.encode(text.as_py()) + end
                    at += len(ids) // words.dtype.itemsize
                    ends.append(at)
                    out.write(ids)
        if ends:
            for kind, values in (("offsets", ends), ("docs", np.concatenate(doc_ids))):
                with store.open_output_stream(f"{path}/{name}.{kind}") as out:
                    out.write(np.asarray(values, "<i8").tobytes())
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "width": [words.dtype.itemsize],
                                              "documents": [len(ends)], "ids": [at]})

    parts = ordered.mapInArrow(write, "part long, file string, width long, documents long, ids long")
    listed = parts.collect()  # one row per part
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return docs.sparkSession.createDataFrame(listed, parts.schema).withColumn(
        "base", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_token_files(parts: DataFrame, folder: str) -> DataFrame:
    """Every document of the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum covers its ids as
    little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                ids = _read(folder, f"{part['file']}.ids", f"<u{part['width']}")
                ends = _read(folder, f"{part['file']}.offsets", "<i8")
                doc_ids = _read(folder, f"{part['file']}.docs", "<i8")
                starts = np.concatenate([[0], ends[:-1]])
                for at in range(0, len(ends), 10_000):
                    a, b = starts[at:at + 10_000], ends[at:at + 10_000]
                    sums = [zlib.crc32(ids[i:j].astype("<u4").tobytes()) for i, j in zip(a, b)]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": np.array(doc_ids[at:at + 10_000]), "start": a + part["base"], "n_tokens": b - a,
                        "ids_crc32": pa.array(sums, pa.int64())})

    # With a number of partitions given, Spark doesn't merge the short list into one task.
    return parts.repartition(max(1, parts.count()), "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_documents(spark: SparkSession, root: str, tokenizer_file: str | None = None, end_id: int = 1) -> DataFrame:
    """Write all documents as token-id files to the work folder, and list them as read from there."""
    tokenizer_file = tokenizer_file or default_tokenizer()
    folder = f"{work_dir(spark)}/tokens-{uuid.uuid4().hex}"
    return read_token_files(write_token_files(read_table(spark, root, "documents"), folder, tokenizer_file, end_id), folder)
