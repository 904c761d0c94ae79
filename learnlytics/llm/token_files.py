"""Token-id files of a corpus in document order, and their reader.

Documents are range-partitioned by id, and each task writes one plane file
(``planes.py``) with the token ids of its documents, their ids and lengths. The
file name is new for every attempt, and only files that a finished task reports
count, so a lost executor leaves no trace in the result.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.frames import stored
from learnlytics.llm.hashing import blocks
from learnlytics.llm.planes import PlaneReader, PlaneWriter
from learnlytics.llm.tokens import default_tokenizer, encoder_for
from learnlytics.sources.tables import read_table
from learnlytics.sources.workspace import fresh_dir

END_ID = 2
#: Stands for a missing document id in a file.
NO_ID = np.iinfo(np.int64).min
STREAMS = {"ids": "<u4", "doc_id": "<i8", "length": "<i8"}


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text", unit: str = "byte"
) -> DataFrame:
    """Writes the token ids of all texts under ``folder``; one row for each file, in document order.

    The rows hold ``position``, ``path`` and ``n_tokens``. Every document ends
    with ``end_id``. Null texts count as empty; rows without an id come first, and
    rows with the same id follow one another in the order of their texts. An
    empty table gives no files.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total = None, 0
        for batch in batches:
            for part in blocks(batch, "text", 2 << 20):
                if encoder is None:
                    encoder = encoder_for(vocabulary.value)
                    store, root = fs.FileSystem.from_uri(folder)
                    store.create_dir(root)
                    name = f"{uuid.uuid4().hex}.planes"
                    file = store.open_output_stream(f"{root}/{name}", compression=None)
                    writer = PlaneWriter(file, STREAMS, unit)
                ids, offsets = encoder.batch(part["text"])
                lengths = np.diff(offsets) + 1
                writer.append("ids", np.insert(ids, offsets[1:], end_id))
                writer.append("doc_id", part["id"].fill_null(NO_ID).to_numpy())
                writer.append("length", lengths)
                total += int(lengths.sum())
        if encoder is not None:
            writer.close()
            file.close()
            position = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pylist([{"position": position, "path": f"{folder}/{name}", "n_tokens": total}])

    ordered = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )
    return stored(ordered.mapInArrow(write, "position long, path string, n_tokens long"), "token-manifest")


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each document, read back from its file.

    ``start`` counts the ids of all documents before it. ``files`` has one row
    for each file, as ``write_token_files`` returns it; only this list, bounded by
    the number of partitions, passes the driver.
    """
    listed, start = [], 0
    for row in files.orderBy("position").collect():
        listed.append((row["path"], start))
        start += row["n_tokens"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as file:
                    reader = PlaneReader(file)
                    ids, lengths = reader.read("doc_id"), reader.read("length")
                    ends = np.cumsum(lengths)
                    begins, sums, held, at = ends - lengths, [], np.zeros(0, "<u4"), 0
                    for block in reader.blocks("ids"):
                        held = np.concatenate([held, block])
                        done = 0
                        while len(sums) < len(ends) and ends[len(sums)] <= at + len(held):
                            k = len(sums)
                            done = int(ends[k]) - at
                            sums.append(zlib.crc32(held[int(begins[k]) - at : done].tobytes()))
                        held, at = held[done:], at + done
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=ids == NO_ID), pa.array(begins + row["start"]), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    frame = spark.createDataFrame(listed, "path string, start long").repartition(max(1, len(listed)))
    return frame.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Writes the token files of all documents and returns what a reader finds in them."""
    docs = read_table(spark, data_dir, "documents")
    files = write_token_files(docs, fresh_dir(spark, "token-files"), tokenizer or default_tokenizer())
    return read_token_files(spark, files)
