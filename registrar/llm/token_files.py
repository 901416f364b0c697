"""Token ids in Arrow files of equal-length sequences, and reading documents back from them.

A folder holds pairs of Arrow IPC files. ``tokens-*.arrow`` has the ids of
many documents in a row, cut into sequences of equal length: batches of two
fixed-size lists, ``ids`` and ``mask`` (false where the last sequence is
padded). ``documents-*.arrow`` says where in that file each document lies.
Sequences are read without a copy from a memory-mapped file.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrar.llm.encoding import encoder
from registrar.llm.storage import filesystem, new_folder, stage

SEQUENCE = 2048
# Sequences of one batch.
BATCH = 512
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


class SequenceWriter:
    """Appends ids to a file and cuts them into sequences."""

    def __init__(self, stream, dtype: str, length: int):
        self.length, self.dtype, self.held, self.count = length, np.dtype(dtype), [], 0
        self.waiting = 0
        kind = pa.from_numpy_dtype(self.dtype)
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.writer = pa.ipc.new_file(stream, self.schema)

    def append(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.waiting += len(ids)
        self.count += len(ids)
        if self.waiting >= BATCH * self.length:
            self._write(last=False)

    def _write(self, last: bool) -> None:
        ids = np.concatenate(self.held) if self.held else np.zeros(0, self.dtype)
        step = BATCH * self.length
        full = len(ids) if last else len(ids) // step * step
        for a in range(0, full, step):
            part = ids[a : min(a + step, full)]
            padded = np.zeros(-(-len(part) // self.length) * self.length, self.dtype)
            padded[: len(part)] = part
            mask = np.arange(len(padded)) < len(part)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (padded, mask)]
            self.writer.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))
        self.held, self.waiting = [ids[full:]], len(ids) - full

    def close(self) -> None:
        self._write(last=True)
        self.writer.close()


class SequenceFile:
    """Random access to the sequences, or to any run of ids, of one file."""

    def __init__(self, uri: str):
        files, path = filesystem(uri)
        local = files.type_name == "local"
        self.reader = pa.ipc.open_file(pa.memory_map(path) if local else files.open_input_file(path))
        self.length = self.reader.schema.field("ids").type.list_size

    def sequence(self, number: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of one sequence."""
        batch = self.reader.get_batch(number // BATCH)
        row = number % BATCH
        return batch.column("ids")[row].values.to_numpy(), batch.column("mask")[row].values

    def tokens(self, start: int, stop: int) -> Iterator[np.ndarray]:
        """The ids from start to stop, in one part for each batch that holds some."""
        step = BATCH * self.length
        for number in range(start // step, -(-stop // step)):
            values = self.reader.get_batch(number).column("ids").values.to_numpy()
            yield values[max(start - number * step, 0) : stop - number * step]


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end: int, length: int
) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    name = f"{part:06d}-{uuid.uuid4().hex}.arrow"
    files, path = filesystem(folder)
    files.create_dir(path, recursive=True)
    encode = encoder(tokenizer)
    writer = index = None
    for batch in batches:
        if len(batch) == 0:
            continue
        if writer is None:
            tokens_out = files.open_output_stream(f"{path}/tokens-{name}")
            index_out = files.open_output_stream(f"{path}/documents-{name}")
            writer = SequenceWriter(tokens_out, encode.dtype, length)
            index = pa.ipc.new_file(index_out, DOCUMENTS)
        starts, sizes = [], []
        for text in batch.column(1):
            ids = encode.encode(text.as_py(), end)
            starts.append(writer.count)
            sizes.append(len(ids))
            writer.append(ids)
        columns = [batch.column(0), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())]
        index.write_batch(pa.RecordBatch.from_arrays(columns, schema=DOCUMENTS))
    if writer is not None:
        for closing in (writer, tokens_out, index, index_out):
            closing.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "n_tokens": [writer.count]})


def write_token_files(
    docs: DataFrame,
    tokenizer: str,
    end: int,
    folder: str | None = None,
    length: int = SEQUENCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode all texts in ascending id order and write them; returns one row per file.

    Every document ends with the id ``end``; a null or empty text is that id
    alone. Rows of one id are ordered by their texts, and rows without an id
    come first. Other columns are ignored. The result, ``folder, name,
    n_tokens, first_token``, names only files of tasks that succeeded.
    ``first_token`` counts the ids in the files before.
    """
    folder = folder or new_folder(docs.sparkSession, "tokens")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions(
        "id", F.xxhash64("text")
    )
    files = stage(
        rows.mapInArrow(
            lambda batches: _write_files(batches, folder, tokenizer, end, length),
            "part long, name string, n_tokens long",
        ),
        "token-files",
    )
    # One small row for each file, not for each document.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select(
        F.lit(folder).alias("folder"),
        "name",
        "n_tokens",
        F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first_token"),
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            tokens = SequenceFile(f"{file['folder']}/tokens-{file['name']}")
            files, path = filesystem(file["folder"])
            with files.open_input_file(f"{path}/documents-{file['name']}") as stream:
                index = pa.ipc.open_file(stream)
                for number in range(index.num_record_batches):
                    part = index.get_batch(number)
                    sums = []
                    for start, size in zip(*(part.column(k).to_pylist() for k in (1, 2)), strict=True):
                        crc = 0
                        for ids in tokens.tokens(start, start + size):
                            crc = zlib.crc32(ids.astype("<u4").tobytes(), crc)
                        sums.append(crc)
                    start = pa.array(part.column(1).to_numpy() + file["first_token"])
                    columns = [part.column(0), start, part.column(2), pa.array(sums, pa.int64())]
                    yield pa.RecordBatch.from_arrays(
                        columns, names=["doc_id", "start", "n_tokens", "ids_crc32"]
                    )


def read_documents(files: DataFrame) -> DataFrame:
    """Where each document lies in the files and a checksum of its ids as read from them.

    One row per document: ``doc_id, start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of little-endian unsigned 32-bit ids).
    """
    spread = files.repartition(files.sparkSession.sparkContext.defaultParallelism * 2, "name")
    return spread.mapInArrow(_read_files, "doc_id long, start long, n_tokens long, ids_crc32 long")
