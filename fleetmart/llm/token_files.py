"""Token files: equal-length id sequences and masks in the Arrow file format.

A data set is a folder of shards in ascending document order. Each shard is one
Arrow IPC file whose record batches hold the same number of rows, so sequence k
lies in batch ``k // BATCH_SEQUENCES`` and a memory map gives it without a copy.

Columns of a row (one sequence):
  tokens    fixed-size list of unsigned ids (16 bits where the vocabulary fits)
  mask      fixed-size list of booleans, false on the padding of a shard's end
  doc_ids   the documents whose last id lies in this sequence
  doc_ends  the positions after those last ids
"""

from __future__ import annotations

import os
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetmart.llm.batches import keyed_text, slices
from fleetmart.llm.byte_pairs import byte_letters, default_vocabulary
from fleetmart.llm.unit_table import UnitTable

#: Sequences in every record batch but a shard's last.
BATCH_SEQUENCES = 256
#: Characters that one call of the tokenizers library gets at once.
ENCODE_CHARS = 200_000


@lru_cache(maxsize=1)
def _library_table(vocabulary: str) -> tuple[UnitTable, int]:
    """The table that the tokenizers library fills, and the size of the vocabulary."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    letters = byte_letters()
    widths = np.zeros(tokenizer.get_vocab_size(with_added_tokens=True), np.int64)
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    for token, i in tokenizer.get_vocab(with_added_tokens=True).items():
        widths[i] = len(token.encode()) if token in special else sum(c in letters for c in token)

    def encode(units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode units joined to long texts; byte widths tell where each one's ids end.

        A text's first unit, which has no space before it, starts a text of its own.
        """
        texts, at = [], 0
        order = sorted(range(len(units)), key=lambda i: units[i][:1] == " ")
        while at < len(order):
            part, chars = [], 0
            while at < len(order) and chars < ENCODE_CHARS and (not part or units[order[at]][:1] == " "):
                part.append(units[order[at]])
                chars += len(part[-1])
                at += 1
            texts.append(part)
        counts = []
        found = []
        for start in range(0, len(texts), 512):
            group = texts[start:start + 512]
            for part, code in zip(group, tokenizer.encode_batch_fast(["".join(p) for p in group], add_special_tokens=False)):
                ids = np.array(code.ids, np.int64)
                ends = np.searchsorted(np.cumsum(widths[ids]), np.cumsum([len(u.encode()) for u in part]), side="right")
                found.append(ids)
                counts.append(np.diff(ends, prepend=0))
        flat, each = np.concatenate(found), np.concatenate(counts)
        back = np.argsort(np.array(order), kind="stable")
        starts = (np.cumsum(each) - each)[back]
        each = each[back]
        total = np.cumsum(each)
        return flat[np.repeat(starts - total + each, each) + np.arange(total[-1])], each

    return UnitTable(encode), len(widths)


class ShardWriter:
    """Packs documents end to end into equal-length sequences of one Arrow file."""

    def __init__(self, sink, length: int, width: int, id_type: pa.DataType):
        self.length = length
        self.token = np.dtype(f"u{width}")
        self.schema = pa.schema([
            ("tokens", pa.list_(pa.field("item", pa.from_numpy_dtype(self.token)), length)),
            ("mask", pa.list_(pa.field("item", pa.bool_()), length)),
            ("doc_ids", pa.list_(id_type)), ("doc_ends", pa.list_(pa.int32()))])
        self.out = pa.ipc.new_file(sink, self.schema)
        self.tokens: list[np.ndarray] = []
        self.held = 0
        self.docs: list = []
        self.ends: list[int] = []
        self.total = self.documents = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.tokens.append(ids.astype(self.token))
        self.held += len(ids)
        self.total += len(ids)
        self.documents += 1
        self.docs.append(doc_id)
        self.ends.append(self.held)
        if self.held >= BATCH_SEQUENCES * self.length:
            self._write(self.held // (BATCH_SEQUENCES * self.length) * BATCH_SEQUENCES)

    def _write(self, rows: int) -> None:
        size = rows * self.length
        flat = np.concatenate(self.tokens) if self.tokens else np.zeros(0, self.token)
        rest, flat = flat[size:], flat[:size]
        padded = np.zeros(size, self.token)
        padded[:len(flat)] = flat
        ends = np.array(self.ends, np.int64)
        n = int(np.searchsorted(ends, size, side="right"))
        row = (ends[:n] - 1) // self.length
        cuts = pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32())
        arrays = [
            pa.FixedSizeListArray.from_arrays(pa.array(padded), type=self.schema.field("tokens").type),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(size) < len(flat)), type=self.schema.field("mask").type),
            pa.ListArray.from_arrays(cuts, pa.array(self.docs[:n], self.schema.field("doc_ids").type.value_type)),
            pa.ListArray.from_arrays(cuts, pa.array(ends[:n] - row * self.length, pa.int32()))]
        table = pa.RecordBatch.from_arrays(arrays, schema=self.schema)
        for start in range(0, rows, BATCH_SEQUENCES):
            self.out.write_batch(table.slice(start, BATCH_SEQUENCES))
        self.tokens, self.held = [rest], len(rest)
        self.docs, self.ends = self.docs[n:], (ends[n:] - size).tolist()

    def close(self) -> None:
        if self.held:
            self._write(-(-self.held // self.length))
        self.out.close()


def open_shard(path: str) -> pa.ipc.RecordBatchFileReader:
    """Open a shard by path or URI; local files are mapped into memory, not read."""
    files, inner = _file_system(path)
    local = isinstance(files, pafs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(inner) if local else files.open_input_file(inner))


def sequence(shard: pa.ipc.RecordBatchFileReader, k: int) -> tuple[np.ndarray, pa.Array]:
    """Ids and mask of sequence ``k``; the ids are a view into the file."""
    batch, row = shard.get_batch(k // BATCH_SEQUENCES), k % BATCH_SEQUENCES
    tokens, length = batch.column("tokens"), batch.schema.field("tokens").type.list_size
    return (tokens.flatten().to_numpy()[row * length:(row + 1) * length],
            batch.column("mask").flatten().slice(row * length, length))


def shard_documents(shard: pa.ipc.RecordBatchFileReader) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Per record batch: the documents that end in it, the ids so far unclaimed, and their ends there."""
    rest = np.zeros(0, np.uint16)
    for i in range(shard.num_record_batches):
        batch = shard.get_batch(i)
        length = batch.schema.field("tokens").type.list_size
        ids = batch.column("tokens").flatten().to_numpy()
        ends = batch.column("doc_ends")
        row = np.repeat(np.arange(batch.num_rows), ends.value_lengths().to_numpy())
        stops = ends.flatten().to_numpy() + row * length + len(rest)
        ids = np.concatenate([rest, ids]) if len(rest) else ids
        yield batch.column("doc_ids").flatten(), ids, stops
        rest = ids[stops[-1] if len(stops) else 0:]


def _file_system(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pafs.LocalFileSystem(), path)


def write_token_files(docs: DataFrame, folder: str, vocabulary_path: str | None = None, end_id: int = 2,
                      length: int = 2048, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Encode every whole text, append ``end_id``, and write shards in ascending key order.

    ``folder`` is a path or URI that every executor reaches. Returns the stored
    list of shards: shard number, path, documents, tokens. Only files on that
    list belong to the data set, so a task that runs again leaves no doubt. A
    null or empty text is its end id alone; null keys come first, and rows with
    equal keys stay beside each other in any order.
    """
    with open(vocabulary_path or default_vocabulary(), encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())  # a fixed file of a few MB
    rows = keyed_text(docs, id_col, text_col)

    def run(batches):
        table, size = _library_table(vocabulary.value)
        width = 2 if max(end_id + 1, size) <= 1 << 16 else 4
        number = TaskContext.get().partitionId()
        path = posixpath.join(folder, f"shard-{number:06d}-{uuid.uuid4().hex[:12]}.arrow")
        files, inner = _file_system(path)
        writer = None
        for part in slices(batches):
            if writer is None:
                files.create_dir(posixpath.dirname(inner), recursive=True)
                sink = files.open_output_stream(inner)
                writer = ShardWriter(sink, length, width, part.column(0).type)
            ids, ends = table.texts(part.column(1).to_pylist())
            for key, own in zip(part.column(0).to_pylist(), np.split(ids, ends[:-1])):
                writer.add(key, np.append(own, end_id))
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"shard": [number], "path": [path], "documents": [writer.documents], "tokens": [writer.total]})

    listing = posixpath.join(folder, "shards")
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
         .mapInArrow(run, "shard long, path string, documents long, tokens long").write.parquet(listing))
    return docs.sparkSession.read.parquet(listing)


def read_token_files(spark: SparkSession, folder: str, id_type: str = "long") -> DataFrame:
    """Read every shard back, one row per document in the files.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the
    end id) and ids_crc32 (unsigned, of the ids as little-endian unsigned 32-bit
    integers). An empty data set gives no rows.
    """
    shards = spark.read.parquet(posixpath.join(folder, "shards"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = shards.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def run(batches):
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for keys, ids, ends in shard_documents(open_shard(path)):
                    if len(ends):
                        starts = np.append(0, ends[:-1])
                        wide = ids[:ends[-1]].astype("<u4")
                        yield pa.RecordBatch.from_arrays(
                            [keys, pa.array(starts + start), pa.array(ends - starts),
                             pa.array([zlib.crc32(wide[a:b]) for a, b in zip(starts, ends)], pa.int64())],
                            ["doc_id", "start", "n_tokens", "ids_crc32"])
                        start += int(ends[-1])

    return (placed.repartition(max(1, shards.count()))
            .mapInArrow(run, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long"))
