"""Token ids as Arrow files of equal-length sequences, and a reader with random access.

Documents are encoded in ascending id order, each followed by an end id. The ids
run through fixed-size-list batches: every sequence holds ``length`` ids and a
mask; the last one of a file is filled with id 0 and mask 0. Readers map a file
into memory and slice any sequence without copying. An index table says where
each document's ids begin.
"""

from __future__ import annotations

import functools
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnwise.llm.pieces import PieceTable
from churnwise.session import checkpoint_dir, materialize

#: White space of the byte-level split pattern; a token never runs on from text into it.
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_PLAIN = np.array([32 < b < 127 for b in range(256)])
_LETTERS = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_MARKS = _PLAIN & ~np.array([chr(b).isalnum() for b in range(256)])


def _cuts(data: np.ndarray) -> np.ndarray:
    """A piece begins at white space after printable ASCII or a Latin letter, and at ASCII punctuation after a letter.

    After any other character no cut is made, since it may belong with what follows.
    """
    letters = _LETTERS[data]
    letters[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # À to ÿ without × and ÷
    begins = np.zeros(len(data), bool)
    begins[1:] = _SPACES[data[1:]] & (letters | _PLAIN[data])[:-1] | _MARKS[data[1:]] & letters[:-1]
    return begins


class ByteEncoder:
    """Encodes whole texts with a byte-level BPE tokenizer, each distinct piece once."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.table = PieceTable(_cuts, self._encode)

    def _encode(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of pieces; many are encoded as one text with a special token between them, which keeps them apart."""
        texts = [p.decode("utf-8", "replace") for p in pieces]
        if not self.special:
            return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        stop, out = self.tokenizer.token_to_id(self.special[0]), []
        for at in range(0, len(texts), 1000):
            own: list[int] = []
            for i in self.tokenizer.encode((self.special[0]).join(texts[at:at + 1000]), add_special_tokens=False).ids:
                if i == stop:
                    out.append(own)
                    own = []
                else:
                    own.append(i)
            out.append(own)
        return out

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in turn, each with ``end`` after it, and each text's number of ids."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = np.zeros(len(texts), bool)  # texts that hold a special token's string are never cut
        for string in self.special:
            whole |= pc.match_substring(texts, string).to_numpy(zero_copy_only=False)
        ids, counts = self.table.token_ids(pc.if_else(pa.array(whole), "", texts))
        lengths = counts + 1
        own = {int(i): self.tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids
               for i in np.flatnonzero(whole)}
        for i, x in own.items():
            lengths[i] = len(x) + 1
        ends = np.cumsum(lengths)
        out = np.full(int(lengths.sum()), end, np.uint32)
        body = np.ones(len(out), bool)
        body[ends - 1] = False
        for i, x in own.items():
            out[ends[i] - lengths[i]:ends[i] - 1] = x
            body[ends[i] - lengths[i]:ends[i] - 1] = False
        out[body] = ids
        return out, lengths


@functools.cache
def _encoder(path: str) -> ByteEncoder:
    """One encoder for all tasks of a worker."""
    return ByteEncoder(path)


def _schema(length: int, vocabulary: int) -> pa.Schema:
    """Ids take two bytes where the vocabulary allows it; the mask takes a bit for each."""
    kind = pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()
    return pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])


class SequenceWriter:
    """Writes a run of ids as batches of fixed-size sequences in an Arrow file."""

    def __init__(self, sink: pa.NativeFile, length: int, vocabulary: int, rows: int = 256) -> None:
        self.length, self.rows, self.schema = length, rows, _schema(length, vocabulary)
        self.rest = np.zeros(0, np.uint32)
        self.file = pa.ipc.new_file(sink, self.schema)

    def _batch(self, ids: np.ndarray, used: int) -> None:
        columns = (pa.array(ids.astype(self.schema.field("ids").type.value_type.to_pandas_dtype())),
                   pa.array(np.arange(len(ids)) < used))
        self.file.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(c, self.length) for c in columns], schema=self.schema))

    def write(self, ids: np.ndarray) -> None:
        ids, full = np.concatenate([self.rest, ids]), self.rows * self.length
        at = 0
        while len(ids) - at >= full:
            self._batch(ids[at:at + full], full)
            at += full
        self.rest = ids[at:]

    def close(self) -> None:
        if used := len(self.rest):
            self._batch(np.pad(self.rest, (0, -used % self.length)), used)
        self.file.close()


class SequenceFile:
    """Random access to the sequences of one file; local files are mapped, not read."""

    def __init__(self, uri: str) -> None:
        store, path = fs.FileSystem.from_uri(uri)
        source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
        self.file = pa.ipc.open_file(source)
        self.length = self.file.schema.field("ids").type.list_size
        self.rows = self.file.get_batch(0).num_rows if self.file.num_record_batches else 0

    def sequence(self, i: int) -> tuple[pa.Array, pa.Array]:
        """Ids and mask of sequence i, as views of the file."""
        batch, at = self.file.get_batch(i // self.rows), i % self.rows * self.length
        return tuple(batch.column(c).values.slice(at, self.length) for c in (0, 1))

    def tokens(self, start: int, count: int) -> np.ndarray:
        """``count`` ids of the file's run from position ``start``."""
        size, parts = self.rows * self.length, []
        while count:
            ids = self.file.get_batch(start // size).column(0).values.to_numpy()[start % size:start % size + count]
            parts.append(ids)
            start, count = start + len(ids), count - len(ids)
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, np.uint32)])


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, id_col: str = "doc_id",
                      text_col: str = "text", end: int = 2, length: int = 1024) -> DataFrame:
    """Encode every text and write the ids, in ascending id order, to new files in ``folder``.

    Returns the documents' index: ``doc_id``, ``file`` (its URI), ``offset`` (the
    document's first id in its file), ``n_tokens`` (with the end id) and ``start``
    (ids of all documents before it, over all files). Null texts are empty and
    have the end id alone; null ids come first; rows with equal ids stay
    neighbours, ordered by text. Every attempt at a task writes a file of its
    own, and the index names those of the attempts that ended, so a lost
    executor leaves no half-written file in it. ``folder`` is a URI of a store
    that all executors share.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        uri, writer, offset = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.arrow", None, 0
        target, path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            if writer is None and len(batch):
                sink = target.open_output_stream(path)
                writer = SequenceWriter(sink, length, encoder.tokenizer.get_vocab_size())
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                ids, counts = encoder.encode(part.column(1), end)
                writer.write(ids)
                starts = offset + np.cumsum(counts) - counts
                offset += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([uri] * len(part)), pa.array(starts), pa.array(counts), part.column(2)],
                    ["doc_id", "file", "offset", "n_tokens", "part"])
        if writer is not None:
            writer.close()
            sink.close()

    kept = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    shards = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = (kept.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
               .withColumn("part", F.spark_partition_id()))
    index = materialize(ordered.mapInArrow(
        run, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, file string, offset bigint, n_tokens bigint, part int"))
    # One row per file: the ids of all files before it.
    sizes = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.partitionBy(F.lit(0)).orderBy("part")) - F.col("size")).alias("before"))
    return (index.join(F.broadcast(before), "part")
            .select("doc_id", "file", "offset", "n_tokens", (F.col("before") + F.col("offset")).alias("start")))


def read_token_checksums(index: DataFrame) -> DataFrame:
    """Read the indexed documents back from their files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    The checksum is the CRC-32 of the ids as little-endian 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, file = None, None
        for batch in batches:
            sums = []
            for path, offset, count in zip(*(batch.column(c).to_pylist() for c in (1, 2, 3))):
                if path != uri:
                    uri, file = path, SequenceFile(path)
                sums.append(zlib.crc32(file.tokens(offset, count).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(4), batch.column(3), pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    fields = index.select("doc_id", "file", "offset", "n_tokens", "start")
    return fields.mapInArrow(run, f"doc_id {index.schema['doc_id'].dataType.simpleString()}, "
                                  "start bigint, n_tokens bigint, ids_crc32 bigint")


def new_folder(spark: SparkSession, name: str) -> str:
    """URI of a new folder in the shared checkpoint folder."""
    root = checkpoint_dir(spark)
    return f"{root if '://' in root or root.startswith('file:') else 'file://' + os.path.abspath(root)}/{name}-{uuid.uuid4().hex}"


def document_token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents to token files and return what the files hold of each document.

    ``tokenizers`` is the folder of vocabulary files (default: TOKENIZER_DIR).
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, new_folder(spark, "tokens"))
    return read_token_checksums(index)
