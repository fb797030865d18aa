"""Token counts of whole texts under a sentencepiece BPE model.

Shortcut: before any text is read, each vocabulary string is put to the model
alone, which proves which of them it keeps as one token. A pre-token of a text
that is one of these strings counts as one token without any merging; only the
other pre-tokens are merged, and each distinct one once per worker.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.pieces import PieceTable
from churnwise.llm.words import span_hashes

#: How sentencepiece writes a space inside its vocabulary.
SPACE_MARK = "▁"


def whole_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """Pre-tokens (a space and what follows it) that the model keeps as one token, each proved by encoding it."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    words = [p[1:] for p in pieces if p.startswith(SPACE_MARK) and len(p) > 1 and SPACE_MARK not in p[1:]]
    # A text's first word has the space mark put before it, so the word alone stands for " word".
    return [b" " + w.encode() for w, ids in zip(words, model.encode(words, num_threads=1)) if len(ids) == 1]


def _cuts(data: np.ndarray) -> np.ndarray:
    """A pre-token begins at a space that no other space or space mark comes before."""
    begins = data == 32
    begins[1:] &= (data[:-1] != 32) & (data[:-1] != SPACE_MARK.encode()[-1])
    return begins


class TokenCounter:
    """Counts tokens as the model does for whole texts, without begin or end tokens."""

    def __init__(self, model_path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        #: Whether no merge can join a space to what stands before it, and a space is kept as it is.
        self.splits = (not any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces)
                       and self.model.encode("a  b ", out_type=str)[0] == SPACE_MARK + "a"
                       and self.model.decode(self.model.encode("a  b ")) == "a  b ")
        self.table = PieceTable(_cuts, self._merge)
        self.whole = whole_tokens(self.model)
        self._start()

    def _start(self) -> None:
        """Enter the proved strings in the table, so that they are counted without the model."""
        data = np.frombuffer(b"".join(self.whole), np.uint8)
        ends = np.cumsum([len(w) for w in self.whole])
        starts = ends - [len(w) for w in self.whole]
        keys, first = np.unique(span_hashes(data, starts, ends), return_index=True)
        self.table.keys, self.table.lengths = keys, np.ones(len(keys), np.int64)
        self.table.offsets, self.table.ids = np.zeros(len(keys), np.int64), np.zeros(1, np.uint32)

    def _merge(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of pre-tokens, which all begin with a space; a lone space is one token."""
        ids = self.model.encode([p[1:].decode("utf-8", "replace") for p in pieces], num_threads=1)
        return [[0] if p == b" " else x for p, x in zip(pieces, ids)]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; an empty or null text has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.splits:
            return np.array([len(x) for x in self.model.encode(texts.to_pylist(), num_threads=1)], np.int64)
        marked = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string()))
        return np.where(pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0, self.table.token_counts(marked), 0)


@functools.cache
def _counter(path: str) -> TokenCounter:
    """One counter for all tasks of a worker."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 4096) -> DataFrame:
    """Size of every text: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    A null text counts as empty. Repeated rows and null ids are kept as they are.
    ``model_path`` must be readable on every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_path)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                n = counter.count(part.column(1))
                size = pc.fill_null(pc.binary_length(part.column(1)), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), size, pa.array(n), pa.array(n > limit)],
                                                 ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kept = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return kept.mapInArrow(run, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, "
                                "n_tokens bigint, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents; ``tokenizers`` is the folder of vocabulary files (default: TOKENIZER_DIR)."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path)
