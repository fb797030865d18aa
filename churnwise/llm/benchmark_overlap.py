"""Benchmark contamination by greedy string tiling.

A document and a benchmark item that share a run of words (a seed) are compared
by running Karp-Rabin greedy string tiling: the longest common run that overlaps
no earlier one is marked as a tile, again and again, down to the seed length.
The tiles may stand in any order in the document, so reordered passages count.
An item is contaminated when tiles cover enough of its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.words import NOT_ALPHANUMERIC, Words, gram_hashes, hash_words, within_texts
from churnwise.session import materialize


def _words(texts: pa.Array) -> Words:
    """Lower-cased runs of letters and digits."""
    return hash_words(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")), NOT_ALPHANUMERIC)


def tile(item: np.ndarray, text: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Greedy tiles of two word sequences: (start in item, start in text, length), none shorter than ``shortest``."""
    free_item, free_text, tiles = np.ones(len(item), bool), np.ones(len(text), bool), []
    length = max(shortest, min(len(item), len(text), 32))
    while True:
        # Runs of this length whose words are all unmarked, by their hash.
        runs: dict[int, list[int]] = {}
        open_text = np.convolve(free_text, np.ones(length, int), "valid") == length if len(text) >= length else []
        hashes = gram_hashes(text, length)
        own = gram_hashes(item, length)
        for t in np.flatnonzero(open_text & np.isin(hashes, own)) if len(own) and len(hashes) else []:
            runs.setdefault(int(hashes[t]), []).append(int(t))
        matches, longest = [], 0
        for i in range(len(own)):
            if free_item[i:i + length].all():
                for t in runs.get(int(own[i]), ()):
                    k, room = length, min(len(item) - i, len(text) - t)
                    while k < room and item[i + k] == text[t + k] and free_item[i + k] and free_text[t + k]:
                        k += 1
                    matches.append((-k, i, t))
                    longest = max(longest, k)
        if longest > 2 * length:
            length = longest  # begin with the longest runs
            continue
        occluded = False
        for k, i, t in sorted(matches):
            k = -k
            if free_item[i:i + k].all() and free_text[t:t + k].all():
                free_item[i:i + k] = free_text[t:t + k] = False
                tiles.append((i, t, k))
            else:
                occluded = True
        if occluded:
            continue  # what is left of an occluded run may still be as long
        if length <= shortest:
            return tiles
        length = max(shortest, length // 2)


@dataclass
class Seeds:
    """Runs of ``length`` words in ascending order of hash, the items that hold them, and how often."""

    length: int
    hashes: np.ndarray
    owners: np.ndarray
    times: np.ndarray


@dataclass
class BenchmarkIndex:
    """Word hashes of benchmark items and their seeds; an item shorter than a seed is a seed of its own length."""

    words: list[np.ndarray]
    seeds: list[Seeds]

    @classmethod
    def build(cls, texts: list[str | None], seed: int) -> BenchmarkIndex:
        w = _words(pa.array(texts, pa.large_string()))
        lengths = np.minimum(np.diff(w.first), seed)
        of_word, seeds = np.repeat(np.arange(len(texts)), np.diff(w.first)), []
        for length in np.unique(lengths[lengths > 0]).tolist():
            grams = gram_hashes(w.hashes, length)
            owner = of_word[:len(grams)]
            chosen = within_texts(w.first, length) & (lengths[owner] == length)
            pairs, times = np.unique(np.stack([grams[chosen], owner[chosen].astype(np.uint64)], axis=1), axis=0, return_counts=True)
            seeds.append(Seeds(length, pairs[:, 0], pairs[:, 1].astype(np.int64), times))
        return cls([w.hashes[a:b] for a, b in zip(w.first[:-1], w.first[1:])], seeds)

    def search(self, texts: pa.Array, coverage: float) -> list[list[tuple[int, float, int]]]:
        """For each text the items it covers: (item, share of the item's words in tiles, number of tiles)."""
        w, found = _words(texts), [[] for _ in range(len(texts))]
        for seeds in self.seeds:
            grams, inside = gram_hashes(w.hashes, seeds.length), within_texts(w.first, seeds.length)
            low, high = np.searchsorted(seeds.hashes, grams), np.searchsorted(seeds.hashes, grams, side="right")
            hits = np.flatnonzero((high > low) & inside)
            bounds = np.searchsorted(hits, w.first)
            for k in np.flatnonzero(np.diff(bounds)):
                at = hits[bounds[k]:bounds[k + 1]]
                own, rows = np.repeat(at, high[at] - low[at]), np.concatenate([np.arange(low[i], high[i]) for i in at])
                for item in self._within_reach(seeds, np.unique(rows), coverage):
                    text = _shared(w.hashes, own[seeds.owners[rows] == item], seeds.length)
                    tiles = tile(self.words[item], text, seeds.length)
                    share = sum(t[2] for t in tiles) / len(self.words[item])
                    if share >= coverage:
                        found[k].append((int(item), share, len(tiles)))
        return found

    def _within_reach(self, seeds: Seeds, rows: np.ndarray, coverage: float) -> list[int]:
        """Items that could be covered: tiles hold no word outside the seeds found, so a common phrase alone is not enough."""
        items, of_row = np.unique(seeds.owners[rows], return_inverse=True)
        most = np.bincount(of_row, seeds.times[rows]) * seeds.length
        return [i for i, n in zip(items.tolist(), most) if n >= coverage * len(self.words[i])]


def _shared(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The words that seeds cover; a gap becomes one word that matches nothing."""
    covered = np.unique((starts[:, None] + np.arange(length)).ravel())
    gaps = np.flatnonzero(np.diff(covered) > 1) + 1
    return np.insert(words[covered], gaps, np.uint64(0))


def _searcher(shared: Broadcast, kind: str, coverage: float):
    """Spark function from texts to the items of one block that they cover."""
    @F.pandas_udf(f"struct<found:array<struct<item_id:{kind},coverage:double,tiles:int>>>")
    def search(texts: pd.Series) -> pd.DataFrame:
        index, ids = shared.value
        found = []
        for at in range(0, len(texts), 500):
            part = pa.array(texts.iloc[at:at + 500], pa.large_string(), from_pandas=True)
            found += [[{"item_id": ids[i], "coverage": c, "tiles": n} for i, c, n in x]
                      for x in index.search(part, coverage)]
        return pd.DataFrame({"found": found})

    return search


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", coverage: float = 0.5, seed: int = 5, block_bytes: int = 32 << 20) -> DataFrame:
    """Every document with the benchmark items that it covers.

    Returns ``doc`` (the input row as a struct, so no name can clash) and ``found``,
    an array of ``item_id``, ``coverage`` and ``tiles``. Words are compared in lower
    case without punctuation. Null and empty texts cover nothing; items with fewer
    than ``seed`` words are found where they stand whole, items without words never;
    repeated items are reported each; an empty table gives no rows. A benchmark of
    more than ``block_bytes`` is searched in blocks, one job after another, so that
    the driver and the tasks hold one block at a time.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
    kind = items.schema["item_id"].dataType.simpleString()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    out = docs.select(F.struct("*").alias("doc"), F.array().cast(f"array<struct<item_id:{kind},coverage:double,tiles:int>>").alias("found"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = benchmark.sparkSession.sparkContext.broadcast(
            (BenchmarkIndex.build([r["text"] for r in rows], seed), [r["item_id"] for r in rows]))
        found = _searcher(shared, kind, coverage)(F.col("doc")[text_col].cast("string"))["found"]
        if block:
            out = materialize(out)  # or one job would hold the blocks before as well
        out = out.select("doc", F.concat("found", found).alias("found") if block else found.alias("found"))
    return out


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold half of a benchmark item's words or more, in runs of five words at least; a row for each item."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = benchmark_overlaps(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc.doc_id", F.explode("found").alias("f")).select("doc_id", "f.*")
