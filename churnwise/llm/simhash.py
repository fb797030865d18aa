"""Near-duplicate groups by SimHash, found with a generalised pigeonhole search.

A document's fingerprint has bit i set when more than half of the 64-bit hashes
of its word shingles have it set. Documents link when their fingerprints differ
in at most ``distance`` bits.

Search: the 64 bits are dealt to parts so that correlated bits share a part.
If two fingerprints differ in at most ``d`` bits, then for any thresholds
``t_i >= -1`` with ``sum(t_i + 1) = d + 1`` some part i differs in at most
``t_i`` bits. Each fingerprint picks its own thresholds by dynamic programming
over estimated numbers of candidates, so it avoids the parts where many others
look like it; it probes those parts' values, and every candidate is verified.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.components import components
from churnwise.session import materialize

BITS = 64
_CHUNK = 11  # bits per histogram: 2,048 counts
_KEY_BITS = 58  # a probe key holds the part's number above this many bits of value


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text's lower-cased (A-Z) word shingles, as an unsigned integer; no words: 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    runs = zip(*(words[k:] for k in range(shingle)))
    hashes = [digest(b" ".join(run), seed) for run in runs] or [digest(b" ".join(words), seed)]
    count = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at:at + (1 << 16)], "<u8").view(np.uint8).reshape(-1, 8)
        count += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint's 64 bits as a long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    kept = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return kept.mapInArrow(run, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, fp bigint")


def _correlations(fps: DataFrame) -> np.ndarray:
    """Correlation of each pair of bits over all fingerprints; tasks send 64 x 64 counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(np.ascontiguousarray(batch.column(0).to_numpy()).view(np.uint8).reshape(-1, 8),
                                 axis=1, bitorder="little").astype(np.float32) * 2 - 1
            total += bits.T @ bits
        cells = np.arange(BITS * BITS, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel().astype(np.int64))], ["cell", "n"])

    rows = fps.select("fp").mapInArrow(run, "cell int, n bigint").groupBy("cell").sum("n").collect()
    out = np.zeros(BITS * BITS)
    for cell, n in rows:
        out[cell] = n
    return np.abs(out.reshape(BITS, BITS)) / max(1.0, out[0])


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits to parts of nearly equal width, correlated bits together."""
    left, groups = set(range(BITS)), []
    for k in range(parts):
        width = BITS // parts + (k < BITS % parts)
        a, b = max(itertools.combinations(sorted(left), 2), key=lambda p: correlation[p])
        group = [a, b]
        while len(group) < width:
            rest = sorted(left - set(group))
            group.append(max(rest, key=lambda i: correlation[i, group].sum()))
        groups.append(group)
        left -= set(group)
    return groups


def _gather(fps: np.ndarray, bits: list[int]) -> np.ndarray:
    """The named bits of each fingerprint as one number."""
    out = np.zeros(len(fps), np.uint64)
    for place, bit in enumerate(bits):
        out |= ((fps >> np.uint64(bit)) & np.uint64(1)) << np.uint64(place)
    return out


def _histograms(fps: DataFrame, groups: list[list[int]], distance: int) -> list[list[np.ndarray]]:
    """For each chunk of a part: how many fingerprints lie at 0..distance bits from each of its values.

    A chunk has at most 2,048 values, whatever the number of fingerprints.
    """
    chunks = [(k, bits[at:at + _CHUNK]) for k, bits in enumerate(groups) for at in range(0, len(bits), _CHUNK)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(chunks), 1 << _CHUNK), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for c, (_, bits) in enumerate(chunks):
                total[c] += np.bincount(_gather(values, bits).astype(np.int64), minlength=1 << _CHUNK)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(total.ravel()[cells])], ["cell", "n"])

    count = np.zeros(len(chunks) << _CHUNK)
    for cell, n in fps.select("fp").mapInArrow(run, "cell int, n bigint").groupBy("cell").sum("n").collect():
        count[cell] = n
    out: list[list[np.ndarray]] = [[] for _ in groups]
    for (k, bits), counts in zip(chunks, count.reshape(len(chunks), -1)):
        size = 1 << len(bits)
        values = np.arange(size, dtype=np.uint32)
        apart = np.bitwise_count(values[:, None] ^ values[None, :])
        out[k].append(np.stack([(apart == d) @ counts[:size] for d in range(distance + 1)], axis=1))
    return out


def allocate(costs: np.ndarray, distance: int) -> np.ndarray:
    """Thresholds with the least total cost for each fingerprint.

    ``costs[x, i, t + 1]`` is the cost of threshold t in part i (t = -1 skips
    the part); the thresholds plus one sum to ``distance + 1``.
    """
    n, parts, options = costs.shape
    best = np.full((n, distance + 2), np.inf)
    best[:, 0] = 0
    picks = np.zeros((parts, n, distance + 2), np.int8)
    for i in range(parts):
        new = np.full_like(best, np.inf)
        for spent in range(distance + 2):
            for own in range(min(spent, options - 1) + 1):
                total = best[:, spent - own] + costs[:, i, own]
                better = total < new[:, spent]
                new[better, spent] = total[better]
                picks[i, better, spent] = own
        best = new
    out = np.zeros((n, parts), np.int8)
    spent, rows = np.full(n, distance + 1), np.arange(n)
    for i in reversed(range(parts)):
        out[:, i] = picks[i, rows, spent] - 1
        spent -= out[:, i] + 1
    return out


def _masks(width: int, radius: int) -> np.ndarray:
    return np.array([sum(1 << b for b in bits) for r in range(radius + 1)
                     for bits in itertools.combinations(range(width), r)], np.uint64)


def near_fingerprints(fps: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a < b`` of the distinct values of ``fp`` that differ in at most ``distance`` bits."""
    n = fps.count()
    # Parts so wide that few unrelated fingerprints share a value.
    parts = int(np.clip(BITS // math.log2(max(n, 4)), min(2, distance + 1), max(2, distance))) if distance else 1
    groups = group_bits(_correlations(fps), parts)
    near = _histograms(fps, groups, distance)
    widths = [len(g) for g in groups]

    def estimate(values: np.ndarray) -> np.ndarray:
        """Candidates and probes that each threshold costs in each part."""
        costs = np.zeros((len(values), parts, distance + 2))
        for i, bits in enumerate(groups):
            share = np.zeros((len(values), distance + 1))
            share[:, 0] = 1
            for c, table in enumerate(near[i]):
                own = table[_gather(values, bits[c * _CHUNK:(c + 1) * _CHUNK]).astype(np.int64)] / max(n, 1)
                share = np.stack([sum(share[:, d - e] * own[:, e] for e in range(d + 1))
                                  for d in range(distance + 1)], axis=1)
            probes = np.cumsum([math.comb(widths[i], t) for t in range(distance + 1)])
            costs[:, i, 1:] = np.cumsum(share, axis=1) * n + probes
        return costs

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_values = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(all_values), 1 << 12):
                values = all_values[at:at + (1 << 12)]
                thresholds = allocate(estimate(values), distance)
                for i, bits in enumerate(groups):
                    for t in range(distance + 1):
                        chosen = values[thresholds[:, i] == t]
                        if len(chosen):
                            masks = _masks(widths[i], t)
                            keys = (_gather(chosen, bits)[:, None] ^ masks[None, :]).ravel() | np.uint64(i << _KEY_BITS)
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(keys.view(np.int64)), pa.array(np.repeat(chosen, len(masks)).view(np.int64))],
                                ["key", "a"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for i, bits in enumerate(groups):
                keys = _gather(values, bits) | np.uint64(i << _KEY_BITS)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column(0)], ["key", "b"])

    probes = fps.select("fp").mapInArrow(probe, "key bigint, a bigint")
    values = fps.select("fp").mapInArrow(index, "key bigint, b bigint")
    # Every fingerprint probes, so each pair is met from its smaller side too.
    found = probes.join(values.hint("merge"), (probes["key"] == values["key"]) & (F.col("a") < F.col("b"))
                        & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
    return found.select("a", "b").distinct()


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle: int = 3, distance: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every row.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``: the smallest ``doc_id`` reachable over links, the
    document itself included. Null and wordless texts have fingerprint zero
    and link like any other; a text with fewer words than a shingle is one
    shingle. Equal fingerprints are searched once, so copies are never
    compared with each other. A row with a null ``doc_id`` keeps its group's
    smallest non-null id.
    """
    marked = materialize(fingerprints(docs, id_col, text_col, shingle))
    distinct = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("least")))
    links = components(near_fingerprints(distinct, distance))
    # One row per linked fingerprint: its group, then the group's smallest document.
    grouped = distinct.join(links, distinct["fp"] == links["node"], "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("group"))
    named = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    by_fp = materialize(grouped.select("fp", "group").join(named, "group").select("fp", "component_id"))
    return marked.join(by_fp, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 3 differing bits."""
    return simhash_groups(spark.read.parquet(f"{folder}/documents.parquet"))
