"""Remove long byte strings that occur more than once in a corpus, by sorting suffixes.

A byte goes if a string of ``length`` bytes covers it that also starts anywhere
else. Sorting every suffix of a corpus takes many times its size, so suffixes
travel together and only where text can repeat:

1. Each string has one anchor, the run of ``ANCHOR`` bytes in it with the
   smallest hash. Equal strings have equal anchors at equal places. Neighbouring
   strings mostly share their anchor; together they form a stretch of text.
2. Stretches are counted by hash. Whole copies are settled by that, and a
   stretch whose anchor occurs nowhere else holds no repeated string.
3. What is left, stretches with the same anchor in different surroundings, is
   range-partitioned by the leading bytes at the anchor, with splitters that
   Spark samples. Each range sorts its suffixes by multikey quicksort and finds
   those that agree in ``length`` bytes. A range never ends between equal
   leading bytes, so no repeated string lies across a boundary.

An anchor in very many different surroundings, as in a common notice, would
overfill its range. There the single strings are counted by hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.pieces import take_runs
from churnwise.llm.words import bounded_batches, mix, rolling_hashes, text_bytes
from churnwise.session import materialize

#: Bytes in an anchor. Shorter ones recur by chance, longer ones make more and shorter stretches.
ANCHOR = 128

_LEAD = 32  # bytes by which suffixes are dealt to ranges

_FOUND = "part int, anchor long, rest long, first int, last int"  # strings of a stretch that repeat


@dataclass
class Stretches:
    """Runs of string starts that share an anchor: first start, number of starts, the anchor's place, two hashes."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    places: np.ndarray
    anchor: np.ndarray
    rest: np.ndarray

    def text(self, i: int, length: int) -> bytes:
        return self.data[self.starts[i]:self.starts[i] + self.sizes[i] + length - 1].tobytes()


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    n = len(values)
    rows = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    rows[:n] = values
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def stretches(texts: pa.Array, length: int) -> Stretches:
    """Cut all texts into stretches; no string crosses from one text to the next."""
    data, bounds = text_bytes(texts)
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return Stretches(data, bounds, none, none, none, none, none)
    hashes = rolling_hashes(data, ANCHOR)
    # The low bits hold the place, which also makes the first of equal anchors the smallest.
    low = np.uint64((1 << len(data).bit_length()) - 1)
    places = (_sliding_least((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), length - ANCHOR + 1) & low).astype(np.int64)
    inside = np.zeros(len(places) + 1, np.int8)
    long = np.flatnonzero(np.diff(bounds) >= length)
    inside[bounds[long]] += 1
    inside[bounds[long + 1] - length + 1] -= 1
    starts = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
    places = places[starts]
    first = np.flatnonzero(np.append(True, (np.diff(places) != 0) | (np.diff(starts) != 1)))[:len(starts)]
    sizes = np.diff(np.append(first, len(starts)))
    starts, places = starts[first], places[first]
    view = memoryview(np.ascontiguousarray(data))
    rest = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(starts.tolist(), (starts + sizes + length - 1).tolist())),
                       np.uint64, len(starts))
    # Where the anchor lies is part of what makes two stretches equal.
    rest = mix(rest + (places - starts).astype(np.uint64))
    return Stretches(data, bounds, starts, sizes, places, hashes[places].view(np.int64), rest.view(np.int64))


def repeated_suffixes(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """For each suffix, whether another one begins with the same ``length`` bytes.

    Multikey quicksort, eight bytes at a time: suffixes that agree so far stay in
    one group, only groups whose next bytes differ are sorted, and a suffix that is
    left alone is done.
    """
    eight = np.ndarray(len(text) - 7, ">u8", text, strides=(1,))
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(0, length, 8):
        keys = eight[starts[order] + min(depth, length - 8)].astype(np.uint64)
        apart = (group[1:] == group[:-1]) & (keys[1:] != keys[:-1])
        if depth and not apart.any():
            continue
        mixed = np.zeros(int(group[-1]) + 1 if len(group) else 0, bool)
        mixed[group[1:][apart]] = True
        rows = np.flatnonzero(mixed[group])
        by_key = rows[np.lexsort((keys[rows], group[rows]))]
        order[rows], keys[rows] = order[by_key], keys[by_key]
        new = np.ones(len(order) + 1, bool)
        new[1:-1] = (group[1:] != group[:-1]) | (keys[1:] != keys[:-1])
        left = ~(new[:-1] & new[1:])
        order, group = order[left], np.cumsum(new[:-1])[left]
    found = np.zeros(len(starts), bool)
    found[order] = True
    return found


def _sort_range(batches: Iterator[pa.RecordBatch], length: int, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Find repeated strings among stretches that come ordered by their leading bytes, some groups at a time."""
    def repeated(rows: pa.Table) -> pa.RecordBatch:
        texts, sizes = rows["text"].to_pylist(), rows["size"].to_numpy().astype(np.int64)
        ends = np.cumsum([len(t) for t in texts])
        found = repeated_suffixes(b"".join(texts), take_runs(ends - [len(t) for t in texts], sizes), length)
        which = np.flatnonzero(found)
        stretch = np.repeat(np.arange(len(sizes)), sizes)[which]
        first = np.flatnonzero(np.append(True, (np.diff(which) != 1) | (np.diff(stretch) != 0)))[:len(which)]
        last = np.append(first[1:], len(which))[:len(first)] - 1
        begins = (np.cumsum(sizes) - sizes)[stretch[first]]
        out = rows.select(["part", "anchor", "rest"]).take(pa.array(stretch[first])).combine_chunks()
        return pa.record_batch({**{c: out[c].combine_chunks() for c in out.column_names},
                                "first": pa.array((which[first] - begins).astype(np.int32)),
                                "last": pa.array((which[last] - begins).astype(np.int32))})

    held = None
    for batch in batches:
        held = pa.concat_tables([held, pa.Table.from_batches([batch])]) if held else pa.Table.from_batches([batch])
        if held["text"].nbytes >= most_bytes:
            leads = held["lead"].to_pylist()
            cut = next((i for i in range(len(leads) - 1, 0, -1) if leads[i] != leads[i - 1]), 0)
            if cut:
                yield repeated(held.slice(0, cut))
                held = held.slice(cut)
    if held and held.num_rows:
        yield repeated(held)


def _texts(docs: pa.Table) -> pa.Array:
    return pa.concat_arrays(docs["text"].cast(pa.large_string()).chunks) if docs.num_rows else pa.array([], pa.large_string())


def _wanted(known: Stretches, asked: pa.Table) -> np.ndarray:
    """One stretch for each asked for by its two hashes."""
    if not len(known.starts) or not asked.num_rows:
        return np.zeros(0, np.int64)
    keys = _keys(known.anchor, known.rest)
    values, first = np.unique(keys, return_index=True)
    at = np.minimum(np.searchsorted(values, _keys(asked["anchor"].to_numpy(), asked["rest"].to_numpy())), len(values) - 1)
    return first[at]


def _keys(anchor: np.ndarray, rest: np.ndarray) -> np.ndarray:
    return mix(anchor.view(np.uint64) * np.uint64(3) + rest.view(np.uint64))


def remove_repeated_strings(docs: DataFrame, length: int = 400, part_bytes: int = 4 << 20, most_surroundings: int = 10_000) -> DataFrame:
    """Take strings of ``length`` bytes that occur twice or more out of every text, all their occurrences.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``, the bytes that
    stay; a character may be cut. Occurrences may overlap and lie in one text. A
    null text is empty and stays so. Every row is a text of its own, also where ids
    repeat or are null. An empty table gives no rows. ``part_bytes`` bounds the text that a task
    holds, unless one text is longer; an anchor with more than ``most_surroundings``
    different ones is searched by hash.
    """
    if length < ANCHOR + 8:
        raise ValueError(f"a string has at least {ANCHOR + 8} bytes")
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    count = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes
    docs = docs.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int"))

    def count_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, part_bytes):
            s = stretches(batch["text"], length)
            part = batch["part"].to_numpy()[np.searchsorted(s.bounds, s.starts, side="right") - 1]
            order = np.lexsort((part, s.rest, s.anchor))
            rows = np.stack([s.anchor, s.rest, part])[:, order]
            first = np.flatnonzero(np.append(True, (np.diff(rows) != 0).any(axis=0)))[:len(order)]
            yield pa.record_batch({"anchor": pa.array(rows[0, first]), "rest": pa.array(rows[1, first]),
                                   "part": pa.array(rows[2, first].astype(np.int32)),
                                   "n": pa.array(np.diff(np.append(first, len(order))))})

    seen = docs.select("text", "part").mapInArrow(count_stretches, "anchor long, rest long, part int, n long")
    twice = seen.groupBy("anchor").agg(F.sum("n").alias("times")).where("times > 1").select("anchor")
    seen = materialize(seen.join(twice, "anchor"))
    distinct = seen.groupBy("anchor", "rest").agg(F.sum("n").alias("n"), F.min("part").alias("part"))
    copied = (seen.join(distinct.where("n > 1").select("anchor", "rest"), ["anchor", "rest"])
              .select("part", "anchor", "rest", F.lit(0).alias("first"), F.lit(length).alias("last")).distinct())
    surroundings = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("surroundings")).where("surroundings > 1")
    open_ = materialize(distinct.join(surroundings, "anchor").select("part", "anchor", "rest", "surroundings"))
    parts = docs.repartition(count, "part").groupBy("part")

    def send(key: tuple, texts: pa.Table, asked: pa.Table) -> pa.Table:
        s = stretches(_texts(texts), length)
        chosen = _wanted(s, asked)
        leads = [s.data[a:a + _LEAD].tobytes() for a in s.places[chosen].tolist()]
        return pa.table({"lead": pa.array(leads, pa.binary()), "part": asked["part"], "anchor": asked["anchor"], "rest": asked["rest"],
                         "size": pa.array(s.sizes[chosen].astype(np.int32)),
                         "text": pa.array([s.text(i, length) for i in chosen.tolist()], pa.binary())})

    def spell_out(key: tuple, texts: pa.Table, asked: pa.Table) -> pa.Table:
        s = stretches(_texts(texts), length)
        chosen = _wanted(s, asked)
        at = np.repeat(np.arange(len(chosen)), s.sizes[chosen])
        places = take_runs(s.starts[chosen], s.sizes[chosen])
        return pa.table({**{c: asked[c].take(pa.array(at)) for c in ("part", "anchor", "rest")},
                         "place": pa.array((places - s.starts[chosen][at]).astype(np.int32)),
                         "string": pa.array([xxhash.xxh3_128_digest(s.data[p:p + length].tobytes()) for p in places.tolist()], pa.binary())})

    few = open_.where(F.col("surroundings") <= most_surroundings).groupBy("part")
    many = open_.where(F.col("surroundings") > most_surroundings)
    ranges = (parts.cogroup(few).applyInArrow(send, "lead binary, part int, anchor long, rest long, size int, text binary")
              .repartitionByRange(count, "lead").sortWithinPartitions("lead"))
    found = copied.unionByName(ranges.mapInArrow(lambda batches: _sort_range(batches, length, part_bytes), _FOUND))
    if not many.isEmpty():
        strings = parts.cogroup(many.groupBy("part")).applyInArrow(
            spell_out, "part int, anchor long, rest long, place int, string binary")
        again = strings.groupBy("string").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("string")
        found = found.unionByName(strings.join(again, "string").select(
            "part", "anchor", "rest", F.col("place").alias("first"), F.col("place").alias("last")))

    def remove(key: tuple, texts: pa.Table, repeated: pa.Table) -> pa.Table:
        s = stretches(_texts(texts), length)
        change = np.zeros(len(s.data) + 1, np.int64)
        if repeated.num_rows:
            keys = _keys(s.anchor, s.rest)
            order = np.argsort(keys)
            asked = _keys(repeated["anchor"].to_numpy(), repeated["rest"].to_numpy())
            low, high = (np.searchsorted(keys[order], asked, side=side) for side in ("left", "right"))
            which = order[take_runs(low, high - low)]
            first, last = (np.repeat(repeated[c].to_numpy(), high - low) for c in ("first", "last"))
            np.add.at(change, s.starts[which] + first, 1)
            np.add.at(change, s.starts[which] + np.minimum(last, s.sizes[which] - 1) + length, -1)
        gone = np.cumsum(change)[:-1] > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        heads = s.bounds[:-1][np.diff(s.bounds) > 0]
        begins[heads] = gone[heads]  # a removed run ends with its text
        removed, spans = (np.diff(np.append(0, np.cumsum(x))[s.bounds]) for x in (gone, begins))
        kept = [s.data[a:b][~gone[a:b]].tobytes() for a, b in zip(s.bounds[:-1], s.bounds[1:])]
        return pa.table({"doc_id": texts["doc_id"], "n_bytes": pa.array(np.diff(s.bounds)), "n_removed": pa.array(removed),
                         "n_spans": pa.array(spans), "kept": pa.array(kept, pa.binary())})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return parts.cogroup(found.groupBy("part")).applyInArrow(
        remove, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 400-byte strings that occur more than once in all documents; the bytes kept are given by their SHA-256."""
    kept = remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
