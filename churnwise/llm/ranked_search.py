"""Rank all documents for a set of queries by how well their terms match, exactly and in two passes over the texts.

The first pass counts documents, terms and how many documents hold each query
term. In the second, every task indexes the query terms of its documents batch
by batch and keeps each query's best ones. Per batch and query:

* Short posting lists are summed term at a time into accumulators.
* The accumulators then count as one more posting list beside the long ones.
  These are searched document at a time, in blocks of ascending documents. Every
  list has an upper bound, so only documents that can still reach the best ones
  are looked up, and the rest of each long list is skipped.

What tasks found is merged in two steps, so no task receives the finds of all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.words import NOT_ALPHANUMERIC, Words, bounded_batches, hash_words, text_bytes
from churnwise.session import materialize

#: Documents that are judged against the same threshold.
_BLOCK = 1024

#: Text that a task indexes at a time.
_BATCH_BYTES = 16 << 20

_MERGE_GROUPS = 256

Postings = tuple[np.ndarray, np.ndarray]  # ascending documents of a batch, and what the term adds to each


def _terms(texts: pa.Array) -> Words:
    """Runs of letters and digits, A-Z in lower case; beyond ASCII every character is part of a term."""
    data, bounds = text_bytes(texts)
    lower = np.where((data >= ord("A")) & (data <= ord("Z")), data + np.uint8(32), data)
    return hash_words(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds), pa.py_buffer(lower)), NOT_ALPHANUMERIC)


def _occurrences(words: Words, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each known term that occurs, its document, and how often it does, by term and document."""
    at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
    hits = np.flatnonzero(known[at] == words.hashes)
    docs = np.searchsorted(words.first, hits, side="right") - 1
    size = max(len(words.first) - 1, 1)
    pairs, counts = np.unique(at[hits] * size + docs, return_counts=True)
    return pairs // size, pairs % size, counts


def _add_up(lists: list[Postings]) -> Postings:
    """Accumulators: the documents of several lists, and the sum of what the lists add to each."""
    docs, place = np.unique(np.concatenate([d for d, _ in lists]), return_inverse=True)
    sums = np.zeros(len(docs), np.int64)
    np.add.at(sums, place, np.concatenate([g for _, g in lists]))
    return docs, sums


def best_documents(lists: list[Postings], size: int, keep: int, floor: int = 1,
                   short: int | None = None) -> Iterator[Postings]:
    """Documents that may be among the ``keep`` best of a batch of ``size``, with their exact scores.

    A score is the sum over all lists. ``floor`` is the lowest score of interest;
    lists of at most ``short`` documents go through accumulators.
    """
    short = max(size // 16, 1) if short is None else short
    few, lists = [x for x in lists if len(x[0]) <= short], [x for x in lists if len(x[0]) > short]
    if few:
        lists.append(_add_up(few))
    lists.sort(key=lambda x: int(x[1].max()))
    bounds = np.cumsum([int(g.max()) for _, g in lists])  # most that a list and all before it can add
    found = np.zeros(0, np.int64)
    for start in range(0, size, _BLOCK):
        # A document that only the first lists hold, whose bounds fall short of the floor, can't be among the best.
        needed = int(np.searchsorted(bounds, floor))
        if needed == len(lists):
            return
        cuts = [np.searchsorted(d, (start, start + _BLOCK)) for d, _ in lists[needed:]]
        sliced = [(d[a:b], g[a:b]) for (d, g), (a, b) in zip(lists[needed:], cuts) if b > a]
        if not sliced:
            continue
        docs, scores = _add_up(sliced)
        for i in range(needed - 1, -1, -1):
            able = scores + bounds[i] >= floor
            docs, scores = docs[able], scores[able]
            if not len(docs):
                break
            others, gains = lists[i]
            at = np.minimum(np.searchsorted(others, docs), len(others) - 1)
            scores = scores + np.where(others[at] == docs, gains[at], 0)
        good = scores >= floor
        if good.any():
            yield docs[good], scores[good]
            found = np.concatenate([found, scores[good]])
            if len(found) >= keep:
                found = np.partition(found, len(found) - keep)[-keep:]
                floor = max(floor, int(found.min()))


def _search_block(docs: DataFrame, queries: list, keep: int) -> DataFrame:
    """The finds of every task for queries that fit in memory: ``query`` (their number), ``doc_id``, ``score``."""
    words = _terms(pa.array([r["text"] for r in queries], pa.large_string()))
    known = np.unique(words.hashes)
    terms = [np.unique(np.searchsorted(known, words.hashes[a:b])) for a, b in zip(words.first[:-1], words.first[1:])]
    if not len(known):
        return docs.sparkSession.createDataFrame([], "query int, doc_id bigint, score bigint")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two counts are those of documents with a term, and of all terms.
        totals = np.zeros(len(known) + 2, np.int64)
        for batch in bounded_batches(batches, _BATCH_BYTES):
            found = _terms(batch["text"])
            totals[:-2] += np.bincount(_occurrences(found, known)[0], minlength=len(known))
            totals[-2:] += np.count_nonzero(np.diff(found.first)), len(found.hashes)
        full = np.flatnonzero(totals)
        yield pa.record_batch({"term": pa.array(full), "n": pa.array(totals[full])})

    totals = np.zeros(len(known) + 2, np.int64)
    for r in docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        totals[r["term"]] = r["n"]
    documents, length = int(totals[-2]), int(totals[-1])
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * totals[:-2] + 1))).astype(np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.int64)
        best = [(nothing, nothing, np.zeros(0, bool))] * len(terms)  # scores, ids, whether the id is null
        for batch in bounded_batches(batches, _BATCH_BYTES):
            ids, found = batch["doc_id"], _terms(batch["text"])
            which, where, often = _occurrences(found, known)
            if not len(which):
                continue
            norm = 50 + 50 * np.diff(found.first).astype(np.int64) * documents // length
            gains = weights[which] * (1_000_000_000 * often // (1000 * often + 20 * norm[where]))
            bounds = np.searchsorted(which, np.arange(len(known) + 1))
            nameless = ids.is_null().to_numpy(zero_copy_only=False)
            ids = ids.fill_null(0).to_numpy(zero_copy_only=False)
            for q, wanted in enumerate(terms):
                lists = [(where[a:b], gains[a:b]) for a, b in zip(bounds[wanted], bounds[wanted + 1]) if b > a]
                if not lists:
                    continue
                scores, names, no_name = best[q]
                floor = int(scores[-1]) if len(scores) == keep else 1
                hits = list(best_documents(lists, len(ids), keep, max(floor, 1)))
                if hits:
                    places = np.concatenate([d for d, _ in hits])
                    scores = np.concatenate([scores, *[s for _, s in hits]])
                    names, no_name = np.concatenate([names, ids[places]]), np.concatenate([no_name, nameless[places]])
                    order = np.lexsort((names, no_name, -scores))[:keep]
                    best[q] = scores[order], names[order], no_name[order]
        for q, (scores, names, no_name) in enumerate(best):
            if len(scores):
                yield pa.record_batch({"query": pa.array(np.full(len(scores), q, np.int32)),
                                       "doc_id": pa.array(names, mask=no_name), "score": pa.array(scores)})

    return docs.mapInArrow(search, "query int, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, keep: int = 50, block_bytes: int = 8 << 20) -> DataFrame:
    """The ``keep`` best documents of each query: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` (a whole number) and ``text``, ``queries`` has
    ``item_id`` and ``text``. Terms are runs of letters and digits; a query's
    repeated terms count once. A rare term weighs more, and a long document's
    terms weigh less. Equal scores go by ascending id, null ids last. A text that is
    null or without terms finds nothing and is never found. Equal rows of
    ``queries`` count once; different texts of one ``item_id`` are ranked each on
    its own, and so are rows of ``docs`` that repeat an id. Queries are searched in
    blocks of about ``block_bytes`` of text, one after another, which bounds what
    is sent to tasks. Empty tables give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    queries = queries.select("item_id", F.col("text").cast("string").alias("text")).where("text IS NOT NULL").distinct()
    blocks = 1 + (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    group = F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("part")
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    ranked = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        finds = _search_block(docs, rows, keep).select("*", group)
        for keys in (["query", "part"], ["query"]):
            finds = finds.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= keep)
        # Names of a block's queries, as many as it has.
        names = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)],
                                                  f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        part = finds.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        ranked.append(materialize(part) if blocks > 1 else part)
    out = ranked[0]
    for part in ranked[1:]:
        out = out.unionByName(part)
    return out


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that resemble each benchmark item most."""
    return rank_documents(*[spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark")])
