"""Near-duplicate vectors, found by range search over a robust-pruned flat graph.

Vectors are dealt to overlapping shards around centroids, so that both vectors of
every link share a shard: the one that holds the point halfway between them. Large
shards are split into blocks, and each two blocks are searched together. There every
vector gets a short list of neighbours by robust pruning: the nearest candidate
stays and removes those it is much nearer to than the vector is. A greedy search
from the medoid leads to each vector's surroundings, then widens over all
neighbours in range. Each pair found is verified in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.components import components
from churnwise.session import materialize


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of length one."""
    rows = column.combine_chunks()
    flat = np.asarray(rows.flatten(), np.float64).reshape(len(rows), -1)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def robust_prune(vectors: np.ndarray, degree: int, alpha: float, candidates: int = 64) -> np.ndarray:
    """Neighbours of every vector (rows of indices, -1 where there are fewer), chosen among its nearest ones."""
    n = len(vectors)
    width = min(candidates, n - 1)
    out = np.full((n, degree), -1, np.int32)
    if width <= 0:
        return out
    vectors = vectors.astype(np.float32)
    for at in range(0, n, 256):
        near = vectors[at:at + 256] @ vectors.T
        rows = np.arange(len(near))
        near[rows, at + rows] = -np.inf
        chosen = np.argpartition(-near, width - 1, axis=1)[:, :width]
        distance = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(near, chosen, 1), 0))
        order = np.argsort(distance, axis=1, kind="stable")
        chosen, distance = np.take_along_axis(chosen, order, 1), np.take_along_axis(distance, order, 1)
        left = np.ones(chosen.shape, bool)
        for k in range(degree):
            any_left = left.any(axis=1)
            first = left.argmax(axis=1)
            pick = chosen[rows, first]
            out[at + rows[any_left], k] = pick[any_left]
            apart = np.sqrt(np.maximum(2 - 2 * np.einsum("qd,qcd->qc", vectors[pick], vectors[chosen]), 0))
            left &= alpha * apart > distance
            left[rows, first] = False
    return out


def range_search(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, least: float, beam: int = 24) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, other) with a cosine of ``least`` or more that the graph leads to.

    A greedy search with a beam starts at the medoid; the query's own place in the
    graph is a second start. From every vector in range the search then goes on to all its neighbours.
    """
    small, width = vectors.astype(np.float32), len(vectors) + 1
    medoid, every = int(np.argmax(small @ small.mean(axis=0))), np.arange(len(queries))
    seen = np.zeros((len(queries), width), bool)
    seen[:, -1] = True  # where a list has no further neighbour (-1)
    found_q, found_v = [], []

    def note(q: np.ndarray, v: np.ndarray, cosine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keep the pairs in range. Single precision decides only where the limit is far."""
        near = cosine >= least - 1e-5
        q, v = q[near], v[near]
        exact = np.concatenate([np.einsum("pd,pd->p", vectors[queries[q[a:a + 65536]]], vectors[v[a:a + 65536]])
                                for a in range(0, len(q), 65536)] or [np.zeros(0)])
        q, v = q[exact >= least], v[exact >= least]
        found_q.append(q)
        found_v.append(v)
        return q, v

    # The beam of each query: vectors, their cosines, and whether the search has yet to go on from them.
    beam_v, beam_c = np.full((len(queries), beam), -1), np.full((len(queries), beam), -np.inf, np.float32)
    for place, start in enumerate((np.full(len(queries), medoid), queries)):
        fresh = ~seen[every, start]
        seen[every, start] = True
        beam_v[fresh, place] = start[fresh]
        beam_c[fresh, place] = np.einsum("qd,qd->q", small[queries[fresh]], small[start[fresh]])
        note(every[fresh], start[fresh], beam_c[fresh, place])
    waiting = beam_v >= 0
    while waiting.any():
        best = np.where(waiting, beam_c, -np.inf).argmax(axis=1)
        q = np.flatnonzero(waiting[every, best])
        waiting[q, best[q]] = False
        others = graph[beam_v[q, best[q]]]
        fresh = ~seen[q[:, None], others]
        seen[q[:, None], others] = True
        cosine = np.where(fresh, np.matmul(small[others], small[queries[q]][:, :, None])[:, :, 0], -np.inf)
        at = np.nonzero(fresh)
        note(q[at[0]], others[at], cosine[at])
        all_c = np.concatenate([beam_c[q], cosine], axis=1)
        top = np.argpartition(-all_c, beam - 1, axis=1)[:, :beam]
        beam_c[q] = np.take_along_axis(all_c, top, 1)
        beam_v[q] = np.take_along_axis(np.concatenate([beam_v[q], others], axis=1), top, 1)
        waiting[q] = np.take_along_axis(np.concatenate([waiting[q], fresh], axis=1), top, 1)
    front_q, front_v = np.concatenate(found_q), np.concatenate(found_v)
    while len(front_q):
        new = np.zeros_like(seen)
        for column in graph.T:
            new[front_q, column[front_v]] = True
        new &= ~seen
        seen |= new
        q, v = np.nonzero(new)
        cosine = np.concatenate([np.einsum("pd,pd->p", small[queries[q[a:a + 65536]]], small[v[a:a + 65536]])
                                 for a in range(0, len(q), 65536)] or [np.zeros(0, np.float32)])
        front_q, front_v = note(q, v, cosine)
    q, v = np.concatenate(found_q), np.concatenate(found_v)
    other = queries[q] != v
    return q[other], v[other]


def _spanning(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n nodes the smallest node it is joined to by the pairs."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _centroids(vectors: DataFrame, count: int, most: int, apart: float) -> np.ndarray:
    """Centroids by a few rounds of k-means over at most ``most`` vectors, chosen by a hash of their id.

    Of centroids less than ``apart`` from each other one stays: they would share nearly all their vectors.
    """
    sample = vectors.orderBy(F.xxhash64("rep"), "rep").limit(most).select("vector").toArrow()
    rows = _matrix(sample["vector"])
    centres = rows[:count]
    for _ in range(5):
        nearest = np.argmax(rows @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    kept = centres[:1]
    for centre in centres[1:]:
        if (np.linalg.norm(kept - centre, axis=1) >= apart).all():
            kept = np.vstack([kept, centre])
    return kept


def shards_near(vector: np.ndarray, centres: np.ndarray, reach: float) -> np.ndarray:
    """Centroids whose cell may hold a point within ``reach`` of the vector.

    A cell holds the points that no other centroid is nearer to. A vector further than
    ``reach`` beyond the plane between two centroids cannot reach the cell on the other side.
    """
    pull = centres @ vector
    best = np.argmax(pull)
    near = np.flatnonzero(pull[best] - pull <= reach * np.linalg.norm(centres - centres[best], axis=1) + 1e-9)
    between = np.linalg.norm(centres[near, None] - centres[None, near], axis=2)
    return near[(pull[near][None, :] - pull[near][:, None] <= reach * between + 1e-9).all(axis=1)]


def link_vectors(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 degree: int = 32, alpha: float = 1.2, shard_rows: int = 1000, block_rows: int = 4000, sample: int = 50_000) -> DataFrame:
    """Links between vectors of equal label with a cosine of ``least`` or more.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable) and ``kept`` (whether that is its
    own id) for every row. Vectors that are null, empty, zero or hold a null or
    non-finite component, and those without a label, link with nothing. Equal
    vectors are searched once and counted each. Centroids are fitted on at most
    ``sample`` vectors, one for about ``shard_rows`` rows; every vector is indexed in
    all shards that can hold the middle of one of its links. Shards of more than
    ``block_rows`` rows are searched by pairs of blocks. No link is lost to the
    division; the search of the graph is approximate: ``measure_recall`` audits it.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    sound = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False)))
    classes = materialize(rows.where("sound").groupBy("label", "vector").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
                          .withColumn("width", F.size("vector")))
    links, edges = _search(classes, least, degree, alpha, shard_rows, block_rows, sample)
    groups = components(edges).select(F.col("node").alias("rep"), F.col("component").alias("component"))
    found = classes.join(links, "rep", "left").join(groups, "rep", "left").select(
        "label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"))
    linked = rows.where("sound").join(found, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _search(classes: DataFrame, least: float, degree: int, alpha: float, shard_rows: int, block_rows: int, sample: int) -> tuple[DataFrame, DataFrame]:
    """Number of linked vectors for each class of equal vectors, and links that join the classes' components."""
    kind = classes.schema["rep"].dataType.simpleString()
    plan = [(r["label"], r["width"], r["n"]) for r in classes.groupBy("label", "width").agg(F.count("*").alias("n")).collect()]
    label_kind = classes.schema["label"].dataType.simpleString()
    reach = math.sqrt(max(2 - 2 * least, 0)) / 2  # from a vector to the middle of its longest link
    centres = {}
    for width, total in {w: sum(n for _, x, n in plan if x == w) for _, w, _ in plan}.items():
        # A label's vectors are dealt by themselves, so shards of the usual size need fewer centroids.
        largest = max(n for _, w, n in plan if w == width)
        centres[width] = _centroids(classes.where(F.col("width") == width), max(1, min(math.ceil(largest / shard_rows), sample)), sample, 4 * reach)
    shared = classes.sparkSession.sparkContext.broadcast(centres)

    @F.arrow_udf("array<int>")
    def near(vector: pa.Array) -> pa.Array:
        out = []
        for v in vector:
            row = np.asarray(v.values, np.float64)
            out.append(shards_near(row / np.linalg.norm(row), shared.value[len(row)], reach).tolist())
        return pa.array(out, pa.list_(pa.int32()))

    key = ["label", "width", "shard"]
    placed = materialize(classes.withColumn("shards", near("vector")))
    members = placed.withColumn("shard", F.explode("shards"))
    sizes = members.groupBy(*key).agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    # Each row meets every block of its shard, its own included.
    members = members.join(F.broadcast(sizes), key).withColumn("block", F.pmod(F.xxhash64("rep"), "blocks")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .select(*key, "rep", "vector", "copies", "shards", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def search(table: pa.Table) -> pa.Table:
        matrix, reps, copies = _matrix(table["vector"]), table["rep"].to_numpy(), table["copies"].to_numpy().astype(float)
        graph = robust_prune(matrix, degree, alpha)
        linked = np.zeros((len(reps), len(reps)), bool)
        for at in range(0, len(reps), 500):
            q, v = range_search(matrix, graph, np.arange(at, min(at + 500, len(reps))), least)
            linked[at + q, v] = linked[v, at + q] = True
        # Links within a block are counted where it is searched alone, links in several shards in the first of them.
        if table["low"][0] != table["high"][0]:
            block = table["block"].to_numpy()
            linked &= block[:, None] != block[None, :]
        shards = table["shards"].combine_chunks()
        owner, shard = np.repeat(np.arange(len(reps)), shards.value_lengths()), shards.flatten().to_numpy()
        for earlier in np.unique(shard[shard < table["shard"][0].as_py()]):
            both = owner[shard == earlier]
            linked[np.ix_(both, both)] = False
        others, group = np.zeros(len(reps), np.int64), np.arange(len(reps))
        for at in range(0, len(reps), 500):
            others[at:at + 500] = linked[at:at + 500] @ copies
            a, b = np.nonzero(linked[at:at + 500])
            group = _spanning(np.append(at + a, np.arange(len(reps))), np.append(b, group), len(reps))
        told = np.flatnonzero(others)
        return pa.table({"rep": pa.array(reps[told]), "others": pa.array(others[told]), "other": pa.array(reps[group[told]])})

    found = materialize(members.groupBy(*key, "low", "high").applyInArrow(search, f"rep {kind}, others bigint, other {kind}"))
    return found.groupBy("rep").agg(F.sum("others").alias("others")), found.select("rep", "other")


def measure_recall(vectors: DataFrame, found: DataFrame, every: int = 100, least: float = 0.98) -> float:
    """Share of the links of every ``every``-th vector that ``link_vectors`` found; these vectors are compared with all others."""
    rows = vectors.where("embedding is not null and label is not null").select("vec_id", "label", "embedding")
    queries = rows.where(F.col("vec_id") % every == 0).toArrow()
    labels, ids, matrix = queries["label"].to_numpy(), queries["vec_id"].to_numpy(), _matrix(queries["embedding"])

    def compare(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            close = (matrix @ _matrix(table["embedding"]).T >= least) & (labels[:, None] == table["label"].to_numpy()[None, :])
            close &= ids[:, None] != table["vec_id"].to_numpy()[None, :]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(close.sum(axis=1))], ["vec_id", "n"])

    true = rows.mapInArrow(compare, "vec_id bigint, n bigint").groupBy("vec_id").agg(F.sum("n").alias("n"))
    total = true.join(found, "vec_id").agg(F.sum("n").alias("n"), F.sum(F.least("n", "n_links")).alias("found")).first()
    return total["found"] / total["n"] if total["n"] else 1.0


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links between all embeddings of equal label with a cosine of 0.98 or more."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
