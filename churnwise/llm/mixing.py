"""Mix overlapping sources to target sizes by minimum-cost flow.

A document may belong to several sources. Documents with the same set of sources
form one pattern; a flow routes the patterns' words to the sources' quotas.
Using a pattern's words again costs more each time, so repetition is spread as
evenly as the quotas allow. Documents are then taken in a seeded order until
each route has its words.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_BUCKETS = 4096

#: A word is a run of anything but space, tab and the line and page breaks.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weighted_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Split ``share`` times the total size by weight; no target exceeds ``most`` times its own size.

    What is above that is split again among the others by weight, until none is above.
    """
    targets, left, open_ = [0.0] * len(sizes), share * sum(sizes), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        over = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in over or open_:
            targets[i] = most * float(sizes[i]) if over else unit * weights[i]
        left -= sum(targets[i] for i in over)
        open_ = open_ - over if over else set()
    return targets


def route(capacities: Mapping[tuple[int, ...], int], quotas: Sequence[int], copies: int) -> dict[tuple[int, ...], dict[int, int]]:
    """Words that each pattern sends to each of its sources, at the least cost of repetition.

    The k-th use of a pattern's words costs more than the one before, alike for
    all patterns. So the cheapest flow is found use by use: as much as possible
    is routed over the first uses, by shortest augmenting paths, then over the second.
    """
    flow: dict[tuple[int, ...], dict[int, int]] = {p: dict.fromkeys(p, 0) for p in capacities}
    members: dict[int, list[tuple[int, ...]]] = {}
    for pattern in capacities:
        for source in pattern:
            members.setdefault(source, []).append(pattern)
    need = dict(enumerate(quotas))
    for _ in range(copies):
        for start, room in capacities.items():
            while room > 0:
                # Breadth first from the pattern to a source in need; a source can pass on what another pattern sends it.
                came: dict[int, tuple[tuple[int, ...], int | None]] = {}
                queue, end = deque([(start, None)]), None
                while queue and end is None:
                    pattern, before = queue.popleft()
                    for source in pattern:
                        if source not in came:
                            came[source] = (pattern, before)
                            if need[source] > 0:
                                end = source
                                break
                            queue.extend((p, source) for p in members[source] if flow[p][source] > 0 and p != pattern)
                if end is None:
                    break
                path, source = [], end
                while source is not None:
                    pattern, before = came[source]
                    path.append((pattern, source, before))
                    source = before
                amount = min([room, need[end], *(flow[p][b] for p, _, b in path if b is not None)])
                for pattern, source, before in path:
                    flow[pattern][source] += amount
                    if before is not None:
                        flow[pattern][before] -= amount
                room, need[end] = room - amount, need[end] - amount
    return flow


def mix_sources(docs: DataFrame, members: Column, size: Column, key: Column, weights: Sequence[float] = (3, 1, 2),
                share: float = 1.5, copies: int = 2, seed: int = 17) -> DataFrame:
    """Choose how often each document is taken so that its sources come near their targets.

    ``members`` is an array of the document's sources (a null entry is a source
    of its own, the last one), ``size`` its words, ``key`` what the seeded order
    is made of. Sources in ascending order have the given weights in turn and
    share ``share`` times all words; no document is taken more than ``copies`` times.

    Returns ``doc`` (the input row as a struct, so no name can clash), ``size``,
    ``source_size`` and ``target`` (sums over the document's sources), ``sources``
    (the source each taken copy counts for, as its place in the order) and
    ``taken`` (words taken). A document without words or sources is never taken.
    The driver holds one entry for each pattern of sources.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc"), size.alias("size"), F.array_sort(F.array_distinct(members)).alias("members"),
                       F.xxhash64(F.lit(seed), key).alias("h"))
    rows = rows.withColumn("bucket", F.pmod("h", F.lit(_BUCKETS)))
    sums = rows.groupBy("members", "bucket").agg(F.sum("size").alias("n")).persist()
    totals = [(tuple(r["members"] or ()), r["n"]) for r in sums.groupBy("members").agg(F.sum("n").alias("n")).collect()]
    names = sorted({s for pattern, _ in totals for s in pattern}, key=lambda s: (s is None, s or ""))
    place = {s: i for i, s in enumerate(names)}
    capacities = {tuple(sorted(place[s] for s in pattern)): n for pattern, n in totals}
    sizes = [sum(n for p, n in capacities.items() if i in p) for i in range(len(names))]
    targets = weighted_targets(sizes, [weights[i % len(weights)] for i in range(len(names))], share, copies)
    flow = route(capacities, [round(t) for t in targets], copies)
    plan = [([names[i] for i in p], n, sum(sizes[i] for i in p), float(sum(targets[i] for i in p)),
             [{"source": s, "until": sum(list(flow[p].values())[:k + 1])} for k, s in enumerate(flow[p])])
            for p, n in capacities.items()]
    kind = docs.select(members.alias("m")).schema["m"].dataType.simpleString()
    plan_table = docs.sparkSession.createDataFrame(
        plan, f"p {kind}, capacity long, source_size long, target double, routes array<struct<source:int,until:long>>")

    # Where each document lies on its pattern's line of words: the buckets before it, then the documents before it.
    up_to = Window.partitionBy("members").orderBy("bucket")
    offsets = sums.select(F.col("members").alias("om"), F.col("bucket").alias("ob"), (F.sum("n").over(up_to) - F.col("n")).alias("offset"))
    offsets = offsets.join(F.broadcast(plan_table.withColumn("p", F.array_sort("p"))), F.col("om").eqNullSafe(F.col("p")))
    within = Window.partitionBy("members", "bucket").orderBy("h", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(offsets, (F.col("bucket") == F.col("ob")) & F.col("members").eqNullSafe(F.col("om")))
    # A copy counts for the route that its middle word falls in, if any.
    point = F.col("offset") + F.col("before") + F.col("size") / 2
    def source_at(words: Column) -> Column:
        return F.get(F.filter("routes", lambda route: route["until"] > words), F.lit(0))["source"]

    hit = [source_at(point + k * F.col("capacity")) for k in range(copies)]
    placed = placed.withColumn("sources", F.when(F.col("size") > 0, F.array_compact(F.array(*hit))).otherwise(F.array().cast("array<int>")))
    return placed.select("doc", "size", "source_size", "target", "sources", (F.size("sources") * F.col("size")).alias("taken"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents: sources weigh 3, 1, 2 in turn and share 150% of all words, each word at most twice."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mixed = mix_sources(docs, F.array("source"), F.col("words"), F.col("doc_id"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken")
