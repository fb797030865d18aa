"""Ranked search against scores computed term by term in plain Python, on invented texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from churnwise.llm.ranked_search import _terms as _terms_of
from churnwise.llm.ranked_search import best_documents, rank_documents


def _terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _expected(docs, queries, keep):
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = {}
    for item, text in queries:
        scored = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(_terms(text)) if t in c)
            scored += [(-score, i)] if score > 0 else []
        out |= {(item, r): (i, -s) for r, (s, i) in enumerate(sorted(scored)[:keep], 1)}
    return out


def test_ranks_match_plain_scores(spark):
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in ("ka", "É", "中", "9", "Zo") for b in range(40)]
    texts = [None, "", " ,;- ", "ka1", "ka1", "KA1 ka2 " * 900] + [
        " ".join(vocabulary[min(int(rng.expovariate(0.03)), 199)] for _ in range(rng.randint(1, 120))) for _ in range(1500)]
    docs = list(enumerate(texts))
    queries = [(1, "ka0 ka1 ka2 É3 中5"), (2, "Zo39! zo39"), (3, None), (4, "unseen"), (5, " ".join(vocabulary)), (6, "é3 É3")]
    frame = spark.createDataFrame([(i, t, 5, "x") for i, t in docs], "doc_id long, text string, score int, query string").repartition(3)
    items = spark.createDataFrame(queries + queries[:1], "item_id long, text string")
    assert len(_terms_of(pa.array(["Ab", "", "x"])[1:]).hashes) == 1  # a slice of a longer column
    for block in (1 << 20, 40):  # one block of queries and several
        got = {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in rank_documents(frame, items, 20, block).collect()}
        assert got == _expected(docs, queries, 20)
    assert rank_documents(frame.limit(0), items).count() == rank_documents(frame, items.limit(0)).count() == 0


def test_skipping_loses_none_of_the_best():
    rng = np.random.default_rng(4)
    for short in (0, 300, 10_000):  # all lists searched by document, some, none
        lists = [(np.sort(rng.choice(9000, n, replace=False)), rng.integers(1, top, n)) for n, top in
                 ((50, 900), (200, 700), (3000, 300), (8000, 60), (9000, 20))]
        sums = np.zeros(9000, np.int64)
        for docs, gains in lists:
            sums[docs] += gains
        hits = list(best_documents(lists, 9000, 25, short=short))
        docs, scores = (np.concatenate(x) for x in zip(*hits))
        assert (sums[docs] == scores).all()
        assert sorted(scores)[-25:] == sorted(sums)[-25:]
        if short == 300:
            assert len(docs) < 3000
