"""Repeated strings against a table of all strings, on invented texts."""

import random
from collections import Counter

import numpy as np

from churnwise.llm.suffixes import remove_repeated_strings, repeated_suffixes


def _expected(texts, length):
    raw = [(t or "").encode() for t in texts]
    counts = Counter(t[p:p + length] for t in raw for p in range(len(t) - length + 1))
    out = {}
    for i, t in enumerate(raw):
        gone = np.zeros(len(t) + 2, bool)
        for p in range(len(t) - length + 1):
            if counts[t[p:p + length]] > 1:
                gone[p + 1:p + length + 1] = True
        out[i] = (len(t), int(gone.sum()), int((np.diff(gone.astype(int)) == 1).sum()),
                  bytes(b for b, g in zip(t, gone[1:]) if not g))
    return out


def test_removed_strings_match_a_table_of_all_strings(spark):
    rng = random.Random(5)
    words = ["ka", "lomi", "tén", "vel", "中文", "o", "rusda"]
    prose = [" ".join(rng.choice(words) for _ in range(n)) for n in (900, 400, 700, 250)]
    notice = prose[0][100:500]
    texts = [None, "", "short", *prose, prose[1], prose[0][:1500] + "!" + prose[0][1501:], prose[2][37:437], prose[2][500:899],
             "x" * 700, "ab" * 900, prose[3][:200] + prose[1][300:900] + prose[3][200:], prose[3] + prose[3]]
    texts += [f"{rng.random()} {notice} {rng.random()}" for _ in range(12)]
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t in enumerate(texts)], "doc_id long, text string, anchor string, part int")
    expected = _expected(texts, 400)
    for part, most in ((1 << 20, 1000), (3000, 1000), (3000, 2)):  # one part, many, and anchors searched by hash
        got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))
               for r in remove_repeated_strings(docs.repartition(3), 400, part, most).collect()}
        assert got == expected
    assert remove_repeated_strings(docs.limit(0)).count() == 0


def test_suffix_sort_finds_equal_beginnings():
    rng = np.random.default_rng(6)
    text = bytes(rng.integers(97, 99, 3000).astype(np.uint8))
    starts = rng.permutation(2900)
    counts = Counter(text[s:s + 19] for s in starts.tolist())
    assert repeated_suffixes(text, starts, 19).tolist() == [counts[text[s:s + 19]] > 1 for s in starts.tolist()]
