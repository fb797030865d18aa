"""Every order of the filters against a plain loop over invented documents."""

import re
from itertools import permutations

from churnwise.llm.filter_audit import audit_filters, cells_of

LONG = " ".join(f"w{i}" for i in range(200))
TEXTS = [None, "", " \t", LONG, LONG, LONG + " #", "A " * 300, LONG.upper(), "é" * 400, LONG, "short", "short", LONG[:-1] + "$"]


def _fails(texts):
    seen, out = set(), []
    for text in (t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out.append({c for c, bad in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(set(text) & set("#$%&*|")),
            "E": text in seen}.items() if bad})
        seen.add(text)
    return out


def _expected(fails, good, toxic):
    out, shapley = {}, dict.fromkeys("ABCDE", 0)
    for order in map("".join, permutations("ABCDE")):
        left = list(range(len(fails)))
        for step, c in enumerate(order, 1):
            gone = [i for i in left if c in fails[i]]
            left = [i for i in left if c not in fails[i]]
            shapley[c] += len(gone)
            out[order, step] = (len(left), len(gone), sum(c in f for f in fails) - len(gone), sum(f == {c} for f in fails),
                                len(set(gone) & good), len(set(gone) & toxic))
    return {k: (*v, shapley[k[0][k[1] - 1]]) for k, v in out.items()}


def test_all_orders_match_a_plain_loop(spark):
    docs = spark.createDataFrame([(i, t, None, "x", 7) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, lang string, part string, failed int").repartition(3)
    labels = spark.createDataFrame([(3, 1, 0), (4, 1, None), (4, 0, 1), (6, 1, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    got = {(r["filter_order"], r["step"]): tuple(r)[3:] for r in audit_filters(cells_of(docs, labels), "ABCDE").collect()}
    assert got == _expected(_fails(TEXTS), {3, 4, 6}, {4, 6})


def test_documents_without_an_id_come_last_and_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(None, LONG, "en"), (5, LONG, "fr"), (None, LONG, "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = {r["part"]: r["removed"] for r in audit_filters(cells_of(docs, labels), "ABCDE")
             .where("filter_order = 'EABCD' AND step = 1").collect()}
    assert first == {"en": 2, "fr": 0}
    assert audit_filters(cells_of(docs.limit(0), labels), "ABCDE").count() == 0
