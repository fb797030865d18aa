"""Corpus operators against brute force, the libraries themselves and hand-made cases, on small invented texts."""

import json
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from churnwise.llm.benchmark_overlap import BenchmarkIndex, benchmark_overlaps, tile
from churnwise.llm.components import components
from churnwise.llm.language import CompressionClassifier, fit_samples, identify_language
from churnwise.llm.mixing import mix_sources, route, weighted_targets
from churnwise.llm.repeated_text import remove_repeated_text
from churnwise.llm.resampling import resample
from churnwise.llm.simhash import allocate, fingerprint, simhash_groups
from churnwise.llm.token_counts import count_tokens
from churnwise.llm.token_files import SequenceFile, new_folder, read_token_checksums, write_token_files
from churnwise.llm.tool_calls import link_tool_calls
from churnwise.llm.vector_graph import link_vectors, measure_recall

DOCS = "doc_id long, text string, fp string, part int"  # extra columns with names used inside


def _prose(seed, words):
    rng = random.Random(seed)
    return " ".join(rng.choice(["ka", "lo", "mi", "ten", "rus", "vel", "op", "da"]) + rng.choice("aeiou") * rng.randint(1, 3)
                    for _ in range(words))


@pytest.fixture(scope="module")
def odd_texts():
    base = _prose(1, 400)
    return [None, "", " \t\n", "Word", base, base, base.replace("ka", "KA", 1), _prose(2, 30) + " " + base[300:900], _prose(3, 5000),
            "a<|endoftext|>b  c  \n d", "<s> é　 ▁x ", "x " * 50, base[:700] + " " + base[:700]]


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def test_thresholds_fulfil_the_pigeonhole_and_cost_least():
    costs = np.random.default_rng(1).random((50, 3, 5)).cumsum(axis=2)
    got = allocate(costs, 3)
    assert ((got + 1).sum(axis=1) == 4).all()
    options = [(a, b, 4 - a - b) for a in range(5) for b in range(5 - a)]
    for x, t in zip(costs, got + 1):
        assert np.isclose(sum(x[i, t[i]] for i in range(3)), min(sum(x[i, o[i]] for i in range(3)) for o in options))


def test_simhash_groups_match_all_pairs(docs, odd_texts):
    prints = [fingerprint(t) for t in odd_texts]
    near = list(range(len(prints)))
    for _ in prints:
        near = [min(near[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash_groups(docs).collect()}
    assert got == {i: (f"{p:016x}", near[i]) for i, p in enumerate(prints)}
    assert simhash_groups(docs.limit(0)).count() == 0


def test_repeated_windows_match_brute_force(docs, odd_texts):
    seen, expected = set(), {}
    for i, text in enumerate(odd_texts):
        words = (text or "").encode().split()
        gone = set()
        for p in range(len(words) - 19):
            window = tuple(words[p:p + 20])
            gone |= set(range(p, p + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    for size in (1 << 23, 2000):  # in one part and in many
        got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in remove_repeated_text(docs, part_bytes=size).collect()}
        assert got == expected
    assert remove_repeated_text(docs.limit(0)).count() == 0


def test_token_files_and_counts_match_the_libraries(spark, docs, odd_texts):
    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    index = write_token_files(docs, path, new_folder(spark, "test"), length=64)
    got = {r["doc_id"]: tuple(r)[1:] for r in read_token_checksums(index).collect()}
    for i, text in enumerate(odd_texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert got[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    last = index.orderBy(F.desc("start")).first()
    file = SequenceFile(last["file"])
    total = last["offset"] + last["n_tokens"]
    ids, mask = file.sequence((total - 1) // 64)
    assert len(ids) == 64 and sum(mask.to_pylist()) == (total - 1) % 64 + 1

    model = os.path.join(folder, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    counts = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(docs, model).collect()}
    assert counts == {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(odd_texts)}


def test_tiles_find_reordered_passages(spark):
    item = np.arange(1, 41, dtype=np.uint64)
    text = np.concatenate([item[20:], np.arange(500, 520, dtype=np.uint64), item[:20]])
    assert sorted(tile(item, text, 5)) == [(0, 40, 20), (20, 0, 20)]
    words = _prose(5, 40).split()
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, None), (3, "too short")], "item_id long, text string")
    texts = spark.createDataFrame([(1, " ".join(words[20:] + ["zz"] * 9 + words[:20]).upper()), (2, None), (3, " ".join(words[:12])), (4, "")],
                                  "doc_id long, text string")
    for size in (1 << 20, 50):  # the benchmark in one block and in several
        found = {r[0]: [(x["item_id"], round(x["coverage"], 2)) for x in r[1]]
                 for r in benchmark_overlaps(texts.withColumn("found", F.lit(1)), benchmark, block_bytes=size).select("doc.doc_id", "found").collect()}
        assert found == {1: [(1, 1.0)], 2: [], 3: [], 4: []}


def test_items_shorter_than_a_seed_are_found_whole():
    index = BenchmarkIndex.build(["Four words, no more", "one", None, "...", _prose(8, 20)], 5)
    texts = pa.array(["here: four WORDS no more.", "four words no", "one or one", None, "", "no more four words one"])
    assert index.search(texts, 0.5) == [[(0, 1.0, 1)], [], [(1, 1.0, 1)], [], [], [(1, 1.0, 1)]]


def test_coverage_matches_tiling_of_every_pair():
    rng = random.Random(4)
    items = [" ".join(rng.choice("abc") for _ in range(rng.randint(3, 30))) for _ in range(40)]
    texts = [" ".join(rng.choice(items)[rng.randint(0, 9) * 2:] + rng.choice([" x ", " "]) for _ in range(3)) for _ in range(40)]
    expected = []
    for text in texts:
        found = []
        for i, item in enumerate(items):
            words, other = (np.array([ord(x) for x in t.split()], np.uint64) for t in (item, text))
            share = sum(t[2] for t in tile(words, other, min(5, len(words)))) / len(words)
            found += [(i, round(share, 6))] if share >= 0.5 else []
        expected.append(found)
    got = BenchmarkIndex.build(items, 5).search(pa.array(texts), 0.5)
    assert [sorted((i, round(share, 6)) for i, share, _ in x) for x in got] == expected


def test_language_on_held_out_texts(spark):
    alphabets = {"aa": "the and of with ing tion", "bb": "der die und ung keit sch"}
    def text(language, seed):
        rng = random.Random(seed)
        return " ".join(rng.choice(alphabets[language].split()) + rng.choice(alphabets[language].split()) for _ in range(60))
    train = spark.createDataFrame([(i, text(l, i), l) for i in range(60) for l in alphabets] + [(99, "x", None)], "doc_id long, text string, lang string")
    rows = [(l, text(l, 1000 + i)) for i in range(20) for l in alphabets] + [("und", None), ("und", "12 !"), ("und", "")]
    tests = spark.createDataFrame(rows, "lang string, text string")
    got = tests.select("lang", identify_language(tests, fit_samples(train)).alias("p")).select("lang", "p.*").collect()
    assert all(r["lang"] == r["lang_pred"] and r["accepted"] == (r["lang"] != "und") and 0 <= r["score"] <= 1 for r in got)


def test_short_texts_are_told_apart_by_what_they_add_to_a_sample():
    # Made-up samples: on texts of a few letters, whole compressed bytes tie.
    rng = random.Random(2)
    parts = {"aa": "the and of with ing tion hat".split(), "bb": "der die und ung keit sch ich".split()}
    samples = {l: " ".join("".join(rng.choices(p, k=rng.randint(1, 2))) for _ in range(4000)) for l, p in parts.items()}
    classifier = CompressionClassifier(samples, 0.002)
    short = [(l, "".join(rng.choices(p, k=4)) + ".") for l, p in parts.items() for _ in range(50)]
    found = [(l, classifier.predict(t)) for l, t in short]
    assert sum(p[2] and p[0] == l for l, p in found) >= 95  # by plain sizes none of them


def test_flow_serves_overlapping_sources():
    # Source 0 can only be served by the shared pattern if source 1 gives it up.
    flow = route({(0, 1): 10, (1,): 10}, [10, 10], 2)
    assert flow == {(0, 1): {0: 10, 1: 0}, (1,): {1: 10}}
    assert weighted_targets([100, 10, 0], [3, 1, 2], 1.5, 2) == pytest.approx([145.0, 20.0, 0.0])


def test_mixing_comes_near_targets(spark):
    rows = [(i, "abc"[i % 3] if i % 10 else None, i % 50) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mix_sources(df, F.array("source"), F.col("size"), F.col("doc_id"))
    for r in mixed.groupBy("doc.source").agg(F.first("target").alias("t"), F.sum("taken").alias("n")).collect():
        assert abs(r["n"] - r["t"]) <= 100
    assert mixed.where("taken > 2 * size").count() == 0 and mixed.count() == 3000


def test_resampling_leaves_out_what_the_target_lacks(spark):
    good = [(i, _prose(i, 80)) for i in range(300)]
    bad = [(1000 + i, _prose(i, 40) + " zzz" * 8 + " " + _prose(i + 7, 40)) for i in range(60)]
    docs = spark.createDataFrame(good + bad + [(2000, None), (2001, "")], "doc_id long, text string")
    drawn = {r["doc_id"] for r in resample(docs, docs.where("doc_id < 150"), 0.7).collect()}
    assert len(drawn) == round(0.7 * 362) and not any(1000 <= i < 1060 for i in drawn)


def test_resampling_weighs_by_the_ratio_of_both_models(spark):
    texts = {1: "a b a c.", 2: "a b, b", 3: "c c d", 4: None, 5: "", 6: "a b a c."}
    def grams(text):
        words = re.findall(r"\w+", text or "")
        return words + list(zip(words, words[1:])) + re.findall(r"[^\w\s]+", text or "")
    raw, target = Counter(g for t in texts.values() for g in grams(t)), Counter(g for i in (1, 2) for g in grams(texts[i]))
    rate = sum(target.values()) / sum(raw.values())
    expected = {i: np.mean([np.log((target[g] + 1) / (raw[g] * rate + 1)) for g in grams(t)]) * 100 if grams(t) else -np.inf
                for i, t in texts.items()}
    docs = spark.createDataFrame([(i, t, 0.0, "x") for i, t in texts.items()], "doc_id long, text string, mean double, rank string")
    got = resample(docs, docs.where("doc_id < 3"), 1.0).collect()
    assert {r["doc_id"]: r["log_weight"] for r in got} == pytest.approx(expected)
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4, 5, 6] and {r["doc_id"] for r in got if r["rank"] > 4} == {4, 5}
    assert resample(docs.limit(0), docs, 0.5).count() == 0


def test_resampling_draws_long_and_short_texts_alike(spark):
    rng = np.random.default_rng(6)
    text = lambda words, first: " ".join(f"w{first + int(w)}" for w in np.minimum(rng.zipf(1.3, words), 5000))
    good = [(i, text(2000 if i % 2 else 60, 0)) for i in range(600)]
    bad = [(1000 + i, text(300, 3)) for i in range(200)]
    docs = spark.createDataFrame(good + bad + [(2000 + i, None if i % 2 else " ") for i in range(100)], "doc_id long, text string")
    drawn = {r["doc_id"] for r in resample(docs, docs.where("doc_id < 300"), 0.5).collect()}
    long, short = (sum(i in drawn for i in range(300 + odd, 600, 2)) / 150 for odd in (1, 0))
    assert abs(long - short) < 0.25 and not any(i >= 2000 for i in drawn), (long, short)


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls: b uses a, c and d use each other, e breaks its schema, f has no answer, g is an answer alone.
    use = lambda x: json.dumps({"q": {"$result": x}})
    calls = [("v", 3, "b", "t", use("a")), ("v", 1, "a", "t", '{ "q": "x" }'), ("v", 1, "a", "t", '{ "q": "x" }'), ("v", 4, "c", "t", use("d")),
             ("v", 5, "d", "t", use("c")), ("v", 6, "e", "t", '{"q": 3}'), ("v", 7, "f", "t", '{"q": "y"}'), ("v", 9, "a", "t", '{"q": "z"}'), (None, 8, "h", "t", "{}")]
    results = [("v", 2, x, f"result {x}") for x in "abcdeg"]
    rows = link_tool_calls(
        spark.createDataFrame(calls, "conv_id string, turn int, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id string, turn int, call_id string, content string"),
        {"t": {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}}}}).collect()
    got = {r["call_id"]: r for r in rows if r["status"] != "conflicting"}
    assert [(r["call_id"], r["turn"], r["step"]) for r in rows if r["status"] == "conflicting"] == [("a", 9, None)]
    assert {k: (r["status"], r["step"]) for k, r in got.items()} == {
        "a": ("ok", 0), "b": ("ok", 1), "c": ("unordered", None), "d": ("unordered", None), "e": ("invalid", 0),
        "f": ("unanswered", 0), "g": ("orphan", None)}
    assert got["a"]["record"] == '{"arguments":{"q":"x"},"id":"a","name":"t","result":"result a"}' and got["a"]["repeats"] == 2


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 16))
    x[300:400] = x[:100] + 0.02 * rng.normal(size=(100, 16))
    x[400:450] = x[0]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)] + [(700, None, 0), (701, [0.0] * 16, 0), (702, [float("nan")] * 16, 1), (703, x[0].tolist(), None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = link_vectors(df, shard_rows=100)
    got = {r["vec_id"]: r for r in found.collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.98) & (np.arange(600)[:, None] % 2 == np.arange(600) % 2)
    true = close.sum(axis=1) - 1
    mine = np.array([got[i]["n_links"] for i in range(600)])
    assert len(got) == 604 and (mine <= true).all() and mine.sum() >= 0.9 * true.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(700, 704))
    assert measure_recall(df.where("vec_id < 600"), found, every=10) >= 0.9


def test_links_within_a_large_group_of_near_copies_are_all_found(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(900, 16))
    x[:400] = x[0] + rng.normal(size=(400, 16)) * 0.07 * np.linalg.norm(x[0]) / 4
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    got = {r["vec_id"]: r["n_links"] for r in link_vectors(df, shard_rows=30).collect()}
    in_blocks = {r["vec_id"]: r["n_links"] for r in link_vectors(df, shard_rows=30, block_rows=150).collect()}
    assert true.sum() > 100_000 and [got[i] for i in range(900)] == [in_blocks[i] for i in range(900)] == true.tolist()


def test_near_copies_without_an_id_are_dropped(spark):
    named, nameless = _prose(21, 3000), _prose(22, 3000)
    rows = [(1, named), (None, named + " end"), (None, nameless), (None, nameless + " end"), (None, nameless), (2, _prose(23, 3000)), (2, named + " fin")]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    got = [(r["doc_id"], r["text"][:200]) for r in kept.collect()]
    assert sorted(got, key=str) == sorted([(1, named[:200]), (None, nameless[:200]), (2, rows[5][1][:200])], key=str)


def test_pipeline_stages_accept_odd_and_empty_tables(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for table in (docs, docs.limit(0)):
        kept = table
        for name, stage in corpus_pipeline.STAGES:
            path = str(tmp_path / f"{name}-{table is docs}")
            stage(spark, kept, odd).write.parquet(path)
            kept = spark.read.parquet(path)
            assert name == "token files" or kept.columns == docs.columns
        assert (kept.count() > 0) == (table is docs)
