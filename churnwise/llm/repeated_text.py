"""Remove passages that repeat earlier text, over whole documents and exactly to the word.

A window of ``length`` words is repeated when the same words also start earlier:
in a document with a smaller id, or before it in the same document. Every word
that a repeated window covers is removed.

Documents are split by id into parts of bounded size, and three steps follow:

1. Every window has one representative phrase, the one of its ``PHRASE``-word
   runs with the smallest hash. Equal windows have equal phrases. A phrase that
   represents windows in two places, anywhere, is confirmed as recurring.
2. Each part compiles an Aho-Corasick automaton of the recurring phrases that
   concern it and streams its documents through it, which locates every
   occurrence. Only windows around these are looked at any further.
3. Those windows are counted within and between parts, and each part learns
   which of them repeat. Windows count as equal by 128 bits of hash.

Between steps, parts send each distinct hash once, packed in arrays, so a
passage that very many documents share is as cheap as any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.words import Words, gram_hashes, hash_words, mix, within_texts

#: Words in a phrase. Shorter ones recur by chance, longer ones are more numerous.
PHRASE = 8

_LETTERS = 3  # that stand for a word in an automaton

_PACKED = "bucket int, part int, again boolean, hashes binary"
_PACKED_ARROW = pa.schema([("bucket", pa.int32()), ("part", pa.int32()), ("again", pa.bool_()), ("hashes", pa.binary())])
_TOLD_ARROW = pa.schema([("part", pa.int32()), ("earlier", pa.bool_()), ("hashes", pa.binary())])


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts hashes (a row each, of one or two numbers), and where in it a new one begins."""
    order = np.lexsort(hashes.T)
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order[1:]] != hashes[order[:-1]]).any(axis=1)
    return order, new


def _pack(hashes: np.ndarray, part: int, buckets: int) -> pa.Table:
    """Distinct hashes of a part, those that occur in it ``again`` apart, an array for each range of hash values."""
    order, new = _distinct(hashes)
    first = np.flatnonzero(new)
    hashes, again = hashes[order[first]], np.diff(np.append(first, len(order))) > 1
    bucket = (hashes[:, 0] >> np.uint64(32)).astype(np.int64) * buckets >> 32
    return pa.Table.from_pylist([{"bucket": b, "part": part, "again": more, "hashes": hashes[chosen].tobytes()}
                                 for b, more, chosen in _groups(bucket, again)], _PACKED_ARROW)


def _groups(numbers: np.ndarray, flags: np.ndarray) -> Iterator[tuple[int, bool, np.ndarray]]:
    """Places of each combination of number and flag."""
    keys = numbers.astype(np.int64) * 2 + flags
    order = np.argsort(keys, kind="stable")
    names, first = np.unique(keys[order], return_index=True)
    for name, chosen in zip(names.tolist(), np.split(order, first[1:])):
        yield name // 2, bool(name % 2), chosen


def _unpack(packed: pa.Table, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed["hashes"].to_pylist()), np.uint64).reshape(-1, width)


def _exchange(packed: DataFrame, width: int, to_first: bool) -> DataFrame:
    """Tell each part which of its hashes occur in it again or in a part before it (``earlier``).

    ``to_first`` also tells the first part that has a hash of those after it.
    """
    def meet(table: pa.Table) -> pa.Table:
        hashes = _unpack(table, width)
        sizes = [len(x) // (8 * width) for x in table["hashes"].to_pylist()]
        parts, again = (np.repeat(table[x].to_numpy(), sizes) for x in ("part", "again"))
        by_part = np.argsort(parts, kind="stable")
        order, new = _distinct(hashes[by_part])  # a stable order: equal hashes stay sorted by part
        order = by_part[order]
        told = ~new | again[order]
        if to_first:
            told[:-1] |= ~new[1:]
        hashes, parts, earlier = hashes[order[told]], parts[order[told]], ~new[told]
        return pa.Table.from_pylist([{"part": p, "earlier": before, "hashes": hashes[chosen].tobytes()}
                                     for p, before, chosen in _groups(parts, earlier)], _TOLD_ARROW)

    return packed.groupBy("bucket").applyInArrow(meet, "part int, earlier boolean, hashes binary")


def _representatives(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the phrases that represent a window, and their hashes."""
    phrases = gram_hashes(words.hashes, PHRASE)
    span, inside = length - PHRASE + 1, within_texts(words.first, length)
    n = len(inside)
    if not n:
        return np.zeros(0, np.int64), np.zeros((0, 1), np.uint64)
    least = phrases[:n].copy()
    for k in range(1, span):
        np.minimum(least, phrases[k:k + n], out=least)
    chosen = np.zeros(len(phrases), bool)
    for k in range(span):
        chosen[k:k + n] |= inside & (phrases[k:k + n] == least)
    places = np.flatnonzero(chosen)
    # The smallest hashes of windows are small numbers; mixed again, they spread over all buckets.
    return places, mix(phrases[places])[:, None]


def _window_hashes(words: Words, starts: np.ndarray, length: int) -> np.ndarray:
    """128 bits of hash for the windows that begin at ``starts``."""
    out, factors = np.zeros((2, len(starts)), np.uint64), np.array([[0xD6E8FEB86659FD93], [0xA0761D6478BD642F]], np.uint64)
    both = np.stack([words.hashes, mix(~words.hashes)])
    for k in range(length):
        out *= factors
        out += both[:, starts + k]
    return mix(out).T.copy()


def _spell(codes: np.ndarray) -> str:
    """Write each word's number with three letters, each from an alphabet of its own.

    An automaton looks through a state's next letters one by one, so few
    letters keep it fast; separate alphabets keep matches at word bounds.
    """
    base = 1 + int(np.cbrt(codes.max(initial=0) + 1))
    letters = np.stack([codes // base**2, base + codes // base % base, 2 * base + codes % base], axis=1)
    return (letters.ravel() + 1).astype("<u4").tobytes().decode("utf-32-le")


def _locate(words: Words, recurring: np.ndarray, length: int) -> np.ndarray:
    """Start of every window that holds an occurrence of a recurring phrase."""
    places, phrases = _representatives(words, length)
    values, first = np.unique(phrases, return_index=True)
    places = places[first[np.isin(values, recurring)]]
    if not len(places):
        return places
    text = _spell(np.unique(words.hashes, return_inverse=True)[1])
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for at in places.tolist():
        automaton.add_word(text[at * _LETTERS:(at + PHRASE) * _LETTERS])
    automaton.make_automaton()
    ends = np.fromiter((end for end, _ in automaton.iter(text)), np.int64) // _LETTERS
    found = np.zeros(len(words.hashes) + 1, np.int64)
    found[ends - PHRASE + 2] = 1  # counted from the word after the phrase's first one
    found = np.cumsum(found)
    starts = np.flatnonzero(within_texts(words.first, length))
    return starts[found[starts + length - PHRASE + 1] > found[starts]]


def _repeated(words: Words, told: pa.Table, length: int) -> np.ndarray:
    """Start of every window that repeats an earlier one, of the windows that the part was ``told`` of."""
    known, earlier = _unpack(told, 2), _unpack(told.filter(told["earlier"]), 2)
    starts = np.flatnonzero(within_texts(words.first, length))
    starts = starts[np.isin(gram_hashes(words.hashes, length)[starts], known[:, 0])]
    hashes = _window_hashes(words, starts, length)
    same = np.isin(hashes[:, 1], known[:, 1])
    starts, hashes = starts[same], hashes[same]
    order, new = _distinct(hashes)
    repeated = np.isin(hashes[:, 0], earlier[:, 0]) & np.isin(hashes[:, 1], earlier[:, 1])
    repeated[order[~new]] = True  # equal windows stay in the order of the text
    return starts[repeated]


def _ordered(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _texts(docs: pa.Table) -> pa.Array:
    return pa.concat_arrays(docs["text"].cast(pa.large_string()).chunks) if docs.num_rows else pa.array([], pa.large_string())


def _parts(ids: Column, bounds: list[int]) -> Column:
    """Number of the part that an id falls in; null ids are in the last one."""
    edges = np.array(bounds, np.int64)

    @F.arrow_udf("int")
    def part(values: pa.Array) -> pa.Array:
        places = np.searchsorted(edges, values.fill_null(0).to_numpy(zero_copy_only=False), side="right")
        return pa.array(np.where(values.is_null().to_numpy(zero_copy_only=False), len(edges) + 1, places).astype(np.int32))

    return part(ids)


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20,
                         part_bytes: int = 8 << 20) -> DataFrame:
    """Take repeated windows out of every text: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``.

    Words are runs of anything but ASCII white space; ``kept`` joins those that
    stay by one space. A null or empty text has no words and keeps an empty
    text. Ids are integers; rows with equal ids count as ordered by text, rows
    with a null id come last. ``part_bytes`` bounds the text that a task holds,
    unless one text is longer.
    """
    if length < PHRASE:
        raise ValueError(f"a window has at least {PHRASE} words")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + size // part_bytes
    shares = [k / count for k in range(1, count)]
    bounds = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 20 * count)).first()[0] or [])) if shares else []
    buckets = 1 + size // (32 << 20)
    docs = docs.withColumn("part", _parts(F.col("doc_id"), bounds))
    parts = docs.groupBy("part")

    def represent(key: tuple, texts: pa.Table) -> pa.Table:
        return _pack(_representatives(hash_words(_texts(texts)), length)[1], key[0].as_py(), buckets)

    def locate(key: tuple, texts: pa.Table, recurring: pa.Table) -> pa.Table:
        words = hash_words(_texts(texts))
        starts = _locate(words, _unpack(recurring, 1), length)
        return _pack(_window_hashes(words, starts, length), key[0].as_py(), buckets)

    def remove(key: tuple, texts: pa.Table, told: pa.Table) -> pa.Table:
        texts = _ordered(texts)
        words = hash_words(_texts(texts))
        repeated = _repeated(words, told, length)
        change = np.zeros(len(words.hashes) + 1, np.int64)
        change[repeated] += 1
        change[repeated + length] -= 1
        keep = np.cumsum(change)[:-1] == 0
        raw, kept = words.data.tobytes(), []
        for a, b in zip(words.first[:-1], words.first[1:]):
            chosen = np.flatnonzero(keep[a:b]) + a
            kept.append(b" ".join([raw[s:e] for s, e in zip(words.starts[chosen].tolist(), words.ends[chosen].tolist())]))
        total = np.diff(words.first)
        left = np.diff(np.append(0, np.cumsum(keep))[words.first])
        return pa.table({"doc_id": texts["doc_id"], "n_words": pa.array(total), "n_removed": pa.array(total - left),
                         "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    recurring = _exchange(parts.applyInArrow(represent, _PACKED), width=1, to_first=True)
    windows = parts.cogroup(recurring.groupBy("part")).applyInArrow(locate, _PACKED)
    repeats = _exchange(windows, width=2, to_first=False)
    return parts.cogroup(repeats.groupBy("part")).applyInArrow(
        remove, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 20-word passages that repeat earlier text from all documents; the kept text is given by its SHA-256."""
    kept = remove_repeated_text(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
