"""Token ids of whole texts, encoding each distinct piece of text once.

Real tokenizers never merge across some boundaries, for instance between a
letter and the space after it. Texts are cut there; a piece that was seen
before takes its ids from a table, and only new pieces go to the tokenizer.
The ids are those that the tokenizer gives for the whole text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from churnwise.llm.words import span_hashes, text_bytes


def take_runs(offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``offset .. offset + length - 1`` of every run, one run after another."""
    ends = np.cumsum(lengths)
    return np.repeat(offsets - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class PieceTable:
    """Token ids (or only their number) by piece, kept between batches of a worker.

    ``cuts`` marks, for a byte buffer, where a piece may begin; ``encode`` maps a
    list of pieces to lists of ids. The table starts anew beyond ``most`` pieces,
    which bounds its memory and changes no result.
    """

    def __init__(self, cuts: Callable[[np.ndarray], np.ndarray], encode: Callable[[list[bytes]], list[list[int]]],
                 most: int = 3_000_000) -> None:
        self.cuts, self.encode, self.most = cuts, encode, most
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.offsets, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        """Add new pieces under their keys, which ascend."""
        encoded = self.encode(pieces)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter((i for x in encoded for i in x), np.uint32, int(lengths.sum()))
        at = np.searchsorted(self.keys, keys)
        self.offsets = np.insert(self.offsets, at, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.ids = np.concatenate([self.ids, ids])
        self.keys = np.insert(self.keys, at, keys)

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The table's row of each piece of the texts in turn, and the first piece of each text."""
        data, bounds = text_bytes(texts)
        begins = self.cuts(data)
        begins[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        keys, example, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > self.most:
            self.clear()
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        new = self.keys[at] != keys if len(self.keys) else np.ones(len(keys), bool)
        if new.any():
            raw = data.tobytes()
            self.learn(keys[new], [raw[a:b] for a, b in zip(starts[example[new]].tolist(), ends[example[new]].tolist())])
        return np.searchsorted(self.keys, keys)[which], np.searchsorted(starts, bounds)

    def token_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in turn, and each text's number of ids."""
        rows, first = self.look_up(texts)
        return self.ids[take_runs(self.offsets[rows], self.lengths[rows])], self._sums(self.lengths[rows], first)

    def token_counts(self, texts: pa.Array) -> np.ndarray:
        """Each text's number of ids."""
        rows, first = self.look_up(texts)
        return self._sums(self.lengths[rows], first)

    @staticmethod
    def _sums(lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(lengths))[first])
