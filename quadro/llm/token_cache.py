"""Token ids of text chunks, each distinct chunk encoded once per worker.

Subword tokenizers never join text across a word boundary, so a text's ids are
its chunks' ids end to end.  Most chunks of a corpus repeat; looking them up
costs a small part of encoding them again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np

#: Chunks remembered at a time; a full table starts anew, which bounds its memory to about 200 MB.
MOST_CHUNKS = 1_200_000


class _Places(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __init__(self):
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, key: bytes) -> int:
        place = self[key] = len(self)
        self.new.append(key)
        return place


class TokenCache:
    """Encodes sequences of chunks with ``encode``, which takes the chunks not seen before.

    Workers outlive their tasks, so a task calls ``clear`` when it ends; else
    its chunks would take memory from whatever the worker does next.
    """

    def __init__(self, encode: Callable[[list[bytes]], Iterable[Sequence[int]]], most_chunks: int = MOST_CHUNKS):
        self._encode, self._most_chunks = encode, most_chunks
        self.clear()

    def __len__(self) -> int:
        """How many chunks are remembered."""
        return len(self._places)

    def clear(self) -> None:
        """Forget all chunks."""
        self._places = _Places()
        self._ids, self._starts, self._lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def ids(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """The ids of each text, given as its list of chunks."""
        if len(self._places) > self._most_chunks:
            self.clear()
        at = [np.fromiter(map(self._places.__getitem__, chunks), np.int64, len(chunks)) for chunks in texts]
        if self._places.new:
            self._learn()
        return [self._gather(places) for places in at]

    def _learn(self) -> None:
        encoded = list(self._encode(self._places.new))
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter((i for ids in encoded for i in ids), np.int32, int(lengths.sum()))
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
        self._lengths = np.concatenate([self._lengths, lengths])
        self._ids = np.concatenate([self._ids, flat])
        self._places.new = []

    def _gather(self, places: np.ndarray) -> np.ndarray:
        lengths = self._lengths[places]
        begin = np.cumsum(lengths) - lengths
        return self._ids[np.repeat(self._starts[places] - begin, lengths) + np.arange(lengths.sum())]
