"""Vectorised reading of whole texts inside Spark tasks.

A column of texts reaches a Python task as one Arrow byte buffer.  ``text_blocks``
cuts it, between documents only, into blocks of a quarter megabyte; ``Words`` finds
and hashes every word of a block with a fixed number of numpy passes, so no
Python string is made per word.  A word is a run of bytes outside space, tab and
the four line and page breaks after tab; letters A to Z count as a to z.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa

#: A pass makes arrays of eight times a block's bytes: small blocks keep a worker's memory low, and the arrays in the processor's cache.
BLOCK_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUE = np.random.RandomState(20240229).randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_RUN_STEP = np.uint64(0xD6E8FEB86659FD93)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(kind: str, size: int) -> np.ndarray:
    """Powers of the rolling hash's step (or of its inverse) modulo 2**64, kept per worker."""
    table = _powers[kind]
    if len(table) < size:
        step = np.full(max(size, BLOCK_BYTES + 1), _STEP if kind == "up" else _STEP_INVERSE, np.uint64)
        step[0] = 1
        table = _powers[kind] = np.multiply.accumulate(step)
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of bytes, the same for equal slices everywhere."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _power_table("up", len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power_table("down", len(data) + 1)[starts])


def frees_memory(task: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """For functions on a task's batches: at the end, give Arrow's free memory back, which an idle worker would keep."""

    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch], **shared) -> Iterator[pa.RecordBatch]:
        yield from task(batches, **shared)
        pa.default_memory_pool().release_unused()

    return run


class TextBlock:
    """Consecutive whole documents: their bytes, and the byte offset at which each starts and ends."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a text column into blocks of about ``max_bytes``; a longer document is a block of its own.

    A null text has no bytes, like an empty one.
    """
    if len(texts) == 0:
        return
    wide = pa.types.is_large_string(texts.type)
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        end = min(end, len(texts))
        yield TextBlock(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at], at)
        at = end


class Words:
    """The words of a block: byte ``starts`` and ``ends``, ``doc`` of each, and ``first``: each document's first word.

    ``between`` marks the bytes that part words.
    """

    def __init__(self, block: TextBlock, fold_case: bool = True, between: np.ndarray = _SPACE):
        data = _LOWER[block.data] if fold_case else block.data
        inside = ~between[data]
        edges = block.offsets[:-1][np.diff(block.offsets) > 0]
        before = np.empty_like(inside)
        before[1:], before[:1] = inside[:-1], False
        before[edges] = False
        self.starts = np.flatnonzero(inside & ~before)
        after = np.empty_like(inside)
        after[:-1], after[-1:] = inside[1:], False
        after[edges[1:] - 1] = False
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.data, self.inside = data, inside
        self.first = np.searchsorted(self.starts, block.offsets)
        self.doc = np.repeat(np.arange(len(block)), np.diff(self.first))

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same for equal words everywhere."""
        return span_hashes(self.data, self.starts, self.ends)


def windows(words: Words, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words within a document, and where each document's runs start.

    A document with fewer words, but at least one, has one run: all its words.
    """
    if not len(hashes):
        return np.zeros(0, np.uint64), np.zeros(len(words.first), np.int64)
    counts = np.diff(words.first)
    room = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    runs = room[: len(hashes)].copy()
    for k in range(1, width):
        runs *= _RUN_STEP
        runs += room[k : k + len(hashes)]
    keep = words.first[words.doc + 1] - np.arange(len(hashes)) >= width
    short = (counts > 0) & (counts < width)
    for doc in np.flatnonzero(short):
        own = hashes[words.first[doc] : words.first[doc + 1]]
        runs[words.first[doc]] = np.bitwise_xor.reduce(mix(own + np.arange(1, len(own) + 1, dtype=np.uint64)))
    keep[words.first[:-1][short]] = True
    first = np.concatenate([[0], np.cumsum(np.where(short, 1, np.maximum(counts - width + 1, 0)))])
    return mix(runs[keep]), first
