"""Packing documents into training windows of several lengths, without padding.

Each document goes to the shortest context size that holds it.  Windows are
opened for the longest documents first; the gap after a document is filled by
the longest whole documents of shorter tiers that fit, and its last bit by
cutting one more.  Windows are therefore full.  Documents longer than the
longest context are cut into full windows first.

Packing needs no shuffle: every task packs the rows it reads, a bounded pool at
a time, and carries what does not fill a window into the next pool.  What is
left at the end of a task is cut into ever smaller powers of two.  The windows
of a pool are dealt to step groups with nearly equal numbers of tokens.
"""

from __future__ import annotations

import os
import string
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache, partial
from heapq import heapify, heapreplace
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quadro.llm.text_blocks import TextBlock, frees_memory, text_blocks
from quadro.llm.token_cache import TokenCache

CONTEXTS = (512, 1024, 2048, 4096)
POOL_TOKENS = 1 << 20
STEP_TOKENS = 1 << 17
#: New words that the tokenizer gets as one text.
LINE_WORDS = 200
_LETTER, _MARK = np.zeros((2, 256), bool)
_LETTER[list((string.ascii_letters + string.digits).encode())] = True
_MARK[list(string.punctuation.encode())] = True

#: A piece of a document: its length, the document's place in the pool, and where the piece starts in it.
Piece = tuple[int, int, int]


def _fill(pool: list[Piece], size: int) -> list[Piece]:
    """Take pieces of exactly ``size`` tokens from a pool (sorted by length) that holds at least as many."""
    window, gap = [pool.pop()] if pool[-1][0] <= size else [], size
    gap -= sum(p[0] for p in window)
    while gap:
        at = bisect_right(pool, (gap, 1 << 62, 0)) - 1
        if at >= 0:
            piece = pool.pop(at)
        else:  # nothing whole fits: cut the shortest document left
            length, doc, start = pool.pop(0)
            piece = (gap, doc, start)
            insort(pool, (length - gap, doc, start + gap))
        window.append(piece)
        gap -= piece[0]
    return window


def pack(pool: list[Piece], contexts: tuple[int, ...] = CONTEXTS, last: bool = False) -> list[tuple[int, list[Piece]]]:
    """Take full windows ``(size, pieces)`` from a pool; what fills none stays in it, unless this is the ``last`` call."""
    windows, longest = [], contexts[-1]
    for length, doc, start in [p for p in pool if p[0] > longest]:
        whole = length // longest * longest
        windows += [(longest, [(longest, doc, start + k)]) for k in range(0, whole, longest)]
        pool.remove((length, doc, start))
        if length > whole:
            pool.append((length - whole, doc, start + whole))
    pool.sort()
    left = sum(p[0] for p in pool)
    while pool:
        size = next(c for c in contexts if c >= pool[-1][0])
        if left < size:
            if not last:
                break
            size = 1 << (left.bit_length() - 1)
        windows.append((size, _fill(pool, size)))
        left -= size
    return windows


def step_groups(sizes: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """Deal windows to groups of about ``step_tokens``, each to the lightest group, long windows first."""
    groups = [(0, k) for k in range(max(1, round(sum(sizes) / step_tokens)))]
    heapify(groups)
    dealt = [0] * len(sizes)
    for at in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        tokens, dealt[at] = groups[0]
        heapreplace(groups, (tokens + sizes[at], dealt[at]))
    return dealt


class WordTokenizer:
    """Encodes texts word by word, each distinct word once.

    A word and the punctuation after it are told apart, and so are letters A to
    Z from nothing but their case, if the tokenizer does the same: then far
    fewer words are distinct.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        self._own = Tokenizer.from_str(tokenizer)
        self._added = [t.content.lower().encode() for t in self._own.get_added_tokens_decoder().values()]
        letters, marks = string.ascii_letters + string.digits, string.punctuation
        single = dict(zip(letters + marks, self._encode([*letters.lower(), *marks]), strict=True))
        pairs = [a + b for a in letters for b in marks]
        self._parts = all(ids == single[a] + single[b] for (a, b), ids in zip(pairs, self._encode(pairs), strict=True))
        vocabulary, ending = self._own.get_vocab(), getattr(self._own.model, "end_of_word_suffix", None)
        self._last = np.zeros(max(vocabulary.values()) + 1, bool)
        self._last[[k for token, k in vocabulary.items() if ending and token.endswith(ending)]] = True
        self.cache = TokenCache(self._encode_words)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._own.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each word; words of letters go in lines, whose ids are parted where a word's last id stands."""
        texts = [w.decode() for w in words]
        places = [k for k, text in enumerate(texts) if text.isalpha()] if self._last.any() else []
        lines = [places[k : k + LINE_WORDS] for k in range(0, len(places), LINE_WORDS)]
        found: list[list[int] | None] = [None] * len(texts)
        for line, ids in zip(lines, self._encode([" ".join([texts[k] for k in line]) for line in lines]), strict=True):
            ends = (np.flatnonzero(self._last[ids]) + 1).tolist()
            if len(ends) == len(line):  # else the tokenizer parts one of these words
                for k, a, b in zip(line, [0, *ends], ends, strict=False):
                    found[k] = ids[a:b]
        others = [k for k, ids in enumerate(found) if ids is None]
        for k, ids in zip(others, self._encode([texts[k] for k in others]), strict=True):
            found[k] = ids
        return found

    def _words(self, whole: bytes, parted: bytes) -> list[bytes]:
        # Accents that follow their letter may join it, and added tokens hold punctuation: such texts stay as they are.
        if b"\xcc" in parted or b"\xcd" in parted or any(token in whole.lower() for token in self._added):
            return whole.split()
        return parted.lower().split()

    def ids(self, block: TextBlock) -> list[np.ndarray]:
        """The ids of each document of a block."""
        edges = block.offsets.tolist()
        texts = [block.data[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
        if not self._parts:
            return self.cache.ids([t.split() for t in texts])
        after = np.flatnonzero(_MARK[block.data[1:]] & _LETTER[block.data[:-1]]) + 1
        data = np.insert(block.data, after, 0x20)
        edges = (block.offsets + np.searchsorted(after, block.offsets)).tolist()
        return self.cache.ids([self._words(t, data[a:b].tobytes()) for t, a, b in zip(texts, edges[:-1], edges[1:], strict=True)])


@lru_cache(maxsize=2)
def _word_tokenizer(tokenizer: str) -> WordTokenizer:
    return WordTokenizer(tokenizer)


_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()), ("offset", pa.int64()), ("context", pa.int32()), ("step_id", pa.int64()),
    ]
)


class _TaskPacker:
    """Packs one task's documents pool by pool; ids of windows and steps start with the partition's number."""

    def __init__(self, partition: int):
        self.base, self.sequences, self.steps = partition << 40, 0, 0
        self.docs: dict[int, tuple[int | None, np.ndarray]] = {}
        self.pool: list[Piece] = []
        self.tokens = self.seen = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs[self.seen] = (doc_id, ids)
        self.pool.append((len(ids), self.seen, 0))
        self.seen += 1
        self.tokens += len(ids)

    def flush(self, last: bool = False) -> pa.RecordBatch:
        windows = pack(self.pool, last=last)
        rows = []
        for (size, pieces), step in zip(windows, step_groups([s for s, _ in windows]), strict=True):
            offset = 0
            for length, doc, start in pieces:
                doc_id, ids = self.docs[doc]
                own = ids[start : start + length].astype("<u4").tobytes()
                rows.append((doc_id, start, length, own, len(ids), self.base + self.sequences, offset, size, self.base + self.steps + step))
                offset += length
            self.sequences += 1
        self.steps += 1 + max((r[-1] - self.base - self.steps for r in rows), default=-1)
        self.docs = {p[1]: self.docs[p[1]] for p in self.pool}
        self.tokens = sum(p[0] for p in self.pool)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True) if rows else [[]] * len(_SCHEMA), _SCHEMA, strict=True)], schema=_SCHEMA)


@frees_memory
def _pack_task(batches: Iterator[pa.RecordBatch], tokenizer, end_id: int) -> Iterator[pa.RecordBatch]:
    words, packer = _word_tokenizer(tokenizer.value), _TaskPacker(TaskContext.get().partitionId())
    try:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                for doc_id, ids in zip(batch["doc_id"].slice(block.first, len(block)).to_pylist(), words.ids(block), strict=True):
                    packer.add(doc_id, np.append(ids, np.int32(end_id)))
                if packer.tokens >= POOL_TOKENS:
                    yield packer.flush()
        yield packer.flush(last=True)
    finally:
        words.cache.clear()


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Tokenise every row of ``docs(doc_id, text)``, end it with ``end_id`` and pack it.

    Returns a row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, ``context``
    (the sequence's length, a power of two that its pieces fill) and
    ``step_id``.  A null or empty text is the end id alone; repeated rows are
    packed like any other.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, context int, step_id long"
    return docs.select("doc_id", "text").mapInArrow(partial(_pack_task, tokenizer=tokenizer, end_id=end_id), schema)
