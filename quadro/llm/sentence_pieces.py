"""SentencePiece encoding that keeps source offsets, and decoding.

A text is normalised through the model's compiled character map: at each
position the longest rule that matches replaces its source, and every
normalised byte remembers the source byte it came from.  The pieces cover the
normalised text, so each projects back to the span of original UTF-8 bytes it
stands for.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from quadro.llm.text_blocks import text_blocks
from quadro.llm.token_cache import TokenCache

SPACE = "▁".encode()
CACHED_CHUNKS = 400_000
_CHUNK = re.compile(rb"(?:\xe2\x96\x81)+(?:(?!\xe2\x96\x81).)*", re.DOTALL)


def read_character_map(compiled: bytes) -> dict[bytes, bytes]:
    """The replacement rules of a compiled character map: a double-array trie, then its null-ended replacements."""
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled[4 : 4 + size], np.uint32)
    texts = compiled[4 + size :]
    rules: dict[bytes, bytes] = {}
    labels = np.arange(1, 256, dtype=np.uint32)
    pending = [(0, b"")]
    while pending:
        place, source = pending.pop()
        unit = int(units[place])
        base = place ^ ((unit >> 10) << ((unit & 512) >> 6))
        if source and unit & 256:
            start = int(units[base]) & 0x7FFFFFFF
            rules[source] = texts[start : texts.index(b"\0", start)]
        children = base ^ labels.astype(np.int64)
        inside = children < len(units)
        there = np.where(inside, units[np.where(inside, children, 0)], 0)
        for label in labels[inside & ((there & 0x800000FF) == labels)].tolist():
            pending.append((base ^ label, source + bytes([label])))
    return rules


class PieceCodec:
    """Encodes and decodes with one model.

    The model needs byte fallback, so that every piece has a known length, and
    no user-defined symbols; others are refused.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        kinds = np.array([p.type for p in proto.pieces])
        if not proto.trainer_spec.byte_fallback or (kinds == 4).any():
            raise ValueError("the model needs byte fallback and no user-defined symbols")
        self.is_byte = kinds == 6
        self.piece_bytes = np.where(self.is_byte, 1, [len(p.piece.encode()) for p in proto.pieces])
        self.rules = read_character_map(proto.normalizer_spec.precompiled_charsmap)
        self._longest = max(map(len, self.rules), default=0)
        first = sorted({r.decode(errors="ignore")[:1] for r in self.rules} - {""})
        self._candidate = re.compile("[" + re.escape("".join(first)) + "]") if first else None
        self._spec = proto.normalizer_spec
        self._suffix = proto.trainer_spec.treat_whitespace_as_suffix
        self._plain = self._spec.add_dummy_prefix and not self._suffix
        crossing = any(re.search("[^▁]▁", p.piece) for p in proto.pieces)
        # The text that the second processor gets is normalised already.
        own = sentencepiece_model_pb2.ModelProto.FromString(model)
        own.normalizer_spec.precompiled_charsmap = b""
        own.normalizer_spec.add_dummy_prefix = own.normalizer_spec.remove_extra_whitespaces = own.normalizer_spec.escape_whitespaces = False
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=own.SerializeToString())
        self._cache = None if crossing or not self._plain else TokenCache(lambda new: self._pieces.encode([(SPACE + c).decode() for c in new], num_threads=1), CACHED_CHUNKS)

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes, and its end, the source byte it came from."""
        data, source = self._replaced(text)
        space = data == 0x20
        if self._spec.remove_extra_whitespaces:
            kept = ~(space & np.append(True, space[:-1]))
            if len(data) and kept.any():
                last = np.flatnonzero(~space)
                kept[last[-1] + 1 :] = False
            data, source, space = data[kept], source[kept], space[kept]
        if not len(data):
            return b"", np.array([len(text)])
        normal = data.tobytes()
        widths = np.ones(len(data), np.int64)
        if self._spec.escape_whitespaces:
            normal, widths[space] = normal.replace(b" ", SPACE), len(SPACE)
        source = np.repeat(source, widths)
        if self._spec.add_dummy_prefix:
            mark = SPACE if self._spec.escape_whitespaces else b" "
            pad = np.full(len(mark), len(text) if self._suffix else source[0])
            normal, source = (normal + mark, np.append(source, pad)) if self._suffix else (mark + normal, np.append(pad, source))
        return normal, np.append(source, len(text))

    def _replaced(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(text, np.uint8)
        if not self._candidate:
            return data, np.arange(len(text))
        parts, sources, done = [], [], 0
        decoded = text.decode()
        places = np.cumsum((data & 0xC0) != 0x80) if len(data) else data
        starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(text)) if len(places) else places
        for found in self._candidate.finditer(decoded):
            at = int(starts[found.start()])
            if at < done:
                continue
            rule = next((text[at : at + k] for k in range(min(self._longest, len(text) - at), 0, -1) if text[at : at + k] in self.rules), None)
            if rule is None:
                continue
            new = self.rules[rule]
            parts += [text[done:at], new]
            sources += [np.arange(done, at), np.full(len(new), at)]
            done = at + len(rule)
        parts.append(text[done:])
        sources.append(np.arange(done, len(text)))
        return np.frombuffer(b"".join(parts), np.uint8), np.concatenate(sources)

    def ids(self, normalized: list[bytes]) -> list[np.ndarray]:
        """The piece ids of normalised texts."""
        if self._cache is None:
            return [np.array(x, np.int32) for x in self._pieces.encode([t.decode() for t in normalized], num_threads=1)]
        chunks = []
        for text in normalized:
            own = text.split(SPACE)[1:]
            # A run of spaces stays together with the word after it.
            chunks.append([c[len(SPACE) :] for c in _CHUNK.findall(text)] if b"" in own else own)
        return self._cache.ids(chunks)

    def forget(self) -> None:
        """Free the ids remembered since the task began."""
        if self._cache is not None:
            self._cache.clear()

    def spans(self, ids: np.ndarray, source: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The source bytes, start and end, that each piece stands for."""
        ends = np.cumsum(self.piece_bytes[ids])
        return source[ends - self.piece_bytes[ids]], source[ends]


@lru_cache(maxsize=2)
def piece_codec(model: bytes) -> PieceCodec:
    """The codec of a model, built once per worker."""
    return PieceCodec(model)


def lists(values: list[np.ndarray]) -> pa.Array:
    """An Arrow column of integer lists."""
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*values, np.zeros(0, np.int32)]).astype(np.int32)))


def _encode(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    codec = piece_codec(model.value)
    try:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                edges = block.offsets
                normal, source = zip(*(codec.normalize(block.data[a:b].tobytes()) for a, b in zip(edges[:-1], edges[1:], strict=True)), strict=True)
                ids = codec.ids(list(normal))
                starts, ends = zip(*map(codec.spans, ids, source), strict=True)
                decoded = codec.decoder.decode([i.tolist() for i in ids], num_threads=1)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(block.first, len(block)), lists(ids), lists(starts), lists(ends), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "starts", "ends", "decoded"],
                )
    finally:
        codec.forget()


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every row of ``docs(doc_id, text)`` without begin or end ids.

    Returns ``doc_id``, ``ids``, ``starts`` and ``ends`` (the original UTF-8
    bytes each piece stands for; the space put before the text has an empty
    span) and ``decoded``.  A null or empty text has no ids and decodes to an
    empty one.  Repeated rows and ids are encoded like any other.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())
    schema = "doc_id long, ids array<int>, starts array<int>, ends array<int>, decoded string"
    return docs.select("doc_id", "text").mapInArrow(partial(_encode, model=model), schema)
