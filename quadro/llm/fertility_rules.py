"""Quality rules on words, lines and tokeniser fertility.

Fertility is how a public subword vocabulary takes a text: characters per
token, the share of tokens that fall back to single bytes, and the entropy of
the token distribution.  Ordinary prose of one language keeps to a narrow band
of each; tables of symbols, shouting, random strings and endless repeats do
not.  The bands come from the whole corpus, per language, as robust distances
from the median, so they need no labels.  Copies of a text count once there:
however often a bad text is repeated, it does not widen the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.llm.sentence_pieces import piece_codec
from quadro.llm.tables import free_name, written
from quadro.llm.text_blocks import TextBlock, Words, frees_memory, mix, span_hashes, text_blocks, windows

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: How many robust standard deviations from the median a text may lie, and the least such deviation of each measure.
#: The variance of a short text's measures is larger, by the ratio of this many words to its own.
BAND_WIDTH = 3.0
SHORT_WORDS = 100
LEAST_SPREAD = {"chars_per_token": 0.05, "byte_share": 0.01, "token_entropy": 0.03}
_SYMBOL = np.zeros(256, bool)
_SYMBOL[np.frombuffer(b"#*$%&|<>", np.uint8)] = True


def _sum_by_doc(values: np.ndarray, block: TextBlock) -> np.ndarray:
    """Sum a per-byte measure over each document."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[block.offsets[1:]] - total[block.offsets[:-1]]


def repeated_lines(block: TextBlock, words: Words) -> np.ndarray:
    """Per document: lines that hold a word and equal an earlier line, byte for byte."""
    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(block.data)]
    ends = np.append(starts[1:], len(block.data))
    doc = np.searchsorted(block.offsets, starts, "right") - 1
    ends = np.where(block.data[ends - 1] == 0x0A, ends - 1, ends) if len(ends) else ends
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, doc = starts[filled], ends[filled], doc[filled]
    line = span_hashes(block.data, starts, ends) + mix(doc.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(line, return_index=True)
    return np.bincount(doc, minlength=len(block)) - np.bincount(doc[first], minlength=len(block))


def repeated_words(words: Words, hashes: np.ndarray, width: int = 3) -> np.ndarray:
    """Per document: words inside a run of ``width`` words that the document holds twice or more."""
    docs = len(words.first) - 1
    whole = words.first[words.doc + 1] - np.arange(len(words)) >= width
    if not whole.any():
        return np.zeros(docs, np.int64)
    runs, _ = windows(words, hashes, width)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < width))
    at = np.flatnonzero(whole | np.isin(np.arange(len(words)), words.first[short]))
    runs, at = runs[whole[at]], at[whole[at]]
    _, place, times = np.unique(runs + mix(words.doc[at].astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True)
    inside = np.zeros(len(words), bool)
    for k in range(width):
        inside[at[times[place] > 1] + k] = True
    return np.bincount(words.doc[inside], minlength=docs)


def base_counts(block: TextBlock) -> dict[str, np.ndarray]:
    """Words, characters in words, symbols, repeated lines and words in repeated runs of each document."""
    words = Words(block, fold_case=False)
    return {
        "n_words": np.diff(words.first),
        "word_chars": _sum_by_doc(words.inside & ((block.data & 0xC0) != 0x80), block),
        "n_symbols": _sum_by_doc(_SYMBOL[block.data], block),
        "n_dup_lines": repeated_lines(block, words),
        "n_repeat_words": repeated_words(words, words.hashes()),
    }


def _entropy(ids: np.ndarray) -> float:
    """Entropy of the token distribution over that of as many different tokens (1 for up to one token)."""
    if len(ids) < 2:
        return 1.0
    counts = np.unique(ids, return_counts=True)[1]
    return float(1 - (counts * np.log(counts)).sum() / (len(ids) * np.log(len(ids))))


#: What is measured of each text, beside its digest.
MEASURES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long"} | dict.fromkeys(LEAST_SPREAD, "double")


@frees_memory
def _measure(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    """The rows as they come, with the measures of their ``text`` in one more column."""
    codec = piece_codec(model.value)
    try:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                edges = block.offsets.tolist()
                ids = codec.ids([codec.normalize(block.data[a:b].tobytes())[0] for a, b in zip(edges[:-1], edges[1:], strict=True)])
                tokens = np.maximum([len(i) for i in ids], 1)
                measures = base_counts(block) | {
                    "chars_per_token": _sum_by_doc((block.data & 0xC0) != 0x80, block) / tokens,
                    "byte_share": np.array([codec.is_byte[i].sum() for i in ids]) / tokens,
                    "token_entropy": np.array([_entropy(i) for i in ids]),
                }
                own = batch.slice(block.first, len(block))
                column = pa.StructArray.from_arrays([pa.array(measures[name]) for name in MEASURES], list(MEASURES))
                yield pa.RecordBatch.from_arrays([*own.columns[:-1], column], own.schema.names)
    finally:
        codec.forget()


def _measured(docs: DataFrame, model_file: str) -> tuple[DataFrame, str]:
    """``docs``, which hold ``text`` and ``lang``, with a struct of the text's measures, and the struct's name."""
    own = free_name(docs, "measures")
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())
    empty = F.lit(None).cast("struct<" + ",".join(f"{name}:{kind}" for name, kind in MEASURES.items()) + ">")
    rows = docs.withColumn(own, empty)
    measured = rows.mapInArrow(partial(_measure, model=model), rows.schema)
    failed = F.expr(f"{own}.n_words < {LEAST_WORDS} OR 100 * {own}.n_repeat_words > {MOST_REPEATED_PERCENT} * {own}.n_words")
    return measured.withColumn(own, F.col(own).withField("base_failed", failed).withField("digest", F.xxhash64("text"))), own


def _with_verdict(measured: DataFrame, own: str) -> DataFrame:
    """Add ``kept`` to the measures of a written table; every language's bands, a small row, go to all tasks."""
    lang, bands = free_name(measured, "band_lang"), free_name(measured, "bands")
    distinct = measured.select(F.col("lang").alias(lang), f"{own}.*").where("NOT base_failed").groupBy(lang, "digest").agg(*(F.first(m).alias(m) for m in LEAST_SPREAD))
    quartiles = distinct.groupBy(lang).agg(F.struct(*(F.percentile_approx(m, [0.25, 0.5, 0.75], 10000).alias(m) for m in LEAST_SPREAD)).alias(bands))
    inside = F.lit(True)
    for measure, least in LEAST_SPREAD.items():
        band, value = F.col(bands)[measure], F.col(own)[measure]
        # The distance between quartiles of a normal distribution is 1.35 standard deviations.
        spread = F.greatest((band[2] - band[0]) / 1.35, F.lit(least))
        inside &= F.abs(value - band[1]) <= BAND_WIDTH * spread * F.sqrt(1 + SHORT_WORDS / F.greatest(F.col(own)["n_words"], F.lit(1)))
    joined = measured.join(F.broadcast(quartiles), F.col("lang").eqNullSafe(F.col(lang)), "left").drop(lang)
    return joined.withColumn(own, F.col(own).withField("kept", ~F.col(own)["base_failed"] & F.coalesce(inside, F.lit(True)))).drop(bands)


def judge_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Judge every row of ``docs(doc_id, text, lang)``.

    Returns the counts of :func:`base_counts`, the three fertility measures,
    ``base_failed`` (under 50 words, or over half of them in repeated runs of
    three) and ``kept``: false if the base rules or any band of the language
    rejects the text.  A null text counts as empty and fails; a null ``lang``
    is a language of its own.  A language whose texts all fail the base rules
    has no band.
    """
    measured, own = _measured(docs.select("doc_id", "text", "lang"), model_file)
    judged = _with_verdict(written(measured.drop("text"), "fertility"), own)
    return judged.select("doc_id", "lang", f"{own}.*").drop("digest")


def keep_good_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`judge_documents` keeps.

    They are written once with their measures, and stay where they are.
    """
    measured, own = _measured(docs, model_file)
    return _with_verdict(written(measured, "judged-documents"), own).where(F.col(own)["kept"]).select(*docs.columns)
