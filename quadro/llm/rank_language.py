"""Language identification by rank-order profiles.

A language's profile lists its most frequent letter n-grams (one to three
letters, word ends included) by rank.  A text is compared by the out-of-place
distance: how far the rank of each of its own most frequent n-grams is from
the rank in the profile, a missing one counting as furthest.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadro.llm.text_blocks import frees_memory

#: N-grams in a profile.
PROFILE_SIZE = 400
#: Texts of a language whose n-grams are held apart until they are summed.
MOST_COUNTS = 200
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point: its lower-case letter, or 0 where it is none."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(sys.maxunicode + 1)], np.uint32)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct n-grams, as numbers of 21 bits a letter, and their counts; empty without letters.

    Runs of anything but letters count as one word boundary, which an n-gram may hold at its ends.
    """
    points = _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.int64)
    if not points.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    points = np.concatenate([[0], points, [0]])
    points = points[np.append(True, (points[1:] != 0) | (points[:-1] != 0))]
    pairs = (points[:-1] << 21) | points[1:]
    inner = points[1:-1] != 0
    triples = ((pairs[:-1] << 21) | points[2:])[inner]
    # A boundary before a letter would make a pair look like a single letter; a high bit tells them apart.
    return np.unique(np.concatenate([points[points != 0], pairs | (1 << 42), triples | (1 << 62)]), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray, most: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties by number."""
    return grams[np.lexsort((grams, -counts))[:most]]


class LanguageProfiles:
    """Profiles of the known languages, and the distance of a text to each."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.languages = sorted(profiles)
        self.grams = np.unique(np.concatenate([*profiles.values(), np.zeros(0, np.int64)]))
        self.ranks = np.full((len(self.grams) + 1, len(profiles)), PROFILE_SIZE)
        for k, language in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, profiles[language]), k] = np.arange(len(profiles[language]))

    def _distances(self, text: str | None) -> tuple[np.ndarray, int]:
        """The distance to each language, and the largest possible one: 0 without letters or languages."""
        grams = ranked(*ngram_counts(text or ""))
        if not len(grams) or not self.languages:
            return np.zeros(0), 0
        at = np.searchsorted(self.grams, grams)
        at[at == len(self.grams)] = 0
        at[self.grams[at] != grams] = len(self.grams)
        ranks = self.ranks[at]
        return np.where(ranks < PROFILE_SIZE, np.abs(ranks - np.arange(len(grams))[:, None]), PROFILE_SIZE).sum(0), PROFILE_SIZE * len(grams)

    def strangeness(self, text: str | None) -> float | None:
        """The distance to the nearest language as a share of the largest possible one; None without letters, 0 if no language is known."""
        if not self.languages:
            return 0.0 if len(ngram_counts(text or "")[0]) else None
        distance, largest = self._distances(text)
        return float(distance.min() / largest) if largest else None

    def identify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how clearly it wins: 0 for a tie, 1 for a perfect match."""
        distance, largest = self._distances(text)
        if not largest:
            return UNKNOWN, 0.0
        order = np.argsort(distance, kind="stable")
        nearest = distance[order[0]]
        second = distance[order[1]] if len(order) > 1 else largest
        return self.languages[order[0]], float(1 - nearest / second) if second else 0.0


def _merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of several counts, and their sums."""
    grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([c for _, c in found]), len(grams)).astype(np.int64)


@frees_memory
def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_language: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for text, language in zip(batch["text"], batch["lang"].to_pylist(), strict=True):
            found = by_language.setdefault(language, [])
            found.append(ngram_counts(text.as_py()))
            if len(found) > MOST_COUNTS:
                found[:] = [_merged(found)]
        for language, found in by_language.items():
            grams, counts = _merged(found)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "times"])


def learn_profiles(labelled: DataFrame) -> LanguageProfiles:
    """Learn from all rows of ``labelled(text, lang)``; those without a text or a language teach nothing."""
    counts = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang").mapInArrow(_count_batches, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    places = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "gram"))
    top = counts.withColumn("place", places).where(F.col("place") <= PROFILE_SIZE).orderBy("lang", "place").toPandas()
    return LanguageProfiles({language: own["gram"].to_numpy(np.int64) for language, own in top.groupby("lang")})


@frees_memory
def _identify(batches: Iterator[pa.RecordBatch], profiles) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [profiles.value.identify(text.as_py()) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())], ["doc_id", "lang_pred", "score"])


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs(doc_id, text)``.

    A text that is null or has no letter, and every text if no language is
    known, gives ``und`` with score 0.  Equal texts get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)
    return docs.select("doc_id", "text").mapInArrow(partial(_identify, profiles=shared), "doc_id long, lang_pred string, score double")


@frees_memory
def _strangeness(batches: Iterator[pa.RecordBatch], profiles) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([profiles.value.strangeness(text.as_py()) for text in batch["text"]], pa.float64())], ["strangeness"])


def strangeness_limit(labelled: DataFrame, profiles: LanguageProfiles) -> float:
    """How strange a text in a known language may be, from all rows of ``labelled(text, lang)`` that have both.

    The limit lies halfway between the median of the labelled texts and a text
    that has nothing in common with any profile, or higher where more than one
    labelled text in a thousand lies beyond.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(profiles)
    found = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text").mapInArrow(partial(_strangeness, profiles=shared), "strangeness double")
    median, high = found.agg(F.percentile_approx("strangeness", [0.5, 0.999], 10000)).first()[0] or (1.0, 1.0)
    return max((median + 1) / 2, high)


@frees_memory
def _keep(batches: Iterator[pa.RecordBatch], profiles, limit: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([profiles.value.strangeness(text.as_py()) for text in batch["text"]], pa.float64())
        yield batch.filter(pc.less_equal(found, limit))


def keep_identified(docs: DataFrame, profiles: LanguageProfiles, limit: float = 1.0) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is in a known language.

    Texts without a letter go, and those stranger than ``limit``; see
    :func:`strangeness_limit`.  A limit of 1 keeps every text with a letter, and
    so does a corpus without labelled documents, which has no profiles.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)
    return docs.mapInArrow(partial(_keep, profiles=shared, limit=limit), docs.schema)
