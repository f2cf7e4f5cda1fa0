"""Ranked search for a set of queries: accumulator-limited, a term at a time.

First every document is reduced to the query terms it holds (its postings) and
its length; the corpus statistics come from these.  Then each task searches the
postings it reads, a pool of documents at a time.  It takes a query's terms
rarest first and adds what each gives to the accumulators of the documents that
hold it.  Once the terms still to come cannot lift a new document over the
score at the last place asked for, no accumulator is created any more; those
there are updated to their exact scores.  That score carries over from pool to
pool, so a task creates ever fewer accumulators.  Spark then ranks the best
documents of all tasks.

A score is the sum, over a query's distinct terms, of ``w * (10**9 * tf div
(1000 * tf + 20 * m))``, where ``w`` falls with the number of documents holding
the term and ``m`` grows with the document's length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadro.llm.tables import written
from quadro.llm.text_blocks import TextBlock, Words, text_blocks

#: Queries searched for in one pass over the documents, about.
QUERIES_AT_ONCE = 4096
POOL_POSTINGS = 1 << 21

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_BETWEEN = np.array([chr(b).isascii() and not chr(b).isalnum() for b in range(256)])


def _terms(block: TextBlock) -> tuple[Words, np.ndarray]:
    words = Words(block, between=_BETWEEN)
    return words, words.hashes()


def query_terms(text: str | None) -> np.ndarray:
    """The distinct terms of a query, as hashes."""
    return np.unique(np.concatenate([_terms(block)[1] for block in text_blocks(pa.array([text], pa.string()))]))


def _index(batches: Iterator[pa.RecordBatch], terms) -> Iterator[pa.RecordBatch]:
    """Each document's length in terms, and the query terms in it with their occurrences."""
    wanted = terms.value
    for batch in batches:
        for block in text_blocks(batch["text"]):
            words, hashes = _terms(block)
            at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
            found = np.flatnonzero(wanted[at] == hashes)
            posting, times = np.unique(words.doc[found] * len(wanted) + at[found], return_counts=True)
            ends = np.searchsorted(posting, np.arange(len(block) + 1) * len(wanted)).astype(np.int32)
            columns = [
                batch["doc_id"].slice(block.first, len(block)),
                pa.array(np.diff(words.first)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array((posting % len(wanted)).astype(np.int32))),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(times.astype(np.int64))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "times"])


@dataclass
class Search:
    """What a task needs: the queries' terms, rarest first, the terms' weights and the corpus statistics."""

    queries: list[np.ndarray]
    weights: np.ndarray
    documents: int
    corpus_terms: int
    best: int


class Pool:
    """The postings of some documents, by term, with what each adds to its document's score."""

    def __init__(self, batches: list[pa.RecordBatch], search: Search):
        lengths = np.concatenate([b["n_terms"].to_numpy() for b in batches])
        term = np.concatenate([b["terms"].flatten().to_numpy() for b in batches])
        times = np.concatenate([b["times"].flatten().to_numpy() for b in batches])
        sizes = np.concatenate([b["terms"].value_lengths().to_numpy() for b in batches])
        doc = np.repeat(np.arange(len(lengths)), sizes)
        self.ids = np.concatenate([b["doc_id"].to_numpy() for b in batches])
        length = 50 + 50 * lengths * search.documents // search.corpus_terms
        gain = search.weights[term] * (10**9 * times // (1000 * times + 20 * length[doc]))
        order = np.argsort(term, kind="stable")
        self.doc, self.gain = doc[order], gain[order]
        self.starts = np.searchsorted(term[order], np.arange(len(search.weights) + 1))
        filled = np.flatnonzero(np.diff(self.starts))
        self.most = np.zeros(len(search.weights), np.int64)
        if len(filled):
            self.most[filled] = np.maximum.reduceat(self.gain, self.starts[filled])

    def search(self, terms: np.ndarray, best: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the documents that can be among the ``best`` and score ``least`` or more."""
        terms = terms[self.most[terms] > 0]
        to_come = np.append(np.cumsum(self.most[terms][::-1])[::-1], 0)
        scores = np.zeros(len(self.ids), np.int64)
        alive = None
        for k, term in enumerate(terms):
            own = slice(self.starts[term], self.starts[term + 1])
            doc, gain = self.doc[own], self.gain[own]
            if alive is not None:
                kept = alive[doc]
                doc, gain = doc[kept], gain[kept]
            scores[doc] += gain
            left = to_come[k + 1]
            # Partial scores cannot exceed what the terms so far can give.
            if alive is None and left < max(least, to_come[0] - left):
                if len(scores) > best:
                    least = max(least, int(np.partition(scores, -best)[-best]))
                if left < least:
                    alive = (scores > 0) & (scores + left >= least)
        found = np.flatnonzero((scores > 0) & (scores >= least))
        return self.ids[found], scores[found]


def _search(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    search = shared.value
    top = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(search.queries)

    def add(pool: Pool) -> None:
        for k, terms in enumerate(search.queries):
            ids, scores = top[k]
            least = int(scores[-1]) if len(scores) == search.best else 1
            new_ids, new_scores = pool.search(terms, search.best, least)
            ids, scores = np.concatenate([ids, new_ids]), np.concatenate([scores, new_scores])
            first = np.lexsort((ids, -scores))[: search.best]
            top[k] = ids[first], scores[first]

    waiting, postings = [], 0
    for batch in batches:
        waiting.append(batch)
        postings += len(batch["terms"].flatten())
        if postings >= POOL_POSTINGS:
            add(Pool(waiting, search))
            waiting, postings = [], 0
    if waiting:
        add(Pool(waiting, search))
    query = np.repeat(np.arange(len(top)), [len(ids) for ids, _ in top]).astype(np.int32)
    if len(query):
        yield pa.RecordBatch.from_arrays([pa.array(query), *(pa.array(np.concatenate(c)) for c in zip(*top, strict=True))], ["query", "doc_id", "score"])


def _search_for(docs: DataFrame, items: list, best: int) -> DataFrame:
    spark = docs.sparkSession
    terms = [query_terms(item["text"]) for item in items]
    wanted = np.unique(np.concatenate([np.zeros(1, np.uint64), *terms]))
    shared = spark.sparkContext.broadcast(wanted)
    schema = "doc_id long, n_terms long, terms array<int>, times array<long>"
    postings = written(docs.select("doc_id", "text").mapInArrow(partial(_index, terms=shared), schema).where("n_terms > 0"), "search-postings")
    documents, corpus_terms = postings.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = np.zeros(len(wanted), np.int64)
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()])
    places = [np.searchsorted(wanted, own) for own in terms]
    search = Search([own[np.argsort(holders[own], kind="stable")] for own in places], weights, documents, corpus_terms, best)
    found = postings.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(partial(_search, shared=spark.sparkContext.broadcast(search)), "query int, doc_id long, score long")
    named = spark.createDataFrame([(k, item["item_id"]) for k, item in enumerate(items)], "query int, item_id long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", place).where(F.col("rank") <= best)
    return ranked.join(F.broadcast(named), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, best: int = 50) -> DataFrame:
    """The ``best`` highest-scoring rows of ``docs(doc_id, text)`` for each row of ``items(item_id, text)``.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal
    scores rank by id.  Documents that hold none of the terms have no score and
    are not listed, so an item can have fewer rows, or none if its text is null
    or has no term.  Equal rows of ``items`` count once.  Repeated documents are
    ranked each; one without an id counts in the statistics but is not listed.
    Items are searched for in blocks of about ``QUERIES_AT_ONCE``, which bounds what
    is sent to the tasks, however many there are.
    """
    schema = "item_id long, rank int, doc_id long, score long"
    result = docs.sparkSession.createDataFrame([], schema)
    wanted = items.select("item_id", "text").distinct()
    blocks = math.ceil(wanted.count() / QUERIES_AT_ONCE)
    for block in range(blocks):
        own = wanted.where(F.expr(f"pmod(xxhash64(item_id, text), {blocks})") == block)
        result = result.unionByName(_search_for(docs, own.collect(), best))
    return result
