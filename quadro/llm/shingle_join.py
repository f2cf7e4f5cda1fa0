"""Near-duplicate documents by a similarity join on word shingles.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches 0.8.  The join never compares all pairs:

1. Documents with equal sets become one node.
2. Each node puts its shingles in one global order, rare ones first.  Two sets
   that link must share a shingle in the first ninth of the smaller and the
   first fifth of the larger one, and their sizes must be close.  Nodes are
   grouped by such matches.  Common passages come last in the order and hardly
   ever reach a prefix.
   Where only a few nodes share a shingle, each pair is first held against the
   two sets' histograms, which bound how much they can share.
3. Inside a group, length, suffix and positional filters discard most pairs;
   what is left is counted exactly, each pair once, and pairs already connected
   are skipped.  Only links that connect something new leave the task.

A group too large for one task is cut into parts.  A few of its nodes go to all
parts and tie them together; then the nodes still outside the main class meet
every part.  No pair that could link is left out, and no task holds more than
two parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.llm.tables import linked_groups, passing_tables, with_labels, written
from quadro.llm.text_blocks import Words, frees_memory, mix, text_blocks, windows

SHINGLE_WORDS = 5
#: Text that is cut into words at a time; a worker keeps several times eight bytes for each of these.
SET_BYTES = 1 << 18
#: Shingles whose frequency ranks them in the global order; all others count as rare.
COMMON_SHINGLES = 1 << 20
#: Shingles (eight bytes each) that one task compares at a time.
PART_SHINGLES = 1 << 20
PIVOTS = 64
BINS = 16
#: Largest ratio of linked sizes, and of the sizes that one node may stand for while nodes are grouped.
RATIO, STAND_IN = 1.25, 1.1
#: Nodes that may share a shingle for each of their pairs to be looked at on its own.
FEW = 8
#: Shingles per bin of the histogram that describes a set.
BIN_SHINGLES = 4
#: Marks of a node's place among those that share a shingle; see :func:`_postings`.
FOR_OTHERS, BEYOND = 1, 2


def _sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Each document's row and its distinct shingle hashes, ascending."""
    for block in text_blocks(texts, SET_BYTES):
        words = Words(block)
        runs, first = windows(words, words.hashes(), SHINGLE_WORDS)
        for i in range(len(block)):
            own = np.sort(runs[first[i] : first[i + 1]])
            yield block.first + i, own[np.append(True, own[1:] != own[:-1])] if len(own) else own


def _node(shingles: np.ndarray) -> int:
    """An id shared by equal sets (and, beyond 2**63 chance, by no others)."""
    return int(mix(np.bitwise_xor.reduce(mix(shingles)) + np.array([len(shingles)], np.uint64))[0] >> np.uint64(1))


def _in_order(shingles: np.ndarray, common: np.ndarray, level: np.ndarray) -> np.ndarray:
    """The set in the global order, as ascending numbers: the frequency level on top, the hash below."""
    ordered = shingles >> np.uint64(8)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        ordered |= np.where(common[at] == shingles, level[at], 0).astype(np.uint64) << np.uint64(56)
    return np.sort(ordered)


def _prefix_length(size):
    """How many of a set's first shingles must hold one shared with any set it links to."""
    return size - (4 * size + 4) // 5 + 1


def _histogram(shingles: np.ndarray) -> bytes:
    """Shingles per bin of their hash; the number of bins is a power of two, so that two histograms can be aligned."""
    bits = max(0, (len(shingles) // BIN_SHINGLES).bit_length() - 1)
    bins = (shingles >> np.uint64(63 - bits)) >> np.uint64(1)
    return np.bincount(bins.astype(np.int64), minlength=1 << bits).astype(np.uint16).tobytes()


def most_shared(one: bytes, other: bytes) -> int:
    """An upper bound for how many shingles two sets share, from their histograms."""
    a, b = sorted((np.frombuffer(h, np.uint16).astype(np.int64) for h in (one, other)), key=len)
    return int(np.minimum(a, b.reshape(len(a), -1).sum(1)).sum())


@frees_memory
def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(s), _node(s), _histogram(s)) if len(s) else (0, None, None) for _, s in _sets(batch["text"])]
        columns = [pa.array([x[k] for x in sets], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_shingles", "node", "histogram"])


@frees_memory
def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several documents of a batch hold, with how many do."""
    for batch in batches:
        found = np.concatenate([np.zeros(0, np.uint64), *(s for _, s in _sets(batch["text"]))])
        found.sort()
        # Most shingles occur once, so only those equal to the one before are copied.
        shingle, count = np.unique(found[1:][found[1:] == found[:-1]], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(shingle.view(np.int64)), pa.array(count.astype(np.int64) + 1)], ["shingle", "documents"])


def common_shingles(docs: DataFrame, most: int = COMMON_SHINGLES) -> tuple[np.ndarray, np.ndarray]:
    """The at most ``most`` shingles that the most documents hold, and their frequency levels 1 to 255.

    Only the order depends on this table, not which documents link, so
    shingles that repeat in no batch may be missing.
    """
    counts = written(docs.select("text").mapInArrow(_repeated, "shingle long, documents long").groupBy("shingle").agg(F.sum("documents").alias("documents")), "shingle-counts")
    by_count = counts.groupBy(F.floor(F.log2("documents") * 8).alias("level")).count().orderBy(F.desc("level")).collect()
    least, total = 1 << 30, 0
    for row in by_count:
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    kept = counts.where(F.floor(F.log2("documents") * 8) >= least).toArrow()
    shingle = kept["shingle"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(shingle)
    level = np.clip(np.log2(kept["documents"].to_numpy().astype(float)) * 6, 1, 255)
    return shingle[order], level[order].astype(np.uint8)


@frees_memory
def _postings(batches: Iterator[pa.RecordBatch], order) -> Iterator[pa.RecordBatch]:
    """Rows ``(token, place, node)``: a node for each shingle of its prefix.

    ``place`` is four times the size of the set, plus ``BEYOND`` where the
    shingle lies beyond the part that the smaller set of a pair needs.  Where
    more than a few nodes of nearly one size share a shingle within a batch, the
    first stands in for the others, which share a token of their own with it.
    Its rows are marked ``FOR_OTHERS``: one at its own place and one, as the
    larger set of a pair, at the largest size among them.  However many
    documents hold a shingle, a batch thus passes on only a few rows for it.
    """
    common, level = order.value
    for batch in batches:
        own: dict[int, tuple[int, np.ndarray]] = {}
        for _, shingles in _sets(batch["text"]):
            if len(shingles) and (node := _node(shingles)) not in own:
                own[node] = len(shingles), _in_order(shingles, common, level)[: _prefix_length(len(shingles))]
        if not own:
            continue
        nodes, sizes, prefixes = list(own), [n for n, _ in own.values()], [p for _, p in own.values()]
        lengths, size = np.array([len(p) for p in prefixes]), np.array(sizes)
        token = np.concatenate(prefixes).view(np.int64)
        at = np.arange(len(token)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        node, size = np.repeat(np.array(nodes, np.int64), lengths), np.repeat(size, lengths)
        place = 4 * size + BEYOND * (at > size - (8 * size + 8) // 9)
        band = (np.log(size) / np.log(STAND_IN)).astype(np.int64)
        in_order = np.lexsort((place, place & BEYOND, band, token))
        token, place, node, band = token[in_order], place[in_order], node[in_order], band[in_order]
        leads = np.append(True, (token[1:] != token[:-1]) | (band[1:] != band[:-1]))
        group = np.cumsum(leads) - 1
        leader = node[leads][group]
        shared = np.bincount(group) > FEW // 2
        apart = (leader != node) & shared[group]
        pairs = np.unique(np.stack([leader[apart], node[apart]], 1), axis=0)
        heads = np.unique(pairs[:, 0])
        own_token = np.concatenate([pairs[:, 0], heads])
        largest = np.maximum.reduceat(place // 4, np.flatnonzero(leads))[shared] * 4 + BEYOND + FOR_OTHERS
        place = place + FOR_OTHERS * shared[group]
        columns = [
            np.concatenate([token[~apart], token[leads][shared], own_token]),
            np.concatenate([place[~apart], largest, np.full(len(own_token), FOR_OTHERS)]),
            np.concatenate([node[~apart], node[leads][shared], pairs[:, 1], heads]),
        ]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["token", "place", "node"])


@frees_memory
def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by token and place: edges between nodes that might link.

    A few nodes with one token give all their pairs, marked ``single``.  Of
    more nodes, or where one stands in for others, each has an edge to the next
    smaller one, which connects all that might link.
    """

    def edges(rows: np.ndarray, known_many: int | None) -> pa.RecordBatch:
        token, place, node = rows
        first = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
        sizes = np.diff(np.append(first, len(token)))
        many = np.repeat((sizes > FEW) | (np.bitwise_or.reduceat(place, first) & FOR_OTHERS > 0) | (token[first] == known_many), sizes)
        needed, size = place & BEYOND == 0, place // 4
        before = np.append(-1, np.maximum.accumulate(np.where(needed, np.arange(len(token)), -1))[:-1])
        near = many & (before >= 0) & (token[before] == token) & (size <= RATIO * STAND_IN**2 * size[before])
        found = [(node[before[near]], node[near], False)]
        for k in range(1, FEW):
            a, b = slice(0, -k), slice(k, None)
            pair = ~many[a] & needed[a] & (token[a] == token[b]) & (4 * size[b] <= 5 * size[a])
            found.append((node[a][pair], node[b][pair], True))
        single = np.concatenate([np.full(len(a), s) for a, _, s in found])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([f[0] for f in found])), pa.array(np.concatenate([f[1] for f in found])), pa.array(single)], ["a", "b", "single"])

    rest, known_many = np.zeros((3, 0), np.int64), None
    for batch in batches:
        rows = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], 1)
        if not rows.shape[1]:
            continue
        # The last token may go on in the next batch: a few rows wait for it, of many the last needed one does.
        start = int(np.searchsorted(rows[0], rows[0, -1]))
        if rows.shape[1] - start <= FEW and rows[0, -1] != known_many:
            done, rest = rows[:, :start], rows[:, start:]
            if start:
                yield edges(done, known_many)
        else:
            yield edges(rows, int(rows[0, -1]) if start == 0 else known_many)
            known_many = int(rows[0, -1])
            last = start + np.flatnonzero(rows[1, start:] & BEYOND == 0)[-1:]
            rest = rows[:, last]
    if rest.shape[1]:
        yield edges(rest, known_many)


@frees_memory
def _may_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose histograms allow a link."""
    for batch in batches:
        rows = zip(*(batch[c].to_pylist() for c in ("size_a", "size_b", "histogram_a", "histogram_b")), strict=True)
        kept = [9 * most_shared(x, y) >= 4 * (n + m) for n, m, x, y in rows]
        yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _candidate_edges(postings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` that connect all nodes which might link; ``nodes`` has their sizes and histograms."""
    edges = postings.repartition("token").sortWithinPartitions("token", "place").mapInArrow(_meet, "a long, b long, single boolean")
    edges = written(edges.where("a <> b").groupBy("a", "b").agg(F.bool_and("single").alias("single")), "shingle-pairs")
    pairs = edges.where("single").drop("single")
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"), F.col("histogram").alias(f"histogram_{side}")), side)
    return edges.where("NOT single").select("a", "b").union(pairs.mapInArrow(_may_link, "a long, b long"))


@frees_memory
def _ordered_sets(batches: Iterator[pa.RecordBatch], order) -> Iterator[pa.RecordBatch]:
    """The members' whole sets in the global order; rows whose text is not the member's (a repeated id) go."""
    common, level = order.value
    for batch in batches:
        member = batch["node"].to_pylist()
        rows, sets = [], []
        for row, shingles in _sets(batch["text"]):
            if len(shingles) and _node(shingles) == member[row]:
                rows.append(row)
                sets.append(_in_order(shingles, common, level).tobytes())
        kept = batch.select(["root", "parts", "node"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sets, pa.binary())], ["root", "parts", "node", "shingles"])


def _spans(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of several slices of a flat array, end to end, and where each begins among them."""
    begin = np.cumsum(lengths) - lengths
    return np.repeat(starts - begin, lengths) + np.arange(lengths.sum()), begin


def connecting_links(sets: list[np.ndarray], classes: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of positions that link and connect classes not yet connected; ``classes`` says what already is."""
    classes, found = classes.copy(), []
    size = np.array([len(s) for s in sets])
    start = np.cumsum(size) - size
    shingles, rank = np.unique(np.concatenate(sets), return_inverse=True)
    bins = np.bincount(np.repeat(np.arange(len(sets)), size) * BINS + rank * BINS // len(shingles), minlength=len(sets) * BINS).reshape(-1, BINS)
    place = np.full(len(shingles), -1)
    for x in range(len(sets) - 1):
        y = np.arange(x + 1, len(sets))
        y = y[(classes[y] != classes[x]) & (5 * size[y] >= 4 * size[x]) & (4 * size[y] <= 5 * size[x])]
        needed = -(-4 * (size[x] + size[y]) // 9)
        possible = np.minimum(bins[y], bins[x]).sum(1) >= needed  # suffix filter: shared shingles per stretch of the order
        y, needed = y[possible], needed[possible]
        if not len(y):
            continue
        own = rank[start[x] : start[x] + size[x]]
        place[own] = np.arange(size[x])
        at, begin = _spans(start[y], _prefix_length(size[y]))
        hit = place[rank[at]]
        hit[hit >= _prefix_length(size[x])] = -1
        here = np.minimum.reduceat(np.where(hit >= 0, np.arange(len(at)), len(at)), begin)
        shared = here < len(at)
        there = np.where(shared, hit[np.minimum(here, len(at) - 1)], size[x])
        possible = shared & (1 + np.minimum(size[x] - there - 1, size[y] - (here - begin) - 1) >= needed)  # positional filter
        y, needed = y[possible], needed[possible]
        if len(y):
            at, begin = _spans(start[y], size[y])
            links = y[np.add.reduceat((place[rank[at]] >= 0).astype(np.int64), begin) >= needed]
            if len(links):
                joined, one_each = np.unique(classes[links], return_index=True)
                found += [(x, int(k)) for k in links[one_each]]
                classes[np.isin(classes, joined)] = classes[x]
        place[own] = -1
    return found


@frees_memory
def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each group of rows that follow each other under one ``task_key``."""

    def links(group: dict[int, tuple[int, bytes]]) -> list[tuple[int, int]]:
        nodes = list(group)
        if len(nodes) < 2:
            return []
        sets = [np.frombuffer(group[n][1], np.uint64) for n in nodes]
        return [(nodes[a], nodes[b]) for a, b in connecting_links(sets, np.array([group[n][0] for n in nodes]))]

    key, group = None, {}
    for batch in batches:
        out = []
        for task_key, node, known, shingles in zip(*(batch[c].to_pylist() for c in ("task_key", "node", "class", "shingles")), strict=True):
            if task_key != key:
                out += links(group)
                key, group = task_key, {}
            group[node] = (known, shingles)
        yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in out], pa.int64()), pa.array([b for _, b in out], pa.int64())], ["a", "b"])
    out = links(group)
    yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in out], pa.int64()), pa.array([b for _, b in out], pa.int64())], ["a", "b"])


def _links_by_task(members: DataFrame) -> DataFrame:
    """Compare the members of each ``task_key``; equal keys meet in one task, sorted so that it streams them."""
    rows = members.select("task_key", "node", "class", "shingles")
    return rows.repartition("task_key").sortWithinPartitions("task_key").mapInArrow(_verify, "a long, b long")


def _part(column: str, parts: str = "parts"):
    return F.expr(f"pmod(xxhash64({column}), {parts})")


def _large_group_links(large: DataFrame) -> DataFrame:
    """Links within groups of several parts; see the module's text."""
    every_part = F.expr("sequence(0L, parts - 1)")
    pivot = F.expr(f"pmod(xxhash64(node, 1), greatest(1L, members div {PIVOTS})) = 0")
    first = large.select("*", F.explode(F.when(pivot, every_part).otherwise(F.array(_part("node")))).alias("part"))
    first_links = written(_links_by_task(first.select(F.xxhash64("root", "part").alias("task_key"), "node", F.col("node").alias("class"), "shingles")), "shingle-links")
    known = linked_groups(first_links, "shingle-classes").withColumnRenamed("root", "class")
    classed = large.join(known, "node", "left").withColumn("class", F.coalesce("class", "node"))
    main = classed.groupBy("root", "class").count().groupBy("root").agg(F.max_by("class", F.struct("count", "class")).alias("main"))
    classed = classed.join(main, "root").withColumn("outside", F.col("class") != F.col("main"))
    outer = classed.where("outside").groupBy("root").agg(F.ceil(F.sum(F.length("shingles")) / (8 * PART_SHINGLES)).alias("outer_parts"))
    classed = classed.join(outer, "root")
    to_all = classed.select("*", F.explode(F.expr("sequence(0L, outer_parts - 1)")).alias("outer"), _part("node").alias("part"))
    from_outside = classed.where("outside").select("*", _part("node", "outer_parts").alias("outer"), F.explode(every_part).alias("part"))
    meeting = to_all.unionByName(from_outside).select(F.xxhash64("root", "part", "outer").alias("task_key"), "node", "class", "shingles")
    return first_links.union(_links_by_task(meeting))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id among the documents reachable by
    links, the document itself included.  A text with fewer than five words
    has one shingle, all its words.  A null, empty or blank text has none and
    links with nothing, so its component is its own id.  Rows with equal texts
    always share a component, repeated and null ids included; ids only name
    the result.  The tables of the steps before it are removed.
    """
    with passing_tables(docs.sparkSession) as remove_older:
        classes = written(_classes(docs.select("doc_id", "text")), "shingle-result")
        remove_older()
    return classes


def _classes(docs: DataFrame) -> DataFrame:
    """The result of :func:`near_duplicate_classes`, which reads the tables of several steps."""
    order = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))
    described = written(docs.mapInArrow(_describe, "doc_id long, n_shingles long, node long, histogram binary"), "shingle-nodes")
    postings = docs.mapInArrow(partial(_postings, order=order), "token long, place long, node long")
    one_each = described.where("node IS NOT NULL").groupBy("node")
    one_each = one_each.agg(F.min("doc_id").alias("member_id"), F.first("n_shingles").alias("size"), F.first("histogram").alias("histogram"))
    candidates = linked_groups(_candidate_edges(postings, one_each), "shingle-groups")
    members = candidates.join(one_each.drop("histogram"), "node")
    parts = members.groupBy("root").agg(F.ceil(F.sum("size") / PART_SHINGLES).alias("parts"), F.count(F.lit(1)).alias("members"))
    found = docs.join(members.join(parts, "root"), F.col("doc_id").eqNullSafe(F.col("member_id")))
    sets = found.select("text", "root", "parts", "node").mapInArrow(partial(_ordered_sets, order=order), "root long, parts long, node long, shingles binary")
    sets = written(sets, "shingle-sets")
    links = _links_by_task(sets.where("parts = 1").select(F.col("root").alias("task_key"), "node", F.col("node").alias("class"), "shingles"))
    large = sets.where("parts > 1").join(parts.select("root", "members"), "root")
    if not large.isEmpty():
        links = links.union(_large_group_links(large))
    classes = linked_groups(links, "shingle-components")
    labelled = described.join(classes, "node", "left").withColumn("class", F.coalesce("root", "node"))
    labelled = written(labelled.select("doc_id", "n_shingles", "class"), "shingle-labels")
    smallest = labelled.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("members"))
    # A document without company is its class's smallest id already.
    shared = written(smallest.where("members > 1"), "shingle-shared-classes")
    return with_labels(labelled, shared, "class").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
