"""A hashed maximum-entropy language model.

Words are sorted into classes, and classes into wider classes, at most sixteen
in each, until every frequent word has a place of its own.  The probability of
a word is the product of the choices that lead to it.  Each choice is a softmax
over its (at most) sixteen ways: how often training took each of them, changed
by weights of hashed features: the word before, the one before that (a skip
feature), both together, and the endings of both.  So the words before decide
between any two frequent words, also between two of one class.

Rare words share one place for each kind of word ending.  Within it, words follow
their training counts, and an unseen word counts as a share of its own.

Training is spread over the cluster: each task takes gradient steps over its own
documents, starting from the common weights, and the weights of all tasks are
averaged, each by how often a task used it.  The number of weights grows with
the number of distinct words, up to ``MOST_ROWS``.  Frequent words are looked up
in a table of bounded size that every task holds; counts of all other words come
from a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadro.llm.tables import written
from quadro.llm.text_blocks import TextBlock, Words, mix, text_blocks

#: Kinds of word endings, and ways of one choice.
CLASSES = 16
WAYS = 16
#: Rows of weights, one per hashed feature and choice: at least, and at most (32 MB in every task).
LEAST_ROWS = 1 << 14
MOST_ROWS = 1 << 19
STEP_TOKENS = 8192
#: Training cuts its texts into steps so many bytes at a time, as the last step of each stretch is shorter.
STRETCH_BYTES = 2 << 20
RATE = 0.3
#: Uses of a row of weights in one step that are summed one by one.
FEW_USES = 8
#: Averaging rounds; each document is trained on in one of them.
ROUNDS = 2
#: Training tokens a task takes at least, as each sends its weights once: small partitions are read together.
TASK_TOKENS = 4 << 20
#: Words in the table that every task holds.
FREQUENT_WORDS = 1 << 17
WEIGHT_PARTS = 64
END = np.uint64(0x5BD1E99500000000)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def tokens_of(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of a block, the document of each, and the features before each.

    A document is its words and one end.  The lowest four bits of a word's
    number tell the kind of its ending.
    """
    words = Words(block)
    size = words.ends - words.starts
    last = words.data[words.ends - 1].astype(np.uint64)
    second = np.where(size > 1, words.data[np.maximum(words.ends - 2, 0)], 0).astype(np.uint64)
    ending = mix(last * np.uint64(256) + second) % np.uint64(CLASSES)
    number = (words.hashes() & ~np.uint64(CLASSES - 1)) | ending
    number = np.insert(number, words.first[1:], END)
    doc = np.insert(words.doc, words.first[1:], np.arange(len(block)))
    starts = np.append(True, doc[1:] != doc[:-1])
    one = np.append(np.uint64(0), number[:-1])
    one[starts] = 0
    two = np.append(np.uint64(0), one[:-1])
    two[starts] = 0
    endings = (one % np.uint64(CLASSES)) * np.uint64(CLASSES) + two % np.uint64(CLASSES) + np.uint64(1000) * (one == 0)
    values = [one, two, one * np.uint64(3) + two, endings]
    return number.view(np.int64), doc, np.stack([mix(v + np.uint64(k)) for k, v in enumerate(values)])


class WordTree:
    """The choices that lead to each frequent word, and to the rare words of each ending.

    ``numbers`` are the frequent words, ascending, and ``times`` their counts;
    ``rare_times`` count the rare words of each ending, unseen ones included.
    Each choice parts its words into up to ``WAYS`` stretches of about equal
    count, so a frequent word takes few choices.
    """

    def __init__(self, numbers: np.ndarray, times: np.ndarray, rare_times: np.ndarray):
        self.numbers = numbers
        weight = np.concatenate([times, rare_times]).astype(np.float64)
        ending = np.concatenate([numbers % CLASSES, np.arange(CLASSES)])
        open_words = np.lexsort((-weight, ending))
        node = np.zeros(len(open_words), np.int64)
        leaves, nodes, ways, priors, made = [], [], [], [], 0
        while len(open_words):
            own = weight[open_words]
            first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
            group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(node))))
            total = np.add.reduceat(own, first)
            before = np.cumsum(own) - own
            way = ((before - before[first][group] + own / 2) / total[group] * WAYS).astype(np.int64).clip(0, WAYS - 1)
            leaves.append(open_words)
            nodes.append(group + made)
            ways.append(way)
            place = group * WAYS + way
            mass = np.bincount(place, own, len(first) * WAYS).reshape(-1, WAYS)
            with np.errstate(divide="ignore"):
                priors.append(np.log(mass / total[:, None]))
            made += len(first)
            shared = np.bincount(place)[place] > 1
            open_words, node = open_words[shared], place[shared]
        leaf = np.concatenate(leaves)
        order = np.argsort(leaf, kind="stable")
        self.nodes, self.ways = np.concatenate(nodes)[order].astype(np.int32), np.concatenate(ways)[order].astype(np.int8)
        self.first = np.append(0, np.cumsum(np.bincount(leaf, minlength=len(weight))))
        self.priors = np.maximum(np.concatenate(priors), -1e4).astype(np.float32)

    def find(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place, and whether it is a frequent word."""
        at = np.minimum(np.searchsorted(self.numbers, number), max(len(self.numbers) - 1, 0))
        found = self.numbers[at] == number if len(self.numbers) else np.zeros(len(number), bool)
        return np.where(found, at, len(self.numbers) + number % CLASSES), found

    def choices(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All choices that lead to the given places: the token, the choice's number and the way taken."""
        count = self.first[places + 1] - self.first[places]
        token = np.repeat(np.arange(len(places)), count)
        at = np.arange(len(token)) + np.repeat(self.first[places] - (np.cumsum(count) - count), count)
        return token, self.nodes[at], self.ways[at]


def weight_rows(features: np.ndarray, token: np.ndarray, node: np.ndarray, rows: int) -> np.ndarray:
    """The row of weights of each kind of feature at each choice; ``rows`` is a power of two."""
    own = np.take(features, token, axis=1, mode="clip")
    own ^= node.astype(np.uint64) * _SPREAD
    own *= _SPREAD
    own >>= np.uint64(65 - rows.bit_length())
    return own.view(np.int64)


def way_odds(weights: np.ndarray, priors: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logarithm of every way's odds at each choice, the odds, and their sum, by which they become probabilities."""
    total = np.take(weights, rows[0], axis=0, mode="clip")
    total += priors
    own = np.empty_like(total)
    for kind in rows[1:]:
        total += np.take(weights, kind, axis=0, out=own, mode="clip")
    np.clip(total, -80, 80, out=total)
    odds = np.exp(total, out=own)
    # Not a matrix product: numpy would start threads for it in every task.
    return total, odds, np.einsum("ij->i", odds)


def log_probabilities(weights: np.ndarray, priors: np.ndarray, rows: np.ndarray, way: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of the way taken at each choice."""
    total, _, odds = way_odds(weights, priors, rows)
    return total[np.arange(len(way)), way] - np.log(odds)


def gradient_step(weights: np.ndarray, squares: np.ndarray, uses: np.ndarray, priors: np.ndarray, rows: np.ndarray, way: np.ndarray) -> None:
    """One adaptive step towards the ways taken; changes the weights, their sums of squared gradients and their uses."""
    _, error, odds = way_odds(weights, priors, rows)
    error /= -odds[:, None]
    error[np.arange(len(way)), way] += 1
    # Row and choice in one number sort faster than the places of the rows.
    bits = np.int64(len(way).bit_length())
    pairs = np.sort(((rows << bits) | np.arange(len(way))).ravel())
    own, choice = pairs >> bits, pairs & ((np.int64(1) << bits) - 1)
    first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
    own, count = own[first], np.diff(np.append(first, len(own)))
    gradient = np.take(error, choice[first], axis=0)
    # Most rows are used a few times at most in a step: their sums take a few additions of many rows at once.
    few, many = np.flatnonzero((count > 1) & (count <= FEW_USES)), count > FEW_USES
    few = few[np.argsort(-count[few].astype(np.int8), kind="stable")]
    others, start = np.take(error, choice[first[few] + 1], axis=0), first[few]
    for k in range(2, FEW_USES):
        more = np.count_nonzero(count[few] > k)
        others[:more] += np.take(error, choice[start[:more] + k], axis=0)
    gradient[few] += others
    if many.any():
        ends = np.cumsum(count[many])
        gradient[many] = np.add.reduceat(np.take(error, choice[np.repeat(many, count)], axis=0), ends - count[many], axis=0)
    squared = squares[own] + np.einsum("ij,ij->i", gradient, gradient)
    squares[own] = squared
    gradient = np.einsum("ij,i->ij", gradient, RATE / np.sqrt(squared + 1))
    gradient += np.take(weights, own, axis=0, mode="clip")
    # Whole rows, as single values, are put in place faster than sixteen numbers each.
    row = np.dtype((np.void, gradient.strides[0]))
    weights.view(row)[own, 0] = gradient.view(row)[:, 0]
    uses[own] += count


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        numbers = [tokens_of(block)[0] for block in text_blocks(batch["text"])]
        word, times = np.unique(np.concatenate([*numbers, np.zeros(0, np.int64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(times.astype(np.int64))], ["word", "times"])


def _train(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    common, tree = shared.value
    weights, squares, uses = common.copy(), np.zeros(len(common), np.float32), np.zeros(len(common), np.int64)
    for batch in batches:
        for block in text_blocks(batch["text"], STRETCH_BYTES):
            number, _, features = tokens_of(block)
            places, _ = tree.find(number)
            for at in range(0, len(number), STEP_TOKENS):
                step = slice(at, at + STEP_TOKENS)
                token, node, way = tree.choices(places[step])
                gradient_step(weights, squares, uses, np.take(tree.priors, node, axis=0), weight_rows(features[:, step], token, node, len(weights)), way)
    for part, own in enumerate(np.array_split(np.arange(len(weights)), WEIGHT_PARTS)):
        own = own[uses[own] > 0]
        if len(own):
            yield _weight_batch(part, own, weights[own] - common[own], uses[own])


def _weight_batch(part: int, rows: np.ndarray, change: np.ndarray, uses: np.ndarray) -> pa.RecordBatch:
    """Changed rows of weights as they travel between tasks; half precision keeps three digits of a change."""
    values = [rows.astype(np.int32), change.astype(np.float16), uses.astype(np.float32)]
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *(pa.array([v.tobytes()], pa.binary()) for v in values)], ["part", "rows", "change", "uses"])


def _weight_columns(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.frombuffer(row["rows"], np.int32), np.frombuffer(row["change"], np.float16).reshape(-1, WAYS).astype(np.float32), np.frombuffer(row["uses"], np.float32)


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average the changes of each part's weights by their uses, one task's share at a time."""
    total: dict[int, tuple[int, np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for at in range(len(batch)):
            row = batch.slice(at, 1).to_pylist()[0]
            rows, change, uses = _weight_columns(row)
            least, most = int(rows[0]), int(rows[-1]) + 1
            first, changes, used = total.get(row["part"], (least, np.zeros((0, WAYS)), np.zeros(0)))
            start, end = min(first, least), max(first + len(used), most)
            if end - start > len(used):
                room = (first - start, end - first - len(used))
                changes, used = np.pad(changes, (room, (0, 0))), np.pad(used, room)
            changes[rows - start] += change * uses[:, None]
            used[rows - start] += uses
            total[row["part"]] = (start, changes, used)
    for part, (start, changes, used) in total.items():
        own = np.flatnonzero(used)
        yield _weight_batch(part, own + start, changes[own] / used[own, None], used[own])


@dataclass
class MaxentModel:
    """The weights, the tree of frequent words with their counts, and the table of all other words' counts."""

    weights: np.ndarray
    tree: WordTree
    frequent_times: np.ndarray
    tokens: int
    words: int
    #: Per kind of ending: tokens of rare words, and those that unseen words count for.
    rare_times: np.ndarray
    unseen_times: np.ndarray
    rare: DataFrame


def training_tasks(tokens: int, rounds: int = ROUNDS) -> int:
    """At most so many tasks share the documents of one round, which hold ``tokens / rounds``."""
    return tokens // (rounds * TASK_TOKENS) + 1


def train_weights(docs: DataFrame, tree: WordTree, rows: int, tokens: int, rounds: int = ROUNDS) -> np.ndarray:
    """Weights of all features and choices, learned from every row of ``docs(doc_id, text)``, which hold ``tokens`` in all."""
    weights = np.zeros((rows, WAYS), np.float32)
    schema = "part int, rows binary, change binary, uses binary"
    for k in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast((weights, tree))
        own = docs.where(F.expr(f"pmod(xxhash64(doc_id, text), {rounds})") == k).select("text").coalesce(training_tasks(tokens, rounds))
        for part in own.mapInArrow(partial(_train, shared=shared), schema).repartition("part").mapInArrow(_add, schema).collect():
            places, change, _ = _weight_columns(part.asDict())
            weights[places] += change
        shared.unpersist()
    return weights


def train_model(docs: DataFrame, most_frequent: int = FREQUENT_WORDS) -> MaxentModel:
    """Learn from every row of ``docs(doc_id, text)``; without rows, every word is unseen.

    Words that occur once always count as rare: they show when to expect an unseen word.
    """
    counts = written(docs.select("text").mapInArrow(_count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times")), "word-counts")
    # The most frequent words, by whole levels of frequency so that ties stay together.
    level = F.floor(F.log2("times") * 8)
    least, kept = 1 << 30, 0
    for row in counts.where("times > 1").groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        kept += row["count"]
        if kept > most_frequent:
            break
        least = row["level"]
    frequent = counts.where(level >= least).orderBy("word").toPandas()
    numbers, times = frequent["word"].to_numpy(np.int64), frequent["times"].to_numpy(np.int64)
    rare = counts.where(level < least)
    rare_times, once, rare_words = np.zeros((3, CLASSES), np.int64)
    for row in rare.groupBy(F.expr(f"pmod(word, {CLASSES})").alias("ending")).agg(F.sum("times"), F.count_if(F.col("times") == 1), F.count(F.lit(1))).collect():
        rare_times[row["ending"]], once[row["ending"]], rare_words[row["ending"]] = row[1:]
    words = len(numbers) + int(rare_words.sum())
    tree = WordTree(numbers, times, rare_times + once + 1)
    rows = min(max(1 << words.bit_length(), LEAST_ROWS), MOST_ROWS)
    tokens = int(times.sum() + rare_times.sum())
    return MaxentModel(train_weights(docs, tree, rows, tokens), tree, times, tokens, words, rare_times, once + 1, rare)


def _score(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    weights, tree, times = shared.value
    for batch in batches:
        for block in text_blocks(batch["text"]):
            number, doc, features = tokens_of(block)
            places, found = tree.find(number)
            score = np.zeros(len(number))
            for at in range(0, len(number), STEP_TOKENS):
                step = slice(at, at + STEP_TOKENS)
                token, node, way = tree.choices(places[step])
                chosen = log_probabilities(weights, np.take(tree.priors, node, axis=0), weight_rows(features[:, step], token, node, len(weights)), way)
                score[step] = np.bincount(token, chosen, len(places[step])) / np.log(10)
            count = times[places[found]]
            n = len(block)
            rare_ends = np.append(0, np.cumsum(np.bincount(doc[~found], minlength=n))).astype(np.int32)
            columns = [
                *batch.select(["row", "doc_id"]).slice(block.first, n).columns,
                pa.array(np.bincount(doc, minlength=n)),
                pa.array(np.bincount(doc[found], minlength=n)),
                pa.array(np.bincount(doc[found], np.log10(count + 1.0), n), pa.float64()),
                pa.array(np.bincount(doc, score, n), pa.float64()),
                pa.ListArray.from_arrays(pa.array(rare_ends), pa.array(number[~found])),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_tokens", "n_known", "base", "score", "rare"])


def _by_ending(values: np.ndarray) -> Column:
    return F.get(F.array(*map(F.lit, values.tolist())), F.expr(f"int(pmod(word, {CLASSES}))"))


def score_documents(docs: DataFrame, model: MaxentModel) -> DataFrame:
    """Score every row of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that training saw),
    ``base_score`` (the add-one unigram model's log10 probability) and
    ``score`` (this model's).  A null or empty text is one end.  Repeated rows
    and ids are scored separately.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.tree, model.frequent_times))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    schema = "row long, doc_id long, n_tokens long, n_known long, base double, score double, rare array<long>"
    scored = written(rows.mapInArrow(partial(_score, shared=shared), schema), "token-scores")
    words = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("n"))
    times = words.join(model.rare, "word", "left")
    within = F.log10(F.coalesce("times", _by_ending(model.unseen_times))) - _by_ending(np.log10(model.rare_times + model.unseen_times))
    rare = times.groupBy("row").agg(
        F.sum(F.when(F.col("times") > 0, F.col("n")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("n") * F.log10(F.coalesce("times", F.lit(0)) + 1)).alias("rare_base"),
        F.sum(F.col("n") * within).alias("rare_score"),
    )
    all_words = float(np.log10(model.tokens + model.words + 1))
    zero = F.lit(0)
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", zero)).alias("n_known"),
        (F.col("base") + F.coalesce("rare_base", zero) - F.col("n_tokens") * all_words).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", zero)).alias("score"),
    )
