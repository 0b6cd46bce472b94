"""Language-model scores from a hashed maximum-entropy model.

The model predicts a text word by word in two factors: the class of the
next word, given the words before it, and the word, given its class.  The
class factor is a softmax over hashed features of the context: n-grams of
the last words and of their classes, and skip features that leave some
out.  The word factor is factored once more: the words of a class, by
frequency, fall into groups that are about equally likely, so that its most
frequent words stand alone or nearly so.  A softmax that depends on the word
before chooses the group, starting from the groups' counts; within its group
a word's probability follows from its count.  Both softmaxes are trained by
distributed gradient updates: in each round every task runs gradient steps
on its share of the documents, and the weights are averaged.

Words fall into classes by the company they keep (sums of fixed random
vectors of the words around them, clustered).  Words too rare for that
share one class, in which their probability follows from their count; the
number of words kept on the driver is fixed, and the counts of all others
are joined on the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanboard.llm.storage import prepare, stored
from scanboard.llm.words import constants, mix, pieces, word_hashes

CLASSES = 16  # the last one holds the rare words
VOCABULARY = 1 << 18  # words with a class of their own choice, at most
LEAST_COUNT = 3
BUCKETS = 1 << 14
ROUNDS = 2
RATE = 0.3
GROUPS = 32  # of the words in a class
GROUP_RATE = 0.5
STEP_TOKENS = 1 << 15
GROUP_STEP_TOKENS = 1 << 13
LEAST_GROUP_BITS, MOST_GROUP_BITS = 10, 19  # buckets of the group softmax follow the training tokens; bounded by a worker's memory
COMPANY = 6  # dimensions of the vectors that describe a word's company
REACH = 4  # words on each side that count as company

END = np.uint64(0x1D8AF066E5A5D9A1)  # closes every text
_PARTS = 64  # pieces in which weights are averaged
_COMPANY = [f"c{k}" for k in range(COMPANY)]


@dataclass
class Vocabulary:
    """The frequent words in hash order, and what is known of all training tokens."""

    keys: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    groups: np.ndarray
    total: int  # training tokens
    distinct: int

    @property
    def group_bits(self) -> int:
        return min(max((self.total // 256).bit_length(), LEAST_GROUP_BITS), MOST_GROUP_BITS)

    @property
    def group_sizes(self) -> np.ndarray:
        """Training tokens of each class (rows) and group."""
        return np.bincount(self.classes * GROUPS + self.groups, self.counts, CLASSES * GROUPS).reshape(CLASSES, GROUPS)

    @property
    def rare_total(self) -> int:
        return self.total - int(self.counts.sum())

    @property
    def rare_distinct(self) -> int:
        return self.distinct - len(self.keys)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and each row's first token."""
    words, rows = word_hashes(data, offsets)
    return np.insert(words, rows[1:], END), rows + np.arange(len(rows))


def _company(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each token, the sum of the fixed random vectors of its neighbours."""
    bits = mix(words ^ np.uint64(0xA0761D6478BD642F))
    signs = ((bits[:, None] >> np.arange(COMPANY, dtype=np.uint64)) & np.uint64(1)).astype(np.int32) * 2 - 1
    sums = np.zeros((len(words) + 1, COMPANY), np.int32)
    np.cumsum(signs, axis=0, out=sums[1:])
    place, lengths = np.arange(len(words)), np.diff(rows)
    low = np.maximum(place - REACH, np.repeat(rows[:-1], lengths))
    high = np.minimum(place + REACH + 1, np.repeat(rows[1:], lengths))
    return sums[high] - sums[low] - signs


def _add_up(words: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(words)
    words = words[order]
    starts = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1])))
    return words[starts], np.add.reduceat(values[order], starts, axis=0)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        for _, _, data, offsets in pieces(batch.column(0)):
            words, rows = tokens(data, offsets)
            parts.append(_add_up(words, np.hstack([np.ones((len(words), 1), np.int64), _company(words, rows)])))
        if parts:
            words, sums = _add_up(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
            yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.int64)), *(pa.array(np.ascontiguousarray(c)) for c in sums.T)],
                                             names=["word", "n", *_COMPANY])


def _cluster(company: np.ndarray, weights: np.ndarray, n: int, rounds: int = 12) -> np.ndarray:
    """Weighted k-means on directions, from evenly spread heavy words."""
    points = company / np.maximum(np.linalg.norm(company, axis=1, keepdims=True), 1e-9)
    centres = points[np.argsort(-weights, kind="stable")[:n]]
    labels = np.zeros(len(points), np.int64)
    for _ in range(rounds):
        labels = (points @ centres.T).argmax(axis=1)
        sums = np.stack([np.bincount(labels, points[:, k] * weights, len(centres)) for k in range(points.shape[1])], axis=1)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return labels


def _group(counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Cut each class, by falling frequency, into groups with about equal shares of its tokens."""
    order = np.lexsort((-counts, classes))
    n, sizes = counts[order], np.bincount(classes, counts, CLASSES)
    middle = np.cumsum(n) - n / 2 - (np.cumsum(sizes) - sizes)[classes[order]]
    groups = np.empty(len(counts), np.int64)
    groups[order] = np.clip(middle / sizes[classes[order]] * GROUPS, 0, GROUPS - 1)
    return groups


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (hash), ``n`` and the sums that describe its company, over all whole texts."""
    sums = [F.sum(c).alias(c) for c in ("n", *_COMPANY)]
    columns = ", ".join(f"{c} bigint" for c in ("word", "n", *_COMPANY))
    return stored(texts.select("text").mapInArrow(_count_words, columns).groupBy("word").agg(*sums), "word_counts")


def build_vocabulary(counts: DataFrame, size: int = VOCABULARY, least: int = LEAST_COUNT) -> Vocabulary:
    """Collect the most frequent words, at most ``size``, and put them into classes."""
    eighth = F.floor(F.log2("n") * 8)
    levels = sorted(counts.groupBy(eighth.alias("level")).agg(F.count(F.lit(1)), F.sum("n")).collect(), reverse=True)
    total, distinct = sum(r[2] for r in levels), sum(r[1] for r in levels)
    kept, level = 0, float("inf")
    for row in levels:
        kept += row[1]
        if kept > size:
            break
        level = row[0]
    found = counts.where((eighth >= F.lit(float(level))) & (F.col("n") >= least)).toArrow()
    keys = found["word"].to_numpy().astype(np.uint64)
    order = np.argsort(keys)
    n = found["n"].to_numpy()[order]
    company = np.stack([found[c].to_numpy()[order] for c in _COMPANY], axis=1).astype(np.float64)
    classes = _cluster(company, n, CLASSES - 1) if len(n) else np.zeros(0, np.int64)
    return Vocabulary(keys[order], n, classes, _group(n, classes), total, distinct)


def _look_up(vocabulary: Vocabulary, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's place in the vocabulary (-1: rare) and class."""
    if len(vocabulary.keys) == 0:
        return np.full(len(words), -1), np.full(len(words), CLASSES - 1)
    place = np.minimum(np.searchsorted(vocabulary.keys, words), len(vocabulary.keys) - 1)
    known = vocabulary.keys[place] == words
    return np.where(known, place, -1), np.where(known, vocabulary.classes[place], CLASSES - 1)


def _features(words: np.ndarray, classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes of each token's context features, a column each."""
    n = len(words)
    since = np.arange(n) - np.repeat(rows[:-1], np.diff(rows))

    def back(values: np.ndarray, k: int) -> np.ndarray:
        out = np.zeros(n, np.uint64)
        out[k:] = values[:n - k] if k < n else values[:0]
        out[since < k] = 0  # nothing stands before a text
        return out

    kinds = classes.astype(np.uint64) + np.uint64(1)
    one, two = back(words, 1), back(words, 2)
    a, b, c, d = (back(kinds, k) for k in (1, 2, 3, 4))
    seeds = constants(51, 5)
    hashed = [one, one * seeds[0] + two, two, a * np.uint64(289) + b * np.uint64(17) + c, b * np.uint64(289) + c * np.uint64(17) + d]
    return np.stack([mix(h + seed) for h, seed in zip(hashed, seeds, strict=True)], axis=1)


def _buckets(features: np.ndarray) -> np.ndarray:
    return (features >> np.uint64(64 - 14)).astype(np.int64)


def _group_buckets(features: np.ndarray, classes: np.ndarray, n: int) -> np.ndarray:
    """Each token's row among the ``n`` of the group softmax: the word before, within the token's class."""
    salts = constants(53, CLASSES)
    return ((features[:, 0] ^ salts[classes]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - n.bit_length())).astype(np.int64)


def _group_logs(sizes: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(sizes, 1e-9)).astype(np.float32)


def _learn_groups(weights: np.ndarray, squares: np.ndarray, start: np.ndarray, buckets: np.ndarray, groups: np.ndarray) -> None:
    """One gradient step; ``start`` has each token's logits by counts."""
    order = np.argsort(buckets)
    buckets = buckets[order]
    error = start[order] + weights[buckets]
    error -= error.max(axis=1, keepdims=True)
    np.exp(error, out=error)
    error /= error.sum(axis=1, keepdims=True)
    error[np.arange(len(error)), groups[order]] -= 1
    first = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1])))
    step, rows = np.add.reduceat(error, first, axis=0), buckets[first]
    total = squares[rows] + step * step
    squares[rows] = total
    weights[rows] -= np.float32(GROUP_RATE) * step / np.sqrt(total)


def _class_probabilities(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    logits = weights[features[:, 0]]
    for k in range(1, features.shape[1]):
        logits += weights[features[:, k]]
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def _train(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Gradient steps on one task's documents; returns its weights in parts."""
    vocabulary, weights, group_weights = shared.value
    weights, group_weights = weights.copy(), group_weights.copy()
    squares = np.full(weights.size, 1e-2)
    group_squares, logs = np.ones_like(group_weights), _group_logs(vocabulary.group_sizes)
    columns, seen = np.arange(CLASSES), 0
    for batch in batches:
        for _, _, data, offsets in pieces(batch.column(0)):
            words, rows = tokens(data, offsets)
            place, classes = _look_up(vocabulary, words)
            hashes = _features(words, classes, rows)
            buckets, known = _group_buckets(hashes, classes, len(group_weights)), np.flatnonzero(place >= 0)
            for low in range(0, len(known), GROUP_STEP_TOKENS):
                some = known[low:low + GROUP_STEP_TOKENS]
                _learn_groups(group_weights, group_squares, logs[classes[some]], buckets[some], vocabulary.groups[place[some]])
            features = _buckets(hashes)
            for low in range(0, len(words), STEP_TOKENS):
                x, y = features[low:low + STEP_TOKENS], classes[low:low + STEP_TOKENS]
                error = _class_probabilities(weights, x)
                error[np.arange(len(y)), y] -= 1
                error = error.ravel()
                step = np.zeros(weights.size)
                for k in range(x.shape[1]):
                    step += np.bincount((x[:, k, None] * CLASSES + columns).ravel(), error, weights.size)
                squares += step * step
                weights -= (RATE * step / np.sqrt(squares)).reshape(weights.shape).astype(np.float32)
            seen += len(words)
    if seen:
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(_PARTS), pa.int32()), pa.array([float(seen)] * _PARTS),
             pa.array([a.tobytes() + b.tobytes() for a, b in zip(np.split(weights, _PARTS), np.split(group_weights, _PARTS), strict=True)],
                      pa.binary())], names=["part", "seen", "weights"])


def _average(group: pa.Table) -> pa.Table:
    seen = group["seen"].to_numpy()
    mean = sum(n * np.frombuffer(w.as_py(), np.float32) for n, w in zip(seen, group["weights"], strict=True)) / seen.sum()
    return pa.table({"part": group["part"][:1], "seen": [float(seen.sum())], "weights": [mean.astype(np.float32).tobytes()]},
                    schema=pa.schema([("part", pa.int32()), ("seen", pa.float64()), ("weights", pa.binary())]))


def train_weights(texts: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the class and group softmaxes; each round learns from another share of the documents.

    There is one learner per core, so what they return does not grow with the corpus.
    """
    weights = np.zeros((BUCKETS, CLASSES), np.float32)
    group_weights = np.zeros((1 << vocabulary.group_bits, GROUPS), np.float32)
    learners = texts.sparkSession.sparkContext.defaultParallelism
    schema = "part int, seen double, weights binary"
    for k in range(rounds):
        shared = texts.sparkSession.sparkContext.broadcast((vocabulary, weights, group_weights))
        share = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == k).select("text").coalesce(learners)
        parts = (share.mapInArrow(lambda it, shared=shared: _train(it, shared), schema)
                 .groupBy("part").applyInArrow(_average, schema).toArrow().sort_by("part"))
        if len(parts):
            both = np.stack([np.frombuffer(w.as_py(), np.float32) for w in parts["weights"]])
            cut = weights.size // _PARTS
            weights, group_weights = both[:, :cut].reshape(weights.shape), both[:, cut:].reshape(group_weights.shape)
        shared.destroy()
    return weights, group_weights


def _score(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Sums over each text's tokens, and the rare ones, whose counts are joined later."""
    vocabulary, weights, group_weights = shared.value
    count_logs = np.append(np.log10(vocabulary.counts + 1.0), 0.0)
    sizes = vocabulary.group_sizes
    logs, shares = _group_logs(sizes), np.log10(vocabulary.counts / sizes[vocabulary.classes, vocabulary.groups])
    for batch in batches:
        for first, end, data, offsets in pieces(batch.column(0)):
            words, rows = tokens(data, offsets)
            place, classes = _look_up(vocabulary, words)
            hashes = _features(words, classes, rows)
            features, within = _buckets(hashes), np.zeros(len(words))
            buckets, known = _group_buckets(hashes, classes, len(group_weights)), np.flatnonzero(place >= 0)
            for low in range(0, len(known), GROUP_STEP_TOKENS):
                some = known[low:low + GROUP_STEP_TOKENS]
                logits = logs[classes[some]] + group_weights[buckets[some]]
                logits -= logits.max(axis=1, keepdims=True)
                chosen = logits[np.arange(len(some)), vocabulary.groups[place[some]]]
                within[some] = (chosen - np.log(np.exp(logits).sum(axis=1))) / np.log(10) + shares[place[some]]
            chosen = np.empty(len(words))
            for low in range(0, len(words), STEP_TOKENS):
                y = classes[low:low + STEP_TOKENS]
                chosen[low:low + len(y)] = _class_probabilities(weights, features[low:low + STEP_TOKENS])[np.arange(len(y)), y]
            model = np.log10(np.maximum(chosen, 1e-30)) + within
            rare = place < 0
            index = np.zeros(len(words) + 1, np.int64)
            np.cumsum(rare, out=index[1:])
            lists = pa.ListArray.from_arrays(pa.array(index[rows].astype(np.int32)), pa.array(words[rare].astype(np.int64)))
            starts = rows[:-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).slice(first, end - first), pa.array(np.diff(rows)), pa.array(np.add.reduceat(count_logs[place], starts)),
                 pa.array(np.add.reduceat(model, starts)), lists], names=["doc_id", "n_tokens", "count_logs", "model", "rare"])


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of every whole text under a model learned from ``training``.

    Both have ``doc_id`` and ``text``; a null text is empty and consists of
    the end token alone.  Returns a row per row of ``docs``: ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (under word counts, one added to each)
    and ``score`` (under the model).  Without training rows every token is
    unknown.  Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare(spark)
    docs, training = (d.select("doc_id", F.col("text").cast("string").alias("text")) for d in (docs, training))
    counts = count_words(training)
    vocabulary = build_vocabulary(counts)
    shared = spark.sparkContext.broadcast((vocabulary, *train_weights(training, vocabulary)))
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("text", "doc_id").mapInArrow(
        lambda it: _score(it, shared), f"doc_id {kind}, n_tokens bigint, count_logs double, model double, rare array<bigint>")
    scored = stored(scored.withColumn("number", F.monotonically_increasing_id()), "scored")
    rare = (scored.select("number", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
            .groupBy("number").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_logs"),
                                   F.count("n").alias("rare_known")))
    n_rare, logs = F.size("rare"), F.coalesce("rare_logs", F.lit(0.0))
    every = float(np.log10(vocabulary.total + vocabulary.distinct + 1))
    each_rare = float(np.log10(vocabulary.rare_total + vocabulary.rare_distinct + 1))
    return scored.join(rare, "number", "left").select(
        "doc_id", "n_tokens", (F.col("n_tokens") - n_rare + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("count_logs") + logs - F.col("n_tokens") * every).alias("base_score"),
        (F.col("model") + logs - n_rare * each_rare).alias("score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents under a model that has not seen those held out, about one in seven."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
