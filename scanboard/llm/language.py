"""Language identification with averaged hashed subword embeddings.

A text's 3- and 4-byte subwords are hashed to rows of an embedding table;
their average goes through a linear softmax.  Both are trained together by
stochastic gradient descent in numpy, on a sample of labelled documents
whose size is a parameter.  Probabilities are calibrated by one temperature
on a part of the sample kept out of training, and texts below a confidence
that nearly all of that part reaches are rejected.

The average and the output layer are both linear, so for scoring they are
multiplied once into a table with one score per subword and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanboard.llm.storage import prepare
from scanboard.llm.words import mix, pieces

UNDETERMINED = "und"
BUCKETS = 1 << 15
DIMENSIONS = 16
SAMPLE_PER_LANGUAGE = 1500
EPOCHS = 4
MAX_LANGUAGES = 512  # the most frequent ones
KEPT_SHARE = 0.999

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LOWER[:ord("A")] = 0  # white space, digits and ASCII punctuation all separate words alike


@dataclass
class LanguageModel:
    """``scores`` has a row per subword bucket and a column per language."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    threshold: float


def subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the subwords of each row, which of them count, and each row's first position.

    Position ``p`` of ``2 * n`` stands for the 3-byte (even) or 4-byte (odd) subword at byte ``p // 2``.
    """
    code = np.zeros(len(data) + 3, np.uint64)
    code[:len(data)] = _LOWER[data]
    three = code[:-3] | code[1:-2] << np.uint64(8) | code[2:-1] << np.uint64(16)
    four = three | code[3:] << np.uint64(24) | np.uint64(1 << 40)
    ids = np.empty((len(data), 2), np.int32)
    for k, gram in enumerate((three, four)):
        ids[:, k] = (gram * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 15)).astype(np.int32)
    # A subword has a letter in second place and stays within its row.
    counts = np.repeat((code[1:len(data) + 1] != 0)[:, None], 2, axis=1)
    for back, columns in ((1, slice(0, 2)), (2, slice(0, 2)), (3, slice(1, 2))):
        spots = offsets[1:] - back
        counts[spots[spots >= offsets[:-1]], columns] = False
    return ids.ravel(), counts.ravel(), 2 * offsets


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's distinct subword buckets and how often they occur: at most ``BUCKETS`` entries."""
    for batch in batches:
        for first, end, data, offsets in pieces(batch.column(1)):
            ids, counts, rows = subwords(data, offsets)
            found = [np.unique(ids[rows[k]:rows[k + 1]][counts[rows[k]:rows[k + 1]]], return_counts=True)
                     for k in range(end - first)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first), batch.column(2).slice(first, end - first),
                 pa.array([f[0].astype(np.int16) for f in found], pa.list_(pa.int16())),
                 pa.array([f[1].astype(np.int32) for f in found], pa.list_(pa.int32()))], names=["lang", "part", "buckets", "times"])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _fit(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_labels: int, epochs: int,
         seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Train embeddings and output layer; returns their product and the bias."""
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    out = rng.normal(0, 0.1, (DIMENSIONS, n_labels)).astype(np.float32)
    bias = np.zeros(n_labels, np.float32)
    for epoch in range(epochs):
        rate = 0.5 * (1 - epoch / epochs)
        order = rng.permutation(len(bags))
        for at in range(0, len(order), 16):
            chosen = order[at:at + 16]
            hidden = np.stack([bags[k][1] @ embed[bags[k][0]] for k in chosen])
            error = _softmax(hidden @ out + bias)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            back = error @ out.T
            out -= rate * hidden.T @ error
            bias -= rate * 0.1 * error.sum(axis=0)
            # A subword's share of a text is small, so its row takes larger steps.
            for k, g in zip(chosen, back, strict=True):
                ids, share = bags[k]
                embed[ids] -= 20 * rate * share[:, None] * g
    return embed @ out, bias


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, epochs: int = EPOCHS,
          kept_share: float = KEPT_SHARE) -> LanguageModel:
    """Fit a model on about ``per_language`` documents of each language.

    Reads ``doc_id``, ``text`` and ``lang``; rows without language or text
    are left out.  The sample depends only on ``doc_id``.  ``kept_share``
    of the documents kept out of training are above the rejection
    threshold, which is 0.5 at most.
    """
    prepare(labelled.sparkSession)
    known = labelled.where("lang is not null and text is not null").select(F.col("lang").cast("string"), "text", "doc_id")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # At most MAX_LANGUAGES rows, so the texts stay where they are.
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES)
    sample = (known.join(F.broadcast(counts), "lang").where(draw * F.col("count") < per_language)
              .select("lang", "text", F.pmod(F.hash("doc_id"), F.lit(5)).alias("part")))
    rows = sample.mapInArrow(_bags, "lang string, part int, buckets array<smallint>, times array<int>").toArrow()
    rows = rows.filter(pc.greater(pc.list_value_length(rows["buckets"]), 0))
    languages = sorted(pc.unique(rows["lang"]).to_pylist())
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32), 0.0)
    labels = np.searchsorted(languages, rows["lang"].to_pylist())
    bags = []
    for ids, times in zip(rows["buckets"], rows["times"], strict=True):
        share = times.values.to_numpy().astype(np.float32)
        bags.append((ids.values.to_numpy(), share / share.sum()))
    held = rows["part"].to_numpy() == 0
    if held.all() or not held.any():
        held = np.arange(len(bags)) % 5 == 0 if len(bags) > 5 else np.zeros(len(bags), bool)
    fitted = [b for b, h in zip(bags, held, strict=True) if not h]
    scores, bias = _fit(fitted, labels[~held], len(languages), epochs)
    check = held if held.any() else ~held
    logits = np.stack([b[1] @ scores[b[0]] for b, c in zip(bags, check, strict=True) if c]) + bias
    truth = labels[check]

    def loss(scale: float) -> float:
        return -np.log(np.maximum(_softmax(logits * scale)[np.arange(len(truth)), truth], 1e-9)).mean()

    scale = min(np.geomspace(0.1, 4, 30), key=loss)
    right = _softmax(logits * scale)
    sure = right.max(axis=1)[right.argmax(axis=1) == truth]
    threshold = min(0.5, float(np.quantile(sure, 1 - kept_share))) if len(sure) else 0.5
    return LanguageModel(languages, (scores * scale).astype(np.float32), (bias * scale).astype(np.float32), threshold)


def _predict(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    model = shared.value
    for batch in batches:
        for first, end, data, offsets in pieces(batch.column(0), 1 << 19):
            total = np.zeros((end - first, len(model.languages)))
            n = np.ones(end - first)
            if len(data):
                ids, counts, rows = subwords(data, offsets)
                index = np.zeros(len(ids) + 1, np.int64)
                np.cumsum(counts, out=index[1:])
                starts, ids = index[rows], ids[counts]
                full = np.flatnonzero(np.diff(starts))
                if len(full):
                    for k in range(len(model.languages)):
                        total[full, k] = np.add.reduceat(model.scores[:, k][ids], starts[:-1][full], dtype=np.float64)
                    n[full] = np.diff(starts)[full]
            p = _softmax(total / n[:, None] + model.bias)
            best = p.argmax(axis=1)
            lang = pa.array(model.languages).take(pa.array(best))
            rest = [batch.column(k).slice(first, end - first) for k in range(1, batch.num_columns)]
            yield pa.RecordBatch.from_arrays([lang, pa.array(p.max(axis=1)), *rest],
                                             names=["lang_pred", "score", *batch.schema.names[1:]])


def _predictions(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """``row`` (the columns ``keep``), ``lang_pred``, ``score`` and ``rejected`` of every whole text."""
    spark = docs.sparkSession
    prepare(spark)
    values = F.struct(*[docs[c] for c in keep]).alias("row")
    letters = F.coalesce(docs["text"].cast("string").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    rows = docs.select(docs["text"].cast("string").alias("text"), letters, values)
    if model.languages:
        shared = spark.sparkContext.broadcast(model)
        kind = rows.schema["row"].dataType.simpleString()
        rows = rows.mapInArrow(lambda it: _predict(it, shared), f"lang_pred string, score double, letters boolean, row {kind}")
    else:
        rows = rows.select("row", F.lit(False).alias("letters"), F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.select("row", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                       F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
                       (~F.col("letters") | (F.col("score") < model.threshold)).alias("rejected"))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole ``text``.

    Returns ``doc_id``, ``lang_pred``, ``score`` (its calibrated
    probability) and ``rejected`` (whether that is below the model's
    threshold).  A text that is null or has no letter is ``und`` with score
    0 and rejected, and so is every text if the model was trained on
    nothing.  Nothing but the text is used; repeated rows are scored alike.
    """
    return _predictions(docs, model, ["doc_id"]).select("row.doc_id", "lang_pred", "score", "rejected")


def recognised(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents that the model doesn't reject, with all their columns."""
    kept = _predictions(docs, model, docs.columns).where("not rejected")
    return kept.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])


def held_out(parts: int = 4, part: int = 2) -> Column:
    """Whether a document is kept out of training, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document of the ``documents`` table,
    learned from those that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = train(docs.where(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
