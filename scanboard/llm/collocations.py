"""Collocations: phrases of two and three words that stand together more
often than their parts suggest.

Phrases are counted by direct addressing.  Words are ranked by frequency,
and the plane of all pairs of ranks is cut into square tiles.  A tile that
many pairs fall into is counted by ``bincount`` in a dense array, one cell
for each pair; the pairs of all other tiles are sorted and counted as
coordinates.  Frequent pairs are then ranked like words, and two pairs that
overlap in a word are counted in the same way: they are a phrase of three.

Ranks go to a fixed number of the most frequent units; rarer ones are
counted by their 64-bit keys, so no phrase is lost however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanboard.llm.storage import may_contain, membership_filter, prepare, stored
from scanboard.llm.words import mix, pieces, span_hashes, spelled, word_spans

SIDE = 1 << 10  # ranks along a tile's side
RANKS = 1 << 20  # units that get a rank, so at most a million tiles
TILES = 8  # dense tiles that a task holds, 8 MB each
FILLED = SIDE * SIDE // 32  # pairs in a piece of text that make a tile dense
PIECE = 1 << 22  # bytes of text counted at once
ABSENT = np.int64(1 << 62)
SALTS = 64

_BREAKS = np.zeros(256, bool)
_BREAKS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_SOLID = ~_BREAKS
_SOLID[[0x20, 0x09]] = False


def _keys(values: np.ndarray) -> np.ndarray:
    """Hashes as negative integers, apart from all ranks."""
    return (values | np.uint64(1 << 63)).astype(np.int64)


def _joined_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _keys(mix(mix(left.astype(np.uint64)) + right.astype(np.uint64)))


class Ranks:
    """Codes of frequent units: their rank, or their key if they have none."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, others: np.ndarray | None):
        self.by_rank = keys[np.lexsort((keys, -counts))]
        self.ranks = np.argsort(self.by_rank)
        self.keys = self.by_rank[self.ranks]
        self.others = others

    def codes(self, keys: np.ndarray) -> np.ndarray:
        """``ABSENT`` for units that are not frequent; some of those may get their key instead."""
        codes = np.full(len(keys), ABSENT)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            codes = np.where(self.keys[at] == keys, self.ranks[at], ABSENT)
        if self.others is not None:
            rest = np.flatnonzero(codes == ABSENT)
            rest = rest[may_contain(self.others, keys[rest])]
            codes[rest] = keys[rest]
        return codes

    def keys_of(self, codes: np.ndarray) -> np.ndarray:
        ranked = codes >= 0
        out = codes.copy()
        out[ranked] = self.by_rank[codes[ranked]]
        return out


class PairTiles:
    """Counts pairs of codes: tile by tile where both have a rank, else by their keys."""

    def __init__(self):
        self.dense: dict[int, np.ndarray] = {}

    def add(self, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Count pairs; returns the counts of those that no dense tile keeps."""
        ranked = (left >= 0) & (right >= 0)
        if not ranked.all():
            a, b = left[~ranked], right[~ranked]
            _, first, times = np.unique(_joined_key(a, b), return_index=True, return_counts=True)
            yield a[first], b[first], times
            left, right = left[ranked], right[ranked]
        tile = left // SIDE * SIDE + right // SIDE
        cell = left % SIDE * SIDE + right % SIDE
        filled = np.bincount(tile, minlength=1)
        for t in np.argsort(-filled)[:TILES].tolist():
            if filled[t] >= FILLED and len(self.dense) < TILES:
                self.dense.setdefault(t, np.zeros(SIDE * SIDE, np.int64))
        held = np.zeros(len(filled), bool)
        for t in self.dense:
            if t < len(filled):
                held[t] = True
                self.dense[t] += np.bincount(cell[tile == t], minlength=SIDE * SIDE)
        sparse = ~held[tile]
        spots, times = np.unique(tile[sparse] * (SIDE * SIDE) + cell[sparse], return_counts=True)
        yield self._pairs(spots // (SIDE * SIDE), spots % (SIDE * SIDE), times)

    def rest(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for t, counts in self.dense.items():
            cells = np.flatnonzero(counts)
            yield self._pairs(np.full(len(cells), t), cells, counts[cells])

    @staticmethod
    def _pairs(tile, cell, times):
        return tile // SIDE * SIDE + cell // SIDE, tile % SIDE * SIDE + cell % SIDE, times


def _words(batch: pa.RecordBatch):
    """For each piece of a batch of ``(text, lang_key)``: first row, bytes, word starts and ends, each word's row and key."""
    langs = batch.column(1).to_numpy().astype(np.uint64)
    for first, end, data, offsets in pieces(batch.column(0), PIECE):
        starts, ends, rows = word_spans(data, offsets, _SOLID)
        row = first + np.repeat(np.arange(end - first), np.diff(rows))
        yield data, starts, ends, row, _keys(mix(span_hashes(data, starts, ends) + langs[row]))


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    text, offsets = spelled(data, starts, ends)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(text)).cast(pa.string())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words of each piece, and of all its words together under a null word."""
    names = ["lang_key", "key", "word", "n"]
    for batch in batches:
        langs = batch.column(1).to_numpy()
        for data, starts, ends, row, keys in _words(batch):
            _, first, times = np.unique(keys, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(langs[row[first]]), pa.array(keys[first]),
                                              _strings(data, starts[first], ends[first]), pa.array(times)], names=names)
            seen, times = np.unique(langs[row], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(np.zeros(len(seen), np.int64)),
                                              pa.nulls(len(seen), pa.string()), pa.array(times)], names=names)


def _count_phrases(batches: Iterator[pa.RecordBatch], levels) -> Iterator[pa.RecordBatch]:
    """Counts of two neighbouring units, given the ranks of words and, for longer phrases, of the units made of them."""
    tiles = PairTiles()
    levels = [level.value for level in levels]

    def out(found):
        for left, right, times in found:
            yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right), pa.array(times)], names=["left", "right", "n"])

    for batch in batches:
        for data, starts, _, row, keys in _words(batch):
            breaks = np.flatnonzero(_BREAKS[data])
            part = np.searchsorted(breaks, starts)
            joined = (row[1:] == row[:-1]) & (part[1:] == part[:-1])  # with the next word
            for k, ranks in enumerate(levels):
                codes = ranks.codes(keys)
                known = codes != ABSENT
                at = np.flatnonzero(joined & known[1:] & known[:-1])
                if k == len(levels) - 1:
                    yield from out(tiles.add(codes[at], codes[at + 1]))
                else:
                    keys = _joined_key(keys[at], keys[at + 1])
                    joined = at[1:] == at[:-1] + 1
    yield from out(tiles.rest())


def _named(batches: Iterator[pa.RecordBatch], ranks) -> Iterator[pa.RecordBatch]:
    """Keys of counted phrases and of their two units."""
    for batch in batches:
        left, right = (ranks.value.keys_of(batch.column(k).to_numpy()) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(_joined_key(left, right)), pa.array(left), pa.array(right), batch.column(2)],
                                         names=["key", "left", "right", "n"])


def rank_units(units: DataFrame) -> Ranks:
    """Rank the most frequent of the units ``(key, n)``, ``RANKS`` at most; the others pass a fixed-size filter."""
    step = F.floor(4 * F.log2("n"))
    sizes = sorted(units.groupBy(step.alias("step")).count().collect(), reverse=True)
    total, lowest = 0, None
    for s in sizes:
        total += s["count"]
        if total > RANKS:
            break
        lowest = s["step"]
    top = units.where(F.lit(False) if lowest is None else step >= lowest).select("key", "n").toArrow()
    others = membership_filter(units.where(F.lit(True) if lowest is None else step < lowest), "key") if total > RANKS else None
    return Ranks(top["key"].to_numpy(), top["n"].to_numpy(), others)


def _score(a: str, left: str, right: str):
    """``floor(1000000 * a * a / (left * right))``, exact for counts up to 10^15."""
    wide = [f"cast({c} as decimal(15, 0))" for c in (a, left, right)]
    return F.expr(f"cast(1000000 as decimal(7, 0)) * {wide[0]} * {wide[0]} div ({wide[1]} * {wide[2]})")


def collocations(docs: DataFrame, least: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two and three words of each language by how
    strongly their parts attract each other.

    Reads ``text`` and ``lang`` (null: ``und``).  A to Z count as a to z;
    phrases do not reach across ``. , ; : ! ?`` and line breaks.  Phrases
    that occur ``least`` times or more are scored at their weakest cut:
    ``a`` occurrences of the phrase, ``l`` and ``r`` of its parts, ``n``
    words of the language; ``score`` is a million times ``a * a / (l * r)``.
    A phrase of two goes if a phrase of three around it has at least
    ``share`` percent of its occurrences.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``,
    ``n`` and ``score``.  Ties go by ``a``, then by phrase.  Null, empty and
    blank texts hold no phrase; repeated rows count as often as they stand;
    other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    prepare(spark)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = docs.select(F.col("text").cast("string").alias("text"), F.xxhash64(lang).alias("lang_key"))
    langs = docs.select(lang.alias("lang")).distinct().withColumn("lang_key", F.xxhash64("lang"))

    counted = (texts.mapInArrow(_count_words, "lang_key bigint, key bigint, word string, n bigint")
               .groupBy("lang_key", "key", "word").agg(F.sum("n").alias("n")))
    counted = stored(counted.where((F.col("n") >= least) | F.col("word").isNull()), "word_counts")
    words = counted.where("word is not null")

    levels, tables = [], [words]
    for name in ("pairs", "triples"):
        levels.append(spark.sparkContext.broadcast(rank_units(tables[-1])))
        held = list(levels)
        phrases = (texts.mapInArrow(lambda it: _count_phrases(it, held), "left bigint, right bigint, n bigint")
                   .groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
        ranks = held[-1]
        tables.append(stored(phrases.mapInArrow(lambda it: _named(it, ranks), "key bigint, left bigint, right bigint, n bigint"), name))
    pairs, triples = tables[1:]

    first = words.select("lang_key", F.col("key").alias("left"), F.col("word").alias("first"), F.col("n").alias("n_first"))
    last = words.select(F.col("key").alias("right"), F.col("word").alias("last"), F.col("n").alias("n_last"))
    pairs = stored(pairs.join(first, "left").join(last, "right")
                   .select("key", "lang_key", "first", "last", "n", "n_first", "n_last"), "spelled_pairs")

    around = (triples.select(F.explode(F.array("left", "right")).alias("key"), "n")
              .groupBy("key").agg(F.max("n").alias("longer")))
    twos = (pairs.join(around, "key", "left").where(F.coalesce(100 * F.col("longer") < share * F.col("n"), F.lit(True)))
            .select("lang_key", F.concat_ws(" ", "first", "last").alias("phrase"), F.col("n").alias("a"),
                    F.col("n_first").alias("l"), F.col("n_last").alias("r"))
            .withColumn("score", _score("a", "l", "r")))
    head = pairs.select(F.col("key").alias("left"), "lang_key", F.concat_ws(" ", "first", "last").alias("head"), "n_first",
                        F.col("n").alias("n_head"))
    tail = pairs.select(F.col("key").alias("right"), "last", "n_last", F.col("n").alias("n_tail"))
    cuts = [F.struct(_score("a", left, right).alias("score"), F.lit(k).alias("cut"), F.col(left).alias("l"), F.col(right).alias("r"))
            for k, (left, right) in enumerate([("n_first", "n_tail"), ("n_head", "n_last")])]
    threes = (triples.withColumnRenamed("n", "a").join(head, "left").join(tail, "right")
              .select("lang_key", F.concat_ws(" ", "head", "last").alias("phrase"), "a", F.least(*cuts).alias("cut"))
              .select("lang_key", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    salted = twos.unionByName(threes).withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    leading = (salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang_key", "salt").orderBy(*order)))
               .where(F.col("rank") <= top))
    ranked = (leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang_key").orderBy(*order)))
              .where(F.col("rank") <= top))
    totals = counted.where("word is null").select("lang_key", F.col("n").alias("n"))
    return (ranked.join(totals, "lang_key").join(langs, "lang_key")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of each language of the ``documents`` table."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
