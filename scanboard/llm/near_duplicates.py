"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of band values are computed per document; every pair
(one of the first, one of the second) is a table key.  ``bands`` squared
tables thus need only ``2 * bands * rows`` minimum hashes instead of
``2 * bands**2 * rows``.  Candidates are confirmed on their full sets of
shingles, so banding decides only which pairs are looked at: at a
similarity of 0.85 a pair shares no key with probability below 0.0002.

The steps, each linear in its input apart from the last:

1. one pass hashes the shingles of each text; equal sets form one class;
2. classes that share a table key are candidates;
3. a candidate whose share of shingles found in no other candidate exceeds
   the allowed distance cannot have a link, and goes;
4. the rest split into families connected by table keys; within a family,
   blocks of documents are compared on their full sets by matrix products,
   which return a spanning set of links, not all pairs;
5. links are closed transitively.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanboard.llm.storage import may_contain, membership_filter, prepare, stored
from scanboard.llm.words import constants, mix, pieces, shingle_hashes, word_hashes
from scanboard.operators.graph import connected_components

WIDTH = 5
BANDS = 10
ROWS = 3
BLOCK = 256  # documents of a family that meet another block in one task
COLUMNS = 4096  # shingles per matrix product

_SKETCH = "doc_id bigint, n_shingles bigint, set_low bigint, set_high bigint, left array<bigint>, right array<bigint>"


def _distinct_shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    words, rows = word_hashes(data, offsets)
    hashes, first = shingle_hashes(words, rows, width)
    sets = [np.unique(hashes[first[k]:first[k + 1]]) for k in range(len(offsets) - 1)]
    ends = np.zeros(len(sets) + 1, np.int64)
    np.cumsum([len(s) for s in sets], out=ends[1:])
    return (np.concatenate(sets) if sets else np.empty(0, np.uint64)), ends


def _lists(values: np.ndarray) -> pa.Array:
    n, k = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(0, (n + 1) * k, k, dtype=np.int32)), pa.array(values.ravel()))


def _sketch(batches: Iterator[pa.RecordBatch], width: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    factors = constants(7, 2 * bands * rows) | np.uint64(1)
    tables = constants(31, 2 * bands)
    for batch in batches:
        for first, end, data, offsets in pieces(batch.column(1)):
            values, ends = _distinct_shingles(data, offsets, width)
            counts = np.diff(ends)
            full = np.flatnonzero(counts)
            sums = np.zeros((2, end - first), np.uint64)
            band = np.zeros((2 * bands, end - first), np.uint64)
            if len(full):
                starts = ends[:-1][full]
                sums[0, full] = np.add.reduceat(mix(values), starts)
                sums[1, full] = np.add.reduceat(mix(values ^ np.uint64(0x5851F42D4C957F2D)), starts)
                for k in range(2 * bands):
                    key = np.full(len(full), tables[k], np.uint64)
                    for factor in factors[k * rows:(k + 1) * rows]:
                        key = mix(key + np.minimum.reduceat(values * factor, starts))
                    band[k, full] = key
            band = band.T.astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first), pa.array(counts), pa.array(sums[0].astype(np.int64)),
                 pa.array(sums[1].astype(np.int64)), _lists(band[:, :bands]), _lists(band[:, bands:])],
                names=["doc_id", "n_shingles", "set_low", "set_high", "left", "right"])


def _shingle_sets(batches: Iterator[pa.RecordBatch], width: int, wanted) -> Iterator[pa.RecordBatch]:
    """The shingles of the documents whose ids pass the filter, as little-endian 64-bit values."""
    for batch in batches:
        ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False)
        batch = batch.filter(pa.array(may_contain(wanted.value, ids)))
        for first, end, data, offsets in pieces(batch.column(1)):
            values, ends = _distinct_shingles(data, offsets, width)
            if len(values) == 0:
                continue
            lists = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), lists.cast(pa.list_(pa.int64()))],
                                             names=["doc_id", "shingles"])


def _common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    number = np.cumsum(times > 1) - 1
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, int((times > 1).sum()), COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        common += part @ part.T
    np.fill_diagonal(common, [len(s) for s in sets])
    return common.astype(np.int64)


def _family_links(group: pa.Table, percent: int) -> pa.Table:
    """Each document of the block pair with the smallest document it is linked to, directly or not."""
    ids = group["doc_id"].to_numpy()
    lists = group["shingles"].combine_chunks()
    values, ends = lists.flatten().to_numpy(), lists.offsets.to_numpy()
    ends = ends - ends[0]
    order = np.argsort(ids)
    ids = ids[order]
    common = _common_counts([values[ends[k]:ends[k + 1]] for k in order])
    size = np.diag(common)
    linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    label = np.arange(len(ids))
    while True:
        new = np.where(linked, label[None, :], len(ids)).min(axis=1)
        if (new == label).all():
            break
        label = new
    return pa.table({"src": ids, "dst": ids[label]})


def near_duplicates(docs: DataFrame, percent: int = 85, width: int = WIDTH, bands: int = BANDS,
                    rows: int = ROWS) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity
    of at least ``percent`` / 100, directly or through other documents.

    Reads ``doc_id`` (integer) and ``text``.  Returns one row per input row:
    ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (smallest
    ``doc_id`` of its group) and ``kept`` (whether it is that document).

    A null or blank text has no shingles and is its own group; a text of
    fewer than ``width`` words has one shingle.  A row without a ``doc_id``
    joins no group: ``component_id`` is null and it is kept.  Rows that
    share a ``doc_id`` count as one document and share its group.  Other
    columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    prepare(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(texts.mapInArrow(lambda it: _sketch(it, width, bands, rows), _SKETCH), "sketches")

    linkable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = stored(linkable.groupBy("set_low", "set_high")
                     .agg(F.min(F.struct("doc_id", "left", "right")).alias("first"))
                     .select("set_low", "set_high", "first.*"), "classes")
    keys = classes.select("doc_id", F.explode(F.flatten(F.transform(
        "left", lambda a: F.transform("right", lambda b: F.xxhash64(a, b))))).alias("key"))
    shared_keys = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    members = stored(keys.join(shared_keys, "key", "left_semi"), "bucket_members")

    # Full sets of the candidates; texts are read again rather than kept.
    candidates = members.select("doc_id").distinct()
    wanted = spark.sparkContext.broadcast(membership_filter(candidates, "doc_id"))
    sets = texts.mapInArrow(lambda it: _shingle_sets(it, width, wanted), "doc_id bigint, shingles array<bigint>")
    sets = stored(sets.join(candidates, "doc_id", "left_semi"), "candidate_sets")

    # Shingles of one candidate alone count against every link it could have.
    each = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    alone = (each.groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("other"))
             .where("doc_id = other").groupBy("doc_id").agg(F.count(F.lit(1)).alias("alone")))
    possible = stored(sets.join(alone, "doc_id", "left")
                      .where(100 * (F.size("shingles") - F.coalesce("alone", F.lit(0))) >= percent * F.size("shingles"))
                      .select("doc_id", "shingles"), "possible_sets")

    rest = members.join(possible.select("doc_id"), "doc_id", "left_semi")
    pivots = rest.groupBy("key").agg(F.min("doc_id").alias("dst"))
    families = connected_components(rest.join(pivots, "key").select(F.col("doc_id").alias("src"), "dst").distinct())
    sizes = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = (families.join(sizes, "component")
              .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select(F.col("node").alias("doc_id"), "component", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high")))
    links = (placed.join(possible.dropDuplicates(["doc_id"]), "doc_id").groupBy("component", "low", "high")
             .applyInArrow(lambda group: _family_links(group, percent), "src bigint, dst bigint"))
    components = connected_components(links)

    groups = (classes.join(components, classes.doc_id == components.node, "left")
              .select("set_low", "set_high", F.coalesce("component", "doc_id").alias("component_id")))
    blank = F.col("n_shingles") == 0
    found = (sketches.select("doc_id", "n_shingles", "set_low", "set_high")
             .join(groups, ["set_low", "set_high"], "left")
             .withColumn("component_id", F.when(F.col("doc_id").isNull(), None).when(blank, F.col("doc_id"))
                         .otherwise(F.col("component_id"))))
    return found.select("doc_id", "n_shingles", "component_id",
                        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each group, that with the smallest ``doc_id``, with all columns.

    Of rows that share a ``doc_id`` one stays; rows without one all stay.
    """
    gone = near_duplicates(docs, **options).where("not kept").select("doc_id").distinct()
    rows = docs.join(gone, "doc_id", "left_anti").select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["doc_id"].alias("id"),
        F.when(docs["doc_id"].isNull(), F.monotonically_increasing_id()).alias("number"))
    return rows.dropDuplicates(["id", "number"]).select(*[F.col("row").getField(c).alias(c) for c in docs.columns])


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of every document of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
