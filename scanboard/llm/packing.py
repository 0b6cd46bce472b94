"""Pack tokenised documents into sequences along a space-filling curve.

Each document's tokens are hashed to a vector and projected to a few
dimensions; the position of that point on a Hilbert curve is its sort key,
so documents with similar tokens come to stand next to each other.  The
range-sorted documents are laid end to end and cut every ``length``
tokens: only the last sequence of each partition is not full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanboard.llm.storage import prepare, stored
from scanboard.llm.words import constants, pieces, span_hashes, word_spans

LENGTH = 2048
END = 1
DIMENSIONS = 3
BITS = 10  # of the curve per dimension
TOKENIZER = "word_bpe_49k.json"
CACHED_TOKENS = 6_000_000


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of integer points (a row each) below ``2**bits``."""
    x = points.T.astype(np.int64)
    n = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for k in range(n):
            high = x[k] >> level & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(high, low, swap)
            x[k] ^= swap
    for k in range(1, n):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[n - 1] >> level & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for k in range(n):
            key = key << 1 | x[k] >> level & 1
    return key


def curve_positions(tokens: np.ndarray, ends: np.ndarray, dimensions: int = DIMENSIONS, bits: int = BITS) -> np.ndarray:
    """Hilbert keys of non-empty runs of token ids.

    Hashing ids to a vector and projecting it is linear, so each id has its
    own small random vector; a document's point is their mean.
    """
    starts = np.concatenate(([0], ends[:-1]))
    seeds = constants(3, dimensions) | np.uint64(1)
    ids = tokens.astype(np.uint64) + np.uint64(1)
    points = np.empty((len(ends), dimensions), np.int64)
    for k, seed in enumerate(seeds):
        share = (ids * seed >> np.uint64(40)).astype(np.float64) / (1 << 23) - 1
        mean = np.add.reduceat(share, starts) / (ends - starts)
        points[:, k] = np.clip((mean * 2 + 0.5) * (1 << bits), 0, (1 << bits) - 1)
    return hilbert_keys(points, bits)


class WordTokenizer:
    """Token ids of words, each distinct word encoded once.

    The tokenizer splits at white space and drops it, so a text's ids are
    those of its words in order.  The cache starts anew at a fixed size.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        self.clear()

    def clear(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.starts = np.empty(0, np.int64)
        self.counts = np.empty(0, np.int64)
        self.tokens = np.empty(0, np.uint32)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        encoded = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        counts = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
        starts = len(self.tokens) + np.cumsum(counts) - counts
        self.tokens = np.concatenate([self.tokens, np.array(encoded.ids, np.uint32)])
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.starts = np.concatenate([self.starts, starts])[order]
        self.counts = np.concatenate([self.counts, counts])[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, each closed by ``end``, and where each row's ids end."""
        starts, ends, rows = word_spans(data, offsets)
        keys, first, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.tokens) > CACHED_TOKENS:
            self.clear()
        spot = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = spot < len(self.keys)
        known[inside] = self.keys[spot[inside]] == keys[inside]
        if not known.all():
            raw = data.tobytes()
            new = first[~known]
            self._learn(keys[~known], [raw[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)])
            spot = np.searchsorted(self.keys, keys)
        counts = self.counts[spot][word] if len(word) else np.empty(0, np.int64)
        begin = self.starts[spot][word] if len(word) else np.empty(0, np.int64)
        # Each row's last token is the end mark; words fill the places before.
        index = np.zeros(len(word) + 1, np.int64)
        np.cumsum(counts, out=index[1:])
        row_ends = index[rows[1:]] + np.arange(1, len(rows))
        out = np.full(int(row_ends[-1]) if len(row_ends) else 0, end, np.uint32)
        body = np.ones(len(out), bool)
        body[row_ends - 1] = False
        out[body] = self.tokens[np.repeat(begin - index[:-1], counts) + np.arange(index[-1])]
        return out, row_ends


def _binaries(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Little-endian bytes of runs of 32-bit values."""
    bounds = np.concatenate(([0], 4 * ends)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(bounds), pa.py_buffer(values.astype("<u4"))])


def tokenised(docs: DataFrame, tokenizer_spec: str, end: int = END) -> DataFrame:
    """``doc_id``, ``curve`` (position on the curve) and ``tokens`` (ids as
    little-endian 32-bit values, closed by ``end``) of every text."""
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(spec.value)
        for batch in batches:
            for first, last, data, offsets in pieces(batch.column(1)):
                tokens, ends = words.encode(data, offsets, end)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(curve_positions(tokens, ends)), _binaries(tokens, ends)],
                    names=["doc_id", "curve", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, curve bigint, tokens binary")


def _lay_out(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cut the documents of a partition, laid end to end, every ``length`` tokens."""
    base = TaskContext.get().partitionId() << 40
    place = 0  # tokens laid out so far
    for batch in batches:
        tokens = batch.column(1)
        _, bounds, data = tokens.buffers()
        bounds = np.frombuffer(bounds, np.int32)[tokens.offset:tokens.offset + len(tokens) + 1].astype(np.int64)
        values = np.frombuffer(data, "<u4")[bounds[0] // 4:bounds[-1] // 4] if len(tokens) else np.empty(0, "<u4")
        bounds = (bounds - bounds[0]) // 4
        # Pieces begin where a document or a sequence does.
        cuts = np.arange(-place % length, bounds[-1], length)
        begin = np.union1d(bounds[:-1], cuts)
        stop = np.append(begin[1:], bounds[-1])
        doc = np.searchsorted(bounds, begin, "right") - 1
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(doc)), pa.array(begin - bounds[doc]), pa.array(stop - begin), _binaries(values, stop),
             pa.array(np.diff(bounds)[doc]), pa.array(base + (place + begin) // length), pa.array((place + begin) % length)],
            names=["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])
        place += int(bounds[-1])


def pack_documents(docs: DataFrame, tokenizer_spec: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    Reads ``doc_id`` and ``text``; ``tokenizer_spec`` is the JSON text of a
    tokenizer that splits at white space and drops it.  Returns one row per
    piece of a document: ``doc_id``, ``start`` (its document's tokens
    before it), ``length``, ``tokens`` (little-endian 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its place there).

    Every document ends with the id ``end``; a null or empty text is that
    id alone.  Repeated rows are packed as often as they occur.  Other
    columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    prepare(spark)
    # Written first: range bounds are found by reading the keys once more.
    tokens = stored(tokenised(docs, tokenizer_spec, end), "tokens", "zstd")
    along = (tokens.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id").select("doc_id", "tokens"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return along.mapInArrow(lambda it: _lay_out(it, length), f"doc_id {kind}, start bigint, length bigint, tokens binary, "
                            "doc_tokens bigint, sequence_id bigint, offset bigint")


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The JSON text of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    import os

    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every token of the ``documents`` table stands in the packed sequences."""
    packed = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
