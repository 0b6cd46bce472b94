"""Document fingerprints from Lempel-Ziv phrases.

Each text is parsed the way a dictionary compressor does: the next phrase
is the longest one seen before plus one more word.  Texts that would help
to compress each other share phrases, so the likeness of two fingerprints,
minimum-hash signatures of the phrase sets, estimates how much of their
dictionaries they have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanboard.llm.storage import prepare
from scanboard.llm.words import constants, pieces, span_hashes, word_spans

HASHES = 64
DIGITS = 4  # hexadecimal digits kept of each minimum
LONG_WORD = 24  # bytes; longer runs, as in scripts without spaces, are cut


def _cut_long(starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = -(-(ends - starts) // LONG_WORD)
    index = np.zeros(len(parts) + 1, np.int64)
    np.cumsum(parts, out=index[1:])
    if index[-1] == len(parts):
        return starts, ends, rows
    word = np.repeat(np.arange(len(parts)), parts)
    first = starts[word] + (np.arange(index[-1]) - index[word]) * LONG_WORD
    return first, np.minimum(first + LONG_WORD, ends[word]), index[rows]


def phrases(words: list[int]) -> set[int]:
    """Hashes of the phrases of one text, given its words' hashes below 2**62."""
    seen: set[int] = set()
    add = seen.add
    phrase = 0
    for word in words:
        phrase = (phrase >> 1) ^ word
        if phrase not in seen:
            add(phrase)
            phrase = 0
    return seen


def _signatures(column: pa.Array) -> list[str]:
    factors = constants(41, HASHES) | np.uint64(1)
    out: list[str] = []
    for first, end, data, offsets in pieces(column, 1 << 20):
        starts, ends, rows = _cut_long(*word_spans(data, offsets))
        words = (span_hashes(data, starts, ends) >> np.uint64(2)).tolist()
        sets = [phrases(words[rows[k]:rows[k + 1]]) or {0} for k in range(end - first)]
        sizes = np.array([len(s) for s in sets])
        values = np.fromiter((p for s in sets for p in s), np.uint64, sizes.sum())
        at = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        least = np.empty((end - first, HASHES), ">u2")
        for k, factor in enumerate(factors):
            # The minimum's low bits: its high bits are nearly always zero.
            least[:, k] = np.minimum.reduceat((values + np.uint64(k + 1)) * factor >> np.uint64(8), at) & np.uint64(0xFFFF)
        digits = least.tobytes().hex()
        width = HASHES * DIGITS
        out += [digits[k:k + width] for k in range(0, len(digits), width)]
    return out


def with_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: ``columns`` maps the name
    of each text column to that of its fingerprint.

    A fingerprint is a string of hexadecimal digits of fixed length, equal
    for equal texts whatever their row.  A null text counts as empty; all
    texts without words share one fingerprint.  A-Z case and the kind of
    white space make no difference.  Other columns are kept.
    """
    prepare(df.sparkSession)
    rest = F.struct(*[df[c] for c in df.columns if c not in columns], F.lit(0).alias("_"))
    packed = df.select(*[df[c].cast("string").alias(f"t{k}") for k, c in enumerate(columns)], rest.alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [pa.array(_signatures(batch.column(k)), pa.string()) for k in range(len(columns))]
            yield pa.RecordBatch.from_arrays([*prints, batch.column(len(columns))], names=batch.schema.names)

    done = packed.mapInArrow(run, packed.schema)
    return done.select(*[F.col("row").getField(c).alias(c) for c in df.columns if c not in columns],
                       *[F.col(f"t{k}").alias(name) for k, name in enumerate(columns.values())])


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of phrases that two fingerprinted texts have in common (0 to 1)."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    spots = F.array(*[F.lit(k) for k in range(1, HASHES * DIGITS, DIGITS)])
    same = F.filter(spots, lambda k: F.substr(a, k, F.lit(DIGITS)) == F.substr(b, k, F.lit(DIGITS)))
    return F.size(same) / F.lit(float(HASHES))
