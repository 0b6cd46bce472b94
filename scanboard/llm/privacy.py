r"""Information-theoretic sanitisation of personal data.

Personal data found by its form (email and IP addresses, card and phone
numbers) are the protected entities.  Hiding them isn't enough when words
beside them give them away, so the corpus is asked how strongly each word
reveals an entity: their normalised pointwise mutual information,

    log2(p(word, entity) / (p(word) p(entity))) / -log2 p(word, entity),

is 1 for a word that stands only beside that entity.  Words above a first
threshold are replaced by a placeholder, above a second one removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanboard.llm.storage import may_contain, membership_filter, prepare, stored
from scanboard.llm.words import pieces, text_bytes, word_hashes

KINDS = ("email", "ip", "card", "phone", "term")
TERM = KINDS.index("term")
WINDOW = 6  # words on each side of an entity
WINDOW_CHARS = 160
SUPPORT = 3  # documents in which a word must stand beside an entity
GENERALISE, REMOVE = 0.8, 0.95

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number is tried at its first digit only: a start within it can't match where that fails.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")

_FOUND = ("spans array<struct<kind:int,start:int,end:int>>, "
          "near array<struct<start:int,end:int,term:bigint,entity:bigint>>, entities array<bigint>")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, found from each ``@`` outwards in linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        before = text[free:at]
        local = len(before) - len(before.rstrip(_LOCAL))
        free = at + 1
        if domain and local:
            free = domain.end()
            yield at - local, free
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def find_entities(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of the personal data in a text, in code points.

    Matches of one kind don't overlap; those of two kinds may.
    """
    found = [(0, *span) for span in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found.append((1, *m.span()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 16:
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and _luhn(digits):
                    found.append((2, *m.span()))
        for m in _PHONE.finditer(text):
            if 8 <= len(_DIGIT.findall(m[0])) <= 15:
                found.append((3, *m.span()))
    return found


def _surroundings(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """``(number of the span, start, end)`` of the words beside each span that aren't part of one."""
    taken = sorted((start, end) for _, start, end in spans)
    for k, (_, start, end) in enumerate(spans):
        low, high = max(0, start - WINDOW_CHARS), min(len(text), end + WINDOW_CHARS)
        before = [m.span() for m in _WORD.finditer(text, low, start)][-WINDOW:]
        after = [m.span() for m in _WORD.finditer(text, end, high)][:WINDOW]
        for a, b in before + after:
            if b - a >= 3 and any(c.isalpha() for c in text[a:b]) and not any(s < b and a < e for s, e in taken):
                yield k, a, b


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, _, _ in pieces(batch.column(0)):
            spans, entities, near, words = [], [], [], []
            for text in batch.column(0).slice(first, end - first).to_pylist():
                found = find_entities(text or "")
                names = [int.from_bytes(blake2b(f"{k}:{text[a:b].lower()}".encode(), digest_size=8).digest(), "little",
                                        signed=True) for k, a, b in found]
                spans.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
                entities.append(names)
                beside = []
                if found:
                    for k, a, b in _surroundings(text, found):
                        beside.append({"start": a, "end": b, "term": len(words), "entity": names[k]})
                        words.append(text[a:b])
                near.append(beside)
            hashes = word_hashes(*text_bytes(pa.array(words, pa.string())))[0].astype(np.int64).tolist()
            for beside in near:
                for word in beside:
                    word["term"] = hashes[word["term"]]
            span_type = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
            near_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("term", pa.int64()),
                                            ("entity", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(spans, span_type), pa.array(near, near_type), pa.array(entities, pa.list_(pa.int64())),
                 batch.column(1).slice(first, end - first)], names=["spans", "near", "entities", "row"])


def _count_terms(batches: Iterator[pa.RecordBatch], wanted) -> Iterator[pa.RecordBatch]:
    """Occurrences of the wanted words, and of all words under a null term."""
    for batch in batches:
        for _, _, data, offsets in pieces(batch.column(0)):
            words = word_hashes(data, offsets)[0].astype(np.int64)
            terms, times = np.unique(words[may_contain(wanted.value, words)], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([*terms.tolist(), None], pa.int64()), pa.array([*times.tolist(), len(words)], pa.int64())],
                names=["term", "n"])


def revealing_terms(texts: DataFrame, found: DataFrame, support: int) -> DataFrame:
    """``term``, ``entity`` and ``disclosure`` (0 to 1) of words that stand beside an entity in ``support`` documents."""
    beside = found.select("number", F.explode("near").alias("w")).select("number", "w.term", "w.entity")
    pairs = stored(beside.groupBy("number", "term", "entity").agg(F.count(F.lit(1)).alias("n"))
                   .groupBy("term", "entity").agg(F.sum("n").alias("together"), F.count(F.lit(1)).alias("documents"))
                   .where(F.col("documents") >= support), "revealing_pairs")
    wanted = texts.sparkSession.sparkContext.broadcast(membership_filter(pairs, "term"))
    counts = stored(texts.select("text").mapInArrow(lambda it: _count_terms(it, wanted), "term bigint, n bigint")
                    .groupBy("term").agg(F.sum("n").alias("term_count")), "term_counts")
    words = counts.where("term is null").select("term_count").first()
    total = float(words[0]) if words and words[0] else 1.0
    mentions = found.select(F.explode("entities").alias("entity")).groupBy("entity").agg(F.count(F.lit(1)).alias("mentions"))
    # Each mention has up to 2 * WINDOW places beside it.
    joint = F.least(F.col("together"), F.col("term_count")) / total
    apart = F.col("term_count") / total * F.least(F.col("mentions") * 2 * WINDOW / total, F.lit(1.0))
    information = F.log2(joint / apart) + F.log2(F.lit(2.0 * WINDOW))
    return (pairs.join(counts, "term").join(mentions, "entity")
            .select("term", "entity", F.greatest(F.lit(0.0), F.least(F.lit(1.0), information / -F.log2(joint / 2)))
                    .alias("disclosure")))


def find_personal_data(docs: DataFrame, support: int = SUPPORT, generalise: float = GENERALISE,
                       remove: float = REMOVE) -> DataFrame:
    """Personal data and revealing words of every whole text.

    Reads ``doc_id`` and ``text``.  Returns one row per input row:
    ``doc_id``, ``text_key`` (a hash of the text) and ``spans``, an array
    of ``kind`` (position in ``KINDS``), ``start``, ``end`` (code points,
    end exclusive) and ``remove``, in that order.  Kind ``term`` marks
    words whose disclosure is at least ``generalise``; ``remove`` is true
    from the second threshold on.  A null or empty text has no spans;
    repeated rows and ids are treated row by row.
    """
    prepare(docs.sparkSession)
    texts = docs.select(F.col("text").cast("string").alias("text"),
                        F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("row"))
    found = texts.mapInArrow(_find, f"{_FOUND}, row {texts.schema['row'].dataType.simpleString()}")
    found = stored(found.withColumn("number", F.monotonically_increasing_id()), "personal_data")
    terms = revealing_terms(texts, found, support).where(F.col("disclosure") >= generalise)
    marked = (found.select("number", F.explode("near").alias("w")).select("number", "w.*").join(terms, ["term", "entity"])
              .groupBy("number", "start", "end").agg(F.max("disclosure").alias("disclosure"))
              .groupBy("number").agg(F.collect_list(F.struct(
                  F.lit(TERM).alias("kind"), "start", "end", (F.col("disclosure") >= remove).alias("remove"))).alias("terms")))
    base = F.transform("spans", lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"),
                                                   F.lit(False).alias("remove")))
    return found.join(marked, "number", "left").select(
        "row.doc_id", "row.text_key", F.sort_array(F.when(F.col("terms").isNull(), base)
                                                  .otherwise(F.concat(base, F.col("terms")))).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """Replace the spans of a text by placeholders such as ``[EMAIL]``; overlapping spans by the first one's."""
    labels = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"),
                                                                 s.kind.alias("kind"), s.remove.alias("remove"))))

    def step(done, s):
        label = F.when(s.remove, "").otherwise(F.element_at(labels, s.kind + 1))
        between = F.substring(text, done.at + 1, s.start - done.at)
        return F.struct(F.when(s.start >= done.at, F.concat(done.out, between, label)).otherwise(done.out).alias("out"),
                        F.greatest(done.at, s.end).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    return F.aggregate(ordered, start, step, lambda done: F.concat(done.out, F.substring(text, done.at + 1, F.length(text))))


def sanitise(docs: DataFrame, **options) -> DataFrame:
    """The documents with personal data and revealing words replaced in
    ``text``; all columns are kept, and texts without any stay as they are."""
    found = (find_personal_data(docs, **options).where(F.size("spans") > 0)
             .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.first("spans").alias("_spans")))
    same = docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"].cast("string")) == found["_key"])
    text = F.when(found["_spans"].isNull(), docs["text"]).otherwise(redact(docs["text"], found["_spans"]))
    return docs.join(found, same, "left").select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of the spans, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s.kind + 1), s.start.cast("string"),
                                                                 s.end.cast("string"))), ",")


def span_count(spans: Column, kind: int) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document of the ``documents`` table."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    counts = [span_count(F.col("spans"), k).alias(f"n_{name}") for k, name in enumerate(KINDS[:TERM])]
    base = F.filter("spans", lambda s: s.kind < TERM)
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
