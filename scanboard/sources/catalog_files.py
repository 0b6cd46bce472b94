"""Phrase catalogs as translators keep them: script files that the website loads.

A file assigns objects to names.  Per language, an object maps source texts
to translations, and a list holds pairs of a regular expression and a
template for texts with numbers in them::

    window.PHRASES = { en: { "Здравей": "Hello", }, };
    window.RULES = { en: [ [new RegExp("^(\\\\d+) места$"), "$1 seats"], ] };
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from scanboard.session import ship_package

ENTRIES = "lang string, kind string, priority int, source string, target string"

_TOKEN = re.compile(r"""\s+ | //[^\n]* | /\*.*?\*/
    | (?P<text>"(?:[^"\\\n]|\\.)*" | '(?:[^'\\\n]|\\.)*') | (?P<name>[\w$.]+) | (?P<sign>[][{}():,;=])""", re.X | re.S)
_ESCAPE = re.compile(r"\\(?:u\{([0-9a-fA-F]+)\}|u([0-9a-fA-F]{4})|x([0-9a-fA-F]{2})|(\r\n|.))", re.S)
# What an escaped character stands for, where it isn't itself.
_SPECIAL = {"n": "\n", "t": "\t", "r": "\r", "b": "\b", "f": "\f", "v": "\v", "0": "\0",
            "\n": "", "\r": "", "\r\n": "", "\u2028": "", "\u2029": ""}


def _unescaped(text: str) -> str:
    def one(m: re.Match) -> str:
        code = m[1] or m[2] or m[3]
        return chr(int(code, 16)) if code else _SPECIAL.get(m[4], m[4])

    # Characters beyond 16 bits may be written as two escapes.
    return _ESCAPE.sub(one, text).encode("utf-16", "surrogatepass").decode("utf-16")


class _Reader:
    """Reads one file's values; every fault is a ``ValueError`` with its line."""

    def __init__(self, text: str):
        self.text, self.at, self.tokens = text.removeprefix("\ufeff"), 0, []
        while self.at < len(self.text):
            m = _TOKEN.match(self.text, self.at)
            if m is None:
                raise self.fault("unreadable text, or a text without its end")
            if m.lastgroup:
                self.tokens.append((m.lastgroup, m[0], self.at))
            self.at = m.end()
        self.tokens.reverse()

    def fault(self, what: str) -> ValueError:
        return ValueError(f"line {self.text.count(chr(10), 0, self.at) + 1}: {what}")

    def take(self, *wanted: str) -> tuple[str, str]:
        kind, value, self.at = self.tokens.pop() if self.tokens else ("end", "the end of the file", len(self.text))
        if wanted and kind not in wanted and value not in wanted:
            raise self.fault(f"found {value[:40]} instead of {' or '.join(wanted)}")
        return kind, value

    def ahead(self, sign: str) -> bool:
        return bool(self.tokens) and self.tokens[-1][1] == sign

    def items(self, end: str) -> Iterator[None]:
        """One step per item of a list that may have a comma after the last."""
        while not self.ahead(end):
            yield
            if not self.ahead(end):
                self.take(",")
        self.take(end)

    def value(self):
        kind, value = self.take("text", "{", "[", "new")
        if kind == "text":
            return _unescaped(value[1:-1])
        if value == "[":
            return [self.value() for _ in self.items("]")]
        if value == "{":
            out = {}
            for _ in self.items("}"):
                kind, key = self.take("text", "name")
                self.take(":")
                out[_unescaped(key[1:-1]) if kind == "text" else key] = self.value()
            return out
        self.take("RegExp")
        self.take("(")
        return [self.value() for _ in self.items(")")][0]

    def assigned(self) -> Iterator[object]:
        while self.tokens:
            self.take("name")
            self.take("=")
            yield self.value()
            if self.ahead(";"):
                self.take(";")


def parse_catalog(text: str) -> list[tuple]:
    """The entries of one catalog file: ``(lang, kind, priority, source, target)``.

    ``priority`` is a rule's place in its language's list, from 1.
    """
    reader, rows = _Reader(text), []
    for value in reader.assigned():
        if not isinstance(value, dict):
            raise reader.fault("a catalog needs an object of languages")
        for lang, entries in value.items():
            pairs = list(entries.items()) if isinstance(entries, dict) else entries
            if isinstance(pairs, str) or not all(len(p) == 2 and all(isinstance(x, str) for x in p) for p in pairs):
                raise reader.fault(f"entries of {lang} are not pairs of texts")
            exact = isinstance(entries, dict)
            rows += [(lang, "exact" if exact else "pattern", None if exact else k, *p) for k, p in enumerate(pairs, 1)]
    return rows


def read_phrase_catalogs(spark: SparkSession, path: str) -> DataFrame:
    """All entries of the catalog files under ``path``, one task per file.

    A broken file fails the job with its name and line, so nothing of a
    load with a broken file is kept.
    """
    ship_package(spark)
    files = spark.read.text(path, wholetext=True).selectExpr("_metadata.file_path as path", "value")

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, text in zip(batch["path"], batch["value"]):
                try:
                    rows = parse_catalog(text)
                except ValueError as fault:
                    raise ValueError(f"broken phrase catalog {name}, {fault}") from None
                frame = pd.DataFrame(rows, columns=["lang", "kind", "priority", "source", "target"])
                yield frame.astype({"priority": "Int32"})

    return files.mapInPandas(entries, ENTRIES)
