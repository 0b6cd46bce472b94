"""Text column expressions, all native Spark expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as browsers' regular expressions define it: ASCII tab, line
# feed, vertical tab, form feed, carriage return and space, plus no-break
# space, ogham space mark, U+2000 to U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space and
# the byte-order mark.  Written as a Java regex class.
WHITESPACE_CLASS = (
    "[\\t\\n\\u000B\\f\\r \\u00A0\\u1680\\u2000-\\u200A\\u2028\\u2029"
    "\\u202F\\u205F\\u3000\\uFEFF]"
)
CYRILLIC_CLASS = "[\\u0400-\\u04FF]"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str) -> Column:
    """Collapse every white-space run to one space and trim the ends."""
    collapsed = F.regexp_replace(col_(c), WHITESPACE_CLASS + "+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def utrim(c: Column | str) -> Column:
    """Trim leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col_(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def has_cyrillic(c: Column | str) -> Column:
    """True when the text holds a Cyrillic letter (U+0400 to U+04FF); null stays null."""
    return col_(c).rlike(CYRILLIC_CLASS)


def empty_to_null(c: Column | str) -> Column:
    c = col_(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def is_null_or_empty(c: Column | str) -> Column:
    c = col_(c)
    return c.isNull() | (c == "")


def form_encode(c: Column | str) -> Column:
    """HTML form encoding: letters, digits and ``*-._`` stay, space is ``+``,
    everything else is ``%XX`` per UTF-8 byte in upper-case hex."""
    return F.url_encode(col_(c))


def uri_component(c: Column | str) -> Column:
    """Percent-encoding of a URI component: letters, digits and
    ``- _ . ! ~ * ' ( )`` stay, everything else is ``%XX`` per UTF-8 byte."""
    out = F.replace(F.url_encode(col_(c)), F.lit("+"), F.lit("%20"))
    for encoded, plain in (("%21", "!"), ("%27", "'"), ("%28", "("), ("%29", ")"), ("%7E", "~")):
        out = F.replace(out, F.lit(encoded), F.lit(plain))
    return out


def html_escape(c: Column | str) -> Column:
    """Escape ``&`` first, then ``<``, ``>`` and ``"``; the apostrophe is kept."""
    out = col_(c)
    for plain, escaped in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        out = F.replace(out, F.lit(plain), F.lit(escaped))
    return out


# Bulgarian Streamlined System, lower-case letters to Latin.
BG_STREAMLINED = {
    "а": "a", "б": "b", "в": "v", "г": "g", "д": "d", "е": "e", "ж": "zh", "з": "z",
    "и": "i", "й": "y", "к": "k", "л": "l", "м": "m", "н": "n", "о": "o", "п": "p",
    "р": "r", "с": "s", "т": "t", "у": "u", "ф": "f", "х": "h", "ц": "ts", "ч": "ch",
    "ш": "sh", "щ": "sht", "ъ": "a", "ь": "y", "ю": "yu", "я": "ya",
}


def transliterate_bg(c: Column | str) -> Column:
    """Letter-by-letter Bulgarian to Latin; a capital gives a capitalised
    result (``Щ`` becomes ``Sht``), other characters are unchanged."""
    out = col_(c)
    # Multi-letter results first, then one TRANSLATE for single letters.
    singles_from, singles_to = [], []
    for cyr, lat in BG_STREAMLINED.items():
        upper = cyr.upper()
        if len(lat) == 1:
            singles_from += [cyr, upper]
            singles_to += [lat, lat.upper()]
        else:
            out = F.replace(out, F.lit(cyr), F.lit(lat))
            out = F.replace(out, F.lit(upper), F.lit(lat[0].upper() + lat[1:]))
    return F.translate(out, "".join(singles_from), "".join(singles_to))


def leading_int(c: Column | str) -> Column:
    """The integer a string starts with, read the way ``parseInt`` reads it
    (leading white space and a sign allowed); null when there is none."""
    digits = F.regexp_extract(col_(c), r"^\s*([+-]?[0-9]+)", 1)
    return F.when(digits == "", F.lit(None).cast("bigint")).otherwise(digits.try_cast("bigint"))
