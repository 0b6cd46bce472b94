"""Phrase catalog files: both kinds of entries, script syntax, and broken files."""

import os

import pytest
from scanboard.sources.catalog_files import parse_catalog

# Made up for the test.
FILE = r'''/* Phrases: { not this } */
window.PHRASES = {
  en: {
    "Кажи \"да\"": "Say \"yes\" // no comment",   // a comment

    'ред\nред': "tab\there \u00e9 \ud83d\ude00 \u{1F600} 😀 \\",
    "празно": "",
  },
  "pt-br": { },
};
window.RULES = { en: [
    [new RegExp("^(\\d+) места\\.$"), "$1 seats"],
    [new RegExp("^(.+)$", "i"), '$1'],
  ] }
'''
ENTRIES = [("en", "exact", None, 'Кажи "да"', 'Say "yes" // no comment'), ("en", "exact", None, "ред\nред", "tab\there é 😀 😀 😀 \\"),
           ("en", "exact", None, "празно", ""), ("en", "pattern", 1, r"^(\d+) места\.$", "$1 seats"), ("en", "pattern", 2, "^(.+)$", "$1")]


@pytest.mark.parametrize("broken,what", [
    (FILE[:FILE.index(" места")], "without its end"), (FILE[:FILE.index("window.RULES")].replace("};", ""), "end of the file"),
    ('w.P = { en: { "a" "b" } };', "instead of :"), ('w.P = { en: [ ["a"] ] };', "not pairs"), ("w.P = 5;", "instead of")])
def test_broken_files_say_where(broken, what):
    with pytest.raises(ValueError, match=what):
        parse_catalog(broken)
