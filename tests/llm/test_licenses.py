"""Licence phrases against a search of the word list; notices with small changes."""

from __future__ import annotations

import re

from llm_rows import ODD, document, prose
from tidemark.llm.license_texts import BSD_2_CLAUSE, ISC, MIT
from tidemark.llm.licenses import PHRASES, find_licenses

TEXTS = [
    "Released under the MIT License.", "mit license mit license MIT-license mit  licenses", "CC BY-NC 4.0, cc by",
    "Licensed under the GNU General Public License, version 3", "GNU general GNU General Public License gnu general public",
    "Apache\nLicense İK apache licenseé apache license",
    "Licensed kindly under the Apache Licence, License, Version 2.0",
]


def expected(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = []
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
    return len(words), sorted(places)


def test_phrases_match_a_plain_search(as_docs, rng):
    long = " ".join(f"{prose(rng, 3000)} cc by mit license" for _ in range(5))
    docs = ODD + [document(i, t) for i, t in enumerate([*TEXTS, long])]
    got = sorted(
        (str(r["id"]), (r["n_words"], sorted((s["start"], s["label"]) for s in r["spans"] if s["exact"])))
        for r in find_licenses(as_docs(docs)).collect()
    )
    assert got == sorted((str(d[0]), expected(d[1])) for d in docs)


def test_reworded_notice_is_found_on_neighbouring_diagonals(as_docs):
    found = find_licenses(as_docs([document(0, TEXTS[6]), document(1, "under the apache of the license")]), coverage=0.6).collect()
    labels = {r["id"]: {s["label"] for s in r["spans"] if not s["exact"]} for r in found}
    assert labels == {0: {"apache-2.0"}, 1: set()}


def test_whole_licences_are_found_with_small_changes(as_docs, rng):
    # Holders, list marks and spelling are made up, as they differ from copy to copy.
    bsd = BSD_2_CLAUSE.replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "Jo Doe, Max Roe and many other helpers").replace("1.", "a)")
    isc = f"{prose(rng, 500)} {ISC.replace('THE AUTHOR', 'Example Labs')} {prose(rng, 500)}"
    half = " ".join(ISC.split()[:50])
    docs = [document(0, MIT.upper()), document(1, bsd), document(2, isc), document(3, half), document(4, prose(rng, 300))]
    found = {r["id"]: {s["label"]: s for s in r["spans"]} for r in find_licenses(as_docs(docs)).collect()}
    assert found[0]["mit-text"]["coverage"] == 1 and found[0]["mit-text"]["start"] == 0
    assert set(found[1]) == {"bsd", "bsd-2-clause"} and 0.8 < found[1]["bsd-2-clause"]["coverage"] < 1
    assert set(found[2]) == {"isc"} and abs(found[2]["isc"]["start"] - 500) < 5
    assert not found[3] and not found[4]


def test_notices_of_the_copyleft_family(as_docs):
    text = "You may redistribute it under the terms of the GNU {} General Public License as published by the Free Software Foundation."
    docs = [document(0, text.format("Lesser")), document(1, text.format("Affero"))]
    found = {r["id"]: {s["label"]: s["coverage"] for s in r["spans"]} for r in find_licenses(as_docs(docs)).collect()}
    assert max(found[0], key=found[0].get) == "lgpl" and max(found[1], key=found[1].get) == "agpl"


def test_no_documents(as_docs):
    assert find_licenses(as_docs([])).count() == 0
