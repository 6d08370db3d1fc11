"""Documents with odd rows, for the corpus tests."""

from __future__ import annotations

import random

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, row string"


def prose(rng: random.Random, n: int) -> str:
    """Invented words, so that two texts share no long passage by chance."""
    return " ".join("".join(rng.choices("abdeilmnorstu", k=rng.randint(4, 9))) for _ in range(n))


def document(doc_id, text, lang="en", source="src1"):
    return (doc_id, text, lang, source, None if text is None else len(text), "taken", "taken")


# Made up for the tests: nulls in every column, empty and blank texts, a repeated row and a repeated id.
ODD = [
    (None, None, None, None, None, None, None),
    document(900, None), document(901, ""), document(902, " \n\t"), document(903, "one"),
    document(904, "Ünï cödé ✓ 漢字"), document(904, "Ünï cödé ✓ 漢字"), document(904, "another text with this id"),
    (905, "no source", None, None, None, None, None),
]

