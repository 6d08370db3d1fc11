"""Word-piece counts against plain greedy matching."""

from __future__ import annotations

from llm_rows import ODD, document
from tidemark.llm.wordpieces import PieceCounter, count_pieces


def greedy(word, starts, continuations):
    count, at, known = 0, 0, starts
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in known), None)
        if end is None:
            return 1
        count, at, known = count + 1, end, continuations
    return count


def test_automaton_counts_like_greedy_matching(rng):
    for _ in range(60):
        piece = lambda: "".join(rng.choices("abc", k=rng.randint(1, 5)))
        starts, continuations = {piece() for _ in range(12)}, {piece() for _ in range(12)}
        counter = PieceCounter(starts, continuations)
        for _ in range(200):
            word = "".join(rng.choices("abcd", (9, 9, 9, 1), k=rng.randint(0, 14)))
            assert counter.pieces(word) == greedy(word, starts, continuations), (word, starts, continuations)


def test_bare_mark_and_bytes_cut_every_word(rng):
    counter = PieceCounter(["", "x", "nez"], ["ñ", "ez", "co", "日", "本"], in_bytes=True)
    words = {"ñezco": 4, "日本": 3, "日語本": 6, "x": 1, "xñ": 2, "nñ": 3, "語": 4, "ne": 3, "nezco": 2, "": 0}
    assert {w: counter.pieces(w) for w in words} == words
    for _ in range(60):
        piece = lambda: "".join(rng.choices("abc", k=rng.randint(1, 4)))
        starts, inside = {piece() for _ in range(8)}, {piece() for _ in range(8)}
        counter = PieceCounter(starts | {""}, inside, in_bytes=True)
        for _ in range(100):
            word = "".join(rng.choices("abcd", k=rng.randint(1, 12)))
            begins = any(word.startswith(s) for s in starts)
            want = greedy(word, starts, inside | set("abcd")) if begins else 1 + greedy(word, inside | set("abcd"), inside | set("abcd"))
            assert counter.pieces(word) == want, (word, starts, inside)


def test_documents_are_counted(as_docs):
    got = count_pieces(as_docs([*ODD, document(1, "abab  ab\nxx"), document(2, "ab " * 50_000)]), (["ab", "a"], ["ab", "b"])).collect()
    counts = {r["id"]: (r["n_words"], r["n_tokens"]) for r in got}
    assert len(got) == len(ODD) + 2
    assert counts[1] == (3, 4) and counts[2] == (50_000, 50_000) and counts[900] == counts[901] == counts[None] == (0, 0)
    assert count_pieces(as_docs([]), (["a"], [])).count() == 0
