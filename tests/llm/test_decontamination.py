"""Benchmark passages: planted copies with edits against a plain edit distance."""

from __future__ import annotations

from llm_rows import ODD, document, prose
from tidemark.llm.decontamination import PassageFinder, drop_leaks, find_leaks


def edit(rng, text, n):
    for _ in range(n):
        at = rng.randrange(1, len(text) - 1)
        text = text[:at] + rng.choice(["", "x", text[at] + "y"]) + text[at + 1 :]
    return text


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row[0] = row[0], i + 1
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], min(last + (x != y), row[j] + 1, row[j + 1] + 1)
    return row[-1]


def test_edited_passages_are_found_and_others_left(spark, as_docs, rng):
    items = [prose(rng, n) for n in (15, 25, 40, 60)] + ["É" + prose(rng, 30)]
    docs = []
    for n, item in enumerate(items):
        for edits in (0, len(item) // 30, len(item) // 12, len(item) // 3):
            docs.append((n, edits, f"{prose(rng, 60)} ü {edit(rng, item, edits)} {prose(rng, 90)}"))
    rows = ODD + [document(i, text) for i, (_, _, text) in enumerate(docs)]
    rows += [document(1000, items[2].upper().replace(" ", "\n")), document(1001, " ".join([items[0]] * 3)), document(1002, prose(rng, 30_000) + items[3])]
    benchmark = [(i, t) for i, t in enumerate(items)] + [(0, items[0]), (77, None), (None, items[1]), (78, "too short")]
    benchmark = spark.createDataFrame(benchmark, "item_id long, text string")
    found = find_leaks(as_docs(rows), benchmark).collect()
    texts = {r[0]: r[1] for r in rows}
    for leak in found:
        part = " ".join(texts[leak["id"]][leak["start"] : leak["end"]].lower().split("\n"))
        item = items[leak["item_id"]].lower()
        assert distance(item, part) <= leak["edits"] + 1 <= len(item) * 0.1 + 2
    pairs = {(r["id"], r["item_id"]) for r in found}
    light = {(i, n) for i, (n, edits, _) in enumerate(docs) if edits <= len(items[n]) // 12}
    heavy = {(i, n) for i, (n, edits, _) in enumerate(docs) if edits == len(items[n]) // 3}
    assert light <= pairs and not heavy & pairs
    assert pairs - light == {(1000, 2), (1001, 0), (1002, 3)}
    assert [r["start"] for r in found if r["id"] == 1001] == [0, len(items[0]) + 1, 2 * len(items[0]) + 2]
    kept = drop_leaks(as_docs(rows), benchmark)
    assert kept.count() == len(rows) - len({i for i, _ in pairs}) and kept.schema == as_docs(rows).schema


def test_capitals_of_every_script_are_no_edits():
    items = ["là où l'été s'achève, l'âme rêve à des forêts éloignées", "быстрая лиса прыгает через ленивую собаку", "ο γρήγορος σκύλος τρέχει στους δρόμους της πόλης"]
    texts = [f"İ Ⱥ {item.upper()} ü" for item in items]
    found = PassageFinder([0, 1, 2], items).search([t.encode() for t in texts])
    assert found == [[(n, 4, 4 + len(item), 0)] for n, item in enumerate(items)]


def test_short_passages_must_stand_unchanged():
    items = ["the red fox", "yes", "name three primes"]
    texts = ["see: The red\nfox!", "the red foxes", "breathe red fox", " YES\n", "yes and no", "name thre primes", "", "name three primes"]
    found = PassageFinder([4, 5, 6], items).search([t.encode() for t in texts])
    assert found == [[(4, 5, 16, 0)], [], [], [(5, 1, 4, 0)], [], [], [], [(6, 0, 17, 0)]]


def test_blocks_of_passages_find_the_same(spark, as_docs, rng):
    items = [(i, prose(rng, 20)) for i in range(5)]
    docs = as_docs(ODD + [document(i, f"{prose(rng, 9)} {items[i % 5][1]} {items[i % 4][1]}") for i in range(8)])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole, parts = (sorted(map(tuple, find_leaks(docs, benchmark, block_bytes=n).collect())) for n in (1 << 20, 200))
    assert whole == parts and len(whole) == 16
    assert drop_leaks(docs, benchmark, block_bytes=200).count() == len(ODD)


def test_empty_tables(spark, as_docs):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(as_docs(ODD), nothing).count() == 0
    assert drop_leaks(as_docs(ODD), nothing).count() == len(ODD)
    assert PassageFinder([], []).search([b"", b"abc"]) == [[], []]
