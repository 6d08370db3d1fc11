"""Find benchmark passages in documents, also lightly edited ones.

By the q-gram lemma, a passage of m characters with at most k edits still shares
m - q + 1 - kq substrings of length q with the original, and they all lie within k
diagonals of each other.  So shared substrings are counted in overlapping bands
of diagonals, and only regions with enough of them are aligned character by character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import read, staged

Q = 8
FOUND = "array<struct<item_id:bigint,start:int,end:int,edits:int>>"

# ASCII letters in lower case, and every kind of ASCII white space as a blank.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[9:14] = 32


def lowered(text: bytes) -> bytes:
    """A UTF-8 text with the letters of every script in lower case, one character for one.

    ASCII letters may stay as they are.  Both small sigmas become the same one.
    """
    if text.isascii():
        return text
    plain = text.decode()
    small = plain.lower()
    if len(small) != len(plain):
        small = "".join(low if len(low := c.lower()) == 1 else c for c in plain)
    return small.replace("ς", "σ").encode()


def _inside_word(text: np.ndarray, at: int, size: int) -> bool:
    """Whether a letter or digit outside the part from ``at`` touches one inside it."""
    letter = lambda i: 0 <= i < len(text) and (text[i] >= 128 or chr(text[i]).isalnum())
    return (letter(at - 1) and letter(at)) or (letter(at + size - 1) and letter(at + size))


def _grams(data: np.ndarray) -> np.ndarray:
    """The substring of eight bytes at each place, as one number; none for fewer than eight."""
    grams = data.astype(np.uint64)
    for width in (1, 2, 4):
        grams = grams[:-width] | grams[width:] << np.uint64(8 * width)
    return grams


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(42)).astype(np.int64)


def alignment(item: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int]:
    """The fewest edits that turn ``item`` into a part of ``text``, and where that part ends.

    Only alignments that stay on the diagonals ``low`` to ``high`` are tried.
    """
    diagonals = np.arange(low, high + 1)
    far = len(item) + 1
    cost = np.where((diagonals >= 0) & (diagonals <= len(text)), 0, far)
    step = np.arange(len(diagonals))
    padded = np.concatenate([np.full(max(0, -low), 256), text, np.full(max(0, high + len(item) - len(text)) + 1, 256)])
    shift = max(0, -low) + low
    for i, letter in enumerate(item):
        change = cost + (padded[shift + i : shift + i + len(diagonals)] != letter)
        change[:-1] = np.minimum(change[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(change - step) + step
        cost[(diagonals + i + 1 < 0) | (diagonals + i + 1 > len(text))] = far
    best = int(cost.argmin())
    return int(cost[best]), int(diagonals[best]) + len(item)


@dataclass
class PassageFinder:
    """An index of passages, and the search of many texts for them.

    A passage may differ by ``edits`` of its length, counted in UTF-8 bytes.  One of
    under ``short`` bytes also occurs by chance in changed form, so it must stand
    unchanged between other words.  One of under ``Q`` bytes, which has no substring
    to count, must be a text's whole content.
    """

    item_ids: list[int]
    passages: list[str]
    edits: float = 0.1
    short: int = 40

    def __post_init__(self) -> None:
        self.items = [_PLAIN[np.frombuffer(lowered(p.encode()), np.uint8)] for p in self.passages]
        sizes = np.array([len(x) for x in self.items], np.int64)
        self.budget = np.where(sizes < self.short, 0, np.minimum((sizes * self.edits).astype(np.int64), (sizes - Q) // Q))
        self.tiny: dict[bytes, list[int]] = {}
        for n in np.flatnonzero(sizes < Q).tolist():
            self.tiny.setdefault(self.items[n].tobytes().strip(), []).append(n)
        self.needed = sizes - Q + 1 - self.budget * Q
        grams = [_grams(x) for x in self.items]
        every = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order] if grams else order
        self.known, self.first, self.times = np.unique(every[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[_slots(every)] = True

    def regions(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, first and last diagonal of each band pair with enough shared substrings."""
        none = (np.zeros(0, np.int64),) * 3
        if len(data) < Q or not len(self.known):
            return none
        grams = _grams(data)
        at = np.flatnonzero(self.maybe[_slots(grams)])
        known = np.searchsorted(self.known, grams[at])
        known[known == len(self.known)] = 0
        same = self.known[known] == grams[at]
        at, known = at[same], known[same]
        times = self.times[known]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        hit = np.repeat(self.first[known], times) + nth
        item = self.item[hit]
        width = self.budget[item] + 1
        # Diagonals start below zero where a text begins inside a passage.
        band = (np.repeat(at, times) - self.place[hit] + (1 << 20)) // width
        # A substring of the passage counts once in a band, however often the text repeats it.
        once = np.sort(band * len(self.item) + hit)
        once = once[np.diff(once, prepend=-1) > 0]
        band, hit = np.divmod(once, len(self.item))
        keys, count = np.unique(self.item[hit] << 40 | band, return_counts=True)
        paired = count.copy()
        next_to = keys[1:] == keys[:-1] + 1
        paired[:-1] += np.where(next_to, count[1:], 0)
        item, band = keys >> 40, keys & ((1 << 40) - 1)
        enough = paired >= self.needed[item]
        # A region that spans two bands shows at the first of them.
        item, band = item[enough], band[enough]
        low = band * (self.budget[item] + 1) - (1 << 20)
        return item, low, low + 2 * self.budget[item] + 1

    def search(self, texts: list[bytes], at_once: int = 1 << 21) -> list[list[tuple[int, int, int, int]]]:
        """For each UTF-8 text its passages: item id, start and end in characters, and edits."""
        found: list[list[tuple[int, int, int, int]]] = []
        texts, begin = [lowered(t) for t in texts], 0
        while begin < len(texts):
            end, size = begin + 1, len(texts[begin])
            while end < len(texts) and size + len(texts[end]) <= at_once:
                size += len(texts[end])
                end += 1
            found += self._searched(texts[begin:end])
            begin = end
        return found

    def _searched(self, texts: list[bytes]) -> list[list[tuple[int, int, int, int]]]:
        data = _PLAIN[np.frombuffer(b"".join(texts), np.uint8)]
        borders = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        results: list[list[tuple[int, int, int, int]]] = [[] for _ in texts]
        for item, low, high in zip(*(x.tolist() for x in self.regions(data)), strict=True):
            passage, budget = self.items[item], int(self.budget[item])
            # The region may touch several short texts; each is tried.
            reach = (max(low - budget, 0), min(high + len(passage) + budget, len(data) - 1))
            first, last = np.searchsorted(borders, reach, "right") - 1
            for n in range(first, last + 1):
                start = max(borders[n], low - budget)
                part = data[start : min(borders[n + 1], high + len(passage) + budget)]
                if len(part) < len(passage) - budget:
                    continue
                exact = part.tobytes().find(passage.tobytes())
                if len(passage) < self.short:
                    at = int(start) + exact
                    if exact < 0 or _inside_word(data[borders[n] : borders[n + 1]], at - borders[n], len(passage)):
                        continue
                if exact >= 0:
                    cost, begin, end = 0, exact, exact + len(passage)
                else:
                    cost, end = alignment(passage, part, int(low - start) - budget, int(high - start) + budget)
                    if cost > budget:
                        continue
                    # The same alignment from its end gives the start.
                    back = part[:end][::-1]
                    _, size = alignment(passage[::-1], back, -budget, budget)
                    begin = end - size
                begin, end = int(start - borders[n]) + begin, int(start - borders[n]) + end
                if results[n] and results[n][-1][0] == item and begin < results[n][-1][2]:
                    # Two neighbouring bands show the same place; the better alignment stays.
                    if cost >= results[n][-1][3]:
                        continue
                    results[n].pop()
                results[n].append((item, begin, end, cost))
        if self.tiny:
            for n, (begin, end) in enumerate(zip(borders[:-1], borders[1:], strict=True)):
                # A longer text, blanks around it aside, is no tiny passage.
                whole = data[begin:end].tobytes()
                first = len(whole) - len(whole.lstrip())
                results[n] += [(item, first, len(whole.rstrip()), 0) for item in self.tiny.get(whole.strip(), [])]
        return [
            [
                (self.item_ids[item], len(text[:begin].decode(errors="ignore")), len(text[:end].decode(errors="ignore")), cost)
                for item, begin, end, cost in places
            ]
            for text, places in zip(texts, results, strict=True)
        ]


def passage_blocks(
    benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", block_bytes: int = 32 << 20
) -> Iterator[PassageFinder]:
    """Indexes of the benchmark's passages, about ``block_bytes`` of text in each.

    A benchmark of any size is thus searched block by block, with one index in
    memory at a time.  Null and blank passages are left out.  Repeated rows count once.
    """
    items = (
        benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .where(F.col("text").rlike(r"\S") & F.col("id").isNotNull()).distinct()
    )
    block, size = [], 0
    for row in items.orderBy("id", "text").toLocalIterator():
        if size >= block_bytes:
            yield PassageFinder([r["id"] for r in block], [r["text"] for r in block])
            block, size = [], 0
        block.append(row)
        size += len(row["text"].encode())
    yield PassageFinder([r["id"] for r in block], [r["text"] for r in block])


def passages_in(text: Column, finder: PassageFinder) -> Column:
    """The passages in each text: ``item_id``, ``start`` and ``end`` in characters, and ``edits``.

    Null and empty texts have none.
    """
    shared = SparkSession.active().sparkContext.broadcast(finder)

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([
            [dict(zip(("item_id", "start", "end", "edits"), one, strict=True)) for one in found]
            for found in shared.value.search([t.encode() for t in texts])
        ])

    return search(F.coalesce(text, F.lit("")))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 32 << 20
) -> DataFrame:
    """One row per benchmark passage in a document: ``id``, ``item_id``, ``start``, ``end`` and ``edits``.

    Repeated documents each give their rows; documents without a passage give none.
    """
    leaks = None
    for finder in passage_blocks(benchmark, block_bytes=block_bytes):
        # What earlier blocks found is written first, so their indexes are no longer needed.
        before = leaks and staged(leaks, "leaks")
        found = docs.select(F.col(id_col).alias("id"), F.explode(passages_in(F.col(text_col), finder)).alias("leak"))
        leaks = found.select("id", "leak.*")
        leaks = before.unionByName(leaks) if before else leaks
    return leaks


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage found in the documents, with its place and number of edits."""
    leaks = find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return leaks.withColumnRenamed("id", "doc_id")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", block_bytes: int = 32 << 20) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    for n, finder in enumerate(passage_blocks(benchmark, block_bytes=block_bytes)):
        rest = staged(docs, "without-leaks") if n else docs
        docs = rest.where(F.size(passages_in(F.col(text_col), finder)) == 0)
    return docs
