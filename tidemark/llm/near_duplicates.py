"""Group near-duplicate documents by weighted Jaccard similarity, found with BagMinHash.

A document is the multiset of its five-word shingles.  Each signature component
is the earliest point of a random process in which a shingle takes part in
proportion to how often it occurs, so two documents agree in a component with a
probability equal to their weighted Jaccard similarity.  Documents that agree in
a whole band of components become candidates, and candidates are compared exactly.
Where many texts meet in a band, their rarest shingles tell which pairs to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tidemark.llm.components import components
from tidemark.llm.corpus import read, staged, temporary_tables, words

SHINGLE = 5
BANDS, BAND_ROWS = 24, 5

# Odd constants of the splitmix64 generator and finaliser.
_STEP, _MIX_1, _MIX_2 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def shingle_hashes(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted shingle hashes of each document, and where each document's begin.

    ``words`` holds the word hashes of all documents, ``starts`` their borders.  A
    document of one to four words has one shingle, the whole of it.
    """
    lengths = np.diff(starts)
    summed = np.zeros(len(words), np.uint64)
    room = np.repeat(starts[1:], lengths) - np.arange(starts[0], starts[-1])
    for j in range(SHINGLE):
        inside, factor = room > j, np.uint64(pow(int(_STEP), j, 1 << 64))
        summed[: len(words) - j] += np.where(inside[: len(words) - j], words[j:] * factor, np.uint64(0))
    first = np.zeros(len(words), bool)
    first[(starts[:-1] - starts[0])[lengths > 0]] = True
    hashes = _mixed(summed[(room >= SHINGLE) | first])
    borders = np.concatenate([[0], np.cumsum(np.where(lengths > 0, np.maximum(lengths - SHINGLE + 1, 1), 0))])
    for begin, end in zip(borders[:-1], borders[1:], strict=True):
        hashes[begin:end].sort()
    return hashes, borders


def bag_signatures(hashes: np.ndarray, borders: np.ndarray, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """BagMinHash signatures, one row of ``size`` values per document; infinite for an empty one.

    A shingle's count is cut into the levels 0-1, 1-2, 2-4, 4-8 and so on.  Each has a
    Poisson process of points in time, as frequent as the level is wide; a point
    falls on one height of the level and one component, and counts if the height is
    below the shingle's count.  Points are drawn in order of time, and a process
    stops once it is later than every component of its document.
    """
    n = len(borders) - 1
    document = np.repeat(np.arange(n), np.diff(borders))
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
    at = np.flatnonzero(new)
    count = np.diff(np.append(at, len(hashes)))
    key, document = hashes[at], document[at]
    levels = 1 + np.ceil(np.log2(np.maximum(count, 1))).astype(np.int64)
    which = np.repeat(np.arange(len(at)), levels)
    level = np.arange(len(which)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    key, document, count = _mixed(key[which] + level.astype(np.uint64) * _MIX_1), document[which], count[which]

    earliest = np.full(n * size, np.inf)
    time = np.zeros(len(key))
    while len(key):
        key = key + _STEP
        draw = _mixed(key)
        time = time - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / width
        draw = _mixed(draw ^ _MIX_2)
        component = ((draw >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
        height = low + np.floor((draw & np.uint64(0xFFFFFFFF)) * 2.0**-32 * width)
        valid = height < count
        np.minimum.at(earliest, document[valid] * size + component[valid].astype(np.int64), time[valid])
        alive = time < earliest.reshape(n, size).max(axis=1)[document]
        key, time, document, count, low, width = (x[alive] for x in (key, time, document, count, low, width))
    return earliest.reshape(n, size).astype(np.float32)


def band_hashes(signatures: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature."""
    parts = signatures.view(np.uint32).astype(np.uint64).reshape(len(signatures), BANDS, BAND_ROWS)
    summed = np.arange(BANDS, dtype=np.uint64) * _MIX_1 + np.zeros((len(signatures), 1), np.uint64)
    for j in range(BAND_ROWS):
        summed = _mixed(summed + parts[:, :, j] + _STEP)
    return summed.view(np.int64)


def _sketched(batches: Iterator[pa.RecordBatch], words_at_once: int = 400_000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("words")
        offsets = lists.offsets.to_numpy().astype(np.int64)
        flat = lists.values.to_numpy(zero_copy_only=False).view(np.uint64)
        begin = 0
        while begin < len(batch):
            # As many documents as fit the word limit, but one at least.
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + words_at_once, "right")) - 1)
            starts = offsets[begin : end + 1]
            hashes, borders = shingle_hashes(flat[starts[0] : starts[-1]], starts)
            bands = band_hashes(bag_signatures(hashes, borders))
            short = (hashes >> np.uint64(32)).astype("<u4")
            size = len(borders) - 1
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).slice(begin, size) for c in ("row", "id", "content")),
                    pa.array([short[a:b].tobytes() for a, b in zip(borders[:-1], borders[1:], strict=True)], pa.binary()),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(0, size * BANDS + 1, BANDS, dtype=np.int32)), pa.array(bands.ravel())
                    ),
                ],
                names=["row", "id", "content", "shingles", "bands"],
            )
            begin = end


def overlap(left: bytes, right: bytes) -> float:
    """Weighted Jaccard similarity of two sorted multisets of 32-bit hashes."""
    sides = []
    for side in (left, right):
        values = np.frombuffer(side, "<u4")
        nth = np.arange(len(values)) - np.searchsorted(values, values)
        sides.append(values.astype(np.uint64) << np.uint64(32) | nth.astype(np.uint64))
    common = len(np.intersect1d(*sides, assume_unique=True))
    return common / max(len(sides[0]) + len(sides[1]) - common, 1)


@F.pandas_udf(DoubleType())
def _similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([overlap(a, b) for a, b in zip(left, right, strict=True)])


def _only(table: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """What ``table`` has of the texts whose ``row`` is in ``rows``.

    Row numbers are dense within a partition, so one number holds which of 64
    neighbours are wanted.  Such a list stays small enough to be sent to every task
    where a list of rows would not, and the wide ``table`` is then filtered in place
    instead of being shuffled.
    """
    wanted = rows.groupBy(F.expr("row >> 6").alias("block")).agg(F.expr("bit_or(1L << cast(row & 63 as int))").alias("wanted"))
    return table.join(staged(wanted, name), F.expr("row >> 6 = block and getbit(wanted, cast(row & 63 as int)) = 1"), "left_semi")


def _compared(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with their exact ``similarity``."""
    side = lambda name: shingles.select(F.col("row").alias(name), F.col("shingles").alias(f"{name}_shingles"))
    both = pairs.join(side("b"), "b").join(side("a"), "a")
    return staged(both.select("a", "b", _similarity("a_shingles", "b_shingles").alias("similarity")), "compared")


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of each text; the nth occurrence in a text is a token of its own."""
    for batch in batches:
        for row, component, one in zip(*(batch.column(c) for c in ("row", "component", "shingles")), strict=True):
            values = np.frombuffer(one.as_buffer(), "<u4")
            nth = np.arange(len(values)) - np.searchsorted(values, values)
            same = lambda x: pa.array(np.full(len(values), x, np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values.astype(np.int64) << 32 | nth), same(row.as_py()), same(component.as_py()), same(len(values))],
                names=["token", "row", "component", "size"],
            )


def _prefixes(texts: DataFrame, threshold: float) -> DataFrame:
    """The tokens by which each text can meet similar ones: ``token``, ``main``, ``row``, ``component``, ``size`` and ``rest``.

    Two similar texts share so many tokens that, with all tokens in one order, the
    first common one is early in both.  Tokens that would bring the fewest pairs
    together come first.  Those of a single component bring none and take up a text's
    early places, which leaves most texts with nothing to look up.  ``main`` is the
    component that holds the token most often; ``rest`` counts the text's tokens from
    this one on that another component has too.
    """
    tokens = texts.select("row", "component", "shingles").mapInArrow(
        _numbered, "token bigint, row bigint, component bigint, size bigint"
    )
    shared = tokens.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    held = staged(tokens.join(shared.select("token"), "token"), "shared-shingles")
    holders = (
        held.groupBy("token", "component").agg(F.count("*").alias("texts"))
        .groupBy("token").agg(F.sum("texts").alias("texts"), F.max(F.struct("texts", "component")).alias("main"))
        .select("token", F.col("main.component").alias("main"), ((F.col("texts") - F.col("main.texts")) * F.col("texts")).alias("pairs"))
    )
    ordered = (
        held.join(holders, "token").groupBy("row", "component", "size")
        .agg(F.sort_array(F.collect_list(F.struct("pairs", "token", "main"))).alias("tokens"))
    )
    early = F.floor(F.col("size") * (1 - threshold) + 1e-6) + 1 - (F.col("size") - F.size("tokens"))
    return (
        ordered.withColumn("early", early.cast("int")).where("early > 0")
        .select("row", "component", "size", F.size("tokens").alias("shared"), F.posexplode(F.slice("tokens", F.lit(1), F.col("early"))))
        .select("col.token", "col.main", "row", "component", "size", (F.col("shared") - F.col("pos")).alias("rest"))
    )


def _unsettled_pairs(placed: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a``, ``b`` from different components that may be similar, among texts of buckets with several.

    No pair with ``threshold`` similarity is missing.
    """
    split = placed.groupBy("bucket").agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
    # Both texts of a bucket of two have met already.
    open_texts = placed.join(split.where("size > 2 and low <> high"), "bucket").select("row", "component").distinct()
    meeting = staged(_prefixes(staged(shingles.join(open_texts, "row"), "unsettled"), threshold), "meeting")
    # One side of a pair lies outside the token's largest component, so a large group does not meet itself.
    x, y = meeting.where("component <> main").alias("x"), meeting.alias("y")
    # The most that both can share from this token on, against what the threshold asks for.
    enough = F.least("x.rest", "y.rest") * (1 + threshold) >= (F.col("x.size") + F.col("y.size")) * threshold - 1e-6
    return (
        x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.component") != F.col("y.component")) & enough)
        .select(F.least("x.row", "y.row").alias("a"), F.greatest("x.row", "y.row").alias("b")).distinct()
    )


def _linked(members: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """Components of the texts in ``members`` (``bucket``, ``row``, ``first``) that similar pairs join.

    Every text is compared with the first of each of its buckets, so the pairs grow
    with the texts and not with their square.  Texts of buckets that still hold
    several components then meet by their rarest shingles, which finds every similar
    pair that is left.
    """
    pairs = members.where("row <> first").select(F.least("first", "row").alias("a"), F.greatest("first", "row").alias("b")).distinct()
    tested = _compared(pairs, shingles)
    similar = tested.where(F.col("similarity") >= threshold).select("a", "b")
    linked = staged(components(similar), "linked")
    placed = staged(
        members.join(linked, members["row"] == linked["node"], "left")
        .select("bucket", "row", F.coalesce("component", "row").alias("component")),
        "placed",
    )
    met = _unsettled_pairs(placed, shingles, threshold)
    new = _compared(met.join(tested.select("a", "b"), ["a", "b"], "left_anti"), shingles)
    return staged(components(similar.unionByName(new.where(F.col("similarity") >= threshold).select("a", "b"))), "linked")


def _centred(members: DataFrame) -> DataFrame:
    """``members`` (``bucket``, ``row``, ``size``) with the text that each bucket's others are compared with, ``first``.

    That is the text which meets others most often over all its buckets.  Among
    edited copies of one original, this is the original or the copy closest to it.
    Two edited copies may differ too much from each other, but rarely from that one.
    """
    meetings = members.groupBy("row").agg(F.sum("size").alias("meetings"))
    centres = (
        members.join(meetings, "row").groupBy("bucket")
        .agg(F.min(F.struct((-F.col("meetings")).alias("order"), "row"))["row"].alias("first"))
    )
    return members.join(centres, "bucket").select("bucket", "row", "first")


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8
) -> DataFrame:
    """One row per document: ``id``, ``group_id``, ``group_size`` and ``first``.

    Documents are in one group if a chain of pairs with at least ``threshold``
    similarity joins them.  ``group_id`` is the group's smallest id, and ``first`` marks
    the one document to keep.  Texts with the same words are copies; case and
    punctuation make no difference.  Texts without any word, nulls included, stand
    alone.  Rows that repeat an id are separate documents; a null id comes after
    all others.  Other columns are ignored.
    """
    with temporary_tables(docs.sparkSession):
        grouped = staged(_grouped(docs, id_col, text_col, threshold), "groups", keep=True)
    # By id, with a null id last, then by row.
    rank = F.struct(F.col("id").isNull(), "id", "row")
    kept = grouped.groupBy("group").agg(F.min(rank).alias("kept"), F.count("*").alias("group_size"))
    return grouped.join(kept, "group").select(
        "id", F.col("kept.id").alias("group_id"), "group_size", (F.col("row") == F.col("kept.row")).alias("first")
    )


def _grouped(docs: DataFrame, id_col: str, text_col: str, threshold: float) -> DataFrame:
    """Each document's ``row`` and ``id`` with the row that names its ``group``."""
    terms = words(F.col(text_col))
    prepared = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.when(F.size(terms) > 0, F.md5(F.array_join(terms, " "))).alias("content"),
        F.transform(terms, lambda w: F.xxhash64(w)).alias("words"),
    )
    kind = prepared.schema["id"].dataType.simpleString()
    sketches = staged(
        prepared.mapInArrow(_sketched, f"row bigint, id {kind}, content string, shingles binary, bands array<bigint>"),
        "sketches",
    )
    # Copies count once from here on: the first row stands for all with its words.
    texts = staged(
        sketches.where("content is not null").groupBy("content").agg(F.min("row").alias("text"), F.count("*").alias("copies")),
        "texts",
    )
    distinct = texts.select(F.col("text").alias("row"))
    buckets = staged(
        _only(sketches.select("row", "bands"), distinct, "distinct-texts").select("row", F.explode("bands").alias("bucket")),
        "bands",
    )
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = staged(_centred(staged(buckets.join(sizes, "bucket"), "shared-buckets")), "buckets")
    shingles = staged(_only(sketches.select("row", "shingles"), members, "candidates"), "shingles")
    linked = _linked(members, shingles, threshold)
    return (
        sketches.select("row", "id", "content").join(texts, "content", "left")
        .join(linked, F.col("text") == F.col("node"), "left")
        .select("row", "id", F.coalesce("component", "text", "row").alias("group"))
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the id of its group of near duplicates and the group's size."""
    groups = duplicate_groups(read(spark, root, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.col("group_id").alias("class_id"), F.col("group_size").alias("class_size"))


def drop_near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", threshold: float = 0.8) -> DataFrame:
    """One document of each group of near duplicates, with all its columns."""
    packed = staged(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
            F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
        ),
        "documents",
    )
    place = F.struct(F.col("id").isNull().alias("last"), "id", "row")
    groups = duplicate_groups(packed.select(place.alias("place"), F.col(f"doc.`{text_col}`").alias("text")), "place", "text", threshold)
    dropped = groups.where("not first").select(F.col("id.row").alias("row"))
    return packed.join(dropped, "row", "left_anti").select("doc.*")
