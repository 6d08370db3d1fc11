"""Choose documents so that the parts of a corpus reach target weights.

The corpus is a tree, such as domain, language, source.  A token budget flows
from the root to the leaves by weight.  A part that has too few tokens for its
share passes the rest to its siblings, and only what no sibling can take goes
up to the next level.  Each leaf then repeats its documents in whole epochs and
takes the first documents of a seeded shuffle for what remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import read, staged

LEVELS = ("domain", "lang", "source")
# The weight under None is that of each value not listed, null included.
WEIGHTS = (
    {"feed": 0.4, "web": 0.6},
    {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15, None: 0.05},
    {},
)


def _share(nodes: DataFrame, parent: list[str], weight: Column) -> DataFrame:
    """Give each node a ``budget`` out of its parent's, never more than its ``room``.

    With siblings in order of room for each unit of weight, those that fill up
    come first.  The others share what is left by weight.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), F.col("part"))
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.greatest(F.col("parent_budget") - F.coalesce(F.sum("room").over(before), F.lit(0.0)), F.lit(0.0))
    fair = (
        nodes.withColumn("weight", weight).where("weight > 0")
        .withColumn("level", left / F.sum("weight").over(rest))
        .withColumn("full", F.col("room") <= F.col("weight") * F.col("level") * (1 + 1e-12))
    )
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy(*parent))
    return fair.withColumn("budget", F.when(F.col("full"), F.col("room")).otherwise(F.col("weight") * level))


def _weight(value: Column, by_value: dict[str | None, float]) -> Column:
    """The weight of a level's value; all weigh the same where none is listed."""
    if not by_value:
        return F.lit(1.0)
    weight = F.lit(float(by_value.get(None, 0.0)))
    for listed, share in by_value.items():
        if listed is not None:
            weight = F.when(value == listed, F.lit(float(share))).otherwise(weight)
    return weight


def leaf_budgets(
    leaves: DataFrame, levels: tuple[str, ...], weights: tuple[dict[str | None, float], ...], total: float, max_epochs: int
) -> DataFrame:
    """``leaves`` (the level columns and ``tokens``) with a ``budget`` of tokens each.

    A value that its level's weights don't list has the weight under None, or none
    without it; where no weight is listed, all values weigh 1.  Null counts as the
    value ''.  Leaves without weight on some level are left out, and their tokens
    make no room in the parts above them.
    """
    for name, by_value in zip(levels, weights, strict=True):
        leaves = leaves.where(_weight(F.col(name), by_value) > 0)
    parents = leaves.select(F.lit(0).alias("root")).limit(1).withColumn("budget", F.lit(float(total)))
    keys = ["root"]
    leaves = leaves.withColumn("root", F.lit(0)).withColumn("room", F.col("tokens") * float(max_epochs))
    for name, by_value in zip(levels, weights, strict=True):
        nodes = leaves.groupBy(*keys, name).agg(F.sum("room").alias("room"))
        nodes = nodes.join(parents.select(*keys, F.col("budget").alias("parent_budget")), keys).withColumn("part", F.col(name))
        parents = _share(nodes.where("room > 0"), keys, _weight(F.col(name), by_value))
        keys = [*keys, name]
    return leaves.join(parents.select(*keys, "budget"), keys).drop("root", "room")


def _place(seed: int, epoch: Column) -> Column:
    """A document's place in the seeded shuffle of one epoch: 63 random bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, F.coalesce(F.col("id").cast("string"), F.lit(""))), 1)


def plan_mix(
    tokens: DataFrame, levels: tuple[str, ...], weights: tuple[dict[str | None, float], ...], budget_share: float = 0.5,
    max_epochs: int = 4, seed: int = 1,
) -> DataFrame:
    """For each leaf: ``epochs`` to take whole and ``cut``, the last place taken of the next epoch.

    ``tokens`` has ``id``, ``tokens`` and the level columns.  The total budget is
    ``budget_share`` of all tokens.  No leaf exceeds its budget.
    """
    leaves = staged(tokens.groupBy(*levels).agg(F.sum("tokens").cast("double").alias("tokens")), "mix-leaves")
    total = (leaves.agg(F.sum("tokens")).first()[0] or 0.0) * budget_share
    budgets = staged(
        leaf_budgets(leaves, levels, weights, total, max_epochs)
        .withColumn("epochs", F.floor((F.col("budget") + 1e-6) / F.col("tokens")).cast("int"))
        .select(*levels, "budget", "epochs", (F.col("budget") - F.col("epochs") * F.col("tokens")).alias("part")),
        "mix-budgets",
    )
    placed = tokens.join(budgets, list(levels)).withColumn("place", _place(seed, F.col("epochs")))
    # Sum each leaf in up to 4,096 ranges of the shuffle, find the range in which the
    # budget ends, and put only that range's documents in order.
    bins = placed.groupBy(*levels, F.shiftright("place", 51).alias("bin")).agg(
        F.sum("tokens").alias("tokens"), F.first("part").alias("part")
    )
    by_leaf = Window.partitionBy(*levels).orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        bins.withColumn("until", F.sum("tokens").over(by_leaf))
        .where((F.col("until") > F.col("part") + 1e-6) & (F.col("until") - F.col("tokens") <= F.col("part") + 1e-6))
        .groupBy(*levels).agg(F.min_by(F.struct("bin", (F.col("until") - F.col("tokens")).alias("before")), "bin").alias("last"))
        .select(*levels, "last.*")
    )
    inside = placed.join(last, list(levels)).where(F.shiftright("place", 51) == F.col("bin"))
    in_order = Window.partitionBy(*levels).orderBy("place")
    cuts = (
        inside.withColumn("until", F.col("before") + F.sum("tokens").over(in_order))
        .groupBy(*levels)
        .agg(
            F.coalesce(
                F.max(F.when(F.col("until") <= F.col("part") + 1e-6, F.col("place"))),
                F.shiftleft(F.first("bin"), 51) - 1,
            ).alias("cut")
        )
    )
    return staged(
        budgets.join(cuts, list(levels), "left").select(*levels, "budget", "epochs", F.coalesce("cut", F.lit(-1)).alias("cut")),
        "mix-plan",
    )


def mix(
    docs: DataFrame, levels: tuple[str, ...] = LEVELS, weights: tuple[dict[str | None, float], ...] = WEIGHTS,
    id_col: str = "doc_id", text_col: str = "text", seed: int = 1, **options,
) -> DataFrame:
    """The chosen documents with all their columns, once for each ``epoch`` (from 0) they are in.

    Tokens are runs without white space.  Empty and null texts have none, take
    nothing from the budget and follow their leaf's choice.  Rows that share an id
    are chosen together.  An existing column ``epoch`` is replaced.
    """
    leaf = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_{c}") for c in levels]
    names = tuple(f"_{c}" for c in levels)
    n_tokens = F.size(F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), r"\s+"), ""))
    tokens = staged(docs.select(F.col(id_col).alias("id"), *leaf, n_tokens.cast("long").alias("tokens")), "mix-tokens")
    plan = plan_mix(tokens, names, weights, seed=seed, **options)
    packed = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "epoch")).alias("doc"), F.col(id_col).alias("id"), *leaf
    )
    times = F.col("epochs") + (_place(seed, F.col("epochs")) <= F.col("cut")).cast("int")
    return (
        packed.join(plan, list(names)).withColumn("times", times).where("times > 0")
        .select("doc.*", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch"))
    )


def with_domain(docs: DataFrame, feeds: tuple[str, ...] = ("src0",)) -> DataFrame:
    """Set ``domain`` to 'feed' for the named bulk sources and to 'web' for all others."""
    return docs.withColumn("domain", F.when(F.col("source").isin(*feeds), "feed").otherwise("web"))


def corpus_mix(spark: SparkSession, root: str) -> DataFrame:
    """The ids of the documents in the training mix, one row for each epoch they are in."""
    chosen = mix(with_domain(read(spark, root, "documents")))
    return chosen.select("doc_id", *LEVELS, "epoch")
