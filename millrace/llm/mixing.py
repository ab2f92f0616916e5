"""Mix the sources of a corpus to target weights.

The budget of tokens flows down a tree of domains, languages and sources. At every node it is
dealt to the children by weight. A child that cannot use its part leaves the rest to its
siblings; what no sibling can use never arrives at their parent in the first place, since a
node's capacity is the sum of its children's, so the parent's own siblings have it. A source
then contributes a prefix of its seeded epochs: whole passes over its documents, and the first
documents of one more pass in that pass's own random order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.store import written
from millrace.llm.words import SEPARATORS

#: Ranges of the random order that are summed before single documents are looked at.
ORDER_BITS = 12

LEVELS = ("domain", "lang", "source")


def count_tokens(text: str = "text") -> Column:
    """Words of a text; none in a null one."""
    trimmed = F.regexp_replace(text, f"^{SEPARATORS}|{SEPARATORS}$", "")
    return F.when(F.coalesce(F.length(trimmed), F.lit(0)) == 0, 0).otherwise(F.size(F.split(trimmed, SEPARATORS))).cast("long")


def _weight(path: Sequence[str], weights: Mapping[str, float]) -> Column:
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
    return F.coalesce(F.try_element_at(table, F.concat_ws("/", *path)), F.lit(1.0))


def deal(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Deal each parent's `budget` to its children by `weight`, none above its `capacity`.

    The children that cannot use their part are those with the least capacity for their
    weight. Without them the others get `level` for each unit of weight.
    """
    family = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    order = family.orderBy(F.col("capacity") / F.col("weight"), *[c for c in LEVELS if c in nodes.columns])
    full = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (
        nodes.filter("weight > 0")
        .withColumn("level", (F.col("budget") - full) / open_weight)
        .withColumn("level", F.max("level").over(family))
        .withColumn("budget", F.greatest(F.lit(0.0), F.least("capacity", F.col("level") * F.col("weight"))))
        .drop("level")
    )


def source_budgets(supply: DataFrame, weights: Mapping[str, float], budget: float, max_epochs: int) -> DataFrame:
    """Budget of each leaf from `supply` (domain, lang, source, tokens).

    `weights` maps a path such as "web" or "web/en" to its weight among its siblings; others
    weigh 1. `budget` is a part of all tokens.
    """
    leaves = supply.withColumn("capacity", F.col("tokens") * float(max_epochs))
    dealt = None
    for depth in range(1, len(LEVELS) + 1):
        path, parent = list(LEVELS[:depth]), list(LEVELS[: depth - 1])
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumn("weight", _weight(path, weights))
        if dealt is None:
            nodes = nodes.crossJoin(supply.agg((F.sum("tokens") * budget).alias("budget")))
        else:
            nodes = nodes.join(dealt.select(*parent, "budget"), parent)
        dealt = deal(nodes, parent)
    return dealt.select(*LEVELS, "budget")


def plan_mix(
    docs: DataFrame, domain: Column, weights: Mapping[str, float], budget: float = 1.0, max_epochs: int = 4, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Documents with their leaf and tokens, and for each leaf what it contributes.

    A leaf contributes `epochs` whole passes and the documents of the next pass whose place in
    its order is at most `last_place`; where that is null, none of them. A document that would
    pass the budget is left out, with all behind it. Null languages and sources form leaves
    named "unknown".
    """
    rows = written(docs.select("doc_id", *_leaf(domain), count_tokens().alias("tokens")), "mix-tokens")
    supply = written(rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")), "mix-supply")
    budgets = source_budgets(supply, weights, budget, max_epochs)
    leaves = written(
        supply.join(budgets, list(LEVELS), "left")
        .withColumn("budget", F.floor(F.coalesce("budget", F.lit(0.0)) + 1e-6))
        .withColumn("epochs", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(0).cast("int"))
        .select(*LEVELS, "budget", "epochs", (F.col("budget") - F.col("epochs") * F.col("tokens")).alias("rest")),
        "mix-leaves",
    )
    placed = rows.join(leaves.filter("rest > 0"), list(LEVELS)).withColumn("place", place_in_epoch(seed)).withColumn("range", F.shiftright("place", 64 - ORDER_BITS))
    ranges = placed.groupBy(*LEVELS, "range", "rest").agg(F.sum("tokens").alias("tokens"))
    running = Window.partitionBy(*LEVELS).orderBy("range")
    # The first range that passes the rest of the budget holds the last document.
    last = (
        ranges.withColumn("upto", F.sum("tokens").over(running))
        .filter("upto > rest")
        .groupBy(*LEVELS)
        .agg(F.min_by(F.struct("range", (F.col("upto") - F.col("tokens")).alias("before")), "range").alias("at"))
        .select(*LEVELS, "at.range", "at.before")
    )
    inside = placed.join(last, [*LEVELS, "range"]).withColumn("upto", F.col("before") + F.sum("tokens").over(Window.partitionBy(*LEVELS, "range").orderBy("place")))
    ends = inside.groupBy(*LEVELS).agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("place"))).alias("place"))
    # Where nothing of that range fits, the last document is in the one before; before the first
    # range, which begins at the least long, there is none.
    first_place = F.shiftleft(F.col("range").cast("long"), 64 - ORDER_BITS)
    ends = last.join(ends, list(LEVELS)).select(*LEVELS, F.coalesce("place", F.try_subtract(first_place, F.lit(1))).alias("last_place"))
    return rows, written(leaves.join(ends, list(LEVELS), "left"), "mix-plan")


def _leaf(domain: Column) -> list[Column]:
    """The leaf of a document: its domain, language and source."""
    return [F.coalesce(c.cast("string"), F.lit("unknown")).alias(name) for name, c in zip(LEVELS, (domain, F.col("lang"), F.col("source")))]


def place_in_epoch(seed: int) -> Column:
    """A document's place in the random order of the pass after `epochs` whole ones."""
    return F.xxhash64("doc_id", F.lit(seed), "epochs")


def _copies(seed: int) -> Column:
    return (F.col("epochs") + F.coalesce((F.col("rest") > 0) & (place_in_epoch(seed) <= F.col("last_place")), F.lit(False)).cast("int")).cast("int")


def mix_copies(docs: DataFrame, domain: Column, weights: Mapping[str, float], budget: float = 1.0, max_epochs: int = 4, seed: int = 1) -> DataFrame:
    """How often each document is in the mix: doc_id, domain, lang, source, tokens, copies.

    Documents that the mix leaves out have 0 copies; repeated rows are counted like others.
    """
    rows, plan = plan_mix(docs, domain, weights, budget, max_epochs, seed)
    return rows.join(plan, list(LEVELS)).select("doc_id", *LEVELS, "tokens", _copies(seed).alias("copies"))


def mix(docs: DataFrame, domain: Column, weights: Mapping[str, float], budget: float = 1.0, max_epochs: int = 4, seed: int = 1) -> DataFrame:
    """The mixed corpus: each document once for every pass that takes it, columns unchanged."""
    _, plan = plan_mix(docs, domain, weights, budget, max_epochs, seed)
    # The document travels as one struct, so its columns may have any names.
    own = docs.select("doc_id", *_leaf(domain), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    copies = own.join(plan, list(LEVELS)).select("document", _copies(seed).alias("copies")).filter("copies > 0")
    return copies.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")
