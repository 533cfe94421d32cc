"""Mixing sources to target weights under a token budget.

Documents form a tree of domain, language and source. The budget flows down the tree by the weights
of siblings. Where a node has less text than its share, the rest goes to its siblings first; only a
whole family that runs short leaves budget to the families beside it. Each leaf then takes whole
seeded epochs of its documents and a prefix, counted in tokens, of one more epoch's order.

Everything is DataFrame work. The budget tree has a row per leaf, and the prefix is found from token
sums of 4,096 slices of the order and the rows of one slice, so a source that holds a third of all
rows needs no ordering as a whole.

Defined results: nulls in a level are a value of their own. Null and empty texts count one token.
Equal rows are drawn together. A weight of 0 leaves a node out; values without a weight have 1. The
leaf takes the document in which its budget ends, so it exceeds it by less than that document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.session import materialize
from shelfline.tables import read_table

LEVELS = ["domain", "lang", "source"]
#: Target weights among siblings: long texts and English lead, sources share alike.
WEIGHTS = {"domain": {"long": 3.0, "short": 1.0}, "lang": {"en": 6.0, "de": 1.5, "fr": 1.5, "es": 1.0}}
MAX_EPOCHS = 4
SLICE_BITS = 12


def text_domain(text: Column) -> Column:
    """``long`` for texts of 2,000 characters or more, else ``short``."""
    return F.when(F.length(text) >= 2000, "long").otherwise("short")


def count_pieces(text: Column) -> Column:
    """Words and single symbols of a text, at least 1."""
    return F.greatest(F.coalesce(F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")), F.lit(0)), F.lit(1)).cast("long")


def _same(a: DataFrame, b: DataFrame, columns: list[str]) -> Column:
    match = F.lit(True)
    for c in columns:
        match = match & a[c].eqNullSafe(b[f"_{c}"])
    return match


def _renamed(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumnsRenamed({c: f"_{c}" for c in columns})


def share_budget(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float | None = None, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``leaves`` (levels, tokens) with ``share``: the tokens each leaf contributes.

    Among siblings ordered by supply per weight, the water level is the greatest quotient of what is
    left of the budget and the weights left; each takes its weight times that level or all it has."""
    leaves = leaves.withColumn("supply", F.col("tokens") * F.lit(float(max_epochs)))
    total = F.lit(float(budget)) if budget is not None else F.sum("tokens").cast("double")
    parent = leaves.agg(F.least(total, F.sum("supply")).alias("budget"))
    for depth, level in enumerate(levels, 1):
        path = levels[:depth]
        table = weights.get(level) or {}
        weight = F.coalesce(*[F.when(F.col(level) == k, F.lit(float(w))) for k, w in table.items()], F.lit(1.0))
        nodes = leaves.groupBy(*path).agg(F.sum("supply").alias("supply")).withColumn("weight", weight)
        above = _renamed(parent, path[:-1])
        nodes = nodes.join(above, _same(nodes, above, path[:-1])).select(*path, "supply", "weight", "budget")
        family = Window.partitionBy(*path[:-1])
        order = family.orderBy(F.coalesce(F.try_divide("supply", "weight"), F.lit(float("inf"))), level)
        taken = F.coalesce(F.sum("supply").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("water", F.try_divide(F.col("budget") - taken, left))
        nodes = nodes.withColumn("budget", F.least("supply", F.col("weight") * F.greatest(F.max("water").over(family), F.lit(0.0))))
        parent = nodes.select(*path, "budget")
    shares = _renamed(parent, levels)
    return leaves.join(shares, _same(leaves, shares, levels)).select(*levels, "tokens", F.coalesce("budget", F.lit(0.0)).alias("share"))


def draw_mixture(
    docs: DataFrame,
    levels: list[str] = LEVELS,
    weights: dict[str, dict[str, float]] = WEIGHTS,
    budget: float | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 17,
) -> DataFrame:
    """Rows of ``docs`` (doc_id, text and the levels) drawn to the target weights, with ``epoch``; a row
    comes once for each epoch it is drawn in. The budget is the corpus's own number of tokens if not given."""
    draw = lambda epoch: F.xxhash64("_key", F.lit(seed), epoch).bitwiseAND(F.lit((1 << 63) - 1))
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    rows = materialize(keyed.select(*levels, "_key", count_pieces(F.col("text")).alias("tokens")), "mix-rows")
    leaves = materialize(rows.groupBy(*levels).agg(F.sum("tokens").alias("tokens")), "mix-leaves")
    plan = share_budget(leaves, levels, weights, budget, max_epochs)
    plan = plan.withColumn("full", F.floor(F.col("share") / F.col("tokens") + 1e-9).cast("int"))
    plan = materialize(plan.withColumn("rest", F.greatest(F.col("share") - F.col("full") * F.col("tokens"), F.lit(0.0))), "mix-plan")

    slim = _renamed(plan.select(*levels, "full", "rest"), levels)
    drawn = rows.join(slim, _same(rows, slim, levels)).select(*levels, "tokens", "rest", draw(F.col("full")).alias("at"))
    drawn = drawn.withColumn("slice", F.shiftright("at", 63 - SLICE_BITS))
    slices = drawn.groupBy(*levels, "slice").agg(F.sum("tokens").alias("n"), F.first("rest").alias("rest"))
    upto = F.sum("n").over(Window.partitionBy(*levels).orderBy("slice"))
    last = slices.withColumn("before", upto - F.col("n")).filter((F.col("before") < F.col("rest") - 0.5) & (F.col("before") + F.col("n") >= F.col("rest") - 0.5))
    last = _renamed(materialize(last.select(*levels, "slice", "before"), "mix-slices"), [*levels, "slice"])
    within = drawn.join(last, _same(drawn, last, [*levels, "slice"]))
    run = F.sum("tokens").over(Window.partitionBy(*levels).orderBy("at")) + F.col("before")
    ends = within.withColumn("begin", run - F.col("tokens")).filter(F.col("begin") < F.col("rest") - 0.5)
    ends = _renamed(ends.groupBy(*levels).agg(F.max("at").alias("end")), levels)
    plan = plan.join(ends, _same(plan, ends, levels), "left").select(*levels, "full", F.coalesce("end", F.lit(-1)).alias("end"))
    plan = _renamed(materialize(plan, "mix-ends"), levels)

    epochs = F.when(draw(F.col("full")) <= F.col("end"), F.col("full") + 1).otherwise(F.col("full"))
    chosen = keyed.join(plan, _same(keyed, plan, levels)).withColumn("_epochs", epochs).filter("_epochs > 0")
    return chosen.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_epochs") - 1))).select(*docs.columns, "epoch")


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` drawn to the default weights; columns stay as they are."""
    tree = docs.select("doc_id", "text", "lang", "source", text_domain(F.col("text")).alias("domain"), F.struct("*").alias("row"))
    return draw_mixture(tree).select("row.*")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn for training, with domain, language, source and epoch."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return draw_mixture(docs.withColumn("domain", text_domain(F.col("text")))).select("doc_id", *LEVELS, "epoch")
