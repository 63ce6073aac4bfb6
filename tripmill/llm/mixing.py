"""Mix sources to target weights by allocating a token budget top-down over a tree.

The levels of the tree are columns, typically domain, language and source. A node divides its budget
among its children by weight. Each child's capacity is capped by the epoch limit. Any shortfall is
redistributed to its siblings, and to its parent's siblings only once those are all at capacity.
Each leaf then samples its documents epoch by epoch, each in a seeded order, to meet its budget.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm.corpus import broadcast_if_small, store
from tripmill.operators.lookup import join_lookup, unique_column_name


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mixture.

    ``weights`` are keyed by a node's path, such as ``("web", "en")``, and are relative to its
    siblings. Unlisted nodes use ``default_weight``, and a weight of 0 excludes a node. The budget
    is ``total_tokens``, which defaults to the token count of the corpus. No leaf is read more than
    ``max_epochs`` times.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    default_weight: float = 1.0
    total_tokens: int | None = None
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        values = [*self.weights.values(), self.default_weight, self.total_tokens or 0]
        if min(values) < 0 or self.max_epochs <= 0:
            raise ValueError(
                "Weights and the budget cannot be negative, nor max_epochs 0 or less."
            )

    def weight_of(self, path: Column) -> Column:
        paths = F.array(*(_path([*map(F.lit, names)]) for names in self.weights))
        weights = F.array(*(F.lit(float(weight)) for weight in self.weights.values()))
        weight_map = F.map_from_arrays(paths.cast("array<array<string>>"), weights)
        return F.coalesce(
            F.try_element_at(weight_map, path), F.lit(float(self.default_weight))
        )

    def order_of(self, doc_id: Column, epoch: Column) -> Column:
        """Return a reproducible sort key that depends only on the seed, epoch and document id."""
        return F.xxhash64(F.lit(self.seed), epoch.cast("long"), doc_id)


def count_words(text: Column) -> Column:
    """Count words separated by ASCII whitespace, for budgets that do not need a tokenizer."""
    return F.regexp_count(text, F.lit(r"\S+"))


def _path(levels: Sequence[Column]) -> Column:
    return F.array(*(level.cast("string") for level in levels))


def _parent_path() -> Column:
    return F.slice("path", 1, F.size("path") - 1)


def _allocate_parent_budget(children: DataFrame) -> DataFrame:
    """Split ``parent_budget`` so each child gets its weight times a common rate, up to capacity.

    Children are sorted by the rate at which they saturate. For each child, assuming that only the
    preceding ones are saturated gives a lower bound on the rate, and the largest bound is exact.
    """
    sibling_window = Window.partitionBy("parent")
    saturation_window = sibling_window.orderBy(
        F.col("capacity") / F.col("weight"), "path"
    )
    reverse_window = sibling_window.orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc("path")
    )
    preceding_capacity = F.sum("capacity").over(saturation_window) - F.col("capacity")
    rate = (F.col("parent_budget") - preceding_capacity) / F.sum("weight").over(
        reverse_window
    )
    budget = F.least("capacity", F.col("weight") * F.max("rate").over(sibling_window))
    return children.withColumn("rate", rate).withColumn("budget", budget)


def plan_budgets(leaves: DataFrame, depth: int, recipe: Recipe) -> DataFrame:
    """Compute the ``budget`` of each eligible leaf from every leaf's ``path`` and ``tokens``.

    Capacities are first aggregated bottom-up, so a parent's budget never exceeds its children's
    capacity. A budget above the total capacity saturates every leaf, and the excess is unallocated.
    """
    total_budget = recipe.total_tokens
    if total_budget is None:
        total_budget = leaves.agg(F.sum("tokens")).first()[0] or 0
    nodes = leaves.select(
        "path", (F.col("tokens") * float(recipe.max_epochs)).alias("capacity")
    )
    levels = []
    for _ in range(depth):
        level = nodes.withColumns(
            {"weight": recipe.weight_of(F.col("path")), "parent": _parent_path()}
        )
        levels.append(level.filter("weight > 0 AND capacity > 0"))
        nodes = levels[-1].groupBy("parent").sum("capacity").toDF("path", "capacity")
    budgets = nodes.select(
        "path", F.least("capacity", F.lit(float(total_budget))).alias("budget")
    )
    for level in reversed(levels):
        children = level.join(budgets.toDF("parent", "parent_budget"), "parent")
        budgets = _allocate_parent_budget(children).select("path", "budget")
    return budgets.withColumn("budget", F.round("budget").cast("long"))


def _find_cutoff_groups(groups: DataFrame, order_col: str) -> DataFrame:
    """Find the group in each leaf where the cumulative token count reaches ``wanted``.

    In the result, ``wanted`` is the number of tokens still needed from that group.
    """
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - F.col("tokens")
    remaining = groups.withColumn("wanted", F.col("wanted") - preceding_tokens)
    return remaining.filter("wanted > 0 AND wanted <= tokens").drop("tokens")


def _find_epoch_cutoffs(
    token_counts: DataFrame, plan: DataFrame, recipe: Recipe
) -> DataFrame:
    """Find the sort key at which each leaf's final partial epoch ends.

    A leaf's n documents are aggregated into sqrt(n) sort key ranges, and only the range containing
    the cutoff is sorted. No task handles much more than sqrt(n) rows of even the largest leaf.
    """
    n_ranges = F.ceil(F.sqrt("documents")).alias("ranges")
    keyed_docs = join_lookup(
        token_counts, plan.select("path", "epochs", "wanted", n_ranges), ["path"]
    )
    keyed_docs = keyed_docs.withColumn(
        "order", recipe.order_of(F.col("doc_id"), F.col("epochs"))
    )
    keyed_docs = keyed_docs.withColumn(
        "range", F.floor(F.col("order") / 2.0**64 * F.col("ranges"))
    )
    token_sum = F.sum("tokens").alias("tokens")
    range_totals = (
        keyed_docs.filter("wanted > 0")
        .groupBy("path", "range", "wanted")
        .agg(token_sum)
    )
    cutoff_ranges = store(_find_cutoff_groups(range_totals, "range"), "last-ranges")
    docs_in_range = keyed_docs.drop("wanted").join(
        broadcast_if_small(cutoff_ranges), ["path", "range"]
    )
    return _find_cutoff_groups(
        docs_in_range.groupBy("path", "order", "wanted").agg(token_sum), "order"
    ).drop("wanted")


def mix_sources(
    docs: DataFrame,
    levels: Sequence[Column],
    tokens: Column,
    recipe: Recipe,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return each sampled row once per ``epoch`` that includes it, with its ``order`` in the epoch.

    Each leaf takes the shortest prefix of its epochs that meets its budget. Documents are never
    truncated, so a leaf can exceed its budget by less than its last document's length. Rows that
    share an id, including null, have the same sort key and are selected or skipped together. A null
    level value is a regular node. Rows with a null or zero token count are never selected, and
    empty input returns no rows. Other columns pass through, but existing ``epoch`` and ``order``
    columns are overwritten. Texts are not shuffled unless there are too many leaves to broadcast.
    """
    if not levels:
        raise ValueError("The tree needs at least one level.")
    path, doc_id = _path(levels), F.col(id_col)
    token_counts = docs.select(path, doc_id, tokens.cast("long")).toDF(
        "path", "doc_id", "tokens"
    )
    token_counts = store(token_counts, "sizes").filter("tokens > 0")
    leaves = token_counts.groupBy("path").agg(F.count("*"), F.sum("tokens"))
    leaves = store(leaves.toDF("path", "documents", "tokens"), "leaves")
    plan = leaves.join(plan_budgets(leaves, len(levels), recipe), "path").withColumns(
        {
            "epochs": F.expr("budget DIV tokens"),
            "wanted": F.col("budget") % F.col("tokens"),
        }
    )
    plan = store(plan, "budgets")

    leaf_col, cutoff_col, epoch_col = (
        unique_column_name(docs, name) for name in ("leaf", "stop", "pass")
    )
    cutoffs = plan.join(_find_epoch_cutoffs(token_counts, plan, recipe), "path", "left")
    cutoffs = store(
        cutoffs.select("path", F.struct("epochs", "order")).toDF(leaf_col, cutoff_col),
        "stops",
    )
    full_epochs = F.col(cutoff_col).epochs
    n_epochs = full_epochs + F.when(
        recipe.order_of(doc_id, full_epochs) <= F.col(cutoff_col).order, 1
    ).otherwise(0)
    epochs = F.when((n_epochs > 0) & (tokens > 0), F.sequence(F.lit(0), n_epochs - 1))
    return (
        join_lookup(docs.withColumn(leaf_col, path), cutoffs, [leaf_col])
        .withColumn(epoch_col, F.explode(epochs))
        .withColumns(
            {
                "epoch": F.col(epoch_col),
                "order": recipe.order_of(doc_id, F.col(epoch_col)),
            }
        )
        .drop(leaf_col, cutoff_col, epoch_col)
    )
