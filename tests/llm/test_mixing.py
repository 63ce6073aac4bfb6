import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from tests.support import assert_same_rows, make_df, collect_rows
from tripmill.llm.mixing import Recipe, mix_sources, plan_budgets

TOKENS = {
    ("web", "en", "large"): 10_000,
    ("web", "en", "small"): 50,
    ("web", "de", "only"): 10_000,
    ("books", "en", "first"): 100,
    ("books", None, None): 200,
}


def make_leaves_df(spark, token_counts):
    rows = [(list(path), count) for path, count in token_counts.items()]
    return make_df(spark, rows, "path array<string>, tokens long")


def get_planned_budgets(spark, recipe, token_counts=TOKENS):
    depth = len(next(iter(token_counts)))
    budgets_df = plan_budgets(make_leaves_df(spark, token_counts), depth, recipe)
    budget_by_path = {tuple(path): budget for path, budget in collect_rows(budgets_df)}
    return [budget_by_path.get(path) for path in token_counts]


@pytest.mark.parametrize(
    "recipe, expected",
    [
        (Recipe(total_tokens=240), [30, 30, 60, 60, 60]),
        (Recipe(total_tokens=560), [90, 50, 140, 100, 180]),
        (Recipe(total_tokens=2300), [950, 50, 1000, 100, 200]),
        (Recipe(total_tokens=10**6, max_epochs=2.5), [25_000, 125, 25_000, 250, 500]),
        (
            Recipe({("web",): 3, ("books", None): 0}, total_tokens=200),
            [38, 38, 75, 50, None],
        ),
    ],
    ids=["no shortage", "siblings first", "then ancestors", "all exhausted", "weights"],
)
def test_budgets_follow_weights_and_redistribute_shortfalls(spark, recipe, expected):
    assert get_planned_budgets(spark, recipe) == expected


def test_each_leaf_samples_in_epoch_order_until_budget_is_met(spark):
    rng = random.Random(9)
    sources = rng.choices(["hot", "mid", "rare", None], [20, 6, 1, 1], k=900)
    rows = [
        (doc_id, source, rng.randint(1, 50)) for doc_id, source in enumerate(sources)
    ]
    docs = make_df(spark, rows, "doc_id long, source string, size long")
    recipe = Recipe({("hot",): 2}, max_epochs=3.5, seed=1)

    token_counts = {
        (leaf,): sum(n for _, source, n in rows if source == leaf)
        for leaf in set(sources)
    }
    remaining_budgets = dict(
        zip(token_counts, get_planned_budgets(spark, recipe, token_counts))
    )
    candidates_df = docs.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(4))))
    candidates_df = candidates_df.withColumn(
        "order", recipe.order_of(F.col("doc_id"), F.col("epoch"))
    )
    expected = []
    for row in candidates_df.orderBy("epoch", "order").collect():
        if remaining_budgets[row.source,] > 0:
            remaining_budgets[row.source,] -= row.size
            expected.append(tuple(row))

    def collect_mix(df, recipe):
        return collect_rows(mix_sources(df, [F.col("source")], F.col("size"), recipe))

    assert_same_rows(collect_mix(docs.repartition(7), recipe), expected)
    reseeded_rows = collect_mix(docs, replace(recipe, seed=2))
    assert {row[0] for row in reseeded_rows} != {row[0] for row in expected}


def test_rejects_negative_weight():
    with pytest.raises(ValueError):
        Recipe({("web",): -1})
