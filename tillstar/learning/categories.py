"""Impute product categories from similar products."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.learning.fitting import QualityMetrics, measure
from tillstar.model.dimensions import known_categories
from tillstar.operators.joins import lookup_join
from tillstar.operators.lineage import materialize

# Bin widths for the log list price and the cost-to-list-price ratio.
PRICE_BAND = 0.7
COST_BAND = 0.09
# Binning is repeated at several offsets to reduce boundary effects.
BAND_SHIFTS = (0.0, 0.25, 0.5, 0.75)
# Added to the neighbourhood size to down-weight votes from very small neighbourhoods.
CONFIDENCE_SMOOTHING = 2
_VOTE_SCALE = 10**6


def impute_categories(staging: DataFrame) -> DataFrame:
    """Return each product's known category, predicted category and prediction confidence.

    Each product belongs to several neighbourhoods, defined by price bins, cost bins and the letters
    in its SKU. Each neighbourhood votes for its most common category, weighted by that category's
    share. Counts are leave-one-out, so a product's own label cannot leak into its prediction.
    """
    neighbourhoods = _neighbourhood_exprs()
    products = materialize(
        known_categories(staging).join(_product_features(staging), "sku")
    )
    memberships = products.selectExpr(
        "sku",
        "known_category",
        f"posexplode(array({', '.join(neighbourhoods)})) AS (view, cell)",
    )
    # The top two categories suffice: excluding one product can only promote the second.
    leave_one_out_winner = """
        array_max(transform(leaders, leader -> struct(
            leader.count - int(leader.category <=> known_category) AS count, leader.category)))"""
    neighbour_count = "labelled - int(known_category IS NOT NULL)"
    votes = (
        lookup_join(memberships, _top_categories(memberships), ["view", "cell"])
        .withColumn("winner", F.expr(leave_one_out_winner))
        .withColumn("pick", F.expr("if(winner.count > 0, winner.category, NULL)"))
        .groupBy("sku", "known_category", "pick")
        .agg(
            F.expr(
                f"sum({_VOTE_SCALE} * winner.count div ({neighbour_count} + {CONFIDENCE_SMOOTHING})) AS votes"
            )
        )
    )
    return (
        votes.groupBy("sku", "known_category")
        .agg(F.expr("max(struct(votes, pick)) AS best"))
        .selectExpr(
            "sku",
            "known_category",
            "best.pick AS predicted_category",
            f"if(best.pick IS NULL, NULL, best.votes / {_VOTE_SCALE * len(neighbourhoods)}) AS confidence",
        )
    )


def imputation_quality(predictions: DataFrame) -> QualityMetrics:
    """Compute leave-one-out accuracy on the products with a known category."""
    return measure(
        predictions.filter("known_category IS NOT NULL"),
        held_back="count(*)",
        accuracy="avg(int(known_category <=> predicted_category))",
    )


def _product_features(staging: DataFrame) -> DataFrame:
    has_price = "vl_full_price > 0"
    has_price_and_cost = f"{has_price} AND vl_cost > 0"
    return staging.groupBy(F.expr("cd_sku AS sku")).agg(
        F.expr(
            f"ln(coalesce(avg(if({has_price}, vl_full_price, NULL)), max(vl_price))) AS log_price"
        ),
        F.expr(
            f"double(sum(if({has_price_and_cost}, vl_cost, NULL)) / sum(if({has_price_and_cost}, vl_full_price, NULL)))"
            " AS cost_share"
        ),
    )


def _neighbourhood_exprs() -> list[str]:
    """Return SQL for each neighbourhood key. The last is a fallback shared by all products."""
    sku_letters = r"upper(regexp_extract(sku, r'\p{L}+', 0))"
    keys = []
    for shift in BAND_SHIFTS:
        price_bin = f"floor(log_price / {PRICE_BAND} + {shift})"
        cost_bin = f"floor(cost_share / {COST_BAND} + {shift})"
        keys += [
            f"{price_bin}, {cost_bin}, if(cost_share IS NULL, {sku_letters}, '')",
            f"{price_bin}, {sku_letters}",
        ]
    return [f"xxhash64({key})" for key in (*keys, sku_letters, "0")]


def _top_categories(memberships: DataFrame) -> DataFrame:
    """Return each neighbourhood's labelled product count and two most common categories."""
    counts = (
        memberships.filter("known_category IS NOT NULL")
        .groupBy("view", "cell", F.expr("known_category AS category"))
        .count()
    )
    sizes = counts.groupBy("view", "cell").agg(F.sum("count").alias("labelled"))
    rank_window = Window.partitionBy("view", "cell").orderBy(
        F.desc("count"), F.desc("category")
    )
    return (
        counts.withColumn("place", F.row_number().over(rank_window))
        .filter("place <= 2")
        .groupBy("view", "cell")
        .agg(F.expr("collect_list(struct(count, category)) AS leaders"))
        .join(sizes, ["view", "cell"])
    )
