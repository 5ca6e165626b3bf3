"""Product recommendations from clustering customers by their purchases.

Customers are modelled as a mixture of clusters (the ``taste`` column), each with its own purchase
probability per product. Clusters are initialized from the buyers of the best sellers and refined
by hard expectation-maximization. Every step is a join and an aggregation over the purchases, so
the cost is linear: customers are never compared pairwise or scored against the full catalog.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.learning.fitting import QualityMetrics, measure
from tillstar.model.fact import HAS_CUSTOMER, HAS_PRODUCT, IS_SALE, only
from tillstar.model.lifecycle import ANCHOR_YEAR
from tillstar.operators.joins import lookup_join
from tillstar.operators.lineage import materialize, materialize_with_metrics
from tillstar.operators.running import with_running_columns
from tillstar.operators.screening import candidates
from tillstar.operators.sizing import repartition_by_row_count

# Smoothing pseudocount added to each product's buyers, split across clusters in proportion to
# their size, so that a few chance purchases do not give it a high lift in a cluster.
PRIOR_BUYERS = 10
# Iterations between checkpoints. They run as one query and reuse its two shuffles of the purchases.
CHECKPOINT_INTERVAL = 3
# Number of ranks to broadcast per cluster. Customers who may need more join the full ranking.
TOP_RANKS = 1000


class Recommender:
    """Product recommender trained on known customers' purchases before ``year``."""

    def __init__(
        self, fact_df: DataFrame, year: int = ANCHOR_YEAR + 1, places: int = 10
    ):
        sales = only(fact_df, IS_SALE, HAS_CUSTOMER, HAS_PRODUCT)
        train_sales = sales.filter(f"year(data_emissao) < {year}")
        self.places = places
        self.history, self._size = materialize_with_metrics(
            train_sales.select("codigo_cliente", "sku").distinct(),
            customers="approx_count_distinct(codigo_cliente)",
        )
        self.later = sales.filter(f"year(data_emissao) >= {year}").select(
            "codigo_cliente", "sku"
        )

    def recommend(self, num_clusters: int = 24, iterations: int = 3) -> DataFrame:
        """Return each customer's top products, excluding those they have already purchased.

        The ``score`` is the product's estimated share of purchases in the customer's cluster.
        """
        assignments = self._seed_tastes(num_clusters)
        for iteration in range(iterations):
            if iteration and iteration % CHECKPOINT_INTERVAL == 0:
                assignments = materialize(assignments)
            assignments = self._likeliest_tastes(
                self._lifts(assignments, num_clusters), num_clusters
            )
        assignments = materialize(assignments)
        lifts = materialize(self._lifts(assignments, num_clusters))
        lifts = lifts.selectExpr("*", "posexplode(lifts) AS (taste, lift)")
        scores = lifts.selectExpr("taste", "sku", "share * lift AS score")
        return self._best_unbought(assignments, scores)

    def best_sellers(self, customers: DataFrame) -> DataFrame:
        """Return the popularity baseline: each customer's unpurchased products with most buyers."""
        single_cluster = F.lit(0).alias("taste")
        count = F.count("*")
        assignments = self.history.groupBy("codigo_cliente").agg(
            single_cluster, count.alias("owned")
        )
        buyer_counts = self.history.groupBy("sku").agg(
            single_cluster, count.alias("score")
        )
        selected_assignments = assignments.join(
            customers, "codigo_cliente", "left_semi"
        )
        return self._best_unbought(
            materialize(selected_assignments), materialize(buyer_counts)
        )

    def quality(self, recommended: DataFrame) -> QualityMetrics:
        """Compute model and baseline hit rates for customers who later bought something new."""
        join_keys = ["codigo_cliente", "sku"]
        new_pairs = self.later.distinct().join(
            candidates(self.history, self.later), join_keys, "anti"
        )
        known_customers = self.history.select("codigo_cliente").distinct()
        test_pairs = materialize(
            lookup_join(new_pairs, known_customers, "codigo_cliente", "left_semi")
        )
        baseline = self.best_sellers(test_pairs.select("codigo_cliente").distinct())
        recommended, baseline = (
            candidates(df, test_pairs) for df in (recommended, baseline)
        )
        customer_hits = (
            test_pairs.join(
                recommended.selectExpr(*join_keys, "true AS hit"), join_keys, "left"
            )
            .join(
                baseline.selectExpr(*join_keys, "true AS baseline_hit"),
                join_keys,
                "left",
            )
            .groupBy("codigo_cliente")
            .agg(F.max("hit").alias("hit"), F.max("baseline_hit").alias("baseline_hit"))
        )
        return measure(
            customer_hits,
            test_customers="count(*)",
            hit_rate="try_divide(count(hit), count(*))",
            best_seller_hit_rate="try_divide(count(baseline_hit), count(*))",
        )

    def _seed_tastes(self, num_clusters: int) -> DataFrame:
        """Seed one cluster with each best seller's buyers; a customer may start in several."""
        top_products = (
            self.history.groupBy("sku")
            .count()
            .orderBy(F.desc("count"), "sku")
            .take(num_clusters)
        )
        top_skus = F.lit([row.sku for row in top_products]).cast("array<string>")
        cluster = F.array_position(top_skus, F.col("sku")) - 1
        return self.history.select("codigo_cliente", cluster.alias("taste")).filter(
            "taste >= 0"
        )

    def _lifts(self, assignments: DataFrame, num_clusters: int) -> DataFrame:
        """M-step: compute each product's ``share`` of all purchases and per-cluster ``lifts``."""
        counts_sql = ", ".join(f"count_if(taste = {k})" for k in range(num_clusters))
        counts = (
            lookup_join(self.history, assignments, "codigo_cliente")
            .groupBy("sku")
            .agg(F.expr(f"array({counts_sql}) AS by_taste"))
        )
        array_sum_sql = "aggregate({}, 0L, (sum, count) -> sum + count)".format
        sizes_sql = ", ".join(
            f"coalesce(sum(by_taste[{k}]), 0) + 1" for k in range(num_clusters)
        )
        scales = counts.selectExpr(f"array({sizes_sql}) AS sizes").selectExpr(
            f"{array_sum_sql('sizes')} AS purchases",
            f"transform(sizes, size -> {array_sum_sql('sizes')} / size) AS scales",
        )
        lift_sql = f"(count * scale + {PRIOR_BUYERS}) / (buyers + {PRIOR_BUYERS})"
        with_scales = counts.crossJoin(F.broadcast(scales))
        return with_scales.withColumn(
            "buyers", F.expr(array_sum_sql("by_taste"))
        ).selectExpr(
            "sku",
            "buyers / purchases AS share",
            f"zip_with(by_taste, scales, (count, scale) -> {lift_sql}) AS lifts",
        )

    def _likeliest_tastes(self, lifts: DataFrame, num_clusters: int) -> DataFrame:
        """E-step: return each customer's most likely cluster and purchased product count."""
        # Fixed-point integer sums are order-independent, so a retried task picks the same cluster.
        log_lifts = lifts.selectExpr(
            "sku", "transform(lifts, lift -> int(1E6 * ln(lift))) AS terms"
        )
        log_likelihoods_sql = ", ".join(f"sum(terms[{k}])" for k in range(num_clusters))
        # Skip partial aggregation: a task sees a customer about once, so it would save no rows and
        # its sums would all differ. A product's raw terms repeat and compress well in the shuffle.
        purchases = lookup_join(self.history, log_lifts, "sku")
        return (
            repartition_by_row_count(
                purchases, self._size["customers"], "codigo_cliente"
            )
            .groupBy("codigo_cliente")
            .agg(
                F.expr(f"array({log_likelihoods_sql}) AS fits"),
                F.count("*").alias("owned"),
            )
            .selectExpr(
                "codigo_cliente",
                "int(array_position(fits, array_max(fits))) - 1 AS taste",
                "owned",
            )
        )

    def _best_unbought(self, assignments: DataFrame, scores: DataFrame) -> DataFrame:
        """Return the top-ranked products in each customer's cluster that they have not bought."""
        ranking, metrics = materialize_with_metrics(
            with_running_columns(
                scores.withColumn("descending", F.negative("score")),
                ["descending", "sku"],
                partition_by=["taste"],
                sums={"rank": "1"},
            ),
            products="coalesce(max(rank), 0)",
        )
        top_ranks = F.broadcast(ranking.filter(f"rank <= {TOP_RANKS}"))
        needs_all_ranks = F.expr(f"owned + {self.places} > {TOP_RANKS}")
        fast_path = self._free_ranks(
            assignments.filter(~needs_all_ranks), top_ranks, metrics["products"]
        )
        return fast_path.union(
            self._free_ranks(
                assignments.filter(needs_all_ranks), ranking, metrics["products"]
            )
        )

    def _free_ranks(
        self, assignments: DataFrame, ranking: DataFrame, num_products: int
    ) -> DataFrame:
        """Select each customer's recommendations from the gaps around their purchased ranks.

        No selected rank exceeds the customer's purchase count plus ``places``. The result is exact
        and generates no extra rows, even for a customer who has bought nearly the whole catalog.
        """
        purchases = lookup_join(
            lookup_join(self.history, assignments, "codigo_cliente"),
            ranking,
            ["taste", "sku"],
        )
        gap_boundaries = (
            purchases.filter(f"rank <= owned + {self.places}")
            .select("codigo_cliente", "taste", "rank")
            .union(assignments.selectExpr("codigo_cliente", "taste", "0"))
        )
        rank_window = Window.partitionBy("codigo_cliente").orderBy("rank")
        selected_ranks = (
            gap_boundaries.withColumn("skipped", F.row_number().over(rank_window) - 1)
            .withColumn("next", F.lead("rank", 1, num_products + 1).over(rank_window))
            .withColumn("low", F.expr("int(rank + 1 - skipped)"))
            .withColumn(
                "high", F.expr(f"int(least(next - 1 - skipped, {self.places}))")
            )
            .filter("low <= high")
            .withColumn("place", F.expr("explode(sequence(low, high))"))
            .selectExpr(
                "codigo_cliente", "taste", "place", "bigint(place) + skipped AS rank"
            )
        )
        recommended = lookup_join(selected_ranks, ranking, ["taste", "rank"])
        return recommended.select("codigo_cliente", "place", "sku", "score")
