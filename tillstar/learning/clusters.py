"""Behavioural customer segmentation with k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.numeric import total
from tillstar.learning.fitting import measure
from tillstar.model.fact import HAS_CUSTOMER, IS_DATED, IS_SALE, only
from tillstar.operators.lineage import materialize_with_metrics
from tillstar.operators.parallel import together

FEATURES = ("log_recency", "log_frequency", "log_spend", "discount_share")


def cluster_customers(
    fact: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return ``FEATURES`` and a ``cluster_id`` for each customer with a dated sale.

    Features are standardized before clustering. K-means can converge to a poor local optimum, so
    the lowest-cost model out of ``num_runs`` initializations is used.
    """
    buyers, metrics = materialize_with_metrics(
        only(fact, IS_SALE, HAS_CUSTOMER, IS_DATED)
        .groupBy("codigo_cliente")
        .agg(
            F.unix_date(F.max("data_emissao")).alias("last_day"),
            F.log1p(F.count_distinct("data_emissao")).alias("log_frequency"),
            F.log1p(F.greatest(total("vlr_venda"), F.lit(0))).alias("log_spend"),
            F.expr("avg(int(possui_desconto = 'S')) AS discount_share"),
        ),
        latest_day="max(last_day)",
    )
    recency = F.lit(metrics["latest_day"]) - F.col("last_day")
    customers = buyers.withColumn("log_recency", F.log1p(recency)).drop("last_day")
    if metrics["latest_day"] is None:
        return customers.withColumn("cluster_id", F.lit(0))
    feature_stats = measure(
        customers,
        **{f"mean_{name}": f"avg({name})" for name in FEATURES},
        **{f"deviation_{name}": f"stddev_pop({name})" for name in FEATURES},
    )
    z_scores = {
        f"standard_{name}": (F.expr(name) - feature_stats[f"mean_{name}"])
        / max(feature_stats[f"deviation_{name}"], 1e-9)
        for name in FEATURES
    }
    assembler = VectorAssembler(inputCols=list(z_scores), outputCol="features")
    assembled = assembler.transform(customers.withColumns(z_scores))
    fit_tasks = [
        partial(KMeans(k=num_clusters, seed=seed, maxIter=30, tol=0.01).fit, assembled)
        for seed in range(num_runs)
    ]
    best_model = min(
        together(fact.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(assembled).selectExpr(
        *customers.columns, "prediction AS cluster_id"
    )


def cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return the size and feature means of each cluster."""
    return clustered.groupBy("cluster_id").agg(
        F.count("*").alias("customers"), *(F.avg(name).alias(name) for name in FEATURES)
    )
