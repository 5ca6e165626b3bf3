"""Fitting and judging models in ways that also hold up on very little data."""

import logging
from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.operators.running import with_running_columns
from tillstar.sources.tables import StoredTable

logger = logging.getLogger(__name__)

QualityMetrics = dict[str, float | int | None]


def fit(
    estimator: Estimator, examples: DataFrame, features: Sequence[str]
) -> PipelineModel:
    """Fit on the ``features``, ``label`` and, if it is there, ``weight`` of the examples.

    Two feather-light rows act as a prior. They change no real fit, but keep one defined for a new
    chain that has no examples yet, or only one outcome.
    """
    weight = "weight" if "weight" in examples.columns else "1"
    columns = [
        *(f"double({name}) AS {name}" for name in (*features, "label")),
        f"double({weight})",
    ]
    prior = examples.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        *(f"0D AS {name}" for name in features),
        "double(id) AS label",
        "1E-9D AS weight",
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    stages = [assembler, estimator.setWeightCol("weight")]
    return Pipeline(stages=stages).fit(prior.union(examples.selectExpr(*columns)))


def fit_classifier(examples: DataFrame, features: Sequence[str]) -> PipelineModel:
    """A lightly regularized logistic regression, whose probabilities are calibrated by design."""
    return fit(
        LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4), examples, features
    )


def linear_predictor(model: PipelineModel) -> Column:
    """The weighted sum of a fitted model as a built-in expression over its feature columns.

    Scoring this way stays in generated code and ships no model object to the executors.
    """
    assembler, fitted = model.stages
    weights = zip(fitted.coefficients.toArray().tolist(), assembler.getInputCols())
    terms = [f"{weight!r}D * {feature}" for weight, feature in weights]
    return F.expr(" + ".join([f"{fitted.intercept!r}D", *terms]))


def predicted_probability(model: PipelineModel) -> Column:
    """The probability that a model from ``fit_classifier`` gives to a true label."""
    return 1 / (1 + F.exp(-linear_predictor(model)))


def evaluate_classifier(
    scored: DataFrame, probability: str, outcome: str
) -> QualityMetrics:
    """The area under the ROC curve, and the mean probability beside the true share.

    Only distinct probabilities are sorted, and a tie counts as half a win.
    """
    levels = scored.groupBy(probability).agg(
        F.count("*").alias("cases"),
        F.count_if(outcome).alias("positives"),
        F.expr(f"count_if(NOT {outcome}) AS negatives"),
        F.sum(probability).alias("expected"),
    )
    ranked = with_running_columns(
        levels, [probability], sums={"at_most": "negatives"}, sample_from=scored
    )
    return measure(
        ranked.withColumn("beaten", F.expr("at_most - negatives / 2")),
        rows="coalesce(sum(cases), 0)",
        mean_probability="sum(expected) / sum(cases)",
        true_share="sum(positives) / sum(cases)",
        roc_area="try_divide(sum(positives * beaten), double(sum(positives)) * sum(negatives))",
    )


def mean_ranks(rows: DataFrame, key: str) -> DataFrame:
    """Each column but the unique ``key`` as its rank; equal values share the mean of theirs.

    Only distinct values are sorted, so it does not matter that half of all rows may hold a 0.
    """
    names = [name for name in rows.columns if name != key]
    values = rows.unpivot(key, names, "name", "value")
    cumulative = with_running_columns(
        values.groupBy("name", "value").count(),
        ["value"],
        partition_by=["name"],
        sums={"at_most": "count"},
        sample_from=values,
    )
    ranked = lookup_join(values, cumulative, ["name", "value"])
    return ranked.groupBy(key).agg(
        *(
            F.expr(f"max(if(name = '{n}', at_most - (count - 1) / 2, NULL)) AS {n}")
            for n in names
        )
    )


def correlation(one: str, other: str) -> str:
    """SQL for Pearson's correlation, which is null rather than an error for a constant column."""
    return f"try_divide(covar_pop({one}, {other}), stddev_pop({one}) * stddev_pop({other}))"


def measure(table: DataFrame, /, **aggregates: str) -> QualityMetrics:
    """The named SQL aggregates over the whole table."""
    measures = [F.expr(sql).alias(name) for name, sql in aggregates.items()]
    return table.agg(*measures).first().asDict()


def publish(
    predictions: DataFrame,
    table: StoredTable,
    assess: Callable[[DataFrame], QualityMetrics],
    **notes,
) -> DataFrame:
    """Store the predictions, log their quality and keep it in the table's notes."""
    table.replace(predictions, **notes)
    stored = table.read()
    quality = assess(stored)
    table.annotate(quality=quality)
    logger.info("quality of %s: %s", table.path.rpartition("/")[2], quality)
    return stored
