"""Pipeline stages that turn raw documents into training tokens.

Each stage takes a session, the previous stage's output and the data directory. All stages except
the last preserve their input columns, and all return empty output for empty input. See the
underlying operators for how nulls, long texts and duplicate rows are handled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import pii, queries, simhash, toxicity
from tillstar.llm.expressions import unique_column_name
from tillstar.sources.datasets import read_table
from tillstar.sources.folders import resolve_output_folder
from tillstar.sources.tables import StoredTable

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Use a smaller cache: executor heaps have reached their limit by the last stage, leaving less
# memory for Python workers.
ENCODER_CACHED_WORDS = 200_000


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is scored as an empty string."""
    model = queries.train_toxicity_model(spark, docs, data_dir)
    return toxicity.drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group. Texts without words form a single group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with its type, keeping all rows and updating ``n_chars`` where text changed."""
    detector = queries.train_pii_detector(spark)
    if "n_chars" not in docs.columns:
        return pii.redact(docs, detector)
    original_col = unique_column_name(docs, "original")
    redacted_df = pii.redact(docs.withColumn(original_col, F.col("text")), detector)
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = F.when(F.expr(f"text <> {original_col}"), length).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(original_col)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents by source weight, including each zero, one or two times."""
    return queries.build_mix_plan(docs).apply(docs, queries.MIX_BUDGET)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token IDs, token count and digests. Null text produces no tokens."""
    return queries.encode_with_digests(docs, ENCODER_CACHED_WORDS)


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    output_dir: str | None = None,
) -> DataFrame:
    """Run the named stages in order on ``documents``, checkpointing each output as Parquet.

    Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    docs = read_table(spark, data_dir, "documents")
    output_root = resolve_output_folder(spark, output_dir)
    for stage_no, (name, stage) in enumerate(stages, start=1):
        table = StoredTable(spark, f"{output_root}/{stage_no}-{name}")
        if not table.exists():
            table.replace(stage(spark, docs, data_dir))
        docs = table.read()
    return docs
