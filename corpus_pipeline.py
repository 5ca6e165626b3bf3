"""From raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Usage: spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm import stages

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_duplicates),
    ("personal_data", stages.redact_personal_data),
    ("mixing", stages.mix_sources),
    ("encoding", stages.encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage is written as Parquet under ``output_dir``, or the cluster's shared directory
    if none is given.
    """
    return stages.run_stages(spark, sf_dir, STAGES, output_dir)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        raise SystemExit(__doc__)
    run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), *sys.argv[1:])
