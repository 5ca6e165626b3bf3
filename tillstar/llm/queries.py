"""Queries that run the operators with production settings, given a session and a data directory.

The directory contains the tables ``documents`` (``doc_id``, ``text``, ``source``), ``labels``
(``doc_id``, ``toxic``) and ``embeddings`` (``vec_id``, ``embedding``, ``label``). Tokenizer files
are loaded from ``TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import (
    mixing,
    pii,
    quality_rules,
    sharding,
    simhash,
    token_counts,
    toxicity,
)
from tillstar.llm.bpe import BytePairTokenizer
from tillstar.llm.chat import ChatFormatter
from tillstar.llm.chat_digests import compute_digests
from tillstar.llm.embedding_dedup import near_duplicate_vectors
from tillstar.llm.pii.candidates import KINDS
from tillstar.llm.tasks import CACHED_WORDS
from tillstar.operators.lineage import materialize
from tillstar.sources.datasets import read_table

# Hold out 25% of the documents for evaluation. Their labels are never used in training.
HOLDOUT_FILTER = "crc32(binary(string(doc_id))) % 4 <=> 2"
TOXICITY_THRESHOLD = 0.3
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
ENCODING_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
MIN_COSINE = 0.98
SHARDS = 8


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels for ``docs``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT ({HOLDOUT_FILTER})")
    return toxicity.fit_from_documents(docs, labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic spans."""
    docs = _read_documents(spark, data_dir)
    return toxicity.with_toxicity(
        docs, train_toxicity_model(spark, docs, data_dir)
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_FILTER} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
        "toxic_spans",
    )


def encode_with_digests(docs: DataFrame, cache_size: int = CACHED_WORDS) -> DataFrame:
    """Return each row's ``token_ids`` with SHA-256 digests of the IDs and the decoded text."""
    tokenizer = BytePairTokenizer(docs.sparkSession, ENCODING_TOKENIZER, cache_size)
    return docs.select("doc_id", tokenizer.round_trip("text").alias("trip")).selectExpr(
        "doc_id",
        "bigint(size(trip.token_ids)) AS n_tokens",
        "sha2(array_join(cast(trip.token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
        "trip.token_ids",
    )


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    return encode_with_digests(_read_documents(spark, data_dir)).drop("token_ids")


def build_mix_plan(docs: DataFrame) -> mixing.MixPlan:
    """Plan a source mix with a budget of ``MIX_BUDGET`` times the word count of ``docs``."""
    return mixing.plan_mixes(
        docs, mixing.round_robin_weights(*SOURCE_WEIGHTS), [MIX_BUDGET], MAX_EPOCHS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    return (
        build_mix_plan(read_table(spark, data_dir, "documents")).report().drop("budget")
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Return digests of each conversation's turns and training text, decoded from its tokens."""
    formatter = ChatFormatter(turns.sparkSession, CHAT_TOKENIZER)
    return compute_digests(formatter.read_back(formatter.format(turns)))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = _read_documents(spark, data_dir)
    return simhash.near_duplicate_groups(
        docs, SHINGLE_WORDS, MAX_BIT_DISTANCE
    ).withColumn("fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, context overflow flag and longest fitting prefix length."""
    counts_df = token_counts.with_prefix_counts(
        _read_documents(spark, data_dir), COUNTING_TOKENIZER
    )
    return counts_df.select(
        "doc_id",
        F.expr("bigint(octet_length(coalesce(text, ''))) AS n_bytes"),
        token_counts.total_tokens().alias("n_tokens"),
        (token_counts.total_tokens() > CONTEXT_TOKENS).alias("over_limit"),
        token_counts.max_prefix_length(CONTEXT_TOKENS).alias("chars_within_limit"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cosine-similarity links within its label and its group representative."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), MIN_COSINE)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum, with shards balanced by byte size."""
    records = _read_documents(spark, data_dir).selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 1L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "xxhash64(text) AS text_hash",
    )
    sharded_df = sharding.assign_shards(
        materialize(records), SHARDS, size="size", group="text_hash"
    )
    layout_exprs = "'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    return sharded_df.selectExpr("doc_id", "size", "text_crc32", *layout_exprs)


def train_pii_detector(spark: SparkSession) -> pii.Detector:
    """Train a PII detector on synthetic examples."""
    return pii.fit_detector(pii.made_up_examples(spark))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``certain``."""
    pii_df = pii.with_personal_data(
        _read_documents(spark, data_dir), train_pii_detector(spark)
    )
    format_spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    certain_spans = "filter(personal_data, s -> s.certain)"
    return pii_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({certain_spans}, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in KINDS
        ),
        f"sha2({format_spans(certain_spans)}, 256) AS base_sha256",
        f"{format_spans('personal_data')} AS spans",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic quality metrics, failed rules and ``kept`` flag."""
    base_rule_names = ", ".join(f"'{rule.name}'" for rule in quality_rules.BASE_RULES)
    return quality_rules.with_quality(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"arrays_overlap(failed_rules, array({base_rule_names})) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
