"""Shared test corpora and helpers."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Synthetic texts that tend to break tokenizers and regexes.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "a",
    "twice the same",
    "twice the same",
    "  Two  spaces,\ttabs\r\nand a line end\n",
    "It's ΟΔΥΣΣΕΥΣ'S İstanbul, ﬁne ǅ Straße ½ ²3 we'LL",
    "e\u0301 \u0301x no\u00a0break\u2028line\u0085next\u3000wide\x1csep\u200bzero",
    "nul\x00byte ▁ sign▁▁ \ufeff \ufffd",
    "日本語のテキスト 🙂🙂 👩\u200d👩\u200d👧 𓀀𓀁 العربية",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <s> </s> <unk> <0x41> </w>",
    "x" * 3000,
    " " * 100 + "end",
]


def documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: list
) -> DataFrame:
    """Create a documents DataFrame, with sequential IDs from 0 unless ``doc_id`` is given."""
    texts = pa.array(texts, pa.string())
    ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts, **columns}))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns or require quoting."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*names, "row", "a.b c"))
    )


def sample(data_dir: str, table: str = "documents") -> list[dict]:
    """Read a sample table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def by_id(result: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dictionary indexed by ``key``, asserting that keys are unique."""
    rows = result.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def random_texts(count: int, seed: int = 1) -> list[str]:
    """Generate short texts from edge case fragments and random Unicode characters."""
    rng = random.Random(seed)
    source = (
        "".join(text[:60] for text in EDGE_CASE_TEXTS if text)
        + " the quick brown foxes, running."
    )

    def random_fragment() -> str:
        if rng.random() < 0.2:
            return chr(
                rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x20000)])
            )
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(1, 9)]

    return [
        "".join(random_fragment() for _ in range(rng.randrange(1, 9)))
        for _ in range(count)
    ]


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def physical_plan(result: DataFrame) -> str:
    """Return the physical plan as a string."""
    return result._jdf.queryExecution().executedPlan().toString()


def count_python_operators(result: DataFrame) -> int:
    """Count the physical plan operators that send rows to Python workers."""
    return len(re.findall("EvalPython|InArrow|InPandas", physical_plan(result)))
