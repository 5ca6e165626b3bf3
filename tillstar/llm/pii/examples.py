"""Synthetic sentences with labeled spans, for training a detector without annotated text.

Each sentence contains two values, each either PII or a hard negative, in a typical context.
All sampling is hash-based, so the output is deterministic across runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.expressions import let
from tillstar.llm.pii.candidates import IMPERSONAL_CUES, PERSONAL_CUES, luhn_sum

# Format placeholders: # = digit, N = digit 2-9, O = octet (0-255), H = hexadecimal digit,
# P = person's name, W = word, trailing L = Luhn check digit.
PII_FORMATS = {
    "email": "P@W.com; P.P##@W.W.org; P_N@W-W.de; P [at] W [dot] com; P(at)W.net; P at W dot org",
    "ip": "O.O.O.O; 2001:HHH::HHHH:HH; fe80::HHHH:HHH:HHHH; 2aHH:HHHH:HHH:HHHH:H:HHHH:HHHH:HHH",
    "card": "N##############L; N### #### #### ###L; N###-####-####-###L; N###.####.####.###L; "
    "37## ###### ####L",
    "phone": "+1 (###) N##-####; +N# N# #### ####; +N#N########; (N##) N##-####; N##-N##-####; "
    "N##.N##.####; (N#) 9####-####; 0N ## ## ## ##; 0N# #### ####",
}
# Labeled as PII only when preceded by a PII keyword.
AMBIGUOUS_FORMATS = {
    "card": "N###############; N### #### #### ####",
    "phone": "N## ### ###; N## ### ####; N### ######",
}
# Hard negatives are never PII. Context negatives are not PII when preceded by a non-PII keyword.
HARD_NEGATIVE_FORMATS = (
    "N#; N.#; N#####; 20##-0N-1#; 1#:N#:N#; N#.N##.###,##; N ### ###; N#.N##.###; 19##-20##; "
    "19## 19## 20##; 978-#-###-#####-#; 17###########; N.N#.N###.N#; HH:HH:HH:HH:HH:HH; "
    "HHHHHHHHHHHHHHHHHHHHHHHH; c##############eHH; W::W; ::; add::face; W at W.com, the dot; "
    "W at W dot W"
)
CONTEXT_NEGATIVE_FORMATS = "N##-N##-####; N##.N##.####; 0N# #### ####"

NAMES = "ana björn chen françois joão kim lee maría noor olga sam zoë".split()
WORDS = "about and das example for les mit now para see shop the with".split()


def made_up_examples(
    spark: SparkSession, num_rows: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate rows of synthetic ``text`` with labeled ``spans`` (``kind``, ``start``, ``end``)."""
    keys_df = spark.range(num_rows).selectExpr(f"xxhash64({seed:d}, id) AS key")
    parts_df = keys_df.selectExpr(
        f"transform(array(key, ~key), key -> {_synthetic_example_sql()}) AS parts"
    )
    span_expr = "struct(part.kind, end - length(part.value) AS start, end)"
    end_expr = "length(part.lead || part.value) + if(at = 0, 0, length(texts[0]) + 1)"
    return parts_df.withColumn(
        "texts",
        F.expr("transform(parts, part -> part.lead || part.value || part.trail)"),
    ).selectExpr(
        "array_join(texts, ' ') AS text",
        f"""filter(transform(parts, (part, at) -> {let(span_expr, end=end_expr)}),
            span -> span.kind <> '') AS spans""",
    )


def _example_templates() -> list[str]:
    """Build SQL structs of ``kind`` (empty for negative examples), ``format`` and ``context``."""
    groups = [
        *(
            (kind, formats, ("plain", "plain", "personal"))
            for kind, formats in PII_FORMATS.items()
        ),
        *(
            (kind, formats, ("personal",))
            for kind, formats in AMBIGUOUS_FORMATS.items()
        ),
        *(
            ("", formats, ("plain", "impersonal"))
            for formats in AMBIGUOUS_FORMATS.values()
        ),
        ("", HARD_NEGATIVE_FORMATS, ("plain", "personal", "impersonal")),
        ("", CONTEXT_NEGATIVE_FORMATS, ("impersonal",)),
    ]
    return [
        f"struct('{kind}' AS kind, '{fmt}' AS format, '{context}' AS context)"
        for kind, formats, contexts in groups
        for fmt in formats.split("; ")
        for context in contexts
    ]


def _random_int(upper_bound: int, salt: str) -> str:
    return f"int(pmod(xxhash64(key, {salt}), {upper_bound}))"


def _random_choice(choices: list[str], salt: str) -> str:
    return f"split('{';'.join(choices)}', ';')[{_random_int(len(choices), salt)}]"


def _synthetic_example_sql() -> str:
    """Build SQL for a ``value`` with its ``kind``, prefix (``lead``) and suffix (``trail``)."""
    templates = _example_templates()
    value_expr = f"""array_join(transform(split(one.format, ''), (sign, at) -> CASE sign
        WHEN '#' THEN string({_random_int(10, "at")})
        WHEN 'N' THEN string(2 + {_random_int(8, "at")})
        WHEN 'O' THEN string({_random_int(256, "at")})
        WHEN 'H' THEN lower(hex({_random_int(16, "at")}))
        WHEN 'P' THEN {_random_choice(NAMES, "at")}
        WHEN 'W' THEN {_random_choice(WORDS, "at")}
        ELSE sign END), '')"""
    checksum_expr = luhn_sum("regexp_replace(drawn, '[^0-9]', '') || '0'")
    prefix_expr = f"""{_random_choice(["", "", *(f"{word} " for word in WORDS[:4])], "-1")} || CASE one.context
        WHEN 'personal' THEN {_random_choice(PERSONAL_CUES, "-2")} || link
        WHEN 'impersonal' THEN {_random_choice(IMPERSONAL_CUES, "-2")} || link ELSE '' END"""
    return let(
        f"""struct(one.kind, {prefix_expr} AS lead,
            replace(drawn, 'L', string(pmod(-{checksum_expr}, 10))) AS value,
            {_random_choice(["", ".", ",", " and", " for now"], "-3")} AS trail)""",
        one=f"array({', '.join(templates)})[{_random_int(len(templates), '-4')}]",
        link=_random_choice([" ", ": ", " no. ", " is "], "-5"),
        drawn=value_expr,
    )
