"""Heuristic text quality filters based on Rae et al. (2021), defined as thresholds on ratios.

The rules compile to a single projection of built-in functions with no explode or shuffle.
The cost per text is at most O(n log n).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.expressions import (
    WORD_PATTERN,
    let,
    unique_column_name,
    text_or_empty,
    split_words,
)

REPEAT_WINDOW = 5
SYMBOL = "[#*$%&|<>]"
# The most common function words in each language.
STOP_WORDS = {
    "English": "a and are as at be by for from have in is it not of on that the this to was with",
    "French": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
    "German": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "Portuguese": "a as com da de do e em na não no o os para por que se um uma",
    "Spanish": "al con de del el en es la las lo los no para por que se su un una y",
}


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on the metric ``measure``, or on its ratio to the metric ``per``.

    Applies only to texts with at least ``from_words`` words, as ratios are noisy for short texts.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def broken(self, metrics: str) -> str:
        """Return SQL testing if the ``metrics`` struct violates the rule, in exact arithmetic."""
        value = f"{metrics}.{self.measure}"
        denominator = f"{metrics}.{self.per}" if self.per else "1"
        bounds = ("<", self.at_least), (">", self.at_most)
        violations = [
            f"{value} {op} {bound}BD * {denominator}"
            for op, bound in bounds
            if bound is not None
        ]
        return f"{metrics}.n_words >= {self.from_words} AND ({' OR '.join(violations) or 'false'})"


BASE_RULES = (
    Rule("length", "n_words", at_least=10),
    Rule("repetition", "n_repeat_words", "n_words", at_most=0.2),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", at_least=2, at_most=15),
    Rule("symbols", "n_symbols", "n_words", at_most=0.2),
    Rule("capitals", "n_capitals", "word_chars", at_most=0.5),
    Rule("stop_words", "n_stop_words", "n_words", at_least=0.04, from_words=50),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", at_most=0.4),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9, from_words=50),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3, from_words=50),
)


def _repeated_word_count() -> str:
    """Return SQL that counts the words covered by repeated n-grams.

    Most texts have no repeats, so a hash check runs first to avoid the sort.
    """
    map_ngrams = (
        f"transform(sequence(0, size(words) - {REPEAT_WINDOW}), start -> {{}})".format
    )
    # Index directly: inside a lambda, ``slice`` would copy the whole array for every n-gram.
    ngram = ", ".join(f"words[start + {i}]" for i in range(REPEAT_WINDOW))
    covered_count = let(
        f"""aggregate(
            transform(starts, (start, at) -> least(get(starts, at + 1) - start, {REPEAT_WINDOW})),
            0, (total, more) -> total + more)""",
        ordered=f"sort_array({map_ngrams(f'struct(concat_ws(chr(32), {ngram}) AS gram, start)')})",
        starts="""sort_array(transform(
            filter(ordered, (one, at) ->
                one.gram = get(ordered, at - 1).gram OR one.gram = get(ordered, at + 1).gram),
            one -> one.start))""",
    )
    distinct_count = f"size(array_distinct({map_ngrams(f'xxhash64({ngram})')}))"
    return f"""CASE WHEN size(words) <= {REPEAT_WINDOW} THEN 0
        WHEN {distinct_count} = size(words) - {REPEAT_WINDOW - 1} THEN 0 ELSE {covered_count} END"""


def _count_matching_chars(pattern: str) -> str:
    return f"length(array_join(regexp_extract_all(body, r'{pattern}+', 0), ''))"


_STOP_LIST = ", ".join(
    f"'{word}'" for word in sorted({*" ".join(STOP_WORDS.values()).split()})
)
# SQL for each metric, in terms of the text ``body``, its ``words`` and its ``lines``.
# Lines without a word are excluded.
QUALITY_METRICS = {
    "n_words": "size(words)",
    "word_chars": "length(array_join(words, ''))",
    "n_symbols": _count_matching_chars(SYMBOL),
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": _repeated_word_count(),
    "n_lines": "size(lines)",
    "n_capitals": _count_matching_chars(r"\p{Lu}"),
    "n_stop_words": f"size(filter(words, word -> word IN ({_STOP_LIST})))",
    "n_bullet_lines": "size(filter(lines, line -> left(ltrim(line), 1) IN ('-', '*', '•')))",
    "n_ellipsis_lines": r"""size(filter(transform(lines, line -> btrim(line, ' \r')), line ->
        endswith(line, '...') OR endswith(line, '…')))""",
}


def assessment(rules: Sequence[Rule] = RULES, text: str = "text") -> Column:
    """Return a struct of the text's ``QUALITY_METRICS`` and the names of its ``failed_rules``."""
    metrics_sql = ", ".join(
        f"bigint({sql}) AS {name}" for name, sql in QUALITY_METRICS.items()
    )
    checks_sql = "".join(
        f"if({rule.broken('m')}, '{rule.name}', NULL), " for rule in rules
    )
    fields_sql = "".join(f"m.{name} AS {name}, " for name in QUALITY_METRICS)
    failed_rules_sql = (
        f"filter(array({checks_sql}string(NULL)), name -> name IS NOT NULL)"
    )
    return F.expr(
        let(
            f"struct({fields_sql}{failed_rules_sql} AS failed_rules)",
            body=text_or_empty(text),
            words=split_words("body"),
            lines=rf"filter(split(body, '\n'), line -> line RLIKE r'{WORD_PATTERN}')",
            m=f"struct({metrics_sql})",
        )
    )


def with_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text"
) -> DataFrame:
    """Add or replace the ``QUALITY_METRICS``, ``failed_rules`` and ``kept`` columns.

    Every row, including duplicates, is evaluated independently on its full text. Null text is
    treated as empty: all metrics are 0, so it fails only rules that require a minimum count.
    """
    result_col = unique_column_name(docs, "assessment")
    fields = {
        name: F.col(f"{result_col}.{name}")
        for name in (*QUALITY_METRICS, "failed_rules")
    }
    kept_flag = {"kept": F.size(fields["failed_rules"]) == 0}
    return (
        docs.withColumn(result_col, assessment(rules, text))
        .withColumns(fields | kept_flag)
        .drop(result_col)
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text"
) -> DataFrame:
    """Return the rows that pass every rule, with their columns unchanged."""
    return docs.filter(F.size(assessment(rules, text)["failed_rules"]) == 0)
