"""SQL fragments that the operators share. Each takes SQL text and returns SQL text."""

import json

from pyspark.sql import DataFrame

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def quote_identifier(column: str) -> str:
    """A column's name, whatever characters it holds."""
    return f"`{column.replace('`', '``')}`"


def text_or_empty(column: str) -> str:
    """A text column with null read as empty, and broken UTF-8 as replacement characters."""
    return f"make_valid_utf8(coalesce({quote_identifier(column)}, ''))"


def split_words(text: str) -> str:
    """The array of a text's words."""
    return f"regexp_extract_all({text}, r'{WORD_PATTERN}', 0)"


def let(body: str, /, **values: str) -> str:
    """Evaluate each named value once, in order, and then ``body``.

    A column of its own would not do: Catalyst may inline it into a lambda, which then evaluates
    it again for every element.
    """
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(numbers: str, combine: str = "{} + {}") -> str:
    """The running sums of an array, or its running ``combine``, in log n passes over it."""
    step = combine.format("_sums[_at - _stride]", "_sum")
    return let(
        f"""aggregate(
            transform(sequence(0, int(log2(size(_terms) + 1))), _bit -> shiftleft(1, _bit)),
            _terms,
            (_sums, _stride) ->
                transform(_sums, (_sum, _at) -> if(_at < _stride, _sum, {step})))""",
        _terms=numbers,
    )


def sql_literal(value: object, data_type: str) -> str:
    """Nested numbers as one literal, which is far cheaper to plan than one for each element."""
    return f"from_json('{json.dumps(value)}', '{data_type}')"


def deterministic_uniform(*values: str) -> str:
    """A number in [0, 1) that only depends on the values, so a task run again draws the same."""
    return f"(shiftrightunsigned(xxhash64({', '.join(values)}), 11) / {2**53}D)"


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that none of the rows' own columns has."""
    taken = {column.lower() for column in rows.columns}
    name = f"_{name}"
    while name in taken:
        name += "_"
    return name
