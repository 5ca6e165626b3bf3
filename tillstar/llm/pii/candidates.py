"""SQL expressions that find candidate PII spans and extract their format and context features.

Patterns use possessive quantifiers and start only at the beginning of a run of their leading
characters. This leaves the matches unchanged, but avoids quadratic backtracking and deep recursion
on very long words or numbers.
"""

from dataclasses import dataclass

from tillstar.llm.expressions import let, prefix_scan

KINDS = ("email", "ip", "card", "phone")

# Context keywords that typically precede PII and non-PII numbers, respectively.
PERSONAL_CUES = (
    "amex call card carte cartão contact e-mail email fax host ip karte mail mastercard mobile "
    "phone tarjeta tel telefon telefone teléfono téléphone visa whatsapp"
).split()
IMPERSONAL_CUES = (
    "barcode bestellung build commande invoice isbn order pages pedido ref serial sku total "
    "tracking version"
).split()

# Cheap checks that let most texts skip most of the regexes.
_PREFILTERS = {
    "has_digit": "body RLIKE '[0-9]'",
    "has_at": "contains(body, '@')",
    "has_colon": "contains(body, ':')",
    "has_disguise": r"body RLIKE r'[\[( ](?i:at[\])]|dot[\]) ])'",
}
_LOCAL = "[A-Za-z0-9._%+-]"
_WIDE_LOCAL = r"[\p{L}\p{N}._%+-]"
_UNICODE_LABEL = r"[\p{L}\p{N}-]++"
_AT = r"(?:@| ?[\[(](?i:at)[\])] ?| (?i:at) )"
_DOT = r"(?:\.| ?[\[(](?i:dot)[\])] ?| (?i:dot) )"


@dataclass(frozen=True)
class CandidatePattern:
    """A regex for one PII kind, with a SQL prefilter (``sign``) and validator (``certain``)."""

    kind: str
    sign: str
    pattern: str
    certain: str = "false"


CANDIDATE_PATTERNS = (
    CandidatePattern(
        "email",
        "has_at",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidatePattern(
        "ip",
        "has_digit",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(c.value, '[.]'), part -> (try_cast(part AS int) <= 255) IS TRUE)",
    ),
    CandidatePattern("card", "has_digit", "[0-9](?:[ -]?[0-9])++", "passes_luhn"),
    CandidatePattern(
        "phone",
        "has_digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "length(digits) BETWEEN 9 AND 15",
    ),
    # Email addresses with Unicode characters, or obfuscated with "at" and "dot".
    CandidatePattern(
        "email",
        "has_at OR has_disguise",
        rf"(?<!{_WIDE_LOCAL}){_WIDE_LOCAL}++{_AT}{_UNICODE_LABEL}(?:{_DOT}{_UNICODE_LABEL})++",
    ),
    # IPv6 addresses.
    CandidatePattern(
        "ip",
        "has_colon",
        r"(?<![\w:])\p{XDigit}{0,4}(?::\p{XDigit}{0,4}){2,7}(?![\w:])",
    ),
    # Card numbers that are dot-separated or adjacent to another number.
    CandidatePattern(
        "card",
        "has_digit",
        r"(?<!\d)(?:\d{13,19}|\d{4}([ .-])\d{4,6}\1\d{4,5}(?:\1\d{4})?)(?!\d)",
    ),
    # Phone numbers in national formats or adjacent to another number.
    CandidatePattern(
        "phone",
        "has_digit",
        r"(?<![\w+])(?:0\d(?:[ .]\d\d){4}"
        r"|(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,5}[ .-])\d{3,5}[ .-]?\d{3,4})(?!\d)",
    ),
)


def luhn_sum(digits_expr: str) -> str:
    """Build SQL for the Luhn checksum of a digit string, a multiple of 10 for valid card numbers."""
    term = "int(if(place % 2 = 0, digit, translate(digit, '0123456789', '0246813579')))"
    terms = f"transform(split(reverse({digits_expr}), ''), (digit, place) -> {term})"
    return f"aggregate({terms}, 0, (total, more) -> total + more)"


def _preceded_by(keywords: list[str]) -> str:
    return rf"c.before RLIKE r'(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?:\P{{L}}+\p{{L}}+)?\P{{L}}*$'"


# Integer or boolean SQL expressions over a candidate ``c``, its ``digits`` and ``passes_luhn``.
FEATURES = {
    **{f"is_{kind}": f"c.kind = {i}" for i, kind in enumerate(KINDS)},
    "length": "length(c.value)",
    "digits": "length(digits)",
    "groups": r"regexp_count(c.value, r'\p{Alnum}+')",
    "first_group": r"length(regexp_extract(c.value, r'\p{Alnum}+', 0))",
    "passes_luhn": "passes_luhn",
    "dials": "left(c.value, 1) IN ('+', '(')",
    "leading_zero": "startswith(c.value, '0')",
    "has_space": "contains(c.value, ' ')",
    "has_dot": "contains(c.value, '.')",
    "has_at": "contains(c.value, '@')",
    "is_abridged": "contains(c.value, '::')",
    "is_disguised": r"c.value RLIKE r'(?i)[\[(](?:at|dot)| dot '",
    "ends_in_domain": r"c.value RLIKE r'(?i)\b(?:com|edu|gov|info|net|org|br|de|es|fr|uk)\z'",
    "follows_letter": r"c.before RLIKE r'\p{L}\z'",
    "precedes_letter": r"c.after RLIKE r'^\p{L}'",
    "follows_number": r"c.before RLIKE r'\d[ .,-]\z'",
    "precedes_number": r"c.after RLIKE r'^[ .,-]\d'",
    "personal_cue": _preceded_by(PERSONAL_CUES),
    "impersonal_cue": _preceded_by(IMPERSONAL_CUES),
}
CONTEXT_CHARACTERS = 32


def find_candidates(text_expr: str) -> str:
    """Build SQL for an array of (``start``, ``kind``, ``end``, ``certain``, ``features``) structs.

    Offsets are in code points, and ``kind`` indexes ``KINDS``. Spark does not return match offsets,
    so they are computed as prefix sums of the lengths of the matches and the gaps between them.
    """
    matches_expr = ", ".join(
        f"""if(({spec.sign}) AND body RLIKE r'{spec.pattern}', struct(
            {i} AS generator, {KINDS.index(spec.kind)} AS kind,
            regexp_extract_all(body, r'{spec.pattern}', 0) AS found,
            split(body, r'{spec.pattern}') AS gaps), NULL)"""
        for i, spec in enumerate(CANDIDATE_PATTERNS)
    )
    matches_expr = let(
        f"filter(array({matches_expr}), g -> g IS NOT NULL)",
        body=text_expr,
        **_PREFILTERS,
    )
    spans_expr = let(
        f"""transform(g.found, (value, at) -> struct(
            g.generator, g.kind, value, ends[at] - length(value) AS start, ends[at] AS end,
            right(g.gaps[at], {CONTEXT_CHARACTERS}) AS before,
            left(g.gaps[at + 1], {CONTEXT_CHARACTERS}) AS after))""",
        ends=prefix_scan(
            "transform(g.found, (value, at) -> length(g.gaps[at]) + length(value))"
        ),
    )
    validation_cases = " ".join(
        f"WHEN {i} THEN {spec.certain}" for i, spec in enumerate(CANDIDATE_PATTERNS)
    )
    candidate_expr = let(
        f"""struct(c.start, c.kind, c.end, CASE c.generator {validation_cases} END AS certain,
            array({", ".join(f"int({sql})" for sql in FEATURES.values())}) AS features)""",
        digits="regexp_replace(c.value, '[^0-9]', '')",
        passes_luhn=f"if(length(digits) BETWEEN 12 AND 19, {luhn_sum('digits')} % 10 = 0, false)",
    )
    return f"transform(flatten(transform({matches_expr}, g -> {spans_expr})), c -> {candidate_expr})"
