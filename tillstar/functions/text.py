"""Column expressions for keys, flags and collation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode root collation at primary strength: case, accents and composition are ignored.
INSENSITIVE_COLLATION = "UNICODE_CI_AI"


def customer_code(raw_code: str) -> Column:
    """Truncate the code at its first dot, restoring ``123`` if it was exported as ``123.0``."""
    return F.expr(f"substring_index({raw_code}, '.', 1)")


def store_key(store: str, province: str) -> Column:
    """Build the composite key ``store - province``, or null if either part is null.

    Both parts are required because store names are not unique across provinces.
    """
    return F.expr(f"concat({store}, ' - ', {province})")


def yes_no_flag(condition: str) -> Column:
    """Return the published flag: ``S`` if the condition is true, ``N`` if it is false or null."""
    return F.expr(f"if({condition}, 'S', 'N')")


def binary_flag(condition: str) -> Column:
    """Return the 1/0 equivalent of ``yes_no_flag``, for use in sums."""
    return F.expr(f"if({condition}, 1, 0)")


def collated_max(text: str) -> Column:
    """Aggregate to the maximum non-null string, ignoring case and accents.

    Ties are broken by code point order.
    """
    return F.expr(
        f"max(struct({text} COLLATE {INSENSITIVE_COLLATION} AS loose, {text} AS exact)).exact"
    )
