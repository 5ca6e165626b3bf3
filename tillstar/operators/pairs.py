"""Find co-occurring items, such as products in baskets, without quadratic blowup in large groups.

The input is a table of distinct memberships with the columns ``grp`` and ``item``. Groups of all
sizes count equally, nothing is dropped or capped, and all counts are exact.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import TILE_SIZE, lookup_join, repartition_for_fanout
from tillstar.operators.lineage import materialize, materialized


def with_group_sizes(memberships: DataFrame) -> DataFrame:
    """Add a ``members`` column with the size of each row's group."""
    sizes = memberships.groupBy("grp").agg(F.count("*").alias("members"))
    return lookup_join(memberships, sizes, "grp", "inner")


def tiled_pairs(members: DataFrame, *extra_columns: str) -> DataFrame:
    """Generate each group's member pairs as ``grp`` and structs ``a`` and ``b``, in item order.

    The structs hold ``item`` and ``extra_columns``. Each group is hashed into ``tiles`` tiles, and
    the tile pairs are distributed across tasks, so no task holds an entire large group.
    """
    member_fields = ", ".join(["item", *extra_columns, "tile"])
    tiles = (
        members.withColumn("tile", F.expr("int(pmod(xxhash64(item), tiles))"))
        .withColumn("other", F.expr("explode(sequence(0, tiles - 1))"))
        .selectExpr(
            "grp",
            "least(tile, other) AS low",
            "greatest(tile, other) AS high",
            f"struct({member_fields}) AS member",
        )
    )
    return (
        repartition_for_fanout(tiles, "grp", "low", "high")
        .groupBy("grp", "low", "high")
        .agg(F.expr("sort_array(collect_list(member)) AS met"))
        .filter("size(met) > 1")
        .selectExpr("*", "posexplode(met) AS (index, a)")
        .selectExpr(
            "grp", "low", "high", "a", "explode(slice(met, index + 2, size(met))) AS b"
        )
        .filter("low = high OR a.tile <> b.tile")
        .select("grp", *(F.col(side).dropFields("tile").alias(side) for side in "ab"))
    )


class JaccardSimilarityJoin:
    """Finds item pairs that share at least ``min_shared`` groups and meet a Jaccard threshold.

    Candidates come from prefix filtering (Bayardo, Ma and Srikant, 2007). An item that must share
    n groups with any match can skip up to n - 1 of its largest groups, since the pair will still
    co-occur in another. Skipped groups are then checked for candidate pairs only. This keeps very
    large orders and any number of walk-in customer codes from generating low-overlap product pairs.
    """

    def __init__(
        self,
        memberships: DataFrame,
        min_shared: int,
        min_jaccard: Fraction = Fraction(0),
        store: Callable[[DataFrame], DataFrame] = materialize,
    ):
        self._min_shared = min_shared
        self._jaccard = min_jaccard
        with materialized(with_group_sizes(memberships)) as with_sizes:
            self._rows = store(
                lookup_join(with_sizes, self._cutoffs(with_sizes), "item", "inner")
            )

    def meetings(self) -> DataFrame:
        """Return all candidate co-occurrences: ``a`` and ``b`` in a ``grp`` that neither skips."""
        prefix_rows = with_group_sizes(
            self._rows.filter("members > 1 AND members < cutoff").drop("members")
        )
        num_tiles = F.expr(f"int(ceil(members / {TILE_SIZE}))")
        return tiled_pairs(
            prefix_rows.withColumn("tiles", num_tiles), "n", "cutoff", "skipped"
        )

    def pairs(self) -> DataFrame:
        """Return pairs ``item_a`` < ``item_b`` with counts ``shared``, ``groups_a``, ``groups_b``."""
        candidates = (
            self.meetings()
            .filter(self._suffice("least(a.n, b.n)"))
            .groupBy("a", "b")
            .agg(F.count("*").alias("met"))
            .filter(
                self._suffice("met + if(a.cutoff <= b.cutoff, a.skipped, b.skipped)")
            )
        )
        return (
            self._in_skipped_groups(candidates)
            .groupBy("a", "b", "met")
            .agg(F.expr("met + count(is_shared) AS shared"))
            .filter(self._suffice("shared"))
            .selectExpr("a.item", "b.item", "a.n", "b.n", "shared")
            .toDF("item_a", "item_b", "groups_a", "groups_b", "shared")
        )

    def groups_of(self, pairs: DataFrame) -> DataFrame:
        """Return each ``grp`` shared by one of the materialized ``pairs``, with both items."""
        item_exprs = "a.item AS item_a", "b.item AS item_b"
        prefix_matches = lookup_join(
            self.meetings().selectExpr("*", *item_exprs),
            pairs,
            ["item_a", "item_b"],
            "semi",
        )
        skipped_matches = self._in_skipped_groups(
            prefix_matches.select("a", "b").distinct()
        ).filter("is_shared")
        return prefix_matches.selectExpr("grp", *item_exprs).union(
            skipped_matches.selectExpr("grp", *item_exprs)
        )

    def _cutoffs(self, with_sizes: DataFrame) -> DataFrame:
        """Compute each item's group count ``n``, size ``cutoff`` and ``skipped`` group count.

        Groups with at least ``cutoff`` members are skipped. Each skip costs one lookup per
        candidate, so the number skipped stays below the size of the smallest skipped group. The
        window processes one row per distinct group size, regardless of item frequency.
        """
        numerator, denominator = self._jaccard.as_integer_ratio()
        min_overlap = f"({numerator} * n + {denominator - 1}) div {denominator}"
        can_skip = (
            f"as_large < least(greatest({self._min_shared}, {min_overlap}), members)"
        )
        item_window = Window.partitionBy("item")
        return (
            with_sizes.groupBy("item", "members")
            .count()
            .withColumn(
                "as_large", F.sum("count").over(item_window.orderBy(F.desc("members")))
            )
            .withColumn("n", F.sum("count").over(item_window))
            .filter(f"n >= {self._min_shared}")
            .groupBy("item", "n")
            .agg(
                F.expr(f"min(if({can_skip}, members, {2**63 - 1})) AS cutoff"),
                F.expr(f"max(if({can_skip}, as_large, 0)) AS skipped"),
            )
        )

    def _suffice(self, overlap_expr: str) -> str:
        numerator, denominator = self._jaccard.as_integer_ratio()
        is_similar = (
            f"{numerator + denominator} * ({overlap_expr}) >= {numerator} * (a.n + b.n)"
        )
        return f"{overlap_expr} >= {self._min_shared} AND {is_similar}"

    def _in_skipped_groups(self, pairs: DataFrame) -> DataFrame:
        """Join each ``grp`` skipped by the item with the lower cutoff and flag it if ``is_shared``."""
        oriented_pairs = pairs.withColumns(
            {
                "skipper": F.expr("if(a.cutoff <= b.cutoff, a.item, b.item)"),
                "partner": F.expr("if(a.cutoff <= b.cutoff, b.item, a.item)"),
            }
        )
        skipped = self._rows.filter("members >= cutoff").selectExpr(
            "item AS skipper", "grp"
        )
        memberships = self._rows.selectExpr(
            "grp", "item AS partner", "true AS is_shared"
        )
        return lookup_join(
            lookup_join(oriented_pairs, skipped, "skipper"),
            memberships,
            ["grp", "partner"],
        )
