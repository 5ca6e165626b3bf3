"""Test the operators against standard window functions and brute-force implementations."""

import random
from collections import Counter, defaultdict
from contextlib import ExitStack
from fractions import Fraction
from itertools import combinations, permutations
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same, rows
from tillstar.affinity.baskets import frequent_baskets
from tillstar.model import queries
from tillstar.operators import graph, joins, pairs
from tillstar.operators.joins import lookup_join
from tillstar.operators.lineage import IterationMaterializer, materialize, materialized
from tillstar.operators.running import with_running_columns
from tillstar.settings import CODEGEN_CONF, preferring

pytestmark = pytest.mark.usefixtures("side_by_side")

parametrize_large_groups = pytest.mark.parametrize("large", [3, 70])


@pytest.fixture(scope="module", autouse=True)
def small_tiles():
    with pytest.MonkeyPatch.context() as patch:
        for module in (pairs, joins):
            patch.setattr(module, "TILE_SIZE", 8)
        yield


@pytest.mark.parametrize(
    "group", [[], ["codigo_cliente"], ["sku", "data_emissao"]], ids=str
)
@pytest.mark.parametrize("partitions", [2, 32])
def test_running_columns_match_window_functions(spark, data_dirs, group, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    order_by = ["data_hora_emissao", "pedido", "preco_unit", "id_item"]
    lines = queries.fact_sales(spark, data_dirs["odd"]).select(
        *group, *order_by, "vlr_venda"
    )
    window = Window.partitionBy(*group).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    sparse_expr = "if(id_item % 97 = 0, id_item, NULL)"
    expected = lines.withColumns(
        {
            "place": F.row_number().over(window),
            "balance": F.zeroifnull(F.sum("vlr_venda").over(window)),
            "last_rare": F.last(F.expr(sparse_expr), True).over(preceding_window),
        }
    )
    sums = {"place": "1", "balance": "vlr_venda"}
    actual = with_running_columns(
        lines,
        order_by,
        partition_by=group,
        sums=sums,
        previous={"last_rare": sparse_expr},
    )
    assert_same(actual, expected)


def test_running_columns_are_correct_with_empty_sample(spark):
    actual = with_running_columns(
        spark.range(100), ["id"], sums={"place": "1"}, sample_from=spark.range(0)
    )
    assert_same(actual, [(n, n + 1) for n in range(100)])


def test_lookup_join_is_null_safe(spark):
    lines = spark.createDataFrame([("a",), (None,), ("",)], "key string")
    lookup = spark.createDataFrame([("a", 1), (None, 2)], "key string, value int")
    assert_same(lookup_join(lines, lookup, "key"), [("a", 1), (None, 2), ("", None)])


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with materialized(spark.range(3)) as df:
        file = Path(urlparse(df.inputFiles()[0]).path)
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.exists()


def test_preferred_conf_keeps_existing_values_and_is_unset_on_exit(spark):
    session, (conf_key,) = spark.newSession(), CODEGEN_CONF
    with preferring(session, CODEGEN_CONF):
        with preferring(session, {conf_key: "9000"}):
            assert session.conf.get(conf_key) == CODEGEN_CONF[conf_key]
    assert session.conf.get(conf_key, None) is None


def test_preferred_conf_stays_set_until_last_overlapping_job_exits(spark):
    session, (conf_key,) = spark.newSession(), CODEGEN_CONF
    with ExitStack() as second_job:
        with preferring(session, CODEGEN_CONF):
            second_job.enter_context(preferring(session, CODEGEN_CONF))
        assert session.conf.get(conf_key, None) == CODEGEN_CONF[conf_key]
    assert session.conf.get(conf_key, None) is None


def test_iteration_materializer_keeps_only_latest_result(spark):
    materializer = IterationMaterializer()
    first_result = materializer.store(spark.range(3))
    file = Path(urlparse(first_result.inputFiles()[0]).path)
    assert_same(materializer.store(first_result.filter("id > 1")), [(2,)])
    assert not file.exists()


def random_groups(num_large: int) -> list[set[str]]:
    """Generate many small groups, ``num_large`` large groups and one with nearly every item."""
    rng = random.Random(num_large)
    items = [f"item {n}" for n in range(60)]
    sizes = [rng.randint(1, 4) for _ in range(150)] + [
        rng.randint(9, 20) for _ in range(num_large)
    ]
    return [
        {*items[5:], "only in the giant"},
        *(set(rng.sample(items, size)) for size in sizes),
    ]


def groups_and_memberships(spark, num_large: int):
    groups = random_groups(num_large)
    membership_rows = [
        (str(group_id), item) for group_id, group in enumerate(groups) for item in group
    ]
    return groups, materialize(spark.createDataFrame(membership_rows, ["grp", "item"]))


@pytest.mark.parametrize("min_jaccard", [Fraction(0), Fraction(1, 5)], ids=str)
@parametrize_large_groups
def test_jaccard_join_matches_brute_force(spark, large, min_jaccard):
    groups, memberships = groups_and_memberships(spark, large)
    item_counts = Counter(item for group in groups for item in group)
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    expected = [
        (a, b, item_counts[a], item_counts[b], count)
        for (a, b), count in pair_counts.items()
        if count >= 3
        and Fraction(count, item_counts[a] + item_counts[b] - count) >= min_jaccard
    ]
    assert expected
    assert_same(
        pairs.JaccardSimilarityJoin(memberships, 3, min_jaccard).pairs(), expected
    )


@parametrize_large_groups
def test_frequent_itemsets_match_brute_force(spark, large):
    groups, memberships = groups_and_memberships(spark, large)
    min_support = min(large, 7)
    expected, itemsets = [], [()]
    while itemsets:
        candidate_counts = Counter(
            (*prefix, item)
            for prefix in itemsets
            for group in groups
            if group.issuperset(prefix)
            for item in group
            if (item,) > prefix[-1:]
        )
        itemsets = [
            items for items, count in candidate_counts.items() if count >= min_support
        ]
        expected += [
            (list(items), candidate_counts[items])
            for items in itemsets
            if len(items) > 1
        ]
    sales = memberships.selectExpr(
        "grp AS pedido", "item AS sku", "'Venda' AS tipo_movimento"
    )
    assert max(len(items) for items, _ in expected) > 2
    assert_same(
        frequent_baskets(sales, min_support).select("skus", "baskets"), expected
    )


@parametrize_large_groups
def test_co_membership_pagerank_matches_pagerank_on_explicit_edges(spark, large):
    groups, memberships = groups_and_memberships(spark, large)
    weights = defaultdict(Counter)
    for a, b in (pair for group in groups for pair in permutations(group, 2)):
        weights[a][b] += 1
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(7):
        contributions = {
            item: scores[item] / edges.total() for item, edges in weights.items()
        }
        scores = {
            item: 0.15 / len(weights)
            + 0.85 * sum(contributions[b] * n for b, n in edges.items())
            for item, edges in weights.items()
        }
    assert_same(
        graph.co_membership_pagerank(memberships, iterations=7, damping=0.85),
        [(item, len(edges), scores[item]) for item, edges in weights.items()],
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 600)),
        (7000, 7000),
    ]
    roots = graph.find_connected_components(
        spark.createDataFrame(edges * 2, "a int, b int")
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 500) for n in (*range(501, 600), 900)
    ]
    assert_same(roots, expected)
