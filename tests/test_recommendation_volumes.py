"""Test the recommender's training shuffle volume and best-seller lookups at any ranking depth."""

from tests.compare import assert_same
from tests.volumes import generate_lines, measure_shuffle_bytes, without_broadcasts
from tillstar.learning.recommendations import Recommender
from tillstar.model.fact import fact_sales


def test_shuffle_bytes_per_purchase_are_bounded(spark):
    count = 60_000
    exprs = {"cd_customer": "md5(string(id div 4))", "cd_sku": "pmod(hash(id), 200)"}
    fact = fact_sales(generate_lines(without_broadcasts(spark), count, **exprs))
    assert (
        measure_shuffle_bytes(spark, lambda: Recommender(fact).recommend().toArrow())
        < 450 * count
    )


def test_best_sellers_fall_back_to_lower_ranks_when_top_products_already_purchased(
    spark,
):
    def make_purchases(customer: str, count: int, sku_offset: str):
        return generate_lines(
            spark, count, cd_customer=repr(customer), cd_sku=f"1000 + {sku_offset}"
        )

    lines = make_purchases("all", 1200, "id").union(
        make_purchases("most", 1100, "if(id = 5, 1102, id)")
    )
    lines = lines.union(make_purchases("few", 2, "5 * id"))
    recommender = Recommender(fact_sales(lines), places=2)
    recommendations = recommender.best_sellers(
        recommender.history.select("codigo_cliente")
    )
    assert_same(
        recommendations.drop("score"),
        [
            ("few", 1, "1001"),
            ("few", 2, "1002"),
            ("most", 1, "1005"),
            ("most", 2, "2100"),
        ],
    )
