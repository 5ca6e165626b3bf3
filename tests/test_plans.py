"""Test multi-step jobs: resuming, reconciling, publishing and merging."""

import random
import shutil
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.builders import (
    line,
    staging,
    staging_rows,
)
from tests.compare import assert_same, rows
from tests.odd_data import write_tables
from tests.stops import fail_after_commits
from tillstar.model.fact import fact_sales
from tillstar.plans import queries
from tillstar.plans.label_history import LabelHistory
from tillstar.plans.restatement import MonthlySales
from tillstar.plans.views import describe_views
from tillstar.schema import CHANGE_SCHEMA
from tillstar.sources.tables import StoredTable

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.fixture(scope="module", autouse=True)
def stops():
    with pytest.MonkeyPatch.context() as patch:
        fail_after_commits(patch, {1, 2})
        yield


def make_distinct_lines(count: int) -> list[dict]:
    return [
        line(cd_customer=f"{n}", ds_store=f"{n}", cd_sku=f"{n}") for n in range(count)
    ]


def read_last_write(table: StoredTable) -> DataFrame:
    return table.spark.read.parquet(
        f"{table.path}/{table.version().parts[-1].partition('/')[0]}"
    )


def make_changes(spark, *entries: tuple):
    change_rows = [
        line(
            change_id=change_id,
            change_type=change_type,
            id_item=id_item,
            cd_customer=customer,
        )
        for change_id, change_type, id_item, customer in entries
    ]
    return spark.createDataFrame(staging_rows(change_rows), CHANGE_SCHEMA)


def test_views_reflect_externally_replaced_files(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", sales_raw=staging_rows(make_distinct_lines(1))
    )
    for _ in range(2):
        queries.publish_sql_views(spark, data_dir)
    for count in (2, 3):
        new_dir = write_tables(
            tmp_path / "newer", sales_raw=staging_rows(make_distinct_lines(count))
        )
        shutil.copy(f"{new_dir}/sales_raw.parquet", data_dir)
        assert_same(describe_views(spark).select("row_count"), [(count,)] * 6)


def test_restatement_overwrites_only_affected_month_partitions(spark, tmp_path):
    sales = MonthlySales(spark, tmp_path)
    sales.load(
        staging(
            spark, [line(ts_order=day) for day in ("2024-01-31", "2024-02-01", None)]
        )
    )
    unaffected_files = {
        file for file in sales.lines.read().inputFiles() if "2024-02-01" not in file
    }
    sales.restate(
        staging(spark, [line(ts_order=day) for day in ("2024-02-09", "2024-02-30")])
    )
    assert len(unaffected_files) == 2 and unaffected_files < set(
        sales.lines.read().inputFiles()
    )
    assert_same(
        sales.lines.read().select("ts_order"),
        [("2024-01-31",), ("2024-02-09",), (None,)],
    )
    assert_same(sales.quarantine.read().select("ts_order"), [("2024-02-30",)])


def test_label_history_merges_each_year_once_and_in_order(spark, tmp_path):
    def make_labels(**by_customer):
        return spark.createDataFrame(
            list(by_customer.items()), ["codigo_cliente", "qualificacao"]
        )

    history = LabelHistory(spark, tmp_path)
    history.merge(make_labels(a="Novo", b="Avaliar"), 2022)
    history.merge(make_labels(a="Perdido", b="Avaliar"), 2023)
    history.merge(make_labels(a="Novo", b="Novo"), 2023)
    with pytest.raises(ValueError, match="2024 must be merged before 2025"):
        history.merge(make_labels(a="Novo"), 2025)
    assert_same(
        history.read(),
        [
            ("a", "Novo", 2022, 2022, False),
            ("a", "Perdido", 2023, 2023, True),
            ("b", "Avaliar", 2022, 2023, True),
        ],
    )
