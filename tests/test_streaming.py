"""Test that streaming jobs match batch results regardless of micro-batch splits and restarts."""

import re
import shutil
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.builders import (
    HEADER,
    cells,
    csv_text,
    line,
    staging,
    staging_rows,
    write_files,
)
from tests.compare import assert_same
from tests.odd_data import SCHEMAS
from tests.stops import retry_until_success, fail_after_commits
from tillstar.registry import get_package_queries
from tillstar.streaming.customers import StreamingOrderSequence
from tillstar.streaming.drop_folder import DropFolderImport
from tillstar.streaming.products import StreamingProductDimension
from tillstar.streaming.sales import FactAppend, HourlyStoreSales
from tillstar.streaming.visits import StreamingVisits

pytestmark = pytest.mark.usefixtures("side_by_side")

JOBS = get_package_queries("streaming")


@pytest.fixture(scope="module", autouse=True)
def stops():
    with pytest.MonkeyPatch.context() as patch:
        fail_after_commits(patch, {1, 3})
        yield


def write_feed_batch(feed_dir, *lines: dict) -> None:
    feed_rows = [
        {"ts_received": datetime(2024, 5, 4, 12)} | row for row in staging_rows(lines)
    ]
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(feed_rows, SCHEMAS["sales_feed"]), feed_dir / ".arriving"
    )
    (feed_dir / ".arriving").rename(
        feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet"
    )


def test_late_and_null_timestamp_lines_are_quarantined_once(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    event_times = {1: "2024-05-01 12:00:00", 2: "2024-05-01 11:59:59", 3: None}
    for _ in range(2):
        write_feed_batch(
            feed_dir,
            *(
                line(id_item=id_item, ts_order=ts)
                for id_item, ts in event_times.items()
            ),
        )
    job = HourlyStoreSales(spark, feed_dir, tmp_path, files_per_batch=1)
    assert_same(job.catch_up(), [("Centro - SP", datetime(2024, 5, 1, 12), 1, 1, 50)])
    assert_same(
        job.set_aside.read().select("id_item", "reason"), [(2, "late"), (3, "untimed")]
    )


def test_late_line_merges_two_visits_across_midnight(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    event_times = ["2024-05-01 23:20:00", "2024-05-01 23:40:00", "2024-05-02 00:40:00"]
    write_feed_batch(
        feed_dir, *(line(ts_order=ts) for ts in [*event_times, "2024-05-02 01:10:01"])
    )
    job = StreamingVisits(spark, feed_dir, tmp_path)
    assert_same(job.catch_up().select("lines"), [(2,), (1,), (1,)])
    write_feed_batch(feed_dir, line(id_item=9, ts_order="2024-05-02 00:10:00"))
    assert_same(
        job.catch_up().selectExpr("string(visit_start)", "string(visit_end)", "lines"),
        [
            (event_times[0], event_times[2], 4),
            ("2024-05-02 01:10:01", "2024-05-02 01:10:01", 1),
        ],
    )


def test_late_purchase_rewrites_only_positions_on_or_after_its_date(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    history = [
        line(cd_order=f"A{day}", ts_order=f"2024-05-{day}") for day in (10, 12, 20)
    ]
    job = StreamingOrderSequence(spark, feed_dir, tmp_path, staging(spark, history))
    write_feed_batch(feed_dir, line(id_item=9, cd_order="late", ts_order="2024-05-15"))
    assert_same(
        job.catch_up().select(
            "pos_pedido", "pedido", "pos_pedido_anterior", "dias_entre_compras"
        ),
        [(1, "A10", None, None), (2, "A12", 1, 2), (3, "late", 2, 3), (4, "A20", 3, 5)],
    )
    last_write = spark.read.parquet(f"{job.table.path}/{job.table.version().parts[-1]}")
    assert_same(last_write.select("pos_pedido"), [(3,), (4,)])


def test_deduplicates_without_streaming_state_or_python_udfs(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    for new_id in (2, 3):
        write_feed_batch(feed_dir, *[line(id_item=1)] * 100, line(id_item=new_id))
    job = FactAppend(spark, feed_dir, tmp_path, staging(spark, []), files_per_batch=1)
    query = job.start(interval=None)
    query.awaitTermination()
    assert_same(job.read().select("id_item"), [(1,), (2,), (3,)])
    assert [progress.stateOperators for progress in query.recentProgress] == [[], []]
    assert not re.search("Python|Arrow", query._jsq.explainInternal(False))


def test_running_job_picks_up_new_files(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    job = StreamingProductDimension(
        spark, feed_dir, tmp_path, staging(spark, [line(ds_category=None)])
    )
    query = job.start("100 milliseconds")
    try:
        assert_same(job.read(), [("K1", "Não Informada", "same")])
        write_feed_batch(
            feed_dir, line(ds_category="Bolsas"), line(cd_sku="K2", ds_category=None)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same(
        job.read(), [("K1", "Bolsas", "changed"), ("K2", "Não Informada", "new")]
    )


def test_drop_folder_files_are_loaded_exactly_once(spark, tmp_path):
    # Synthetic CSV extracts, two of which are malformed.
    batches = [
        {
            "a.csv": csv_text(HEADER, cells(), cells(ds_store="two\nlines")),
            "b.csv": 'cut,"off',
        },
        {
            "c d.csv": csv_text(HEADER, cells(vl_price=None), cells(vl_price=7)),
            "e.csv": "",
        },
        {
            "f.csv": csv_text(HEADER, cells(vl_cost="abc")),
            "g.csv": csv_text(HEADER, cells()),
        },
    ]
    parsed_files = {}
    for files in batches:
        job = DropFolderImport(
            spark, write_files(tmp_path / "in", files), f"{tmp_path}/stopping"
        )
        load_log, _ = retry_until_success(job.catch_up)
        parsed_files |= {
            name: brute_force.parse_csv(text) for name, text in files.items()
        }
        assert_same(load_log, brute_force.load_log(parsed_files))
    assert_same(job.staging.read(), brute_force.expected_staging_rows(parsed_files))
    assert_same(job.quarantine.read().select("file_name"), [("b.csv",), ("f.csv",)])


def test_drop_folder_files_are_logged_regardless_of_name(spark, tmp_path):
    readable = ["a.csv", "x [1].csv", "2025/a.csv"]
    hidden = ["_jan.csv", ".b.csv", "10:30.csv"]
    files = dict.fromkeys(readable + hidden, csv_text(HEADER, cells()))
    job = DropFolderImport(spark, write_files(tmp_path / "in", files), tmp_path)
    expected = [(name, True, 1, 50) for name in readable] + [
        (name, False, 0, 0) for name in hidden
    ]
    for _ in range(2):
        assert_same(job.catch_up(), expected)
    assert_same(job.quarantine.read().select("file_name"), zip(hidden))
