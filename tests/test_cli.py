"""End-to-end CLI tests, from loading synthetic extracts to querying the results."""

import json
import uuid

import pytest

from tests.builders import HEADER, cells, csv_text, write_files
from tests.compare import assert_same
from tillstar.cli import main
from tillstar.registry import get_all_queries


def test_load_build_and_query(spark, tmp_path, capsys):
    csv_content = csv_text(
        HEADER, cells(ts_order="01/05/2023"), cells(ds_store="CENTRO")
    )
    extracts_dir = write_files(
        tmp_path / "in", {"a.csv": csv_content, "b.csv": "too,narrow"}
    )
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "saved")
    main(
        [
            "load",
            data_dir,
            extracts_dir,
            "--format",
            "csv",
            "--time-format",
            "dd/MM/yyyy",
        ]
    )
    assert "2 rows loaded, 1 rejected" in capsys.readouterr().out

    main(["run", data_dir, "lifecycle_segment_summary"])
    assert "Recorrente" in capsys.readouterr().out

    main(
        ["build", data_dir, "--anchor-year", "2023", "--horizons", "400", "--fold-keys"]
    )
    columns = "qualificacao, retido_400_dias, ident_loja_ultima_compra"
    main(
        [
            "sql",
            data_dir,
            f"SELECT {columns} FROM customer_profile",
            "--save",
            output_dir,
        ]
    )
    assert_same(spark.read.parquet(output_dir), [("Novo", "S", "Centro - SP")])


def test_views_reflect_subsequent_loads(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    for count in (1, 2):
        files = {"a.csv": csv_text(HEADER, *[cells()] * count)}
        main(
            [
                "load",
                data_dir,
                write_files(tmp_path / f"in {count}", files),
                "--format",
                "csv",
            ]
        )
        if count == 1:
            main(["views", data_dir, "shop"])
        assert spark.table("shop.fact_sales").count() == count


def test_user_errors_exit_with_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="no query is named"):
        main(["run", str(tmp_path), "unheard_of"])
    with pytest.raises(SystemExit, match="sales_raw"):
        main(["build", str(tmp_path)])
    with pytest.raises(SystemExit, match="no star schema"):
        main(["sql", str(tmp_path), "SELECT 1"])


def test_list_prints_all_queries(capsys):
    main(["list"])
    names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[0] == " "
    ]
    assert names == list(get_all_queries())
