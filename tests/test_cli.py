import pyarrow.parquet as pq
import pytest

from rackledger.catalog import jobs
from rackledger.cli import main
from tests.landing_builder import NAS_HEADER, build_workbook


def test_landed_files_load_into_queryable_table(spark, tmp_path, target, capsys):
    source = str(tmp_path / "landing")
    (tmp_path / "shares.csv").write_text(
        NAS_HEADER + "/größe,512,G,128,G,,h1 h2,c1", encoding="utf-8-sig"
    )
    (tmp_path / "master.xlsx").write_bytes(
        build_workbook([["Frame Name", "Path", "APP-ID"], ["f1", "/größe", "APP-7"]])
    )
    assert main(["land", source, "nas", str(tmp_path / "*.csv")]) == 0
    assert (
        main(["full_refresh", source, "--target", target, "--loaders", "nas_report"])
        == 1
    )
    assert main(["land", source, "nas_master", str(tmp_path / "master.xlsx")]) == 0
    assert main(["land", source, "nas_master", str(tmp_path / "master.xlsx")]) == 1
    assert main(["land", source, "nas", str(tmp_path / "*.csv")]) == 0
    assert (
        main(["full_refresh", source, "--target", target, "--loaders", "nas_report"])
        == 0
    )
    statement = "SELECT concat_ws(' ', *) FROM nas_report WHERE client = :client"
    assert main(["sql", target, statement, "--parameters", '{"client": "h2"}']) == 0
    assert capsys.readouterr().out.count("/größe 0.5 0.12 h2 c1 f1 APP-7") == 1


def test_job_parameters_are_exposed_as_cli_options(spark, landing, tmp_path):
    landing.export(
        "clients", "Client;Last Seen\nh1;2030-01-01 00:00:00\nh2;2030-01-01 23:30:00"
    )
    options = [
        "--as-of",
        "2030-01-02",
        "--max-age-hours",
        "1",
        "--output",
        str(tmp_path / "result"),
    ]
    assert main(["stale_backup_clients", landing.write(), *options]) == 0
    assert pq.read_table(tmp_path / "result")["machine_key"].to_pylist() == ["h1"]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(jobs()) <= set(capsys.readouterr().out.split())
