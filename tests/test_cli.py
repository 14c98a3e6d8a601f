import pyarrow.parquet as pq
import pytest

from tillhouse import cli
from tillhouse.catalog import all_jobs

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_all_jobs_with_descriptions(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=2) for line in capsys.readouterr().out.splitlines()]
    assert [name for _, name, _ in lines] == list(all_jobs())


def test_generated_warehouse_supports_sql_queries(tmp_path, capsys):
    cli.main(["refresh", "--generate", "0.05", "--target", str(tmp_path)])
    assert "semantic.mv_top_products" in capsys.readouterr().out
    cli.main(["stage", "3", "--target", str(tmp_path), "--time-limit", "30"])
    assert "semantic.mv_top_products" in capsys.readouterr().out

    query = """SELECT 'orders', COUNT(*) FROM raw.orders
                UNION SELECT 'days', COUNT(*) FROM silver.dim_date"""
    cli.main(["sql", query, "--target", str(tmp_path)])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|orders|1500|" in stdout and "|days|730|" in stdout


def test_run_applies_as_of_time_and_writes_output(awkward_extract, tmp_path):
    output_path = str(tmp_path / "result")
    options = [
        "--source",
        awkward_extract,
        "--as-of",
        "2000-01-01",
        "--output",
        output_path,
    ]
    cli.main(["run", "clean_orders", *options])
    assert {
        timestamp.year
        for timestamp in pq.read_table(output_path)["order_date"].to_pylist()
    } == {1970}


def test_run_rejects_target_when_job_writes_no_tables(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["run", "clean_orders", "--source", "anywhere", "--target", "elsewhere"]
        )
    assert "stores no table" in capsys.readouterr().err


def test_stage_fails_when_upstream_tables_are_missing(warehouse):
    with pytest.raises(SystemExit, match="stage 2 needs the tables raw.orders"):
        cli.main(["stage", "2", "--target", warehouse.root])


def test_lock_conflict_exits_with_one_line_error(warehouse):
    with warehouse.locked(), pytest.raises(SystemExit, match="not ended"):
        cli.main(["refresh", "--generate", "1", "--target", warehouse.root])
