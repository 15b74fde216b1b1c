from pathlib import Path

import pyarrow.parquet as pq
import pytest

from isotherm.cli import COMMAND_GROUPS, main
from isotherm.jobs import JOBS
from isotherm.session import build_session
from tests.support import settings

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def stored_in(warehouse) -> list[str]:
    return ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_report_accepts_parameters_and_writes_output(awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "north_america_city_means",
            awkward_dir,
            "--countries",
            "India",
            "",
            "--output",
            output_path,
        ]
    )
    assert set(pq.read_table(output_path)["country"].to_pylist()) == {"India", ""}


def test_overwriting_table_requires_replace_flag(awkward_dir, stored_in):
    command = ["model_country", awkward_dir, *stored_in]
    main(command)
    with pytest.raises(SystemExit, match="already stored"):
        main(command)
    main([*command, "--replace"])


def test_loaded_csv_can_be_queried(stored_in, warehouse, tmp_path, capsys):
    csv_path = tmp_path / "stations.csv"
    csv_path.write_text("Station Name,Height\nAsh,120\nElm,3\n")
    main(["load_csv", str(csv_path), "stations", *stored_in])
    query = f"SELECT sum(height) FROM {warehouse.prefix}staging.stations"
    main(["query_warehouse", query, *stored_in])
    assert "|123 " in capsys.readouterr().out


def test_stream_processes_available_data_and_stops(awkward_dir, stored_in, warehouse):
    main(
        [
            "stream_indicator_topics",
            awkward_dir,
            "--max-files-per-batch",
            "1",
            *stored_in,
        ]
    )
    assert warehouse.table("revisions.urban").count() > 0


def test_readme_lists_every_command():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    commands = [name for group in COMMAND_GROUPS.values() for name in group]
    assert [name for name in commands if f"`{name}`" not in readme] == []


def test_explicit_spark_config_overrides_defaults(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "7m"}):
        assert build_session().conf.get("spark.sql.files.maxPartitionBytes") == "7m"
