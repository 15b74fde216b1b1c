import gzip
import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException

from isotherm.jobs import JOBS
from isotherm.metrics import TOPIC_CODES
from isotherm.plans import curation, dashboards, ingest, modeling, quality, revisions
from isotherm.plans.adhoc import query_warehouse
from isotherm.plans.builds import build_indicators, build_temperatures
from isotherm.schemas import STAGING_SOURCES, WIDE_INDICATORS_SCHEMA
from isotherm.sources.csv_files import write_csv, write_schema_file
from isotherm.sources.raw import read_raw
from isotherm.sources.warehouse import TableExistsError, Warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    make_indicator_row,
    month,
    reading,
    collect_rows,
    run_sql,
    get_reference_sql,
    stop_at_write,
    write_tables,
)


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory):
    """Run both builds from CSV, retrying each after an injected failure.

    Return the warehouse and the temperature build's summary.
    """
    data_dir = tmp_path_factory.mktemp("built")
    for source in STAGING_SOURCES.values():
        write_csv(read_raw(spark, awkward_dir, source), f"{data_dir}/{source}.csv")
    write_schema_file(spark, WIDE_INDICATORS_SCHEMA, f"{data_dir}/fields.json")
    warehouse = Warehouse(spark, f"{data_dir}/warehouse", "built_")

    def run_indicator_build():
        source = f"{data_dir}/indicators.csv"
        schema_file = f"{data_dir}/fields.json"
        build_indicators(source, warehouse, schema_file=schema_file, multiline=True)

    with stop_at_write("modeled/state"):
        build_temperatures(str(data_dir), warehouse, multiline=True)
    with stop_at_write("modeled/life"):
        run_indicator_build()
    assert not [name for name in warehouse.table_names() if name.startswith("curated.")]
    run_indicator_build()
    return (
        warehouse,
        build_temperatures(str(data_dir), warehouse, multiline=True).collect(),
    )


@pytest.mark.parametrize(
    "job", [name for name in JOBS if name.startswith(("model_", "curate_"))]
)
def test_build_output_matches_individual_jobs(built, awkward_dir, job):
    table_name = job.replace("model_", "modeled.").replace("curate_", "curated.")
    assert_matches_sql(built[0].table(table_name), awkward_dir, get_reference_sql(job))


def test_build_reports_violations_without_failing(built):
    warehouse, summary = built
    counts = {f"{row['layer']}.{row['table_name']}": row for row in summary}
    assert len(counts) == 12
    assert all(
        row["row_count"] == warehouse.table(name).count()
        for name, row in counts.items()
    )
    modeled = counts["modeled.city"]
    curated = counts["curated.city"]
    assert modeled["row_count"] > modeled["key_count"] > curated["key_count"]
    assert curated["row_count"] == curated["key_count"]
    assert modeled["orphan_count"] > curated["orphan_count"] > 0


@pytest.mark.parametrize(
    "job",
    [
        "audit_temperature_references",
        "audit_indicator_keys",
        "coldest_city_months",
        "hottest_cities",
        "least_uncertain_cities",
        "major_city_means",
        "death_rate_vs_temp",
    ],
)
def test_reports_on_warehouse_layers_match_reference_sql(
    spark, built, awkward_dir, job
):
    assert_matches_sql(
        JOBS[job](spark, built[0].root), awkward_dir, get_reference_sql(job)
    )


def test_temperature_build_counts_rows_keys_orphans_and_flags(spark, warehouse):
    before_cutoff = month(1750)
    after_cutoff = month(2000)
    city_rows = [
        reading(after_cutoff, 1.0),
        reading(after_cutoff, 1.0),
        reading(after_cutoff, 2.0, country="Borland"),
    ]
    staged = {
        "city": [
            *city_rows,
            reading(before_cutoff, 3.0),
            reading(None, None),
            reading(month(2001), 4.0),
        ],
        "major_city": [reading(after_cutoff, None)],
        "country": [(after_cutoff, 1.0, 0.1, "Arden")],
        "state": [],
        "globe": [(after_cutoff, 8.0, 0.1, *[None] * 6), (before_cutoff, *[None] * 8)],
    }
    warehouse.replace_all(
        {f"staging.{t}": make_df(spark, f"{t}_temps", staged[t]) for t in staged}
    )
    summary_df = build_temperatures("unused", warehouse, from_layer="modeled")
    assert_same_rows(
        summary_df.filter("table_name IN ('city', 'globe') OR layer = 'staging'"),
        [
            ("staging", "city", 6, 4, 3, None),
            ("staging", "major_city", 1, 1, 0, None),
            ("staging", "country", 1, 1, 0, None),
            ("staging", "state", 0, 0, 0, None),
            ("staging", "globe", 2, 2, 1, None),
            ("modeled", "city", 4, 3, 2, 2),
            ("modeled", "globe", 1, 1, 0, None),
            ("curated", "city", 2, 2, 1, 1),
        ],
    )
    audit_df = warehouse.table("audit.modeled_temperatures").filter(
        "table_name = 'city'"
    )
    assert collect_rows(audit_df.select("repeated_keys", "countryless_count")) == [
        (1, 1)
    ]


def test_indicator_build_returns_each_observation_under_all_its_topics(
    spark, warehouse, tmp_path
):
    survival_code = "SP.DYN.TO65.MA.ZS"
    rows = [
        make_indicator_row("Arden", survival_code, {1960: 0.0}),
        make_indicator_row("Arden", "other", {1960: 1.0}),
    ]
    write_csv(make_df(spark, "indicators", rows), f"{tmp_path}/indicators.csv")
    observation = (month(1960), "Arden", "XXX", "label", survival_code, 0.0)
    observations_df = build_indicators(f"{tmp_path}/indicators.csv", warehouse)
    assert_same_rows(
        observations_df, [("health", *observation), ("life", *observation)]
    )


def test_indicator_build_writes_audit_tables(built, awkward_dir):
    modeled_df, curated_df = (
        built[0].table(f"audit.{layer}_indicators") for layer in ("modeled", "curated")
    )
    assert_matches_sql(
        modeled_df.union(curated_df),
        awkward_dir,
        get_reference_sql("audit_indicator_keys"),
    )


def test_build_can_reuse_completed_layers(spark, warehouse, awkward_dir):
    warehouse.store("staging.indicators", read_raw(spark, awkward_dir, "indicators"))
    build_indicators(
        "gone.csv", warehouse, schema_file="gone.json", from_layer="modeled"
    )
    assert_matches_sql(
        warehouse.table("curated.urban"), awkward_dir, get_reference_sql("curate_urban")
    )


def test_build_with_missing_source_writes_no_tables(warehouse, tmp_path):
    with pytest.raises(AnalysisException, match="city_temps.csv"):
        build_temperatures(str(tmp_path), warehouse)
    assert warehouse.table_names() == []


def test_modeling_requires_replace_to_overwrite_table(spark, awkward_dir, warehouse):
    first_run_df = modeling.model_state(spark, awkward_dir, warehouse)
    with pytest.raises(TableExistsError):
        modeling.model_state(spark, awkward_dir, warehouse)
    assert_same_rows(
        modeling.model_state(spark, awkward_dir, warehouse, replace=True), first_run_df
    )


def test_invalid_measure_prevents_globe_table_write(spark, warehouse, tmp_path):
    data_dir = write_tables(
        tmp_path / "raw", globe_temps=[(month(1900), 8.0, 0.1, *["n/a"] * 6)]
    )
    with pytest.raises(PySparkException, match="not a decimal"):
        modeling.model_globe(spark, data_dir, warehouse)
    assert not warehouse.exists("modeled.globe")


def snapshots(warehouse, table_name) -> list[dict[str, list[dict]]]:
    """Return each run's snapshot records, keyed by stage."""

    def read_records(stage_dir):
        contents = [
            gzip.decompress(file.read_bytes()) for file in stage_dir.glob("*.json.gz")
        ]
        return [
            json.loads(line) for content in contents for line in content.splitlines()
        ]

    run_dirs = Path(
        warehouse.root.removeprefix("file:"), "snapshots", table_name
    ).iterdir()
    return [
        {stage_dir.name: read_records(stage_dir) for stage_dir in run_dir.iterdir()}
        for run_dir in sorted(run_dirs)
    ]


def test_curation_reads_stored_table_and_snapshots_each_stage(
    spark, warehouse, empty_dir, tmp_path
):
    rows = [
        reading(month(1750), 1.0),
        reading(month(2000), 3.0),
        reading(month(2000), 2.0),
    ]
    modeling.model_city(
        spark, write_tables(tmp_path / "raw", city_temps=rows), warehouse
    )
    for _ in range(2):
        assert collect_rows(curation.curate_city(spark, empty_dir, warehouse)) == [
            (*rows[2], None)
        ]
    _, run = snapshots(warehouse, "curated.city")
    stage_counts = {stage: len(records) for stage, records in run.items()}
    assert stage_counts == {"input": 3, "filtered": 2, "grouped": 2, "output": 1}
    grouped = [
        (record["average_temperature"], record["record_count"])
        for record in run["grouped"]
    ]
    assert sorted(grouped) == [(2.0, 2), (3.0, 2)]
    assert run["output"][0]["major_city"] is None


def test_grouped_snapshot_is_independent_of_input_partitioning(spark, warehouse):
    rows = [reading(month(2000), float(n)) for n in range(12_000)] + [
        reading(month(2001), 0.0, None)
    ]
    modeled_df = make_df(spark, "city_temps", rows).selectExpr("*", "1L AS major_city")
    for num_partitions in (4, 7):
        warehouse.store(
            "modeled.city", modeled_df.repartition(num_partitions), replace=True
        )
        curation.store_curated(warehouse, "city", snapshots=True)
    for run in snapshots(warehouse, "curated.city"):
        grouped = [
            (record["average_temperature"], record["record_count"])
            for record in run["grouped"]
        ]
        assert sorted(grouped) == [(0.0, 1)] + [
            (float(n), 12_000) for n in range(12_000)
        ]


def test_trial_curation_does_not_modify_warehouse_layers(spark, warehouse, awkward_dir):
    modeling.model_state(spark, awkward_dir, warehouse)
    trial_rows = collect_rows(curation.trial_curation("state", warehouse))
    assert 0 < len(trial_rows) <= 20
    assert set(trial_rows) < set(
        collect_rows(run_sql(awkward_dir, get_reference_sql("curate_state")))
    )
    assert warehouse.table_names() == ["modeled.state"]


def test_topic_year_list_lengths_sum_to_output_row_count(spark, warehouse, awkward_dir):
    row_count = curation.curate_urban(spark, awkward_dir, warehouse).count()
    (run,) = snapshots(warehouse, "curated.urban")
    assert {record["metric_code"] for record in run["input"]} == set(
        TOPIC_CODES["urban"]
    )
    assert len(run["year_lists"]) == len(run["input"])
    assert (
        sum(len(row["records"]) for row in run["year_lists"])
        == len(run["output"])
        == row_count
    )


def test_publish_views_is_idempotent_and_views_reflect_rebuilds(
    spark, warehouse, awkward_dir, empty_dir
):
    first_run_rows = collect_rows(
        dashboards.publish_views(spark, awkward_dir, warehouse)
    )
    assert_same_rows(
        dashboards.publish_views(spark, awkward_dir, warehouse), first_run_rows
    )
    namespace = warehouse.catalog_name("dashboards")
    assert (
        spark.sql(f"SHOW VIEWS IN {namespace}").filter("NOT isTemporary").count() == 6
    )
    view_name = f"{namespace}.{dashboards.GLOBE_EXTREMES.name}"
    assert spark.table(view_name).count() > 0
    modeling.model_globe(spark, empty_dir, warehouse, replace=True)
    assert spark.table(view_name).count() == 0


@pytest.mark.parametrize(
    "job",
    [
        "load_city_csv",
        "drop_orphan_readings",
        "country_year_panel",
        "upsert_city_readings",
        "upsert_indicator_revisions",
        "indicator_value_history",
    ],
)
def test_job_is_idempotent(spark, awkward_dir, warehouse, job):
    JOBS[job](spark, awkward_dir, warehouse)
    assert_matches_sql(
        JOBS[job](spark, awkward_dir, warehouse), awkward_dir, get_reference_sql(job)
    )


def test_every_csv_data_line_is_loaded_or_rejected(spark, awkward_dir, warehouse):
    loaded_df = ingest.load_city_csv(spark, awkward_dir, warehouse).select("line_id")
    all_lines_df = loaded_df.union(
        warehouse.table("rejected.city_files").select("line_id")
    )
    assert_matches_sql(
        all_lines_df,
        awkward_dir,
        "SELECT line_id FROM city_csv_lines WHERE line_no > 1",
    )


def test_dropped_orphans_are_counted(spark, awkward_dir, warehouse):
    quality.drop_orphan_readings(spark, awkward_dir, warehouse)
    counts_query = f"FROM ({get_reference_sql('orphan_readings')}) SELECT table_name, count(*) GROUP BY ALL"
    assert_same_rows(
        warehouse.table("audit.orphans"), run_sql(awkward_dir, counts_query)
    )


def test_rejected_deliveries_are_deduplicated_across_runs(
    spark, awkward_dir, warehouse
):
    for _ in range(2):
        revisions.upsert_city_readings(spark, awkward_dir, warehouse)
    rejected_df = query_warehouse(
        f"SELECT * FROM {warehouse.prefix}rejected_deliveries", warehouse
    )
    reject_condition = "city IS NULL OR dt IS NULL OR dt <= DATE '1755-09-01'"
    assert_matches_sql(
        rejected_df,
        awkward_dir,
        f"SELECT DISTINCT * FROM city_feed WHERE {reject_condition}",
    )
