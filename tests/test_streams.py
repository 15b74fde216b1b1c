"""Test streaming jobs with out-of-order input split across files and mid-batch failures."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from isotherm.jobs import JOBS
from isotherm.sources.live_tables import RECORD_ALERTS
from isotherm.sources.warehouse import TableExistsError
from isotherm.streaming.runner import Pace
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_timestamp,
    month,
    reading,
    get_reference_sql,
    stop_at_write,
    unreadable,
)

# Maps each streaming job to its source and one of its sink tables.
STREAMS = {
    "stream_load_city_csv": ("city_csv_lines", "rejected/city_stream"),
    "stream_indicator_topics": ("indicator_revisions", "revisions/life"),
    "stream_curate_city": ("city_feed", "live/city_readings"),
    "stream_country_month_stats": ("city_feed", "live/country_month_stats"),
    "stream_record_alerts": ("city_feed", "live/record_alerts"),
    "stream_feed_lateness": ("city_feed", "live/feed_volume"),
}


def simulate_file_arrivals(
    data_dir: str, source: str, input_dir: Path, file_count: int
):
    """Add one file to the input directory per iteration. Later files get much older mtimes."""
    table = pq.read_table(f"{data_dir}/{source}.parquet")
    shuffled_indices = random.Random(1).sample(range(len(table)), len(table))
    (input_dir / f"{source}.parquet").mkdir(parents=True)
    (input_dir / "city_temps.parquet").symlink_to(f"{data_dir}/city_temps.parquet")
    for file_index in range(file_count):
        staging_file = input_dir / "draft"
        pq.write_table(
            table.take(shuffled_indices[file_index::file_count]), staging_file
        )
        os.utime(staging_file, (1e9 - file_index * 1e7,) * 2)
        yield staging_file.rename(
            input_dir / f"{source}.parquet" / f"{file_index}.parquet"
        )


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_independent_of_order_batching_and_restarts(
    spark, awkward_dir, warehouse, tmp_path, name
):
    source, sink = STREAMS[name]
    arrivals = simulate_file_arrivals(awkward_dir, source, tmp_path / "inbox", 4)

    def run_stream():
        return JOBS[name](
            spark, str(tmp_path / "inbox"), warehouse, Pace(max_files_per_batch=1)
        )

    next(arrivals)
    run_stream()
    next(arrivals)
    for fail_after_write in (False, True):
        with stop_at_write(sink, after=fail_after_write):
            run_stream()
    list(arrivals)
    assert_matches_sql(run_stream(), awkward_dir, get_reference_sql(name))
    if name == "stream_record_alerts":
        parts = warehouse.keyed(RECORD_ALERTS).parts()
        stored_df = spark.read.parquet(
            *[part.path for part in parts], recursiveFileLookup=True
        )
        assert_matches_sql(stored_df, awkward_dir, get_reference_sql(name))
    if name == "stream_load_city_csv":
        loaded_df, rejected_df = (
            warehouse.table(f"{layer}.city_stream") for layer in ("staging", "rejected")
        )
        assert_matches_sql(loaded_df, awkward_dir, get_reference_sql("load_city_csv"))
        assert_matches_sql(
            rejected_df.drop("raw_line"),
            awkward_dir,
            get_reference_sql("validate_city_csv"),
        )


@pytest.mark.parametrize(
    "name", ["stream_curate_city", "stream_country_month_stats", "stream_record_alerts"]
)
def test_small_batch_reads_and_writes_only_affected_partitions(
    spark, warehouse, tmp_path, name
):
    input_dir = tmp_path / "inbox"
    old_month = month(1950, 1)
    new_month = month(2014, 6)
    (input_dir / "city_feed.parquet").mkdir(parents=True)
    historical_rows = [reading(month(1900, n), 0.0) for n in (1, 6)]
    pq.write_table(
        make_arrow_table("city_temps", historical_rows),
        input_dir / "city_temps.parquet",
    )

    def ingest_batch(event_ids: range, months: list):
        rows = [
            (n, make_timestamp(n), *reading(months[n % len(months)], float(n)))
            for n in event_ids
        ]
        pq.write_table(
            make_arrow_table("city_feed", rows),
            input_dir / f"city_feed.parquet/{event_ids[0]}.parquet",
        )
        return JOBS[name](spark, str(input_dir), warehouse)

    ingest_batch(range(1, 9), [old_month, new_month])
    with unreadable(warehouse, "live/*/*/period=1*"):
        result_df = ingest_batch(range(10, 20), [new_month])
    assert_matches_sql(result_df, input_dir, get_reference_sql(name))
    written_partitions = (tmp_path / "warehouse").glob(
        "live/*/changes-000000001-*/period=*"
    )
    assert {partition.name for partition in written_partitions} == {"period=2014"}


def test_stream_without_checkpoint_rejects_existing_tables(
    spark, awkward_dir, warehouse
):
    warehouse.append("revisions.urban", spark.range(1), 0)
    with pytest.raises(TableExistsError, match="progress"):
        JOBS["stream_indicator_topics"](spark, awkward_dir, warehouse)


def test_stream_with_trigger_interval_runs_until_stopped(
    spark, awkward_dir, warehouse, tmp_path
):
    name = "stream_curate_city"
    input_dir = tmp_path / "inbox"
    arrivals = simulate_file_arrivals(awkward_dir, "city_feed", input_dir, 2)
    next(arrivals)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            JOBS[name], spark, str(input_dir), warehouse, Pace("200 milliseconds")
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            next(arrivals)
            while (
                query.isActive
                and sum(p.numInputRows > 0 for p in query.recentProgress) < 2
            ):
                query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), awkward_dir, get_reference_sql(name))
