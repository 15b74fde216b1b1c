from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import length, unhex

from isotherm.llm import reports, reports_sql
from isotherm.llm.exact_dedup import (
    Deduplicator,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import (
    CLASHING_NAMES,
    run_corpus_sql,
    documents,
    make_edge_case_rows,
    read_rows,
    make_documents_table,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows, stop_at_write

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


def length_as_digest(text):
    return unhex(F.hex(length(text)))


def test_report_matches_reference_sql(spark, sample_dir, tmp_path):
    texts = [
        None,
        "",
        " ",
        "\t\n",
        "a b",
        "a \r\v\f b",
        "a\nb",
        " a b",
        "a b ",
        "A b",
        "a b",
        "a\x1cb",
    ]
    corpus_dir = write_corpus(
        tmp_path,
        read_rows(sample_dir) + [(-n, text) for n, text in enumerate(texts, 1)],
    )
    assert_same_rows(
        reports.exact_dedup(spark, corpus_dir),
        run_corpus_sql(corpus_dir, reports_sql.EXACT_DEDUP),
    )


def test_state_persists_across_restarts_and_stores_no_text(spark, inbox, tmp_path):
    deduplicator = Deduplicator(spark, str(inbox), str(tmp_path / "state"))
    pq.write_table(
        make_documents_table([(5, "a b"), (6, "c")]), inbox / "first.parquet"
    )
    deduplicator.catch_up()
    pq.write_table(
        make_documents_table([(2, "a  b"), (7, "c"), (8, "d")]),
        inbox / "second.parquet",
    )
    with stop_at_write("ledger"):
        deduplicator.catch_up()
    deduplicator.catch_up()
    expected = [
        (2, 2, 2, True),
        (5, 2, 2, False),
        (6, 6, 2, True),
        (7, 6, 2, False),
        (8, 8, 1, True),
    ]
    assert_same_rows(deduplicator.verdicts().select(*RESULT_COLUMNS), expected)

    checkpoint_dir = tmp_path / "state/progress/hits"
    assert "RocksDBStateStoreProvider" in (checkpoint_dir / "offsets/0").read_text()
    state_df = (
        spark.read.format("statestore")
        .load(str(checkpoint_dir))
        .select("value.min.document.*")
    )
    assert_same_rows(state_df.select("doc_id", "locator.row"), [(5, 0), (6, 1), (8, 2)])


def test_resolves_hash_collisions_by_comparing_bytes(spark, inbox, tmp_path):
    pq.write_table(
        make_documents_table(list(enumerate(["ab", "cd", "ab", "cd", "ef"]))),
        inbox / "all.parquet",
    )
    deduplicator = Deduplicator(
        spark, str(inbox), str(tmp_path / "state"), digest=length_as_digest
    )
    deduplicator.catch_up()
    expected = [
        (0, 0, 2, True),
        (1, 1, 2, True),
        (2, 0, 2, False),
        (3, 1, 2, False),
        (4, 4, 1, True),
    ]
    assert_same_rows(deduplicator.verdicts().select(*RESULT_COLUMNS), expected)

    pq.write_table(make_documents_table([]), inbox / "all.parquet")
    pq.write_table(make_documents_table([(9, "ab")]), inbox / "later.parquet")
    with pytest.raises(StreamingQueryException, match="changed or removed"):
        deduplicator.catch_up()


def test_keeps_one_row_per_duplicate_group_for_edge_cases(spark):
    rows = make_edge_case_rows()
    expected = [
        (*row, *CLASHING_NAMES) for i, row in enumerate(rows) if i not in (1, 3, 4, 6)
    ]
    assert_same_rows(
        drop_exact_duplicates(documents(spark, rows, clashing=True)), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            find_exact_duplicates(documents(spark, [])).select(*RESULT_COLUMNS)
        )
        == []
    )
