from pathlib import Path

import pyarrow.parquet as pq

from isotherm import llm
from isotherm.llm.__main__ import REPORTS, main
from tests.llm.support import write_corpus


def test_writes_report_as_parquet(spark, tmp_path):
    main(
        [
            "substring_dedup",
            write_corpus(tmp_path, [(1, "a b")]),
            str(tmp_path / "report"),
        ]
    )
    assert pq.read_table(tmp_path / "report")["n_words"].to_pylist() == [2]


def test_readme_lists_every_report():
    readme = Path(llm.__file__).with_name("README.md").read_text()
    assert [name for name in REPORTS if f"`{name}`" not in readme] == []
