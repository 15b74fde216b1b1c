"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "_metadata locator digest lane rank keeper fingerprint count key tokens score draw rate member"
    " copy ticket block first recipient size kept n_words toxic domain"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_text(seed: int, num_words: int, alphabet: str = "aeiklmnu") -> str:
    """Generate random words of two to seven letters, with little overlap between seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def generate_markov_text(
    seed: int, num_words: int, prefix: str = "w", states: int = 40
) -> str:
    """Generate Markov chain text that a model can learn: each word has only three successors."""
    rng = random.Random(seed)
    state = seed % states
    words = []
    for _ in range(num_words):
        state = (7 * state + rng.choice([1, 1, 2, 3])) % states
        words.append(f"{prefix}{state}")
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, duplicate rows and IDs."""
    return [
        (1, None, "en"),
        (2, "", None),
        (3, " \t\r\n\v\f", "en"),
        (None, generate_random_text(1, 80), "en"),
        (None, None, None),
        (5, generate_random_text(2, 80), "de"),
        (5, generate_random_text(2, 80), "de"),
        (5, generate_random_text(3, 80), "de"),
        (-6, "Größe naïve 中文 \U0001f600\x00\x1c\x85 End", "xx"),
        (7, generate_random_text(4, 250_000), "en"),
        (8, "x" * 100_000, "en"),
        (2**63 - 1, generate_random_text(1, 80), "en"),
    ]


def make_documents_table(rows) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text)`` or ``(doc_id, text, lang)`` rows."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=False)) for row in rows], SCHEMA
    )


def documents(spark, rows, clashing: bool = False):
    table = make_documents_table(rows)
    for name in CLASHING_NAMES if clashing else ():
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(3, "doc_id")


def write_corpus(folder: Path, rows, labels=()) -> str:
    """Write a corpus from ``(doc_id, text, lang)`` rows and ``(doc_id, quality, toxic)`` labels."""
    table = make_documents_table(rows)
    table = table.append_column("source", pa.array(["web"] * len(rows), pa.string()))
    table = table.append_column(
        "n_chars", pa.array([len(row[1] or "") for row in rows], pa.int64())
    )
    pq.write_table(table, folder / "documents.parquet")
    label_schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    label_records = [
        dict(zip(label_schema.names, label, strict=True)) for label in labels
    ]
    pq.write_table(
        pa.Table.from_pylist(label_records, label_schema), folder / "labels.parquet"
    )
    return str(folder)


def read_rows(
    data_dir, table: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    values = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*values.values(), strict=True))


def binary(texts) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


def run_corpus_sql(data_dir, query: str) -> pa.Table:
    """Run a DuckDB query against the ``documents`` table in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.sql(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        return conn.sql(query).to_arrow_table()
