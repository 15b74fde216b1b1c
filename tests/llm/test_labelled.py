from isotherm.llm.labelled import sample_per_label, join_texts
from tests.llm.support import documents
from tests.support import assert_same_rows


def test_duplicate_ids_and_labels_do_not_inflate_or_skew_sample(spark):
    labels = [(1, "a")] * 50 + [(2, "a"), (3, "b"), (4, None), (None, "b"), (404, "b")]
    labels = spark.createDataFrame(labels, "doc_id bigint, kind string").coalesce(1)
    rows = [(1, f"text {n:03}") for n in range(200)] + [
        (1, None),
        (2, None),
        (3, "c"),
        (4, "d"),
    ]
    sample_df = join_texts(
        sample_per_label(labels, "kind", 2), documents(spark, rows, clashing=True)
    )
    assert_same_rows(sample_df, [(1, "a", "text 199"), (2, "a", None), (3, "b", "c")])
