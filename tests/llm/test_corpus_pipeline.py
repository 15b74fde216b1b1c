import corpus_pipeline
from isotherm.llm.corpus import read_documents
from isotherm.sources.scratch import materialize
from tests.llm.support import (
    CLASHING_NAMES,
    documents,
    make_edge_case_rows,
    generate_random_text,
    read_rows,
    write_corpus,
)
from tests.llm.test_bpe import encode_with_reference, load_reference_tokenizer
from tests.support import assert_same_rows, collect_rows


def test_each_stage_handles_edge_case_rows_and_column_name_collisions(spark, data_root):
    corpus_dir = str(data_root / "sf0.01")
    labels = dict(read_rows(corpus_dir, "labels", ["doc_id", "toxic"]))
    # The text is synthetic; the insult is added to trigger the toxicity filter.
    clean_text = " ".join(f"the {number}" for number in range(4000))
    variants = [
        clean_text,
        f"{clean_text} you idiot",
        clean_text.replace(" ", "  "),
        f"{clean_text} again",
    ]
    injected_rows = list(enumerate(variants, 9000))
    edge_case_rows = [
        (doc_id and doc_id % 1000 + 8000, *rest)
        for doc_id, *rest in make_edge_case_rows()
    ]
    docs_df = documents(spark, edge_case_rows + injected_rows, clashing=True)
    docs_df = materialize(
        read_documents(spark, corpus_dir).unionByName(docs_df, allowMissingColumns=True)
    )
    columns, ids_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.columns == columns and set(CLASHING_NAMES) < set(columns)
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_rows(docs_df.select("doc_id"))
        ]

    remaining_injected_ids = [
        sorted(dict(injected_rows).keys() & ids) for ids in ids_by_stage.values()
    ]
    assert remaining_injected_ids[:3] == [[9000, 9002, 9003], [9000, 9003], [9000]]
    assert (
        sum(
            (doc_id in ids_by_stage["toxicity"]) == bool(toxic)
            for doc_id, toxic in labels.items()
        )
        < 8
    )
    assert [ids_by_stage[name].count(8005) for name in ("toxicity", "exact_dedup")] == [
        3,
        2,
    ]
    assert set(ids_by_stage["mixing"]) < set(ids_by_stage["simhash_near_dedup"])
    assert (
        0.5
        < len(ids_by_stage["mixing"]) / len(ids_by_stage["simhash_near_dedup"])
        < 0.8
    )

    mixed_rows = collect_rows(docs_df.select("doc_id", "text"))
    ids = encode_with_reference(
        load_reference_tokenizer(), [text for _, text in mixed_rows]
    )
    expected = [
        (row[0], token_ids, len(token_ids))
        for row, token_ids in zip(mixed_rows, ids, strict=True)
    ]
    assert_same_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir), expected
    )


def test_mixing_keeps_all_rows_of_single_domain_corpus(spark, tmp_path):
    rows = [(n, generate_random_text(n, 50), "en") for n in range(100)]
    corpus_dir = write_corpus(tmp_path, rows, [(n, 1, 0) for n in range(100)])
    assert (
        corpus_pipeline.mix_domains(
            spark, read_documents(spark, corpus_dir), corpus_dir
        ).count()
        == 100
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert result_df.columns == ["doc_id", "token_ids", "n_tokens"]
    assert collect_rows(result_df) == []
