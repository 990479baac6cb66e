import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fxmill.llm.frames import store
from tests.llm.corpus import (
    as_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (i, generate_text(rng, 200, language), language, "ab"[i % 2])
        for i, language in enumerate(["en", "de", "es"] * 10)
    ]
    rows += [
        (50, "123 456", "en", "a"),
        (51, rows[1][1], "de", "b"),
        (52, rows[2][1] + " más", "es", "a"),
    ]
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    id_counts = [Counter(row[0] for row in rows)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, store(
            stage(spark, docs_df, str(tmp_path))
        )
        assert docs_df.dtypes == input_dtypes
        id_counts.append(Counter(row.doc_id for row in docs_df.collect()))
    assert [
        set(before - after) for before, after in zip(id_counts, id_counts[1:4])
    ] == [{50}, {1}, {52}]
    assert set(id_counts[4].values()) == {1, 2} and id_counts[
        4
    ].total() == pytest.approx(1.5 * id_counts[3].total(), abs=1)

    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in encoded) == id_counts[4] and all(
        row.round_trips and row.token_ids for row in encoded
    )


@pytest.mark.parametrize(
    "name, rows_left",
    [
        # The null-ID and mixed-script rows do not match the synthetic language this stage is trained on.
        ("language_id", [4, 5, 6, 7, 11]),
        ("exact_dedup", [1, 2, 3, 4, 6, 8, 10, 11]),
        ("jaccard_join", [0, 1, 2, 3, 4, 6, 8, 9, 10, 11]),
    ],
)
def test_edge_cases_with_conflicting_columns(spark, name, rows_left):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                (doc_id, text, "en" if doc_id else None)
                for doc_id, text in make_edge_case_rows()
            ],
        )
    )
    actual_df = STAGES[name](spark, docs_df, "")
    assert actual_df.columns == docs_df.columns
    assert as_multiset(row[:2] for row in actual_df.collect()) == as_multiset(
        make_edge_case_rows()[i] for i in rows_left
    )


def test_tokenizer_encodes_all_edge_case_rows(spark):
    encoded = STAGES["sentencepiece"](
        spark, with_conflicting_columns(documents(spark, make_edge_case_rows())), ""
    ).collect()
    actual = as_multiset(
        (row.doc_id, row.n_tokens > 0, row.round_trips) for row in encoded
    )
    assert actual == as_multiset(
        (doc_id, bool(text), True) for doc_id, text in make_edge_case_rows()
    )


def test_mixing_edge_cases_with_null_source_upsamples_at_most_2x(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    mixed_df = STAGES["mix_sources"](spark, docs_df, "")
    assert mixed_df.columns == docs_df.columns and len(make_edge_case_rows()) <= len(
        mixed_df.collect()
    ) <= 2 * len(make_edge_case_rows())


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
