import hashlib
import random
from collections import defaultdict

from fxmill.definitions import definition
from fxmill.llm.block_naming import (
    drop_exact_duplicates,
    exact_copies,
    find_exact_copies,
    text_identities,
)
from tests.llm.corpus import (
    as_multiset,
    documents,
    make_edge_case_rows,
    query,
    with_conflicting_columns,
)
from tests.support import settings

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
MANY_PARTITIONS = {
    "spark.sql.shuffle.partitions": "9",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def brute_force_deduplicate(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


def test_sample_matches_reference_sql(spark, sample_dir):
    actual = find_exact_copies(spark, sample_dir).select(*COLUMNS).collect()
    assert as_multiset(actual) == as_multiset(
        query(sample_dir, definition("exact_copy_groups"))
    )


def test_edge_cases_with_conflicting_columns(spark):
    actual_df = exact_copies(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        block_bytes=1 << 16,
    )
    assert as_multiset(actual_df.select(*COLUMNS).collect()) == as_multiset(
        brute_force_deduplicate(make_edge_case_rows())
    )


def test_shared_blocks_prefixes_and_skewed_duplicates_across_partitions(spark):
    rng = random.Random(3)
    texts = (
        ["".join(rng.choices("ab", k=rng.randrange(9))) for _ in range(300)]
        + ["abab"] * 200
        + ["é", "éé"]
    )
    rows = list(enumerate(texts))
    with settings(spark, MANY_PARTITIONS):
        actual = (
            exact_copies(documents(spark, rows), block_bytes=2)
            .select(*COLUMNS)
            .collect()
        )
    assert as_multiset(actual) == as_multiset(brute_force_deduplicate(rows))


def test_text_identities_are_dense_ranks_across_partitions(spark):
    texts = ["m"] * 100 + list("zebracrossing")
    with settings(spark, MANY_PARTITIONS):
        actual = text_identities(documents(spark, list(enumerate(texts)))).collect()
    assert {row.doc_id: row.name for row in actual} == {
        doc_id: sorted(set(texts)).index(text) for doc_id, text in enumerate(texts)
    }


def test_deduplication_keeps_one_full_row_per_text(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()[:-1]))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.schema.names == docs_df.schema.names
    expected_ids = [
        row[0] for row in brute_force_deduplicate(make_edge_case_rows()[:-1]) if row[3]
    ]
    assert as_multiset(deduped_df.select("doc_id", "size").collect()) == as_multiset(
        (id_, "unrelated") for id_ in expected_ids
    )


def test_empty_input(spark):
    assert exact_copies(documents(spark, [])).collect() == []
