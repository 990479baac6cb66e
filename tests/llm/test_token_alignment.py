import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from fxmill.llm.frames import store
from fxmill.llm.token_alignment import (
    _assemble_alignments,
    align_documents,
    align_tokens,
    project_token_values,
    count_links,
    parse_groups,
    with_link_support,
)
from fxmill.llm.tokenizer_pair import WordAligner, read_tokenizer_pair
from tests.llm.corpus import (
    as_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    query,
    with_conflicting_columns,
)

PIECES = [
    *" \n\t\r\x00\x1c\x85\xa0 　",
    "  ",
    "a",
    "the",
    "'s",
    "é",
    "Я",
    "漢",
    "🧿",
    "12",
    "!",
]
PIECES += ["<s>", "<|endoftext|>"]


@cache
def libraries():
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    tokenizer_a = tokenizers.Tokenizer.from_file(
        os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    )
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    )
    return tokenizer_a, tokenizer_b, read_tokenizer_pair()


def align_whole_text(text: str | None) -> tuple[list[tuple], list[tuple]]:
    """Return reference alignment groups and links by encoding the unsplit text with both tokenizer libraries."""
    tokenizer_a, tokenizer_b, _ = libraries()
    b_ids = tokenizer_b.encode(text or "")
    pieces = [tokenizer_b.id_to_piece(token_id) for token_id in b_ids]
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, pieces)
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return [], []
    encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    a_ids = encoded.ids
    token_lists = (encoded.tokens, b_bytes)
    a_ends, b_ends = (
        {
            end: count
            for count, end in enumerate(accumulate(map(len, tokens), initial=0))
        }
        for tokens in token_lists
    )
    spans = pairwise(sorted(a_ends.keys() & b_ends.keys()))
    groups = [
        (a_ids[a_ends[start] : a_ends[end]], b_ids[b_ends[start] : b_ends[end]])
        for start, end in spans
    ]
    a_byte_to_token, b_byte_to_token = (
        [i for i, token in enumerate(tokens) for _ in token] for tokens in token_lists
    )
    return groups, [
        (a_ids[a], b_ids[b])
        for a, b in set(zip(a_byte_to_token, b_byte_to_token, strict=True))
    ]


def listed(groups: list[tuple]) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def expected_rows(rows: list[tuple]) -> list[tuple]:
    """Return the expected ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups`` for each document."""
    aligned = [(doc_id, *align_whole_text(text)) for doc_id, text in rows]
    link_counts = Counter(link for *_, links in aligned for link in set(links))
    max_counts = defaultdict(int)
    for (a_id, _), count in link_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(link_counts[link] == max_counts[link[0]] for link in links),
            sum(link_counts[link] for link in links),
            groups,
        )
        for doc_id, groups, links in aligned
    ]


def test_align_documents_matches_whole_text_reference(spark, sample_dir):
    expected = [
        (*fields, hashlib.sha256(listed(groups).encode()).hexdigest() if groups else "")
        for *fields, groups in expected_rows(
            query(sample_dir, "SELECT doc_id, text FROM documents")
        )
    ]
    assert as_multiset(align_documents(spark, sample_dir).collect()) == as_multiset(
        expected
    )


def test_edge_cases_match_reference_when_most_pairs_are_joined(spark):
    rng = random.Random(5)
    tokenizer_pair = libraries()[2]
    rows = [
        (doc_id, generate_text(rng, 30, rng.choice(["de", "es"])))
        for doc_id in range(40)
    ]
    rows += [
        *make_edge_case_rows(),
        (50, "a word-start mark ▁ does not survive"),
        (51, "aaaaaaa" * 300),
    ]
    aligned_df = store(
        align_tokens(with_conflicting_columns(documents(spark, rows)), tokenizer_pair)
    )
    actual = with_link_support(
        aligned_df,
        count_links(aligned_df, tokenizer_pair),
        tokenizer_pair,
        max_shared_pairs=20,
    )
    actual = actual.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        parse_groups("groups"),
    )
    actual = [
        (*fields, list(map(tuple, groups))) for *fields, groups in actual.collect()
    ]
    assert as_multiset(actual) == as_multiset(expected_rows(rows))


@settings(deadline=None, max_examples=15)
@given(st.randoms(use_true_random=True))
def test_word_splitting_preserves_tokens(rng):
    tokenizer_pair = libraries()[2]
    aligner = WordAligner(tokenizer_pair)
    for _ in range(2):
        texts = ["".join(rng.choices(PIECES, k=rng.randrange(12))) for _ in range(100)]
        words = tokenizer_pair.split(pa.array(texts, pa.string()))
        actual = _assemble_alignments(
            words, aligner.look_up(words.vocabulary), tokenizer_pair.twins
        ).field("groups")
        assert actual.to_pylist() == [
            listed(align_whole_text(text)[0]) for text in texts
        ]


def test_byte_identical_tokens_are_excluded_from_pair_shuffle(spark):
    row = align_tokens(
        documents(spark, [(1, "the house of the king")]), libraries()[2]
    ).first()
    assert (row.pairs, sorted(row.twin_times)) == ([], [1, 1, 1, 2])


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_tokens_has_no_links(spark, rows):
    tokenizer_pair = libraries()[2]
    aligned_df = store(align_tokens(documents(spark, rows), tokenizer_pair))
    support_df = with_link_support(
        aligned_df, count_links(aligned_df, tokenizer_pair), tokenizer_pair
    )
    assert support_df.select("n_links", "n_best", "count_sum", "groups").collect() == [
        (0, 0, 0, "")
    ] * len(rows)


def test_rejects_normalising_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_pair(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_projection_distributes_values_within_groups_in_both_directions(spark):
    rng, rows, expected = random.Random(8), [], []
    for row_id, (_, text) in enumerate(make_edge_case_rows()):
        groups = align_whole_text(text)[0]
        values = [
            [[float(rng.randrange(-9, 0)) for _ in ids] for ids in group]
            for group in groups
        ]
        a_values, b_values = (
            [value for group in values for value in group[side]] for side in (0, 1)
        )
        to_b = [sum(a) / len(b) for a, b in values for _ in b]
        to_a = [sum(b) / len(a) for a, b in values for _ in a]
        rows.append((row_id, listed(groups), a_values, b_values))
        expected.append((row_id, to_b, to_a))
    rows += [
        (100, "1,2|3", [1.0], None),
        (101, "1,2|3", [None, 4.0], [3.0]),
        (102, None, [], [1.0]),
    ]
    expected += [(100, None, None), (101, [4.0], [1.5, 1.5]), (102, [], None)]
    aligned_df = spark.createDataFrame(
        rows[::-1], "number INT, groups STRING, a ARRAY<DOUBLE>, b ARRAY<DOUBLE>"
    )
    projected_df = aligned_df.select(
        "number",
        project_token_values("groups", "a"),
        project_token_values("groups", "b", to_b=False),
    )
    assert sorted(map(tuple, projected_df.collect())) == expected
