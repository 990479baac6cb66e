import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fxmill.llm.piece_lattice import segment_words
from fxmill.llm.pieces import DEFAULT_MODEL, PieceModel, read_piece_model
from fxmill.llm.tokenizing import (
    WordSplitter,
    decode_ids,
    encode_and_check,
    encode_documents,
    tokenize_documents,
)
from tests.llm.corpus import (
    as_multiset,
    documents,
    make_edge_case_rows,
    query,
    with_conflicting_columns,
)

MODEL_PATH = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=str(MODEL_PATH))


@pytest.fixture(scope="module")
def model():
    return read_piece_model()


@pytest.fixture(scope="module")
def splitter(model):
    return WordSplitter.of(model)


def test_sample_matches_sentencepiece_ids_and_round_trips(spark, sample_dir, library):
    texts = dict(query(sample_dir, "SELECT doc_id, text FROM documents"))
    actual = tokenize_documents(spark, sample_dir).collect()
    assert {row.doc_id: row.token_ids for row in actual} == {
        doc_id: library.encode(text) for doc_id, text in texts.items()
    }
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in actual)


@pytest.mark.parametrize("shared_words", [0, 50])
def test_encodes_edge_cases_with_few_or_no_shared_words(
    spark, model, library, shared_words
):
    texts = [
        "a" * 100_000,
        "=" * 63,
        "ab" * 32,
        "<s>x</s> <0x41>",
        "a▁b",
        "x\r\n;\r\n",
        *(f"a{' ' * n}b" for n in range(70)),
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts)]
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, rows)), model, shared_words
    )
    expected = [
        (doc_id, library.encode(text or ""), "unrelated") for doc_id, text in rows
    ]
    assert as_multiset(
        encoded_df.select("doc_id", "token_ids", "_own").collect()
    ) == as_multiset(expected)


def test_out_of_vocabulary_characters_use_byte_fallback_within_words(spark, library):
    # The emoji shares its last byte with "é" and the bar shares a prefix with a quotation mark, so neither is split off.
    texts = ["\U0001f629s", "caf\U0001f629e au lait", "a \u2016b", "\u2016\u2016"]
    actual = (
        encode_and_check(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.token_ids, row.round_trips) for row in actual] == [
        (library.encode(text), True) for text in texts
    ]


def test_viterbi_matches_bpe_merges_on_concatenated_pieces(spark, model):
    pieces, rng = list(model.ids), random.Random(1)
    words = {"".join(rng.choices(pieces, k=rng.randint(1, 4))) for _ in range(4000)}
    words |= {"".join(rng.choices("ab-=* ", k=rng.randint(2, 40))) for _ in range(2000)}
    segmented_df = segment_words(
        spark.createDataFrame(pa.table({"word": list(words)})), model
    )
    assert dict(segmented_df.collect()) == {word: model.encode(word) for word in words}


def test_viterbi_follows_merge_order_rather_than_summed_scores(spark):
    pieces = ["bc", "ab", "cd", "aa", "a", "b", "c", "d"]
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
    segmented_df = segment_words(
        spark.createDataFrame([("abcd",), ("aaa",)], "word STRING"),
        PieceModel(piece_ids, piece_ids, [], [], 0),
    )
    assert {
        word: [pieces[piece_id] for piece_id in ids]
        for word, ids in segmented_df.collect()
    } == {"abcd": ["a", "bc", "d"], "aaa": ["aa", "a"]}


@given(text=st.text() | st.text("ab é\n.▁"))
def test_word_splitting_preserves_token_ids(model, splitter, library, text):
    words = splitter.split(pa.array(["before", "", text]))
    last_doc_words = words.vocabulary.take(words.codes[words.lengths[0] :]).to_pylist()
    assert [
        token_id for word in last_doc_words for token_id in model.encode(word)
    ] == library.encode(text)


def test_decodes_special_out_of_range_and_missing_ids(spark, model, library):
    id_lists = [
        [],
        [1, *library.encode(" two  spaces"), 2],
        [library.piece_to_id("<0xC3>")],
        library.encode("a") + [0],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [*library.encode("a"), 10**6]]],
        "ids ARRAY<INT>",
    )
    actual = [
        text for (text,) in ids_df.select(decode_ids(F.col("ids"), model)).collect()
    ]
    assert actual == [*library.decode(id_lists), "", library.decode(id_lists[-1])]


def test_only_word_start_marker_fails_round_trip(spark):
    encoded_df = encode_and_check(
        documents(spark, [(1, "a▁b"), (2, " a b "), (3, None)])
    )
    assert dict(encoded_df.select("doc_id", "round_trips").collect()) == {
        1: False,
        2: True,
        3: True,
    }


def test_empty_input_returns_no_rows(spark):
    assert encode_and_check(documents(spark, [])).collect() == []


def test_rejects_unigram_model(tmp_path):
    # Synthetic model file: the BPE model with its type field overridden.
    (tmp_path / "unigram.model").write_bytes(
        MODEL_PATH.read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError):
        read_piece_model(str(tmp_path / "unigram.model"))
