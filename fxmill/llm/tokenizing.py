"""SentencePiece encoding and decoding of a corpus.

Texts are split into words at character boundaries that no piece can span. Each distinct word in the corpus is
segmented once (see ``piece_lattice``). The most frequent words are then broadcast to avoid join skew, and the
remaining words are joined to the documents that contain them.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmill.llm import batches as B
from fxmill.llm.frames import (
    select_most_frequent,
    scratch,
    store,
    stores_result,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from fxmill.llm.piece_lattice import MAX_WORD_LENGTH, segment_words
from fxmill.llm.pieces import WORD_START, PieceModel, read_piece_model
from fxmill.llm.shared_table import SharedTable
from fxmill.llm.tables import read_table

MAX_SHARED_WORDS = 400_000


class WordSplitter(NamedTuple):
    """Splits texts using the byte pairs that occur within pieces, or triples where a multibyte character starts."""

    joinable: np.ndarray
    wide_pairs: np.ndarray

    @classmethod
    def of(cls, model: PieceModel) -> "WordSplitter":
        pairs = {
            (a.encode(), b.encode())
            for piece in model.ids
            for a, b in zip(piece, piece[1:])
        }
        joinable = np.zeros((256, 256), dtype=bool)
        joinable[:, 0x80:0xC0] = True
        for first, second in pairs:
            joinable[first[-1], second[0]] = True
        triples = sorted(
            {
                int.from_bytes(first[-1:] + second[:2])
                for first, second in pairs
                if len(second) > 1
            }
        )
        return cls(joinable.ravel(), np.array(triples, np.int32))

    def split(self, texts: pa.Array) -> B.Words:
        """Prepend SentencePiece's leading space to each text and split it into words that concatenate back to it."""
        normalized = (
            text.as_buffer().to_pybytes().replace(WORD_START.encode(), b" ")
            for text in texts
        )
        prefixed = [text and b" " + text for text in normalized]
        text_offsets = B.lengths_to_offsets([len(text) for text in prefixed])
        content = b"".join(prefixed)
        data = np.frombuffer(content, np.uint8)

        is_boundary = np.ones(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = ~self.joinable[
            np.ndarray(max(len(data) - 1, 0), ">u2", content, strides=1)
        ]
        # Most non-ASCII letters share their leading byte, so check the second byte as well.
        multibyte_starts = np.flatnonzero(data >= 0xC0)
        triples = (
            data[multibyte_starts - 1].astype(np.int32) << 16
            | data[multibyte_starts].astype(np.int32) << 8
            | data[multibyte_starts + 1]
        )
        is_boundary[multibyte_starts] = ~np.isin(triples, self.wide_pairs)
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(content)
        )
        words = words.dictionary_encode()
        return B.Words(
            words.dictionary,
            words.indices.to_numpy(),
            np.diff(np.searchsorted(offsets, text_offsets)),
        )


class Decoder(NamedTuple):
    surfaces: pa.Array
    unknown_id: int

    @classmethod
    def of(cls, model: PieceModel) -> "Decoder":
        return cls(pa.array(model.surfaces, pa.binary()), model.unknown_id)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, stripping the leading space added during encoding."""
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        pieces = self.surfaces.take(
            np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        )
        joined = pc.binary_join(
            B.list_array(
                pieces, pc.list_value_length(id_lists).fill_null(0).to_numpy()
            ),
            b"",
        )
        return pc.if_else(
            pc.starts_with(joined, " "),
            pc.binary_replace_slice(joined, 0, 1, b""),
            joined,
        )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and check that its token ids decode to the original text."""
    return encode_and_check(read_table(spark, data_dir, "documents"))


def encode_and_check(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return ``doc_id, n_tokens, token_ids, round_trips``. Only a literal word-start marker fails to round-trip."""
    encoded = encode_documents(
        docs.select("doc_id", "text"), read_piece_model(model_path), check=True
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trips")


def encode_documents(
    docs: DataFrame,
    model: PieceModel,
    max_broadcast_words: int = MAX_SHARED_WORDS,
    check: bool = False,
) -> DataFrame:
    """Replace ``text`` with its SentencePiece ``token_ids`` and the token count ``n_tokens``.

    If ``check`` is set, also add ``round_trips``, indicating whether the ids decode to the original text.

    Null and empty texts have no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded independently
    regardless of id, so duplicates are preserved. Empty input produces empty output.
    """
    splitter = WordSplitter.of(model)
    # Hash collisions are harmless: rows with the same key only receive extra word lookup entries.
    join_key = F.xxhash64("doc_id", "text")
    texts = docs.select(join_key.alias("key"), sanitized_text().alias("text"))
    with scratch() as retain:
        lexicon = _build_lexicon(texts, splitter, model)
        frequent_words = select_most_frequent(
            lexicon.filter(F.length("word") <= MAX_WORD_LENGTH), max_broadcast_words
        )
        broadcast_lexicon = SharedTable.of(frequent_words.select("word", "ids"))
        rare_words = retain(
            _find_unshared_words(texts, lexicon, splitter, broadcast_lexicon)
        )

    @F.arrow_udf("binary")
    def compress(column: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        return pa.array(
            [compressor.compress(text.as_buffer()) for text in column], pa.binary()
        )

    decoder = Decoder.of(model)

    @F.arrow_udf("STRUCT<token_ids: ARRAY<INT>, round_trips: BOOLEAN>")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        frequent_entries = broadcast_lexicon.read()
        for frames, rare_entries in batches:
            for chunk in B.runs(
                [zstandard.frame_content_size(frame.as_buffer()) for frame in frames]
            ):
                texts = pa.array(
                    [
                        zstandard.decompress(frame.as_buffer())
                        for frame in frames[chunk]
                    ],
                    pa.binary(),
                )
                ids = _lookup_token_ids(
                    splitter.split(texts),
                    frequent_entries,
                    pa.Table.from_struct_array(rare_entries[chunk].flatten()),
                )
                round_trips = (
                    pc.equal(decoder.decode(ids), texts)
                    if check
                    else pa.nulls(len(ids), pa.bool_())
                )
                yield pa.StructArray.from_arrays(
                    [ids, round_trips], ["token_ids", "round_trips"]
                )

    # Joining texts to their rare words requires a shuffle, so compress them to about a third of their size first.
    key_col = unique_column_name(docs, "_key")
    rare_words_col = unique_column_name(docs, "_own")
    compressed = docs.withColumns(
        {key_col: join_key, "text": compress(sanitized_text())}
    )
    joined = compressed.join(rare_words.toDF(key_col, rare_words_col), key_col, "left")
    encoded = with_struct_fields(
        joined,
        encode("text", rare_words_col),
        ["token_ids", "round_trips"] if check else ["token_ids"],
    )
    return encoded.drop(key_col, rare_words_col, "text").withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


def decode_ids(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text.

    A null array decodes to an empty string, control ids are skipped, and invalid ids decode to the unknown piece.
    """
    decoder = Decoder.of(model)

    @F.arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return decoder.decode(id_lists)

    return F.make_valid_utf8(decode_batch(ids).cast("string"))


@stores_result
def _build_lexicon(
    texts: DataFrame, splitter: WordSplitter, model: PieceModel
) -> DataFrame:
    """Return ``word, count, ids`` for each distinct word."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in B.split_batches(batches):
            words = splitter.split(batch["text"])
            yield pa.record_batch(
                [words.vocabulary, np.bincount(words.codes)], names=["word", "count"]
            )

    counts = texts.select("text").mapInArrow(count_words, "word STRING, count BIGINT")
    return segment_words(
        store(counts.groupBy("word").agg(F.sum("count").alias("count"))), model
    )


def _find_unshared_words(
    texts: DataFrame,
    lexicon: DataFrame,
    splitter: WordSplitter,
    broadcast_lexicon: SharedTable,
) -> DataFrame:
    """For each ``key``, collect the text's words that are missing from ``broadcast_lexicon``, with their token ids."""

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent_words = broadcast_lexicon.read()["word"]
        for batch in B.split_batches(batches):
            words = splitter.split(batch["text"])
            is_rare = (_lookup_word_rows(frequent_words, words.vocabulary) < 0)[
                words.codes
            ]
            occurrences = pa.table(
                {
                    "key": batch["key"].take(words.owners[is_rare]),
                    "code": words.codes[is_rare],
                }
            )
            for distinct in (
                occurrences.group_by(["key", "code"], use_threads=False)
                .aggregate([])
                .to_batches()
            ):
                yield pa.record_batch(
                    [distinct["key"], words.vocabulary.take(distinct["code"])],
                    names=["key", "word"],
                )

    rare_words = texts.mapInArrow(extract_rare_words, "key BIGINT, word STRING").join(
        lexicon, "word"
    )
    return rare_words.groupBy("key").agg(
        F.collect_set(F.struct("word", "ids")).alias("own")
    )


def _lookup_word_rows(
    lexicon_words: pa.ChunkedArray, vocabulary: pa.Array
) -> np.ndarray:
    """Return an index into ``lexicon_words`` for each word in the batch's ``vocabulary``, or -1 if it is missing.

    The hash table is built on ``vocabulary`` because it is the smaller side.
    """
    indices = np.full(len(vocabulary) + 1, -1)
    indices[pc.index_in(lexicon_words, vocabulary).fill_null(-1).to_numpy()] = (
        np.arange(len(lexicon_words))
    )
    return indices[:-1]


def _lookup_token_ids(words: B.Words, *lexicons: pa.Table) -> pa.ListArray:
    combined = pa.concat_tables(
        lexicon.cast(lexicons[0].schema) for lexicon in lexicons
    )
    ids = (
        combined["ids"]
        .take(_lookup_word_rows(combined["word"], words.vocabulary))
        .combine_chunks()
    )
    sizes = pc.list_value_length(ids).to_numpy()
    offsets = B.lengths_to_offsets(sizes[words.codes])
    indices = np.repeat(
        B.lengths_to_offsets(sizes)[words.codes] - offsets[:-1], sizes[words.codes]
    ) + np.arange(offsets[-1])
    return B.list_array(
        ids.flatten().to_numpy()[indices],
        np.diff(offsets[B.lengths_to_offsets(words.lengths)]),
    )
