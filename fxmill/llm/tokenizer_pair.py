"""Task-level alignment of two tokenizers: a byte-level BPE (A) and a SentencePiece model (B).

Texts are split into words at spaces that are token boundaries for both tokenizers. Each task encodes and aligns
every distinct word once, then assembles text alignments from the results.
"""

import json
import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from fxmill.llm import batches as B
from fxmill.llm.pieces import DEFAULT_MODEL, read_piece_model

DEFAULT_BYTE_MODEL = "byte_bpe_50k.json"
# A link is packed into one integer: the B id in the low ID_BITS bits and the A id in the bits above.
ID_BITS = 20
# A task clears its word alignment cache once it exceeds this size.
CACHE_BYTES = 64 << 20

# Bytes that can never start a whitespace character. UTF-8 whitespace is ASCII or starts with C2 or E1 to E3.
_IS_WORD_START_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_WORD_ALIGNMENT_SCHEMA = pa.schema(
    {
        "word": pa.string(),
        "n_a": pa.int32(),
        "n_b": pa.int32(),
        "n_groups": pa.int32(),
        "groups": pa.string(),
        "links": pa.list_(pa.int64()),
    }
)


class TokenizerPair(NamedTuple):
    """Both serialized models and their token bytes. ``twins`` maps each A id to the byte-identical B id, or -1."""

    a_model: str
    b_model: bytes
    a_bytes: pa.Array
    b_bytes: pa.Array
    twins: np.ndarray
    binds_space: np.ndarray

    def split(self, texts: pa.Array) -> B.Words:
        """Prepend a space to each text and split it into space-prefixed words. Empty texts have no words."""
        prefixed = [
            text and b" " + text for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        text_offsets = B.lengths_to_offsets([len(text) for text in prefixed])
        content = b"".join(prefixed)
        data = np.frombuffer(content, np.uint8)
        is_boundary = np.zeros(len(content) + 1, dtype=bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = (
            _IS_WORD_START_BYTE[data[spaces + 1]] & ~self.binds_space[data[spaces - 1]]
        )
        is_boundary[text_offsets] = True
        return B.split_words_at_offsets(
            content, np.flatnonzero(is_boundary), text_offsets
        )


class WordAligner:
    """Aligns words and caches the results across batches within a task."""

    def __init__(self, pair: TokenizerPair):
        self._pair = pair
        self._known = _WORD_ALIGNMENT_SCHEMA.empty_table()
        self._a = tokenizers.Tokenizer.from_str(pair.a_model)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pair.b_model)
        self._decimals = pa.array(
            np.arange(max(len(pair.a_bytes), len(pair.b_bytes)))
        ).cast(pa.string())

    def look_up(self, words: pa.Array) -> pa.Table:
        """Return ``n_a, n_b, n_groups, groups, links`` for distinct words, or nulls if a word fails to round-trip."""
        if self._known.nbytes > CACHE_BYTES:
            self._known = _WORD_ALIGNMENT_SCHEMA.empty_table()
        cached = self._known.filter(pc.is_in(self._known["word"], words))
        computed = self._align(words.filter(pc.invert(pc.is_in(words, cached["word"]))))
        self._known, alignments = pa.concat_tables(
            [self._known, computed]
        ), pa.concat_tables([cached, computed])
        return alignments.take(pc.index_in(words, alignments["word"]))

    def _align(self, words: pa.Array) -> pa.Table:
        """Align words as one concatenated sequence. Both tokenizers split at word ends, so groups never span words."""
        pair = self._pair
        stripped = pc.binary_replace_slice(words.cast(pa.binary()), 0, 1, b"")
        pieces = pa.array(
            self._b.encode(stripped.to_pylist(), num_threads=1), pa.list_(pa.int32())
        )
        decoded = B.list_array(
            pair.b_bytes.take(pieces.flatten()), pc.list_value_length(pieces).to_numpy()
        )
        round_trips = pc.equal(pc.binary_join(decoded, b""), words.cast(pa.binary()))
        words = words.filter(round_trips)
        if not len(words):
            return _WORD_ALIGNMENT_SCHEMA.empty_table()

        a_ids = self._encode_bytes(words)
        b_ids = pieces.filter(round_trips).flatten().to_numpy()
        a_ends = np.cumsum(_sizes(pair.a_bytes)[a_ids])
        b_ends = np.cumsum(_sizes(pair.b_bytes)[b_ids])
        word_ends = np.cumsum(_sizes(words))
        end_counts = np.bincount(a_ends) + np.bincount(b_ends)
        link_ends = np.flatnonzero(end_counts)
        group_ends = np.flatnonzero(end_counts == 2)
        links = (
            a_ids[np.searchsorted(a_ends, link_ends)] << ID_BITS
            | b_ids[np.searchsorted(b_ends, link_ends)]
        )

        def format_ids(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
            return pc.binary_join(
                B.list_array(self._decimals.take(ids), _counts(ends, group_ends)), ","
            )

        groups = pc.binary_join_element_wise(
            format_ids(a_ids, a_ends), format_ids(b_ids, b_ends), "|"
        )
        n_a, n_b, n_groups, n_links = (
            _counts(ends, word_ends) for ends in (a_ends, b_ends, group_ends, link_ends)
        )
        groups = pc.binary_join(B.list_array(groups, n_groups), ";")
        return pa.table(
            [words, n_a, n_b, n_groups, groups, B.list_array(links, n_links)],
            schema=_WORD_ALIGNMENT_SCHEMA,
        )

    def _encode_bytes(self, words: pa.Array) -> np.ndarray:
        """Encode words with tokenizer A in chunks. A word that may begin with extra whitespace starts a new chunk."""
        content = B.get_data_buffer(words).to_pybytes()
        starts = B.lengths_to_offsets(_sizes(words))[:-1]
        is_chunk_start = ~_IS_WORD_START_BYTE[
            np.frombuffer(content, np.uint8)[starts + 1]
        ]
        is_chunk_start[::256] = True
        chunk_offsets = [*starts[is_chunk_start].tolist(), len(content)]
        chunks = (
            content[start:end].decode()
            for start, end in zip(chunk_offsets, chunk_offsets[1:])
        )
        return np.concatenate(
            [self._a.encode(chunk, add_special_tokens=False).ids for chunk in chunks]
        )


def read_tokenizer_pair(
    a_path: str | None = None, b_path: str | None = None
) -> TokenizerPair:
    """Load a GPT-2-style byte-level BPE and a model supported by ``read_piece_model``; reject other model types.

    The paths default to ``DEFAULT_BYTE_MODEL`` and ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``.
    """
    a_model = Path(
        a_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_BYTE_MODEL)
    ).read_text(encoding="utf-8")
    b_path = b_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    a_bytes, pieces = _decode_vocabulary_bytes(json.loads(a_model)), read_piece_model(
        b_path
    )
    if max(len(a_bytes), len(pieces.surfaces)) > 1 << ID_BITS:
        raise ValueError(f"A vocabulary may have at most {1 << ID_BITS} entries.")

    b_ids = {
        pieces.surfaces[token_id]: token_id
        for token_id in [*pieces.byte_ids, *pieces.ids.values()]
    }
    exact_matches = np.array([b_ids.get(token, -1) for token in a_bytes])
    bytes_before_space = {
        first
        for piece in b_ids
        for first, second in zip(piece, piece[1:])
        if second == ord(" ")
    }
    a_bytes, b_bytes = pa.array(a_bytes, pa.binary()), pa.array(
        pieces.surfaces, pa.binary()
    )
    merges_with_space = np.isin(np.arange(256), list(bytes_before_space))
    return TokenizerPair(
        a_model,
        Path(b_path).read_bytes(),
        a_bytes,
        b_bytes,
        exact_matches,
        merges_with_space,
    )


def _decode_vocabulary_bytes(config: dict) -> list[bytes]:
    """Return the bytes of each token id. Tokens store printable Latin-1 bytes as is and map the rest from U+0100 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    byte_decoder = dict(zip(printable, printable)) | dict(
        enumerate(non_printable, 0x100)
    )
    vocab = config["model"]["vocab"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        config.get("normalizer")
        or not is_byte_level
        or not all(chr(codepoint) in vocab for codepoint in byte_decoder)
    ):
        raise ValueError(
            "Only byte-level tokenizers with the standard split and no normalisation are supported."
        )
    id_to_bytes = {
        token_id: token.translate(byte_decoder).encode("latin-1", "replace")
        for token, token_id in vocab.items()
    }
    return [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]


def _sizes(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).to_numpy()


def _counts(inner_ends: np.ndarray, outer_ends: np.ndarray) -> np.ndarray:
    """Count the inner spans that end within each outer span."""
    return np.diff(np.searchsorted(inner_ends, outer_ends, side="right"), prepend=0)
