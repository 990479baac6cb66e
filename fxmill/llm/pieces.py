"""SentencePiece vocabulary loading and BPE encoding. The word-start marker is represented as a space throughout."""

import heapq
import os
from typing import NamedTuple

import sentencepiece

DEFAULT_MODEL = "piece_bpe_32k.model"
WORD_START = "▁"

# Covers characters that normalisation would change, repeated whitespace, and a likely out-of-vocabulary character.
_PROBE_TEXT = "  The ﬁrst café:\t12,5²  Ａ\n\n\U0001f9ff tokenizers "


class Merge(NamedTuple):
    """A single BPE merge. Available merges are applied in tuple sort order."""

    rank: int
    start: int
    length: int


class PieceModel(NamedTuple):
    ids: dict[str, int]
    ranks: dict[str, int]
    byte_ids: list[int]
    surfaces: list[bytes]
    unknown_id: int

    def merge(self, word: str) -> tuple[list[str], list[Merge]]:
        """Merge adjacent pairs by rank, leftmost first, until no pair forms a piece. Return the parts and merges."""
        ends = {start: start + 1 for start in range(len(word))}
        starts = {end: start for start, end in ends.items()}
        heap, merges = [], []

        def push_candidate(split: int) -> None:
            if (
                split in starts
                and split in ends
                and (piece := word[starts[split] : ends[split]]) in self.ranks
            ):
                heapq.heappush(
                    heap, (Merge(self.ranks[piece], starts[split], len(piece)), split)
                )

        for split in range(1, len(word)):
            push_candidate(split)
        while heap:
            candidate, split = heapq.heappop(heap)
            end = candidate.start + candidate.length
            if starts.get(split) == candidate.start and ends.get(split) == end:
                del starts[split], ends[split]
                ends[candidate.start], starts[end] = end, candidate.start
                merges.append(candidate)
                push_candidate(candidate.start)
                push_candidate(end)
        return [word[start:end] for start, end in sorted(ends.items())], merges

    def encode(self, word: str) -> list[int]:
        """Encode a word as piece ids, using byte fallback for out-of-vocabulary characters."""
        return [
            piece_id
            for part in self.merge(word)[0]
            for piece_id in (
                [self.ids[part]]
                if part in self.ids
                else [self.byte_ids[byte] for byte in part.encode()]
            )
        ]


def read_vocabulary(path: str | None = None) -> list[str]:
    """Read the normal pieces of any SentencePiece model. Defaults to ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``."""
    return list(_get_normal_pieces(_load_processor(path)))


def read_piece_model(path: str | None = None) -> PieceModel:
    """Read a BPE model with byte fallback and no normalisation. Raise ``ValueError`` for any other model."""
    processor = _load_processor(path)
    ids = _get_normal_pieces(processor)
    scores = {piece: processor.get_score(piece_id) for piece, piece_id in ids.items()}
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]

    surfaces = [
        processor.decode([piece_id]).encode() for piece_id in range(len(processor))
    ]
    for piece, piece_id in ids.items():
        surfaces[piece_id] = piece.encode()
    for byte, piece_id in enumerate(byte_ids):
        surfaces[piece_id] = bytes([byte])
    ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
    model = PieceModel(ids, ranks, byte_ids, surfaces, processor.unk_id())

    probe = _PROBE_TEXT + "".join(list(ids)[::16])
    if not all(map(processor.is_byte, byte_ids)) or model.encode(
        f" {probe}"
    ) != processor.encode(probe):
        raise ValueError(
            "Only byte-pair models with byte fallback and no normalisation are supported."
        )
    return model


def _load_processor(path: str | None) -> sentencepiece.SentencePieceProcessor:
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def _get_normal_pieces(
    processor: sentencepiece.SentencePieceProcessor,
) -> dict[str, int]:
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    normal_ids = (
        i
        for i in range(len(processor))
        if not any(check(i) for check in special_checks)
    )
    return {
        processor.id_to_piece(piece_id).replace(WORD_START, " "): piece_id
        for piece_id in normal_ids
    }
