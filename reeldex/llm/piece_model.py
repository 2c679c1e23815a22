"""Load a SentencePiece model file (Kudo and Richardson, 2018) into lookup tables for lattice encoding."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from reeldex.llm import arrays

# A weight entry bit-packs a rank, start, length and id into one integer. It is negated so that the
# best rank compares highest, with ties going to the leftmost and then the shortest span.
LENGTH_UNIT = 1 << 20
START_UNIT = 1 << 30
RANK_UNIT = 1 << 40
MAX_PIECES = LENGTH_UNIT - 1
# Start offsets must fit in an entry, and lattice cost is quadratic in word length. Longer words bypass it.
MAX_WORD_LENGTH = 512

_SPACE_MARK = "▁"
_SCORE_UNIT = 1 << 22
_UNKNOWN_PENALTY = 10
# Protobuf field numbers and enum values used in the model file.
_TRAINER, _MODEL_TYPE, _UNIGRAM, _BPE = 2, 3, 1, 2
_NORMALISER = 3
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZES_SPACES = 4
# When appended to a serialized model, these bytes merge into its normaliser spec and disable the dummy prefix.
_NO_DUMMY_PREFIX = bytes([_NORMALISER << 3 | 2, 2, _DUMMY_PREFIX << 3, 0])


@dataclass(frozen=True)
class PieceModel:
    """Lookup tables for multi-character ``pieces``, ids of single ``characters``, and the bytes of each id.

    A piece's ``weight`` is its gain relative to its individual characters. In a unigram model, it is a
    log probability followed by a packed entry that identifies the piece. In a BPE model, it has one entry
    per merge that builds the piece. Greedy merging yields the path whose merges, sorted best first,
    compare highest, so a best-path search reproduces it.
    """

    pieces: pa.Table
    characters: dict[str, int]
    surfaces: pa.Array
    byte_ids: list[int]
    is_bpe: bool
    prefix: str
    proto: bytes

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Load a unigram or BPE model, which must be lossless: byte fallback enabled and no normalisation."""
        proto = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=proto)
        fields = _parse_protobuf_fields(proto)
        model_type = _parse_protobuf_fields(fields[_TRAINER]).get(_MODEL_TYPE, _UNIGRAM)
        normaliser = _parse_protobuf_fields(fields[_NORMALISER])
        byte_ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        is_lossy = normaliser.get(_CHARACTER_MAP) or normaliser.get(
            _SQUEEZES_SPACES, True
        )
        if (
            model_type not in (_UNIGRAM, _BPE)
            or is_lossy
            or not all(processor.is_byte(byte_ids))
        ):
            raise ValueError(
                f"{path} is no unigram or BPE model with byte fallback and unchanged text"
            )
        if len(processor) > MAX_PIECES:
            raise ValueError(
                f"The piece table is broadcast, and may have at most {MAX_PIECES} rows"
            )

        piece_ids = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(len(processor))
            if not (
                processor.is_byte(piece_id)
                or processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
            )
        }
        surfaces = {piece_id: piece.encode() for piece, piece_id in piece_ids.items()}
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in piece_ids.items()
        }
        weighted_pieces = (
            _compute_bpe_merges(scores, piece_ids)
            if model_type == _BPE
            else _compute_unigram_gains(scores, piece_ids)
        )
        weights = {piece: weight for piece, weight in weighted_pieces if len(piece) > 1}
        return cls(
            pa.table({"piece": list(weights), "weight": list(weights.values())}),
            {
                piece: piece_id
                for piece, piece_id in piece_ids.items()
                if len(piece) == 1
            },
            pa.array(
                [surfaces.get(piece_id, b"") for piece_id in range(len(processor))]
            ),
            byte_ids,
            is_bpe=model_type == _BPE,
            prefix=" " if normaliser.get(_DUMMY_PREFIX, True) else "",
            proto=proto,
        )

    def separable_bytes(self) -> np.ndarray:
        """Return a 256x256 mask of the adjacent byte pairs that form a character boundary no piece spans."""
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        data, offsets = arrays.as_bytes(self.surfaces)
        interior_positions = np.setdiff1d(np.arange(len(data)), offsets)
        separable[data[interior_positions - 1], data[interior_positions]] = False
        return separable


def encode_with_sentencepiece(words: pa.Array, proto: bytes) -> pa.ListArray:
    """Encode words of any length with SentencePiece. As in the lattice, a literal ``▁`` becomes bytes."""
    processor = SentencePieceProcessor(model_proto=proto + _NO_DUMMY_PREFIX)
    space_mark_ids = processor.piece_to_id(
        [f"<0x{byte:02X}>" for byte in _SPACE_MARK.encode()]
    )

    def encode_word(word: str) -> list[int]:
        prefixed_ids = [
            piece_id
            for part in word.split(_SPACE_MARK)
            for piece_id in space_mark_ids + processor.encode(part)
        ]
        return prefixed_ids[len(space_mark_ids) :]

    return pa.array(map(encode_word, words.tolist()), pa.list_(pa.int32()))


def _pack_merge_entry(rank: int, start: int, end: int, piece_id: int) -> int:
    return -(
        rank * RANK_UNIT + start * START_UNIT + (end - start) * LENGTH_UNIT + piece_id
    )


def _compute_bpe_merges(
    scores: dict[str, float], piece_ids: dict[str, int]
) -> Iterator[tuple[str, list[int]]]:
    """Yield each piece reachable by BPE merging, with the merges that build it."""
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    for piece in scores:
        bounds, merges = list(range(len(piece) + 1)), []
        while candidates := [
            (
                _pack_merge_entry(
                    rank_by_score[scores[merged]], start, end, piece_ids[merged]
                ),
                middle,
            )
            for (start, middle), (_, end) in pairwise(pairwise(bounds))
            if (merged := piece[start:end]) in scores
        ]:
            merge, middle = max(candidates)
            merges.append(merge)
            bounds.remove(middle)
        if len(bounds) == 2:
            yield piece, merges


def _compute_unigram_gains(
    scores: dict[str, float], piece_ids: dict[str, int]
) -> Iterator[tuple[str, list[int]]]:
    """Yield each piece with its fixed-point score gain over its individual characters, and its packed entry."""
    unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
    for piece, score in scores.items():
        gain = score - sum(scores.get(char, unknown_score) for char in piece)
        yield piece, [
            round(_SCORE_UNIT * gain),
            _pack_merge_entry(0, 0, len(piece), piece_ids[piece]),
        ]


def _parse_protobuf_fields(message: bytes) -> dict[int, int | bytes]:
    """Return the last value of each varint or length-delimited field in a protobuf message."""
    fields, offset = {}, 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            fields[field_number], offset = _read_varint(message, offset)
        elif wire_type == 2:
            length, offset = _read_varint(message, offset)
            fields[field_number], offset = (
                message[offset : offset + length],
                offset + length,
            )
        else:
            offset += 4 if wire_type == 5 else 8
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    if message[offset] < 0x80:
        return message[offset], offset + 1
    high_bits, end = _read_varint(message, offset + 1)
    return high_bits << 7 | message[offset] & 0x7F, end
