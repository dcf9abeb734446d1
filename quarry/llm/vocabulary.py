"""Reading the vocabulary of a SentencePiece model file."""

from __future__ import annotations

import os
from dataclasses import dataclass

from sentencepiece import sentencepiece_model_pb2 as model_file

SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their ids and scores; ``bytes_ids`` has the pieces that stand for single bytes, if there are any."""

    kind: int
    pieces: list[str]
    scores: list[float]
    normal: dict[str, int]
    user_defined: dict[str, int]
    byte_ids: tuple[int, ...]
    unknown: int
    dummy_prefix: bool
    squeeze_spaces: bool
    character_map: bytes

    def __hash__(self) -> int:
        return hash((self.kind, *self.pieces))


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_vocabulary(path: str) -> Vocabulary:
    model = model_file.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    of_type = lambda kind: {p.piece: i for i, p in enumerate(model.pieces) if p.type == kind}
    by_byte = of_type(BYTE)
    return Vocabulary(
        model.trainer_spec.model_type, [p.piece for p in model.pieces], [p.score for p in model.pieces],
        of_type(NORMAL), of_type(USER_DEFINED), tuple(by_byte[f"<0x{b:02X}>"] for b in range(256)) if by_byte else (),
        next(iter(of_type(UNKNOWN).values())), model.normalizer_spec.add_dummy_prefix,
        model.normalizer_spec.remove_extra_whitespaces, model.normalizer_spec.precompiled_charsmap)
