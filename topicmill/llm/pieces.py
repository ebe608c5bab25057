"""The piece table of a SentencePiece model file."""

from __future__ import annotations

import re

import sentencepiece

SPACE = "▁"


def read_pieces(model: bytes) -> dict[str, tuple[int, float]]:
    """Id and score of every ordinary piece; byte, control and unknown pieces are left out."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return {processor.id_to_piece(i): (i, processor.get_score(i)) for i in range(processor.get_piece_size())
            if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))}


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def unit_pattern(pieces: dict[str, tuple[int, float]]) -> str:
    """A pattern that cuts text (spaces written as the space mark) where no piece can reach across.

    A unit is a run of space marks with the run of letters or of separators
    after it.  Separators are the ASCII marks, line ends and tabs that share no piece
    with any other character but a leading space mark.
    """
    separators = set("\n\r\t!\"#$%&()*+,-./:;<=>?@[\\]^`{|}~")
    whole = False
    for piece in pieces:
        whole |= SPACE in piece.lstrip(SPACE)
    if whole:
        return r"(?s).+"
    while True:
        mixed = set()
        for piece in pieces:
            own = set(piece.lstrip(SPACE))
            if own & separators and own - separators:
                mixed |= own & separators
        if not mixed:
            break
        separators -= mixed
    marks = re.escape("".join(sorted(separators)))
    return f"{SPACE}*[^{SPACE}{marks}]+|{SPACE}*[{marks}]+|{SPACE}+" if marks else f"{SPACE}*[^{SPACE}]+|{SPACE}+"
