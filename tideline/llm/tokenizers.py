"""Public tokenizer vocabularies, found by file path and sent to the tasks as bytes."""

from __future__ import annotations

import os

PIECE_MODEL = "piece_bpe_32k.model"


def model_bytes(path: str | None = None) -> bytes:
    """Content of a SentencePiece model; without a path, PIECE_MODEL in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as f:
        return f.read()
