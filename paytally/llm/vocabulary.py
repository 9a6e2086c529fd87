"""Locate and read the vocabulary files of public tokenizers."""

import base64
import os
from pathlib import Path


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return str(Path(tokenizer_dir, filename))


def read_tokens(path: str) -> list[bytes]:
    """Read the tokens of a ``.tiktoken`` file, indexed by rank. Missing ranks map to ``b""``."""
    entries = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, _, rank in entries}
    if len({token for token in tokens_by_rank.values() if len(token) == 1}) != 256:
        raise ValueError(
            f"{path} is no byte-level vocabulary: it lacks some single bytes"
        )
    return [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)]
