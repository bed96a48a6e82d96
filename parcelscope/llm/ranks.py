"""Rank files of byte-level BPE tokenizers: one base64 token and its rank per line."""

import base64
import os
from pathlib import Path

# Pre-tokenization pattern: splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(name: str, folder: str | None = None) -> dict[bytes, int]:
    """Load each token's rank, which is also its id. ``folder`` defaults to ``$TOKENIZER_DIR``.

    Only the driver needs the file; the ranks are shipped to the executors with the job.
    """
    lines = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    entries = (line.rsplit(b" ", 1) for line in lines if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{name} is not byte-level: some single bytes have no rank.")
    return ranks
