"""Token ids of texts under a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
# How the vocabulary splits a text before merging bytes, for texts without two white spaces in a row.
_SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
_SPACES = re.compile(r"\s\s")


class Encoder:
    """Ids as the ``tokenizers`` library gives them.

    Texts with plain spacing and no special token take a shorter way with the
    same ids; the others go through the library itself.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        self._library = Tokenizer.from_file(path)
        self._special = [t["content"] for t in described["added_tokens"]]
        # The file writes each byte as a character: printable ones as themselves, the others from U+0100 on.
        printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
        byte_of = {chr(b): b for b in printable}
        byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
        vocabulary = described["model"]["vocab"]
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if token not in self._special}
        self._short = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._merged = tiktoken.Encoding("merged", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.tokens = {i: token for token, i in ranks.items()} | {t["id"]: t["content"].encode() for t in described["added_tokens"]}
        sizes = {i: len(token) for token, i in ranks.items()}
        sizes |= {t["id"]: len(t["content"].encode()) for t in described["added_tokens"]}
        self.byte_lengths = np.array([sizes.get(i, 0) for i in range(max(sizes) + 1)])

    def encode(self, text: str) -> list[int]:
        if _SPACES.search(text) or any(s in text for s in self._special):
            return self._library.encode(text, add_special_tokens=False).ids
        return self._short.encode_ordinary(text)

    def merge(self, text: str) -> list[int]:
        """Ids of a text that is merged as a whole, without splitting it first."""
        return self._merged.encode_ordinary(text)

    @property
    def special(self) -> list[str]:
        return self._special


@lru_cache(maxsize=2)
def encoder(folder: str | None = None) -> Encoder:
    """The encoder of the vocabulary in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return Encoder(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))
