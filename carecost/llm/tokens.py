"""Token ids of texts with a byte-level BPE vocabulary in a tokenizer's JSON file."""

from __future__ import annotations

import json
import re
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
import tokenizers
from tiktoken_ext.openai_public import r50k_pat_str

#: White space that is too long for the pattern which splits words.
LONG_SPACE = re.compile(r"\s{100000}")


def _letter_bytes() -> dict[str, int]:
    """The byte that each letter of the vocabulary file stands for; printable ones stand for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizer:
    """Byte-level BPE whose ids follow the merge order; the file's added tokens keep their own ids within a text."""

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        letters = _letter_bytes()
        merged = {"".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]}
        ranks = {
            bytes(letters[letter] for letter in token): number
            for token, number in model["vocab"].items()
            if len(token) == 1 or token in merged
        }
        added = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=r50k_pat_str, mergeable_ranks=ranks, special_tokens=added)

    @cached_property
    def slower(self) -> tokenizers.Tokenizer:
        """Gives the same ids for any text, but takes several times as long."""
        return tokenizers.Tokenizer.from_file(self.path)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text as unsigned 32-bit numbers."""
        if LONG_SPACE.search(text):
            return np.array(self.slower.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self.encoding.encode(text, allowed_special="all"), np.uint32)


@lru_cache(maxsize=1)
def tokenizer(path: str) -> Tokenizer:
    """The process's tokenizer of a file, read once."""
    return Tokenizer(path)
