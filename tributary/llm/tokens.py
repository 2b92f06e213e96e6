"""Token ids of whole texts, from a rank file of a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable

import numpy as np

RANK_FILE = "byte_bpe_50k.tiktoken"
#: The vocabulary's rule for splitting text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's special token and its id.
MARKERS = {"<|endoftext|>": 50256}
#: Words whose ids are remembered in one task before it starts afresh.
REMEMBERED_WORDS = 400_000
#: White space around a single space: there the space need not start a new token.
_UNSAFE_SPACE = re.compile(r"\s (?:\s|\Z)")


def rank_file(folder: str | None = None) -> str:
    """Path of the rank file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def text_encoder(ranks: bytes, markers: dict[str, int] | None = None) -> Callable[[list[str]], Iterable[bytes]]:
    """A function from texts to their token ids, each text's as little-endian 32-bit numbers.

    Each string in ``markers`` becomes its id. Without them, the names of special tokens are ordinary text, so a
    document cannot smuggle control tokens in.
    No token reaches over a single space before a word, so the ids of a text are those of its words put
    together: each distinct word is encoded once, all new words of a batch in one call. Texts with runs of
    white space that break this rule are encoded whole.
    """
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens=markers or {})
    newline = table[b"\n"]
    known: dict[str, bytes] = {}

    def whole(text: str) -> bytes:
        return np.array(encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def learn(words: list[str]) -> None:
        plain = [w for w in words if w.split() == [w]]
        ids = np.array(encoding.encode_ordinary("".join(f" {w}\n" for w in plain) + "."), "<u4")
        ends = np.flatnonzero(ids == newline) * 4
        data, start = ids.tobytes(), 0
        for word, end in zip(plain, ends.tolist(), strict=True):
            known[word] = data[start:end]
            start = end + 4
        for word in set(words).difference(plain):
            known[word] = whole(" " + word)

    def encode(texts: list[str]) -> Iterable[bytes]:
        split = [None if _UNSAFE_SPACE.search(t) or any(m in t for m in markers or ()) else t.split(" ") for t in texts]
        words = set().union(*(w[1:] for w in split if w))
        if len(known) + len(words) > REMEMBERED_WORDS:
            known.clear()
        if new := [w for w in words if w not in known]:
            learn(new)
        for text, parts in zip(texts, split, strict=True):
            yield whole(text) if parts is None else whole(parts[0]) + b"".join([known[w] for w in parts[1:]])

    return encode
