"""Byte-level BPE encoding from a `tokenizers` JSON file, inside tasks."""

from __future__ import annotations

import json
import os
import zlib

import numpy as np
import tiktoken
from tiktoken import registry

VOCABULARY = "byte_bpe_50k.json"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded at once at most, cut where a word begins, so that a very long text needs little memory.
CHUNK = 1 << 20


def read_vocabulary(path: str | None = None) -> bytes:
    """The file's content, read once by the caller and sent along with the tasks (it is a fixed few MB).

    Without a path: `VOCABULARY` in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def byte_of() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, reversed."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def encoder(vocabulary: bytes) -> tiktoken.Encoding:
    """An encoder that gives the ids of the `tokenizers` library for the same file, about five times faster.

    Kept in tiktoken's own table of encodings, so each Python worker builds it once.
    """
    name = f"byte-bpe-{zlib.crc32(vocabulary)}"
    if name not in registry.ENCODINGS:
        spec, to_byte = json.loads(vocabulary), byte_of()
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("not a plain byte-level BPE vocabulary")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(to_byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        registry.ENCODINGS[name] = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return registry.ENCODINGS[name]


def encode(coder: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a whole text as unsigned 32-bit numbers; special tokens written in the text count as such."""
    if len(text) <= CHUNK:
        return coder.encode_to_numpy(text, allowed_special="all")
    parts, at = [], 0
    while at < len(text):
        end = at + CHUNK
        # A letter or digit after a blank after a letter or digit begins a word of its own, blank included.
        while end < len(text) and not (text[end] == " " and text[end - 1].isalnum() and text[end + 1:end + 2].isalnum()):
            end += 1
        parts.append(coder.encode_to_numpy(text[at:end], allowed_special="all"))
        at = end
    return np.concatenate(parts)
