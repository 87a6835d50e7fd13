"""A byte-level BPE vocabulary read from the JSON file of a tokenizer."""

import json
import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import tiktoken

SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

# A long run of white space up to its last character, which may belong to the word behind it.
SPACES = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_GAP = re.compile(f"{SPACES}{{20000,}}(?={SPACES}[^{SPACES[1:]})")


@dataclass(frozen=True)
class ByteVocabulary:
    ranks: dict[bytes, int]      # bytes of a token: its id, which is also its merge rank
    specials: dict[str, int]     # strings that become one token wherever they stand


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file, mapped to the byte."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}


@cache
def load_vocabulary(path: str) -> ByteVocabulary:
    """Read the file once per process."""
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    specials = {x["content"]: x["id"] for x in data["added_tokens"]}
    letters = byte_alphabet()
    return ByteVocabulary({bytes(letters[c] for c in token): number for token, number in data["model"]["vocab"].items()
                           if token not in specials}, specials)


@cache
def encoder(path: str) -> tiktoken.Encoding:
    """An encoder that gives the ids the tokenizer file defines."""
    vocabulary = load_vocabulary(path)
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=vocabulary.ranks,
                             special_tokens=vocabulary.specials)


def encode_text(encoding: tiktoken.Encoding, text: str, specials: str | frozenset = frozenset()) -> np.ndarray:
    """Ids of a text; strings of special tokens are plain text unless `specials` allows them.

    The splitter runs out of stack within very long runs of white space, so a
    text is cut behind those, where tokens end anyway.
    """
    cuts = [0, *(gap.end() for gap in LONG_GAP.finditer(text)), len(text)] if len(text) > 20_000 else [0, len(text)]
    parts = [encoding.encode_to_numpy(text[start:end], allowed_special=specials, disallowed_special=())
             for start, end in zip(cuts, cuts[1:], strict=False)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)
