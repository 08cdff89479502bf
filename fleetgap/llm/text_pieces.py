"""Encoding texts piece by piece, with the same tokens as the whole text gives.

A tokenizer splits a text into pre-tokens and merges each one on its own. Most
words of a corpus occur again and again, so their tokens are kept; a new word
of plain letters needs only its merges, which tiktoken does from the merge list
of the tokenizer's definition. Any other piece goes to the tokenizer itself.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

# Characters that the split patterns of tokenizers treat as white space.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

# Letters that no normalization changes but for their case.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"

# A single space between two other characters always starts a new pre-token.
_SAFE_CUT = re.compile(f"(?<=[^{SPACE}]) (?=[^{SPACE}])")

# Stands for the end of a word in merges; no UTF-8 text holds this byte.
_WORD_END = b"\xff"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer definition, from a folder or $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def load_tokenizer(definition: str):
    """A tokenizer without truncation or padding, working in one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def added_tokens(tokenizer) -> list[str]:
    """Strings that the tokenizer takes out of a text before splitting it."""
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def blocks(text: str, size: int = 1 << 20) -> Iterator[str]:
    """Cut a long text at safe places, to bound the memory its words take."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def _symbol_bytes() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def word_merger(definition: str) -> Callable[[str], list[int]]:
    """The token ids of one pre-token of plain lower- or mixed-case letters.

    Takes byte-level BPE definitions, with or without a word-end suffix.
    """
    import tiktoken

    model = json.loads(definition)["model"]
    suffix = model.get("end_of_word_suffix") or ""
    symbols = _symbol_bytes()

    def raw(token: str) -> bytes:
        if suffix and token.endswith(suffix):
            return raw(token[: -len(suffix)]) + _WORD_END
        return bytes(symbols[c] for c in token)

    ranks = {bytes([b]): b for b in range(256)}
    if suffix:
        ranks |= {bytes([b]) + _WORD_END: 256 + b for b in range(256)}
    for pair in model["merges"]:
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        ranks.setdefault(raw(left) + raw(right), len(ranks))
    ids = [0] * len(ranks)
    for token, number in model["vocab"].items():
        try:
            ids[ranks[raw(token)]] = number
        except KeyError:  # an added token, which no merge makes
            continue
    merge = tiktoken.Encoding("merges", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    encode, end = merge._core_bpe.encode_single_piece, _WORD_END if suffix else b""
    return lambda word: [ids[r] for r in encode(word.encode() + end)]
