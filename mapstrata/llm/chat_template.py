"""Format and tokenize conversation turns, escaping the text so that it cannot be mistaken for a special token."""

import base64
import re
from typing import NamedTuple
from urllib.parse import quote, unquote

import numpy as np
import tiktoken

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)

# Pre-tokenization pattern for GPT-2-style byte-level BPE.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# `_SPLIT_PATTERN` overflows the stack on very long runs, so chunk the text first, at word boundaries where possible.
_CHUNK_PATTERN = re.compile(r".{1,16384}(?:\Z|(?<=\S)(?= ))|.{16384}", re.DOTALL)


class Turn(NamedTuple):
    """A `(role, text)` message with its token ids and loss mask."""

    said: tuple[str, str]
    ids: np.ndarray
    loss_mask: np.ndarray


class ChatTemplate:
    """A chat template built from the contents of a tiktoken file.

    The three ids after the vocabulary are reserved for end-of-text, `TURN_START` and `TURN_END`.
    """

    def __init__(self, ranks: str) -> None:
        merges = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, ranks.splitlines())
        }
        self._start = len(merges) + 1
        self._end = len(merges) + 2
        special_tokens = {TURN_START: self._start, TURN_END: self._end}
        self._bpe = tiktoken.Encoding(
            "chat",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=merges,
            special_tokens=special_tokens,
        )

    def encode(self, role: str, text: str, learn_to_stop: bool) -> Turn:
        """Encode one turn. The text is tokenized separately so that no token crosses a loss mask boundary."""
        header = [self._start, *self._ids(quote(role, safe=" ") + "\n")]
        body = self._ids(escape(text))
        footer = [self._end, *self._ids("\n")]
        loss_mask = np.zeros(len(header) + len(body) + len(footer), bool)
        loss_mask[len(header) : len(header) + len(body) + learn_to_stop] = (
            role == "assistant"
        )
        return Turn((role, text), np.array(header + body + footer, np.int32), loss_mask)

    def decode(self, ids: np.ndarray) -> str:
        return self._bpe.decode(ids.tolist(), errors="strict")

    def _ids(self, text: str) -> list[int]:
        return [
            token
            for chunk in _CHUNK_PATTERN.findall(text)
            for token in self._bpe.encode_ordinary(chunk)
        ]


def escape(text: str) -> str:
    r"""Escape special token syntax: `<|` becomes `<\|`, and already escaped sequences get one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def split_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation back into its original `(role, text)` pairs."""
    return [
        (unquote(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]
