"""Splitting text into byte-level BPE pieces, with repeated text encoded once.

A byte-level BPE encodes every match of a split pattern by itself, so a text's
ids are the ids of its pieces, one after another.  Words repeat far more often
than they are new; ``TextEncoder`` therefore keeps the ids of recent chunks of
text and looks them up.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

import regex

#: The split pattern that the byte-level vocabularies were trained with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as Unicode defines it; ``\s`` in Python also takes U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = regex.compile(PATTERN.replace(r"[^\s", f"[^{SPACE}").replace(r"\S", f"[^{SPACE}]").replace(r"\s", f"[{SPACE}]"))

#: White space that touches other white space, or that is neither a blank nor a line end.
IRREGULAR = re.compile(r"[\t\x0b-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]|[ \n][ \n]|^ | \Z")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Text to the bytes of its ids (little-endian unsigned 32-bit).

    ``encode_chunk`` encodes a string exactly.  A single blank between two
    visible characters always starts a new piece and a single line end is a
    piece, so such texts are cut there and each distinct chunk is encoded
    once; any other text is cut into its pieces first.  At most ``keep``
    chunks are kept, which bounds memory and never changes a result.
    """

    def __init__(self, encode_chunk: Callable[[str], bytes], keep: int = 600_000):
        self.encode_chunk, self.keep = encode_chunk, keep
        self.starts: dict[str, bytes] = {}  # chunks at the start of a line
        self.rest: dict[str, bytes] = {}  # chunks after a blank, kept without it
        self.line_end = encode_chunk("\n")

    def _look_up(self, known: dict[str, bytes], chunks: list[str], before: str) -> list[bytes]:
        found = list(map(known.get, chunks))
        if None in found:
            if len(known) > self.keep:
                known.clear()
            for i, ids in enumerate(found):
                if ids is None:
                    chunk = chunks[i]
                    ids = known.get(chunk)
                    if ids is None:
                        ids = known[chunk] = self.encode_chunk(before + chunk)
                    found[i] = ids
        return found

    def __call__(self, text: str) -> bytes:
        if IRREGULAR.search(text):
            return b"".join(self._look_up(self.starts, PIECES.findall(text), ""))
        lines = []
        for line in text.split("\n"):
            first, *others = line.split(" ")
            lines.append(b"".join(self._look_up(self.starts, [first], "") + self._look_up(self.rest, others, " ")))
        return self.line_end.join(lines)
