"""Fast exact token ids for whole texts: texts split at white space, pieces remembered.

None of the byte-pair vocabularies used here has a token that reaches from a visible
character over following white space.  A text therefore falls into pieces (white space
and the word after it) whose ids do not depend on each other.  Each worker process
remembers the ids of the pieces it has met, in a cache of bounded size.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable

import xxhash
from pyspark import Broadcast
from pyspark.sql import SparkSession

PIECE = re.compile(r"\s*\S+|\s+")
#: White space for Python, visible characters for the tokenizers.
UNCLEAR = "\x1c\x1d\x1e\x1f"
#: UTF-8 bytes of texts where upper and lower case can differ: marks (U+0300 to U+036F, which start with one of the first
#: two) join some small letters only, and control strings match as written.
CASE_COUNTS = (b"\xcc", b"\xcd", b"<|")
#: Characters that no token joins to a letter or digit before them.
STOPS = ".,;:!?#*$%&"
#: Byte-level vocabularies write bytes that are no printable Latin-1 characters as U+0100 and on, in their order.
BYTE_SIGNS = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}
SPACE_SIGN = chr(BYTE_SIGNS[32])
#: Longer pieces are rare and not remembered.
LONGEST_KEPT = 48


class Remembered(dict):
    """A dictionary that computes missing values and forgets the older half when it is full."""

    def __init__(self, compute: Callable, size: int = 1_200_000):
        super().__init__()
        self.compute, self.half, self.older = compute, size // 2, {}

    def __missing__(self, piece: str):
        value = self.older.get(piece)
        if value is None:
            value = self.compute(piece)
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= self.half:
                self.older = dict(self)
                self.clear()
            self[piece] = value
        return value


class Encoder:
    """Ids of a byte-level ``tokenizers`` vocabulary, without added special tokens, as unsigned 32-bit integers."""

    def __init__(self, vocabulary: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.pieces = Remembered(self._piece)
        self.ignores_case = self._encode("A") == self._encode("a")
        self.split = PIECE.findall if self._encode(" ") else str.split

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        """The ids of letters below U+0130 with at most one space before them, which no rule splits or composes."""
        known = word.lower() if self.ignores_case else word
        if word.isascii():
            known = known.replace(" ", SPACE_SIGN)
        else:
            known = known.encode().decode("latin-1").translate(BYTE_SIGNS)
        return array("I", [token.id for token in self.model.tokenize(known)]).tobytes()

    def _piece(self, piece: str) -> bytes:
        if piece[piece[0] == " ":].isalpha() and (piece.isascii() or max(piece) < "\u0130"):
            return self._word(piece)
        if piece[0] == "\n" and piece[1:].isalpha():
            return self.pieces["\n"] + self.pieces[piece[1:]]
        # The word answers for both.  From U+0130 on, lower-casing or composing may turn a letter into one with a mark,
        # which a token can join to the stop.
        word = piece.rstrip(STOPS)
        if 0 < len(word) < len(piece) and word[-1] < "\u0130" and word[-1].isalnum():
            return self.pieces[word] + self.pieces[piece[len(word):]]
        return self._encode(piece)

    def ids(self, text: str | None) -> bytes:
        """The ids as little-endian bytes; none for a null text."""
        if not text:
            return b""
        if any(map(text.__contains__, UNCLEAR)):
            return self._encode(text)
        if self.ignores_case:
            data = text.encode()
            if not any(map(data.__contains__, CASE_COUNTS)):
                text = data.lower().decode()  # A to Z only
        pieces = self.pieces
        return b"".join([pieces[piece] for piece in self.split(text)])


_made: dict = {}


class Vocabulary:
    """A vocabulary file sent to every executor once, and what each worker process makes of it."""

    def __init__(self, spark: SparkSession, path: str, make: Callable[[bytes], object] = Encoder):
        with open(path, "rb") as f:
            content = f.read()
        self.key, self.make = (xxhash.xxh64_hexdigest(content), make.__name__), make
        self.content: Broadcast = spark.sparkContext.broadcast(content)

    def get(self):
        """This process's encoder; later tasks in the same process find its cache warm."""
        if self.key not in _made:
            _made[self.key] = self.make(self.content.value)
        return _made[self.key]
