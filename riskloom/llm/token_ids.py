"""Token ids of whole texts, through a cache of already encoded pieces.

Tokenizers that never join characters across certain boundaries give the same ids
for a text as for its pieces one after the other.  Most pieces of a text are common
words, so each worker remembers what it has encoded and sends only new pieces to
the tokenizer.  Ids are unsigned little-endian 32-bit numbers, held as bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np

#: Pieces that one worker remembers; when full it starts afresh.
CACHED_PIECES = 600_000


class PieceCache:
    """Remembers the ids of pieces, as bytes."""

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]]):
        self.encode = encode
        self.known: dict[str, bytes] = {}

    def ids(self, pieces: list[str]) -> bytes:
        new = [p for p in set(pieces) if p not in self.known]
        if new:
            if len(self.known) + len(new) > CACHED_PIECES:
                self.known = {}
                new = list(set(pieces))
            self.known.update(zip(new, (np.array(x, dtype="<u4").tobytes() for x in self.encode(new))))
        return b"".join(map(self.known.__getitem__, pieces))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every worker."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: A Latin word with at most one stop or comma after it.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)").fullmatch


class WordTokenizer:
    """Ids of single words by a tokenizer that lower-cases and parts words from marks.

    A plain Latin word needs none of the tokenizer's normalising and cutting, which cost more than
    the merges, so it goes to the merge model at once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.merges = self.tokenizer.model.tokenize
        self.to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.marks = {"": [], **{m: self.whole([m])[0] for m in ".,"}}

    def whole(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)] if words else []

    def plain(self, word: str, mark: str) -> list[int]:
        word = word.lower()
        return [t.id for t in self.merges(word if word.isascii() else self.to_bytes(word)[0][0])] + self.marks[mark]

    def encode(self, words: list[str]) -> list[list[int]]:
        found = [PLAIN(w) for w in words]
        others = iter(self.whole([w for w, m in zip(words, found) if not m]))
        return [self.plain(m[1], m[2]) if m else next(others) for m in found]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> Callable[[str | None], bytes]:
    """The ids of a text by a tokenizer of the kind that `WordTokenizer` takes."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
    cache = PieceCache(WordTokenizer(path).encode)
    return lambda text: cache.ids((text or "").replace("\n", " ").split(" "))
