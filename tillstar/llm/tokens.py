"""Token ids of whole texts inside Arrow batches.

The vocabulary splits text at white space before anything else, so a text's
ids are the ids of its words in a row. Each distinct word is encoded once and
remembered by the Python worker, within a bound; texts are then put together
from their words' ids by array operations.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VOCABULARY = "word_bpe_49k.json"
MOST_REMEMBERED = 600_000
# Marks that neither join with the letter before them nor belong to a special token.
MARKS = ",.;:!?#$%&*"
LAST_LATIN = "\u024f"


def vocabulary_file() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names, which every node has."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordEncoder:
    """Ids of white-space separated words under one vocabulary file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {"": b""}

    def _encode(self, word: str) -> bytes:
        # Letters and the marks after them are encoded apart by the vocabulary's own rules.
        stem = word.rstrip(MARKS)
        if stem != word and stem[-1:].isalpha() and stem[-1] <= LAST_LATIN:
            return self._ids(stem) + self._ids(word[len(stem) :])
        if word.isascii() and word.isalpha():  # one piece: no rule splits or changes it
            ids = [t.id for t in self.model.tokenize(word.lower())]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return array("i", ids).tobytes()

    def _ids(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            ids = self.known[word] = self._encode(word)
        return ids

    def encode(self, column: pa.Array, end: int) -> Iterator[np.ndarray]:
        """The ids of every text (null: empty), each followed by ``end``."""
        if len(self.known) > MOST_REMEMBERED:
            self.known = {"": b""}
        words = pc.ascii_split_whitespace(pc.fill_null(column, ""))
        own = words.flatten()
        # Lower case is what the vocabulary is made of; plain words in it are fewer. In others, case may
        # tell a special token from text, or a letter that joins with the mark after it.
        coded = pc.if_else(pc.ascii_is_alpha(own), pc.ascii_lower(own), own).dictionary_encode()
        known = self.known
        ids = [known[w] if w in known else self._ids(w) for w in coded.dictionary.to_pylist()]
        flat = np.frombuffer(b"".join(ids), np.int32)
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        first = np.cumsum(size) - size
        codes = coded.indices.to_numpy(zero_copy_only=False)
        n = size[codes]
        ends = np.cumsum(n)
        total = int(ends[-1]) if len(ends) else 0
        out = flat[np.repeat(first[codes] - (ends - n), n) + np.arange(total)]
        edges = np.concatenate([[0], ends])[np.cumsum([0, *pc.list_value_length(words).to_pylist()])]
        for a, b in zip(edges, edges[1:]):
            yield np.append(out[a:b], np.int32(end))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, which serves all its tasks."""
    return WordEncoder(path)
