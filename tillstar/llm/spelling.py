"""Spelling variants: words that differ by one letter, grouped under their most frequent form.

Each word generates all its edits: one letter deleted, or replaced by a later
letter of the alphabet. (An insertion is another word's deletion.) Edits are
looked up in a blocked Bloom filter of the vocabulary with one part for each
word length, which every task holds. Only edits that the filter knows are
shuffled, to an exact join with the vocabulary that removes its few errors.

A filter takes a slice of the vocabulary of bounded size, so the memory of a
task does not grow with the vocabulary; more slices take more passes over it.
Words are texts of Latin-1 letters, so one byte stands for one letter.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.storage import stored
from tillstar.llm.text import mixed

SHORTEST, LEAST_COUNT = 5, 3
# Words in one filter, at about 32 bits each; and edits that are looked up at once.
FILTER_WORDS, LOOKUPS = 4_000_000, 1 << 21
# Different words that a task counts before it hands them on.
COUNTED_WORDS = 400_000

LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)
_LETTER_BYTES = bytes(b if b in set(LETTERS.tolist()) else 0x20 for b in bytes(range(256)).lower())
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)

COUNT_SCHEMA = "word string, n long"
EDIT_SCHEMA = "edit string, word string, n long"


def letter_runs(text: str | None) -> list[bytes]:
    """Maximal runs of letters A-Z, a-z and U+00C0 to U+00FF, as Latin-1 with A-Z lowered."""
    return text.encode("latin-1", "replace").translate(_LETTER_BYTES).split() if text else []


def as_found(doc_id: int, word: bytes) -> bytes:
    """The word itself."""
    return word


def with_slips(doc_id: int, word: bytes) -> bytes:
    """The word, in one of 97 cases without one of its letters; the same for the same document and word.

    Gives clean text a known rate of misspellings, so that grouping can be measured.
    """
    utf8 = word if word.isascii() else word.decode("latin-1").encode()
    h = zlib.crc32(utf8, zlib.crc32(b"%d:" % doc_id))
    at = h % len(word)
    return word if h % 97 else word[:at] + word[at + 1 :]


def counted(batches: Iterator[pa.RecordBatch], reading: Callable[[int, bytes], bytes]) -> Iterator[pa.RecordBatch]:
    """Words of at least ``SHORTEST`` letters with their number, added up within a task."""
    total: Counter = Counter()

    def handed_on() -> pa.RecordBatch:
        batch = pa.record_batch(
            [pa.array([w.decode("latin-1") for w in total], pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"]
        )
        total.clear()
        return batch

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            for word, n in Counter(w for w in letter_runs(text.as_py()) if len(w) >= SHORTEST).items():
                total[reading(doc_id or 0, word)] += n
            if len(total) > COUNTED_WORDS:
                yield handed_on()
    yield handed_on()


def vocabulary(docs: DataFrame, reading: Callable[[int, bytes], bytes] = as_found) -> DataFrame:
    """``word`` and ``n`` of all words with at least ``SHORTEST`` letters and ``LEAST_COUNT`` occurrences."""
    return (
        docs.select("doc_id", "text")
        .mapInArrow(lambda b: counted(b, reading), COUNT_SCHEMA)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where((F.length("word") >= SHORTEST) & (F.col("n") >= LEAST_COUNT))
    )


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the words of each length, with their letters as rows."""
    size = np.array([len(w) for w in words])
    for length in np.unique(size):
        own = np.flatnonzero(size == length)
        yield own, np.frombuffer(b"".join(words[i] for i in own), np.uint8).reshape(len(own), length)


class Filter:
    """A blocked Bloom filter: the length and hash of a word name one 64-bit block and four bits in it."""

    def __init__(self, sizes: dict[int, int]):
        """``sizes`` has the number of words of each length."""
        self.first, self.blocks = np.zeros((2, max(sizes, default=0) + 2), np.int64)
        for length, words in sizes.items():
            self.blocks[length] = words // 2 + 1
        self.first[1:] = np.cumsum(self.blocks)[:-1]
        self.bits = np.zeros(self.blocks.sum(), np.uint64)

    def place(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = mixed(hashes)
        mask = np.zeros(h.shape, np.uint64)
        for shift in (0, 6, 12, 18):
            mask |= np.uint64(1) << ((h >> np.uint64(shift)) & np.uint64(63))
        return self.first[length] + ((h >> np.uint64(24)) % np.uint64(self.blocks[length])).astype(np.int64), mask

    def holds(self, length: int, hashes: np.ndarray) -> np.ndarray:
        if length >= len(self.blocks) or not self.blocks[length]:
            return np.zeros(hashes.shape, bool)
        block, mask = self.place(length, hashes)
        return (self.bits[block] & mask) == mask


def filter_of(words: DataFrame) -> Filter:
    """The filter of a slice of the vocabulary, its blocks put together by Spark."""
    out = Filter({r["length"]: r["count"] for r in words.groupBy(F.length("word").alias("length")).count().collect()})

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [w.encode("latin-1") for w in batch["word"].to_pylist()]
            for _, letters in by_length(texts):
                length = letters.shape[1]
                hashes = (_VALUES[letters] * _powers(_BASE, length)).sum(axis=1, dtype=np.uint64)
                block, mask = out.place(length, hashes)
                yield pa.record_batch([pa.array(block), pa.array(mask.view(np.int64))], ["block", "mask"])

    found = words.select("word").mapInArrow(placed, "block long, mask long").groupBy("block").agg(F.bit_or("mask").alias("mask"))
    table = found.toArrow()
    out.bits[table["block"].to_numpy()] = table["mask"].to_numpy().view(np.uint64)
    return out


def known_edits(words: list[bytes], known: Filter) -> Iterator[tuple[int, bytes]]:
    """Edits of the words that the filter knows: the word's position in ``words`` and the edit, each once."""
    for own, letters in by_length(words):
        length = letters.shape[1]
        powers = _powers(_BASE, length)
        back = np.uint64(pow(_BASE, -1, 1 << 64))
        for at in range(0, len(own) * length, LOOKUPS // len(LETTERS)):
            cells = np.arange(at, min(at + LOOKUPS // len(LETTERS), len(own) * length))
            first, last = cells[0] // length, cells[-1] // length + 1
            parts = np.zeros((last - first, length + 1), np.uint64)
            np.cumsum(_VALUES[letters[first:last]] * powers, axis=1, out=parts[:, 1:])
            row, place = cells // length, cells % length
            letter, whole = letters[row, place], parts[row - first, -1]

            shorter = parts[row - first, place] + (whole - parts[row - first, place + 1]) * back
            # Of equal letters in a row, deleting the first is enough.
            starts = (place == 0) | (letter != letters[row, place - 1])
            for i in np.flatnonzero(starts & known.holds(length - 1, shorter)):
                word = words[own[row[i]]]
                yield own[row[i]], word[: place[i]] + word[place[i] + 1 :]

            change = (_VALUES[LETTERS] - _VALUES[letter][:, None]) * powers[place][:, None]
            found = known.holds(length, whole[:, None] + change) & (LETTERS > letter[:, None])
            for i, other in zip(*np.nonzero(found)):
                word = words[own[row[i]]]
                yield own[row[i]], word[: place[i]] + bytes([LETTERS[other]]) + word[place[i] + 1 :]


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words that differ by exactly one letter, both ways round.

    ``words`` is a stored table of ``word`` and ``n`` with each word once.
    """
    slices = -(-words.count() // FILTER_WORDS) or 1
    edits = None
    for number in range(slices):
        own_slice = lambda word: F.pmod(F.xxhash64(word), F.lit(slices)) == number
        known = filter_of(words.where(own_slice("word")))

        def looked_up(batches: Iterator[pa.RecordBatch], known: Filter = known) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = [w.encode("latin-1") for w in batch["word"].to_pylist()]
                found = list(known_edits(texts, known))
                rows = pa.array([i for i, _ in found], pa.int64())
                edit = pa.array([e.decode("latin-1") for _, e in found], pa.string())
                yield pa.record_batch([edit, batch["word"].take(rows), batch["n"].take(rows)], ["edit", "word", "n"])

        part = words.select("word", "n").mapInArrow(looked_up, EDIT_SCHEMA).where(own_slice("edit"))
        edits = part if edits is None else edits.unionByName(part)
    pairs = edits.join(words.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit")
    both = F.array(
        F.struct("word", F.col("edit").alias("near"), F.col("edit_n").alias("near_n")),
        F.struct(F.col("edit").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.inline(both))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where a word arrives by following ``form`` to the last.

    ``forms`` has each word with a form once, and no circles. Every round
    doubles the length of the steps.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        following = stored(reached.join(further, "root", "left"), "roots")
        if following.where("next is not null").isEmpty():
            return reached
        reached = following.select("word", F.coalesce("next", "root").alias("root"))


def variants(words: DataFrame) -> DataFrame:
    """Group a vocabulary (``word``, ``n``; each word once) by spelling.

    Returns ``word``, ``form`` (the most frequent word one letter away, ties to
    the first in code-point order, if it is at least twice as frequent; else
    null), ``root`` (following forms to the last; the word itself without a
    form), ``n``, ``n_near`` (how many words are one letter away) and
    ``form_n``. Letters outside a-z and U+00C0 to U+00FF raise an error.
    """
    words = stored(words.select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    frequent = F.col("n") * 2 <= -F.col("best.rank")
    judged = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, -F.col("best.rank")).alias("form_n"),
        ),
        "forms",
    )
    return judged.join(roots(judged.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
