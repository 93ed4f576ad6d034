"""Encoding whole texts with a byte-level BPE file of the ``tokenizers`` library, word by word.

The library spends over ten microseconds on every word, whether or not it has
seen it before.  Its byte-level pre-tokenizers never join a word with the white
space after it, so a text can be cut in front of every lone space or line feed
that stands between two visible characters, and the ids of the pieces joined.
Each worker process keeps the ids of the words that it has met, found by 64-bit hashes in
arrays: some 30 bytes for each word, and no Python object but for new ones.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: Unicode white space, as the tokenizers' patterns read ``\s``.
SPACE = "\t-\r \x85\xa0  -     　"
PIECES = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
EDGE_SPACE = re.compile(f"^[{SPACE}]|[{SPACE}]$")
#: Letters below this one are Latin; their case and composed forms need no context.
AFTER_LATIN = "ɐ"
#: Latin letters that keep their place in lower case, and what consists of them.
LATIN = "".join(chr(i) for i in range(0x250) if chr(i).isalpha() and chr(i).lower().isalpha() and i not in (0xAA, 0xB5, 0xBA))
LATIN_WORD = "^[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+$"
#: A run of these after a word is a pre-token of its own.
MARKS = "!#$%&()*+,-./:;=?@[]^_{|}~"

#: Pieces kept as strings in each of two generations, about 200 bytes each.
MAX_CACHED_PIECES = 60_000
#: Words kept in arrays per worker process; then it starts anew.
MAX_WORDS = 1 << 21
#: Characters of text encoded at a time, so that memory follows this figure and not the batch.
CHARS_AT_ONCE = 4_000_000

ODD = np.uint64(0x9E3779B97F4A7C15)
#: Its inverse in 64-bit arithmetic.
INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes, in order,
    take the letters from U+0100.
    """
    visible = {*range(ord("!"), ord("~") + 1), *range(ord("\xa1"), ord("\xac") + 1), *range(ord("\xae"), 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


def latin(letters: str) -> bool:
    """Whether letters are Latin and stay letters in lower case; a capital dotted I gets a combining dot, which cuts words."""
    return letters.isascii() or (max(letters) < AFTER_LATIN and letters.lower().isalpha())


class Pieces(dict):
    """Ids of pieces; a piece that is asked for and missing is encoded and kept.

    When the newer generation is full it becomes the older one, so pieces in use stay.
    """

    def __init__(self, encode: Callable[[str], bytes | None]):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, piece: str) -> bytes | None:
        ids = self.older.get(piece)
        self[piece] = ids = self.encode(piece) if ids is None else ids
        return ids

    def age(self) -> None:
        if len(self) > MAX_CACHED_PIECES:
            self.older = dict(self)
            self.clear()


class WordTable:
    """Ids of words by hash: an open-addressed table that looks up many words at once."""

    def __init__(self) -> None:
        draw = np.random.default_rng(11)
        self.letters = draw.integers(1, 1 << 63, 256, dtype=np.uint64)
        self.keys, self.numbers = np.zeros(2 * MAX_WORDS, np.uint64), np.zeros(2 * MAX_WORDS, np.int32)
        # Pages of these take no memory before they are written.
        self.starts, self.lengths = np.zeros(MAX_WORDS, np.int64), np.zeros(MAX_WORDS, np.int32)
        self.ids, self.words, self.filled = np.zeros(1 << 16, np.uint32), 0, 0

    def hash(self, words: pa.LargeStringArray) -> np.ndarray:
        """A polynomial over the bytes of each word, from sums over all of them."""
        ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
        ends = ends - ends[0]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.letters[data] * np.cumprod(np.full(len(data), ODD)))])
        # Dividing by the power at its start makes a word's hash the same wherever it stands.
        hashes = (sums[ends[1:]] - sums[ends[:-1]]) * np.cumprod(np.full(len(data) + 1, INVERSE))[ends[:-1]]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * ODD + np.diff(ends).astype(np.uint64)
        return np.maximum(hashes ^ (hashes >> np.uint64(29)), 1)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of the words, -1 for those not kept."""
        found, left = np.full(len(hashes), -1), np.arange(len(hashes))
        slots = (hashes % np.uint64(len(self.keys))).astype(np.int64)
        while len(left):
            keys = self.keys[slots]
            hit = keys == hashes[left]
            found[left[hit]] = self.numbers[slots[hit]]
            on = ~hit & (keys != 0)
            left, slots = left[on], (slots[on] + 1) % len(self.keys)
        return found

    def add(self, hashes: np.ndarray, ids: list[bytes | None]) -> np.ndarray:
        """Keep words that are not there yet; returns their numbers."""
        numbers = self.words + np.arange(len(hashes))
        lengths = np.array([-1 if word is None else len(word) // 4 for word in ids], np.int32)
        tokens = np.frombuffer(b"".join([word for word in ids if word]), np.uint32)
        if self.filled + len(tokens) > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.filled], np.zeros(self.filled + len(tokens), np.uint32)])
        self.ids[self.filled:self.filled + len(tokens)] = tokens
        sizes = np.maximum(lengths, 0)
        self.starts[numbers], self.lengths[numbers] = self.filled + np.cumsum(sizes) - sizes, lengths
        self.words, self.filled = self.words + len(ids), self.filled + len(tokens)
        left, slots = np.arange(len(hashes)), (hashes % np.uint64(len(self.keys))).astype(np.int64)
        while len(left):
            free = self.keys[slots] == 0
            self.keys[slots[free]] = hashes[left[free]]
            placed = free & (self.keys[slots] == hashes[left])
            self.numbers[slots[placed]] = numbers[left[placed]]
            left, slots = left[~placed], (slots[~placed] + 1) % len(self.keys)
        return numbers

    def clear(self) -> None:
        self.keys[:] = 0
        self.words = self.filled = 0

    def gather(self, numbers: np.ndarray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Ids of words as bytes, and which of them have none of their own."""
        starts, lengths = self.starts[numbers], self.lengths[numbers]
        sizes = np.maximum(lengths, 0).astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        data = self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(numbers), [None, pa.py_buffer(4 * ends), pa.py_buffer(data)]), lengths < 0


class WordCache:
    """Ids of whole texts as little-endian unsigned 32-bit integers, from an encoder of pieces.

    ``encode_piece`` takes any text.  ``encode_letters`` takes Latin letters alone and
    whether a space stands before them.
    """

    #: Whether upper and lower case have the same ids.
    lower = False

    def __init__(self) -> None:
        self.exact = Pieces(self._encode_exact)  # pieces as they stand in the text
        self.words = Pieces(self._encode_word)  # words without the space before them
        self.table = WordTable()

    def encode_piece(self, piece: str) -> bytes:
        raise NotImplementedError

    def encode_letters(self, letters: str, spaced: bool) -> bytes:
        return self.encode_piece(" " + letters if spaced else letters)

    def encode(self, text: str) -> bytes:
        first, *rest = text.replace("\n", " \n").split(" ")
        self.exact.age()
        self.words.age()
        try:
            if not EDGE_SPACE.search(first):
                return self.exact[first] + b"".join(map(self.words.__getitem__, rest))
        except TypeError:  # a word is None
            pass
        return b"".join(map(self.exact.__getitem__, PIECES.findall(text)))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, with one look-up for each distinct word among them."""
        # Every word must follow a space or a line feed.  A text that starts with neither gets a line feed.
        spaced = [text[:1] == " " for text in texts]
        cut = [text.replace("\n", " \n") for text in texts]
        cut = [text[1:] if after else "\n" + text for text, after in zip(cut, spaced, strict=True)]
        split = pc.split_pattern(pa.array(cut, pa.large_string()), " ")
        words = split.values.dictionary_encode()
        if len(words.dictionary) > MAX_WORDS:
            return [self.encode(text) for text in texts]
        self.exact.age()
        self.words.age()
        ids, no_ids = self._ids_of(words.dictionary)
        pieces = ids.take(words.indices)
        starts = np.frombuffer(split.buffers()[1], np.int32)[:len(texts) + 1]
        uneven = np.concatenate([[0], np.cumsum(no_ids[words.indices.to_numpy()])])[starts]
        ends = np.frombuffer(pieces.buffers()[1], np.int64)[starts].tolist()
        joined, feed = (pieces.buffers()[2] or pa.py_buffer(b"")).to_pybytes(), len(self.exact["\n"])
        return [self.encode(text) if runs else joined[start if after else start + feed:end]
                for text, after, runs, start, end in zip(texts, spaced, np.diff(uneven).tolist(), ends[:-1], ends[1:], strict=True)]

    def _ids_of(self, words: pa.LargeStringArray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Ids of distinct words that follow a space, and which have none of their own.

        Marks after a Latin word are looked up apart from it, so that each word is encoded once.
        """
        stems = pc.utf8_rtrim(words, characters=MARKS)
        plain = pc.match_substring_regex(stems, LATIN_WORD)
        bare = pc.if_else(plain, pc.utf8_lower(stems) if self.lower else stems, words).dictionary_encode()
        ids, no_ids = self.table.gather(self._numbers(bare.dictionary))
        marks = pc.if_else(plain, pc.utf8_ltrim(words, characters=LATIN), "").dictionary_encode()
        mark_ids = pa.array([self.exact[mark] if mark else b"" for mark in marks.dictionary.to_pylist()], pa.large_binary())
        joined = pc.binary_join_element_wise(ids.take(bare.indices), mark_ids.take(marks.indices), pa.scalar(b"", pa.large_binary()))
        return joined, no_ids[bare.indices.to_numpy()]

    def _numbers(self, words: pa.LargeStringArray) -> np.ndarray:
        """Where the table has distinct words; new ones are encoded."""
        hashes = self.table.hash(words)
        numbers = self.table.find(hashes)
        new = np.flatnonzero(numbers < 0)
        if self.table.words + len(new) > MAX_WORDS:
            self.table.clear()
            new = np.arange(len(words))
        if len(new):
            numbers[new] = self.table.add(hashes[new], list(map(self._encode_word, words.take(pa.array(new)).to_pylist())))
        return numbers

    def _encode_exact(self, piece: str) -> bytes:
        if piece.isalpha() and latin(piece):
            return self.encode_letters(piece, spaced=False)
        return self.encode_piece(piece)

    def _encode_word(self, word: str) -> bytes | None:
        """None for what is left of a run of white space, which no word boundary cuts."""
        if word.isalpha() and latin(word):
            return self.encode_letters(word, spaced=True)
        if word[:1] == "\n":
            body = word[1:]
            return None if not body or EDGE_SPACE.search(body) else self.exact["\n"] + self.exact[body]
        stem = word.rstrip(MARKS)
        if stem != word and stem.isalpha() and latin(stem):
            return self.words[stem] + self.exact[word[len(stem):]]
        return None if not word or EDGE_SPACE.search(word) else self.encode_piece(f" {word}")


class WordEncoder(WordCache):
    """Encodes as a byte-level BPE file of the ``tokenizers`` library does."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        normalizer = self.tokenizer.normalizer
        self.lower = normalizer is not None and normalizer.normalize_str("A") == "a"
        # Files that drop white space have no token for a space before a word.
        self.space = self.letters[32] if self.tokenizer.encode(" ", add_special_tokens=False).ids else ""

    def encode_piece(self, piece: str) -> bytes:
        return b"".join([i.to_bytes(4, "little") for i in self.tokenizer.encode(piece, add_special_tokens=False).ids])

    def encode_letters(self, letters: str, spaced: bool) -> bytes:
        """One pre-token, straight from the library's merge model."""
        letters = letters.lower() if self.lower else letters
        if not letters.isascii():  # ASCII letters stand for themselves
            letters = letters.encode().decode("latin-1").translate(self.letters)
        tokens = self.model.tokenize(self.space + letters if spaced else letters)
        return b"".join([token.id.to_bytes(4, "little") for token in tokens])


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this worker process, which outlives a task."""
    return WordEncoder(tokenizer_file)


def in_runs(texts: Iterable[str | None], chars: int = CHARS_AT_ONCE) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``chars`` characters; null texts become empty ones."""
    run, size = [], 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1])
        if size >= chars:
            yield run
            run, size = [], 0
    if run:
        yield run


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
