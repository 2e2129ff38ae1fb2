"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: A run of white space with the word after it, or white space at the end.
_PIECES = re.compile(r"\s*\S+|\s+").findall
_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
#: Finds white space other than single spaces and line feeds between words.
_ODD_SPACE = f"[ \n](?:[ \n]|\\z)|[{_SPACE.replace(' ', '').replace('\n', '')}]"
#: Stands between the pieces of a text that are looked up.
CUT = "\x1f"
#: Characters of text whose pieces are looked up at once.
_AT_ONCE = 1 << 21
#: Signs after a word that the tokenizers always cut off from it.
_STOPS = string.punctuation
#: White space to Python, but ordinary signs to the tokenizers' own patterns.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
#: Encoded words in each of the two halves of a worker's memory, about 16 MB a half.
_KEPT_WORDS = 100_000
#: Finds words of Latin letters alone that have one lower case, wherever they stand.
_LATIN = re.compile(f"[{''.join(c for c in map(chr, range(0x250)) if c.isalpha() and c != 'İ')}]+").fullmatch
_PROBES = ("a", "Tokens", "of", "Wörter,", "ÉTÉ.", "naïve?!", "zzyzxq|")


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if it can be seen, else one from 256 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in seen]
    return {b: chr(b) for b in seen} | {b: chr(256 + k) for k, b in enumerate(hidden)}


_FORMATS = [struct.Struct(f"<{n}I").pack for n in range(32)]


def _packed(ids: list[int]) -> bytes:
    n = len(ids)
    return _FORMATS[n](*ids) if n < 32 else struct.pack(f"<{n}I", *ids)


class Words(dict):
    """Ids of words, each found when it is first asked for."""

    def __init__(self, find, old: dict[str, bytes] | None = None):
        self._find, self._old = find, old or {}

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self._old.get(word) or self._find(word)
        return found

    def renewed(self, most: int) -> Words:
        """These words, or once there are more than ``most`` an empty table that takes over those still asked for."""
        if len(self) <= most:
            return self
        self._old = {}
        return Words(self._find, self)


def oddly_spaced(texts: list[str]) -> list[bool]:
    """Which texts have white space other than single spaces and line feeds between words."""
    return pc.match_substring_regex(pa.array(texts, pa.large_string()), _ODD_SPACE).to_pylist()


def joined_ids(texts: list[str], known: Words) -> list[bytes]:
    """The ids of texts whose pieces are set apart by ``CUT``; each distinct piece is looked up once."""
    pieces = pc.split_pattern(pa.array(texts, pa.large_string()), CUT)
    each = pieces.flatten().dictionary_encode()
    found = pa.array(list(map(known.__getitem__, each.dictionary.to_pylist())), pa.large_binary()).take(each.indices)
    _, ends, ids = found.buffers()
    at = np.frombuffer(ends, np.int64)[pieces.offsets.to_numpy()].tolist()
    raw = memoryview(ids or b"")
    return [bytes(raw[i:j]) for i, j in zip(at, at[1:])]


def in_parts(texts: Iterable[str | None], most: int = _AT_ONCE) -> Iterator[list[str | None]]:
    """The texts in lists, each of which ends with the text that brings it to ``most`` characters."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part


class TextEncoder:
    """Encodes texts with a tokenizer that never joins a word to the white space after it.

    That holds for byte-level BPE and for all tokenizers that split texts at
    white space first, so a text's ids are the ids of its words in a row.
    Names of special tokens that occur in a text give the special tokens, as the
    tokenizer has it by default, or are ordinary text if ``plain`` is set. Words of
    plain Latin letters go straight to the vocabulary's merges, if that gives
    some probes the same ids as the whole tokenizer does.
    """

    def __init__(self, path: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = plain
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._special = () if plain else tuple(t.content for t in added)
        self._merge, self._letters = self._tokenizer.model.tokenize, byte_letters()
        self._space = self._letters[ord(" ")]
        self._stops = Words(self._whole)
        self._known = Words(self._word)
        self._lowers = self._whole("A") == self._whole("a")
        drops_space = self._whole(" a") == self._whole("a") == self._whole("\na\n")
        self._drops_space = drops_space
        self._merges = True
        before = ("",) if drops_space else ("", " ", "\n")
        self._merges = all(self._word(b + p) == self._whole(b + p) for p in _PROBES for b in before)

    def vocabulary(self) -> dict[str, int]:
        """The id of each token, special ones included."""
        return self._tokenizer.get_vocab(with_added_tokens=True)

    def _whole(self, text: str) -> bytes:
        return _packed(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)

    def _word(self, piece: str) -> bytes:
        """The ids of a word with the white space before it."""
        if not self._merges:
            return self._whole(piece)
        if piece[:1] == "\n" and piece[1:2].isalpha():
            return self._stops["\n"] + self._known[piece[1:]]
        word = piece.rstrip(_STOPS)
        if not _LATIN(word, word[:1] == " "):
            return self._whole(piece)
        if self._lowers:
            word = word.lower()
        if word != piece:  # the same word may be known without stops or in lower case
            return self._known[word] + (self._stops[piece[len(word):]] if len(word) < len(piece) else b"")
        return self._merged(word)

    def _merged(self, word: str) -> bytes:
        """The ids of a word of letters, with a space before it or none."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self._letters)
        elif word[0] == " ":
            word = self._space + word[1:]
        return _packed([t.id for t in self._merge(word)])

    def _cut(self, texts: list[str]) -> list[str]:
        """The texts with ``CUT`` between words, each with the white space before it if that counts."""
        if self._drops_space:
            return [CUT.join(t.split()) for t in texts]
        return [CUT.join(_PIECES(t)) if odd else t.replace(" ", CUT + " ").replace("\n", CUT + "\n")
                for t, odd in zip(texts, oddly_spaced(texts))]

    def each(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for null."""
        whole = (*_SEPARATORS, *self._special)
        for part in in_parts(texts):
            self._known = self._known.renewed(_KEPT_WORDS)
            alone = {i: self._whole(t) for i, t in enumerate(part) if t and any(s in t for s in whole)}
            found = joined_ids(self._cut(["" if i in alone else t or "" for i, t in enumerate(part)]), self._known)
            yield from (alone.get(i, ids) for i, ids in enumerate(found))

    def ids(self, text: str | None) -> bytes:
        """The ids of one text."""
        return next(self.each([text]))


@lru_cache(maxsize=2)
def text_encoder(path: str, plain: bool = False) -> TextEncoder:
    """This worker's encoder for the tokenizer file at ``path``."""
    return TextEncoder(path, plain)
