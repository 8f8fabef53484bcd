"""Fast token ids of whole texts."""

from __future__ import annotations

import array
import os
import re
import sys

SPLIT = re.compile(r" (?=\S)").split
LOOSE_SPACE = re.compile(r" (?!\S)").search
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)").fullmatch

# Byte-level vocabularies write each byte as one character: printable bytes
# as themselves, the others as characters from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in PRINTABLE)}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encode texts with a ``tokenizers`` file, one distinct word at a time.

    A word and the space before it never share a token with the text in front
    of that space in the byte-level and word-end vocabularies this is made
    for, so ids of words can be kept and joined. About ``keep`` words are kept at
    most; beyond that, the half met last goes, as frequent words are met first. Ids come as little-endian unsigned 32-bit
    integers. A text that names a special token is encoded as a whole.
    """

    def __init__(self, path: str, keep: int = 150_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        normal = self.tokenizer.normalizer
        self.lower = normal is not None and normal.normalize_str("A") == "a"
        self.space = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]
        self.keep = keep
        self.words = _Words(self)
        self.ends: dict[str, bytes] = {"": b""}
        self.line_break = self.ids("\n")

    def ids(self, text: str) -> bytes:
        return _little(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def word(self, word: str) -> bytes:
        """Ids of a word with what stands before it: a space, or the line break it
        starts with. A word of Latin letters is one piece to the vocabulary and
        skips the text pipeline."""
        new_line = word[0] == "\n"
        plain = PLAIN_WORD(word, int(new_line))
        if not plain:
            return self._parts(word)
        letters, end = plain.groups()
        if end:
            if end not in self.ends:
                self.ends[end] = self.ids(end)
            return self.words["\n" * new_line + letters] + self.ends[end]
        if self.lower:
            letters = letters.lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        ids = _little([token.id for token in self.model.tokenize(letters if new_line else self.space + letters)])
        return self.line_break + ids if new_line else ids

    def _parts(self, word: str) -> bytes:
        """Ids of a word that is not plain. A single line break within it never
        shares a token with what is on either side."""
        parts = re.split(r"(?<=\S)(?=\n\S)", word)
        if len(parts) > 1:
            return b"".join(map(self.words.__getitem__, parts))
        return self.ids(word if word[0] == "\n" else " " + word)

    def encode(self, text: str) -> bytes:
        if any(name in text for name in self.special):
            return self.ids(text)
        first, *rest = SPLIT(text) if LOOSE_SPACE(text) else text.split(" ")
        parts = [self.ids(first)] if first else []
        for at in range(0, len(rest), 100_000):
            if len(self.words) > self.keep:
                while len(self.words) > self.keep // 2:
                    self.words.popitem()
            parts.append(b"".join(map(self.words.__getitem__, rest[at:at + 100_000])))
        return b"".join(parts)


def _little(ids: list[int]) -> bytes:
    out = array.array("I", ids)
    if sys.byteorder == "big":
        out.byteswap()
    return out.tobytes()


class _Words(dict):
    """Ids of words, found when first asked for."""

    def __init__(self, encoder: TextEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self.encoder.word(word)
        return found


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """One encoder for each file and Python worker."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
