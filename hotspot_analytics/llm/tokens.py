"""Token ids of whole texts from public tokenizer files, with repeated words encoded once."""

from __future__ import annotations

import json
import os
import re
import struct

#: A space that a non-space follows. The supported tokenizers always break there.
_BREAK = re.compile(r" (?=\S)")
_OTHER_SPACE = re.compile(r" (?:\s|\Z)")
#: Latin letters, then ASCII marks other than the apostrophe: two pre-tokens.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
#: Two pieces around a line break that no other white space touches.
_LINES = re.compile(r"(.*\S)\n(\S.*)", re.DOTALL)


#: Longer pieces, as in text without spaces, are encoded anew each time, which bounds the memory of caches.
LONGEST_KEPT = 64


def load_tokenizer(path: str):
    """The tokenizers library's reader for a .json file, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


def byte_letters() -> dict[int, int]:
    """Code point that byte-level vocabularies write for each byte.

    Printable bytes stand for themselves, the others for the code points from 256 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return {byte: byte if byte in shown else next(hidden) for byte in range(256)}


class TextEncoder(dict):
    """Encodes texts as the library does, without special tokens around them.

    Supports byte-level BPE files that break before the last space ahead of a
    word, and word BPE files that drop white space. As both always break at such
    a space, the ids of a piece between two of them depend on that piece alone;
    this dict keeps them (little-endian 32-bit) for at most `limit` short pieces, under
    the piece with the character before it. Any other file is encoded text by text.
    """

    def __init__(self, path: str, limit: int = 500_000):
        super().__init__()
        self.library = load_tokenizer(path)
        self.limit = limit
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        steps = (parts["pre_tokenizer"] or {}).get("pretokenizers", [parts["pre_tokenizer"]])
        self.drops_space = len(steps) == 2 and steps[0].get("behavior") == "Removed"
        byte_level = (len(steps) == 1 and parts["normalizer"] is None and bool(steps[0])
                      and steps[0]["type"] == "ByteLevel" and steps[0]["use_regex"]
                      and not steps[0]["add_prefix_space"])
        self.by_piece = self.drops_space or byte_level
        self.model = self.library.model
        self.letters = byte_letters()
        self.space = "" if self.drops_space else chr(self.letters[ord(" ")])
        self.line_start = StartOfLine(self)

    def __missing__(self, piece: str) -> bytes:
        plain = _PLAIN.fullmatch(piece)
        if plain and plain[2]:
            ids = self[plain[1]] + self.line_start[plain[2]]
        elif plain:
            ids = self.word(piece, self.space)
        elif lines := _LINES.fullmatch(piece):
            ids = self[lines[1]] + self.line_start["\n"] + self.line_start[lines[2]]
        else:
            ids = self.whole(" " + piece)
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = ids
        return ids

    def word(self, word: str, before: str = "") -> bytes:
        """Ids of one pre-token: Latin letters or ASCII marks."""
        if self.drops_space:
            word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        ids = [token.id for token in self.model.tokenize(before + word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def whole(self, text: str) -> bytes:
        ids = self.library.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        """The ids of the text, four bytes each; none for a null or empty text."""
        if not text:
            return b""
        if not self.by_piece:
            return self.whole(text)
        first, *rest = self.split(text)
        return self.line_start[first] + b"".join(map(self.__getitem__, rest))

    @staticmethod
    def split(text: str) -> list[str]:
        """The text cut at, and without, each space that a non-space follows."""
        return _BREAK.split(text) if _OTHER_SPACE.search(text) else text.split(" ")


class StartOfLine(dict):
    """Ids of pieces that no space stands before."""

    def __init__(self, encoder: TextEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        plain = _PLAIN.fullmatch(piece)
        if plain and plain[2]:
            ids = self[plain[1]] + self[plain[2]]
        elif plain:
            ids = self.encoder.word(piece)
        elif lines := _LINES.fullmatch(piece):
            ids = self[lines[1]] + self["\n"] + self[lines[2]]
        else:
            ids = self.encoder.whole(piece)
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= self.encoder.limit // 4:
                self.clear()
            self[piece] = ids
        return ids
