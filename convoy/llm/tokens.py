"""Token ids of whole texts from a public tokenizer definition, with a cache of word pieces."""

from __future__ import annotations

import os
import re
import sys
from array import array
from functools import lru_cache

#: Characters with the Unicode property White_Space.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
EDGE = re.compile(f"^$|^[{WHITE_SPACE}]|[{WHITE_SPACE}]$")
#: A plain word and the ASCII signs after it; tokenizers split between the two.
WORD_AND_SIGNS = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-/:-@\[-`{-~]*)")


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file, read where the job is planned and sent to the tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class _Uneven(Exception):
    """White space beside a space or line break, which is merged across the cut."""


def _as_bytes(ids: list[int]) -> bytes:
    found = array("I", ids)
    if sys.byteorder == "big":
        found.byteswap()
    return found.tobytes()


class _Pieces(dict):
    """Ids of pieces that follow ``lead`` (a space, or nothing), encoded when first asked for.

    Pieces not asked for since the last but one ``forget`` are encoded again.
    """

    def __init__(self, tokenizer, lead: str):
        super().__init__()
        self.earlier: dict[str, bytes] = {}
        self.tokenizer, self.lead, self.signs = tokenizer, lead, lru_cache(10_000)(self.encode)
        # What the merging model gets for each letter, and for the lead before a word.
        self.letters = str.maketrans({chr(c): self._seen_by_model(chr(c)) for c in range(256) if WORD_AND_SIGNS.match(chr(c) + ".")})
        self.model_lead = self._seen_by_model(lead + "a").removesuffix("a")

    def _seen_by_model(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)[0][0]

    def encode(self, text: str) -> bytes:
        return _as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode_word(self, word: str) -> bytes:
        return _as_bytes([token.id for token in self.tokenizer.model.tokenize(self.model_lead + word.translate(self.letters))])

    def forget(self) -> None:
        self.earlier = dict(self)
        self.clear()

    def __missing__(self, piece: str) -> bytes:
        if (ids := self.earlier.get(piece)) is not None:
            pass
        elif match := WORD_AND_SIGNS.fullmatch(piece):
            ids = self[match[1]] + self.signs(match[2]) if match[2] else self.encode_word(piece)
        elif EDGE.search(piece):
            raise _Uneven
        else:
            ids = self.encode(self.lead + piece)
        self[piece] = ids
        return ids


class CachedTokenizer:
    """Encodes whole texts piece by piece, remembering the ids of up to ``held`` pieces.

    Tokenizers split a text at white space before they merge characters, so a
    piece between single spaces or line breaks has the same ids wherever it
    stands.  Texts with other white space around those, and texts that hold the
    string of a special token, are encoded whole.  Ids are little-endian
    unsigned 32-bit integers, the same as the tokenizer gives by itself.
    """

    def __init__(self, definition: str, held: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.held = held
        self.first, self.later = _Pieces(self.tokenizer, ""), _Pieces(self.tokenizer, " ")
        self.line_break = self.first.encode("\n")
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special_starts = {content[:2] for content in special}
        self.special = re.compile("|".join(map(re.escape, special)), re.IGNORECASE)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; a null has none."""
        if not text:
            return b""
        if any(start in text for start in self.special_starts) and self.special.search(text):
            return self.first.encode(text)
        if 2 * (len(self.later) + len(self.first)) > self.held:
            self.first.forget()
            self.later.forget()
        later, lines = self.later.__getitem__, []
        try:
            for line in text.split("\n"):
                start, *rest = line.split(" ")
                lines.append(self.first[start] + b"".join(map(later, rest)))
        except _Uneven:
            return self.first.encode(text)
        return self.line_break.join(lines)


_loaded: dict[int, CachedTokenizer] = {}


def tokenizer_for(definition: str) -> CachedTokenizer:
    """This Python process's tokenizer for a definition; its cache serves later tasks too."""
    key = hash(definition)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = CachedTokenizer(definition)
    return _loaded[key]
