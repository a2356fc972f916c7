"""Token ids of many texts from a public tokenizer file."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

END_ID = 2
_MOST_KEPT = 750_000  # stretches, and as many words; about 300 MB together
# Neither kind of tokenizer lets a token begin before a blank and go on behind it, so a text may
# be cut in front of blanks.  Blanks other than these two can merge with their neighbours.
_STRETCH = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
_OTHER_BLANK = re.compile(r"[^\S \n]")
# Nor does a token reach from a letter or digit into the punctuation behind it.  The capital i with
# a dot is no such letter: in lower case it ends with an accent, which counts as punctuation.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ſ"
_MARKED = re.compile(rf"(.*[0-9{_LETTERS}α-ωА-я])([!-/:-@\[-`{{-~]+)", re.DOTALL)
_PLAIN_WORD = re.compile(rf" ?[{_LETTERS}]+")


class _Kept(dict):
    """Results of a function by its argument.  Frequent arguments come early and stay."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self._find = find

    def __missing__(self, key: str) -> bytes:
        found = self._find(key)
        if len(self) < _MOST_KEPT:
            self[key] = found
        return found


class TokenEncoder:
    """Encodes texts; a worker tokenizes each frequent word once, whatever punctuation follows it."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self._model = self._tokenizer.model
        normalizer = self._tokenizer.normalizer
        self._folds_case = normalizer is not None and normalizer.normalize_str("A") == "a"
        # How the model's vocabulary writes blanks and letters; blanks that it leaves out only part words.
        self._spelling = {
            ord(c): "".join(part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(c))
            for c in map(chr, range(0x180)) if c == " " or _PLAIN_WORD.fullmatch(c)}
        self._drops_blanks = not self._spelling[ord(" ")]
        self._words = _Kept(self._encode_word)
        self._stretches = _Kept(self._encode_stretch)

    def _encode_text(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_word(self, word: str) -> bytes:
        if not _PLAIN_WORD.fullmatch(word):
            return self._encode_text(word)
        # Nothing to compose or to cut, so the model can take it at once.
        spelled = (word.lower() if self._folds_case else word).translate(self._spelling)
        return b"".join([token.id.to_bytes(4, "little") for token in self._model.tokenize(spelled)])

    def _encode_stretch(self, stretch: str) -> bytes:
        marked = _MARKED.fullmatch(stretch)
        word, marks = marked.groups() if marked else (stretch, "")
        if self._folds_case and word.isascii():
            word = word.lower()
        return self._words[word] + self._words[marks] if marks else self._words[word]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers, the end id last."""
        end = END_ID.to_bytes(4, "little")
        out = []
        for text in texts:
            text = text or ""
            if self._drops_blanks:
                ids = b"".join(map(self._stretches.__getitem__, text.replace("\n", " ").split(" ")))
            elif _OTHER_BLANK.search(text):
                ids = self._encode_text(text)
            else:
                ids = b"".join(map(self._stretches.__getitem__, _STRETCH.findall(text)))
            out.append(ids + end)
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """The worker's encoder for a tokenizer file."""
    return TokenEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
