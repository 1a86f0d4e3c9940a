"""Token ids of whole texts with a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

#: A mark that separates words while many of them are encoded in one call.
MARK = "\x01"
#: ``str.split`` breaks at these characters, the library's white space does not hold them.
NOT_WHITE_SPACE = re.compile("[\x1c-\x1f]")

#: The text rules of a vocabulary whose Latin words may skip the library's general machinery.
LATIN_RULES = {
    "normalizer": ["NFC", "Replace", "Lowercase"],
    "split": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
}
#: White space, printable ASCII and composed Latin letters, without the one letter whose lower case is two.
LATIN_TEXT = re.compile("[\t-\r -~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]*")
#: The same split for lower-cased texts of these characters.
LATIN_SPLIT = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[^\\W\\d_]+|[0-9]|(?:[^\\w\\s]|_)+")
#: Byte-level vocabularies write bytes as characters: printable ones as themselves, the rest from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: chr(b) for b in PRINTABLE} | {
    b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}


def _has_latin_rules(library: Tokenizer) -> bool:
    rules = json.loads(library.to_str())
    before, split = rules["normalizer"] or {}, (rules["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
    return ([x["type"] for x in before.get("normalizers", [])] == LATIN_RULES["normalizer"]
            and [x.get("type") for x in split] == ["Split", "ByteLevel"]
            and split[0]["pattern"].get("Regex") == LATIN_RULES["split"] and split[0]["invert"]
            and split[0]["behavior"] == "Removed" and not split[1]["add_prefix_space"])


class TextEncoder:
    """Encodes texts as the library does, but each distinct word only once per worker.

    A vocabulary whose pre-tokenizer drops white space gives a text the ids of its words one after
    the other, so ids are looked up by word. Words of Latin texts go straight to the vocabulary's
    merges; the others are encoded by the library, many in one call. Vocabularies that keep white
    space, and texts with control characters that only Python takes for white space, go through the
    library as a whole. Known words are forgotten beyond ``max_words``, which bounds the memory and
    changes no result. Strings of special tokens are ordinary text.
    """

    def __init__(self, path: str, max_words: int = 500_000):
        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        self.model = self.library.model
        self.max_words = max_words
        self.words: dict[str, bytes] = {}
        self.by_word = self._whole("a b  c!\n") == b"".join(map(self._whole, ("a", "b", "c!")))
        self.latin = self.by_word and _has_latin_rules(self.library)
        mark = np.frombuffer(self._whole(MARK), "<u4")
        self.mark = int(mark[0]) if len(mark) == 1 else None

    @property
    def vocabulary_size(self) -> int:
        return self.library.get_vocab_size()

    def _whole(self, text: str) -> bytes:
        return np.asarray(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _split(self, text: str) -> list[str] | None:
        if self.latin and LATIN_TEXT.fullmatch(text):
            return LATIN_SPLIT.findall(text.lower())
        return None if NOT_WHITE_SPACE.search(text) else text.split()

    def _learn(self, words: list[str]) -> None:
        """Encode words, each as if it were a text."""
        others = []
        for word in words:
            if self.latin and word.isalpha() and word.islower() and LATIN_TEXT.fullmatch(word):
                chars = word if word.isascii() else "".join(map(BYTE_CHARS.__getitem__, word.encode()))
                self.words[word] = array("I", [token.id for token in self.model.tokenize(chars)]).tobytes()
            elif self.mark is None or MARK in word:
                self.words[word] = self._whole(word)
            else:
                others.append(word)
        for start in range(0, len(others), 2000):
            group = others[start:start + 2000]
            ids = np.frombuffer(self._whole(f" {MARK} ".join(group)), "<u4")
            ends = np.append(np.flatnonzero(ids == self.mark), len(ids))
            if len(ends) != len(group):
                raise ValueError("the vocabulary does not keep the separating mark apart")
            begin = 0
            for word, end in zip(group, ends.tolist()):
                self.words[word] = ids[begin:end].tobytes()
                begin = end + 1

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return [self._whole(t) for t in texts]
        split = [self._split(t) for t in texts]
        if len(self.words) > self.max_words:
            self.words.clear()
        new = set().union(*(w for w in split if w)).difference(self.words)
        self._learn(list(new))
        return [self._whole(t) if w is None else b"".join(map(self.words.__getitem__, w))
                for t, w in zip(texts, split)]


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a vocabulary file; later tasks of the same worker use it again."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
