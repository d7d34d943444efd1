"""Token ids of texts with a public tokenizer file."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, normalizers, pre_tokenizers

KNOWN_BYTES = 96 << 20
"""About the memory for words whose ids a worker keeps; beyond it the store starts anew."""
LETTERS = string.ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
"""Lower-case letters of which plain words are made."""
PROBES = [*LETTERS, LETTERS, "one", "unseenwordofletters", "élève"]
"""Words that show whether a tokenizer leaves plain words as they are."""
WORD_BYTES = 170
"""About what a kept word takes beside its characters and ids."""


class LetterEncoder:
    """Ids of words made of :data:`LETTERS`, many in one call.

    Nothing in such words is to be normalised or split, so the tokenizer's model gets
    them as they are. Where a word's ids end is seen from the model's mark for it."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.normalizer = normalizers.Sequence([])
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), as_bytes])
        mark = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(1 + max(vocabulary.values(), default=0), bool)
        self.last[[number for token, number in vocabulary.items() if mark and token.endswith(mark)]] = True

    def encode(self, words: list[str]) -> list[bytes] | None:
        """Each word's ids, or none if the model doesn't mark where all of them end."""
        found, = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.asarray(found.ids, "<u4")
        ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
        if len(ends) != len(words) or ends[-1] != ids.nbytes:
            return None
        joined = ids.tobytes()
        return [joined[start:end] for start, end in zip([0, *ends], ends)]


class TextEncoder:
    """Ids of whole texts, without special tokens, as little-endian unsigned
    32-bit integers.

    If the tokenizer drops white space, words on either side of a space or line
    break cannot influence each other. Texts are then encoded word by word, and
    each distinct word only once; the ids are those of the whole text. If it also
    parts words from the signs after them and ignores case, a word's ids are put
    together from those of its plain form and of the signs. Plain forms of
    common letters are encoded together."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {"": b""}
        self.size = 0
        self.by_word = self._ids("One t\nwo  ") == self._ids("One") + self._ids("t") + self._ids("wo")
        self.by_core = self._ids("One.### tWo,") == b"".join(map(self._ids, ("one", ".###", "two", ",")))
        self.letters = LetterEncoder(tokenizer_json)
        self.by_letters = self.letters.encode(PROBES) == [self._ids(word) for word in PROBES]

    def _ids(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        if self.by_letters:
            plain = [word for word in words if word and not word.strip(LETTERS)]
            ids = self.letters.encode(plain) if plain else None
            if ids:
                self._keep(zip(plain, ids))
                words = [word for word in words if word not in self.known]
        if words:
            found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
            self._keep(zip(words, (array("I", x.ids).tobytes() for x in found)))

    def _keep(self, found: Iterable[tuple[str, bytes]]) -> None:
        for word, ids in found:
            self.known[word] = ids
            self.size += len(word) + len(ids) + WORD_BYTES

    def _parts(self, word: str) -> tuple[str, str]:
        """A word's plain form and the signs after it, if they are encoded apart.
        A word is not plain if its lower case ends in a combining mark, as that
        of ``\u0130`` does: the tokenizer takes marks for signs."""
        core = word.rstrip(string.punctuation)
        lower = core.lower()
        if not lower.isalpha():
            return word, ""
        return core if lower.strip(LETTERS) else lower, word[len(core):]

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self._ids(text)
        if self.size > KNOWN_BYTES:
            self.known, self.size = {"": b""}, 0
        words = text.replace("\n", " ").split(" ")
        new = [word for word in set(words) if word not in self.known]
        if new and self.by_core:
            parts = [self._parts(word) for word in new]
            self._learn([part for part in {part for pair in parts for part in pair} if part not in self.known])
            whole = [(word, core, signs) for word, (core, signs) in zip(new, parts) if word not in self.known]
            self._keep((word, self.known[core] + self.known[signs]) for word, core, signs in whole)
        elif new:
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of a tokenizer file's content, kept while the worker lives.
    It stays on the one core that Spark counts for a task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """A tokenizer file's content, to be sent to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoded(texts: Iterator[bytes | None], tokenizer_json: str, end_id: int) -> Iterator[bytes]:
    """Each text's ids and ``end_id``; null is empty."""
    encoder, end = text_encoder(tokenizer_json), np.asarray([end_id], "<u4").tobytes()
    for text in texts:
        yield encoder.encode((text or b"").decode("utf-8", "replace")) + end
