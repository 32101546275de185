"""Token ids of whole texts, for use inside Spark's Python workers."""

from __future__ import annotations

import functools
import os
import string
from array import array

import numpy as np

SIGNS = string.punctuation
ID_BYTES = 4  # ids are handled as little-endian unsigned 32-bit integers


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """Encodes texts with a tokenizers file and remembers words it has seen.

    A byte-level tokenizer never joins a space to the word before it, so the
    ids of a text are those of its space-separated words put together, and
    each word has to be encoded only once. Texts with white space other than
    single spaces between words, and tokenizers of other kinds, are encoded
    whole. The result is always that of encoding the whole text.
    """

    def __init__(self, path: str, max_words: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.vocab_size = self.tokenizer.get_vocab_size()
        before = self.tokenizer.pre_tokenizer
        self.by_word = (isinstance(before, pre_tokenizers.ByteLevel) and not before.add_prefix_space
                        and self.tokenizer.normalizer is None)
        self.opens_word = np.zeros(self.vocab_size, bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.opens_word[i] = token.startswith("Ġ")  # how a leading space is written
        self.max_words = max_words
        self.words: dict[str, bytes | None] = {}
        self.first_words: dict[str, bytes | None] = {}
        self.signs: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encode new words; None marks those that need their context.

        Letters and the signs after them are always separate tokens, so a word
        with a comma costs no more than the comma once the word is known.
        """
        if len(self.words) + len(words) > self.max_words:
            self.words.clear()
        bare, with_signs = set(), []
        for w in words:
            letters = w.rstrip(SIGNS)
            if not w or w[0].isspace() or w[-1].isspace():
                self.words[w] = None
            elif letters != w and letters.isalpha():
                with_signs.append((w, letters, w[len(letters):]))
                if letters not in self.words:
                    bare.add(letters)
            else:
                bare.add(w)
        # A run of plain letters is one unit of the tokenizer's model and can go to it directly.
        tokenize = self.tokenizer.model.tokenize
        for w in [w for w in bare if w.isascii() and w.isalpha()]:
            self.words[w] = array("I", [t.id for t in tokenize(f"Ġ{w}")]).tobytes()
            bare.remove(w)
        if bare:
            self._encode_words(list(bare))
        for w, letters, signs in with_signs:
            if signs not in self.signs:
                self.signs[signs] = self.whole(signs)
            self.words[w] = self.words[letters] + self.signs[signs]

    def _encode_words(self, words: list[str]) -> None:
        """Encode words in one go; each one's ids begin where a token has a leading space."""
        ids = np.array(self.tokenizer.encode(" " + " ".join(words), add_special_tokens=False).ids, "<u4")
        starts = np.flatnonzero(self.opens_word[ids])
        if len(starts) != len(words):
            self.words.update((w, self.whole(" " + w)) for w in words)
            return
        data, cuts = ids.tobytes(), (np.append(starts, len(ids)) * ID_BYTES).tolist()
        self.words.update((w, data[a:b]) for w, a, b in zip(words, cuts, cuts[1:]))

    def _first(self, word: str) -> bytes | None:
        if word not in self.first_words:
            if len(self.first_words) > self.max_words // 8:
                self.first_words.clear()
            bad = not word or word[0].isspace() or word[-1].isspace()
            self.first_words[word] = None if bad else self.whole(word)
        return self.first_words[word]

    def encode(self, texts: list[str], group: int = 64) -> list[bytes]:
        """The ids of each text; groups of texts share one call for new words."""
        if not self.by_word:
            return [self.whole(t) for t in texts]
        out = []
        for at in range(0, len(texts), group):
            some = texts[at:at + group]
            split = [t.split(" ") for t in some]
            used = set().union(*(s[1:] for s in split))
            new = used.difference(self.words)
            if len(self.words) + len(new) > self.max_words:
                new = used  # the store is emptied first
            self._learn(new)
            for text, words in zip(some, split):
                parts = [self._first(words[0]), *map(self.words.__getitem__, words[1:])]
                out.append(self.whole(text) if None in parts else b"".join(parts))
        return out


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per Python worker, kept between tasks."""
    return TextEncoder(path)
