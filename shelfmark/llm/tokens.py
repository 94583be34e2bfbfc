"""Token ids of whole texts, by a ``tokenizers`` vocabulary file.

The library spends microseconds on each word, and a corpus repeats most of its
words, so each Python worker remembers the ids of the words it has met.  Blanks
and line feeds always end a token in these vocabularies, which makes the ids of
a text the ids of its words one after another: the result is that of encoding
the whole text at once.

DataFrames carry ids as binary: unsigned 32-bit integers, little-endian.
"""

from __future__ import annotations

from functools import cache

import numpy as np

# Words one worker remembers; beyond that it forgets them all and starts again.
REMEMBERED_WORDS = 900_000


def id_dtype(vocabulary_size: int) -> np.dtype:
    """Two bytes an id where the vocabulary allows it, else four."""
    return np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")


class WordIds(dict):
    """Ids of one word as bytes of ``dtype``, looked up or else encoded."""

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.dtype = id_dtype(self.tokenizer.get_vocab_size())
        self.byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        # Words of plain letters can skip the normaliser and the splitter if
        # this vocabulary lower-cases them and has a byte-level alphabet.
        probes = ("a", "Reading", "qzxv", "Été", "straße")
        self.plain = all(self._plain_ids(w) == self._whole_ids(w) for w in probes)

    def _whole_ids(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _plain_ids(self, word: str) -> list[int]:
        word = word.lower()
        if not word.isascii():
            word = self.byte_level.pre_tokenize_str(word)[0][0]
        return [token.id for token in self.tokenizer.model.tokenize(word)]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if self.plain and word[-1:] in (".", ",") and word[:-1].isalpha():
            found = self[word] = self[word[:-1]] + self[word[-1]]
            return found
        plain = self.plain and word.isalpha() and max(word) <= "ÿ"
        ids = self._plain_ids(word) if plain else self._whole_ids(word)
        found = self[word] = np.array(ids, self.dtype).tobytes()
        return found


@cache
def word_ids(tokenizer_path: str) -> WordIds:
    """One memory per vocabulary and Python worker."""
    return WordIds(tokenizer_path)


def encode(text: str | None, words: WordIds) -> np.ndarray:
    """Ids of a whole text; a null text has none."""
    if not text:
        return np.empty(0, words.dtype)
    return np.frombuffer(b"".join(map(words.__getitem__, text.replace("\n", " ").split(" "))), words.dtype)
