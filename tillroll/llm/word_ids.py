"""Token ids of whole texts, found word by word."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer


class WordEncoder(dict):
    """Encodes texts with a tokenizer that ignores case and whose tokens never cross
    white space or a change between letters and punctuation.

    Maps each word to its ids, as little-endian unsigned 32-bit numbers. The first
    ``remember`` short words stay known; they hold nearly all frequent ones. Words
    that aren't known are gathered from many texts and encoded together, as one text
    with ``separator`` between them, a special token of the tokenizer.
    """

    def __init__(self, model: str, remember: int = 600_000, longest: int = 64, separator: str = "<|endoftext|>"):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_str(model)
        self.remember, self.longest, self.separator = remember, longest, separator
        self.separator_id = self.tokenizer.token_to_id(separator)
        self.passing: dict[str, bytes] = {}  # words of the current texts that don't stay known
        self.update(self._look_up([",", "."]))

    def __missing__(self, word: str) -> bytes:
        return self.passing[word]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        self.passing = self._learn(set().union(*split).difference(self))
        return [b"".join(map(self.__getitem__, words)) for words in split]

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """In plain words, a comma or full stop after a letter is a token of its own."""
        marked = {w for w in words if w[-1] in ",." and w[:-1].isalpha() and w.isascii()}
        cores = {w[:-1] for w in marked} - self.keys()
        ids = self._look_up([*cores.union(words - marked)])
        for word in marked:
            core = word[:-1]
            ids[word] = (ids[core] if core in ids else self[core]) + self[word[-1]]
        if len(self) < self.remember:
            self.update((word, x) for word, x in ids.items() if len(word) <= self.longest)
        return ids

    def _look_up(self, words: list[str]) -> dict[str, bytes]:
        if self.separator_id is None:
            plain, rest = [], words
        else:
            plain, rest = [w for w in words if "|" not in w], [w for w in words if "|" in w]
        found = {}
        for at in range(0, len(plain), 2000):
            part = plain[at:at + 2000]
            ids = np.array(self.tokenizer.encode(self.separator.join(part), add_special_tokens=False).ids, "<u4")
            ends = [*(4 * (ids == self.separator_id).nonzero()[0]).tolist(), 4 * len(ids)]
            data, start = ids.tobytes(), 0
            for word, end in zip(part, ends):
                found[word] = data[start:end]
                start = end + 4
        encoded = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        return found | {word: np.array(e.ids, "<u4").tobytes() for word, e in zip(rest, encoded)}


@lru_cache(maxsize=1)
def word_encoder(model: str) -> WordEncoder:
    """One encoder for each Python worker, so that tasks share what it has learned."""
    return WordEncoder(model)
