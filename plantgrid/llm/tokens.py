"""Token ids of whole texts, with a memory of words already seen.

Tokenizers that never join characters across white space give each word the same ids
wherever it stands, so a worker keeps the ids of the words it has met and runs the tokenizer
on new ones only. Ids are packed as little-endian unsigned 32-bit numbers.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import regex
from tokenizers import Tokenizer, pre_tokenizers

#: How the tokenizer cuts lower-case words into units, which it encodes on their own.
UNITS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Texts with these go to the tokenizer whole: characters that only Python takes for white space,
#: capitals whose small form depends on the neighbours, and the beginning of a special token.
UNUSUAL = re.compile("[\x1c-\x1f\u0130\u03a3]|<\\|")
#: Words remembered by one worker; a full memory starts again.
MEMORY = 1_000_000
#: The same for workers that share their memory with other steps.
SMALL_MEMORY = 100_000
#: Characters of text whose new words are encoded in one call, at most and for each word remembered.
TOGETHER, PER_WORD = 1 << 21, 10

_encoders: dict[str, Encoder] = {}


def tokenizer_file(path: str | None = None) -> str:
    """The tokenizer to use: a path, or the lower-casing word tokenizer in TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Encoder:
    """Ids of texts by a word tokenizer that lower-cases and marks the ends of units."""

    def __init__(self, path: str, memory: int = MEMORY):
        self.memory, self.together = memory, min(TOGETHER, PER_WORD * memory)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        # for units already cut and in lower case, the same model without those steps
        self.bare = Tokenizer.from_file(path)
        self.bare.normalizer = None
        self.bare.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.tokenizer.get_vocab()
        self.ends_unit = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_unit[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words: dict[str, bytes] = {}
        self.units: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        new = {word for word in words if word not in self.words}
        if len(self.words) + len(new) > self.memory:
            self.words, self.units, new = {}, {}, words
        cut = {word: UNITS.findall(word) for word in new}
        units = list({unit for found in cut.values() for unit in found if unit not in self.units})
        if units:
            ids = np.array(self.bare.encode_batch_fast([" ".join(units)], add_special_tokens=False)[0].ids, "<u4")
            flat, start = ids.tobytes(), 0
            for unit, end in zip(units, ((np.flatnonzero(self.ends_unit[ids]) + 1) * 4).tolist(), strict=True):
                self.units[unit] = flat[start:end]
                start = end
        for word, found in cut.items():
            self.words[word] = self.units[found[0]] if len(found) == 1 else b"".join([self.units[unit] for unit in found])

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text; null is empty."""
        at = 0
        while at < len(texts):
            split, size, words = [], 0, set()
            while at < len(texts) and (not split or size < self.together):
                text = texts[at] or ""
                at += 1
                size += len(text)
                if UNUSUAL.search(text):
                    split.append(text)
                else:
                    split.append(unicodedata.normalize("NFC", text).lower().split())
                    words.update(split[-1])
            self.learn(words)
            for found in split:
                yield self.whole(found) if isinstance(found, str) else b"".join([self.words[word] for word in found])


def encoder(path: str, memory: int = MEMORY) -> Encoder:
    """One encoder per worker process and file, kept between tasks; another ``memory`` starts a new one."""
    if path not in _encoders or _encoders[path].memory != memory:
        _encoders.pop(path, None)
        _encoders[path] = Encoder(path, memory)
    return _encoders[path]
