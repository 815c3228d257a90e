"""Token ids of whole texts from the ids of their words.

Encoding a text word by word gives the same ids as encoding it at once where
the tokenizer never joins characters across a space. A word is then encoded
the first time that it comes up, and looked up afterwards.
"""

from __future__ import annotations

import base64
import re
import string
from array import array
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np

#: Words whose ids are kept at once.
KEPT_WORDS = 500_000


def byte_symbols() -> dict[int, str]:
    """How byte-level tokenizers write the bytes that don't print: as the characters from 256 on."""
    printed = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {byte: chr(256 + i) for i, byte in enumerate(b for b in range(256) if b not in printed)}


class LowerCaseWords:
    """A tokenizer file that lower-cases, drops white space and marks word ends.

    Latin words with plain punctuation around them go straight to the byte-pair
    model; all others through the whole tokenizer.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.symbols = byte_symbols()
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}

    def part(self, part: str) -> bytes:
        """Ids of letters only or punctuation only, in lower case."""
        found = self.parts.get(part)
        if found is None:
            written = part if part.isascii() else part.encode().decode("latin-1").translate(self.symbols)
            found = self.parts[part] = array("i", [t.id for t in self.tokenizer.model.tokenize(written)]).tobytes()
        return found

    def word(self, word: str) -> bytes:
        lower = word.lower()
        if lower.isascii() and lower.isalpha():
            return self.part(lower)
        core = lower.strip(string.punctuation)
        latin = core.isascii() or (max(core) < "ɐ" and "İ" not in word and is_normalized("NFC", word))
        if latin and core.isalpha() and "'" not in word and "<|" not in word:
            before, _, after = lower.partition(core)
            return (self.part(before) if before else b"") + self.part(core) + (self.part(after) if after else b"")
        return array("i", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: list[str | None], end: Sequence[int] = ()) -> list[np.ndarray]:
        """Ids of each whole text, followed by those of ``end``; null and empty texts have none of their own."""
        split = [text.replace("\n", " ").split(" ") if text else [] for text in texts]
        last = array("i", end).tobytes()
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
            self.parts = {"": b""}
        for word in set(chain.from_iterable(split)).difference(self.words):
            self.words[word] = self.word(word) if word else b""
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)) + last, np.int32) for words in split]


@lru_cache(maxsize=1)
def lower_case_words(tokenizer_file: str) -> LowerCaseWords:
    """The encoder of a tokenizer file; a Python worker keeps it, with the words it has met, for its next tasks."""
    return LowerCaseWords(tokenizer_file)


#: How the tokenizers of the rank files split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space that the tokenizer library can't take apart by its pattern.
LONG_RUN = re.compile(r"[^\S\x1c-\x1f]{1000,}")


def ranked_ids(encoding, text: str) -> list[int]:
    """Ids of a whole text. A long run of white space is one piece, but for its last character if more text follows."""
    ids, at = [], 0
    for run in LONG_RUN.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at : run.start()])
        ids += encoding._encode_single_piece(text[run.start() : end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


class RankedBytes:
    """A byte-pair tokenizer from a rank file, for counting tokens.

    A space in front of a word belongs to it, so texts are cut before single
    spaces; around a space with white space on both sides the whole text is
    encoded at once.
    """

    def __init__(self, rank_file: str):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranked", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.counts: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        """Tokens of the whole text; null and empty texts have none."""
        if not text:
            return 0
        if re.search(r"\s \s", text):
            return len(ranked_ids(self.encoding, text))
        first, *words = text.split(" ")
        if len(self.counts) > KEPT_WORDS:
            self.counts.clear()
        for word in set(words).difference(self.counts):
            self.counts[word] = len(ranked_ids(self.encoding, " " + word))
        return len(ranked_ids(self.encoding, first)) + sum(map(self.counts.__getitem__, words))
