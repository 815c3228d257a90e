"""Byte-pair encoding by backtracking over the longest tokens.

A byte-pair tokenizer merges neighbours by rank until no merge is left. Two
tokens can stand side by side in its result exactly if no merge would have
joined what lies at their border before each of them was complete, and a text
has one cut into tokens in which all neighbours are such a pair. So the cut can
be searched for directly: an Aho-Corasick automaton names the longest token from
each place on; the search takes it if it goes with its left neighbour, tries the
next shorter one if not, and steps back at a dead end. No place is left open twice, which makes the
time grow with the length of the text, whatever it holds.

Decoding looks up where each token's bytes begin in one table of all bytes.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineflow.llm.piece_transducer import id_lists, slices
from lineflow.llm.word_encoder import byte_symbols

#: Bytes of words and their ids that a worker keeps: as many new ones as ones from before, of which only those in use are taken over.
KEPT_BYTES = 160_000_000
#: Pairs of tokens known to go together or not.
KEPT_PAIRS = 500_000
#: What a kept word takes besides its characters and ids.
ENTRY_BYTES = 200
#: Longer words aren't kept.
LONGEST_KEPT = 200
NEVER = 1 << 60
#: Texts are cut in front of a space that follows something else than white space: no token reaches across.
BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
SPACE_RUN = re.compile(r"\s ")
#: What the tokenizer takes apart in a printable ASCII word; a space in front is written as Ġ.
ASCII_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|Ġ?[A-Za-z]+|Ġ?[0-9]+|Ġ?[^A-Za-z0-9Ġ]+|Ġ")


class ByteMerges:
    """A byte-level byte-pair tokenizer file, without normaliser or post-processing."""

    def __init__(self, tokenizer_file: str):
        import ahocorasick
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as file:
            settings = json.load(file)
        model, vocabulary = settings["model"], settings["model"]["vocab"]
        kinds = [(settings.get(part) or {}).get("type") for part in ("normalizer", "pre_tokenizer", "post_processor", "decoder")]
        if model["type"] != "BPE" or kinds != [None, "ByteLevel", None, "ByteLevel"]:
            raise ValueError(f"{tokenizer_file} isn't a plain byte-level byte-pair tokenizer")
        self.split = Tokenizer.from_file(tokenizer_file).pre_tokenizer.pre_tokenize_str
        self.special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        if any(token[part] for token in settings["added_tokens"] for part in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("added tokens that take in their surroundings aren't supported")
        self.marks = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")

        #: By merged pair its rank, by token its two parts and the rank that joined them.
        self.ranks, self.parts, self.made = {}, {}, dict.fromkeys(vocabulary.values(), -1)
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.ranks[pair] = rank
            if token not in self.parts:
                self.parts[token], self.made[token] = pair, rank
        own: set[int] = set()
        for token in sorted(self.made, key=self.made.__getitem__):
            left, right = self.parts.get(token, (None, None))
            if left is None or (left in own and right in own and not self.joined(left, right, self.made[token])):
                own.add(token)
        #: Tokens that encode as themselves; others never come up.
        self.tokens = {text: i for text, i in vocabulary.items() if i in own}
        self.lengths = {i: len(text) for text, i in self.tokens.items()}
        self.reach = max(self.lengths.values())
        self.automaton = ahocorasick.Automaton()
        for text, i in self.tokens.items():
            self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        #: The next shorter token that a token starts with.
        self.shorter = {
            i: next((self.tokens[text[:at]] for at in range(len(text) - 1, 0, -1) if text[:at] in self.tokens), -1)
            for text, i in self.tokens.items()
        }
        self.apart: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.kept = 0

        codes = {symbol: byte for byte, symbol in byte_symbols().items()}
        texts = {i: bytes(codes.get(c, ord(c) & 255) for c in text) for text, i in vocabulary.items()}
        texts |= {i: text.encode() for text, i in self.special.items()}
        sizes = np.array([len(texts.get(i, b"")) for i in range(max(texts) + 1)])
        self.bytes = np.frombuffer(b"".join(texts.get(i, b"") for i in range(len(sizes))), np.uint8)
        self.offsets = np.r_[0, np.cumsum(sizes)]

    # --- which tokens may stand side by side ----------------------------------------------

    def joined(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether a merge of a rank below ``until`` joins what lies at the border of two tokens.

        Undoes the merges inside them from the last to the first. What stood at
        the border in between was merged if its rank came before that of the
        merge just undone; of equal ranks, the one further left comes first.
        """
        left_until = right_until = until
        while True:
            rank = self.ranks.get((left, right), NEVER)
            if rank < left_until and rank <= right_until and rank < until:
                return True
            if self.made[left] > self.made[right]:
                left_until, left = self.made[left], self.parts[left][1]
            elif self.made[right] >= 0:
                right_until, right = self.made[right], self.parts[right][0]
            else:
                return False

    # --- encoding ------------------------------------------------------------------------------

    def cut(self, text: str) -> bytes:
        """Ids of one word, written in byte symbols."""
        if text in self.tokens:
            return array("i", [self.tokens[text]]).tobytes()
        apart, lengths, find = self.apart, self.lengths, self.automaton.iter_long
        size, at, found, closed, reach = len(text), 0, array("i"), None, self.reach
        longest = find(text[:reach])
        token = next(longest)[1]
        while True:
            end = at + lengths[token]
            if closed is None or not closed[end]:
                if not at:
                    fits = True
                else:
                    pair = (found[-1], token)
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = not self.joined(*pair)
                if fits:
                    found.append(token)
                    if end == size:
                        return found.tobytes()
                    at = end
                    if longest is None or size > reach:
                        longest = find(text[at : at + reach])
                    token = next(longest)[1]
                    continue
            longest, token = None, self.shorter[token]
            while token < 0:  # no token that starts here goes with the one before
                closed = closed or bytearray(size + 1)
                closed[at] = 1
                token = found.pop()
                at -= lengths[token]
                token = self.shorter[token]

    def word(self, word: str) -> bytes:
        """Ids of a text that has spaces only in front."""
        if word.isascii() and word.isprintable():
            written = word.replace(" ", "Ġ")
            if word[word[:1] == " " :].isalpha():
                return self.cut(written)
            parts = ASCII_PARTS.findall(written)
        else:
            parts = [part for part, _ in self.split(word)]
        return b"".join(map(self.cut, parts))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each whole text; null and empty texts have none. Special tokens in a text are found as such."""
        return [np.frombuffer(self.text(text), np.int32) if text else np.empty(0, np.int32) for text in texts]

    def text(self, text: str) -> bytes:
        at, parts = 0, []
        for mark in self.marks.finditer(text):
            parts += [self.plain(text[at : mark.start()]), array("i", [self.special[mark[0]]]).tobytes()]
            at = mark.end()
        return b"".join([*parts, self.plain(text[at:] if at else text)])

    def plain(self, text: str) -> bytes:
        """Ids of a text without special tokens; words are kept without the space in front of them."""
        if SPACE_RUN.search(text):
            first, *words = BEFORE_SPACE.split(text)
            words = [word[1:] for word in words]
        else:
            first, *words = text.split(" ")
        kept, long = self.words, {}
        for word in set(words).difference(kept):
            ids = self.older.get(word) or self.word(" " + word)
            if len(word) > LONGEST_KEPT:
                long[word] = ids
            else:
                kept[word] = ids
                self.kept += ENTRY_BYTES + 2 * len(word) + len(ids)
        found = (long[w] if w in long else kept[w] for w in words) if long else map(kept.__getitem__, words)
        ids = b"".join([self.word(first), *found])
        if self.kept > KEPT_BYTES // 2:
            self.older, self.words, self.kept = kept, {}, 0
        if len(self.apart) > KEPT_PAIRS:
            self.apart.clear()
        return ids

    # --- decoding --------------------------------------------------------------------------------

    def decode(self, texts: list[np.ndarray]) -> list[str]:
        """The texts of several lists of ids, special tokens included; broken characters are replaced."""
        ids = np.concatenate([np.empty(0, np.int32), *texts])
        starts, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        ends = np.r_[0, np.cumsum(sizes)]
        found = self.bytes[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)].tobytes()
        borders = ends[np.cumsum([0, *map(len, texts)])].tolist()
        return [found[a:b].decode("utf-8", "replace") for a, b in zip(borders, borders[1:])]


@lru_cache(maxsize=1)
def loaded(tokenizer_file: str) -> ByteMerges:
    """The encoder of a tokenizer file; a Python worker keeps it, with the words it has met, for its next tasks."""
    return ByteMerges(tokenizer_file)


def with_byte_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded_text`` (columns of these names are replaced).

    Every row keeps its place: null and empty texts get an empty list and an
    empty decoded text, repeated rows are encoded alike, an empty table gives an
    empty one. ``tokenizer_file`` must be readable on the executors.
    """
    own = [c for c in docs.columns if c not in ("token_ids", "decoded_text")]
    source = docs.select(*own, F.col(text).alias("_" * (max(map(len, own), default=0) + 1)))  # a name that no column has
    added = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded_text", T.StringType())]
    schema = T.StructType([*source.schema[:-1], *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = loaded(tokenizer_file)
        for part in chain.from_iterable(slices(batch, len(own)) for batch in batches):
            ids = tokenizer.encode(part.column(len(own)).to_pylist())
            decoded = pa.array(tokenizer.decode(ids), pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], id_lists(ids), decoded], schema.names)

    return source.mapInArrow(run, schema)
