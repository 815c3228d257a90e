"""SentencePiece encoding as a shortest path through a weighted transducer.

The transducer maps characters to piece ids. It is composed of a normaliser
(spaces become the piece bar, a bar is put in front of the text), one path for
each piece with its negative score as weight, and a byte fallback for
characters without a piece. Composed with an input, it is a lattice over the
input's positions; encoding takes the path of least total weight.

In a model trained by merging pairs, a path is only accepted if merging would
have stopped at it: two pieces may follow each other if no higher-ranked merge
joins them across their border first. One path is left then, which is what
merging gives, so the weights only choose where pieces were not trained so.

Pieces hold a bar only at their start, so the lattice falls apart into words,
and a word's path is kept for the next time that the word comes up.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BAR = "▁"
#: Bytes of words and their paths that a worker keeps: as many new ones as ones from before, of which only those in use are taken over.
KEPT_BYTES = 60_000_000
#: What a kept word takes besides its characters and ids.
ENTRY_BYTES = 200
#: Pairs of pieces known to be allowed or not.
KEPT_PAIRS = 150_000
NEVER = float("inf")


class PieceTransducer:
    """``scores`` by piece and ``ids`` by piece; ``byte_ids`` are the ids of the bytes 0 to 255."""

    def __init__(self, scores: dict[str, float], ids: dict[str, int], byte_ids: list[int], merged: bool = True):
        self.weights = {piece: -score for piece, score in scores.items()}
        self.ids, self.byte_ids, self.merged = ids, byte_ids, merged
        self.codes = {piece: array("i", [i]).tobytes() for piece, i in ids.items()}
        #: Weights of the pieces; ends of pieces that are none themselves can't be taken, but lead on.
        self.arcs = {piece[at:]: NEVER for piece in scores for at in range(len(piece))} | self.weights
        self.fallback = max(self.weights.values(), default=0.0) + 10.0
        self.paths: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.kept = 0
        self.edges: dict[tuple[str, int], list[tuple[str, float]]] = {}
        self.allowed: dict[tuple[str, str], bool] = {}
        if any(BAR in piece.lstrip(BAR) for piece in scores):
            raise ValueError("a piece with a bar after its start can't be encoded word by word")

    @classmethod
    def load(cls, model_file: str, merged: bool = True) -> PieceTransducer:
        """From a SentencePiece model file; ``merged`` says that it was trained by merging pairs."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        if model.normalize(" ﬁ  a") != f"{BAR}{BAR}ﬁ{BAR}{BAR}a":
            raise ValueError("only models that keep characters and spaces as they are can be compiled")
        size = range(model.get_piece_size())
        ids = {
            model.id_to_piece(i): i
            for i in size
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        }
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        return cls({p: model.get_score(i) for p, i in ids.items()}, ids, byte_ids, merged)

    # --- which pieces may follow each other ------------------------------------------

    def halves(self, piece: str) -> tuple[str, str]:
        """The two pieces that the last merge of ``piece`` joined."""
        parts = list(piece)
        while len(parts) > 2:
            joined = [self.weights.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            at = joined.index(min(joined))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """What has stood at the left (0) or right (1) edge of ``piece`` while it was merged, and the weight that ended it."""
        if (piece, side) not in self.edges:
            found, inner, until = [], piece, NEVER
            while True:
                found.append((inner, until))
                if len(inner) == 1:
                    break
                inner, until = self.halves(inner)[side], self.weights[inner]
            self.edges[piece, side] = found
        return self.edges[piece, side]

    def may_follow(self, left: str, right: str) -> bool:
        if not self.merged or not left:
            return True
        known = self.allowed.get((left, right))
        if known is None:
            known = not any(
                (weight := self.weights.get(a + b, NEVER)) < a_until and weight <= b_until and weight < NEVER
                for a, a_until in self.edge(left, 1)
                for b, b_until in self.edge(right, 0)
            )
            if len(self.allowed) >= KEPT_PAIRS:
                self.allowed.clear()
            self.allowed[left, right] = known
        return known

    # --- paths ----------------------------------------------------------------------------

    def shortest_paths(self, texts: Iterable[str]) -> Iterator[bytes]:
        """For each text, the ids on the accepted path of least weight, as 32-bit integers.

        Positions that a text shares with the one before are not computed
        again, so sorted texts take the least time. Only the last piece up to
        each position is kept; the path is traced back from the text's end.
        """
        arcs, codes, allowed, merged = self.arcs, self.codes, self.allowed, self.merged
        before, total, last = "", [0.0], [""]
        for text in texts:
            shared = 0
            for a, b in zip(text, before):
                if a != b:
                    break
                shared += 1
            del total[shared + 1 :], last[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                least, origin, start = NEVER, end - 1, end
                while start:
                    start -= 1
                    piece = text[start:end]
                    weight = arcs.get(piece)
                    if weight is None:
                        break
                    if total[start] + weight < least:
                        pair = (last[start], piece)
                        if allowed[pair] if pair in allowed else self.may_follow(*pair):
                            least, origin = total[start] + weight, start
                            if merged:
                                break
                piece = text[origin:end]
                total.append(least if least < NEVER else total[origin] + self.fallback)
                last.append(piece)
            before, at, path = text, len(text), []
            while at:
                piece = last[at]
                path.append(codes.get(piece) or self.byte_codes(piece))
                at -= len(piece)
            yield b"".join(reversed(path))

    def byte_codes(self, character: str) -> bytes:
        return array("i", [self.byte_ids[b] for b in character.encode("utf-8", "surrogatepass")]).tobytes()

    def learn(self, words: set[str]) -> None:
        """Keep the ids of ``words``."""
        found = {word: self.older[word] for word in words if word in self.older}
        ordered = sorted(words.difference(found))
        found.update(zip(ordered, self.shortest_paths(word.replace(" ", BAR) for word in ordered)))
        self.paths.update(found)
        self.kept += sum(ENTRY_BYTES + 2 * len(word) + len(ids) for word, ids in found.items())

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each whole text; null and empty texts have none."""
        split = [re.findall(r" +[^ ]*", " " + text.replace(BAR, " ")) if text else [] for text in texts]
        self.learn(set(chain.from_iterable(split)).difference(self.paths))
        ids = [np.frombuffer(b"".join(map(self.paths.__getitem__, words)), np.int32) for words in split]
        if self.kept > KEPT_BYTES // 2:
            self.older, self.paths, self.kept = self.paths, {}, 0
        return ids

    @cached_property
    def outputs(self) -> dict[int, bytes]:
        """What each id stands for; the way back through the transducer."""
        texts = {i: piece.replace(BAR, " ").encode() for piece, i in self.ids.items()}
        return texts | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids. It equals the encoded one but for bars, which come back as spaces."""
        return b"".join(map(self.outputs.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def loaded(model_file: str, merged: bool) -> PieceTransducer:
    """The transducer of a model file; a Python worker keeps it, with the words it has met, for its next tasks."""
    return PieceTransducer.load(model_file, merged)


def id_lists(texts: list[np.ndarray]) -> pa.ListArray:
    """An Arrow column with one list of ids for each text."""
    offsets = np.cumsum([0, *map(len, texts)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *texts]).astype(np.int32))


def slices(batch: pa.RecordBatch, texts: int, rows: int = 500, size: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of at most ``rows`` rows and about ``size`` bytes of the text column ``texts``."""
    lengths = batch.column(texts).fill_null("").cast(pa.large_string())
    ends = np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset :][: batch.num_rows + 1]
    at = 0
    while at < batch.num_rows:
        full = int(np.searchsorted(ends, ends[at] + size, side="right")) - 1
        upto = min(at + rows, batch.num_rows, max(at + 1, full))
        yield batch.slice(at, upto - at)
        at = upto


def with_pieces(docs: DataFrame, model_file: str, text: str = "text", merged: bool = True) -> DataFrame:
    """``docs`` with ``piece_ids`` and ``decoded_text`` in place of ``text`` (columns of these names are replaced).

    Every row keeps its place: null and empty texts get an empty list and an
    empty decoded text, repeated rows are encoded alike, an empty table gives an
    empty one. ``model_file`` must be readable on the executors.
    """
    own = [c for c in docs.columns if c not in (text, "piece_ids", "decoded_text")]
    source = docs.select(*own, text)
    added = [T.StructField("piece_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded_text", T.StringType())]
    schema = T.StructType([*source.schema[:-1], *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = loaded(model_file, merged)
        for part in chain.from_iterable(slices(batch, len(own), size=2_000_000) for batch in batches):
            ids = pieces.encode(part.column(len(own)).to_pylist())
            decoded = pa.array([pieces.decode(x) for x in ids], pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], id_lists(ids), decoded], schema.names)

    return source.mapInArrow(run, schema)
