"""Near-duplicate groups by SimHash, found through the binary Golay code.

**Fingerprint.** A text's words, lower-cased in A-Z, give word shingles; each
shingle is hashed with XXH64, and a fingerprint bit is set when over half of
the hashes have it.

**Search.** Two fingerprints that differ in at most four bits must share a
key. Cut the 64 bits into five segments: one of them is free of errors. Of the
bits outside it, two disjoint 23-bit words are taken: one of these holds at
most two errors. The (23,12) Golay code is perfect, every word lies within
three bits of exactly one codeword, so a word has one or six codewords within
four bits, and words up to two bits apart always share one of them. A key is
the error-free segment with the codeword's 12-bit index: 10 to 60 keys per
distinct fingerprint.

**Grouping.** Fingerprints with a common key are compared bit by bit. Inside a
large bucket only a spanning set of links is kept, never all pairs, and equal
fingerprints take part once, so a group of copies costs one row. Components of
the links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineflow.llm.components import component_roots
from lineflow.llm.stored import stored

MAX_BITS = 4
HASH_SEED = 42
WORD_BITS, CHECK_BITS = 23, 11
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the Golay code.
GENERATOR = 0b110001110101
#: First and last bit of the five segments.
SEGMENTS = ((0, 13), (13, 26), (26, 39), (39, 52), (52, 64))
#: Buckets up to this size are compared by shifting whole columns.
SMALL_BUCKET = 8
#: Larger buckets than this are first cut by a second choice of segments.
LARGE_BUCKET = 4096


# --- fingerprints -----------------------------------------------------------------


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint; fewer words than a shingle are one shingle, no words give zero."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    span = min(shingle_words, len(words))
    starts, ends = (ends - sizes)[: len(words) - span + 1].tolist(), ends[span - 1 :].tolist()
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(starts), 65536):
        hashes = [xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts[at : at + 65536], ends[at : at + 65536])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        set_bits += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * set_bits > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, text: str, keep: list[str], shingle_words: int) -> DataFrame:
    """The ``keep`` columns of ``docs`` and ``fingerprint``, a long with the 64 bits."""
    source = docs.select(*keep, F.col(text).alias("_text"))
    schema = source.drop("_text").schema.add("fingerprint", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(len(keep))], np.uint64)
            columns = [*batch.columns[:-1], pa.array(found.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "fingerprint"])

    return source.mapInArrow(run, schema)


def hex_digits(fingerprint: Column) -> Column:
    """The fingerprint as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


# --- keys from the Golay code --------------------------------------------------------


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator: zero for codewords."""
    left = words.astype(np.int64)
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        left = np.where(left >> bit & 1, left ^ (GENERATOR << (bit - CHECK_BITS)), left)
    return left


def near_codeword_errors() -> np.ndarray:
    """For each syndrome, six error patterns that lead to the codewords within four bits.

    A word less than three bits from its codeword has no other within four
    bits; its one pattern is repeated.
    """
    from itertools import combinations

    patterns = [[] for _ in range(2**CHECK_BITS)]
    for weight in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(WORD_BITS), weight)])
        for syndrome, error in zip(syndromes(errors).tolist(), errors.tolist()):
            patterns[syndrome].append(error)
    return np.array([(p * 6)[:6] if len(p) == 1 else p for p in patterns], np.int64)


def search_keys(prints: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``key, position in prints`` of every key; fingerprints up to four bits apart share one."""
    one = np.uint64(1)
    keys, owners = [], []
    for number, (first, last) in enumerate(SEGMENTS):
        exact = (prints >> np.uint64(first)) & np.uint64((1 << (last - first)) - 1)
        below = prints & np.uint64((1 << first) - 1)
        rest = below | (prints >> np.uint64(last) << np.uint64(first) if last < 64 else np.uint64(0))
        for half in range(2):
            word = ((rest >> np.uint64(half * WORD_BITS)) & ((one << np.uint64(WORD_BITS)) - one)).astype(np.int64)
            patterns = errors[syndromes(word)]
            index = (word[:, None] ^ patterns) >> CHECK_BITS
            fresh = np.ones(index.shape, bool)
            fresh[:, 1:] = (patterns[:, 1:] != patterns[:, :1])
            key = ((number * 2 + half) << 13 | exact.astype(np.int64))[:, None] << 12 | index
            owner = np.broadcast_to(np.arange(len(prints))[:, None], index.shape)
            keys.append(key[fresh])
            owners.append(owner[fresh])
    return np.concatenate(keys), np.concatenate(owners)


# --- links inside a bucket ------------------------------------------------------------


def near(a: np.ndarray, b: np.ndarray | np.uint64, max_bits: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= max_bits


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what is connected among ``prints``, each found once."""
    links: list[tuple[int, int]] = []
    rest = prints
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            close = near(rest, at, max_bits)
            if close.any():
                found = rest[close]
                links += [(int(at), int(x)) for x in found]
                reached += list(found)
                rest = rest[~close]
    return links


def bucket_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links of one bucket. A large one is cut into five overlapping choices of buckets first:
    two prints up to four bits apart agree on one of any five segments."""
    if len(prints) <= LARGE_BUCKET:
        return spanning_links(prints, max_bits)
    links = []
    turned = prints << np.uint64(6) | prints >> np.uint64(58)
    for first, last in SEGMENTS:
        part = turned >> np.uint64(first) & np.uint64((1 << (last - first)) - 1)
        order = np.argsort(part, kind="stable")
        for own in np.split(prints[order], np.flatnonzero(np.diff(part[order])) + 1):
            links += spanning_links(own, max_bits)
    return links


def run_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Links between prints of equal keys, as rows of two; ``keys`` are sorted."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, int)
    sizes = np.diff(np.r_[starts, len(keys)])
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    found = [np.empty((0, 2), np.uint64)]
    for shift in range(1, SMALL_BUCKET):
        a, b = prints[:-shift], prints[shift:]
        hit = (keys[:-shift] == keys[shift:]) & small[shift:] & near(a, b, max_bits)
        found.append(np.column_stack([a[hit], b[hit]]))
    for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
        links = bucket_links(prints[start : start + size], max_bits)
        found.append(np.array(links, np.uint64).reshape(-1, 2))
    return np.unique(np.concatenate(found), axis=0)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: links that connect all distinct fingerprints at most ``max_bits`` bits apart."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find up to {MAX_BITS} differing bits, not {max_bits}")
    errors = near_codeword_errors()

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(own), 4096):
                keys, owners = search_keys(own[at : at + 4096], errors)
                values = own[at : at + 4096][owners].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(values)], ["key", "fingerprint"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int32), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.r_[keys, batch.column(0).to_numpy(zero_copy_only=False)]
            prints = np.r_[prints, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)]
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield as_links(run_links(keys[:whole], prints[:whole], max_bits))
            keys, prints = keys[whole:], prints[whole:]
        yield as_links(run_links(keys, prints, max_bits))

    def as_links(found: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(np.ascontiguousarray(found[:, i]).view(np.int64)) for i in (0, 1)]
        return pa.RecordBatch.from_arrays(columns, ["a", "b"])

    keys = prints.select("fingerprint").mapInArrow(keyed, "key int, fingerprint long")
    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(linked, "a long, b long").distinct()


# --- groups -----------------------------------------------------------------------------


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = MAX_BITS
) -> DataFrame:
    """``<doc_id>, text_hash, fingerprint, component_id, is_first`` for every row of ``docs``.

    ``component_id`` is the smallest id among the documents reachable by
    fingerprints at most ``max_bits`` bits apart; ``is_first`` marks the one
    (id, text) of the group to keep: the smallest id with the smallest
    ``text_hash``. Null and empty texts have fingerprint zero and group like
    any other. Repeated rows stay. A row with a null id belongs to its group
    but names it only if no row of the group has an id (then ``component_id``
    is null). An empty table gives an empty one.
    """
    hashed = docs.select(F.col(doc_id), F.col(text), F.xxhash64(F.col(text)).alias("text_hash"))
    rows = stored(fingerprints(hashed, text, [doc_id, "text_hash"], shingle_words), "fingerprints")
    identity = F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), F.col("text_hash").alias("hash"))
    prints = rows.groupBy("fingerprint").agg(F.min(identity).alias("_first"))
    roots = component_roots(near_links(prints, max_bits))
    named = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("_root"), "_first"
    )
    firsts = named.groupBy("_root").agg(F.min("_first").alias("_first"))
    groups = named.select("fingerprint", "_root").join(firsts, "_root").select("fingerprint", "_first")
    return rows.join(groups, "fingerprint").select(
        doc_id,
        "text_hash",
        "fingerprint",
        F.col("_first.id").alias("component_id"),
        (identity == F.col("_first")).alias("is_first"),
    )
