"""Repairs the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Turns may be kept, given another role or deleted, and
empty turns inserted, each at a price; blank and repeated turns have to go. The
cheapest edits are a shortest path over the turns, with the role that stood last
as its state.

What the rest of a conversation costs from each state is worked out backwards.
Only the costs at checkpoints are stored, about as many as the square root of the
number of turns; walking forward, each block between two of them is worked out
once more. At every turn the walk takes the first edit, by name, that lies on a
cheapest path, so of all cheapest lists of edits it gives the first one.

Texts stay out of this: a turn is one character to the search, for its role and
its fault. Turns are sorted and numbered over all conversations at once, and faults
found by grouping, so only those characters of a conversation come together in
one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineflow.llm.stored import stored

SPACES = " \t\n\x0b\f\r"
FAULTS = ("", "truncated", "duplicate", "blank")
ROLES = "sua"
#: What each edit costs. A truncated turn that stays costs as much as a change on top.
KEEP, RENAME, INSERT, DELETE, TRUNCATED = 0, 3, 3, 4, 3
NEVER = 1 << 40
#: States: nothing yet, or the last turn's role (system, user, assistant).
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: The state after the one user or assistant turn that may follow.
SPOKEN = (2, 2, 3, 2)
SOUND_PAIRS = ("su", "ua", "au")
#: Conversations of this many turns or fewer are looked up if one like them came before.
SHORT = 64


# --- the search ------------------------------------------------------------------------


def turn_code(role: str, fault: str) -> str:
    """A turn as one character: the initial of its role, if it is one of three, and its fault."""
    return chr(65 + 4 * (ROLES.find(role[:1]) + 1 if role else 0) + FAULTS.index(fault))


@lru_cache
def coded(code: str) -> tuple[str, int]:
    role, fault = divmod(ord(code) - 65, 4)
    return (" " + ROLES)[role], fault


def with_inserts(costs: list[int]) -> tuple[int, int, int, int]:
    """The least cost from each state if turns may be inserted first."""
    start, system, user, assistant = costs
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(start, INSERT + user), min(system, INSERT + user), user, assistant


def edit_costs(code: str, after: tuple[int, ...], state: int) -> tuple[int, int, int]:
    """What deleting, keeping or renaming a turn leads to, with all that comes after it."""
    role, fault = coded(code)
    if fault > 1:
        return DELETE + after[state], NEVER, NEVER
    penalty = TRUNCATED if fault else 0
    kept = NEXT.get((state, role))
    return (
        DELETE + after[state],
        NEVER if kept is None else KEEP + penalty + after[kept],
        RENAME + penalty + after[SPOKEN[state]],
    )


def costs_before(code: str, after: tuple[int, ...]) -> tuple[int, int, int, int]:
    return with_inserts([min(edit_costs(code, after, state)) for state in range(4)])


def cheapest_edits(codes: str) -> tuple[int, list[str]]:
    """The least cost, and the edits at each turn.

    ``D`` and ``K`` delete and keep a turn, ``U`` and ``A`` make it a user's or an
    assistant's. ``u`` and ``a`` insert one before it, or after the last turn.
    Named D, I, K and R, no other list of edits at this cost sorts earlier.
    """
    n = len(codes)
    step = isqrt(n) + 1
    costs = with_inserts([0, NEVER, NEVER, 0])
    checkpoints = {n: costs}
    for at in range(n - 1, -1, -1):
        costs = costs_before(codes[at], costs)
        if at % step == 0:
            checkpoints[at] = costs
    total, state, edits = costs[0], 0, []
    for start in range(0, n, step):
        end = min(start + step, n)
        block = [checkpoints[end]]
        for at in range(end - 1, start - 1, -1):
            block.append(costs_before(codes[at], block[-1]))
        block.reverse()
        for code, here, after in zip(codes[start:end], block, block[1:]):
            deleted, kept, _ = edit_costs(code, after, state)
            inserted = ""
            while deleted > here[state] == INSERT + here[SPOKEN[state]]:
                state = SPOKEN[state]
                inserted += ROLES[state - 1]
                deleted, kept, _ = edit_costs(code, after, state)
            if deleted == here[state]:
                edit = "D"
            elif kept == here[state]:
                edit, state = "K", NEXT[state, coded(code)[0]]
            else:
                state = SPOKEN[state]
                edit = ROLES[state - 1].upper()
            edits.append(inserted + edit)
    while state in (1, 2):
        state = SPOKEN[state]
        edits[-1] += ROLES[state - 1]
    return total, edits


@dataclass(frozen=True)
class Repair:
    """What is wrong with a conversation, and its cheapest edits."""

    faults: tuple[int, int, int]
    illegal: int
    cost: int
    edits: list[str]
    audit: str


def repair_of(codes: str) -> Repair:
    turns = [coded(code) for code in codes]
    faults = [fault for _, fault in turns]
    illegal = sum(a[0] + b[0] not in SOUND_PAIRS for a, b in zip(turns, turns[1:]))
    cost, edits = cheapest_edits(codes)
    audit = "".join(edits).translate(str.maketrans("uaUA", "IIRR"))
    return Repair((faults.count(3), faults.count(2), faults.count(1)), illegal, cost, edits, audit)


@lru_cache(maxsize=100_000)
def repair_of_short(codes: str) -> Repair:
    """:func:`repair_of`, looked up where the same turns came before."""
    return repair_of(codes)


# --- over tables ------------------------------------------------------------------------


def sorted_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, place, digest`` of every turn, stored.

    ``place`` grows by one from turn to turn of a conversation within a
    partition, and from partition to partition.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    digest = F.md5(F.concat(F.col("role"), F.lit("\n"), F.col("text")).cast("binary"))
    order = ["conv_id", "turn", "digest"]
    placed = rows.withColumn("digest", digest).repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(placed.withColumn("place", F.monotonically_increasing_id()), "sorted-turns")


def turn_codes(ordered: DataFrame) -> DataFrame:
    """``conv_id, pieces``: the turns of each conversation as characters, one piece for each partition that holds some."""
    role = F.when(F.col("role") == "", 0).otherwise(F.instr(F.lit(ROLES), F.left("role", F.lit(1))))
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    firsts = ordered.groupBy("conv_id", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("_first"))
    turns = ordered.select("conv_id", "place", role.alias("_role"), end.alias("_end")).join(firsts, "place", "left")
    fault = F.when(F.col("_end") == "", 3).when(F.col("_first").isNull(), 2).when(F.col("_end").isin(".", "!", "?"), 0).otherwise(1)
    code = F.struct("place", F.char(65 + 4 * F.col("_role") + fault).alias("code"))
    codes = F.sort_array(F.collect_list(code))
    pieces = turns.groupBy("conv_id", F.shiftright("place", 33)).agg(codes.alias("_codes"))
    piece = F.struct(F.col("_codes")[0]["place"].alias("place"), F.array_join("_codes.code", "").alias("codes"))
    return pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))


def repairs(ordered: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`sorted_turns` with its faults and cheapest edits.

    ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, edits``.
    ``gaps`` counts turn numbers missing between the first and the last, ``illegal``
    neighbours whose roles can't follow each other. ``audit`` has the initials of
    all edits (delete, insert, keep, rename); ``edits`` has for each piece of the
    conversation the ``place`` of its first turn and the ``steps`` of each turn, in
    the letters of :func:`cheapest_edits`.
    """
    names = ["blank", "duplicate", "truncated", "illegal", "cost"]
    kinds = ordered.select("conv_id").schema.add("audit", "string")
    for name in names:
        kinds = kinds.add(name, "long")
    schema = kinds.add("edits", T.ArrayType(T.StructType().add("place", "long").add("steps", T.ArrayType(T.StringType()))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, edits = [], []
            for pieces in batch.column(1).to_pylist():
                codes = "".join(piece["codes"] for piece in pieces)
                repair = (repair_of_short if len(codes) <= SHORT else repair_of)(codes)
                found.append(repair)
                ends = list(accumulate((len(piece["codes"]) for piece in pieces), initial=0))
                edits.append([{"place": p["place"], "steps": repair.edits[a:b]} for p, a, b in zip(pieces, ends, ends[1:])])
            numbers = zip(*[(*r.faults, r.illegal, r.cost) for r in found]) if found else [[]] * len(names)
            columns = [batch.column(0), pa.array([r.audit for r in found], pa.string()), *[pa.array(n, pa.int64()) for n in numbers]]
            kind = pa.list_(pa.struct([("place", pa.int64()), ("steps", pa.list_(pa.string()))]))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(edits, kind)], schema.names)

    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = ordered.groupBy(F.col("conv_id").alias("_id")).agg(F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"))
    repaired = turn_codes(ordered).mapInArrow(run, schema)
    return repaired.join(gaps, F.col("conv_id").eqNullSafe(F.col("_id"))).select("conv_id", "gaps", *names, "audit", "edits")


def repaired_turns(ordered: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id, place, step, role, text``: the turns of all conversations after their repair, in the order of ``place, step``."""
    pieces = repairs.select(F.explode("edits").alias("_piece"))
    steps = pieces.select("_piece.place", F.posexplode("_piece.steps").alias("_at", "_steps"))
    joined = ordered.join(steps.select((F.col("place") + F.col("_at")).alias("place"), "_steps"), "place")
    each = joined.select("conv_id", "place", "role", "text", F.posexplode(F.split("_steps", "")).alias("step", "_step"))
    own = F.col("_step").isin("K", "U", "A")
    role = F.when(F.col("_step") == "K", F.col("role")).when(F.lower("_step") == "u", "user").otherwise("assistant")
    kept = each.where("_step <> 'D' AND _step <> ''")
    return kept.select("conv_id", "place", "step", role.alias("role"), F.when(own, F.col("text")).otherwise("").alias("text"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What each conversation needed, and the repaired turns; see :func:`repairs` and :func:`repaired_turns`.

    ``turns`` has ``conv_id, turn, role, text``; further columns are left out.
    Turns follow each other by number, null first, and those of one number by a
    digest of role and text, so that repeated rows are neighbours. Null roles
    and texts count as empty: such a turn is blank, or has a role that only
    renaming mends. Rows without a ``conv_id`` make one conversation. An empty
    table gives two empty ones.
    """
    ordered = sorted_turns(turns)
    found = stored(repairs(ordered), "turn-repairs")
    return found, repaired_turns(ordered, found)
