"""Conversations as a prefix tree of formatted turns.

Conversations that begin with the same turns share them: each turn is a node
below the turns before it, and its tokens are written once, however many
conversations go through it. Position ids go on from the parent's last token,
and every node lists the token intervals of its ancestors, which together with
itself are all that its tokens may attend to.

A node belongs to the first of the conversations through it, in an order drawn
by hash. What belongs to one conversation is the end of its path, and is written
as one run of tokens. So the ancestors of a node are a few intervals (about the
logarithm of the number of conversations), however many turns they have.

Tokens are written depth-first. A run is followed by those that leave it, the
deepest first, so every subtree stands in one piece. The order comes from the
few runs that lead to a node, not from its turns.

A turn is written as a start mark, the role, a line feed, the text, an end
mark and a line feed. Marks are single tokens beyond the vocabulary. Texts that
hold something like a mark get a backslash into it, which reading takes out.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineflow.llm.piece_transducer import id_lists
from lineflow.llm.stored import stored
from lineflow.llm.word_encoder import SPLIT, ranked_ids

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: str) -> str:
    """Put one more backslash between ``<`` and ``|``, wherever nothing but backslashes stands there."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class ChatTemplate:
    """Turns to token ids and back, over a byte-pair rank file."""

    def __init__(self, rank_file: str):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.start = max(ranks.values()) + 1
        self.end = self.start + 1

    def tokens(self, role: str, text: str) -> tuple[list[int], int, int]:
        """Ids of a turn, and where its text begins and ends in them. A role is kept on one line."""
        line = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
        head = [self.start, *ranked_ids(self.encoding, line + "\n")]
        body = ranked_ids(self.encoding, escape(text))
        return [*head, *body, self.end, *self.encoding.encode_ordinary("\n")], len(head), len(head) + len(body)

    def text(self, ids: list[int]) -> str:
        """The formatted text of ids, with marks written out."""
        marks = {self.start: START.encode(), self.end: END.encode()}
        parts, plain = [], []
        for i in ids:
            if i in marks:
                parts += [self.encoding.decode_bytes(plain), marks[i]]
                plain = []
            else:
                plain.append(i)
        return b"".join([*parts, self.encoding.decode_bytes(plain)]).decode("utf-8", "surrogatepass")

    def turns(self, formatted: str) -> list[tuple[str, str]]:
        """Roles and texts of a formatted conversation."""
        found = re.findall(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", formatted, re.S)
        plain = {"\\\\": "\\", "\\n": "\n"}
        return [(re.sub(r"\\[\\n]", lambda m: plain[m[0]], unescape(role)), unescape(text)) for role, text in found]


# --- the tree -------------------------------------------------------------------------------


def hex_digits(number: Column) -> Column:
    return F.lower(F.lpad(F.hex(number), 16, "0"))


def turn_paths(turns: DataFrame) -> DataFrame:
    """``conv_id, talk, role, text, path, depth`` of every turn.

    A path is a digest of the turns up to this one, of 32 digits however many
    they are. ``talk`` names the conversation and sorts by hash. Null roles and
    texts count as empty. Repeated turn numbers follow each other by role and
    text, turns without a number come last. A row without a ``conv_id`` is a
    conversation of one turn.
    """
    whole = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    halves = [F.xxhash64(F.lit(half), "depth", "role", "text") for half in (1, 2)]

    def named(rows: DataFrame, talk: Column, path: list[Column]) -> DataFrame:
        placed = rows.withColumn("path", F.concat(*map(hex_digits, path)))
        return placed.select("conv_id", talk.alias("talk"), "role", "text", "path", "depth")

    # Each turn is hashed with its place, so the order of the turns counts.
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    numbered = whole.where("conv_id IS NOT NULL").withColumn("depth", F.row_number().over(order))
    talk = F.concat_ws(":", hex_digits(F.xxhash64("conv_id")), F.col("conv_id").cast("string"))
    single = whole.where("conv_id IS NULL").withColumn("depth", F.lit(1))
    return named(numbered, talk, [F.bit_xor(half).over(so_far) for half in halves]).unionByName(named(single, F.col("path"), halves))


def branches(steps: DataFrame) -> DataFrame:
    """``talk, branch``: the runs that a conversation goes through, each with its owner and the ``depth`` at which it is entered."""
    owners = steps.groupBy("path").agg(F.min("talk").alias("owner"))
    entered = steps.select("talk", "path", "depth").join(owners, "path").groupBy("talk", "owner").agg(F.min("depth").alias("depth"))
    branch = F.sort_array(F.collect_list(F.struct("depth", "owner")))
    return entered.groupBy("talk").agg(branch.alias("branch")).where(F.element_at("branch", -1)["owner"] == F.col("talk"))


def written_nodes(steps: DataFrame, runs: DataFrame, rank_file: str) -> DataFrame:
    """Each distinct turn path once, encoded and stored depth-first.

    ``path, talk, depth, role, start, n_tokens, text_from, text_to, token_ids``.
    ``talk`` owns the node, ``start`` is the place of its first token among all tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template, start, number = ChatTemplate(rank_file), 0, TaskContext.get().partitionId()
        for batch in batches:
            found = [template.tokens(*turn) for turn in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist())]
            sizes = np.array([len(ids) for ids, _, _ in found], np.int64)
            ends = start + np.cumsum(sizes)
            columns = [
                *batch.columns[:4],
                pa.array(np.full(len(found), number, np.int32)),
                pa.array(ends - sizes),
                pa.array(sizes),
                pa.array([a for _, a, _ in found], pa.int32()),
                pa.array([b for _, _, b in found], pa.int32()),
                id_lists([np.array(ids, np.int32) for ids, _, _ in found]),
            ]
            start = int(ends[-1]) if len(ends) else start
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "path string, talk string, depth int, role string, file_number int, file_start long, n_tokens long, text_from int, text_to int, token_ids array<int>"
    names = [column.split()[0] for column in schema.split(", ")]
    turn = F.min(F.struct("talk", "depth", "role", "text")).alias("_turn")
    nodes = steps.groupBy("path").agg(turn).select("path", "_turn.talk", "_turn.depth", "_turn.role", "_turn.text")
    # A run sorts before those that leave it, and of these the deepest come first.
    place = F.transform("branch", lambda x: F.struct((-x["depth"]).alias("depth"), x["owner"].alias("owner")))
    placed = nodes.join(runs.select("talk", place.alias("_place")), "talk")
    ordered = placed.repartitionByRange("_place", "depth").sortWithinPartitions("_place", "depth")
    rows = stored(ordered.select("path", "talk", "depth", "role", "text").mapInArrow(run, schema), "chat-nodes")
    files = rows.groupBy("file_number").agg(F.sum("n_tokens").alias("_tokens"))
    before = Window.orderBy("file_number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file_number", F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_start"))
    # One row for each partition of the write above.
    return rows.join(F.broadcast(starts), "file_number").select(
        "path", "talk", "depth", "role", (F.col("_start") + F.col("file_start")).alias("start"), "n_tokens", "text_from", "text_to", "token_ids"
    )


def run_intervals(runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``talk, _runs``: the tokens of each run that a conversation goes through, as far as it does; of its own run, the first node's."""
    following = F.get("branch", F.col("_i") + 1)["depth"] - 1
    steps = runs.select("talk", "branch", F.posexplode("branch").alias("_i", "_run"))
    steps = steps.select("talk", "_run.owner", F.col("_run.depth").alias("_first"), F.coalesce(following, "_run.depth").alias("_last"))
    edges = steps.select("talk", "owner", "_first", F.explode(F.array_distinct(F.array("_first", "_last"))).alias("depth"))
    places = nodes.select(F.col("talk").alias("owner"), "depth", "start", (F.col("start") + F.col("n_tokens")).alias("end"))
    passed = edges.join(places, ["owner", "depth"]).groupBy("talk", "_first").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    interval = F.struct("start", "end", F.col("_first").alias("depth"))
    return passed.groupBy("talk").agg(F.sort_array(F.collect_list(interval)).alias("_runs"))


def prefix_tree(turns: DataFrame, rank_file: str) -> tuple[DataFrame, DataFrame]:
    """The nodes of all conversations, and where each conversation ends.

    ``turns`` has ``conv_id, turn, role, text``. Nodes add to those of
    :func:`written_nodes` ``run``, the start of the run of tokens that it stands
    in, ``position_ids``, ``attends`` and ``trained``, whether the text counts
    for the loss. ``attends`` has the ``start`` and ``end`` of the ancestors'
    tokens in order, one interval for each run, and the ``depth`` of its first
    node. The second table is ``conv_id, path``. Repeated conversations share
    all nodes; each row with a null ``conv_id`` is a conversation of its own. An
    empty table gives two empty ones.
    """
    steps = stored(turn_paths(turns), "chat-steps")
    runs = stored(branches(steps), "chat-runs")
    nodes = written_nodes(steps, runs, rank_file)
    joined = nodes.join(run_intervals(runs, nodes), "talk").withColumn("run", F.element_at("_runs", -1)["start"])
    own = F.struct(F.col("run").alias("start"), F.col("start").alias("end"), F.element_at("_runs", -1)["depth"].alias("depth"))
    attends = F.concat(F.slice("_runs", F.lit(1), F.size("_runs") - 1), F.when(F.col("run") < F.col("start"), F.array(own)).otherwise(F.slice("_runs", 1, 0)))
    tree = stored(joined.withColumn("attends", attends).drop("_runs"), "chat-tree")
    first = F.aggregate("attends", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    positions = F.sequence(first, first + F.col("n_tokens") - 1)
    ends = steps.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.max_by("path", "depth").alias("path"))
    ends = ends.unionByName(steps.where("conv_id IS NULL").select("conv_id", "path"))
    return tree.select("*", positions.alias("position_ids"), (F.col("role") == TRAINED_ROLE).alias("trained")), ends


def conversations_at(tree: DataFrame, ends: DataFrame) -> DataFrame:
    """``path, nodes``: the nodes of each conversation in order, found by the intervals that its last node attends to."""
    own = F.when(F.col("run") == F.col("start"), F.array(F.struct("start", (F.col("start") + F.col("n_tokens")).alias("end"), "depth")))
    last = tree.join(ends.select("path").distinct(), "path").select(
        "path", "depth", F.concat("attends", F.coalesce(own, F.slice("attends", 1, 0))).alias("_runs")
    )
    until = F.coalesce(F.lead("_run.depth").over(Window.partitionBy("path").orderBy("_run.start")) - 1, F.col("depth"))
    runs = last.select("path", "depth", F.explode("_runs").alias("_run")).select("path", "_run", until.alias("_until"))
    found = runs.select("path", F.col("_run.start").alias("run"), F.explode(F.sequence("_run.depth", "_until")).alias("depth"))
    parts = tree.select("run", "depth", F.struct("start", "token_ids", "text_from", "text_to", "trained").alias("_node"))
    return found.join(parts, ["run", "depth"]).groupBy("path").agg(F.sort_array(F.collect_list("_node")).alias("nodes"))
