"""Quality rules as a short-circuit cascade.

A document is rejected by the first rule that it breaks, so later rules run on
fewer documents. Which order is cheapest depends on the corpus: the cost and
the rejected share of each rule are measured on a bounded sample, and rules
run by rejected share per second, highest first. The order changes the time a
run takes, never its verdicts.

Everything is a Spark expression over the word list of the whole text. Counts
that several rules share are columns, computed once.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineflow.llm.words import WORD, words

#: Words in a window whose repetition counts.
WINDOW_WORDS = 8
#: Most documents that the costs are measured on.
SAMPLE_DOCS = 4000
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOL = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """``rejects`` is a boolean column expression over the columns of :func:`text_counts`."""

    name: str
    rejects: Column


# --- counts --------------------------------------------------------------------------


def text_counts(docs: DataFrame, text: str, keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns with the counts that the rules read.

    ``_words`` (the word list), ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_dup_lines`` (lines with a word, equal to an
    earlier line) and ``n_repeat_words`` (words inside windows of eight words
    found twice or more in the text). Null text counts as empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    has_word = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    split = docs.select(*keep, whole.alias("_text"), words(whole).alias("_words"), has_word.alias("_lines"))
    hashed = split.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count("_text", F.lit(SYMBOL)).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_hashes": F.transform("_words", lambda word: F.xxhash64(word)),
        }
    ).drop("_lines")
    counted = _repeated_words(hashed).drop("_hashes", "_windows", "_sorted", "_starts")
    return fixed(counted, [*keep, "_text", "_words"], COUNTS)


def fixed(df: DataFrame, keep: Sequence[str], computed: Sequence[str]) -> DataFrame:
    """``df`` with its ``computed`` columns worked out once, before any later filter.

    A filter moves below the projections that it reads and takes copies of
    their expressions along, lookups in lists included, which multiplies the
    work. It can't move below the generation of a row.
    """
    row = F.explode(F.array(F.struct(*computed))).alias("_computed")
    return df.select(*keep, row).select(*keep, *[F.col(f"_computed.{c}").alias(c) for c in computed])


def item(column: str, i: Column) -> Column:
    """Item ``i`` of an array column, from 0; null outside of it."""
    return F.get(F.col(column), i)


def _repeated_words(hashed: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: sort the windows by hash, take those with an equal neighbour, measure what they cover.

    Each step is a column of its own, as later steps look into it by position.
    """
    window = F.transform("_hashes", lambda h, i: F.xxhash64(h, *[item("_hashes", i + k) for k in range(1, WINDOW_WORDS)]))
    windows = hashed.withColumn(
        "_windows", F.when(F.col("n_words") >= WINDOW_WORDS, F.slice(window, 1, F.size("_hashes") - (WINDOW_WORDS - 1)))
    )
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
    ordered = windows.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))

    def repeated(window: Column, i: Column) -> Column:
        before, after = (item("_sorted", k)["hash"] == window["hash"] for k in (i - 1, i + 1))
        return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

    starts = ordered.withColumn("_starts", F.sort_array(F.transform(F.filter("_sorted", repeated), lambda x: x["start"])))
    covered = F.transform(
        "_starts", lambda start, i: F.least(F.coalesce(item("_starts", i + 1) - start, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))
    )
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)
    return starts.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long")))


# --- rules ------------------------------------------------------------------------------


def too_short_or_repetitive() -> Column:
    """Under 20 words, or over 30% of them in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def share_of_words(test, limit: float) -> Column:
    """Whether over ``limit`` of the words pass ``test``."""
    return F.size(F.filter("_words", test)) > limit * F.col("n_words")


def prose_rules() -> list[Rule]:
    """Rules that running prose passes in any language written with letters and spaces."""
    return [
        Rule("symbols", F.col("n_symbols") > 0.2 * F.col("n_words")),
        Rule("repeated lines", F.col("n_dup_lines") > 0.5 * (F.regexp_count("_text", F.lit("\n")) + 1)),
        Rule("word length", (F.col("word_chars") > 20 * F.col("n_words")) | (F.col("word_chars") < 2 * F.col("n_words"))),
        Rule("shouting", share_of_words(lambda w: w.rlike(r"\p{Lu}\P{Lu}*+\p{Lu}") & ~w.rlike(r"\p{Ll}"), 0.5)),
        Rule("no letters", share_of_words(lambda w: ~w.rlike(r"\p{L}"), 0.3)),
        Rule("one word over and over", F.size(F.array_distinct("_words")) < 0.1 * F.least(F.col("n_words"), F.lit(1000))),
    ]


# --- order --------------------------------------------------------------------------------


def _seconds(sample: DataFrame, test: Column) -> tuple[float, int]:
    began = time.perf_counter()
    hits = sample.agg(F.count(F.when(test, 1))).first()[0]
    return time.perf_counter() - began, hits


def cheapest_first(rules: Sequence[Rule], docs: DataFrame, text: str, sample_docs: int = SAMPLE_DOCS, seed: int = 7) -> list[Rule]:
    """``rules`` by rejected share per second, measured on about ``sample_docs`` rows of ``docs``."""
    drawn = docs.select(text).sample(fraction=min(1.0, sample_docs / max(1, docs.count())), seed=seed)
    sample = text_counts(drawn, text, []).persist()
    try:
        _seconds(sample, F.lit(True))
        overhead, _ = _seconds(sample, F.lit(True))
        gain = {}
        for rule in rules:
            seconds, hits = _seconds(sample, rule.rejects)
            gain[rule.name] = hits / max(seconds - overhead, 1e-3)
        return sorted(rules, key=lambda r: -gain[r.name])
    finally:
        sample.unpersist()


def first_broken(rules: Sequence[Rule]) -> Column:
    """The name of the first rule that rejects the row, or null; later rules aren't evaluated."""
    verdict = None
    for rule in rules:
        verdict = F.when(rule.rejects, rule.name) if verdict is None else verdict.when(rule.rejects, rule.name)
    return F.lit(None).cast("string") if verdict is None else verdict


def judge(docs: DataFrame, keep: Sequence[str], text: str = "text", rules: Sequence[Rule] | None = None) -> DataFrame:
    """The ``keep`` columns of every row with its counts, ``base_failed`` and ``broken_rule``.

    ``broken_rule`` is null for documents to keep; it is ``base`` for those that
    are too short or repetitive, which no further rule looks at. Null and empty
    texts are too short. Repeated rows are judged alike; an empty table gives
    an empty one. Names of ``keep`` must differ from those of the counts.
    """
    counted = text_counts(docs, text, keep)
    base = Rule("base", too_short_or_repetitive())
    ordered = [base, *cheapest_first(prose_rules() if rules is None else rules, docs, text)]
    return counted.select(
        *keep,
        *COUNTS,
        base.rejects.alias("base_failed"),
        first_broken(ordered).alias("broken_rule"),
    )
