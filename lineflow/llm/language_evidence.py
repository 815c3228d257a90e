"""Language of texts from several kinds of evidence, fused by Bayes' rule.

Evidence for a language is the likelihood of the text's letters, the language
that the markup declares, the suffix of the address, and the host: what a host
publishes is a prior for its next page. The last three are counted over all
rows by the language that the text alone suggests. Host priors are smoothed
hierarchically: a host leans on its domain, the domain on the whole corpus,
the more so the fewer rows it has.

The text model is a naive Bayes classifier over hashed three-byte sequences,
fitted on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineflow.llm.stored import stored

#: Labelled rows that the text model is fitted on, at most, for each language.
FIT_ROWS = 1500
BUCKETS = 1 << 16
#: Neighbouring letters aren't independent: a text weighs as this many of them at most.
MOST_LETTERS = 60
#: Rows of its parent that a host or domain is smoothed with.
PARENT_ROWS = 20.0
#: Least posterior probability of an accepted language.
SURE = 0.5


# --- text likelihood --------------------------------------------------------------------


def letter_buckets(text: str | None) -> np.ndarray:
    """Hashed sequences of three bytes around each letter of the lower-cased text; all but letters count as spaces."""
    raw = np.frombuffer(f" {text or ''} ".lower().encode("utf-8", "surrogatepass"), np.uint8)
    letter = (raw >= 128) | ((raw >= 97) & (raw <= 122))
    plain = np.where(letter, raw, 32).astype(np.uint32)
    mixed = (plain[:-2] * 0x9E3779B1) ^ (plain[1:-1] * 0x85EBCA77) ^ (plain[2:] * 0xC2B2AE3D)
    return (mixed >> 16).astype(np.uint16)[letter[1:-1]]


@dataclass(frozen=True)
class TextModel:
    """``weights[l, b]``: log likelihood of bucket ``b`` in language ``l``."""

    languages: tuple[str, ...]
    weights: np.ndarray


def log_likelihoods(weights: np.ndarray, text: str | None) -> list[float] | None:
    """For each language, the text's mean log likelihood times its length or ``MOST_LETTERS``; null without letters."""
    buckets = letter_buckets(text)
    if not len(buckets):
        return None
    if len(buckets) > BUCKETS:
        total = weights @ np.bincount(buckets, minlength=BUCKETS)
    else:
        total = weights[:, buckets].sum(axis=1)
    return (total * (min(len(buckets), MOST_LETTERS) / len(buckets))).astype(float).tolist()


def fit_text_model(labelled: DataFrame, text: str = "text", language: str = "lang", rows: int = FIT_ROWS) -> TextModel:
    """Fit on about ``rows`` labelled texts of each language; rows without a label or text are left out.

    Without any labelled text the model knows no language.
    """
    clean = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(language).alias("language"), F.col(text).alias("text")
    )
    sizes = {r[0]: r[1] for r in clean.groupBy("language").count().orderBy("language").collect()}
    if not sizes:
        return TextModel((), np.zeros((0, BUCKETS), np.float32))
    drawn = clean.sampleBy("language", {k: min(1.0, rows / n) for k, n in sizes.items()}, seed=11)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[name] = seen.get(name, 0) + np.bincount(letter_buckets(text), minlength=BUCKETS)
        for name, counts in seen.items():
            used = np.flatnonzero(counts)
            columns = [pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(counts[used])]
            yield pa.RecordBatch.from_arrays(columns, ["language", "bucket", "n"])

    counted = drawn.mapInArrow(count, "language string, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n"))
    languages = tuple(sorted(sizes))
    table = np.full((len(languages), BUCKETS), 0.5)
    found = counted.toPandas().to_numpy()  # at most languages x BUCKETS rows
    table[[languages.index(x) for x in found[:, 0]], found[:, 1].astype(int)] += found[:, 2].astype(float)
    return TextModel(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def text_guesses(rows: DataFrame, text: str, keys: Sequence[str], model: TextModel) -> DataFrame:
    """``keys`` and ``_guess``, the number of the language that the text alone suggests; rows without letters are left out."""
    source = rows.select(*keys, F.col(text).alias("_text"))
    schema = T.StructType([*source.schema[:-1], T.StructField("_guess", T.IntegerType())])
    shared = rows.sparkSession.sparkContext.broadcast(model.weights)  # fixed size: languages x BUCKETS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [log_likelihoods(shared.value, x.as_py()) for x in batch.column(len(keys))]
            best = pa.array([None if x is None else int(np.argmax(x)) for x in found], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], best], schema.names)

    return source.mapInArrow(run, schema).where("_guess IS NOT NULL")


# --- addresses and markup -----------------------------------------------------------------


def host_of(url: Column) -> Column:
    """Host of an address in lower case; null when it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))


def domain_of(host: Column) -> Column:
    """The last two labels of a host."""
    return F.nullif(F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1), F.lit(""))


def suffix_of(host: Column) -> Column:
    return F.nullif(F.regexp_extract(host, r"\.([^.]+)$", 1), F.lit(""))


def declared_in(html: Column) -> Column:
    """Primary language tag of the html element; null when it declares none."""
    return F.nullif(F.lower(F.regexp_extract(html, r"(?i)<html[^<>]*\blang\s*=\s*[\"']?([a-z]{2,3})", 1)), F.lit(""))


def visible_text(html: Column) -> Column:
    """Text of a page without scripts, styles, navigation and tags.

    What is never closed runs to the end of the page, a tag to the next one at most.
    """
    bare = F.regexp_replace(html, r"(?is)<(script|style|nav)\b.*?(?:</\1\s*+>|\z)", " ")
    return F.regexp_replace(F.regexp_replace(bare, r"(?s)<!--.*?(?:-->|\z)|<[a-zA-Z/!?][^<>]*+>?", " "), r"&[a-z]+;", " ")


# --- fusion ----------------------------------------------------------------------------------


def smoothed(counts: Column, parent: Column) -> Column:
    """Shares of ``counts`` by language, leaning on the shares of ``parent``."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(counts, parent, lambda n, p: (n + PARENT_ROWS * p) / (total + PARENT_ROWS))


def evidence_table(guesses: DataFrame, languages: Sequence[str]) -> DataFrame:
    """``_kind, _key, _log``: log prior of each host, log likelihood of each declared language and suffix.

    One grouped count over all rows, by the language that the text suggests,
    feeds them all. The row of kind ``corpus`` is the prior without a host.
    """
    size = len(languages)
    counts = stored(
        guesses.groupBy("_host", "_domain", "_suffix", "_declared").agg(
            *[F.count(F.when(F.col("_guess") == i, 1)).cast("double").alias(f"_n{i}") for i in range(size)]
        ),
        "language-counts",
    )
    by_language = F.array(*[F.sum(f"_n{i}") for i in range(size)]).alias("_counts")
    rows = [(n or 0.0) + 1.0 for n in counts.agg(by_language).first()[0]]
    corpus = F.array(*[F.lit(n / sum(rows)) for n in rows])

    domains = counts.groupBy("_domain").agg(by_language).select("_domain", smoothed(F.col("_counts"), corpus).alias("_parent"))
    hosts = counts.where("_host IS NOT NULL").groupBy("_host", "_domain").agg(by_language).join(domains, "_domain", "left")
    table = hosts.select(F.lit("host"), "_host", smoothed(F.col("_counts"), F.coalesce("_parent", corpus)))
    for kind in ("declared", "suffix"):
        grouped = counts.where(F.col(f"_{kind}").isNotNull()).groupBy(f"_{kind}").agg(by_language)
        share = F.zip_with("_counts", F.array(*[F.lit(n) for n in rows]), lambda n, of_language: (n + 0.5) / of_language)
        table = table.union(grouped.select(F.lit(kind), f"_{kind}", share))
    table = table.union(counts.sparkSession.range(1).select(F.lit("corpus"), F.lit(""), corpus)).toDF("_kind", "_key", "_share")
    return stored(table.select("_kind", "_key", F.transform("_share", lambda x: F.log(x)).alias("_log")), "language-evidence")


def identify(
    rows: DataFrame,
    model: TextModel,
    keep: Sequence[str],
    text: str = "text",
    host: Column | None = None,
    declared: Column | None = None,
) -> DataFrame:
    """The ``keep`` columns of every row with ``language``, ``confidence`` and ``accepted``.

    ``confidence`` is the posterior probability of the language. A row is
    accepted with a text that holds letters and a confidence of ``SURE`` or
    more. Texts without letters (null, empty, digits only) get the language
    that the other evidence names, and aren't accepted. Missing evidence
    counts for nothing: a null host has the corpus as its prior. Repeated rows
    are judged alike; an empty table gives an empty one. With a model that knows
    no language, every row has a null language and confidence and isn't
    accepted. ``keep`` may not hold the names of the added columns.
    """
    if not model.languages:
        unknown = [F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("confidence")]
        return rows.select(*keep, *unknown, F.lit(False).alias("accepted"))
    nothing = F.lit(None).cast("string")
    _host = nothing if host is None else host
    # A text that is kept anyway isn't sent to Python a second time.
    own, read = (keep, text) if text in keep else ([*keep, "_text"], "_text")
    placed = rows.select(
        *keep,
        *([] if text in keep else [F.col(text).alias("_text")]),
        _host.alias("_host"),
        domain_of(_host).alias("_domain"),
        suffix_of(_host).alias("_suffix"),
        (nothing if declared is None else declared).alias("_declared"),
    )
    evidence = evidence_table(text_guesses(placed, read, ["_host", "_domain", "_suffix", "_declared"], model), model.languages)
    corpus = np.array(evidence.where("_kind = 'corpus'").first()["_log"])
    for kind in ("host", "declared", "suffix"):
        part = evidence.where(F.col("_kind") == kind).select(F.col("_key").alias(f"_{kind}"), F.col("_log").alias(f"_log_{kind}"))
        placed = placed.join(part, f"_{kind}", "left")
    joined = placed.select(*own, "_log_host", "_log_declared", "_log_suffix")
    added = [("language", T.StringType()), ("confidence", T.DoubleType()), ("accepted", T.BooleanType())]
    schema = T.StructType([*joined.schema[: len(keep)], *[T.StructField(*x) for x in added]])
    shared, languages = rows.sparkSession.sparkContext.broadcast(model.weights), model.languages

    def fused(text: str | None, others: tuple) -> tuple[str, float, bool]:
        own = log_likelihoods(shared.value, text)
        logs = np.zeros(len(languages)) if own is None else np.array(own)
        logs = logs + (corpus if others[0] is None else others[0])
        for other in others[1:]:
            logs = logs if other is None else logs + other
        best = int(np.argmax(logs))
        confidence = float(1 / np.exp(logs - logs[best]).sum())
        return languages[best], confidence, own is not None and confidence >= SURE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = zip(*[column.to_pylist() for column in batch.columns[-3:]])
            found = [fused(x.as_py(), other) for x, other in zip(batch.column(own.index(read)), others)]
            columns = [pa.array([x[i] for x in found], kind) for i, kind in enumerate([pa.string(), pa.float64(), pa.bool_()])]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *columns], schema.names)

    return joined.mapInArrow(run, schema)
