"""Importance resampling against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lineflow.llm import target_sampling
from tests.llm import made_up


def buckets(text: str | None, longest: int) -> list[int]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(run.encode()) % 10000 for run in runs]


@pytest.mark.parametrize("longest", [1, 2])
def test_scores_and_ranks_equal_plain_python(spark, longest):
    rows = [(i, t, i) for i, t in enumerate(made_up.texts() * 3)] + [(5, made_up.text(5, 20), 0), (5, made_up.text(5, 20), 0), (None, None, None)]
    target = [made_up.text(i, 30) for i in range(5)] + [None]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score long")
    found = target_sampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, longest=longest)

    own = [buckets(text, longest) for _, text, _ in rows]
    corpus, wanted = Counter(b for x in own for b in x), Counter(b for t in target for b in buckets(t, longest))
    total = {"corpus": sum(corpus.values()) + 10000, "wanted": sum(wanted.values()) + 10000}
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * total["corpus"] / ((corpus[b] + 1) * total["wanted"]))) for b in range(10000)]
    want, long_enough = Counter(), []
    for (doc_id, text, _), features in zip(rows, own):
        weight = sum(gains[b] for b in features) // max(1, len(features))
        drawn = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        want[doc_id, len(features), weight, score] += 1
        if len(buckets(text, 1)) >= 20:
            long_enough.append((-score, doc_id))
    got = found.collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in got) == want
    ranked = sorted((r["rank"], -r.score, r.doc_id) for r in got if r["rank"])
    assert [(s, i) for _, s, i in ranked] == sorted(long_enough)[: 30 * len(long_enough) // 100]
    assert [r[0] for r in ranked] == list(range(1, len(ranked) + 1))


def test_no_documents_or_no_target(spark):
    docs = spark.createDataFrame([(i, made_up.text(i, 30)) for i in range(20)], "doc_id long, text string")
    assert target_sampling.resample(docs.limit(0), docs).count() == 0
    assert target_sampling.resample(docs, docs.limit(0)).where("rank IS NOT NULL").count() == 2


@pytest.mark.parametrize("spread", [1, 40, 10**9])
def test_nth_highest_through_narrow_and_wrong_brackets(spark, monkeypatch, spread):
    monkeypatch.setattr(target_sampling, "MOST_SORTED", 20)
    draw = random.Random(spread)
    values = [draw.randrange(spread) for _ in range(5000)]
    rows = spark.createDataFrame([(v,) for v in values], "v long").cache()
    ordered = sorted(values, reverse=True)
    for accuracy in (10_000, 2):  # a sketch this coarse misses the place, and the bracket has to widen
        monkeypatch.setattr(target_sampling, "ACCURACY", accuracy)
        for n in (1, 2500, 4999, 5000):
            want = ordered[n - 1]
            assert target_sampling.nth_highest(rows, F.col("v"), n) == (want, sum(v > want for v in values))
