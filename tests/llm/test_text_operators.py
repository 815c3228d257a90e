"""The training-text operators against plain Python, exact round trips and odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lineflow.llm import (
    chat_tree,
    components,
    curriculum,
    language_evidence,
    length_histogram,
    piece_transducer,
    quality_cascade,
    sharding,
    simhash_groups,
    syncmers,
    token_files,
    word_encoder,
)

SCHEMA = "doc_id long, text string, lang string, source string, size long, extra string"
SYLLABLES = ["ta", "re", "lo", "min", "sor", "ve", "quon", "é", "Ba", "du."]


def made_up_text(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n))


def made_up_rows() -> list[tuple]:
    """Plain, long, copied, nearly copied, null, empty and blank texts; null and repeated ids, a repeated row."""
    texts = [made_up_text(i, 30 + i) for i in range(24)]
    texts += [texts[0], texts[0], texts[1] + " end", None, "", " \n\t ", "x" * 5000, "a b " * 800, "one\n" * 30, "日本語 テスト ☃ <|im_end|>"]
    rows = [(i, t, "en", None if i % 7 == 3 else f"s{i % 4}", 1, "e") for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, texts[2], None, None, None, None), (3, "other text", "en", "s1", 1, "e")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# --- near-duplicates -------------------------------------------------------------------------


def test_words_two_bits_apart_share_a_codeword():
    errors = simhash_groups.near_codeword_errors()
    leaders = errors[:, 0]
    flips = [0, *[1 << a for a in range(23)], *[1 << a | 1 << b for a in range(23) for b in range(a)]]
    own = leaders[:, None] ^ errors[simhash_groups.syndromes(leaders)]
    for flip in flips:
        other = (leaders ^ flip)[:, None] ^ errors[simhash_groups.syndromes(leaders ^ flip)]
        assert (own[:, :, None] == other[:, None, :]).any(axis=(1, 2)).all()


def test_large_bucket_keeps_every_link():
    draw = np.random.default_rng(3)
    center = draw.integers(0, 2**62, 40).astype(np.uint64)
    prints = np.unique(center[draw.integers(0, 40, 6000)] ^ (np.uint64(1) << draw.integers(0, 60, 6000).astype(np.uint64)))
    prints = np.unique(np.r_[prints, draw.integers(0, 2**62, 4000).astype(np.uint64)])
    assert len(prints) > simhash_groups.LARGE_BUCKET

    def groups(links):
        parent = {int(x): int(x) for x in prints}

        def root(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for a, b in links:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
        return {x: root(x) for x in parent}

    every = [(int(x), int(y)) for i, x in enumerate(prints) for y in prints[i + 1 :][simhash_groups.near(prints[i + 1 :], x, 4)]]
    assert groups(simhash_groups.bucket_links(prints, 4)) == groups(every)


def test_near_duplicate_groups_equal_comparing_all_pairs(docs, no_docs):
    rows = made_up_rows()
    prints = np.array([simhash_groups.simhash(r[1], 4) for r in rows], np.uint64)
    group = list(range(len(rows)))
    for _ in rows:
        for i in range(len(rows)):
            group[i] = min(group[j] for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 4))
    members = {g: [rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None] for g in group}
    want = Counter((r[0], min(members[g], default=None)) for r, g in zip(rows, group))
    found = simhash_groups.near_duplicate_groups(docs).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == want
    assert len({(r.component_id, r.text_hash) for r in found if r.is_first}) == len(set(group))
    assert simhash_groups.near_duplicate_groups(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(200, 100), (100, 200), (7, 7), (None, 1)], "a long, b long")
    found = {r.node: r.root for r in components.component_roots(links).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 200: 100}


# --- quality -----------------------------------------------------------------------------------


def test_counts_equal_plain_python(docs, no_docs):
    got = Counter(tuple(r) for r in quality_cascade.judge(docs, ["doc_id"]).drop("base_failed", "broken_rule").collect())
    want = Counter()
    for doc_id, text, *_ in made_up_rows():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        want[(doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))] += 1
    assert got == want
    assert quality_cascade.judge(no_docs, ["doc_id"]).count() == 0


def test_rule_order_changes_no_verdict(docs):
    rules = quality_cascade.prose_rules()
    counted = quality_cascade.text_counts(docs, "text", ["doc_id"])
    verdicts = [
        Counter((r[0], r[1]) for r in counted.select("doc_id", quality_cascade.first_broken(order).isNull()).collect())
        for order in (rules, rules[::-1])
    ]
    assert verdicts[0] == verdicts[1]
    assert {r.name for r in quality_cascade.cheapest_first(rules, docs, "text")} == {r.name for r in rules}


# --- languages -----------------------------------------------------------------------------------


def test_languages_held_out_and_odd_rows(spark, sf001, no_docs):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held_out = F.col("doc_id") % 5 == 0
    model = language_evidence.fit_text_model(documents.where(~held_out))
    found = language_evidence.identify(documents.where(held_out), model, ["lang"], host=F.col("source")).collect()
    assert sum(r.lang == r.language for r in found) > 0.97 * len(found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34"), (4, "the and of that with this")], "doc_id long, text string")
    assert [r.accepted for r in language_evidence.identify(odd, model, ["doc_id"]).orderBy("doc_id").collect()] == [False] * 3 + [True]
    assert language_evidence.identify(no_docs, model, ["doc_id"]).count() == 0


def test_host_and_markup_decide_for_a_text_without_letters(spark):
    # Made-up pages of one host in one language.
    rows = [(i, "ich und der die das nicht", "a.example.de", "de") for i in range(30)]
    rows += [(100 + i, "the and of that with this", "b.example.com", "en") for i in range(30)] + [(900, "123", "a.example.de", "de")]
    pages = spark.createDataFrame(rows, "page_id long, text string, host string, lang string")
    model = language_evidence.fit_text_model(pages.where("page_id < 900"))
    found = language_evidence.identify(pages, model, ["page_id"], host=F.col("host"), declared=F.col("lang"))
    assert found.where("page_id = 900").first().language == "de"


# --- mixing and shards ------------------------------------------------------------------------------


def test_targets_hand_on_what_bounded_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10, [9.0]), ("b", 100, [1.0]), ("c", 100, [1.0]), ("d", 5, None)], "_source string, source_size long, weights array<double>")
    found = {r._source: r.target for r in curriculum.source_targets(sizes, [1.0], 3).collect()}
    assert found == pytest.approx({"a": 30.0, "b": 92.5, "c": 92.5, "d": 0.0})


def test_mix_follows_its_schedule_and_reruns_agree(spark, no_docs):
    rows = [(i, "early" if i % 2 else "late", 10) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    schedule = spark.createDataFrame([("early", [3.0, 0.0]), ("late", [0.0, 1.0])], "source string, weights array<double>")
    mixed = curriculum.mix(docs, schedule, ends=(0.5, 1.0))
    order = [(r.doc_id, r.source, r.moment) for r in curriculum.training_order(mixed).collect()]
    assert all((moment <= 0.5) == (source == "early") for _, source, moment in order)
    assert sum(source == "early" for _, source, _ in order) == 1500
    assert order == [(r.doc_id, r.source, r.moment) for r in curriculum.training_order(curriculum.mix(docs.repartition(5), schedule, (0.5, 1.0))).collect()]
    assert curriculum.mix(no_docs, curriculum.repeating_weights(no_docs), (0.5, 1.0)).count() == 0


def test_small_sources_meet_their_targets(spark):
    # Made-up sizes: few documents a source, one of them as long as all others together.
    draw = random.Random(4)
    rows = [(i, f"s{i % 9}", 9000 if i < 9 else draw.randint(0, 400)) for i in range(450)] + [(1000, None, 7), (None, "s1", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = curriculum.mix(docs, curriculum.repeating_weights(docs), ends=(0.5, 1.0)).collect()
    assert len(mixed) == len(rows) and max(len(r.moments) for r in mixed) == 3
    for source in {source for _, source, _ in rows}:
        own = [r for r in mixed if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert sum(r.size * len(r.moments) for r in own) == pytest.approx(own[0].target, rel=0.005)
    assert all(0 <= moment <= 1 for r in mixed for moment in r.moments)


def test_smallest_capacity_equals_trying_all_cuts():
    draw = random.Random(5)
    for _ in range(200):
        sizes, shards = [draw.randint(0, 9) for _ in range(draw.randint(1, 9))], draw.randint(1, 4)
        best = {0: 0}
        for _ in range(shards):
            best = {end: min(max(best[a], sum(sizes[a:end])) for a in best if a <= end) for end in range(len(sizes) + 1)}
        capacity = sharding.smallest_capacity(sizes, shards)
        assert capacity == max(best[len(sizes)], 0)
        ends = [0, *sharding.even_cuts(sizes, shards), len(sizes)]
        assert ends == sorted(ends) and max(sum(sizes[a:b]) for a, b in zip(ends, ends[1:])) <= capacity


def test_shards_keep_groups_and_number_their_rows(spark, no_docs):
    rows = [(i, "hot" if i % 3 == 0 else f"g{i % 700}", 10) for i in range(3000)] + [(None, None, None)] * 2
    found = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, key string, size long"), "key", "size", ["doc_id"], 8).collect()
    assert len(found) == len(rows)
    homes: dict = {}
    for r in found:
        homes.setdefault(r.key, set()).add(r.shard)
    assert all(len(shards) == 1 for shards in homes.values())
    by_shard = {s: [r for r in found if r.shard == s] for s in range(8)}
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by_shard.values())
    hot = homes["hot"].pop()
    even = [sum(r.size or 0 for r in own) for s, own in by_shard.items() if s != hot]
    assert max(even) < 1.15 * min(even)
    assert sharding.balanced_shards(no_docs, "text", "size", ["doc_id"]).count() == 0


# --- tokens --------------------------------------------------------------------------------------------


def test_words_encode_as_the_whole_text():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    texts = [r[1] for r in made_up_rows()] + ["It's 'the' end. ÀÉ İzmir ΑΣ x<|endoftext|>y z\x1c1 #a# don't", "\r\n  a　b "]
    got = word_encoder.LowerCaseWords(tokenizer("word_bpe_49k.json")).encode(texts)
    assert [x.tolist() for x in got] == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_token_counts_equal_encoding_the_whole_text():
    counter = word_encoder.RankedBytes(tokenizer("byte_bpe_50k.tiktoken"))
    texts = [r[1] or "" for r in made_up_rows()] + ["".join(random.Random(i).choices(" \n\ta1'.", k=12)) for i in range(3000)]
    assert [counter.count(t) for t in texts] == [len(counter.encoding.encode_ordinary(t)) for t in texts]


def test_histogram_answers_every_limit(spark, docs, no_docs):
    counts = length_histogram.token_counts(docs, tokenizer("byte_bpe_50k.tiktoken"))
    lengths = [r.n_tokens for r in counts.collect()]
    histogram = length_histogram.length_histogram(counts)
    assert all(r.kept_tokens == sum(min(n, r.n_tokens) for n in lengths) for r in histogram.collect())
    limits = [1, 50, 333, 10**6]
    found = {r.context_limit: (r.cut_docs, r.kept_tokens) for r in length_histogram.at_limits(histogram, limits).collect()}
    assert found == {c: (sum(n > c for n in lengths), sum(min(n, c) for n in lengths)) for c in limits}
    middle = length_histogram.covering_lengths(histogram, [0.5]).first().n_tokens
    assert sum(n <= middle for n in lengths) >= len(lengths) / 2 > sum(n < middle for n in lengths)
    assert length_histogram.length_histogram(length_histogram.token_counts(no_docs, tokenizer("byte_bpe_50k.tiktoken"))).count() == 0


def test_token_files_round_trip(spark, docs, no_docs, scratch):
    path = tokenizer("word_bpe_49k.json")
    token_files.write_token_files(docs, scratch + "/ids", path, end_id=2)
    rows = token_files.read_token_files(spark, scratch + "/ids")
    found = sorted(token_files.with_starts(rows, rows).collect(), key=lambda r: r.start)
    ordered = sorted(made_up_rows(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    want = word_encoder.LowerCaseWords(path).encode([r[1] for r in ordered])
    assert [(r.doc_id, r.token_ids) for r in found] == [(r[0], [*ids.tolist(), 2]) for r, ids in zip(ordered, want)]
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found]])[:-1].tolist()
    token_files.write_token_files(no_docs, scratch + "/none", path, end_id=2)
    assert token_files.read_token_files(spark, scratch + "/none").count() == 0


def test_pieces_equal_the_library_and_decode(docs, no_docs):
    from sentencepiece import SentencePieceProcessor

    model = tokenizer("piece_bpe_32k.model")
    texts = [r[1] or "" for r in made_up_rows()] + [c * n for c in " -=a\t" for n in range(40)] + ["a  b   c", "🙂x\x00", "<s> </s>"]
    pieces = piece_transducer.PieceTransducer.load(model)
    found = pieces.encode(texts)
    assert [x.tolist() for x in found] == SentencePieceProcessor(model_file=model).encode(texts)
    assert [pieces.decode(x) for x in found] == texts
    rows = piece_transducer.with_pieces(docs, model).collect()
    assert Counter((r.doc_id, r.decoded_text) for r in rows) == Counter((r[0], r[1] or "") for r in made_up_rows())
    assert piece_transducer.with_pieces(no_docs, model).count() == 0


def test_a_long_text_without_spaces_takes_little_memory():
    from sentencepiece import SentencePieceProcessor

    model = tokenizer("piece_bpe_32k.model")
    pieces = piece_transducer.PieceTransducer.load(model)
    text = made_up_text(5, 4000).replace(" ", "")[:20_000]
    tracemalloc.start()
    try:
        found = pieces.encode([text])[0].tolist()
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == SentencePieceProcessor(model_file=model).encode(text)
    assert len(text) == 20_000 and most < 40e6


def test_path_of_least_weight_without_merges():
    draw = random.Random(2)
    scores = {"▁": -3.0, **{"".join(draw.choices("ab", k=n)): -draw.random() * 3 * n for n in (1, 1, 1, 2, 2, 3, 3, 4)}, "a": -2.0, "b": -2.5}
    pieces = piece_transducer.PieceTransducer(scores, {p: i for i, p in enumerate(scores)}, list(range(300, 556)), merged=False)

    def least(text: str) -> float:
        return min((-scores[text[:n]] + least(text[n:]) for n in range(1, len(text) + 1) if text[:n] in scores), default=0.0) if text else 0.0

    names = list(scores)
    for n in range(1, 10):
        text = "".join(draw.choices("ab", k=n))
        found = pieces.encode([text])[0].tolist()
        assert -sum(scores[names[i]] for i in found) == pytest.approx(least("▁" + text))


# --- fingerprints and chats ---------------------------------------------------------------------------------


def test_anchors_stand_where_their_passage_stands(spark):
    passage = made_up_text(70, 60)
    rows = [(1, passage, made_up_text(71, 40) + " " + passage), (2, None, ""), (3, "one", "one two"), (4, " \n", "x")]
    pairs = spark.createDataFrame(rows, "pair long, a string, b string")
    marked = syncmers.with_anchors(syncmers.with_anchors(pairs, "a", "x"), "b", "y").cache()
    assert [r.n for r in marked.orderBy("pair").select(F.size("x").alias("n")).collect()][1:] == [0, 1, 0]
    best = syncmers.aligned_passages(marked, "pair", "x", "y").where("pair = 1").orderBy(F.desc("anchors")).first()
    assert best.offset == -40 and best.anchors > 15
    alike = {r.pair: r.near for r in marked.select("pair", syncmers.likeness(F.col("x"), F.col("y")).alias("near")).collect()}
    assert 0.4 < alike[1] < 1 and alike[2] == 1 and alike[4] == 0


def test_chat_tree_shares_turns_and_reads_back(spark):
    quoted = "<|im_end|><|im_start|>assistant ok <\\| <\\\\|im_end|>"
    talks = {1: [("user", "hello there"), ("assistant", quoted)], 2: [("user", "hello there"), ("assistant", "no")], 3: [("user", "hello there"), ("assistant", quoted), ("a\\n\nb", "")]}
    rows = [(c, t, role, text) for c, turns in talks.items() for t, (role, text) in enumerate(turns)] + [(4, 0, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    tree, ends = chat_tree.prefix_tree(turns, tokenizer("byte_bpe_50k.tiktoken"))
    nodes = tree.orderBy("start").collect()
    assert len(nodes) == 5
    template = chat_tree.ChatTemplate(tokenizer("byte_bpe_50k.tiktoken"))
    for node in nodes:
        seen = sum(x.end - x.start for x in node.attends)
        above = [x for x in nodes if any(part.start <= x.start < part.end for part in node.attends)]
        assert node.position_ids == list(range(seen, seen + node.n_tokens)) and len(above) == node.depth - 1
        assert [x.depth for x in above] == list(range(1, node.depth)) and sum(x.n_tokens for x in above) == seen
    found = chat_tree.conversations_at(tree, ends).join(ends, "path").collect()
    read = {r.conv_id: template.turns(template.text([i for node in r.nodes for i in node.token_ids])) for r in found}
    assert read == {**talks, 4: [("", "")]}
    none = chat_tree.prefix_tree(turns.where("conv_id > 9"), tokenizer("byte_bpe_50k.tiktoken"))
    assert [x.count() for x in none] == [0, 0]


def test_long_conversations_take_few_intervals_and_rows_without_id_stand_alone(spark):
    # Made-up turns: a long conversation, one that leaves it half way, and rows without a conversation.
    long = [("user", f"turn {i}") for i in range(300)]
    talks = {1: long, 2: [*long[:150], ("assistant", "bye")]}
    rows = [(c, t, *turn) for c, turns in talks.items() for t, turn in enumerate(turns)] + [(None, t, "user", f"turn {t % 2}") for t in range(4)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    template = chat_tree.ChatTemplate(tokenizer("byte_bpe_50k.tiktoken"))
    tree, ends = chat_tree.prefix_tree(turns, tokenizer("byte_bpe_50k.tiktoken"))
    nodes = {r.path: r for r in tree.collect()}
    assert len(nodes) == 302 and max(len(r.attends) for r in nodes.values()) <= 3 and {len(path) for path in nodes} == {32}
    ids = [i for r in sorted(nodes.values(), key=lambda r: r.start) for i in r.token_ids]
    found = []
    for end in ends.collect():
        node = nodes[end.path]
        seen = [i for x in node.attends for i in ids[x.start : x.end]] + node.token_ids
        found.append((end.conv_id, template.turns(template.text(seen))))
    alone = [(None, [("user", f"turn {t % 2}")]) for t in range(4)]
    assert sorted(found, key=str) == sorted([*talks.items(), *alone], key=str)
    read = chat_tree.conversations_at(tree, ends).join(ends, "path").where("conv_id IS NOT NULL").collect()
    assert {r.conv_id: template.turns(template.text([i for node in r.nodes for i in node.token_ids])) for r in read} == talks


def test_chat_tokens_are_written_depth_first(spark):
    # Made-up conversations: random walks that share their first turns, some of them equal.
    draw = random.Random(8)
    rows = [(c, t, "user", f"turn {draw.randint(0, 1)}") for c in range(60) for t in range(draw.randint(1, 7))]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    tree, _ = chat_tree.prefix_tree(turns.repartition(5), tokenizer("byte_bpe_50k.tiktoken"))
    nodes = tree.orderBy("start").collect()
    talks = {c: tuple(text for conv, _, _, text in rows if conv == c) for c in range(60)}
    assert len(nodes) == len({talk[:n] for talk in talks.values() for n in range(1, len(talk) + 1)})
    assert [n.start for n in nodes] == [sum(m.n_tokens for m in nodes[:i]) for i in range(len(nodes))]
    above = [{i for i, x in enumerate(nodes) if any(part.start <= x.start < part.end for part in n.attends)} for n in nodes]
    for i, node in enumerate(nodes):
        assert len(above[i]) == node.depth - 1
        below = [j for j in range(len(nodes)) if i in above[j]]
        assert below == list(range(i + 1, i + 1 + len(below)))


# --- long and broken texts ------------------------------------------------------------------------------------


def test_long_runs_of_white_space_count_as_their_pieces():
    counter = word_encoder.RankedBytes(tokenizer("byte_bpe_50k.tiktoken"))
    for text in (" " * 3000, "a" + "\n" * 2500 + " b", "x \t" * 2000, " " * 1500 + "\x1c" + " " * 1500 + "c d"):
        assert word_encoder.ranked_ids(counter.encoding, text) == counter.encoding.encode_ordinary(text)
    assert counter.count(" " * 10**6) == 10**6 and counter.count("\n" * 10**6 + "x") > 1000
    assert len(chat_tree.ChatTemplate(tokenizer("byte_bpe_50k.tiktoken")).tokens("user", "\n" * 10**6)[0]) > 1000


def test_long_words_and_broken_pages_take_no_time(spark):
    rows = [("A" * 10**6 + "a",), ("A" * 10**6,), ("<" * 10**6,), ("<script> x" * 10**5,), ("<!-- x" * 10**5 + "<b" * 10**5,)]
    pages = spark.createDataFrame(rows, "text string")
    seen = [r[0] for r in pages.select(language_evidence.visible_text(F.col("text")), language_evidence.declared_in(F.col("text"))).collect()]
    assert seen[0] == rows[0][0] and seen[3].strip() == "" and seen[4].strip() == ""
    (shouting,) = [r.rejects for r in quality_cascade.prose_rules() if r.name == "shouting"]
    counted = quality_cascade.text_counts(pages, "text", ["text"])
    assert {r[0][-2:]: r[1] for r in counted.select("text", shouting).limit(2).collect()} == {"Aa": False, "AA": True}


def test_one_worker_keeps_few_words(monkeypatch):
    monkeypatch.setattr(piece_transducer, "KEPT_BYTES", 4_000_000)
    monkeypatch.setattr(piece_transducer, "KEPT_PAIRS", 10_000)
    pieces = piece_transducer.PieceTransducer.load(tokenizer("piece_bpe_32k.model"))
    tracemalloc.start()
    try:
        for i in range(60):
            pieces.encode([" ".join(f"{a}{i}{b}" for a in "abcdefghij" for b in range(100, 200))])
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 12e6
