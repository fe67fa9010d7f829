"""Exact deduplication, sharding, mixing and chat examples against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from partledger.llm import chat_examples, exact_dedup, mixing, sharding

ODD_TEXTS = [(5, "a  b\n"), (3, "a b "), (9, "a b "), (9, "a b "), (7, None), (8, ""), (6, " "), (4, " " * 9), (None, "lone"),
             (None, None), (1, "long " * 50_000), (2, "long\t" * 50_000)]


def test_exact_groups_match_brute_force_with_tiny_buckets(documents):
    groups = defaultdict(list)
    rows = ODD_TEXTS + [(100 + i, f"text {i % 40}") for i in range(200)]
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update((i, keep, len(ids), i == keep, digest) for i in ids)
    found = exact_dedup.deduplicate(documents(rows), capacity=4)
    assert Counter(tuple(r) for r in found.collect()) == expected
    assert exact_dedup.deduplicate(documents([])).count() == 0


def test_different_texts_of_one_key_form_a_chain(spark):
    # Every text gets one of two keys, as if hashes collided.
    rows = [(i, -(i % 2), f"text {i % 6}") for i in range(60)]
    texts = spark.createDataFrame(rows, "doc_id long, key long, text string").repartition(5)
    index = exact_dedup.build_index(texts, exact_dedup.build_directory(texts.select("key").distinct(), 1)).collect()
    assert sorted((r["key"], r["chain"]) for r in index) == [(key, place) for key in (-1, 0) for place in range(3)]
    digests = {hashlib.sha256(f"text {i}".encode()).hexdigest(): (i, 10) for i in range(6)}
    assert {r["text_sha256"]: (r["keep_id"], r["group_size"]) for r in index} == digests


def test_directory_doubles_until_every_bucket_fits(spark):
    keys = spark.range(1000).select(F.xxhash64("id").alias("key"))
    depth, buckets = exact_dedup.build_directory(keys, capacity=50)
    slots = sorted(s for first, local in buckets for s in range(first, first + (1 << (depth - local))))
    assert slots == list(range(1 << depth))
    assert len({local for _, local in buckets}) > 1


def test_shards_have_near_equal_bytes_and_gapless_slots(documents):
    draw = random.Random(1)
    rows = ODD_TEXTS[:-2] + [(1000 + i, "x" * draw.choice([0, 10, 500, 3000])) for i in range(2000)]
    rows += [(7777, "same")] * 30
    size = sharding.text_bytes(F.col("text"))
    placed = sharding.shard_by_bytes(documents(rows), size, ["doc_id", "text"], 7).select("shard", "slot", size.alias("n"), "lang").collect()
    assert len(placed) == len(rows)
    slots, filled = defaultdict(list), Counter()
    for r in placed:
        slots[r["shard"]].append(r["slot"])
        filled[r["shard"]] += r["n"]
    assert set(slots) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(filled.values()) - min(filled.values()) <= 2 * 3008
    assert sharding.shard_by_bytes(documents([]), size, ["doc_id"], 3).count() == 0


def test_mix_meets_targets_and_repeats(spark):
    draw = random.Random(2)
    rows = [(i, f"s{i % 5}" if i % 11 else None, draw.randrange(1, 60)) for i in range(3000)] + [(9999, "tiny", 5), (9998, "empty", 0)]
    table = spark.createDataFrame(rows, "doc_id long, source string, words long").withColumn("copies", F.lit("clash"))

    def mix():
        return mixing.mix_sources(table, F.col("words"), ["doc_id"], F.lit(1.0)).collect()

    mixed = mix()
    assert sorted(map(tuple, mixed), key=str) == sorted(map(tuple, mix()), key=str)
    sizes, taken, target = Counter(), Counter(), {}
    for r in mixed:
        assert 0 <= r["copies"] <= 3
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    # Shares by weight, capped at three times a source's size, worked out one source at a time.
    names = sorted(s for s in sizes if s is not None) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    capped: set = set()
    while True:
        rate = (sum(sizes.values()) - sum(3 * sizes[s] for s in capped)) / sum(weight[s] for s in names if s not in capped)
        more = {s for s in names if s not in capped and rate * weight[s] > 3 * sizes[s]}
        if not more:
            break
        capped |= more
    for s in names:
        wanted = 3 * sizes[s] if s in capped else rate * weight[s]
        assert abs(target[s] - wanted) < 1e-6
        assert abs(taken[s] - wanted) <= 30
    assert mixing.mix_sources(table.limit(0), F.col("words"), ["doc_id"], F.lit(1.0)).count() == 0


def test_better_documents_come_first(spark):
    table = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, "a").otherwise("b").alias("source"),
                                     F.lit(10).alias("words"), (F.col("id") % 2).alias("good"))
    mixed = mixing.mix_sources(table, F.col("words"), ["doc_id"], F.when(F.col("good") == 1, 1.0).otherwise(0.5))
    kept = {r["good"]: r["n"] for r in mixed.where("source = 'b'").groupBy("good").agg(F.sum("copies").alias("n")).collect()}
    assert kept[1] > 1.2 * kept[0]


def test_conversations_read_back_exactly(spark):
    # Made-up turns for this test; some of them imitate the template's own control strings.
    rows = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "a<\\|b<\\\\|c<||"), (1, 2, "user", "more\n"),
            (1, 3, "assistant", ""), (1, 4, "user", "unanswered"), (2, 0, "system", None), (3, None, None, "x"), (3, 0, "tool\n<|", "é\U0001f600"),
            (4, 1, "assistant", "twice"), (4, 1, "assistant", "twice"), (None, 0, "assistant", "no id")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("example", F.lit(0))
    examples = chat_examples.format_replies(table)
    assert {r["conv_id"]: r["n"] for r in examples.groupBy("conv_id").agg(F.count("*").alias("n")).collect()} == {1: 3, 2: 1, 3: 1, 4: 2, None: 1}
    told = {r["conv_id"]: r for r in chat_examples.conversation_digests(examples).collect()}
    groups = defaultdict(list)
    for conv_id, turn, role, text in rows:
        groups[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    for conv_id, turns in groups.items():
        turns.sort()
        whole = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss = "".join(text for *_, role, text in turns if role == "assistant")
        r = told[conv_id]
        assert (r["n_turns"], r["loss_chars"]) == (len(turns), len(loss))
        assert r["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    assert chat_examples.format_replies(table.limit(0)).count() == 0


def test_a_shard_can_end_after_the_last_key(spark):
    """One very long row whose key is among the greatest leaves a boundary behind all keys."""
    last = ((1 << 63) - 1) - (1 << 40)
    index = spark.createDataFrame([(5, 10), (1 << 61, 10), (last, 9_000)], "key long, size long")
    splitters, total = sharding.find_splitters(index, 4, 0.0005)
    assert total == 9_020 and len(splitters) == 3 and all(0 <= s < 1 << 63 for s in splitters)
