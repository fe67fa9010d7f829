"""Similar documents, shared beginnings of conversations and runs of words, each against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from partledger.llm import prefix_tree, shingle_join, word_runs


def _runs(words):
    """Start, length and period of all runs, by trying every period at every place."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(12, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    draw = random.Random(1)
    for _ in range(300):
        texts = []
        for _ in range(draw.randint(0, 5)):
            n, kinds = draw.choice([0, 1, 11, 12, 40, 150]), draw.choice([1, 2, 3, 40])
            words = [b"%d" % draw.randrange(kinds) for _ in range(n)]
            if n > 20 and draw.random() < 0.6:
                a, p = draw.randrange(n), draw.randint(1, 30)
                words[a:] = [words[a + i % min(p, n - a)] for i in range(n - a)]
            texts.append(words)
        assert word_runs.runs_of_texts(texts) == [_runs(t) for t in texts]


def test_runs_of_sequences_that_fool_simple_hashes():
    words = [b"a" if i.bit_count() % 2 else b"b" for i in range(2500)]
    assert word_runs.runs_of_texts([words]) == [_runs(words)]


def test_documents_collapse_to_what_no_run_repeats(documents):
    again = "one Two x  three\n" * 5 + "end"
    rows = [(1, again), (2, None), (2, ""), (3, "a b c"), (4, "go " * 50_000), (None, "x y " * 6), (3, "a b c")]
    found = word_runs.find_runs(documents(rows))
    told = {(r["doc_id"], r["collapsed"]): [tuple(x) for x in r["runs"]] for r in found.collect()}
    assert told == {(1, "one Two x three end"): [(0, 15, 3)], (2, ""): [], (3, "a b c"): [], (4, "go"): [(0, 50_000, 1)],
                    (None, "x y"): [(0, 12, 2)]}
    digests = {r["doc_id"]: r for r in word_runs.run_digests(found).where("doc_id in (1, 2)").collect()}
    assert digests[1]["runs_sha256"] == hashlib.sha256(b"0,15,3\n").hexdigest()
    assert tuple(digests[1])[1:6] == (1, 0, 15, 3, 5000)
    assert tuple(digests[2])[1:6] == (0, None, None, None, None)
    assert word_runs.find_runs(documents([])).count() == 0


def _similar(rows):
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(rows)))
    for _ in rows:
        group = [min([group[i]] + [group[j] for j, b in enumerate(sets) if a and 100 * len(a & b) >= 85 * len(a | b)])
                 for i, a in enumerate(sets)]
    first = {g: min(rows[j][0] for j in range(len(rows)) if group[j] == g) for g in group}
    return sorted((i, len(s), first[g]) for (i, _), s, g in zip(rows, sets, group, strict=True))


def test_similar_groups_match_brute_force(documents, monkeypatch):
    monkeypatch.setattr(shingle_join, "PART_SHINGLES", 1500)  # crowds are dealt into parts
    draw = random.Random(4)
    base = ["w%d" % draw.randrange(500) for _ in range(120)]
    rows = []
    for i in range(60):
        changed = list(base)
        for _ in range(draw.randint(0, 5)):
            changed[draw.randrange(120)] = "new%d" % i
        rows.append((i, " ".join(changed)))
    rows += [(100 + i, " ".join("v%d" % draw.randrange(90) for _ in range(draw.randint(1, 30)))) for i in range(40)]
    rows += [(200, "one  TWO"), (201, "One two"), (202, "two one"), (203, None), (204, " \n"), (205, rows[3][1]), (205, "one two"),
             (206, "long " * 30_000)]
    found = shingle_join.similar_groups(documents(rows))
    assert sorted(map(tuple, found.collect())) == _similar(rows)
    assert shingle_join.similar_groups(documents([])).count() == 0


def test_texts_with_a_common_phrase_are_not_moved(documents):
    draw = random.Random(5)
    rows = [(i, "all rights are reserved " + " ".join("w%d" % draw.randrange(10**6) for _ in range(36))) for i in range(200)]
    sets = shingle_join.shingle_sets(documents(rows)).withColumn("component", F.col("set_id"))
    assert shingle_join._parts(sets, shingle_join.TURNS[-1], True).count() < 20

    wanted = sets.where(F.col("document.doc_id") < 10)
    texts = shingle_join._likely(sets.select("document"), wanted.select("document"))
    assert set(range(10)) <= {r[0] for r in texts.select("document.doc_id").collect()} <= set(range(200))
    assert texts.count() < 20


def _tree(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children = Counter(s[:-1] for s in members if s)
    leaves, saved = Counter(), Counter()
    for s, m in members.items():
        for depth in range(len(s) + 1):
            leaves[s[:depth]] += not children[s]
            saved[s[:depth]] += (len(m) - 1) * len(s[-1][1].encode()) if s else 0
    ends = {s: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(s)) for s, m in members.items()}
    return sorted((min(m), len(s), min(members[s[:-1]]) if s else -1, len(m), children[s], leaves[s], saved[s],
                   hashlib.sha256(ends[s].encode()).hexdigest()) for s, m in members.items())


def test_prefix_tree_matches_brute_force(spark):
    draw = random.Random(6)
    # Made-up chats of a few sayings, so that many begin alike.
    chats = {c: [(draw.choice(["user", ""]), draw.choice(["hé", "no"])) for _ in range(draw.choice([0, 1, 2, 3, 9, 14]))] for c in range(80)}
    chats |= {c: chats[5] for c in range(80, 95)}
    chats[200] = [("user", "again")] * 300
    rows = [(c, t or None, role or None, text, "x") for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "of no conversation", "x"))
    schema = "conv_id long, turn long, role string, text string, node string"
    turns = spark.createDataFrame(rows, schema)
    everyone = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    found = prefix_tree.prefix_tree(turns, everyone).fillna(-1, ["parent_conv_id"])
    assert sorted(map(tuple, found.collect())) == _tree(chats)
    assert prefix_tree.prefix_tree(turns.limit(0)).count() == 0
    assert prefix_tree.prefix_tree(turns.limit(0), everyone.where(F.col("conv_id") < 2)).first()["n_leaves"] == 1
