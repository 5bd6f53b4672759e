"""The trie of conversation beginnings against a plain Python version, on turns made up for the test."""

from __future__ import annotations

import hashlib
import random

from tillroll.llm.conversation_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"  # an extra column whose name the operator uses too


def plain_trie(paths: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """One tuple per node, by comparing every prefix with every conversation."""
    nodes = {tuple(path[:d]) for path in paths.values() for d in range(len(path) + 1)}
    members = {n: sorted(c for c, path in paths.items() if tuple(path[:len(n)]) == n) for n in nodes}
    children = {n: [m for m in nodes if len(m) == len(n) + 1 and m[:-1] == n] for n in nodes}
    rows = []
    for n in nodes:
        below = [m for m in nodes if m[:len(n)] == n]
        ends = ",".join(str(c) for c in members[n] if len(paths[c]) == len(n))
        rows.append((
            members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]),
            sum(not children[m] for m in below), sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m),
            hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def test_nodes_match_a_comparison_of_all_prefixes(spark):
    rng = random.Random(3)
    texts = [("user", "hé"), ("user", ""), ("assistant", "yes, of course"), ("", "no")]
    paths = {c: [rng.choice(texts) for _ in range(rng.randint(0, 5))] for c in range(60)}
    paths |= {c: [("user", "one common beginning")] * 3 for c in range(100, 140)}  # copies
    paths |= {200: [("user", f"turn {i}") for i in range(300)], 4100: texts * 5, -7: texts * 5}
    rows = [(c, i, role or None, text or None, "x") for c, path in paths.items() for i, (role, text) in enumerate(path)]
    rows.append((None, 0, "user", "belongs to no conversation", "x"))
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in paths], "conv_id long")
    turns = spark.createDataFrame(rows, TURNS).repartition(4)
    assert sorted(map(tuple, conversation_trie(turns, ids).collect())) == plain_trie(paths)
    # a sketch that is much too small proves little and changes nothing
    assert sorted(map(tuple, conversation_trie(turns, ids, most_words=1).collect())) == plain_trie(paths)


def test_few_or_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
    one = spark.createDataFrame([(5, None, "user", "late", ""), (5, 1, None, None, "")], TURNS)
    assert sorted(map(tuple, conversation_trie(one).collect())) == plain_trie({5: [("user", "late"), ("", "")]})
