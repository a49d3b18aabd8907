"""The conversation tree against a plain count of all beginnings.  All turns
are made up for the test."""

import hashlib
import random

from tablewise.llm.prefixes import prefix_tree

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)

    def below(node):
        return [n for n in members if n[:len(node)] == node]

    def children(node):
        return [n for n in members if len(n) == len(node) + 1 and n[:-1] == node]

    out = set()
    for node, convs in members.items():
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children(node)),
                 sum(not children(n) for n in below(node)),
                 sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below(node) if n),
                 hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def rows_of(conversations):
    return [(conv, i, role, text, "x") for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def test_tree_counts_every_beginning(spark):
    draw = random.Random(3)
    conversations = {conv: [("user", "hello there" if draw.random() < 0.7 else f"question {conv}")]
                     + [(draw.choice(["user", "bot"]), "word " * draw.randrange(3)) for _ in range(draw.randrange(5))]
                     for conv in range(300)}
    conversations |= {conv: [("user", "the same one"), ("bot", "again")] for conv in range(9000, 9200)}
    conversations[500] = [("user", "on and on")] * 60
    conversations[501] = []
    rows = rows_of(conversations)
    draw.shuffle(rows)
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id bigint")
    found = prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(5), ids)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(conversations)


def test_odd_turns(spark):
    rows = [(1, 5, "user", "late", None), (1, None, None, None, None), (2, None, "", "", None),
            (2, 7, "user", "late", None), (2, 7, "user", "late", None), (None, 1, "user", "of nobody", None)]
    got = {tuple(r) for r in prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force({1: [("", ""), ("user", "late")], 2: [("", ""), ("user", "late"), ("user", "late")]})
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []
