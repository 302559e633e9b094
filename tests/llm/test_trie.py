import hashlib
import random

import numpy as np
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tabprop.llm.trie import extents, prefix_tree

SCHEMA = StructType([StructField("conv_id", LongType()), StructField("turn", LongType()), StructField("role", StringType()),
                     StructField("text", StringType()), StructField("node", StringType())])


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, ids in members.items():
        below = [m for m in members if m[:len(node)] == node]
        parents = {m[:-1] for m in members if m}
        ends = sorted(c for c in ids if len(conversations[c]) == len(node))
        out.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                 sum(m[:-1] == node for m in members if m), sum(m not in parents for m in below),
                 sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m),
                 hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def test_extents_by_binary_search():
    lcp = np.array([-1, 2, 2, 0, 1, 3, 1])
    left, right = extents(lcp, np.array([1, 1, 4, 5, 6, 3]), np.array([2, 0, 2, 1, 2, 0]))
    assert left.tolist() == [0, 0, 4, 3, 6, 0] and right.tolist() == [2, 6, 5, 6, 6, 6]


def test_tree_matches_brute_force_over_many_blocks(spark):
    rng = random.Random(4)
    texts = ["", "a", "é", "a:b", None]  # made up, short so that openings repeat
    conversations = {c: [(rng.choice(["user", "", None]), rng.choice(texts)) for _ in range(rng.randrange(5))] for c in range(-20, 200)}
    for c in range(300, 420):  # one conversation holds a third of the ids, some copies go on
        conversations[c] = [("user", "same"), ("assistant", "answer")] + [("user", "more")] * (c % 7 == 0)
    rows = [(c, t if t else None, role, text, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", "x"))
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    got = [tuple(r) for r in prefix_tree(spark.createDataFrame(rows, SCHEMA), ids).collect()]
    plain = {c: [(role or "", text or "") for role, text in turns] for c, turns in conversations.items()}
    assert len(got) == len(set(got)) and set(got) == brute_force(plain)


def test_odd_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
    long = [(1, t, "user", str(t % 2), "") for t in range(3000)]
    tree = prefix_tree(spark.createDataFrame(long + [(2, 5, "user", "0" * 100_000, "")] + [(3, 1, "user", "0", "")] * 2, SCHEMA))
    assert tree.count() == 3000 + 1 + 1 + 1 and tree.where("n_convs = 2").count() == 1
