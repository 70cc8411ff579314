"""Prefix tree and repair of conversations, against plain loops over made-up turns."""

import random
from itertools import product

import pytest

from evlog.llm import prefixes
from evlog.llm.digests import joined_digests
from evlog.llm.turns import SYMBOLS, Grammar, repair, turns_left

SCHEMA = "conv_id long, turn long, role string, text string, path string, place int"


@pytest.fixture(scope="module")
def turns(spark):
    """Invented turns with shared starts, repeats, nulls, one long conversation and columns named like the jobs' own."""
    draw, rows = random.Random(5), []
    for c in range(150):
        length = draw.choice([0, 1, 2, 3, 5, 9, 40])
        for t in range(length):
            text = draw.choice([None, "", " ", "Hi.", "And", "Why?", "  ok! "]) if draw.random() < 0.5 else "ab"[t % 2] * (t + 1)
            rows.append((c, None if draw.random() < 0.05 else t, draw.choice(["user", "assistant", "user", "assistant", "system", None, "tool"]), text))
            rows += rows[-1:] * (draw.random() < 0.1)
    rows += [(200 + c, t, "user", "same") for c in range(40) for t in range(3)] + [(None, 0, "user", "lost")]
    return spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA).repartition(4), rows


def ordered(rows):
    found = {}
    for c, turn, role, text in rows:
        if c is not None:
            found.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [t[2:] for t in sorted(v)] for c, v in found.items()}


@pytest.mark.parametrize("range_turns", [20, 10_000])
def test_nodes_equal_those_of_a_plain_tree(spark, turns, monkeypatch, range_turns):
    monkeypatch.setattr(prefixes, "RANGE_TURNS", range_turns)
    ids = spark.range(160).withColumnRenamed("id", "conv_id")
    paths = prefixes.conversation_paths(turns[0], ids)
    columns = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    rows = prefixes.prefix_nodes(paths).select(*columns, "path").collect()
    got = sorted(tuple(-1 if v is None else v for v in r[:7]) for r in rows)
    conversations = {c: [] for c in range(160)} | ordered(turns[1])
    members = {}
    for c, found in sorted(conversations.items()):
        for d in range(len(found) + 1):
            members.setdefault(tuple(found[:d]), []).append(c)
    want = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in below if n}
        want.append((len(node), convs[0], members[node[:-1]][0] if node else -1, len(convs), sum(len(n) == len(node) + 1 for n in below),
                     sum(n not in parents for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)))
    assert got == sorted(want)
    ends = {r.path for r in rows if r.path is not None}
    assert ends == {r.path for r in paths.select("path").collect()}


def test_no_turns_give_no_nodes_and_no_repairs(spark, turns):
    empty = turns[0].where("false")
    assert prefixes.prefix_nodes(prefixes.conversation_paths(empty)).count() == 0
    assert [df.count() for df in repair(empty)] == [0, 0]


def every_repair(symbols):
    """All edits of a short conversation with their cost, inserts of up to two turns at each place included."""
    edits = [[("D", "", 3)] + ([] if s == "x" else [("K", s.lower(), s.isupper()), ("R", "u", 2 + s.isupper()), ("R", "a", 2 + s.isupper())]) for s in symbols]
    gaps = [("", "", 0), ("I", "u", 2), ("I", "a", 2), ("II", "ua", 4), ("II", "au", 4)]
    for chosen in product(gaps, *(product(e, gaps) for e in edits)):
        parts = [chosen[0], *(p for pair in chosen[1:] for p in pair)]
        roles = "".join(p[1] for p in parts)
        body = roles[1:] if roles[:1] == "s" else roles
        if not roles or (body and body == "ua" * (len(body) // 2)):
            yield sum(p[2] for p in parts), "".join(p[0] for p in parts), roles


def test_repairs_are_the_cheapest_and_first_in_order():
    texts = ["", *SYMBOLS, *("".join(p) for p in product(SYMBOLS, repeat=2)), *random.Random(2).sample(["".join(p) for p in product(SYMBOLS, repeat=3)], 60)] * 3
    grammar = Grammar()
    rows = grammar.compress(texts)
    assert grammar.rules and any(len(r) == 2 for r in rows)
    for text, row in list(zip(texts, rows))[:len(texts) // 3]:
        cost, audit = grammar.repair(row)
        best = min(every_repair(text))
        assert (cost, audit) == best[:2]
        roles = "".join((text[t["from"] - 1].lower() if t["role"] is None else t["role"][0]) for t in turns_left(audit, text))
        assert roles == best[2]


def test_repaired_turns_alternate_and_repair_to_themselves(turns):
    found, repaired = repair(turns[0])
    left = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.place)):
        left.setdefault(r.conv_id, []).append(r.role[0])
    assert all((v[1:] if v[0] == "s" else v) == ["u", "a"] * (len(v) // 2) for v in left.values())
    assert {r.conv_id for r in found.collect()} == set(ordered(turns[1]))
    same = found.where("audit rlike '^K*$'").collect()
    assert same == [] or all(r.cost == r.truncated for r in same)


def test_digest_of_a_long_list_equals_that_of_the_joined_text(spark):
    from hashlib import sha256
    rows = [(k, i, f"é{i}") for k in ("a", "b", None) for i in range(3000)]
    random.Random(1).shuffle(rows)
    got = dict(joined_digests(spark.createDataFrame(rows, "k string, i int, t string"), "k", "i", "t", "\n").collect())
    assert got == dict.fromkeys(("a", "b", None), sha256("\n".join(f"é{i}" for i in range(3000)).encode()).hexdigest())
