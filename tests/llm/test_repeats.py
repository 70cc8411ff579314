"""Removal of repeated words and bytes, against plain loops over all windows."""

import random
from collections import Counter, defaultdict

import pytest

from evlog.llm import repeats
from evlog.llm.repeats import cut_repeated_bytes, maximal_repeats, occurrences, repeat_groups
from evlog.llm.substrings import cut_repeats


def kept_words(texts, window):
    seen, out = set(), {}
    for doc, text in sorted(texts):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if key in seen:
                gone[i:i + window] = [True] * window
            seen.add(key)
        out[doc] = [w for w, g in zip(words, gone) if not g]
    return out


@pytest.mark.parametrize("window", [6, 20])
def test_words_of_repeated_sequences_go(documents, texts, window):
    got = cut_repeats(documents, window).collect()
    want = kept_words(texts, window)
    assert {r.doc_id: r.text.encode().split() for r in got} == want
    assert all(r.n_words - r.n_removed == len(want[r.doc_id]) and r.anchor == "start" for r in got)


@pytest.mark.parametrize("most", [4000, 2])
def test_bytes_of_repeated_strings_go(documents, texts, most, monkeypatch):
    monkeypatch.setattr(repeats, "MOST", most)
    data = {doc: (text or "").encode() for doc, text in texts}
    count = Counter(b[i:i + 200] for b in data.values() for i in range(len(b) - 199))
    want = {}
    for doc, b in data.items():
        gone = bytearray(len(b))
        for i in range(len(b) - 199):
            if count[b[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        want[doc] = bytes(x for x, g in zip(b, gone) if not g)
    assert {r.doc_id: bytes(r.kept) for r in cut_repeated_bytes(documents).collect()} == want


def test_maximal_repeats_come_with_all_occurrences():
    found = {text: sorted(at) for text, at in maximal_repeats([b"xabcdy", b"zabcdw", b"qabce"], 3)}
    assert found == {b"abc": [(0, 1), (1, 1), (2, 1)], b"abcd": [(0, 1), (1, 1)]}


def all_maximal_repeats(data, shortest):
    """Places of every maximal repeat, by its bytes: equal windows, extended byte by byte."""
    windows, found = defaultdict(list), {}
    for doc, b in data.items():
        for i in range(len(b) - shortest + 1):
            windows[b[i:i + shortest]].append((doc, i))
    left = [(places, shortest) for places in windows.values() if len(places) > 1]
    while left:
        places, length = left.pop()
        after = defaultdict(list)
        for doc, i in places:
            after[data[doc][i + length:i + length + 1] or (doc, i)].append((doc, i))
        if len(after) > 1 and len({data[doc][i - 1] if i else (doc, i) for doc, i in places}) > 1:
            doc, i = places[0]
            found[data[doc][i:i + length]] = sorted(places)
        left += [(p, length + 1) for p in after.values() if len(p) > 1]
    return found


@pytest.mark.parametrize("most", [4000, 2])
def test_every_maximal_repeat_has_all_its_places(spark, most, monkeypatch):
    """Copies, near copies, a repeat within a longer one and a run of one letter."""
    monkeypatch.setattr(repeats, "MOST", most)
    draw = random.Random(5)
    text = lambda n: "".join(draw.choices("abcdefgh", k=n))
    base, line = text(400), text(60)
    near = []
    for _ in range(12):
        at = draw.randrange(400)
        near.append(base[:at] + draw.choice(["", "X", "é"]) + base[at + 1:])
    rows = [base, base, *near, near[0], *(text(50) + line + text(50) for _ in range(6)), line + "abc", "x" + line[:50], "z" * 90, text(300), "", None]
    got = defaultdict(list)
    documents = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(4)
    for r in occurrences(repeat_groups(documents, 40)).collect():
        got[r.repeat_id, r.length].append((r.doc_id, r.start))
    data = {i: (t or "").encode() for i, t in enumerate(rows)}
    want = all_maximal_repeats(data, 40)
    assert sorted((len(t), at) for t, at in want.items()) == sorted((length, sorted(at)) for (_, length), at in got.items())


def test_places_that_stay_equal_for_long_are_compared_further(spark, monkeypatch):
    """Texts that share a beginning, an end or all but one letter, with few bytes compared at a time."""
    monkeypatch.setattr(repeats, "COMPARED", 4)
    monkeypatch.setattr(repeats, "WIDER", 3)
    draw = random.Random(8)
    text = lambda n: "".join(draw.choices("abcd", k=n))
    base = text(300)
    rows = [base, base, base[:200], base[:200], "x" + base[:204], *(base[:at] + "X" + base[at + 1:] for at in range(40, 300, 9)),
            *(text(20) + base[100:100 + n] + text(20) for n in (44, 45, 52, 53, 76, 77)), "z" * 120, base[:40] + base[:44]]
    documents = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(4)
    got = defaultdict(list)
    for r in occurrences(repeat_groups(documents, 40)).collect():
        got[r.repeat_id, r.length].append((r.doc_id, r.start))
    want = all_maximal_repeats({i: t.encode() for i, t in enumerate(rows)}, 40)
    assert sorted((len(t), at) for t, at in want.items()) == sorted((length, sorted(at)) for (_, length), at in got.items())


def test_places_are_dealt_by_their_bytes(spark, monkeypatch):
    """Texts of one letter compress to almost nothing, but have to be sorted in full."""
    monkeypatch.setattr(repeats, "SORTED_BYTES", 1000)
    tasks, stored = [], repeats.stored

    def counted(rows, name):
        if name == "sorted-places":
            tasks.append(rows.rdd.getNumPartitions())
        return stored(rows, name)

    monkeypatch.setattr(repeats, "stored", counted)
    documents = spark.createDataFrame([(i, "z" * 500 + "abc"[i]) for i in range(3)], "doc_id long, text string")
    repeat_groups(documents, 40).count()
    assert tasks and tasks[0] >= 10


def test_empty_table_and_rows_without_id(spark, documents):
    assert cut_repeats(documents.limit(0)).count() == cut_repeated_bytes(documents.limit(0)).count() == repeat_groups(documents.limit(0)).count() == 0
    text = " ".join(map(str, range(60)))
    rows = spark.createDataFrame([(None, text), (None, text), (1, text)], "doc_id long, text string")
    assert [r.text for r in cut_repeats(rows).collect()] == [text] * 3
