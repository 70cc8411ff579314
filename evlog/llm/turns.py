"""Repair of conversations to an optional system turn and then pairs of user and assistant.

A turn matters to the repair by its role's initial and its fault alone, so a conversation is a short
text of such symbols. The cheapest repair is a shortest path through a machine of four states.
Texts of many conversations repeat themselves, so they are compressed first: the pair of symbols
that occurs most often becomes a rule, again and again (Re-Pair). Each rule has one min-plus matrix,
the cheapest way from every state to every other, made of those of its two halves. It is computed
once for all conversations. The edits of each way are a rope that is only spelled out for whole
conversations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evlog.llm.store import stored

#: A pair that occurs less often is not worth a rule.
LEAST = 8
#: Conversations of one batch that are compressed together, in symbols.
BATCH = 1 << 16
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn. Empty and the last are whole.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Turns that must go, and by role: sound, then truncated.
SYMBOLS = "x" + "suao" + "SUAO"

#: Edits as a tree: a text or a pair of ropes.
Rope = str | tuple
#: Per state before and after: cost and edits, or nothing.
Matrix = list[list[tuple[int, Rope] | None]]


def letters(rope: Rope) -> Iterator[str]:
    stack = [rope]
    while stack:
        top = stack.pop()
        if isinstance(top, str):
            yield top
        else:
            stack += (top[1], top[0])


def cheaper(a: tuple[int, Rope] | None, b: tuple[int, Rope] | None) -> tuple[int, Rope] | None:
    """The lower cost; of equal ones the edits that come first in ASCII order."""
    if a is None or b is None:
        return b if a is None else a
    if a[0] != b[0]:
        return min(a, b, key=lambda way: way[0])
    if a[1] is b[1]:
        return a
    # Both end with their last turn's edit, so neither is the beginning of the other.
    for x, y in zip_longest(_characters(a[1]), _characters(b[1]), fillvalue=""):
        if x != y:
            return a if x < y else b
    return a


def _characters(rope: Rope) -> Iterator[str]:
    return (c for text in letters(rope) for c in text)


def _inserts(before: int, after: int) -> str | None:
    """Inserted turns that lead from one state to another."""
    if before == after:
        return ""
    return {(START, USER): "I", (START, ASSISTANT): "II", (SYSTEM, USER): "I", (SYSTEM, ASSISTANT): "II",
            (USER, ASSISTANT): "I", (ASSISTANT, USER): "I"}.get((before, after))


@lru_cache(maxsize=None)
def matrix_of(symbol: str) -> tuple:
    """Ways over one turn: inserts before it, then the turn kept, given another role or deleted."""
    ways: Matrix = [[None] * 4 for _ in range(4)]
    late = 1 if symbol.isupper() else 0
    for before in range(4):
        for at in range(4):
            inserts = _inserts(before, at)
            if inserts is None:
                continue
            cost = 2 * len(inserts)
            edits = [(3, "D", at)]
            if symbol != "x":
                following = ASSISTANT if at == USER else USER
                edits.append((2 + late, "R", following))
                if symbol.lower() == "ua"[following - USER]:
                    edits.append((late, "K", following))
                elif symbol.lower() == "s" and at == START:
                    edits.append((late, "K", SYSTEM))
            for price, edit, after in edits:
                ways[before][after] = cheaper(ways[before][after], (cost + price, inserts + edit))
    return tuple(map(tuple, ways))


def joined(left, right) -> tuple:
    """Min-plus product: the ways over two stretches of turns, one after the other."""
    out = []
    for first in left:
        row = [None] * 4
        for middle, way in enumerate(first):
            if way is not None:
                for after, rest in enumerate(right[middle]):
                    if rest is not None:
                        row[after] = cheaper(row[after], (way[0] + rest[0], (way[1], rest[1])))
        out.append(tuple(row))
    return tuple(out)


class Grammar:
    """Rules over symbols with their matrices; they are kept for later batches."""

    def __init__(self) -> None:
        self.matrices = [matrix_of(s) for s in SYMBOLS]
        self.rules: dict[tuple[int, int], int] = {}

    def rule(self, left: int, right: int) -> int:
        if (left, right) not in self.rules:
            self.rules[left, right] = len(self.matrices)
            self.matrices.append(joined(self.matrices[left], self.matrices[right]))
        return self.rules[left, right]

    def compress(self, texts: list[str]) -> list[np.ndarray]:
        """The texts as short rows of symbols and rules."""
        names = np.full(128, -1)
        names[np.frombuffer(SYMBOLS.encode(), np.uint8)] = np.arange(len(SYMBOLS))
        flat = names[np.frombuffer("\n".join([*texts, ""]).encode(), np.uint8)]  # -1 ends a text
        while len(flat) > 1:
            pairs = np.where((flat[:-1] >= 0) & (flat[1:] >= 0), flat[:-1] << 32 | flat[1:], -1)
            found, count = np.unique(pairs[pairs >= 0], return_counts=True)
            if not len(found) or count.max() < LEAST:
                break
            pair = int(found[count.argmax()])
            left, right = pair >> 32, pair & 0xFFFFFFFF
            at = np.flatnonzero(pairs == pair)
            if left == right:  # within a run of one symbol every other pair
                run = np.r_[0, np.flatnonzero(np.diff(at) > 1) + 1]
                at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0]
            flat[at] = self.rule(left, right)
            flat = np.delete(flat, at + 1)
        return np.split(flat, np.flatnonzero(flat < 0) + 1)[:-1]

    def repair(self, row: np.ndarray) -> tuple[int, str]:
        """Lowest cost of a compressed text, and its edits."""
        ways = [(0, ""), None, None, None]
        for symbol in row[:-1].tolist():
            ways = joined([ways], self.matrices[symbol])[0]
        best = None
        for state, way in enumerate(ways):
            if way is not None:
                tail = {SYSTEM: "II", USER: "I"}.get(state, "")
                best = cheaper(best, (way[0] + 2 * len(tail), (way[1], tail)))
        return best[0], "".join(letters(best[1]))


def turns_left(audit: str, symbols: str) -> list[dict]:
    """The turns of a repaired conversation: which edit made them, which turn they come from, and their role if it is new."""
    out, state, place = [], START, 0
    for at, edit in enumerate(audit):
        place += edit != "I"
        if edit == "D":
            continue
        if edit == "K" and symbols[place - 1].lower() == "s":
            state = SYSTEM
        else:
            state = ASSISTANT if state == USER else USER
        role = None if edit == "K" else "user" if state == USER else "assistant"
        out.append({"at": at, "from": None if edit == "I" else place, "role": role})
    return out


def _holds(text: Column) -> Column:
    return text.rlike(r"[^\x20\x09-\x0D]")


def faulty_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its place in the conversation (from 1), its fault (or none) and whether its role follows the one before.

    Turns are ordered by number (null first), then role, then text. Null roles and texts count as
    empty. A turn is `blank` without anything but white space, a `duplicate` if role and text were seen
    earlier, `truncated` if it doesn't end with a full stop, question or exclamation mark. Rows without conv_id are left out.
    """
    rows = turns.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    initial = F.substring("role", 1, 1)
    rows = rows.withColumn("place", F.row_number().over(order)).withColumn("follows", F.concat(F.lag(initial).over(order), initial).isin("su", "ua", "au"))
    rows = rows.withColumn("new_turn", F.col("turn").isNotNull() & ~F.coalesce(F.lag("turn").over(order) == F.col("turn"), F.lit(False)))
    fault = (F.when(~_holds(F.col("text")), "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return rows.withColumn("fault", fault)


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(conversations, repaired turns) of the cheapest repair.

    A repaired conversation is empty or has an optional system turn and then user and assistant in
    turn, roles told by their first letter. Keeping a turn costs nothing, another role 2, an
    inserted empty turn 2, a deletion 3; blank and duplicate turns must go, and each truncated one that stays costs 1.
    Of equally cheap repairs the one whose edits come first in ASCII order counts.

    Per conversation: gaps in the turn numbers, turns by fault, `illegal` neighbours, cost and audit
    (the edits' initials K, R, I and D). Per turn left: conv_id, place in the repaired conversation, role and text.
    """
    rows = stored(faulty_turns(turns), "faulty-turns")
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    count = lambda condition: F.count(F.when(condition, 1))
    spread = F.max("turn") - F.min("turn") + 1 - count(F.col("new_turn"))
    found = rows.groupBy("conv_id").agg(
        F.coalesce(spread, F.lit(0)).alias("gaps"), *(count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        count(~F.col("follows")).alias("illegal"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", symbol.alias("s")))), lambda t: t["s"]), "").alias("symbols"))

    left = "array<struct<at: int, from: int, role: string>>"
    kinds = (pa.int64(), pa.string(), pa.list_(pa.struct([("at", pa.int32()), ("from", pa.int32()), ("role", pa.string())])))

    def plan(batches):
        grammar = Grammar()
        for batch in batches:
            done = 0
            sizes = np.cumsum([len(s) for s in batch.column("symbols").to_pylist()])
            while done < len(batch):
                end = max(int(np.searchsorted(sizes, (sizes[done - 1] if done else 0) + BATCH)), done + 1)
                part, done = batch.slice(done, end - done), end
                texts = part.column("symbols").dictionary_encode()
                distinct = texts.dictionary.to_pylist()
                repairs = [grammar.repair(row) for row in grammar.compress(distinct)]
                columns = [[r[0] for r in repairs], [r[1] for r in repairs], [turns_left(r[1], s) for r, s in zip(repairs, distinct)]]
                added = [pa.array(c, t).take(texts.indices) for c, t in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *added], names=[*part.schema.names[:-1], "cost", "audit", "left"])

    kept = ", ".join(f"{n} {t}" for n, t in found.dtypes[:-1])
    done = stored(found.mapInArrow(plan, f"{kept}, cost long, audit string, left {left}"), "repair-plans")
    edits = done.select("conv_id", F.inline("left")).withColumnsRenamed({"from": "place", "role": "given"})
    repaired = edits.join(rows.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left").select(
        "conv_id", F.col("at").alias("place"), F.coalesce("given", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return done.drop("left"), repaired
