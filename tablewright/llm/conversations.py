"""Repairs conversations: the cheapest edits after which user and assistant take turns.

A conversation's turns form a lattice: a node is a number of turns read and whose turn was written
last; an arc keeps, re-roles, deletes or inserts a turn at an integer cost. An auction finds the
shortest path. Every node has a price, at most the cost from there to the end. The path grows from
its last node along an arc whose cost explains that node's price; if there is none, the price
rises to the least that an arc offers, and the path gives its last node back. The prices of a long
conversation are settled block by block from its end, since a border whose prices have converged
stands for all behind it. Arcs that equal the difference of their prices are tight, and exactly the
cheapest repairs consist of them; following the first letter at every node gives the least one.

Turns are read as a stream, sorted by Spark on disk if need be. What is held for a conversation is
a few bytes per turn, as its repair is, never its text.

Defined cases: a NULL role or text is one space; turns are ordered by turn (NULL first), role and
text; rows of NULL id form a conversation; turns without any allowed repair but deletion leave an
empty conversation, which has no repaired turns; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.llm.storage import stored

#: Costs of the edits; an undeleted truncated turn adds TRUNCATED.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: Who wrote last: nobody, the system, the user, the assistant. A conversation may end after the first and the last.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (NOBODY, ASSISTANT)
#: Whose turn is next, and which roles a kept turn may have.
NEXT = (USER, USER, ASSISTANT, USER)
MAY_KEEP = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
#: Turns whose prices are settled together.
BLOCK = 16
#: Characters and rows sent from a task at a time.
CHARS, ROWS = 1 << 20, 4096
#: Faults of a turn; one with the first two must go.
BLANK, DUPLICATE, CUT, SOUND = "b", "d", "t", "-"
#: Characters that separate words.
GAPS = " \t\n\x0b\f\r"


def arcs(initials: str, faults: str, node: int) -> Iterator[tuple[str, int, int]]:
    """(letter, cost, next node) of a node's edits, in the order of their letters."""
    at, last = divmod(node, 4)
    if at == len(initials):
        if last in ENDS:
            yield "", 0, node - last + 4
        yield "I", INSERT, node - last + NEXT[last]
        return
    yield "D", DELETE, node + 4
    yield "I", INSERT, node - last + NEXT[last]
    if faults[at] in (BLANK, DUPLICATE):
        return
    cut = TRUNCATED if faults[at] == CUT else 0
    kept = MAY_KEEP[last].get(initials[at])
    if kept is not None:
        yield "K", cut, node - last + 4 + kept
    yield "R", REROLE + cut, node - last + 4 + NEXT[last]


def settle_prices(initials: str, faults: str) -> list[int]:
    """The cost to the end from every node that a cheapest repair visits; a lower bound elsewhere."""
    unavoidable = {BLANK: DELETE, DUPLICATE: DELETE, CUT: min(TRUNCATED, DELETE), SOUND: 0}
    n = len(initials)
    prices = [0] * (4 * n + 8)
    border = n + 1
    while border:
        first, low = max(0, border - BLOCK), min(prices[4 * border: 4 * border + 4])
        for at in range(border - 1, first - 1, -1):
            low += unavoidable[faults[at]] if at < n else 0
            prices[4 * at: 4 * at + 4] = [low] * 4
        for origin in range(4 * first, 4 * first + 4):
            path = [origin]
            while path[-1] < 4 * border:
                offer, _, _, node = min((cost + prices[to], i, letter, to) for i, (letter, cost, to) in enumerate(arcs(initials, faults, path[-1])))
                if prices[path[-1]] == offer:
                    path.append(node)
                    continue
                prices[path[-1]] = offer
                if len(path) > 1:
                    path.pop()
        border = first
    return prices


def cheapest_repair(initials: str, faults: str) -> tuple[int, str]:
    """Cost and edits (D, I, K, R in order) for turns given by the first letters of their roles and
    their faults; of equally cheap repairs the one that sorts first."""
    prices, node, letters = settle_prices(initials, faults), 0, []
    while node < 4 * len(initials) + 4:
        letter, node = next((letter, to) for letter, cost, to in arcs(initials, faults, node) if prices[node] == cost + prices[to])
        letters.append(letter)
    return prices[0], "".join(letters)


def _turns(turns: DataFrame) -> DataFrame:
    return turns.select(F.col("conv_id").alias("id"), "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])


def _streamed(rows: DataFrame, schema: str, make: Callable[[Iterator[tuple]], Iterator[tuple]]) -> DataFrame:
    """What ``make`` gives for the rows of each id, which must be neighbours and arrive one by one."""
    fields = T.StructType([rows.schema["id"], *T.StructType.fromDDL(schema).fields])
    target = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = (row for batch in batches for lo in range(0, len(batch), ROWS)
                for row in zip(*(c.to_pylist() for c in batch.slice(lo, ROWS).columns), strict=True))
        held, size = [], 0
        for id_, group in groupby(read, key=lambda row: row[0]):
            for out in make(group):
                held.append((id_, *out))
                size += sum(len(x) for x in out if isinstance(x, str))
                if size >= CHARS or len(held) >= ROWS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), target.types, strict=True)], schema=target)
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), target.types, strict=True)], schema=target)

    return rows.mapInArrow(run, fields)


def _examine(group: Iterator[tuple]) -> Iterator[tuple]:
    """Faults and cheapest repair of one conversation."""
    initials, faults, seen, turns, lowest, illegal = [], [], set(), 0, None, 0
    highest = None
    for _, turn, role, text in group:
        said = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        words = text.rstrip(GAPS)
        faults.append(BLANK if not words else DUPLICATE if said in seen else SOUND if words[-1] in ".!?" else CUT)
        seen.add(said)
        illegal += bool(initials) and initials[-1] + role[:1] not in LEGAL_NEIGHBOURS
        initials.append(role[:1] or " ")
        if turn is not None:
            turns += turn != highest
            lowest, highest = turn if lowest is None else lowest, turn
    cost, audit = cheapest_repair("".join(initials), "".join(faults))
    gaps = highest - lowest + 1 - turns if turns else 0
    yield gaps, faults.count(BLANK), faults.count(DUPLICATE), faults.count(CUT), illegal, cost, audit


def repair_plans(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns`` (conv_id, turn, role, text): missing turn numbers (gaps), turns
    whose first fault is blank, duplicate or truncated, illegal neighbours, and the cheapest
    repair's cost and edits (audit: D deletes, I inserts, K keeps, R re-roles)."""
    ordered = _turns(turns).repartition("id").sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "text")
    return _streamed(ordered, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string",
                     _examine).withColumnRenamed("id", "conv_id")


def _apply(group: Iterator[tuple]) -> Iterator[tuple]:
    """The turns of one conversation after its edits, which come in the first row."""
    last = NOBODY
    for place, edit in enumerate(next(group)[1]):
        role, text = (None, "") if edit == "I" else next(group)[3:]
        if edit == "D":
            continue
        last = MAY_KEEP[last][role[:1]] if edit == "K" else NEXT[last]
        yield place, edit, role if edit == "K" else ROLES[last], text


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, place, edit, role, text) of every turn that stands after the repairs in ``plans``;
    a conversation's turns are neighbours, ordered by place."""
    edits = plans.select(F.col("conv_id").alias("id"), "audit")
    rows = edits.unionByName(_turns(turns), allowMissingColumns=True)
    ordered = rows.repartition("id").sortWithinPartitions("id", F.desc_nulls_last("audit"), F.asc_nulls_first("turn"), "role", "text")
    return _streamed(ordered, "place int, edit string, role string, text string", _apply).withColumnRenamed("id", "conv_id")


def _digest(group: Iterator[tuple]) -> Iterator[tuple]:
    digest = hashlib.sha256()
    for i, (_, role, text) in enumerate(group):
        digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
    yield (digest.hexdigest(),)


def repair_report(turns: DataFrame) -> DataFrame:
    """The repair plan of every conversation with repaired_sha256, a digest of its repaired
    ``role:text`` lines."""
    plans = stored(repair_plans(turns))
    lines = repaired_turns(turns, plans).select(F.col("conv_id").alias("id"), "role", "text")
    digests = _streamed(lines, "repaired_sha256 string", _digest)
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())))
