"""Repair the structure of conversations at the lowest cost.

A sound conversation has at most one system turn first, then turns of user and assistant in
alternation, ending with the assistant. Turns can be kept, given another role, deleted, or inserted.
The cheapest repair is the lightest derivation of a weighted grammar: an item says how many turns
are dealt with and which role came last, and every edit deduces one item from another. An agenda
pops items by cost and then by the letters of their edits. Both only grow with each deduction, so an
item's first pop is final and the search ends when the last goal is popped.

Long conversations are dealt out in runs of turns. Every run is solved from each role it may start
after, and neighbouring runs then join pairwise.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import batched, chain, count, groupby, islice, pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shoplake.llm.common import cut_lineage
from shoplake.llm.lines import SPACE

#: What came last: nothing yet, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: Roles that an edit may give, and what they leave as last.
GIVEN = {NOTHING: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
COMPLETE = (NOTHING, ASSISTANT)
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: Turns of a conversation that one agenda deals with.
RUN_TURNS = 128
Lightest = tuple[int, str] | None


def lightest_repairs(turns: str, last: int) -> tuple[Lightest, ...]:
    """The cheapest edits (cost, letters) of a run of turns that starts after ``last``, by what they leave as last.

    A turn is the initial of its role, in upper case if its text is cut off, or a full stop if it
    must go. Ties go to the letters that sort first. Two repairs of equal cost never begin with one
    another, as the longer one would cost its insertions more, so appending a letter keeps their order.
    """
    agenda: list[tuple[int, str, int, int]] = [(0, "", 0, last)]
    final: dict[tuple[int, int], tuple[int, str]] = {}

    def deduce(cost: int, letters: str, done: int, role: int) -> None:
        if (done, role) not in final:
            heappush(agenda, (cost, letters, done, role))

    while agenda:
        cost, letters, done, role = heappop(agenda)
        if (done, role) in final:
            continue
        final[done, role] = (cost, letters)
        if all((len(turns), goal) in final for goal in range(4)):
            break
        given = FOLLOWS[role, GIVEN[role][0]]
        deduce(cost + INSERT_COST, letters + "I", done, given)
        if done == len(turns):
            continue
        turn = turns[done]
        deduce(cost + DELETE_COST, letters + "D", done + 1, role)
        if turn != ".":
            kept = cost + TRUNCATED_COST * turn.isupper()
            if (role, turn.lower()) in FOLLOWS:
                deduce(kept, letters + "K", done + 1, FOLLOWS[role, turn.lower()])
            deduce(kept + RENAME_COST, letters + "R", done + 1, given)
    return tuple(final.get((len(turns), goal)) for goal in range(4))


def _joined(left: list, right: list) -> list:
    """Repairs of two neighbouring runs as repairs of both, from each role to each."""
    ways = lambda i, j: [(left[i][k][0] + right[k][j][0], left[i][k][1] + right[k][j][1]) for k in range(4) if left[i][k] and right[k][j]]
    return [[min(ways(i, j), default=None) for j in range(4)] for i in range(4)]


#: Columns that order a conversation's turns. Equal numbers are ordered by role and text: by its first characters, then a digest.
ORDER = ["conv_id", "turn", "role", "opening", "digest"]


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with the columns of ``ORDER`` and text, none of them NULL but the numbers."""
    known = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    return known.select("*", F.substring("text", 1, 32).alias("opening"), F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest"))


def _rows(batches) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, 256):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


RUNS = pa.schema(
    [("conv_id", pa.int64()), ("number", pa.int64()), ("first", pa.int64()), ("last", pa.int64()), ("numbers", pa.int64())]
    + [("roles", pa.string()), ("faults", pa.string()), ("costs", pa.list_(pa.int64())), ("edits", pa.list_(pa.string()))]
)
REPORT = pa.schema(
    [(c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string())]
)
REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])


def _solve_runs(batches) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring turns with their repairs from each role to each."""
    repairs = lru_cache(1 << 16)(lightest_repairs)
    number = count(TaskContext.get().partitionId() << 33)

    def runs():
        for conv_id, own in groupby(_rows(batches), key=lambda row: row[0]):
            while run := list(islice(own, RUN_TURNS)):
                numbers = [r[1] for r in run if r[1] is not None]
                roles, faults = "".join(r[2] for r in run), "".join(r[3] for r in run)
                turns = "".join("." if f in "bd" else r.upper() if f == "t" else r for r, f in zip(roles, faults))
                found = [way for last in range(4) for way in repairs(turns, last)]
                yield (
                    *(conv_id, next(number), numbers[0] if numbers else None, numbers[-1] if numbers else None, len(set(numbers)), roles, faults),
                    *([w and w[k] for w in found] for k in range(2)),
                )

    return _batches(runs(), RUNS)


def _report(batches) -> Iterator[pa.RecordBatch]:
    """One row for each conversation from its runs, which come in order."""

    def reports():
        for conv_id, runs in groupby(_rows(batches), key=lambda row: row[0]):
            _, _, first, last, numbers, roles, faults, costs, edits = zip(*runs)
            seen = [(a, b) for a, b in zip(first, last) if a is not None]
            # A turn number may go on from one run to the next.
            different = sum(numbers) - sum(a[1] == b[0] for a, b in pairwise(seen))
            ways = [[[None if c is None else (c, e) for c, e in zip(cost[k : k + 4], edit[k : k + 4])] for k in range(0, 16, 4)] for cost, edit in zip(costs, edits)]
            while len(ways) > 1:
                ways = [_joined(*pair) if len(pair) == 2 else pair[0] for pair in batched(ways, 2)]
            cost, audit = min(ways[0][NOTHING][goal] for goal in COMPLETE if ways[0][NOTHING][goal])
            roles, faults = "".join(roles), "".join(faults)
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(roles))
            yield conv_id, seen[-1][1] - seen[0][0] + 1 - different if seen else 0, *map(faults.count, "bdt"), illegal, cost, audit

    return _batches(reports(), REPORT)


def find_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    ``turns`` has conv_id (long, not NULL), turn (long), role and text. Turns are taken by number,
    NULL first, then by role and text. NULL roles and texts count as one space. Repeated rows are
    turns of their own. Returns one row for each conversation: conv_id, gaps (numbers missing
    between the first and the last), blank, duplicate and truncated (turns by their first fault),
    illegal (neighbours whose roles may not follow each other), cost, and audit: the edits in order,
    as K (keep), R (rename), D (delete) and I (insert). Other columns are ignored.
    """
    bare, initial = F.btrim("text", F.lit(SPACE)), F.substring("role", 1, 1)
    fault = F.when(bare == "", "b").when(F.right(bare, F.lit(1)).isin(*".!?"), "-").otherwise("t")
    coded = _ordered(turns).select(*ORDER, F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"), fault.alias("fault"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    marked = coded.withColumn("fault", F.when((F.col("fault") != "b") & again, "d").otherwise(F.col("fault")))
    # Ranges of turns are dealt out, so that a long conversation is solved in many tasks.
    dealt = marked.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).select("conv_id", "turn", "initial", "fault")
    runs = cut_lineage(dealt.mapInArrow(_solve_runs, from_arrow_schema(RUNS)))
    return runs.repartition("conv_id").sortWithinPartitions("conv_id", "number").mapInArrow(_report, from_arrow_schema(REPORT))


def _apply(batches) -> Iterator[pa.RecordBatch]:
    """Each conversation's edits, which come first, applied to its turns one by one."""

    def repaired():
        for conv_id, own in groupby(_rows(batches), key=lambda row: row[0]):
            _, marker, _, edits = next(own)
            if marker != 0:
                continue
            letters, last, place = iter(edits), NOTHING, count()
            for _, _, role, text in chain(own, [(None, None, None, None)]):
                for edit in letters:
                    if edit == "D":
                        break
                    new, words = (GIVEN[last], "") if edit == "I" else (role if edit == "K" else GIVEN[last], text)
                    last = FOLLOWS[last, new[0]]
                    yield conv_id, next(place), edit, new, words
                    if edit != "I":
                        break

    return _batches(repaired(), REPAIRED)


def repair_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns as ``repairs`` (from ``find_repairs``) leave them: conv_id, place, edit, role, text.

    A conversation's turns come one after another, in order, and are numbered anew from 0. Inserted
    turns have empty text. Deleted turns, and conversations without a row in ``repairs``, are left out.
    """
    known = _ordered(turns).select("*", F.lit(1).alias("marker"))
    blank = [F.lit(None).cast(known.schema[c].dataType).alias(c) for c in ORDER[1:]]
    first = repairs.select("conv_id", *blank, F.col("audit").alias("text"), F.lit(0).alias("marker"))
    streamed = known.unionByName(first).repartition("conv_id").sortWithinPartitions("conv_id", "marker", *ORDER[1:])
    return streamed.select("conv_id", "marker", "role", "text").mapInArrow(_apply, from_arrow_schema(REPAIRED))


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation written as lines of role:text, read turn by turn: conv_id, sha256.

    ``repaired`` comes straight from ``repair_turns``, with every conversation's turns in order.
    """

    def digests(batches):
        def hashed():
            for conv_id, own in groupby(_rows(batches), key=lambda row: row[0]):
                digest = hashlib.sha256()
                for _, place, role, text in own:
                    digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
                yield conv_id, digest.hexdigest()

        return _batches(hashed(), pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())]))

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digests, "conv_id long, sha256 string")
