"""Repairing conversations so that user and assistant take turns.

A repaired conversation may begin with a system turn; then user and
assistant alternate, and the assistant has the last word. Turns are kept,
given another role, deleted or inserted, at the least total cost. The
edits are found by depth-first search under a rising limit on their cost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.storage import bound_batches

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
WHITE_SPACE = " \t\n\x0b\x0c\r"
# A search covers so many turns. It needs only the cost of all that follows, for each way it can end.
BLOCK = 16

# What came last in the repaired conversation, and what it costs to end there.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ENDINGS = ((0, ""), (2 * INSERT_COST, 2 * INSERT), (INSERT_COST, INSERT), (0, ""))
AFTER = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# Turns as the search sees them: the role's initial (capital if the text is truncated), another role, or no choice.
OTHER, UNUSABLE = "x", "-"


def _edits(turn: str, last: int) -> Iterator[tuple[str, int, int, int]]:
    """``edit, cost, turns used, what comes last then`` for all edits, in ASCII order."""
    spoken = ASSISTANT if last == USER else USER
    yield DELETE, DELETE_COST, 1, last
    yield INSERT, INSERT_COST, 0, spoken
    if turn != UNUSABLE:
        extra = TRUNCATED_COST * turn.isupper()
        if last in AFTER.get(turn.lower(), {}):
            yield KEEP, extra, 1, AFTER[turn.lower()][last]
        yield REROLE, REROLE_COST + extra, 1, spoken


EDITS = {(turn, last): tuple(_edits(turn, last)) for turn in "suaxSUAX-" for last in range(4)}
LEAST = {turn: min(cost for last in range(4) for _, cost, used, _ in EDITS[turn, last] if used) for turn in "suaxSUAX-"}


@lru_cache(maxsize=100_000)
def _search(turns: str, last: int, endings: tuple[int, ...]) -> tuple[int, str, int]:
    """Cost, edits and final state of the cheapest edits of a block; of several, the first in ASCII order.

    ``endings`` holds the cost of all that follows the block, by final
    state. No edits of a block are the beginning of others, so the first
    accepted ones are the first in order for the whole conversation too.
    A state that failed with some budget left is never tried with less.
    """
    ahead = [min(endings)]
    for turn in reversed(turns):
        ahead.append(ahead[-1] + LEAST[turn])
    ahead.reverse()
    failed: dict[tuple[int, int], int] = {}

    def reach(at: int, last: int, budget: int) -> tuple[str, int] | None:
        if at == len(turns):
            return ("", last) if endings[last] <= budget else None
        if budget < ahead[at] or budget <= failed.get((at, last), -1):
            return None
        for edit, cost, used, after in EDITS[turns[at], last]:
            if rest := reach(at + used, after, budget - cost):
                return edit + rest[0], rest[1]
        failed[at, last] = budget
        return None

    bound = ahead[0]
    while not (found := reach(0, last, bound)):
        bound += 1
    return bound, *found


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Total cost and initials of the edits that repair a conversation, from its last block to its first."""
    costs = tuple(cost for cost, _ in ENDINGS)
    blocks = []
    for start in reversed(range(0, len(turns), BLOCK)):
        blocks.append([_search(turns[start : start + BLOCK], last, costs) for last in range(4 if start else 1)])
        costs = tuple(way[0] for way in blocks[-1])
    last, edits = NOTHING, []
    for ways in reversed(blocks):
        _, own, last = ways[last]
        edits.append(own)
    return costs[NOTHING], "".join(edits) + ENDINGS[last][1]


def marked_turns(turns: DataFrame) -> DataFrame:
    """``turns`` twice: ``again`` is 0 without texts and then 1 with them, in order within each conversation.

    Each row has its first ``fault``: blank, duplicate (role and text came
    before) or truncated (no full stop, exclamation or question mark at the
    end); and whether its role may not follow the one before it.
    """
    by_turn = F.col("turn").asc_nulls_first()
    conversation = Window.partitionBy("conv_id").orderBy(by_turn, "role", "text")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(by_turn))
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    initial = F.coalesce(F.left("role", F.lit(1)), F.lit(""))
    pair = F.concat(F.lag(initial).over(conversation), initial)
    return (
        turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
        .repartition("conv_id")
        .withColumn("copy", copy)
        .withColumn("place", F.row_number().over(conversation))
        .withColumn("illegal", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)))
        .withColumn(
            "fault",
            F.when(F.coalesce(end, F.lit("")) == "", "blank")
            .when(F.col("copy") > 1, "duplicate")
            .when(~end.isin(".", "!", "?"), "truncated"),
        )
        .withColumn("again", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("text", F.when(F.col("again") == 1, F.col("text")))
        .sortWithinPartitions("conv_id", "again", "place")
        .select("conv_id", "again", "turn", "role", "fault", "illegal", "text")
    )


def _seen(role: str | None, fault: str | None) -> str:
    if fault in ("blank", "duplicate"):
        return UNUSABLE
    initial = (role or OTHER)[0]
    initial = initial if initial in AFTER else OTHER
    return initial.upper() if fault else initial


def _repaired(turns: Iterator[tuple], audit: str) -> Iterator[tuple[str, str, str]]:
    """``edit, role, text`` of each turn that the repaired conversation has."""
    last = ""
    for edit in audit:
        role, text = (None, "") if edit == INSERT else itemgetter(3, 6)(next(turns))
        if edit != DELETE:
            role = role if edit == KEEP else "assistant" if last == "u" else "user"
            last = role[0]
            yield edit, role, text


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[tuple[str, str, str]]]]:
    """The report on each conversation and its repaired turns, which are read one by one."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    report: dict = {}
    for (conv_id, again), own in groupby(rows, key=itemgetter(0, 1)):
        if again:
            yield report, _repaired(own, report["audit"])
            continue
        faults, seen, first, last, distinct, illegal = Counter(), [], None, None, 0, 0
        for _, _, turn, role, fault, breaks, _ in own:
            faults[fault] += 1
            illegal += breaks
            seen.append(_seen(role, fault))
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
        cost, audit = cheapest_edits("".join(seen))
        report = {
            "conv_id": conv_id,
            "gaps": 0 if first is None else last - first + 1 - distinct,
            **{fault: faults[fault] for fault in ("blank", "duplicate", "truncated")},
            "illegal": illegal,
            "cost": cost,
            "audit": audit,
        }


def _batched(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, place, edit, role, text``: the turns of all repaired conversations, from place 0.

    ``turns`` has ``conv_id, turn, role, text``; see ``repair_report``.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]
        found = ((r["conv_id"], i, *t) for r, own in _conversations(batches) for i, t in enumerate(own))
        yield from _batched(found, pa.schema(names))

    bound_batches(turns.sparkSession)
    return marked_turns(turns).mapInArrow(rows, "conv_id long, place long, edit string, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (``conv_id, turn, role, text``, the first two numbers) and how it is repaired.

    A row for each ``conv_id``: missing turn numbers (``gaps``), turns by
    first fault (``blank, duplicate, truncated``), neighbours whose roles may
    not follow each other (``illegal``), the ``cost`` and initials of the
    edits (``audit``), and a checksum of the lines ``role:text`` that result.

    Turns are read by number, nulls first; of one number, by role and text.
    A null text is blank. Any role but system, user and assistant, or none,
    cannot be kept. Repeated rows are duplicates. An empty table gives no
    rows. Other columns are ignored. Texts are read one by one, so a very
    long conversation needs a few bytes a turn.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for report, own in _conversations(batches):
                digest = sha256()
                for i, (_, role, text) in enumerate(own):
                    digest.update(f"{chr(10) * (i > 0)}{role}:{text}".encode())
                yield *report.values(), digest.hexdigest()

        names = [("conv_id", pa.int64()), *((c, pa.int64()) for c in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())]
        yield from _batched(found(), pa.schema(names))

    bound_batches(turns.sparkSession)
    numbers = ", ".join(f"{c} long" for c in counts)
    return marked_turns(turns).mapInArrow(rows, f"conv_id long, {numbers}, audit string, repaired_sha256 string")
