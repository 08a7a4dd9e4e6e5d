"""All chat turns here are made up for the tests."""

import heapq
import random
import re
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.llm import conversations as cv

ACCEPTED = re.compile("(s?(ua)+)?")


def plain_edits(turns):
    """Cheapest edits by a search over whole role strings, kept short by what the pattern still allows."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        state = (at, roles[-1:], len(roles) > 1)
        if state in seen:
            continue
        seen.add(state)
        if at == len(turns) and ACCEPTED.fullmatch(roles):
            return cost, audit
        ways = [("I", 2, 0, r) for r in "ua"]
        if at < len(turns):
            turn = turns[at]
            ways.append(("D", 3, 1, ""))
            if turn != "-":
                ways.append(("K", turn.isupper(), 1, turn.lower()))
                ways += [("R", 2 + turn.isupper(), 1, r) for r in "ua"]
        for edit, price, used, role in ways:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + price, audit + edit, at + used, roles + role))


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="suaxSUAX-", max_size=14))
def test_cheapest_edits_match_a_plain_search(turns):
    assert cv.cheapest_edits(turns) == plain_edits(turns)


def test_blocks_give_the_same_edits_as_a_plain_search():
    rng = random.Random(11)
    for _ in range(10):
        turns = "".join(rng.choices("suaUA-x", k=150))
        assert cv.cheapest_edits(turns) == plain_edits(turns)


def test_very_long_conversation():
    turns = "".join(random.Random(2).choices("suaxSUAX-", k=20_000))
    cost, audit = cv.cheapest_edits(turns)
    assert len(audit) - audit.count("I") == len(turns) and cost > 0


ROWS = [
    (1, 0, "system", "Be kind."),
    (1, 1, "user", "Hello?"),
    (1, 1, "user", "Hello?"),
    (1, 2, "assistant", "Hi there"),
    (1, 5, "user", None),
    (2, None, None, "Who speaks?"),
    (2, 7, "assistant", "I do."),
    (3, None, "user", " \n"),
]


def test_report_and_repaired_turns(spark):
    turns = spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id long, turn long, role string, text string, audit string")
    report = {r["conv_id"]: tuple(r)[1:] for r in cv.repair_report(turns).collect()}
    first = "system:Be kind.\nuser:Hello?\nassistant:Hi there"
    assert report[1] == (2, 1, 1, 1, 1, 7, "KKDKD", sha256(first.encode()).hexdigest())
    assert report[2] == (0, 0, 0, 0, 1, 2, "RK", sha256(b"user:Who speaks?\nassistant:I do.").hexdigest())
    assert report[3] == (0, 1, 0, 0, 0, 3, "D", sha256(b"").hexdigest())
    repaired = sorted(tuple(r) for r in cv.repaired_turns(turns).collect())
    assert repaired == [
        (1, 0, "K", "system", "Be kind."),
        (1, 1, "K", "user", "Hello?"),
        (1, 2, "K", "assistant", "Hi there"),
        (2, 0, "R", "user", "Who speaks?"),
        (2, 1, "K", "assistant", "I do."),
    ]
    assert cv.repair_report(turns.limit(0)).collect() == []


def test_long_texts_and_many_turns(spark):
    turns = spark.range(6000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, repeat(' word', 2000), '.') text")
    row = cv.repair_report(turns).first()
    assert (row["cost"], row["audit"], row["gaps"], row["illegal"]) == (0, "K" * 6000, 0, 0)
