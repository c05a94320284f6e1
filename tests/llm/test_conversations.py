"""Conversation repair against all edit sequences.  All turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from holdfast.llm import conversations
from holdfast.llm.conversations import Costs, cheapest_edits


def cheapest_of_all(turns, costs, inserts):
    """Least (cost, letters) over every sequence of edits with so many insertions."""
    results = []

    def go(at, roles, cost, audit, left):
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            results.append((cost, audit))
        if at < len(turns):
            initial, fault = turns[at]
            go(at + 1, roles, cost + costs.delete, audit + "D", left)
            if fault not in ("blank", "duplicate"):
                extra = costs.truncated if fault == "truncated" else 0
                if initial:
                    go(at + 1, roles + initial, cost + extra, audit + "K", left)
                for role in "ua":
                    go(at + 1, roles + role, cost + extra + costs.rerole, audit + "R", left)
        if left:
            for role in "ua":
                go(at, roles + role, cost + costs.insert, audit + "I", left - 1)

    go(0, "", 0, "", inserts)
    return min(results)


@pytest.mark.parametrize("costs,inserts", [(Costs(), 2), (Costs(1, 2, 1, 1), 4), (Costs(2, 3, 1, 5), 4)])
def test_edits_are_the_cheapest_and_first_of_equal_ones(costs, inserts):
    rng = random.Random(1)
    for _ in range(150):
        turns = [(rng.choice(["s", "u", "a", "x", ""]), rng.choice(["", "", "truncated", "blank", "duplicate"])) for _ in range(rng.randint(0, 4))]
        expected = cheapest_of_all(turns, costs, inserts)
        assert [cheapest_edits(turns, costs, block) for block in (1, 2, 256)] == [expected] * 3


def test_long_conversations_do_not_depend_on_the_block():
    rng = random.Random(2)
    turns = [(rng.choice("uasx"), rng.choice([""] * 8 + ["truncated", "blank"])) for _ in range(2000)]
    assert cheapest_edits(turns, block=7) == cheapest_edits(turns, block=4000)


ROWS = [
    # conversation 1 is sound; 2 has a repeated turn and lacks an answer in the middle
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
    (2, 5, "user", "One?"), (2, 5, "user", "One?"), (2, 6, "assistant", "Two."), (2, 9, "user", "cut off"), (2, 10, "assistant", "Yes. "),
    # nulls, blanks and a role that nobody knows
    (3, None, None, None), (3, 4, "tool", "x!"), (3, 5, "user", "\t\n"),
    (None, None, "user", "a."), (None, 7, "assistant", "b" * 1_000_000 + "."),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_reports_of_small_conversations(spark):
    turns = spark.createDataFrame(ROWS, SCHEMA).selectExpr("*", "1 as part", "'x' as digest").repartition(4)
    known = spark.createDataFrame([(1,), (4,), (4,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_reports(turns, known).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hello?\nassistant:Hi!")),
        2: (2, 0, 1, 1, 1, 6, "KDDDK", sha("user:One?\nassistant:Yes. ")),
        3: (0, 2, 0, 0, 2, 6, "DDD", sha("")),
        4: (0, 0, 0, 0, 0, 0, "", sha("")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:a.\nassistant:" + "b" * 1_000_000 + ".")),
    }
    assert conversations.repair_reports(turns.limit(0)).count() == 0


def test_repaired_turns_hold_the_texts(spark):
    made = [(1, 0, "user", "A?"), (1, 1, "user", "B."), (1, 2, "user", "C?"), (1, 3, "assistant", "D.")]
    turns = conversations.repaired_turns(spark.createDataFrame(made, SCHEMA)).orderBy("position").collect()
    assert [(r.edit, r.role, r.text) for r in turns] == [("K", "user", "A?"), ("R", "assistant", "B."), ("K", "user", "C?"), ("K", "assistant", "D.")]
    inserted = conversations.repaired_turns(spark.createDataFrame(made[:1], SCHEMA), Costs(insert=1)).collect()
    assert [(r.edit, r.role, r.text) for r in inserted] == [("K", "user", "A?"), ("I", "assistant", "")]
