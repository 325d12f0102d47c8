"""Conversation repair against all possible edits.  All turns are made up for the tests."""

import random
import re
from functools import lru_cache

from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import turn_repair

GOOD = re.compile(r"(s?(ua)+)?")
BEGUN = re.compile(r"s?(ua)*u?")
SCHEMA = "conv_id long, turn long, role string, text string, Text_ string"


def every_repair(turns):
    """Best (cost, audit) over every sequence of edits with few insertions, built turn by turn."""
    @lru_cache(None)
    def rest(at, roles, inserted):
        found = []
        if not BEGUN.fullmatch(roles):
            return found
        if 2 * at == len(turns) and GOOD.fullmatch(roles):
            found.append((0, ""))
        if inserted < 2:
            found += [(3 + c, "I" + a) for r in "ua" for c, a in rest(at, roles + r, inserted + 1)]
        if 2 * at < len(turns):
            initial, fault = turns[2 * at:2 * at + 2]
            found += [(4 + c, "D" + a) for c, a in rest(at + 1, roles, 0)]
            if fault not in "bd":
                extra = 3 * (fault == "t")
                found += [(extra + c, "K" + a) for c, a in rest(at + 1, roles + initial, 0)]
                found += [(3 + extra + c, "R" + a) for r in "ua" for c, a in rest(at + 1, roles + r, 0)]
        return [min(found)] if found else []

    return rest(0, "", 0)[0]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("suax"), st.sampled_from("---tbd")), max_size=6))
def test_edits_equal_all_ways(turns):
    text = "".join(a + b for a, b in turns)
    assert turn_repair.cheapest_edits(text) == every_repair(text)


def test_repairs_in_spark(spark):
    rows = [(1, 0, "user", "Hi.", ""), (1, 1, "assistant", "Hello!", ""),
            (2, 3, "assistant", "Yes.", ""), (2, 5, "user", "no end", ""), (2, 5, "user", "no end", ""), (2, None, "system", "Be kind.", ""),
            (3, 0, None, None, ""), (None, 0, "user", "Alone?", ""), (4, 0, "user", "x" * 3_000_000 + ".", "")]
    random.Random(1).shuffle(rows)
    found = {row["conv_id"]: row.asDict(True) for row in turn_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 5
    assert (found[1]["cost"], found[1]["audit"], found[1]["illegal"]) == (0, "KK", 0)
    two = found[2]
    assert (two["gaps"], two["duplicate"], two["truncated"], two["illegal"]) == (1, 1, 1, 2)
    assert (two["cost"], two["audit"]) == (11, "KIKDD")
    assert GOOD.fullmatch("".join(m["role"][0] for m in two["messages"]))
    assert (found[3]["blank"], found[3]["audit"], found[3]["messages"]) == (1, "D", [])
    assert [m["role"] for m in found[None]["messages"]] == ["user", "assistant"]
    assert len(found[4]["messages"][0]["text"]) == 3_000_001


def test_long_conversations_and_empty_tables(spark):
    rows = spark.range(30_000).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    found = turn_repair.repair_conversations(rows.where("turn != 15001")).collect()
    assert len(found) == 1 and found[0]["cost"] == 3 and len(found[0]["messages"]) == 30_000
    assert turn_repair.repair_conversations(rows.limit(0)).count() == 0
