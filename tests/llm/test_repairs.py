"""Conversation repair on made-up turns."""

import itertools

from shoplake.llm import repairs

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def turns_of(spark, conversations):
    rows = [(k, n, role, text, "x") for k, own in enumerate(conversations) for n, role, text in own]
    return spark.createDataFrame(rows, SCHEMA)


def all_repairs(turns, most):
    """Every way to repair a few turns with at most ``most`` insertions: cost and letters."""
    for inserts in range(most + 1):
        for letters in itertools.product("DIKR", repeat=len(turns) + inserts):
            if letters.count("I") != inserts:
                continue
            left, last, cost = iter(turns), 0, 0
            for letter in letters:
                turn = next(left) if letter != "I" else None
                if letter == "D":
                    cost += 3
                    continue
                if turn == ".":
                    break
                role = turn.lower() if letter == "K" else repairs.GIVEN[last][0]
                if (last, role) not in repairs.FOLLOWS:
                    break
                last, cost = repairs.FOLLOWS[last, role], cost + 2 * (letter != "K") + (turn is not None and turn.isupper())
            else:
                if last in repairs.COMPLETE:
                    yield cost, "".join(letters)


def test_lightest_repair_is_the_best_of_all():
    for turns in itertools.chain.from_iterable(itertools.product("suaxU.", repeat=n) for n in range(4)):
        found = repairs.lightest_repairs("".join(turns), repairs.NOTHING)
        assert min(found[k] for k in repairs.COMPLETE if found[k]) == min(all_repairs(turns, 2))


def test_conversation_faults_and_repair(spark):
    conversations = [
        [(0, "system", "Be kind."), (1, "user", "Hi!"), (3, "user", "cut of"), (4, "assistant", "  "), (5, "assistant", "Yes.")],
        [(None, None, None), (None, "user", "Same."), (2, "user", "Same.")],
        [],
        [(0, "user", "Q?"), (1, "assistant", "A.")],
    ]
    turns = turns_of(spark, conversations)
    found = repairs.find_repairs(turns)
    assert {tuple(r) for r in found.collect()} == {(0, 1, 1, 0, 1, 2, 6, "KKDDK"), (1, 0, 1, 1, 0, 2, 8, "DKDI"), (3, 0, 0, 0, 0, 0, 0, "KK")}
    repaired = repairs.repair_turns(turns, found)
    assert [(r["role"], r["text"]) for r in repaired.orderBy("conv_id", "place").collect()] == [
        ("system", "Be kind."), ("user", "Hi!"), ("assistant", "Yes."), ("user", "Same."), ("assistant", ""), ("user", "Q?"), ("assistant", "A.")
    ]
    assert repairs.transcript_digests(repaired).count() == 3
    assert repairs.find_repairs(turns.limit(0)).count() == 0
    assert repairs.repair_turns(turns.limit(0), found.limit(0)).count() == 0


def test_long_conversations_are_solved_in_runs(spark):
    # Every seventh turn of a long conversation is missing, every eleventh is blank.
    own = [(k, ("user", "assistant")[k % 2], f"Turn {k}." if k % 11 else "") for k in range(2000) if k % 7]
    found = repairs.find_repairs(turns_of(spark, [own])).first()
    codes = "".join("." if not text else role[0] for _, role, text in own)
    whole = repairs.lightest_repairs(codes, repairs.NOTHING)
    assert (found["cost"], found["audit"]) == min(whole[k] for k in repairs.COMPLETE if whole[k])
    assert found["gaps"] == 285 and found["blank"] == codes.count(".")
