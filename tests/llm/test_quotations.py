"""Conversations rebuilt from quotations; all messages are made up for the tests."""

from __future__ import annotations

import random

from ledgerloom.llm import quotations
from ledgerloom.llm.quotations import passage_hash, quote_levels, quoted_messages, read_message, reply_threads

MESSAGES = "conv_id long, turn int, role string, text string, depth int"


def _threads(spark, rows):
    got = reply_threads(spark, spark.createDataFrame([(*r, 9) for r in rows], MESSAGES)).collect()
    return got, {(r["conv_id"], r["turn"]): r for r in got}


def test_nested_levels():
    text = "> > oldest\n>> still oldest\n> older\n\nmine\nmore\n\n  > late"
    assert quote_levels(text) == [(2, "oldest\nstill oldest"), (1, "older"), (0, "mine\nmore"), (1, "late")]
    own, mine, quoted = read_message(text)
    assert own == "mine\nmore"
    assert mine == [passage_hash("MINE  more")] and quoted == [passage_hash("Older."), passage_hash("late")]
    assert read_message("a\n\n\nb")[0] == "a\n\n\nb" and read_message(None) == (None, [], [])
    assert passage_hash(" .,") is None


def test_replies_follow_their_quotations(spark):
    rows = [
        (1, 0, "user", "How do I boil an egg?"),
        (1, 1, "assistant", "Seven minutes."),
        (1, 2, "user", "> how do I boil an egg\n\nAnd a soft one?"),
        (1, 3, "assistant", "> > How do I boil an egg?\n> And a soft one?\n\nFive."),
        (2, 0, "user", "> Seven minutes.\n\nIs that from cold water?"),
        (2, 1, "assistant", "No."),
        (3, 0, "user", "> nobody wrote this\n\nHello"),
    ]
    got, at = _threads(spark, rows)
    assert len(got) == len(rows)
    key = {k: r["reply_to"] for k, r in at.items()}
    own = {f"{c}:{t}": (c, t) for c, t in at}
    parent = {k: own[":".join(v.split(":")[:2])] if v else None for k, v in key.items()}
    assert parent == {
        (1, 0): None, (1, 1): (1, 0), (1, 2): (1, 0), (1, 3): (1, 2), (2, 0): (1, 1), (2, 1): (2, 0), (3, 0): None,
    }
    assert {k: r["depth"] for k, r in at.items()} == {
        (1, 0): 0, (1, 1): 1, (1, 2): 1, (1, 3): 2, (2, 0): 2, (2, 1): 3, (3, 0): 0,
    }
    assert len({at[k]["thread_id"] for k in at if k != (3, 0)}) == 1
    assert at[1, 3]["text"] == "Five." and at[3, 0]["text"] == "Hello"


def test_most_quoted_passages_decide(spark):
    rows = [
        (1, 0, "user", "Thanks!\n\nWhere is the harbour?"),
        (1, 1, "assistant", "Down the hill."),
        (1, 2, "user", "Thanks!\n\nAnd the station?"),
        (1, 3, "assistant", "Next to it."),
        (1, 4, "user", "> Thanks!\n>\n> And the station?\n\nI ask that too."),
        (1, 5, "user", "> > Down the hill.\n\nWhich hill?"),
        (1, 6, "user", "> Thanks!\n\nWelcome."),
    ]
    # Two passages that very many messages wrote, together only in one of them.
    rows += [(2 + i, 0, "user", "Thanks!" if i % 2 else "Bye.") for i in range(80)]
    rows += [(40, 1, "user", "Bye.\n\nThanks!"), (90, 0, "user", "> Thanks!\n>\n> Bye.\n\nSee you.")]
    rows += [(91, 0, "user", "> Bye.\n\nSee you."), (92, 0, "user", "> Thanks!\n>\n> Next to it.\n\nFine.")]
    got, at = _threads(spark, rows)
    assert len(got) == len(rows)
    parent = {k: tuple(map(int, r["reply_to"].split(":")[:2])) for k, r in at.items() if r["reply_to"]}
    assert parent[1, 4] == (1, 2) and parent[1, 5] == (1, 1) and parent[1, 6] == (1, 2)
    assert parent[90, 0] == (40, 1) and parent[91, 0] == (80, 0) and parent[92, 0] == (81, 0)


def test_odd_messages(spark):
    rows = [
        (1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 0, None, "hi"), (1, 1, "user", None), (1, 2, "user", ""),
        (None, 0, "user", "> hi\n\nyes"), (None, None, None, None), (4, None, "user", "x " * 50_000),
        (5, 7, "user", ">"), (5, 8, "user", "> hi\n> \n> hi"),
    ]
    got, at = _threads(spark, rows)
    assert len(got) == len(rows) - 1  # one row is repeated
    assert at[1, 1]["text"] is None and at[1, 2]["depth"] == 2
    assert at[5, 8]["text"] == "" and at[5, 8]["depth"] == 1
    assert _threads(spark, [])[0] == []


PARSED = "id string, conv_id long, turn int, own array<bigint>, quoted array<bigint>, deeper array<array<bigint>>"


def _quoted_by_search(rows):
    """The message each one quotes, by comparing it with every earlier one."""
    found = {}
    for id_, conv, turn, _, quoted, deeper in rows:
        earlier = [(c, t, i, set(own)) for i, c, t, own, _, _ in rows if (c, t) < (conv, turn)]
        for level in map(set, [quoted, *deeper]):
            shared = [(len(level & own), c, t, i) for c, t, i, own in earlier if level & own]
            if shared:
                found[id_] = max(shared)[3]
                break
    return found


def test_quoted_message_equals_a_search_of_all(spark, monkeypatch):
    monkeypatch.setattr(quotations, "COMMON", 3)  # so that most passages count as written by many
    rnd = random.Random(8)

    def some(most):
        return rnd.choices(range(14), weights=[2 ** (-i / 2) for i in range(14)], k=rnd.randint(0, most))

    rows = [(f"m{i:03}", i // 4, i % 4, some(4), some(5), [some(3)]) for i in range(240)]
    got = quoted_messages(spark.createDataFrame(rows, PARSED)).collect()
    want = _quoted_by_search(rows)
    assert len(want) > 150 and {r["id"]: r["quoted_id"] for r in got} == want


def test_a_line_of_everybody_does_not_pair_all_authors(spark):
    authors = 200
    sets = [sorted([1, 2, 10 + a]) for a in range(authors)]  # two shared lines and a signature each
    asked = spark.createDataFrame([(s, s[::-1]) for s in sets], "often array<bigint>, by_use array<bigint>")
    kinds = spark.createDataFrame([(s, h) for s in sets for h in s], "kind array<bigint>, h bigint")
    assert quotations.sets_with_all(asked, kinds).count() == authors
