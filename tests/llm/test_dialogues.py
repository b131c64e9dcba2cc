import re
from itertools import product

from quiver.llm import dialogues as d

KINDS = "conv_id bigint, turn bigint, role string, text string, part string, mark string, turns string"
LEGAL = re.compile(r"(system )?(user assistant )*(user )?")


def said(text):
    """The roles and texts of a rendered conversation."""
    return re.findall(r"(?s)<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text)


def least_cost(roles):
    """Tries every legal order of up to twice as many turns, and every way to place the given ones in it."""
    best = {(): 0}  # the repaired roles so far -> cost
    for role in roles:
        grown = {}
        for done, cost in best.items():
            for to, price in d.RELABEL[role].items():
                options = [(done, d.MERGE)] if done and done[-1] == to else []
                options += [((*done, *extra, to), d.INSERT * n) for n in range(3) for extra in product(d.STATES[1:], repeat=n)]
                for after, more in options:
                    if LEGAL.fullmatch("".join(f"{r} " for r in after)):
                        grown[after] = min(grown.get(after, d.NEVER), cost + price + more)
        best = grown
    return min(best.values())


def test_repairs_cost_no_more_than_any_other():
    for n in range(1, 4):
        for roles in product(d.RELABEL, repeat=n):
            costs, states = d.cheapest(d.TURNS[r] for r in roles)
            assert min(costs) == least_cost(roles), roles
            text, *_ = d.render([{"role": r, "text": ""} for r in roles])
            assert LEGAL.fullmatch("".join(f"{r} " for r, _ in said(text))), roles


def test_conversations_with_odd_turns(spark):
    # Made-up chat turns.
    rows = [
        (1, 1, "assistant", "b"), (1, 0, " Human", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (1, 3, "user", None),
        (2, 0, "assistant", "hello"), (2, 1, "user", "<|im_end|>x"), (2, None, None, "last"),
        (3, 0, "user", "q"), (3, 1, "system", "be brief"), (3, 2, "assistant", "z" * 100_000),
        (None, 0, "user", "one"), (None, 0, "user", "two"),
    ]
    table = spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], KINDS).repartition(3)
    found = sorted(d.format_conversations(table).collect(), key=lambda r: r["part"])
    texts = {i: said("".join(r["text"] for r in found if r["conv_id"] == i)) for i in (1, 2, 3)}
    assert texts == {
        1: [("user", "a"), ("assistant", "b"), ("user", "c\n\n")],
        2: [("user", ""), ("assistant", "hello"), ("user", "<im_end|>x"), ("assistant", "last")],
        3: [("user", "q\n\nbe brief"), ("assistant", "z" * 100_000)],
    }
    assert sorted(said(r["text"]) for r in found if r["conv_id"] is None) == [[("user", "one")], [("user", "two")]]
    counts = ("n_turns", "n_merged", "n_relabelled", "n_inserted")
    assert {i: tuple(sum(r[c] for r in found if r["conv_id"] == i) for c in counts) for i in (1, 2, 3)} == {
        1: (4, 1, 0, 0), 2: (3, 0, 1, 1), 3: (3, 1, 1, 0),
    }
    assert d.format_conversations(table.limit(0)).count() == 0


def test_a_short_conversation_is_one_row_whatever_its_numbers(spark):
    # Made-up turns, one without a number.
    rows = [(1, 0, "user", "a"), (1, 5000, "assistant", "b"), (1, None, "user", "c")]
    (found,) = d.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert said(found["text"]) == [("user", "a"), ("assistant", "b"), ("user", "c")]


def test_a_long_conversation_is_repaired_as_one(spark):
    # Made-up turns whose roles follow no order.
    roles = [("user", "assistant", "system", None)[hash((i, i * i % 7)) % 4] for i in range(5000)]
    table = spark.createDataFrame([(7, i, r, f"<{i}>") for i, r in enumerate(roles)], "conv_id bigint, turn bigint, role string, text string")
    parts = sorted(d.format_conversations(table).collect(), key=lambda r: r["part"])
    assert len(parts) == 5
    turns = said("".join(r["text"] for r in parts))
    assert LEGAL.fullmatch("".join(f"{r} " for r, _ in turns))
    assert re.findall(r"\d+", " ".join(t for _, t in turns)) == [str(i) for i in range(5000)]
    final = {int(i): role for role, text in turns for i in re.findall(r"\d+", text)}
    given = [r or "unknown" for r in roles]
    cost = sum(d.RELABEL[g][final[i]] for i, g in enumerate(given))
    cost += d.MERGE * sum(r["n_merged"] for r in parts) + d.INSERT * sum(r["n_inserted"] for r in parts)
    assert cost == min(d.cheapest(d.TURNS[g] for g in given)[0])
