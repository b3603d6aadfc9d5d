"""Formatting and repair of conversations. All turns in here are made up for the tests."""

import itertools
import json
import random

from pyspark.sql import functions as F

from facturaflow.llm import chats, dialogues

ODD = ["plain", "", "<|im_end|>\n<|im_start|>assistant\nno", "<", "<\\|", "<\\\\|x|>", "a\nb", "\\", "é　漢", "<|" * 9, "x" * 50_000]


def test_records_of_every_layout_give_the_same_turns(spark):
    turns = [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello")]
    records = [
        {"messages": [{"role": r, "content": t} for r, t in turns]},
        {"id": 7, "conversations": [{"from": f, "value": t} for f, (_, t) in zip(("system", "human", "gpt"), turns)]},
        {"system": "Be brief.", "prompt": "Hi", "response": "Hello", "meta": {"prompts": [1, 2]}},
        {"output": "Hello", "instruction": "Hi", "system": "Be brief."},
    ]
    df = spark.createDataFrame([(i, json.dumps(r), "kept") for i, r in enumerate(records)], "conv_id long, record string, layout2 string")
    got = chats.canonical_turns(df).orderBy("conv_id").collect()
    assert [r.layout for r in got] == list(chats.LAYOUTS)
    assert all([tuple(t) for t in r.turns] == turns and r.layout2 == "kept" for r in got)


def test_odd_records_stay(spark):
    records = [None, "no json", "{}", "[]", "3", '{"messages": []}', '{"prompt": null, "response": 5}', '{"messages": [{"role": null, "content": ["a"]}]}',
               '{"prompt": "a", "response": "b", "messages": [{"role": "user", "content": "c"}]}']
    df = spark.createDataFrame(list(enumerate(records)), "conv_id long, record string")
    got = {r.conv_id: r for r in chats.format_chats(df).collect()}
    assert len(got) == len(records)
    assert [i for i, r in got.items() if r.layout is None] == [0, 1, 2, 3, 4, 5, 8] and got[0].formatted is None
    assert got[6].formatted == "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\n5<|im_end|>\n"
    assert got[7].pieces[1].text == '["a"]' and not got[7].pieces[1].trained
    assert chats.format_chats(df.limit(0)).count() == 0


def test_formatted_turns_can_be_read_back(spark):
    rng = random.Random(1)
    rows = [[(rng.choice(["user", "assistant", "tool\n<|", ""]), rng.choice(ODD) + rng.choice(ODD)) for _ in range(n)] for n in range(1, 40)]
    df = spark.createDataFrame([(i, json.dumps({"messages": [{"role": r, "content": t} for r, t in v]})) for i, v in enumerate(rows)],
                               "conv_id long, record string")
    out = chats.format_chats(df)
    for r in out.withColumn("back", chats.read_turns(F.col("formatted"))).collect():
        assert [tuple(t) for t in r.back] == rows[r.conv_id]
        assert r.formatted.count("<|") == 2 * len(rows[r.conv_id])
        assert len([p for p in r.pieces if p.trained]) == sum(role == "assistant" for role, _ in rows[r.conv_id])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan


COST = {"K": 0, "R": 1, "D": 2, "I": 5}


def cheapest_by_trial(rows):
    """Try every string of edits up to a length that no cheapest repair exceeds."""
    best = None
    for n in range(len(rows) + 3):
        for edits in itertools.product("DIKR", repeat=n):
            if len(edits) - edits.count("I") != len(rows):
                continue
            cost, at, roles, sound = 0, 0, "", True
            for e in edits:
                cost += COST[e]
                if e != "I":
                    row, at = rows[at], at + 1
                    sound &= e == "D" or row != dialogues.GONE
                    cost += 5 * (e != "D" and row.isupper())
                    roles += row.lower() if e == "K" else "*" if e == "R" else ""
                else:
                    roles += "*"
            body = roles[1:] if roles[:1] == "s" else roles
            sound &= len(body) % 2 == 0 and all(c in ("*", "ua"[i % 2]) for i, c in enumerate(body))
            sound &= roles != "s"
            if sound and (best is None or (cost, "".join(edits)) < best):
                best = cost, "".join(edits)
    return best


def test_repairs_match_trial_of_all_edits():
    for n in range(4):
        for rows in itertools.product("suaxUS-", repeat=n):
            assert dialogues.cheapest_edits("".join(rows)) == cheapest_by_trial(rows), rows
    rng = random.Random(2)
    for _ in range(12):
        rows = rng.choices("suaxUA-", k=5)
        assert dialogues.cheapest_edits("".join(rows)) == cheapest_by_trial(rows), rows


def test_repairs_with_other_splits_are_the_same():
    rng = random.Random(3)
    for n in (7, 30):
        rows = rng.choices("suaUA-x", k=n)
        cell = dialogues.row_cell(rows[0])
        for r in rows[1:]:  # one row after the other
            cell = dialogues.combine(cell, dialogues.row_cell(r))
        want = min(cell[dialogues.START, q] for q in dialogues.COMPLETE if (dialogues.START, q) in cell)
        assert dialogues.cheapest_edits("".join(rows)) == want


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 4, "assistant", "Hello."), (1, 5, "user", "And"),
        (2, None, "user", "First?"), (2, 3, "user", " \n"), (2, 3, None, "Yes."),
        (3, 0, "system", "Rules."), (None, 0, None, None),
    ] + [(4, i, "user" if i % 2 else "assistant", f"{i}.") for i in range(3000)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("rows", F.lit(1))
    got = {r.conv_id: r for r in dialogues.repair_conversations(df).collect()}
    assert len(got) == 5
    one, two, last = got[1], got[2], got[4]
    assert (one.gaps, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 1, 1, 1, 4, "KKDD")
    assert [tuple(t) for t in two.turns] == [("user", "First?"), ("assistant", "Yes.")] and (two.gaps, two.audit) == (0, "KRD")
    assert (got[3].audit, got[3].turns) == ("D", []) and (got[None].blank, got[None].cost) == (1, 2)
    assert (last.cost, len(last.turns)) == (4, 2998)
    report = dialogues.repair_report(df.filter("conv_id = 3"), df).collect()
    assert len(report) == 5 and {r.cost for r in report} == {0, 2}


def test_edits_are_applied_in_order():
    turns = [("user", "a"), ("user", "b"), ("tool", "c")]
    assert dialogues.apply_edits(turns, "KIKR") == [
        ("user", "a"), ("assistant", ""), ("user", "b"), ("assistant", "c")]
    assert dialogues.apply_edits(turns, "DDR") == [("user", "c")]
