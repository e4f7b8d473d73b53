"""Chat repair against a plain search over whole audit strings."""

import hashlib
import random
import re

import pytest

from ledgerframe.llm import repair

SPACE = " \t\n\v\f\r"


def plain_repair(turns, costs):
    """Faults and least edits of one chat's turns (turn, role, text) in order, keeping the best audit for each last role."""
    seen, faults = set(), []
    for _, role, text in turns:
        solid = (text or "").strip(SPACE)
        own = (role or "", text or "")
        faults.append("blank" if not solid else "duplicate" if own in seen else "truncated" if solid[-1] not in ".!?" else None)
        seen.add(own)

    def follows(last, role):
        return (last, role[:1]) in {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}

    def with_inserts(best):
        for _ in range(3):
            for last, (cost, audit, out) in list(best.items()):
                role = "assistant" if last == "u" else "user"
                new = cost + costs.insert, audit + "I", (*out, f"{role}:")
                best[role[0]] = min(best.get(role[0], new), new)
        return best

    best = {"": (0, "", ())}
    for (_, role, text), fault in zip(turns, faults, strict=True):
        after = {}
        for last, (cost, audit, out) in with_inserts(best).items():
            moves = [(last, (cost + costs.delete, audit + "D", out))]
            if fault not in ("blank", "duplicate"):
                more = cost + (costs.cut_off if fault else 0)
                due = "assistant" if last == "u" else "user"
                moves.append((due[0], (more + costs.relabel, audit + "R", (*out, f"{due}:{text}"))))
                if follows(last, role or ""):
                    moves.append((role[0], (more + costs.keep, audit + "K", (*out, f"{role}:{text}"))))
            for then, way in moves:
                after[then] = min(after.get(then, way), way)
        best = after
    cost, audit, out = min(way for last, way in with_inserts(best).items() if last in ("", "a"))
    assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r in out))
    numbers = {t for t, *_ in turns if t is not None}
    pairs = zip(turns, turns[1:], strict=False)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": faults.count("blank"),
        "duplicate": faults.count("duplicate"),
        "truncated": faults.count("truncated"),
        "illegal": sum((a[1] or "")[:1] + (b[1] or "")[:1] not in ("su", "ua", "au") for a, b in pairs),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(out).encode()).hexdigest(),
    }


def chats(seed, lengths):
    """Invented chats with every fault, in order of turn, role and text."""
    pick = random.Random(seed)
    out = {}
    for chat, length in enumerate(lengths):
        rows = []
        for turn in range(length):
            role = pick.choice(["user", "assistant"] * 3 + ["system", "tool", None, ""])
            role = pick.choice([role, "user" if turn % 2 else "assistant"])
            text = pick.choice([f"Text {turn}.", f"Text {turn}!\n", f"cut {turn}", "Same.", "", " \t", None, "é?" + "x" * pick.randint(0, 2)])
            rows.append((pick.choice([turn, turn, turn, turn + 1, None]), role, text))
        out[chat] = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    return out


@pytest.mark.parametrize("costs", [repair.Costs(), repair.Costs(insert=1, relabel=3, delete=2), repair.Costs(keep=1, relabel=1, delete=4, insert=2, cut_off=1)])
def test_edits_match_a_search_over_whole_audits(spark, costs):
    # Long chats span several chunks; the last one has nothing but turns that break off.
    made = chats(7, [*range(1, 9)] * 12 + [2500, 4000]) | {500: [(k, "user", f"cut {k}") for k in range(2100)]}
    rows = [(chat, *row, "x") for chat, turns in made.items() for row in turns]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string").repartition(3)
    found = {r["conv_id"]: r.asDict() for r in repair.summarise_repairs(repair.repair_chats(table, costs), costs).collect()}
    assert len(found) == len(made)
    for chat, turns in made.items():
        assert found[chat] == {"conv_id": chat, **plain_repair(turns, costs)}, turns[:9]


def test_repaired_turns_keep_their_texts(spark):
    # Made-up turns: one without an id, one relabelled, one repeated.
    rows = [("a", 1, "user", "Hi."), ("a", 2, "user", "Hello."), ("a", 3, "user", "Hello."), (None, 1, "user", "Odd?"), (None, 2, "assistant", "Yes.")]
    table = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")
    found = repair.repair_chats(table).orderBy("conv_id", "place", "step").collect()
    assert [(r["conv_id"], r["text"], r["fault"], r["edit"], r["new_role"]) for r in found] == [
        (None, "Odd?", None, "K", "user"), (None, "Yes.", None, "K", "assistant"),
        ("a", "Hi.", None, "K", "user"), ("a", "Hello.", None, "R", "assistant"), ("a", "Hello.", "duplicate", "D", None),
    ]
    assert repair.summarise_repairs(repair.repair_chats(table.limit(0))).count() == 0
