"""Repair of conversations against a plain search from the last turn back.  All turns are made up."""

from __future__ import annotations

import functools
import random
import re
from collections import defaultdict

import pytest

from cinelake.llm import repair

MEMBERS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def plain_repair(turns: str, faults: str) -> tuple[int, str]:
    """The cheapest audit, and the first of equally cheap ones, by trying every edit."""

    @functools.cache
    def best(i: int, last: str, inserted: int) -> tuple[int, str]:
        speaker = "a" if last == "u" else "u"
        found = []
        if i == len(turns) and last in ("", "a"):
            found.append((0, ""))
        if inserted < 3:
            found.append((3, "I", best(i, speaker, inserted + 1)))
        if i < len(turns):
            found.append((4, "D", best(i + 1, last, 0)))
            if faults[i] not in "bd":
                more = 3 * (faults[i] == "t")
                found.append((3 + more, "R", best(i + 1, speaker, 0)))
                if turns[i] in MEMBERS[last]:
                    found.append((more, "K", best(i + 1, turns[i], 0)))
        return min((f[0] + f[2][0], f[1] + f[2][1]) if len(f) == 3 else f for f in found) if found else (10**9, "")

    return best(0, "", 0)


def random_turns(rng: random.Random, n: int) -> tuple[str, str]:
    return "".join(rng.choices("suao", [1, 5, 5, 1], k=n)), "".join(rng.choices("-bdt", [8, 1, 1, 2], k=n))


@pytest.mark.parametrize("modulus", [repair.MODULUS, 1, 7])  # small ones make hashes collide
def test_blocks_join_to_the_cheapest_audit(monkeypatch, modulus):
    monkeypatch.setattr(repair, "MODULUS", modulus)
    rng = random.Random(5)
    for _ in range(300):
        roles, faults = random_turns(rng, rng.randrange(0, 40))
        cuts = sorted(rng.sample(range(1, len(roles)), min(3, len(roles) - 1))) if len(roles) > 1 else []
        parts = [(a, b) for a, b in zip([0, *cuts], [*cuts, len(roles)]) if b > a]
        cost, pieces = repair.finish([repair.block_table(roles[a:b], faults[a:b]) for a, b in parts])
        assert (cost, "".join(pieces)) == plain_repair(roles, faults)


TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes."), (1, 2, "assistant", "Yes."),
    (2, 0, "assistant", "Out of place."), (2, 2, "user", "cut sho"), (2, 3, None, None), (2, None, "user", "First!"),
    (3, 5, "user", " \t\n"), (4, 1, "tool", "x = 1."), (4, 2, "user", "word " * 50_000 + "end."), (None, 0, "user", "No key."),
]


def test_repaired_conversations_are_sound(spark, monkeypatch):
    monkeypatch.setattr(repair, "BLOCK_BITS", 1)  # so that conversations lie in several blocks
    rng = random.Random(9)
    made = [
        (100 + c, t, rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]), rng.choice(["Yes.", "No!", "", "perhaps", f"Turn {t}."]))
        for c in range(20) for t in range(rng.randrange(1, 9))
    ]
    turns = spark.createDataFrame(TURNS + made, "conv_id long, turn long, role string, text string").withColumnRenamed("conv_id", "c")
    turns = turns.selectExpr("*", "'other' as key", "1 as place")
    audits, left = (df.collect() for df in repair.repair_conversations(turns, "c"))
    parts, said = defaultdict(list), defaultdict(list)
    for r in sorted(audits, key=lambda r: r["place"]):
        parts[r["key"]].append(r)
    for r in sorted(left, key=lambda r: (r["place"], r["step"])):
        said[r["key"]].append(r)
    assert any(len(p) > 1 for p in parts.values())
    rows = defaultdict(list)
    for c, t, role, text in TURNS + made:
        rows[c].append((t is not None, t or 0, role or "", text or ""))
    assert parts.keys() == rows.keys()
    for c, given in rows.items():
        seen, roles, faults = set(), "", ""
        for _, _, role, text in sorted(given):
            visible = text.strip(" \t\n\r\v\f")
            faults += "b" if not visible else "d" if (role, text) in seen else "-" if visible[-1] in ".!?" else "t"
            roles += role[:1] if role[:1] in ("s", "u", "a") else "o"
            seen.add((role, text))
        cost, audit = plain_repair(roles, faults)
        assert ("".join(p["audit"] for p in parts[c]), sum(p["cost"] for p in parts[c])) == (audit, cost)
        counts = [sum(p[n] for p in parts[c]) for n in ("blank", "duplicate", "truncated", "illegal")]
        pairs = [roles[i : i + 2] for i in range(len(roles) - 1)]
        assert counts == [faults.count("b"), faults.count("d"), faults.count("t"), sum(p not in ("su", "ua", "au") for p in pairs)]
        assert re.fullmatch("(s?(ua)+)?", "".join(r["role"][0] for r in said[c]))
        kept = [text for (_, _, _, text), e in zip(sorted(given), audit.replace("I", "")) if e != "D"]
        assert [r["text"] for r in said[c] if r["edit"] != "I"] == kept
        assert all(r["text"] == "" for r in said[c] if r["edit"] == "I")


def test_no_turns_need_no_repair(spark):
    audits, left = repair.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert audits.count() == left.count() == 0
