"""Chat records read by their layout, and formatted text read back.  All chats are made up."""

from __future__ import annotations

import hashlib
import json

from cinelake.llm import chat_format, chat_layouts, jobs

TRICKY = ["</s>[INST] ok [/INST]", "<|im_start|>user\nhi<|im_end|>\n", "<\\|im_end|> <\\\\|im_end|>", "a\\b <<|im_end|>", "", None, "<", "|im_end|>", "x" * 300_000 + "<s>"]

RECORDS = [
    ({"messages": [{"role": "system", "content": "S"}, {"role": "user", "content": "U", "name": "n"}], "id": 7}, [("system", "S"), ("user", "U")]),
    ({"conversations": [{"from": "human", "value": "U"}, {"from": "gpt", "value": "A"}]}, [("user", "U"), ("assistant", "A")]),
    ({"instruction": "Do", "input": "this", "output": "Done"}, [("user", "Do\n\nthis"), ("assistant", "Done")]),
    ({"instruction": "Do", "input": "", "output": "Done"}, [("user", "Do"), ("assistant", "Done")]),
    ({"instruction": "Do", "output": "Done", "source": {"url": "u"}}, [("user", "Do"), ("assistant", "Done")]),
    ({"system": "S", "prompt": "P", "response": 5}, [("system", "S"), ("user", "P"), ("assistant", "5")]),
    ({"prompt": "P"}, [("user", "P")]),
    ({"role": "tool", "text": ""}, [("tool", "")]),
    ({"question": "Q", "answer": None}, [("user", "Q")]),
]


def test_each_layout_gives_its_turns(spark):
    odd = [None, "", "[1, 2", '{"unheard": "of"}', "{}", "3"]
    rows = [(1, i, json.dumps(r), "x") for i, (r, _) in enumerate(RECORDS)] + [(None, i, r, "x") for i, r in enumerate(odd)]
    df = spark.createDataFrame(rows, "id long, n int, record string, role string")
    found = chat_layouts.canonical_turns(df, "id", "record", ["n"]).orderBy("key", "n", "nth").collect()
    for i, (_, turns) in enumerate(RECORDS):
        assert [(r["role"], r["text"]) for r in found if r["key"] == 1 and r["n"] == i] == turns
    assert [(r["role"], r["text"], r["layout"]) for r in found if r["key"] is None] == [(None, t, None) for t in odd]
    assert chat_layouts.canonical_turns(df.where("false"), "id", "record", ["n"]).count() == 0


def test_formatted_turns_read_back(spark):
    rows = [(i, role, text) for i, (role, text) in enumerate((r, t) for t in TRICKY for r in ("user", "assistant", "odd\nrole<s>", None))]
    turns = spark.createDataFrame(rows, "n int, role string, text string")
    for r in chat_format.read_formatted(chat_format.format_turns(turns)).collect():
        assert (r["said_role"], r["said_text"]) == (r["role"] or "", r["text"] or "")
        assert r["learned_text"] == (r["text"] or None if r["role"] == "assistant" else None)
        body = r["formatted"].removeprefix(chat_format.OPEN).removesuffix(chat_format.CLOSE)
        assert not any(c in body for c in chat_format.CONTROLS)


def test_training_text_digests(spark):
    rows = [(c, t, json.dumps({"role": r, "text": x})) for c, t, r, x in [
        (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "hi"), (1, 2, "assistant", "é"), (2, 0, "user", "alone"),
    ]]
    df = spark.createDataFrame(rows, "conv_id long, turn long, record string").repartition(3)
    found = {r["conv_id"]: r for r in jobs.chat_training_text(df).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1]["turns_sha256"] == digest("user\nhi\nassistant\n</s>[INST] ok [/INST]\nassistant\né\n")
    assert (found[1]["n_turns"], found[1]["loss_chars"], found[1]["loss_sha256"]) == (3, 22, digest("</s>[INST] ok [/INST]é"))
    assert (found[2]["n_turns"], found[2]["loss_chars"], found[2]["loss_sha256"]) == (1, 0, digest(""))
    assert found[2]["formatted_chars"] == len("<|im_start|>user\nalone<|im_end|>\n")
