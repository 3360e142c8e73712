"""Training text for chat models: turns between marks, with the characters that the loss covers.

A text may itself spell a mark, of this template or of another that a model
knows.  Such strings get a backslash after their first character, and strings
that have some already get one more, so that texts can be read back exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
# Strings that common chat templates give a meaning.
CONTROLS = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
REST = "|".join(re.escape(c[1:]) for c in CONTROLS)


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, rf"([<\[])(\\*(?:{REST}))", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*(?:{REST}))", "$1$2")


def format_turns(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """Add ``formatted`` to turns with ``role`` and ``text``, and ``loss_start`` and ``loss_stop``, which bound its learned characters.

    The formatted turns of a conversation, joined in order, are its training
    text.  Only turns of the role ``learned`` are learned, without the marks.
    Null roles and texts count as empty.
    """
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(OPEN), F.url_encode(role), F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    start = F.length("head")
    return turns.withColumns({"head": head, "body": body}).withColumns({
        "formatted": F.concat("head", "body", F.lit(CLOSE)),
        "loss_start": start,
        "loss_stop": start + F.when(role == learned, F.length("body")).otherwise(0),
    }).drop("head", "body")


def read_formatted(formatted: DataFrame) -> DataFrame:
    """Add to formatted turns what they say: ``said_role``, ``said_text`` and ``learned_text`` (null where nothing is learned)."""
    inside = F.substr("formatted", F.lit(len(OPEN) + 1), F.length("formatted") - len(OPEN) - len(CLOSE))
    head = F.substring_index(inside, "\n", 1)
    learned = F.substr("formatted", F.col("loss_start") + 1, F.col("loss_stop") - F.col("loss_start"))
    return formatted.withColumns({
        "said_role": F.url_decode(head),
        "said_text": unescape(F.substr(inside, F.length(head) + 2, F.length(inside))),
        "learned_text": F.when(F.col("loss_stop") > F.col("loss_start"), unescape(learned)),
    })
