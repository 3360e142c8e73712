"""Repair of conversations whose turns are missing, repeated, cut short or given to the wrong speaker.

A sound conversation may open with a system turn and then alternates between
user and assistant, who has the last word.  The repair keeps, deletes, inserts
turns or changes their role at the least cost, and the audit names each edit by
its letter: ``D``, ``I``, ``K`` or ``R``.  Of equally cheap audits the first in
alphabetical order is taken.

What is spoken last is all that matters for what may follow, so any stretch of
turns comes down to a small table: the cheapest audit from each speaker before
it to each speaker at its end.  Tables of single turns join to those of blocks,
which Spark works out side by side, and tables of blocks to the whole
conversation.  Audits share their beginnings as linked nodes.  To compare two
of them, the node where they part is found by jumps over hashed ancestors.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.storage import run_dir

BLOCK_BITS = 11  # blocks of 2,048 turns at most; places start at multiples of it in each partition
NOBODY, SYSTEM, USER, ASSISTANT = range(4)  # who spoke last
FOLLOWERS = {NOBODY: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
LETTERS = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}
ENDINGS = {NOBODY: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
INSERT, DELETE, REROLE, TRUNCATED = 3, 4, 3, 3  # costs
BASE, MODULUS = 1_000_003, (1 << 61) - 1

Table = dict[int, dict[int, tuple[int, str]]]  # speaker before -> speaker after -> cost and audit


class Audit:
    """An audit as a linked node: its last piece, and ancestors at distances 1, 2, 4 and so on."""

    __slots__ = ("piece", "hash", "ancestors")

    def __init__(self, piece: str = "", before: Audit | None = None):
        self.piece = piece
        self.hash = before.hash if before else 0
        for letter in piece:
            self.hash = (self.hash * BASE + ord(letter)) % MODULUS
        self.ancestors: list[Audit] = [before] if before else []
        while self.ancestors and len(self.ancestors[-1].ancestors) >= len(self.ancestors):
            self.ancestors.append(self.ancestors[-1].ancestors[len(self.ancestors) - 1])

    def pieces(self) -> list[str]:
        """All pieces, in order."""
        found, node = [], self
        while node.ancestors:
            found.append(node.piece)
            node = node.ancestors[0]
        return found[::-1]


def same(a: Audit, b: Audit) -> bool:
    """Whether two audits of equally many pieces are equal, read back to where they share a node."""
    while a is not b:
        if a.piece != b.piece:
            return False
        a, b = a.ancestors[0], b.ancestors[0]
    return True


def precedes(a: Audit, b: Audit) -> bool:
    """Whether ``a`` comes before ``b`` in the alphabet; both have equally many pieces.

    Equal hashes only propose a common beginning.  It is then compared itself,
    and if the hashes were wrong, the whole audits are.
    """
    first, second = a, b
    for jump in reversed(range(len(a.ancestors))):
        if jump < len(a.ancestors) and a.ancestors[jump].hash != b.ancestors[jump].hash:
            a, b = a.ancestors[jump], b.ancestors[jump]
    if a.ancestors and same(a.ancestors[0], b.ancestors[0]) and a.piece != b.piece:
        return a.piece < b.piece
    return "".join(first.pieces()) < "".join(second.pieces())


@functools.cache
def turn_table(role: str, fault: str) -> Table:
    """The table of one turn with the role's initial ``role``; ``fault`` is ``b``, ``d``, ``t`` or ``-`` for none.

    Turns inserted before the turn belong to its piece, such as ``IK``.
    """
    table: Table = {}
    for before, inserts in product(FOLLOWERS, range(3)):
        now = before
        for _ in range(inserts):
            now = ASSISTANT if now == USER else USER
        ends = [(DELETE, "D", now)]
        if fault not in "bd":
            extra = TRUNCATED if fault == "t" else 0
            ends.append((REROLE + extra, "R", ASSISTANT if now == USER else USER))
            if role in FOLLOWERS[now]:
                ends.append((extra, "K", FOLLOWERS[now][role]))
        for cost, letter, after in ends:
            found = (inserts * INSERT + cost, "I" * inserts + letter)
            row = table.setdefault(before, {})
            row[after] = min(found, row.get(after, found))
    return table


def cheapest(tables: Iterable[Table], before: int = NOBODY) -> dict[int, tuple[int, Audit]]:
    """The cheapest audit to each last speaker after the stretches ``tables``, which follow each other."""
    best = {before: (0, Audit())}
    for table in tables:
        reached: dict[int, tuple[int, Audit]] = {}
        for speaker, (cost, audit) in best.items():
            for after, (more, piece) in table[speaker].items():
                old = reached.get(after)
                if old is None or cost + more <= old[0]:
                    new = Audit(piece, audit)
                    if old is None or cost + more < old[0] or precedes(new, old[1]):
                        reached[after] = (cost + more, new)
        best = reached
    return best


def block_table(roles: str, faults: str) -> Table:
    """The table of a block of turns, given the initial and the fault of each."""
    turns = [turn_table(r, f) for r, f in zip(roles, faults)]
    return {
        before: {after: (cost, "".join(a.pieces())) for after, (cost, a) in cheapest(turns, before).items()}
        for before in FOLLOWERS
    }


known_block_table = functools.lru_cache(maxsize=50_000)(block_table)  # most conversations are short and alike


def finish(tables: Iterable[Table]) -> tuple[int, list[str]]:
    """The cost of the cheapest audit of a conversation, and its piece for each of the ``tables``."""
    # A conversation may end with the assistant, or with nothing said at all.
    ends = {s: {NOBODY: (INSERT * len(e), e)} for s, e in ENDINGS.items()}
    cost, audit = cheapest([*tables, ends])[NOBODY]
    *pieces, last = audit.pieces()
    if pieces:
        pieces[-1] += last
    return cost, pieces


def spoken(piece: str, role: str, last: int) -> tuple[str, int]:
    """The role that each edit of a turn's piece leaves, ``-`` where it deletes, and who speaks last."""
    left = ""
    for letter in piece:
        if letter == "D":
            left += "-"
            continue
        last = FOLLOWERS[last][role] if letter == "K" else ASSISTANT if last == USER else USER
        left += LETTERS[last]
    return left, last


def turn_faults(turns: DataFrame, key: str, folder: str) -> DataFrame:
    """Every turn in its ``place`` with the initial of its role and its first fault, kept in ``folder``.

    Faults: ``b`` nothing visible, ``d`` role and text of an earlier turn, ``t``
    no end of a sentence, ``-`` none.
    """
    spark = turns.sparkSession
    named = turns.select(
        F.col(key).alias("key"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = ["key", "turn", "role"]
    in_order = named.repartitionByRange(*order).sortWithinPartitions(*order, "text")
    in_order.withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/turns")
    kept = spark.read.parquet(f"{folder}/turns")
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    marked = kept.select(
        "key", "place",
        F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("o").alias("initial"),
        F.when(last == "", "b").when(~last.isin(".", "!", "?"), "t").otherwise("-").alias("fault"),
        F.sha2(F.concat_ws("\n", F.hex("role"), "text"), 256).alias("said"),
    )
    first = marked.groupBy("key", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when((F.col("fault") != "b") & F.col("first").isNull(), "d").otherwise(F.col("fault"))
    marked.join(first, "place", "left").select("key", "place", "initial", fault.alias("fault")).write.parquet(f"{folder}/faults")
    return spark.read.parquet(f"{folder}/faults")


def repair_conversations(turns: DataFrame, key: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """The audits of conversations and their repaired turns.

    ``turns`` has ``key``, ``turn``, ``role`` and ``text``; a conversation is read
    by ``turn``, nulls first, then by role and text.  The first result has one row
    for each block of turns: ``key``, ``place``, ``audit``, ``cost`` (of the whole
    conversation, in its first block, else 0), the numbers of ``blank``,
    ``duplicate`` and ``truncated`` turns, and ``illegal``, the neighbours of
    which the second may not follow the first.  The second has the turns that are
    left: ``key``, ``place``, ``step`` (the order within a place), ``role``,
    ``text`` and ``edit``; inserted ones are empty.

    A null role has no place in a conversation and a null text is blank.  A null
    key is one conversation.  Other columns are left out.
    """
    spark = turns.sparkSession
    folder = run_dir(spark, "conversations")
    faults = turn_faults(turns, key, folder)
    listed = F.array_sort(F.collect_list(F.struct("place", "initial", "fault")))  # at most 2,048
    blocks = faults.groupBy("key", F.shiftright("place", BLOCK_BITS)).agg(listed.alias("t")).select(
        "key", F.col("t.place")[0].alias("place"),
        F.array_join("t.initial", "").alias("roles"), F.array_join("t.fault", "").alias("faults"),
    )
    start = f"key {faults.schema['key'].dataType.simpleString()}, place long, roles string, faults string, "
    tables = blocks.mapInArrow(add_tables, start + "paths array<struct<before: int, after: int, cost: long, audit: string>>")
    in_order = tables.repartition("key").sortWithinPartitions("key", "place")
    in_order.mapInArrow(
        join_blocks, start + "cost long, illegal long, edits array<struct<edit: string, leaves: string>>"
    ).write.parquet(f"{folder}/audits")
    audits = spark.read.parquet(f"{folder}/audits")
    return audits.select(
        "key", "place", F.array_join("edits.edit", "").alias("audit"), "cost", *fault_counts(), "illegal"
    ), left_turns(spark.read.parquet(f"{folder}/turns"), audits)


def fault_counts() -> list[Column]:
    """How many turns of a block have each fault."""
    names = {"b": "blank", "d": "duplicate", "t": "truncated"}
    return [F.length(F.regexp_replace("faults", f"[^{f}]", "")).cast("long").alias(n) for f, n in names.items()]


def add_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the table of each block as ``paths``."""
    path = pa.struct({"before": pa.int32(), "after": pa.int32(), "cost": pa.int64(), "audit": pa.string()})
    for batch in batches:
        paths = []
        for roles, faults in zip(batch["roles"].to_pylist(), batch["faults"].to_pylist()):
            table = (known_block_table if len(roles) <= 32 else block_table)(roles, faults)
            paths.append([
                {"before": before, "after": after, "cost": cost, "audit": audit}
                for before, row in table.items() for after, (cost, audit) in row.items()
            ])
        yield batch.append_column("paths", pa.array(paths, pa.list_(path)))


def join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Choose the edits of each block so that whole conversations cost least; blocks arrive in order."""
    edit = pa.struct({"edit": pa.string(), "leaves": pa.string()})
    rows = ((batch.schema.field("key").type, row) for batch in batches for row in batch.to_pylist())
    for _, blocks in groupby(rows, lambda r: r[1]["key"]):
        kinds, blocks = zip(*blocks)
        tables: list[Table] = []
        for b in blocks:
            tables.append({before: {} for before in FOLLOWERS})
            for p in b.pop("paths"):
                tables[-1][p["before"]][p["after"]] = (p["cost"], p["audit"])
        cost, audits = finish(tables)
        last, previous = NOBODY, ""
        for b, audit in zip(blocks, audits):
            beside = previous + b["roles"]
            b["illegal"] = sum(beside[i : i + 2] not in ("su", "ua", "au") for i in range(len(beside) - 1))
            b["cost"], cost, previous = cost, 0, beside[-1]
            b["edits"] = []
            # One piece for each turn; turns inserted at the very end go with the last one.
            for piece, role in zip(re.findall("I*[DKR](?:I+$)?", audit), b["roles"]):
                leaves, last = spoken(piece, role, last)
                b["edits"].append({"edit": piece, "leaves": leaves})
        schema = pa.schema({
            "key": kinds[0], "place": pa.int64(), "roles": pa.string(), "faults": pa.string(),
            "cost": pa.int64(), "illegal": pa.int64(), "edits": pa.list_(edit),
        })
        yield pa.RecordBatch.from_pylist(list(blocks), schema=schema)


def left_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that the audits leave, inserted ones among them."""
    edits = audits.select("place", F.posexplode("edits").alias("nth", "piece")).select(
        (F.col("place") + F.col("nth")).alias("place"), "piece.*"
    )
    steps = turns.join(edits, "place").select("*", F.posexplode(F.split("edit", "")).alias("step", "letter"))
    leaves = F.substr("leaves", F.col("step") + 1, F.lit(1))
    role = F.when(F.col("letter") == "K", F.col("role")).when(leaves == "u", "user").otherwise("assistant")
    text = F.when(F.col("letter") == "I", "").otherwise(F.col("text"))
    return steps.where("letter in ('I', 'K', 'R')").select(
        "key", "place", "step", role.alias("role"), text.alias("text"), F.col("letter").alias("edit")
    )
