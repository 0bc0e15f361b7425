"""Repair the structure of logged chats at the least cost.

A sound chat opens with a system turn or none and then alternates between user
and assistant.  Turns may be kept, given the other role, deleted, or inserted;
the cheapest edits are a shortest path through four states, one for the role
of the turn before.  How much each state still costs from a turn to the end of
its chat is found from the back.

So that one endless chat keeps many tasks busy, turns are ordered and cut into
segments.  Each segment first assumes that its chat ends with it.  Later passes
hand it the costs that the next segment found, and it only computes anew until
old and new costs differ by a constant, after which all choices are the same.
With the costs in place, edits are chosen from the front.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import stored

SEGMENT_ROWS = 50_000
SPACES = " \t\n\x0b\f\r"

START, SYSTEM, USER, ASSISTANT = range(4)  # role of the turn before; also the kind of a turn, where 0 is any other role
EXPECTED = (USER, USER, ASSISTANT, USER)  # role of the next new turn, by state
DELETED, TRUNCATED = 4, 8  # added to a turn's kind
REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
END = (0, 2 * INSERT, INSERT, 0)  # cost at the end of a chat, by state
SOUND_PAIRS = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

Costs = tuple[int, ...]


def _edits(turn: int, state: int) -> list[tuple[str, int, int]]:
    """Ways to deal with a turn, by letter: letter, cost and state after it."""
    kind, extra = turn & 3, UNFINISHED if turn & TRUNCATED else 0
    ways = [("D", DELETE, state)]
    if not turn & DELETED:
        if kind and (kind == EXPECTED[state] or (kind, state) == (SYSTEM, START)):
            ways.append(("K", extra, kind))
        ways.append(("R", REROLE + extra, EXPECTED[state]))
    return ways


@cache  # costs differ by few amounts, so there are few cases
def costs_before(turn: int, after: Costs) -> tuple[Costs, int]:
    """Costs by state before a turn, less their minimum, and that minimum."""
    costs = [min(cost + after[then] for _, cost, then in _edits(turn, state)) for state in range(4)]
    for _ in range(3):  # insertions may follow one another
        costs = [min(cost, INSERT + costs[EXPECTED[state]]) for state, cost in enumerate(costs)]
    return tuple(c - min(costs) for c in costs), min(costs)


@cache
def cheapest(turn: int, after: Costs, state: int) -> tuple[str, str, int, int]:
    """Edits up to and with a turn, the turns that they write, their cost and the state after them.

    Of equally cheap edits the first by letter is taken.  A written turn is
    ``u`` or ``a`` if new, ``K`` for the turn as it is, ``U`` or ``A`` for the turn in that role.
    """
    here, least = costs_before(turn, after)
    letters, written, total = "", "", 0
    while True:
        ways = [(letter, cost, then) for letter, cost, then in _edits(turn, state) if cost + after[then] == here[state] + least]
        if INSERT + here[EXPECTED[state]] == here[state]:
            ways.append(("I", INSERT, EXPECTED[state]))
        letter, cost, state = min(ways)
        letters, total = letters + letter, total + cost
        if letter != "I":
            return letters, written + {"D": "", "K": "K", "R": "  UA"[state]}[letter], total, state
        written += "  ua"[state]


def costs_through(turns: list[int], end: Costs) -> list[Costs]:
    """Costs before each turn and, last, at the end."""
    found = [end]
    for turn in reversed(turns):
        found.append(costs_before(turn, found[-1])[0])
    return found[::-1]


def corrected(turns: list[int], assumed: Costs, begin: Costs, end: Costs) -> Costs:
    """Costs before the first turn, given ``end`` in place of the ``assumed`` costs that led to ``begin``."""
    for turn in reversed(turns):
        if assumed == end:
            return begin
        assumed, end = costs_before(turn, assumed)[0], costs_before(turn, end)[0]
    return end


def place_turns(turns: DataFrame) -> DataFrame:
    """Written table of all turns in order: ``at`` numbers them, with the task in its upper bits.

    A chat's turns go by number, nulls first; equal numbers by role, then text.
    """
    tasks = math.ceil(turns.count() / SEGMENT_ROWS) or 1
    body = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", "role", "text",
        F.substring("text", 1, 100).alias("opening"), F.xxhash64("text").alias("hash"), F.monotonically_increasing_id().alias("row"),
        F.when(body == "", "blank").when(~F.substring(body, -1, 1).isin(".", "!", "?"), "truncated").alias("fault"),
    )
    order = ["conv_id", "turn", "role", "opening", "hash", "row"]
    placed = rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    return stored(placed.select(F.monotonically_increasing_id().alias("at"), "conv_id", "turn", "role", "text", "fault"), "turn-repair")


def find_faults(placed: DataFrame) -> DataFrame:
    """Written table of each turn's first fault: blank, a duplicate of an earlier turn of its chat, or truncated."""
    first = placed.where("fault is null or fault <> 'blank'").groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at"))
    known = placed.select("at", "conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault").join(first.select("at", F.lit(True).alias("new")), "at", "left")
    fault = F.when(F.col("new").isNull() & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault"))
    return stored(known.select("at", "conv_id", "turn", "initial", fault.alias("fault")), "turn-repair")


def segments(faults: DataFrame) -> DataFrame:
    """Written table of the turns of each chat in each task: ``first`` (place), ``turns`` and, if the chat goes on, its turn ``before`` and whether more ``follows``."""
    kind = F.when(F.col("initial") == "s", SYSTEM).when(F.col("initial") == "u", USER).when(F.col("initial") == "a", ASSISTANT).otherwise(0)
    code = kind + F.when(F.col("fault").isin("blank", "duplicate"), DELETED).when(F.col("fault") == "truncated", TRUNCATED).otherwise(0)
    own = F.sort_array(F.collect_list(F.struct("at", code.cast("byte").alias("turn"))))  # SEGMENT_ROWS, more or less
    cut = faults.groupBy("conv_id", F.shiftright("at", 33).alias("task")).agg(own.alias("own")).select("conv_id", F.col("own")[0]["at"].alias("first"), F.col("own.turn").alias("turns"))
    chat = Window.partitionBy("conv_id").orderBy("first")
    return stored(cut.withColumn("before", F.lag(F.element_at("turns", -1)).over(chat)).withColumn("follows", F.lead("first").over(chat).isNotNull()), "turn-repair")


def _map_rows(df: DataFrame, change, schema: str) -> DataFrame:
    """``change`` of each row, a dictionary, as a new row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                yield pa.RecordBatch.from_pylist([change(row) for row in batch.slice(k, 1000).to_pylist()], kinds)

    kinds = df.sparkSession.createDataFrame([], schema).toArrow().schema
    return df.mapInArrow(run, schema)


def _starts(table: pa.Table) -> pa.Table:
    """State at the start of each segment of one chat, from where each leads from any state."""
    state, found = START, []
    rows = sorted(table.to_pylist(), key=lambda r: r["first"])
    for row in rows:
        found.append(state)
        state = row["leads"][state]
    return pa.table({"first": pa.array([r["first"] for r in rows], pa.int64()), "end": pa.array([r["end"] for r in rows], pa.list_(pa.int32())), "start": pa.array(found, pa.int32())})


def stitch(parts: DataFrame) -> DataFrame | None:
    """``first``, ``end`` (costs) and ``start`` (state) of each segment of a chat that has several; None if there is no such chat."""
    split = parts.where("follows or before is not null").select("conv_id", "first", "turns")
    if split.isEmpty():
        return None
    schema = "conv_id {}, first long, turns array<byte>, end array<int>, begin array<int>".format(parts.schema["conv_id"].dataType.simpleString())
    now = stored(_map_rows(split, lambda r: r | {"end": END, "begin": costs_through(r["turns"], END)[0]}, schema), "turn-repair")
    following = F.coalesce(F.lead("begin").over(Window.partitionBy("conv_id").orderBy("first")), F.array(*map(F.lit, END)))

    def correct(r: dict) -> dict:
        end = tuple(r["needed"])
        return r | {"end": end, "begin": corrected(r["turns"], tuple(r["end"]), tuple(r["begin"]), end)}

    while True:
        asked = now.withColumn("needed", following)
        if asked.where("needed <> end").isEmpty():
            break
        now = stored(_map_rows(asked, correct, schema), "turn-repair")

    def leads(r: dict) -> dict:
        states = list(range(4))
        for turn, after in zip(r["turns"], costs_through(r["turns"], tuple(r["end"]))[1:], strict=True):
            states = [cheapest(turn, after, s)[3] for s in states]
        return r | {"leads": states}

    # a few numbers for each SEGMENT_ROWS turns of a chat
    led = _map_rows(now, leads, schema.replace("turns array<byte>, ", "").replace("begin", "leads"))
    return led.groupBy("conv_id").applyInArrow(_starts, "first long, end array<int>, start int")


def _trace(r: dict) -> dict:
    """Edits of one segment: letters, cost, pairs of neighbours that no sound chat has, and what is written for each turn."""
    turns, state = r["turns"], START if r["start"] is None else r["start"]
    letters, written, total = [], [], 0
    for turn, after in zip(turns, costs_through(turns, tuple(r["end"] or END))[1:], strict=True):
        edits, new, cost, state = cheapest(turn, after, state)
        letters.append(edits)
        written.append(new)
        total += cost
    while not r["follows"] and END[state]:
        state = EXPECTED[state]
        letters.append("I")
        written[-1] += "  ua"[state]
        total += INSERT
    kinds = [t & 3 for t in ([] if r["before"] is None else [r["before"]]) + turns]
    return {"conv_id": r["conv_id"], "first": r["first"], "audit": "".join(letters), "cost": total, "illegal": sum(p not in SOUND_PAIRS for p in zip(kinds, kinds[1:])), "written": written}


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired turns, and a report of each chat.

    ``turns`` has conv_id, turn, role and text.  A turn without text, or with
    the role and text of an earlier turn of its chat, is deleted; one that
    stops without ``.``, ``!`` or ``?`` costs extra if it stays.

    Turns: conv_id, ``at`` and ``place`` (their order), role, text.  Report:
    conv_id, ``gaps`` (numbers missing between the first and last turn),
    ``blank``, ``duplicate``, ``truncated`` (turns by first fault),
    ``illegal`` (neighbours that no sound chat has), ``cost`` and ``audit``,
    the edits in order: Keep, Rerole, Delete, Insert.  Of equally cheap
    edits the first by letter are taken.

    * Turns go by number, nulls first; equal numbers by role, then text.
    * A null role is no known role; a null text is blank.
    * Turns without conv_id are left out; other columns are not carried.
    * An empty table gives two empty results.
    """
    placed = place_turns(turns)
    faults = find_faults(placed)
    parts = segments(faults)
    borders = stitch(parts)
    known = parts.join(borders, "first", "left") if borders is not None else parts.withColumn("end", F.lit(None).cast("array<int>")).withColumn("start", F.lit(None).cast("int"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    traced = stored(_map_rows(known, _trace, f"conv_id {kind}, first long, audit string, cost long, illegal long, written array<string>"), "turn-repair")

    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    seen = faults.groupBy("conv_id").agg(F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"), count("blank"), count("duplicate"), count("truncated"))
    audit = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("first", "audit"))), lambda s: s["audit"]), "")
    report = seen.join(traced.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), audit.alias("audit")), "conv_id")

    edits = traced.select("first", F.posexplode("written").alias("k", "written")).where("written <> ''").select((F.col("first") + F.col("k")).alias("at"), "written")
    own = placed.select("at", "conv_id", "role", "text").join(edits, "at").select("*", F.posexplode(F.split("written", "")).alias("place", "mark"))
    role = F.when(F.col("mark") == "K", F.col("role")).when(F.lower("mark") == "u", "user").otherwise("assistant")
    text = F.when(F.col("mark").isin("u", "a"), "").otherwise(F.col("text"))
    return own.where("mark <> ''").select("conv_id", "at", "place", role.alias("role"), text.alias("text")), report


def chat_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each chat's ``role:text`` lines, as ``repaired_sha256``; the text streams through, so a chat of any length fits."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat, state = None, None
        for batch in batches:
            done = []
            for key, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if state is None or key != chat:
                    if state is not None:
                        done.append((chat, state.hexdigest()))
                    chat, state = key, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield packed(done)
        if state is not None:
            yield packed([(chat, state.hexdigest())])

    def packed(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], key_type), pa.array([d for _, d in done], pa.string())], ["conv_id", "repaired_sha256"])

    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string"
    key_type = turns.sparkSession.createDataFrame([], schema).toArrow().schema.field("conv_id").type
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "at", "place").select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"))
    return ordered.mapInArrow(digest, schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Report of :func:`repair` and a digest of the repaired chat for every conv_id of ``conversations``, also those without turns."""
    repaired, report = repair(turns)
    every = conversations.select("conv_id").where("conv_id is not null").distinct().join(report, "conv_id", "left").join(chat_digests(repaired), "conv_id", "left")
    return every.fillna(0).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
