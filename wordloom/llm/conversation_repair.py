"""Repairing the structure of conversations with the fewest edits.

A well-formed conversation is empty, or has an optional system turn and then pairs of a user's and an
assistant's turn. Faulty turns and a broken order of roles are mended by four edits: ``K`` keeps a turn,
``R`` gives it the role that is due, ``D`` deletes it and ``I`` inserts an empty turn.

The cheapest edits are found by iterative-deepening A*: a depth-first search tries the edits in
alphabetical order within a bound on their cost, and the bound rises to the least cost that exceeded it.
States that failed are remembered with what they would have cost at least. The first complete
path is the answer, and of equally cheap ones the alphabetically least.

Long conversations are cut into pieces of a few turns, which are searched side by side for every way in and
out. The pieces' answers are then joined in order; no task holds a whole conversation's texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.common import share_package
from wordloom.sources.sinks import materialize

WHITE_SPACE = " \t\n\x0b\f\r"
SENTENCE_ENDS = (".", "!", "?")
CHANGE_ROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Where a conversation stands, and the role that is due there. DONE: complete, with nothing to follow.
START, INTRODUCED, ASKED, ANSWERED, DONE = range(5)
DUE = {START: "user", INTRODUCED: "user", ASKED: "assistant", ANSWERED: "user"}
#: Where a turn leads, by the first letter of its role.
STEPS = {(START, "s"): INTRODUCED, (START, "u"): ASKED, (INTRODUCED, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
LEGAL_PAIRS = {"su", "ua", "au"}
#: Turns and bytes of text that one piece holds at most (or one longer turn).
PIECE_TURNS, PIECE_BYTES = 32, 4_000_000

PIECES = ("conv_id long, piece long, roles array<string>, texts array<string>, faults string, illegal long, "
          "first string, last string, ways array<struct<entry:int,exit:int,cost:long,edits:string>>")


def cheapest_edits(initials: list[str], faults: str, entry: int = START, goal: int = DONE) -> tuple[int, str]:
    """``(cost, edits)`` of the cheapest way from ``entry`` to ``goal`` over all turns; ties alphabetically.

    ``initials``: the roles' first letters; ``faults``: a letter per turn, ``b``lank, ``d``uplicate, ``t``runcated
    or a dot. Blank and duplicate turns must go; a truncated one that stays costs extra. Unless the
    goal is DONE, nothing is inserted after the last turn. The goal must be reachable.
    """
    n = len(initials)
    rest = [0] * (n + 1)  # what the remaining turns cost at least, whatever their order
    for i in reversed(range(n)):
        known = initials[i] in ("s", "u", "a")
        rest[i] = rest[i + 1] + (DELETE if faults[i] in "bd" else min(DELETE, (not known) * CHANGE_ROLE + (faults[i] == "t") * TRUNCATED))
    failed: dict[tuple[int, int], int] = {}
    dearest = n * DELETE + TRUNCATED + 2 * INSERT  # deleting nearly all turns leads everywhere

    def edits(i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        if i < n:
            yield "D", DELETE, i + 1, state
        if i < n or goal == DONE:
            yield "I", INSERT, i, STEPS[state, DUE[state][0]]
        if i < n and faults[i] not in "bd":
            extra = TRUNCATED if faults[i] == "t" else 0
            if (state, initials[i]) in STEPS:
                yield "K", extra, i + 1, STEPS[state, initials[i]]
            yield "R", CHANGE_ROLE + extra, i + 1, STEPS[state, DUE[state][0]]

    def search(i: int, state: int, left: int) -> str | None:
        if i == n and (state in (START, ANSWERED) if goal == DONE else state == goal):
            return ""
        least = None
        for edit, cost, then, after in edits(i, state):
            needed = cost + failed.get((then, after), rest[then])
            if needed <= left:
                found = search(then, after, left - cost)
                if found is not None:
                    return edit + found
                needed = cost + failed[then, after]
            least = needed if least is None else min(least, needed)
        failed[i, state] = max(failed.get((i, state), 0), dearest + 1 if least is None else least)
        return None

    bound = rest[0]
    while (found := search(0, entry, bound)) is None:
        bound = failed[0, entry]
        if bound > dearest:
            raise ValueError(f"state {goal} cannot be reached from {entry}")
    return bound, found


def _ways(initials: list[str], faults: str, begins: bool, ends: bool) -> list[dict]:
    """The cheapest edits of a piece for every way in and out that a conversation may take there."""
    opening = any(r == "s" and f not in "bd" for r, f in zip(initials, faults))
    ways = []
    for entry in (START,) if begins else (START, INTRODUCED, ASKED, ANSWERED):
        exits = [ASKED, ANSWERED]
        if entry == INTRODUCED or entry == START and opening:
            exits.append(INTRODUCED)
        if entry == START:
            exits.append(START)
        for goal in (DONE,) if ends else exits:
            cost, edits = cheapest_edits(initials, faults, entry, goal)
            ways.append({"entry": entry, "exit": goal, "cost": cost, "edits": edits})
    return ways


def faulty_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault, first_turn`` of all turns with an id.

    A null role or text counts as one space. ``fault`` is ``b`` or ``t`` as far as a turn shows it alone, and
    ``first_turn`` is when the same role first said the same text.
    """
    rows = share_package(turns).where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    said = F.rtrim("text", F.lit(WHITE_SPACE))
    rows = rows.withColumn("fault", F.when(said == "", "b").when(~F.right(said, F.lit(1)).isin(*SENTENCE_ENDS), "t").otherwise("."))
    rows = rows.withColumns({"h1": F.xxhash64("role", "text"), "h2": F.xxhash64("text", "role")})
    # Nulls come first within a struct.
    first = rows.groupBy("conv_id", "h1", "h2").agg(F.min(F.struct("turn"))["turn"].alias("first_turn"))
    return rows.join(first, ["conv_id", "h1", "h2"]).drop("h1", "h2")


def conversation_pieces(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """All conversations cut into pieces, in order, each with its cheapest edits for every way in and out."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        schema = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("roles", pa.list_(pa.string())),
                            ("texts", pa.list_(pa.string())), ("faults", pa.string()), ("illegal", pa.int64()),
                            ("first", pa.string()), ("last", pa.string()),
                            ("ways", pa.list_(pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])))])
        out, out_bytes = [], 0
        held, held_bytes, begins, before = [], 0, False, None

        def piece(ends: bool) -> dict:
            roles, texts, faults = zip(*held)
            initials = [r[:1] for r in roles]
            return {"conv_id": before[0], "piece": number, "roles": roles, "texts": texts, "faults": "".join(faults),
                    "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
                    "first": initials[0], "last": initials[-1], "ways": _ways(initials, "".join(faults), begins, ends)}

        for batch in batches:
            for conv, turn, role, text, fault, first in zip(*(batch[c].to_pylist() for c in (
                    "conv_id", "turn", "role", "text", "fault", "first_turn"))):
                changes = before is not None and conv != before[0]
                if held and (changes or len(held) == piece_turns or held_bytes > PIECE_BYTES):
                    out.append(piece(changes))
                    out_bytes += held_bytes
                    number, held, held_bytes, begins = number + 1, [], 0, False
                    if len(out) == 2_000 or out_bytes > PIECE_BYTES:
                        yield pa.RecordBatch.from_pylist(out, schema)
                        out, out_bytes = [], 0
                begins = begins or changes
                repeated = turn != first or (conv, turn, role, text) == before
                held.append((role, text, "d" if repeated and fault != "b" else fault))
                held_bytes += len(text)
                before = (conv, turn, role, text)
        if held:
            out.append(piece(False))
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)

    order = ("conv_id", "turn", "role", "text")
    return faulty_turns(turns).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut, PIECES)


def chosen_edits(pieces: DataFrame) -> DataFrame:
    """``conv_id, piece, state, edits, cost, illegal``: what each piece does in its conversation's cheapest repair.

    ``state`` is where the conversation stands before the piece.
    The pieces of a conversation pass one after the other, without their texts. For each state only the best way
    there is remembered. ``rank`` keeps the alphabetical order of these ways, so that they need not be compared again.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("state", pa.int32()), ("edits", pa.string()),
                            ("cost", pa.int64()), ("illegal", pa.int64())])
        conv, best, last = None, {}, None

        def finish() -> list[dict]:
            tails = {state: cheapest_edits([], "", state) for state in best if state != DONE}
            total = {state: (cost + tails.get(state, (0, ""))[0], rank, state) for state, (cost, rank, _) in best.items()}
            state = min(total.values())[2]
            tail, chain, found = tails.get(state, (0, "")), best[state][2], []
            while chain:
                chain, number, entry, edits, cost, illegal = chain
                found.append({"conv_id": conv, "piece": number, "state": entry, "edits": edits + tail[1], "cost": cost + tail[0], "illegal": illegal})
                tail = (0, "")
            return found

        out = []
        for batch in batches:
            for row in batch.to_pylist():
                if row["conv_id"] != conv:
                    if best:
                        out += finish()
                    conv, best, last = row["conv_id"], {START: (0, 0, None)}, None
                illegal = row["illegal"] + (last is not None and last + row["first"] not in LEGAL_PAIRS)
                found = {}
                for way in row["ways"]:
                    if way["entry"] in best:
                        cost, rank, chain = best[way["entry"]]
                        reached = (cost + way["cost"], rank, way["edits"], chain, way["cost"], way["entry"])
                        if way["exit"] not in found or reached[:3] < found[way["exit"]][:3]:
                            found[way["exit"]] = reached
                order = {key: i for i, key in enumerate(sorted((rank, edits) for _, rank, edits, *_ in found.values()))}
                best = {state: (total, order[rank, edits], (chain, row["piece"], entry, edits, cost, illegal))
                        for state, (total, rank, edits, chain, cost, entry) in found.items()}
                last = row["last"]
            for start in range(0, len(out), 10_000):
                yield pa.RecordBatch.from_pylist(out[start:start + 10_000], schema)
            out = []
        if best:
            out = finish()
        for start in range(0, len(out), 10_000):
            yield pa.RecordBatch.from_pylist(out[start:start + 10_000], schema)

    slim = pieces.select("conv_id", "piece", "illegal", "first", "last", "ways")
    return slim.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(
        join, "conv_id long, piece long, state int, edits string, cost long, illegal long")


def repaired_pieces(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """The repaired conversations, a piece of some turns in each row, in the order of ``piece``.

    ``turns``: ``conv_id, turn, role, text``. Turns are taken in order of ``turn`` (nulls first), those of one number
    by role and text. Null roles and texts count as one space, rows without a ``conv_id`` are left out
    and further columns are ignored. Blank and duplicate turns are always deleted.

    Output: ``conv_id, piece, faults`` (a letter per original turn), ``edits``, their ``cost``, ``illegal`` (neighbouring
    turns whose roles may not follow each other) and the repaired ``turns`` as structs of ``role, text``.
    """
    pieces = materialize(conversation_pieces(turns, piece_turns), "conversation_pieces")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repaired = []
            for roles, texts, all_edits, state in zip(*(batch[c].to_pylist() for c in ("roles", "texts", "edits", "state"))):
                given, turns = iter(zip(roles, texts)), []
                for edit in all_edits:
                    role, text = next(given) if edit != "I" else ("", "")
                    if edit != "D":
                        role = role if edit == "K" else DUE[state]
                        state = STEPS[state, role[:1]]
                        turns.append({"role": role, "text": text})
                repaired.append(turns)
            kept = [batch[c] for c in ("conv_id", "piece", "faults", "edits", "cost", "illegal")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(repaired, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))],
                                             ["conv_id", "piece", "faults", "edits", "cost", "illegal", "turns"])

    return pieces.drop("illegal").join(chosen_edits(pieces), ["conv_id", "piece"]).mapInArrow(
        apply, "conv_id long, piece long, faults string, edits string, cost long, illegal long, turns array<struct<role:string,text:string>>")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """What was wrong in each conversation, how it is repaired and a digest of the result; see ``repaired_pieces``.

    Output: ``conv_id``; ``gaps``, the numbers missing between the first and the last turn; how many turns are
    ``blank``, ``duplicate`` or ``truncated`` (the first of these counts); ``illegal`` pairs of neighbours; the repair's
    ``cost`` and its edits (``audit``); and ``repaired_sha256`` of the repaired turns, ``role:text`` joined by line feeds.
    Conversations that only the table ``conversations`` (``conv_id``) holds have no turns: zeros and empty texts.

    A digest and a list of edits can only be made in order, so a conversation's turns pass through one
    task here, piece by piece.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
        conv, counts, audit, text, begun = None, [0] * 5, [], hashlib.sha256(), False

        def rows(found: list[tuple]) -> pa.RecordBatch:
            types = [pa.int64()] * 6 + [pa.string()] * 2
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["conv_id"] != conv:
                    if conv is not None:
                        found.append((conv, *counts, "".join(audit), text.hexdigest()))
                    conv, counts, audit, text, begun = row["conv_id"], [0] * 5, [], hashlib.sha256(), False
                new = [row["faults"].count(f) for f in "bdt"] + [row["illegal"], row["cost"]]
                counts = [a + b for a, b in zip(counts, new)]
                audit.append(row["edits"])
                for turn in row["turns"]:
                    text.update(("\n" * begun + f"{turn['role']}:{turn['text']}").encode())
                    begun = True
            if found:
                yield rows(found)
        if conv is not None:
            yield rows([(conv, *counts, "".join(audit), text.hexdigest())])

    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    repaired = repaired_pieces(turns, piece_turns).repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(
        digest, f"conv_id long, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
    numbers = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"), "turn").count()
    gaps = numbers.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        gaps = named.join(gaps, "conv_id", "left")
    return gaps.join(repaired, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", *counts[:4], "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
