"""Repair the turn structure of chat conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn.  Turns can be kept, given another role, deleted, or inserted.  All
edits of a conversation form a lattice of places and roles; a search from both of
its ends finds the cheapest way through.  Long conversations are searched in pieces
whose ways are then joined, so no task holds a lattice of unbounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from .storage import stored

NOT_SPACE = r"[^\x20\x09-\x0D]"
EDGES = " \t\n\x0b\x0c\r"
RELABEL, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
# Turns that are searched at once.
PIECE = 1000
# What a conversation can have reached: nothing yet, or a turn of one of the roles.
START, SYSTEM, USER, ASSISTANT = range(4)
SOUND_ENDS = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_LETTERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

Way = tuple[int, str]
Node = tuple[int, int]


def _edits(code: str, reached: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn after ``reached``: letter, cost, and what is reached then.

    ``code`` is ``-`` for a turn that must go, else the initial of its role (``x``
    for others), in upper case if its text is unfinished.
    """
    yield "D", DELETE, reached
    if code != "-":
        extra = UNFINISHED if code.isupper() else 0
        role = _LETTERS.get(code.lower())
        if role == _NEXT[reached] or (role, reached) == (SYSTEM, START):
            yield "K", extra, role
        yield "R", RELABEL + extra, _NEXT[reached]


def _onward(codes: str, node: Node) -> list[tuple[str, int, Node]]:
    place, reached = node
    steps = [("I", INSERT, (place, _NEXT[reached]))]
    if place < len(codes):
        steps += [(letter, cost, (place + 1, role))
                  for letter, cost, role in _edits(codes[place], reached)]
    return steps


def _back(codes: str, node: Node) -> list[tuple[str, int, Node]]:
    places = (node[0],) if node[0] == 0 else (node[0], node[0] - 1)
    return [(letter, cost, (place, reached)) for place in places for reached in range(4)
            for letter, cost, to in _onward(codes, (place, reached)) if to == node]


@lru_cache(maxsize=1 << 16)
def cheapest_way(codes: str, start: int, ends: tuple[int, ...]) -> Way | None:
    """Cost and audit of the cheapest edits of ``codes`` that lead from ``start`` to
    one of ``ends``; of equal costs the audit that sorts first.

    Two searches, each settling the cheapest node next, run towards each other until
    every crossing that could still match the best cost is known.  Keeping a turn
    costs nothing, so among equal costs each search settles its nearer places first.
    """
    sides = (_onward, 1), (_back, -1)
    settled: tuple[dict[Node, Way], ...] = ({}, {})
    heaps: tuple[list, ...] = ([(0, 0, "", (0, start))],
                               [(0, -len(codes), "", (len(codes), end)) for end in ends])
    best = (0, "") if not codes and start in ends else None

    def settle(side: int) -> None:
        nonlocal best
        cost, _, audit, node = heappop(heaps[side])
        if node in settled[side]:
            return
        settled[side][node] = cost, audit
        steps, sign = sides[side]
        for letter, price, other in steps(codes, node):
            way = cost + price, audit + letter if side == 0 else letter + audit
            heappush(heaps[side], (way[0], sign * other[0], way[1], other))
            if other in settled[1 - side]:
                far = settled[1 - side][other]
                whole = way[0] + far[0], way[1] + far[1] if side == 0 else far[1] + way[1]
                best = whole if best is None else min(best, whole)

    settle(0)
    for _ in ends:
        settle(1)
    while all(heaps) and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        settle(0 if heaps[0][0][0] <= heaps[1][0][0] else 1)
    return best


def join_ways(pieces: Iterable[list[dict]]) -> tuple[int, list[dict]]:
    """The cheapest way through all pieces of one conversation, in their order.

    A piece is its list of ways, each with ``start``, ``end``, ``cost`` and ``audit``.
    Returns the whole cost and the way taken in each piece.
    """
    reached: dict[int, tuple[int, str, list[dict]]] = {START: (0, "", [])}
    for ways in pieces:
        onward: dict[int, tuple[int, str, list[dict]]] = {}
        for way in ways:
            if way["start"] in reached:
                cost, audit, taken = reached[way["start"]]
                whole = cost + way["cost"], audit + way["audit"]
                if way["end"] not in onward or whole < onward[way["end"]][:2]:
                    onward[way["end"]] = *whole, [*taken, way]
        reached = onward
    cost, _, taken = min((reached[end] for end in SOUND_ENDS if end in reached), key=lambda w: w[:2])
    return cost, taken


def repaired_places(codes: str, start: int, audit: str) -> list[dict]:
    """The turns that ``audit`` leaves: the 0-based place in ``codes`` (None if
    inserted) and the new role (None if kept)."""
    place, reached, turns = 0, start, []
    for letter in audit:
        if letter != "D":
            kept = _LETTERS[codes[place].lower()] if letter == "K" else _NEXT[reached]
            turns.append({"place": None if letter == "I" else place,
                          "role": None if letter == "K" else ROLES[kept]})
            reached = kept
        place += letter != "I"
    return turns


_WAY = StructType().add("start", "integer").add("end", "integer").add("cost", "long").add("audit", "string")
_ROUTE = StructType().add("cost", "long").add("taken", ArrayType(_WAY))
_PLACE = StructType().add("place", "integer").add("role", "string")


def _ways(codes: Column, piece: Column) -> Column:
    """All ways through a piece; the first piece of a conversation begins at its start."""

    def through(text: str, number: int) -> list[dict]:
        return [{"start": start, "end": end, "cost": way[0], "audit": way[1]}
                for start in ((START,) if number == 0 else range(4)) for end in range(4)
                if (way := cheapest_way(text, start, (end,)))]

    @F.arrow_udf(ArrayType(_WAY))
    def ways(codes: pa.Array, piece: pa.Array) -> pa.Array:
        return pa.array(list(map(through, codes.to_pylist(), piece.to_pylist())),
                        to_arrow_type(ArrayType(_WAY)))

    return ways(codes, piece)


def _route(pieces: Column) -> Column:
    """The cheapest way through all pieces of a conversation."""

    @F.arrow_udf(_ROUTE)
    def route(pieces: pa.Array) -> pa.Array:
        return pa.array([dict(zip(("cost", "taken"), join_ways(ways))) for ways in pieces.to_pylist()],
                        to_arrow_type(_ROUTE))

    return route(pieces)


def _places(codes: Column, start: Column, audit: Column) -> Column:
    """The turns of a piece that its part of the audit leaves."""

    @F.arrow_udf(ArrayType(_PLACE))
    def places(codes: pa.Array, start: pa.Array, audit: pa.Array) -> pa.Array:
        return pa.array(list(map(repaired_places, codes.to_pylist(), start.to_pylist(),
                                 audit.to_pylist())), to_arrow_type(ArrayType(_PLACE)))

    return places(codes, start, audit)


def checked_turns(conversations: DataFrame) -> DataFrame:
    """Every turn with its ``place`` in its conversation (from 0), its first ``fault``
    (``blank``, ``duplicate``, ``truncated`` or null) and whether it can't follow
    the turn before it (``illegal``).

    Turns are ordered by ``turn``, nulls first, then by role and text.  A null role or
    text is read as one space.  Rows without a ``conv_id`` are left out.
    """
    rows = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    initial = F.substring("role", 1, 1)
    placed = rows.select(
        "*", (F.row_number().over(order) - 1).alias("place"),
        F.concat(F.lag(initial).over(order), initial).alias("pair"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    last = F.substring(F.rtrim("text", F.lit(EDGES)), -1, 1)
    return placed.select(
        "conv_id", "turn", "place", "role", "text", "new_turn",
        F.when(~F.regexp_like("text", F.lit(NOT_SPACE)), "blank").when(seen, "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated").alias("fault"),
        (~F.coalesce(F.col("pair").isin("su", "ua", "au"), F.lit(True))).alias("illegal"))


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns of all conversations, and a report on each conversation.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    not read.  Blank and duplicate turns are always deleted.  Repaired turns have
    ``conv_id``, ``piece`` and ``step`` (their order), ``role`` and ``text``; inserted ones have
    an empty text.  The report has, per ``conv_id``:

    * ``gaps``: turn numbers missing between the least and the greatest;
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault;
    * ``illegal``: turns that can't follow the one before;
    * ``cost`` and ``audit`` of the cheapest repair: K for a turn kept, R for one with
      a new role, D for one deleted and I for one inserted, in order.

    See ``checked_turns`` for nulls and ties.
    """
    turns = stored(checked_turns(conversations), "checked-turns")
    role = F.substring("role", 1, 1)
    role = F.when(role.isin(*_LETTERS), role).otherwise("x")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "-")
            .when(F.col("fault") == "truncated", F.upper(role)).otherwise(role))
    piece = F.floor(F.col("place") / PIECE).cast("int")
    ordered = F.array_sort(F.collect_list(F.struct("place", code.alias("code"))))
    pieces = (turns.groupBy("conv_id", piece.alias("piece"))
              .agg(F.array_join(F.transform(ordered, lambda turn: turn["code"]), "").alias("codes")))
    ways = stored(pieces.withColumn("ways", _ways("codes", "piece")), "ways-through-pieces")
    in_order = F.array_sort(F.collect_list(F.struct("piece", "ways")))
    routes = stored(ways.groupBy("conv_id").agg(
        F.transform(in_order, lambda piece: piece["ways"]).alias("ways"))
        .select("conv_id", _route("ways").alias("route")).select("conv_id", "route.*"), "repairs")

    taken = routes.select("conv_id", F.posexplode("taken").alias("piece", "way"))
    steps = (ways.join(taken, ["conv_id", "piece"])
             .select("conv_id", "piece",
                     F.posexplode(_places("codes", "way.start", "way.audit")).alias("step", "to"))
             .select("conv_id", "piece", "step", F.col("to.role").alias("new_role"),
                     (F.col("to.place") + F.col("piece") * PIECE).alias("place")))
    repaired = (steps.join(turns.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left")
                .select("conv_id", "piece", "step", F.coalesce("new_role", "role").alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")))

    spread = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    counts = turns.groupBy("conv_id").agg(
        F.coalesce(spread, F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"))
    audit = F.array_join(F.transform("taken", lambda way: way["audit"]), "")
    return repaired, counts.join(routes.select("conv_id", "cost", audit.alias("audit")), "conv_id")
