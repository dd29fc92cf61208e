"""Chat formatting with the cheapest repair of a conversation's roles.

Legal conversations are described by an automaton: an optional system turn,
then user and assistant in turn. Every given turn may be kept, relabelled or
merged into the turn before it, and empty turns may be inserted; dynamic
programming over the automaton's states finds the cheapest way to a legal
sequence, which is then rendered.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache, reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylake.llm.tables import stored

ROLES = {"s": "system", "u": "user", "a": "assistant"}
START = "-"
#: The roles that may follow each state, and the states a conversation may end in.
NEXT = {START: "su", "s": "u", "u": "a", "a": "u"}
FINAL = "ua"
MERGE, INSERT, RELABEL, NAME = 2, 3, 5, 1  # NAME: give a role to a turn without one
NEVER = 10**9
#: The cheapest way through a stretch of turns, by the states before and after it: its
#: cost, its place among the ways to the same state if costs are equal, whether its
#: first turn merges into the one before, whether all do, and whether the turn open at
#: the end has text from this stretch.
Ways = dict[str, tuple[int, int, bool, bool, bool]]
#: The states before and after a stretch (None: the conversation ends), whether the turn
#: open before it has text, and whether its last turn goes on behind it.
Border = tuple[str, str | None, bool, bool]
GROUP = 1024
OPEN, CLOSE = "<|im_start|>{}\n", "<|im_end|>\n"


def _way(state: str, role: str) -> str:
    """The fewest empty turns to insert between ``state`` and a turn of ``role``."""
    paths = [""]
    while True:
        for path in paths:
            if role in NEXT[path[-1:] or state]:
                return path
        paths = [path + r for path in paths for r in NEXT[path[-1:] or state]]


@lru_cache(maxsize=None)
def _steps(given: str) -> list[tuple[str, str, int, str, bool]]:
    """(state, next state, cost, roles inserted, merged) for a turn whose role is
    ``given`` ("?" for none)."""
    steps = []
    for state in NEXT:
        for role in ROLES:
            cost = 0 if role == given else NAME if given == "?" else RELABEL
            if role == state:
                steps.append((state, role, cost + MERGE, "", True))
            elif not (role == "s" and state != START):
                way = _way(state, role)
                steps.append((state, role, cost + INSERT * len(way), way, False))
    return steps


@lru_cache(maxsize=100_000)
def repair(given: str, start: str = START, end: str | None = None) -> tuple[int, list[tuple[str, bool, str]], str]:
    """Cheapest repair of a string of role letters from state ``start`` to
    ``end`` (None: any final one, an empty user turn being added if need be):
    its cost, (inserted roles, merged, role) of each turn, and the roles added
    at the end. Equal costs are settled by the order of the steps."""
    cost = {start: 0}
    back: list[dict[str, tuple[str, str, bool]]] = []
    for letter in given:
        now: dict[str, int] = {}
        came: dict[str, tuple[str, str, bool]] = {}
        for state, to, price, way, merged in _steps(letter):
            total = cost.get(state, NEVER) + price
            if total < min(now.get(to, NEVER), NEVER):
                now[to], came[to] = total, (state, way, merged)
        cost = now
        back.append(came)
    closing = {s: ("" if s == end or (end is None and s in FINAL) else "u" if end is None else None) for s in cost}
    state = min((s for s in cost if closing[s] is not None), key=lambda s: (cost[s] + INSERT * len(closing[s]), s))
    total, added, turns = cost[state] + INSERT * len(closing[state]), closing[state], []
    for came in reversed(back):
        before, way, merged = came[state]
        turns.append((way, merged, state))
        state = before
    return total, turns[::-1], added


def turn_ways(given: str, has_text: bool) -> Ways:
    """The ways through a single turn whose role letter is ``given``."""
    order = list(NEXT)
    return {state + to: (price, order.index(state), merged, merged, bool(has_text)) for state, to, price, _, merged in _steps(given)}


def join_ways(first: Ways, second: Ways) -> Ways:
    """The cheapest ways through two stretches of turns, one after the other."""
    joined = {}
    for end in ROLES:
        found = []
        for start in NEXT:
            through = [(first[start + mid][0] + second[mid + end][0], second[mid + end][1], mid) for mid in ROLES if start + mid in first and mid + end in second]
            if through:
                cost, rank, mid = min(through)
                a, b = first[start + mid], second[mid + end]
                found.append(((rank, a[1]), start, cost, a[2], a[3] and b[3], b[4] or (b[3] and a[4])))
        for rank, (_, start, *way) in enumerate(sorted(found)):
            joined[start + end] = (way[0], rank, *way[1:])
    return joined


def borders(stretches: list[Ways], start: str = START, end: str | None = None, before: bool = False, goes_on: bool = False) -> list[Border]:
    """How each of several stretches lies in the cheapest repair of them all, which
    leads from ``start`` to ``end`` (None: the conversation ends here)."""
    cost, back = {start: 0}, []
    for ways in stretches:
        best = {to: min((cost[s] + ways[s + to][0], ways[s + to][1], s) for s in cost if s + to in ways) for to in ROLES if any(s + to in ways for s in cost)}
        cost = {to: total for to, (total, _, _) in best.items()}
        back.append({to: state for to, (_, _, state) in best.items()})
    states = [end or min(cost, key=lambda s: (cost[s] + INSERT * (s not in FINAL), s))]
    for came in reversed(back):
        states.append(came[states[-1]])
    states.reverse()
    taken = [ways[a + b] for ways, a, b in zip(stretches, states, states[1:])]
    found = []
    for k, (_, _, _, one_turn, has_text) in enumerate(taken):
        last = k + 1 == len(taken)
        found.append((states[k], end if last else states[k + 1], before, goes_on if last else taken[k + 1][2]))
        before = has_text or (one_turn and before)
    return found


def render(given: str, texts: list[str], start: str = START, end: str | None = None, before: bool = False, goes_on: bool = False) -> dict:
    """The repaired turns as marked text, and what the repair did. A marker
    inside a turn's text is broken by blanks, so that it can't open a turn.

    If the first turn merges into one of an earlier part (which has text if
    ``before``), it gets no opening marker and isn't counted again; if the last
    one ``goes_on`` in the next part, it gets no closing marker."""
    cost, turns, added = repair(given, start, end)
    continued = bool(turns) and turns[0][1]
    out: list[list[str]] = [[start, ""]] if continued else []
    merged = relabelled = inserted = 0
    for letter, text, (way, joins, role) in zip(given, texts, turns):
        out += [[r, ""] for r in way]
        text = text.replace("<|im_", "<| im_")
        if joins:
            has_text = out[-1][1] or (before and continued and len(out) == 1)
            out[-1][1] += ("\n" if has_text and text else "") + text
        else:
            out.append([role, text])
        merged, relabelled, inserted = merged + joins, relabelled + (letter != role), inserted + len(way)
    out += [[r, ""] for r in added]
    marked = "".join(f"{OPEN.format(ROLES[r])}{text}{CLOSE}" for r, text in out)
    return {
        "n_turns": len(out) - continued, "n_merged": merged, "n_relabelled": relabelled, "n_inserted": inserted + len(added), "cost": cost,
        "text": marked[len(OPEN.format(ROLES[start])) if continued else 0 : -len(CLOSE) if goes_on else None],
    }


def format_chats(turns: DataFrame, part_turns: int = 256, group: int = GROUP) -> DataFrame:
    """One row per conversation with its repaired text and the number of turns,
    merges, relabelled and inserted turns, and the repair's cost.

    ``turns`` has conv_id, turn, role, text. A conversation of more than
    ``part_turns`` turns comes in several rows of that many (``part`` 0, 1, ...). The
    repair is that of the whole, yet no task sees more than a part, or the cheapest ways
    through ``group`` parts. The parts' texts joined are that of the whole: a turn that
    goes on over a border has its markers, and counts, where it opens.

    Turns are taken by number, then role and text (in long conversations by the text's
    first characters, then its hash); repeated rows are turns of their own and merge. A
    null or unknown role is given the cheapest one, a null text is empty, a null turn
    number comes first, and turns with a null conv_id are one conversation. An empty
    table gives an empty result. Further columns are not read.
    """
    role = F.lower(F.trim("role"))
    letter = F.when(role.isin(*ROLES.values()), F.substring(role, 1, 1)).otherwise("?")
    rows = turns.select("conv_id", "turn", letter.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    long_ones = stored(rows.groupBy("conv_id").agg(F.count("*").alias("n")).where(F.col("n") > part_turns).select(F.col("conv_id").alias("long_id")), "long-conversations")
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
    short = rows.join(long_ones, is_long, "left_anti").groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("rows"))
    whole = short.select("conv_id", F.lit(0).cast("long").alias("part"), "rows.role", "rows.text", F.lit(START).alias("start"), F.lit(None).cast("string").alias("end"), F.lit(False).alias("before"), F.lit(False).alias("goes_on"))
    if not long_ones.isEmpty():
        parts = _cut(stored(rows.join(long_ones, is_long, "left_semi"), "long-turns"), part_turns)
        whole = whole.unionByName(parts.join(_part_borders(parts, group), ["first", "part"]).drop("first"))

    def show(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                render("".join(given), list(texts), start, end, before, goes_on)
                for given, texts, start, end, before, goes_on in zip(*(batch[c] for c in ("role", "text", "start", "end", "before", "goes_on")))
            ]
            columns = ["n_turns", "n_merged", "n_relabelled", "n_inserted", "cost", "text"]
            yield pd.concat([batch[["conv_id", "part"]].reset_index(drop=True), pd.DataFrame(found, columns=columns)], axis=1)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return whole.mapInPandas(show, f"conv_id {kind}, part long, n_turns long, n_merged long, n_relabelled long, n_inserted long, cost long, text string")


def _cut(rows: DataFrame, part_turns: int) -> DataFrame:
    """(conv_id, first, part, role, text): conversations in parts of ``part_turns``
    turns. ``first`` tells them apart. Turns are sorted by range, so that one
    conversation, turn number or text may fill any number of tasks."""
    keys = ["conv_id", "turn", "role", F.substring("text", 1, 32), F.xxhash64("text"), "row"]
    ordered = rows.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The number has the task in its upper bits and counts the task's rows below.
    numbered = stored(ordered.select("conv_id", "role", "text", F.monotonically_increasing_id().alias("at")), "ordered-turns").withColumn("task", F.shiftright("at", 33))
    runs = numbered.groupBy("conv_id", "task").agg(F.min("at").alias("from"), F.count("*").alias("n"))
    conversation = Window.partitionBy("conv_id")
    before = F.sum("n").over(conversation.orderBy("task")) - F.col("n")
    places = runs.select(F.col("conv_id").alias("id"), F.col("task").alias("of"), F.min("from").over(conversation).alias("first"), (F.col("from") - before).alias("zero"))
    placed = numbered.join(places, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("task") == F.col("of")))
    part = F.floor((F.col("at") - F.col("zero")) / part_turns).alias("part")
    grouped = placed.groupBy("conv_id", "first", part).agg(F.sort_array(F.collect_list(F.struct("at", "role", "text"))).alias("rows"))
    return stored(grouped.select("conv_id", "first", "part", "rows.role", "rows.text"), "conversation-parts")


def _part_borders(parts: DataFrame, group: int) -> DataFrame:
    """(first, part, start, end, before, goes_on) of every part, see ``Border``.

    The ways through neighbouring parts are joined, ``group`` at a time, until one table
    is left for each conversation. The states are then handed down again."""

    def through_turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ways = [reduce(join_ways, map(turn_ways, given, filled)) for given, filled in zip(batch["role"], batch["filled"])]
            yield batch[["first", "part"]].assign(ways=list(map(json.dumps, ways)))

    def through_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(ways=[json.dumps(reduce(join_ways, map(json.loads, inner))) for inner in batch["inner"]])

    def hand_down(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for first, numbers, inner, *border in zip(*(batch[c] for c in ("first", "numbers", "inner", "start", "end", "before", "goes_on"))):
                found += [(first, number, *own) for number, own in zip(numbers, borders(list(map(json.loads, inner)), *border))]
            yield pd.DataFrame(found, columns=["first", "part", "start", "end", "before", "goes_on"])

    filled = F.transform("text", lambda t: t != "").alias("filled")
    level = stored(parts.select("first", "part", "role", filled).mapInPandas(through_turns, "first long, part long, ways string"), "ways")
    levels = []
    while not levels or not level.where("part > 0").isEmpty():
        inner = F.sort_array(F.collect_list(F.struct("part", "ways")))
        grouped = level.groupBy("first", F.floor(F.col("part") / group).alias("above")).agg(inner.alias("rows"))
        grouped = grouped.select("first", F.col("above").alias("part"), F.col("rows.part").alias("numbers"), F.col("rows.ways").alias("inner"))
        levels.append(stored(grouped.mapInPandas(through_parts, "first long, part long, numbers array<long>, inner array<string>, ways string"), "ways"))
        level = levels[-1].select("first", "part", "ways")
    found = level.select("first", "part", F.lit(START).alias("start"), F.lit(None).cast("string").alias("end"), F.lit(False).alias("before"), F.lit(False).alias("goes_on"))
    for level in reversed(levels):
        found = level.join(found, ["first", "part"]).mapInPandas(hand_down, "first long, part long, start string, end string, before boolean, goes_on boolean")
    return found
