"""Repair of conversations whose turns were lost, emptied, cut short, repeated or given to the wrong speaker.

A conversation is sound if its roles read: perhaps a system turn, then user
and assistant in turn, the assistant last.  Each turn is kept, given to the
other speaker or deleted, and empty turns may be inserted; every edit has a
cost.  The repair is the cheapest series of edits, the first in ASCII order
among equals.

The search is iterative-deepening A*: depth first, edits in ASCII order, never
beyond a bound on the cost.  When nothing is found, the bound rises to the
least cost that exceeded it.  A table keeps for each state (turns read, last
role written) the least cost that it is known to need, so that a failed state
is entered again only with more to spend.  States near the end are settled
first; a search from further ahead stops as soon as it reaches one, which keeps the
time in proportion to the number of turns.

No task holds the texts of a conversation.  The search reads a few bytes for
each turn; then the turns stream past once more in order, and the edits are
applied to them one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
_REROLE_COST, _DELETE_COST, _INSERT_COST, _TRUNCATED_COST = 3, 4, 3, 3
#: The role that follows each last role (the first letter; none at the start), and all such states in a fixed order.
_FOLLOWING = {"": "u", "s": "u", "u": "a", "a": "u"}
_LAST = list(_FOLLOWING)
_ROLES = {"u": "user", "a": "assistant"}
#: Turns between two places from which all states are settled ahead of the main search.
_STEP = 8
_SPACE = r"\x20\x09-\x0D"


class _Repair:
    """The search over one conversation; ``turns`` has a role's first letter and a fault for each turn."""

    def __init__(self, turns: list[tuple[str, str]]):
        self.turns = turns
        # The least cost that is known to be needed, for each number of turns read and each last role.
        self.least = [0] * (4 * len(turns) + 4)
        self.settled: set[int] = set()

    def _edits(self, state: int) -> Iterator[tuple[str, int, int]]:
        """The edits possible in a state, in ASCII order, with their costs and the states that they lead to."""
        place, last = divmod(state, 4)
        following = _FOLLOWING[_LAST[last]]
        written = _LAST.index(following)
        if place == len(self.turns):
            yield INSERT, _INSERT_COST, 4 * place + written
            return
        role, fault = self.turns[place]
        yield DELETE, _DELETE_COST, state + 4
        yield INSERT, _INSERT_COST, 4 * place + written
        if fault in ("", "truncated"):
            stays = _TRUNCATED_COST if fault else 0
            if role == following or (role == "s" and last == 0):
                yield KEEP, stays, 4 * place + 4 + _LAST.index(role)
            yield REROLE, _REROLE_COST + stays, 4 * place + 4 + written

    def _accepts(self, state: int) -> bool:
        return state // 4 == len(self.turns) and _LAST[state % 4] in ("", "a")

    def _within(self, start: int, bound: int, whole: bool) -> str | None:
        """The first edits in ASCII order that end the conversation within the bound.

        Unless ``whole``, they may stop at a settled state.  Without such
        edits, the start's least cost rises above the bound.
        """
        if self._accepts(start):
            return ""
        path = []
        # Each open state with its edits left to try, the cost left, the cost of getting there and the least cost found.
        open_states = [[start, self._edits(start), bound, 0, None]]
        while open_states:
            state, edits, left, reached, least = open_states[-1]
            for letter, cost, following in edits:
                needed = cost + self.least[following]
                if needed <= left:
                    path.append(letter)
                    if self._accepts(following) or (not whole and following in self.settled):
                        return "".join(path)
                    open_states.append([following, self._edits(following), left - cost, cost, None])
                    break
                least = open_states[-1][4] = needed if least is None else min(least, needed)
            else:
                self.least[state] = max(self.least[state], least)
                open_states.pop()
                if open_states:
                    path.pop()
                    needed, before = reached + self.least[state], open_states[-1][4]
                    open_states[-1][4] = needed if before is None else min(before, needed)
        return None

    def _settle(self, state: int, whole: bool = False) -> str:
        while (path := self._within(state, self.least[state], whole)) is None:
            pass
        self.settled.add(state)
        return path

    def cheapest(self) -> tuple[int, str]:
        """The cost of the cheapest edits and their letters."""
        for place in range(len(self.turns) - 1, -1, -1):
            fault, states = self.turns[place][1], slice(4 * place, 4 * place + 4)
            after = min(self.least[states.stop : states.stop + 4])
            self.least[states] = [after + (_TRUNCATED_COST if fault == "truncated" else _DELETE_COST if fault else 0)] * 4
            if place % _STEP == 0:
                for state in range(states.start, states.stop):
                    self._settle(state)
        path = self._settle(0, whole=True)
        return self.least[0], path


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the cheapest repair.

    Each turn is the first letter of its role and its fault: ``blank``,
    ``duplicate``, ``truncated`` or nothing.
    """
    return _Repair(turns).cheapest()


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Each conversation's rows one after the other in one partition, by turn, then role and text."""
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("digest")]
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, *order)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], names: str) -> Iterator[pa.RecordBatch]:
    """Rows of numbers and texts as batches; ``names`` marks the texts with a ``$``."""
    columns = [(name.strip("$"), pa.string() if "$" in name else pa.int64()) for name in names.split()]
    for part in batched(rows, 1000):
        arrays = [pa.array(values, kind) for values, (_, kind) in zip(zip(*part), columns)]
        yield pa.RecordBatch.from_arrays(arrays, [name for name, _ in columns])


def _typed(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit(" ")) for name in ("role", "text"))
    digest = F.unhex(F.md5(text))
    return turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"), digest.alias("digest")
    )


def audited_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or
    text counts as one space, other columns are ignored.  Turns are ordered by
    ``turn``, missing numbers first, ties by role and text.  A turn is blank
    if its text has only white space, a duplicate if an earlier turn has the
    same role and text, and truncated if the text doesn't end in ``.``, ``!`` or
    ``?``; only the first that applies counts.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and
    the last), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (turns
    whose role can't follow the one before), ``cost`` and ``audit``, the
    edits' letters: K keep, R other speaker, D delete, I insert.  An empty table
    gives an empty result.
    """

    def audit(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            found, seen, numbers, first, last = [], set(), 0, None, None
            for _, number, role, digest, fault in own:
                if fault != "blank" and (role, digest) in seen:
                    fault = "duplicate"
                seen.add((role, digest))
                if number is not None and number != last:
                    first, last, numbers = number if first is None else first, number, numbers + 1
                found.append((role[:1], fault))
            faults = [fault for _, fault in found]
            gaps = last - first + 1 - numbers if numbers else 0
            illegal = sum(before[0] + after[0] not in ("su", "ua", "au") for before, after in zip(found, found[1:]))
            yield conv_id, gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, *cheapest_edits(found)

    fault = (
        F.when(~F.col("text").rlike(f"[^{_SPACE}]"), "blank")
        .when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), "truncated")
        .otherwise("")
    )
    marked = _typed(turns).select("conv_id", "turn", "role", "digest", fault.alias("fault"))
    return _in_order(marked).mapInArrow(
        lambda batches: _batches(audit(_rows(batches)), "conv_id gaps blank duplicate truncated illegal cost $audit"),
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string",
    )


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after the edits of :func:`audited_conversations`: ``conv_id``, ``place`` from 0, ``role`` and ``text``.

    The turns of a conversation come one after the other in one partition.
    Conversations of which nothing is left give no rows.
    """

    def repair(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            place, last = 0, ""
            for letter in next(own)[4]:
                role, text = _ROLES[_FOLLOWING[last]], ""
                if letter != INSERT:
                    _, _, old_role, text, _ = next(own)
                    role = old_role if letter == KEEP else role
                if letter != DELETE:
                    yield conv_id, place, role, text
                    place, last = place + 1, role[0]

    plans = audits.select("conv_id", "audit").withColumn("order", F.lit(0))
    both = _typed(turns).withColumn("order", F.lit(1)).unionByName(plans, allowMissingColumns=True)
    columns = _in_order(both, "order").select("conv_id", "order", "role", "text", "audit")
    return columns.mapInArrow(
        lambda batches: _batches(repair(_rows(batches)), "conv_id place $role $text"),
        "conv_id long, place long, role string, text string",
    )


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its ``role:text`` lines, for the result of :func:`repaired_turns`."""

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            total = sha256()
            for _, place, role, text in own:
                total.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conv_id, total.hexdigest()

    return repaired.mapInArrow(
        lambda batches: _batches(digest(_rows(batches)), "conv_id $repaired_sha256"), "conv_id long, repaired_sha256 string"
    )
