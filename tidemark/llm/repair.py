"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A conversation should read: an optional system turn, then pairs of a user and
an assistant turn.  A generalised LR parse finds the cheapest edits.  It
follows all edits at once on a stack that branches; branches with the same
top join again, and the one with the smaller (cost, audit) stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = " \t\n\v\f\r"
ENDINGS = ".!?"
# What may stand before which top of the stack: the initials of system, user and assistant.
SHIFTS = {"": "a", "a": "u", "u": "as", "s": ""}
COMPLETE = ("", "u", "s")
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role: string, text: string>>"
)


class Branch(NamedTuple):
    """One way through the stack: its cost, how its audit sorts, its newest edit and the branch it grew from."""

    cost: int
    order: tuple
    edit: str
    after: "Branch | None"


def _push(tops: dict[str, Branch], top: str, branch: Branch) -> bool:
    """Put ``branch`` under ``top``, unless one with a smaller (cost, audit) is there."""
    if top in tops and tops[top][:2] <= branch[:2]:
        return False
    tops[top] = branch
    return True


def _with_inserts(tops: dict[str, Branch]) -> dict[str, Branch]:
    """Add every branch that inserted turns lead to, and number all branches in the order of their audits."""
    waiting = list(tops)
    while waiting:
        old = tops[top := waiting.pop()]
        for role in SHIFTS[top]:
            if role in ROLES and _push(tops, role, Branch(old.cost + INSERT, ("I", old.order), "I", old)):
                waiting.append(role)
    ranked = sorted(tops, key=lambda top: tops[top].order)
    return {top: tops[top]._replace(order=(rank,)) for rank, top in enumerate(ranked)}


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of ``turns``, pairs of a role's initial and a fault.

    The audit has one letter for each edit: Keep, Rerole, Delete or Insert.
    Of several cheapest repairs the one whose audit sorts first counts.

    Turns are read from the last to the first.  A new edit then stands before
    the audit so far, and two audits compare by it and by the order of what
    follows, however long they are.
    """
    tops = _with_inserts({"": Branch(0, ("", ()), "", None)})
    for initial, fault in reversed(turns):
        before: dict[str, Branch] = {}
        for top, old in tops.items():
            _push(before, top, Branch(old.cost + DELETE, ("D", old.order), "D", old))
            if fault in ("blank", "duplicate"):
                continue
            cost = old.cost + (CUT_OFF if fault == "truncated" else 0)
            for role in SHIFTS[top]:
                if role == initial:
                    _push(before, role, Branch(cost, ("K", old.order), "K", old))
                elif role in ROLES:
                    _push(before, role, Branch(cost + REROLE, ("R", old.order), "R", old))
        tops = _with_inserts(before)
    best = min((tops[top] for top in COMPLETE if top in tops), key=lambda branch: branch[:2])
    cost, audit = best.cost, []
    while best.after is not None:
        audit.append(best.edit)
        best = best.after
    return cost, "".join(audit)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns, pairs of role and text, after the edits of ``audit``."""
    last, repaired, rows = "", [], iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit in "IR":
            role = ROLES["a" if last == "u" else "u"]
        last = role[0]
        repaired.append((role, text))
    return repaired


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn, or an empty text."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(BLANK)
        cut_off = "" if text[-1:] in ENDINGS else "truncated"
        found.append("blank" if not text else "duplicate" if turn in seen else cut_off)
        seen.add(turn)
    return found


def _report(conv_id: int, numbers: list, turns: list[tuple[str, str]]) -> tuple:
    known = {n for n in numbers if not pd.isna(n)}
    found = faults(turns)
    initials = [role[:1] for role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = cheapest_edits(list(zip(initials, found, strict=True)))
    return (
        conv_id, int(max(known) - min(known) + 1 - len(known)) if known else 0,
        *[found.count(fault) for fault in ("blank", "duplicate", "truncated")],
        illegal, cost, audit, apply_edits(turns, audit),
    )


def _reports(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One report per conversation; the rows come sorted, and one conversation is held at a time."""
    names = [column.split()[0] for column in REPORT.split(", ")[:8]] + ["repaired"]
    current, numbers, turns = None, [], []
    for batch in batches:
        done = []
        columns = (batch[c].tolist() for c in ("conv_id", "is_turn", "turn", "role", "text"))
        for conv_id, is_turn, turn, role, text in zip(*columns, strict=True):
            if conv_id != current:
                if current is not None:
                    done.append(_report(current, numbers, turns))
                current, numbers, turns = conv_id, [], []
            if is_turn:
                numbers.append(turn)
                turns.append((role, text))
        yield pd.DataFrame(done, columns=names)
    if current is not None:
        yield pd.DataFrame([_report(current, numbers, turns)], columns=names)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are taken
    by number, nulls first, then by role and text.  ``conversations`` may name
    further ``conv_id`` that have no turns; their repair is empty.

    ``gaps`` counts missing turn numbers.  ``blank``, ``duplicate`` (role and
    text as in an earlier turn) and ``truncated`` (no closing mark) count the
    first fault of each turn.  ``illegal`` counts neighbours whose roles may
    not follow each other.  ``cost`` and ``audit`` are as in ``cheapest_edits``;
    blank and duplicate turns are always deleted.

    A null role or text counts as empty, and rows without ``conv_id`` are left
    out.  Other columns are ignored.  One task takes a conversation whole.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("is_turn"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    if conversations is not None:
        no_turn = [F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text")]
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), *no_turn).distinct())
    sorted_rows = rows.where(F.col("conv_id").isNotNull()).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text"
    )
    return sorted_rows.mapInPandas(_reports, REPORT)
