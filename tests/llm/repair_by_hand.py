"""Reference conversation repair that searches edit sequences ordered by cost, then audit string."""

from __future__ import annotations

import heapq
import re
from hashlib import sha256
from itertools import pairwise

ROLES = ("user", "assistant")


def get_role_initials(rows):
    return "".join(role[:1] or "-" for role, *_ in rows)


def find_min_cost_repair(rows):
    """Return the minimum cost, audit string and repaired turns for (role, text, defect) rows."""
    heap = [(0, "", 0, ())]
    while True:
        cost, audit, offset, repaired = heapq.heappop(heap)
        if offset == len(rows) and re.fullmatch(
            "(s?(ua)+)?", get_role_initials(repaired)
        ):
            return cost, audit, repaired
        edits = [(2, "I", 0, [(role, "")]) for role in ROLES]
        for role, text, defect in rows[offset : offset + 1]:
            edits.append((3, "D", 1, []))
            if defect in (None, "truncated"):
                edits.append((bool(defect), "K", 1, [(role, text)]))
                edits += [
                    (2 + bool(defect), "R", 1, [(new_role, text)]) for new_role in ROLES
                ]
        for edit_cost, opcode, consumed, new_turns in edits:
            if re.fullmatch("s?(ua)*u?", get_role_initials((*repaired, *new_turns))):
                heapq.heappush(
                    heap,
                    (
                        cost + edit_cost,
                        audit + opcode,
                        offset + consumed,
                        (*repaired, *new_turns),
                    ),
                )


def report(rows):
    """Return the expected repair report for one conversation's (turn, role, text) rows."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    annotated = []
    messages = [row[1:] for row in rows]
    for index, (role, text) in enumerate(messages):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        defects = {
            "blank": not non_whitespace,
            "duplicate": (role, text) in messages[:index],
            "truncated": non_whitespace and non_whitespace[-1] not in ".!?",
        }
        annotated.append(
            (role, text, next((name for name in defects if defects[name]), None))
        )
    turns = {row[0] for row in rows} - {None}
    cost, audit, repaired = find_min_cost_repair(annotated)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(
            sum(row[2] == name for row in annotated)
            for name in ("blank", "duplicate", "truncated")
        ),
        sum(
            a + b not in ("su", "ua", "au")
            for a, b in pairwise(get_role_initials(messages))
        ),
        cost,
        audit,
        sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest(),
    )
