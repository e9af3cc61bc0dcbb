"""Find structural faults of conversations and repair them with the cheapest edits.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant.  Turns are kept, given another
role, deleted, or inserted without text, each at a price.  Of the cheapest
repairs, the one whose edits read first in ASCII order is taken:

* From the last turn back, every state of the role order gets the cost of the
  cheapest repair of what follows.  All conversations of a batch advance together.
* Edits on a cheapest repair are arcs between states.  They are ranked by the
  first edit, then by the first two, four and so on: a rank over twice as many
  edits is the pair of the ranks here and where the first half leads.
* The least rank begins the repair of a conversation, and the pointers that
  were doubled along with the ranks list its edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Edits in ASCII order, and their prices; a truncated turn that stays costs one more.
EDITS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(4)
PRICES = (3, 2, 0, 2)
TRUNCATED_PRICE = 1

#: What a conversation ends with so far: nothing yet, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FINAL = (START, ASSISTANT)
#: The role that may be put after each state, and the states that a turn with its own role may follow.
PUT = np.array([USER, USER, ASSISTANT, USER])
FOLLOWS = {"s": (SYSTEM, (START,)), "u": (USER, (START, SYSTEM, ASSISTANT)), "a": (ASSISTANT, (USER,))}
ROLES = ("", "system", "user", "assistant")

WHITE_SPACE = " \t\n\v\f\r"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
_NEVER = 1 << 40


def _faults(roles: list[str], texts: list[str]) -> list[int]:
    """The first fault of each turn of one conversation."""
    seen, found = set(), []
    for turn in zip(roles, texts, strict=True):
        said = turn[1].rstrip(WHITE_SPACE)
        found.append(BLANK if not said else DUPLICATE if turn in seen else SOUND if said[-1] in ".!?" else TRUNCATED)
        seen.add(turn)
    return found


def _kept_states(initials: list[str]) -> np.ndarray:
    """For each turn and state, the state that follows if the turn is kept, or -1."""
    rows = {}
    for initial in set(initials):
        target, after = FOLLOWS.get(initial, (-1, ()))
        rows[initial] = [target if state in after else -1 for state in range(4)]
    return np.array([rows[initial] for initial in initials], np.int64).reshape(-1, 4)


def _arc_costs(costs: np.ndarray, keep: np.ndarray, fault: np.ndarray) -> np.ndarray:
    """The cost of every edit of some turns in every state, given the costs of what follows the turn; inserting is left out."""
    out = np.full((len(costs), 4, 4), _NEVER)
    extra = np.where(fault == TRUNCATED, TRUNCATED_PRICE, np.where(fault == SOUND, 0, _NEVER))[:, None]
    out[:, :, DELETE] = costs + PRICES[DELETE]
    out[:, :, KEEP] = np.where(keep < 0, _NEVER, np.take_along_axis(costs, np.maximum(keep, 0), 1)) + PRICES[KEEP] + extra
    out[:, :, REROLE] = costs[:, PUT] + PRICES[REROLE] + extra
    return out


def _with_inserts(costs: np.ndarray) -> np.ndarray:
    """Costs where turns may also be inserted first; two in a row reach every state that can be reached."""
    for _ in range(2):
        costs = np.minimum(costs, costs[:, PUT] + PRICES[INSERT])
    return costs


def cheapest_edits(bounds: np.ndarray, keep: np.ndarray, fault: np.ndarray) -> tuple[np.ndarray, ...]:
    """The cost of each conversation, and its edits in order: conversation, turn, state before, edit.

    ``bounds`` are the conversations' boundaries among the turns, ``keep`` comes from ``_kept_states``.
    """
    sizes = np.diff(bounds)
    place = bounds[:-1] + np.arange(len(sizes))  # each conversation has one place more than turns
    costs = np.zeros((bounds[-1] + len(sizes), 4), np.int64)
    end = np.full(4, _NEVER)
    end[list(FINAL)] = 0
    costs[place + sizes] = _with_inserts(end[None])
    longest = np.argsort(-sizes, kind="stable")
    for back in range(1, int(sizes.max(initial=0)) + 1):
        active = longest[: np.searchsorted(-sizes[longest], -back, side="right")]
        turn, at = bounds[active + 1] - back, place[active] + sizes[active] - back
        costs[at] = _with_inserts(_arc_costs(costs[at + 1], keep[turn], fault[turn]).min(axis=2))

    # Arcs of cheapest repairs: from (place, state) by an edit to (place, state).
    places = np.delete(np.arange(len(costs)), place + sizes)
    prices = np.full((len(costs), 4, 4), _NEVER)
    prices[places] = _arc_costs(costs[places + 1], keep, fault)
    prices[:, :, INSERT] = costs[:, PUT] + PRICES[INSERT]
    tail, state, edit = np.nonzero((prices == costs[:, :, None]) & (costs < _NEVER)[:, :, None])
    conversation = np.searchsorted(place, tail, side="right") - 1
    turn = tail - conversation
    to = np.where(edit == DELETE, state, PUT[state])
    kept = edit == KEEP
    to[kept] = keep[turn[kept], state[kept]]
    first = np.full(costs.size + 1, len(tail))  # the arc that reads first in each state; past the last arc, nothing follows
    first[(tail * 4 + state)[::-1]] = np.arange(len(tail))[::-1]

    pointers = [np.append(first[(tail + (edit != INSERT)) * 4 + to], len(tail))]
    rank = np.append(edit + 1, 0)
    while (pointers[-1] < len(tail)).any():
        rank = np.unique(rank * (rank.max() + 1) + rank[pointers[-1]], return_inverse=True)[1]
        pointers.append(pointers[-1][pointers[-1]])

    opening = np.flatnonzero((tail == place[conversation]) & (state == START))
    opening = opening[np.lexsort((rank[opening], conversation[opening]))]
    path = opening[np.append(True, np.diff(conversation[opening]) != 0)[: len(opening)]]
    step = np.zeros(len(path), np.int64)
    for level, pointer in enumerate(pointers):
        further = pointer[path]
        more = further < len(tail)
        path, step = np.append(path, further[more]), np.append(step, step[more] + (1 << level))
    path = path[np.lexsort((step, conversation[path]))]
    return costs[place, START], conversation[path], turn[path], state[path], edit[path]


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns = batch.column("turns")
        bounds = np.asarray(turns.offsets, np.int64) - turns.offsets[0].as_py() if len(turns) else np.zeros(1, np.int64)
        fields = turns.flatten()
        roles, texts = (fields.field(name).to_pylist() for name in ("role", "text"))
        initials = [role[:1] for role in roles]
        fault = np.array([f for a, b in zip(bounds[:-1], bounds[1:], strict=True) for f in _faults(roles[a:b], texts[a:b])], np.int64)
        pairs = np.array([a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)] + [False] * bool(roles), np.int64)
        pairs[bounds[1:][np.diff(bounds) > 0] - 1] = 0  # a conversation's last turn has no next
        counts = [np.diff(np.append(0, np.cumsum(flags))[bounds]) for flags in (fault == BLANK, fault == DUPLICATE, fault == TRUNCATED, pairs)]
        cost, owner, turn, state, edit = cheapest_edits(bounds, _kept_states(initials), fault)
        audits: list[list[str]] = [[] for _ in cost]
        repaired: list[list[dict]] = [[] for _ in cost]
        for k, row, before, what in zip(owner.tolist(), turn.tolist(), state.tolist(), edit.tolist(), strict=True):
            audits[k].append(EDITS[what])
            if what != DELETE:
                role = roles[row] if what == KEEP else ROLES[PUT[before]]
                repaired[k].append({"role": role, "text": "" if what == INSERT else texts[row]})
        columns = [batch.column("conv"), batch.column("gaps"), *map(pa.array, (*counts, cost)), pa.array(map("".join, audits), pa.string())]
        columns.append(pa.array(repaired, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))))
        yield pa.RecordBatch.from_arrays(columns, ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"])


def repair_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", gone: Column | None = None
) -> DataFrame:
    """One row per conversation: its faults, the ``cost`` and ``audit`` of the cheapest repair, and the ``repaired`` turns.

    ``gaps`` are numbers missing between the first and the last turn, ``illegal`` neighbours whose roles don't follow each
    other.  A turn counts for its first fault: ``blank``, ``duplicate`` (role and text were there before) or ``truncated``
    (doesn't end a sentence); the first two can only be deleted.  ``audit`` has one letter per edit: D(elete), I(nsert),
    K(eep), R(erole).

    Turns are ordered by number, those without one first, then by role and text; repeated rows are repeated turns.  A NULL
    role or text counts as empty.  Only a role's first letter decides its place.  Turns for which ``gone`` holds are left
    out, but their conversation keeps its row.  Rows without a conversation id form one conversation.  A conversation is
    one row of the result, so it is repaired in one task.  Other columns are not read.
    """
    turn = F.struct(F.col(turn_col).cast("long").alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(n) for n, c in (("role", role_col), ("text", text_col))))
    left = turn if gone is None else F.when(~F.coalesce(gone, F.lit(False)), turn)
    chats = turns.select(F.col(conv_col).alias("conv"), left.alias("row")).groupBy("conv").agg(F.sort_array(F.collect_list("row")).alias("turns"))
    numbers = F.array_distinct(F.filter("turns.turn", lambda number: number.isNotNull()))
    # In decimals, as the span of two 64-bit numbers may not fit in one.
    span = F.array_max(numbers).cast("decimal(20,0)") - F.array_min(numbers) + 1 - F.size(numbers)
    gaps = F.when(F.size(numbers) > 0, F.least(span, F.lit(2**63 - 1)).cast("long")).otherwise(F.lit(0))
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    schema = f"conv {chats.schema['conv'].dataType.simpleString()}, {counts}, audit string, repaired array<struct<role: string, text: string>>"
    return chats.select("conv", gaps.alias("gaps"), "turns").mapInArrow(_repair, schema).withColumnRenamed("conv", conv_col)


def repair_digests(turns: DataFrame, gone: Column | None = None) -> DataFrame:
    """Faults, cost and edits of every conversation, and the digest of its repaired turns as lines of ``role:text``."""
    done = repair_conversations(turns, gone=gone)
    lines = F.array_join(F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])), "\n")
    return done.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.sha2(lines, 256).alias("repaired_sha256"))
