"""Repair the structure of conversations with the cheapest edits.

After a repair, roles follow each other as in ``system user assistant user
assistant``: an optional system turn, then pairs. A turn may be kept, given
the other role or deleted, and an empty one may be inserted; a letter stands
for each edit (K, R, D, I), and the letters in order are the audit.

Costs are found from the end of a conversation to its start, for each turn and
each of four states: nothing yet, after system, after user, after assistant.
Among the cheapest repairs the one with the least audit is wanted. For that, all
edits that lie on a cheapest path are ranked by the next 1, 2, 4, ... letters
of their least audit: two ranks of one length, joined by a pointer that many edits
ahead, make a rank of twice the length. The same doubled pointers then
give all edits of the least path at once. A letter leads from a place and a
state to one other only, so each edit needs one pointer.

Conversations are streamed, the longest too: memory holds a batch of turns, and
one byte for each turn of a conversation."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.common import stored

LETTERS = np.frombuffer(b"\0DIKR", np.uint8)
DELETE, OTHER_ROLE, INSERT, TRUNCATED = 3, 2, 2, 1
#: By state: the role that fits next, and the state that follows it.
ROLES, FOLLOWS = ("user", "user", "assistant", "user"), (2, 2, 3, 2)
#: By first letter of a role (other, s, u, a) and state: the state after keeping it, -1 if it doesn't fit.
KEPT = np.array([(-1, -1, -1, -1), (1, -1, -1, -1), (2, 2, -1, 2), (-1, -1, 3, -1)])
#: Cost to the end from each state after the last turn.
END = (0, 2 * INSERT, INSERT, 0)
#: A turn's byte: its role's first letter, and these faults.
CUT, GONE, BLANK = 4, 8, 16
FAULTS = "blank", "duplicate", "truncated"
LOG = "edit string, turn long, role string, text string, fault string, illegal boolean, cost long"


@lru_cache(None)
def _costs(turn: int, after: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """The least cost before a turn, and what each state costs above it, from the same after the turn."""
    first, cut = turn & 3, bool(turn & CUT) * TRUNCATED
    best = [DELETE + cost for cost in after]
    if not turn & GONE:
        for state in range(4):
            if KEPT[first, state] >= 0:
                best[state] = min(best[state], cut + after[KEPT[first, state]])
            best[state] = min(best[state], OTHER_ROLE + cut + after[FOLLOWS[state]])
    for state in (2, 3, 0, 1, 2):  # inserting leads to the states 2 and 3 only
        best[state] = min(best[state], INSERT + best[FOLLOWS[state]])
    return min(best), tuple(cost - min(best) for cost in best)


def least_audits(turns: list[np.ndarray], after: list[tuple[int, ...] | None], states: list[int]) -> tuple[list, list]:
    """The least audits of several runs of turns, and the costs before each run.

    ``after`` has the costs after a run, or None at a conversation's end. For each
    run and each of its first ``states`` start states there is a pair (audit, end state)."""
    size = np.array([len(run) + 1 for run in turns])
    first, place = np.cumsum(size) - size, np.concatenate([np.append(run, 0) for run in turns]).astype(np.int64)
    last = first + size - 1
    base, above = np.zeros(len(place), np.int64), [END] * len(place)
    for run, start, costs in zip(turns, first.tolist(), after):
        at, total, costs = start + len(run), 0, costs or END
        above[at] = costs
        for turn in run[::-1].tolist():
            at -= 1
            more, costs = _costs(turn, costs)
            total += more
            base[at], above[at] = total, costs
    cost = base[:, None] + np.array(above)
    # All edits by place, state and letter; the first letter stands for the end of a run.
    row, state, follows = np.ones(len(place), bool), np.arange(4), np.array(FOLLOWS)
    row[last] = False
    final = np.zeros(len(place), bool)
    final[last] = [costs is None for costs in after]
    here, cut, free = np.arange(len(place)), (place & CUT > 0) * TRUNCATED, row & (place & GONE == 0)
    there, kept = np.minimum(here + 1, len(place) - 1), KEPT[place & 3]
    target = np.stack(np.broadcast_arrays(
        here[:, None] * 4 + state, there[:, None] * 4 + state, here[:, None] * 4 + follows,
        there[:, None] * 4 + np.maximum(kept, 0), there[:, None] * 4 + follows,
    ), axis=2)
    price = np.stack(np.broadcast_arrays(
        np.zeros((len(place), 4), np.int64), np.int64(DELETE), np.int64(INSERT), cut[:, None], cut[:, None] + OTHER_ROLE), axis=2)
    allowed = np.stack(np.broadcast_arrays(
        ~row[:, None] & ~(final[:, None] & (np.array(END) > 0)), row[:, None], (row | final)[:, None],
        free[:, None] & (kept >= 0), free[:, None],
    ), axis=2)
    best = allowed & (price + cost.ravel()[target] == cost[:, :, None])
    source, letter = np.nonzero(best.reshape(-1, 5))
    target = target[best]
    lead = np.searchsorted(source, np.arange(4 * len(place) + 1))  # the edits of a place and state lie together
    rank, ahead, length = letter, lead[target], (letter > 0).astype(np.int64)
    pointers = [ahead]
    while letter[ahead].any():
        rank = np.unique(rank * (rank.max() + 1) + rank[ahead], return_inverse=True)[1]
        length = length + length[ahead]
        ahead = ahead[ahead]
        pointers.append(ahead)
    nodes = np.concatenate([start * 4 + np.arange(n) for start, n in zip(first.tolist(), states)])
    begin = np.array([at + int(np.argmin(rank[at : lead[node + 1]])) for node, at in zip(nodes.tolist(), lead[nodes].tolist())])
    owner, path = np.arange(len(begin)), begin
    for pointer in reversed(pointers):
        owner, path = np.concatenate([owner, owner]), np.concatenate([path, pointer[path]])
        going = letter[path] > 0
        owner, path = owner[going], path[going]
    order = np.lexsort((-length[path], owner))
    text, ends = LETTERS[letter[path[order]]].tobytes().decode(), np.cumsum(np.bincount(owner, minlength=len(begin))).tolist()
    audits = [(text[a:b], end) for a, b, end in zip([0, *ends], ends, (source[ahead[begin]] % 4).tolist())]
    found, at = [], 0
    for n in states:
        found.append(audits[at : at + n])
        at += n
    return found, [above[start] for start in first.tolist()]


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (conv_id, part, turns, audits, ends) for turns sorted from each conversation's end."""
    known, costs, part = None, None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, codes = batch["conv_id"].to_pylist(), batch["code"].to_numpy(zero_copy_only=False).astype(np.uint8)
        ends = [k for k in range(1, len(ids)) if ids[k] != ids[k - 1]] + [len(ids)]
        starts = [0, *ends[:-1]]
        runs = [codes[a:b][::-1] for a, b in zip(starts, ends)]
        go_on = part > 0 and ids[0] == known
        numbers = [part if go_on else 0] + [0] * (len(runs) - 1)
        # Only the last run can go on in the next batch; nobody knows yet in which state it starts.
        found, before = least_audits(
            runs, [costs if go_on else None] + [None] * (len(runs) - 1), [1] * (len(runs) - 1) + [4]
        )
        known, costs, part = ids[-1], before[-1], numbers[-1] + 1
        yield pa.RecordBatch.from_arrays([
            pa.array([ids[a] for a in starts], batch["conv_id"].type), pa.array(numbers, pa.int32()),
            pa.array([run.tobytes() for run in runs], pa.binary()),
            pa.array([[audit for audit, _ in options] for options in found], pa.list_(pa.string())),
            pa.array([[end for _, end in options] for options in found], pa.list_(pa.int32())),
        ], ["conv_id", "part", "turns", "audits", "ends"])


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The log of edits, for rows with a conversation's audits before its turns."""
    known, kind, state, audit, turns, at, row, last, role = object(), None, 0, "", b"", 0, 0, "", 0

    def inserts(conv) -> Iterator[tuple]:
        nonlocal at, role
        while at < len(audit) and audit[at] == "I":
            yield conv, "I", None, ROLES[role], "", None, False, INSERT
            at, role = at + 1, FOLLOWS[role]

    for batch in batches:
        out, kind = [], batch["conv_id"].type
        for conv, part, codes, audits, ends, turn, name, text in zip(*(batch[c].to_pylist() for c in (
                "conv_id", "part", "turns", "audits", "ends", "turn", "role", "text"))):
            if part is not None:
                if conv != known or row:
                    out += inserts(known)
                    known, state, audit, turns, at, row, last, role = conv, 0, "", b"", 0, 0, "", 0
                audit, turns, state = audit + audits[state], turns + codes, ends[state]
                continue
            out += inserts(conv)
            code, edit = turns[row], audit[at]
            fault = FAULTS[0 if code & BLANK else 1 if code & GONE else 2] if code & (CUT | GONE) else None
            illegal = row > 0 and last + name[:1] not in ("su", "ua", "au")
            cost = DELETE if edit == "D" else (edit == "R") * OTHER_ROLE + bool(code & CUT) * TRUNCATED
            row, at, last = row + 1, at + 1, name[:1]
            if edit == "R":
                name, role = ROLES[role], FOLLOWS[role]
            elif edit == "K":
                role = int(KEPT[code & 3, role])
            out.append((conv, edit, turn, name, text, fault, illegal, cost))
        yield _log(out, kind)
    if kind is not None:
        yield _log(list(inserts(known)), kind)


def _log(rows: list[tuple], conv: pa.DataType) -> pa.RecordBatch:
    kinds = conv, pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.bool_(), pa.int64()
    columns = zip(*rows) if rows else [[]] * len(kinds)
    names = ["conv_id", *(column.split()[0] for column in LOG.split(", "))]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)


def repair(turns: DataFrame) -> DataFrame:
    """The log of the cheapest repair: rows (conv_id, *LOG), one for each turn and each inserted one.

    Needs the columns conv_id, turn, role and text. Turns go by number, null
    first, and those of one number by role and text. ``edit`` is K, R, D or I; ``role``
    and ``text`` are those after the edit. ``fault`` is the turn's first of: blank,
    duplicate (role and text as in an earlier turn), truncated (it doesn't end in
    ``.``, ``!`` or ``?``). ``illegal`` marks turns whose role may not follow the one before.
    Null roles and texts count as empty, a null conv_id is a conversation.
    Each conversation's rows lie together in order, in one partition."""
    text = F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    key = F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)
    order = {"head": F.left("text", F.lit(32)), "digest": F.unhex(key)}
    end = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    marks = stored(rows.withColumns(order).select(
        "conv_id", "turn", "role", "head", "digest", end.alias("end"), F.monotonically_increasing_id().alias("at")
    ), "turns")
    first = marks.groupBy("conv_id", "digest").agg(F.min(F.struct("turn", "at"))["at"].alias("at"))
    blank, gone = F.col("end") == "", (F.col("end") == "") | F.col("first").isNull()
    code = (
        F.expr("case left(role, 1) when 's' then 1 when 'u' then 2 when 'a' then 3 else 0 end")
        + F.when(gone, GONE + blank.cast("int") * BLANK).when(~F.col("end").isin(".", "!", "?"), CUT).otherwise(0)
    )
    back = [F.desc(name) for name in ("conv_id", "turn", "role", "head", "digest", "at")]
    conv = dict(turns.dtypes)["conv_id"]
    audits = marks.join(first.select("at", F.lit(True).alias("first")), "at", "left").withColumn("code", code.cast("int")).repartition(
        "conv_id"
    ).sortWithinPartitions(*back).select("conv_id", "code").mapInArrow(
        _audits, f"conv_id {conv}, part int, turns binary, audits array<string>, ends array<int>"
    )
    both = audits.unionByName(rows.withColumns(order), allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.desc("part"), "turn", "role", "head", "digest"
    ).drop("head", "digest").mapInArrow(_edits, f"conv_id {conv}, {LOG}")


SUMMARY = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


class _Summary:
    """What SUMMARY names, for the log of one conversation."""

    def __init__(self):
        self.numbers, self.counts, self.illegal, self.cost = [], dict.fromkeys(FAULTS, 0), 0, 0
        self.distinct, self.edits, self.repaired, self.empty = 0, [], hashlib.sha256(), True

    def add(self, edit, turn, role, text, fault, illegal, cost):
        if turn is not None and self.numbers[1:] != [turn]:
            self.numbers, self.distinct = [*self.numbers[:1], turn] if self.numbers else [turn, turn], self.distinct + 1
        if fault:
            self.counts[fault] += 1
        self.illegal, self.cost = self.illegal + illegal, self.cost + cost
        self.edits.append(edit)
        if edit != "D":
            self.repaired.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.numbers[1] - self.numbers[0] + 1 - self.distinct if self.numbers else 0
        return gaps, *self.counts.values(), self.illegal, self.cost, "".join(self.edits), self.repaired.hexdigest()


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known, one, kind = None, None, None
    fields = [part.split() for part in SUMMARY.split(", ")]

    def rows(done: list[tuple]) -> pa.RecordBatch:
        kinds = [kind, *(pa.int64() if name == "long" else pa.string() for _, name in fields)]
        columns = zip(*done) if done else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", *(name for name, _ in fields)])

    for batch in batches:
        done, kind = [], batch["conv_id"].type
        for conv, *edit in zip(*(column.to_pylist() for column in batch.columns)):
            if one is None or conv != known:
                if one:
                    done.append((known, *one.row()))
                known, one = conv, _Summary()
            one.add(*edit)
        yield rows(done)
    if one:
        yield rows([(known, *one.row())])


def summarise(log: DataFrame, conversations: DataFrame) -> DataFrame:
    """Rows (conv_id, *SUMMARY), one for each distinct conv_id of ``conversations``.

    ``log`` comes straight from ``repair``. ``gaps`` counts missing numbers between
    the first and the last turn. The digest is that of the repaired turns as lines
    ``role:text``. Conversations without turns have zeros, an empty audit and the digest of nothing."""
    kind = dict(log.dtypes)["conv_id"]
    found = log.mapInArrow(_summaries, f"conv_id {kind}, {SUMMARY}").withColumnRenamed("conv_id", "known")
    ids = conversations.select("conv_id").distinct()
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.join(found, F.col("conv_id").eqNullSafe(F.col("known")), "left").select(
        "conv_id", *(F.coalesce(name, F.lit(nothing.get(name, 0))).alias(name) for name in found.columns[1:])
    )
