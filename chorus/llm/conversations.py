"""Repair of the turn structure of conversations.

A conversation should run ``system? (user assistant)+``, without blank, repeated
or cut-off turns. Each turn is reduced to one symbol: its role, and whether it
must go or is cut off. The symbols of a conversation are its signature, and the
cheapest repair depends on nothing else.

Signatures are read from the end. Equal endings are one node of an automaton,
so the cost from there to the end, and the first edit of the best way, are
worked out once per node and grammar state for all conversations that share it.

Texts are shuffled once, to apply the edits. They stream through the tasks in
the order of their turns; no conversation is held in memory as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.llm.scratch import python_workers, small_side, stored

#: Costs of the edits, and of leaving a cut-off turn in.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: Grammar states: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a new or reassigned turn leads to.
NEXT = (USER, USER, ASSISTANT, USER)
#: Where a turn that keeps its role leads to; other roles can't stay.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: What is counted of a conversation besides its edits.
FIGURES = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
#: Symbol of a turn that must be deleted.
GONE = "-"
#: Characters of a text that order turns of one number, before its digest does.
HEAD = 32


class Endings:
    """An automaton of signature endings, with the best repair from every node and grammar state.

    Edits are K (keep), R (give the role that is due), D (delete) and I (insert
    an empty turn). All edits possible in a state have different letters, so of
    equally cheap repairs the one with the smallest letter first is also the
    smallest as text.
    """

    def __init__(self):
        self._nodes: dict[tuple[str, int], int] = {}
        self._next = [0]
        self._costs = [(0, 2 * INSERT, INSERT, 0)]
        self._edits = ["".join("." if c == 0 else "I" for c in self._costs[0])]

    def node(self, signature: str) -> int:
        """The node of a signature; nodes that other signatures have made are taken over."""
        after = 0
        for symbol in reversed(signature):
            known = self._nodes.get((symbol, after))
            after = self._add(symbol, after) if known is None else known
        return after

    def _add(self, symbol: str, after: int) -> int:
        rest, role = self._costs[after], symbol.lower()
        stay = CUT_OFF if symbol.isupper() else 0
        options: list[list[tuple[int, str]]] = []
        for state in range(4):
            options.append([(DELETE + rest[state], "D")])
            if symbol != GONE:
                options[state].append((REROLE + stay + rest[NEXT[state]], "R"))
                if (state, role) in KEPT:
                    options[state].append((stay + rest[KEPT[state, role]], "K"))
        costs = [min(o)[0] for o in options]
        for _ in range(3):  # insertions lead to another state of this node, at most three in a row
            costs = [min(costs[s], INSERT + costs[NEXT[s]]) for s in range(4)]
        best = [min(*o, (INSERT + costs[NEXT[s]], "I")) for s, o in enumerate(options)]
        self._next.append(after)
        self._costs.append(tuple(costs))
        self._edits.append("".join(letter for _, letter in best))
        self._nodes[symbol, after] = len(self._next) - 1
        return len(self._next) - 1

    def repair(self, signature: str) -> tuple[int, str]:
        """Cost and edits of the cheapest repair of a signature."""
        node, state, edits = self.node(signature), START, []
        cost = self._costs[node][START]
        symbols = iter(signature)
        while (edit := self._edits[node][state]) != ".":
            edits.append(edit)
            symbol = None if edit == "I" else next(symbols)
            if edit == "K":
                state = KEPT[state, symbol.lower()]
            elif edit != "D":
                state = NEXT[state]
            if edit != "I":
                node = self._next[node]
        return cost, "".join(edits)


def _order() -> list[Column | str]:
    """Turns by number, nulls first; those of one number by role and text, so that every run agrees."""
    return [F.col("turn").asc_nulls_first(), "role", "head", "digest"]


def _keyed(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text).select(
        "*", F.substring("text", 1, HEAD).alias("head"), F.unhex(F.md5("text")).alias("digest"))


def _conversation_type(turns: DataFrame) -> str:
    return turns.schema["conv_id"].dataType.simpleString()


def turn_faults(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Signature and faults of every conversation.

    ``turns`` has conv_id, turn, role and text. A turn has at most one fault, the
    first that applies: blank (only ASCII white space), duplicate (role and text
    of an earlier turn), truncated (does not end in ``.``, ``!`` or ``?``). Null
    roles and texts are one space. ``conversations`` (conv_id) adds those that
    may have lost all their turns; null ids are one conversation.

    Returns conv_id, signature, gaps (missing turn numbers), blank, duplicate,
    truncated and illegal (neighbours whose roles may not follow each other).
    """
    python_workers(turns.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, conversation = [], None
        for batch in batches:
            for conv_id, turn, role, digest, state in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "turn", "role", "digest", "state"))):
                if conversation is None or conversation.conv_id != conv_id:
                    if conversation:
                        out.append(conversation.row())
                    conversation = _Faults(conv_id)
                if state is not None:
                    conversation.add(turn, role, digest, state)
            if len(out) >= 1000:
                yield _batch(out, schema)
                out = []
        if conversation:
            out.append(conversation.row())
        if out:
            yield _batch(out, schema)

    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    state = F.when(last == "", "blank").when(last.isin(".", "!", "?"), "whole").otherwise("truncated")
    marks = _keyed(turns).select("conv_id", "turn", "role", "head", "digest", state.alias("state"))
    if conversations is not None:
        marks = marks.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    columns = (f"conv_id {_conversation_type(turns)}, signature string, gaps long, blank long, duplicate long, "
               "truncated long, illegal long")
    schema = columns.replace(",", " ").split()[::2]
    return marks.repartition("conv_id").sortWithinPartitions("conv_id", *_order()).mapInArrow(read, columns)


class _Faults:
    """Counts the faults of one conversation, turn by turn."""

    def __init__(self, conv_id):
        self.conv_id, self.seen, self.symbols, self.before = conv_id, set(), [], None
        self.first = self.last = None
        self.numbers = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn: int | None, role: str, digest: bytes, state: str) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.numbers += 1
        initial = role[:1]
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        symbol = initial if initial and initial in "sua" else "x"
        repeated = (role, digest) in self.seen
        self.seen.add((role, digest))
        if state == "blank":
            self.blank += 1
            symbol = GONE
        elif repeated:
            self.duplicate += 1
            symbol = GONE
        elif state == "truncated":
            self.truncated += 1
            symbol = symbol.upper()
        self.symbols.append(symbol)

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return (self.conv_id, "".join(self.symbols), gaps, self.blank, self.duplicate, self.truncated, self.illegal)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)


def plan_repairs(faults: DataFrame) -> DataFrame:
    """Add cost and audit, the letters of the edits in order, to conversations with a signature.

    Every signature is solved once. They are sorted by their ends, so that
    those which share one meet in a task.
    """
    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings = Endings()
        for batch in batches:
            plans = [endings.repair(x) for x in batch.column("signature").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("signature"), pa.array([p[0] for p in plans], pa.int64()),
                 pa.array([p[1] for p in plans], pa.string())], ["signature", "cost", "audit"])

    signatures = stored(faults.select("signature").distinct(), "signatures")
    plans = stored(signatures.repartitionByRange(F.reverse("signature")).sortWithinPartitions(F.reverse("signature"))
                   .mapInArrow(solved, "signature string, cost long, audit string"), "repairs")
    return faults.join(small_side(plans), "signature")


def _edited(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of every conversation behind its plan, in order, each conversation in one task."""
    figures = F.array(*FIGURES).alias("figures")
    rows = _keyed(turns).unionByName(plans.select("conv_id", "audit", figures), allowMissingColumns=True)
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order())
            .select("conv_id", "audit", "figures", "role", "text"))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Conversation, role and text of all turns after their edits.

    A conversation opens with role None and, for the text, its audit and figures.
    """
    conv_id, edits, at, state = None, "", 0, START

    def inserted() -> Iterator[tuple]:
        nonlocal at, state
        while edits[at:at + 1] == "I":
            at, state = at + 1, NEXT[state]
            yield conv_id, ROLES[state], ""

    for batch in batches:
        for new_id, audit, figures, role, text in zip(*(batch.column(c).to_pylist() for c in (
                "conv_id", "audit", "figures", "role", "text"))):
            if audit is not None:
                yield from inserted()
                conv_id, edits, at, state = new_id, audit, 0, START
                yield conv_id, None, (audit, figures)
                continue
            yield from inserted()
            edit, at = edits[at], at + 1
            if edit == "K":
                state = KEPT[state, role[0]]
                yield conv_id, role, text
            elif edit == "R":
                state = NEXT[state]
                yield conv_id, ROLES[state], text
    yield from inserted()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (0, 1, ...), role and text.

    See :func:`turn_faults` for what counts as a fault and how nulls and repeated
    turns are read. Conversations of which nothing stays have no rows.
    """
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, turn, size = [], 0, 0
        for conv_id, role, text in _repaired(batches):
            if role is None:
                turn = 0
                continue
            out.append((conv_id, turn, role, text))
            turn, size = turn + 1, size + len(text)
            if len(out) >= 1000 or size > 1 << 24:
                yield _batch(out, ["conv_id", "turn", "role", "text"])
                out, size = [], 0
        if out:
            yield _batch(out, ["conv_id", "turn", "role", "text"])

    plans = plan_repairs(stored(turn_faults(turns), "faults"))
    return _edited(turns, plans).mapInArrow(written, f"conv_id {_conversation_type(turns)}, turn long, role string, text string")


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text of every conversation.

    Returns conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit and
    repaired_sha256, the digest of the repaired turns as ``role:text`` lines.
    Conversations without turns have zeros, no edits and the digest of nothing.
    """
    columns = ["conv_id", "audit", "figures", "repaired_sha256"]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, opened, digest, lines = [], None, None, 0
        for conv_id, role, text in _repaired(batches):
            if role is None:
                if opened:
                    out.append((*opened, digest.hexdigest()))
                if len(out) >= 1000:
                    yield _batch(out, columns)
                    out = []
                opened, digest, lines = (conv_id, *text), hashlib.sha256(), 0
                continue
            digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
            lines += 1
        if opened:
            out.append((*opened, digest.hexdigest()))
            yield _batch(out, columns)

    plans = stored(plan_repairs(stored(turn_faults(turns, conversations), "faults")), "plans")
    return _edited(turns, plans).mapInArrow(
        hashed, f"conv_id {_conversation_type(turns)}, audit string, figures array<long>, repaired_sha256 string").select(
        "conv_id", *[F.col("figures")[i].alias(name) for i, name in enumerate(FIGURES)], "audit", "repaired_sha256")
