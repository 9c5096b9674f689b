"""Repair the structure of chat conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn, or has no turns at all.  Turns can be kept, given another
role, deleted or inserted, each at a price; blank and repeated turns must go.

Each turn is a symbol: its role and its fault.  For every symbol a min-plus
matrix says what the cheapest edits cost that lead from one state of the turn
order to another.  Pairs of symbols that are frequent in all conversations
together become symbols of their own (Re-Pair), whose matrices are products of
the matrices of their parts, so common stretches are solved once for all
conversations.  A matrix cell keeps no text of its edits, only the state between
its two parts; the audit string is put together from there at the end.

Ties go to the audit string that is least in ASCII order.  Insertions belong to
the turn after them, so every audit string of a stretch ends with an edit of a
turn and none is the beginning of another; comparing them piece by piece is
then the same as comparing them whole, and ranks can stand for strings.
"""

from __future__ import annotations

import hashlib
from collections import Counter, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapwright.session import stage

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
# States of the turn order: nothing yet, after a system, user and assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
AFTER_USER_TURN = {START: USER, SYSTEM: USER, ASSISTANT: USER}
# Insertions after the last turn that complete the conversation.
TO_END = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
ENDLESS = 1 << 60

OK, BLANK, DUPLICATE, TRUNCATED = range(4)
ROLES = "sua"
SEPARATOR = "\n"
# Rules are learned in rounds over all conversations; more rules are faster, not
# different.
GRAMMAR_ROUNDS, RULES_PER_ROUND = 4, 12
FIRST_RULE = 0x100
MEMO = 100_000

TURN_ORDER = ["__turn", "__role", "__head", "__digest"]


def _next_state(state: int) -> int:
    """The state after the user or assistant turn that must follow."""
    return AFTER_USER_TURN.get(state, ASSISTANT)


def symbol(role: int, fault: int) -> str:
    """The symbol of a turn: its role (an index into ROLES or 3) and fault."""
    return "D" if fault in (BLANK, DUPLICATE) else "suaxSUAX"[role + 4 * (fault == TRUNCATED)]


class Matrix:
    """Per pair of states: the least cost, the rank of the audit string among
    those of the matrix, and for rules the state between the two parts."""

    def __init__(self, cells: dict):
        ranks = {key: i for i, key in enumerate(sorted({key for _, key, _ in cells.values()}))}
        self.cost = [[ENDLESS] * 4 for _ in STATES]
        self.rank = [[0] * 4 for _ in STATES]
        self.inner = [[None] * 4 for _ in STATES]
        for (p, q), (cost, key, inner) in cells.items():
            self.cost[p][q], self.rank[p][q], self.inner[p][q] = cost, ranks[key], inner


def _turn_matrix(name: str) -> Matrix:
    """Insertions, then one edit of a turn."""
    cells = {}
    for p in STATES:
        state = p
        for inserted in range(4):
            edits = [(DELETE, state, DELETE_COST)]
            if name != "D":
                extra = TRUNCATED_COST * name.isupper()
                edits.append((REROLE, _next_state(state), REROLE_COST + extra))
                fits = {"s": state == START, "u": state in AFTER_USER_TURN, "a": state == USER}
                if fits.get(name.lower()):
                    edits.append((KEEP, SYSTEM if name.lower() == "s" else _next_state(state), extra))
            for letter, q, cost in edits:
                audit = INSERT * inserted + letter
                cell = (cost + inserted * INSERT_COST, audit, audit)
                cells[p, q] = min(cells.get((p, q), cell), cell)
            state = _next_state(state)
    return Matrix(cells)


class Grammar:
    """Re-Pair rules and the matrices of all symbols."""

    def __init__(self, rules: list[str] = ()):
        self.rules = list(rules)
        self.matrices = {s: _turn_matrix(s) for s in "DsuaxSUAX"}
        self.audits = {}
        for i, (y, z) in enumerate(self.rules):
            self.matrices[chr(FIRST_RULE + i)] = self._product(self.matrices[y], self.matrices[z])

    @staticmethod
    def _product(y: Matrix, z: Matrix) -> Matrix:
        cells = {}
        for p in STATES:
            for q in STATES:
                best = min((y.cost[p][m] + z.cost[m][q], (y.rank[p][m], z.rank[m][q]), m) for m in STATES)
                if best[0] < ENDLESS:
                    cells[p, q] = best
        return Matrix(cells)

    def compress(self, sequences: str) -> str:
        for i, pair in enumerate(self.rules):
            sequences = sequences.replace(pair, chr(FIRST_RULE + i))
        return sequences

    def _audit(self, name: str, p: int, q: int) -> str:
        """The audit string of a matrix cell."""
        found = self.audits.get((name, p, q))
        if found is None:
            found = self.matrices[name].inner[p][q]
            if ord(name) >= FIRST_RULE:
                y, z = self.rules[ord(name) - FIRST_RULE]
                found = self._audit(y, p, found) + self._audit(z, found, q)
            self.audits[name, p, q] = found
        return found

    def repair(self, sequence: str) -> tuple[int, str]:
        """Least cost of one conversation and its audit string."""
        sequence = self.compress(sequence)
        cost, rank = [0, ENDLESS, ENDLESS, ENDLESS], [0] * 4
        came_from = bytearray()
        for name in sequence:
            m = self.matrices[name]
            best = [min((cost[p] + m.cost[p][q], rank[p], m.rank[p][q], p) for p in STATES) for q in STATES]
            order = sorted({b[1:3] for b in best})
            cost, rank = [min(b[0], ENDLESS) for b in best], [order.index(b[1:3]) for b in best]
            came_from += bytes(b[3] for b in best)
        total, _, state = min((cost[q] + TO_END[q] * INSERT_COST, rank[q], q) for q in STATES)
        parts = [INSERT * TO_END[state]]
        for i in range(len(sequence) - 1, -1, -1):
            before = came_from[4 * i + state]
            parts.append(self._audit(sequence[i], before, state))
            state = before
        return total, "".join(reversed(parts))


def learn_grammar(sequences: DataFrame) -> Grammar:
    """Rules for the pairs most frequent in the column ``symbols``.

    Every round counts all pairs that the rules so far leave; only the counts of
    distinct pairs reach the driver, of which there are a few thousand.
    """
    rules: list[str] = []
    for _ in range(GRAMMAR_ROUNDS):
        grammar = Grammar(rules)

        def count(batches, grammar=grammar):
            total = Counter()
            for batch in batches:
                text = grammar.compress(SEPARATOR.join(batch.column(0).to_pylist()))
                codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
                pairs, n = np.unique(codes[:-1] << 20 | codes[1:], return_counts=True)
                total.update(dict(zip(pairs.tolist(), n.tolist())))
            total = {p: n for p, n in total.items() if ord(SEPARATOR) not in (p >> 20, p & 0xFFFFF)}
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(list(total.values()), pa.int64())],
                                             ["pair", "n"])

        found = sequences.select("symbols").mapInArrow(count, "pair long, n long").groupBy("pair").agg(
            F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "pair").collect()
        firsts, seconds, new = set(), set(), []
        for pair, _ in found:
            y, z = chr(pair >> 20), chr(pair & 0xFFFFF)
            # Pairs that share a symbol this way compete for the same places.
            if y not in seconds and z not in firsts and len(new) < RULES_PER_ROUND:
                firsts.add(y)
                seconds.add(z)
                new.append(y + z)
        if not new:
            break
        rules += new
    return Grammar(rules)


def _role(role: Column) -> Column:
    initial = F.substring(role, 1, 1)
    return sum((F.when(initial == r, i).otherwise(0) for i, r in enumerate(ROLES)),
               F.when(initial.isin(*ROLES), 0).otherwise(3))


def _prepared(turns: DataFrame) -> DataFrame:
    """Turns with the columns that order them: turn, role, then text, of which the
    beginning decides."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select("conv_id", "turn", "role", "text").withColumns({
        "__turn": F.col("turn").cast("long"), "__role": role, "__head": F.substring(text, 1, 64),
        "__digest": F.xxhash64(role, text, F.length(text))})


def _slim(turns: DataFrame) -> DataFrame:
    """One row per distinct turn, with how often it occurs and its own fault."""
    text = F.coalesce("text", F.lit(""))
    fault = (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), BLANK)
             .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(OK))
    rows = turns.select("conv_id", *TURN_ORDER, _role(F.col("__role")).alias("role"), fault.alias("fault"))
    rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    same = Window.partitionBy("conv_id", "__digest").orderBy(F.asc_nulls_first("__turn"))
    return rows.withColumn("again", F.row_number().over(same) > 1)


def _sorted_turns(turns: DataFrame) -> DataFrame:
    return turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", *[F.asc_nulls_first(c) for c in TURN_ORDER if c in turns.columns])


class _Conversation:
    """Counts and symbols of one conversation, gathered run by run."""

    def __init__(self, conv_id):
        self.conv_id, self.least, self.last_turn, self.distinct = conv_id, None, None, 0
        self.faults, self.illegal, self.last_role, self.symbols = [0] * 4, 0, None, []

    def row(self) -> tuple:
        gaps = 0 if self.least is None else self.last_turn - self.least + 1 - self.distinct
        return (self.conv_id, gaps, *self.faults[1:], self.illegal, "".join(self.symbols))


SYMBOL = [symbol(code & 3, code >> 2) for code in range(16)]
LEGAL = {(0, 1), (1, 2), (2, 1)}


def _sequences(batches) -> Iterator[pa.RecordBatch]:
    """Fault counts and symbols per conversation, from its turns in order."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "symbols"]
    current, done, schema = None, [], None

    def flush():
        columns = list(zip(*done)) or [()] * len(names)
        types = [schema.field("conv_id").type] + [pa.int64()] * 5 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in batches:
        schema = batch.schema
        columns = [batch.column(c).to_pylist() for c in ("conv_id", "__turn", "role", "fault", "again", "n")]
        for conv_id, turn, role, fault, again, n in zip(*columns):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    done.append(current.row())
                current = _Conversation(conv_id)
            c = current
            if turn is not None and turn != c.last_turn:
                c.least = turn if c.least is None else c.least
                c.last_turn, c.distinct = turn, c.distinct + 1
            copy = fault if fault == BLANK else DUPLICATE
            first = copy if again else fault
            c.faults[first] += 1
            c.faults[copy] += n - 1
            if c.last_role is not None:
                c.illegal += (c.last_role, role) not in LEGAL
            c.illegal += (n - 1) * ((role, role) not in LEGAL)
            c.last_role = role
            c.symbols.append(SYMBOL[first << 2 | role])
            if n > 1:
                c.symbols.append(SYMBOL[copy << 2 | role] * (n - 1))
        if len(done) >= 10_000:
            yield flush()
            done.clear()
    if current is not None:
        done.append(current.row())
        yield flush()


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Returns one row per conversation: ``conv_id``, ``gaps`` (numbers
    missing between its first and last turn), ``blank``, ``duplicate``,
    ``truncated`` (turns by their first fault), ``illegal`` (neighbouring roles
    out of order), ``cost`` and ``audit``: K, R, D and I for turns kept, given
    another role, deleted and inserted.

    Turns are taken by turn number, NULLs first, then role and text.  A NULL text
    is blank and a NULL role is one that must change.  Repeated rows are
    duplicates.  Rows without ``conv_id`` form one conversation.

    One task sees a conversation's turns one after the other, without their
    texts, and holds one character per turn.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    sequences = stage(turns.sparkSession, _sorted_turns(_slim(_prepared(turns))).mapInArrow(
        _sequences, f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                    "symbols string"), "conversation-symbols")
    grammar = learn_grammar(sequences)

    def solve(batches):
        known = {}
        for batch in batches:
            found = []
            for s in batch.column("symbols").to_pylist():
                repair = known.get(s) or grammar.repair(s)
                if len(s) < 100 and len(known) < MEMO:
                    known[s] = repair
                found.append(repair)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([f[0] for f in found], pa.int64()),
                 pa.array([f[1] for f in found], pa.string())], [*batch.schema.names[:-1], "cost", "audit"])

    return sequences.mapInArrow(solve, f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, "
                                       "illegal long, cost long, audit string")


def _apply(batches) -> Iterator[pa.RecordBatch]:
    """Repaired turns from each conversation's audit string and, after it, its turns."""
    names = ["conv_id", "position", "turn", "role", "text", "edit"]
    types = [None, pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    edits, out, conv_id, state, position, started = deque(), [], None, START, 0, False

    def add(letter, turn, role, text):
        nonlocal state, position
        if letter == KEEP and role[:1] == "s":
            state = SYSTEM
        else:
            state = _next_state(state)
            if letter != KEEP:
                role = "user" if state == USER else "assistant"
        position += 1
        out.append((conv_id, position, turn, role, text, letter))

    for batch in batches:
        types[0] = batch.schema.field("conv_id").type
        columns = [batch.column(c).to_pylist() for c in ("conv_id", "audit", "turn", "role", "text")]
        for key, audit, turn, role, text in zip(*columns):
            if audit is not None:
                while edits:
                    add(edits.popleft(), None, None, "")
                edits, conv_id, state, position = deque(audit), key, START, 0
                continue
            while edits[0] == INSERT:
                add(edits.popleft(), None, None, "")
            letter = edits.popleft()
            if letter != DELETE:
                add(letter, turn, role, text)
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], names)
        out.clear()
    if edits:
        while edits:
            add(edits.popleft(), None, None, "")
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], names)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Apply the ``plans`` of :func:`plan_repairs` to the same ``turns``.

    Returns the turns of the repaired conversations: ``conv_id``, ``position``
    (from 1), ``turn`` (NULL if inserted), ``role``, ``text`` (empty if inserted)
    and ``edit``.  A conversation's turns come together and in order.  One
    without turns left gives no rows.
    """
    rows = _prepared(turns).withColumn("audit", F.lit(None).cast("string"))
    audits = plans.select("conv_id", "audit")
    both = rows.unionByName(audits, allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), *[F.asc_nulls_first(c) for c in TURN_ORDER])
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "audit", F.col("__turn").alias("turn"), "role", "text").mapInArrow(
        _apply, f"conv_id {id_type}, position long, turn long, role string, text string, edit string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 per conversation of its ``role:text`` lines, from the result of
    :func:`repaired_turns`, whose row order it relies on."""
    def run(batches):
        conv_id, digest, done = None, None, []
        kind = None
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            columns = [batch.column(c).to_pylist() for c in ("conv_id", "position", "role", "text")]
            for key, position, role, text in zip(*columns):
                if position == 1:
                    if digest:
                        done.append((conv_id, digest.hexdigest()))
                    conv_id, digest = key, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if len(done) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done])],
                                                 ["conv_id", "sha256"])
                done.clear()
        if digest:
            done.append((conv_id, digest.hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done])],
                                             ["conv_id", "sha256"])

    id_type = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.select("conv_id", "position", "role", "text").mapInArrow(run, f"conv_id {id_type}, sha256 string")
