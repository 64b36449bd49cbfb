"""Repair conversations whose turns are missing, repeated, empty or out of order.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn. Each turn can be kept, given to the other speaker or deleted,
and empty turns can be inserted; the cheapest edits are a shortest path over
the four states that a conversation can be in (Viterbi's algorithm).

A conversation may be long, so its turns are dealt out in chunks that are all
solved at once. A chunk would need the costs at its end, which the next chunk
has still to find. It starts from a guess instead. Costs that differ by a constant
lead to the same edits, and after a few turns most guesses have become equal in
that sense. So further passes repeat only the chunks whose guess was wrong, until
none is. Then the edits are traced forwards, from chunk to chunk in the same way.

Turns that must go are no part of that search, and repeated rows count as one
row with a number of copies.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from kernelcluster.llm.storage import written

# Rows of a sorted table per chunk.
CHUNK_ROWS = 16_384
SPACES = " \t\n\x0b\f\r"
KEEP, CHANGE, DELETE, INSERT, CUT_SHORT = 0, 1, 2, 5, 5
_OTHER, _SYSTEM, _USER, _ASSISTANT = range(4)
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_WANTED = np.array([_USER, _USER, _ASSISTANT, _USER])
_THEN = np.array([2, 2, 3, 2])
# Costs of ending a conversation in each state.
END = [0, 2 * INSERT, INSERT, 0]
_NEVER = 1 << 40
_EDITS = pa.schema([("position", pa.int64()), ("at_end", pa.bool_()), ("edits", pa.string()), ("speakers", pa.string())])


def _step(after: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Costs before a turn, in every state, from the costs after it."""
    role, late = kinds[:, None] & 3, CUT_SHORT * (kinds[:, None] >> 2)
    stays = np.where(role == _WANTED, KEEP, CHANGE) + late + after[:, _THEN]
    out = np.minimum(DELETE + after, stays)
    system = np.where(role[:, 0] == _SYSTEM, KEEP + late[:, 0] + after[:, 1], _NEVER)
    out[:, 0] = np.minimum(out[:, 0], system)
    # Inserted turns: an assistant after a user turn, a user turn anywhere else.
    user, assistant = np.minimum(out[:, 2], INSERT + out[:, 3]), np.minimum(out[:, 3], INSERT + out[:, 2])
    return np.stack([np.minimum(out[:, 0], INSERT + user), np.minimum(out[:, 1], INSERT + user), user, assistant], axis=1)


class _Chunks:
    """The chunks of an Arrow batch, walked side by side."""

    def __init__(self, batch: pa.RecordBatch):
        kinds = batch.column("kinds")
        self.kinds = kinds.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        self.sizes = kinds.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.order = np.argsort(-self.sizes, kind="stable")
        self.right = self._numbers(batch.column("costs_after"), 4)

    def _numbers(self, column: pa.Array, width: int) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(self.sizes), width)

    def _steps(self):
        """For every place in a chunk, the chunks that reach so far."""
        longer = np.searchsorted(-self.sizes[self.order], -np.arange(self.sizes.max(initial=0)), side="left")
        return [self.order[:n] for n in longer]

    def costs(self) -> np.ndarray:
        """Costs before every turn; the chunks' own costs are those of their first turns."""
        before = np.empty((len(self.kinds), 4), dtype=np.int64)
        now = self.right.copy()
        for t, chunks in enumerate(self._steps()):
            rows = self.starts[chunks] + self.sizes[chunks] - 1 - t
            now[chunks] = before[rows] = _step(now[chunks], self.kinds[rows])
        return before

    def trace(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The least string of edits from the given states: inserts before each turn, its own edit, and the last states.

        Of edits that cost the same, D comes before I, K and R.
        """
        before = self.costs()
        after = np.empty_like(before)
        after[:-1] = before[1:]
        after[self.starts + self.sizes - 1] = self.right
        state = state.copy()
        entered, inserts, edits = (np.zeros(len(before), dtype=np.int64) for _ in range(3))
        for t, chunks in enumerate(self._steps()):
            rows = self.starts[chunks] + t
            entered[rows] = state[chunks]
            while True:
                now = state[chunks]
                cost = before[rows, now]
                gone = DELETE + after[rows, now] == cost
                more = ~gone & (INSERT + before[rows, _THEN[now]] == cost)
                if not more.any():
                    break
                inserts[rows[more]] += 1
                state[chunks[more]] = _THEN[now[more]]
            role, late = self.kinds[rows] & 3, CUT_SHORT * (self.kinds[rows] >> 2)
            system = ~gone & (now == 0) & (role == _SYSTEM) & (KEEP + late + after[rows, 1] == cost)
            kept = system | (~gone & (role == _WANTED[now]))
            edits[rows] = np.where(gone, ord("D"), np.where(kept, ord("K"), ord("R")))
            state[chunks] = np.where(gone, now, np.where(system, 1, _THEN[now]))
        return np.stack([entered, inserts], axis=1), edits, state


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.reshape(-1)))


def _solve_costs(batches):
    for batch in batches:
        chunks = _Chunks(batch)
        costs = chunks.costs()[chunks.starts]
        # Only differences between the states matter to the chunk before.
        yield batch.append_column("sent", _lists(costs - costs.min(axis=1, keepdims=True)))


def _solve_states(batches):
    for batch in batches:
        chunks = _Chunks(batch)
        _, _, state = chunks.trace(chunks._numbers(batch.column("state_before"), 1)[:, 0])
        yield batch.append_column("sent", _lists(state[:, None]))


def _edits(batches):
    for batch in batches:
        chunks = _Chunks(batch)
        entered, edits, state = chunks.trace(chunks._numbers(batch.column("state_before"), 1)[:, 0])
        places = batch.column("positions").to_pylist()
        rows = []
        for place, (at, inserts), edit in zip((p for chunk in places for p in chunk), entered.tolist(), edits.tolist()):
            said = ""
            for _ in range(inserts + (edit == ord("R"))):
                said += "ua"[at == 2]
                at = _THEN[at]
            rows.append((place, False, "I" * inserts + chr(edit), said))
        # Turns that are still missing once the last chunk is over.
        for chunk, last, at in zip(places, batch.column("last").to_pylist(), state.tolist()):
            if last and END[at]:
                rows.append((chunk[-1], True, "I" * (END[at] // INSERT), "ua" if at == 1 else "a"))
        yield pa.RecordBatch.from_pylist([dict(zip(_EDITS.names, row)) for row in rows], _EDITS)


def _settled(chunks: DataFrame, solve, given: str, neighbour: str) -> DataFrame:
    """Solve all chunks, and again those to which their neighbour sends something else than was assumed.

    Every pass settles at least one more chunk of each conversation, and
    usually all of them.
    """
    schema = StructType([*chunks.schema.fields, StructField("sent", ArrayType(LongType()))])
    done = written(chunks.mapInArrow(solve, schema), "conversation_chunks")
    while True:
        sent = done.select(F.col("chunk").alias(neighbour), F.col("sent").alias("now"))
        compared = done.join(sent, neighbour, "left").withColumn("stale", F.coalesce(F.col("now") != F.col(given), F.lit(False)))
        if compared.where("stale").isEmpty():
            return done.drop("sent")
        again = compared.where("stale").withColumn(given, F.col("now")).select(*chunks.columns).mapInArrow(solve, schema)
        done = written(compared.where("not stale").select(*done.columns).union(again), "conversation_chunks")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find the faults of every turn and the cheapest edits that make each conversation sound.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. A
    null role or text counts as one space, rows without a ``conv_id`` are one
    conversation, and rows without a ``turn`` come first in theirs. Rows with
    the same ``turn`` are ordered by role and then by a digest of the text.

    Returns one row per distinct turn, in the order of ``position``, and one
    more for turns inserted at the end: ``conv_id, position, turn, role, text``;
    ``copies`` (how many identical rows it stands for; all but one are deleted
    right after it); ``fault`` (``blank``, ``duplicate``, ``truncated`` or
    null); ``edits`` (I for each turn inserted before it, then K if it is kept,
    R if it gets another role, or D if it is deleted); and ``repaired``, the
    turns that take its place.
    """
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.withColumn("said", F.md5(F.to_json(F.struct("conv_id", "role", "text")).cast("binary")))
    rows = rows.withColumn("id", F.md5(F.concat_ws(":", "said", "turn").cast("binary")))
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    facts = rows.select("conv_id", "turn", "role", "said", "id", end.alias("end"))
    facts = facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("copies"))
    first = facts.groupBy("said").agg(F.min_by("id", F.struct(F.col("turn").isNotNull(), "turn")).alias("id"))
    fault = (
        F.when(F.col("end") == "", "blank").when(F.col("first").isNull(), "duplicate")
        .when(~F.col("end").isin(".", "!", "?"), "truncated"))
    order = ["conv_id", "turn", "role", "id"]
    placed = facts.join(first.select("id", F.lit(True).alias("first")), "id", "left").select(
        *order, "copies", fault.alias("fault"))
    placed = placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("position", F.monotonically_increasing_id())
    placed = written(placed, "conversation_turns")

    role = F.array_position(F.array(*map(F.lit, "sua")), F.substring("role", 1, 1))
    kind = (role + 4 * (F.coalesce("fault", F.lit("")) == "truncated").cast("long")).alias("kind")
    live = placed.where("fault is null or fault = 'truncated'")
    chunks = live.groupBy("conv_id", F.expr(f"position div {CHUNK_ROWS}").alias("block")).agg(
        F.min("position").alias("chunk"), F.sort_array(F.collect_list(F.struct("position", kind))).alias("rows"))
    chunks = written(chunks, "conversation_chunks")
    # Two numbers per chunk, which is little for any conversation.
    inside = Window.partitionBy("conv_id").orderBy("chunk")
    links = chunks.select("chunk", F.lag("chunk").over(inside).alias("previous"), F.lead("chunk").over(inside).alias("next"))
    chunks = chunks.join(links, "chunk").select(
        "chunk", "previous", "next", F.col("next").isNull().alias("last"), F.col("rows.position").alias("positions"),
        F.col("rows.kind").alias("kinds"), F.array(*(F.lit(c).cast("long") for c in END)).alias("costs_after"))
    chunks = _settled(chunks, _solve_costs, "costs_after", "next")
    chunks = _settled(chunks.withColumn("state_before", F.array(F.lit(0).cast("long"))), _solve_states, "state_before", "previous")
    edits = written(chunks.mapInArrow(_edits, "position long, at_end boolean, edits string, speakers string"), "conversation_edits")

    texts = rows.groupBy("id").agg(F.first("text").alias("text"))
    edited = placed.join(edits.where("not at_end"), "position", "left").join(texts, "id").withColumn("edits", F.coalesce("edits", F.lit("D")))
    # They follow all other turns of their conversation, whatever is deleted there.
    ends = edits.where("at_end").join(placed.select("position", "conv_id"), "position").withColumn("position", F.lit((1 << 63) - 1))
    edited = edited.unionByName(ends, allowMissingColumns=True).withColumn("speakers", F.transform(
        F.regexp_extract_all("speakers", F.lit("(.)")), lambda s: F.when(s == "u", "user").otherwise("assistant")))
    nothing = F.expr("cast(array() as array<struct<role:string,text:string>>)")
    inserted = F.transform(
        F.slice("speakers", F.lit(1), F.length(F.translate("edits", "KRD", ""))), lambda s: F.struct(s.alias("role"), F.lit("").alias("text")))
    kept = F.when(F.col("edits").endswith("K"), F.array(F.struct("role", "text"))).when(
        F.col("edits").endswith("R"), F.array(F.struct(F.element_at("speakers", -1).alias("role"), "text")))
    return edited.select(
        "conv_id", "position", "turn", "role", "text", F.coalesce("copies", F.lit(0)).alias("copies"), "fault", "edits",
        F.concat(F.coalesce(inserted, nothing), F.coalesce(kept, nothing)).alias("repaired"))


class _Report:
    """Faults, edits and repaired turns of one conversation, row by row."""

    def __init__(self):
        self.turns, self.low, self.high = 0, None, None
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.cost, self.audit, self.speaker, self.between, self.hash = 0, [], None, "", hashlib.sha256()

    def add(self, turn, role, copies, fault, own, repaired):
        edits = own + "D" * (copies - 1)
        if turn is not None and turn != self.high:
            self.turns, self.low, self.high = self.turns + 1, turn if self.low is None else self.low, turn
        if copies:
            if self.speaker is not None and self.speaker + role[:1] not in ("su", "ua", "au"):
                self.faults["illegal"] += 1
            self.speaker = role[:1]
            if fault:
                self.faults[fault] += 1
            self.faults["illegal"] += copies - 1
            self.faults["blank" if fault == "blank" else "duplicate"] += copies - 1
        self.audit.append(edits)
        self.cost += DELETE * edits.count("D") + CHANGE * edits.count("R") + INSERT * edits.count("I")
        self.cost += CUT_SHORT * (fault == "truncated" and "D" not in own)
        for line in repaired:
            self.hash.update(f"{self.between}{line['role']}:{line['text']}".encode())
            self.between = "\n"

    def row(self):
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.cost, "".join(self.audit), self.hash.hexdigest()


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """One row per conversation from ``repair_conversations``: counts of its faults, the edits, their cost, and a digest.

    ``gaps`` are numbers that no turn has, ``illegal`` neighbours that are not
    a system and a user turn or a user and an assistant turn, in either order.
    The digest is a SHA-256 of the repaired turns in order, so one task reads
    all turns of a conversation, one after the other.
    """
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, {' long, '.join(numbers)} long, audit string, repaired_sha256 string"

    def report(batches):
        conv, now = None, None
        for batch in batches:
            done = []
            fields = pa.schema([batch.schema.field(0), *((n, pa.int64()) for n in numbers), ("audit", pa.string()), ("repaired_sha256", pa.string())])
            for other, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or other != conv:
                    done += [(conv, *now.row())] if now else []
                    conv, now = other, _Report()
                now.add(*row)
            yield pa.RecordBatch.from_pylist([dict(zip(fields.names, d)) for d in done], fields)
        if now:
            yield pa.RecordBatch.from_pylist([dict(zip(fields.names, (conv, *now.row())))], fields)

    rows = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return rows.select("conv_id", "turn", "role", "copies", "fault", "edits", "repaired").mapInArrow(report, schema)
