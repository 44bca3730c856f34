"""Repair of conversation structure by cheapest edits.

A sound conversation has the role initials ``(s?(ua)+)?``: perhaps a system
turn, then user and assistant in turns.  Every row is kept, given another role
or deleted, and turns with empty text are inserted, at the least total cost.

The cost of repairing the rest of a conversation, for each role that may have
come before, is a small vector.  Up to a constant only a few dozen vectors
occur, so tables hold what every block of four rows does to each of them
(the method of the Four Russians).  A conversation is read from its end, one
lookup a block; then each block is expanded again from its right edge to write
down the edits, the first of the alphabet among equally cheap ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

BLANKS = " \t\n\r\x0b\x0c"
KEEP, RENAME, DELETE, INSERT = 0, 2, 3, 2
#: Added for a row that stays although its text breaks off.
TRUNCATED = 1
#: What came before: nothing, a system turn, a user turn or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that an insertion or a new role adds after each of them.
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Least cost to complete a conversation that has no more rows.
AT_END = (0, 4, 2, 0)
#: Row symbols: twice the role (system, user, assistant, other), plus one if the text breaks off.
MUST_GO, NO_ROW = 8, 9
SYMBOLS, BLOCK = 10, 4
#: Rows and characters of one batch of results.
BATCH_ROWS, BATCH_CHARS = 5_000, 4_000_000


def _kept(before: int, symbol: int) -> int | None:
    """What a kept row leads to, if it may follow."""
    role = symbol // 2
    if role == 0:
        return SYSTEM if before == START else None
    return {1: USER, 2: ASSISTANT}.get(role) if NEXT[before] == role + 1 else None


def _choices(symbol: int, after: tuple[int, ...], before: int) -> list[tuple[int, str, int]]:
    """Cost of the rest, edit and what then came before, for every edit of one row."""
    if symbol == NO_ROW:
        return [(after[before], "", before)]
    found = [(DELETE + after[before], "D", before)]
    if symbol != MUST_GO:
        extra = TRUNCATED * (symbol % 2)
        if _kept(before, symbol) is not None:
            found.append((KEEP + extra + after[_kept(before, symbol)], "K", _kept(before, symbol)))
        found.append((RENAME + extra + after[NEXT[before]], "R", NEXT[before]))
    return found


def _row_edits(symbol: int, after: tuple[int, ...]) -> list[tuple[int, str, int]]:
    """Per turn before a row: least cost of the rest, edits up to the row's own, and what then came before.

    At most two insertions help.  Of equally cheap edits the least string wins;
    none of them begins another, as the row's own letter ends it.
    """
    best = []
    for before in range(4):
        options, at = [], before
        for inserted in range(1 if symbol == NO_ROW else 3):
            options += [(INSERT * inserted + cost, "I" * inserted + edit, then) for cost, edit, then in _choices(symbol, after, at)]
            at = NEXT[at]
        best.append(min(options))
    return best


class BlockTables:
    """Transitions of normalised cost vectors over single rows and over blocks of rows."""

    def __init__(self):
        self.vectors, numbers = [AT_END], {AT_END: 0}
        #: Per vector and symbol: number of the vector before the row, and the edits per turn before it.
        self.steps: list[tuple[int, list[tuple[str, int]]]] = []
        for vector in self.vectors:  # grows while new vectors turn up
            for symbol in range(SYMBOLS):
                edits = _row_edits(symbol, vector)
                least = min(cost for cost, _, _ in edits)
                earlier = tuple(cost - least for cost, _, _ in edits)
                if earlier not in numbers:
                    numbers[earlier] = len(self.vectors)
                    self.vectors.append(earlier)
                self.steps.append((numbers[earlier], [(edit, then) for _, edit, then in edits]))
        one = [number for number, _ in self.steps]
        #: Per vector and block of symbols: number of the vector before the block.
        self.blocks = []
        for number in range(len(self.vectors)):
            for block in product(range(SYMBOLS), repeat=BLOCK):
                at = number
                for symbol in reversed(block):
                    at = one[at * SYMBOLS + symbol]
                self.blocks.append(at)

    def edits(self, symbols: bytes) -> Iterator[str]:
        """For every row its edit, after the letters of turns inserted before it; last, those inserted at the end."""
        padded = symbols + bytes([NO_ROW]) * (-len(symbols) % BLOCK)
        size, at, edges = SYMBOLS**BLOCK, 0, bytearray()
        for i in range(len(padded) - BLOCK, -1, -BLOCK):
            edges.append(at)
            a, b, c, d = padded[i : i + BLOCK]
            at = self.blocks[at * size + ((a * SYMBOLS + b) * SYMBOLS + c) * SYMBOLS + d]
        before = START
        for i in range(0, len(symbols), BLOCK):
            at, steps = edges.pop(), []
            for symbol in reversed(padded[i : i + BLOCK]):
                at, edits = self.steps[at * SYMBOLS + symbol]
                steps.append(edits)
            for edits in reversed(steps[-(len(symbols) - i) :]):
                edit, before = edits[before]
                yield edit
        yield "I" * (AT_END[before] // INSERT)


@lru_cache(1)
def block_tables() -> BlockTables:
    """The tables, made once in every Python process."""
    return BlockTables()


def _marked(turns: DataFrame) -> DataFrame:
    """Every row with its fault and symbol; all rows of a conversation lie in one partition."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")).repartition("conv_id")
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    ending = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = F.when(ending == "", "blank").when(F.row_number().over(earlier) > 1, "duplicate").when(
        ~F.right(ending, F.lit(1)).isin(".", "!", "?"), "truncated"
    )
    place = F.instr(F.lit("sua"), F.substring("role", 1, 1))
    initial = F.when((place > 0) & (F.col("role") != ""), place - 1).otherwise(3)
    goes = F.col("fault").isin("blank", "duplicate")
    symbol = F.when(goes, MUST_GO).otherwise(2 * initial + F.when(F.col("fault") == "truncated", 1).otherwise(0))
    return rows.withColumn("fault", fault).withColumn("symbol", symbol)


def _read_twice(turns: DataFrame) -> DataFrame:
    """Rows in order, every conversation twice: first its symbols alone, then its texts.

    So a task that repairs a conversation holds one byte for each of its rows
    and streams through the texts.
    """
    marked = _marked(turns)
    blank = F.struct(F.lit(0).alias("reading"), F.lit(None).cast("string").alias("text"))
    full = F.struct(F.lit(1).alias("reading"), F.col("text"))
    twice = marked.select("conv_id", "turn", "role", F.col("text").alias("order"), "fault", "symbol", F.explode(F.array(blank, full)).alias("r"))
    return twice.sortWithinPartitions("conv_id", "r.reading", F.asc_nulls_first("turn"), "role", "order").select(
        "conv_id", "turn", "role", "fault", "symbol", "r.*"
    )


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Conversation, turn, edit, fault, role before, role after and text of every row, insertions included."""
    here, reading, symbols, edits, before = object(), 0, bytearray(), iter(()), START

    def inserted(letters: str):
        nonlocal before
        for _ in letters:
            before = NEXT[before]
            yield here, None, "I", None, None, NAMES[before], ""

    for batch in batches:
        for conv_id, turn, role, fault, symbol, again, text in zip(*(column.to_pylist() for column in batch.columns)):
            if not again:
                if reading or conv_id != here:
                    yield from inserted(next(edits, ""))
                    here, reading, symbols = conv_id, 0, bytearray()
                symbols.append(symbol)
                continue
            if not reading:
                reading, edits, before = 1, block_tables().edits(bytes(symbols)), START
            letters = next(edits)
            yield from inserted(letters[:-1])
            edit, name = letters[-1], role
            if edit == "K":
                before = _kept(before, symbol)
            elif edit == "R":
                before = NEXT[before]
                name = NAMES[before]
            yield here, turn, edit, fault, role, None if edit == "D" else name, text
    yield from inserted(next(edits, ""))


def _written(rows: Iterable[tuple], schema: pa.Schema, width) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size; ``width(row)`` is the length of its texts."""
    part, chars = [], 0
    for row in rows:
        part.append(row)
        chars += width(row)
        if len(part) >= BATCH_ROWS or chars >= BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
            part, chars = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The rows of every repaired conversation in order, with the edit that made each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are left out.  Returns ``conv_id``, ``place`` (from 0, deleted rows
    included), ``turn``, ``edit`` (K keep, R new role, D delete, I insert),
    ``fault`` (``blank``, ``duplicate``, ``truncated`` or NULL), ``old_role``,
    ``role`` (NULL if deleted) and ``text``.

    Rows are ordered by turn, NULL first, then role and text.  NULL roles and
    texts count as one space.  Blank rows and repeats of an earlier role and
    text must go.  An empty table gives no rows.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def placed():
            here, place = object(), 0
            for row in _repaired(batches):
                place = place + 1 if row[0] == here else 0
                here = row[0]
                yield row[0], place, *row[1:]

        yield from _written(placed(), arrow, lambda row: len(row[-1]))

    key = turns.schema["conv_id"].dataType
    arrow = _schema(key, place="int32", turn="int64", edit="string", fault="string", old_role="string", role="string", text="string")
    columns = f"conv_id {key.simpleString()}, place int, turn long, edit string, fault string, old_role string, role string, text string"
    return _read_twice(turns).mapInArrow(repair, columns)


def _schema(key, **fields: str) -> pa.Schema:
    return pa.schema([("conv_id", to_arrow_type(key))] + [(name, pa.type_for_alias(kind)) for name, kind in fields.items()])


class _Report:
    """Counts, edits and digest of one conversation, row by row."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.first, self.last = conv_id, 0, None, None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.cost, self.role, self.edits = 0, 0, None, bytearray()
        self.digest, self.empty = hashlib.sha256(), True

    def add(self, turn, edit, fault, old_role, role, text) -> None:
        self.edits += edit.encode()
        self.cost += {"K": KEEP, "R": RENAME, "D": DELETE, "I": INSERT}[edit]
        if edit != "I":
            if turn is not None:
                self.first = turn if self.first is None else self.first
                self.turns += turn != self.last
                self.last = turn
            if fault:
                self.faults[fault] += 1
                self.cost += TRUNCATED * (fault == "truncated" and edit != "D")
            if self.role is not None and self.role[:1] + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.role = old_role
        if edit != "D":
            self.digest.update(("" if self.empty else "\n").encode() + f"{role}:{text}".encode("utf-8", "surrogatepass"))
            self.empty = False

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, self.edits.decode(), self.digest.hexdigest()


def conversation_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it, and its cheapest repair.

    Takes the same rows as ``repair_conversations``.  ``gaps`` are turn numbers
    missing between the first and the last; ``blank``, ``duplicate`` and
    ``truncated`` count rows by their first fault, ``illegal`` neighbours whose
    roles may not follow each other; ``cost`` and ``audit`` are the cheapest
    edits' cost and letters; ``repaired_sha256`` is the digest of the repaired
    ``role:text`` lines.  A conversation's texts are hashed as they stream by,
    never held together.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            own = None
            for conv_id, *row in _repaired(batches):
                if own is None or own.conv_id != conv_id:
                    if own is not None:
                        yield own.row()
                    own = _Report(conv_id)
                own.add(*row)
            if own is not None:
                yield own.row()

        yield from _written(rows(), arrow, lambda row: len(row[-2]))

    key = turns.schema["conv_id"].dataType
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    arrow = _schema(key, **dict.fromkeys(counts, "int64"), audit="string", repaired_sha256="string")
    columns = f"conv_id {key.simpleString()}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"
    return _read_twice(turns).mapInArrow(report, columns)
