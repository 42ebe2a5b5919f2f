"""Repair the role structure of conversations at the lowest cost.

A conversation is well formed if it may start with a system message and then has pairs
of a user's and an assistant's message, or if it is empty. Its messages can be kept,
deleted or given another role, and empty ones can be inserted. These edits form a graph
over (messages read, last role), and a path's weight is one large integer: the high
digits are its cost, the low digits its edit letters from the first position on, padded
with zeros. The smallest integer is therefore the cheapest repair and, among equally
cheap ones, the one whose letters come first in the alphabet. No other rule decides.

Two paths of equal cost that have read the same messages never have letters of which
one continues the other, as further insertions cost more. So the best path to a node
stays the best whatever follows, and only one per last role is kept. Letters that all
kept paths share are settled and taken off the integers, which keeps them short in
conversations of any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACE = " \t\n\x0b\x0c\r"
_DIGITS = {"D": 1, "I": 2, "K": 3, "R": 4}  # in the order of the letters
_LETTERS = {digit: letter for letter, digit in _DIGITS.items()}
_BITS = 3
_WIDTH = 64
_SETTLE_EVERY = 128
_ROWS_AT_ONCE = 256

#: Which role may follow the last one; "" stands for an empty conversation.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_FULL = {"u": b"user", "a": b"assistant"}
_COSTS = {"K": 0, "I": 2, "R": 2, "D": 3}

_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long,"
    " cost long, audit string, repaired_sha256 string"
)


@dataclass
class _Path:
    """The best repair that ends with one role."""

    weight: int = 0
    length: int = 0
    written: "hashlib._Hash" = field(default_factory=hashlib.sha256)


class _Repair:
    """The repairs of one conversation while its messages are read in order."""

    def __init__(self):
        self._paths = {"": _Path()}
        self._width = _WIDTH
        self._settled: list[str] = []
        self._read = 0

    def _offer(self, found: dict, path: _Path, letter: str, more: int, role: str, message: bytes | None) -> bool:
        """Extend `path` by one edit; keep it if no path to `role` weighs less."""
        if path.length >= self._width:
            raise ValueError("no digit left for another letter")
        cost = (_COSTS[letter] + more) << (_BITS * self._width)
        weight = path.weight + cost + (_DIGITS[letter] << (_BITS * (self._width - path.length - 1)))
        if role in found and found[role][0] <= weight:
            return False
        found[role] = weight, path, message
        return True

    def _grown(self, found: dict, separate: dict) -> dict[str, _Path]:
        grown = {}
        for role, (weight, path, message) in found.items():
            written = path.written
            if message is not None:
                written = written.copy()
                written.update(b"\n" + message if separate[id(path)] else message)
            grown[role] = _Path(weight, path.length + 1, written)
        return grown

    def _insert(self) -> None:
        """Insert empty messages wherever that leads to a role more cheaply."""
        open_roles = list(self._paths)
        while open_roles:
            last = open_roles.pop()
            path = self._paths[last]
            for role in _NEXT[last].replace("s", ""):
                found = {role: (self._paths[role].weight, None, None)} if role in self._paths else {}
                if self._offer(found, path, "I", 0, role, _FULL[role] + b":"):
                    self._paths |= self._grown(found, {id(path): last != ""})
                    open_roles.append(role)

    def _make_room(self) -> None:
        """Settle shared letters now and then, and widen the integers where needed."""
        self._read += 1
        paths = list(self._paths.values())
        if self._read % _SETTLE_EVERY == 0:
            low = (1 << (_BITS * self._width)) - 1
            differ = 0
            for path in paths:
                differ |= (path.weight ^ paths[0].weight) & low
            shared = min(self._width - -(-differ.bit_length() // _BITS), *[p.length for p in paths])
            if shared:
                self._settled.append(self._letters(paths[0], shared))
                rest = _BITS * (self._width - shared)
                for path in paths:
                    cost = path.weight >> (_BITS * self._width)
                    path.weight = cost << rest | path.weight & ((1 << rest) - 1)
                    path.length -= shared
                self._width -= shared
        # One edit per message and at most two insertions before and after it.
        missing = max(p.length for p in paths) + 6 - self._width
        if missing > 0:
            more = max(missing, self._width, _WIDTH)
            for path in paths:
                path.weight <<= _BITS * more
            self._width += more

    def _letters(self, path: _Path, count: int) -> str:
        digits = (path.weight & ((1 << (_BITS * self._width)) - 1)) >> (_BITS * (self._width - count))
        return "".join([_LETTERS[int(d)] for d in f"{digits:o}"]) if count else ""

    def read(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        self._make_room()
        self._insert()
        found: dict = {}
        message = None
        for last, path in self._paths.items():
            self._offer(found, path, "D", 0, last, None)
            if must_go:
                continue
            if message is None:
                message = b":" + text.encode("utf-8", "surrogatepass")
            for target in _NEXT[last]:
                if role[:1] == target:
                    self._offer(found, path, "K", truncated, target, role.encode("utf-8", "surrogatepass") + message)
                if target != "s":
                    self._offer(found, path, "R", truncated, target, _FULL[target] + message)
        self._paths = self._grown(found, {id(path): last != "" for last, path in self._paths.items()})

    def finish(self) -> tuple[int, str, str]:
        """Cost, edit letters and the SHA-256 of the repaired messages."""
        self._make_room()
        self._insert()
        best = min((self._paths[r] for r in ("", "a") if r in self._paths), key=lambda path: path.weight)
        audit = "".join(self._settled) + self._letters(best, best.length)
        return best.weight >> (_BITS * self._width), audit, best.written.hexdigest()


class _Conversation:
    """Counts the faults of one conversation and repairs it."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self._first = self._last = None
        self._turns = self._blank = self._duplicate = self._truncated = self._illegal = 0
        self._role: str | None = None
        self._seen: set[bytes] = set()
        self._repair = _Repair()

    def read(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self._last:
            self._first = turn if self._first is None else self._first
            self._last = turn
            self._turns += 1
        if self._role is not None and self._role[:1] + role[:1] not in ("su", "ua", "au"):
            self._illegal += 1
        self._role = role
        content = f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass")
        content = hashlib.blake2b(content, digest_size=16).digest()
        visible = text.rstrip(_SPACE)
        blank, duplicate = not visible, content in self._seen
        truncated = not blank and not duplicate and visible[-1] not in ".!?"
        self._seen.add(content)
        self._blank += blank
        self._duplicate += duplicate and not blank
        self._truncated += truncated
        self._repair.read(role, text, blank or duplicate, truncated)

    def finish(self) -> tuple:
        gaps = 0 if self._last is None else self._last - self._first + 1 - self._turns
        counts = gaps, self._blank, self._duplicate, self._truncated, self._illegal
        return self.conv_id, *counts, *self._repair.finish()


def _repair_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [*[pa.int64()] * 7, pa.string(), pa.string()]
    names = [column.split()[0] for column in _SCHEMA.split(",")]

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    now, done = None, []
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
            for conv_id, *message in zip(*[c.to_pylist() for c in batch.slice(at, _ROWS_AT_ONCE).columns]):
                if now is None or now.conv_id != conv_id:
                    if now:
                        done.append(now.finish())
                    now = _Conversation(conv_id)
                now.read(*message)
            if len(done) >= _ROWS_AT_ONCE:
                yield batch_of(done)
                done = []
    if now:
        done.append(now.finish())
    if done:
        yield batch_of(done)


def repair_conversations(messages: DataFrame, every: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation in `messages`.

    `messages` has `conv_id`, `turn`, `role` and `text`; further columns are ignored.
    They are read by turn, NULL turns first, then by role and text. NULL roles and texts
    count as one space, and a NULL `conv_id` is a conversation like any other. `every`
    may name conversations (`conv_id`) to report even if they have no message.

    Columns: `gaps` (turns missing between the first and the last), `blank`, `duplicate`
    (role and text seen before) and `truncated` (no final `.`, `!` or `?`) messages, each
    counted under its first fault only, `illegal` neighbours, `cost`, `audit` (the edits:
    Keep, Rerole, Delete, Insert) and `repaired_sha256` of the repaired `role:text` lines.

    A conversation is read message by message and never held as a whole; what is kept
    of a message is a 16-byte digest.
    """
    known = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *known)
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    found = rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_repair_sorted, _SCHEMA)
    if every is None:
        return found
    ids = every.select(F.col("conv_id").cast("long").alias("_id")).distinct()
    nothing = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    filled = [F.coalesce(c, nothing.get(c, F.lit(0).cast("long"))).alias(c) for c in found.columns[1:]]
    return ids.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(F.col("_id").alias("conv_id"), *filled)
