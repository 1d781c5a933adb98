"""Chat formatting of turns made of typed parts.

A turn is a list of parts: text, image, audio or document. A visitor flattens them
into one string, in order. Text is escaped so that it can't hold a control string;
each attachment leaves a placeholder and an entry with its reference and the number
of tokens that will take its place. Formatting works on single turns, so a
conversation of any length is never held as a whole.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>\n"
PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
PAGE_TOKENS = 1024
LEARNED_ROLE = "assistant"

PARTS = ("array<struct<kind: string, text: string, reference: string, width: int, height: int, "
         "seconds: double, pages: int>>")
FORMATTED = ("conv_id long, turn long, formatted string, loss array<struct<start: int, end: int>>, "
             "attachments array<struct<kind: string, reference: string, start: int, tokens: long>>")
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")

_ATTACHMENT = re.compile(r"<\|(?:image|audio|document)\|>")


def escape(text: str) -> str:
    """Text without any ``<``, so that no control string can come about, also where two texts meet.

    :func:`unescape` gives the text back.
    """
    return text.replace("\\", "\\\\").replace("<", "\\l")


def unescape(text: str) -> str:
    return re.sub(r"\\([\\l])", lambda found: "<" if found[1] == "l" else found[1], text)


@dataclass
class Flattener:
    """Visits the parts of one turn in order and writes them into one string."""

    learned: bool
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    loss: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def write(self, piece: str) -> int:
        start, self.length = self.length, self.length + len(piece)
        self.pieces.append(piece)
        return start

    def visit(self, part: dict) -> None:
        """A null part is left out; an unknown kind is an error, as its content would be lost."""
        if part is not None:
            getattr(self, f"visit_{part['kind'] or 'text'}")(part)

    def visit_text(self, part: dict) -> None:
        start = self.write(escape(part["text"] or ""))
        if self.learned and self.length > start:
            self.loss.append({"start": start, "end": self.length})

    def attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"kind": part["kind"], "reference": part["reference"],
                                 "start": self.write(f"<|{part['kind']}|>"), "tokens": tokens})

    def visit_image(self, part: dict) -> None:
        self.attach(part, ceil((part["width"] or 0) / PATCH_PIXELS) * ceil((part["height"] or 0) / PATCH_PIXELS))

    def visit_audio(self, part: dict) -> None:
        self.attach(part, ceil((part["seconds"] or 0) * AUDIO_TOKENS_PER_SECOND))

    def visit_document(self, part: dict) -> None:
        self.attach(part, (part["pages"] or 0) * PAGE_TOKENS)


def format_turn(role: str | None, parts: list[dict] | None) -> Flattener:
    """One formatted turn. Only text of the assistant is under the loss mask."""
    out = Flattener(role == LEARNED_ROLE)
    out.write(f"{TURN}{escape(role or '')}{BODY}")
    for part in parts or []:
        out.visit(part)
    out.write(END)
    return out


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn, without its attachments."""
    role, body = formatted[len(TURN):-len(END)].split(BODY, 1)
    return unescape(role), unescape(_ATTACHMENT.sub("", body))


def text_turns(conversations: DataFrame) -> DataFrame:
    """Turns of one text part each, from plain ``conv_id, turn, role, text``."""
    part = F.struct(F.lit("text"), F.coalesce("text", F.lit("")), *[F.lit(None)] * 5)
    return conversations.select("conv_id", "turn", "role", F.array(part).cast(PARTS).alias("parts"))


def formatted(turns: DataFrame) -> DataFrame:
    """One row per turn of ``turns (conv_id, turn, role, parts)``: string, loss spans and attachments.

    Spans count code points of the turn's string. A null role is an empty one, and null or
    no parts give an empty body. Rows are not put in order; repeated rows are each formatted.
    """
    def run(batches):
        for batch in batches:
            own = [format_turn(r["role"], r["parts"]) for r in batch.select(["role", "parts"]).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array(["".join(t.pieces) for t in own], pa.string()),
                 pa.array([t.loss for t in own], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array([t.attachments for t in own], pa.list_(pa.struct(
                     [("kind", pa.string()), ("reference", pa.string()), ("start", pa.int32()), ("tokens", pa.int64())])))],
                names=["conv_id", "turn", "formatted", "loss", "attachments"])

    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        "role", "parts").mapInArrow(run, FORMATTED)


def digests(turns: DataFrame) -> DataFrame:
    """What each conversation of ``formatted`` turns says when read back, as :data:`DIGESTS`.

    Turns are hashed one after another in the order of ``turn`` (equal ones by their string),
    so memory doesn't grow with a conversation. Turns without conv_id are one conversation.
    """
    def run(batches):
        current, state = object(), None

        def closed():
            n, said, chars, learned, total = state
            return current, n, said.hexdigest(), chars, learned.hexdigest(), total

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != current:
                    if state is not None:
                        done.append(closed())
                    current, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_turn(row["formatted"])
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                for span in row["loss"]:
                    learned = unescape(row["formatted"][span["start"]:span["end"]])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(row["formatted"])
            yield _digest_batch(done)
        if state is not None:
            yield _digest_batch([closed()])

    return (turns.select("conv_id", "turn", "formatted", "loss").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(run, DIGESTS))


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = [f.split()[0] for f in DIGESTS.split(", ")]
    columns = list(zip(*rows, strict=True)) or [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
