"""Chat formatting from a declarative template.

A finite-state machine over the roles checks the order of a conversation's
turns and emits each turn as segments of text, with a flag that says whether
training learns to write the segment.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadrante.session import ship_package

# {role} is a turn's role, {text} its text.  ``learned`` roles are trained on.
# ``order`` names the roles that may follow a state; a state is a role, or ""
# at a conversation's start.
TEMPLATE = {
    "turn": ["<|im_start|>{role}\n", "{text}", "<|im_end|>\n"],
    "learned": ["assistant"],
    "order": {"": ["system", "user"], "system": ["user"], "user": ["assistant"], "assistant": ["user", "tool"], "tool": ["assistant", "tool"]},
}


def escape(text: str) -> str:
    """No ``<|`` is left: a backslash parts it, one more than stood there."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


SEGMENTS = "conv_id long, turn long, in_order boolean, segments array<struct<text:string,learned:boolean>>"


def format_turns(df: DataFrame, template: dict = TEMPLATE) -> DataFrame:
    """One row per turn of ``conv_id``, ``turn``, ``role`` and ``text``:
    its segments, and ``in_order``, whether the template lets the role follow.

    The result's partitions hold whole conversations in order; a turn is held
    at a time, however long its conversation.  Turns with equal numbers are
    taken by role and text.  A null text or role is empty; a null ``conv_id``
    is a conversation like any other.  Further columns are left out.
    """
    turns = df.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = object(), ""
        for batch in batches:
            in_order, segments = [], []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != last:
                    last, state = conv, ""
                in_order.append(role in template["order"].get(state, ()))
                state = role
                fill = {"{role}": escape(role), "{text}": escape(text)}
                segments.append([{"text": re.sub(r"\{role\}|\{text\}", lambda m: fill[m[0]], part),
                                  "learned": part == "{text}" and role in template["learned"]} for part in template["turn"]])
            kind = pa.list_(pa.struct([("text", pa.string()), ("learned", pa.bool_())]))
            yield pa.RecordBatch.from_pydict({"conv_id": batch.column("conv_id"), "turn": batch.column("turn"), "in_order": in_order, "segments": pa.array(segments, kind)})

    ship_package(df.sparkSession)
    return turns.mapInArrow(run, SEGMENTS)


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and sum each one up: its turns, the text
    under the loss mask, both unescaped, and the formatted length.  Takes the
    result of :func:`format_turns` as it is, partition by partition."""
    turn = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, schema = None, pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                                       ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("in_order", pa.bool_())])
        row = lambda s: {"conv_id": s[0], "n_turns": s[1], "turns_sha256": s[2].hexdigest(), "loss_chars": s[3], "loss_sha256": s[4].hexdigest(), "formatted_chars": s[5], "in_order": s[6]}
        for batch in batches:
            done = []
            for conv, in_order, segments in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "in_order", "segments"))):
                if now is None or conv != now[0]:
                    done += [now] if now else []
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                text = "".join(s["text"] for s in segments)
                for role, said in turn.findall(text):
                    now[1] += 1
                    now[2].update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                for learned in (unescape(s["text"]) for s in segments if s["learned"]):
                    now[3] += len(learned)
                    now[4].update(learned.encode())
                now[5] += len(text)
                now[6] &= in_order
            yield pa.RecordBatch.from_pylist([row(s) for s in done], schema)
        if now:
            yield pa.RecordBatch.from_pylist([row(now)], schema)

    ship_package(formatted.sparkSession)
    return formatted.mapInArrow(run, DIGESTS)
