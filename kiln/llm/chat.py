"""Chat formatting with a loss mask, found by rendering a conversation turn by turn.

The template is a black box from turns to text. Rendering one more turn at a time shows which part of the output each
turn adds, and a probe text in the turn's place shows where in that part its own text stands. A template that
changes what it has already written is reported, not trusted.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Control strings of the template below; any text may hold them, escaped.
START, END = "<|im_start|>", "<|im_end|>"
#: A character from the private use area that stands for a turn's text while its place is looked for.
PROBE = "\ue000"
#: Characters of text after which a long conversation goes on in another row.
PART = 1 << 20

Turns = list[tuple[str, str]]


def escape(text: str) -> str:
    """``text`` with a backslash added between ``<`` and ``|``, and one to any that stand there; no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: Turns) -> str:
    """Each turn between control strings: its role, a line break and its text."""
    return "".join(f"{START}{escape(role).replace('%', '%25').replace(chr(10), '%0A')}\n{escape(text)}{END}\n" for role, text in turns)


def read_turns(formatted: str) -> Turns:
    """The turns that ``render`` was given."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, text = part[: -len(END) - 1].partition("\n")
        turns.append((unescape(role.replace("%0A", "\n").replace("%25", "%")), unescape(text)))
    return turns


def added_by(turn: tuple[str, str], earlier: Turns, out: str, template: Callable[[Turns], str]) -> tuple[str, int, int] | None:
    """What ``turn`` adds to ``out``, the output for the ``earlier`` turns, and where in that its own text starts and ends.

    None if the template rewrites its history.
    """
    longer, probed = template([*earlier, turn]), template([*earlier, (turn[0], PROBE)])
    if not longer.startswith(out) or not probed.startswith(out):
        return None
    start = probed.rfind(PROBE)
    if start < len(out) or longer[:start] != probed[:start] or not longer.endswith(probed[start + 1 :]):
        return None
    return longer[len(out) :], start - len(out), len(longer) - (len(probed) - start - 1) - len(out)


def turn_spans(turns: Turns, template: Callable[[Turns], str]) -> tuple[str, list[tuple[int, int]] | None]:
    """The whole output and where each turn's text stands in it; no places if the template rewrites its history."""
    out, spans = template([]), []
    for i, turn in enumerate(turns):
        found = added_by(turn, turns[:i], out, template)
        if found is None:
            return template(turns), None
        piece, start, end = found
        spans.append((len(out) + start, len(out) + end))
        out += piece
    return out, spans


def next_spans(earlier: Turns, turns: Turns, template: Callable[[Turns], str], looks_back: int) -> tuple[str, list[tuple[int, int]]]:
    """What ``turns`` add to a conversation that ends in ``earlier``, and where each turn's text stands in that.

    Each turn is rendered after the ``looks_back`` turns before it, and again after one more, which must make no difference.
    """
    pieces = [] if earlier else [template([])]
    spans, at = [], sum(map(len, pieces))
    for turn in turns:
        earlier = earlier[-looks_back - 1 :]
        near = earlier[len(earlier) - min(looks_back, len(earlier)) :]
        found = added_by(turn, near, template(near), template)
        if found is None or len(near) < len(earlier) and found != added_by(turn, earlier, template(earlier), template):
            raise ValueError(f"the template looks back further than {looks_back} turns or rewrites its history; leave looks_back out")
        piece, start, end = found
        pieces.append(piece)
        spans.append((at + start, at + end))
        at += len(piece)
        earlier = [*earlier, turn]
    return "".join(pieces), spans


def format_chats(
    rows: DataFrame, template: Callable[[Turns], str] = render, learn: str = "assistant", looks_back: int | None = None,
    id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row for each conversation in ``rows``, which has a row for every turn.

    Columns: the id, ``part`` (0), ``formatted``, ``roles``, ``spans`` (start and end of every turn's text in ``formatted``, in code
    points), ``loss_spans`` (those of the role to ``learn``) and ``rewrites_history``; such conversations have null
    spans. Turns are ordered by number, a null one last, then by role and text; repeated rows are repeated turns. Null
    roles and texts are empty. Rows are sorted, not gathered, and a task holds one conversation at a time; rendering takes
    time in proportion to a conversation's length times its turns.

    That is too much for very long conversations. If what a turn adds depends on no more than some turns before it, say
    how many in ``looks_back`` (0 for ``render``). Time then grows with the length alone, and a task holds about ``PART``
    characters: a longer conversation goes on in further rows, numbered by ``part``, that follow each other, with the places
    in their own ``formatted``. A template that breaks the promise is an error.
    """
    kind = rows.schema[id_col].dataType.simpleString()
    empty = F.lit("")
    turns = rows.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), empty).alias("role"), F.coalesce(F.col(text_col), empty).alias("text"),
    )
    ordered = turns.repartition("id").sortWithinPartitions("id", F.col("turn").asc_nulls_last(), "role", "text")
    places = "array<struct<start:bigint,end:bigint>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        names = ["id", "part", "formatted", "roles", "spans", "loss_spans", "rewrites_history"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.string()), span, span, pa.bool_()]
        done: list[tuple] = []
        current, part, earlier, held, length, size = None, 0, [], [], 0, 0

        def finish() -> None:
            nonlocal part, earlier, held, length, size
            if looks_back is None:
                formatted, spans = turn_spans(held, template)
            else:
                formatted, spans = next_spans(earlier, held, template, looks_back)
                earlier = [*earlier, *held][-looks_back - 1 :]
            as_rows = None if spans is None else [{"start": a, "end": b} for a, b in spans]
            loss = None if spans is None else [x for x, (role, _) in zip(as_rows, held) if role == learn]
            done.append((current, part, formatted, [role for role, _ in held], as_rows, loss, spans is None))
            part, held, length, size = part + 1, [], 0, size + len(formatted)

        def flushed() -> pa.RecordBatch:
            nonlocal size
            out = pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*done), kinds)], names)
            done.clear()
            size = 0
            return out

        for batch in batches:
            kinds[0] = batch.schema.field(0).type
            for key, _, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if held and (key != current or looks_back is not None and length > PART):
                    finish()
                    if size > 1 << 22:
                        yield flushed()
                if key != current:
                    part, earlier = 0, []
                current = key
                held.append((role, text))
                length += len(START + role + text + END)
        if held:
            finish()
        if done:
            yield flushed()

    out = ordered.mapInArrow(
        run, f"id {kind}, part bigint, formatted string, roles array<string>, spans {places}, loss_spans {places}, rewrites_history boolean"
    )
    return out.withColumnRenamed("id", id_col)


def chat_digests(chats: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What the formatted text of each of ``chats`` says when it is read back.

    Columns: the id, ``n_turns``, ``turns_sha256`` (of role, line break, text and line break for each turn), ``loss_chars``
    and ``loss_sha256`` (of all text under the loss mask) and ``formatted_chars``. Nothing is under a null mask. Parts of a
    conversation must follow each other, as ``format_chats`` returns them; they are read one by one.
    """
    kind = chats.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        done: list[list] = []
        for batch in batches:
            kinds[0] = batch.schema.field(0).type
            for key, part, text, spans in zip(*[c.to_pylist() for c in batch.columns]):
                if part == 0:
                    done.append([key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0])
                turns = read_turns(text)
                loss = "".join(unescape(text[x["start"] : x["end"]]) for x in spans or [])
                row = done[-1]
                row[2].update("".join(f"{role}\n{said}\n" for role, said in turns).encode())
                row[4].update(loss.encode())
                row[1], row[3], row[5] = row[1] + len(turns), row[3] + len(loss), row[5] + len(text)
            yield from digests(done[:-1], kinds, names)  # the last one may go on
            del done[:-1]
        yield from digests(done, kinds, names)

    def digests(rows: list[list], kinds: list[pa.DataType], names: list[str]) -> Iterator[pa.RecordBatch]:
        if rows:
            rows = [[x.hexdigest() if i in (2, 4) else x for i, x in enumerate(row)] for row in rows]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

    out = chats.select(F.col(id_col).alias("id"), "part", "formatted", "loss_spans").mapInArrow(
        run, f"id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    return out.withColumnRenamed("id", id_col)
