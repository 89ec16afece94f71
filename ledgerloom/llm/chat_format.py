"""Training text from conversations, with every turn's span found by rendering prefixes.

A template is any function from turns to text. It is treated as a black box:
successive prefixes are rendered and compared, which shows where each turn
lies and whether the template rewrites what it wrote before.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

TURNS_PER_WINDOW = 32
_CONTEXT: tuple[Turn, ...] = (("user", ""), ("assistant", ""))
_PROBE = "\ue000"
_CONTROL = re.compile(r"\\|[<\[](?=/?(?:s>|INST\]))")
_TURN = re.compile(r"<s>(.*?)\[INST\](.*?)\[/INST\]</s>", re.S)


def escape(text: str) -> str:
    """Double backslashes and break control strings with one, so that no text can pass for a turn mark."""
    return _CONTROL.sub(lambda m: "\\\\" if m[0] == "\\" else m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def instruction_template(turns: Sequence[Turn]) -> str:
    return "".join(f"<s>{escape(role)}[INST]{escape(text)}[/INST]</s>" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``instruction_template`` wrote."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


@dataclass(frozen=True)
class Span:
    """Where a turn lies in the formatted text, and where its own text lies inside it."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int


class RewrittenHistory(ValueError):
    """The template changed earlier output when a turn was added."""


def locate(template: Template, turns: Sequence[Turn], context: Sequence[Turn] = ()) -> tuple[str, list[Span]]:
    """Render ``turns`` one prefix at a time; return the output and each turn's span.

    ``context`` is rendered before the turns and cut off again. A turn's own text
    is what differs when a probe character stands in for it.
    """
    seen = [*context]
    base = before = template(seen)
    spans = []
    for role, text in turns:
        probe = template([*seen, (role, _PROBE)])
        seen.append((role, text))
        after = template(seen)
        if not (after.startswith(before) and probe.startswith(before)):
            raise RewrittenHistory(f"adding turn {len(spans) + 1} ({role}) changed earlier output")
        start = probe.index(_PROBE, len(before))
        end = len(after) - (len(probe) - probe.rindex(_PROBE) - 1)
        spans.append(Span(role, *(k - len(base) for k in (len(before), len(after), start, end))))
        before = after
    return before[len(base) :], spans


def locate_in_windows(template: Template, turns: Sequence[Turn], window: int) -> tuple[str, list[Span]]:
    """As ``locate``, ``window`` turns at a time, each window but the first after a stand-in exchange."""
    text, spans = locate(template, turns[:window])
    for k in range(window, len(turns), window):
        part, found = locate(template, turns[k : k + window], _CONTEXT)
        spans += [Span(s.role, *(len(text) + at for at in (s.start, s.end, s.text_start, s.text_end))) for s in found]
        text += part
    if len(turns) > window and template(turns) != text:
        raise RewrittenHistory("the template was declared independent of earlier turns, but writes a long conversation otherwise")
    return text, spans


def format_conversations(turns: DataFrame, template: Template = instruction_template, conv_col: str = "conv_id", independent: bool = False) -> DataFrame:
    """(conv_id, formatted, spans) per conversation of ``turns`` (conv_id, turn, role, text).

    Turns are ordered by turn, then role, then text; repeated rows are repeated
    turns, null roles and texts are empty, null turns come first, and a row without
    a conversation id is a conversation by itself. Every turn is rendered after
    all turns before it, which takes time that grows with the square of a
    conversation's length. A template that rewrites history stops the job.

    ``independent`` declares that the template writes a turn the same whatever came
    before it. A long conversation is then rendered in windows of turns, later ones
    after a stand-in exchange, in time that grows with its length. It is also
    rendered once as a whole, and the job stops where the windows differ from that.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv, texts in zip(*(batch.column(k).to_pylist() for k in range(2)), strict=True):
                said = [(t["role"], t["text"]) for t in texts]
                text, spans = locate_in_windows(template, said, TURNS_PER_WINDOW if independent else len(said))
                yield from pa.Table.from_pylist([{"id": conv, "formatted": text, "spans": [vars(s) for s in spans]}], target).to_batches()

    span = pa.struct([("role", pa.string()), *((c, pa.int64()) for c in ("start", "end", "text_start", "text_end"))])
    target = pa.schema([("id", pa.int64()), ("formatted", pa.string()), ("spans", pa.list_(span))])
    alone = F.when(F.col("id").isNull(), F.monotonically_increasing_id())
    rows = turns.select(
        F.col(conv_col).cast("long").alias("id"),
        F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    whole = rows.groupBy("id", alone.alias("alone")).agg(F.sort_array(F.collect_list("t")).alias("turns")).select("id", "turns")
    rendered = whole.mapInArrow(render, "id long, formatted string, spans array<struct<role:string,start:long,end:long,text_start:long,text_end:long>>")
    return rendered.withColumnRenamed("id", conv_col)


def loss_text(formatted: str, spans: Sequence) -> str:
    """The unescaped text under the loss mask: what assistants said, in order."""
    return "".join(unescape(formatted[s["text_start"] : s["text_end"]]) for s in spans if s["role"] == "assistant")


def digests(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Turn count and SHA-256 digests of the turns and of the loss-bearing text, read back from formatted conversations."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, text, spans in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                turns, loss = read_turns(text), loss_text(text, spans)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                rows.append((conv, len(turns), _sha256(said), len(loss), _sha256(loss), len(text)))
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    schema = "id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select(conv_col, "formatted", "spans").mapInArrow(read, schema).withColumnRenamed("id", conv_col)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode(errors="surrogatepass")).hexdigest()
