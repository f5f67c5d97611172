"""Chat formatting: conversations as training texts, with the spans that a model learns from.

Any template that turns a list of turns into a text can be used; nothing needs
to be known about it. Rendering one more turn at a time and comparing each
output with the one before shows where every turn lies. A template that changes
what it wrote for earlier turns has no fixed spans; that is detected and
reported.

Defined results: turns are in order of ``turn``, those with equal or NULL
numbers in order of number, role and text. Repeated rows are repeated turns. A
NULL text or role counts as empty. Conversations are formatted whole, so a
task needs memory for its longest conversation, and time that grows with its
length times its number of turns. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

#: Stands for a turn's text while its place is looked for.
PROBE = "\ue000\ue001"

SCHEMA = ("conv_id bigint, formatted string, rewrites_history boolean, "
          "texts array<struct<role: string, begin: int, end: int>>")
DIGEST = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
          "formatted_chars bigint")

_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Keep a text from holding control strings, which all begin with ``<|``: put a backslash into each such pair."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn between start and end marks, its role on a line of its own."""
    return "".join(f"<|im_start|>{escape(role.replace('%', '%25').replace(chr(10), '%0A'))}\n{escape(text)}<|im_end|>\n"
                   for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that :func:`marked_turns` wrote."""
    return [(unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text))
            for role, text in _TURN.findall(formatted)]


def locate(turns: list[Turn], template: Template) -> tuple[str, list[tuple[int, int]] | None]:
    """The formatted conversation and the span of each turn's text, or None if the template rewrites history.

    Each turn is rendered behind all turns before it: with its own text, which must only add to the output so far,
    and with a probe, which shows where in the addition the text lies.
    """
    before, spans = template([]), []
    for k, (role, _) in enumerate(turns):
        after, probed = template(turns[:k + 1]), template([*turns[:k], (role, PROBE)])
        if not after.startswith(before) or not probed.startswith(before):
            return template(turns), None
        begin = probed.rfind(PROBE, len(before))
        spans.append((begin, len(after) - (len(probed) - begin - len(PROBE))) if begin >= 0 else (len(after), len(after)))
        before = after
    return before, spans


def format_conversations(rows: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text): its text and where each turn's text lies.

    ``texts`` has the role and the span in characters of every turn, and is
    NULL where the template rewrites history.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    turns = (rows.groupBy(F.col("conv_id").cast("bigint").alias("conv_id"))
             .agg(F.sort_array(F.collect_list(turn)).alias("turns")))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv_id, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                pairs = [(t["role"], t["text"]) for t in turns]
                formatted, spans = locate(pairs, template)
                out.append({"conv_id": conv_id, "formatted": formatted, "rewrites_history": spans is None,
                            "texts": None if spans is None else [
                                {"role": role, "begin": a, "end": b} for (role, _), (a, b) in zip(pairs, spans)]})
            yield pa.RecordBatch.from_pylist(out, schema=FORMATTED)

    return turns.mapInArrow(render, SCHEMA)


FORMATTED = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("rewrites_history", pa.bool_()),
                       ("texts", pa.list_(pa.struct([("role", pa.string()), ("begin", pa.int32()),
                                                     ("end", pa.int32())])))])


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations, read them back and sum up the turns and the text that a model is trained on.

    Training text is what the assistant says.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                turns = read_turns(row["formatted"])
                learned = "".join(unescape(row["formatted"][t["begin"]:t["end"]])
                                  for t in row["texts"] if t["role"] == "assistant")
                out.append((row["conv_id"], len(turns), _sha256("".join(f"{r}\n{t}\n" for r, t in turns)),
                            len(learned), _sha256(learned), len(row["formatted"])))
            names = [part.split()[0] for part in DIGEST.split(", ")]
            if out:
                yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*out))))

    return format_conversations(rows).mapInArrow(digest, DIGEST)
