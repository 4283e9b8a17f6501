"""Conversations as training text, with the spans a loss should cover."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.chat_template import compile_template, shown

#: Strings that steer a model. A template writes them; texts never do.
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")

#: ``<s>role`` and a line feed, the text, ``</s>``. Only assistant texts are learned.
TEMPLATE = """\
{% for turn in messages %}<s>{{ turn.role | escape_line }}
{% if turn.role == "assistant" %}{% generation %}{{ turn.text | escape }}{% endgeneration %}\
{% else %}{{ turn.text | escape }}{% endif %}</s>{% endfor %}"""

_CONTROL = re.compile("|".join(map(re.escape, CONTROLS)))
_TURN = re.compile(r"<s>(.*?)\n(.*?)</s>", re.S)
_BACK = {"-": "", "n": "\n"}


def escape(text: object) -> str:
    r"""Break control strings with ``\-`` and double backslashes, so that ``unescape`` restores the text."""
    return _CONTROL.sub(lambda m: m[0][0] + r"\-" + m[0][1:], shown(text).replace("\\", "\\\\"))


def escape_line(text: object) -> str:
    """As ``escape``, with line feeds written as two characters."""
    return escape(text).replace("\n", r"\n")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: _BACK.get(m[1], m[1]), text, flags=re.S)


FILTERS = {"escape": escape, "escape_line": escape_line, "trim": lambda x: shown(x).strip()}


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``loss_spans``, its code point ranges to learn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Rows are taken by turn (null first), then role and text, and repeated
    rows are repeated turns. A null role or text is empty. Rows without ``conv_id``
    form one conversation. A task holds one conversation at a time, as its result
    is one text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, FILTERS)
        rows = ((i, {"role": r or "", "text": t or ""}) for b in batches for i, r, t in zip(*(c.to_pylist() for c in b.columns)))
        ids, texts, spans, held = [], [], [], 0

        def batch() -> pa.RecordBatch:
            ranges = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string()), ranges], ["conv_id", "formatted", "loss_spans"])

        for conv_id, group in groupby(rows, key=lambda row: row[0]):
            out = render([turn for _, turn in group])
            ids.append(conv_id)
            texts.append("".join(out.parts))
            spans.append([{"start": a, "end": b} for a, b in out.spans])
            held += out.length
            if held > 1 << 20:
                yield batch()
                ids, texts, spans, held = [], [], [], 0
        if ids:
            yield batch()

    return (
        turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
        .mapInArrow(run, "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>")
    )


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that the default template wrote."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: turns and learned text as counts and digests."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, formatted, spans in zip(*(c.to_pylist() for c in batch.columns)):
                told = read_turns(formatted)
                learned = "".join(unescape(formatted[s["start"] : s["end"]]) for s in spans)
                said = "".join(f"{role}\n{text}\n" for role, text in told)
                rows.append({
                    "conv_id": conv_id, "n_turns": len(told), "turns_sha256": hashlib.sha256(said.encode()).hexdigest(),
                    "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
                    "formatted_chars": len(formatted),
                })
            yield pa.RecordBatch.from_pylist(rows, schema)

    text, number = pa.string(), pa.int64()
    schema = pa.schema([
        ("conv_id", number), ("n_turns", number), ("turns_sha256", text), ("loss_chars", number), ("loss_sha256", text), ("formatted_chars", number),
    ])
    return format_conversations(turns).mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
