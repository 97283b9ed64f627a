"""Chat formatting by columnar byte assembly.

The formatted column is built in one go: the length of every header, text and footer is known, so
their cumulative offsets say where each byte belongs, and whole columns of bytes are scattered into
one preallocated Arrow buffer. No string is built per turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.llm.words import utf8

#: A turn is `<|role|>`, a line break, the text, `</s>` and a line break.
_TURN = re.compile(r"<\|(.*?)\|>\n(.*?)</s>\n", re.DOTALL)
#: What a text or role may not say as it stands: role markers, the end of a turn, and the
#: instruction markers of a common other template. A backslash after the first character hides it.
_CONTROL = re.compile(r"([<\[|])(?=\\*(?:[|>]|/s>|/?INST\]))")
_HIDDEN = re.compile(r"([<\[|])\\(?=\\*(?:[|>]|/s>|/?INST\]))")
_FORMATTED = "id {id}, n_turns long, formatted string, loss_start array<long>, loss_end array<long>"


def escape(text: str) -> str:
    """Hide control strings, so that the text cannot open or close a turn."""
    return _CONTROL.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Undo `escape` exactly."""
    return _HIDDEN.sub(r"\1", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _escaped(column: pa.Array) -> pa.Array:
    return pa.array([escape(t) if t and ("<" in t or "[" in t or "|" in t) else t or "" for t in column.to_pylist()], pa.string())


def assemble(roles: pa.Array, texts: pa.Array, turns: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Format conversations of which the i-th has the turns turns[i]:turns[i+1].

    Returns the formatted column, and in it the byte where each turn's text starts and ends.
    """
    n = len(roles)
    fixed = [np.frombuffer(part, np.uint8) for part in (b"<|", b"|>\n", b"</s>\n")]
    role_bytes, role_at = utf8(_escaped(roles))
    text_bytes, text_at = utf8(_escaped(texts))
    sources = [(fixed[0], None), (role_bytes, role_at), (fixed[1], None), (text_bytes, text_at), (fixed[2], None)]
    lengths = np.stack([np.full(n, len(data)) if at is None else np.diff(at) for data, at in sources], 1).astype(np.int64)
    begin = np.r_[0, np.cumsum(lengths.ravel())]
    out = np.empty(begin[-1], np.uint8)
    for k, (data, at) in enumerate(sources):
        start = begin[k:-1:5]
        if at is None:
            out[start[:, None] + np.arange(len(data))] = data
        else:
            out[np.repeat(start - at[:-1], np.diff(at)) + np.arange(len(data))] = data
    rows = begin[::5][turns]
    column = pa.LargeStringArray.from_buffers(len(turns) - 1, pa.py_buffer(rows.astype(np.int64)), pa.py_buffer(out))
    return column, begin[3:-1:5], begin[4:-1:5]


def format_conversations(turns: DataFrame, *, loss_role: str = "assistant") -> DataFrame:
    """One training string per conversation, and the byte ranges that the loss is taken on.

    `turns` has conv_id, turn, role and text. Turns stand in the order of `turn`; ties are ordered
    by role and text, and repeated rows stay. A null role or text counts as empty, a null conv_id
    is a conversation of its own. Ranges count bytes of the UTF-8 string and cover the escaped text
    of each `loss_role` turn, without its markers.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1)
            said = rows.flatten()
            fields = pa.StructArray.from_arrays(said.flatten(), fields=list(said.type))
            at = np.asarray(rows.offsets, np.int64)
            roles, texts = fields.field("role"), fields.field("text")
            formatted, start, end = assemble(roles, texts, at - at[0])
            base = np.frombuffer(formatted.buffers()[1], np.int64)[:-1]
            mine = np.asarray(roles.fill_null("").to_numpy(zero_copy_only=False) == loss_role, bool)
            offset = np.repeat(base, np.diff(at))
            edges = np.r_[0, np.cumsum(mine)][at - at[0]].astype(np.int32)
            ranges = [pa.ListArray.from_arrays(pa.array(edges), pa.array((x - offset)[mine])) for x in (start, end)]
            counts = pa.array(np.diff(at), pa.int64())
            yield pa.record_batch([batch.column(0), counts, formatted.cast(pa.string()), *ranges], ["id", "n_turns", "formatted", "loss_start", "loss_end"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    said = F.struct("turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    grouped = turns.groupBy(F.col("conv_id").alias("id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return grouped.mapInArrow(build, _FORMATTED.format(id=kind)).withColumnRenamed("id", "conv_id")


def readback(formatted: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations say, parsed from the output alone.

    They match the digests of the input exactly if formatting lost nothing and the loss ranges
    cover what they should.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, ends in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
                turns, raw = parse(text), text.encode()
                loss = "".join(unescape(raw[a:b].decode()) for a, b in zip(starts, ends, strict=True))
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                rows.append((len(turns), sha256(said.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest(), len(text)))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int64(), pa.string()) * 2 + (pa.int64(),), strict=True)]
            yield pa.record_batch([batch.column(0), *columns], ["conv_id", *names])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    fields = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(read, f"conv_id {kind}, {fields}")
