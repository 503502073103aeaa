"""Write conversations as training text, with the stretches a model learns from.

Rows of ``conv_id, turn, role, text`` are sorted by conversation and turn over the whole
cluster, so a conversation with a large share of all rows is spread over several tasks.  Each
task renders its rows as they pass by and hands on finished conversations, or parts of those
that are very long or go on in another task.

Null texts and roles count as empty, rows with equal turns are ordered by role and a
hash of the text, and rows without a conversation id form a conversation of their own.  Other columns are not read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.chat_template import Controls, Page, compile_template

CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]")
TEMPLATE = """{% for message in messages %}<|im_start|>{{ message.role | escape }}<|im_sep|>
{%- if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}
{%- else %}{{ message.text | escape }}{% endif %}<|im_end|>{% endfor %}"""
TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)
PART_CHARS = 1 << 20
PART = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("whole", pa.bool_()), ("formatted", pa.string()),
                  ("generated", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


PARTIAL = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                     ("turns", pa.binary()), ("loss", pa.binary())])
DIGEST = ("conv_id bigint, part bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
          "formatted_chars bigint, turns binary, loss binary")


def format_conversations(turns: DataFrame, template: str = TEMPLATE, controls: tuple[str, ...] = CONTROLS) -> DataFrame:
    """Render every conversation of ``turns`` by ``template``.

    Returns ``conv_id, part, whole, formatted, generated``: the text, and the stretches (in
    characters, end exclusive) inside the template's generation blocks.  ``whole`` is true where
    the row is known to hold the entire conversation; the others are complete when their
    parts are put together by ascending ``part``."""
    compile_template(template, Controls(controls))  # a wrong template fails here, not in a task

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, Controls(controls))
        page, conversation, part, edge = Page(), None, None, True
        done: list[dict] = []

        def finish(whole: bool) -> None:
            if part is not None:
                done.append({"conv_id": conversation, "part": part, "whole": whole, "formatted": "".join(page.parts),
                             "generated": [{"start": s, "end": e} for s, e in page.marked]})

        for batch in batches:
            for row in batch.to_pylist():
                new = part is None or row["conv_id"] != conversation
                if new or page.size >= PART_CHARS:
                    finish(new and not edge)
                    edge = part is None or not new  # the first conversation may have begun elsewhere
                    page, conversation, part = Page(), row["conv_id"], row["place"]
                render(row, page)
            if sum(len(d["formatted"]) for d in done) >= PART_CHARS:
                yield pa.RecordBatch.from_pylist(done, PART)
                done.clear()
        finish(False)  # the last one may go on elsewhere
        yield pa.RecordBatch.from_pylist(done, PART)

    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = ["conv_id", "turn", "role", F.xxhash64("text")]
    placed = (filled.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("place", F.monotonically_increasing_id()))
    return placed.mapInArrow(rendered, "conv_id bigint, part bigint, whole boolean, formatted string, "
                                       "generated array<struct<start:bigint,end:bigint>>")


def read_turns(formatted: str, controls: Controls) -> list[tuple[str, str]]:
    """Role and text of each turn in a text that the standard template wrote."""
    return [(controls.unescape(role), controls.unescape(text)) for role, text in TURN.findall(formatted)]


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of whole conversations; of others what is needed to put them together."""
    controls = Controls(CONTROLS)
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            found = read_turns(row["formatted"], controls)
            turns = "".join(f"{role}\n{text}\n" for role, text in found).encode()
            loss = "".join(controls.unescape(row["formatted"][g["start"]:g["end"]]) for g in row["generated"])
            rows.append({"conv_id": row["conv_id"], "part": row["part"], "n_turns": len(found), "loss_chars": len(loss),
                         "formatted_chars": len(row["formatted"]),
                         "turns_sha256": hashlib.sha256(turns).hexdigest() if row["whole"] else None,
                         "loss_sha256": hashlib.sha256(loss.encode()).hexdigest() if row["whole"] else None,
                         "turns": None if row["whole"] else turns, "loss": None if row["whole"] else loss.encode()})
        yield pa.RecordBatch.from_pylist(rows, PARTIAL)


def _put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the parts of each conversation one after the other, keeping none of them."""
    open_row, turns, loss = None, None, None

    def closed() -> list[dict]:
        return [] if open_row is None else [{**open_row, "turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}]

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["turns"] is None:
                done.append(row)
                continue
            if open_row is None or row["conv_id"] != open_row["conv_id"]:
                done += closed()
                open_row, turns, loss = {**row, "turns": None, "loss": None}, hashlib.sha256(), hashlib.sha256()
            else:
                for count in ("n_turns", "loss_chars", "formatted_chars"):
                    open_row[count] += row[count]
            turns.update(row["turns"])
            loss.update(row["loss"])
        yield pa.RecordBatch.from_pylist(done, PARTIAL)
    yield pa.RecordBatch.from_pylist(closed(), PARTIAL)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and describe each by its number of turns,
    the characters a model learns from, and digests of both.

    Only conversations that came in parts are sent on with their text.  A digest depends on
    the order of all bytes, so one task passes over the parts of a conversation."""
    read = format_conversations(turns).mapInArrow(_read_back, DIGEST)
    return (read.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(_put_together, DIGEST)
            .drop("part", "turns", "loss"))
