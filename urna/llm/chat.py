"""Formatting conversations as training text with a loss mask.

A declarative template names the control strings, the roles whose text carries
loss, and which role may follow which. A finite-state machine over the roles
reports whether the turns come in a legal order and emits the text in segments,
each with its loss flag. Control strings inside a text are escaped reversibly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings must start with ``mark``, which never occurs in an escaped text."""

    mark: str = "<|"
    open: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    close: str = "<|im_end|>"
    loss_roles: frozenset[str] = frozenset({"assistant"})
    # State: the role that spoke last ("" at the start); value: who may speak next.
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    })
    final: frozenset[str] = frozenset({"assistant"})

    def escape(self, text: str) -> str:
        return text.replace("\\", "\\\\").replace(self.mark, f"{self.mark[0]}\\{self.mark[1:]}")

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


Segment = tuple[str, bool]


def segments(turns: Iterable[tuple[str | None, str | None]], template: ChatTemplate) -> tuple[list[Segment], str | None]:
    """The formatted segments ``(text, loss)`` of ``(role, text)`` turns, and the first breach of turn order.

    Turns in an illegal order are formatted all the same; the caller decides.
    """
    out: list[Segment] = []
    state, breach = "", None
    for number, (role, text) in enumerate(turns):
        role = role or ""
        if breach is None and role not in template.follows.get(state, ()):
            breach = f"turn {number}: {role or 'no role'} after {state or 'the start'}"
        state = role
        out.append((f"{template.open}{template.escape(role)}{template.separator}", False))
        out.append((template.escape(text or ""), role in template.loss_roles))
        out.append((template.close, False))
    if breach is None and state not in template.final:
        breach = f"ends with {state or 'no turn'}"
    return out, breach


def read_back(formatted: str, template: ChatTemplate) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted conversation."""
    turn = re.compile("(.*?)".join(map(re.escape, (template.open, template.separator, template.close))), re.DOTALL)
    return [(template.unescape(m[1]), template.unescape(m[2])) for m in turn.finditer(formatted)]


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans, order_breach``.

    ``turns`` has ``conv_id, turn, role, text``; turns are ordered by ``turn``
    (nulls first), equal ones by role and text, and repeated rows are kept.
    Null roles and texts count as empty. ``loss_spans`` are ``(start, end)``
    code points of ``formatted``; ``order_breach`` is null for a legal order.
    A conversation becomes one text and so has to fit into one task.
    """
    template = template or ChatTemplate()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for conv_id, conversation in zip(batch["conv_id"], batch["turns"]):
                parts, breach = segments([(t["role"], t["text"]) for t in conversation], template)
                at, spans = 0, []
                for text, loss in parts:
                    if loss:
                        spans.append({"start": at, "end": at + len(text)})
                    at += len(text)
                out.append((conv_id, "".join(t for t, _ in parts), spans, breach))
            yield pd.DataFrame(out, columns=["conv_id", "formatted", "loss_spans", "order_breach"])

    grouped = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return grouped.mapInPandas(
        run, "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>, order_breach string")


def conversation_digests(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Lengths and SHA-256 digests of the turns and of the text under the loss mask, read back from the output."""
    template = template or ChatTemplate()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from hashlib import sha256
        for batch in batches:
            out = []
            for conv_id, text, spans, breach in zip(
                    batch["conv_id"], batch["formatted"], batch["loss_spans"], batch["order_breach"]):
                turns = read_back(text, template)
                told = "".join(f"{role}\n{said}\n" for role, said in turns)
                learned = "".join(template.unescape(text[s["start"]:s["end"]]) for s in spans)
                out.append((conv_id, len(turns), sha256(told.encode()).hexdigest(), len(learned),
                            sha256(learned.encode()).hexdigest(), len(text), breach))
            yield pd.DataFrame(out, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                             "formatted_chars", "order_breach"])

    return formatted.mapInPandas(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long, order_breach string")
