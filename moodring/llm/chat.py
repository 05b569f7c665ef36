"""Chat logs as event streams, folded into final messages and rendered for training."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"

#: Strings that chat templates treat as control; backslashes after the first character are part of the escape.
_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\]|/?SYS>)")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\]|/?SYS>)")


def escape(text: str) -> str:
    """Break every control string in ``text`` by one more backslash after its first character."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1\2", text)


def fold(messages: list[list[str]], kind: str, role: str, text: str, target: int | None) -> None:
    """Apply one event to a conversation's [role, text] messages.

    ``message`` starts a message.  ``delta`` appends to message ``target``, counted from 0, or
    to the last one.  ``edit`` replaces its text.  ``regenerate`` drops it and all that follow
    and starts it anew.  A target that does not exist (any more) is the next new message.
    """
    at = len(messages) - 1 if target is None else target
    if kind == "regenerate":
        del messages[max(at, 0):]
    if kind in ("message", "regenerate") or not 0 <= at < len(messages):
        messages.append([role, text])
    elif kind == "delta":
        messages[at][1] += text
    elif kind == "edit":
        messages[at][1] = text
    else:
        raise ValueError(f"unknown chat event: {kind}")


def render(messages: list[list[str]], learned: str = "assistant") -> tuple[str, list[dict[str, int]]]:
    """The conversation's text, and the spans (code points) of texts whose role is learned."""
    parts, mask, at = [], [], 0
    for role, text in messages:
        head, body = f"{TURN}{escape(role)}{BODY}", escape(text)
        if role == learned:
            mask.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), mask


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) messages of a rendered conversation."""
    turns = [turn.split(BODY, 1) for turn in formatted.removesuffix(END).split(f"{END}{TURN}")] if formatted else []
    return [(unescape(role.removeprefix(TURN) if i == 0 else role), unescape(text)) for i, (role, text) in enumerate(turns)]


def format_chats(events: DataFrame) -> DataFrame:
    """Rebuild every conversation from its events: ``conv_id``, ``formatted``, ``loss_mask``.

    ``events`` has ``conv_id``, ``seq``, ``kind``, ``role``, ``text`` and ``target`` (see ``fold``).
    Events are applied by ``seq``, ties by role and text, null first.  Null roles and texts are
    empty; rows without ``conv_id`` form one conversation.  Logs are partitioned by conversation
    and sorted, then streamed, so a task holds one conversation's messages, never its log.
    """
    columns = ["conv_id", "kind", "role", "text", "target"]

    def rebuild(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: tuple[int | None] | None = None
        messages: list[list[str]] = []
        for batch in batches:
            done = []
            for conv_id, kind, role, text, target in zip(*(batch[c] for c in columns), strict=True):
                key = (None if pd.isna(conv_id) else int(conv_id),)
                if key != current:
                    if current:
                        done.append((*current, *render(messages)))
                    current, messages = key, []
                fold(messages, kind, role, text, None if pd.isna(target) else int(target))
            if done:
                yield _chats(done)
        if current:
            yield _chats([(*current, *render(messages))])

    prepared = events.select(F.col("conv_id").cast("long").cast("string").alias("conv_id"), "seq", "kind", F.coalesce("role", F.lit("")).alias("role"),
                             F.coalesce("text", F.lit("")).alias("text"), F.col("target").cast("int").alias("target"))
    ordered = prepared.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "role", "text")
    return ordered.select(columns).mapInPandas(rebuild, "conv_id long, formatted string, loss_mask array<struct<start:int,end:int>>")


def _chats(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["conv_id", "formatted", "loss_mask"]).astype({"conv_id": "Int64"})


def chat_digests(chats: DataFrame) -> DataFrame:
    """Read the rendered conversations back: number and SHA-256 of turns, and what the loss mask covers."""

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def read(formatted: pd.Series, mask: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(formatted, mask, strict=True):
            turns = parse(text)
            learned = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
            every = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append((len(turns), sha256(every.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return chats.select("conv_id", read("formatted", "loss_mask").alias("r")).select("conv_id", "r.*")


def streamed_events(conversations: DataFrame, size: int = 200) -> DataFrame:
    """A table of finished turns as the log that a chat server would have streamed.

    Each row starts an empty message, and its text follows in deltas of ``size`` code points.
    Messages are numbered by turn, ties by role and text, null first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("message"))
    starts = F.sequence(F.lit(0), F.coalesce(F.length("text"), F.lit(0)), F.lit(size))
    pieces = F.transform(starts, lambda at: F.substring("text", at + 1, F.lit(size)))
    deltas = numbered.select("conv_id", "role", "message", F.posexplode(F.concat(F.array(F.lit("")), pieces)).alias("piece", "text"))
    return deltas.select("conv_id", F.struct("message", "piece").alias("seq"), F.when(F.col("piece") == 0, "message").otherwise("delta").alias("kind"),
                         "role", "text", F.lit(None).cast("int").alias("target"))
