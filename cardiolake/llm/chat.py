"""Conversations rebuilt from an event log and rendered for training.

Events are put in order within each message and folded into its final text: a ``delta``
adds text to its message, an ``edit`` replaces the text, a ``regenerate`` clears it for a new
answer. Each final message is rendered between turn marks; control strings inside texts are
escaped reversibly. The loss mask covers the texts of the assistant and nothing else.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window as W, functions as F

from cardiolake.llm.common import ready, stored

START, END = "<|im_start|>", "<|im_end|>"
ROWS = 2000
FOLDED = "conv string, message string, first string, formatted string, loss_start long, loss_end long"
DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    """Break up every ``<|``; a backslash more for each one that is broken up already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn with its marks, and where the loss mask starts and ends in it (empty unless the assistant speaks)."""
    head = START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
    body = escape(text)
    return head + body + END + "\n", len(head), len(head) + (len(body) if role == "assistant" else 0)


def parse(turn: str) -> tuple[str, str]:
    """Role and text of a rendered turn."""
    role, text = turn[len(START) : -len(END) - 1].split("\n", 1)
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(text)


def fold_messages(events: DataFrame) -> DataFrame:
    """Each message's final text as a rendered turn, with the ``sequence`` of its first event.

    An event changes only its own message, so the messages of a conversation are folded apart.
    """

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, texts, out = None, [], []
        for b in batches:
            for conv, message, first, kind, role, text in zip(b["conv"], b["message"], b["first"], b["kind"], b["role"], b["text"]):
                if now is None or now[:2] != (conv, message):
                    out += [turn(now, texts)] if now else []
                    now, texts = (conv, message, first, role), []
                    if len(out) == ROWS:
                        yield pd.DataFrame(out, columns=columns)
                        out = []
                if kind != "delta":
                    texts.clear()
                texts.append(text)
        yield pd.DataFrame(out + ([turn(now, texts)] if now else []), columns=columns)

    def turn(now: tuple, texts: list[str]) -> tuple:
        return *now[:3], *render(now[3], "".join(texts))

    columns = [c.split()[0] for c in FOLDED.split(", ")]
    rows = events.select(
        _mark("conv_id").alias("conv"), _mark("message").alias("message"), _mark("sequence").alias("first"), "sequence", "kind",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    return rows.repartition("conv", "message").sortWithinPartitions("conv", "message", "sequence", "role", "text").mapInPandas(fold, FOLDED)


def _mark(column: str) -> Column:
    """A value as a string that is never null, so that Python sees it unchanged."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def _unmark(column: str, kind) -> Column:
    return F.when(F.col(column) != "", F.substr(F.col(column), F.lit(2))).cast(kind)


def format_conversations(events: DataFrame) -> DataFrame:
    """Fold events (``conv_id``, ``sequence``, ``kind``, ``message``, ``role``, ``text``) into rendered turns.

    Result: a row per final message with its ``position``, the ``formatted`` turn and the bounds
    of the loss mask in it. Messages stand in the order of their first event. Null texts and
    roles are empty; events with equal sequence follow in order of message, role and text. A
    null ``conv_id`` is a conversation of its own.
    """
    ready(events.sparkSession)
    turns = stored(fold_messages(events), "folded-messages")
    # Only ids are put in order, so a long conversation brings none of its texts to one task.
    order = W.partitionBy("conv").orderBy(_unmark("first", events.schema["sequence"].dataType), _unmark("message", events.schema["message"].dataType))
    places = turns.select("conv", "message", (F.row_number().over(order) - 1).cast("long").alias("position"))
    return turns.join(places, ["conv", "message"]).select(_unmark("conv", "long").alias("conv_id"), "position", "formatted", "loss_start", "loss_end")


def turn_events(conversations: DataFrame) -> DataFrame:
    """A table of finished turns as events: every row is one message, in order of ``turn``."""
    return conversations.select("conv_id", F.col("turn").alias("sequence"), F.lit("delta").alias("kind"), F.monotonically_increasing_id().alias("message"), "role", "text")


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, from the rendered turns alone: digests of its turns and of the text under the loss mask."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state, out = None, None, []
        for b in batches:
            for conv, turn, start, end in zip(b["conv"], b["formatted"], b["loss_start"], b["loss_end"]):
                if conv != now:
                    out += [row(now, state)] if state else []
                    now, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = parse(turn)
                loss = unescape(turn[start:end])
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(loss)
                state[3].update(loss.encode())
                state[4] += len(turn)
            if len(out) >= ROWS:
                yield frame(out)
                out = []
        yield frame(out + ([row(now, state)] if state else []))

    def row(conv, state):
        return (int(conv[1:]) if conv[1:] else None, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])

    def frame(rows) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
        out["conv_id"] = pd.array([r[0] for r in rows], "Int64")
        return out

    keyed = formatted.withColumn("conv", F.concat(F.lit("c"), F.coalesce(F.col("conv_id").cast("string"), F.lit(""))))
    return keyed.repartition("conv").sortWithinPartitions("conv", "position").mapInPandas(digest, DIGEST)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations of finished turns, store the output and read it back."""
    return read_back(stored(format_conversations(turn_events(conversations)), "formatted-chats"))
