"""Format conversations as training text that parses back to its turns.

A turn is an opening mark, the text and a closing mark.  After rendering, a
deterministic parser reads the turn back.  Where the text holds control
strings, the result differs from the source, and the text is rendered again
with those strings escaped.  The part to learn from (the assistant's text)
is marked by its characters in the formatted turn.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Marks around the turns of each role; any other role is named in its opening mark.
MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": ("[REPLY] ", " </s>")}
OTHER_OPEN = re.compile(r'\[ROLE ("(?:[^"\\]|\\.)*")\] ', re.S)
OTHER_CLOSE = " [/ROLE]"
CONTROL = r"(?:\[/?INST\]|\[REPLY\]|</?s>|\[/?ROLE)"
ESCAPED = re.compile(r"\\(\\*" + CONTROL + ")")
PLAIN = re.compile(r"(\\*" + CONTROL + ")")
BARE = re.compile(r"(?<!\\)" + CONTROL)


def escape(text: str) -> str:
    return PLAIN.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def parse_turn(line: str) -> tuple[str, str] | None:
    """(role, text) of one formatted turn, or None where the grammar doesn't fit."""
    for role, (opening, closing) in MARKS.items():
        if line.startswith(opening):
            break
    else:
        if not (named := OTHER_OPEN.match(line)):
            return None
        role, opening, closing = json.loads(named[1]), named[0], OTHER_CLOSE
    end = BARE.search(line, len(opening))
    if not end or end.start() != len(line) - len(closing) + 1 or not line.endswith(closing):
        return None
    return role, unescape(line[len(opening):end.start() - 1])


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn, with the start and end of what is to be learnt (both 0 if nothing)."""
    opening, closing = MARKS.get(role) or (f"[ROLE {json.dumps(role)}] ", OTHER_CLOSE)
    body = text
    if parse_turn(opening + body + closing) != (role, text):
        body = escape(text)
        if parse_turn(opening + body + closing) != (role, text):
            raise ValueError(f"a turn of role {role!r} doesn't parse back")
    start = len(opening)
    return opening + body + closing, *((start, start + len(body)) if role == "assistant" else (0, 0))


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conversation, turn, formatted, loss_start, loss_end), one row for each row of ``turns``.

    A conversation's training text is its formatted turns in order of
    ``turn``, joined without separators.  Null roles and texts count as
    empty.  A repeated row is a turn of its own.
    """

    @pandas_udf("formatted string, loss_start bigint, loss_end bigint")
    def render(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([format_turn(r or "", t or "") for r, t in zip(roles, texts)],
                            columns=["formatted", "loss_start", "loss_end"])

    return turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        render(F.col(role_col), F.col(text_col)).alias("out")).select("conv_id", "turn", "out.*")


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Formatted turns with what the parser reads from them: role, text and loss_text."""

    @pandas_udf("role string, text string, loss_text string")
    def parse(lines: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(*parse_turn(line), unescape(line[a:b])) for line, a, b in zip(lines, starts, ends)],
                            columns=["role", "text", "loss_text"])

    return formatted.withColumn("_read", parse("formatted", "loss_start", "loss_end")).select("*", "_read.*").drop("_read")


def conversation_digests(parsed: DataFrame) -> DataFrame:
    """One row of counts and digests per conversation, from its parsed turns in order.

    Turns are streamed in order of turn, then role and text where turn
    numbers repeat, so a conversation of any length needs the memory of one
    batch.  Rows without a conversation id form one conversation.
    """
    schema = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
              "formatted_chars bigint")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = None, None

        def row() -> pd.DataFrame:
            n, turns, loss_chars, loss, chars = state
            return pd.DataFrame({"conv_id": pd.array([now], "Int64"), "n_turns": n, "turns_sha256": turns.hexdigest(),
                                 "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(), "formatted_chars": chars})

        for batch in batches:
            done = []
            for conv, role, text, loss_text, chars in zip(*(batch[c] for c in batch)):
                conv = None if pd.isna(conv) else int(conv)
                if state is None or conv != now:
                    if state:
                        done.append(row())
                    now, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(loss_text)
                state[3].update(loss_text.encode())
                state[4] += chars
            if done:
                yield pd.concat(done)
        if state:
            yield row()

    return (parsed.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text", "loss_text", F.length("formatted").alias("chars"))
            .mapInPandas(digest, schema))
