"""Format conversations for training, with attachments and a loss mask.

A message is a list of typed parts.  A visitor turns each part into text: a text
part into itself, with control strings escaped, also those that neighbouring text parts
form only together; an image, audio or document part
into a placeholder such as `<|image|>`, noting the attachment and how many tokens
the placeholder stands for once it is expanded.

A turn becomes `<|turn|>role<|says|>content<|end|>`.  Control strings inside roles
and texts get a backslash after their first character (one more if they have some
already), which `read_back` removes again, so formatting loses nothing.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
ATTACHMENTS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
# Markers of this template and of other common ones, which tokenizers may treat as commands.
CONTROL = (
    TURN, SAYS, END, *ATTACHMENTS.values(), "<|im_start|>", "<|im_end|>", "<|endoftext|>",
    "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
)
# Tokens per unit of an attachment: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}

PARTS = "array<struct<kind:string,text:string,ref:string,units:int>>"
FORMATTED = (
    "formatted string, loss_spans array<struct<start:int,stop:int>>, "
    "attachments array<struct<turn:int,kind:string,ref:string,at:int,tokens:long>>"
)

_RAW = re.compile("|".join(f"{re.escape(c[0])}(?=\\\\*{re.escape(c[1:])})" for c in CONTROL))
_ESCAPED = re.compile("|".join(f"{re.escape(c[0])}\\\\(?=\\\\*{re.escape(c[1:])})" for c in CONTROL))
_TURN = re.compile(f"{re.escape(TURN)}(.*?){re.escape(SAYS)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str | None) -> str:
    return _RAW.sub(lambda m: m[0] + "\\", text or "")


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0], text)


class PartVisitor:
    """Collects the flat content of one conversation, part by part."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.loss_spans: list[dict] = []
        self.attachments: list[dict] = []
        self.texts: list[str] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def visit(self, turn: int, part: dict, learned: bool) -> None:
        kind = part["kind"] or "text"
        if kind == "text":
            self.texts.append(part["text"] or "")
        elif kind in ATTACHMENTS:
            self.end_text(learned)
            self.visit_attachment(turn, part)
        else:
            raise ValueError(f"unknown content part: {kind}")

    def end_text(self, learned: bool) -> None:
        """Write the text parts since the last attachment, escaped as one text."""
        start = self.length
        self.write(escape("".join(self.texts)))
        self.texts.clear()
        if learned and self.length > start:
            self.loss_spans.append({"start": start, "stop": self.length})

    def visit_attachment(self, turn: int, part: dict) -> None:
        tokens = TOKENS_PER_UNIT[part["kind"]] * max(1, part["units"] or 1)
        self.attachments.append(
            {"turn": turn, "kind": part["kind"], "ref": part["ref"], "at": self.length, "tokens": tokens}
        )
        self.write(ATTACHMENTS[part["kind"]])


def format_turns(turns) -> tuple[str, list[dict], list[dict]]:
    """(text, loss spans, attachments) of turns with a role and parts, in the given order.

    The loss spans cover the texts of assistant turns and nothing else; `at` is
    the place of an attachment's placeholder in the text.
    """
    visitor = PartVisitor()
    for number, turn in enumerate(turns):
        visitor.write(TURN + escape(turn["role"]) + SAYS)
        for part in turn["parts"] if turn["parts"] is not None else ():
            visitor.visit(number, part, turn["role"] == "assistant")
        visitor.end_text(turn["role"] == "assistant")
        visitor.write(END)
    return "".join(visitor.pieces), visitor.loss_spans, visitor.attachments


def read_back(formatted: str) -> list[tuple[str, str]]:
    """(role, content) of every turn of a formatted conversation, unescaped."""
    return [(unescape(role), unescape(content)) for role, content in _TURN.findall(formatted)]


def text_part(text: Column) -> Column:
    """The parts of a message that is plain text; a null text is empty."""
    part = F.struct(
        F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
        F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("units"),
    )
    return F.array(part).cast(PARTS)


def format_conversations(messages: DataFrame) -> DataFrame:
    """(conv_id, n_turns, formatted, loss_spans, attachments) per conversation.

    `messages` has conv_id, turn, role and parts (see PARTS).  Turns are ordered
    by number, nulls first; rows with the same number are all kept, ordered by
    role and content.  A null role is empty, null parts are no content.
    """

    @F.pandas_udf(FORMATTED)
    def formatted(conversations: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [format_turns(turns) for turns in conversations], columns=["formatted", "loss_spans", "attachments"]
        )

    turns = messages.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "parts"))).alias("turns")
    )
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), formatted("turns").alias("f")).select(
        "conv_id", "n_turns", "f.*"
    )


def training_digest(conversations: DataFrame) -> DataFrame:
    """What a reader of the formatted text gets back, as digests for comparing data sets.

    Per conversation: n_turns, the SHA-256 of its turns (role, line end, text,
    line end), the code points and SHA-256 of the text under the loss mask, and
    the length of the formatted text.
    """
    @F.pandas_udf("turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, learned in zip(texts, spans):
            turns = read_back(text)
            said = "".join(f"{role}\n{content}\n" for role, content in turns)
            loss = "".join(unescape(text[s["start"] : s["stop"]]) for s in learned)
            sha = lambda value: hashlib.sha256(value.encode("utf-8")).hexdigest()
            rows.append((len(turns), sha(said), len(loss), sha(loss), len(text)))
        return pd.DataFrame(rows, columns=["turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return conversations.select("conv_id", digest("formatted", "loss_spans").alias("d")).select(
        "conv_id", F.col("d.turns").alias("n_turns"), "d.turns_sha256", "d.loss_chars", "d.loss_sha256",
        "d.formatted_chars",
    )
