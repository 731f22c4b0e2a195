"""Formatting the branches of reply trees as training texts with a loss mask. Only built-in functions are used."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.documents import let
from ordermill.llm.reply_trees import select_top_branches


@dataclass(frozen=True)
class ChatTemplate:
    """Writes a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Inside a role or text, these strings and the ``reserved`` ones get a backslash after their first character, so
    no text can end its turn or pose as another. One that has backslashes there already gets one more, which makes
    the escape reversible. Nothing else in a text changes.
    """

    turn_start: str = "<s>"
    role_end: str = "<sep>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>")

    def __post_init__(self):
        openers = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or openers & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "a control string has no backslash, and starts with a character that only starts them"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def _opener(self, backslashes: str) -> str:
        return "|".join(
            f"{re.escape(text[0])}(?={backslashes}{re.escape(text[1:])})"
            for text in self.controls
        )

    def escape(self, text: Column) -> Column:
        """The text without any control string. Null becomes empty."""
        return F.regexp_replace(
            F.coalesce(text, F.lit("")), self._opener(r"\\*+"), r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """The inverse of :meth:`escape`."""
        return F.regexp_replace(text, "(" + self._opener(r"\\++") + r")\\", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """The ``role`` and ``text`` of each turn of a formatted conversation."""
        start, middle, end = map(
            re.escape, (self.turn_start, self.role_end, self.turn_end)
        )
        bodies = F.regexp_extract_all(formatted, F.lit(f"(?s){start}(.*?){end}"), 1)
        halves = F.transform(bodies, lambda body: F.split(body, middle, 2))
        return F.transform(
            halves,
            lambda half: F.struct(
                self.unescape(half[0]).alias("role"),
                self.unescape(half[1]).alias("text"),
            ),
        )

    def read_loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """All text under the loss mask, unescaped, in order and with nothing between."""

        def texts(data: Column) -> Column:
            pieces = F.transform(
                loss_spans,
                lambda span: data.substr(
                    span["start"] + 1, span["end"] - span["start"]
                ),
            )
            return F.transform(
                pieces, lambda piece: self.unescape(piece.cast("string"))
            )

        return F.concat_ws("", let(formatted.cast("binary"), texts))


def format_conversations(
    messages: DataFrame,
    branches: int = 1,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """One row for each of the :func:`best_branches`, which also says how odd messages are treated.

    Columns: ``conv_id``, ``branch``, ``score``, ``message_ids``, ``formatted`` and ``loss_spans``. A span covers the
    escaped text of one turn of the ``loss_roles``, from the UTF-8 byte ``start`` up to ``end``, counted from 0.
    A null role or text is written as empty. A tree may be of any size, but one branch must fit into one string.
    """
    head = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.role_end),
    )
    turns = select_top_branches(messages, branches).withColumn(
        "text", template.escape(F.col("text"))
    )
    turns = turns.withColumn("piece", F.concat(head, "text", F.lit(template.turn_end)))
    turns = turns.withColumn("text_bytes", F.octet_length("text")).drop("text")

    written = F.sum(F.octet_length("piece")).over(
        Window.partitionBy("conv_id", "branch").orderBy("turn")
    )
    end = (written - len(template.turn_end.encode())).cast("int")
    edges = F.struct((end - F.col("text_bytes")).alias("start"), end.alias("end"))
    span = F.when(F.col("role").isin(*loss_roles), edges)
    in_order = F.expr(
        "sort_array(collect_list((turn, message_id, piece, span))) AS turns"
    )
    gathered = (
        turns.withColumn("span", span)
        .groupBy("conv_id", "branch", "score")
        .agg(in_order)
    )
    return gathered.selectExpr(
        "conv_id",
        "branch",
        "score",
        "turns.message_id AS message_ids",
        "concat_ws('', turns.piece) AS formatted",
        "array_compact(turns.span) AS loss_spans",
    )
