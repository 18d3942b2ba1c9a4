"""Chat transcripts for fine-tuning, rebuilt from event logs with built-in functions only.

A log has one row per event: `conv_id`, `turn` and `message_id` say which message it concerns,
`seq` orders it, and `kind` says what it does with `role` and `text`.

| kind | effect on the message |
|---|---|
| `message`, `edit`, `regenerate` | Its text starts afresh with this `text`. |
| `delta` | This `text` is appended. |
| `delete` | It is withdrawn, until it starts afresh. |
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import ColumnOrName, as_column

EVENT_SCHEMA = (
    "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, "
    "text string"
)
TURNS_PER_PART = 256

_RESET_EVENT_KINDS = ("message", "edit", "regenerate", "delete")
_ESCAPE = "&#"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `opening`, its role, a line break, its text, `closing` and a line break.

    Inside roles and texts, the first character of these markers and of the `reserved` strings is
    written as a numeric character reference, so that nobody can forge a turn or a special token.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def header(self, role: Column) -> Column:
        """What stands before the text of a turn."""
        return F.concat(F.lit(self.opening), self.escape(role, "\n"), F.lit("\n"))

    @property
    def footer(self) -> str:
        """What stands after the text of a turn."""
        return f"{self.closing}\n"

    def escape(self, text: Column, *more: str) -> Column:
        """The text without any control string, nor any of `more`."""
        for plain, escaped in self._escapes(more):
            text = F.replace(text, F.lit(plain), F.lit(escaped))
        return text

    def unescape(self, text: Column, *more: str) -> Column:
        """The text that `escape` was given."""
        for plain, escaped in reversed(self._escapes(more)):
            text = F.replace(text, F.lit(escaped), F.lit(plain))
        return text

    def turns(self, formatted: ColumnOrName) -> Column:
        """The `role` and `text` of each turn of a transcript."""

        def parse(turn: Column) -> Column:
            parts = F.split(F.substr(turn, F.lit(len(self.opening) + 1)), "\n", 2)
            role = self.unescape(parts[0], "\n")
            text = self.unescape(parts[1])
            return F.struct(role.alias("role"), text.alias("text"))

        pieces = F.split(formatted, rf"\Q{self.footer}\E")
        return F.transform(F.array_remove(pieces, ""), parse)

    def loss_texts(self, formatted: ColumnOrName, spans: ColumnOrName) -> Column:
        """The unescaped text under each span of a loss mask."""
        text = as_column(formatted)
        return F.transform(
            spans,
            lambda span: self.unescape(text.substr(span["start"] + 1, span["length"])),
        )

    def _escapes(self, more: tuple[str, ...]) -> list[tuple[str, str]]:
        controls = (_ESCAPE, self.opening, self.closing, *self.reserved, *more)
        return [
            (control, f"{_ESCAPE}{ord(control[0])};{control[1:]}")
            for control in controls
        ]


def compact_events(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """The final `role` and `text` of every message, with `conv_id`, `part`, `turn`, `message_id`.

    The log is partitioned by conversation, and a long one into `part`s of so many turn numbers,
    so that it spreads over tasks. Superseded events are sorted but never gathered.

    An event that is logged twice counts once. Events of equal `seq` apply deltas last, then by
    kind, role and text; a null `seq` comes first. Events of a null or unknown kind are ignored. A
    message has its latest role that is not null; null roles and texts end up empty. Null ids and
    turns are values like any other. Other columns are not read.
    """
    message = ["conv_id", "part", "turn", "message_id"]
    restarts = F.col("kind").isin(*_RESET_EVENT_KINDS)
    content = ["seq", (~restarts).alias("is_delta"), "kind", "role", "text"]
    in_order = Window.partitionBy(*message).orderBy(*content)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last_restart = F.last(
        F.when(restarts, F.struct("step", "kind")), ignorenulls=True
    ).over(whole)
    pieces = F.sort_array(F.collect_list(F.struct("step", "text")))["text"]
    return (
        events.select(*(events[name].cast(kind) for name, kind in _event_columns()))
        .filter(restarts | (F.col("kind") == "delta"))
        .withColumn("part", F.expr(f"turn div {turns_per_part}"))
        .repartition("conv_id", "part")
        .withColumns(
            {"step": F.row_number().over(in_order), "rank": F.rank().over(in_order)}
        )
        .filter("step = rank")
        .withColumns(
            {"base": last_restart, "speaker": F.last("role", True).over(whole)}
        )
        .filter("base IS NULL OR base.kind != 'delete' AND step >= base.step")
        .groupBy(*message, F.coalesce("speaker", F.lit("")).alias("role"))
        .agg(F.array_join(pieces, "").alias("text"))
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    learned_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """One row per conversation and `part`: `n_turns`, the `formatted` text and its `loss_spans`.

    Events are folded as in `fold_events`, in the only shuffle. Messages are ordered by turn, null
    last, and on a tie by role and text. A conversation's parts in ascending order, null last, are
    its whole transcript; one without messages has no row. A span gives the `start`, from 0, and
    the `length` in code points of one text of `learned_role`, without the markers around it.
    """
    turn = F.struct(
        "turn",
        "role",
        "text",
        template.header(F.col("role")).alias("header"),
        template.escape(F.col("text")).alias("body"),
    )

    def extend(mask: Column, turn: Column) -> Column:
        start = mask["end"] + F.length(turn["header"])
        length = F.length(turn["body"])
        span = F.struct(start.alias("start"), length.alias("length"))
        longer = F.array_append(mask["spans"], span)
        spans = F.when(turn["role"] == learned_role, longer).otherwise(mask["spans"])
        return F.struct(
            (start + length + len(template.footer)).alias("end"), spans.alias("spans")
        )

    def render(turn: Column) -> Column:
        return F.concat(turn["header"], turn["body"], F.lit(template.footer))

    no_spans = F.array().cast("array<struct<start: int, length: int>>")
    no_mask = F.struct(F.lit(0).alias("end"), no_spans.alias("spans"))
    return (
        compact_events(events, turns_per_part)
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            "part",
            F.size("turns").alias("n_turns"),
            F.array_join(F.transform("turns", render), "").alias("formatted"),
            F.aggregate("turns", no_mask, extend)["spans"].alias("loss_spans"),
        )
    )


def _event_columns() -> list[list[str]]:
    return [column.split() for column in EVENT_SCHEMA.split(", ")]
