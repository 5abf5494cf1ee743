"""Rebuild chat transcripts from event logs and render them for training, using only Spark SQL.

A log has one row per event: `conv_id`, `turn` (the message's position in the conversation),
`message_id` (orders messages within a turn), `seq` (orders the events), `kind`, `role` and `text`.

| kind | Effect on its message |
| --- | --- |
| `message` | Creates it with a role and initial text. |
| `delta` | Appends a streamed chunk of text. |
| `edit` | Replaces its text. |
| `regenerate` | Discards the current response and starts a new one, which later deltas extend. |
| `delete` | Removes it, unless it is recreated, edited or regenerated later. |

Conversations are split into parts of consecutive turns, so a very long one is distributed across
many tasks and rows. Event replay and rendering share a single shuffle.
"""

import re
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_remove,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    expr,
    flatten,
    isnull,
    lag,
    length,
    lit,
    min_by,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from tallyhaul.llm.expressions import let, prefix_sums, substrings, sanitize_text
from tallyhaul.operators.joins import get_broadcast_threshold, text_size_bytes
from tallyhaul.workspace import materialize_with_metrics, scratch_table

RESET_EVENT_KINDS = ("message", "edit", "regenerate", "delete")
EVENT_KINDS = (*RESET_EVENT_KINDS, "delta")

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `turn_start`, role, `role_end`, text, `turn_end`.

    Within a role or text, these markers and the `reserved` strings of other chat formats are
    escaped by inserting a backslash after their first character. Already escaped ones get one more
    backslash. Nothing else changes, and the escaping is always reversible.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        start_chars = {control[:1] for control in self.controls} | {"\\"}
        if any(
            len(c) < 2 or c[0] == "\\" or start_chars & set(c[1:])
            for c in self.controls
        ):
            raise ValueError(
                "A control string needs two characters or more and no backslash, and its first "
                "character may not occur later in any control string."
            )

    @property
    def controls(self) -> list[str]:
        """The control strings that must be escaped to prevent injection from message text."""
        return sorted({self.turn_start, self.role_end, self.turn_end, *self.reserved})

    def _pattern(self, fmt: str) -> str:
        """`form` for each first character of the control strings and the rests that follow it."""
        return "|".join(
            fmt.format(
                first=re.escape(first),
                rest="|".join(re.escape(c[1:]) for c in controls),
            )
            for first, controls in groupby(
                self.controls, key=lambda control: control[0]
            )
        )

    def escape(self, text: Column) -> Column:
        """`text` without any control string."""
        return regexp_replace(
            text, self._pattern(r"{first}(?=\\*+(?:{rest}))"), r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`, restoring the original text."""
        return regexp_replace(
            text, self._pattern(r"\\(?<={first}\\)(?=\\*+(?:{rest}))"), ""
        )

    def parse(self, rendered: Column) -> Column:
        """Parse a rendered transcript into an array of turns (`role`, `text`)."""

        def to_turn(fields: Column) -> Column:
            role = substr(fields[0], lit(len(self.turn_start) + 1))
            return struct(
                self.unescape(role).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        turns = array_remove(split(rendered, re.escape(self.turn_end)), "")
        return transform(
            turns, lambda raw: let(split(raw, re.escape(self.role_end)), to_turn)
        )

    def loss_texts(self, rendered: Column, loss_spans: Column) -> Column:
        """Extract the unescaped text of each loss span in a rendered transcript."""
        return transform(
            substrings(rendered, loss_spans), lambda text: self.unescape(text)
        )


DEFAULT_TEMPLATE = ChatTemplate()


def turn_part_index(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the index of the part that contains `turn`.

    A log already partitioned by `conv_id` and this expression is not shuffled again.
    """
    return expr(f"turn DIV {turns_per_part}")


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Replay a log into its final messages: `conv_id`, `part`, `turn`, `message_id`, `role`, `text`.

    Events are deduplicated, and those with an unknown or null kind are ignored. Ties on `seq` are
    broken by `EVENT_KINDS` order, then by text; a null `seq` sorts first. Each message takes its
    latest non-null role. Null texts and roles become empty strings, and nulls in `conv_id`, `turn`
    and `message_id` are grouped like any other key value.
    """
    keys = ["conv_id", "part", "turn", "message_id"]
    valid_events = events.filter(col("kind").isin(*EVENT_KINDS)).select(
        "conv_id",
        turn_part_index(turns_per_part).alias("part"),
        "turn",
        "message_id",
        struct(
            "seq",
            array_position(lit(list(EVENT_KINDS)), col("kind")).alias("precedence"),
            sanitize_text("text").alias("text"),
            "role",
            "kind",
        ).alias("event"),
    )
    newest_first = Window.partitionBy(*keys).orderBy(desc("event"))
    newer_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    flagged_events = valid_events.repartition("conv_id", "part").select(
        *keys,
        "event.*",
        row_number().over(newest_first).alias("age"),
        col("event").eqNullSafe(lag("event").over(newest_first)).alias("repeated"),
        (
            count_if(col("event.kind").isin(*RESET_EVENT_KINDS)).over(newer_window) > 0
        ).alias("superseded"),
    )
    # Collect only the chunks of the final text, however long the message's history is.
    is_current = expr("NOT (repeated OR superseded)")
    chunks = sort_array(
        collect_list(when(is_current, struct("age", "text"))), asc=False
    )
    latest_role = min_by("role", when(col("role").isNotNull(), col("age")))
    messages = flagged_events.groupBy(*keys).agg(
        coalesce(latest_role, lit("")).alias("role"),
        concat_ws("", chunks["text"]).alias("text"),
        bool_or(is_current & (col("kind") == "delete")).alias("deleted"),
    )
    return messages.filter("NOT deleted").drop("deleted")


def render_transcripts(
    messages: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Render replayed messages as one row per `conv_id` and `part`: `text`, `n_turns`, `loss_spans`.

    The spans (`start`, `end`) define the loss mask: the code point ranges of `text` written by the
    template's `loss_roles`. Concatenating the parts in order gives the full conversation; messages
    with a null turn belong to the null part, which comes last.
    """
    header = concat(
        lit(template.turn_start), template.escape(col("role")), lit(template.role_end)
    )
    turn = struct(
        "turn",
        "message_id",
        concat(header, template.escape(col("text")), lit(template.turn_end)).alias(
            "text"
        ),
        length(header).alias("header_chars"),
        col("role").isin(*template.loss_roles).alias("learned"),
    )
    parts = messages.groupBy("conv_id", "part").agg(
        sort_array(collect_list(turn)).alias("turns")
    )

    def build_loss_spans(offsets: Column) -> Column:
        def build_span(turn: Column, i: Column) -> Column:
            start = offsets[i] + turn["header_chars"]
            end = offsets[i + 1] - len(template.turn_end)
            return when(turn["learned"], struct(start.alias("start"), end.alias("end")))

        return array_compact(transform("turns", build_span))

    turn_lengths = transform("turns.text", lambda text: length(text))
    return parts.select(
        "conv_id",
        "part",
        concat_ws("", "turns.text").alias("text"),
        size("turns").alias("n_turns"),
        let(prefix_sums(turn_lengths), build_loss_spans).alias("loss_spans"),
    )


def format_event_log(
    events: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Convert an event log to rendered transcripts; see `replay_events` and `render_transcripts`.

    Extra columns are ignored regardless of their names, and an empty log returns no rows.
    """
    return render_transcripts(replay_events(events), template)


def audit_transcripts(
    rendered: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse rendered transcripts into one row of counts and SHA-256 digests per conversation.

    `turns_sha256` covers every role and text, each followed by a newline, and `loss_sha256` covers
    the unescaped text in the loss spans. Each part is hashed in the task that rendered it, so only
    digests are shuffled. Partial digests cannot be merged, though: multi-part conversations are
    rendered again and, unlike in formatting, the full text of each is collected into a single row.
    """
    parsed_df = rendered.select(
        "conv_id", array(_parse_rendered_part(template)).alias("parts")
    )
    digests = scratch_table(_compute_digests(parsed_df), "chat-digests")
    part_counts = (
        digests.groupBy(col("conv_id").alias("long_id")).count().filter("count > 1")
    )
    multipart_ids, metrics = materialize_with_metrics(
        part_counts.select("long_id"), "long-chats", size=text_size_bytes()
    )
    if not metrics["size"]:
        return digests
    if metrics["size"] <= get_broadcast_threshold(rendered.sparkSession):
        multipart_ids = broadcast(multipart_ids)
    join_cond = col("conv_id").eqNullSafe(col("long_id"))
    parts = sort_array(collect_list(_parse_rendered_part(template))).alias("parts")
    multipart_df = (
        rendered.join(multipart_ids, join_cond, "left_semi")
        .groupBy("conv_id")
        .agg(parts)
    )
    single_part_df = digests.dropDuplicates(["conv_id"]).join(
        multipart_ids, join_cond, "left_anti"
    )
    return single_part_df.union(_compute_digests(multipart_df))


def _parse_rendered_part(template: ChatTemplate) -> Column:
    """Parse a rendered part into a struct that sorts by part, nulls last.

    The struct holds the turns (`lines`), loss span texts (`learned`) and text length (`chars`).
    """
    turns = template.parse(col("text"))
    lines = transform(
        turns, lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    loss_texts = template.loss_texts(col("text"), col("loss_spans"))
    return struct(
        isnull("part").alias("unplaced"),
        "part",
        lines.alias("lines"),
        loss_texts.alias("learned"),
        length("text").cast("long").alias("chars"),
    )


def _compute_digests(parts_df: DataFrame) -> DataFrame:
    flattened_df = parts_df.select(
        "conv_id",
        flatten("parts.lines").alias("lines"),
        concat_ws("", flatten("parts.learned")).alias("learned"),
        expr(
            "aggregate(parts.chars, 0L, (total, chars) -> total + chars) AS formatted_chars"
        ),
    )
    return flattened_df.select(
        "conv_id",
        size("lines").cast("long").alias("n_turns"),
        sha2(concat_ws("", "lines"), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
