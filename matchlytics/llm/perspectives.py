"""Build chat training examples from each participant's perspective.

Each speaker in turn is rendered as the assistant, and the others as named users::

    <|im_start|>user name=ana
    Rematch?<|im_end|>
    <|im_start|>assistant
    Gladly.<|im_end|>

The training loss covers only the assistant's messages and their end markers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.expressions import running_totals
from matchlytics.operators.skew import lookup, split_skewed_groups
from matchlytics.operators.timeline import Timeline
from matchlytics.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Per-turn marker overhead assumed when splitting a conversation into parts.
_MARKER_CHARS = 64


def render_participant_views(
    conversations: DataFrame,
    system_roles: Sequence[str] = ("system",),
    part_chars: int = 2**19,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` once for each participant.

    The participants are a conversation's distinct roles, except ``system_roles``. The result has
    ``conv_id``, ``perspective``, ``part``, ``n_turns``, the rendered ``text``, and ``loss_spans``:
    the ``start`` and exclusive ``end``, in code points, of each span included in the loss.

    Most conversations fit in part 0. Those longer than ``part_chars`` are split at turn boundaries
    so that no row or task has to hold one whole; concatenate the parts in order to restore it.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text hash. Duplicate
    rows are kept, and null ids form one conversation. A null text is treated as empty. A null role
    is an unnamed user with no perspective. A conversation without participants is rendered once,
    with a null perspective. Names are URL-encoded and ``<|`` in a text is escaped with a backslash
    after ``<``, so content cannot be mistaken for a marker. Other columns are ignored.
    """
    role = F.col("role").cast("string")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    turns_df = conversations.select(
        F.struct("conv_id").alias("conversation"),
        F.struct(F.isnull("turn"), "turn", role, F.xxhash64(text)).alias("place"),
        role.alias("role"),
        F.coalesce(role.isin(*system_roles), F.lit(False)).alias("system"),
        F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\").alias("body"),
    )
    speakers_df = turns_df.filter("role IS NOT NULL AND NOT system")
    speakers_df = speakers_df.select(
        "conversation", F.col("role").alias("perspective")
    ).distinct()

    keys = ["conversation"]
    regular_df, skewed_df = split_skewed_groups(turns_df, keys)
    timeline = Timeline.from_parts(regular_df, None, keys, ["place"])
    views_df = _chunk_conversations(timeline, part_chars).join(
        speakers_df, keys, "left"
    )
    if skewed_df is not None:
        indexed_df = materialize(
            skewed_df.withColumn("copy", F.monotonically_increasing_id())
        )
        timeline = Timeline.from_parts(None, indexed_df, keys, ["place", "copy"])
        views_df = views_df.unionByName(
            lookup(
                _chunk_conversations(timeline, part_chars), speakers_df, keys, "left"
            )
        )
    return _apply_chat_template(views_df)


def _chunk_conversations(timeline: Timeline, part_chars: int) -> DataFrame:
    turn_chars = (
        F.length("body") + F.coalesce(F.length("role"), F.lit(0)) + _MARKER_CHARS
    )
    cumulative_df = timeline.running_totals(reached=turn_chars).rows
    part = F.floor((F.col("reached") - turn_chars) / part_chars).alias("part")
    turns = F.sort_array(F.collect_list(F.struct("place", "role", "system", "body")))
    return cumulative_df.groupBy("conversation", part).agg(turns.alias("turns"))


def _apply_chat_template(views: DataFrame) -> DataFrame:
    def render_message(turn: Column) -> Column:
        is_assistant = turn["role"] == F.col("perspective")
        speaker = (
            F.when(is_assistant, "assistant")
            .when(turn["system"], "system")
            .otherwise(F.concat_ws(" name=", F.lit("user"), F.url_encode(turn["role"])))
        )
        content = F.concat(turn["body"], F.lit(TURN_END))
        return F.struct(
            F.concat(
                F.lit(TURN_START), speaker, F.lit("\n"), content, F.lit("\n")
            ).alias("text"),
            F.when(is_assistant, F.length(content)).alias("learnt"),
        )

    def build_loss_span(loss_chars: Column, message_end: Column) -> Column:
        end = message_end - 1
        return F.when(
            loss_chars.isNotNull(),
            F.struct((end - loss_chars).alias("start"), end.alias("end")),
        )

    message_ends = running_totals(
        F.transform("messages.text", lambda text: F.length(text))
    )
    return views.withColumn("messages", F.transform("turns", render_message)).select(
        "conversation.conv_id",
        "perspective",
        "part",
        F.size("messages").alias("n_turns"),
        F.array_join("messages.text", "").alias("text"),
        F.array_compact(
            F.zip_with("messages.learnt", message_ends, build_loss_span)
        ).alias("loss_spans"),
    )
