"""Chat formatting for turns with typed content parts, using only DataFrame operations.

A turn is rendered as ``<turn role="user">...</turn>`` followed by a newline, and an attachment as a
placeholder such as ``<image 2/>``. In roles and text, ``&``, ``<`` and ``>`` are escaped as
entities, so content can't be mistaken for markup and the output can be parsed back.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.texts import text_sort_key
from gaugeflow.operators.skew import (
    join_lookup_table,
    add_running_totals,
    split_into_slices,
)
from gaugeflow.session import materialize

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
ATTACHMENT_TYPES = ("image", "audio", "document")

_BEFORE_ROLE = '<turn role="'
_AFTER_ROLE = '">'
_END_OF_TURN = "</turn>\n"
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}
_PROMPTING_ROLE = "user"


class PartVisitor(ABC):
    """Builds a column expression that dispatches on the type of a content part."""

    def visit(self, part: Column) -> Column:
        """Return the expression for the part's type, treating unknown types as text."""
        result = self.text(part)
        for part_type in ATTACHMENT_TYPES:
            result = F.when(
                part["type"] == part_type, getattr(self, part_type)(part)
            ).otherwise(result)
        return result

    @abstractmethod
    def text(self, part: Column) -> Column:
        """Return the expression for a text part."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """Return the expression for an image part."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """Return the expression for an audio part."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """Return the expression for a document part."""


@dataclass(frozen=True)
class TokenExpansion(PartVisitor):
    """Computes the number of tokens that the model expands a placeholder into.

    Images use one token per square patch, capped at ``max_image_tokens``. A null, non-positive or
    out-of-range size defaults to the largest image, one second or one page.
    """

    patch_pixels: int = 28
    max_image_tokens: int = 1024
    tokens_per_second: int = 25
    tokens_per_page: int = 750

    def text(self, part: Column) -> Column:
        return F.lit(0).cast("long")

    def image(self, part: Column) -> Column:
        patches_x, patches_y = (
            _positive_or_null(F.ceil(part[dim] / self.patch_pixels))
            for dim in ("width", "height")
        )
        return F.least(patches_x * patches_y, F.lit(self.max_image_tokens))

    def audio(self, part: Column) -> Column:
        seconds = F.when(part["seconds"] < 2**31, _positive_or_null(part["seconds"]))
        return F.ceil(F.coalesce(seconds, F.lit(1)) * self.tokens_per_second)

    def document(self, part: Column) -> Column:
        return (
            F.coalesce(_positive_or_null(part["pages"]), F.lit(1)).cast("long")
            * self.tokens_per_page
        )


class _PartRenderer(PartVisitor):
    """Renders a part as escaped text, or as a placeholder with its attachment ``number``."""

    def __init__(self, number: Column) -> None:
        self._number = number

    def text(self, part: Column) -> Column:
        return escape(F.coalesce(part["text"], F.lit("")))

    def image(self, part: Column) -> Column:
        return F.format_string("<image %d/>", self._number)

    def audio(self, part: Column) -> Column:
        return F.format_string("<audio %d/>", self._number)

    def document(self, part: Column) -> Column:
        return F.format_string("<document %d/>", self._number)


def content_part(part_type: str, **values: Column) -> Column:
    """Build a content part struct of the given type. Omitted fields are null."""
    provided = {"type": part_type, **values}
    fields = [
        F.lit(provided.get(name)).cast(dtype).alias(name)
        for name, dtype in PART_FIELDS.items()
    ]
    return F.struct(*fields)


def format_parts(
    turns: DataFrame,
    expansion: TokenExpansion = TokenExpansion(),
    learned_role: str = "assistant",
    long_conversation: int = 2048,
) -> DataFrame:
    """Flatten rows of ``conv_id``, ``turn``, ``role`` and ``parts`` into formatted segments.

    Returns one row per part: ``conv_id``, the ``segment`` and its ``offset`` in the conversation,
    a running count of ``prompts`` (user turns), and either a ``loss_span`` for ``learned_role``
    text or an ``attachment`` (number, type, uri, span and tokens). Offsets are zero-based and
    measured in code points.

    Conversations are never collected into a single row. Those with more than ``long_conversation``
    turns are range-partitioned into slices, with running totals carrying attachment numbers and
    offsets across slices. Slicing doesn't affect the result.

    A null role, text or parts array is treated as empty, and text is never truncated. Rows with a
    null ``conv_id`` form one conversation. Turn numbers are only used for ordering, nulls last.
    Rows with the same turn number are all kept, ordered by role and then by ``text_sort_key``.
    Other columns are ignored, and empty input produces empty output.
    """
    part, number = F.col("part"), F.col("number")
    is_attachment = F.coalesce(part["type"].isin(*ATTACHMENT_TYPES), F.lit(False))
    is_first = F.col("order.place") == 0
    is_last = F.col("is_last")
    open_tag = F.concat(
        F.lit(_BEFORE_ROLE), escape(F.col("order.role")), F.lit(_AFTER_ROLE)
    )
    prefix = F.when(is_first, open_tag).otherwise("")
    suffix = F.when(is_last, _END_OF_TURN).otherwise("")
    # Assume single-digit attachment numbers so that one pass computes both numbers and offsets.
    base_length = F.length(
        F.concat(prefix, _PartRenderer(F.lit(0)).visit(part), suffix)
    )
    increments = {
        "number": is_attachment.cast("long"),
        "prompts": (is_first & (F.col("order.role") == _PROMPTING_ROLE)).cast("long"),
        "end": base_length.cast("long"),
    }
    extra_digits = sum(
        F.greatest(number - (10**power - 1), F.lit(0)) for power in range(1, 19)
    )
    end = F.col("end")
    length = F.length("body").cast("long").alias("length")
    start = (end - F.length(suffix) - length).alias("start")
    in_loss_mask = (
        (F.col("order.role") == learned_role) & ~is_attachment & (F.col("body") != "")
    )
    tokens = expansion.visit(part).alias("tokens")
    attachment = F.struct(number, "part.type", "part.uri", start, length, tokens)
    return (
        add_running_totals(
            _explode_and_slice_parts(turns, long_conversation),
            ["conversation"],
            "order",
            increments,
        )
        .withColumns(
            {"body": _PartRenderer(number).visit(part), "end": end + extra_digits}
        )
        .withColumn("segment", F.concat(prefix, "body", suffix))
        .select(
            "conversation.conv_id",
            "segment",
            (end - F.length("segment")).alias("offset"),
            "prompts",
            F.when(in_loss_mask, F.struct(start, length)).alias("loss_span"),
            F.when(is_attachment, attachment).alias("attachment"),
        )
    )


def assemble_examples(
    segments: DataFrame, prompts_per_example: int | None = None
) -> DataFrame:
    """Aggregate ``format_parts`` output into training examples, by default one per conversation.

    Each example is a single row. Set ``prompts_per_example`` to split conversations that may be too
    long for one row; splits only occur before a user turn. Attachments keep their
    conversation-level numbers.

    Returns ``conv_id``, a zero-based ``example`` index, the ``formatted`` text, its ``loss_spans``,
    its ordered ``attachments`` and their total ``attachment_tokens``. Offsets are relative to the
    start of the example.
    """
    prompt_index = F.greatest(F.col("prompts") - 1, F.lit(0))
    example = (
        F.floor(prompt_index / prompts_per_example) if prompts_per_example else F.lit(0)
    )
    sorted_segments = F.sort_array(F.collect_list(F.struct("offset", "segment")))

    def rebase_offsets(name: str) -> Column:
        return F.transform(
            name, lambda s: s.withField("start", s["start"] - F.col("offset"))
        )

    return (
        segments.withColumn("example", example.cast("long"))
        .groupBy("conv_id", "example")
        .agg(
            F.array_join(sorted_segments["segment"], "").alias("formatted"),
            F.sort_array(F.collect_list("loss_span")).alias("loss_spans"),
            F.sort_array(F.collect_list("attachment")).alias("attachments"),
            F.coalesce(F.sum("attachment.tokens"), F.lit(0)).alias("attachment_tokens"),
            F.min("offset").alias("offset"),
        )
        .withColumns(
            {name: rebase_offsets(name) for name in ("loss_spans", "attachments")}
        )
        .drop("offset")
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into each turn's ``role`` and ``text``, leaving placeholders intact."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, _AFTER_ROLE, 1)
        role = F.substr(header, F.lit(len(_BEFORE_ROLE) + 1))
        text = F.substr(turn, F.length(header) + len(_AFTER_ROLE) + 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, _END_OF_TURN), ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the text covered by the loss mask, without separators, and unescape it."""
    spans = F.transform(
        loss_spans, lambda s: F.substr(formatted, s["start"] + 1, s["length"])
    )
    return unescape(F.array_join(spans, ""))


def escape(text: Column) -> Column:
    """Replace markup characters with entities."""
    for character, entity in _ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    for character, entity in reversed(_ENTITIES.items()):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def _explode_and_slice_parts(turns: DataFrame, long_conversation: int) -> DataFrame:
    """Return a row per ``part`` with its ``order`` and ``slice`` (0 for short conversations)."""
    # Wrap the id in a struct to make the join null-safe.
    keyed_turns = turns.select(
        F.struct("conv_id").alias("conversation"), "turn", "role", "parts"
    )
    turn_counts = keyed_turns.groupBy("conversation").count()
    skewed_keys = materialize(turn_counts.filter(F.col("count") > long_conversation))

    turn = F.col("turn").cast("long")
    part_index = F.coalesce("place", F.lit(0))
    sort_key = F.struct(
        turn.isNull(),
        turn,
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_sort_key(F.concat_ws("", "parts.text")),
        F.xxhash64("parts"),
        F.monotonically_increasing_id(),
    )
    parts = (
        join_lookup_table(keyed_turns, skewed_keys, ["conversation"], "left")
        .withColumns({"order": sort_key, "n_parts": F.array_size("parts")})
        .select("*", F.posexplode_outer("parts").alias("place", "part"))
        .select(
            "conversation",
            F.col("count").isNotNull().alias("is_long"),
            F.col("order").withField("place", part_index).alias("order"),
            F.coalesce(part_index >= F.col("n_parts") - 1, F.lit(True)).alias(
                "is_last"
            ),
            "part",
        )
    )
    unsliced = parts.filter("NOT is_long").withColumn("slice", F.lit(0))
    if skewed_keys.isEmpty():
        return unsliced
    return unsliced.union(
        materialize(
            split_into_slices(parts.filter("is_long"), ["conversation"], "order")
        )
    )


def _positive_or_null(value: Column) -> Column:
    return F.when(value > 0, value)
