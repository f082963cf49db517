"""Format conversations of typed content parts as training text with a loss mask, using only Spark SQL.

A turn is rendered as `<|im_start|>role`, a newline, its parts in order, `<|im_end|>` and a newline. An
attachment is rendered as a numbered placeholder such as `<|image_2|>`, which a model later expands.

Every special token starts with `<|`. Texts and roles are escaped by inserting a backslash after each `<` followed
by `|`, a backslash or the end of the string. This prevents special token injection, and removing the backslash
after every `<` restores the original content.
"""

import re
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    format_string,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from oleometer.llm.frames import let

PART = "struct<type string, text string, uri string, width int, height int, seconds double, pages int>"
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Replaces a newline inside a role, where a literal newline would terminate the role.
ROLE_BREAK = "<|line_break|>"


class PartVisitor(Protocol):
    """Visitor with one method per content part type. All methods must return columns of the same data type."""

    def text(self, part: Column) -> Column: ...

    def image(self, part: Column) -> Column: ...

    def audio(self, part: Column) -> Column: ...

    def document(self, part: Column) -> Column: ...


def visit_part(part: Column, visitor: PartVisitor) -> Column:
    """Dispatch to the visitor by part type. Unknown types fall back to document if `uri` is set, otherwise to text."""
    part_type = part["type"]
    return (
        when(part_type == "text", visitor.text(part))
        .when(part_type == "image", visitor.image(part))
        .when(part_type == "audio", visitor.audio(part))
        .when(
            (part_type == "document") | part["uri"].isNotNull(), visitor.document(part)
        )
        .otherwise(visitor.text(part))
    )


@dataclass(frozen=True)
class PartFlattener:
    """Flattens a part to its `kind`, its escaped `text` or `uri`, and its expanded token count (`tokens`).

    Missing or invalid attachment sizes default to one patch, second or page. Text tokens are estimated from byte length.
    """

    bytes_per_token: float = 4.0
    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        text = escape(coalesce(part["text"], lit("")))
        return self._flat(
            "text", text, lit(None), ceil(octet_length(text) / self.bytes_per_token)
        )

    def image(self, part: Column) -> Column:
        patches_x, patches_y = (
            ceil(_size_or_default(part[dim]) / self.patch_pixels)
            for dim in ("width", "height")
        )
        return self._flat("image", lit(None), part["uri"], patches_x * patches_y)

    def audio(self, part: Column) -> Column:
        return self._flat(
            "audio",
            lit(None),
            part["uri"],
            ceil(_size_or_default(part["seconds"]) * self.tokens_per_second),
        )

    def document(self, part: Column) -> Column:
        return self._flat(
            "document",
            lit(None),
            part["uri"],
            ceil(_size_or_default(part["pages"])) * self.tokens_per_page,
        )

    @staticmethod
    def _flat(kind: str, text: Column, uri: Column, tokens: Column) -> Column:
        flat_part = struct(lit(kind), text, uri, tokens)
        return flat_part.cast(
            "struct<kind string, text string, uri string, tokens bigint>"
        )


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


def text_parts(text: Column) -> Column:
    """Wrap a plain-text message in a single-element array of `PART`."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART))


def format_conversations(
    messages: DataFrame,
    flattener: PartFlattener = PartFlattener(),
    *,
    trained_role: str = "assistant",
    turns_per_example: int | None = None,
) -> DataFrame:
    """Aggregate messages (`conv_id`, `turn`, `role` and `parts`, an array of `PART`) into one row per example.

    By default, an example is a whole conversation. `turns_per_example` buckets turn numbers into ranges of that size,
    distributing a conversation too large for one row across tasks. Messages are shuffled once. Output columns:

    - `conv_id`, `example_no`, `n_turns` and the `formatted` text;
    - `loss_mask`: the text spans of `trained_role`, as zero-based `start` and `length`, in code points and UTF-8 bytes;
    - `attachments`: the `placeholder`, `kind`, `uri`, `start` and expanded `tokens` of each attachment, in order;
    - `content_tokens`: the total token count of all parts.

    Null roles, texts and parts are treated as empty text. Null turns sort last. Rows with duplicate turn numbers are
    all kept, ordered by role and parts. Rows with a null `conv_id` form one conversation. Other columns are ignored.
    """
    example_no = (
        floor(col("turn") / turns_per_example)
        if turns_per_example
        else lit(0).cast("bigint")
    )
    role = coalesce("role", lit(""))
    turns = messages.select(
        "conv_id", example_no.alias("example_no"), "turn", role.alias("role"), "parts"
    )
    fragments = _build_fragments(turns, flattener)

    def collect_ordered(value: Column, condition: Column) -> Column:
        entries = collect_list(
            when(condition, struct("turn_no", "part_no", value.alias("value")))
        )
        return sort_array(entries)["value"]

    is_text = col("kind") == "text"
    body = col("body")
    span = struct(
        "start",
        F.length(body).alias("length"),
        "byte_start",
        octet_length(body).alias("byte_length"),
    )
    attachment = struct(body.alias("placeholder"), "kind", "uri", "start", "tokens")
    return fragments.groupBy("conv_id", "example_no").agg(
        F.max("turn_no").cast("bigint").alias("n_turns"),
        array_join(
            collect_ordered(concat("opening", "body", "closing"), lit(True)), ""
        ).alias("formatted"),
        collect_ordered(span, is_text & (col("role") == trained_role)).alias(
            "loss_mask"
        ),
        collect_ordered(attachment, ~is_text).alias("attachments"),
        F.sum("tokens").alias("content_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into each turn's unescaped `role` and `text`. Placeholders are left in the text."""

    def parse_turn(turn: Column) -> Column:
        role, text = (split(turn, "\n", 2)[i] for i in (0, 1))
        role = replace(role, lit(ROLE_BREAK), lit("\n"))
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(text, TURN_END, 1)).alias("text"),
        )

    return transform(
        array_remove(split(formatted, re.escape(TURN_START)), ""), parse_turn
    )


def extract_masked_text(formatted: Column, loss_mask: Column) -> Column:
    """Extract, unescape and concatenate the text spans covered by a loss mask."""

    def extract_spans(encoded: Column) -> Column:
        # Slicing by byte offset takes constant time, while code point offsets require a scan from the start.
        segments = transform(
            loss_mask,
            lambda span: substring(
                encoded, span["byte_start"] + 1, span["byte_length"]
            ),
        )
        return transform(segments, lambda segment: unescape(segment.cast("string")))

    return array_join(let(formatted.cast("binary"), extract_spans), "")


def _build_fragments(turns: DataFrame, flattener: PartFlattener) -> DataFrame:
    """Explode turns into one row per part, with its `body`, start offsets and any adjacent `opening` or `closing`."""
    example_window = Window.partitionBy("conv_id", "example_no")
    running_window = example_window.orderBy("turn_no", "part_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    flat_parts = transform("parts", lambda part: visit_part(part, flattener))
    default_parts = array(flattener.text(lit(None).cast(PART)))
    parts = (
        turns.withColumn(
            "turn_no",
            row_number().over(
                example_window.orderBy(asc_nulls_last("turn"), "role", "parts")
            ),
        )
        .withColumn(
            "parts", when(size("parts") > 0, flat_parts).otherwise(default_parts)
        )
        .select(
            "*",
            size("parts").alias("n_parts"),
            posexplode("parts").alias("part_no", "part"),
        )
        .select(
            "conv_id", "example_no", "turn_no", "role", "n_parts", "part_no", "part.*"
        )
    )

    attachment_no = count_if(col("kind") != "text").over(running_window)
    header = concat(
        lit(TURN_START),
        replace(escape(col("role")), lit("\n"), lit(ROLE_BREAK)),
        lit("\n"),
    )
    rendered_parts = parts.withColumns(
        {
            "opening": when(col("part_no") == 0, header).otherwise(""),
            "body": coalesce("text", format_string("<|%s_%d|>", "kind", attachment_no)),
            "closing": when(col("part_no") == col("n_parts") - 1, TURN_END).otherwise(
                ""
            ),
        }
    )
    start_offsets = {
        name: F.sum(length(concat("opening", "body", "closing"))).over(running_window)
        - length("body")
        - length("closing")
        for name, length in (("start", F.length), ("byte_start", octet_length))
    }
    return rendered_parts.drop("text").withColumns(start_offsets)


def _size_or_default(value: Column) -> Column:
    """Return the size, defaulting to 1 if it is null, non-positive, non-finite or outside the int32 range."""
    return when((value > 0) & (value < 2**31), value).otherwise(1)
