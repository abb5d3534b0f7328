"""Format multimodal conversations for training, using only DataFrame operations.

A turn is ``<|turn|>role<|body|>content<|end|>``. Its content is a list of parts: text is escaped,
and images, audio and documents become placeholders whose URIs and expanded token counts are stored
alongside the text. Positions are zero-based UTF-8 byte offsets into the formatted text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from separatrix.llm.rows import column
from separatrix.operators.ordered import with_running_totals

TURN = "<|turn|>"
BODY = "<|body|>"
END = "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

_CHAR_REFERENCE_PREFIX = "&#"


def content_part(kind: str, **fields: Column) -> Column:
    """Build a content part struct of the given type. Omitted ``PART_FIELDS`` are null."""
    values = {"type": F.lit(kind)} | fields
    return F.struct(
        *(F.lit(values.get(n)).cast(t).alias(n) for n, t in PART_FIELDS.items())
    )


@dataclass(frozen=True)
class PartVisitor:
    """Renders a content part as a text fragment (``piece``), plus metadata for attachments.

    An attachment expands to one token per image patch or audio frame, or a fixed number per page,
    and to at least one if its size is unknown. A null type is treated as text and an unknown type
    as a document. ``reserved`` lists additional tokenizer control strings to escape.
    """

    patch_pixels: int = 28
    frames_per_second: int = 25
    tokens_per_page: int = 256
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def visit(self, part: Column) -> Column:
        """Return a ``(piece, kind, uri, n_tokens)`` struct. Text parts set only ``piece``."""
        kind = F.coalesce(part["type"], F.lit("text"))
        return (
            F.when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .otherwise(self.visit_document(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Render escaped text, treating null as an empty string."""
        return _part_struct(
            self.escape(part["text"]), F.lit(None), F.lit(None), F.lit(None)
        )

    def visit_image(self, part: Column) -> Column:
        """Render an image attachment with one token per patch, including partial patches."""
        patches_x, patches_y = (
            _to_positive_count(part[dim] / self.patch_pixels)
            for dim in ("width", "height")
        )
        return _attachment_part("image", part, patches_x * patches_y)

    def visit_audio(self, part: Column) -> Column:
        """Render an audio attachment with one token per frame, rounded up."""
        return _attachment_part(
            "audio", part, _to_positive_count(part["seconds"] * self.frames_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        """Render a document attachment with a fixed number of tokens per page."""
        return _attachment_part(
            "document", part, _to_positive_count(part["pages"]) * self.tokens_per_page
        )

    def escape(self, text: Column) -> Column:
        """Escape each control string's first character as a character reference, e.g. ``&#60;/s>``.

        A trailing prefix of a control string is escaped too, since the next part could complete it.
        """
        text = F.coalesce(text, F.lit(""))
        for first_char, suffixes in self._controls().items():
            prefixes = sorted(
                {suffix[:end] for suffix in suffixes for end in range(len(suffix))}
            )
            lookaheads = [
                *map(re.escape, suffixes),
                *(re.escape(prefix) + r"\z" for prefix in prefixes),
            ]
            pattern = f"{re.escape(first_char)}(?={'|'.join(lookaheads)})"
            text = F.regexp_replace(text, pattern, _to_char_reference(first_char))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        for first_char in reversed(self._controls()):
            text = F.replace(
                text, F.lit(_to_char_reference(first_char)), F.lit(first_char)
            )
        return text

    def _controls(self) -> dict[str, list[str]]:
        """Group control string suffixes by first character, starting with the reference prefix."""
        suffixes_by_char = {}
        for control in (
            _CHAR_REFERENCE_PREFIX,
            TURN,
            BODY,
            END,
            *PLACEHOLDERS.values(),
            *self.reserved,
        ):
            suffixes_by_char.setdefault(control[0], []).append(control[1:])
        return suffixes_by_char


def _to_char_reference(character: str) -> str:
    return f"{_CHAR_REFERENCE_PREFIX}{ord(character)};"


def _to_positive_count(amount: Column) -> Column:
    return F.when(amount.between(1, 2**31), F.ceil(amount)).otherwise(1)


def _attachment_part(kind: str, part: Column, n_tokens: Column) -> Column:
    return _part_struct(F.lit(PLACEHOLDERS[kind]), F.lit(kind), part["uri"], n_tokens)


def _part_struct(piece: Column, kind: Column, uri: Column, n_tokens: Column) -> Column:
    fields = F.struct(piece, kind, uri, n_tokens)
    return fields.cast(
        "struct<piece: string, kind: string, uri: string, n_tokens: long>"
    )


@dataclass(frozen=True)
class ChatTemplate:
    """Formats and parses conversations. Only ``trained_roles`` contribute to the training loss."""

    visitor: PartVisitor = PartVisitor()
    trained_roles: tuple[str, ...] = ("assistant",)

    def render_turns(
        self,
        turns: DataFrame,
        parts: str | Column = "parts",
        conv_id: str = "conv_id",
        turn: str = "turn",
        role: str = "role",
    ) -> DataFrame:
        """Render rows as ``conv_id``, ``turn``, ``role``, ``head``, ``body`` and ``attachments``.

        No shuffle is needed, so this also works for conversations too long for a single string.
        """
        rendered_parts = F.transform(
            F.coalesce(column(parts), F.array()), self.visitor.visit
        )
        role_expr = F.coalesce(column(role), F.lit(""))
        df = turns.select(column(conv_id), column(turn), role_expr, rendered_parts)
        attachments = F.filter("flat", lambda part: part["kind"].isNotNull())
        return df.toDF("conv_id", "turn", "role", "flat").select(
            *("conv_id", "turn", "role"),
            F.concat(
                F.lit(TURN), self.visitor.escape(F.col("role")), F.lit(BODY)
            ).alias("head"),
            F.array_join("flat.piece", "").alias("body"),
            F.transform(attachments, lambda part: part.dropFields("piece")).alias(
                "attachments"
            ),
        )

    def format(
        self, turns: DataFrame, parts: str | Column = "parts", **col_names: str
    ) -> DataFrame:
        """Format each conversation as ``conv_id``, ``formatted``, ``loss_spans``, ``attachments``.

        A loss span is the ``start`` and ``length`` of a trained turn's content. Attachments are in
        placeholder order, and ``attachment_tokens`` is their total expanded token count.

        Turns are ordered by turn number, nulls last, with ties broken by role and then content.
        Duplicate rows are kept. A null role or content is treated as empty. Rows with a null id
        form one conversation. Other columns are dropped; ``col_names`` go to ``render_turns``.
        """
        return self._gather(self.render_turns(turns, parts, **col_names), ["conv_id"])

    def format_segments(
        self,
        turns: DataFrame,
        segment_bytes: int,
        parts: str | Column = "parts",
        **col_names: str,
    ) -> DataFrame:
        """Like ``format``, but one row per ``segment``, for conversations too large for one task.

        Segment n contains the complete turns that start in the n-th range of ``segment_bytes``
        bytes, with spans relative to the segment start. Concatenating the segments in order gives
        the full conversation. Long conversations are distributed across tasks, at the cost of
        materializing the turns once.
        """
        if segment_bytes < 1:
            raise ValueError("segment_bytes must be at least 1")
        sort_key = F.struct(F.isnull("turn"), "turn", *self._tie_breaks())
        size = F.octet_length("head") + F.octet_length("body") + len(END)
        df = self.render_turns(turns, parts, **col_names).withColumns(
            {"order": sort_key, "size": size}
        )
        df = with_running_totals(df, ["conv_id"], ["order"], {"written": "size"})
        df = df.withColumn("segment", F.expr(f"(written - size) DIV {segment_bytes}"))
        return self._gather(df, ["conv_id", "segment"])

    def _tie_breaks(self) -> list[Column]:
        return [
            F.col("role"),
            self.visitor.unescape(F.col("body")),
            F.col("attachments"),
        ]

    def _gather(self, rendered: DataFrame, keys: list[str]) -> DataFrame:
        turn_window = Window.partitionBy(*keys).orderBy(
            F.asc_nulls_last("turn"), *self._tie_breaks()
        )
        running_window = turn_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        text = F.concat("head", "body", F.lit(END))
        length = F.octet_length("body")
        start = F.sum(F.octet_length(text)).over(running_window) - length - len(END)
        span = F.struct(start.cast("int").alias("start"), length.alias("length"))
        turn_struct = F.struct(
            F.row_number().over(turn_window).alias("place"),
            text.alias("text"),
            F.when(F.col("role").isin(*self.trained_roles), span).alias("span"),
            "attachments",
        )
        df = rendered.select(*keys, turn_struct.alias("turn"))
        grouped = df.groupBy(*keys).agg(
            F.sort_array(F.collect_list("turn")).alias("turns")
        )
        attachments = F.flatten("turns.attachments")
        n_tokens = F.aggregate(
            attachments["n_tokens"], F.lit(0).cast("long"), F.try_add
        )
        return grouped.select(
            *keys,
            F.array_join("turns.text", "").alias("formatted"),
            F.array_compact("turns.span").alias("loss_spans"),
            attachments.alias("attachments"),
            n_tokens.alias("attachment_tokens"),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into turns, as structs of ``role`` and unescaped ``text``."""

        def parse_turn(fields: Column) -> Column:
            role, text = (self.visitor.unescape(fields[index]) for index in (0, 1))
            return F.struct(role.alias("role"), text.alias("text"))

        turns = F.filter(
            F.split(formatted, re.escape(TURN)), lambda _, index: index > 0
        )
        delimiters = f"{re.escape(BODY)}|{re.escape(END)}"
        return F.transform(
            F.transform(turns, lambda turn: F.split(turn, delimiters)), parse_turn
        )

    def loss_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract the unescaped text of each loss span."""

        def extract_span(data: Column, span: Column) -> Column:
            span_bytes = F.substring(data, span["start"] + 1, span["length"])
            return self.visitor.unescape(span_bytes.cast("string"))

        data = formatted.cast("binary")
        return _evaluate_once(
            data,
            lambda data: F.transform(loss_spans, lambda span: extract_span(data, span)),
        )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` only once, however often a lambda in ``func`` references it."""
    return F.transform(F.array(value), func)[0]
