"""Format conversations of text, images, audio and documents using only Spark SQL functions.

Each turn is rendered with the following template, one line per part::

    <turn><role>user</role>
    What is in this picture?
    <image/></turn>

Control tags that occur in a text or role are escaped by inserting a backslash after the ``<``.
Tags that already have backslashes there get one more, which makes the escaping reversible.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_TYPE = (
    "struct<kind: string, text: string, reference: string, "
    "width: int, height: int, seconds: double, pages: int>"
)
TURNS_PER_SEGMENT = 128

_OPEN = "<turn><role>"
_AFTER_ROLE = "</role>\n"
_CLOSE = "</turn>\n"
# Per-turn overhead: the role name plus the opening and closing role and turn tags.
_TEMPLATE_TOKENS = 5
_TAG_NAME_LOOKAHEAD = r"(?=\\*+/?(?:turn|role|image|audio|document|attachment)/?>)"
_PART_SPANS_TYPE = (
    "array<struct<kind:string, reference:string, tokens:long, start:long, end:long>>"
)


def escape(text: Column) -> Column:
    """Escape all control tags in the text."""
    return F.regexp_replace(text, "<" + _TAG_NAME_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\" + _TAG_NAME_LOOKAHEAD, "<")


def text_to_parts(text: Column) -> Column:
    """Build the ``parts`` array for a text-only turn."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_TYPE))


@dataclass(frozen=True)
class PartVisitor:
    """Renders each kind of part and estimates how many tokens a model expands it to.

    An attachment with a missing or invalid size counts as a single placeholder token.
    Override a ``visit_`` method to support another model.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        kind = F.coalesce(part["kind"], F.lit("text"))
        return (
            F.when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.visit_unknown(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Render a text part, estimating its token count from words and punctuation marks."""
        text = F.coalesce(part["text"], F.lit(""))
        token_count = F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|\S"))
        return self.piece("text", escape(text), F.lit(None), token_count)

    def visit_image(self, part: Column) -> Column:
        width_patches, height_patches = (
            F.greatest(F.ceil(part[dimension] / self.patch_pixels), F.lit(0))
            for dimension in ("width", "height")
        )
        return self.placeholder("image", part, width_patches * height_patches)

    def visit_audio(self, part: Column) -> Column:
        frames = part["seconds"] * self.tokens_per_second
        return self.placeholder("audio", part, F.ceil(frames))

    def visit_document(self, part: Column) -> Column:
        pages = part["pages"].cast("long")
        return self.placeholder("document", part, pages * self.tokens_per_page)

    def visit_unknown(self, part: Column) -> Column:
        return self.placeholder("attachment", part, F.lit(1))

    def placeholder(self, kind: str, part: Column, token_count: Column) -> Column:
        valid_count = F.greatest(token_count.try_cast("int"), F.lit(1))
        return self.piece(kind, F.lit(f"<{kind}/>"), part["reference"], valid_count)

    def piece(
        self, kind: str, text: Column, reference: Column, token_count: Column
    ) -> Column:
        return F.struct(
            text.alias("text"),
            F.lit(kind).alias("kind"),
            reference.cast("string").alias("reference"),
            token_count.cast("long").alias("tokens"),
        )


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART_TYPE``).

    Conversations are split into segments by turn number, so that a very large one is distributed
    across tasks. Concatenating the segments in order gives the full conversation. Returns one row
    per segment, with:

    - ``conv_id``, ``segment``, ``n_turns`` and the ``formatted`` text;
    - ``loss_spans``: text parts of the ``trained_roles``, as code point offsets in ``formatted``;
    - ``attachments``: kind, reference, expanded token count and span of each placeholder, in order;
    - ``n_tokens``: the token count with all placeholders expanded.

    Null turn numbers sort last. Ties are broken by role and then by content, and duplicate rows
    are preserved. A null role, text, part or parts array is treated as empty, a null kind defaults
    to text, and rows with a null ``conv_id`` form one conversation. Text is never truncated. Other
    columns are ignored, and empty input produces empty output.
    """
    if turns_per_segment < 1:
        raise ValueError(f"A segment cannot have {turns_per_segment} turns")
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    rendered_df = turns_df.select(
        "conv_id",
        turn_number.alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce(F.transform("parts", visitor.visit), F.array()).alias("pieces"),
    ).withColumns(
        {
            "segment": F.expr(f"turn div {turns_per_segment}"),
            "head": F.concat(F.lit(_OPEN), escape(F.col("role")), F.lit(_AFTER_ROLE)),
        }
    )
    turn_text = F.concat("head", F.array_join("pieces.text", "\n"), F.lit(_CLOSE))
    preceding_window = (
        Window.partitionBy("conv_id", "segment")
        .orderBy("turn", "role", "pieces")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_df = rendered_df.withColumn(
        "offset",
        F.coalesce(F.sum(F.length(turn_text)).over(preceding_window), F.lit(0)),
    ).withColumn(
        "placed", _assign_spans(F.col("pieces"), F.col("offset") + F.length("head"))
    )

    is_trained_role = F.col("role").isin(list(trained_roles))
    loss_parts = F.filter(
        "placed", lambda part: is_trained_role & (part["kind"] == "text")
    )
    turn = F.struct(
        "offset",
        turn_text.alias("written"),
        F.transform(
            loss_parts, lambda p: p.dropFields("kind", "reference", "tokens")
        ).alias("loss"),
        F.filter("placed", lambda part: part["kind"] != "text").alias("attachments"),
    )
    turn_tokens = F.aggregate(
        "placed.tokens", F.lit(_TEMPLATE_TOKENS).cast("long"), lambda acc, x: acc + x
    )
    return (
        spans_df.groupBy("conv_id", "segment")
        .agg(
            F.sort_array(F.collect_list(turn)).alias("turns"),
            F.sum(turn_tokens).alias("n_tokens"),
        )
        .select(
            "conv_id",
            "segment",
            F.size("turns").cast("long").alias("n_turns"),
            F.array_join("turns.written", "").alias("formatted"),
            F.flatten("turns.loss").alias("loss_spans"),
            F.flatten("turns.attachments").alias("attachments"),
            "n_tokens",
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns with unescaped ``role`` and ``text``."""
    raw_turns = F.filter(F.split(formatted, _CLOSE), lambda turn: turn != "")
    role_text_pairs = F.transform(
        raw_turns,
        lambda turn: F.split(F.substr(turn, F.lit(len(_OPEN) + 1)), _AFTER_ROLE, 2),
    )
    return F.transform(
        role_text_pairs,
        lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")),
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, without a separator."""
    span_texts = F.transform(
        loss_spans,
        lambda s: unescape(F.substr(formatted, s["start"] + 1, s["end"] - s["start"])),
    )
    return F.array_join(span_texts, "")


def compute_conversation_digests(segments_df: DataFrame) -> DataFrame:
    """Parse formatted segments into per-conversation counts and SHA-256 digests for auditing.

    Digests cannot be combined across segments, so each conversation must fit in a single row.
    """
    transcript = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed_segment = F.struct(
        "segment",
        F.array_join(transcript, "").alias("transcript"),
        extract_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    loss_text = F.array_join("segments.loss", "")
    return (
        segments_df.withColumn("turns", parse_turns(F.col("formatted")))
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sort_array(F.collect_list(parsed_segment)).alias("segments"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            F.sha2(F.array_join("segments.transcript", ""), 256).alias("turns_sha256"),
            F.length(loss_text).cast("long").alias("loss_chars"),
            F.sha2(loss_text, 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def _assign_spans(parts: Column, start_offset: Column) -> Column:
    """Assign each part a span, starting at ``start_offset`` with one newline between parts."""

    def append_span(acc: Column, part: Column) -> Column:
        start = F.coalesce(F.try_element_at(acc, F.lit(-1))["end"] + 1, start_offset)
        span = part.withField("start", start).withField(
            "end", start + F.length(part["text"])
        )
        return F.concat(acc, F.array(span.dropFields("text")))

    return F.aggregate(parts, F.array().cast(_PART_SPANS_TYPE), append_span)
