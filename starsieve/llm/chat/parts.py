"""Typed content parts, and a visitor that defines how each type is flattened."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import ceil, coalesce, lit, regexp_count, struct, when

# Schema of a content part struct. The ``type`` field determines which other fields are used.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
PARTS_SCHEMA = f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in PART_FIELDS.items())}>>"

_TEXT_TOKEN_PATTERN = r"[\p{L}\p{M}]{1,4}|\S"


def part(part_type: str, **fields: Column) -> Column:
    """Build a content part of the given type, such as ``part("image", uri=..., width=...)``."""
    if unknown_fields := fields.keys() - PART_FIELDS.keys():
        raise ValueError(f"a part has no fields {sorted(unknown_fields)}")
    values = {**fields, "type": lit(part_type)}
    return struct(
        *(
            values.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def _positive_or_default(value: Column, default: int) -> Column:
    return when((value > 0) & (value < 2**31), value).otherwise(default).cast("double")


@dataclass(frozen=True)
class PartVisitor:
    """Flattens a part into a struct of ``kind``, ``text``, ``uri`` and expanded ``tokens``.

    The fields describe the model's encoders. Missing sizes default to ``default_pixels`` per image
    side, one second or one page. Override a ``visit_*`` method to change how a type is handled.
    """

    patch_pixels: int = 28
    default_pixels: int = 448
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, content: Column) -> Column:
        part_type = content["type"]
        return (
            when(part_type.isNull() | (part_type == "text"), self.visit_text(content))
            .when(part_type == "image", self.visit_image(content))
            .when(part_type == "audio", self.visit_audio(content))
            .when(part_type == "document", self.visit_document(content))
            .otherwise(self.visit_unknown(content))
        )

    def visit_text(self, content: Column) -> Column:
        """Keep text inline, estimating one token per four letters or other non-space character."""
        n_tokens = coalesce(
            regexp_count(content["text"], lit(_TEXT_TOKEN_PATTERN)), lit(0)
        )
        return self.flattened("text", content, n_tokens)

    def visit_image(self, content: Column) -> Column:
        width_patches, height_patches = (
            ceil(
                _positive_or_default(content[dimension], self.default_pixels)
                / self.patch_pixels
            )
            for dimension in ("width", "height")
        )
        return self.flattened("image", content, width_patches * height_patches)

    def visit_audio(self, content: Column) -> Column:
        n_tokens = ceil(
            _positive_or_default(content["seconds"], 1) * self.tokens_per_second
        )
        return self.flattened("audio", content, n_tokens)

    def visit_document(self, content: Column) -> Column:
        n_tokens = _positive_or_default(content["pages"], 1) * self.tokens_per_page
        return self.flattened("document", content, n_tokens)

    def visit_unknown(self, content: Column) -> Column:
        """Treat a part of unknown type as a one-token ``file``, preserving its position and URI."""
        return self.flattened("file", content, lit(1))

    @staticmethod
    def flattened(kind: str, content: Column, n_tokens: Column) -> Column:
        return struct(
            lit(kind).alias("kind"),
            content["text"].alias("text"),
            content["uri"].alias("uri"),
            n_tokens.cast("long").alias("tokens"),
        )
