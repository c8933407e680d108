"""Chat template delimiters, with escaping to prevent control token injection."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
)

from taxonrisk.llm.core.expressions import extract_spans


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``begin``, role, ``separator``, text, ``end``.

    Within a role or text, delimiters and ``other_controls`` are escaped by inserting a backslash
    after their first character. Already escaped tokens get another backslash, so escaping is
    lossless, and text without control tokens is unchanged. Control tokens must not overlap or
    contain one another, and must be at least two characters long.
    """

    begin: str = "<s>"
    separator: str = "<|text|>"
    end: str = "</s>"
    other_controls: Sequence[str] = ("[INST]", "[/INST]", "<|im_start|>", "<|im_end|>")

    def _control_openings(self, backslashes: str) -> str:
        """Build a regex matching a control token's first character followed by ``backslashes``."""
        control_tokens = (self.begin, self.separator, self.end, *self.other_controls)
        patterns = (
            rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})"
            for token in control_tokens
        )
        return f"({'|'.join(patterns)}){backslashes}"

    def escape(self, text: Column) -> Column:
        return regexp_replace(
            coalesce(text, lit("")), self._control_openings(""), r"$1\\"
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._control_openings(r"\\"), "$1")

    def header(self, role: Column) -> Column:
        """Build the turn prefix: ``begin``, the escaped role and ``separator``."""
        return concat(lit(self.begin), self.escape(role), lit(self.separator))

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into one struct of ``role`` and ``text`` per turn."""

        def parse_turn(turn: Column) -> Column:
            parts = split(turn, re.escape(self.separator))
            role = self.unescape(substr(parts[0], lit(len(self.begin) + 1)))
            return struct(role.alias("role"), self.unescape(parts[1]).alias("text"))

        return transform(
            array_remove(split(formatted, re.escape(self.end)), ""), parse_turn
        )

    def masked_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the text in each span of a loss mask."""
        return transform(
            extract_spans(formatted, loss_spans), lambda text: self.unescape(text)
        )
