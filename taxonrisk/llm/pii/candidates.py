"""Generate candidate PII spans and extract features from their format and context.

The patterns use limited backtracking and no recursion, so they run in linear time on any text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    flatten,
    inline,
    isnotnull,
    last,
    least,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from taxonrisk.llm.core.expressions import let

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

_CONTEXT_CHARS = 32

# Every match is at least two characters long, which bounds the matches in a context window.
_CONTEXT_MATCHES = _CONTEXT_CHARS // 2

# Separator between consecutive values in a list.
_LIST_SEPARATOR_PATTERN = (
    r"""["']?(?:\s?[,;/&]\s?(?:and |or )?| (?:and|or) |\s)["']?\z"""
)


@dataclass(frozen=True)
class DetectionRule:
    """A rule that flags every match of ``pattern`` that passes ``valid`` as PII.

    ``hint`` is a cheap prefilter regex that must match any text that ``pattern`` matches.
    """

    kind: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]


@dataclass(frozen=True)
class CandidateGenerator:
    """A ``pattern`` whose matches are candidates for the model to classify.

    ``typical`` matches this kind's usual format, and ``cues`` matches keywords that precede it.
    """

    kind: str
    hint: str
    pattern: str
    typical: str
    cues: str


def _keep_chars(char_class: str, value: Column) -> Column:
    return regexp_replace(value, f"[^{char_class}]+", "")


def is_card_number(value: Column) -> Column:
    """Return whether ``value`` has 13 to 19 digits that pass the Luhn check."""

    def luhn_term(digit: Column, position: Column) -> Column:
        number = (F.ascii(digit) - ord("0")) * (1 + position % 2)
        return when(number > 9, number - 9).otherwise(number)

    digits = _keep_chars("0-9", value)
    terms = transform(split(reverse(digits), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)


RULES = (
    DetectionRule(
        "email",
        hint="@",
        pattern=(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))"
            r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        valid=isnotnull,
    ),
    DetectionRule(
        "ip",
        hint=r"\d",
        pattern=r"(?<!\d)\d++(?:\.\d++){3}",
        valid=lambda value: ~value.rlike(r"[1-9]\d{3}|[3-9]\d\d|2[6-9]\d|25[6-9]"),
    ),
    DetectionRule("card", hint=r"\d", pattern=r"\d(?:[ -]?\d)++", valid=is_card_number),
    DetectionRule(
        "phone",
        hint=r"\d",
        pattern=r"\+\d[ ().0-9-]+\d",
        valid=lambda value: length(_keep_chars("0-9", value)).between(9, 15),
    ),
)

_AT_PATTERN = r"(?: ?[\[(]at[\])] ?| at | ?@ ?)"
_DOT_PATTERN = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_TITLE_PATTERN = r"\b(?:Mrs?|Ms|Dr|Prof)\.? "
_NAME_PREFIX_PATTERN = r"\b(?:[Nn]ame(?: is|:)|Dear|[Ss]igned by) "
_MONTH_PATTERN = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}+\.?"
_DAY_PATTERN = r"\d\d?(?:st|nd|rd|th)?"
_NAME_PATTERN = r"\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)?"
_NAME_CUES = "my name is|names?|signed by"
_BIRTH_CUES = "born|birth|birthday|dob"
_SECRET_CUES = "password|passwd|pwd|secret|token|key|bearer|credentials?"
# Well-known access key prefixes used by public services.
_SECRET_PREFIXES = r"(?:AKIA|ASIA|AIza|gh[pos]_|sk[-_]|xox[bp]-).{16,}"

GENERATORS = (
    CandidateGenerator(
        "email",
        hint=r"@|[\[(]at| dot ",
        pattern=(
            rf"(?<![\w.+-])[\w.+-]{{1,64}}+{_AT_PATTERN}"
            rf"[\w-]{{1,63}}+(?:{_DOT_PATTERN}[A-Za-z]{{2,24}}+){{1,4}}"
        ),
        typical=r".*(?:@|[\[(]at[\])]|\bdot\b).*\b(?:com|org|net|edu|gov|io|uk|de|fr|es)",
        cues="e-?mail|mail|contact|write to",
    ),
    CandidateGenerator(
        "ip",
        hint=":",
        pattern=r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])",
        typical=r".*::.*|(?:\w+:){7}\w+",
        cues="ip|ipv6|host|client",
    ),
    CandidateGenerator(
        "card",
        hint=r"\d",
        pattern=r"(?<!\w)\d{4}(?:[ .-]?\d{4}[ .-]?\d{4}[ .-]?\d{4}|[ .-]?\d{6}[ .-]?\d{4,5})(?!\w)",
        typical=r"\d{4}(?:[ .-]\d{4,6}){2,3}",
        cues="card|visa|mastercard|amex",
    ),
    CandidateGenerator(
        "phone",
        hint=r"\d",
        pattern=(
            r"(?<![\w+])(?:\+|\((?=\d{1,5}\)))?\d{1,15}+(?:(?:\) ?| \(|[ ./-])\d{1,8}+){0,5}"
            r"(?<=[\d ()./-]{7})(?!\w)"
        ),
        typical=r"(?:1[ -])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
        cues="(?:tele)?phone|tel|call|mobile|cell|fax|dial",
    ),
    CandidateGenerator(
        "national_id",
        hint=r"\d",
        pattern=r"(?<![\w-])(?:\d{3}[ -]?\d{2}[ -]?\d{4}|[A-Z]{1,2}\d{6,8}[A-Z]?)(?![\w-])",
        typical=r"\d{3}-\d{2}-\d{4}",
        cues="ssn|social security|passport|tax id|national (?:id|insurance)",
    ),
    CandidateGenerator(
        "bank_account",
        hint=r"\d",
        pattern=r"(?<!\w)(?:[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?|\d{8,12})(?!\w)",
        typical=r"[A-Z]{2}\d{2}.*\d(?: ?\d){5}",
        cues="iban|account|routing",
    ),
    CandidateGenerator(
        "birth_date",
        hint=r"\d",
        pattern=r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d?[./-]\d\d?[./-]\d{4})(?![\w/-])",
        typical=r"(?:19|20).*|.*(?:19|20)\d\d",
        cues=_BIRTH_CUES,
    ),
    CandidateGenerator(
        "birth_date",
        hint=r"\d",
        pattern=rf"(?=[\dA-S])\b(?:{_DAY_PATTERN} (?:of )?{_MONTH_PATTERN}|{_MONTH_PATTERN} {_DAY_PATTERN}),? \d{{4}}(?!\w)",
        typical=r".*(?:19|20)\d\d",
        cues=_BIRTH_CUES,
    ),
    CandidateGenerator(
        "address",
        hint=r"\d",
        pattern=r"(?<![\w.,-])\d{1,5}(?: [A-Z][a-z]{1,20}+){2,4}(?!\p{L})",
        typical=r".* (?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court|Way)",
        cues="address|lives at|live at|ship to",
    ),
    CandidateGenerator(
        "name",
        hint=r"[DMP][ers]|ame(?: is|:)|igned by",
        pattern=rf"(?=[A-Z])(?:{_TITLE_PATTERN}|(?<={_NAME_PREFIX_PATTERN})){_NAME_PATTERN}",
        typical=rf"{_TITLE_PATTERN}.*",
        cues=_NAME_CUES,
    ),
    CandidateGenerator(
        "name",
        hint=r"ames?(?: is| are|:)|igned by",
        pattern=rf"(?=\p{{Lu}})(?<=, | and | or |ames: |ames are )(?!{_TITLE_PATTERN}){_NAME_PATTERN}",
        typical=rf"{_TITLE_PATTERN}.*",
        cues=_NAME_CUES,
    ),
    CandidateGenerator(
        "secret",
        hint=r"\d|A[KS]IA",
        pattern=r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d|A[KS]IA)[\w+/-]{16,}+",
        typical=_SECRET_PREFIXES,
        cues=_SECRET_CUES,
    ),
    CandidateGenerator(
        "secret",
        hint="[=:]",
        pattern=r"""(?<=[=:] ?["']?)[^\s"']{5,}[^\s"'.,;]""",
        typical=_SECRET_PREFIXES,
        cues=_SECRET_CUES,
    ),
    CandidateGenerator(
        "secret",
        hint=r"\d",
        pattern=r"""(?<![^\s"'])(?=[A-Za-z!#$*_]++\d)[\w!#$*]{6,}+(?![^\s"'.,;])""",
        typical=_SECRET_PREFIXES,
        cues=_SECRET_CUES,
    ),
    # A password embedded in a URL, such as a connection string.
    CandidateGenerator(
        "secret",
        hint="@",
        pattern=r"(?<=:)(?<=://[^\s:/@]{0,64}:)[^\s/@]++(?=@)",
        typical=r"[^<{$%*].*",
        cues=_SECRET_CUES,
    ),
)

PII_KINDS = tuple(dict.fromkeys(detector.kind for detector in (*RULES, *GENERATORS)))

# Preceding keywords and trailing units that indicate a number or code is not PII.
_NON_PII_CUES = (
    "order|invoice|isbn|sku|serial|version|build|commit|checksum|sha|part|ticket|total"
)
_UNITS_PATTERN = r"%|(?:km|kg|mb|gb|bytes|miles|people|units|usd|eur|dollars|euros)\b"


def generate_candidates(texts: DataFrame) -> DataFrame:
    """Return all valid rule matches and all generator matches in the ``text`` of each ``row``.

    The result has ``kind``, ``start`` and ``end`` in code points, the matched ``value``, the context
    ``before`` and ``after`` it, and its ``generator`` index (null for rules). In a list of values of
    the same kind, however long, every value gets the context before the first as its ``lead``.
    """
    detectors = (*RULES, *GENERATORS)
    hint_cols = {
        hint: f"hint_{i}"
        for i, hint in enumerate({detector.hint: 0 for detector in detectors})
    }
    with_hints = texts.withColumns(
        {name: col("text").rlike(hint) for hint, name in hint_cols.items()}
    )
    match_exprs = [
        when(col(hint_cols[detector.hint]), _find_matches(detector.pattern))
        for detector in detectors
    ]
    match_arrays = with_hints.select(
        "row", posexplode(array(*match_exprs)).alias("finder", "matches")
    )
    matches = match_arrays.select("row", "finder", inline("matches"))

    end = F.sum("advance").over(Window.partitionBy("row", "finder").orderBy("ordinal"))
    spans = matches.withColumns({"start": end - length("value"), "end": end})
    rule_checks = [
        when(col("finder") == i, r.valid(col("value"))) for i, r in enumerate(RULES)
    ]
    valid_spans = spans.filter(coalesce(*rule_checks, lit(True))).select(
        "row",
        lit([detector.kind for detector in detectors])[col("finder")].alias("kind"),
        when(col("finder") >= len(RULES), col("finder") - len(RULES)).alias(
            "generator"
        ),
        *("start", "end", "value", "before", "after"),
    )
    return _with_list_context(valid_spans)


def _with_list_context(matches: DataFrame) -> DataFrame:
    kind_window = Window.partitionBy("row", "kind").orderBy("start")
    previous_end = F.max("end").over(
        kind_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    separator_length = length(regexp_extract("before", _LIST_SEPARATOR_PATTERN, 0))
    flagged = matches.withColumn(
        "follows", previous_end + separator_length >= col("start")
    )
    list_prefix = when(~col("follows").eqNullSafe(True), col("before"))
    return flagged.withColumn("lead", last(list_prefix, True).over(kind_window)).drop(
        "follows"
    )


def _find_matches(pattern: str) -> Column:
    """Return leftmost matches in order. ``advance`` is a match's end minus the previous end."""

    def build_match(parts: Column, value: Column, i: Column) -> Column:
        def extract_context(start: Column, count: Column, truncate: Callable) -> Column:
            """Return a prefix or suffix of a slice of parts, truncating each before joining."""
            truncated_parts = transform(
                F.slice(parts, start, count), lambda part: truncate(part, max_chars)
            )
            return truncate(array_join(truncated_parts, ""), max_chars)

        n_before = least(2 * i + 1, max_parts)
        return struct(
            i.alias("ordinal"),
            (length(parts[2 * i]) + length(value)).alias("advance"),
            value.alias("value"),
            extract_context(2 * i + 2 - n_before, n_before, right).alias("before"),
            extract_context(2 * i + 3, max_parts, left).alias("after"),
        )

    def build_matches(values: Column) -> Column:
        gaps_and_values = zip_with(
            split("text", pattern), values, lambda a, b: array(a, b)
        )
        return let(
            when(size(values) > 0, flatten(gaps_and_values)),
            lambda parts: transform(
                values, lambda value, i: build_match(parts, value, i)
            ),
        )

    max_chars = lit(_CONTEXT_CHARS)
    max_parts = lit(2 * _CONTEXT_MATCHES + 1)
    return let(regexp_extract_all("text", lit(pattern), 0), build_matches)


def features() -> dict[str, Column]:
    """Return the model's numeric feature columns for the output of :func:`generate_candidates`."""
    value = col("value")
    left_context = col("lead")

    def dispatch_by_generator(
        predicate: Callable[[CandidateGenerator], Column],
    ) -> Column:
        cases = (
            when(col("generator") == i, predicate(g)) for i, g in enumerate(GENERATORS)
        )
        return coalesce(*cases)

    def is_preceded_by(cues: str) -> Column:
        separator = r"[^\p{L}\d]"
        return left_context.rlike(
            rf"(?i)(?<!\p{{L}})(?:{cues})(?:e?s)?(?:{separator}+\p{{L}}+){{0,2}}{separator}*$"
        )

    feature_cols = {
        "generator": col("generator"),
        "typical": dispatch_by_generator(
            lambda generator: value.rlike(f"^(?:{generator.typical})$")
        ),
        "card_number": is_card_number(value),
        "length": length(value),
        "digits": length(_keep_chars("0-9", value)),
        "capitals": length(_keep_chars("A-Z", value)),
        "small_letters": length(_keep_chars("a-z", value)),
        "cued": dispatch_by_generator(lambda generator: is_preceded_by(generator.cues)),
        "impersonal": is_preceded_by(_NON_PII_CUES),
        "assigned": left_context.rlike(r"""[=:] ?["']?$"""),
        "measured": col("after").rlike(f"(?i)^ ?(?:{_UNITS_PATTERN})"),
    }
    return {
        f"feature_{name}": column.cast("double")
        for name, column in feature_cols.items()
    }
