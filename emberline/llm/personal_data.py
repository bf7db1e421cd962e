"""PII detection and masking using built-in Spark functions.

Each recognizer's regex yields leftmost, non-overlapping candidate spans. Its validator drops those
with an invalid checksum or range, and context words raise or lower each span's score. Everything is
a row-level expression, so there is no shuffle and duplicate rows get identical results.
"""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    expr,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    zeroifnull,
)

from emberline.llm.arrays import let, prefix_scan
from emberline.llm.texts import whole_text

MIN_SCORE = 0.5

_CONTEXT_CHARACTERS = 40
_POSITIVE_CONTEXT_BONUS = 0.3
_NEGATIVE_CONTEXT_PENALTY = 0.15

# Words suggesting that a nearby number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = (
    "version",
    "order",
    "invoice",
    "serial",
    "isbn",
    "checksum",
    "commit",
    "example",
)

_SPANS_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)
_UTF32_BOM = b"\x00\x00\xfe\xff"


class Recognizer(NamedTuple):
    """Detection rule for one PII type.

    ``telltale`` is a regex character class used as a prefilter: every match contains one of its
    characters, so texts without any are skipped. A span contained in an earlier span is dropped
    unless its recognizer is ``primary``.
    """

    kind: str
    pattern: str
    telltale: str
    score: float
    supporting_words: Sequence[str]
    is_valid: Callable[[Column], Column] = isnotnull
    primary: bool = False


def passes_luhn(digits: Column) -> Column:
    """Validate the Luhn check digit of a payment card number."""

    def weight_digit(digit: Column, i: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (i % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    weighted_digits = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(weighted_digits, lit(0), lambda acc, value: acc + value) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Validate the mod-97 check digits of an IBAN with spaces removed."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        multiplier = when(char <= "9", 10).otherwise(100)
        return (remainder * multiplier + conv(char, 36, 10).cast("int")) % 97

    rearranged = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rearranged, ""), lit(0), update_remainder) == 1


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    return let(
        _extract_digits(value),
        lambda digits: length(digits).between(14, 19) & passes_luhn(digits),
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_ipv6(value: Column) -> Column:
    """Accept eight groups, or three to seven with one ``::``. Fewer often match source code."""
    n_groups = size(array_remove(split(value, ":"), ""))
    is_compressed = value.contains("::")
    has_valid_length = when(is_compressed, n_groups.between(3, 7)).otherwise(
        n_groups == 8
    )
    return has_valid_length & ~value.rlike("::.*::")


def _is_iban(value: Column) -> Column:
    iban = replace(value, lit(" "))
    return length(iban).between(15, 34) & passes_mod_97(iban)


def _is_ssn(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|0000$")


def _is_secret(value: Column) -> Column:
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]")


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long runs.
# Primary recognizers score high enough that negative context alone cannot drop their spans.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        telltale="@",
        score=0.85,
        supporting_words=("mail", "email", "contact", "correo", "courriel"),
        primary=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        telltale="0-9",
        score=0.7,
        supporting_words=("ip", "address", "host", "server", "client"),
        is_valid=_is_ip,
        primary=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        telltale="0-9",
        score=0.8,
        supporting_words=(
            "card",
            "visa",
            "mastercard",
            "amex",
            "karte",
            "carte",
            "tarjeta",
        ),
        is_valid=_is_card,
        primary=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        telltale="+",
        score=0.75,
        supporting_words=("phone", "tel", "call", "mobile", "fax", "telefon"),
        is_valid=_is_phone,
        primary=True,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?:::)?+(?!:?\w)",
        telltale=":",
        score=0.7,
        supporting_words=("ip", "address", "host", "server", "client"),
        is_valid=_is_ipv6,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        telltale="0-9",
        score=0.9,
        supporting_words=("iban", "account", "bank", "konto", "compte", "cuenta"),
        is_valid=_is_iban,
    ),
    # Card numbers in a standard format, matched even when other digits are nearby.
    Recognizer(
        "pan",
        r"\b[2-6](?:[0-9]{14,15}|[0-9]{3}(?:[ -][0-9]{4}){3})\b",
        telltale="0-9",
        score=0.6,
        supporting_words=("card", "visa", "mastercard", "amex"),
        is_valid=_is_card,
    ),
    # North American phone numbers, matched even near other digits or without a country code.
    Recognizer(
        "nanp",
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|\b[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b",
        telltale="0-9",
        score=0.55,
        supporting_words=("phone", "tel", "call", "mobile", "fax"),
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        telltale="0-9",
        score=0.4,
        supporting_words=("ssn", "social security", "taxpayer"),
        is_valid=_is_ssn,
    ),
    Recognizer(
        "secret",
        r"(?<![\w-])[\w-]{24,}+(?!@)",
        telltale="0-9",
        score=0.3,
        supporting_words=("token", "key", "apikey", "secret", "password", "bearer"),
        is_valid=_is_secret,
    ),
    Recognizer(
        "private_key",
        r"-----BEGIN ((?:[A-Z]++ )?PRIVATE KEY)-----[^-]++-----END \1-----",
        telltale=r"\-",
        score=1.0,
        supporting_words=(),
    ),
)


def find_pii_spans(
    text: Column | str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return PII spans as structs of ``start``, ``rank``, ``end``, ``kind`` and ``score``.

    Offsets are zero-based code points, end-exclusive. Spans are sorted by ``start`` and then by
    ``rank``, the recognizer's index in ``recognizers``. Null or empty text yields an empty array.
    """

    def detect(valid_text: Column) -> Column:
        candidates = [
            _find_spans(valid_text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        ]
        accepted = sort_array(
            F.filter(concat(*candidates), lambda span: span["score"] >= min_score)
        )
        primary_kinds = [
            recognizer.kind for recognizer in recognizers if recognizer.primary
        ]
        spans = let(accepted, lambda spans: _drop_covered_spans(spans, primary_kinds))
        prefilter_chars = "".join(
            dict.fromkeys(recognizer.telltale for recognizer in recognizers)
        )
        return _if_contains_any(valid_text, prefilter_chars, spans)

    return let(whole_text(text), detect)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace sorted spans with placeholders such as ``<EMAIL>``, merging overlapping spans."""

    def build_masked_text(
        spans: Column, max_ends: Column, utf32_bytes: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(utf32_bytes, start * 4 + 1, (end - start) * 4)
            return decode(concat(lit(_UTF32_BOM), segment), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, i - 1))
            mask = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), mask),
            )

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    def apply_masks(spans: Column) -> Column:
        # UTF-32 is fixed-width, so slicing does not need to scan from the start of the text.
        inputs = struct(
            prefix_scan(spans["end"], greatest).alias("reached"),
            substr(encode(whole_text(text), "UTF-32"), -4 * length(text)).alias(
                "points"
            ),
        )
        masked_text = let(
            inputs, lambda x: build_masked_text(spans, x["reached"], x["points"])
        )
        return when(size(spans) > 0, masked_text).otherwise(text)

    return let(spans, apply_masks)


def mask_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Mask PII in ``text`` and update ``n_chars`` if that column exists.

    No rows are dropped. Rows with null text or no PII are returned unchanged.
    """
    text = col("text").cast("string")
    masked_text = mask_spans(text, find_pii_spans(min_score=min_score))
    before_after_df = docs.withColumn(
        "text", struct(text.alias("before"), masked_text.alias("after"))
    )
    updates = {
        "text": col("text.after"),
        "n_chars": expr("if(text.before != text.after, length(text.after), n_chars)"),
    }
    return before_after_df.withColumns(
        {name: updates[name] for name in updates if name in docs.columns}
    )


def _find_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Find one recognizer's valid spans. Offsets are cumulative sums of match and gap lengths."""

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(value: Column, i: Column) -> Column:
            fields = struct(
                (ends[i] - length(value)).alias("start"),
                lit(rank).alias("rank"),
                ends[i].alias("end"),
                lit(recognizer.kind).alias("kind"),
                _score_with_context(recognizer, gaps[i], gaps[i + 1]).alias("score"),
            )
            return when(recognizer.is_valid(value), fields)

        return F.filter(transform(matches, build_span), lambda span: span.isNotNull())

    def locate_matches(segments: Column) -> Column:
        matches = segments["values"]
        gaps = segments["gaps"]
        lengths = transform(matches, lambda value, i: length(gaps[i]) + length(value))
        return let(
            prefix_scan(lengths, operator.add),
            lambda ends: build_spans(matches, gaps, ends),
        )

    segments = struct(
        regexp_extract_all(text, lit(recognizer.pattern), 0).alias("values"),
        split(text, recognizer.pattern).alias("gaps"),
    )
    return _if_contains_any(text, recognizer.telltale, let(segments, locate_matches))


def _if_contains_any(text: Column, char_class: str, spans: Column) -> Column:
    return when(text.rlike(f"[{char_class}]"), spans).otherwise(
        array().cast(_SPANS_SCHEMA)
    )


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    """Adjust a recognizer's base score using the context words around a span.

    A negative context word is ignored if it is part of an email address or hostname, or if a
    positive context word directly precedes the span.
    """
    window_size = lit(_CONTEXT_CHARACTERS)
    left_context = right(before, window_size)
    context = concat_ws(" ", left_context, left(after, window_size))
    positive_pattern = _build_keyword_pattern(recognizer.supporting_words)
    negative_pattern = (
        rf"(?<!@|\w\.){_build_keyword_pattern(_NEGATIVE_CONTEXT_WORDS)}(?!@|\.\w)"
    )
    is_penalized = context.rlike(negative_pattern) & ~left_context.rlike(
        rf"{positive_pattern}\PL*\z"
    )
    score = (
        recognizer.score
        + _POSITIVE_CONTEXT_BONUS * context.rlike(positive_pattern).cast("int")
        - _NEGATIVE_CONTEXT_PENALTY * is_penalized.cast("int")
    )
    return F.round(least(score, lit(1.0)), 2)


def _build_keyword_pattern(words: Sequence[str]) -> str:
    return rf"(?<!\pL)(?i:{'|'.join(words) or '(?!)'})(?!\pL)"


def _drop_covered_spans(spans: Column, primary_kinds: Sequence[str]) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: span["kind"].isin(primary_kinds)
            | (span["end"] > zeroifnull(get(max_ends, i - 1))),
        )

    return let(prefix_scan(spans["end"], greatest), filter_spans)
