"""PII detection and redaction using only built-in Spark functions.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context words adjust
their score. All processing is row-local: there is no shuffle and no Python on the executors.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    forall,
    format_string,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from wardflow.llm.arrays import let, scan
from wardflow.llm.batches import whole_text

CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT, DOUBT = 0.3, 0.2
# Words that suggest a match is a technical or commercial number.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)
# Context words for card and phone numbers in English, French, German and Spanish.
CARD_CONTEXT_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "debit",
    "kreditkarte",
    "mastercard",
    "tarjeta",
    "visa",
)
PHONE_CONTEXT_WORDS = (
    "call",
    "cell",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "telephone",
    "téléphone",
)

# Matches a card number after its first digit, in the common formats: no separators, 4-4-4-4 or 4-6-5.
_CARD_SUFFIX_PATTERN = r"(?:[0-9]{14,15}|[0-9]{3}(?:[ -][0-9]{4}){3}|[0-9]{3}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    Matches are leftmost and non-overlapping. A match that fails validation is not retried.
    """

    kind: str
    pattern: str
    """A Java regular expression that must not match the empty string."""
    confirm: Callable[[Column], Column]
    score: float
    context_words: tuple[str, ...]
    must_contain: str = ""
    """Prefilter: texts that do not contain this substring are skipped."""


def passes_luhn(digits: Column) -> Column:
    def add_digit(acc: Column, position: Column) -> Column:
        value = (F.ascii(substring(digits, -position, 1)) - ord("0")) * (
            2 - position % 2
        )
        return acc + when(value > 9, value - 9).otherwise(value)

    return aggregate(sequence(lit(1), length(digits)), lit(0), add_digit) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Validate the ISO 13616 checksum.

    With the first four characters moved to the end and A-Z mapped to 10-35, the value modulo 97 must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(iban, lit(5)), substring(iban, 1, 4))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda digits: when(length(digits).between(12, 19), passes_luhn(digits)),
    )


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    return let(
        replace(match, lit(" ")),
        lambda iban: length(iban).between(15, 34) & passes_mod97(iban),
    )


def _is_ip(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long alphanumeric runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        0.9,
        ("contact", "email", "mail", "mailto"),
        must_contain="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ip,
        0.7,
        ("address", "client", "host", "ip", "server"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        0.8,
        CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.7,
        PHONE_CONTEXT_WORDS,
        must_contain="+",
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w{2})[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)",
        _is_iban,
        0.8,
        ("account", "bank", "compte", "cuenta", "iban", "konto"),
    ),
    # Fallbacks: the greedy patterns above consume an adjacent number, such as an expiry date, and then fail validation.
    Recognizer(
        "embedded_card",
        rf"[3-6](?<![0-9]{{2}})(?:(?<=[0-9][ -].){_CARD_SUFFIX_PATTERN}|{_CARD_SUFFIX_PATTERN}(?=[ -][0-9]))",
        _is_card,
        0.6,
        CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "embedded_phone",
        r"\+[0-9]{1,3}[ .-](?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?=[ ().-]++[0-9])",
        _is_phone,
        0.6,
        PHONE_CONTEXT_WORDS,
        must_contain="+",
    ),
    # These two have no checksum and resemble many other numbers, so they need a context word to reach the threshold.
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000$"),
        0.4,
        ("social security", "ssn"),
        must_contain="-",
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w+(]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        lambda match: _extract_digits(match).rlike("^[2-9]..[2-9]"),
        0.3,
        PHONE_CONTEXT_WORDS,
    ),
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    text_col: str = "text",
    output_col: str = "pii",
) -> DataFrame:
    """Add an array column of the validated PII spans in each full text that score at least ``min_score``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``score`` of at most 1. Spans
    are sorted by start, then by the order of ``recognizers``; spans of different kinds may overlap. Empty and null
    texts have no spans. At the default threshold, negative context never filters out a validated email address,
    IP address, card number, international phone number or IBAN.
    """
    return docs.withColumn(
        output_col,
        let(
            whole_text(text_col),
            lambda text: _detect_spans(text, recognizers, min_score),
        ),
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Replace each span detected by :func:`find_pii` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged. Texts without PII, including empty and null ones, are left unchanged.
    """

    def redact(text: Column) -> Column:
        spans = _detect_spans(text, recognizers, min_score)
        return let(
            spans,
            lambda detected: when(size(detected) > 0, _redact_spans(text, detected)),
        )

    return docs.withColumn(
        text_col, coalesce(let(whole_text(text_col), redact), text_col)
    )


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    candidates = concat(
        *[
            _score_matches(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        ]
    )
    valid_spans = sort_array(
        F.filter(candidates, lambda span: span["score"] >= min_score)
    )
    fields = ("kind", "start", "end", "score")
    return transform(
        valid_spans, lambda span: struct(*[span[name].alias(name) for name in fields])
    )


def _score_matches(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one span per regex match, with a null score if the match fails validation.

    Spark does not expose match offsets, but splitting on the same pattern returns the gaps between
    matches. The gap lengths determine the offsets, and the gap edges provide the context.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return struct(
                (end - length(matches[i])).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                when(
                    recognizer.confirm(matches[i]),
                    _context_score(recognizer, gaps[i], gaps[i + 1]),
                ).alias("score"),
            )

        offset_deltas = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return transform(scan(offset_deltas, operator.add), build_span)

    def build_spans_if_matched(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            let(
                split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
            ),
        )

    spans = let(
        regexp_extract_all(text, lit(recognizer.pattern), 0), build_spans_if_matched
    )
    return coalesce(when(text.contains(recognizer.must_contain), spans), array())


def _context_score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = concat_ws(
        "\n", right(before, lit(CONTEXT_BEFORE)), left(after, lit(CONTEXT_AFTER))
    )

    def contains_any(words: Sequence[str]) -> Column:
        alternation = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
        return context.rlike(rf"(?iU)\b(?:{alternation})\b").cast("int")

    score = (
        recognizer.score
        + SUPPORT * contains_any(recognizer.context_words)
        - DOUBT * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return least(F.round(score, 6), lit(1.0))


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace ``spans`` in ``text`` with placeholders.

    The text is sliced as UTF-32, because each code point lookup in UTF-8 requires a scan from the start.
    """

    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any U+FEFF in the text.
            with_bom = concat(
                lit("\ufeff".encode("utf-32-be")),
                substring(utf32, 4 * start + 1, 4 * (end - start)),
            )
            return decode(with_bom, "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = format_string("[%S]", span["kind"])
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            slice_text(element_at(max_ends, -1), length(text)),
        )

    running_max_ends = scan(spans["end"], greatest)
    return let(
        encode(text, "UTF-32"),
        lambda utf32: let(
            running_max_ends, lambda max_ends: build_redacted_text(utf32, max_ends)
        ),
    )
