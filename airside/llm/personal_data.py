"""PII detection and redaction using only built-in expressions, without a shuffle.

A regular expression finds candidate spans, a validator confirms them, and context keywords raise or
lower each span's score. The patterns use possessive quantifiers and look-behinds to run in linear
time and avoid stack overflows, even on very long runs of letters or digits.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.binding import bind_once
from airside.llm.documents import doc_id, doc_text
from airside.llm.expressions import prefix_scan, running_sum

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.2

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one type of PII.

    The leftmost, non-overlapping matches of the Java regex ``pattern`` are checked with ``valid``;
    substrings of a rejected match are not retried. Every match must contain a character from the
    class ``needs``, a prefilter that skips most texts. ``score`` is raised once if the context has
    a ``support`` keyword and lowered once if it has a ``doubt`` keyword.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    support: tuple[str, ...] = ()
    doubt: tuple[str, ...] = ()
    needs: str = "[0-9]"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Check whether an alphanumeric account number has valid ISO 7064 check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: bind_once(
        _extract_digits(match),
        lambda digits: F.when(
            F.length(digits).between(min_digits, max_digits), passes_luhn(digits)
        ),
    )


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(8, 15)


def _is_iban(match: Column) -> Column:
    account = F.replace(match, F.lit(" "), F.lit(""))
    return F.length(account).between(15, 34) & passes_mod97(account)


def _is_issued_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


# Context keywords that indicate a number's type, in English, German, French and Spanish.
_CARD_KEYWORDS = (
    "card",
    "visa",
    "mastercard",
    "amex",
    "credit",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_KEYWORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_BANK_KEYWORDS = ("iban", "account", "bank", "konto", "compte", "cuenta")
_COMMERCE_KEYWORDS = ("order", "invoice", "serial", "tracking", "isbn", "sku")

# These recognizers score at least ``MIN_SCORE`` regardless of context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        0.9,
        support=("email", "mail", "contact", "kontakt", "courriel", "correo"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4_address,
        0.7,
        support=("ip", "address", "host", "server", "client"),
        doubt=("version", "release", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _make_card_validator(16, 19),
        0.8,
        _CARD_KEYWORDS,
        _COMMERCE_KEYWORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.7,
        _PHONE_KEYWORDS,
        _COMMERCE_KEYWORDS,
    ),
)

# Of these, only the IBAN recognizer reaches ``MIN_SCORE`` without a supporting keyword.
EXTRA_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        _is_iban,
        0.8,
        _BANK_KEYWORDS,
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9])++",
        _make_card_validator(13, 15),
        0.3,
        _CARD_KEYWORDS,
        _COMMERCE_KEYWORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_issued_ssn,
        0.3,
        ("ssn", "social security"),
        _COMMERCE_KEYWORDS,
    ),
    Recognizer(
        "local_phone",
        r"[+(]?[0-9][ ().0-9-]+[0-9]",
        lambda match: ~match.startswith("+")
        & F.length(_extract_digits(match)).between(7, 12),
        0.3,
        _PHONE_KEYWORDS,
        _COMMERCE_KEYWORDS,
    ),
)

RECOGNIZERS = BASE_RECOGNIZERS + EXTRA_RECOGNIZERS


def _contains_keyword(context: Column, keywords: Sequence[str]) -> Column:
    if not keywords:
        return F.lit(0)
    return context.rlike(rf"(?iU)\b(?:{'|'.join(map(re.escape, keywords))})\b").cast(
        "int"
    )


def _find_recognizer_spans(text: Column, recognizer: Recognizer) -> Column:
    """Find scored spans. Spark reports no match offsets, so sum the match and gap lengths."""

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(match: Column, index: Column) -> Column:
            context_chars = F.lit(CONTEXT_CHARS)
            context = F.concat_ws(
                " ",
                F.right(gaps[index], context_chars),
                F.left(gaps[index + 1], context_chars),
            )
            score = (
                recognizer.score
                + CONTEXT_BONUS * _contains_keyword(context, recognizer.support)
                - CONTEXT_PENALTY * _contains_keyword(context, recognizer.doubt)
            )
            span = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (ends[index] - F.length(match)).alias("start"),
                ends[index].alias("end"),
                F.round(F.least(score, F.lit(1.0)), 6).alias("score"),
            )
            return F.when(recognizer.valid(match), span)

        return F.transform(matches, build_span)

    def locate_matches(matches: Column, gaps: Column) -> Column:
        offset_deltas = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return bind_once(
            running_sum(offset_deltas), lambda ends: build_spans(matches, gaps, ends)
        )

    return bind_once(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0),
        lambda matches: F.when(
            F.size(matches) > 0,
            bind_once(
                F.split(text, recognizer.pattern),
                lambda gaps: locate_matches(matches, gaps),
            ),
        ),
    )


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of (kind, start, end, score), ordered by recognizer and then by start.

    Null text gives an empty array. Offsets count code points from 0 and ``end`` is exclusive. Spans
    of different kinds may overlap. A span's context is ``CONTEXT_CHARS`` characters on each side,
    truncated at adjacent matches of the same pattern.
    """
    prefilters = list(dict.fromkeys(recognizer.needs for recognizer in recognizers))

    def run_recognizers(prefilter_flags: Column) -> Column:
        spans_by_recognizer = [
            F.when(
                prefilter_flags[prefilters.index(recognizer.needs)],
                _find_recognizer_spans(text, recognizer),
            )
            for recognizer in recognizers
        ]
        return F.flatten(F.array_compact(F.array(*spans_by_recognizer)))

    spans = bind_once(
        F.array(*(text.rlike(pattern) for pattern in prefilters)), run_recognizers
    )
    return F.filter(spans, lambda span: span["score"] >= min_score).cast(_SPANS_TYPE)


def redacted(text: Column, spans: Column) -> Column:
    """Replace each span with ``<KIND>``; overlapping spans are merged under the first span's kind."""

    def replace_spans(
        characters: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def build_fragment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            prefix = F.array_join(
                F.slice(characters, prev_end + 1, span["start"] - prev_end), ""
            )
            placeholder = F.format_string("<%s>", F.upper(span["kind"]))
            return F.when(span["start"] >= prev_end, F.concat(prefix, placeholder))

        suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_fragment), ""), suffix
        )

    def redact_text(sorted_spans: Column) -> Column:
        redacted_text = bind_once(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: bind_once(
                F.split(text, ""),
                lambda characters: replace_spans(characters, sorted_spans, max_ends),
            ),
        )
        return F.when(F.size(sorted_spans) > 0, redacted_text).otherwise(text)

    def to_sort_key(span: Column) -> Column:
        return F.struct(*(span[name].alias(name) for name in ("start", "end", "kind")))

    return bind_once(F.sort_array(F.transform(spans, to_sort_key)), redact_text)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return doc_id, ``spans`` and the ``redacted`` text for each input row, including duplicates.

    A null or empty text has no spans and is returned as an empty string. Texts are never truncated.
    """
    text = F.col("text")
    return (
        docs.select(doc_id(), doc_text())
        .withColumn("spans", find_pii_spans(text, recognizers, min_score))
        .select("doc_id", "spans", redacted(text, F.col("spans")).alias("redacted"))
    )
