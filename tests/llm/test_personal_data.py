"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from airside.llm import queries
from airside.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from tests.compare import collect_sorted_rows
from tests.llm.corpus import get_executed_plan, table


def digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    weighted_digits = [
        value * (1 + index % 2) for index, value in enumerate(digits(match)[::-1])
    ]
    return (
        16 <= len(weighted_digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 8 <= len(digits(match)) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_personal_data(spark, texts, **options):
    return sorted(
        find_personal_data(table(spark, enumerate(texts)), **options).collect()
    )


def test_base_spans_match_reference_patterns(spark):
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "1",
        "1.2",
        "255.",
        "256",
        "0000000000007.",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 010-0199",
        "é",
        "🛫",
        "\n",
        "x",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "1.1.1." + "9" * 30,
    ]
    for row, text in zip(
        collect_personal_data(spark, texts, recognizers=BASE_RECOGNIZERS),
        texts,
        strict=True,
    ):
        assert [span[:3] for span in row.spans] == reference_spans(text), text


def test_extended_recognizers_use_checksums_and_context(spark):
    expected = {
        "DE89 3704 0044 0532 0130 00": [("iban", 0.8)],
        "IBAN GB82WEST12345698765432.": [("iban", 1.0)],
        "IBAN GB83WEST12345698765432.": [],
        "Amex 378282246310005": [("short_card", 0.6)],
        "Amex 378282246310006": [],
        "378282246310005": [],
        "card order 378282246310005": [],
        "078-05-1120 is the SSN": [("ssn", 0.6)],
        "SSN 666-05-1120": [],
        "TÉLÉPHONE: (555) 010-0199": [("local_phone", 0.6)],
        "hotel (555) 010-0199": [],
        "phone" + " far" * 20 + " 555 010 0199": [],
        "server 192.0.2.1": [("ip", 1.0)],
        "version 1.2.3.4": [("ip", 0.5)],
    }
    actual = [
        [(span.kind, span.score) for span in row.spans]
        for row in collect_personal_data(spark, expected)
    ]
    assert dict(zip(expected, actual)) == expected


def test_overlapping_spans_are_redacted_once(spark):
    texts = [
        "🛫 a@b.example, 192.0.2.1é",
        "x 192.0.2.1@b.example y",
        "a@b.c",
        "clean",
        None,
    ]
    redacted = [row.redacted for row in collect_personal_data(spark, texts)]
    assert redacted == ["🛫 <EMAIL>, <IP>é", "x <IP> y", "<EMAIL>", "clean", ""]


def test_handles_long_character_runs_and_many_matches(spark):
    long_texts = [
        "a" * 10**6 + " @",
        "1" * 10**6,
        "1 " * 10**5,
        "a@" + "b." * 10**5 + "c",
    ]
    rows = collect_personal_data(spark, [*long_texts, "é a@b.example " * 20_000])
    assert [len(row.spans) for row in rows] == [0, 0, 0, 1, 20_000]
    assert rows[-1].redacted == "é <EMAIL> " * 20_000


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    result_df = find_personal_data(table(spark, [(None, "a@b.c")] * 2))
    assert (
        collect_sorted_rows(result_df, "doc_id", "redacted") == [(None, "<EMAIL>")] * 2
    )
    assert find_personal_data(table(spark, [])).collect() == []


def test_query_matches_reference_without_python_udfs_or_shuffle(spark, data_root):
    folder = str(data_root / "sf0.01")
    texts_by_id = dict(
        collect_sorted_rows(
            queries.read_table(spark, folder, "documents"), "doc_id", "text"
        )
    )
    result_df = queries.personal_data_spans(spark, folder)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))
    for row in result_df.collect():
        spans = reference_spans(texts_by_id.pop(row.doc_id))
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
    assert not texts_by_id


def test_skips_long_runs_of_parentheses(spark):
    texts = [
        fragment * 500_000 + "call (030) 555-0142" for fragment in ("(", "( ", "(.)")
    ]
    result_df = find_personal_data(table(spark, enumerate(texts)))
    assert (
        collect_sorted_rows(result_df, F.right("redacted", F.lit(18)))
        == [("call <LOCAL_PHONE>",)] * 3
    )
