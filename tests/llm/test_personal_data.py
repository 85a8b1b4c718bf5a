"""All addresses, numbers and credentials in this file are synthetic test data."""

import random
import re
from hashlib import sha256

import pytest

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, create_df
from tidyvault.llm.personal_data import find_pii, redact
from tidyvault.llm.queries import personal_data_spans


def digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_luhn_valid(number):
    doubled = [sum(divmod(2 * digit, 10)) for digit in number[-2::-2]]
    return (sum(number[::-2]) + sum(doubled)) % 10 == 0


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 14 <= len(digits(m)) <= 19 and is_luhn_valid(digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 10 <= len(digits(match)) <= 15),
}


def assert_matches_brute_force(spark, data_dir):
    result = collect_by_id(personal_data_spans(spark, data_dir))
    for doc in corpus.stored(data_dir, "documents"):
        spans = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RECOGNIZERS.items()
            for match in re.finditer(pattern, doc["text"] or "")
            if is_valid(match[0])
        ]
        expected = [
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(spans, key=lambda s: s[1])
        ]
        row = result[doc["doc_id"]]
        assert [
            s for s in row.spans.split(",") if s.split(":")[0] in REFERENCE_RECOGNIZERS
        ] == expected
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RECOGNIZERS
        ]
    assert all(
        sum(row[f"n_{kind}"] for row in result.values())
        for kind in REFERENCE_RECOGNIZERS
    )


def test_base_spans_match_brute_force_on_sample_data(spark, sample_data):
    assert_matches_brute_force(spark, sample_data)
    result = personal_data_spans(spark, sample_data)
    corpus.assert_no_python_udfs(result)
    assert "Exchange" not in corpus.get_physical_plan(result)


def test_base_spans_match_brute_force_on_random_fragments(spark, tmp_path):
    fragments = [
        *"@.-+ _(😀é\n",
        "a",
        "b.c",
        "x@y.z",
        "1.2",
        "0255",
        "256",
        "9" * 12,
        "+49 30",
    ]
    fragments += ["4111 1111 1111 1111", "10.0.0.1", "+1 (202) 555-0143"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    documents = corpus.table(enumerate(texts + EDGE_CASE_TEXTS[:-1]))
    assert_matches_brute_force(
        spark, corpus.write_data_dir(tmp_path, documents=documents)
    )


CASES = {
    "pay GB82 WEST 1234 5698 7654 32 now": [
        ("iban", "GB82 WEST 1234 5698 7654 32", 0.85)
    ],
    "IBAN: DE89370400440532013000.": [("iban", "DE89370400440532013000", 1.0)],
    "BE68 5390 0754 7034 BIC GKCCBEBB": [("iban", "BE68 5390 0754 7034", 0.85)],
    "AT611904300234573201 EUR 20": [("iban", "AT611904300234573201", 0.85)],
    "ES91 2100 0418 4502 0005 1332 2024": [
        ("iban", "ES91 2100 0418 4502 0005 1332", 0.85)
    ],
    "pay GB83 WEST 1234 5698 7654 32 now": [],
    "4111-1111-1111-1112": [],
    "at 10.1.2.3": [("ip", "10.1.2.3", 0.7)],
    "10.1.2.3 is our Server": [("ip", "10.1.2.3", 1.0)],
    f"server{' ' * 40}10.1.2.3": [("ip", "10.1.2.3", 0.7)],
    "version 10.1.2.3": [("ip", "10.1.2.3", 0.5)],
    "SSN 219-09-9999": [("ssn", "219-09-9999", 0.7)],
    "SSN 666-09-9999": [],
    "part 219-09-9999": [],
    "call (202) 555-0143": [("local_phone", "(202) 555-0143", 0.7)],
    "call +1 202 555-0143": [("phone", "+1 202 555-0143", 1.0)],
    'token = "0123456789abcdef0123"': [("secret", "0123456789abcdef0123", 0.7)],
    "commit 0123456789abcdef0123": [],
}


def test_find_pii_validates_checksums_and_scores_by_context(spark):
    result = collect_by_id(find_pii(create_df(spark, enumerate(CASES))))
    for doc_id, (text, expected) in enumerate(CASES.items()):
        assert [
            (s.kind, text[s.start : s.end], s.score) for s in result[doc_id].spans
        ] == expected


@pytest.mark.parametrize(
    "text, count",
    [
        ("a" * 500_000 + " @", 0),
        ("1" * 500_000, 0),
        ("+1" + " 1" * 250_000, 0),
        ("a@b" + ".c" * 250_000, 1),
        ("é a@b.c" * 30_000, 30_000),
    ],
    ids=["letters", "digits", "spaced digits", "labels", "many matches"],
)
def test_long_inputs_avoid_quadratic_time_and_stack_overflow(spark, text, count):
    docs = create_df(spark, [(1, text)])
    assert len(find_pii(docs).first().spans) == count
    assert redact(docs).first().text.count("[REDACTED]") == count


def test_redaction_masks_overlapping_spans_once_and_preserves_other_text(spark):
    docs = create_df(
        spark,
        [
            (1, "😀 a@1.2.3.4, é 10.0.0.1"),
            (None, "a@b.c!"),
            *enumerate(EDGE_CASE_TEXTS),
        ],
    )
    expected = [
        (1, "😀 [REDACTED], é [REDACTED]"),
        (None, "[REDACTED]!"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    assert redact(docs).collect() == create_df(spark, expected).collect()
    assert redact(create_df(spark, [])).isEmpty()
