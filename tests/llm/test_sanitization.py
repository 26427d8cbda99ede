"""Test PII sanitization against reference regexes and hand-computed disclosure scores.

All names, addresses and numbers here are synthetic test data.
"""

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tallymill.llm import queries, sanitization
from tallymill.llm.identifiers import find_identifiers
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import NO_BROADCAST_OR_COALESCE_CONF, settings


def digits(match):
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(card_digits):
    return (
        sum(card_digits[-1::-2])
        + sum(2 * digit - 9 * (digit > 4) for digit in card_digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(digits(match)) <= 19 and passes_luhn(digits(match)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 10 <= len(digits(match)) <= 15),
}
TEXT_FRAGMENTS = [
    *"a_@.- +()é10",
    "a@b.c",
    "1.2",
    ".255",
    ".256",
    "4111 1111 ",
    "1111-1111",
    "0000000",
    "+1 (555) 010",
]


@hypothesis_settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=4).map("".join))
def test_identifiers_match_reference_rules(text):
    expected = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert find_identifiers(text) == sorted(expected, key=lambda span: span[1])


@pytest.mark.parametrize("run", ["a", "7", "1 ", "+1", "@a", "9" * 5000 + "."])
def test_long_repetitive_input_is_scanned_in_linear_time(run):
    text = run * (300_000 // len(run)) + " x me@example.org"
    assert find_identifiers(text) == [("email", len(text) - 14, len(text))]


def filler(seed):
    return " ".join(generate_words(seed, 30, vocabulary=40))


@pytest.mark.parametrize("planning", [{}, NO_BROADCAST_OR_COALESCE_CONF])
def test_terms_are_redacted_by_disclosure_score(spark, planning):
    # The email address appears in 8 of 200 rows. Its co-occurring terms appear in 8, 9, 10 and 16 rows,
    # giving disclosure scores of 1, 0.96, 0.93 and 0.78.
    email_texts = [
        f"{filler(seed)} surgeon Quillon (oboist), Brindle: Q@example.org"
        for seed in range(8)
    ]
    near_duplicates = [
        f"{filler('copy')} gazebo 10.0.0.1 {filler('tail')} v{version}"
        for version in range(8)
    ]
    other_texts = [
        "😀 Ask Brindle!",
        "the oboist",
        "one oboist",
        *["a surgeon"] * 8,
        "a gazebo",
        "once +1 (555) 010-9999",
    ]
    texts = [*email_texts, *near_duplicates, *other_texts, None, ""]
    texts += map(filler, range(len(texts), 200))
    policy = sanitization.SanitizationPolicy(broader={"oboist": "musician"})
    with settings(spark, planning):
        rows = sanitization.sanitize(
            with_clashing_columns(documents(spark, texts)), policy
        ).collect()

    changed = {row.text: row.sanitized for row in rows if row.sanitized != row.text}
    assert changed == {
        **{
            text: text.partition("Quillon")[0] + "[REMOVED] (musician), [NAME]: [EMAIL]"
            for text in email_texts
        },
        **{
            text: text.replace("gazebo 10.0.0.1", "[WORD] [IP]")
            for text in near_duplicates
        },
        "😀 Ask Brindle!": "😀 Ask [NAME]!",
        "the oboist": "the musician",
        "one oboist": "one musician",
        "once +1 (555) 010-9999": "once [PHONE]",
    }
    assert len(rows) == 200 and all(
        bool(row.spans) == (row.text in changed) for row in rows
    )
    assert next(row.spans for row in rows if row.text == "😀 Ask Brindle!") == [
        ("term", 6, 13)
    ]
    assert_clashing_columns_preserved(rows)


def test_named_entity_is_protected_like_an_identifier(spark):
    entity_texts = [f"{filler(seed)} zelvarin for Marsh Fever." for seed in range(8)]
    texts = [
        "I take zelvarin",
        "a marsh feverfew",
        *entity_texts,
        *map(filler, range(10, 200)),
    ]
    rows = sanitization.redact(
        documents(spark, texts), sanitization.SanitizationPolicy(names=["marsh fever"])
    ).collect()
    assert [row.text for row in rows[:2]] == ["I take [WORD]", "a marsh feverfew"]
    assert rows[2].text.endswith(" [NAME].")


def test_redaction_preserves_rows_and_schema(spark):
    texts = [
        "word " * 500_000 + "a@b.co",
        "+4111 1111 1111 116",
        "+4111 1111 1111 116",
        None,
    ]
    docs = with_clashing_columns(documents(spark, texts, doc_id=[1, None, None, 1]))
    redacted_df = sanitization.redact(docs)
    assert redacted_df.dtypes == docs.dtypes
    assert [row.text and row.text[-12:] for row in redacted_df.collect()] == [
        "word [EMAIL]",
        "[PHONE]",
        "[PHONE]",
        None,
    ]


def test_personal_data_job_reports_spans_as_code_point_offsets(spark, tmp_path):
    documents(spark, ["😀 1.2.3.4@x.yz 1.2.3.256 4111-1111-1111-1111"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected_spans = "email:2:14,ip:2:9"
    digest = hashlib.sha256(expected_spans.encode()).hexdigest()
    assert queries.personal_data(spark, str(tmp_path)).collect() == [
        (0, 1, 1, 0, 0, digest, expected_spans)
    ]


@pytest.mark.parametrize("n_beside", [0, 3])
def test_surname_is_redacted_regardless_of_distance_from_email(spark, n_beside):
    email_texts = [
        f"Dear {filler(seed)} Quillon q@example.org" for seed in range(n_beside)
    ]
    email_texts += [
        f"Dear Quillon {filler(seed)} q@example.org" for seed in range(n_beside, 8)
    ]
    texts = [
        "Ask Quillon",
        *email_texts,
        email_texts[0],
        *(f"Dear {filler(seed)}" for seed in range(10, 200)),
    ]
    redacted = [
        row.text
        for row in sorted(sanitization.redact(documents(spark, texts)).collect())
    ]
    assert redacted == [
        text.replace("Quillon", "[NAME]").replace("q@example.org", "[EMAIL]")
        for text in texts
    ]
