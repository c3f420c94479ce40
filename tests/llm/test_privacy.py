"""Tests for PII detection and masking. All people, addresses and numbers are fictional."""

import math
import random
import re

import pytest

from closebell.llm.identifiers import IDENTIFIERS, names
from closebell.llm.privacy import (
    PrivacyPolicy,
    find_pii_spans,
    find_revealing_terms,
    sanitise,
)
from tests.llm.rows import (
    sort_rows_null_safe,
    documents,
    edge_case_rows,
    with_clashing_columns,
)

COMMON_WORDS = "some say sun sea the and of to in it is on for as with was".split()


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    digit_sums = [
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 13 <= len(digit_sums) <= 19 and sum(digit_sums) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def filler(seed: int) -> str:
    return " ".join(random.Random(seed).choices(COMMON_WORDS, k=30))


def corpus_with_pii() -> list[tuple]:
    texts = [
        *(
            f"{filler(n)} Sanvika Quorrel, oboist, 94107, sq@post.example {filler(-n)}"
            for n in range(1, 9)
        ),
        f"{filler(9)} Quorrel",
        *[f"{filler(10)} zebrine lone@post.example"] * 10,
        *(f"{filler(n)} musician {94000 + n}" for n in range(11, 90)),
    ]
    return list(enumerate(texts))


def test_pii_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"_x..-@+()🙂é   ",
        *"a@b.c 1 25 255 256 007 1.2.3.4 +1 4111111111111111 4111-1111 555".split(),
    ]
    texts = [
        *("".join(rng.choices(fragments, k=40)) for _ in range(400)),
        "a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.2.3.4 99999999999999.1.1.1 +1 (555) 010-9999. 4111 1111 1111 1111",
        " ".join(f"user{i}@host.example" for i in range(700)),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    actual = find_pii_spans(with_clashing_columns(documents(spark, rows))).collect()
    spans = [
        (row.doc_id, [(s.kind, s.start, s.end) for s in row.spans if s.kind != "term"])
        for row in actual
    ]
    assert sort_rows_null_safe(spans) == sort_rows_null_safe(
        (doc_id, brute_force(text)) for doc_id, text in rows
    )
    assert {kind for _, doc_spans in spans for kind, _, _ in doc_spans} == set(
        REFERENCE_RULES
    )


def test_masking_handles_overlaps_long_runs_and_nulls(spark):
    long_runs = f"{'a' * 200_000} {'1 ' * 100_000}x{'7' * 200_000}"
    rows = [
        (1, "\ufeff🙂 10.0.0.1@host.example, +1 555.1.2.3.4567 end"),
        (2, long_runs),
        (3, None),
        (None, ""),
    ]
    input_df = with_clashing_columns(documents(spark, rows))
    masked_df = sanitise(input_df)
    expected_text = "\ufeff🙂 [EMAIL], [PHONE] end"
    assert masked_df.dtypes == input_df.dtypes
    assert sort_rows_null_safe(
        masked_df.select("doc_id", "text", "n_chars").collect()
    ) == sort_rows_null_safe(
        [
            (1, expected_text, len(expected_text)),
            (2, long_runs, len(long_runs)),
            (3, None, None),
            (None, "", 0),
        ]
    )


def test_disclosure_is_mutual_information_over_information_content(spark):
    rows = corpus_with_pii()
    disclosure_by_term = {
        row.term: row.disclosure
        for row in find_revealing_terms(documents(spark, rows)).collect()
    }
    n_docs = len(rows)
    assert disclosure_by_term.pop("quorrel") == pytest.approx(
        math.log(8 * n_docs / (8 * 9)) / math.log(n_docs / 8)
    )
    assert disclosure_by_term == {
        "sanvika": 1.0,
        "oboist": 1.0,
        "94107": 1.0,
        "sq": 1.0,
    }


def test_generalises_or_redacts_revealing_terms_without_counting_duplicate_documents(
    spark,
):
    rows = corpus_with_pii()
    policy = PrivacyPolicy(
        taxonomy={"oboist": "artist", "musician": "artist"}, threshold_elsewhere=0.9
    )
    masked_texts = dict(
        sanitise(documents(spark, rows), policy).select("doc_id", "text").collect()
    )
    # Many words start with S, so that initial is safe to keep. Only the surname starts with Q, so it is redacted.
    assert (
        masked_texts[0]
        == f"{filler(1)} [S.] [REMOVED], [artist], [94xxx], [EMAIL] {filler(-1)}"
    )
    assert masked_texts[8] == f"{filler(9)} [REMOVED]"
    assert masked_texts[9] == f"{filler(10)} zebrine [EMAIL]"
    assert all(masked_texts[doc_id] == text for doc_id, text in rows[19:])


def test_masks_named_entities_and_uses_higher_disclosure_threshold_for_other_documents(
    spark,
):
    texts = [
        *(f"{filler(n)} Blue Pox takes zorbamax" for n in range(6)),
        "zorbamax",
        *map(filler, range(10, 90)),
    ]
    policy = PrivacyPolicy(identifiers={**IDENTIFIERS, "illness": names(["blue pox"])})
    masked_texts = dict(
        sanitise(documents(spark, enumerate(texts)), policy)
        .select("doc_id", "text")
        .collect()
    )
    assert (masked_texts[0], masked_texts[6]) == (
        f"{filler(0)} [ILLNESS] [T.] [REMOVED]",
        "zorbamax",
    )
