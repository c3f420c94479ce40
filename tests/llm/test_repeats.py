from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebell.llm.repeats import find_repeats, remove_repeats
from closebell.llm.suffix_array import build_permuted_lcp, build_suffix_array
from tests.llm.rows import (
    sort_rows_null_safe,
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def brute_force(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    encoded = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        repeat_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if substring_counts[data[start : start + length]] > 1:
                repeat_mask[start : start + length] = True
        spans = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        results.append(
            (
                list(map(tuple, spans.tolist())),
                np.frombuffer(data, np.uint8)[~repeat_mask].tobytes(),
            )
        )
    return results


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.one_of(st.binary(), st.text("ab\0", max_size=120).map(str.encode)),
    st.integers(1, 4),
)
def test_suffix_array_and_lcp_match_brute_force(fragment, n_repeats):
    text = fragment * n_repeats
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in pairwise([len(text), *suffix_array])
    ]
    assert build_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp


@pytest.mark.parametrize(
    "length, shard_bytes", [(200, 2**21), (200, 3_000), (12, 2_000)]
)
def test_repeats_match_brute_force_even_when_anchors_span_shards(
    spark, length, shard_bytes
):
    passage = generate_text(1, 60)
    line = generate_text(2, 22)
    ascii_text = generate_text(3, 80).encode("ascii", "ignore").decode()
    texts = [
        *(
            f"{generate_text(10 + n, n)} {passage} {generate_text(50 + n, 20)}"
            for n in range(25)
        ),
        *(
            f"{generate_text(100 + n % 20, 30)} {line} {generate_text(150 + n, 30)}"
            for n in range(25)
        ),
        *(apply_random_edits(generate_text(4, 300), n, 3) for n in range(6)),
        *(f"{delimiter}{ascii_text[:200]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{ascii_text[210:409]}{delimiter}" for delimiter in "34"),
        *(
            f"{generate_text(5, 50)} and again {generate_text(5, 50)}",
            "a" * 200,
            "b" * 201,
            "c" * 70_000,
            "xyz" * 400,
        ),
        *(
            "short copy",
            "short copy",
            generate_text(6, 60)[:150],
            generate_text(6, 60)[150:300],
            generate_text(6, 60),
        ),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    actual = find_repeats(
        with_clashing_columns(documents(spark, rows)), length, shard_bytes
    ).collect()
    expected = brute_force([text for _, text in rows], length)
    assert sort_rows_null_safe(
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept)) for row in actual
    ) == sort_rows_null_safe(
        (doc_id, *result) for (doc_id, _), result in zip(rows, expected, strict=True)
    )
    assert {(row.digest, row["a.b"]) for row in actual} == {("mine", "mine")}


def test_remove_repeats_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = generate_text(1, 60)
    # In UTF-8, "é" and "è" share their first byte, and "é" and "ĩ" share their last byte.
    rows = [
        (1, f"one é{passage}é end"),
        (2, f"two ĩ{passage}è fin"),
        (3, passage),
        (4, "own"),
        (5, None),
        (6, ""),
    ]
    input_df = with_clashing_columns(documents(spark, rows))
    deduped_df = remove_repeats(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert sort_rows_null_safe(
        deduped_df.select("doc_id", "text", "n_chars").collect()
    ) == sort_rows_null_safe(
        [
            (1, "one  end", 8),
            (2, "two  fin", 8),
            (4, "own", 3),
            (5, None, None),
            (6, "", 0),
        ]
    )
