import random
import re

from closebell.llm.licence_templates import (
    BASE_PHRASES,
    LicenceTemplate,
    build_standard_templates,
)
from closebell.llm.licences import scan_licences
from tests.llm.rows import (
    sort_rows_null_safe,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def brute_force(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = [(phrase.split(), label) for phrase, label in BASE_PHRASES.items()]
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in phrases
        if words[start : start + len(phrase)] == phrase
    ]
    return len(words), matches


def labels(spark, texts: list[str], **options) -> list[set[str]]:
    scanned_df = scan_licences(documents(spark, enumerate(texts)), **options).orderBy(
        "doc_id"
    )
    return [{match.label for match in row.matches} for row in scanned_df.collect()]


def test_phrases_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        *"CC by cc-BY general PUBLIC_license license all Rights-reserved é".split(),
        " ",
        " ",
        "\n",
        "\u00a0",
    ]
    texts = [" ".join(rng.choices(fragments, k=25)) for _ in range(200)]
    rows = [*enumerate([*texts, "cc", "by"]), *edge_case_rows()]
    actual = scan_licences(with_clashing_columns(documents(spark, rows))).collect()
    assert sort_rows_null_safe(
        (row.doc_id, row.n_words, list(map(tuple, row.phrases))) for row in actual
    ) == sort_rows_null_safe((doc_id, *brute_force(text)) for doc_id, text in rows)


def test_each_template_matches_only_its_own_label(spark):
    templates = build_standard_templates()
    texts = [
        f"{generate_text(i, 40)}\n# {template.text.upper()}\n{generate_text(-i, 9)}"
        for i, template in enumerate(templates)
    ]
    assert labels(spark, [*texts, generate_text(0, 500)]) == [
        *({template.label} for template in templates),
        set(),
    ]


def test_matching_tolerates_edits_but_requires_key_phrases_and_word_order(spark):
    notice = next(
        template.text
        for template in build_standard_templates()
        if template.label == "mit"
    )
    words = notice.split()
    texts = [
        notice.replace("any person", "each and every individual").replace(
            "merge, ", ""
        ),
        notice.removeprefix("Permission "),
        notice.replace("free of charge", "free of blame"),
        "is hereby granted, free of charge, without restriction "
        + " ".join(words[::-1]),
        " ".join(words[:20]),
        " ".join(words[20:]),
    ]
    assert labels(spark, texts) == [{"mit"}, {"mit"}, set(), set(), set(), set()]


def test_matching_weights_rare_words_higher_and_reports_offsets(spark):
    template = LicenceTemplate("own", "the zephyr grant of the quillon", ("grant",))
    texts = [
        "x y a zephyr grant to a quillon z",
        "the a grant of the b",
        *["the of"] * 200,
    ]
    first, second, *_ = (
        scan_licences(documents(spark, enumerate(texts)), [template])
        .orderBy("doc_id")
        .collect()
    )
    [match] = first.matches
    assert (match.start, match.end, second.matches) == (2, 8, [])
    assert 0.8 < match.score < 1
