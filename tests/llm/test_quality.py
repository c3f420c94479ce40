import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebell.llm.documents import read_corpus
from closebell.llm.quality import (
    filter_quality,
    fit_thresholds,
    evaluate_quality,
    build_quality_sketches,
)
from closebell.llm.quantiles import (
    RELATIVE_ERROR,
    merge_sketches,
    estimate_quantiles,
    sketch,
)
from tests.llm.rows import (
    sort_rows_null_safe,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def brute_force(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def with_symbols(seed: int) -> str:
    return generate_text(seed, 120).replace(" ", " #", 40 + seed % 10)


def test_quality_signals_match_brute_force(spark):
    half_repeated = " ".join(
        [f"a{n}" for n in range(13)] * 2 + [f"b{n}" for n in range(26)]
    )
    texts = [
        "a a a a",
        "a b",
        "c a b",
        "x y z\n \n \nx y z\nx y z\r\n",
        "é\u00a0ü 🙂 <b>#$\x1c",
    ]
    rows = [
        *enumerate(
            [
                *texts,
                generate_text(1, 49),
                generate_text(2, 50),
                half_repeated,
                half_repeated[:-4],
            ]
        ),
        *edge_case_rows(),
    ]
    actual = evaluate_quality(with_clashing_columns(documents(spark, rows))).collect()
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    assert sort_rows_null_safe(
        [row[name] for name in columns] for row in actual
    ) == sort_rows_null_safe((doc_id, *brute_force(text)) for doc_id, text in rows)
    assert not any(row.kept and row.base_failed for row in actual)
    assert {row.signals for row in actual} == {"mine"}


def test_thresholds_adapt_per_source_and_small_groups_fall_back_to_broader_groups(
    spark,
):
    rows = [
        *((doc_id, generate_text(doc_id, 120), "en", "news") for doc_id in range(300)),
        *((doc_id, with_symbols(doc_id), "xx", None) for doc_id in range(300, 360)),
        *[(360, with_symbols(1), "en", "news")] * 200,
        (361, with_symbols(1), "xx", None),
        (362, with_symbols(1), "xx", "tiny"),
        (363, with_symbols(1), "en", "tiny"),
        (364, with_symbols(1), None, None),
        (365, generate_text(365, 120), None, None),
    ]
    input_df = with_clashing_columns(documents(spark, rows))
    filtered_df = filter_quality(input_df)
    assert filtered_df.dtypes == input_df.dtypes
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        *range(360),
        361,
        362,
        365,
    ]


def test_fitted_thresholds_apply_to_new_documents(spark):
    thresholds = fit_thresholds(
        build_quality_sketches(
            documents(spark, [(n, generate_text(n, 80), "en", "a") for n in range(60)])
        )
    )
    new_docs_df = documents(
        spark,
        [
            (1, generate_text(1, 80).upper(), "en", "a"),
            (2, generate_text(1, 80).upper(), "en", "unseen"),
        ],
    )
    result_df = evaluate_quality(new_docs_df, thresholds).select(
        "doc_id", "failed_rules"
    )
    assert sort_rows_null_safe(result_df.collect()) == [(1, ["capitals"]), (2, [])]


def test_merged_sketches_match_sketch_of_all_values(spark):
    rng = random.Random(1)
    values = [0.0] * 200 + [rng.lognormvariate(0, 2) for _ in range(1801)]
    df = spark.createDataFrame(
        [(n % 7, value) for n, value in enumerate([*values, None])],
        "part int, value double",
    )
    sketches_df = sketch(df, F.col("value"), "part")
    assert sort_rows_null_safe(
        merge_sketches(sketches_df).collect()
    ) == sort_rows_null_safe(sketch(df, F.col("value")).collect())
    count, *quantiles = estimate_quantiles(
        sketches_df, low=0.05, middle=0.5, high=0.99
    ).first()
    assert count == len(values)
    assert quantiles == pytest.approx(
        np.quantile(values, [0.05, 0.5, 0.99], method="inverted_cdf"),
        rel=RELATIVE_ERROR,
    )


def test_quality_filter_agrees_with_sample_labels(spark, folders):
    evaluated_df = evaluate_quality(read_corpus(spark, folders["sample"])).filter(
        F.col("n_words") >= 50
    )
    labelled_df = evaluated_df.join(
        read_corpus(spark, folders["sample"], "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.1
