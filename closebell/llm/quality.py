"""Quality rules whose thresholds adapt to each language and source.

A fixed cutoff rejects entire languages with long words and entire symbol-heavy sources. A fixed percentile rejects
the same fraction of even the cleanest source. Instead, a document fails a rule only if it is an outlier relative to
its group's interquartile range (IQR), estimated from mergeable sketches over the full corpus.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.documents import unpack_row, pack_row, text_or_empty
from closebell.llm.joins import lookup_join
from closebell.llm.quantiles import estimate_quantiles, sketch
from closebell.llm.signals import SIGNALS, text_signals
from closebell.llm.storage import stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_GROUP_SIZE = 50
IQR_MULTIPLIER = 4.0


class QualityRule(NamedTuple):
    """Outlier check on the ratio of two signals. High outliers fail, as do low outliers if ``two_sided`` is set.

    A group's IQR is floored at ``least_spread``, so a single stray symbol does not fail a document in a group
    that otherwise has none.
    """

    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    def ratio(self) -> Column:
        return F.try_divide(f"signals.{self.numerator}", f"signals.{self.denominator}")


RULES = {
    "word_length": QualityRule("word_chars", "n_words", 0.5, two_sided=True),
    "symbols": QualityRule("n_symbols", "n_words", 0.025),
    "capitals": QualityRule("n_capitals", "word_chars", 0.04),
    "non_letters": QualityRule("n_non_letters", "word_chars", 0.05),
    "duplicate_lines": QualityRule("n_dup_lines", "n_lines", 0.1),
    "repeated_words": QualityRule("n_repeat_words", "n_words", 0.08),
}


def evaluate_quality(
    documents: DataFrame,
    thresholds: DataFrame | None = None,
    rules: Mapping[str, QualityRule] = RULES,
) -> DataFrame:
    """Annotate documents with their quality signals, ``base_failed``, the adaptive ``failed_rules`` and ``kept``.

    The base filter rejects texts with fewer than ``MIN_WORDS`` words (including null and empty ones) and texts that
    are mostly repetition. Long texts are not truncated. ``thresholds`` are inclusive and fitted on the input by
    default; groups without thresholds are checked against the base filter only. A null ``lang`` or ``source`` forms
    its own group. Each input row yields one output row regardless of its id. Other columns pass through unless their
    names collide with an output column.
    """
    rows = _apply_quality_rules(documents, thresholds, rules)
    result_columns = {
        name: F.col(name) for name in ("base_failed", "failed_rules", "kept")
    }
    return unpack_row(
        rows, **{name: F.col("signals")[name] for name in SIGNALS}, **result_columns
    )


def filter_quality(
    documents: DataFrame,
    thresholds: DataFrame | None = None,
    rules: Mapping[str, QualityRule] = RULES,
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, unchanged."""
    return unpack_row(_apply_quality_rules(documents, thresholds, rules).filter("kept"))


def build_quality_sketches(
    documents: DataFrame, rules: Mapping[str, QualityRule] = RULES
) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``rule`` from the documents that pass the base filter.

    Texts are deduplicated within each group so that duplicates cannot skew the quartiles.
    """
    with_signals = documents.select(
        "lang",
        "source",
        F.xxhash64("text"),
        text_signals(text_or_empty()).alias("signals"),
    )
    ratios = F.create_map(
        *(part for name, rule in rules.items() for part in (F.lit(name), rule.ratio()))
    )
    valid_docs = with_signals.filter(~_fails_base_filter()).distinct()
    values = valid_docs.select(
        "lang", "source", F.explode(ratios).alias("rule", "ratio")
    )
    return sketch(values, F.col("ratio"), "lang", "source", "rule")


def fit_thresholds(
    sketches: DataFrame,
    rules: Mapping[str, QualityRule] = RULES,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute the ``documents`` count and each rule's ``limits`` per ``lang`` and ``source``.

    Limits lie ``iqr_multiplier`` IQRs beyond the quartiles. Groups smaller than ``min_group_size`` fall back to the
    merged sketch of their language, then of the corpus. ``sketches`` may be a union of sketches from several corpora.
    """
    sketches = stored(sketches)

    def compute_limits(name: str, *keys: str) -> DataFrame:
        quartiles = estimate_quantiles(
            sketches, *keys, "rule", lower=0.25, upper=0.75
        ).groupBy(*keys)
        bounds = F.struct(
            *(
                _outlier_bounds(rule_name, rule, iqr_multiplier)
                for rule_name, rule in rules.items()
            )
        )
        return quartiles.agg(
            F.struct(F.max("count").alias("documents"), bounds.alias("limits")).alias(
                name
            )
        )

    language_key = F.struct("lang").alias("language")
    group_limits = stored(compute_limits("own", "lang", "source")).select(
        "*", language_key
    )
    language_limits = compute_limits("wider", "lang").select(language_key, "wider")
    group_limits = lookup_join(
        group_limits, language_limits, group_limits.groupBy("language").count()
    )
    candidate_limits = [
        F.when(F.col(scope)["documents"] >= min_group_size, F.col(scope)["limits"])
        for scope in ("own", "wider")
    ]
    effective_limits = F.coalesce(
        *candidate_limits, compute_limits("corpus").scalar()["limits"]
    )
    return group_limits.select(
        "lang", "source", "own.documents", effective_limits.alias("limits")
    )


def _outlier_bounds(name: str, rule: QualityRule, iqr_multiplier: float) -> Column:
    q1, q3 = (
        F.max(F.when(F.col("rule") == name, F.col(quartile)))
        for quartile in ("lower", "upper")
    )
    margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(rule.least_spread))
    lower_bound = q1 - margin if rule.two_sided else F.lit(0.0)
    return F.struct(lower_bound.alias("least"), (q3 + margin).alias("most")).alias(name)


def _fails_base_filter() -> Column:
    word_count = F.col("signals.n_words")
    repeat_count = F.col("signals.n_repeat_words")
    return (word_count < MIN_WORDS) | (
        100 * repeat_count > MAX_REPEAT_PERCENT * word_count
    )


def _apply_quality_rules(
    documents: DataFrame, thresholds: DataFrame | None, rules: Mapping[str, QualityRule]
) -> DataFrame:
    if thresholds is None:
        thresholds = fit_thresholds(build_quality_sketches(documents, rules), rules)
    join_key = F.struct("lang", "source").alias("group")
    with_signals = documents.select(
        pack_row(), join_key, text_signals(text_or_empty()).alias("signals")
    )
    rows = lookup_join(
        with_signals,
        thresholds.select(join_key, "limits"),
        thresholds.select(join_key, "documents"),
    )
    failures = [
        F.when(
            ~rule.ratio().between(
                F.col("limits")[name]["least"], F.col("limits")[name]["most"]
            ),
            name,
        )
        for name, rule in rules.items()
    ]
    rows = rows.withColumns(
        {
            "base_failed": _fails_base_filter(),
            "failed_rules": F.array_compact(F.array(*failures)),
        }
    )
    return rows.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )
