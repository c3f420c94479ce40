"""Information-theoretic sanitisation (based on Sánchez and Batet, 2016), using only DataFrame functions.

Masking an address helps little if the name next to it remains. Every detected identifier is therefore a protected
entity, and corpus statistics measure how strongly each term reveals it. A term's disclosure is its pointwise mutual
information with the entity, normalised by the entity's information content: 0 if they are independent, 1 if the term
implies the entity. A high-disclosure term is generalised if its generalisation is safe, and redacted otherwise.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.documents import (
    unpack_row,
    rewritten,
    text_digest,
    pack_row,
    text_or_empty,
)
from closebell.llm.expressions import (
    cut,
    encode_utf32,
    let,
    matches,
    exclusive_scan,
    span,
)
from closebell.llm.identifiers import (
    IDENTIFIERS,
    TERM_CHAR_PATTERN,
    IdentifierRecognizer,
    mentions,
)
from closebell.llm.joins import lookup_join
from closebell.llm.storage import stored, workspace
from closebell.operators.skew import salted_join

TERM_KIND = "term"
REDACTION_MARKER = "[REMOVED]"

_TERM_PATTERN = f"{TERM_CHAR_PATTERN}+"
# Sentinel term added to every context, so its counts are the entity's totals.
_ANY_TERM = ""


@dataclass(frozen=True)
class PrivacyPolicy:
    """Identifiers to protect and disclosure thresholds for related terms.

    Terms are lower-cased alphanumeric runs. ``threshold`` applies to documents that mention any protected entity, and
    ``threshold_elsewhere`` to all others. A term co-occurs with an entity if it is within ``window`` code points of a
    mention. At least ``least_contexts`` distinct contexts are required, so that neither chance nor duplicates cause a
    term to be flagged. ``taxonomy`` maps terms to broader ones; any other word generalises to its initial, and a
    number to the first half of its digits.
    """

    identifiers: Mapping[str, IdentifierRecognizer] = field(
        default_factory=IDENTIFIERS.copy
    )
    taxonomy: Mapping[str, str] = field(default_factory=dict)
    threshold: float = 0.8
    threshold_elsewhere: float = 0.97
    window: int = 80
    least_contexts: int = 3


def find_pii_spans(
    documents: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Annotate documents with the ``spans`` of their identifiers and revealing terms, and the ``sanitised`` text.

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind`` and a ``replacement``. Spans are sorted
    by kind (policy order, terms last), then by start; different kinds may overlap. Each input row yields one output
    row regardless of its id, and duplicate rows count like any other duplicate text. A null or empty text has no spans
    and is sanitised to an empty string. Long texts are not truncated. Thresholds are inclusive. Other columns pass
    through unless their names collide with an output column.
    """
    return unpack_row(
        _with_spans(documents, policy), spans=F.col("spans"), sanitised=_sanitise_text()
    )


def sanitise(
    documents: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Replace each text with its sanitised form from ``find_pii_spans``, preserving the columns and null texts."""
    return rewritten(_with_spans(documents, policy), _sanitise_text())


def find_revealing_terms(
    documents: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Return each ``term`` that meets a threshold, with its maximum ``disclosure`` and its ``replacement``."""
    return _find_revealing_terms(
        documents, stored(_count_document_frequencies(documents)), policy
    )


def _extract_mentions(policy: PrivacyPolicy) -> Column:
    return F.concat(
        *(
            mentions(F.col("text"), *identifier)
            for identifier in policy.identifiers.items()
        )
    )


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)
    )


def _generalise_term(term: Column, policy: PrivacyPolicy) -> Column:
    broader_term = F.try_element_at(
        F.from_json(F.lit(json.dumps(dict(policy.taxonomy))), "map<string, string>"),
        term,
    )
    masked_number = F.rpad(
        F.left(term, (F.length(term) / 2).cast("int")), F.length(term), "x"
    )
    initial = F.concat(F.upper(F.left(term, F.lit(1))), F.lit("."))
    return F.concat(
        F.lit("["),
        F.coalesce(
            broader_term, F.when(term.rlike("^[0-9]+$"), masked_number), initial
        ),
        F.lit("]"),
    )


def _count_document_frequencies(documents: DataFrame) -> DataFrame:
    terms = documents.select(F.explode(_extract_terms(text_or_empty())).alias("term"))
    return terms.groupBy("term").agg(F.count("*").alias("documents"))


def _count_co_occurrences(documents: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Count documents (``together``) and distinct ``contexts`` (at most one per text) by ``entity`` and ``term``."""

    def extract_context(utf32_text: Column, mention: Column) -> Column:
        start = mention["start"] - policy.window
        end = mention["end"] + policy.window
        text = cut(utf32_text, F.greatest(start, F.lit(0)), end)
        # Drop words that the window may have truncated. Padding preserves those at the text boundaries.
        text = F.concat_ws(
            "",
            F.when(start <= 0, " "),
            text,
            F.when(4 * end >= F.length(utf32_text), " "),
        )
        whole_words = F.regexp_replace(
            text, rf"\A{_TERM_PATTERN}+|(?<!{TERM_CHAR_PATTERN}){_TERM_PATTERN}+\z", ""
        )
        return F.struct(mention["entity"].alias("entity"), whole_words.alias("context"))

    def extract_distinct_contexts(entity_mentions: Column) -> Column:
        all_contexts = let(
            encode_utf32(F.col("text")),
            lambda utf32_text: F.transform(
                entity_mentions, lambda m: extract_context(utf32_text, m)
            ),
        )
        return F.when(F.size(entity_mentions) > 0, F.array_distinct(all_contexts))

    contexts = documents.select(text_digest(), text_or_empty()).select(
        "digest", F.inline(let(_extract_mentions(policy), extract_distinct_contexts))
    )
    contexts = contexts.groupBy("digest", "entity", "context").agg(
        F.count("*").alias("copies")
    )
    terms = F.array_append(_extract_terms(F.col("context")), _ANY_TERM)
    pairs = contexts.withColumn("hash", F.xxhash64("context")).withColumn(
        "term", F.explode(terms)
    )
    pairs = pairs.groupBy("digest", "entity", "term").agg(
        F.max("copies").alias("copies"), F.min("hash").alias("hash")
    )
    counts = F.sum("copies").alias("together"), F.count_distinct("hash").alias(
        "contexts"
    )
    return pairs.groupBy("entity", "term").agg(*counts)


def _find_revealing_terms(
    documents: DataFrame, doc_frequencies: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    def with_generalisations(counts: DataFrame, *keys: str) -> DataFrame:
        """Append rows for each generalisation, summing the counts of the terms it covers."""
        sums = [
            F.sum(name).alias(name)
            for name in counts.columns
            if name not in ("term", *keys)
        ]
        return counts.unionByName(
            counts.groupBy(*keys, generalised_term.alias("term")).agg(*sums)
        )

    generalised_term = _generalise_term(F.col("term"), policy)
    is_entity = F.col("term") == _ANY_TERM
    has_min_support = F.col("contexts") >= policy.least_contexts
    with workspace(documents.sparkSession) as store:
        co_occurrences = store(_count_co_occurrences(documents, policy))
        entities = co_occurrences.filter(is_entity & has_min_support).select(
            "entity", F.col("contexts").alias("mentions")
        )
        pairs = store(
            with_generalisations(co_occurrences.filter(~is_entity), "entity").filter(
                has_min_support
            )
        )
        joined = salted_join(pairs, entities, pairs.groupBy("entity").count())
        joined = salted_join(
            joined, with_generalisations(doc_frequencies), pairs.groupBy("term").count()
        )

        prior = F.col("mentions") / max(documents.count(), 1)
        term_only_count = F.greatest(F.col("documents") - F.col("together"), F.lit(0))
        posterior = F.col("contexts") / (F.col("contexts") + term_only_count)
        disclosure = F.max(1 - F.try_divide(F.log(posterior), F.log(prior))).alias(
            "disclosure"
        )
        min_threshold = min(policy.threshold, policy.threshold_elsewhere)
        risky_terms = store(
            joined.groupBy("term")
            .agg(disclosure)
            .filter(F.col("disclosure") >= min_threshold)
        )

        redactions = risky_terms.select(
            F.col("term").alias("general"), F.lit(REDACTION_MARKER).alias("removal")
        )
        revealing_terms = risky_terms.filter(~F.col("term").startswith("[")).withColumn(
            "general", generalised_term
        )
        revealing_terms = salted_join(
            revealing_terms, redactions, revealing_terms.groupBy("general").count()
        )
        return stored(
            revealing_terms.select(
                "term",
                "disclosure",
                F.coalesce("removal", "general").alias("replacement"),
            )
        )


def _with_spans(documents: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    doc_frequencies = stored(_count_document_frequencies(documents))
    rows = documents.select(pack_row(), text_or_empty(), text_digest())
    doc_terms = rows.select(
        "digest", F.explode(_extract_terms(F.col("text"))).alias("term")
    )
    doc_terms = lookup_join(
        doc_terms,
        _find_revealing_terms(documents, doc_frequencies, policy),
        doc_frequencies,
    ).filter(F.col("disclosure").isNotNull())
    doc_terms = doc_terms.groupBy(
        "digest", "term", F.struct("disclosure", "replacement").alias("verdict")
    ).count()
    term_entries = F.collect_list(F.struct("term", "verdict")).alias("verdicts")
    doc_terms = stored(
        doc_terms.groupBy("digest").agg(F.max("count").alias("copies"), term_entries)
    )

    rows = lookup_join(rows, doc_terms, doc_terms.select("digest", "copies"))
    return rows.withColumn(
        "spans",
        let(
            _extract_mentions(policy),
            lambda entity_mentions: _build_spans(entity_mentions, policy),
        ),
    )


def _build_spans(entity_mentions: Column, policy: PrivacyPolicy) -> Column:
    def to_identifier_span(mention: Column) -> Column:
        label = F.concat(F.lit("["), F.upper(mention["kind"]), F.lit("]"))
        return span(
            mention["start"], mention["end"], kind=mention["kind"], replacement=label
        )

    def find_term_spans(term_lookup: Column) -> Column:
        def to_term_span(word: Column) -> Column:
            entry = F.try_element_at(term_lookup, F.lower(word["value"]))
            term_span = span(
                word["start"],
                word["end"],
                kind=F.lit(TERM_KIND),
                replacement=entry["replacement"],
            )
            return F.when(entry["disclosure"] >= threshold, term_span)

        term_spans = F.array_compact(
            F.transform(matches(F.col("text"), _TERM_PATTERN), to_term_span)
        )
        return F.filter(
            _drop_nested_spans(F.concat(identifier_spans, term_spans)),
            lambda s: s["kind"] == TERM_KIND,
        )

    identifier_spans = F.transform(entity_mentions, to_identifier_span)
    threshold = F.when(F.size(entity_mentions) > 0, policy.threshold).otherwise(
        policy.threshold_elsewhere
    )
    all_spans = F.concat(
        identifier_spans, let(F.map_from_entries("verdicts"), find_term_spans)
    )
    return F.when(F.isnull("verdicts"), identifier_spans).otherwise(all_spans)


def _drop_nested_spans(spans: Column) -> Column:
    """Sort spans by position and drop those contained in another span."""

    def drop_contained(sorted_spans: Column) -> Column:
        prev_max_ends = exclusive_scan(
            sorted_spans["end"], lambda a, b: F.greatest(a, b)
        )
        return F.array_compact(
            F.zip_with(
                sorted_spans,
                prev_max_ends,
                lambda s, max_end: F.when(s["end"] > max_end, s),
            )
        )

    keyed_spans = F.transform(
        spans, lambda s, index: F.struct(s["start"], -s["end"], index, s.alias("span"))
    )
    return let(F.sort_array(keyed_spans)["span"], drop_contained)


def _sanitise_text() -> Column:
    def replace_spans(spans: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length("text"))
        gaps = let(
            encode_utf32(F.col("text")),
            lambda utf32_text: F.zip_with(
                starts, ends, lambda a, b: cut(utf32_text, a, b)
            ),
        )
        return F.array_join(
            F.zip_with(
                gaps,
                spans["replacement"],
                lambda gap, label: F.concat_ws("", gap, label),
            ),
            "",
        )

    return F.when(
        F.size("spans") > 0, let(_drop_nested_spans(F.col("spans")), replace_spans)
    ).otherwise(F.col("text"))
