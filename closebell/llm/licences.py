"""Licence notice detection using a positional inverted index of each template's rarest words."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from closebell.llm.batches import (
    Batches,
    Ragged,
    lower_ascii,
    slice_batches,
    split_words,
)
from closebell.llm.documents import document_id, text_or_empty
from closebell.llm.licence_templates import (
    BASE_PHRASES,
    LicenceTemplate,
    build_standard_templates,
)

MIN_SCORE = 0.7

_SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
_SLICE_BYTES = 4 * 2**20
_PHRASE_FIELDS = {"start": pa.int64(), "label": pa.string()}
_MATCH_FIELDS = {
    "start": pa.int64(),
    "end": pa.int64(),
    "label": pa.string(),
    "score": pa.float64(),
}
_SCAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "phrases": pa.list_(pa.struct(_PHRASE_FIELDS)),
        "matches": pa.list_(pa.struct(_MATCH_FIELDS)),
    }
)


def scan_licences(
    documents: DataFrame,
    templates: Sequence[LicenceTemplate] | None = None,
    phrases: Mapping[str, str] = BASE_PHRASES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each document's ``n_words``, exact occurrences of ``phrases`` and licence template ``matches``.

    Text is split on ASCII punctuation, whitespace and control characters, with A-Z lowercased. Positions are
    zero-based word offsets. The first pass over the corpus computes each licence word's inverse document frequency
    (IDF). The second looks up a document's rare licence words in the index, where each posting gives a candidate
    start for a template. A candidate matches if words worth at least ``min_score`` of the template's weight occur near
    their expected positions and every key phrase matches exactly. Enough rare words are indexed that no match is missed.

    Phrases have a ``start`` and ``label``; matches also have an ``end`` and ``score``. Both are sorted by start. Among
    overlapping matches with the same label, the highest score is kept, with ties going to the earliest. Each input
    row produces one output row, regardless of its id. Null or empty texts have no words, texts are never truncated,
    and other columns are ignored.
    """
    templates = build_standard_templates() if templates is None else templates
    patterns = [
        *phrases,
        *(
            text
            for template in templates
            for text in (template.text, *template.key_phrases)
        ),
    ]
    vocabulary = _tokenize(pa.array(patterns, pa.string()))[1]
    partial_counts = documents.select(text_or_empty()).mapInArrow(
        partial(_count_document_frequencies, vocabulary), "word long, documents long"
    )
    doc_frequencies = np.zeros(len(vocabulary))
    for word, count in partial_counts.groupBy("word").sum("documents").collect():
        doc_frequencies[word] = count
    idf = np.log1p((documents.count() + 1) / (doc_frequencies + 1))
    index = _TemplateIndex(vocabulary, idf, templates, phrases, min_score)
    return documents.select(document_id(), text_or_empty()).mapInArrow(
        index.scan, from_arrow_schema(_SCAN_SCHEMA)
    )


def _tokenize(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    return split_words(lower_ascii(Ragged.of_bytes(texts)), _SEPARATORS)


def _encode_words(texts: pa.Array, vocabulary: pa.Array) -> Ragged:
    """Encode each text's words as vocabulary indices, using -1 for out-of-vocabulary words."""
    words, batch_vocabulary = _tokenize(texts)
    return Ragged(
        pc.index_in(batch_vocabulary, vocabulary)
        .fill_null(-1)
        .to_numpy()[words.values],
        words.offsets,
    )


def _count_document_frequencies(vocabulary: pa.Array, batches: Batches) -> Batches:
    doc_frequencies = np.zeros(len(vocabulary), np.int64)
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        words = _encode_words(batch["text"], vocabulary)
        doc_word_keys = np.unique(
            (words.owners() * len(vocabulary) + words.values)[words.values >= 0]
        )
        doc_frequencies += np.bincount(
            doc_word_keys % len(vocabulary), minlength=len(vocabulary)
        )
    yield pa.record_batch(
        {
            "word": np.flatnonzero(doc_frequencies),
            "documents": doc_frequencies[doc_frequencies > 0],
        }
    )


class _PositionalIndex:
    """Index from each vocabulary word to its sorted positions in a batch of concatenated texts."""

    def __init__(self, words: Ragged, vocabulary_size: int) -> None:
        self.words, self.owners = words, words.owners()
        known_positions = np.flatnonzero(words.values >= 0)
        positions_by_word = known_positions[
            np.argsort(words.values[known_positions], kind="stable")
        ]
        counts = np.bincount(words.values[known_positions], minlength=vocabulary_size)
        self.places = list(Ragged.of_lengths(positions_by_word, counts).rows())

    def phrase_places(self, phrase: np.ndarray) -> np.ndarray:
        starts = self.places[phrase[0]]
        starts = starts[
            starts + len(phrase) <= self.words.offsets[self.owners[starts] + 1]
        ]
        for offset, word in enumerate(phrase[1:], 1):
            starts = starts[self.words.values[starts + offset] == word]
        return starts

    def any_between(
        self,
        positions: np.ndarray,
        rows: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
    ) -> np.ndarray:
        """Return whether each range ``[first, last]``, clipped to its row's text, contains any of ``positions``."""
        first = np.maximum(first, self.words.offsets[rows])
        end = np.minimum(last + 1, self.words.offsets[rows + 1])
        return positions.searchsorted(first) < positions.searchsorted(end)


class _TemplateScorer(NamedTuple):
    label: str
    words: np.ndarray
    weights: np.ndarray
    key_phrases: list[np.ndarray]

    def scores(
        self, index: _PositionalIndex, rows: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Score each start by the weighted fraction of template words found near their expected positions.

        The score is 0 if any key phrase is missing.
        """
        slop = len(self.words) // 8
        matched_weight = sum(
            weight
            * index.any_between(
                index.places[word], rows, starts + offset - slop, starts + offset + slop
            )
            for offset, (word, weight) in enumerate(
                zip(self.words, self.weights, strict=True)
            )
        )
        for phrase in self.key_phrases:
            last = starts + len(self.words) - len(phrase) + slop
            matched_weight *= index.any_between(
                index.phrase_places(phrase), rows, starts - slop, last
            )
        return matched_weight / sum(self.weights)


class _TemplateIndex:
    """Inverted index from each template's rarest words to ``(template_id, offset)`` postings."""

    def __init__(
        self,
        vocabulary: pa.Array,
        idf: np.ndarray,
        templates: Sequence[LicenceTemplate],
        phrases: Mapping[str, str],
        min_score: float,
    ) -> None:
        def encode(*texts: str) -> list[np.ndarray]:
            return list(_encode_words(pa.array(texts, pa.string()), vocabulary).rows())

        self.vocabulary = vocabulary
        self.least_score = min_score
        self.phrases = list(zip(encode(*phrases), phrases.values(), strict=True))
        self.wordings = []
        self.postings = defaultdict(list)
        for template_id, template in enumerate(templates):
            words, *key_phrases = encode(template.text, *template.key_phrases)
            self.wordings.append(
                _TemplateScorer(template.label, words, idf[words], key_phrases)
            )
            rarest_first = np.argsort(-idf[words], kind="stable")
            cumulative_weights = np.cumsum(idf[words][rarest_first]) / idf[words].sum()
            for offset in rarest_first[
                : cumulative_weights.searchsorted(1 - min_score, side="right") + 1
            ]:
                self.postings[words[offset]].append((template_id, offset))

    def scan(self, batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            index = _PositionalIndex(
                _encode_words(batch["text"], self.vocabulary), len(self.vocabulary)
            )
            phrases = [[] for _ in range(len(batch))]
            matches = [[] for _ in range(len(batch))]
            for phrase, label in self.phrases:
                for pos in index.phrase_places(phrase):
                    phrases[index.owners[pos]].append(
                        (pos - index.words.offsets[index.owners[pos]], label)
                    )
            for template_id, (rows, starts) in self._alignments(index).items():
                scorer = self.wordings[template_id]
                for row, start, score in zip(
                    rows, starts, scorer.scores(index, rows, starts), strict=True
                ):
                    if score >= self.least_score:
                        doc_start, doc_end = index.words.offsets[row : row + 2]
                        span = (
                            max(start, doc_start) - doc_start,
                            min(start + len(scorer.words), doc_end) - doc_start,
                        )
                        matches[row].append((*span, scorer.label, score))
            columns = [
                batch["doc_id"],
                index.words.lengths(),
                list(map(sorted, phrases)),
                list(map(_select_best_matches, matches)),
            ]
            yield pa.record_batch(columns, schema=_SCAN_SCHEMA)

    def _alignments(self, index: _PositionalIndex) -> dict[int, np.ndarray]:
        """Return each template's candidate row indices and start positions, derived from its rare-word postings."""
        candidates = defaultdict(list)
        for word, postings in self.postings.items():
            if len(positions := index.places[word]):
                for template_id, offset in postings:
                    candidates[template_id].append(
                        [index.owners[positions], positions - offset]
                    )
        return {
            template_id: np.unique(np.hstack(starts), axis=1)
            for template_id, starts in candidates.items()
        }


def _select_best_matches(
    matches: list[tuple[int, int, str, float]],
) -> list[tuple[int, int, str, float]]:
    best_matches = []
    for start, end, label, score in sorted(
        matches, key=lambda match: (match[2], match)
    ):
        if (
            not best_matches
            or best_matches[-1][2] != label
            or best_matches[-1][1] <= start
        ):
            best_matches.append((start, end, label, score))
        elif score > best_matches[-1][3]:
            best_matches[-1] = start, end, label, score
    return sorted(best_matches)
