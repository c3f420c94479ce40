import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from closebell.llm.bpe import TOKEN_ID
from closebell.llm.packing import (
    EOS_TOKEN_ID,
    SequenceLimits,
    build_instruction_examples,
    pack_examples,
    pack_documents,
    assemble_sequences,
)
from tests.llm.rows import (
    sort_rows_null_safe,
    documents,
    edge_case_rows,
    with_clashing_columns,
)

EXAMPLE_COLUMNS = "doc_id long, ids binary, loss_mask binary"


def example(doc_id: int, prompt_length: int, response_length: int) -> tuple:
    return (
        doc_id,
        (1000 * doc_id + np.arange(prompt_length + response_length))
        .astype(TOKEN_ID)
        .tobytes(),
        bytes(prompt_length),
    )


def group_pieces(pieces: list, key_col: str, offset_col: str) -> dict[int, list]:
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[piece[key_col]].append(piece)
    for group in groups.values():
        assert [piece[offset_col] for piece in group] == [
            0,
            *accumulate(piece.length for piece in group),
        ][:-1]
    return groups


@pytest.mark.parametrize("fill_gaps_from", [None, 4])
def test_packs_each_token_once_within_sequence_limits(spark, fill_gaps_from):
    rng = random.Random(1)
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=80)
    rows = [
        example(n, int(rng.expovariate(1 / 20)), 1 + int(rng.expovariate(1 / 25)))
        for n in range(1500)
    ]
    examples_df = spark.createDataFrame(
        [*rows, (-1, None, None), (-2, b"", b"")], EXAMPLE_COLUMNS
    ).coalesce(2)
    pieces = pack_examples(
        with_clashing_columns(examples_df), limits, fill_gaps_from, pool_pieces=64
    ).collect()

    for sequence in group_pieces(pieces, "sequence_id", "offset").values():
        assert sum(piece.length for piece in sequence) <= limits.tokens
        assert sum(piece.loss_tokens for piece in sequence) <= limits.loss_tokens
        assert len(sequence) <= limits.segments
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    assert len(pieces_by_doc) == len(rows)
    for doc_id, ids, mask in rows:
        doc_pieces, n_tokens = pieces_by_doc[doc_id], len(ids) // 4
        assert b"".join(piece.ids for piece in doc_pieces) == ids
        assert b"".join(piece.loss_mask for piece in doc_pieces) == mask.ljust(
            n_tokens, b"\1"
        )
        if (
            fill_gaps_from is None
            and n_tokens <= limits.tokens
            and n_tokens - len(mask) <= limits.loss_tokens
        ):
            assert len(doc_pieces) == 1


def test_dot_product_heuristic_prefers_best_fit_for_remaining_capacity(spark):
    # After example 1, 50 tokens and 50 loss tokens are left. Example 2 is longer, but 3 uses the loss budget too.
    rows = [example(1, 0, 50), example(2, 47, 1), example(3, 0, 40)]
    pieces = pack_examples(
        spark.createDataFrame(rows, EXAMPLE_COLUMNS).coalesce(1),
        SequenceLimits(100, 8, 100),
    ).collect()
    sequences = group_pieces(pieces, "sequence_id", "offset").values()
    assert [[piece.doc_id for piece in sequence] for sequence in sequences] == [
        [1, 3],
        [2],
    ]


def test_packing_fills_gaps_and_is_independent_of_row_order(spark):
    rows = [example(doc_id, 0, 70) for doc_id in range(128)]
    forward, backward = (
        pack_examples(
            spark.createDataFrame(input_rows, EXAMPLE_COLUMNS).coalesce(1),
            SequenceLimits(128, 8, 128),
            1,
        ).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert len({piece.sequence_id for piece in forward}) == 70
    assert forward == backward


def test_packs_all_tokens_of_edge_case_documents(spark, tokenizer, library_tokenizer):
    pieces = pack_documents(
        with_clashing_columns(documents(spark, edge_case_rows())), tokenizer
    ).collect()
    packed_tokens = [
        (piece.doc_id, piece.doc_tokens, piece.start + offset, token_id)
        for piece in pieces
        for offset, token_id in enumerate(np.frombuffer(piece.ids, TOKEN_ID).tolist())
    ]
    encoded = [
        (doc_id, [*library_tokenizer.encode(text or "").ids, EOS_TOKEN_ID])
        for doc_id, text in edge_case_rows()
    ]
    assert sort_rows_null_safe(packed_tokens) == sort_rows_null_safe(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )


def test_instruction_pairs_become_padded_sequences_with_loss_on_responses(
    spark, tokenizer, library_tokenizer
):
    # Synthetic instructions.
    rows = [(1, "say hello", "hello"), (2, None, None)]
    pairs_df = spark.createDataFrame(
        rows, "doc_id long, prompt string, response string"
    )
    [sequence] = assemble_sequences(
        pack_examples(
            build_instruction_examples(pairs_df.coalesce(1), tokenizer),
            SequenceLimits(8, 4, 8),
        ),
        8,
        9,
    ).collect()
    ids = library_tokenizer.encode("say hello hello").ids
    assert np.frombuffer(sequence.ids, TOKEN_ID).tolist() == [
        *ids,
        EOS_TOKEN_ID,
        EOS_TOKEN_ID,
        9,
        9,
        9,
    ]
    assert (list(sequence.loss_mask), sequence.lengths) == (
        [0, 0, 1, 1, 1, 0, 0, 0],
        [4, 1],
    )
