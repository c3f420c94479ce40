import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebell.llm.batches import Ragged, split_words
from closebell.llm.bpe import PLAIN_LETTERS, TOKEN_ID, WordBpeTokenizer
from closebell.llm.packing import EOS_TOKEN_ID, pack_documents
from closebell.llm.tokens import (
    compile_lexicon,
    decode,
    encode,
    round_trip,
    count_words,
)
from closebell.llm.transducer import Transducer
from tests.llm.rows import (
    sort_rows_null_safe,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

EDGE_CASE_TEXTS = [
    "It's THEY'RE we'll 'd ''s x' rock'n'roll 3.14159 ½ ٣",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext| <<|endoftext|>>",
    "e\u0301 \u0301 İstanbul ΟΔΟΣ ǅ ẞ \u212a \u1100\u1161 <\u0338 日本語 🙂👍🏽",
    "a\u00a0b\u2003c\u0085d\x1ce\x00f\u200bg\ufeffh\u2028i\r\nj",
    "a" * 5_000 + " " + "!?" * 700 + " " + generate_text(1, 300).replace(" ", ""),
]


def encode_locally(tokenizer: WordBpeTokenizer, texts: list[str]) -> list[list[int]]:
    chunks, distinct_chunks = split_words(Ragged.of_bytes(pa.array(texts, pa.string())))
    words, distinct_words = tokenizer.words(distinct_chunks)
    chunk_token_ids = (
        tokenizer.merge(distinct_words).take(words.values).joined(words.offsets)
    )
    return [
        row.tolist()
        for row in chunk_token_ids.take(chunks.values).joined(chunks.offsets).rows()
    ]


@pytest.mark.parametrize("lexicon_words", [None, 300])
def test_encode_and_decode_match_library_tokenizer(
    spark, tokenizer, library_tokenizer, lexicon_words
):
    rows = [*enumerate(EDGE_CASE_TEXTS * 2), *edge_case_rows()]
    docs_df = with_clashing_columns(documents(spark, rows))
    lexicon = lexicon_words and compile_lexicon(docs_df, tokenizer, lexicon_words)
    actual = decode(
        encode(docs_df, tokenizer, lexicon), tokenizer, keep=("doc_id", "ids")
    ).collect()
    expected_ids = [
        (doc_id, library_tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert sort_rows_null_safe(
        (row.doc_id, np.frombuffer(row.ids, TOKEN_ID).tolist(), row.text)
        for row in actual
    ) == sort_rows_null_safe(
        (doc_id, ids, library_tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected_ids
    )
    assert sort_rows_null_safe(
        round_trip(docs_df, tokenizer, lexicon).collect()
    ) == sort_rows_null_safe(actual)


def test_invalid_utf8_is_encoded_as_replacement_characters(
    spark, tokenizer, library_tokenizer
):
    # Deliberately corrupted text for this test.
    data = b"good \xff\xfe caf\xc3 \xed\xa0\x80 na\xc3\xafve"
    docs_df = spark.createDataFrame([(1, data)], "doc_id long, data binary").selectExpr(
        "doc_id", "string(data) as text"
    )
    expected_ids = library_tokenizer.encode(
        data.decode(errors="replace"), add_special_tokens=False
    ).ids
    encoded_df = encode(docs_df, tokenizer, compile_lexicon(docs_df, tokenizer))
    packed_df = pack_documents(docs_df, tokenizer)
    assert np.frombuffer(encoded_df.first().ids, TOKEN_ID).tolist() == expected_ids
    assert np.frombuffer(packed_df.first().ids, TOKEN_ID).tolist() == [
        *expected_ids,
        EOS_TOKEN_ID,
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.one_of(st.text(), st.text("aeinrst'!. É1", max_size=150))))
def test_encoding_arbitrary_text_matches_library_tokenizer(
    tokenizer, library_tokenizer, texts
):
    expected = library_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encode_locally(tokenizer, texts) == [encoding.ids for encoding in expected]


def test_all_fast_path_letters_match_library_tokenizer(tokenizer, library_tokenizer):
    letters = re.findall(f"[{PLAIN_LETTERS}]", "".join(map(chr, range(0x500))))
    texts = [f"{letter} a{letter}{letter}, {letter}z'" for letter in letters]
    expected = library_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encode_locally(tokenizer, texts) == [encoding.ids for encoding in expected]


def test_transducer_shares_suffixes_and_is_memory_mapped(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"stalk": 3}
    suffixes = {b"": (), b"ed": (8,), b"ing": (9, 7)}
    entries = {
        stem + suffix: (stem_id, *suffix_ids)
        for stem, stem_id in stems.items()
        for suffix, suffix_ids in suffixes.items()
    }
    (tmp_path / "lexicon").write_bytes(Transducer.compile(entries.items()).to_bytes())
    lexicon = Transducer.mapped(tmp_path / "lexicon")
    words = [b"wal", *entries, b"walks", b"alk", b"walkinged"]
    in_lexicon, ids = lexicon.look_up(Ragged.of_bytes(pa.array(words)))
    assert in_lexicon.tolist() == [word in entries for word in words]
    assert [tuple(row) for row in ids.rows()] == list(entries.values())
    # States: initial; after "s"; before "a", "l" and "k"; after a stem; before "d", "n" and "g"; pre-final; final.
    assert lexicon.state_count() == 11
    assert not lexicon.targets.flags.owndata and not lexicon.targets.flags.writeable


def test_same_lexicon_can_be_compiled_and_used_twice_in_one_session(spark, tokenizer):
    docs_df = documents(spark, [(1, "once more")])
    first, second = (
        encode(docs_df, tokenizer, compile_lexicon(docs_df, tokenizer)).collect()
        for _ in range(2)
    )
    assert first == second


def test_lexicon_keeps_most_frequent_words_within_size_limit(
    spark, tokenizer, tmp_path
):
    path = compile_lexicon(
        documents(spark, [(1, "a a a b b c c d e")]),
        tokenizer,
        words=4,
        folder=str(tmp_path),
    )
    in_lexicon, _ = Transducer.mapped(path.removeprefix("file:")).look_up(
        Ragged.of_bytes(pa.array(list("abcde")))
    )
    assert in_lexicon.tolist() == [True, True, True, False, False]


def test_counts_words_across_all_documents(spark, tokenizer):
    counts_df = count_words(
        documents(spark, [(1, "The cat, the hat."), (2, "THE cat's"), (3, None)]),
        tokenizer,
    )
    assert dict(counts_df.collect()) == Counter(
        b"the cat , the hat . the cat 's".split()
    )


def test_null_and_unknown_ids_decode_to_empty_string(spark, tokenizer):
    ids = np.array([0, 10**6, 1], TOKEN_ID).tobytes()
    encoded_df = spark.createDataFrame([(1, None), (2, ids)], "doc_id long, ids binary")
    assert sort_rows_null_safe(decode(encoded_df, tokenizer).collect()) == [
        (1, ""),
        (2, '! "'),
    ]


def test_rejects_tokenizer_with_unsupported_normalizer(library_tokenizer, tmp_path):
    (tmp_path / "other.json").write_text(
        library_tokenizer.to_str().replace('"NFC"', '"NFKC"'), encoding="utf-8"
    )
    with pytest.raises(ValueError, match="word ends"):
        WordBpeTokenizer(tmp_path / "other.json")
