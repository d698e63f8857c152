"""Test the streaming BPE encoder and decoder against the `tokenizers` library."""

import json
import os
import random
from hashlib import sha256
from itertools import chain
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from splitbook.llm.bpe import Decoder, Encoder, decoded, encode_text, transduce
from splitbook.llm.queries import bpe_checksums, tokenize_documents
from splitbook.llm.texts import pieces
from splitbook.llm.vocabulary import (
    SAFE_SPLIT_PATTERN,
    Vocabulary,
    load_vocabulary,
    merge_ranks,
    compute_lookahead,
    token_lengths,
)
from splitbook.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, make_documents_df, generate_text
from tests.support import data_folder

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"
FRAGMENTS = [*"aAs't1.,!<| \n\t\xa0\x1céİΣ\u0301\u0958語、😀", "'re", "<|endoftext|>"]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


def load_reference_tokenizer(name):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def compute_checksums(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    payloads = np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, False).encode()
    return len(ids), *(sha256(payload).hexdigest() for payload in payloads)


def make_synthetic_vocabulary(merges):
    symbols = list(range(256))
    lengths = token_lengths(symbols, merges)
    ranks = merge_ranks(merges, len(lengths))
    merged_ids = [merge[2] for merge in merges]
    lookahead = compute_lookahead(merges, lengths)
    return Vocabulary(
        [], symbols, symbols, ranks, merged_ids, lengths, lookahead, {}, "", True
    )


@pytest.fixture(scope="module", params=[BY_WORD, BY_BYTE])
def codec(request):
    vocabulary = load_vocabulary(request.param)
    return (
        Encoder(vocabulary),
        Decoder(vocabulary),
        load_reference_tokenizer(request.param),
    )


def assert_matches_reference(codec, text):
    encoder, decoder, tokenizer = codec
    packed = encoder.encode(text)
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert unpack_token_ids(packed) == expected
    assert decoder.decode(packed) == tokenizer.decode(
        expected, skip_special_tokens=False
    )


@settings(deadline=None, max_examples=400)
@given(TEXTS)
def test_matches_reference_whole_or_split_at_safe_boundaries(codec, text):
    assert_matches_reference(codec, text)
    assert b"".join(map(codec[0].encode, pieces(text, 1, SAFE_SPLIT_PATTERN))) == codec[
        0
    ].encode(text)


def test_latin_characters_match_reference(codec):
    for code_point in chain(range(0x250), range(0x2010, 0x2028)):
        assert_matches_reference(
            codec, "a{0}A {0}{0}! 1{0} {0} ".format(chr(code_point))
        )


def test_long_texts_and_words_match_reference(codec):
    rng = random.Random(1)
    long_word = "".join(rng.choices("etaoinshré", k=30_000))
    for text in (
        generate_text(rng, 20_000),
        long_word,
        "a" * 10_001,
        "ha" * 4000,
        " " * 40_000 + "!",
    ):
        assert_matches_reference(codec, text)


@pytest.mark.parametrize("seed", range(40))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = random.Random(seed)
    tokens = [0, 1, 2]
    merges = {}
    for _ in range(rng.randint(0, 14)):
        if (pair := tuple(rng.choices(tokens + [0, 1, 2], k=2))) not in merges:
            merges[pair] = 256 + len(merges)
            tokens.append(merges[pair])
    vocabulary = make_synthetic_vocabulary(
        [(*pair, merged_id) for pair, merged_id in merges.items()]
    )
    for _ in range(20):
        word = bytes(rng.choices([0, 1, 2], k=80))
        (expected,) = transduce(word, vocabulary, stride=80)
        assert list(chain(*transduce(word, vocabulary, stride=1))) == expected


def test_last_byte_of_merge_chain_determines_first_token():
    chained_merges = [(left, left + 1, 256 + left) for left in reversed(range(9))]
    vocabulary = make_synthetic_vocabulary(chained_merges)
    assert vocabulary.lookahead == 9
    assert next(chain(*transduce(bytes(range(9)), vocabulary, stride=1))) == 0
    assert next(chain(*transduce(bytes(range(10)), vocabulary, stride=1))) == 256


def test_transducer_buffer_is_bounded():
    vocabulary = load_vocabulary(BY_WORD)
    emitted_bytes = 0
    word = bytes(random.Random(2).choices(b"etaoinshr", k=6400))
    max_buffered_bytes = vocabulary.lookahead + max(vocabulary.lengths.values())
    for step, tokens in enumerate(transduce(word, vocabulary, stride=64), start=1):
        emitted_bytes += sum(map(vocabulary.lengths.get, tokens))
        assert 0 <= 64 * step - emitted_bytes <= max_buffered_bytes < 200
    assert emitted_bytes == len(word)


def test_decoder_buffers_incomplete_characters():
    vocabulary = load_vocabulary(BY_BYTE)
    tokenizer = load_reference_tokenizer(BY_BYTE)
    decoder = Decoder(vocabulary)
    ids = np.array(tokenizer.encode("語😀").ids)
    chunks = [decoder.feed(ids[i : i + 1]) for i in range(len(ids))]
    assert [chunk for chunk in chunks if chunk] == ["語", "😀"] and "" in chunks
    # Many of these random IDs produce invalid UTF-8 or are out of vocabulary.
    random_ids = (
        np.random.default_rng(1).choice([*range(300), 10**6], 2000).astype("<u4")
    )
    assert decoder.decode(random_ids.tobytes()) == tokenizer.decode(
        random_ids.tolist(), False
    )


def test_rejects_unsupported_vocabularies(tmp_path):
    spec = json.loads(Path(os.environ["TOKENIZER_DIR"], BY_BYTE).read_bytes())
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="supported"):
        load_vocabulary("other.json", str(tmp_path))
    with pytest.raises(ValueError, match="out of order"):
        make_synthetic_vocabulary([(256, 0, 257), (0, 0, 256)])


def test_columns_round_trip_exactly(spark):
    vocabulary = load_vocabulary(BY_BYTE)
    docs = make_documents_df(spark, EDGE_CASE_TEXTS).withColumn(
        "ids", encode_text(spark, vocabulary, "text")
    )
    decoded_df = docs.orderBy("doc_id").select(decoded(spark, vocabulary, "ids"))
    assert [text for (text,) in decoded_df.collect()] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_readable_mode_decodes_end_of_word_markers_as_spaces(spark):
    vocabulary = load_vocabulary(BY_WORD)
    encoded_df = make_df(
        spark, [(Encoder(vocabulary).encode("Héllo,\nWORLD"),), (None,)], "ids binary"
    )
    decoded_df = encoded_df.select(decoded(spark, vocabulary, "ids", readable=True))
    assert decoded_df.collect() == [("héllo , world ",), ("",)]


def test_tokenize_handles_edge_cases_duplicates_and_empty_input(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "long " * 400_000)]
    docs = make_df(spark, rows, "doc_id long, text string").selectExpr(
        "*", "1 as coded"
    )
    actual = tokenize_documents(docs).drop("token_ids").collect()
    tokenizer = load_reference_tokenizer(BY_WORD)
    assert actual == [
        (doc_id, *compute_checksums(tokenizer, text)) for doc_id, text in rows
    ]
    assert tokenize_documents(docs.limit(0)).collect() == []


def test_checksums_match_reference_on_sample_dataset(spark):
    source = data_folder("sf0.01")
    tokenizer = load_reference_tokenizer(BY_WORD)
    docs = read_table(spark, source, "documents").collect()
    expected = sorted(
        (doc.doc_id, *compute_checksums(tokenizer, doc.text)) for doc in docs
    )
    assert sorted(bpe_checksums(spark, source).collect()) == expected
