import base64
import random
import unicodedata

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hashmark.llm.bpe import (
    SPLIT_PATTERN,
    ByteBpeTokenizer,
    RankQueue,
    with_decoded,
    with_token_ids,
)
from hashmark.llm.memo import BoundedCache
from hashmark.llm.queries import BYTE_RANKS
from hashmark.runtime import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TOKENIZERS,
    to_arrow_array,
    create_documents_df,
    collect_sorted,
    prose,
)

BYTES = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected():
    entries = map(bytes.split, (TOKENIZERS / BYTE_RANKS).read_bytes().splitlines())
    return build_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in entries}
    )


def test_queue_orders_by_rank_then_position_and_allows_push_during_iteration():
    queue, popped = RankQueue(70_000), []
    for entry in [(69_999, 1), (300, 9), (300, 2), (255, 5)]:
        queue.push(*entry)
    for entry in queue:
        popped.append(entry)
        if entry == (300, 2):
            queue.push(0, 7)
            queue.push(300, 11)
    assert popped == [(255, 5), (300, 2), (0, 7), (300, 9), (300, 11), (69_999, 1)]


@settings(deadline=None)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x7FF) | st.sampled_from(" \n'stl1🙂")),
        min_size=1,
    )
)
def test_token_ids_match_tiktoken_and_round_trip(codec, expected, texts):
    ids = codec.encode(to_arrow_array(texts))
    assert ids.to_pylist() == [expected(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pre_tokenization_matches_tiktoken_for_all_assigned_code_points(
    codec, expected
):
    characters = [
        chr(code)
        for code in range(0x110000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs")
    ]
    texts = [
        "'s".join(characters[start : start + 256]) + "'s"
        for start in range(0, len(characters), 256)
    ]
    encoded = zip(texts, codec.encode(to_arrow_array(texts)).to_pylist(), strict=True)
    assert [hex(ord(text[0])) for text, ids in encoded if ids != expected(text)] == []


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", max_size=30), min_size=1),
)
def test_merge_can_enable_lower_rank_merge(tokens, texts):
    ranks = BYTES | {
        token.encode(): rank for rank, token in enumerate(tokens, start=256)
    }
    assert ByteBpeTokenizer(ranks).encode(to_arrow_array(texts)).to_pylist() == list(
        map(build_tiktoken_encoder(ranks), texts)
    )


def test_very_long_pre_tokens(codec, expected):
    texts = ["a" * 50_001, "".join(random.Random(0).choices("etaoin", k=50_000))]
    assert codec.encode(to_arrow_array(texts)).to_pylist() == [
        expected(text) for text in texts
    ]


def test_dataframe_encode_decode_round_trip(spark, codec, expected):
    texts = [*EDGE_CASE_TEXTS, prose(1)]
    rows = collect_sorted(
        with_decoded(with_token_ids(create_documents_df(spark, texts), codec), codec)
    )
    assert [(row.ids, row.decoded) for row in rows] == [
        (expected(text or ""), (text or "").encode()) for text in texts
    ]


def test_decode_handles_null_and_unknown_ids(spark, codec):
    df = literal_table(
        spark,
        [(0, None), (1, []), (2, [64, None, -5, 999_999])],
        "doc_id int, ids array<int>",
    )
    assert [
        row.decoded.decode() for row in collect_sorted(with_decoded(df, codec))
    ] == ["", "", "a" + "�" * 3]


def test_vocabulary_must_contain_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpeTokenizer({b"a": 0})


def test_cache_is_cleared_when_full():
    cache, misses = BoundedCache(budget=400), []

    def encode(words):
        misses.extend(words)
        return [word.encode() for word in words]

    for words in ("aba", "bc", "a"):
        assert b"".join(cache.look_up(words, encode).to_pylist()) == words.encode()
    assert misses == ["a", "b", "c", "a"]
