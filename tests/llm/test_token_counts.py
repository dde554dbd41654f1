"""Token counts match the reference tokenizer library for each vocabulary format."""

import json
import os
import random
from base64 import b64decode
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, junk, prose
from varve.llm.token_counts import (
    SPLIT_PATTERN,
    count_merges,
    count_tokens,
    load_token_counter,
)

SNIPPETS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "it's",
    "'LL",
    "  ",
    "\n",
    "\x1c",
]
TEXTS = st.lists(st.sampled_from(SNIPPETS) | st.text(max_size=12), max_size=8).map(
    "".join
)
# Libraries follow different versions of Unicode, so they may disagree on unassigned code points.
ASSIGNED = st.text(st.characters(exclude_categories=["Cn", "Cs"]), max_size=12)
SPECIAL_SNIPPETS = st.sampled_from(
    [*SNIPPETS, "<s>", "</s>", "<unk>", "<0x41>", "▁", " " * 37]
)
ASSIGNED_TEXTS = st.lists(SPECIAL_SNIPPETS | ASSIGNED, max_size=8).map("".join)
OTHER_FORMATS = [
    "byte_bpe_50k.tiktoken",
    "byte_bpe_multi_50k.tiktoken",
    "piece_bpe_32k.model",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def encoded_length(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


def test_counter_matches_huggingface_tokenizers(tokenizer_file):
    counter = load_token_counter(tokenizer_file)
    tokenizer = Tokenizer.from_file(tokenizer_file)

    @settings(database=None, deadline=None, max_examples=300)
    @given(st.lists(TEXTS, min_size=1, max_size=4))
    def assert_counts_match(texts):
        counts = counter.count_all(pa.array(texts))
        assert counts.tolist() == [encoded_length(tokenizer, text) for text in texts]

    assert_counts_match()


def test_counts_every_row_without_truncation(spark, tokenizer_file):
    rng = random.Random(6)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = [*EDGE_CASE_ROWS, (1, prose(rng, 500)), (2, junk(rng, 500))]
    counts_df = count_tokens(documents(spark, rows), tokenizer_file).drop("text_hash")
    assert Counter(map(tuple, counts_df.collect())) == Counter(
        (n, len((text or "").encode()), encoded_length(tokenizer, text))
        for n, text in rows
    )
    assert count_tokens(documents(spark, []), tokenizer_file).count() == 0


def load_reference_encoder(path, pattern=SPLIT_PATTERN):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode


@pytest.mark.parametrize("name", OTHER_FORMATS)
def test_counter_matches_tiktoken_and_sentencepiece(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    counter = load_token_counter(path)
    encode = load_reference_encoder(path)

    @settings(database=None, deadline=None, max_examples=1000)
    @given(ASSIGNED_TEXTS)
    def assert_count_matches(text):
        assert counter.count(text) == len(encode(text))

    assert_count_matches()


@pytest.mark.parametrize("name", OTHER_FORMATS)
def test_tiktoken_and_sentencepiece_formats_count_every_row_without_truncation(
    spark, name
):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(6)
    rows = [*EDGE_CASE_ROWS, (1, prose(rng, 500)), (2, junk(rng, 500))]
    counts_df = count_tokens(documents(spark, rows), path)
    encode = load_reference_encoder(path)
    assert Counter(
        map(tuple, counts_df.select("doc_id", "n_tokens").collect())
    ) == Counter((n, len(encode(text or ""))) for n, text in rows)


def test_tiktoken_counter_uses_custom_split_pattern():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    text = "from 2000 to 2010"
    single_digit_pattern = r"(\p{N})|(\P{N}+)"
    n_tokens = load_token_counter(path, single_digit_pattern).count(text)
    assert (
        n_tokens
        == len(load_reference_encoder(path, single_digit_pattern)(text))
        > load_token_counter(path).count(text)
    )


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("abc", {("a", "b"): 0, ("b", "c"): 1, ("ab", "c"): 2}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges("", {}) == 0


def test_rejects_unsupported_options_that_affect_counts(tokenizer_file, tmp_path):
    tokenizer_config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    tokenizer_config["model"]["dropout"] = 0.5
    (tmp_path / "changed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="dropout"):
        load_token_counter(str(tmp_path / "changed.json"))
