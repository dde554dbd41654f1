"""Count BPE tokens without materializing them, as the number of initial symbols minus merges."""

from __future__ import annotations

import json
import re
from base64 import b64decode
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from varve.llm.arrays import RaggedArray
from varve.llm.documents import select_texts
from varve.llm.sharing import broadcast
from varve.llm.text import WHITESPACE, split_batches

CHUNK_BYTES = 1 << 22
MAX_CACHE_ENTRIES = 400_000
MAX_CACHED_TEXT_LENGTH = 32
UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
# Standard byte-level BPE pre-tokenization: English contractions, letters, digits, symbols, spaces.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Matches the word boundary before a SentencePiece whitespace marker.
WORD_START = re.compile("(?<=[^▁])(?=▁)")


def count_tokens(
    docs: DataFrame, tokenizer_file: str, split_pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_bytes` (UTF-8) and `n_tokens` for each row's full text.

    `tokenizer_file` is a BPE model and is read on the driver. Counts match those of the
    corresponding library, without truncation, padding or BOS/EOS tokens:

        .json: `tokenizers`. A special token string counts as one token.
        .model: `sentencepiece`, with byte fallback. Special token strings are treated as plain text.
        .tiktoken: `tiktoken`. The file only contains ranks, so `split_pattern` pre-tokenizes texts.

    A null or empty text has zero bytes and tokens. IDs are passed through, duplicate rows are
    preserved, and other columns are ignored. Empty input produces empty output.
    """
    # Workers reuse the broadcast counter, and therefore its cache, across tasks.
    counter = broadcast(
        docs.sparkSession, load_token_counter(tokenizer_file, split_pattern)
    )

    def compute_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, CHUNK_BYTES):
            counts = {
                "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
                "n_tokens": counter.value.count_all(chunk["text"]),
            }
            yield pa.record_batch(
                {name: chunk[name] for name in ("doc_id", "text_hash")} | counts
            )

    schema = "doc_id bigint, text_hash bigint, n_bytes bigint, n_tokens bigint"
    return select_texts(docs).mapInArrow(compute_counts, schema)


def load_token_counter(
    tokenizer_file: str, split_pattern: str = SPLIT_PATTERN
) -> TokenCounter | RankFileCounter | SentencePieceCounter:
    """Load the token counter for the file's extension, defaulting to the JSON format."""
    match Path(tokenizer_file).suffix:
        case ".tiktoken":
            return RankFileCounter(tokenizer_file, split_pattern)
        case ".model":
            return SentencePieceCounter(tokenizer_file)
    return TokenCounter(tokenizer_file)


def count_merges(symbols: Iterable[str], ranks: dict[tuple[str, str], float]) -> int:
    """Apply all BPE merges, lowest rank first and leftmost on ties, and return the merge count.

    Symbols are stored in a doubly linked list between two empty sentinels, and candidate pairs in a
    heap. A heap entry is stale once its left symbol no longer starts a pair of that rank.
    """
    nodes = ["", *symbols, ""]
    prev_index = list(range(-1, len(nodes)))
    next_index = list(range(1, len(nodes) + 1))
    heap = [
        (ranks[pair], left)
        for left, pair in enumerate(pairwise(nodes))
        if pair in ranks
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if ranks.get((nodes[left], nodes[right])) != rank:
            continue
        n_merges += 1
        nodes[left] = merged = nodes[left] + nodes[right]
        nodes[right] = ""
        next_index[left] = successor = next_index[right]
        prev_index[successor] = left
        if (rank := ranks.get((nodes[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := ranks.get((merged, nodes[successor]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Counts tokens using a tokenizer's own normalizer and pre-tokenizer, then `count_merges`."""

    def __init__(self, tokenizer_file: str) -> None:
        tokenizer = Tokenizer.from_str(Path(tokenizer_file).read_text(encoding="utf-8"))
        config = json.loads(tokenizer.to_str())
        _check_supported(config)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        model = config["model"]
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self._known = frozenset(model["vocab"])
        self._word_end = model["end_of_word_suffix"] or ""
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )
        self._word_counts: dict[str, int] = {}
        self._piece_counts: dict[str, int] = {}
        # If whitespace acts only as a delimiter, each distinct word needs to be tokenized only once.
        self._word_by_word = not any(
            set(WHITESPACE) & set(token) for token in added_tokens
        ) and all(
            self._pieces(f"a{space}.{space * 2}b")
            == [p for w in "a.b" for p in self._pieces(w)]
            for space in WHITESPACE
        )

    def count(self, text: str) -> int:
        parts = self._added.split(text)
        pieces = [piece for part in parts if part for piece in self._pieces(part)]
        return (
            len(parts)
            - 1
            + sum(_count_with_cache(self._count_piece, pieces, self._piece_counts))
        )

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text in an Arrow array, which must not contain nulls."""
        if not self._word_by_word:
            return np.fromiter(map(self.count, texts.to_pylist()), np.int64)
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        counts = _count_with_cache(
            self.count, encoded.dictionary.to_pylist(), self._word_counts
        )
        words = RaggedArray.of_lengths(
            encoded.indices.to_numpy(), word_lists.value_lengths().to_numpy()
        )
        return words.total(np.array(counts, np.int64)[words.values])

    def _pieces(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._pre_tokenizer is None:
            return [text]
        return [piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(text)]

    def _count_piece(self, piece: str) -> int:
        raw_symbols = (*piece[:-1], piece[-1:] + self._word_end)
        symbols = [symbol for symbol in raw_symbols if symbol in self._known]
        return len(symbols) - count_merges(symbols, self._ranks)


class RankFileCounter:
    """Counts tokens using a file of base64 tokens and ranks. Bytes are stored as Latin-1 strings."""

    def __init__(self, tokenizer_file: str, split_pattern: str) -> None:
        lines = filter(
            None, map(bytes.split, Path(tokenizer_file).read_bytes().splitlines())
        )
        self._tokens = {
            b64decode(token).decode("latin-1"): int(rank) for token, rank in lines
        }
        self._ranks = _pair_ranks(self._tokens)
        self._pattern = regex.compile(split_pattern)
        self._piece_counts: dict[str, int] = {}

    def count(self, text: str) -> int:
        pieces = [match[0] for match in self._pattern.finditer(text)]
        return sum(_count_with_cache(self._count_piece, pieces, self._piece_counts))

    def count_all(self, texts: pa.Array) -> np.ndarray:
        return np.fromiter(map(self.count, texts.to_pylist()), np.int64)

    def _count_piece(self, piece: str) -> int:
        symbols = piece.encode().decode("latin-1")
        return (
            1
            if symbols in self._tokens
            else len(symbols) - count_merges(symbols, self._ranks)
        )


class SentencePieceCounter:
    """Counts tokens using a SentencePiece model, which merges the highest-scoring pair first."""

    def __init__(self, tokenizer_file: str) -> None:
        self._model = model = SentencePieceProcessor(
            model_proto=Path(tokenizer_file).read_bytes()
        )
        ids = range(model.get_piece_size())
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        normal_ids = (
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        )
        self._tokens = {model.id_to_piece(i): -model.get_score(i) for i in normal_ids}
        self._ranks = _pair_ranks(self._tokens)
        self._word_by_word = not any(map(WORD_START.search, self._tokens))
        self._piece_counts: dict[str, int] = {}
        # The library does not expose the model type, so validate the counts on its own vocabulary.
        probe_text = "".join(self._tokens).replace("▁", " ")
        if not any(map(model.is_byte, ids)) or self.count(probe_text) != len(
            model.encode(probe_text)
        ):
            raise ValueError("not a plain byte-pair model with byte fallback")
        self._piece_counts.clear()

    def count(self, text: str) -> int:
        normalized = self._model.normalize(text)
        pieces = WORD_START.split(normalized) if self._word_by_word else [normalized]
        return sum(_count_with_cache(self._count_piece, pieces, self._piece_counts))

    def count_all(self, texts: pa.Array) -> np.ndarray:
        return np.fromiter(map(self.count, texts.to_pylist()), np.int64)

    def _count_piece(self, piece: str) -> int:
        n_symbols = sum(
            1 if symbol in self._tokens else len(symbol.encode()) for symbol in piece
        )
        return n_symbols - count_merges(piece, self._ranks)


def _pair_ranks(tokens: dict[str, float]) -> dict[tuple[str, str], float]:
    """Derive merge ranks for a model with no merge list: a pair that forms a token gets its rank."""
    return {
        (token[:split], token[split:]): rank
        for token, rank in tokens.items()
        for split in range(1, len(token))
        if all(
            len(part) == 1 or part in tokens for part in (token[:split], token[split:])
        )
    }


def _count_with_cache(
    count_fn: Callable[[str], int], texts: list[str], cache: dict[str, int]
) -> list[int]:
    """Return each text's token count, memoizing short texts in `cache` until it is full.

    No eviction is needed, because the most frequent words appear early in any corpus.
    """
    counts = []
    for text in texts:
        if (n_tokens := cache.get(text)) is None:
            n_tokens = count_fn(text)
            if len(cache) < MAX_CACHE_ENTRIES and len(text) <= MAX_CACHED_TEXT_LENGTH:
                cache[text] = n_tokens
        counts.append(n_tokens)
    return counts


def _check_supported(config: dict) -> None:
    """Raise if the tokenizer is not BPE or uses an unsupported option that would affect counts."""
    model = config["model"]
    if model["type"] != "BPE":
        raise ValueError(f"not a byte-pair model: {model['type']}")
    unsupported = {name for name in UNSUPPORTED_MODEL_OPTIONS if model.get(name)}
    token_options = [
        "single_word",
        "lstrip",
        "rstrip",
        *["normalized"] * bool(config["normalizer"]),
    ]
    unsupported |= {
        name
        for name in token_options
        for token in config["added_tokens"]
        if token[name]
    }
    if unsupported:
        raise ValueError(
            f"unsupported tokenizer options: {', '.join(sorted(unsupported))}"
        )
