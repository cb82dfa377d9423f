"""Speculative byte-pair encoding (BPE) and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes
(Berglund and van der Merwe, 2023). Each uncached word is therefore tokenized by greedy longest match, all adjacent
pairs are validated, and only words with an invalid pair fall back to standard BPE merging. All three steps are
vectorized across words. No shuffle is required.
"""

import heapq
import re
from array import array
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateclock.functions.columns import ColumnOrName
from gateclock.llm.batches import map_chunks, sanitize_utf8
from gateclock.llm.tokenizer import Tokenizer

# Each task clears its word cache when the entry count or the total word size exceeds these limits.
CACHED_WORDS = 400_000
MAX_CACHE_BYTES = 8_000_000
# Larger chunks have a higher share of duplicate words, which are encoded only once.
CHUNK_BYTES = 2**21
# Vectorized merging takes one pass per merge, which is quadratic in word length. Longer words use a heap instead.
SHORT_WORD_BYTES = 64

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")


class Encodings(NamedTuple):
    """Flattened token `ids` for a batch of words, ordered within each word. `owners` holds each token's word index."""

    ids: np.ndarray
    owners: np.ndarray

    @staticmethod
    def joined(parts: Sequence["Encodings"]) -> "Encodings":
        """Concatenate `parts` and stable-sort the tokens by word index."""
        ids, word_indices = map(np.concatenate, zip(*parts))
        order = np.argsort(word_indices, kind="stable")
        return Encodings(ids[order], word_indices[order])

    def packed(self) -> pa.BinaryArray:
        """Pack each word's token IDs into a binary value of int32s. Tokens must be sorted by word index."""
        offsets = np.append(0, 4 * np.bincount(self.owners).cumsum()).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.ids.astype(np.int32))]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _pack_words(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(words), np.uint8), np.fromiter(
        map(len, words), np.int64, len(words)
    )


class TokenTrie:
    """Trie of vocabulary tokens for vectorized longest-match lookups."""

    def __init__(self, ids: dict[bytes, int]):
        # Single-byte nodes use the byte value as their ID. Every other node's ID is 256 + its incoming edge index.
        nodes = {bytes([byte]): byte for byte in range(256)}
        edges = []

        def get_or_create_node(prefix: bytes) -> int:
            matched_length = len(prefix)
            while (node := nodes.get(prefix[:matched_length])) is None:
                matched_length -= 1
            for pos in range(matched_length, len(prefix)):
                edges.append(node * 256 + prefix[pos])
                node = nodes[prefix[: pos + 1]] = len(nodes)
            return node

        token_nodes = list(map(get_or_create_node, ids))
        self._edges = pd.Index(np.array(edges, np.int64))
        self._ids = np.full(len(nodes), -1)
        self._ids[token_nodes] = list(ids.values())

    def _longest_matches(
        self, data: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ID and end offset of the longest token starting at each byte, within word boundaries."""
        starts = np.arange(len(data))
        nodes = data.astype(np.int64)
        ids = self._ids[nodes]
        ends = starts + 1
        length = 1
        while len(starts):
            edges = self._edges.get_indexer(
                nodes * 256 + data.take(starts + length, mode="clip")
            )
            length += 1
            active = np.flatnonzero(
                (edges >= 0) & (starts + length <= word_ends[starts])
            )
            starts = starts[active]
            nodes = edges[active] + 256
            candidate_ids = self._ids[nodes]
            terminal_indices = np.flatnonzero(candidate_ids >= 0)
            match_starts = starts[terminal_indices]
            ids[match_starts], ends[match_starts] = (
                candidate_ids[terminal_indices],
                match_starts + length,
            )
        return ids, ends

    def greedy(self, words: Sequence[bytes]) -> Encodings:
        """Tokenize each word from left to right by greedy longest match."""
        data, lengths = _pack_words(words)
        word_ends = np.repeat(lengths.cumsum(), lengths)
        sentinel = len(data)
        ids, ends = self._longest_matches(data, word_ends)
        # Pointer jumping: each pass doubles the number of tokens a jump skips, so long words need few passes.
        jumps = np.append(np.where(ends < word_ends, ends, sentinel), sentinel)
        token_starts = next_starts = lengths.cumsum() - lengths
        while len(next_starts):
            next_starts = jumps[token_starts]
            next_starts = next_starts[next_starts != sentinel]
            token_starts = np.append(token_starts, next_starts)
            jumps = jumps[jumps]
        token_starts.sort()
        return Encodings(
            ids[token_starts], np.repeat(np.arange(len(words)), lengths)[token_starts]
        )


class MergeTable:
    """BPE merge rules, indexed for vectorized pair validation and exact merging."""

    def __init__(self, tokenizer: Tokenizer):
        self._size = len(tokenizer.tokens)
        self._never = len(tokenizer.merges)
        self._lefts, self._rights, self._results = tokenizer.merges.T
        pair_keys = self._lefts * self._size + self._rights
        self._ranks = dict(zip(pair_keys.tolist(), range(self._never)))
        self._pairs = pd.Index(pair_keys)
        # Rank of the merge that produces each token; -1 for single bytes.
        self._births = np.full(self._size, -1)
        self._births[self._results] = np.arange(self._never)
        byte_to_id = {
            token[0]: token_id
            for token_id, token in enumerate(tokenizer.tokens)
            if len(token) == 1
        }
        self._byte_ids = np.array([byte_to_id[byte] for byte in range(256)])

    def _rank_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left_ids * self._size + right_ids)
        return np.where(ranks < 0, self._never, ranks)

    def compatible(
        self,
        left_ids: np.ndarray,
        right_ids: np.ndarray,
        limits: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary is not crossed by any merge (ranked below `limits`).

        The merges that produced each pair are undone in reverse order. At each step, the tokens on either side of the
        boundary must not have a merge that precedes the one just undone. Rank ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left_ids), bool)
        pending = np.arange(len(left_ids))
        limits = np.full(len(left_ids), self._never) if limits is None else limits
        while len(pending):
            crosses_boundary = self._rank_of(left_ids, right_ids) < limits
            is_compatible[pending[crosses_boundary]] = False
            ranks = np.maximum(self._births[left_ids], self._births[right_ids])
            active = ~crosses_boundary & (ranks >= 0)
            pending = pending[active]
            left_ids = left_ids[active]
            right_ids = right_ids[active]
            ranks = ranks[active]
            undo_right = self._births[right_ids] == ranks
            left_ids = np.where(undo_right, left_ids, self._rights[ranks])
            right_ids = np.where(undo_right, self._lefts[ranks], right_ids)
            limits = ranks + undo_right
        return is_compatible

    def reachable(self) -> np.ndarray:
        """Return the IDs of tokens that are the encoding of their own bytes. BPE cannot output any other token."""
        is_valid_merge = self.compatible(
            self._lefts, self._rights, np.arange(self._never)
        )
        is_reachable = np.zeros(self._size, bool)
        is_reachable[self._byte_ids], count = True, 0
        while count != (count := is_reachable.sum()):
            is_reachable[self._results] = (
                is_valid_merge & is_reachable[self._lefts] & is_reachable[self._rights]
            )
        return np.flatnonzero(is_reachable)

    def merge(self, word: bytes) -> list[int]:
        """Encode a word with standard BPE: lowest rank first, leftmost on ties. Uses a heap to run in O(n log n)."""
        vocab_size = self._size
        get_rank = self._ranks.get
        end = len(word)
        ids = self._byte_ids[np.frombuffer(word, np.uint8)].tolist()
        next_positions = list(range(1, end + 1))
        prev_positions = list(range(-1, end))
        ranks = [
            get_rank(left * vocab_size + right) for left, right in zip(ids, ids[1:])
        ] + [None]
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_positions[pos]
            prev_pos = prev_positions[pos]
            merged_id = ids[pos] = self._results.item(rank)
            ids[removed_pos] = ranks[removed_pos] = None
            next_pos = next_positions[pos] = next_positions[removed_pos]
            prev_positions[next_pos] = pos
            rank = ranks[pos] = (
                get_rank(merged_id * vocab_size + ids[next_pos])
                if next_pos < end
                else None
            )
            if rank is not None:
                heapq.heappush(heap, (rank, pos))
            if prev_pos >= 0:
                rank = ranks[prev_pos] = get_rank(
                    ids[prev_pos] * vocab_size + merged_id
                )
                if rank is not None:
                    heapq.heappush(heap, (rank, prev_pos))
        return [token_id for token_id in ids if token_id is not None]

    def _merge_in_step(
        self, ids: np.ndarray, lengths: np.ndarray, word_indices: np.ndarray
    ) -> Iterator[Encodings]:
        """Apply one merge per word in each vectorized pass, yielding words once they are fully merged."""
        ranks = self._rank_of(ids, np.roll(ids, -1))
        while len(ids):
            ends = lengths.cumsum()
            ranks[ends - 1] = self._never
            best_positions = np.minimum.reduceat(
                ranks * len(ids) + np.arange(len(ids)), ends - lengths
            ) % len(ids)
            has_merge = ranks[best_positions] < self._never
            keep = np.repeat(has_merge, lengths)
            positions = best_positions[has_merge]
            yield Encodings(
                ids[~keep], np.repeat(word_indices[~has_merge], lengths[~has_merge])
            )

            merged_ids = ids[positions] = self._results[ranks[positions]]
            ranks[positions] = self._rank_of(
                merged_ids, ids.take(positions + 2, mode="clip")
            )
            ranks[positions - 1] = self._rank_of(ids[positions - 1], merged_ids)
            keep[positions + 1] = False
            ids = ids[keep]
            ranks = ranks[keep]
            lengths = lengths[has_merge] - 1
            word_indices = word_indices[has_merge]

    def merge_all(
        self, words: Sequence[bytes], word_indices: np.ndarray
    ) -> Iterator[Encodings]:
        """Yield the equivalent of `merge` for all `words`, labeled by `word_indices`. Word order is not guaranteed."""
        data, lengths = _pack_words(words)
        is_short = lengths <= SHORT_WORD_BYTES
        yield from self._merge_in_step(
            self._byte_ids[data[np.repeat(is_short, lengths)]],
            lengths[is_short],
            word_indices[is_short],
        )
        for index in np.flatnonzero(~is_short):
            ids = self.merge(words[index])
            yield Encodings(np.array(ids), np.full(len(ids), word_indices[index]))


class Encoder:
    """Per-task BPE encoder with a bounded word cache."""

    def __init__(self, tokenizer: Tokenizer):
        self._merges = MergeTable(tokenizer)
        self._trie = TokenTrie(
            {
                tokenizer.tokens[token_id]: token_id
                for token_id in self._merges.reachable().tolist()
            }
        )
        self._word = re.compile(tokenizer.word)
        self._basic_word = re.compile(tokenizer.basic_word)
        specials = sorted(tokenizer.special, key=len, reverse=True)
        self._special = re.compile(f"({'|'.join(map(re.escape, specials)) or '(?!)'})")
        self._special_ids = {
            token.encode(): array("i", [tokenizer.special[token]]).tobytes()
            for token in specials
        }
        self._known = dict(self._special_ids)
        self._known_bytes = 0

    def _words(self, text: str) -> list[str]:
        pattern = self._word if _NON_BMP_PATTERN.search(text) else self._basic_word
        leading_text, *segments = self._special.split(text)
        words = pattern.findall(leading_text)
        for special_token, plain_text in zip(segments[::2], segments[1::2]):
            words += [special_token, *pattern.findall(plain_text)]
        return words

    def encode_words(self, words: Sequence[bytes]) -> Encodings:
        """Encode each word greedily, falling back to exact BPE merging if any adjacent token pair is incompatible."""
        ids, word_indices = self._trie.greedy(words)
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        is_valid_word = np.ones(len(words), bool)
        is_valid_word[
            word_indices[
                pair_starts[
                    ~self._merges.compatible(ids[pair_starts], ids[pair_starts + 1])
                ]
            ]
        ] = False
        invalid_indices = np.flatnonzero(~is_valid_word)
        is_valid_token = is_valid_word[word_indices]
        fallbacks = self._merges.merge_all(
            [words[index] for index in invalid_indices.tolist()], invalid_indices
        )
        return Encodings.joined(
            [Encodings(ids[is_valid_token], word_indices[is_valid_token]), *fallbacks]
        )

    def _packed_ids(self, words: np.ndarray) -> pa.BinaryArray:
        """Return packed int32 token IDs for each of the distinct `words`, encoding and caching any cache misses."""
        if len(self._known) > CACHED_WORDS or self._known_bytes > MAX_CACHE_BYTES:
            self._known, self._known_bytes = dict(self._special_ids), 0
        cached_ids = pa.array(list(map(self._known.get, words)), pa.binary())
        is_cache_miss = cached_ids.is_null()
        uncached_words = words[is_cache_miss.to_numpy(zero_copy_only=False)].tolist()
        encoded = self.encode_words(uncached_words).packed()
        self._known.update(zip(uncached_words, encoded.to_numpy(zero_copy_only=False)))
        self._known_bytes += sum(map(len, uncached_words))
        return pc.replace_with_mask(cached_ids, is_cache_miss, encoded)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token IDs of each text."""
        word_lists = pa.array(list(map(self._words, texts)), pa.list_(pa.binary()))
        words = word_lists.values.dictionary_encode()
        packed = self._packed_ids(words.dictionary.to_numpy(zero_copy_only=False))
        joined = pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, packed.take(words.indices)),
            pa.scalar(b""),
        )
        return [np.frombuffer(ids, np.int32) for ids in joined.to_pylist()]


class Decoder:
    """Per-task decoder for lists of token IDs."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokens = pa.array([*tokenizer.tokens, b""], pa.binary())

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list to text, skipping null and unknown IDs and replacing invalid UTF-8 with U+FFFD."""
        empty_id = len(self._tokens) - 1
        ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        token_bytes = self._tokens.take(
            np.where((ids >= 0) & (ids < empty_id), ids, empty_id)
        )
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes), pa.scalar(b"")
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]


def encode(text: ColumnOrName, tokenizer: Tokenizer) -> Column:
    """Encode a text column as token IDs, without adding tokens or truncating.

    Null yields an empty array. Special token strings in the text map to their IDs.
    """

    def make_encode_fn():
        encoder = Encoder(tokenizer)
        return lambda texts: encoder.encode(texts.to_pylist())

    return map_chunks(sanitize_utf8(text), make_encode_fn, _TOKEN_IDS_TYPE, CHUNK_BYTES)


def decode(ids: ColumnOrName, tokenizer: Tokenizer) -> Column:
    """Decode a column of token ID arrays to text, including special tokens. Null yields an empty string."""
    return map_chunks(
        F.coalesce(ids, F.array()), lambda: Decoder(tokenizer).decode, pa.string()
    )


def round_trip(text: ColumnOrName, tokenizer: Tokenizer) -> Column:
    """Encode and decode a text column in a single Python UDF, returning a struct of `token_ids` and `decoded`."""

    def make_round_trip_fn():
        encoder = Encoder(tokenizer)
        decoder = Decoder(tokenizer)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = pa.array(encoder.encode(texts.to_pylist()), _TOKEN_IDS_TYPE)
            return pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], ["token_ids", "decoded"]
            )

        return encode_and_decode

    return map_chunks(
        sanitize_utf8(text),
        make_round_trip_fn,
        pa.struct({"token_ids": _TOKEN_IDS_TYPE, "decoded": pa.string()}),
        CHUNK_BYTES,
    )


def with_token_ids(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace the `token_ids` column by encoding `text`. Null and empty texts yield an empty array.

    All rows and other columns are preserved, including duplicates and nulls. Long texts and words are not truncated.
    """
    return docs_df.withColumn("token_ids", encode("text", tokenizer))
