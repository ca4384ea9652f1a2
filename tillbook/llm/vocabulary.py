"""Load a byte-level BPE tokenizer file and apply its merges to batches of words.

The tokenizer's own normalizer and pre-tokenizer are used so that their Unicode tables apply. BPE
merging is implemented here with vectorized array operations.
"""

import heapq
import json
import os
import re
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from tillbook.llm.arrays import (
    unflatten_strings,
    changes,
    flatten_strings,
    is_whitespace,
    unflatten_lists,
    lengths_to_offsets,
    lengths_to_segment_ids,
    segment_sums,
    stable_argsort,
)

# Split pattern for tokenizers with an end-of-word suffix. Like the byte-level pattern, it never
# joins a word to its trailing whitespace, so text can safely be split at that boundary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WHITESPACE_NORMALIZER = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(enumerate(_NON_PRINTABLE_BYTES, start=256))
_FIRST_UNUSED_CODE_POINT = max(CODE_POINT_TO_BYTE) + 1

# Latin, Greek and Cyrillic letters. These never affect adjacent characters in any supported normalizer.
_ALPHABETIC_CHARS = [char for char in map(chr, range(0x530)) if char.isalpha()]

# Longer pre-tokens are merged with a heap, because the vectorized merge is quadratic in their length.
_LONG_PRE_TOKEN_LENGTH = 64


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into independently encodable words and return them with per-text word counts.

    Each word includes its leading whitespace. Text is never split after a character that might
    itself be whitespace: the second-to-last byte of non-ASCII whitespace is 0x80, 0x81, 0x9A or 0xC2.
    """
    data, offsets = flatten_strings(texts)
    is_space = is_whitespace(data)
    word_ends = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    maybe_unicode_space = (data[word_ends - 1] >= 0x80) & np.isin(data[word_ends - 2], [0x80, 0x81, 0x9A, 0xC2])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[word_ends[~maybe_unicode_space]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return unflatten_strings(data, boundaries).dictionary_encode(), np.diff(np.searchsorted(boundaries, offsets))


def _get_stage_steps(stage: dict | None, key: str) -> list[dict]:
    return [] if stage is None else stage.get(key, [stage])


def _is_supported(spec: dict) -> bool:
    """Check that the tokenizer is plain byte-level BPE and encodes ``split_words`` words independently."""
    model, pre_tokenizers = spec["model"], _get_stage_steps(spec["pre_tokenizer"], "pretokenizers")
    if not pre_tokenizers or pre_tokenizers[-1]["type"] != "ByteLevel" or pre_tokenizers[-1]["add_prefix_space"]:
        return False
    word_split = {"type": "Split", "pattern": {"Regex": _WORD_PATTERN}, "behavior": "Removed", "invert": True}
    return (
        model["type"] == "BPE"
        and not any(map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")))
        and pre_tokenizers[:-1] == ([] if pre_tokenizers[-1]["use_regex"] else [word_split])
        and all(
            step["type"] in ("NFC", "NFD", "Lowercase") or step == _WHITESPACE_NORMALIZER
            for step in _get_stage_steps(spec["normalizer"], "normalizers")
        )
        and all(step["type"] == "ByteLevel" for step in _get_stage_steps(spec["decoder"], "decoders"))
        and not any(
            re.search(r"\s", added_token["content"])
            or any(map(added_token.get, ("single_word", "lstrip", "rstrip", "normalized")))
            for added_token in spec["added_tokens"]
        )
    )


class Vocabulary:
    """Tokens and merges from a ``tokenizers`` JSON file, loaded once and serialized with each task."""

    def __init__(self, path: str):
        spec_json = Path(path).read_text(encoding="utf-8")
        spec, tokenizer = json.loads(spec_json), Tokenizer.from_str(spec_json)
        if not _is_supported(spec):
            raise ValueError(f"{path} is not a kind of byte-level BPE tokenizer that is supported.")
        self._normalizer, self._pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.word_end = spec["model"]["end_of_word_suffix"] or ""
        self.decodes_bytes = spec["decoder"] is not None

        vocab = tokenizer.get_vocab()
        self.tokens = pa.array(map(tokenizer.id_to_token, range(max(vocab.values()) + 1)), pa.string())
        # Represent each added token as a single-character pre-token outside the byte alphabet.
        added_tokens = sorted((token["content"] for token in spec["added_tokens"]), key=len, reverse=True)
        self.added_letters = {text: chr(code) for code, text in enumerate(added_tokens, _FIRST_UNUSED_CODE_POINT)}
        added_pattern = "|".join(map(re.escape, added_tokens)) or "(?!)"
        self._added, self._spellings = re.compile(f"({added_pattern})"), self._plain_spellings()
        letters = "".join(map(chr, self._spellings)).strip()
        self._plain_word = re.compile(f"(?!.*?(?:{added_pattern}))( ?[{letters}]+)([.,;:!?]?)")
        self._inner_ids, self._last_ids = np.zeros((2, _FIRST_UNUSED_CODE_POINT + len(added_tokens)), np.int64)
        for code_point in CODE_POINT_TO_BYTE:
            self._inner_ids[code_point] = vocab[chr(code_point)]
            self._last_ids[code_point] = vocab[chr(code_point) + self.word_end]
        self._last_ids[_FIRST_UNUSED_CODE_POINT:] = [vocab[text] for text in added_tokens]

        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"]]
        self._pairs = pd.Index([vocab[left] * len(self.tokens) + vocab[right] for left, right in merges], np.int64)
        self._merged = np.array([vocab[left + right] for left, right in merges], np.int64)

    def _split(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [pre_token for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(text)]

    def _plain_spellings(self) -> dict[int, str]:
        """Build a translation table for a leading space and each letter that never causes a split."""
        translation_table = {ord(" "): self._split(" a")[0][:-1]}
        for char in _ALPHABETIC_CHARS:
            encoded = self._split(char)[0]
            if self._split(f"a{char}{char}a") == [f"a{encoded}{encoded}a"]:
                translation_table[ord(char)] = encoded
        return translation_table

    def pre_tokens(self, words: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return the flattened pre-tokens of all words, in the byte alphabet, and the count per word.

        Most words are plain letters with at most one trailing punctuation mark. These take a fast
        path through a translation table.
        """
        pre_tokens, offsets = [], [0]
        for word in words.to_numpy(zero_copy_only=False):
            text = word.decode(errors="replace")
            if plain_match := self._plain_word.fullmatch(text):
                pre_tokens += plain_match[1].translate(self._spellings), *plain_match[2]
            else:
                for part in self._added.split(text):
                    pre_tokens += self.added_letters.get(part) or self._split(part)
            offsets.append(len(pre_tokens))
        return pre_tokens, np.diff(offsets)

    def merge(self, pre_tokens: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges and return the flattened token IDs and the count per pre-token."""
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        offsets, segment_ids = lengths_to_offsets(lengths), lengths_to_segment_ids(lengths)
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        symbols = self._inner_ids[code_points]
        symbols[offsets[1:] - 1] = self._last_ids[code_points[offsets[1:] - 1]]

        is_short = lengths[segment_ids] <= _LONG_PRE_TOKEN_LENGTH
        chunks = self._merge_in_step(symbols[is_short], segment_ids[is_short])
        for long_idx in np.flatnonzero(lengths > _LONG_PRE_TOKEN_LENGTH):
            ids = self._merge_by_heap(symbols[offsets[long_idx] : offsets[long_idx + 1]].tolist())
            chunks.append((np.array(ids), np.full(len(ids), long_idx)))
        ids, segment_ids = map(np.concatenate, zip(*chunks, strict=True))
        return ids[stable_argsort(segment_ids)].astype(np.int32), np.bincount(segment_ids, minlength=len(lengths))

    def _merge_in_step(self, symbols: np.ndarray, segment_ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merge the leftmost lowest-rank pair of every pre-token per iteration, until none is left."""
        finished, no_merge_rank = [(symbols[:0], segment_ids[:0])], len(self._pairs)
        while len(symbols):
            starts = np.flatnonzero(changes(segment_ids))
            ranks = np.append(self._pairs.get_indexer(symbols[:-1] * len(self.tokens) + symbols[1:]), -1)
            ranks[starts - 1] = -1
            ranks[ranks < 0] = no_merge_rank
            best_pairs = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), starts)
            can_merge = best_pairs >> 32 < no_merge_rank
            is_active = np.repeat(can_merge, np.diff(starts, append=len(ranks)))
            finished.append((symbols[~is_active], segment_ids[~is_active]))
            positions = best_pairs[can_merge] & 0xFFFFFFFF
            symbols[positions], is_active[positions + 1] = self._merged[ranks[positions]], False
            symbols, segment_ids = symbols[is_active], segment_ids[is_active]
        return finished

    @cached_property
    def _rank_of_pair(self) -> dict[tuple[int, int], int]:
        return {divmod(pair, len(self.tokens)): rank for rank, pair in enumerate(self._pairs.tolist())}

    def _merge_by_heap(self, symbols: list[int | None]) -> list[int]:
        """Apply BPE merges to a single pre-token using a heap and a None-terminated linked list."""
        symbols.append(None)
        prev_pos, next_pos = list(range(-1, len(symbols))), list(range(1, len(symbols) + 1))

        def rank_at(pos: int) -> int | None:
            return self._rank_of_pair.get((symbols[pos], symbols[next_pos[pos]])) if pos >= 0 else None

        heap = [(rank, pos) for pos in range(len(symbols) - 1) if (rank := rank_at(pos)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) != rank:
                continue
            symbols[pos], symbols[next_pos[pos]] = int(self._merged[rank]), None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := rank_at(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
        return [symbol for symbol in symbols if symbol is not None]

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the list of token IDs for each word."""
        pre_tokens, pre_tokens_per_word = self.pre_tokens(words)
        ids, ids_per_pre_token = self.merge(pre_tokens)
        return unflatten_lists(ids, segment_sums(ids_per_pre_token, pre_tokens_per_word))
