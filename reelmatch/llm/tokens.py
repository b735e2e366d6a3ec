"""Byte-level BPE token counting, with merges vectorized across pre-tokens."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from reelmatch.functions.ragged import lengths_to_offsets
from reelmatch.llm import arrays

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# Contraction suffixes that the byte-level regex matches after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_NO_RANK = np.iinfo(np.uint32).max


def count_tokens(
    docs: DataFrame, tokenizer_file: str | None = None, output_col: str = "n_tokens"
) -> DataFrame:
    """Add a column with each text's token count, matching the `tokenizers` library.

    `tokenizer_file` is the JSON file of a byte-level BPE tokenizer and defaults to
    `$TOKENIZER_DIR/byte_bpe_50k.json`. It is only read on the driver. No BOS or EOS token is added,
    and a special token that appears in a text counts as one token.

    Null or empty texts have 0 tokens, and texts are never truncated. Each row is counted
    independently, including duplicates. Empty input gives empty output.
    """
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
    count_udf = arrays.make_text_udf(BytePairMerges.from_file(path).count, "long")
    return docs.withColumn(output_col, count_udf("text"))


@dataclass(frozen=True)
class BytePairMerges:
    """BPE merge rules stored as arrays. A rule's rank is its index in `pairs`."""

    byte_symbols: np.ndarray
    pairs: pd.Index
    merged_symbols: np.ndarray
    can_join: np.ndarray
    special_tokens: tuple[str, ...]

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairMerges:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        ]
        char_to_byte = {
            character: byte for byte, character in enumerate(_byte_characters())
        }
        can_join = np.zeros(2**16, bool)
        can_join[
            [
                char_to_byte[left[-1]] << 8 | char_to_byte[right[0]]
                for left, right in merges
            ]
        ] = True
        special_tokens = [token["content"] for token in config["added_tokens"]]
        return cls(
            byte_symbols=np.array([vocab[character] for character in char_to_byte]),
            pairs=pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in merges]
            ),
            merged_symbols=np.array([vocab[left + right] for left, right in merges]),
            can_join=can_join,
            special_tokens=tuple(sorted(special_tokens, key=len, reverse=True)),
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        if not self.special_tokens:
            return pa.array(self._count_ordinary(texts))
        segments = pc.split_pattern_regex(
            texts, "|".join(map(re.escape, self.special_tokens))
        )
        token_offsets = lengths_to_offsets(self._count_ordinary(segments.flatten()) + 1)
        return pa.array(np.diff(token_offsets[segments.offsets.to_numpy()]) - 1)

    def surviving_symbols(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the number of symbols in each byte sequence after applying all merges.

        Each iteration merges the lowest-ranked pair within every active sequence.
        """
        counts = lengths.copy()
        active_idx = np.arange(len(lengths))
        symbols = self.byte_symbols[data]
        while len(active_idx):
            offsets = lengths_to_offsets(lengths)
            # Unknown pairs get index -1, which wraps around to _NO_RANK as a uint32.
            ranks = self.pairs.get_indexer(symbols << 32 | np.roll(symbols, -1)).astype(
                np.uint32
            )
            ranks[offsets[1:] - 1] = _NO_RANK
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != _NO_RANK
            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )
            symbols[merge_idx] = self.merged_symbols[ranks[merge_idx]]
            keep_mask[merge_idx + 1] = False
            symbols = symbols.compress(keep_mask)
            lengths = np.add.reduceat(keep_mask, offsets[:-1])[min_ranks != _NO_RANK]
            active_idx = active_idx[min_ranks != _NO_RANK]
            counts[active_idx] = lengths
        return counts

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        data, offsets = arrays.flatten_bytes(texts)
        is_start = np.zeros(len(data), bool)
        is_start[data & 0xC0 != 0x80] = _pre_token_starts(
            *arrays.flatten_code_points(texts)
        )
        # A token cannot span two bytes that no rule merges, so split there to keep long runs cheap.
        is_start[1:] |= ~self.can_join[data[:-1].astype(np.uint16) << 8 | data[1:]]
        bounds = np.append(np.flatnonzero(is_start), len(data))
        pieces = arrays.binary_array(data, bounds).dictionary_encode()
        distinct_data, distinct_offsets = arrays.flatten_bytes(pieces.dictionary)
        counts = self.surviving_symbols(distinct_data, np.diff(distinct_offsets))
        token_offsets = lengths_to_offsets(counts[pieces.indices.to_numpy()])
        return np.diff(token_offsets[np.searchsorted(bounds, offsets)])


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (e.g. `aaaa`), starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


def _pre_token_starts(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the characters that start a pre-token under the byte-level regex."""
    classes = arrays.map_code_points(code_points, _character_class, np.uint8)
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[offsets] = True
    is_start = is_text_boundary.copy()
    class_changes = (classes[1:] != classes[:-1]) & ~is_text_boundary[1:-1]
    # Split off the last character of a whitespace run; if it is a space, it prefixes the next word.
    is_start[1:-1] |= class_changes & (code_points[:-1] != ord(" "))
    is_start[:-2] |= class_changes & (classes[:-1] == _SPACE)

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + i]]
            matches = matches[code_points[matches + i] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start[:-1]


def _character_class(character: str) -> int:
    """Classify `character` by the run it extends, using the `tokenizers` Unicode tables."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    prefixes = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
    return next(
        (
            kind
            for kind, prefix in prefixes.items()
            if len(pre_tokenize(prefix + character)) == 1
        ),
        _SPACE,
    )


def _byte_characters() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 to itself, the rest to U+0100 and up."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    is_supported = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(model.get(option) for option in model_options)
        and not any(
            token[key] for token in config["added_tokens"] for key in token_options
        )
    )
    if not is_supported:
        raise ValueError(
            "Only plain byte-level BPE tokenizers without a normalizer are supported."
        )
