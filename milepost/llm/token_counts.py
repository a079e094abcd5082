"""Counting byte-level BPE tokens by merging many pre-tokens at once.

A chunk's distinct pre-tokens lie end to end in one array of symbols. In every step each of them
applies its own lowest-ranked pair, all through the same few array operations, and those with no
pair left retire with the number of symbols that survived.
"""

import json
import re
import sys
import unicodedata
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from milepost.llm.batches import lengths_to_offsets, segment_sums, map_text_batches

# A lone surrogate is in no valid text, so it can stand between words that are split in one pass.
_BOUNDARY_SENTINEL = "\ud800"
# How byte-level tokenizers cut a text into pre-tokens, given the classes of letters and numbers.
_PRE_TOKEN_TEMPLATE = (
    r"('s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{B}{L}{N}]+|\s+(?![^\s{B}])|\s+)|{B}"
)
# The bytes that stand for themselves in a byte-level vocabulary.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NO_MERGE = np.iinfo(np.int32).max
_SPACE_BYTE = 0x20


@dataclass(frozen=True)
class MergeTable:
    """A vocabulary's merges as arrays, about a megabyte, which travel with the tasks."""

    byte_symbols: np.ndarray
    sorted_pairs: np.ndarray
    pair_ranks: np.ndarray
    symbol_of_rank: np.ndarray
    special_strings: tuple[str, ...]
    pre_token: str

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, or the greatest integer if it never merges."""
        pairs = left.astype(np.int64) << 32 | right
        places = np.searchsorted(self.sorted_pairs, pairs)
        return np.where(
            self.sorted_pairs[places] == pairs, self.pair_ranks[places], _NO_MERGE
        )


def load_merges(path: str | Path) -> MergeTable:
    """Read a byte-level BPE file in the JSON format of the ``tokenizers`` library."""
    description = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(description):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    ids = description["model"]["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in description["model"]["merges"]
    ]
    stand_ins = iter(range(0x100, 0x200))
    letters = [
        byte if byte in _PRINTABLE_BYTES else next(stand_ins) for byte in range(0x100)
    ]
    # The last pair is a sentinel that no search runs past.
    pairs = np.array([*(ids[left] << 32 | ids[right] for left, right in merges), 2**62])
    order = np.argsort(pairs).astype(np.int32)
    return MergeTable(
        np.array([ids[chr(letter)] for letter in letters], np.int32),
        pairs[order],
        order,
        np.array([ids[left + right] for left, right in merges], np.int32),
        tuple(token["content"] for token in description["added_tokens"]),
        _pre_token_pattern(),
    )


def with_token_counts(
    docs: DataFrame, merges: MergeTable, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``: the length of each whole text's encoding, with nothing added or cut.

    A special string inside a text is one token. Null and empty texts have none. Rows are counted
    independently, so nulls elsewhere and repeated rows change nothing, and an empty table gives
    an empty result. Of overlapping equal pairs the leftmost merges first.
    """
    return map_text_batches(
        docs, text, "n_tokens long", lambda texts: [_count_tokens(texts, merges)]
    )


def count_bpe_tokens(
    data: np.ndarray, lengths: np.ndarray, merges: MergeTable
) -> np.ndarray:
    """How many tokens each of the non-empty byte sequences lying end to end in ``data`` makes."""
    survivors = np.zeros(len(lengths), np.int64)
    active = np.arange(len(lengths))
    symbols = merges.byte_symbols[data]
    # Each place holds the rank of the pair that starts there, and whether a sequence ends there.
    is_last = np.zeros(len(symbols), bool)
    is_last[lengths_to_offsets(lengths)[1:] - 1] = True
    ranks = np.where(is_last, _NO_MERGE, merges.ranks(symbols, np.roll(symbols, -1)))

    while len(active):
        bounds = lengths_to_offsets(lengths)
        lowest = np.minimum.reduceat(ranks, bounds[:-1])
        goes_on = lowest != _NO_MERGE
        survivors[active[~goes_on]] = lengths[~goes_on]
        stays = np.repeat(goes_on, lengths)
        merging = _drop_overlapping_merges(
            np.flatnonzero(stays & (ranks == np.repeat(lowest, lengths)))
        )

        symbols[merging] = merges.symbol_of_rank[ranks[merging]]
        ranks[merging] = _NO_MERGE
        is_last[merging] = is_last[merging + 1]
        stays[merging + 1] = False
        is_stale = np.zeros(len(symbols), bool)
        is_stale[merging] = is_stale[merging - 1] = True

        lengths = (lengths - np.diff(np.searchsorted(merging, bounds)))[goes_on]
        active = active[goes_on]
        kept = np.flatnonzero(stays)
        symbols = symbols[kept]
        ranks = ranks[kept]
        is_last = is_last[kept]
        stale = np.flatnonzero(is_stale[kept] & ~is_last)
        ranks[stale] = merges.ranks(symbols[stale], symbols[stale + 1])
    return survivors


def _drop_overlapping_merges(places: np.ndarray) -> np.ndarray:
    """Of each run of consecutive places, as in ``aaaa``, the first, third and so on."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(places, prepend=-2) > 1, places, 0)
    )
    return places[(places - run_start) % 2 == 0]


def _count_tokens(texts: pa.StringArray, merges: MergeTable) -> np.ndarray:
    """Tokens per text: those of its ordinary stretches, and one special token between each two."""
    if not merges.special_strings:
        return _count_ordinary_tokens(texts, merges)
    longest_first = sorted(merges.special_strings, key=len, reverse=True)
    stretches = pc.split_pattern_regex(texts, "|".join(map(re.escape, longest_first)))
    per_stretch = _count_ordinary_tokens(stretches.flatten(), merges)
    return segment_sums(per_stretch + 1, stretches.offsets.to_numpy()) - 1


def _count_ordinary_tokens(texts: pa.StringArray, merges: MergeTable) -> np.ndarray:
    """Each distinct word is pre-tokenised once, and each distinct pre-token merged once."""
    words, word_bounds = _split_words(texts)
    words = words.dictionary_encode()
    joined = _BOUNDARY_SENTINEL.join(
        ["", *words.dictionary.to_numpy(zero_copy_only=False), ""]
    )
    found = regex.findall(merges.pre_token, joined, regex.VERSION1)
    pre_tokens = pa.array(found, pa.string()).dictionary_encode()

    data, bounds = _get_bytes_and_offsets(pre_tokens.dictionary)
    # Breaks match as the empty string, which is the dictionary's first entry.
    per_distinct = np.concatenate(
        [[0], count_bpe_tokens(data, np.diff(bounds)[1:], merges)]
    )
    per_pre_token = per_distinct[pre_tokens.indices.to_numpy()]
    per_word = segment_sums(per_pre_token, np.flatnonzero(per_pre_token == 0))
    return segment_sums(per_word[words.indices.to_numpy()], word_bounds)


def _split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """The texts cut before each space that follows printable ASCII, which no pre-token spans."""
    data, bounds = _get_bytes_and_offsets(texts)
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = (
        (data[1:] == _SPACE_BYTE) & (data[:-1] > _SPACE_BYTE) & (data[:-1] < 0x7F)
    )
    is_cut[bounds] = True
    cuts = np.flatnonzero(is_cut).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
    )
    return words, np.searchsorted(cuts, bounds)


def _get_bytes_and_offsets(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _pre_token_pattern() -> str:
    """The split pattern, less the letters and numbers that are too new for ``tokenizers``."""
    splitter = ByteLevel(add_prefix_space=False)
    characters = "".join(map(chr, range(sys.maxunicode + 1)))

    def known_members(name: str, common: str) -> str:
        unknown = [
            ord(member)
            for member in regex.findall(rf"\p{{{name}}}", characters)
            if unicodedata.category(member) == "Cn"
            and len(splitter.pre_tokenize_str(common[0] + member)) > 1
        ]
        runs = (
            np.split(unknown, np.flatnonzero(np.diff(unknown) > 1) + 1)
            if unknown
            else []
        )
        ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
        # Members are tried in order, so the common ones never reach the long list.
        return rf"[{common}[\p{{{name}}}--[{ranges}]]]" if ranges else rf"\p{{{name}}}"

    classes = {"L": known_members("L", "a-zA-Z"), "N": known_members("N", "0-9")}
    return _PRE_TOKEN_TEMPLATE.format(B=_BOUNDARY_SENTINEL, **classes)


def _is_plain_byte_level(description: dict) -> bool:
    model = description["model"]
    splitter = description.get("pre_tokenizer") or {}
    extras = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(model.get(extra) for extra in extras)
        and not description.get("normalizer")
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in description["added_tokens"]
        )
    )
