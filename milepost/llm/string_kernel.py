"""The gap-weighted subsequence kernel (Lodhi et al., 2002), applied to words.

Similarity is based on shared subsequences of three symbols, each weighted by a decay factor per
skipped symbol. ``idiot`` and ``idxiot`` are therefore similar despite sharing few substrings.
Word boundaries count as symbols, and the kernel is normalised. Adjacent short tokens are also
joined, to detect words obfuscated with spaces such as ``id iot`` or ``st up id``.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milepost.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    indices_within_runs,
    find_run_offsets,
)

# Symbol 0 is padding and 1 marks a word boundary. The most frequent characters get dedicated
# symbols, and all others are hashed into the remaining ones.
_EDGE, _OWN_SYMBOLS, _SYMBOLS = 1, 94, 128
_WINDOW_SIZE = 21
_WIDTH = _WINDOW_SIZE + 3
_MIN_SPACED_LETTERS = 3
_SHORT_TOKEN, _MOST_JOINED = 4, 4
_MAX_MATRIX_ELEMENTS = 2**17


@dataclass(frozen=True)
class SubsequenceKernel:
    """Subsequence kernel over a fixed alphabet. *Words* are encoded as rows of a symbol matrix."""

    alphabet: np.ndarray
    decay: float

    @classmethod
    def for_texts(cls, texts: Iterable[str], decay: float) -> "SubsequenceKernel":
        """Build a kernel whose alphabet is the texts' most frequent alphanumeric characters."""
        char_counts = Counter("".join(texts).lower())
        code_points = [
            ord(character)
            for character, _ in char_counts.most_common()
            if character.isalnum()
        ]
        return cls(
            np.array([*sorted(code_points[:_OWN_SYMBOLS]), 2**31], np.uint32), decay
        )

    def words_of(
        self, texts: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct encoded words, and the text index and word index of each occurrence.

        Case and punctuation are ignored, so ``I.d.i.o.t`` is a word, as is a run of single letters.
        Any two to four adjacent tokens of up to four characters are joined into an additional word.
        Words longer than the window size are split into overlapping windows.
        """
        token_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
        tokens = token_lists.flatten().dictionary_encode()
        text_ids = pc.list_parent_indices(token_lists).to_numpy()
        cleaned = pc.replace_substring_regex(
            tokens.dictionary, r"[^\pL\pN]+", ""
        ).dictionary_encode()
        vocab = cleaned.dictionary
        token_ids = cleaned.indices.to_numpy()[tokens.indices.to_numpy()]

        joins = [
            _join_spaced_letters(vocab, token_ids, text_ids),
            *_join_short_tokens(vocab, token_ids, text_ids),
        ]
        joined_tokens, joined_text_ids = zip(*joins)
        all_tokens = pa.concat_arrays([vocab, *joined_tokens]).dictionary_encode()
        remapped_ids = all_tokens.indices.to_numpy()
        token_ids = np.concatenate(
            [remapped_ids[token_ids], remapped_ids[len(vocab) :]]
        )
        text_ids = np.concatenate([text_ids, *joined_text_ids])
        words, window_counts = self._windows(all_tokens.dictionary)
        repeats = window_counts[token_ids]
        word_ids = np.repeat(
            lengths_to_offsets(window_counts)[token_ids], repeats
        ) + indices_within_runs(repeats)
        return words, np.repeat(text_ids, repeats), word_ids

    def gram(self, words: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
        """Compute the Gram matrix between the words and a small set of landmarks."""
        features = list(self._features(landmarks))
        landmark_codes = np.unique(
            np.concatenate([codes.ravel() for _, codes, _, _ in features])
        )
        # Subsequences that appear in no landmark map to the last row.
        code_to_row = np.full(_SYMBOLS**3, len(landmark_codes), np.int32)
        code_to_row[landmark_codes] = np.arange(len(landmark_codes))
        table = np.zeros((len(landmark_codes) + 1, len(landmarks)), np.float32)
        for rows, codes, weights, norms in features:
            np.add.at(table, (code_to_row[codes], rows), weights[:, None] / norms)

        gram_matrix = np.zeros((len(words), len(landmarks)), np.float32)
        for rows, codes, weights, norms in self._features(words):
            total = sum(
                weight * table[table_rows]
                for table_rows, weight in zip(code_to_row[codes], weights)
            )
            gram_matrix[rows] = total / norms[:, None]
        return gram_matrix

    def expansion(self, words: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        """Return a weighted sum of the words' kernel functions as one weight per subsequence."""
        table = np.zeros(_SYMBOLS**3, np.float32)
        for rows, codes, weights, norms in self._features(words):
            scales = (coefficients[rows] / norms).astype(np.float32)
            np.add.at(table, codes.ravel(), np.outer(weights, scales).ravel())
        return table

    def evaluate(self, expansion: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Evaluate an :meth:`expansion` on each word. Cost is independent of its number of terms."""
        scores = np.zeros(len(words))
        for rows, codes, weights, norms in self._features(words):
            scores[rows] = weights @ expansion.take(codes) / norms
        return scores

    def _features(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row indices, subsequence codes, weights and norms per batch of equal-length words."""
        lengths = np.count_nonzero(words, axis=1)
        for length in np.unique(lengths):
            first, second, third = np.array(list(combinations(range(length), 3))).T
            weights = (self.decay ** (third - first - 2)).astype(np.float32)
            group_rows = np.flatnonzero(lengths == length)
            batch_size = _MAX_MATRIX_ELEMENTS // len(weights) + 1
            for start in range(0, len(group_rows), batch_size):
                rows = group_rows[start : start + batch_size]
                symbols = words[rows, :length].T.astype(np.int32, order="C")
                leading = symbols * _SYMBOLS**2
                middle = symbols * _SYMBOLS
                codes = leading[first] + middle[second] + symbols[third]
                yield rows, codes, weights, np.sqrt(self._self_similarity(symbols))

    def _self_similarity(self, symbols: np.ndarray) -> np.ndarray:
        """Compute each word's kernel value with itself using vectorised dynamic programming."""
        length = len(symbols)
        distances = np.arange(length)[:, None] - np.arange(length)
        decay_matrix = np.tril(self.decay ** (distances - 1.0), -1).astype(np.float32)
        dp = matches = (symbols[:, None] == symbols).astype(np.float32)
        for _ in range(2):
            partial_sums = (decay_matrix @ dp.reshape(length, -1)).reshape(
                matches.shape
            )
            dp = matches * (decay_matrix @ partial_sums)
        return dp.sum(axis=(0, 1))

    def _windows(self, vocab: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded windows and the window count per token. Empty tokens have none."""
        lengths = pc.utf8_length(vocab).to_numpy()
        stride = _WINDOW_SIZE // 2
        text = pc.binary_join(to_list_array(vocab, [0, len(vocab)]), "")[0].as_py()
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        positions = np.searchsorted(self.alphabet, code_points)
        n_hash_buckets = _SYMBOLS - _OWN_SYMBOLS - 2
        in_alphabet = self.alphabet[positions] == code_points
        symbols = 2 + np.where(
            in_alphabet, positions, _OWN_SYMBOLS + code_points % n_hash_buckets
        )

        counts = (lengths > 0) - (np.minimum(_WINDOW_SIZE - lengths, 0) // stride)
        sizes = np.repeat(np.minimum(lengths, _WINDOW_SIZE), counts)
        window_offsets = np.minimum(
            indices_within_runs(counts) * stride, np.repeat(lengths, counts) - sizes
        )
        starts = np.repeat(lengths_to_offsets(lengths)[:-1], counts) + window_offsets
        padded = np.concatenate([[0], symbols, np.zeros(_WIDTH)]).astype(np.uint8)
        words = np.lib.stride_tricks.sliding_window_view(padded, _WIDTH)[starts]
        words *= np.arange(_WIDTH) <= sizes[:, None]
        words[:, 0] = words[np.arange(len(words)), sizes + 1] = _EDGE
        return words, counts


def insert_random_symbols(
    words: np.ndarray, symbols: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return the words, each with a random one of ``symbols`` inserted between two characters."""
    positions = rng.integers(2, np.maximum(np.count_nonzero(words, axis=1) - 1, 3))[
        :, None
    ]
    columns = np.arange(_WIDTH)
    shifted = np.take_along_axis(words, columns - (columns > positions), axis=1)
    return np.where(
        columns == positions,
        rng.choice(symbols[symbols > _EDGE], positions.shape),
        shifted,
    )


def _join_spaced_letters(
    vocab: pa.StringArray, token_ids: np.ndarray, text_ids: np.ndarray
) -> tuple[pa.StringArray, np.ndarray]:
    """Join runs of single-letter tokens into words and return them with their text indices."""
    letter_positions = np.flatnonzero(pc.utf8_length(vocab).to_numpy()[token_ids] == 1)
    offsets = find_run_offsets(
        letter_positions - np.arange(len(letter_positions)), text_ids[letter_positions]
    )
    is_word = np.diff(offsets) >= _MIN_SPACED_LETTERS
    runs = to_list_array(vocab.take(token_ids[letter_positions]), offsets).filter(
        is_word
    )
    return pc.binary_join(runs, ""), text_ids[letter_positions[offsets[:-1][is_word]]]


def _join_short_tokens(
    vocab: pa.StringArray, token_ids: np.ndarray, text_ids: np.ndarray
) -> Iterator[tuple[pa.StringArray, np.ndarray]]:
    """Yield joined n-grams of short tokens with their text indices: bigrams, trigrams, and so on."""
    lengths = pc.utf8_length(vocab).to_numpy()[token_ids]
    token_ids, text_ids, lengths = (
        column[lengths > 0] for column in (token_ids, text_ids, lengths)
    )
    is_short = lengths <= _SHORT_TOKEN
    can_extend = np.append(is_short[1:] & (text_ids[1:] == text_ids[:-1]), False)
    ends = np.flatnonzero(is_short)
    joined = vocab.take(token_ids[ends])
    for _ in range(_MOST_JOINED - 1):
        joined = joined.filter(can_extend[ends])
        ends = ends[can_extend[ends]] + 1
        joined = pc.binary_join_element_wise(joined, vocab.take(token_ids[ends]), "")
        yield joined, text_ids[ends]
