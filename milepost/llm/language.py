"""Compression-based language identification.

A text compresses best with a dictionary built from its own language. Each language's model is a
zstandard raw-content dictionary, which is simply sample text in that language.
"""

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.batches import lengths_to_offsets, segment_sums, map_text_batches
from milepost.llm.columns import normalise_letters
from milepost.llm.sampling import sample_per_label

UNDETERMINED = "und"
MIN_MARGIN = 0.01

_MAX_LANGUAGES = 256
_EXCERPT_CHARACTERS = 256
# In longer frames, back-references within the text would outweigh dictionary matches.
_FRAME_BYTES = 2048
# zstd skips a frame's last bytes when matching and stores tiny frames raw. Padding prevents both.
_PADDING = bytes(32)


def fit_dictionaries(
    labelled_docs: DataFrame,
    sample_rows: int = 1000,
    dictionary_bytes: int = 256 * 1024,
) -> dict[str, bytes]:
    """Build a dictionary for each ``lang`` from excerpts of up to ``sample_rows`` of its texts.

    Excerpts are selected round-robin across the sampled texts. Duplicates count once, and rows with
    a null ``lang`` or no letters are ignored. Raises ``ValueError`` for more than 256 languages.
    """
    valid_docs = labelled_docs.filter(F.col("text").rlike(r"\p{L}")).select(
        "lang", "text"
    )
    excerpt_pattern = F.lit(f".{{1,{_EXCERPT_CHARACTERS}}}")
    excerpt_array = F.array_distinct(
        F.regexp_extract_all(normalise_letters(F.col("text")), excerpt_pattern, 0)
    )
    excerpts = sample_per_label(valid_docs, "lang", sample_rows).select(
        "lang",
        F.xxhash64("text").alias("origin"),
        F.explode(excerpt_array).alias("excerpt"),
    )
    excerpt_hash = F.xxhash64("excerpt")
    rank_in_doc = F.row_number().over(
        Window.partitionBy("lang", "origin").orderBy(excerpt_hash)
    )
    rank_in_lang = F.row_number().over(
        Window.partitionBy("lang").orderBy("turn", excerpt_hash)
    )
    ranked = excerpts.withColumn("turn", rank_in_doc).withColumn("place", rank_in_lang)
    selected = ranked.filter(
        (F.col("place") - 1) * _EXCERPT_CHARACTERS < dictionary_bytes
    )
    content = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "excerpt"))).excerpt, " "
    )
    languages = (
        selected.groupBy("lang").agg(content).orderBy("lang").take(_MAX_LANGUAGES + 1)
    )
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(
            f"more than {_MAX_LANGUAGES} values of lang: these are not languages"
        )
    return {lang: text.encode()[:dictionary_bytes] for lang, text in languages}


def with_language(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``lang_margin`` and ``lang_rejected``, computed from the full ``text``.

    The prediction is the language with the smallest compressed size; ties go to the first. The
    margin, from 0 to 1, is the fraction of bytes saved relative to the runner-up, or 1 if there is
    none. Texts below ``min_margin``, such as junk or an even mix of languages, are rejected.

    Texts that are null or have no letters are labelled ``und`` with margin 0 and rejected, as are
    all texts if ``dictionaries`` is empty. Rows are classified independently, so nulls elsewhere
    and duplicate rows do not affect predictions. Empty input returns an empty result.
    """

    def classify(texts: pa.StringArray) -> list[np.ndarray]:
        best_indices, margins = _select_best_dictionary(
            _compute_compressed_sizes(texts, list(dictionaries.values()))
        )
        languages = np.array([*dictionaries, UNDETERMINED], object)
        return [
            languages[best_indices],
            margins,
            (best_indices < 0) | (margins < min_margin),
        ]

    normalised_text = F.when(
        F.col("text").rlike(r"\p{L}"), normalise_letters(F.col("text"))
    )
    schema = "lang_pred string, lang_margin double, lang_rejected boolean"
    return map_text_batches(docs, normalised_text, schema, classify)


def _select_best_dictionary(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the best dictionary (-1 if none) and its margin for each text."""
    best_indices = np.full(len(sizes), -1)
    margins = np.zeros(len(sizes))
    is_scored = sizes.any(axis=1)
    if is_scored.any():
        ranked = np.sort(sizes[is_scored], axis=1)
        best_indices[is_scored] = sizes[is_scored].argmin(axis=1)
        margins[is_scored] = (
            1 - ranked[:, 0] / ranked[:, 1] if ranked.shape[1] > 1 else 1
        )
    return best_indices, margins


def _compute_compressed_sizes(
    texts: pa.StringArray, dictionaries: list[bytes]
) -> np.ndarray:
    """Return each text's compressed size in bytes per dictionary, or 0 for an empty text."""
    frames, frame_counts = [], []
    for data in texts.cast(pa.binary()).to_pylist():
        starts = range(0, len(data), _FRAME_BYTES)
        frames += [
            b" " + data[start : start + _FRAME_BYTES] + _PADDING for start in starts
        ]
        frame_counts.append(len(starts))
    sizes = np.zeros((len(texts), len(dictionaries)), np.int64)
    for i, content in enumerate(dictionaries):
        compress = _build_compressor(content).compress
        sizes[:, i] = segment_sums(
            [len(compress(frame)) for frame in frames], lengths_to_offsets(frame_counts)
        )
    return sizes


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Use the same parameters for every language, regardless of dictionary size.
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=20,
        hash_log=18,
        chain_log=18,
        search_log=3,
        min_match=5,
        write_content_size=0,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
