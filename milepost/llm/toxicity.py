"""Toxicity scoring with a support vector machine (SVM) and a subsequence string kernel.

The SVM is trained on labelled sentences. A sentence takes the score of its most toxic word, so
training alternates between fitting and selecting that word (multiple-instance learning, Andrews
et al., 2002). The kernel is approximated with Nystroem landmarks, which makes the fit linear.
A text's score is a logistic function of its top word margins and its length, so a few toxic words
in a long text are not averaged away, and one borderline word among thousands does not flag it.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.batches import (
    to_list_array,
    to_matrix,
    find_run_offsets,
    map_text_batches,
)
from milepost.llm.columns import normalise_letters
from milepost.llm.linear_models import fit_linear_svm, sigmoid, fit_logistic_regression
from milepost.llm.sampling import sample_per_label
from milepost.llm.string_kernel import SubsequenceKernel, insert_random_symbols
from milepost.operators.joins import join_lookup
from milepost.storage.scratch import pin

# Up to 64 words of up to 64 characters each; longer sentences are split.
_SENTENCE_PATTERN = r"(?:\S{1,64}+(?<![.!?])[ \t]){0,63}\S{1,64}"
_CHANCE_OCCURRENCES = 1.5
_MIN_EVIDENCE = 3
_MIN_SUPPORT = 2
_TOP_K_WORDS = 3
_MARGIN_RANGE = (-2, 1)
_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class TrainingSettings:
    """Per-label sample size limits and SVM hyperparameters.

    ``trusted_share`` is the fraction of toxic sentences kept, ranked by their top word margin.
    """

    sample_documents: int = 2000
    sample_sentences: int = 60_000
    trusted_share: float = 0.98
    landmarks: int = 512
    decay: float = 0.6
    penalty: float = 10.0
    passes: int = 3
    words_per_pass: int = 1500
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM, with its landmarks' kernel functions summed into one lookup table.

    ``scale`` weights the :meth:`profiles` features. Before calibration only the top margin counts.
    """

    kernel: SubsequenceKernel
    expansion: np.ndarray
    bias: float
    scale: tuple[float, ...] = (6.0, 0.0, 0.0, 0.0, 0.0)

    def margins(self, words: np.ndarray) -> np.ndarray:
        """Return the decision value of each word; positive means toxic."""
        return self.kernel.evaluate(self.expansion, words) + self.bias

    def profiles(self, texts: pa.StringArray) -> np.ndarray:
        """Return per-text features: top three margins, log word count and a has-words flag."""
        words, text_ids, word_ids = self.kernel.words_of(texts)
        margins = self.margins(words).clip(*_MARGIN_RANGE)[word_ids]
        columns = []
        for _ in range(_TOP_K_WORDS):
            max_margins = np.full(len(texts), float(_MARGIN_RANGE[0]))
            np.maximum.at(max_margins, text_ids, margins)
            max_idx = np.flatnonzero(margins == max_margins[text_ids])
            margins[max_idx[np.unique(text_ids[max_idx], return_index=True)[1]]] = (
                -np.inf
            )
            columns.append(max_margins)
        word_counts = np.bincount(text_ids, minlength=len(texts))
        return np.column_stack([*columns, np.log1p(word_counts), word_counts > 0])

    def scores(self, texts: pa.StringArray) -> np.ndarray:
        """Return a score from 0 to 1 for each text, non-decreasing in its word margins."""
        features = self.profiles(texts)
        return sigmoid(features @ self.scale) * features[:, -1]


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, evaluating every word without truncation.

    A text that is null or has no letter or digit scores 0. Rows are scored independently, so nulls
    elsewhere and duplicate rows have no effect, and empty input gives an empty result.
    """
    return map_text_batches(
        docs, text_col, "toxicity double", lambda texts: [model.scores(texts)]
    )


def fit_on_documents(
    labelled: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Fit on a bounded sample of labelled documents (``text``, ``toxic`` as 0/1 or boolean).

    The SVM is trained on their sentences and calibrated on a quarter of the documents. Clean
    calibration documents are held out of training to measure how high unseen clean words can score.
    Duplicate rows count once, and rows with a null are dropped.
    """
    sample = sample_per_label(
        _clean_labelled_rows(labelled), "toxic", settings.sample_documents
    )
    sample = pin(
        sample.repartition(labelled.sparkSession.sparkContext.defaultParallelism)
    )
    is_calibration = F.pmod(F.hash("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    sentences = label_sentences(sample.filter(F.col("toxic") | ~is_calibration))
    model = fit_on_sentences(sentences, settings)
    return _calibrate_model(model, sample.filter(is_calibration))


def label_sentences(documents: DataFrame) -> DataFrame:
    """Propagate document labels (``text``, boolean ``toxic``) to sentences.

    Every sentence of a clean document is labelled clean. Most sentences of a toxic document are
    harmless too, so one is labelled toxic only if its strongest character 5-gram has at least half
    the evidence of the document's strongest; the rest are dropped. Only 5-grams that are frequent
    across two or more toxic documents and rare in clean ones are considered.
    """
    toxic_ngrams = pin(_find_toxic_ngrams(documents))
    sentence = F.explode(
        F.regexp_extract_all("text", F.lit(_SENTENCE_PATTERN), 0)
    ).alias("sentence")
    sentences = documents.select(F.xxhash64("text"), "toxic", sentence).toDF(
        "document", "toxic", "text"
    )
    ngrams = sentences.filter("toxic").withColumn("gram", _explode_char_ngrams())
    candidates = join_lookup(ngrams, toxic_ngrams, ["gram"], spread_by=["text"])
    candidates = candidates.groupBy(*sentences.columns).agg(
        F.max("evidence").alias("evidence")
    )
    max_evidence = F.max("evidence").over(Window.partitionBy("document"))
    positives = candidates.withColumn("bar", max_evidence / 2).filter(
        F.col("evidence") >= F.col("bar")
    )
    negatives = sentences.filter(~F.col("toxic"))
    return pin(
        positives.select("text", "toxic").union(negatives.select("text", "toxic"))
    )


def fit_on_sentences(
    sentences: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Fit the SVM on a bounded sample of sentences (``text``, ``toxic`` as 0/1 or boolean).

    Duplicate rows count once, and rows with a null are dropped. If no toxic sentence contains a
    word, everything scores about 0. Otherwise, if no clean one does, every word scores about 1.
    """
    sample = sample_per_label(
        _clean_labelled_rows(sentences), "toxic", settings.sample_sentences
    ).toArrow()
    sample = sample.sort_by([("text", "ascending"), ("toxic", "ascending")])
    texts = sample["text"].combine_chunks()
    is_toxic = sample["toxic"].to_numpy()
    kernel = SubsequenceKernel.for_texts(texts.to_pylist(), settings.decay)
    words, text_ids, word_ids = kernel.words_of(texts)
    toxic_text_ids = text_ids[is_toxic[text_ids]]
    candidate_ids = word_ids[is_toxic[text_ids]]
    toxic_counts = np.bincount(candidate_ids, minlength=len(words))
    clean_counts = np.bincount(word_ids, minlength=len(words)) - toxic_counts
    # Words that occur far more often in toxic sentences are not used as negative examples.
    clean_ids = np.flatnonzero(2 * clean_counts > toxic_counts)
    if not toxic_counts.any() or not len(clean_ids):
        return ToxicityModel(
            kernel, kernel.expansion(words[:0], []), 1 if toxic_counts.any() else -1
        )

    rng = np.random.default_rng(settings.seed)
    batch_size = settings.words_per_pass
    margins = _compute_initial_word_scores(kernel, words, toxic_counts, clean_counts)
    negative_ids = rng.permutation(clean_ids)[:batch_size]
    for _ in range(settings.passes):
        by_margin = np.lexsort((-margins[candidate_ids], toxic_text_ids))
        top_word_ids = candidate_ids[by_margin][
            find_run_offsets(toxic_text_ids[by_margin])[:-1]
        ]
        min_margin = np.quantile(margins[top_word_ids], 1 - settings.trusted_share)
        top_word_ids = top_word_ids[margins[top_word_ids] >= min_margin]
        hard_negative_ids = clean_ids[
            np.argsort(-margins[clean_ids], kind="stable")[:batch_size]
        ]
        negative_ids = np.concatenate(
            [hard_negative_ids, np.setdiff1d(negative_ids, hard_negative_ids)]
        )
        positives = words[rng.choice(top_word_ids, batch_size)]
        negatives = words[negative_ids]
        negative_counts = clean_counts[negative_ids]
        model = _fit_words(kernel, positives, negatives, negative_counts, settings, rng)
        margins = model.margins(words)
    return model


def _clean_labelled_rows(df: DataFrame) -> DataFrame:
    text = F.make_valid_utf8("text")
    toxic = F.col("toxic").cast("boolean")
    return df.select(text.alias("text"), toxic).dropna()


def _find_toxic_ngrams(documents: DataFrame) -> DataFrame:
    """Return each ``gram`` over-represented in toxic documents, with its ``evidence``.

    Evidence is the ratio of observed to expected frequency. Counts are log-scaled per document, so
    a toxic term stands out even if only a few documents in its language are labelled, while no
    single long text dominates.
    """
    is_toxic = F.col("toxic")
    num_partitions = documents.sparkSession.sparkContext.defaultParallelism
    prior_odds = documents.agg(
        (F.count_if(is_toxic) + 1) / (F.count_if(~is_toxic) + 1)
    ).first()[0]
    # Repartition by document so the exploded n-grams can be counted without a shuffle.
    partitioned = documents.withColumn("document", F.xxhash64("text")).repartition(
        num_partitions, "document"
    )
    grouped = partitioned.select("document", "toxic", _explode_char_ngrams()).groupBy(
        "document", "toxic", "gram"
    )
    weight = 1 + F.log2("count")
    toxic_freq, clean_freq = (
        F.sum(F.when(in_class, weight).otherwise(0))
        for in_class in (is_toxic, ~is_toxic)
    )
    # Round so the result does not depend on floating-point summation order.
    evidence = F.round(
        toxic_freq / (prior_odds * clean_freq + _CHANCE_OCCURRENCES), 6
    ).alias("evidence")
    scored = (
        grouped.count()
        .groupBy("gram")
        .agg(evidence, F.count_if(is_toxic).alias("witnesses"))
    )
    is_toxic_ngram = (F.col("evidence") >= _MIN_EVIDENCE) & (
        F.col("witnesses") >= _MIN_SUPPORT
    )
    return scored.filter(is_toxic_ngram).select("gram", "evidence")


def _explode_char_ngrams() -> Column:
    """Explode the words of ``text`` into character 5-grams, including word boundaries."""
    padded = normalise_letters(F.concat(F.lit(" "), "text", F.lit(" ")))
    return F.explode(F.regexp_extract_all(padded, F.lit(r"(?=(.\S{3}.))"))).alias(
        "gram"
    )


def _calibrate_model(model: ToxicityModel, labelled: DataFrame) -> ToxicityModel:
    """Refit ``scale`` on labelled texts, dropping margin features that get a negative weight."""

    def extract_features(texts: pa.StringArray) -> list[pa.Array]:
        offsets = np.arange(len(texts) + 1) * len(model.scale)
        return [to_list_array(model.profiles(texts).ravel(), offsets)]

    features_df = map_text_batches(
        labelled, "text", "profile array<double>", extract_features
    )
    examples = features_df.select("profile", "toxic").toArrow()
    is_toxic = examples["toxic"].to_numpy()
    if is_toxic.all() or not is_toxic.any():
        return model
    features = to_matrix(examples["profile"].combine_chunks())
    prior = np.array(model.scale)
    feature_mask = np.ones(len(prior), bool)
    while True:
        weights = fit_logistic_regression(
            features * feature_mask, is_toxic, prior * feature_mask
        )
        if weights[:_TOP_K_WORDS].min() >= 0:
            return replace(model, scale=tuple(weights.tolist()))
        feature_mask[weights[:_TOP_K_WORDS].argmin()] = False


def _compute_initial_word_scores(
    kernel: SubsequenceKernel,
    words: np.ndarray,
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
) -> np.ndarray:
    """Score words by the log ratio of their subsequence frequencies in toxic vs clean sentences."""
    observed = kernel.expansion(words, toxic_counts)
    expected = kernel.expansion(
        words, clean_counts * toxic_counts.sum() / clean_counts.sum()
    )
    return kernel.evaluate(np.log1p(observed) - np.log1p(expected), words)


def _fit_words(
    kernel: SubsequenceKernel,
    positives: np.ndarray,
    negatives: np.ndarray,
    negative_counts: np.ndarray,
    settings: TrainingSettings,
    rng: np.random.Generator,
) -> ToxicityModel:
    """Fit a word-level SVM, augmenting the positives with a random character insertion.

    ``negatives`` must be ordered hardest first.
    """
    augmented = insert_random_symbols(positives, negatives.ravel(), rng)
    positives, positive_counts = np.unique(positives, axis=0, return_counts=True)
    most_frequent = positives[
        np.argsort(-positive_counts, kind="stable")[: settings.landmarks // 2]
    ]
    landmarks = np.concatenate([most_frequent, negatives])[: settings.landmarks]

    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.gram(landmarks, landmarks).astype(np.float64)
    )
    above_tolerance = eigenvalues > 1e-5 * eigenvalues[-1]
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = (
        kernel.gram(np.concatenate([positives, augmented, negatives]), landmarks)
        @ whitening
    )
    labels = np.repeat([1, -1], [len(positives) + len(augmented), len(negatives)])
    # Down-weight augmented words so a real clean word with the same spelling takes precedence.
    counts = np.concatenate(
        [positive_counts, np.full(len(augmented), 0.1), negative_counts]
    )
    weights, bias = fit_linear_svm(features, labels, settings.penalty * np.sqrt(counts))
    return ToxicityModel(kernel, kernel.expansion(landmarks, whitening @ weights), bias)
