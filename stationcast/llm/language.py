"""Language identification by lowest cross-entropy under per-language character models."""

from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat_ws,
    count,
    dense_rank,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    xxhash64,
)

from stationcast.llm.arrays import to_list_array
from stationcast.llm.batches import with_kernel_columns, broadcast_model
from stationcast.llm.frames import collect_at_most, uniform
from stationcast.llm.kneser_ney import (
    CODE_POINTS,
    CharacterModel,
    cross_entropies,
    fit_character_models,
    normalise_texts,
)
from stationcast.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
# Languages with fewer sampled documents use all of them for training, with no holdout.
MIN_CALIBRATION_DOCS = 20
# Number of cross-fitting folds. Languages with fewer holdout documents than this are cross-fitted.
FOLDS = 5
# Number of worst-fitting calibration documents used to estimate the tail's decay rate.
TAIL_DOCS = 20
# Text length at which sampling noise and topic contribute equally to cross-entropy variance.
SHORT_TEXT_SYMBOLS = 100
SHARPNESS_GRID = np.geomspace(0.05, 2, 17)

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)
_ENTROPY_SCHEMA = "entropies array<double>, length long"


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for fitting the language identifier.

    Each language samples about `sample_bytes` of whole documents by a hash of their id and text.
    A fraction `calibration_share` is held out, and up to `max_calibration_docs` holdout documents
    calibrate the rejection threshold to a false rejection rate of `false_rejection`.
    """

    order: int = 5
    sample_bytes: int = 10_000_000
    max_grams: int = 1_000_000
    calibration_share: float = 0.15
    max_calibration_docs: int = 20_000
    false_rejection: float = 0.001


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and baseline cross-entropies, with calibration parameters."""

    languages: list[str]
    models: list[CharacterModel]
    order: int
    typical: np.ndarray
    margin: float = np.inf
    sharpness: float = 1.0

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's cross-entropy under every model, and its length in symbols."""
        normalised = normalise_texts(texts, self.order)
        return (
            cross_entropies(normalised, self.models, self.order),
            normalised.gram_counts,
        )

    def excess(self, entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return bits per symbol above the best language's baseline, discounted for short texts."""
        raw_excess = entropies.min(axis=1) - self.typical[entropies.argmin(axis=1)]
        return raw_excess * np.sqrt(lengths / (lengths + SHORT_TEXT_SYMBOLS))

    def judge(self, texts: pa.Array) -> dict:
        """Compute the prediction columns that `identify_language` adds."""
        entropies, lengths = self.measure(texts)
        if not self.languages:
            defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "cross_entropy": None}
            return {
                k: [v] * len(texts) for k, v in (defaults | {"rejected": True}).items()
            }
        is_empty = lengths == 0
        best_idx = np.where(is_empty, len(self.languages), entropies.argmin(axis=1))
        posterior = np.exp(
            _log_posteriors(entropies, lengths, self.sharpness).max(axis=1)
        )
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best_idx),
            "score": np.where(is_empty, 0.0, posterior),
            "cross_entropy": pa.array(entropies.min(axis=1), mask=is_empty),
            "rejected": is_empty | (self.excess(entropies, lengths) > self.margin),
        }


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Return the log posterior of each language for each text.

    Logits scale with the square root of the length because adjacent symbols are not independent.
    """
    entropy_deltas = entropies - entropies.min(axis=1, keepdims=True)
    logits = -sharpness * np.sqrt(lengths)[:, None] * entropy_deltas
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def fit_language_identifier(
    labelled_docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageIdentifier:
    """Fit an identifier on a bounded sample of `labelled_docs` (`doc_id`, `text`, `lang`).

    Rows with a null `lang` or `text` are ignored, and rows are not deduplicated. A language with
    too few documents for a holdout is calibrated by cross-fitting, and one with a single text takes
    its baseline cross-entropy from the other languages.
    """
    sample = materialize(draw_sample(labelled_docs, settings), "language-sample")
    is_holdout = col("aside")
    models = fit_character_models(
        sample.filter(~is_holdout), settings.order, settings.max_grams
    )
    identifier = LanguageIdentifier(
        list(models), list(models.values()), settings.order, np.zeros(len(models))
    )
    if not models:
        return identifier
    return _calibrate(
        identifier, sample.filter(col("lang").isin(list(models))), settings
    )


def identify_language(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add `lang_pred`, `score`, `cross_entropy` and `rejected`, scoring each full text separately.

    `lang_pred` is the language with the lowest cross-entropy, with ties broken by name, and `score`
    is its calibrated probability among the trained languages. `rejected` is true if even that
    language exceeds the rejection threshold. If a text is null or has no letters, or no language
    was trained, the row is rejected as `und`, with score 0 and a null cross-entropy.
    """
    identifier_bc = broadcast_model(docs.sparkSession, identifier)
    return with_kernel_columns(
        docs, lambda texts: identifier_bc.value.judge(texts), _PREDICTION_SCHEMA
    )


def draw_sample(labelled_docs: DataFrame, settings: LanguageSettings) -> DataFrame:
    """Sample documents per language, flagging the calibration holdout in the `aside` column.

    The hash includes the text so that rows with a null or duplicate id are not all sampled together.
    """
    valid_docs = labelled_docs.select("doc_id", "text", "lang").dropna(
        subset=["text", "lang"]
    )
    draw = uniform(col("doc_id"), col("text"))
    lang_stats = valid_docs.groupBy("lang").agg(
        count("*"), F.sum(octet_length("text")), F.min(draw)
    )
    languages = []
    train_cutoffs = []
    sample_cutoffs = []
    for lang, n_docs, n_bytes, min_draw in collect_at_most(
        lang_stats, MAX_LANGUAGES, "languages"
    ):
        rate = min(1.0, settings.sample_bytes / max(n_bytes, 1))
        holdout_share = (
            settings.calibration_share if rate * n_docs >= MIN_CALIBRATION_DOCS else 0.0
        )
        languages.append(lang)
        train_cutoffs.append(max(rate * (1 - holdout_share), min_draw))
        sample_cutoffs.append(max(rate, min_draw))

    def lookup_cutoff(cutoffs: list[float]):
        keys = lit(languages).cast("array<string>")
        values = lit(cutoffs).cast("array<double>")
        return map_from_arrays(keys, values)[col("lang")]

    return valid_docs.filter(draw <= lookup_cutoff(sample_cutoffs)).select(
        "lang",
        "text",
        draw.alias("draw"),
        (draw > lookup_cutoff(train_cutoffs)).alias("aside"),
    )


def _score_holdout(
    identifier: LanguageIdentifier, holdout_docs: DataFrame, settings: LanguageSettings
) -> pa.Table:
    """Return `lang`, `entropies` and `length` for documents held out from training."""
    identifier_bc = broadcast_model(holdout_docs.sparkSession, identifier)
    return (
        with_kernel_columns(
            holdout_docs,
            lambda texts: _to_entropy_columns(*identifier_bc.value.measure(texts)),
            _ENTROPY_SCHEMA,
        )
        .filter(col("length") > 0)
        .select("lang", "entropies", "length", xxhash64("draw").alias("turn"))
        .orderBy("turn", "lang", "entropies")
        .limit(settings.max_calibration_docs)
        .toArrow()
        .drop_columns("turn")
    )


def _cross_fit(
    identifier: LanguageIdentifier,
    train_docs: DataFrame,
    rare_langs: list[str],
    settings: LanguageSettings,
) -> pa.Table:
    """Return out-of-fold scores for `rare_langs`, with the same columns as `_score_holdout`.

    Identical texts share a fold, so a language with only one distinct text produces no rows.
    """
    lang_window = Window.partitionBy("lang").orderBy(xxhash64("text"))
    docs = train_docs.filter(col("lang").isin(rare_langs) & col("text").rlike(r"\p{L}"))
    docs = docs.withColumn("fold", dense_rank().over(lang_window) % FOLDS)
    model_key = concat_ws(":", "fold", "lang")
    other_folds = explode(array_remove(lit(list(range(FOLDS))), col("fold")))
    fold_train_docs = docs.withColumn("fold", other_folds).withColumn("lang", model_key)
    gram_budget = (
        settings.max_grams // len(identifier.languages) * len(rare_langs) * FOLDS
    )
    fold_models = fit_character_models(fold_train_docs, settings.order, gram_budget)
    models_bc = broadcast_model(docs.sparkSession, (identifier, fold_models))

    def score_out_of_fold(texts: pa.Array, model_keys: pa.Array) -> dict:
        base_identifier, models = models_bc.value
        entropies, lengths = base_identifier.measure(texts)
        model_keys = model_keys.to_numpy(zero_copy_only=False)
        for key in set(model_keys):
            row_mask = model_keys == key
            lang_idx = base_identifier.languages.index(key.partition(":")[2])
            fold_entropies, _ = replace(base_identifier, models=[models[key]]).measure(
                texts.filter(row_mask)
            )
            entropies[row_mask, lang_idx] = fold_entropies[:, 0]
        return _to_entropy_columns(entropies, lengths)

    scores = with_kernel_columns(
        docs.filter(model_key.isin(list(fold_models))),
        score_out_of_fold,
        _ENTROPY_SCHEMA,
        model_key,
    )
    return (
        scores.filter(col("length") > 0).select("lang", "entropies", "length").toArrow()
    )


def _to_entropy_columns(entropies: np.ndarray, lengths: np.ndarray) -> dict:
    widths = np.full(len(lengths), entropies.shape[1])
    return {"entropies": to_list_array(entropies.ravel(), widths), "length": lengths}


def _calibrate(
    identifier: LanguageIdentifier, sample: DataFrame, settings: LanguageSettings
) -> LanguageIdentifier:
    scores = _score_holdout(identifier, sample.filter(col("aside")), settings)
    holdout_counts = Counter(scores["lang"].to_pylist())
    if rare_langs := [
        lang for lang in identifier.languages if holdout_counts[lang] < FOLDS
    ]:
        cross_fit_scores = _cross_fit(
            identifier, sample.filter(~col("aside")), rare_langs, settings
        )
        scores = pa.concat_tables([scores, cross_fit_scores])
    # A model trained on a few words fits even its own language badly, so it would accept any text.
    # Cap each baseline at the entropy of a uniform distribution over the language's alphabet.
    uniform_entropies = np.log2([model.symbols for model in identifier.models])
    if not scores.num_rows:
        return replace(identifier, typical=uniform_entropies, margin=0.0)
    lengths = scores["length"].to_numpy()
    entropies = np.stack(scores["entropies"].to_numpy())
    labels = np.array(
        [identifier.languages.index(lang) for lang in scores["lang"].to_pylist()]
    )
    label_indices = np.arange(len(labels)), labels

    label_entropies = entropies[label_indices]
    medians = [
        np.median(label_entropies[labels == i] if i in labels else label_entropies)
        for i in range(len(uniform_entropies))
    ]
    # All languages share sharpness and margin. Use only the holdout rows if there are enough, so
    # that a rare, spurious label cannot skew them.
    calibration_rows = slice(
        holdout_counts.total() if holdout_counts.total() >= FOLDS else None
    )
    sharpness = max(
        SHARPNESS_GRID,
        key=lambda value: _log_posteriors(entropies, lengths, value)[label_indices][
            calibration_rows
        ].sum(),
    )
    baselines = np.minimum(medians, uniform_entropies)
    identifier = replace(identifier, typical=baselines, sharpness=float(sharpness))
    excess = identifier.excess(entropies, lengths)[calibration_rows]
    return replace(
        identifier, margin=_rejection_threshold(excess, settings.false_rejection)
    )


def _rejection_threshold(excess: np.ndarray, false_rejection_rate: float) -> float:
    """Estimate the excess cross-entropy that `false_rejection_rate` of new documents will exceed.

    A new document exceeds the maximum of n samples with probability 1 / (n + 1). If that is above
    the target rate, extrapolate with an exponential tail.
    """
    expected_rejections = (len(excess) + 1) * false_rejection_rate
    if expected_rejections >= 1 or len(excess) == 1:
        return float(np.quantile(excess, 1 - false_rejection_rate, method="higher"))
    tail = np.sort(excess)[-TAIL_DOCS - 1 :]
    return float(tail[-1] - np.mean(tail[1:] - tail[0]) * np.log(expected_rejections))
