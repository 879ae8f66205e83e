"""Hierarchical language identification: predict the language family, then the language within it.

The features that separate German from French differ from those that separate it from Dutch. One-vs-rest
linear SVMs therefore select the family, and one-vs-one SVMs vote on the language within that family. All
classifiers use the hashed character n-grams of the full text as features.
"""

import sys
import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.columns import col
from vitrine.llm.rows import packed, unpack_row
from vitrine.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

UNDETERMINED = "und"

# ISO 639-1 codes of easily confused languages. Any other label is treated as its own family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "turkic": "az kk ky tk tr tt uz",
    "iranian": "fa ku ps tg",
    "indo-aryan": "bn hi mr ne pa ur",
    "malayic": "id ms",
}

MAX_NGRAM_LENGTH = 4
# Must not exceed 16, because training examples store their feature indices as uint16.
FEATURE_BITS = 15
MAX_LANGUAGES = 1000

_MISFIT_COST, _EPOCHS, _TOLERANCE = 1.0, 20, 0.02
# A text that lies on an SVM's margin gets odds of about 50 to 1.
_LOG_ODDS_PER_MARGIN = 4.0
_MARK, _LETTER = 1, 2

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Language labels grouped by family, and weight matrices with one column per classifier.

    `duel_weights` holds one matrix of one-vs-one weights per family, with language pairs in `combinations` order.
    """

    families: tuple[tuple[str, ...], ...]
    family_weights: np.ndarray
    duel_weights: tuple[np.ndarray, ...]
    character_kinds: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the predicted language and its score: family confidence times within-family confidence."""
        indices, values = _extract_features(text, self.character_kinds)
        if not len(indices) or not self.families:
            return UNDETERMINED, 0.0
        margins = values @ self.family_weights[indices]
        family = int(margins.argmax())
        languages = self.families[family]
        pairwise_margins = np.zeros((len(languages), len(languages)))
        for (i, j), margin in zip(
            combinations(range(len(languages)), 2),
            values @ self.duel_weights[family][indices],
        ):
            pairwise_margins[i, j], pairwise_margins[j, i] = margin, -margin
        best_idx = np.lexsort(
            (pairwise_margins.sum(axis=1), (pairwise_margins > 0).sum(axis=1))
        )[-1]
        return languages[best_idx], _confidence(
            (margins[family] - margins) / 2
        ) * _confidence(pairwise_margins[best_idx])


def _confidence(margins: np.ndarray) -> float:
    """Return the softmax probability of the predicted class, given its margin over every class, including itself."""
    return float(1 / np.exp(-_LOG_ODDS_PER_MARGIN * margins).sum())


def train_language_model(
    labelled_df: DataFrame,
    *,
    examples: int = 6000,
    families: Mapping[str, str] = FAMILIES,
    seed: int = 0,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a model on at most `examples` full texts, sampled by hash with an equal quota per label.

    Every label gets at least one example. Each classifier is trained in its own task, and only the weights
    are collected. Rows with a null label or no letters are ignored. If no rows remain, the model is empty.
    """
    text = F.make_valid_utf8(col(text_column))
    valid_df = labelled_df.select(
        col(label_column).cast("string").alias("lang"), text.alias("text")
    )
    valid_df = valid_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    valid_df = valid_df.withColumn(
        "draw", F.xxhash64(F.lit(seed), "text") / 2.0**64 + 0.5
    )
    label_stats = (
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"), F.min("draw"))
        .limit(MAX_LANGUAGES + 1)
    )
    label_stats = sorted(label_stats.collect())
    if len(label_stats) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_column!r} has more than {MAX_LANGUAGES} values; is it a language label?"
        )

    groups = _group_by_family([lang for lang, _, _ in label_stats], families)
    label_maps = [
        {lang: lang_group is group for lang_group in groups for lang in lang_group}
        for group in groups
    ]
    label_maps += [
        {first: True, second: False}
        for group in groups
        for first, second in combinations(group, 2)
    ]
    weights = np.zeros((1 << FEATURE_BITS, len(label_maps)), np.float32)
    if len(label_stats) > 1:
        fitted = _fit_classifiers(
            _sample_examples(
                valid_df, label_stats, max(1, examples // len(label_stats))
            ),
            label_maps,
        )
        for classifier_id, coefficients in zip(fitted["contest"], fitted["weights"]):
            weights[:, classifier_id.as_py()] = coefficients.values.to_numpy()

    end_offsets = np.cumsum(
        [len(groups), *(len(group) * (len(group) - 1) // 2 for group in groups)]
    )
    family_weights, *pairwise_weights = map(
        np.ascontiguousarray, np.hsplit(weights, end_offsets[:-1])
    )
    return LanguageModel(
        groups, family_weights, tuple(pairwise_weights), _build_char_class_table()
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred` and a confidence `score` between 0 and 1, computed solely from each row's full text.

    Texts that are null or contain no letters get `und` and 0, as do all texts if the model is empty. Rows
    are scored independently, so duplicates get the same result and empty input gives empty output. Ties
    between families resolve to the first. Within a family, languages are ranked by one-vs-one votes, then by
    summed margin, and remaining ties resolve to the later label. Existing output columns are overwritten.
    """

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [model.predict(text.as_py()) for text in texts]
        return pa.array(
            predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
        )

    # Marked nondeterministic only to stop a downstream filter from evaluating the UDF a second time.
    predictions_df = packed(
        docs, guess=predict.asNondeterministic()(F.make_valid_utf8(col(text_column)))
    )
    return unpack_row(
        predictions_df, lang_pred=F.col("guess.lang"), score=F.col("guess.score")
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose language is identified with a confidence of at least `min_score`, unchanged.

    Texts with no letters are always dropped. If the model is empty, all other rows are kept.
    """
    if not model.families:
        return docs.filter(col(text_column).rlike(r"\p{L}"))
    scored_df = identify_language(packed(docs, text=col(text_column)), model)
    return unpack_row(
        scored_df.filter(
            (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
        )
    )


def _group_by_family(
    languages: list[str], families: Mapping[str, str]
) -> tuple[tuple[str, ...], ...]:
    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    groups = {}
    for language in languages:
        code = language.lower().replace("_", "-").partition("-")[0]
        groups.setdefault(family_by_code.get(code, code), []).append(language)
    return tuple(map(tuple, groups.values()))


@cache
def _build_char_class_table() -> np.ndarray:
    classes = {"L": _LETTER, "M": _MARK}
    return np.array(
        [
            classes.get(unicodedata.category(chr(code))[0], 0)
            for code in range(sys.maxunicode + 1)
        ],
        np.uint8,
    )


def _extract_features(text: str | None, char_class_table: np.ndarray) -> Features:
    """Return the square roots of the relative frequencies of hashed n-grams as a sparse unit vector.

    Each run of characters other than letters and marks is first collapsed to a single space.
    """
    code_points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), "<u4")
    char_classes = char_class_table[code_points]
    if char_classes.max() < _LETTER:
        return np.empty(0, np.int32), np.empty(0, np.float32)
    in_word = char_classes > 0
    code_points = np.where(in_word, code_points, ord(" "))[
        in_word | np.append(True, in_word[:-1])
    ]
    ngram_hashes = np.zeros_like(code_points)
    buckets = []
    for offset in range(MAX_NGRAM_LENGTH):
        ngram_hashes = (
            ngram_hashes[: len(code_points) - offset] + code_points[offset:]
        ) * np.uint32(0x9E3779B1)
        buckets.append(ngram_hashes >> (32 - FEATURE_BITS))
    counts = np.bincount(bucket_ids := np.concatenate(buckets))
    indices = np.flatnonzero(counts > 0)
    return indices, np.sqrt(counts[indices] / len(bucket_ids)).astype(np.float32)


def _sample_examples(valid_df: DataFrame, label_stats: list, quota: int) -> DataFrame:
    """Return features for the `quota` distinct texts with the lowest sampling hash (`draw`) in each language.

    A per-language hash threshold filters out nearly all other texts during the scan, before any shuffle.
    """
    thresholds = {
        lang: max(1.25 * quota / max(n_distinct, 1), min_hash)
        for lang, n_distinct, min_hash in label_stats
    }
    threshold = F.create_map(
        *(F.lit(part) for entry in thresholds.items() for part in entry)
    )[F.col("lang")]
    candidates_df = valid_df.filter(F.col("draw") <= threshold).dropDuplicates(
        ["lang", "draw"]
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    char_class_table = _build_char_class_table()

    @F.arrow_udf("indices binary, values binary")
    def featurize(texts: pa.Array) -> pa.Array:
        vectors = (_extract_features(text.as_py(), char_class_table) for text in texts)
        serialized = [
            (i.astype(np.uint16).tobytes(), v.astype(np.float16).tobytes())
            for i, v in vectors
        ]
        return pa.array(
            serialized, pa.struct({"indices": pa.binary(), "values": pa.binary()})
        )

    features_df = candidates_df.select(
        "lang", "draw", featurize("text").alias("features")
    )
    return (
        features_df.withColumn("place", rank)
        .filter(F.col("place") <= quota)
        .select("lang", "draw", "features.*")
    )


def _fit_classifiers(
    examples: DataFrame, label_maps: list[dict[str, bool]]
) -> pa.Table:
    """Fit one binary classifier per label map, which marks each language it trains on as positive or negative."""
    labels = [
        {"contest": classifier_id, "lang": lang, "positive": is_positive}
        for classifier_id, label_map in enumerate(label_maps)
        for lang, is_positive in label_map.items()
    ]
    train_df = examples.join(
        F.broadcast(
            examples.sparkSession.createDataFrame(pa.Table.from_pylist(labels))
        ),
        "lang",
    )
    return (
        train_df.groupBy("contest")
        .applyInArrow(_fit_linear_svm, "contest long, weights array<float>")
        .toArrow()
    )


def _fit_linear_svm(examples: pa.Table) -> pa.Table:
    """Fit a linear SVM with squared hinge loss using dual coordinate descent (Hsieh et al. 2008)."""
    row_order = pc.sort_indices(
        examples, [("draw", "ascending"), ("lang", "ascending")]
    ).to_numpy()
    vectors = [
        (
            np.frombuffer(indices.as_buffer(), np.uint16),
            np.frombuffer(values.as_buffer(), np.float16),
        )
        for indices, values in zip(examples["indices"], examples["values"])
    ]
    labels = np.where(examples["positive"].to_numpy(), 1.0, -1.0)
    # Balance the classes so that both have the same total weight, regardless of their example counts.
    damping = (
        np.where(labels > 0, (labels > 0).mean(), (labels < 0).mean()) / _MISFIT_COST
    )
    weights = np.zeros(1 << FEATURE_BITS)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        prev_duals = duals.copy()
        for row in rng.permutation(row_order):
            indices, values = vectors[row][0], vectors[row][1].astype(float)
            gradient = (
                labels[row] * (weights[indices] @ values)
                - 1
                + damping[row] * duals[row]
            )
            if delta := max(-duals[row], -gradient / (1 + damping[row])):
                duals[row] += delta
                weights[indices] += delta * labels[row] * values
        if np.abs(duals - prev_duals).max() < _TOLERANCE:
            break
    return pa.table(
        {"contest": examples["contest"][:1], "weights": [weights.astype(np.float32)]}
    )
