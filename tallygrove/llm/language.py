"""Two-stage language identification: predict the family, then the language within it.

Families are classified by one-vs-rest linear support vector machines (SVMs). Closely related
languages differ in few features, so each pair within a family gets a one-vs-one classifier, and
the language with the most votes is chosen. Features are hashed byte n-grams of the words in the
full text. Each classifier is fitted in its own task, on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from tallygrove.llm.arrays import find_runs, iter_text_blocks
from tallygrove.session import share
from tallygrove.sources.tables import create_local_table

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
# ISO 639-1 codes of closely related languages. Any other code forms a family of its own.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "indo_aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}
FEATURE_BITS = 16
MAX_CLASSIFIERS = 512
BLOCK_BYTES = 2**18
EPOCHS = 8
SNIPPETS_PER_TEXT = 12
SNIPPET_WORDS = 4
# Maps ASCII digits, punctuation and whitespace to a space, and leaves word bytes unchanged.
WORD_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

LanguageSplit = tuple[tuple[str, ...], tuple[str, ...]]


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages by family, and the SVM weights for each split into positive and negative languages."""

    families: dict[str, tuple[str, ...]]
    machines: dict[LanguageSplit, np.ndarray]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        rows, features, values = _extract_features(texts)
        predictions = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))

        def compute_margins(split, entries=slice(None)):
            if split not in self.machines:
                return np.ones(len(texts))
            return np.bincount(
                rows[entries],
                self.machines[split][features[entries]] * values[entries],
                len(texts),
            )

        if self.families:
            family_margins = np.array(
                [compute_margins(split) for split in _one_vs_rest_splits(self.families)]
            )
            best_family_idx = np.where(
                texts.is_valid().to_numpy(zero_copy_only=False),
                family_margins.argmax(axis=0),
                -1,
            )
            for family_idx, (family, languages) in enumerate(self.families.items()):
                in_family = best_family_idx == family_idx
                if not in_family.any():
                    continue
                entries = np.flatnonzero(in_family[rows])
                pairwise_margins = np.full(
                    (len(languages), len(languages), in_family.sum()), np.inf
                )
                for (a, lang_a), (b, lang_b) in combinations(enumerate(languages), 2):
                    pairwise_margins[a, b] = compute_margins(
                        ((lang_a,), (lang_b,)), entries
                    )[in_family]
                    pairwise_margins[b, a] = -pairwise_margins[a, b]
                min_pairwise_probs = _margin_to_probability(
                    pairwise_margins.min(axis=1)
                )
                best_lang_idx = (
                    (pairwise_margins > 0).sum(axis=1) + min_pairwise_probs / 2
                ).argmax(axis=0)
                predictions[0, in_family], predictions[1, in_family] = (
                    np.array(languages, object)[best_lang_idx],
                    family,
                )
                scores[in_family] = (
                    _margin_to_probability(family_margins[family_idx, in_family])
                    * min_pairwise_probs[best_lang_idx, np.arange(len(best_lang_idx))]
                )
        columns = [
            pa.array(predictions[0], pa.string()),
            pa.array(scores),
            pa.array(predictions[1], pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "family"])


def fit_language_model(
    labelled: DataFrame,
    sample_size: int = 1000,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Fit a model on `text` and `lang`. Each classifier uses at most `sample_size` full texts per class.

    Sampling is based on text hashes, so it does not depend on partitioning, and duplicates count
    once. Rows with a null language or no letters are ignored.
    """
    examples = labelled.filter(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    examples = examples.selectExpr(
        "STRING(lang) AS lang", "text", "xxhash64(text) AS draw"
    )
    cutoffs = _sample_cutoffs(examples, sample_size)

    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    observed_families: dict[str, tuple[str, ...]] = {}
    for language in sorted(cutoffs):
        family = family_by_language.get(language, language)
        observed_families[family] = (*observed_families.get(family, ()), language)
    splits = [split for split in _one_vs_rest_splits(observed_families) if all(split)]
    splits += [
        ((a,), (b,))
        for languages in observed_families.values()
        for a, b in combinations(languages, 2)
    ]
    if max(len(splits), len(cutoffs)) > MAX_CLASSIFIERS:
        raise ValueError(
            f"These languages need more than the {MAX_CLASSIFIERS} machines that may be broadcast"
        )
    if not splits:
        return LanguageModel(observed_families, {})

    class_assignments = create_local_table(
        labelled.sparkSession,
        [
            (classifier_id, sign, language, cutoffs[language])
            for classifier_id, split in enumerate(splits)
            for sign, class_languages in zip((1, -1), split, strict=True)
            for language in class_languages
        ],
        StructType.fromDDL("machine int, sign int, lang string, cutoff long"),
    )
    candidates = (
        examples.join(broadcast(class_assignments), "lang")
        .filter("draw <= cutoff")
        .distinct()
    )
    # Sample round-robin across the languages in a class, so that rare languages stay represented.
    ranked = candidates.withColumn(
        "turn", row_number().over(Window.partitionBy("machine", "lang").orderBy("draw"))
    )
    rank_in_class = row_number().over(
        Window.partitionBy("machine", "sign").orderBy("turn", "lang")
    )
    sample = ranked.withColumn("place", rank_in_class).filter(
        col("place") <= sample_size
    )
    partitioned = sample.repartitionById(len(splits), "machine")
    fitted = (
        partitioned.groupBy("machine")
        .applyInArrow(_fit_svm, "machine int, weights binary")
        .collect()
    )
    return LanguageModel(
        observed_families,
        {
            splits[classifier_id]: np.frombuffer(data, np.float32)
            for classifier_id, data in fitted
        },
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred`, its `score` (0 to 1) and its `family`, based only on `text`.

    The score is the family confidence times the predicted language's lowest pairwise confidence;
    text in an unseen script scores about 0.5 at most. Ties break alphabetically by language code.
    A null text, a text with no letters or an empty model gives `und` and 0. All rows are preserved.
    """
    broadcast_model = share(docs.sparkSession, model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            broadcast_model.value.predict, iter_text_blocks(batches, BLOCK_BYTES)
        )

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on its result.
    predict_udf = arrow_udf(
        predict, "lang_pred string, score double, family string"
    ).asNondeterministic()
    predicted = docs.withColumn(
        "lang_pred", predict_udf(when(col("text").rlike(LETTER_PATTERN), col("text")))
    )
    return predicted.withColumns(
        {name: col(f"lang_pred.{name}") for name in ("lang_pred", "score", "family")}
    )


def _sample_cutoffs(examples: DataFrame, sample_size: int) -> dict[str, int]:
    """Return a hash cutoff per language that selects somewhat more than `sample_size` distinct texts."""
    counts = (
        examples.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .limit(MAX_CLASSIFIERS + 1)
        .collect()
    )
    target_size = sample_size * 5 // 4 + 30
    return {
        language: min(2**64 * target_size // count, 2**64 - 1) - 2**63
        for language, count in counts
    }


def _one_vs_rest_splits(families: Mapping[str, tuple[str, ...]]) -> list[LanguageSplit]:
    languages = [language for members in families.values() for language in members]
    return [
        (members, tuple(other for other in languages if other not in members))
        for members in families.values()
    ]


def _margin_to_probability(margins: np.ndarray) -> np.ndarray:
    """Convert margins to probability estimates under the squared hinge loss."""
    return np.clip((1 + margins) / 2, 0, 1)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse unit-norm rows: square roots of the relative frequencies of within-word byte 2-, 3- and 4-grams."""
    padded = [b" %b " % text.lower().encode() for text in _decode_strings(texts)]
    data = np.frombuffer(
        b"".join([*padded, b"   "]).translate(WORD_BYTE_TABLE), np.uint8
    )
    windows = np.ndarray(len(data) - 3, "<u4", data, strides=1).copy()
    in_word = data != 32
    row_bits = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << FEATURE_BITS, list(map(len, padded))
    )
    ngram_masks = {
        2: in_word[:-3] | in_word[1:-2],
        3: in_word[1:-2],
        4: in_word[1:-2] & in_word[2:-1],
    }
    flat_indices = [
        (
            row_bits
            | (windows & (256**order - 1)) * np.uint32(0x9E3779B1)
            >> (32 - FEATURE_BITS)
        )[mask]
        for order, mask in ngram_masks.items()
    ]
    flat_indices = np.sort(np.concatenate(flat_indices))
    starts, counts = find_runs(flat_indices)
    flat_indices = flat_indices[starts].astype(np.intp)
    rows = flat_indices >> FEATURE_BITS
    return (
        rows,
        flat_indices & (2**FEATURE_BITS - 1),
        np.sqrt(counts / np.bincount(rows, counts)[rows]),
    )


def _decode_strings(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in pc.fill_null(texts.cast(pa.large_binary()), b"").to_pylist()
    ]


def _fit_svm(sample: pa.Table) -> pa.Table:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    The sample is augmented with short snippets of each text, so that one- or two-word texts are also recognised.
    """
    rng = np.random.default_rng(0)
    sample = sample.sort_by([("sign", "ascending"), ("place", "ascending")])
    examples = []
    for text, sign in zip(
        _decode_strings(sample["text"]), sample["sign"].to_pylist(), strict=True
    ):
        words = text.split()
        starts, lengths = (
            rng.integers(len(words), size=SNIPPETS_PER_TEXT),
            rng.integers(SNIPPET_WORDS, size=SNIPPETS_PER_TEXT) + 1,
        )
        snippets = [
            " ".join(words[start:stop])
            for start, stop in zip(starts, starts + lengths, strict=True)
        ]
        rows, features, values = _extract_features(pa.array([text, *snippets]))
        features, values = features.astype(np.uint16), (sign * values).astype(
            np.float32
        )
        examples += [
            (features[a:b], values[a:b])
            for a, b in pairwise([*find_runs(rows)[0], len(rows)])
        ]

    weights = np.zeros(2**FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    ridge = 0.5
    for _ in range(EPOCHS):
        for i in rng.permutation(len(examples)).tolist():
            features, values = examples[i]
            gradient = float(weights.take(features) @ values) - 1 + ridge * duals[i]
            if step := max(-gradient / (1 + ridge), -duals[i]):
                duals[i] += step
                weights[features] += step * values
    return pa.table({"machine": sample["machine"][:1], "weights": [weights.tobytes()]})
