"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are fitted on a bounded sample: each shard
runs FTRL-Proximal (McMahan et al., KDD 2013) in parallel, with an L1 penalty that leaves most weights at exactly 0,
and Spark averages the results. The softmax temperature is then calibrated on a held-out part of the sample.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.llm.corpus import to_valid_utf8
from waymark.runtime import stored

UNDETERMINED_LANGUAGE = "und"
NUM_FEATURES = 2**16
MAX_NGRAM_LENGTH = 3
MAX_LANGUAGES = 256

_SPARSE_VECTOR_DTYPE = np.dtype([("feature", "<u2"), ("value", "<f4")])
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SHARD_ROWS = 1000
_CALIBRATION_MODULUS = 5
_TEMPERATURE_GRID = np.geomspace(0.05, 20, 121)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed character 1- to 3-grams of the lowercased text and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    ngrams = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + code_points[offset:]
        ) * _HASH_MULTIPLIER
        ngrams.append((hashes >> 16).astype(np.uint16))
    features = np.sort(np.concatenate(ngrams), kind="stable")
    boundaries = np.flatnonzero(
        np.concatenate([[True], features[1:] != features[:-1], [True]])
    )
    return features[boundaries[:-1]], boundaries[1:] - boundaries[:-1]


def tf_idf(text: str, idf: np.ndarray) -> np.ndarray:
    """Convert a text to an L2-normalized sparse TF-IDF vector with log-scaled term frequencies."""
    features, counts = count_ngrams(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    vector = np.empty(len(features), _SPARSE_VECTOR_DTYPE)
    vector["feature"], vector["value"] = features, values / np.sqrt(
        np.square(values).sum()
    )
    return vector


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


@dataclass(frozen=True)
class FtrlOptimiser:
    """Follow-the-regularised-leader optimiser with per-weight learning rates and elastic-net penalties `l1`, `l2`."""

    alpha: float = 2.0
    beta: float = 0.2
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3

    def _weights(self, z: np.ndarray, sq_grad_sum: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(sq_grad_sum)) / self.alpha + self.l2
        )

    def fit(
        self, vectors: Sequence[np.ndarray], labels: Sequence[int], num_classes: int
    ) -> np.ndarray:
        """Train for `epochs` passes over the examples, in order, and return the (feature, class) weight matrix."""
        all_z, all_sq_grad_sums = np.zeros((2, NUM_FEATURES, num_classes), np.float32)
        for vector, label in list(zip(vectors, labels)) * self.epochs:
            features = vector["feature"]
            values = vector["value"]
            z = all_z.take(features, axis=0)
            sq_grad_sum = all_sq_grad_sums.take(features, axis=0)
            weights = self._weights(z, sq_grad_sum)
            error = np.exp(_log_softmax(values @ weights))
            error[label] -= 1
            gradient = np.outer(values, error)
            new_sq_grad_sum = sq_grad_sum + np.square(gradient)
            all_z[features] = (
                z
                + gradient
                - (np.sqrt(new_sq_grad_sum) - np.sqrt(sq_grad_sum))
                / self.alpha
                * weights
            )
            all_sq_grad_sums[features] = new_sq_grad_sum
        return self._weights(all_z, all_sq_grad_sums)


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. It has at most `NUM_FEATURES` x `MAX_LANGUAGES` weights, so it is safe to broadcast."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, vector: np.ndarray) -> np.ndarray:
        """Return the uncalibrated score of each language for a sparse vector."""
        return vector["value"] @ self.weights.take(vector["feature"], axis=0)

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely language, `lang_pred`, and its calibrated probability, `score`.

        The result is ('und', 0) if the text is null or has no letters, or if the model has no languages.
        Ties are broken alphabetically.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED_LANGUAGE).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined

        @F.arrow_udf("lang_pred string, score double")
        def predict_udf(texts: pa.Array) -> pa.Array:
            logits = np.array(
                [self.logits(tf_idf(value.as_py(), self.idf)) for value in texts], float
            )
            probs = np.exp(_log_softmax(logits / self.temperature))
            predicted_langs = pa.array(self.languages).take(probs.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [predicted_langs, pa.array(probs.max(axis=1))], ["lang_pred", "score"]
            )

        return F.when(
            _has_letter(to_valid_utf8(text)), predict_udf(to_valid_utf8(text))
        ).otherwise(undetermined)


def _compute_idf(labelled: DataFrame, num_docs: int) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each feature over all labelled documents."""

    def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(NUM_FEATURES, np.int64)
        for batch in batches:
            for text in batch["text"]:
                doc_counts[count_ngrams(text.as_py())[0]] += 1
        seen_features = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            [seen_features, doc_counts[seen_features]], ["feature", "documents"]
        )

    totals = (
        labelled.select("text")
        .mapInArrow(count_docs, "feature long, documents long")
        .groupBy("feature")
        .sum("documents")
    )
    doc_freqs = np.zeros(NUM_FEATURES)
    for feature, doc_count in totals.collect():
        doc_freqs[feature] = doc_count
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _sample_per_language(
    labelled: DataFrame, counts: Mapping[str, int], idf: np.ndarray, max_samples: int
) -> DataFrame:
    """Sample up to `max_samples` distinct vectors per `label`, with a deterministic, hash-ordered `rank`."""

    @F.arrow_udf("binary")
    def vectorise(texts: pa.Array) -> pa.Array:
        return pa.array(
            [tf_idf(text.as_py(), idf).tobytes() for text in texts], pa.binary()
        )

    indexed = labelled.withColumn(
        "label", F.array_position(F.lit(list(counts)), F.col("lang")).cast("int") - 1
    )
    hash_bucket = F.pmod(
        F.xxhash64("doc_id", "text"), F.lit(list(counts.values()))[F.col("label")]
    )
    sampled = indexed.filter(hash_bucket < max_samples + 4 * max_samples**0.5)
    window = Window.partitionBy("label").orderBy(F.xxhash64("vector"))
    vectors = sampled.select("label", vectorise("text").alias("vector")).distinct()
    return stored(
        vectors.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= max_samples
        )
    )


def _fit_weights(
    examples: DataFrame, num_classes: int, optimiser: FtrlOptimiser
) -> np.ndarray:
    """Fit one model per shard and average the weights. Shards are stratified by language."""

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        vectors = [
            np.frombuffer(vector.as_buffer(), _SPARSE_VECTOR_DTYPE)
            for vector in shard["vector"]
        ]
        weights = optimiser.fit(
            vectors, shard["label"].to_pylist(), num_classes
        ).ravel()
        return pa.table(
            {"place": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    num_shards = -(-examples.count() // _SHARD_ROWS)
    shard_expr = f"(rank - rank DIV {_CALIBRATION_MODULUS}) % {num_shards} AS shard"
    sharded = examples.selectExpr("*", shard_expr, "hash(vector) AS turn")
    shard_weights = sharded.groupBy("shard").applyInArrow(
        fit_shard, "place long, weight float"
    )
    weight_sums = (
        shard_weights.groupBy("place").agg(F.sum("weight").alias("weight")).toArrow()
    )
    weights = np.zeros(NUM_FEATURES * num_classes, np.float32)
    weights[weight_sums["place"].to_numpy()] = (
        weight_sums["weight"].to_numpy() / num_shards
    )
    return weights.reshape(NUM_FEATURES, num_classes)


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimizes log loss on held-out examples, or 1 if there are none.

    Labels are smoothed as in Platt scaling; otherwise a perfectly classified sample would drive the temperature to 0.
    """
    num_examples = examples.count()
    if not num_examples:
        return 1.0
    smoothing = 1 / (num_examples + 2)

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        losses = np.zeros(len(_TEMPERATURE_GRID))
        for batch in batches:
            for example in batch.to_pylist():
                logits = model.logits(
                    np.frombuffer(example["vector"], _SPARSE_VECTOR_DTYPE)
                )
                log_probs = _log_softmax(logits / _TEMPERATURE_GRID[:, None])
                losses -= (1 - smoothing) * log_probs[
                    :, example["label"]
                ] + smoothing * log_probs.mean(axis=1)
        yield pa.record_batch([_TEMPERATURE_GRID, losses], ["temperature", "loss"])

    totals = (
        examples.mapInArrow(sum_losses, "temperature double, loss double")
        .groupBy("temperature")
        .sum("loss")
    )
    return min((loss, temperature) for temperature, loss in totals.collect())[1]


def train_language_model(
    docs: DataFrame, max_samples: int = 2000, optimiser: FtrlOptimiser = FtrlOptimiser()
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, fitting on at most `max_samples` distinct texts per language.

    Rows with a null `lang` or no letters are ignored. If no rows remain, the model has no languages.
    `doc_id` is used only for sampling and may be null or duplicated.
    """
    labelled = docs.select(
        "doc_id", F.col("lang").cast("string"), to_valid_utf8("text").alias("text")
    )
    labelled = labelled.filter(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"A model can tell at most {MAX_LANGUAGES} languages apart")
    if not counts:
        return LanguageModel(
            (),
            np.ones(NUM_FEATURES, np.float32),
            np.zeros((NUM_FEATURES, 0), np.float32),
        )
    idf = _compute_idf(labelled, sum(counts.values()))
    sample = _sample_per_language(labelled, counts, idf, max_samples)
    is_holdout = F.col("rank") % _CALIBRATION_MODULUS == 0
    model = LanguageModel(
        tuple(counts),
        idf,
        _fit_weights(sample.filter(~is_holdout), len(counts), optimiser),
    )
    return replace(
        model, temperature=_fit_temperature(sample.filter(is_holdout), model)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, plus `lang_pred` and `score` from `LanguageModel.predict`, for every row regardless of id."""
    predictions = docs.select("doc_id", model.predict("text").alias("guess"))
    return predictions.select("doc_id", "guess.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted to be in `languages` (default: all model languages) with a score of at least `min_score`.

    Each row is evaluated independently, regardless of its id. Texts that are null or have no letters are dropped.
    If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(_has_letter(to_valid_utf8("text")))
    allowed = [
        lang
        for lang in (model.languages if languages is None else languages)
        if lang != UNDETERMINED_LANGUAGE
    ]
    prediction = model.predict("text")
    return docs.filter(
        prediction["lang_pred"].isin(allowed) & (prediction["score"] >= min_score)
    )
