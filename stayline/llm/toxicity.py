"""Score documents for toxicity with a subword classifier trained on labelled documents."""

from __future__ import annotations

import io
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, log, when, xxhash64

from stayline.functions.draws import hash_uniform
from stayline.llm.corpus import select_id_and_text
from stayline.llm.ragged import RaggedArray
from stayline.llm.subwords import (
    SubwordBags,
    SubwordClassifier,
    fit_classifier,
    extract_subwords,
)
from stayline.llm.tasks import Batches, map_batches, map_texts, iter_text_chunks
from stayline.sources import files
from stayline.sources.workspace import ScratchSpace

TOXIC_FROM = 0.3

_COUNTING_BYTES = 2**20
_LEAST_LIFT = 2
_MOST_REDRAWN = 0.9
_COUNTS = pa.schema({"subword": pa.int64(), "clean": pa.int64(), "toxic": pa.int64()})
_BAGS = pa.schema(
    {
        "doc_id": pa.int64(),
        "toxic": pa.int32(),
        "subwords": pa.list_(pa.int32()),
        "shares": pa.list_(pa.float32()),
    }
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity classifier.

    Attributes:
        max_training_rows: Maximum number of labelled documents to sample, with up to half reserved
            for toxic ones. Each is weighted by the inverse sampling rate of its class.
        max_subwords: Maximum vocabulary size. The subwords most strongly associated with toxic
            texts are kept.
        max_entries: Maximum number of (text, subword) pairs in the training bags, at 8 bytes each.
            Fewer documents are sampled if this would be exceeded.
        min_evidence: Minimum G-test statistic for a subword; 3.84 corresponds to p = 0.05.
        dimensions: Embedding size.
        steps: Number of gradient steps.
        penalty: L2 regularization strength, relative to the summed loss.
        seed: Random seed for sampling and training.
    """

    max_training_rows: int = 20_000
    max_subwords: int = 4096
    max_entries: int = 4_000_000
    min_evidence: float = 3.84
    dimensions: int = 16
    steps: int = 600
    penalty: float = 1e-3
    seed: int = 0


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> SubwordClassifier:
    """Fit the classifier on the full text of a bounded sample of the labelled documents.

    Sampling, subword selection and featurization run in Spark; only the results are collected.
    Labels other than 0 and 1, and labels with no matching document, are ignored. Examples are
    deduplicated by id and by text, and are toxic if any duplicate is labelled toxic. If there are
    no toxic examples, every text scores 0.

    Args:
        docs: Documents with ``doc_id`` and ``text``; other columns are ignored.
        labels: Labels with ``doc_id`` and ``toxic``.
        settings: See ``ToxicitySettings``.
    """
    with ScratchSpace(docs.sparkSession, "toxicity") as scratch:
        valid_labels = scratch.store(_get_valid_labels(docs, labels))
        class_sizes = _count_by_class(valid_labels)
        examples, sample_sizes, vocabulary = _sample_training_set(
            docs, valid_labels, class_sizes, settings, scratch
        )
        bags, classes = _collect_bags(examples, vocabulary)
    sample_weights = (class_sizes / np.maximum(sample_sizes, 1))[classes]
    return fit_classifier(
        *(vocabulary, bags, classes, sample_weights),
        *(settings.dimensions, settings.steps, settings.penalty, settings.seed),
    )


def toxicity_score(model: SubwordClassifier, text: Column | str = "text") -> Column:
    """Return the probability that a text is toxic, based only on its full content.

    A null or empty text gets the same score as any text with no in-vocabulary subwords.
    """
    return map_texts(text, lambda texts: pa.array(model.score(texts)), pa.float64())


def drop_toxic(
    docs: DataFrame, model: SubwordClassifier, threshold: float = TOXIC_FROM
) -> DataFrame:
    """Score each row independently and keep those below ``threshold``, preserving all columns."""
    return docs.where(toxicity_score(model) < threshold)


def save_classifier(spark: SparkSession, model: SubwordClassifier, path: str) -> None:
    """Save a classifier to a new ``.npz`` file."""
    buffer = io.BytesIO()
    np.savez(buffer, **asdict(model))
    files.write_bytes(spark, path, buffer.getvalue())


def load_classifier(spark: SparkSession, path: str) -> SubwordClassifier:
    """Load a classifier written by ``save_classifier``."""
    return SubwordClassifier(**np.load(io.BytesIO(files.read_bytes(spark, path))))


def _get_valid_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    typed_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").try_cast("double")
    )
    labels_by_id = typed_labels.where("toxic IN (0, 1)").groupBy("doc_id")
    deduplicated = labels_by_id.agg(F.max("toxic").cast("int").alias("toxic"))
    return deduplicated.join(docs.select("doc_id"), "doc_id", "left_semi")


def _count_by_class(df: DataFrame) -> np.ndarray:
    sizes = dict(df.groupBy("toxic").count().collect())
    return np.array([sizes.get(0, 0), sizes.get(1, 0)])


def _sample_training_set(
    docs: DataFrame,
    labels: DataFrame,
    class_sizes: np.ndarray,
    settings: ToxicitySettings,
    scratch: ScratchSpace,
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Return a sample whose bags fit ``max_entries``, with its class sizes and vocabulary."""
    trial_settings = settings
    while True:
        examples = scratch.store(
            _build_examples(docs, _draw(labels, class_sizes, trial_settings))
        )
        sizes = _count_by_class(examples)
        vocabulary, n_entries = _select_discriminative_subwords(
            examples, sizes, settings
        )
        if trial_settings is not settings and n_entries == 0:
            raise ValueError("max_entries leaves too few documents to learn from")
        if n_entries <= settings.max_entries:
            return examples, sizes, vocabulary
        # A smaller sample also has fewer significant subwords, so entries shrink faster than rows.
        fraction = min((settings.max_entries / n_entries) ** 0.5, _MOST_REDRAWN)
        trial_settings = replace(
            settings, max_training_rows=int(sizes.sum() * fraction)
        )


def _draw(
    labels: DataFrame, class_sizes: np.ndarray, settings: ToxicitySettings
) -> DataFrame:
    """Downsample each class without a shuffle; the limit only trims random overshoot."""
    max_rows, (n_clean, n_toxic) = settings.max_training_rows, class_sizes.tolist()
    toxic_quota = min(n_toxic, max(max_rows // 2, max_rows - n_clean))
    fractions = lit(
        [(max_rows - toxic_quota) / max(n_clean, 1), toxic_quota / max(n_toxic, 1)]
    )
    random_value = hash_uniform("doc_id", settings.seed, "toxicity")
    sampled = labels.where(random_value < fractions[col("toxic")])
    return sampled.orderBy(xxhash64("doc_id")).limit(max_rows)


def _build_examples(docs: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    texts = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    by_id = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return by_id.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )


def _select_discriminative_subwords(
    examples: DataFrame, class_sizes: np.ndarray, settings: ToxicitySettings
) -> tuple[np.ndarray, int]:
    """Select subwords that pass a G-test and are at least twice as frequent in toxic texts.

    Returns the subword hashes and the number of entries they produce in the examples' bags.
    """
    if not class_sizes.all():
        return np.empty(0, np.int64), 0
    total_clean, total_toxic = (lit(float(size)) for size in class_sizes)
    counts = map_batches(examples, _count_subwords, _COUNTS).groupBy("subword")
    counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    clean, toxic = col("clean"), col("toxic")
    g_statistic = 2 * (
        _log_likelihood(clean, toxic)
        + _log_likelihood(total_clean - clean, total_toxic - toxic)
        - _log_likelihood(total_clean, total_toxic)
    )
    high_lift = counts.where(toxic * total_clean >= _LEAST_LIFT * clean * total_toxic)
    significant = high_lift.withColumn("evidence", g_statistic).where(
        g_statistic >= settings.min_evidence
    )
    top_rows = significant.orderBy(desc("evidence"), "subword").take(
        settings.max_subwords
    )
    n_entries = sum(row.clean + row.toxic for row in top_rows)
    return np.array([row.subword for row in top_rows], np.int64), n_entries


def _log_likelihood(first: Column, second: Column) -> Column:
    """Return the log-likelihood of two class counts under their empirical proportions."""

    def x_log_x(count: Column) -> Column:
        return when(count > 0, count * log(count)).otherwise(0.0)

    return x_log_x(first) + x_log_x(second) - x_log_x(first + second)


def _count_subwords(batches: Batches) -> Batches:
    """Yield each subword's document frequency in clean and in toxic texts, per chunk."""
    for chunk, texts in iter_text_chunks(batches, _COUNTING_BYTES):
        words, ngrams = extract_subwords(texts)
        encoded = pa.array(ngrams.values).dictionary_encode()
        doc_subwords = (
            words.as_sets()
            .expand(RaggedArray(encoded.indices.to_numpy(), ngrams.offsets))
            .as_sets()
        )
        bins = 2 * doc_subwords.values + np.repeat(
            chunk["toxic"].to_numpy(), doc_subwords.lengths
        )
        counts = np.bincount(bins, minlength=2 * len(encoded.dictionary))
        yield pa.record_batch(
            [encoded.dictionary, counts[0::2], counts[1::2]], schema=_COUNTS
        )


def _collect_bags(
    examples: DataFrame, vocabulary: np.ndarray
) -> tuple[SubwordBags, np.ndarray]:
    def to_bags(batches: Batches) -> Batches:
        for chunk, texts in iter_text_chunks(batches):
            bags = SubwordBags.of(texts, vocabulary)
            shares = RaggedArray(bags.shares, bags.subwords.offsets)
            columns = [
                chunk["doc_id"],
                chunk["toxic"],
                bags.subwords.to_arrow(),
                shares.to_arrow(),
            ]
            yield pa.record_batch(columns, schema=_BAGS)

    table = map_batches(examples, to_bags, _BAGS).toArrow().sort_by("doc_id")
    subwords, shares = (
        RaggedArray.from_arrow(table[c].combine_chunks()) for c in _BAGS.names[2:]
    )
    return SubwordBags(subwords, shares.values), table["toxic"].to_numpy()
