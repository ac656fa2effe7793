import math
from collections import Counter
from itertools import accumulate, count

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, repeat, when

from stayline.llm.mixing import mix_sources, poisson_quantile
from stayline.session import session_settings
from stayline.sources.tables import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, with_doc_ids
from tests.support import collect_rows


@pytest.fixture(scope="module")
def corpus(spark):
    """Return 16,000 short web documents, 2,000 longer books and 2,000 with a null source."""
    source = when(col("id") < 16_000, "web").when(col("id") < 18_000, "books")
    text = repeat(lit("x"), when(source == "books", 19).otherwise(9))
    return spark.range(20_000).select(
        col("id").alias("doc_id"), text.alias("text"), source.alias("source")
    )


def sizes_by_source(mixed_df):
    total_size = F.sum(length("document.text") + 1)
    return dict(mixed_df.groupBy("document.source").agg(total_size).collect())


def reference_poisson_quantile(mean, probability):
    pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count())
    return (
        next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)
        if mean
        else 0
    )


def test_poisson_quantile_matches_reference_for_small_and_large_means(spark):
    means = (0.0, 1e-9, 0.3, 1.0, 7.5, 2000.0)
    probabilities = (1e-12, 0.1, 0.5, 0.9, 1 - 1e-7)
    cases = [(mean, probability) for mean in means for probability in probabilities]
    cases_df = create_small_df(spark, cases, "mean double, draw double")
    actual = cases_df.select(poisson_quantile(col("mean"), col("draw"))).collect()
    assert [quantile for (quantile,) in actual] == [
        reference_poisson_quantile(*case) for case in cases
    ]


def test_applies_source_weights_and_drops_unlisted_sources(corpus):
    mixed_df = mix_sources(corpus, {"books": 3, None: 1, "absent": 9}, epochs=2)
    assert sizes_by_source(mixed_df) == pytest.approx(
        {"books": 330_000, None: 110_000}, rel=0.04
    )


def test_temperature_sampling_flattens_source_distribution(corpus, no_broadcast):
    sqrt_sizes = {"web": 400, "books": 200, None: math.sqrt(20_000)}
    expected = {
        source: 220_000 * weight / sum(sqrt_sizes.values())
        for source, weight in sqrt_sizes.items()
    }
    assert sizes_by_source(mix_sources(corpus)) == pytest.approx(expected, rel=0.06)


def test_copy_counts_have_poisson_mean_and_variance(corpus):
    rows = collect_rows(mix_sources(corpus.where("source = 'web'"), epochs=3))
    counts = np.bincount([row["document"]["doc_id"] for row in rows], minlength=16_000)
    assert (counts.mean(), counts.var()) == pytest.approx((3, 3), rel=0.05)
    assert all(
        row["copy_no"] <= row["copies"] == counts[row["document"]["doc_id"]]
        for row in rows
    )


def test_global_shuffle_order_is_independent_of_partitioning(spark, corpus):
    def collect_order(docs_df, **options):
        return (
            mix_sources(docs_df, **options)
            .select("shuffle_key", "document.doc_id")
            .collect()
        )

    baseline = collect_order(corpus)
    assert baseline == sorted(baseline) != collect_order(corpus, seed=1)
    assert (
        abs(np.corrcoef([row.doc_id for row in baseline], range(len(baseline)))[0, 1])
        < 0.03
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_order(corpus.repartition(5)) == baseline


def test_preserves_edge_case_rows_and_counts_duplicates_once(spark):
    docs = [*with_doc_ids(EDGE_CASE_TEXTS), (3, "one"), (None, "nameless")]
    docs_df = create_documents_df(spark, docs).withColumn(
        "source", lit(None).cast("string")
    )
    rows = collect_rows(mix_sources(docs_df, epochs=20))
    assert all(row["document"] in collect_rows(docs_df) for row in rows[:5])
    key_counts = Counter((row["document"]["doc_id"], row["copy_no"]) for row in rows)
    assert set(key_counts.values()) == {1}
    assert {doc_id for doc_id, _ in key_counts} == {doc_id for doc_id, _ in docs}


def test_handles_empty_input_and_rejects_invalid_weights(corpus):
    assert collect_rows(mix_sources(corpus.limit(0), {"web": 1})) == []
    for weights in ({"absent": 1}, {"web": -1}, {"web": math.nan}):
        with pytest.raises(ValueError):
            mix_sources(corpus, weights)
