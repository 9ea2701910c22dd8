"""Test the quality classifier against reference Gaussian densities and held-out labels."""

import numpy as np
import pytest

from marquee.llm import quality, queries
from tests.llm.samples import collect_by_id, create_documents_df, read_table_rows

LABELLED_SCHEMA = "statistics array<double>, label int"


def test_predicts_held_out_labels(spark, larger_sample_dir):
    actual = collect_by_id(queries.quality_scores(spark, larger_sample_dir))
    labels = read_table_rows(larger_sample_dir, "labels", "doc_id", "quality")
    assert all(
        predicted == (score >= 0.5) and 0 <= score <= 1
        for _, score, predicted in actual.values()
    )
    assert (
        np.mean(
            [
                actual[doc_id][2] == label
                for doc_id, label in labels
                if actual[doc_id][0]
            ]
        )
        > 0.93
    )


def test_scores_match_two_class_gaussian_posteriors(spark):
    rng = np.random.default_rng(2)
    n_features = len(quality.STATISTICS)
    class_samples = [
        rng.normal(3, 15, (150, n_features)),
        rng.normal(0, 10, (300, n_features)),
    ]
    rows = [
        (point.tolist(), label)
        for label, samples in enumerate(class_samples)
        for point in samples
    ]
    invalid_label_rows = [([1e9] * n_features, None), ([1e9] * n_features, 7)]
    model = quality.fit(
        spark.createDataFrame(rows + invalid_label_rows, LABELLED_SCHEMA),
        pooling=0,
        shrinkage=0,
    )

    def compute_weighted_density(samples: np.ndarray, point: np.ndarray) -> float:
        covariance = np.cov(samples.T, bias=True)
        offset = point - samples.mean(axis=0)
        density = np.exp(-offset @ np.linalg.solve(covariance, offset) / 2) / np.sqrt(
            np.linalg.det(covariance)
        )
        return (len(samples) + 1) * density

    points = rng.normal(1, 12, (20, n_features))
    expected = [
        compute_weighted_density(class_samples[1], point)
        / sum(compute_weighted_density(samples, point) for samples in class_samples)
        for point in points
    ]
    assert model.probability(points) == pytest.approx(expected, abs=1e-4)


def test_text_statistics_match_hand_computed_values(spark):
    stats_df = quality.with_text_statistics(
        create_documents_df(spark, [(1, "go"), (2, "go go go go\nSTOP, 12 |")])
    ).orderBy("doc_id")
    actual = dict(zip(quality.STATISTICS, stats_df.collect()[1].statistics))
    sizes = {"words": 7, "word_length": 16 / 7, "line_length": 3.5}
    ratios = {
        "capitals": 4 / 23,
        "digits": 2 / 23,
        "punctuation": 1 / 23,
        "symbols": 1 / 23,
        "short_words": 5 / 7,
    }
    ratios |= {"words_without_letters": 2 / 7, "repeated_words": 3 / 7}
    ratios |= {"doubled_words": 3 / 7, "repeated_triples": 1 / 7}
    assert actual == pytest.approx(
        {k: np.log1p(v) for k, v in sizes.items()}
        | {k: v**0.5 for k, v in ratios.items()}
    )


@pytest.mark.parametrize(
    "labels, score",
    [("null", 0.5), ("if(text = 'x', 1, null)", 0.75), ("doc_id % 3", None)],
)
def test_scores_edge_case_rows_with_few_or_no_labels(spark, odd_rows, labels, score):
    stats_df = quality.with_text_statistics(
        create_documents_df(spark, [*odd_rows, (None, "x")])
    )
    model = quality.fit(stats_df.selectExpr("statistics", f"int({labels}) AS label"))
    scores = [row.quality_score for row in quality.score(stats_df, model).collect()]
    assert len(scores) == len(odd_rows) + 1 and all(0 <= value <= 1 for value in scores)
    assert score is None or scores == pytest.approx([score] * len(scores))


def test_handles_empty_table(spark, no_documents):
    assert quality.score(
        quality.with_text_statistics(no_documents),
        quality.fit(spark.createDataFrame([], LABELLED_SCHEMA)),
    ).isEmpty()
