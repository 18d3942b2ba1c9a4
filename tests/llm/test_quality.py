from unittest.mock import patch
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from rosterlake.llm import quality
from rosterlake.llm.byte_network import ByteNetwork, Chunks, train
from rosterlake.llm.quality import drop_low_quality, fit_quality_model, quality_score
from rosterlake.llm.queries import quality_model, quality_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    random_text,
    with_clashes,
    write_corpus,
)
from tests.support import frame, collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, quality int"
# Synthetic spam text.
SPAM = " BUY!!! $$$ NOW!!!" * 4


@pytest.fixture(scope="module")
def model():
    """Train a model to classify any text containing spam as low quality."""
    texts = [
        random_text(n, n % 90) + SPAM * (n % 2) + random_text(-n, n % 50)
        for n in range(200)
    ]
    return train(pa.array(texts), np.array([1.0, 0.0] * 100), steps=120)


@pytest.fixture
def examples():
    """Stub out training and capture its inputs as a text-to-label mapping."""
    labels_by_text = {}

    def capture_examples(texts, labels, seed):
        labels_by_text.update(zip(texts.to_pylist(), labels, strict=True))

    with patch.object(quality, "train", capture_examples):
        yield labels_by_text


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [weight.shape for weight in vars(ByteNetwork.untrained(rng)).values()]
    weights = [rng.normal(0, 0.2, shape) for shape in shapes]
    chunks = Chunks.of(pa.array([random_text(1, 150), "", "ab " * 300]))
    labels = np.array([1, 0, 0])

    def compute_loss(target_weight, step):
        perturbed = target_weight + step
        network = ByteNetwork(
            *(perturbed if weight is target_weight else weight for weight in weights)
        )
        return -np.log(np.abs(1 - labels - network.probabilities(chunks))).mean()

    gradients = vars(ByteNetwork(*weights).gradients(chunks, labels)).values()
    for weight, gradient in zip(weights, gradients, strict=True):
        step = rng.normal(0, 1e-8, weight.shape)
        central_difference = (
            compute_loss(weight, step) - compute_loss(weight, -step)
        ) / 2
        assert central_difference == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-14
        )


@pytest.mark.parametrize("length", [0, 1, 287, 288, 289, 544, 545, 3000])
def test_chunks_cover_every_eight_byte_window(length):
    text = random_text(1, 600)[:length]
    rows = Chunks.of(pa.array(["before", text, "after"])).take(np.array([1])).symbols
    chunks = [row[row < 512].astype(np.uint8).tobytes().decode() for row in rows]
    assert all(chunk in text for chunk in chunks)
    assert all(any(text[i : i + 8] in chunk for chunk in chunks) for i in range(length))


def test_detects_spam_at_end_of_long_text(model):
    long_text = random_text(999, 50_000)
    clean_score, spam_score = model.probabilities(
        Chunks.of(pa.array([long_text, long_text + SPAM]))
    )
    assert spam_score < 0.5 < clean_score


def test_batch_scores_match_individual_scores_for_edge_case_texts(spark, model):
    docs_df = with_clashes(documents(spark, enumerate(EDGE_CASE_TEXTS * 2)))
    scores = [
        row[1]
        for row in collect_sorted_rows(
            docs_df.select("doc_id", quality_score("text", model))
        )
    ]
    expected = [
        model.probabilities(Chunks.of(pa.array([text or ""])))[0]
        for text in EDGE_CASE_TEXTS
    ]
    assert scores == pytest.approx(expected * 2) and all(
        0 <= score <= 1 for score in scores
    )


def test_quality_filter_leaves_retained_rows_unchanged(spark, model):
    clean_rows = [(None, random_text(1000, 50))] * 2
    filtered_df = drop_low_quality(
        with_clashes(documents(spark, [*clean_rows, (1, SPAM)])), model
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        with_clashes(documents(spark, clean_rows))
    )


def test_trains_only_on_unambiguous_labels_with_matching_documents(spark, examples):
    docs = [
        (1, "b"),
        (1, "a"),
        (2, None),
        (3, "disputed"),
        (4, "unlabelled"),
        (None, "no id"),
    ]
    labels = [
        (1, 1),
        (1, 1),
        (1, None),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 1),
        (None, 1),
    ]
    fit_quality_model(
        *map(with_clashes, [documents(spark, docs), frame(spark, LABEL_SCHEMA, labels)])
    )
    assert examples == {"a": 1, None: 0}


@pytest.mark.parametrize(
    "bound, count", [({"max_examples": 7}, 7), ({"max_bytes": 45}, 4)]
)
def test_training_sample_respects_size_limits(spark, examples, bound, count):
    docs_df = documents(spark, [(doc_id, f"{doc_id:10}") for doc_id in range(50)])
    fit_quality_model(
        docs_df,
        frame(spark, LABEL_SCHEMA, [(doc_id, 1) for doc_id in range(50)]),
        **bound,
    )
    assert len(examples) == count


def test_held_out_labels_are_excluded_from_training(spark, examples, tmp_path):
    docs = [(doc_id, str(doc_id), "en", "web", 1) for doc_id in range(30)]
    labels = [(doc_id, 1, 0) for doc_id in range(30)]
    quality_model(spark, write_corpus(tmp_path, documents=docs, labels=labels))
    assert set(examples) == {str(n) for n in range(30) if crc32(b"%d" % n) % 3 != 1}


def test_model_without_labels_drops_no_rows(spark):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    untrained_model = fit_quality_model(docs_df, frame(spark, LABEL_SCHEMA))
    assert drop_low_quality(docs_df, untrained_model).count() == len(EDGE_CASE_TEXTS)


def test_held_out_sample_meets_per_class_recall_thresholds(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    held_out = quality_scores(spark, sample_dir).filter("held_out").collect()
    for label, min_recall in [(0, 0.9), (1, 0.99)]:
        is_correct = [
            row.predicted == label
            for row in held_out
            if labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall
