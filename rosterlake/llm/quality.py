"""Document quality scoring with a byte-level convolutional network trained on labeled data."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import ColumnOrName, as_column
from rosterlake.llm.byte_network import ByteNetwork, Chunks, train
from rosterlake.llm.workers import map_texts
from rosterlake.sources.scratch import materialize, short_lived

QUALITY_THRESHOLD = 0.5


def is_held_out(doc_id: ColumnOrName) -> Column:
    """Flag the third of documents held out for evaluation. Null ids are never held out."""
    return (F.crc32(as_column(doc_id).cast("string")) % 3).eqNullSafe(1)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_bytes: int = 1 << 25,
    seed: int = 0,
) -> ByteNetwork:
    """Train a model to predict `quality` (0 or 1) from `text`, joining `labels` on `doc_id`.

    Training runs on the driver, on a seeded sample of full texts capped at `max_examples` and
    `max_bytes`. Null, unmatched and conflicting labels are dropped. If several texts share an id,
    the first in sort order is used. With no examples, the model scores every text 0.5. Row order
    and other columns do not affect the result.
    """
    sample_order = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    texts = docs.select(docs["doc_id"], docs["text"].cast("string"))
    sampled_labels = (
        labels.filter(labels["quality"].isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter("label IN (0, 1)")
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    with short_lived():
        n_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
        examples = (
            texts.join(F.broadcast(materialize(sampled_labels)), "doc_id")
            .filter(n_bytes <= max_bytes)
            .groupBy("doc_id", "label")
            .agg(F.min("text").alias("text"))
        )
        examples = materialize(examples.withColumn("size", n_bytes))
        running_bytes = (
            F.sum("size").over(Window.orderBy(*sample_order)).alias("so_far")
        )
        within_budget = examples.select("doc_id", running_bytes).filter(
            F.col("so_far") <= max_bytes
        )
        sample = (
            examples.join(F.broadcast(within_budget), "doc_id")
            .toArrow()
            .sort_by("doc_id")
        )
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy(), seed=seed)


def quality_score(text: ColumnOrName, model: ByteNetwork) -> Column:
    """Return the probability that the full text is high quality. Null is scored as empty text."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(Chunks.of(texts)))

    return map_texts(score, as_column(text), "double")


def drop_low_quality(
    docs: DataFrame, model: ByteNetwork, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose `text` scores at least `threshold`, leaving all columns unchanged."""
    return docs.filter(quality_score(docs["text"], model) >= threshold)
