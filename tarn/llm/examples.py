"""Bounded samples of labelled documents for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tarn.operators.frames import (
    aggregate,
    broadcast_if_small,
    repartition_across_cores,
)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `text` and `label` for at most `max_rows` labelled documents, sampled by id hash.

    Null ids, null labels and labels without a document are skipped, and null text becomes empty.
    Texts are deduplicated. An id or text with several labels takes the maximum label, and an id
    with several texts takes the minimum text. Only the sampled texts are shuffled.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    doc_labels = aggregate(valid_labels, ["doc_id"], label="max(label)")
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    examples = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled, max_rows), "doc_id"
    )
    examples = aggregate(examples, ["doc_id", "label"], text="coalesce(min(text), '')")
    return repartition_across_cores(
        aggregate(examples, ["text"], label="max(label)"), ["text"]
    )
