"""Draw a bounded sample of labelled texts for training a classifier."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from routepulse.llm.texts import text_bytes
from routepulse.relational import aggregate_by
from routepulse.workspace import scratch_table


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_examples: int,
    max_bytes: int,
    seed: int,
) -> list[list[bytes]]:
    """Return two samples of full texts: those labelled 0 in `label_column`, and those labelled 1.

    Each sample has at most `max_examples` texts and `max_bytes` in total. Sampling uses a hash of
    the text, so it is independent of row order and duplicates count once. A text with both labels
    is treated as 1.
    """
    texts = docs.select("doc_id", text_bytes().alias("body"))
    texts = texts.withColumn("draw", xxhash64(lit(seed), "body"))
    doc_labels = labels.select(
        "doc_id", col(label_column).cast("int").alias("mark")
    ).filter("mark IN (0, 1)")
    doc_labels = aggregate_by(doc_labels, ["doc_id"], mark="max(mark)")
    text_sizes = texts.selectExpr("doc_id", "draw", "length(body) AS size").distinct()
    labelled = text_sizes.filter("size > 0").join(doc_labels, "doc_id")
    labelled = scratch_table(aggregate_by(labelled, ["draw", "size"], mark="max(mark)"))

    sampled = []
    for label in (0, 1):
        remaining_bytes = max_bytes
        for text_hash, size, _ in (
            labelled.filter(f"mark = {label}").orderBy("draw").take(max_examples)
        ):
            if size <= remaining_bytes:
                remaining_bytes -= size
                sampled.append((text_hash, label))
    sampled_keys = docs.sparkSession.createDataFrame(sampled, "draw long, mark int")
    sampled_texts = (
        texts.join(broadcast(sampled_keys), "draw", "semi")
        .select("draw", "body")
        .distinct()
    )
    sampled_texts = sampled_texts.toArrow()
    text_by_hash = dict(
        zip(sampled_texts["draw"].to_pylist(), sampled_texts["body"].to_pylist())
    )
    return [
        [
            text_by_hash[text_hash]
            for text_hash, text_label in sampled
            if text_label == label
        ]
        for label in (0, 1)
    ]
