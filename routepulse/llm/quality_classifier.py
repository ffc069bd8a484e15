"""Quality scoring with a subword classifier trained on a bounded sample of labelled texts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from routepulse.llm.examples import sample_labelled_texts
from routepulse.llm.subwords import PART_BYTES, SubwordClassifier, SubwordConfig, train
from routepulse.llm.texts import annotate_documents

MAX_EXAMPLES = 1500
MAX_EXAMPLE_BYTES = 8 << 20


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    config: SubwordConfig = SubwordConfig(),
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> SubwordClassifier:
    """Train on the full texts of `docs` whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Collects at most `max_examples` texts and `max_bytes` bytes per class, independent of row order.
    Texts are deduplicated, and a text with conflicting labels is treated as high quality. Null ids,
    null labels and null or empty texts are ignored. With no training examples, every non-blank
    text scores 0.5.
    """
    examples = sample_labelled_texts(
        docs, labels, "quality", max_examples, max_bytes, config.seed
    )
    return train(examples, config)


def score_quality(
    docs: DataFrame, model: SubwordClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add `score`, the probability that `text` is high quality, and a binary `predicted` label.

    `predicted` is 1 when `score >= threshold`. Null or blank texts score 0. Scores depend only on
    the text, so duplicate rows get the same score. Very long texts are processed in chunks, which
    bounds memory use without changing the score. Existing columns with the same names are replaced,
    and empty input gives empty output. No shuffle is required.
    """

    def score_batch(texts: list[bytes]) -> dict:
        return {"score": model.probabilities(texts)[:, 1]}

    scored = annotate_documents(docs, lambda: score_batch, "score double", PART_BYTES)
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
