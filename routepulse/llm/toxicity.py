"""Toxicity scoring with a bidirectional GRU trained on a bounded sample of labelled texts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from routepulse.llm.examples import sample_labelled_texts
from routepulse.llm.texts import annotate_documents
from routepulse.llm.toxicity_model import ToxicityModel, TrainingConfig, train

MAX_EXAMPLES = 3000
MAX_EXAMPLE_BYTES = 12 << 20

_BATCH_BYTES = 2 << 20


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> ToxicityModel:
    """Train on the full texts of `docs` whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    Collects at most `max_examples` texts and `max_bytes` bytes per class. Texts are sampled by
    content hash, so the sample is deduplicated and independent of row order. A text with conflicting
    labels is treated as toxic. Null ids, null labels and null or empty texts are ignored.
    """
    clean, toxic = sample_labelled_texts(
        docs, labels, "toxic", max_examples, max_bytes, config.seed
    )
    return train(clean, toxic, config)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 for each full `text`, and a binary `predicted` label.

    `predicted` is 1 when `score >= threshold`. Every window is scored, regardless of text length.
    `n_windows` is the window count, and `worst_window` is the word index where the most toxic window
    starts (the earliest on a tie). Null or blank texts score 0. Scores depend only on the text, so
    duplicate rows get the same score. Existing columns with the same names are replaced, and empty
    input gives empty output.
    """
    schema_ddl = "score double, n_windows long, worst_window long"
    scored = annotate_documents(docs, lambda: model.score, schema_ddl, _BATCH_BYTES)
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
