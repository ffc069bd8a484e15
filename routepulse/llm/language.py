"""Language identification that picks the language whose PPM model compresses a text best."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from routepulse.llm.ppm import MAX_ORDER, ContextTree, iter_ngram_blocks
from routepulse.llm.texts import (
    BATCH_BYTES,
    annotate_documents,
    batch_texts,
    text_bytes,
)
from routepulse.relational import with_columns, running_sum, aggregate_by
from routepulse.workspace import scratch_table, pickle_by_value, spread

UNDETERMINED_LANGUAGE = "und"
DEFAULT_ORDER = 4
MAX_TRAINING_BYTES = 32 << 20

_TIERS_PER_DOUBLING = 64


@dataclass(frozen=True)
class LanguageModel:
    """A frozen context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the code length in bits of each text under each language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, starts, text_indices in iter_ngram_blocks(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            ids = encoded.indices.to_numpy().astype(int)
            # Sort for locality: consecutive lookups then follow the same path through a tree.
            sort_order = np.argsort(distinct)
            costs = np.empty(len(distinct))
            for column, tree in enumerate(self.trees.values()):
                costs[sort_order] = tree.bits(distinct[sort_order], self.order)
                np.add.at(
                    bits[:, column],
                    text_indices,
                    np.add.reduceat(costs.take(ids), starts),
                )
        return bits

    def identify(self, texts: Sequence[bytes]) -> dict[str, list]:
        """Compute the output columns of `identify_language` for a batch of UTF-8 texts."""
        languages, rows = list(self.trees), []
        for text, bits in zip(texts, self.code_lengths(texts)):
            if languages and any(map(str.isalpha, text.decode(errors="replace"))):
                best = bits.argmin()
                posterior = 1 / np.exp2(bits[best] - bits).sum()
                rows.append((languages[best], posterior, bits[best] / len(text)))
            else:
                rows.append((UNDETERMINED_LANGUAGE, 0.0, None))
        return dict(zip(("lang_pred", "score", "bits_per_byte"), map(list, zip(*rows))))


def count_contexts(docs: DataFrame, order: int = DEFAULT_ORDER) -> DataFrame:
    """Count occurrences of each n-gram (`node`) of up to `order + 1` bytes per `lang`."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                bodies = batch["body"].filter(pc.equal(batch["lang"], lang))
                for texts in batch_texts(body.as_py() for body in bodies):
                    for ngrams, _, _ in iter_ngram_blocks(texts, order):
                        distinct, counts = np.unique(ngrams, return_counts=True)
                        langs = pa.repeat(lang, len(counts))
                        yield pa.record_batch(
                            {"lang": langs, "gram": distinct, "uses": counts}
                        )

    labelled = docs.select(
        col("lang").cast("string").alias("lang"), text_bytes().alias("body")
    )
    ngrams = labelled.filter("lang IS NOT NULL").mapInArrow(
        pickle_by_value(count_ngrams), "lang string, gram long, uses long"
    )
    length_markers = [1 << 8 * length for length in range(1, order + 2)]
    suffix_exprs = ", ".join(
        f"gram & {marker - 1}L | {marker}L" for marker in length_markers
    )
    ngrams = aggregate_by(ngrams, ["lang", "gram"], uses="sum(uses)")
    nodes = with_columns(ngrams, node=f"explode(array({suffix_exprs}))")
    return aggregate_by(nodes, ["lang", "node"], uses="sum(uses)")


def sample_training_texts(docs: DataFrame, max_bytes: int, seed: int = 0) -> DataFrame:
    """Return a seeded sample of whole, deduplicated texts per `lang`, at most `max_bytes` in total.

    Each language gets an equal byte quota and contributes all its texts if they fit within it.
    """
    labelled = docs.selectExpr("string(lang) AS lang", "string(text) AS text").dropna()
    labelled = with_columns(
        labelled,
        size="octet_length(text)",
        draw=f"shiftrightunsigned(xxhash64({int(seed)}, text), 1)",
    )
    sizes = scratch_table(labelled.filter("size > 0").drop("text").distinct())
    quota = max_bytes // max(sizes.select("lang").distinct().count(), 1)
    # Bucket hashes on a log scale: each tier adds about 1% to the running total at any corpus size.
    tier_expr = f"floor(log2(draw + 1D) * {_TIERS_PER_DOUBLING})"
    tiers = aggregate_by(
        with_columns(sizes.filter(f"size <= {quota}"), tier=tier_expr),
        ["lang", "tier"],
        size="sum(size)",
        draw="max(draw)",
    )
    tiers = with_columns(tiers, size=running_sum("size", ["lang"], ["tier"])).filter(
        f"size <= {quota}"
    )
    cutoffs = scratch_table(aggregate_by(tiers, ["lang"], last_draw="max(draw)"))
    sampled = labelled.join(cutoffs, "lang").filter(
        f"draw <= last_draw AND size <= {quota}"
    )
    return spread(sampled.select("lang", "text").distinct(), "text")


def fit_language_model(
    docs: DataFrame, order: int = DEFAULT_ORDER, max_bytes: int = MAX_TRAINING_BYTES
) -> LanguageModel:
    """Fit unpruned context trees with contexts of up to `order` bytes on `sample_training_texts`.

    `max_bytes` limits the labelled training text, and thus the size of the trees collected to the
    driver. Duplicate texts count once. A language is skipped if it is null, or if all its texts are
    null, empty or larger than its share of `max_bytes`. Empty input yields a model with no
    languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}")
    counts = count_contexts(sample_training_texts(docs, max_bytes), order).toArrow()
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        trees[lang] = ContextTree(
            lang_counts["node"].to_numpy(), lang_counts["uses"].to_numpy()
        )
    return LanguageModel(order, trees)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the language that encodes the whole `text` in the fewest bits.

    Also adds `score`, the posterior probability under a uniform prior, and `bits_per_byte`, the
    normalized code length, where a high value suggests an unseen language. Ties are broken by
    language name. Texts that are null or contain no letters get `und` with score 0, as do all texts
    if the model has no languages. Predictions depend only on the text, so duplicate rows get the
    same result. Empty input yields no rows, and existing columns with these names are overwritten.
    """
    schema = "lang_pred string, score double, bits_per_byte double"
    return annotate_documents(docs, lambda: model.identify, schema, 8 * BATCH_BYTES)
