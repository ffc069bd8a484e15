"""Queries that run each operator with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from routepulse.llm.boilerplate import remove_boilerplate
from routepulse.llm.chats import format_chats
from routepulse.llm.credentials import PATTERN_KINDS, SecretRules, scan_secrets
from routepulse.llm.language import fit_language_model, identify_language
from routepulse.llm.mixing import assign_cyclic_weights, plan_mix
from routepulse.llm.negatives import mine_hard_negatives
from routepulse.llm.neighbours import find_nearest_neighbours
from routepulse.llm.packing import pack_documents
from routepulse.llm.quality import evaluate_quality
from routepulse.llm.quality_classifier import fit_quality_classifier, score_quality
from routepulse.llm.simhash import find_near_duplicate_groups
from routepulse.llm.toxicity import fit_toxicity_model, score_toxicity
from routepulse.llm.whitening import fit_whitening, whiten

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
NUM_NEIGHBOURS = 20
QUERY_ID_STRIDE = 20
ANCHOR_ID_STRIDE = 50
WHITENED_COMPONENTS = 4

# DuckDB reference query for `texts_without_boilerplate`, using exact counts.
TEXTS_WITHOUT_BOILERPLATE_SQL = """
WITH numbered AS (
    SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
        generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM documents
), trimmed AS (
    SELECT *, trim(line, concat(' ', chr(9), chr(11), chr(12), chr(13))) AS bare FROM numbered
), spread AS (
    SELECT bare, bare <> '' AND count(DISTINCT [source]) >= 5 AS goes FROM trimmed GROUP BY bare
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS text
    FROM trimmed JOIN spread USING (bare) GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

# DuckDB reference query for `training_triples` on the `labelled` table, using brute-force scoring.
TRAINING_TRIPLES_SQL = """
WITH usable AS (
    SELECT vec_id, label, [floor(256 * CAST(c AS DOUBLE)) FOR c IN embedding] AS x
    FROM labelled
    WHERE label IS NOT NULL AND len([c FOR c IN embedding IF isfinite(c)]) = len(embedding)
), scored AS (
    SELECT a.vec_id AS anchor_id, b.vec_id AS id, a.label = b.label AS same,
        CAST(list_dot_product(a.x, b.x) AS BIGINT) AS score
    FROM usable a JOIN usable b ON a.vec_id % 50 = 0 AND a.vec_id <> b.vec_id
), positives AS (
    FROM scored WHERE same
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, id) <= 5
)
SELECT anchor_id, p.id AS positive_id,
    row_number() OVER (PARTITION BY anchor_id, p.id ORDER BY n.score DESC, n.id)::INT AS rank,
    n.id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.same AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
QUALIFY rank <= 3
"""


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    remainder = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return remainder.eqNullSafe(fold)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the ids from training."""
    docs = load(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = fit_toxicity_model(docs, load(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "n_windows",
        "worst_window",
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document's text."""
    cleaned = remove_boilerplate(load(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized data mix."""
    docs = load(spark, data_dir, "documents")
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 512 to 4,096 words and return their positions."""
    return pack_documents(load(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th id, excluding self-matches."""
    vectors = load(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    return find_nearest_neighbours(queries, vectors, NUM_NEIGHBOURS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the ids from training."""
    docs = load(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    return identify_language(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping prefixes of longer ones."""
    return format_chats(load(spark, data_dir, "conversations"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the filter."""
    return evaluate_quality(load(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            "kept",
            "repeated_chars",
            "repeated_fraction",
            "longest_repeat",
        ),
    )


def secret_findings(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with pattern match counts and a digest."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return scan_secrets(
        load(spark, data_dir, "documents"), SecretRules(vocabulary)
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first four whitened coordinates of each valid embedding, with fit diagnostics.

    At roughly ten million unit vectors or more, `deviation` overflows a long and becomes null.
    `wide_deviation` holds the same value with 38 digits of precision.
    """
    vectors = load(spark, data_dir, "embeddings")
    model = fit_whitening(vectors, WHITENED_COMPONENTS)
    whitened = whiten(vectors, model).select(
        "vec_id", "whitened", model.deviation().alias("deviation")
    )
    explained = lit(model.explained.tolist()).cast("array<double>")
    # Use an outer generator so Spark does not infer a filter that would project each vector twice.
    coordinates = whitened.selectExpr(
        "vec_id", "deviation", "posexplode_outer(whitened)"
    )
    return coordinates.filter("pos IS NOT NULL").select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        col("deviation").try_cast("long").alias("deviation"),
        col("col").alias("whitened"),
        get(explained, "pos").alias("explained"),
        lit(model.identity_error).alias("identity_error"),
        col("deviation").alias("wide_deviation"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the quality classifier, holding out a third of the ids."""
    docs = load(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = fit_quality_classifier(
        docs, load(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def training_triples(labelled_vectors: DataFrame) -> DataFrame:
    """Return the top five positives for every 50th id, with three hard negatives each."""
    return mine_hard_negatives(labelled_vectors, col("vec_id") % ANCHOR_ID_STRIDE == 0)
