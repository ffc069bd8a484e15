"""A five-stage pipeline from raw documents to packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All but the
last stage return documents. `run` writes each stage's output to Parquet, so that losing an executor
never recomputes more than part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from routepulse.llm.boilerplate import remove_boilerplate_preserving_content
from routepulse.llm.mixing import assign_cyclic_weights, mix_sources
from routepulse.llm.packing import pack_documents
from routepulse.llm.quality import filter_by_quality
from routepulse.llm.queries import SOURCE_WEIGHT_CYCLE, load
from routepulse.llm.simhash import drop_near_duplicates
from routepulse.workspace import new_output_path, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repetitive or too-short documents, including those with null or empty text."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, keeping a full copy of any widely republished text."""
    return remove_boilerplate_preserving_content(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, dropping documents with no words."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document copy to a sequence; documents with no words are not assigned one."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all `STAGES` on the `documents` table in `sf_dir`. Empty input produces empty output.

    Each stage's output is written to `<output_dir>/<stage>`, by default in the shared directory.
    The packed sequences reference the texts in `source_mixing`.
    """
    output_root = output_dir or new_output_path(spark, "corpus_pipeline")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
