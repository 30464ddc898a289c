"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the table directory.
All stages except the last preserve their input columns, regardless of name. Every stage accepts
an empty table; see the operator docstrings for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.llm.boilerplate import drop_boilerplate
from matchlytics.llm.decontamination import drop_contaminated
from matchlytics.llm.languages import fit_language_model, filter_identified_documents
from matchlytics.llm.queries import packing_manifest
from matchlytics.llm.simhash import drop_near_duplicates
from matchlytics.sources.scratch import scratch_scope
from matchlytics.sources.tables import Tables


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half their text in one of the languages learned from ``lang``.

    Null texts and texts without letters are dropped. The filter ignores a document's own label.
    """
    return filter_identified_documents(docs, fit_language_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and update ``n_chars`` for modified documents.

    All rows are retained, even if their text becomes empty.
    """
    metadata = F.struct("*").withField("text", F.lit("")).alias("doc")
    cleaned = drop_boilerplate(docs.select("doc_id", "source", "text", metadata))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = F.when(F.col("lines_dropped") > 0, length).otherwise(F.col("doc.n_chars"))
    doc = F.col("doc").withField("text", F.col("text")).withField("n_chars", n_chars)
    return cleaned.select(doc.alias("doc")).select("doc.*")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster; all empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table; null texts are kept."""
    return drop_contaminated(docs, Tables(spark, sf_dir).read("benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of length 2,048; a null text yields only its end token."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing the output of each stage."""
    docs = Tables(spark, sf_dir).read("documents")
    stage_outputs = Tables.scratch(spark)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = stage_outputs.replace(name, stage(spark, docs, sf_dir))
    return docs
