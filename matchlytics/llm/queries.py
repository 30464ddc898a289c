"""Queries that run the operators on a directory of tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.llm.boilerplate import drop_boilerplate
from matchlytics.llm.decontamination import find_leaks
from matchlytics.llm.embeddings import near_duplicate_vectors
from matchlytics.llm.labelers import PII_TYPES
from matchlytics.llm.languages import fit_language_model, identify_languages
from matchlytics.llm.packing import pack_in_hilbert_order
from matchlytics.llm.personal_data import find_personal_data
from matchlytics.llm.perspectives import render_participant_views
from matchlytics.llm.sharding import shuffle_into_shards
from matchlytics.llm.simhash import near_duplicate_groups
from matchlytics.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from matchlytics.sources.tables import Tables

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups_df = near_duplicate_groups(Tables(spark, data_dir).read("documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from every participant's perspective, with loss spans."""
    return render_participant_views(Tables(spark, data_dir).read("conversations"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by rule, falling back to URL features."""
    return classify_urls(Tables(spark, data_dir).read("pages"), URL_RULES).drop("url")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the position of each document segment in packed sequences of 2,048 tokens."""
    return packing_manifest(Tables(spark, data_dir).read("documents"), tokenizer_file)


def packing_manifest(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the segments from ``pack_in_hilbert_order``, with token ids replaced by a checksum.

    The default tokenizer is the word-level BPE in the ``TOKENIZER_DIR`` directory.
    """
    tokenizer_file = (
        tokenizer_file or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    return pack_in_hilbert_order(documents, tokenizer_file).select(
        *("doc_id", "start", "length"),
        F.crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "curve_key"),
    )


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that repeat within each document's source."""
    return drop_boilerplate(Tables(spark, data_dir).read("documents"))


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's languages, holding out a quarter of the documents from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    documents_df = (
        Tables(spark, data_dir)
        .read("documents")
        .withColumn("held_out", fold.eqNullSafe(2))
    )
    model = fit_language_model(documents_df.filter("NOT held_out"))
    return identify_languages(documents_df, model).select(
        "doc_id",
        "held_out",
        F.col("language.lang").alias("lang_pred"),
        *("language.score", "language.accepted"),
        F.to_json("language.shares").alias("shares"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the match count and the closest item."""
    tables = Tables(spark, data_dir)
    max_similarity = F.array_max("leaks.similarity")
    best_match = F.get(
        "leaks", (F.array_position("leaks.similarity", max_similarity) - 1).cast("int")
    )
    return find_leaks(tables.read("documents"), tables.read("benchmark")).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        *(
            best_match[field].alias(field)
            for field in ("item_id", "first_word", "similarity")
        ),
        F.to_json("leaks").alias("leaks"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle, with its size and checksum."""
    sharded_df = shuffle_into_shards(Tables(spark, data_dir).read("documents"), shards)
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return sharded_df.select(
        "doc_id",
        (F.length(content) + 1).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        *("shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of the base spans."""

    def serialize_spans(spans: Column) -> Column:
        triples = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(triples, ",")

    def count_spans(type_name: str) -> Column:
        return F.size(F.filter("spans.kind", lambda name: name == type_name)).cast(
            "long"
        )

    return find_personal_data(Tables(spark, data_dir).read("documents")).select(
        "doc_id",
        *(
            count_spans(pii_type.name).alias(f"n_{pii_type.name}")
            for pii_type in PII_TYPES
            if pii_type.base
        ),
        F.sha2(
            serialize_spans(F.filter("spans", lambda span: span["base"])), 256
        ).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and group at a cosine threshold of 0.95."""
    return near_duplicate_vectors(Tables(spark, data_dir).read("embeddings"))
