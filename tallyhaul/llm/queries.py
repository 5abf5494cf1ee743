"""Queries that run the corpus operators on the `<name>.parquet` tables in a data directory.

| Table | Columns |
| --- | --- |
| `documents` | doc_id, text, lang, source, n_chars |
| `labels` | doc_id, quality (1 for good, 0 for bad) |
| `benchmark` | item_id, text |
| `pages` | page_id, url, html |
| `embeddings` | vec_id, embedding, label |
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from tallyhaul.llm import (
    decontamination,
    embedding_dedup,
    html_text,
    packing,
    pii,
    quality,
    simhash,
    token_counts,
    vector_codes,
)
from tallyhaul.llm.katz.model import train_and_score
from tallyhaul.llm.neighbours import NeighbourIndex
from tallyhaul.operators.bloom import BloomFilter
from tallyhaul.sources.tables import get_table_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"

# Selects the query vectors for nearest neighbour search.
QUERY_VECTOR_FILTER = "vec_id % 100 = 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table without enforcing a schema."""
    return spark.read.parquet(get_table_path(data_dir, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out(fold: int, num_folds: int) -> Column:
    """Return a predicate for the holdout fold, based only on `doc_id`. Null ids are held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(True))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Katz trigram model trained on six sevenths of the documents."""
    return train_and_score(
        read_table(spark, data_dir, "documents"), ~is_held_out(2, 7)
    )[1]


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def train_quality_model(features_df: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train a quality model on the labelled documents in `features_df`, holding out one fifth."""
    labels = read_table(features_df.sparkSession, data_dir, "labels")
    return quality.fit_to_labels(features_df, labels.filter(~is_held_out(0, 5)))


def prefilter_labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select labelled documents with a Bloom filter to avoid shuffling text.

    The result may include a few false positives.
    """
    ids = read_table(spark, data_dir, "labels").select("doc_id")
    return BloomFilter(ids, ids.count()).suspects(
        read_table(spark, data_dir, "documents")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, pass/fail prediction and holdout flag."""
    features_df = quality.extract_features(read_table(spark, data_dir, "documents"))
    scored = train_quality_model(features_df, data_dir).classify(features_df)
    return scored.select(
        "doc_id", is_held_out(0, 5).alias("held_out"), "score", "predicted"
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the pre-tokens and unigram tokens in each document."""
    vocabulary = token_counts.load_vocabulary(
        tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items that share a passage with each document."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    return html_text.extract_pages(read_table(spark, data_dir, "pages"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts by rule, a digest of the rule-based spans, and all spans."""

    def serialize_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        entries = transform(
            spans, lambda span: concat_ws(":", *(span[name] for name in fields))
        )
        return array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return pii.find_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.RULES
        ),
        sha2(serialize_spans(filter_spans(*pii.RULES)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and group."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the location and checksum of each document chunk in the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finite vector's product quantization code (hex), error and codebook digest."""
    vectors = read_table(spark, data_dir, "embeddings")
    codebooks = vector_codes.train_codebooks(vectors)
    return vector_codes.compress(vectors, codebooks).withColumns(
        {"code": lower(F.hex("code")), "codebooks_sha256": lit(codebooks.sha256)}
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours of every hundredth vector, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(vectors).search(
        vectors.filter(QUERY_VECTOR_FILTER), k=10
    )
