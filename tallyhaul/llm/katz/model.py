"""Training and scoring with Katz back-off.

    P(w | h) = c*(h w) / c(h)          if h w was seen
             = alpha(h) * P(w | h')    otherwise, where h' is h without its oldest word

c* is the Good-Turing discounted count. alpha(h) is the probability mass left over by discounting
after h, divided by the mass that h' assigns to words not seen after h, so every distribution sums
to exactly one. For unigrams, the leftover mass is split among V + 1 unknown words, where V is the
vocabulary size. This makes an unknown word about as unlikely as a singleton, so noise does not
score like fluent text.

No n-gram is pruned. Counts and weights are stored in a table that is hash-partitioned into shards
of bounded size. During scoring, each text chunk sends its distinct n-grams to their shards, so the
model itself is never shuffled, then evaluates the recursion for every token from the lookup results.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, posexplode
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallyhaul import filesystem
from tallyhaul.llm.batches import LARGE_ROW_OPTIONS
from tallyhaul.llm.expressions import sanitize_text
from tallyhaul.llm.katz import shards, words
from tallyhaul.llm.katz.discounts import MAX_DISCOUNTED_COUNT, count_losses
from tallyhaul.llm.katz.grams import FIRST_WORD_ID, Sharding
from tallyhaul.llm.katz.shards import (
    BLOCK_ARROW_SCHEMA,
    ModelParameters,
    concat_block_tables,
)
from tallyhaul.session import temporary_settings
from tallyhaul.workspace import create_scratch_folder, scratch_table, get_shared_folder

ORDER = 3
SHARD_TOKENS = 1_500_000

# A word pair is hot if it could fill this fraction of a shard and accounts for more than
# 1 / `MAX_HOT_PAIRS` of all pair occurrences, which caps the number of hot pairs.
HOT_PAIR_RATIO = 0.1
MAX_HOT_PAIRS = 1_000_000

# Spark's limit on buckets per table. Beyond it, a bucket holds multiple shards.
MAX_BUCKETS = 100_000

# Enough candidate keys per bucket to almost certainly hit each one. A missed bucket stays empty.
TRIES_PER_BUCKET = 32

# Chunks are scored in this many sequential waves to reduce peak shuffle disk usage.
NUM_WAVES = 2

# Each step is materialized in the shared folder, after which its shuffle files can be deleted.
STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The vectorized reader would hold thousands of these very large rows at once.
    "spark.sql.parquet.enableNestedColumnVectorizedReader": "false",
}

BLOCK_SCHEMA = from_arrow_schema(BLOCK_ARROW_SCHEMA)

Step = Callable[..., Iterator[pa.Table]]


@dataclass(frozen=True)
class KatzModel:
    """A trained model, consisting of the path to its tables and its global parameters."""

    path: str
    parameters: ModelParameters

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load the model that `train_and_score` saved at `path`."""
        params = json.loads(filesystem.read_text(spark, f"{path}/parameters.json"))
        params["words"] = words.WordCounts(*params["words"])
        params["sharding"] = Sharding(*params["sharding"])
        return cls(path, ModelParameters(**params))

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Score new documents the same way `train_and_score` scores held-out documents."""
        spark = docs.sparkSession
        texts = _prepare_texts(docs, lit(False), id_column, text_column)
        with temporary_settings(spark, STEP_SPARK_CONF), _temp_chunk_folder(
            spark
        ) as encoded_folder:
            with _temp_chunk_folder(spark) as staging_folder:
                chunks = _write(
                    words.split_into_chunks(texts, words.CHUNK_TEXT_BYTES),
                    staging_folder,
                )
                encoded = _encode_and_write_chunks(
                    chunks,
                    spark.read.parquet(f"{self.path}/vocabulary"),
                    encoded_folder,
                )
            return _score(encoded, self).withColumnRenamed("id", id_column)


def train_and_score(
    docs: DataFrame,
    train_condition: Column,
    order: int = ORDER,
    path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_bytes: int = words.CHUNK_TEXT_BYTES,
    shard_tokens: int = SHARD_TOKENS,
) -> tuple[KatzModel, DataFrame]:
    """Train on the rows matching `train_condition` and score all rows.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an END token. Each
    output row has the id, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `base_score` (log10 probability under an add-one unigram model), `score` (log10
    probability under the Katz model) and `perplexity`. Null or empty text has only the END token.
    Duplicate rows are each counted and scored. Without training data, every token maps to the
    single unknown word and every score is 0. Other columns are ignored regardless of their names,
    and empty input produces no rows.

    The model is saved to the new folder `path` or, by default, to a scratch folder that lasts until
    the application ends.
    """
    if order < 2:
        raise ValueError("Backing off needs an order of at least 2.")
    spark = docs.sparkSession
    path = path or create_scratch_folder(spark, "katz")
    texts = _prepare_texts(docs, train_condition, id_column, text_column)
    with temporary_settings(spark, STEP_SPARK_CONF), _temp_chunk_folder(
        spark
    ) as encoded_folder:
        with _temp_chunk_folder(spark) as staging_folder:
            chunks = _write(words.split_into_chunks(texts, chunk_bytes), staging_folder)
            words.build_vocabulary(chunks).write.parquet(f"{path}/vocabulary")
            vocabulary = spark.read.parquet(f"{path}/vocabulary")
            encoded = _encode_and_write_chunks(chunks, vocabulary, encoded_folder)
        num_train_docs = (
            encoded.select(explode("learn").alias("learn")).where("learn").count()
        )
        word_counts = words.collect_word_counts(vocabulary, num_train_docs)
        model = KatzModel(path, _train(encoded, word_counts, order, shard_tokens, path))
        filesystem.write_text(
            spark, f"{path}/parameters.json", json.dumps(asdict(model.parameters))
        )
        return model, _score(encoded, model).withColumnRenamed("id", id_column)


def _prepare_texts(
    docs: DataFrame, train_condition: Column, id_column: str, text_column: str
) -> DataFrame:
    return docs.select(
        col(id_column).alias("id"),
        coalesce(train_condition, lit(False)).alias("learn"),
        sanitize_text(text_column).alias("text"),
    )


def _temp_chunk_folder(spark: SparkSession) -> AbstractContextManager[str]:
    return filesystem.short_lived_folder(spark, get_shared_folder(spark), "chunks")


def _write(chunks: DataFrame, folder: str, *partition_columns: str) -> DataFrame:
    chunks.write.options(**LARGE_ROW_OPTIONS).parquet(
        folder, "append", list(partition_columns)
    )
    return chunks.sparkSession.read.schema(chunks.schema).parquet(folder)


def _encode_and_write_chunks(
    chunks: DataFrame, vocabulary: DataFrame, folder: str
) -> DataFrame:
    wave = pmod("chunk", lit(NUM_WAVES))
    return _write(
        words.assign_word_ids(chunks, vocabulary).withColumn("wave", wave),
        folder,
        "wave",
    )


@contextmanager
def _register_ngram_table(
    spark: SparkSession, path: str, shard_count: int
) -> Iterator[str]:
    """Register the n-gram files as an external bucketed table. Dropping it keeps the files."""
    table_name = f"katz_{uuid.uuid4().hex}"
    location = filesystem.qualify_path(spark, f"{path}/ngrams")
    filesystem.make_folder(spark, location)
    options = ", ".join(
        f"'{key}' '{value}'" for key, value in LARGE_ROW_OPTIONS.items()
    )
    spark.sql(
        f"CREATE TABLE {table_name} ({BLOCK_SCHEMA.toDDL()}) USING parquet OPTIONS ({options}) "
        f"CLUSTERED BY (shard) INTO {min(shard_count, MAX_BUCKETS)} BUCKETS LOCATION :location",
        {"location": location},
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _find_bucket_keys(spark: SparkSession, num_buckets: int) -> list[int]:
    """Find the smallest key Spark hashes into each bucket. Plain shard numbers would collide."""
    candidates = spark.range(num_buckets * TRIES_PER_BUCKET).groupBy(
        pmod(F.hash("id"), lit(num_buckets))
    )
    return sorted(key for _, key in candidates.min("id").collect())


def _map_chunks(
    chunks: DataFrame,
    func: Callable[[pa.RecordBatch], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from func(batch.slice(row, 1)).to_batches()

    return chunks.mapInArrow(map_partition, schema)


def _map_chunks_to_blocks(chunks: DataFrame, step: Step, *args: object) -> DataFrame:
    return _map_chunks(
        chunks, lambda chunk: concat_block_tables(step(chunk, *args)), BLOCK_SCHEMA
    )


def _apply_per_shard(df: DataFrame, step: Step, *args: object) -> DataFrame:
    return df.groupBy("shard").applyInArrow(
        lambda group: concat_block_tables(step(group, *args)), BLOCK_SCHEMA
    )


def _train(
    chunks: DataFrame,
    word_counts: words.WordCounts,
    order: int,
    shard_tokens: int,
    path: str,
) -> ModelParameters:
    spark = chunks.sparkSession
    num_tokens = sum(
        count * num_types for count, num_types in word_counts.types_by_count()
    )
    hot_pairs = _find_hot_pairs(
        chunks,
        word_counts,
        max(HOT_PAIR_RATIO * shard_tokens, num_tokens / MAX_HOT_PAIRS),
    )
    shard_count = num_tokens // shard_tokens + 1
    num_buckets = min(shard_count, MAX_BUCKETS)
    sharding = Sharding(
        shard_count,
        sorted(map(list, hot_pairs.collect())),
        _find_bucket_keys(spark, num_buckets),
    )

    with _register_ngram_table(spark, path, sharding.shards) as table_name:
        partial_counts = _map_chunks_to_blocks(
            chunks, shards.count_chunk, order, sharding
        )
        partial_counts = partial_counts.repartition(num_buckets, "shard")
        _apply_per_shard(
            partial_counts, shards.merge_counts, sharding
        ).write.insertInto(table_name)
        if sharding.hot_pairs:
            hot_shard = hot_pairs.withColumn(
                "shard", lit(int(sharding.label(shard_count))).cast("long")
            )
            _apply_per_shard(hot_shard, shards.store_hot_pairs).write.insertInto(
                table_name
            )

        counts_of_counts = _compute_counts_of_counts(
            spark.table(table_name), word_counts, order
        )
        parameters = ModelParameters.derive(
            order, sharding, word_counts, list(map(count_losses, counts_of_counts))
        )
        masses = _apply_per_shard(
            spark.table(table_name), shards.context_masses, parameters
        )
        masses = masses.repartition(num_buckets, "shard")
        _apply_per_shard(masses, shards.backoff_weights, parameters).write.insertInto(
            table_name
        )
    return parameters


def _find_hot_pairs(
    chunks: DataFrame, word_counts: words.WordCounts, threshold: float
) -> DataFrame:
    """Find word pairs seen more than `threshold` times. Only words that frequent can form one."""
    runs = zip(word_counts.first_ids, word_counts.counts)
    id_limit = next(
        first_id
        for first_id, count in runs
        if first_id >= FIRST_WORD_ID and count <= threshold
    )
    count_pairs = partial(shards.common_pairs, id_limit=id_limit)
    pairs = _map_chunks(chunks, count_pairs, "word LONG, before LONG, count LONG")
    totals = pairs.groupBy("word", "before").agg(F.sum("count").alias("count"))
    return scratch_table(totals.where(col("count") > threshold), "hot-pairs")


def _compute_counts_of_counts(
    ngrams: DataFrame, word_counts: words.WordCounts, order: int
) -> list[list[int]]:
    """Count the distinct n-grams seen 0, 1, 2, ... times, for each length from 1 to `order`."""
    counts_of_counts = np.zeros((order, MAX_DISCOUNTED_COUNT + 2), np.int64)
    for count, num_types in word_counts.types_by_count():
        if count <= MAX_DISCOUNTED_COUNT + 1:
            counts_of_counts[0, count] += num_types
    exploded = ngrams.select("length", posexplode("spectrum").alias("count", "grams"))
    for length, count, num_grams in (
        exploded.groupBy("length", "count").sum("grams").collect()
    ):
        counts_of_counts[length - 1, count] = num_grams
    return counts_of_counts.tolist()


def _score(chunks: DataFrame, model: KatzModel) -> DataFrame:
    spark = chunks.sparkSession
    parameters = model.parameters
    metric_exprs = (
        "0L AS n_tokens",
        "0L AS n_known",
        "0D AS base_score",
        "0D AS score",
    )
    schema = chunks.selectExpr(
        "ids[0] AS id", "learn[0] AS learn", *metric_exprs
    ).schema
    folder = create_scratch_folder(spark, "scores")

    with _register_ngram_table(
        spark, model.path, parameters.sharding.shards
    ) as table_name:
        for (wave,) in chunks.select("wave").distinct().collect():
            wave_chunks = chunks.where(col("wave") == wave)
            requests = _map_chunks_to_blocks(wave_chunks, shards.ask, parameters)
            cogrouped = (
                spark.table(table_name)
                .groupBy("shard")
                .cogroup(requests.groupBy("shard"))
            )
            responses = cogrouped.applyInArrow(
                lambda stored, shard_requests: concat_block_tables(
                    shards.lookup_ngrams(stored, shard_requests, parameters)
                ),
                BLOCK_SCHEMA,
            )
            wave_chunks.groupBy("chunk").cogroup(
                responses.groupBy("asker")
            ).applyInArrow(
                lambda chunk, chunk_responses: shards.score_chunk(
                    chunk, chunk_responses, parameters
                ),
                schema,
            ).write.parquet(
                folder, "append"
            )

    return (
        spark.read.schema(schema)
        .parquet(folder)
        .selectExpr(
            "id",
            "NOT learn AS held_out",
            "n_tokens",
            "n_known",
            f"{parameters.tokens}L AS train_tokens",
            "base_score",
            "score",
            "power(10, -score / n_tokens) AS perplexity",
        )
    )
