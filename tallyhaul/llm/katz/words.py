"""Encode texts as word id sequences, using a vocabulary that is joined rather than broadcast.

Documents are grouped into chunks of roughly a million words. Each chunk is dictionary-encoded: it
stores its distinct words once and its text as codes into that dictionary. Only the dictionaries are
shuffled to count words and assign ids, in one block per vocabulary partition. Ids are assigned by
descending frequency, so common words get small ids and a compact run-length encoded table can map
any id to its count.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tallyhaul.llm.batches import split_batches_by_bytes
from tallyhaul.llm.katz.blocks import Routing, block_offsets, pack, unpack
from tallyhaul.llm.katz.grams import END, FIRST_WORD_ID, START, UNKNOWN
from tallyhaul.operators.ordering import with_row_number
from tallyhaul.workspace import scratch_table

CHUNK_TEXT_BYTES = 10 << 20

# The vocabulary has one hash partition per this many chunks. The seed matches Spark's `xxhash64`.
CHUNKS_PER_VOCAB_PARTITION = 2
VOCAB_PARTITION_SEED = 42


class WordCounts(NamedTuple):
    """Run-length encoded training counts: the run of ids from `first_ids[i]` has `counts[i]`.

    N tokens have fewer than sqrt(2N) distinct counts, so this stays small enough to broadcast.
    The last entry marks the end of the vocabulary.
    """

    first_ids: list[int]
    counts: list[int]

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the count of each id. START and END count once per document."""
        return np.take(
            self.counts, np.searchsorted(self.first_ids, ids, side="right") - 1
        )

    def types_by_count(self) -> Iterator[tuple[int, int]]:
        """Yield each positive count and its number of types, excluding START (never predicted)."""
        run_lengths = np.diff(self.first_ids).tolist()
        return (
            (count, num_types)
            for count, num_types in zip(self.counts[END:], run_lengths[END:])
            if count
        )


def split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Tokenize `texts` (`id`, `learn`, `text`) into chunks of `ids`, `learn` flags and words.

    `codes` holds the concatenated documents, each wrapped in START and END. A word's code is
    FIRST_WORD_ID plus its index in `words`, a space-separated dictionary. `counts` holds each
    word's frequency in the training documents.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_encode_chunk, split_batches_by_bytes(batches, chunk_bytes))

    columns = "array(id) ids, array(learn) learn, array(X'') codes, text words, array(X'') counts"
    schema = texts.selectExpr(*columns.split(", ")).schema.toNullable()
    return texts.mapInArrow(encode_batches, schema).withColumn(
        "chunk", monotonically_increasing_id()
    )


def _encode_chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    doc_indices = pc.list_parent_indices(tokens).to_numpy()
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    codes = codes[is_word]
    doc_indices = doc_indices[is_word]

    doc_lengths = np.bincount(doc_indices, minlength=len(batch)) + 2
    token_stream = np.full(doc_lengths.sum(), START, np.int32)
    token_stream[np.arange(len(codes)) + 2 * doc_indices + 1] = codes + FIRST_WORD_ID
    token_stream[np.cumsum(doc_lengths) - 1] = END
    train_codes = codes[batch["learn"].to_numpy(zero_copy_only=False)[doc_indices]]

    return pa.record_batch(
        {
            "ids": _to_single_row_list(batch["id"]),
            "learn": _to_single_row_list(batch["learn"]),
            "codes": pack(token_stream),
            "words": pc.binary_join(_to_single_row_list(encoded.dictionary), " "),
            "counts": pack(np.bincount(train_codes, minlength=len(encoded.dictionary))),
        }
    )


def _to_single_row_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _listed(rows: pa.RecordBatch | pa.Table) -> pa.Array:
    return pc.list_flatten(pc.split_pattern(rows["words"], " "))


def _unpack_column(rows: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    return unpack(rows[column])[0]


def _num_vocab_partitions(chunks: DataFrame) -> int:
    return chunks.count() // CHUNKS_PER_VOCAB_PARTITION + 1


def _partition_words(chunks: DataFrame, num_partitions: int) -> DataFrame:
    """Hash-partition each chunk's dictionary.

    Each output row holds the `words` of one chunk (`owner`) for one partition (`share`), with their
    `counts` and dictionary indices (`places`).
    """

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            words = _listed(chunk)
            counts = _unpack_column(chunk, "counts")
            word_bytes = chunk["words"][0].as_buffer().to_pybytes().split(b" ")
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, word_bytes, repeat(VOCAB_PARTITION_SEED)),
                np.uint64,
            )
            sort_order, partition_ids, sizes = Routing.of(
                hashes.view(np.int64) % num_partitions, num_partitions
            )
            word_lists = pa.ListArray.from_arrays(
                block_offsets(sizes), words.take(sort_order)
            )
            yield pa.record_batch(
                {
                    "share": partition_ids,
                    "owner": pa.repeat(chunk["chunk"][0], len(sizes)),
                    "words": pc.binary_join(word_lists, " "),
                    "counts": pack(counts[sort_order], sizes),
                    "places": pack(sort_order, sizes),
                }
            )

    schema = "share LONG, owner LONG, words STRING, counts ARRAY<BINARY>, places ARRAY<BINARY>"
    return chunks.select("chunk", "words", "counts").mapInArrow(
        partition_batches, schema
    )


def build_vocabulary(chunks: DataFrame) -> DataFrame:
    """Return each distinct training `word` with its `count` and `id`."""

    def sum_word_counts(blocks: pa.Table) -> pa.Table:
        partial_counts = pa.table(
            {"word": _listed(blocks), "count": _unpack_column(blocks, "counts")}
        )
        by_word = partial_counts.filter(pc.field("count") > 0).group_by(
            "word", use_threads=False
        )
        return by_word.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    by_partition = (
        _partition_words(chunks, _num_vocab_partitions(chunks))
        .drop("places")
        .groupBy("share")
    )
    word_counts = by_partition.applyInArrow(sum_word_counts, "word STRING, count LONG")
    materialize = partial(scratch_table, label="words")
    ranked = with_row_number(
        materialize(word_counts), [desc("count"), "word"], "rank", materialize
    )
    return ranked.select(
        "word", "count", (col("rank") + (FIRST_WORD_ID - 1)).alias("id")
    )


def collect_word_counts(vocabulary: DataFrame, num_train_docs: int) -> WordCounts:
    """Collect the run-length encoded counts of a vocabulary built from `num_train_docs` documents."""
    runs = sorted(
        vocabulary.groupBy("count").agg(F.min("id"), F.max("id")).collect(),
        reverse=True,
    )
    end_id = runs[-1][2] + 1 if runs else FIRST_WORD_ID
    return WordCounts(
        [START, END, UNKNOWN, *(run[1] for run in runs), end_id],
        [num_train_docs, num_train_docs, 0, *(run[0] for run in runs), 0],
    )


def assign_word_ids(chunks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Re-encode each chunk as `codes` into `word_ids`, its sorted distinct vocabulary ids."""

    def lookup_ids(vocab_partition: pa.Table, blocks: pa.Table) -> pa.Table:
        matched_ids = vocab_partition["id"].take(
            pc.index_in(_listed(blocks), vocab_partition["word"].combine_chunks())
        )
        sizes = pc.count_substring(blocks["words"], " ").to_numpy() + 1
        ids = pack(matched_ids.fill_null(UNKNOWN).to_numpy(), sizes)
        return blocks.select(["owner", "places"]).append_column("ids", ids)

    def reencode_chunk(chunk: pa.Table, chunk_responses: pa.Table) -> pa.Table:
        indices = _unpack_column(chunk_responses, "places")
        ids = np.arange(FIRST_WORD_ID + len(indices))
        ids[FIRST_WORD_ID + indices] = _unpack_column(chunk_responses, "ids")
        word_ids, new_codes = np.unique(ids, return_inverse=True)
        metadata = chunk.select(["chunk", "ids", "learn"])
        encoded = metadata.append_column(
            "codes", pack(new_codes.astype(np.int32)[_unpack_column(chunk, "codes")])
        )
        return encoded.append_column("word_ids", pack(word_ids))

    num_partitions = _num_vocab_partitions(chunks)
    partitioned_vocab = vocabulary.select(
        "word", "id", pmod(xxhash64("word"), lit(num_partitions)).alias("share")
    )
    requests = _partition_words(chunks, num_partitions).drop("counts").groupBy("share")
    responses = partitioned_vocab.groupBy("share").cogroup(requests)
    responses = responses.applyInArrow(
        lookup_ids, "owner LONG, places ARRAY<BINARY>, ids ARRAY<BINARY>"
    )

    texts = chunks.select("chunk", "ids", "learn", "codes")
    schema = texts.withColumn("word_ids", col("codes")).schema
    return (
        texts.groupBy("chunk")
        .cogroup(responses.groupBy("owner"))
        .applyInArrow(reencode_chunk, schema)
    )
