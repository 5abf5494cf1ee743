"""Pack documents into fixed-length training sequences using the minimum bin slack heuristic.

Each document is split into pieces: full context windows and one shorter remainder. The packing plan
depends only on the histogram of piece lengths, so it is computed once, from at most one count per
length, regardless of corpus size. For the longest remaining length, a bitset subset-sum search
finds the multiset of remaining lengths that best fills the window, and that pattern is repeated as
often as the counts allow. Each piece's position is then derived from its rank among pieces of the
same length.

When the remaining lengths would leave too much slack, their pieces are concatenated instead and
split again at window boundaries. This keeps padding low for any length distribution.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from tallyhaul.functions.literals import literal_table
from tallyhaul.llm.batches import split_batches_by_bytes
from tallyhaul.llm.expressions import sanitize_text
from tallyhaul.llm.tokenizing import TOKEN_TYPE, Encoder
from tallyhaul.operators.joins import attach
from tallyhaul.workspace import scratch_table

DEFAULT_CAPACITY = 1024
EOS_TOKEN_ID = 0

# Fraction of a window that may be left unused to avoid splitting its pieces again.
MAX_SLACK_RATIO = 0.01

BATCH_TEXT_BYTES = 6 << 20


class PackingPattern(NamedTuple):
    """The number of `pieces` of each length in a window, and how many `windows` use this layout."""

    pieces: Counter[int]
    windows: int

    @property
    def tokens(self) -> int:
        """The number of tokens in one window with this pattern."""
        return sum(length * count for length, count in self.pieces.items())


class Run(NamedTuple):
    """The placement of `pieces` pieces of one `length`, starting at rank `first_rank`.

    Pieces are placed in contiguous groups of `copies`. The first group starts at token offset
    `position` in the concatenated sequences, and each subsequent group `stride` tokens later.
    """

    length: int
    first_rank: int
    pieces: int
    copies: int
    position: int
    stride: int


def best_subset_sum(available: Mapping[int, int], max_sum: int) -> Counter[int]:
    """Return the multiset of `available` lengths with the largest sum not exceeding `max_sum`.

    Longer lengths are preferred. Bit s of the bitset is set if the sum s is reachable. Copies of a
    length are added in groups of 1, 2, 4, ... (binary splitting), and the bitset is saved before
    each group for backtracking.
    """
    reachable = 1
    mask = (2 << max_sum) - 1
    history = []
    for length in sorted(available, reverse=True):
        remaining = min(available[length], max_sum // length)
        group_size = 1
        while remaining and not reachable >> max_sum:
            count = min(group_size, remaining)
            history.append((reachable, length, count))
            reachable = (reachable | reachable << length * count) & mask
            remaining = remaining - count
            group_size = 2 * group_size

    selected = Counter()
    total = reachable.bit_length() - 1
    for prev_reachable, length, count in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += count
            total -= length * count
    return selected


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns that cover `histogram`. Each at least halves some length's count."""
    remaining = +Counter(histogram)
    while remaining:
        seed = Counter([max(remaining)])
        pieces = seed + best_subset_sum(remaining - seed, capacity - max(remaining))
        num_windows = min(
            remaining[length] // count for length, count in pieces.items()
        )
        remaining -= {length: count * num_windows for length, count in pieces.items()}
        yield PackingPattern(pieces, num_windows)


def plan_runs(histogram: Mapping[int, int], capacity: int, max_slack: int) -> list[Run]:
    """Plan every piece's position. Patterns exceeding `max_slack` go last, packed without gaps."""

    def exceeds_max_slack(pattern: PackingPattern) -> bool:
        return capacity - pattern.tokens > max_slack

    runs, placed_counts, start = [], Counter(), 0
    for pattern in sorted(
        minimum_slack_patterns(histogram, capacity), key=exceeds_max_slack
    ):
        stride = pattern.tokens if exceeds_max_slack(pattern) else capacity
        position = start
        for length, count in sorted(pattern.pieces.items(), reverse=True):
            runs.append(
                Run(
                    length,
                    placed_counts[length],
                    count * pattern.windows,
                    count,
                    position,
                    stride,
                )
            )
            placed_counts[length] += count * pattern.windows
            position += length * count
        start += stride * pattern.windows
    return runs


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = DEFAULT_CAPACITY,
    eos_id: int = EOS_TOKEN_ID,
    max_slack_ratio: float = MAX_SLACK_RATIO,
    id_column: str = "doc_id",
    text_column: str = "text",
    escape_special: bool = False,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and pack the result, returning one row per piece.

    Each row has the document's id and `doc_tokens`, the piece's `start` in the document, its
    `length`, its `token_ids` as little-endian 32-bit integers, and its `offset` in the sequence
    `sequence_id`. Sequences are numbered from 0 and filled contiguously. All but the last leave at
    most `max_slack_ratio` of their `capacity` unused. Null or empty text yields only the EOS token,
    and duplicate rows are each packed. Other columns are ignored regardless of name, and an empty
    input returns no rows. Pieces of equal length are placed in input partition order, so
    repartitioning may swap them between sequences. `escape_special` is passed to `Encoder`.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    tokenized = _tokenize_and_split(
        texts, Encoder(tokenizer_path, escape_special), capacity, eos_id
    )
    pieces = scratch_table(tokenized, "pieces", compression="zstd")

    piece_counts = pieces.groupBy("task", "length").agg(F.count("*").alias("pieces"))
    histogram = dict(piece_counts.groupBy("length").sum("pieces").collect())
    runs = plan_runs(histogram, capacity, int(capacity * max_slack_ratio))
    plan = literal_table(spark, runs, ", ".join(f"{name} LONG" for name in Run._fields))

    # A piece's rank is its index within its task plus the count of same-length pieces in earlier
    # tasks. This avoids shuffling all pieces of one length to a single partition.
    running_total = F.sum("pieces").over(Window.partitionBy("length").orderBy("task"))
    rank_offsets = piece_counts.select(
        "task", "length", (running_total - col("pieces")).alias("earlier")
    )
    positioned = (
        attach(pieces, rank_offsets, ["task", "length"])
        .join(broadcast(plan), "length")
        .withColumn("nth", expr("earlier + number - first_rank"))
        .filter("nth >= 0 AND nth < pieces")
        .withColumn(
            "position",
            expr("position + nth DIV copies * stride + nth % copies * length"),
        )
    )
    return _split_at_window_boundaries(positioned, capacity).withColumnRenamed(
        "id", id_column
    )


def _tokenize_and_split(
    texts: DataFrame, encoder: Encoder, capacity: int, eos_id: int
) -> DataFrame:
    numeric_columns = ("doc_tokens", "start", "length", "number")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        length_counts = Counter()
        for batch in split_batches_by_bytes(batches, BATCH_TEXT_BYTES):
            records = []
            for row_index, text_ids in enumerate(encoder.encode(batch["text"])):
                token_ids = np.append(text_ids, TOKEN_TYPE.type(eos_id))
                for start in range(0, len(token_ids), capacity):
                    piece = token_ids[start : start + capacity]
                    records.append(
                        (
                            row_index,
                            len(token_ids),
                            start,
                            len(piece),
                            length_counts[len(piece)],
                            piece.tobytes(),
                        )
                    )
                    length_counts[len(piece)] += 1
            row_indices, *columns = map(pa.array, zip(*records))
            yield pa.record_batch(
                [batch["id"].take(row_indices), *columns],
                ["id", *numeric_columns, "token_ids"],
            )

    numeric_exprs = (f"0L AS {name}" for name in numeric_columns)
    schema = texts.selectExpr("id", *numeric_exprs, "X'' AS token_ids").schema
    return texts.mapInArrow(tokenize_partition, schema).withColumn(
        "task", spark_partition_id()
    )


def _split_at_window_boundaries(pieces: DataFrame, capacity: int) -> DataFrame:
    sequence_ids_sql = (
        f"sequence(position DIV {capacity}, (position + length - 1) DIV {capacity})"
    )
    parts = pieces.selectExpr(
        "*", f"explode({sequence_ids_sql}) AS sequence_id"
    ).selectExpr(
        "*",
        f"greatest(sequence_id * {capacity} - position, 0) AS skipped",
        f"least((sequence_id + 1) * {capacity} - position, length) AS reached",
    )
    itemsize = TOKEN_TYPE.itemsize
    token_slice_sql = f"substr(token_ids, INT(skipped * {itemsize} + 1), INT((reached - skipped) * {itemsize}))"
    return parts.selectExpr(
        "id",
        "doc_tokens",
        "start + skipped AS start",
        "reached - skipped AS length",
        f"{token_slice_sql} AS token_ids",
        "sequence_id",
        f"(position + skipped) % {capacity} AS offset",
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = DEFAULT_CAPACITY, pad_id: int = EOS_TOKEN_ID
) -> DataFrame:
    """Concatenate packed pieces into `sequence_id`, padded `token_ids` and ordered `piece_lengths`.

    The lengths give a trainer the attention boundaries, and their sum is where padding starts.
    """
    parts = sort_array(collect_list(struct("offset", "length", "token_ids")))
    concatenated = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, TOKEN_TYPE).tobytes())
    padded = call_function(
        "rpad", concatenated, lit(capacity * TOKEN_TYPE.itemsize), padding
    )
    grouped = pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    return grouped.select(
        "sequence_id",
        padded.alias("token_ids"),
        col("parts.length").alias("piece_lengths"),
    )
