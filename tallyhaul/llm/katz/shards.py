"""Executor-side functions that process a single text chunk or model shard.

Tasks exchange blocks. Each block holds `size` sorted n-grams of the same `length` and `shard`, with
their `counts` or `weights`. The model is stored in the same block format.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhaul.llm.katz.blocks import (
    PACKED_TYPE,
    pack,
    pack_sorted,
    unpack,
    unpack_doubles,
    unpack_sorted,
)
from tallyhaul.llm.katz.discounts import MAX_DISCOUNTED_COUNT, apply_discounts, lost
from tallyhaul.llm.katz.grams import (
    START,
    Sharding,
    distinct,
    look_up,
    count_ngrams,
    windows,
)
from tallyhaul.llm.katz.words import WordCounts

BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "length": pa.int64(),
        "size": pa.int64(),
        "grams": PACKED_TYPE,
        "counts": PACKED_TYPE,
        "weights": PACKED_TYPE,
        "spectrum": pa.list_(pa.int64()),
        "asker": pa.int64(),
    }
)


@dataclass(frozen=True)
class ModelParameters:
    """Global parameters sent to every task. `losses[n - 1]` holds the discounts for length n."""

    order: int
    sharding: Sharding
    words: WordCounts
    losses: list[list[float]]
    tokens: int
    types: int
    unknown_probability: float

    @classmethod
    def derive(
        cls,
        order: int,
        sharding: Sharding,
        word_counts: WordCounts,
        losses: list[list[float]],
    ):
        """Build the parameters, deriving totals and unknown-word probability from word counts."""
        counts, types_per_count = np.array([(0, 0), *word_counts.types_by_count()]).T
        num_tokens = int(counts @ types_per_count)
        num_types = int(types_per_count.sum())
        leftover = (
            lost(counts, losses[0]) @ types_per_count / num_tokens
            if num_tokens
            else 1.0
        )
        return cls(
            order,
            sharding,
            word_counts,
            losses,
            num_tokens,
            num_types,
            float(leftover) / (num_types + 1),
        )


def concat_block_tables(tables: Iterable[pa.Table]) -> pa.Table:
    """Concatenate block tables, filling missing columns with nulls."""
    return pa.concat_tables(
        [BLOCK_ARROW_SCHEMA.empty_table(), *tables], promote_options="default"
    )


def _group_by_length(blocks: pa.Table, column: str) -> dict[int, pa.Table]:
    """Group blocks with a non-null `column` by ascending length, sorting each group by shard."""
    sort_order = np.argsort(blocks["shard"].to_numpy(), kind="stable")
    lengths = (blocks["length"].to_numpy() * pc.is_valid(blocks[column]).to_numpy())[
        sort_order
    ]
    return {
        int(n): blocks.take(sort_order[lengths == n]) for n in np.unique(lengths) if n
    }


def _unpack_ngrams(blocks: pa.Table) -> np.ndarray:
    return unpack_sorted(
        blocks["grams"], blocks["size"].to_numpy(), blocks["length"][0].as_py()
    )


def _sum_by_ngram(
    grams: np.ndarray, values: np.ndarray, sort_kind: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and their summed values. Doubles sum counts exactly up to 2^53."""
    grams, inverse = distinct(grams, sort_kind)
    sums = np.stack([np.bincount(inverse, row, grams.shape[1]) for row in values])
    return grams, sums if values.dtype.kind == "f" else sums.astype(np.int64)


def _partition_by_shard(
    grams: np.ndarray, sharding: Sharding, **columns: np.ndarray
) -> pa.Table:
    """Partition sorted n-grams and their `columns` into one block per non-empty shard."""
    sort_order, shard_ids, sizes = sharding.route(grams)
    sorted_columns = {
        name: values.take(sort_order, axis=-1) for name, values in columns.items()
    }
    return _blocks(
        sharding.label(shard_ids),
        sizes,
        grams.take(sort_order, axis=1),
        **sorted_columns
    )


def _blocks(
    shards: np.ndarray, sizes: np.ndarray, grams: np.ndarray, **columns
) -> pa.Table:
    metadata = {
        "shard": shards,
        "length": np.full(len(sizes), len(grams)),
        "size": sizes,
    }
    packed = {name: pack(values, sizes) for name, values in columns.items()}
    return pa.table(metadata | {"grams": pack_sorted(grams, sizes)} | packed)


def _build_shard_block(
    shard_rows: pa.Table, grams: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Build a single block of n-grams for the shard that `shard_rows` belong to."""
    return _blocks(
        shard_rows["shard"].to_numpy()[:1], np.array([grams.shape[1]]), grams, **columns
    )


class _Text(NamedTuple):
    """An unpacked chunk, with each token's index into `word_ids` and training flag (`learn`)."""

    codes: np.ndarray
    word_ids: np.ndarray
    learn: np.ndarray

    @classmethod
    def of(cls, chunk: pa.RecordBatch | pa.Table) -> "_Text":
        codes, word_ids = (unpack(chunk[name])[0] for name in ("codes", "word_ids"))
        doc_lengths = np.diff(np.flatnonzero(codes == START), append=len(codes))
        train_flags = chunk["learn"][0].values.to_numpy(zero_copy_only=False)
        return cls(codes, word_ids, np.repeat(train_flags, doc_lengths))


def common_pairs(chunk: pa.RecordBatch, id_limit: int) -> pa.Table:
    """Count the bigrams in a chunk's training text whose word ids are both below `id_limit`."""
    codes, word_ids, is_train = _Text.of(chunk)
    pairs = windows(codes[is_train], 2)
    is_candidate = pairs.max(axis=0) < np.searchsorted(word_ids, id_limit)
    pairs, counts = count_ngrams(pairs.compress(is_candidate, axis=1))
    return pa.table(
        [*word_ids[pairs].astype(np.int64), counts], ["word", "before", "count"]
    )


def count_chunk(
    chunk: pa.RecordBatch, order: int, sharding: Sharding
) -> Iterator[pa.Table]:
    """Count a chunk's highest-order training n-grams, from which lower orders are derived.

    The n-gram ending at a document's START is also counted, as the context of its first word.
    """
    codes, word_ids, is_train = _Text.of(chunk)
    grams, counts = count_ngrams(windows(codes[is_train], order))
    yield _partition_by_shard(word_ids[grams], sharding, counts=counts)


def merge_counts(blocks: pa.Table, sharding: Sharding) -> Iterator[pa.Table]:
    """Aggregate a shard's counts for every n-gram length of 2 or more.

    Hot pairs are dropped because the shard has only partial counts for them.
    """
    grams = _unpack_ngrams(blocks)
    counts = unpack(blocks["counts"])
    for length in range(len(grams), 1, -1):
        grams, counts = _sum_by_ngram(grams[:length], counts, "stable")
        if length == 2:
            is_complete = sharding.hot_counts(grams) == 0
            grams = grams.compress(is_complete, axis=1)
            counts = counts.compress(is_complete, axis=1)
        if counts.size:
            yield _build_count_block(blocks, grams, counts[0])


def store_hot_pairs(pairs: pa.Table) -> Iterator[pa.Table]:
    """Build a dedicated shard from the hot pairs' aggregated `common_pairs` counts."""
    sorted_pairs = pairs.sort_by([("word", "ascending"), ("before", "ascending")])
    *grams, counts = (
        sorted_pairs[name].to_numpy() for name in ("word", "before", "count")
    )
    yield _build_count_block(pairs, np.stack(grams), counts)


def _build_count_block(
    shard_rows: pa.Table, grams: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Build a block of final counts, with the counts of counts for rare n-grams in `spectrum`."""
    low_counts = counts[(grams[0] != START) & (counts <= MAX_DISCOUNTED_COUNT + 1)]
    counts_of_counts = pa.array([np.bincount(low_counts, minlength=1)])
    return _build_shard_block(shard_rows, grams, counts=counts).append_column(
        "spectrum", counts_of_counts
    )


def _count(
    counts_by_length: dict[int, tuple], grams: np.ndarray, sharding: Sharding
) -> np.ndarray:
    """Look up n-gram counts in the hot pairs and a shard's `counts_by_length`, defaulting to 0."""
    counts = (
        sharding.hot_counts(grams)
        if len(grams) == 2
        else np.zeros(grams.shape[1], np.int64)
    )
    if len(grams) not in counts_by_length:
        return counts
    return np.maximum(counts, look_up(*counts_by_length[len(grams)], grams, missing=0))


class _Shard:
    """The stored counts and back-off weights of one shard, keyed by n-gram length."""

    def __init__(self, stored: pa.Table, sharding: Sharding):
        self.sharding = sharding
        self.counts, self.weights = (
            {
                length: (_unpack_ngrams(blocks), decode(blocks[column])[0])
                for length, blocks in _group_by_length(stored, column).items()
            }
            for column, decode in (("counts", unpack), ("weights", unpack_doubles))
        )

    def count(self, grams: np.ndarray) -> np.ndarray:
        return _count(self.counts, grams, self.sharding)

    def weight(self, contexts: np.ndarray) -> np.ndarray:
        """Return each context's back-off weight. Unseen contexts back off fully, with weight 1."""
        if len(contexts) not in self.weights:
            return np.ones(contexts.shape[1])
        return look_up(*self.weights[len(contexts)], contexts, missing=1)


def context_masses(stored: pa.Table, model: ModelParameters) -> Iterator[pa.Table]:
    """Compute a shard's three partial sums per context, partitioned by the context's shard.

    The sums cover the words seen after the context: their counts, the amount removed by
    discounting, and their discounted counts after the back-off context. Aggregating before the
    shuffle avoids skew from frequent contexts.
    """
    shard = _Shard(stored, model.sharding)
    for length, (grams, counts) in shard.counts.items():
        is_predicted = grams[0] != START
        if not is_predicted.any():
            continue
        grams = grams.compress(is_predicted, axis=1)
        counts = counts[is_predicted]
        backoff_counts = (
            shard.count(grams[:-1]) if length > 2 else model.words.of(grams[0])
        )
        leftover = lost(counts, model.losses[length - 1])
        seen_mass = apply_discounts(backoff_counts, model.losses[length - 2])
        contexts, sums = _sum_by_ngram(
            grams[1:], np.stack([counts, leftover, seen_mass]), "quicksort"
        )
        yield _partition_by_shard(
            contexts, model.sharding, counts=sums[0].astype(np.int64), weights=sums[1:]
        )


def backoff_weights(blocks: pa.Table, model: ModelParameters) -> Iterator[pa.Table]:
    """Compute the back-off weights that normalize the distribution of each context in a shard."""
    totals = {}
    for length, group in _group_by_length(blocks, "weights").items():
        partial_sums = np.vstack(
            [unpack(group["counts"]), unpack_doubles(group["weights"], 2)]
        )
        contexts, (total, leftover, seen_mass) = _sum_by_ngram(
            _unpack_ngrams(group), partial_sums, "stable"
        )
        totals[length] = contexts, total
        if length > 2:
            backoff_total = _count(totals, contexts[:-1], model.sharding)
        else:
            backoff_total = model.words.of(contexts[0]) if length == 2 else model.tokens
        weights = leftover / total * backoff_total / (backoff_total - seen_mass)
        yield _build_shard_block(group, contexts, weights=weights)


def _lookup_positions(text: _Text, length: int, order: int) -> np.ndarray | slice:
    """Return the token positions whose n-grams of the given `length` need a lookup.

    Every token needs counts, which are fetched with its highest-order n-gram. Only held-out
    documents can back off, so lower-order weight lookups are skipped for training documents.
    """
    return np.flatnonzero(~text.learn) if length < order else slice(None)


def ask(chunk: pa.RecordBatch, model: ModelParameters) -> Iterator[pa.Table]:
    """Build the lookup request blocks needed to score a chunk."""
    text = _Text.of(chunk)
    for length in range(1, model.order + 1):
        grams, _ = count_ngrams(
            windows(text.codes[_lookup_positions(text, length, model.order)], length)
        )
        blocks = _partition_by_shard(text.word_ids[grams], model.sharding)
        yield blocks.append_column("asker", pa.repeat(chunk["chunk"][0], len(blocks)))


def lookup_ngrams(
    stored: pa.Table, requests: pa.Table, model: ModelParameters
) -> Iterator[pa.Table]:
    """Look up the n-grams of each request block, preserving their order.

    A highest-order n-gram returns the counts of its suffixes of two or more words, which are
    co-located in the same shard. A lower-order n-gram returns its back-off weight as a context.
    """
    shard = _Shard(stored, model.sharding)
    for length, blocks in _group_by_length(requests, "grams").items():
        grams, sizes = _unpack_ngrams(blocks), blocks["size"].to_numpy()
        metadata = blocks.select(["shard", "length", "asker"])
        if length == model.order:
            counts = np.stack([shard.count(grams[:n]) for n in range(2, length + 1)])
            yield metadata.append_column("counts", pack(counts, sizes))
        else:
            yield metadata.append_column("weights", pack(shard.weight(grams), sizes))


def score_chunk(
    chunk: pa.Table, responses: pa.Table, model: ModelParameters
) -> pa.Table:
    """Evaluate the back-off recursion from unigrams up and sum log probabilities per document."""
    text = _Text.of(chunk)
    count_blocks = _group_by_length(responses, "counts")
    weight_blocks = _group_by_length(responses, "weights")

    def align_to_tokens(length: int, results: np.ndarray) -> np.ndarray:
        """Map lookup results, which arrive in shard order, back to token order."""
        grams, inverse = distinct(
            windows(text.codes[_lookup_positions(text, length, model.order)], length)
        )
        request_order = model.sharding.route(text.word_ids[grams]).order
        result_indices = np.empty(len(request_order), np.int32)
        result_indices[request_order] = np.arange(len(request_order), dtype=np.int32)
        return results.take(result_indices[inverse], axis=1)

    lower_order_counts = word_counts = model.words.of(text.word_ids)[text.codes]
    unigram_probability = apply_discounts(word_counts, model.losses[0]) / max(
        model.tokens, 1
    )
    probability = np.where(
        word_counts > 0, unigram_probability, model.unknown_probability
    )
    higher_order_counts = align_to_tokens(
        model.order, unpack(count_blocks[model.order]["counts"], model.order - 1)
    )
    for context_length, (losses, counts) in enumerate(
        zip(model.losses[1:], higher_order_counts), start=1
    ):
        # A token's context is the (n-1)-gram ending at the previous token.
        if context_length in weight_blocks:
            (weights,) = align_to_tokens(
                context_length, unpack_doubles(weight_blocks[context_length]["weights"])
            )
            probability[
                _lookup_positions(text, context_length, model.order)[1:]
            ] *= weights[:-1]
        context_counts = np.roll(lower_order_counts, 1).clip(min=1)
        np.divide(
            apply_discounts(counts, losses),
            context_counts,
            out=probability,
            where=counts > 0,
        )
        lower_order_counts = counts

    is_token = text.codes != START

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.where(is_token, values, 0), np.flatnonzero(~is_token))

    add_one_probability = (word_counts + 1) / (model.tokens + model.types + 1)
    return pa.table(
        {
            "id": chunk["ids"][0].values,
            "learn": chunk["learn"][0].values,
            "n_tokens": sum_per_document(1),
            "n_known": sum_per_document(word_counts > 0),
            "base_score": sum_per_document(np.log10(add_one_probability)),
            "score": sum_per_document(np.log10(probability)),
        }
    )
