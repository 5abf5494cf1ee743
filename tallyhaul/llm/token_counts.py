"""Count tokens under a unigram vocabulary, using Viterbi segmentation memoized in a trie.

Text is split on spaces into pre-tokens, each prefixed with `▁`. The best segmentation of a
prefix does not depend on what follows it, so each task inserts its distinct pre-tokens into a trie
and computes one forward score per node. A pre-token's terminal node stores the number of pieces on
its best path, and these counts are summed per document. No shuffle is required.
"""

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhaul.llm.batches import segment_sums, split_batches_by_bytes
from tallyhaul.llm.expressions import sanitize_text

WORD_START = "▁"

# An out-of-vocabulary character scores this far below the lowest-scoring piece.
FALLBACK_PENALTY = 10.0

# Bytes of text processed per trie, which bounds task memory.
TRIE_TEXT_BYTES = 14 << 20


def load_vocabulary(path: str) -> dict[str, float]:
    """Load the non-special pieces of a SentencePiece model with their log probabilities.

    A BPE model stores merge ranks instead of probabilities. Its pieces are assigned Zipfian
    probabilities by rank, so token counts only approximate those of the original tokenizer.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if np.array_equal(scores, scores.round()):
        weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(weights / weights.sum())
    return dict(zip(model.id_to_piece(ids), scores.tolist()))


class ForwardTrie:
    """A trie of pre-tokens whose nodes hold the forward score of their prefix.

    Pre-tokens are inserted in sorted order, so branches are never revisited and only the path to
    the latest pre-token is kept. Unsorted input gives the same counts but reuses fewer prefixes.
    Each node stores its best score, the number of pieces on its best path, and the start offsets
    of partially matched pieces.
    """

    def __init__(self, vocabulary: Mapping[str, float]):
        # Also index piece prefixes, scored -inf so they are never selected.
        prefixes = (piece[:end] for piece in vocabulary for end in range(1, len(piece)))
        self._scores = {**dict.fromkeys(prefixes, -math.inf), **vocabulary}
        self._fallback = min(vocabulary.values(), default=0.0) - FALLBACK_PENALTY
        self.nodes = 0

    def terminal_counts(self, pre_tokens: Iterable[str]) -> Iterator[int]:
        """Insert each pre-token and yield the number of pieces in its most probable segmentation.

        An out-of-vocabulary character falls back to one piece per UTF-8 byte. Ties are broken in
        favor of the longer final piece.
        """
        get_score = self._scores.get
        fallback = self._fallback
        path, prev_word = [(0.0, 0, [0])], ""
        for word in pre_tokens:
            prefix_len = 0
            for prev_char, char in zip(prev_word, word):
                if prev_char != char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            self.nodes += len(word) - prefix_len

            for end in range(prefix_len + 1, len(word) + 1):
                score, num_pieces, starts = path[-1]
                best_score = -math.inf
                best_start = None
                active_starts = []
                for start in starts:
                    piece_score = get_score(word[start:end])
                    if piece_score is not None:
                        active_starts.append(start)
                        if (path_score := path[start][0] + piece_score) > best_score:
                            best_score, best_start = path_score, start
                active_starts.append(end)
                if score + fallback > best_score:
                    path.append(
                        (
                            score + fallback,
                            num_pieces + len(word[end - 1].encode()),
                            active_starts,
                        )
                    )
                else:
                    path.append((best_score, path[best_start][1] + 1, active_starts))
            prev_word = word
            yield path[-1][1]


def count_tokens(
    docs: DataFrame,
    vocabulary: Mapping[str, float],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_pre_tokens` and `n_tokens`, given log probabilities per piece.

    Null and empty texts count as 0. Line breaks and repeated spaces are not normalized, and
    duplicate rows are preserved. Other columns are ignored regardless of name, and empty input
    returns no rows. The vocabulary is sent to every task; its size is independent of the corpus.
    """
    trie = ForwardTrie(vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, TRIE_TEXT_BYTES):
            pre_token_counts, token_counts = _count_batch_tokens(batch["text"], trie)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_pre_tokens": pre_token_counts,
                    "n_tokens": token_counts,
                }
            )

    texts = docs.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    schema = texts.selectExpr("id", "0L AS n_pre_tokens", "0L AS n_tokens").schema
    return texts.mapInArrow(count_partition, schema).withColumnRenamed("id", id_column)


def _count_batch_tokens(
    texts: pa.Array, trie: ForwardTrie
) -> tuple[np.ndarray, np.ndarray]:
    word_lists = pc.split_pattern(texts, " ")
    lengths = pc.list_value_length(word_lists).to_numpy().astype(np.int64)
    encoded = word_lists.flatten().dictionary_encode()
    order = pc.sort_indices(encoded.dictionary)
    pre_tokens = (
        WORD_START + word for word in encoded.dictionary.take(order).to_numpy(False)
    )
    counts = np.empty(len(order), np.int32)
    counts[order.to_numpy()] = np.fromiter(trie.terminal_counts(pre_tokens), np.int32)

    nonempty = pc.binary_length(texts).to_numpy() > 0
    return (
        lengths * nonempty,
        segment_sums(counts[encoded.indices.to_numpy()], lengths) * nonempty,
    )
