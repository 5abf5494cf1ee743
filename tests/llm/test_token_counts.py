"""Tests for token counts from prefix-cached forward scores against a reference unigram tokenizer."""

from collections import Counter

import pytest
import sentencepiece
from tokenizers.models import Unigram

from tallyhaul.llm.queries import COUNTING_VOCABULARY, tokenizer_path
from tallyhaul.llm.token_counts import ForwardTrie, count_tokens, load_vocabulary
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, to_multiset, documents, generate_text
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(tokenizer_path(COUNTING_VOCABULARY))


def test_counts_match_unigram_tokenizer(spark, vocabulary):
    min_score = min(vocabulary.values())
    fallback_tokens = [
        ("<unk>", min_score),
        *((f"<0x{byte:02X}>", min_score) for byte in range(256)),
    ]
    reference_tokenizer = Unigram([*fallback_tokens, *vocabulary.items()], 0, True)

    def count_words_and_tokens(text):
        words = text.split(" ") if text else []
        return len(words), sum(
            len(reference_tokenizer.tokenize(f"▁{word}")) for word in words
        )

    rows = [
        *((n, generate_text(n, 300)) for n in range(30)),
        (30, "international" * 5000),
        *EDGE_CASE_DOCUMENTS,
    ]
    result_df = count_tokens(documents(spark, rows), vocabulary)
    assert to_multiset(result_df) == Counter(
        (doc_id, *count_words_and_tokens(text)) for doc_id, text in rows
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_counts_approximate_sentencepiece_tokenizer(spark, vocabulary):
    text = generate_text(1, 3000)
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(COUNTING_VOCABULARY)
    )
    (row,) = count_tokens(documents(spark, [(1, text)]), vocabulary).collect()
    assert row.n_tokens == pytest.approx(len(reference_tokenizer.encode(text)), rel=0.1)


def test_shared_prefix_is_scored_once():
    trie = ForwardTrie(
        {"a": -1.0, "b": -1.0, "c": -1.0, "ab": -3.0, "abc": -2.5, "bcx": -1.0}
    )
    words = ["ab", "abc", "abcx", "abé", "b"]
    assert list(trie.terminal_counts(words)) == [2, 1, 2, 4, 1]
    assert trie.nodes == len(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )
    assert list(trie.terminal_counts(reversed(words))) == [1, 4, 2, 1, 2]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert count_tokens(documents(spark, []), vocabulary).collect() == []
