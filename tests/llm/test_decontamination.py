"""Test spaced-seed matching against brute-force alignment, using synthetic contamination."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, regexp_extract_all

from tallyhaul.llm.decontamination import (
    WORD_PATTERN,
    OverlapRule,
    flag_contamination,
    drop_contaminated,
    find_overlaps,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame, get_physical_plan, collect_tuples

BENCHMARK_WORDS = [f"word{number}" for number in range(30)]


def benchmark(spark, rows):
    return with_conflicting_columns(frame(spark, "item_id LONG, text STRING", rows))


def substitute_words(words: list[str], positions) -> str:
    return " ".join("other" if i in positions else word for i, word in enumerate(words))


def test_flags_overlaps_with_at_most_two_substitutions(spark):
    substitutions = [
        positions for size in range(4) for positions in combinations(range(13), size)
    ]
    rows = [
        (doc_id, substitute_words(BENCHMARK_WORDS[5:18], positions))
        for doc_id, positions in enumerate(substitutions)
    ]
    result_df = flag_contamination(
        documents(spark, rows), benchmark(spark, [(1, " ".join(BENCHMARK_WORDS))])
    )
    assert collect_tuples(result_df, "doc_id", "contaminated", "matched_words") == [
        (doc_id, len(positions) <= 2, (13 - len(positions)) * (len(positions) <= 2))
        for doc_id, positions in enumerate(substitutions)
    ]


def reference_overlaps(text: str, item: str) -> bool:
    doc_words, item_words = (
        re.findall(r"[^\W_]+", value.lower()) for value in (text, item)
    )
    min_matches = (
        11 if len(item_words) >= 13 else len(item_words) - (len(item_words) >= 7)
    )
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= i + offset < len(doc_words) and doc_words[i + offset] == w
            for i, w in enumerate(item_words)
        ]
        if any(sum(matches[i : i + 13]) >= min_matches for i in range(len(item_words))):
            return True
    return False


def test_random_overlaps_match_brute_force(as_if_large):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("aaabc", k=size % 40)) for size in range(200)]
    items = [(size, " ".join(rng.choices("aaabc", k=size))) for size in range(0, 22)]
    docs_df = documents(as_if_large, enumerate(texts))
    benchmark_df = benchmark(as_if_large, items)
    expected = [
        [item_id for item_id, item in items if reference_overlaps(text, item)]
        for text in texts
    ]
    assert 20 < sum(max(item_ids, default=0) >= 13 for item_ids in expected) < 180
    assert collect_tuples(
        flag_contamination(docs_df, benchmark_df), "doc_id", "item_ids"
    ) == list(enumerate(expected))
    assert collect_tuples(
        find_overlaps(docs_df, benchmark_df, seeds_per_scan=60)
    ) == collect_tuples(find_overlaps(docs_df, benchmark_df))


def test_handles_edge_cases_and_ignores_case_and_punctuation(spark):
    reformatted = ",\n".join(BENCHMARK_WORDS).upper()
    contaminated_rows = [
        (1, f"{generate_text(1, 40_000)} {reformatted}"),
        (None, reformatted),
        (906, reformatted),
    ] * 2
    docs_df = documents(spark, [*contaminated_rows, *EDGE_CASE_DOCUMENTS])
    items = [
        (1, " ".join(BENCHMARK_WORDS)),
        (1, " ".join(BENCHMARK_WORDS)),
        (None, " ".join(BENCHMARK_WORDS[:8])),
        (2, None),
        (3, "..."),
    ]
    result_df = flag_contamination(docs_df, benchmark(spark, items))
    assert to_multiset(
        result_df.filter("contaminated"), "doc_id", "n_items"
    ) == Counter((doc_id, 2) for doc_id, _ in contaminated_rows)
    assert result_df.count() == docs_df.count() and "Python" not in get_physical_plan(
        result_df
    )
    assert to_multiset(
        drop_contaminated(docs_df, benchmark(spark, items))
    ) == to_multiset(documents(spark, EDGE_CASE_DOCUMENTS))


def test_short_items_match_unless_below_min_words(spark):
    benchmark_df = benchmark(
        spark,
        [
            (6, " ".join(BENCHMARK_WORDS[:6])),
            (10, " ".join(BENCHMARK_WORDS[20:])),
            (1, "One"),
        ],
    )
    texts = [
        BENCHMARK_WORDS[:6],
        ["x", *BENCHMARK_WORDS[1:6]],
        ["x", *BENCHMARK_WORDS[21:]],
        ["x", *BENCHMARK_WORDS[21:29], "y"],
        ["one"],
    ]
    docs_df = documents(
        spark, enumerate(f"before {' '.join(words)} after" for words in texts)
    )
    contaminated_df = flag_contamination(docs_df, benchmark_df).filter("contaminated")
    assert collect_tuples(contaminated_df, "doc_id", "item_ids", "matched_words") == [
        (0, [6], 6),
        (2, [10], 9),
        (4, [1], 1),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df, OverlapRule(min_words=6))
    assert collect_tuples(clean_df, "doc_id") == [(1,), (3,), (4,)]


def test_detects_overlaps_in_chinese_and_japanese(spark):
    items = [
        (1, "一列火车每小时行驶六十公里，三小时后它走了多远？"),
        (2, "ある電車は一時間に六十キロ走ります"),
    ]
    rows = [
        (1, "请回答一列火车每小时行驶八十公里三小时后它走了多远谢谢"),
        (2, "Quiz問題ある電車は一時間に六十キロ走りますか"),
        (3, "今天有一列火车晚点了三小时，乘客们在车站等了很久。"),
    ]
    result_df = flag_contamination(documents(spark, rows), benchmark(spark, items))
    assert collect_tuples(result_df, "doc_id", "item_ids") == [
        (1, [1]),
        (2, [2]),
        (3, []),
    ]


def test_word_pattern_keeps_accents_and_splits_han_characters(spark):
    text_df = frame(spark, "text STRING", [("ñaré2, e\u0301te мир—a汉字b น้ำ",)])
    (words,) = text_df.select(regexp_extract_all("text", lit(WORD_PATTERN), 0)).first()
    assert words == ["ñaré2", "e\u0301te", "мир", "a", "汉", "字", "b", "น้ำ"]


def test_empty_tables(spark):
    rows = [(1, " ".join(BENCHMARK_WORDS))]
    assert (
        flag_contamination(documents(spark, []), benchmark(spark, rows)).collect() == []
    )
    assert collect_tuples(
        flag_contamination(documents(spark, rows), benchmark(spark, []))
    ) == [(1, False, 0, [], 0)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss substitutions"):
        OverlapRule(masks=("111111",))
