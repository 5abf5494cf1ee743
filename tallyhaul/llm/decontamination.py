"""Detect benchmark contamination in training documents with spaced seeds, using only Spark SQL.

Texts are tokenized into lowercase runs of letters and digits. Each Han character is a word, because
Chinese and Japanese are written without spaces. A document overlaps a benchmark item if a window of
the item's words matches the document except for a few substituted words.

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. The masks are
chosen so that, wherever the substitutions occur, some placement avoids them all. Documents and
items are joined on the seed, and each hit is then verified by comparing the surrounding words.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tallyhaul.llm.expressions import let, text_digest, sanitize_text
from tallyhaul.llm.screening import HASHES_PER_SCAN, filter_by_hashes
from tallyhaul.operators.joins import attach, join_sparse_lookup, match_rows
from tallyhaul.workspace import scratch_table

# The Unicode blocks of Han characters.
HAN_RANGES = r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"

# Try ASCII first because it needs no Unicode category lookup.
WORD_PATTERN = rf"(?:[a-z0-9]++|[[^\x00-\x7F]&&[^{HAN_RANGES}]&&[\p{{L}}\p{{M}}\p{{N}}]])++|[{HAN_RANGES}]"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `window` words with at most `substitutions` mismatches.

    The `masks` are validated to detect every such overlap. An item shorter than the window is
    matched over its full length, with the same substitution ratio (rounded down) and its own mask.
    Items with fewer than `min_words` words are ignored; increase it for benchmarks whose answers
    are short enough to match by chance.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")
    min_words: int = 1

    def __post_init__(self):
        if any(
            set(mask) - {"0", "1"} or mask[:1] + mask[-1:] != "11"
            for mask in self.masks
        ):
            raise ValueError(
                "A mask consists of ones and zeros, and begins and ends with a one."
            )
        for span in self.spans:
            placements = [
                {start + offset for offset in _mask_offsets(mask)}
                for mask in self.masks_for(span)
                for start in range(span - len(mask) + 1)
            ]
            for mismatches in combinations(range(span), self.tolerance(span)):
                if not any(
                    placement.isdisjoint(mismatches) for placement in placements
                ):
                    raise ValueError(
                        f"The masks miss substitutions at the words {mismatches}."
                    )

    @property
    def spans(self) -> range:
        """The possible overlap lengths, in words."""
        return range(1, self.window + 1)

    def tolerance(self, span: int) -> int:
        """Return the maximum number of substitutions allowed in an overlap of `span` words."""
        return span * self.substitutions // self.window

    def masks_for(self, span: int) -> tuple[str, ...]:
        """Return masks such that at least one detects any overlap of `span` words."""
        if span == self.window:
            return self.masks
        ones = "1" * ((span - 1) // 3)
        if self.tolerance(span) == 1 and ones:
            return (f"{ones}0{ones}",)
        return ("1" * (span // (self.tolerance(span) + 1)),)

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within an overlap."""
        return max(span - min(map(len, self.masks_for(span))) for span in self.spans)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


DEFAULT_RULE = OverlapRule()


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = DEFAULT_RULE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, a `contaminated` flag and the `benchmark` items it overlaps.

    `benchmark` has `item_id` and `text`. Overlaps are reported as `n_items` and sorted `item_ids`;
    `matched_words` is the highest number of matching words in any window, or 0. Null texts are
    treated as empty and never match. Duplicate rows are preserved, and items with the same id
    (including null) count once. Extra columns are ignored regardless of their names, and an empty
    benchmark flags no rows.
    """
    grouped_overlaps = find_overlaps(docs, benchmark, rule, text_column).groupBy(
        "digest"
    )
    summary = grouped_overlaps.agg(
        F.count("*").alias("n_items"),
        sort_array(collect_list("item_id")).alias("item_ids"),
        F.max("matched_words").alias("matched_words"),
    )
    digest = text_digest(sanitize_text(text_column))
    hashed_docs = docs.select(col(id_column).alias("id"), digest.alias("digest"))
    return attach(hashed_docs, summary, ["digest"]).select(
        col("id").alias(id_column),
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("matched_words", lit(0)).alias("matched_words"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = DEFAULT_RULE,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of `docs` that overlap no `benchmark` item, unchanged."""
    overlaps = find_overlaps(docs, benchmark, rule, text_column)
    leaked = overlaps.select("digest", lit(True).alias("leaked")).distinct()
    digest = text_digest(sanitize_text(text_column))
    hashed_docs = docs.select(struct("*").alias("doc"), digest.alias("digest"))
    return (
        join_sparse_lookup(hashed_docs, leaked, ["digest"])
        .filter("leaked IS NULL")
        .select("doc.*")
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = DEFAULT_RULE,
    text_column: str = "text",
    seeds_per_scan: int = HASHES_PER_SCAN,
) -> DataFrame:
    """Return one row per distinct text (`digest`) and overlapping `item_id`.

    `first_word` is the zero-based word index of the first verified seed in the text. Only seed hits
    are shuffled, never the full set of corpus seeds.
    """
    items = benchmark.select(
        col("item_id").alias("owner"), sanitize_text("text").alias("text")
    )
    word_count = size(_tokenize())
    items = items.filter(word_count >= max(rule.min_words, 1)).distinct()
    # Hash the corpus only with masks that at least one benchmark item uses.
    (spans,) = items.agg(collect_set(least(word_count, lit(rule.window)))).first()
    masks = sorted(
        {mask for span in spans or [rule.window] for mask in rule.masks_for(span)}
    )

    span = least("length", lit(rule.window))
    masks_by_span = lit([list(rule.masks_for(span)) for span in rule.spans])
    min_matches_by_span = lit([span - rule.tolerance(span) for span in rule.spans])
    item_seeds = (
        _generate_seeds(items, masks, rule)
        .filter(array_contains(masks_by_span[span - 1], lit(masks)[col("mask")]))
        .select("seed", "owner", _seed_context(rule), min_matches_by_span[span - 1])
    )
    item_seeds = scratch_table(
        item_seeds.toDF("seed", "item_id", "expected", "needed"), "seeds"
    )

    text = sanitize_text(text_column)
    texts = docs.select(text_digest(text).alias("owner"), text.alias("text"))
    doc_seeds = _generate_seeds(texts, masks, rule)
    hits = filter_by_hashes(doc_seeds, item_seeds.select("seed"), seeds_per_scan)
    hits = hits.select(
        "seed", col("owner").alias("digest"), "at", _seed_context(rule).alias("found")
    )

    candidates = match_rows(scratch_table(hits, "seed-hits"), item_seeds, ["seed"])
    return (
        candidates.withColumn("matched_words", _best_window_match(rule))
        .filter("matched_words >= needed")
        .groupBy("digest", "item_id")
        .agg(
            F.max("matched_words").alias("matched_words"),
            F.min("at").alias("first_word"),
        )
    )


def _tokenize() -> Column:
    return regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)


def _generate_seeds(texts: DataFrame, masks: list[str], rule: OverlapRule) -> DataFrame:
    """Generate a seed for every mask at every word position of each text.

    Both ends of the word array are padded with empty strings, which never count as matches.
    """
    left_pad, right_pad = (
        array_repeat(lit(""), count) for count in (rule.lead, rule.window)
    )
    word_count = size("words") - rule.lead - rule.window
    positions = texts.select(
        "owner", concat(left_pad, _tokenize(), right_pad).alias("words")
    ).select(
        "*",
        word_count.alias("length"),
        explode(sequence(lit(0), word_count)).alias("at"),
    )

    def hash_seed(index: int, mask: str) -> Column:
        words = (
            col("words")[col("at") + rule.lead + offset]
            for offset in _mask_offsets(mask)
        )
        return when(
            col("at") + len(mask) <= col("length"), xxhash64(lit(index), *words)
        )

    seeds = array(*(hash_seed(index, mask) for index, mask in enumerate(masks)))
    return positions.select("*", posexplode(seeds).alias("mask", "seed")).filter(
        "seed IS NOT NULL"
    )


def _seed_context(rule: OverlapRule) -> Column:
    return F.slice("words", col("at") + 1, rule.lead + rule.window)


def _best_window_match(rule: OverlapRule) -> Column:
    match_flags = zip_with(
        "found", "expected", lambda a, b: ((a == b) & (b != "")).cast("int")
    )

    def count_max_matches(flags: Column) -> Column:
        windows = (
            F.slice(flags, start + 1, rule.window) for start in range(rule.lead + 1)
        )
        return array_max(array(*(size(array_remove(window, 0)) for window in windows)))

    return let(match_flags, count_max_matches)
