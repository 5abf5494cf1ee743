"""Find spelling variants (words at edit distance 1) with a join-based trie traversal.

Each word traverses the vocabulary trie as a state (`word`, `position`, `node`, `edits`). Each trie
level is a distributed edge table, and one join with it advances the entire frontier. A state may
apply one edit, and if it then ends on another word, the two words are neighbours.

Three optimizations limit the frontier to a few states per word and level:

- A second trie holds the reversed words. Any edit falls in the second half of a word in one of the
  two directions, so no edits are tried near a root, where the branching factor is highest
  (Mihov and Schulz, 2004).
- Each pair is generated from one side only: deletions apply to the longer word, and substitutions
  replace the smaller letter.
- Paths are compressed: an edge spans all letters up to the next branch node, so long words do not
  deepen the trie. Two words first differ at a branch node, so no edits are needed inside an edge.

Families such as `haha`, `hahaha` and so on branch at every length, and a large corpus has very many
such lengths. All levels below the first `SINGLE_LEVELS` are therefore processed in a single pass.
"""

import string
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    count,
    count_if,
    explode,
    expr,
    left,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    reverse,
    sequence,
    translate,
    when,
)

from tallyhaul.llm.expressions import sanitize_text
from tallyhaul.operators.graphs import follow_chains
from tallyhaul.operators.joins import match_rows
from tallyhaul.operators.ordering import with_row_number
from tallyhaul.workspace import IterationTables, create_scratch_folder, scratch_table

MIN_LENGTH = 5
MIN_COUNT = 3

LETTER = r"[A-Za-zÀ-ÿ]"

# Root markers for the forward and reverse tries. Each word is prefixed with its trie's marker.
FORWARDS, BACKWARDS = ">", "<"

# Typical words end within about twenty levels. This value does not affect the results.
SINGLE_LEVELS = 24

# A state matches if it reaches a word with exactly one edit; a leftover last letter counts as one.
_IS_HIT = "is_word AND edits + length(word) - position = 1"


def extract_words(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row (id, `word`) for each maximal run of at least `min_length` `LETTER`s.

    Only A to Z are lowercased. Null and empty texts produce no rows, duplicate rows each produce
    their own words, and other columns are ignored regardless of name.
    """
    tokens = regexp_extract_all(
        sanitize_text(text_column), lit(f"{LETTER}{{{min_length},}}+"), 0
    )
    exploded = docs.select(col(id_column).alias("id"), explode(tokens).alias("run"))
    is_ascii = octet_length("run") == length("run")
    ascii_lowercased = translate("run", string.ascii_uppercase, string.ascii_lowercase)
    word = when(is_ascii, lower("run")).otherwise(ascii_lowercased)
    return exploded.select(col("id").alias(id_column), word.alias("word"))


def vocabulary(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each `word` and its count `n`, subject to `min_length` code points and `min_count`."""
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    # A single predicate prevents pushdown, so length is checked per word instead of per occurrence.
    return counts.filter(when(length("word") >= min_length, col("n")) >= min_count)


def group_variants(words: DataFrame) -> DataFrame:
    """Map each `word`, with occurrence count `n`, to its more frequent spelling.

    Words are neighbours if they differ by one inserted, deleted or substituted code point, and
    `n_near` is the neighbour count. `form` is the most frequent neighbour, with ties going to the
    smallest, provided its count `form_n` is at least twice `n`; otherwise both are null. `root` is
    the final word reached by following `form` transitively.

    Counts of duplicate words are summed, so vocabularies from several corpora can simply be
    unioned. Null words and words without a positive count are dropped, other columns are ignored
    regardless of name, and empty input returns no rows.
    """
    totals = words.groupBy("word").agg(F.sum("n").alias("n"))
    words = scratch_table(totals.filter("word IS NOT NULL AND n > 0"), "vocabulary")
    symmetric_pairs = find_single_edit_pairs(words).selectExpr(
        "stack(2, a, b, b, a) AS (word, form)"
    )
    # A word's neighbour count is bounded by its possible edits, so this join has no hot keys.
    best_forms = (
        symmetric_pairs.join(words.toDF("form", "form_n"), "form")
        .groupBy("word")
        .agg(
            count("*").alias("n_near"),
            expr("min(struct(-form_n, form, form_n)) AS best"),
        )
    )
    word_forms = words.join(best_forms, "word", "left").selectExpr(
        "word",
        "IF(best.form_n >= 2 * n, best.form, NULL) AS form",
        "n",
        "coalesce(n_near, 0) AS n_near",
        "IF(best.form_n >= 2 * n, best.form_n, NULL) AS form_n",
    )
    word_forms = scratch_table(word_forms, "forms")
    edges = word_forms.filter("form IS NOT NULL").selectExpr(
        "word AS node", "form AS target"
    )
    roots = follow_chains(edges.withColumn("label", col("target")))
    return word_forms.join(
        roots.selectExpr("node AS word", "label"), "word", "left"
    ).selectExpr(
        "word", "form", "coalesce(label, word) AS root", "n", "n_near", "form_n"
    )


def find_single_edit_pairs(words: DataFrame) -> DataFrame:
    """Return each pair (`a`, `b`) at edit distance 1 once, given distinct non-null `word`s.

    Runs one pass per branch node on the longest path through the tries, up to a maximum of
    `SINGLE_LEVELS` + 1 passes.
    """
    spark = words.sparkSession
    orientations_expr = (
        f"stack(2, '{FORWARDS}' || word, '{BACKWARDS}' || reverse(word)) AS word"
    )
    frontier = words.selectExpr(orientations_expr).selectExpr(
        "word", "1 AS position", "left(word, 1) AS node", "0 AS edits"
    )
    trie_tables = IterationTables("trie")
    frontier_tables = IterationTables("frontier")
    pairs_path = create_scratch_folder(spark, "near")
    is_match = expr(_IS_HIT)
    is_active = expr("is_fork AND position < length(word)")

    def write_matches(matches: DataFrame) -> None:
        pairs = matches.select(
            _restore_orientation("word", "a"), _restore_orientation("node", "b")
        )
        pairs.write.parquet(pairs_path, mode="append")

    for _ in range(SINGLE_LEVELS):
        edges, _ = trie_tables.store(
            build_trie_level(frontier.filter("edits = 0")), all=count("*")
        )
        next_states = advance(frontier, edges).filter(is_match | is_active)
        next_states, metrics = frontier_tables.store(
            next_states, hits=count_if(is_match), open=count_if(is_active)
        )
        if metrics["hits"]:
            write_matches(next_states.filter(is_match))
        if not metrics["open"]:
            break
        frontier = next_states.filter(is_active).drop("is_word", "is_fork")
    else:
        write_matches(_find_descendant_matches(frontier))
    return spark.read.schema("a STRING, b STRING").parquet(pairs_path).distinct()


def build_trie_level(unedited: DataFrame) -> DataFrame:
    """Build the outgoing edges of the nodes reached by the zero-edit states (one per word).

    A node is identified by its prefix. Each edge has a `label`, the label's first `letter`, and
    flags for whether its target is a complete word (`is_word`) and has children (`is_fork`).
    """
    letter = expr("substring(word, position + 1, 1) AS letter")
    word_ranges = unedited.groupBy("node", letter).agg(
        F.min("word").alias("first"), F.max("word").alias("last")
    )
    # The common prefix of the first and last words is shared by every word sorted between them.
    prefix_length = when(col("first") == col("last"), length("first"))
    prefix_length = prefix_length.otherwise(
        _common_prefix_length(col("first"), col("last"))
    )
    return word_ranges.withColumn("shared", prefix_length).selectExpr(
        "node",
        "letter",
        "substring(first, length(node) + 1, shared - length(node)) AS label",
        "shared = length(first) AS is_word",
        "first <> last AS is_fork",
    )


def advance(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Join each `frontier` state to its node's outgoing edges and return the valid next states."""
    states = frontier.selectExpr(
        "*",
        "substring(word, position + 1, 1) AS own",
        "substring(word, position + 2) AS rest",
        "edits = 0 AND 2 * position >= length(word) AS may_edit",
    )
    transitions = (
        match_rows(states, edges, ["node"])
        .filter("letter = own OR may_edit")
        .selectExpr(
            "*",
            "letter >= own AND startswith(rest, substring(label, 2)) AS reads",
            "letter <> own AND startswith(rest, label) AS skips",
        )
        .filter("reads OR skips")
    )
    # `reads` is a match or substitution of the word's current letter, and `skips` is a deletion.
    return (
        transitions.selectExpr(
            "*", "explode(sequence(INT(NOT reads), INT(skips))) AS skipped"
        )
        .selectExpr(
            "word",
            "position + skipped + length(label) AS position",
            "node || label AS node",
            "edits + INT(letter <> own) AS edits",
            "is_word",
            "is_fork",
        )
        .filter("position <= length(word)")
    )


def _find_descendant_matches(frontier: DataFrame) -> DataFrame:
    """Return the `word` and `node` of every match reachable from `frontier`, at any depth.

    An unedited word's path is known in advance, so all its branch nodes can be expanded at once. A
    state that has used its edit must match the rest exactly, so its end node is computed directly.
    """
    unedited = frontier.filter("edits = 0")
    branch_states = (
        match_rows(
            unedited,
            scratch_table(_compute_branch_depths(unedited), "fork-depths"),
            ["node"],
        )
        .filter("depth < length(word)")
        .selectExpr("word", "depth AS position", "left(word, depth) AS node", "edits")
    )
    branch_states = scratch_table(branch_states, "frontier")
    next_states = advance(
        branch_states, scratch_table(build_trie_level(branch_states), "trie")
    )
    edited = next_states.filter(f"edits = 1 OR {_IS_HIT}").select(*frontier.columns)
    candidates = edited.union(frontier.filter("edits = 1")).selectExpr(
        "word", "IF(edits = 1, node || substring(word, position + 1), node) AS node"
    )
    return candidates.join(
        unedited.selectExpr("word AS node").hint("merge"), "node", "left_semi"
    )


def _compute_branch_depths(unedited: DataFrame) -> DataFrame:
    """Return, for each `node`, its own `depth` and that of every branch node below it.

    Every branch node is the longest common prefix of two words that are adjacent in sorted order.
    """
    materialize = partial(scratch_table, label="sorted-words")
    ranked = with_row_number(
        unedited.select("node", "word"), ["word"], "place", materialize
    )
    next_words = ranked.selectExpr("node", "place - 1 AS place", "word AS next").hint(
        "merge"
    )
    depth = _common_prefix_length(col("word"), col("next")).alias("depth")
    branch_depths = ranked.join(next_words, ["node", "place"]).select("node", depth)
    return branch_depths.union(unedited.select("node", "position")).distinct()


def _common_prefix_length(a: Column, b: Column) -> Column:
    """Compute the common prefix length of two different strings by binary search."""

    def extend_prefix(prefix_length: Column, bit: Column) -> Column:
        new_length = prefix_length + call_function("shiftleft", lit(1), bit)
        return when(left(a, new_length) == left(b, new_length), new_length).otherwise(
            prefix_length
        )

    return aggregate(
        sequence(log2(length(a)).cast("int") + 1, lit(0)), lit(0), extend_prefix
    )


def _restore_orientation(word_column: str, name: str) -> Column:
    letters = expr(f"substring({word_column}, 2)")
    is_reversed = col(word_column).startswith(BACKWARDS)
    return when(is_reversed, reverse(letters)).otherwise(letters).alias(name)
