"""Fuzzy name matching that finds every pair within an edit distance, without a cross join.

If two strings are at most k edits apart and one is split into k + 1 segments, some segment occurs
unchanged, at a nearby offset, in the other (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
Strings are therefore compared only within blocks that share a segment. Company names share many
segments, such as "supplyinc", so an oversized block is split recursively on the remaining
characters of its strings, until it has few probes or few candidates.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, levenshtein, lower, regexp_replace

from tallyhaul.functions.literals import literal_rows
from tallyhaul.operators.joins import attach, match_rows
from tallyhaul.operators.ordering import first_per_key
from tallyhaul.workspace import scratch_table

# A block is compared once one side has at most this many strings, which keeps the number of
# comparisons linear in the number of strings.
SMALL_SIDE = 32


def normalize_name(name: Column | str) -> Column:
    """Strip everything but ASCII letters and digits from a name and lowercase it."""
    return lower(regexp_replace(name, "[^A-Za-z0-9]", ""))


def edit_distance_join(
    probes: DataFrame, candidates: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return every (`probe`, `candidate`, `distance`) with Levenshtein distance <= `max_edits`.

    Both inputs must have a single `text` column with distinct values.
    """
    texts = probes.selectExpr("text", "true AS is_probe").unionByName(
        candidates.selectExpr("text", "false AS is_probe")
    )
    to_split = scratch_table(
        texts.selectExpr("*", "0L AS block", "text AS rest"), "spellings"
    )
    small_blocks = []
    while not small_blocks or not to_split.isEmpty():
        blocks = scratch_table(
            _filter_shared_blocks(
                _split_into_sub_blocks(to_split, max_edits), max_edits
            ),
            "spellings",
        )
        small_blocks.append(blocks.filter("is_small"))
        to_split = blocks.filter("NOT is_small")

    block_members = reduce(DataFrame.unionByName, small_blocks)
    left = block_members.filter("is_probe").selectExpr("block", "text AS probe")
    right = block_members.filter("NOT is_probe").selectExpr(
        "block", "text AS candidate"
    )
    distance = levenshtein("probe", "candidate", threshold=max_edits)
    return (
        match_rows(left, right, ["block"])
        .select("probe", "candidate", distance.alias("distance"))
        .filter("distance >= 0")
        .distinct()
    )


def _split_into_sub_blocks(texts: DataFrame, max_edits: int) -> DataFrame:
    """Assign each string to one sub-block per segment of its `rest`, removing that segment.

    A candidate emits its own segments. A probe emits the substrings that could be segments of a
    candidate that is `shorter` by a few characters, with a `shift` for edits before the segment.
    """
    num_segments = max_edits + 1
    candidate_specs = [
        {"segment": segment, "shorter": 0, "shift": 0}
        for segment in range(num_segments)
    ]
    probe_specs = [
        {
            "segment": segment,
            "shorter": prefix_delta + suffix_delta,
            "shift": prefix_delta,
        }
        for segment in range(num_segments)
        for prefix_delta in range(-segment, segment + 1)
        for suffix_delta in range(segment - max_edits, max_edits - segment + 1)
    ]
    probe_segments = texts.filter("is_probe").select("*", literal_rows(probe_specs))
    return (
        probe_segments.unionByName(
            texts.filter("NOT is_probe").select("*", literal_rows(candidate_specs))
        )
        .selectExpr(
            "*",
            "length(rest) - shorter AS span",
            f"INT(span * segment DIV {num_segments}) + shift AS start",
            f"INT(span * (segment + 1) DIV {num_segments}) + shift AS stop",
        )
        .filter("span >= 0 AND start >= 0 AND stop <= length(rest)")
        .selectExpr(
            "text",
            "is_probe",
            "xxhash64(block, span, segment, substr(rest, start + 1, stop - start)) AS block",
            "left(rest, start) || substr(rest, stop + 1) AS rest",
        )
    )


def _filter_shared_blocks(texts: DataFrame, max_edits: int) -> DataFrame:
    """Keep the strings in blocks with both probes and candidates, and add an `is_small` flag.

    Candidates that differ in at most `max_edits` characters cannot be separated by segments,
    but the alphabet size bounds how many of them there can be.
    """
    block_sizes = texts.groupBy("block").agg(
        expr("least(count_if(is_probe), count_if(NOT is_probe)) AS smaller_side"),
        expr("max(IF(is_probe, 0, length(rest))) AS remaining"),
    )
    shared_blocks = block_sizes.filter("smaller_side > 0").selectExpr(
        "block", f"smaller_side <= {SMALL_SIDE} OR remaining <= {max_edits} AS is_small"
    )
    return attach(texts, shared_blocks, ["block"], "inner")


def suggest_aliases(
    rosters: DataFrame, companies: DataFrame, aliases: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest shipping company for each roster name with no shipments or alias rule.

    `companies` has one row per shipping `company`. Names are compared after `normalize_name`, and
    ties go to the company name that sorts first.
    """
    companies = scratch_table(
        companies.withColumn("text", normalize_name("company")), "companies"
    )
    unmatched = scratch_table(
        rosters.select("company")
        .distinct()
        .join(companies, "company", "left_anti")
        .join(aliases.selectExpr("alias AS company").distinct(), "company", "left_anti")
        .select(
            col("company").alias("roster_name"),
            normalize_name("company").alias("probe"),
        )
        .filter("probe <> ''"),
        "unknown-names",
    )
    candidates = companies.filter("text <> ''").groupBy("text").agg(F.min("company"))
    pairs = edit_distance_join(
        unmatched.selectExpr("probe AS text").distinct(),
        candidates.select("text"),
        max_edits,
    ).join(candidates.toDF("candidate", "suggested_name"), "candidate")
    best_matches = first_per_key(pairs, ["probe"], ["distance", "suggested_name"])
    return attach(unmatched, best_matches, ["probe"], "inner").select(
        "roster_name", "suggested_name", "distance"
    )
