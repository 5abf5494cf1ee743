"""Entity resolution for company names, trained on the alias rules.

The rules serve two purposes. First, they identify optional words, such as "Group" or "Holdings",
that do not change which company a name refers to. Names are candidate pairs if they are similar
without those words, or if they share a rare word at any edit distance. Second, the rules provide
training examples for a single logistic regression that scores every candidate pair, covering
misspellings, abbreviations, reordered words and differences in wording.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    levenshtein,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
)

from tallyhaul.models.fitting import fit_probability
from tallyhaul.operators.aliases import name_groups
from tallyhaul.operators.joins import attach, semi_join, match_rows
from tallyhaul.operators.ordering import first_per_key, last_per_key
from tallyhaul.operators.spelling import edit_distance_join
from tallyhaul.workspace import scratch_table

# To be optional, a word must appear in some but not all aliases of at least this many companies.
MIN_OPTIONAL_WORD_COMPANIES = 2

# Typos are rare relative to the correct name. A different spelling with at least this share of its
# shipment volume that the alias rules left unlinked is treated as a different customer.
PEER_SHARE = 0.25

# A word is rare enough to use as a blocking key if at most this many customers have it.
RARE_WORD_MAX_CUSTOMERS = 32

# True if word a is a subsequence of word b and has the same first letter.
_IS_ABBREVIATION_SQL = """left({a}, 1) = left({b}, 1) AND length({a}) <= aggregate(
    split({b}, ''), 0, (found, letter) -> found + INT(letter = substr({a}, found + 1, 1)))"""

# Used to count a transposition as one typo, although its Levenshtein distance is two.
_IS_ANAGRAM_SQL = "INT(array_sort(split(core, '')) = array_sort(split(match.core, '')))"

_FEATURES = {
    "slips": f"greatest(least(distance - {_IS_ANAGRAM_SQL}, 4), 0)",
    "edited_share": "distance / greatest(length(core), length(match.core))",
    "length_gap": "least(abs(length(core) - length(match.core)), 3)",
    "other_digits": """INT(regexp_replace(core, '[^0-9]', '')
                           <> regexp_replace(match.core, '[^0-9]', ''))""",
    "misspelled_share": "IF(distance > 0, shipment_rows / greatest(match.shipment_rows, 1), 0)",
    "reordered": """INT(distance > 0 AND (array_sort(words) = array_sort(match.words)
                                           OR all_words = match.all_words))""",
    "abbreviated": f"""INT(distance > 2 AND (forall(zip_with(words, match.words,
        (a, b) -> {_IS_ABBREVIATION_SQL.format(a="a", b="b")} OR {_IS_ABBREVIATION_SQL.format(a="b", b="a")}),
        fits -> fits) IS TRUE))""",
}


def match_names(
    shipments: DataFrame,
    other_names: DataFrame,
    aliases: DataFrame,
    min_probability: float = 0.5,
    max_edits: int = 2,
) -> DataFrame:
    """Match each `company` in either input to a higher-volume name for the same customer.

    Returns `name`, `matched_name`, `probability` and the type of `evidence`: "rule" if the alias
    rules link the two, with probability 1; "wording" if they differ only in case, punctuation and
    optional words; and "spelling" otherwise. The model scores the last two types for names that
    are within `max_edits` or share a rare word. Names that have the most shipments in their group,
    or have no match, are omitted.
    Matches can form chains but never cycles, so they can be reviewed and added as alias rules.
    """
    groups = scratch_table(name_groups(aliases), "name-groups")
    names = scratch_table(
        _with_core_name(
            _collect_names(shipments, other_names, groups), learn_optional_words(groups)
        )
        .join(groups, "company", "left")
        .withColumn("standing", expr("struct(-shipment_rows AS quietness, company)")),
        "names",
    )
    rule_pairs = attach(
        names, _select_representatives(names, "group_name"), ["group_name"], "inner"
    )
    model_matches = _build_candidate_pairs(names, max_edits).filter(
        col("probability") > min_probability
    )
    candidates = _format_matches(rule_pairs, lit(1.0), lit("rule")).unionByName(
        model_matches
    )
    flagged = candidates.withColumn("is_rule", col("evidence") == "rule")
    return last_per_key(flagged, ["name"], ["is_rule", "probability"]).drop("is_rule")


def learn_optional_words(groups: DataFrame) -> DataFrame:
    """Return each `word` whose presence usually varies among aliases with the same first word."""
    tokens = groups.select(
        "group_name", _tokenize_name(col("company")).alias("words")
    ).selectExpr(
        "group_name",
        "get(words, 0) AS first_word",
        "explode(array_distinct(words)) AS word",
    )
    word_counts = tokens.groupBy("group_name", "first_word", "word").count()
    variant_counts = word_counts.filter("word = first_word AND count > 1").selectExpr(
        "group_name", "first_word", "count AS spellings"
    )
    return (
        attach(word_counts, variant_counts, ["group_name", "first_word"], "inner")
        .groupBy("word")
        .agg(expr("count_if(count < spellings) AS varies"), count("*").alias("occurs"))
        .filter(f"varies >= {MIN_OPTIONAL_WORD_COMPANIES} AND varies > occurs / 2")
        .select("word")
    )


def _tokenize_name(name: Column) -> Column:
    """Split a name into lowercase words. A site number such as "#4" stays distinct from "4"."""
    normalized = regexp_replace(lower(name), r"['\\]", "")
    return regexp_extract_all(normalized, lit(r"(#?[\p{L}\p{M}\p{N}]+)"))


def _collect_names(
    shipments: DataFrame, other_names: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return all distinct names. Those only in the rules are training data, with `asked` false."""
    occurrences = (
        shipments.selectExpr("company", "1 AS ships", "true AS asked")
        .union(other_names.selectExpr("company", "0", "true"))
        .union(groups.selectExpr("company", "0", "false"))
    )
    aggregations = (
        F.sum("ships").alias("shipment_rows"),
        bool_or("asked").alias("asked"),
    )
    return occurrences.dropna().groupBy("company").agg(*aggregations)


def _with_core_name(names: DataFrame, optional_words: DataFrame) -> DataFrame:
    """Add `words`, the first word plus any non-optional ones, and `core`, their concatenation."""
    tokens = names.select(
        "*", posexplode_outer(_tokenize_name(col("company"))).alias("place", "word")
    )
    return (
        attach(tokens, optional_words.withColumn("is_optional", lit(True)), ["word"])
        .filter("place = 0 OR is_optional IS NULL")
        .groupBy(*names.columns)
        .agg(expr("array_sort(collect_list(struct(place, word))).word AS words"))
        .withColumn("core", expr("nullif(array_join(words, ''), '')"))
        .withColumn("all_words", array_sort(_tokenize_name(col("company"))))
    )


def _select_representatives(names: DataFrame, key: str) -> DataFrame:
    """Return the name with the most shipments for each value of `key`, as the struct `match`."""
    active_names = names.filter(f"shipment_rows > 0 AND {key} IS NOT NULL")
    representatives = first_per_key(active_names, [key], ["standing"])
    return scratch_table(
        representatives.selectExpr(key, "struct(*) AS match"), "leading-names"
    )


def _find_rare_word_pairs(names: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return pairs of core names that share a rare word, with their edit distance.

    The number of pairs grows linearly with the number of names.
    """
    name_words, representative_words = (
        df.selectExpr(f"core AS {alias}", "explode(words) AS word").dropna().distinct()
        for df, alias in (
            (names, "own_core"),
            (representatives.select("match.*"), "core"),
        )
    )
    rare_words = (
        representative_words.groupBy("word")
        .count()
        .filter(col("count") <= RARE_WORD_MAX_CUSTOMERS)
    )
    blocks = semi_join(representative_words, rare_words.select("word")).groupBy("word")
    pairs = attach(
        name_words, blocks.agg(collect_list("core").alias("cores")), ["word"], "inner"
    )
    pairs = pairs.select("own_core", explode("cores").alias("core"))
    return pairs.withColumn("distance", levenshtein("own_core", "core"))


def _build_candidate_pairs(names: DataFrame, max_edits: int) -> DataFrame:
    """Score each name against every higher-volume representative with a similar core name."""
    representatives = _select_representatives(names, "core")
    cores = (
        df.selectExpr("core AS text").dropna().distinct()
        for df in (names, representatives)
    )
    core_pairs = (
        _find_rare_word_pairs(names, representatives)
        .union(edit_distance_join(*cores, max_edits))
        .distinct()
    )
    core_matches = (
        attach(core_pairs, representatives, ["core"])
        .drop("core")
        .withColumnRenamed("own_core", "core")
    )
    candidates = match_rows(names, scratch_table(core_matches, "near-cores"), ["core"])
    pairs = scratch_table(
        _with_features(candidates.filter("match.standing < standing")), "similar-names"
    )

    both_in_rules = "group_name IS NOT NULL AND match.group_name IS NOT NULL"
    either_in_rules = "coalesce(group_name, match.group_name) IS NOT NULL"
    similar_volume = f"{either_in_rules} AND misspelled_share >= {PEER_SHARE}"
    grouped_and_distant = f"group_name IS NOT NULL AND distance > {max_edits}"
    # The rules are incomplete, so unlinked names with the same core are not negative examples.
    is_negative = expr(
        f"distance > 0 AND ({both_in_rules} OR {similar_volume} OR {grouped_and_distant})"
    )
    is_positive = expr("(group_name = match.group_name) IS TRUE")
    examples = pairs.filter(is_positive | is_negative).unionByName(
        _build_negative_pairs(names)
    )
    probability = fit_probability(examples, list(_FEATURES), is_positive)
    return _format_matches(
        pairs, probability, expr("IF(distance = 0, 'wording', 'spelling')")
    )


def _build_negative_pairs(names: DataFrame) -> DataFrame:
    """Return pairs that share a prefix but belong to different customers under the alias rules.

    Nearly all candidates are true matches, so on their own they may provide no negative examples.
    """
    prefixes = names.dropna(subset=["group_name", "core"]).selectExpr(
        "struct(core, struct(*) AS name) AS entry",
        "explode(transform(sequence(2, 10, 2), size -> left(core, size))) AS beginning",
    )
    bounds = prefixes.groupBy("beginning").agg(
        F.min("entry").alias("a"), F.max("entry").alias("b")
    )
    pairs = bounds.filter(
        "a.name.group_name <> b.name.group_name AND a.core <> b.core"
    ).selectExpr(
        "IF(a.name.standing < b.name.standing, b.name, a.name) AS quieter",
        "IF(a.name.standing < b.name.standing, a.name, b.name) AS match",
        "levenshtein(a.core, b.core) AS distance",
    )
    return _with_features(pairs.distinct().select("quieter.*", "match", "distance"))


def _with_features(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns({name: expr(sql) for name, sql in _FEATURES.items()})


def _format_matches(
    pairs: DataFrame, probability: Column, evidence: Column
) -> DataFrame:
    return pairs.filter("asked AND match.standing < standing").select(
        col("company").alias("name"),
        col("match.company").alias("matched_name"),
        probability.alias("probability"),
        evidence.alias("evidence"),
    )
