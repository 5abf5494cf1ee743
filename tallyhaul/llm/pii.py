"""Detect PII with fixed rules and bootstrapped context patterns, using only Spark SQL functions.

The seeds are validated e-mail addresses, IP addresses, card numbers and phone numbers, along with
long random keys. Their surrounding words yield context patterns such as "reach me at _". Patterns
and the identifiers that fill them form a bipartite graph, which is scored iteratively: a pattern's
confidence comes from its identifiers, and an identifier's from its best accepted pattern. Accepted
patterns then detect identifiers in formats no rule covers, which can in turn support more patterns.

Two thresholds limit semantic drift. A pattern needs support from several distinct trusted
identifiers, so duplicate texts add no evidence. It must also be specific: a minimum fraction of its
occurrences in the corpus must be adjacent to an identifier, which excludes common words.

Some identifiers, such as user names, look like ordinary words. The most reliable patterns therefore
also propose their other slot fillers, and a filler is accepted if it rarely occurs elsewhere.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tallyhaul.functions.literals import literal_table
from tallyhaul.llm.expressions import (
    let,
    prefix_scan,
    prefix_sums,
    substrings,
    text_digest,
    sanitize_text,
)
from tallyhaul.llm.screening import filter_by_hashes
from tallyhaul.operators.joins import attach, join_sparse_lookup, semi_join
from tallyhaul.workspace import materialize_with_metrics, scratch_table


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return concat(value, lit(".")).rlike(
        r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){4}$"
    )


def _is_card(value: Column) -> Column:
    return length(_extract_digits(value)).between(13, 19) & call_function(
        "luhn_check", _extract_digits(value)
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


class Rule(NamedTuple):
    """A detection rule for one kind of PII: leftmost matches of `pattern` that pass `is_valid`."""

    pattern: str
    is_valid: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# backtracking and stack overflows on very long runs of letters or digits.
RULES = {
    "email": Rule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    "ip": Rule(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    "card": Rule(r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": Rule(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}
LEARNED_KIND = "identifier"

# Matches candidate identifiers: a token containing a digit or an @, or several groups of digits.
_LETTER, _JOINT = r"[\p{L}0-9]", "[._%+/-]"
CANDIDATE_PATTERN = (
    rf"(?<![\p{{L}}0-9._%+/@(-])(?=[\p{{L}}._%+/(-]*+[0-9@])[+(]*+{_LETTER}++"
    rf"(?:(?:{_JOINT}|@){_LETTER}++|(?<=[0-9])[ ().-]{{1,3}}+[0-9]++(?![\p{{L}}@]))*+"
)

# A long alphanumeric string may be an access key or a harmless checksum. It is used as a seed,
# but is only flagged when it appears in the context of an accepted pattern.
RANDOM_KEY_PATTERN = r"^(?=[A-Za-z0-9_-]{24,}+$)[0-9]*+(?:[^0-9]++[0-9]++){5}"

# Prefilter: every rule match and every candidate contains one of these characters.
IDENTIFIER_HINT_PATTERN = "[0-9@]"

CONTEXT_WORD_PATTERN = r"\p{L}++"
_FIRST_TWO_WORDS_PATTERN = rf"^(?:\P{{L}}*+{CONTEXT_WORD_PATTERN}){{0,2}}+"

# A token is a candidate or a word (group 2). Group 1 captures any filler starting at that word.
_FILLER_PATTERN = (
    rf"(?<!\p{{L}}[._-])@?{CONTEXT_WORD_PATTERN}(?:[._-]{CONTEXT_WORD_PATTERN})*+"
)
TOKEN_PATTERN = (
    rf"{CANDIDATE_PATTERN}|(?=({_FILLER_PATTERN})?)@?({CONTEXT_WORD_PATTERN})"
)

# With at most this many patterns, a regex prefilter avoids tokenizing most texts.
MAX_SEARCHED_PATTERNS = 32

EMPTY_SPANS_SQL = "CAST(array() AS ARRAY<STRUCT<start: LONG, end: LONG, kind: STRING>>)"
_FILLER_SCHEMA = "digest BINARY, filler STRUCT<token: INT, length: INT>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Pattern acceptance thresholds and the maximum number of graph scoring `passes`.

    `min_support` counts distinct trusted identifiers. A pattern's confidence is the sum of its n
    identifiers' confidences divided by n + 1. `min_specificity` applies to the fraction of the
    pattern's corpus occurrences that are adjacent to a candidate. A filler's score is the product
    of its pattern's confidence and specificity and the fraction of its own occurrences that were
    proposed.
    """

    min_support: int = 3
    min_confidence: float = 0.6
    min_specificity: float = 0.1
    min_filler_score: float = 0.5
    passes: int = 5


DEFAULT_BOOTSTRAP_CONFIG = BootstrapConfig()


def find_spans(
    docs: DataFrame,
    config: BootstrapConfig = DEFAULT_BOOTSTRAP_CONFIG,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and its PII `spans` (`start`, `end`, `kind`).

    Offsets are in code points and `end` is exclusive. Spans are ordered by kind (`RULES` order,
    then learned spans) and then by start. Spans of different kinds may overlap. Null and empty
    texts have no spans, and duplicate rows are preserved. Other columns are ignored regardless of
    name, and an empty input returns no rows.
    """
    rows = docs.select(
        struct(col(id_column).alias("id"), col(text_column).alias("text"))
    )
    return _with_spans(rows, "text", config).select(
        col("row.id").alias(id_column), "spans"
    )


def redact(
    docs: DataFrame,
    config: BootstrapConfig = DEFAULT_BOOTSTRAP_CONFIG,
    text_column: str = "text",
) -> DataFrame:
    """Replace each span from `find_spans` with a placeholder for its kind, such as `<EMAIL>`.

    All rows are returned. Overlapping spans are merged into one placeholder. Texts without spans,
    including nulls, and all other columns are unchanged.
    """
    masked = when(size("spans") > 0, _mask_spans(col("text"), sort_array("spans")))
    row = col("row").withField(text_column, masked.otherwise(col("row")[text_column]))
    annotated = _with_spans(docs.select(struct("*")), text_column, config)
    # Use a generator, since a projection would duplicate the expression for every output column.
    return annotated.select(inline(array(row)))


def _with_spans(rows: DataFrame, text_field: str, config: BootstrapConfig) -> DataFrame:
    """Return the single struct column of `rows` as `row`, with its non-null `text` and `spans`."""
    rows = rows.toDF("row")
    text = sanitize_text(f"row.`{text_field}`").alias("text")
    texts = rows.select(text)
    mentions = find_mentions(texts)
    patterns = learn_patterns(texts, mentions, config)
    unmatched_mentions = mentions.filter("NOT found").withColumn(
        "pattern", explode("patterns")
    )
    mention_spans = semi_join(unmatched_mentions, patterns.select("pattern")).select(
        "digest", struct("start", "end", lit(LEARNED_KIND).alias("kind")).alias("span")
    )
    learned = (
        mention_spans.unionByName(
            find_accepted_fillers(texts, patterns, config), allowMissingColumns=True
        )
        .groupBy("digest")
        .agg(
            collect_set("span").alias("learned"), collect_set("filler").alias("fillers")
        )
    )
    annotated = join_sparse_lookup(
        rows.withColumn("digest", text_digest(text)), learned, ["digest"]
    )

    def filler_to_span(tokens: Column, filler: Column) -> Column:
        start = tokens[filler["token"]]["start"]
        span = {
            "start": start,
            "end": start + filler["length"],
            "kind": lit(LEARNED_KIND),
        }
        return struct(*(value.alias(name) for name, value in span.items()))

    filler_spans = let(
        _find_matches(col("text"), TOKEN_PATTERN),
        lambda tokens: transform(
            "fillers", lambda filler: filler_to_span(tokens, filler)
        ),
    )
    learned_spans = when(
        size("fillers") > 0, concat("learned", filler_spans)
    ).otherwise(col("learned"))
    spans = concat(
        find_rule_spans(col("text")),
        coalesce(sort_array(learned_spans), expr(EMPTY_SPANS_SQL)),
    )
    return annotated.select("*", text).select("row", "text", spans.alias("spans"))


def find_rule_spans(text: Column) -> Column:
    """Return the spans matched by `RULES` in a non-null text. Invalid matches are not rescanned."""

    def apply_rule(kind: str, rule: Rule) -> Column:
        valid_matches = F.filter(
            _find_matches(text, rule.pattern),
            lambda match: rule.is_valid(match["value"]),
        )
        return transform(
            valid_matches,
            lambda match: struct(
                match["start"].alias("start"),
                match["end"].alias("end"),
                lit(kind).alias("kind"),
            ),
        )

    spans = concat(*(apply_rule(kind, rule) for kind, rule in RULES.items()))
    return when(text.rlike(IDENTIFIER_HINT_PATTERN), spans).otherwise(
        expr(EMPTY_SPANS_SQL)
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's `start`, `end`, `value`, and the unmatched text `before` and `after`."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(ends: Column, value: Column, i: Column) -> Column:
            return struct(
                (ends[i + 1] - length(value)).alias("start"),
                ends[i + 1].alias("end"),
                value.alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            )

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return let(
            prefix_sums(segment_lengths),
            lambda ends: transform(
                values, lambda value, i: build_match(ends, value, i)
            ),
        )

    def split_and_locate(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return let(gaps, lambda bound_gaps: locate_matches(values, bound_gaps))

    return let(regexp_extract_all(text, lit(pattern), 0), split_and_locate)


def _extract_context_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(CONTEXT_WORD_PATTERN), 0)


def _context_patterns(
    before: tuple[Column, Column], after: tuple[Column, Column]
) -> list[Column]:
    """Build "b _", "a b _" and "_ c d" from "a b _ c d". Each is null if any of its words is."""
    space = lit(" ")
    return [
        concat(before[1], lit(" _")),
        concat(before[0], space, before[1], lit(" _")),
        concat(lit("_ "), after[0], space, after[1]),
    ]


def find_mentions(texts: DataFrame) -> DataFrame:
    """Materialize all candidate mentions in the non-null `text` column, without their raw values.

    A mention has its text's `digest`, its `start` and `end`, the hash of its value as `instance`,
    whether a rule matched it (`found`), whether it is a `seed`, and its context `patterns`.
    """
    prefiltered = texts.filter(col("text").rlike(IDENTIFIER_HINT_PATTERN))
    with_digest = prefiltered.select(text_digest(col("text")).alias("digest"), "text")
    matches = with_digest.select(
        "digest", inline(_find_matches(col("text"), CANDIDATE_PATTERN))
    )
    left_context = reverse(
        regexp_extract(reverse("before"), _FIRST_TWO_WORDS_PATTERN, 0)
    )
    with_context = matches.withColumns(
        {
            "before": reverse(_extract_context_words(left_context)),
            "found": size(find_rule_spans(col("value"))) > 0,
            "after": _extract_context_words(
                regexp_extract("after", _FIRST_TWO_WORDS_PATTERN, 0)
            ),
        }
    )
    before = (get("before", 1), get("before", 0))
    after = (get("after", 0), get("after", 1))
    mentions = with_context.select(
        "digest",
        "start",
        "end",
        xxhash64(lower("value")).alias("instance"),
        "found",
        (col("found") | col("value").rlike(RANDOM_KEY_PATTERN)).alias("seed"),
        array_compact(array(*_context_patterns(before, after))).alias("patterns"),
    )
    return scratch_table(mentions, "mentions")


def learn_patterns(
    texts: DataFrame,
    mentions: DataFrame,
    config: BootstrapConfig = DEFAULT_BOOTSTRAP_CONFIG,
) -> DataFrame:
    """Return each accepted `pattern` with its `confidence`, `support` and `specificity`."""
    graph = _build_pattern_graph(texts, mentions, config)
    scored_edges = graph.withColumn("trust", when(col("seed"), 1.0))
    prev_accepted_count = 0
    for _ in range(max(config.passes, 1)):
        pattern_scores = scored_edges.groupBy("pattern", "specificity").agg(
            (F.sum("trust") / (count("*") + 1)).alias("confidence"),
            count("trust").alias("support"),
        )
        is_confident = col("confidence") >= config.min_confidence
        accepted, metrics = materialize_with_metrics(
            pattern_scores.filter(
                is_confident & (col("support") >= config.min_support)
            ),
            "patterns",
            all=count("*"),
        )
        if metrics["all"] == prev_accepted_count:
            break
        prev_accepted_count = metrics["all"]
        confidences = accepted.select("pattern", "confidence")
        by_instance = attach(graph, confidences, ["pattern"], "inner").groupBy(
            "instance"
        )
        scored_edges = attach(
            graph, by_instance.agg(F.max("confidence").alias("trust")), ["instance"]
        )
        scored_edges = scored_edges.withColumn(
            "trust", when(col("seed"), 1.0).otherwise(col("trust"))
        )
    return accepted


def _build_pattern_graph(
    texts: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return distinct edges (`pattern`, `instance`, `seed`) of patterns eligible for acceptance."""
    edges = (
        mentions.withColumn("pattern", explode("patterns"))
        .groupBy("pattern", "instance")
        .agg(bool_or("seed").alias("seed"), count("*").alias("filled"))
    )
    frequent_patterns = scratch_table(
        edges.groupBy("pattern")
        .agg(count("*").alias("instances"), F.sum("filled").alias("filled"))
        .filter(col("instances") >= config.min_support)
        .withColumn("hash", xxhash64("pattern")),
        "varied-patterns",
    )

    words = texts.select(_extract_context_words(col("text")).alias("words"))
    words = words.select("words", posexplode_outer("words").alias("at", "word"))
    bigram = (get("words", col("at") - 1), col("word"))
    context_hashes = words.select(
        explode(array(*map(xxhash64, _context_patterns(bigram, bigram)))).alias("hash")
    )
    occurrences = (
        filter_by_hashes(context_hashes, frequent_patterns.select("hash"))
        .groupBy("hash")
        .count()
    )
    specific_patterns = (
        frequent_patterns.join(occurrences, "hash")
        .selectExpr("pattern", "least(filled / count, 1) AS specificity")
        .filter(col("specificity") >= config.min_specificity)
    )
    graph = attach(edges, specific_patterns, ["pattern"], "inner")
    return scratch_table(graph.drop("filled"), "pattern-graph")


def find_accepted_fillers(
    texts: DataFrame,
    patterns: DataFrame,
    config: BootstrapConfig = DEFAULT_BOOTSTRAP_CONFIG,
) -> DataFrame:
    """Find ordinary words that the accepted `patterns` flag as identifiers.

    Each row has the text's `digest` and a `filler` struct with the word's index among the
    `TOKEN_PATTERN` matches and its length. The texts are scanned only if a sufficiently reliable
    pattern also occurs without a candidate in its slot.
    """
    reliable_patterns = (
        patterns.filter("specificity < 1")
        .withColumn("rating", expr("confidence * specificity"))
        .filter(col("rating") >= config.min_filler_score)
    )
    pattern_rows = (
        reliable_patterns.select("pattern").limit(MAX_SEARCHED_PATTERNS + 1).collect()
    )
    if not pattern_rows:
        return literal_table(texts.sparkSession, [], _FILLER_SCHEMA)
    ratings = reliable_patterns.selectExpr("xxhash64(pattern) AS hash", "rating")
    texts_to_scan = texts
    if len(pattern_rows) <= MAX_SEARCHED_PATTERNS:
        context_regexes = (
            pattern.strip("_ ").replace(" ", r"\P{L}++") for (pattern,) in pattern_rows
        )
        texts_to_scan = texts.filter(lower("text").rlike("|".join(context_regexes)))

    def get_word(offset: Column | int) -> Column:
        return lower(get("words", col("token") + offset))

    num_words = length("value") - length(translate("value", "._-", "")) + 1
    contexts = _context_patterns(
        (get_word(-2), get_word(-1)), (get_word(num_words), get_word(num_words + 1))
    )
    slots = _extract_filler_tokens(texts_to_scan).withColumn(
        "hash", explode(array(*map(xxhash64, contexts)))
    )
    filler = struct("token", length("value").alias("length")).alias("filler")
    matches = filter_by_hashes(slots, ratings.select("hash")).select(
        "hash", "digest", filler, "instance"
    )
    matches, metrics = materialize_with_metrics(matches, "proposals", all=count("*"))
    if not metrics["all"]:
        return matches.select("digest", "filler")

    # Duplicate texts share a digest, so a position's copy count is its maximum per-pattern count.
    group_keys = ("digest", "filler", "instance")
    by_pattern = attach(matches.groupBy(*group_keys, "hash").count(), ratings, ["hash"])
    proposals = by_pattern.groupBy(*group_keys).agg(F.max("count"), F.max("rating"))
    proposals = scratch_table(
        proposals.toDF(*group_keys, "copies", "rating"), "proposed-places"
    )
    proposal_counts = proposals.groupBy("instance").agg(
        F.sum("copies").alias("proposed")
    )
    occurrences = filter_by_hashes(
        _extract_filler_tokens(texts), proposal_counts.select("instance")
    ).groupBy("instance")
    scored = attach(
        proposals, proposal_counts.join(occurrences.count(), "instance"), ["instance"]
    )
    is_accepted = expr("rating * proposed / count") >= config.min_filler_score
    return scored.filter(is_accepted).select("digest", "filler")


def _extract_filler_tokens(texts: DataFrame) -> DataFrame:
    """Return one row per filler, with its `value` and its index (`token`) in the text's `words`."""
    fillers, words = (
        regexp_extract_all("text", lit(TOKEN_PATTERN), group) for group in (1, 2)
    )
    tokens = texts.select(
        text_digest(col("text")).alias("digest"), words.alias("words"), "text"
    )
    tokens = tokens.select(
        "digest", "words", posexplode_outer(fillers).alias("token", "value")
    )
    return tokens.filter("value <> ''").withColumn("instance", xxhash64(lower("value")))


def _mask_spans(text: Column, sorted_spans: Column) -> Column:
    def build_masked_text(spans: Column, max_ends: Column) -> Column:
        starts = array_append(spans["start"], length(text).cast("long"))
        gaps = zip_with(
            max_ends, starts, lambda a, b: struct(a.alias("start"), b.alias("end"))
        )
        placeholders = transform(
            spans,
            lambda span, i: when(span["start"] >= max_ends[i], build_placeholder(span)),
        )
        segments = zip_with(
            substrings(text, gaps), placeholders, lambda a, b: concat_ws("", a, b)
        )
        return concat_ws("", segments)

    def build_placeholder(span: Column) -> Column:
        return concat(lit("<"), upper(span["kind"]), lit(">"))

    def running_max_end(spans: Column) -> Column:
        return prefix_scan(spans["end"], lambda acc, end: greatest(acc, end))

    return let(
        sorted_spans,
        lambda spans: let(
            running_max_end(spans), lambda ends: build_masked_text(spans, ends)
        ),
    )
