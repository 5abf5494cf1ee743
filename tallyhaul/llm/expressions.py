"""String and array column expressions that stay fast when a single row is very long."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    element_at,
    flatten,
    floor,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    substring,
    transform,
    unhex,
)

# Appending to an array copies it, so long arrays are scanned in chunks of this many elements.
RUN_LENGTH = 128

# Indexing into a UTF-8 string takes linear time, so long strings are split into pages first.
PAGE_CHARS = 2048


def sanitize_text(column: str) -> Column:
    """Replace nulls in `column` with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def text_digest(text: Column) -> Column:
    """Return a SHA-256 key for results that depend only on the text, as ids may be null or reused."""
    return unhex(sha2(text, 256))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if it is used repeatedly or in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of integers under an associative `combine`, with a leading zero."""

    def scan(items: Column, initial: Column) -> Column:
        return aggregate(
            items,
            array(initial.cast("long")),
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )

    def split_into_chunks(items: Column) -> Column:
        starts = sequence(lit(1), greatest(size(items), lit(1)), lit(RUN_LENGTH))
        return transform(starts, lambda start: F.slice(items, start, RUN_LENGTH))

    def scan_chunks(chunks: Column, prefixes: Column) -> Column:
        scanned = transform(
            chunks, lambda chunk, i: F.slice(scan(chunk, prefixes[i]), 2, RUN_LENGTH)
        )
        return array_prepend(flatten(scanned), zero)

    def scan_chunk_totals(chunks: Column) -> Column:
        return scan(
            transform(chunks, lambda chunk: aggregate(chunk, zero, combine)), zero
        )

    zero = lit(0).cast("long")
    return let(
        let(values, split_into_chunks),
        lambda chunks: let(
            scan_chunk_totals(chunks), lambda prefixes: scan_chunks(chunks, prefixes)
        ),
    )


def prefix_sums(values: Column) -> Column:
    """Return an array one longer than `values` whose element i is the sum of the first i values."""
    return prefix_scan(values, lambda acc, x: acc + x)


def substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each span [`start`, `end`), given in zero-based code points."""

    def extract_span(pages: Column, span: Column) -> Column:
        first_page, last_page = (
            floor(span[field] / PAGE_CHARS).cast("int") for field in ("start", "end")
        )
        page_text = array_join(
            F.slice(
                pages, first_page + 1, greatest(last_page - first_page + 1, lit(0))
            ),
            "",
        )
        length = span["end"] - span["start"]
        return substring(
            page_text, (span["start"] % PAGE_CHARS + 1).cast("int"), length.cast("int")
        )

    all_pages = regexp_extract_all(text, lit(f"(?s).{{1,{PAGE_CHARS}}}+"), 0)
    return let(
        all_pages,
        lambda pages: transform(spans, lambda span: extract_span(pages, span)),
    )
