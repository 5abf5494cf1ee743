"""Schemas and parsing rules for each type of CSV export."""

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column

from tallyhaul.functions.csv_text import (
    NULL_WORDS,
    parse_amount,
    parse_integer,
    parse_number,
    parse_timestamp,
    parse_week,
)

DATE_COLUMN = "date_generated"


@dataclass(frozen=True)
class Field:
    """A CSV column definition. Values remain strings unless a `parse` function is given."""

    header: str
    column: str
    parse: Callable[[Column], Column] | None = None
    required: bool = True


@dataclass(frozen=True)
class Layout:
    """The declared schema of an export type.

    Attributes:
        name: The export's directory name within a data drop.
        fields: Columns to read, matched by name against each file's header.
        strict: Whether to reject all lines of a file that is missing a required column. If false,
            the missing column is filled with nulls.
        rejections: Maps columns to the rejection reason used when a value fails to parse, in
            order of precedence. Unparseable values in other columns become null.
        order_column: Optional row number column for accepted rows, ordered by file name and line.
        null_words: Strings to treat as null.
        date_formats: Candidate patterns such as `M/d/yyyy H:mm`. If set, each file's `DATE_COLUMN`
            is parsed with the pattern that matches the most values. Ties go to the first listed.
        familiar_headers: Undeclared column names that also identify a first line as a header.
    """

    name: str
    fields: tuple[Field, ...]
    strict: bool = False
    rejections: Mapping[str, str] = field(default_factory=dict)
    order_column: str | None = None
    null_words: tuple[str, ...] = NULL_WORDS
    date_formats: tuple[str, ...] = ()
    familiar_headers: tuple[str, ...] = ()

    @property
    def headers(self) -> dict[str, str]:
        """Mapping from column name to CSV header."""
        return {spec.column: spec.header for spec in self.fields}

    @property
    def required(self) -> list[Field]:
        """Fields that must be present for a job to run."""
        return [spec for spec in self.fields if spec.required]

    def with_extras(self, headers: Iterable[str]) -> "Layout":
        """Return a copy of this layout with a string column for each undeclared header."""
        fields = list(self.fields)
        for header in sorted(set(headers) - set(self.headers.values())):
            normalized_name = re.sub("[^a-z0-9]+", "_", header.lower())
            fields.append(
                Field(header, f"extra_{len(fields)}_{normalized_name}", required=False)
            )
        return replace(self, fields=tuple(fields))


SHIPMENTS = Layout(
    "shipments",
    (
        Field("Company", "company"),
        Field("Bill of Lading", "bill_of_lading"),
        Field("Mode", "mode"),
        Field("Charge", "charge", parse_amount),
        Field("Date Generated", DATE_COLUMN, parse_timestamp),
        Field("Week Num", "week_num", parse_week),
    ),
    strict=True,
    rejections={
        DATE_COLUMN: "bad_date",
        "charge": "bad_charge",
        "week_num": "bad_week",
    },
)

SHIPMENT_DETAILS = Layout(
    "details",
    (
        Field("Bill of Lading", "bol"),
        Field("Company", "company"),
        Field("Mode", "mode"),
        Field("Cleaned Carrier", "cleaned_carrier"),
        Field("Charge", "charge", parse_amount),
        Field("Total Weight", "total_weight", parse_amount),
    ),
    strict=True,
    rejections={"charge": "bad_charge", "total_weight": "bad_weight"},
)

ACCOUNTS = Layout(
    "accounts",
    (
        Field("Company", "company"),
        Field("Active Months", "active_months", parse_number),
        Field("Margin", "margin", parse_number),
        Field("Branch", "branch", required=False),
    ),
)

MONTHLY_ACCOUNTS = replace(
    ACCOUNTS,
    fields=(*ACCOUNTS.fields, Field("Report Month", "report_month", parse_timestamp)),
)

ROSTERS = Layout(
    "rosters",
    (
        Field("Sales Rep", "sales_rep"),
        Field("Company", "company"),
        Field("Territory", "territory", required=False),
        Field("Note", "note", required=False),
    ),
    order_column="source_order",
)

MANUAL_ASSIGNMENTS = Layout(
    "manual_assignments",
    (Field("Sales Rep", "sales_rep"), Field("Company", "company")),
    strict=True,
    order_column="entry_order",
)

COMPANY_LIST = Layout("company_list", (Field("Company", "company"),), strict=True)

ALIASES = Layout(
    "company_aliases",
    (Field("Alias", "alias"), Field("Canonical", "canonical")),
    strict=True,
    order_column="rule_order",
)

# Incrementally loaded rules specify their order explicitly.
NUMBERED_ALIASES = replace(
    ALIASES,
    fields=(Field("Rule Order", "rule_order", parse_integer), *ALIASES.fields),
    rejections={"rule_order": "bad_order"},
    order_column=None,
)
