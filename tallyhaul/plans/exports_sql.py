"""SQL equivalents of the queries in `exports`."""

from tallyhaul.plans.accounts_sql import TIER_CHANGE_REPORT
from tallyhaul.plans.common_sql import SHIPMENT_COLUMNS, STATUS_COLUMNS, over
from tallyhaul.plans.volume_sql import COMPANY_ALERT_REPORT

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

_PARSED_LINES = f"""
    WITH split AS (
        SELECT *,
               CASE WHEN line_text = '' THEN NULL
                    WHEN regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN},)+') THEN list_transform(
                   regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1),
                   lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END)
               END AS fields
        FROM export_lines WHERE ends_with(file_name, '.csv'))
    SELECT *, first(fields) OVER in_file AS header, row_number() OVER in_file = 1 AS is_header,
           NOT is_header AND line_text <> '' AS is_data,
           coalesce(len(fields) = len(header), false) AS is_record
    FROM split WINDOW in_file AS (PARTITION BY folder, file_name ORDER BY line_no)
"""


def _data_lines_sql(folder: str, **headers: str) -> str:
    """Build SQL that selects a folder's data lines and extracts a string column for each header."""
    field_exprs = {
        name: f"fields[list_position(header, '{header}')]"
        for name, header in headers.items()
    }
    select_list = ", ".join(
        f"CASE WHEN {expr} NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN {expr} END AS {name}"
        for name, expr in field_exprs.items()
    )
    return f"""
        SELECT *, coalesce(list_has_all(header, {list(headers.values())}), false) AS complete,
               {select_list}
        FROM ({_PARSED_LINES}) WHERE folder = '{folder}' AND is_data
    """


def _parse_amount_sql(column: str) -> str:
    pattern = r"-?\d{1,16}(\.\d{1,2})?"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN {column}::DECIMAL(18, 2) END"


def _parse_number_sql(column: str) -> str:
    return rf"CASE WHEN regexp_full_match({column}, '-?\d+(\.\d+)?') THEN {column}::DOUBLE END"


_SHIPMENT_LINES = _data_lines_sql(
    "shipments",
    company="Company",
    bill_of_lading="Bill of Lading",
    mode="Mode",
    charge_text="Charge",
    date_text="Date Generated",
    week_text="Week Num",
)

_PARSED_DATE = r"""
    CASE WHEN regexp_matches(date_text, '^0000|/0000') THEN NULL
         WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4}')
         THEN try_strptime(date_text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y']) END
"""

VALIDATED_SHIPMENT_LINES = f"""
    SELECT *, {_parse_amount_sql("charge_text")} AS charge, {_PARSED_DATE} AS date_generated,
           CASE WHEN regexp_full_match(week_text, '[0-9][0-9]?') THEN week_text::INT
                END AS week_num,
           CASE WHEN NOT complete THEN 'missing_column'
                WHEN NOT is_record THEN 'bad_record'
                WHEN date_text IS NOT NULL AND date_generated IS NULL THEN 'bad_date'
                WHEN charge_text IS NOT NULL AND charge IS NULL THEN 'bad_charge'
                WHEN week_text IS NOT NULL AND week_num IS NULL THEN 'bad_week' END AS reason
    FROM ({_SHIPMENT_LINES})
"""
_VALID_SHIPMENTS = f"SELECT * FROM ({VALIDATED_SHIPMENT_LINES}) WHERE reason IS NULL"

LOAD_SHIPMENTS = f"SELECT file_name, {SHIPMENT_COLUMNS} FROM ({_VALID_SHIPMENTS})"

RECENT_EXPORT_VOLUME = f"""
    SELECT company, strftime(date_generated, '%Y%m')::INT AS ship_month,
           count(bill_of_lading) AS shipment_count, coalesce(sum(charge), 0)::DOUBLE AS total_charge
    FROM ({_VALID_SHIPMENTS})
    WHERE date_generated::DATE BETWEEN '2023-07-03' AND '2023-09-30' GROUP BY ALL
"""

SHIPMENT_QUARANTINE = f"""
    SELECT file_name, line_no, reason, line_text
    FROM ({VALIDATED_SHIPMENT_LINES}) WHERE reason IS NOT NULL
"""

_ACCOUNT_LINES = _data_lines_sql(
    "accounts",
    company="Company",
    months_text="Active Months",
    margin_text="Margin",
    branch="Branch",
)

LOAD_ACCOUNT_FOLDER = f"""
    SELECT file_name, company, {_parse_number_sql("months_text")} AS active_months,
           {_parse_number_sql("margin_text")} AS margin, branch
    FROM ({_ACCOUNT_LINES}) WHERE is_record
"""

_ROSTER_LINES = _data_lines_sql(
    "rosters",
    sales_rep="Sales Rep",
    company="Company",
    territory="Territory",
    note="Note",
)

LOAD_ROSTER_FOLDER = f"""
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS source_order, file_name, sales_rep,
           company, territory, note
    FROM ({_ROSTER_LINES}) WHERE is_record
"""

_DETAIL_LINES_SQL = _data_lines_sql(
    "details",
    bol="Bill of Lading",
    company="Company",
    mode="Mode",
    cleaned_carrier="Cleaned Carrier",
    charge_text="Charge",
    weight_text="Total Weight",
)

SHIPMENT_RECORDS = f"""
    SELECT bol, company, mode, cleaned_carrier, ({_parse_amount_sql("charge_text")})::DOUBLE AS charge,
           ({_parse_amount_sql("weight_text")})::DOUBLE AS total_weight
    FROM ({_DETAIL_LINES_SQL})
    WHERE complete AND is_record AND (charge IS NULL) = (charge_text IS NULL)
      AND (total_weight IS NULL) = (weight_text IS NULL)
"""

EXPORT_HEADER_AUDIT = f"""
    WITH files AS (
        SELECT folder, coalesce(any_value(header), []) AS header,
               count(*) FILTER (is_data) AS data_lines
        FROM ({_PARSED_LINES}) GROUP BY folder, file_name),
    column_names AS (
        SELECT folder, column_name, count(DISTINCT place) AS positions
        FROM (SELECT folder, unnest(header) AS column_name, generate_subscripts(header, 1) AS place
              FROM files)
        WHERE column_name <> '' GROUP BY ALL)
    SELECT folder, column_name, count(*) FILTER (list_contains(header, column_name)) AS files_with,
           count(*) - files_with AS files_without, positions,
           coalesce(sum(data_lines) FILTER (NOT list_contains(header, column_name)),
                    0)::BIGINT AS lines_without
    FROM column_names JOIN files USING (folder) GROUP BY folder, column_name, positions
"""

EXPORT_CONTROL_TOTALS = f"""
    WITH amounts AS (
        SELECT file_name, line_no, CASE WHEN is_record THEN {_parse_amount_sql("charge_text")} END AS amount
        FROM ({_data_lines_sql("shipments", charge_text="Charge")}))
    SELECT file_name, count(amounts.line_no) AS data_lines,
           data_lines - count(amount) AS zeroed_lines,
           coalesce(sum(amount), 0)::DOUBLE AS total_charge
    FROM ({_PARSED_LINES}) LEFT JOIN amounts USING (file_name)
    WHERE folder = 'shipments' AND is_header GROUP BY file_name
"""

EXPORT_DATE_COVERAGE = f"""
    SELECT file_name, min(date_generated)::DATE AS first_date,
           max(date_generated)::DATE AS last_date, count(DISTINCT date_generated::DATE) AS days,
           count(*) - count(date_generated) AS unreadable_dates
    FROM ({VALIDATED_SHIPMENT_LINES}) WHERE is_record AND date_text IS NOT NULL GROUP BY file_name
"""

ALERT_RUN_FROM_CSV_EXPORTS = f"""
    SELECT company, shipment_count, total_charge, {STATUS_COLUMNS}, volume_rank, sales_rep
    FROM ({over(COMPANY_ALERT_REPORT, shipments=_VALID_SHIPMENTS, rosters=LOAD_ROSTER_FOLDER)})
"""

TIER_CHANGES_FROM_CSV_FOLDER = f"""
    SELECT * EXCLUDE (file_name) FROM ({over(TIER_CHANGE_REPORT, accounts=LOAD_ACCOUNT_FOLDER)})
"""

ROSTER_CSV_EXPORT = (
    "SELECT source_order, sales_rep, company, territory, note FROM rosters"
)

_CLASSIFIED_VALUES = rf"""
    WITH cells AS (
        SELECT *, is_data AND is_record AS counts,
               unnest(header) AS column_name, generate_subscripts(header, 1)::INT AS column_position
        FROM ({_PARSED_LINES}))
    SELECT *, fields[column_position] AS date_text,
           CASE WHEN NOT counts THEN NULL
                WHEN date_text IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN 'null'
                WHEN regexp_full_match(date_text, '-?\d{{1,18}}') THEN 'integer'
                WHEN regexp_full_match(date_text, '-?\d+(\.\d+)?') THEN 'decimal'
                WHEN {_PARSED_DATE} IS NOT NULL THEN 'date' ELSE 'text' END AS kind
    FROM cells
"""

LOAD_FOLDERS_INFERRING_TYPES = rf"""
    WITH typed AS (
        SELECT *, count(*) OVER stack AS total,
               CASE WHEN bool_or(regexp_full_match(date_text, '0\d+')) OVER stack THEN 'string'
                    WHEN 100 * count_if(kind IN ('integer', 'decimal')) OVER stack >= 95 * total
                    THEN IF(bool_or(kind = 'decimal') OVER stack, 'double', 'bigint')
                    WHEN 100 * count_if(kind = 'date') OVER stack >= 95 * total THEN 'timestamp'
                    ELSE 'string' END AS column_type
        FROM ({_CLASSIFIED_VALUES})
        WHERE kind <> 'null' AND list_position(header, column_name) = column_position
        WINDOW stack AS (PARTITION BY folder, column_name))
    SELECT folder, file_name, line_no, column_name, column_type,
           IF(column_type = 'bigint' AND kind = 'integer', date_text, NULL)::BIGINT AS bigint_value,
           IF(column_type = 'double', {_parse_number_sql("date_text")}, NULL) AS double_value,
           IF(column_type = 'timestamp', {_PARSED_DATE}, NULL) AS timestamp_value,
           IF(concat(bigint_value, double_value, timestamp_value) = '', date_text, NULL)
           AS string_value,
           column_type <> 'string' AND string_value IS NOT NULL AS rejected
    FROM typed
"""

INFER_EXPORT_TYPES = f"""
    SELECT folder, file_name, column_position, column_name,
           count(*) FILTER (kind = 'null') AS null_values,
           count(*) FILTER (kind = 'integer') AS integer_values,
           count(*) FILTER (kind = 'decimal') AS decimal_values,
           count(*) FILTER (kind = 'date') AS date_values,
           count(*) FILTER (kind = 'text') AS text_values,
           CASE count(kind) - null_values
                WHEN 0 THEN 'empty' WHEN integer_values THEN 'bigint'
                WHEN integer_values + decimal_values THEN 'double' WHEN date_values THEN 'timestamp'
                ELSE 'string' END AS inferred_type
    FROM ({_CLASSIFIED_VALUES}) GROUP BY folder, file_name, column_position, column_name
"""
