"""Feed-line jobs over a folder of tables: parsing, checks and reports.

Every job reads ``feed_lines`` from ``folder``.  The ``*_SQL`` constants
state each result in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yubinflow.functions.codes import REASON_LABELS, STATUS_LABELS
from yubinflow.operators import feed_reports, validate
from yubinflow.operators.delta import landed_to_keys, landed_to_master
from yubinflow.schemas import FLAG_FIELDS, FULL_FILE, KANA_FIELDS, LANDED_FIELDS
from yubinflow.sources.feed import FEED_LINES_CTE, current_loadable, parse_lines
from yubinflow.sources.tables import read_table

DEFAULT_ADD_FILE = "utf_add_2501.csv"
DEFAULT_DEL_FILE = "utf_del_2501.csv"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")


def parse_feed_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed line split into its 15 positional text fields."""
    parsed = parse_lines(_lines(spark, folder))
    return parsed.select("file_name", "arrived_at", "line_no", "n_fields", *LANDED_FIELDS)


def reject_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that would fail the load, with position and reason."""
    return validate.reject_rows(_lines(spark, folder))


def check_formats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Loadable lines that break a documented but unenforced format."""
    return validate.check_formats(_lines(spark, folder))


def type_landed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Latest deliveries' lines with the four flags typed as booleans."""
    return validate.type_landed(_lines(spark, folder))


def decode_update_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Readable labels for every line's update status and reason."""
    return validate.decode_update_codes(_lines(spark, folder))


def status_file_mismatch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose update status contradicts the kind of their file."""
    return validate.status_file_mismatch(_lines(spark, folder))


def errors_json_job(spark: SparkSession, folder: str) -> DataFrame:
    """One ledger-shaped JSON error document per delivery."""
    return feed_reports.errors_json(_lines(spark, folder))


def file_quality_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: lines, repeats, bytes, rejects and warnings."""
    return feed_reports.file_quality_summary(_lines(spark, folder))


def repeated_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Line texts sent more than once within one delivery."""
    return feed_reports.repeated_records(_lines(spark, folder))


def monthly_change_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Add and del lines per month by update status and reason."""
    return feed_reports.monthly_change_summary(_lines(spark, folder))


def add_del_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose month lists them in both the add and the del file."""
    return feed_reports.add_del_overlap(_lines(spark, folder))


def late_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries that arrived after a delivery of a later month."""
    return feed_reports.late_files(_lines(spark, folder))


def pending_months_job(spark: SparkSession, folder: str, last_applied: str = "2412") -> DataFrame:
    """Arrival and readiness of every month after the last applied one."""
    return feed_reports.pending_months(_lines(spark, folder), last_applied)


def multi_town_flag_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Full-file lines whose several-towns flag disagrees with the file."""
    return feed_reports.multi_town_flag_check(_lines(spark, folder))


def multi_zip_flag_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Full-file lines whose several-codes flag disagrees with the file."""
    return feed_reports.multi_zip_flag_check(_lines(spark, folder))


def to_master_job(spark: SparkSession, folder: str, file_name: str = DEFAULT_ADD_FILE) -> DataFrame:
    """One add or full file's loadable lines as master data columns."""
    return landed_to_master(current_loadable(_lines(spark, folder), file_name))


def to_keys_job(spark: SparkSession, folder: str, file_name: str = DEFAULT_DEL_FILE) -> DataFrame:
    """One del file's loadable lines as key columns."""
    return landed_to_keys(current_loadable(_lines(spark, folder), file_name))


def _case(column: str, labels: dict[str, str]) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in labels.items())
    return f"CASE {column} {whens} END"


def _flag_sql(column: str) -> str:
    return f"CASE {column} WHEN '1' THEN true WHEN '0' THEN false END AS {column}"


_TYPED_FIELDS_SQL = ", ".join(
    _flag_sql(c) if c in FLAG_FIELDS else c for c in LANDED_FIELDS
)
_FIELDS_SQL = ", ".join(LANDED_FIELDS)
_KANA_BREACH = " OR ".join(f"regexp_matches({c}, '[^ァ-ヺー]')" for c in KANA_FIELDS)
_WARN_SQL = (
    "(NOT regexp_full_match(local_government_code, '[0-9]{5}') "
    "OR NOT regexp_full_match(zip_code7, '[0-9]{7}') OR " + _KANA_BREACH + " "
    "OR update_status NOT IN ('0', '1', '2') "
    "OR update_reason NOT IN ('0', '1', '2', '3', '4', '5', '6'))"
)

# Every line with its field count and 15 positional fields.
PARSED_LINES_SQL = (
    f"WITH {FEED_LINES_CTE} SELECT file_name, arrived_at, line_no, n_fields, "
    f"{_FIELDS_SQL} FROM all_parsed"
)

# Lines failing the load, once each, with their first reason.
REJECTED_LINES_SQL = (
    f"WITH {FEED_LINES_CTE} SELECT file_name, arrived_at, line_no, byte_offset, reason "
    "FROM uniq_parsed WHERE reason IS NOT NULL"
)

_BREACH_SQL = {
    "local_government_code": "NOT regexp_full_match(local_government_code, '[0-9]{5}')",
    "old_zip_code5": "NOT regexp_full_match(old_zip_code5, '[0-9]{3}  |[0-9]{5}')",
    "zip_code7": "NOT regexp_full_match(zip_code7, '[0-9]{7}')",
    **{c: f"regexp_matches({c}, '[^ァ-ヺー]')" for c in KANA_FIELDS},
    "update_status": "update_status NOT IN ('0', '1', '2')",
    "update_reason": "update_reason NOT IN ('0', '1', '2', '3', '4', '5', '6')",
}

# One row per loadable line and breached format.
FORMAT_WARNINGS_SQL = f"WITH {FEED_LINES_CTE} " + " UNION ALL ".join(
    f"SELECT file_name, arrived_at, line_no, '{c}' AS \"column\", {c} AS value "
    f"FROM uniq_parsed WHERE reason IS NULL AND {cond}"
    for c, cond in _BREACH_SQL.items()
)

# Latest deliveries' 15-field lines with typed flags.
TYPED_LANDED_SQL = (
    f"WITH {FEED_LINES_CTE} SELECT file_name, arrived_at, line_no, {_TYPED_FIELDS_SQL} "
    "FROM cur_parsed WHERE n_fields = 15"
)

# Update code labels of every 15-field line.
UPDATE_CODE_LABELS_SQL = (
    f"WITH {FEED_LINES_CTE} SELECT file_name, arrived_at, line_no, update_status, "
    f"{_case('update_status', STATUS_LABELS)} AS status_label, update_reason, "
    f"{_case('update_reason', REASON_LABELS)} AS reason_label "
    "FROM uniq_parsed WHERE n_fields = 15"
)

# Lines whose status contradicts their file kind.
STATUS_FILE_MISMATCH_SQL = (
    f"WITH {FEED_LINES_CTE} SELECT file_name, line_no, update_status, update_reason "
    "FROM cur_parsed WHERE n_fields = 15 AND ("
    "(starts_with(file_name, 'utf_add_') AND update_status IS NOT DISTINCT FROM '2') OR "
    "(starts_with(file_name, 'utf_del_') AND update_status IS DISTINCT FROM '2'))"
)

# JSON error document per delivery.
DELIVERY_ERRORS_SQL = f"""WITH {FEED_LINES_CTE},
rej AS (SELECT * FROM uniq_parsed WHERE reason IS NOT NULL),
cnt AS (SELECT file_name, arrived_at, count(*) AS n FROM rej GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY file_name, arrived_at ORDER BY line_no) AS r
           FROM rej),
items AS (SELECT file_name, arrived_at,
                 list({{'stage': 'land', 'file': file_name, 'line': line_no,
                       'offset': byte_offset, 'message': reason}} ORDER BY line_no) AS items
          FROM ranked WHERE r <= 100 GROUP BY ALL),
dl AS (SELECT DISTINCT file_name, arrived_at FROM feed_lines)
SELECT dl.file_name, dl.arrived_at,
       CASE WHEN cnt.n IS NULL THEN '{{}}'
            ELSE CAST(to_json({{'count': cnt.n, 'items': items.items}}) AS VARCHAR) END AS errors
FROM dl LEFT JOIN cnt USING (file_name, arrived_at) LEFT JOIN items USING (file_name, arrived_at)"""

# Quality figures per delivery.
DELIVERY_QUALITY_SQL = f"""WITH {FEED_LINES_CTE},
copies AS (SELECT file_name, arrived_at, line_no, count(*) AS c FROM feed_lines GROUP BY ALL)
SELECT file_name, arrived_at, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_lines,
       CAST(sum(c) - count(*) AS BIGINT) AS repeated,
       CAST(sum(strlen(line) + 2) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       min(line_no) FILTER (WHERE reason IS NOT NULL) AS first_rejected,
       count(*) FILTER (WHERE reason IS NULL AND {_WARN_SQL}) AS warned
FROM uniq_parsed JOIN copies USING (file_name, arrived_at, line_no) GROUP BY ALL"""

# Line texts repeated at several line numbers of one delivery.
REPEATED_LINES_SQL = """SELECT file_name, arrived_at, line, count(*) AS n, min(line_no) AS first_line_no
FROM (SELECT DISTINCT file_name, arrived_at, line_no, line FROM feed_lines)
GROUP BY ALL HAVING count(*) >= 2"""

# Loadable month lines counted by status and reason.
MONTHLY_CHANGES_SQL = f"""WITH {FEED_LINES_CTE}
SELECT substr(file_name, 9, 4) AS yymm, substr(file_name, 5, 3) AS kind, update_status, update_reason,
       {_case('update_status', STATUS_LABELS)} AS status_label,
       {_case('update_reason', REASON_LABELS)} AS reason_label, count(*) AS n
FROM cur_ok WHERE starts_with(file_name, 'utf_add_') OR starts_with(file_name, 'utf_del_')
GROUP BY ALL"""

# Keys in both files of a month, with the last add line's kana.
ADD_DEL_OVERLAP_SQL = f"""WITH {FEED_LINES_CTE},
a AS (SELECT substr(file_name, 9, 4) AS yymm, zip_code7 AS postal_code, prefecture, city, town,
             arg_max(prefecture_katakana, line_no) AS prefecture_katakana,
             arg_max(city_katakana, line_no) AS city_katakana,
             arg_max(town_katakana, line_no) AS town_katakana
      FROM cur_ok WHERE starts_with(file_name, 'utf_add_') GROUP BY ALL),
d AS (SELECT DISTINCT substr(file_name, 9, 4) AS yymm, zip_code7 AS postal_code, prefecture, city, town
      FROM cur_ok WHERE starts_with(file_name, 'utf_del_'))
SELECT yymm, postal_code, prefecture, city, town, prefecture_katakana, city_katakana, town_katakana
FROM a JOIN d USING (yymm, postal_code, prefecture, city, town)"""

_MONTH_DELIVERIES = """dl AS (SELECT DISTINCT file_name, arrived_at, substr(file_name, 9, 4) AS yymm,
                  substr(file_name, 5, 3) AS kind FROM feed_lines
           WHERE starts_with(file_name, 'utf_add_') OR starts_with(file_name, 'utf_del_'))"""

# Deliveries overtaken by a delivery of a later month.
LATE_DELIVERIES_SQL = f"""WITH {_MONTH_DELIVERIES}
SELECT a.file_name, a.arrived_at, a.yymm, min(b.arrived_at) AS first_later_arrival
FROM dl a JOIN dl b ON b.yymm > a.yymm AND b.arrived_at < a.arrived_at GROUP BY ALL"""

# Arrival state and readiness of the months after 2412.
PENDING_MONTHS_SQL = f"""WITH {_MONTH_DELIVERIES},
pm AS (SELECT yymm, max(arrived_at) FILTER (WHERE kind = 'add') AS add_arrived_at,
              max(arrived_at) FILTER (WHERE kind = 'del') AS del_arrived_at,
              count(*) AS deliveries
       FROM dl WHERE yymm > '2412' GROUP BY yymm),
pc AS (SELECT *, add_arrived_at IS NOT NULL AND del_arrived_at IS NOT NULL AS complete,
              CAST(substr(yymm, 1, 2) AS INT) * 12 + CAST(substr(yymm, 3, 2) AS INT) - 300 AS idx
       FROM pm)
SELECT yymm, add_arrived_at, del_arrived_at, deliveries, complete,
       complete AND (SELECT count(*) FROM pc p2 WHERE p2.yymm <= pc.yymm AND p2.complete) = idx
       AS ready
FROM pc"""

# Full-file lines whose several-towns flag disagrees with the file.
MULTI_TOWN_FLAG_SQL = f"""WITH {FEED_LINES_CTE},
f AS (SELECT * FROM cur_ok WHERE file_name = '{FULL_FILE}'),
t AS (SELECT zip_code7, count(DISTINCT (prefecture, city, town)) AS n_towns FROM f GROUP BY 1)
SELECT line_no, zip_code7 AS postal_code, is_multi_town = '1' AS is_multi_town, n_towns
FROM f JOIN t USING (zip_code7)
WHERE (is_multi_town = '1' AND n_towns = 1) OR (is_multi_town = '0' AND n_towns >= 2)"""

# Full-file lines whose several-codes flag disagrees with the file.
MULTI_ZIP_FLAG_SQL = f"""WITH {FEED_LINES_CTE},
f AS (SELECT * FROM cur_ok WHERE file_name = '{FULL_FILE}'),
c AS (SELECT prefecture, city, town, count(DISTINCT zip_code7) AS n_codes FROM f GROUP BY ALL)
SELECT line_no, prefecture, city, town, is_multi_zip = '1' AS is_multi_zip, n_codes
FROM f JOIN c USING (prefecture, city, town)
WHERE (is_multi_zip = '1' AND n_codes = 1) OR (is_multi_zip = '0' AND n_codes >= 2)"""

# One add file's loadable lines as master columns.
FILE_AS_MASTER_ROWS_SQL = f"""WITH {FEED_LINES_CTE}
SELECT line_no, zip_code7 AS postal_code, prefecture_katakana, city_katakana, town_katakana,
       prefecture, city, town FROM cur_ok WHERE file_name = '{DEFAULT_ADD_FILE}'"""

# One del file's loadable lines as keys.
FILE_AS_KEYS_SQL = f"""WITH {FEED_LINES_CTE}
SELECT line_no, zip_code7 AS postal_code, prefecture, city, town
FROM cur_ok WHERE file_name = '{DEFAULT_DEL_FILE}'"""

