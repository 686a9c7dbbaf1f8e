"""Master jobs over a folder of tables: statistics, lookups, delta previews.

The ``*_SQL`` constants state each result in DuckDB SQL over views named
after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yubinflow.functions.periods import month_file_names, month_range
from yubinflow.operators import master_reports as mr
from yubinflow.operators.feed_reports import codes_in_file
from yubinflow.plans.delta_jobs import DEFAULT_MONTH
from yubinflow.plans.months import month_adds
from yubinflow.sources.feed import FEED_LINES_CTE
from yubinflow.sources.tables import read_table

# Months pending after the master's state (it is published after 2412).
PENDING_FIRST, PENDING_LAST = "2501", "2506"
LOOKUP_FILE = "utf_add_2506.csv"
DEFAULT_RUN = 1


def _master(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "postal_codes")


def duplicate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keys held by two or more master rows."""
    return mr.duplicate_keys(_master(spark, folder))


def prefecture_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Master size per prefecture."""
    return mr.prefecture_summary(_master(spark, folder))


def distinct_codes_estimate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct postal codes per prefecture."""
    return mr.distinct_codes_estimate(_master(spark, folder))


def lookup_address_job(
    spark: SparkSession,
    folder: str,
    prefecture: str | None = None,
    city: str | None = None,
    town: str | None = None,
    postal_code: str | None = None,
) -> DataFrame:
    """Rows by prefecture and city; without arguments, those of the lowest id."""
    master = _master(spark, folder)
    if prefecture is None:
        first = master.agg(F.min_by(F.struct("prefecture", "city"), "id").alias("f")).first()["f"]
        if first is None:
            return master.limit(0)
        prefecture, city = first["prefecture"], first["city"]
    return mr.lookup_address(master, prefecture, city, town, postal_code)


def lookup_postal_code_job(spark: SparkSession, folder: str, file_name: str = LOOKUP_FILE) -> DataFrame:
    """Every master address for the codes named in one add file."""
    lines = read_table(spark, folder, "feed_lines")
    return mr.lookup_postal_codes(_master(spark, folder), codes_in_file(lines, file_name))


def rows_of_run_job(spark: SparkSession, folder: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Master rows stamped by one run."""
    return mr.rows_of_run(_master(spark, folder), run_id)


def merge_conflicts_job(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Master rows that two or more of the month's add lines would update."""
    lines = read_table(spark, folder, "feed_lines")
    return mr.merge_conflicts(_master(spark, folder), month_adds(lines, month))


def delta_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each pending month, applied alone, would do to the master."""
    lines = read_table(spark, folder, "feed_lines")
    return mr.delta_counts(_master(spark, folder), lines, month_range(PENDING_FIRST, PENDING_LAST))


# Keys held by more than one master row.
DUPLICATE_KEYS_SQL = """SELECT postal_code, prefecture, city, town, count(*) AS n
FROM postal_codes GROUP BY ALL HAVING count(*) >= 2"""

# Master size per prefecture.
PREFECTURE_SIZES_SQL = """SELECT prefecture, count(*) AS n_rows, count(DISTINCT postal_code) AS n_codes,
       count(DISTINCT city) AS n_cities, count(DISTINCT (postal_code, city, town)) AS n_keys
FROM postal_codes GROUP BY prefecture"""

# Rows in the prefecture and city of the lowest id.
ADDRESS_ROWS_SQL = """WITH f AS (SELECT prefecture, city FROM postal_codes ORDER BY id LIMIT 1)
SELECT p.* FROM postal_codes p JOIN f ON p.prefecture = f.prefecture AND p.city = f.city"""

# Master rows for the codes of one add file's 15-field lines.
CODE_ROWS_SQL = f"""WITH {FEED_LINES_CTE}
SELECT * FROM postal_codes WHERE postal_code IN (
  SELECT zip_code7 FROM all_parsed WHERE file_name = '{LOOKUP_FILE}' AND n_fields = 15)"""

# Master rows stamped by run 1.
RUN_ROWS_SQL = f"SELECT * FROM postal_codes WHERE run_id = {DEFAULT_RUN}"

_ADD_FILE = month_file_names(DEFAULT_MONTH)[0]

# Master rows matched by two or more add lines of the default month.
MERGE_CONFLICTS_SQL = f"""WITH {FEED_LINES_CTE},
a AS (SELECT zip_code7 AS postal_code, prefecture, city, town, count(*) AS add_lines,
             count(DISTINCT (prefecture_katakana, city_katakana, town_katakana)) AS kana_variants
      FROM cur_ok WHERE file_name = '{_ADD_FILE}' GROUP BY ALL HAVING count(*) >= 2)
SELECT m.id, m.postal_code, m.prefecture, m.city, m.town, a.add_lines, a.kana_variants
FROM postal_codes m JOIN a USING (postal_code, prefecture, city, town)"""

_MONTHS_VALUES = ", ".join(f"('{m}')" for m in month_range(PENDING_FIRST, PENDING_LAST))

# Per pending month: lines and what it would insert, update, keep and delete.
DELTA_COUNTS_SQL = f"""WITH {FEED_LINES_CTE},
cur AS (SELECT *, substr(file_name, 9, 4) AS yymm, substr(file_name, 5, 3) AS kind FROM cur_ok
        WHERE (starts_with(file_name, 'utf_add_') OR starts_with(file_name, 'utf_del_'))
          AND substr(file_name, 9, 4) BETWEEN '{PENDING_FIRST}' AND '{PENDING_LAST}'),
lc AS (SELECT yymm, count(*) FILTER (WHERE kind = 'add') AS add_lines,
              count(*) FILTER (WHERE kind = 'del') AS del_lines FROM cur GROUP BY 1),
a AS (SELECT yymm, zip_code7 AS postal_code, prefecture, city, town,
             arg_max(prefecture_katakana, line_no) AS pk, arg_max(city_katakana, line_no) AS ck,
             arg_max(town_katakana, line_no) AS tk
      FROM cur WHERE kind = 'add' GROUP BY ALL),
ac AS (SELECT a.yymm, count(m.id) AS n,
              count(m.id) FILTER (WHERE m.prefecture_katakana <> a.pk OR m.city_katakana <> a.ck
                                   OR m.town_katakana <> a.tk) AS ndiff
       FROM a LEFT JOIN postal_codes m ON m.postal_code = a.postal_code
            AND m.prefecture = a.prefecture AND m.city = a.city AND m.town = a.town
       GROUP BY a.yymm, a.postal_code, a.prefecture, a.city, a.town),
acc AS (SELECT yymm, count(*) FILTER (WHERE n = 0) AS inserted,
               count(*) FILTER (WHERE n > 0 AND ndiff > 0) AS updated,
               count(*) FILTER (WHERE n > 0 AND ndiff = 0) AS unchanged FROM ac GROUP BY 1),
d AS (SELECT DISTINCT yymm, zip_code7 AS postal_code, prefecture, city, town FROM cur WHERE kind = 'del'),
mk AS (SELECT postal_code, prefecture, city, town, count(*) AS n FROM postal_codes GROUP BY ALL),
dd AS (SELECT d.yymm, CASE WHEN mk.n IS NOT NULL THEN mk.n WHEN a.postal_code IS NOT NULL THEN 1
                           ELSE 0 END AS r
       FROM d LEFT JOIN mk ON mk.postal_code = d.postal_code AND mk.prefecture = d.prefecture
              AND mk.city = d.city AND mk.town = d.town
              LEFT JOIN a ON a.yymm = d.yymm AND a.postal_code = d.postal_code
              AND a.prefecture = d.prefecture AND a.city = d.city AND a.town = d.town),
dc AS (SELECT yymm, CAST(sum(r) AS BIGINT) AS deleted, count(*) FILTER (WHERE r = 0) AS not_found
       FROM dd GROUP BY 1),
months AS (SELECT * FROM (VALUES {_MONTHS_VALUES}) t(yymm))
SELECT yymm, coalesce(add_lines, 0) AS add_lines, coalesce(del_lines, 0) AS del_lines,
       coalesce(inserted, 0) AS inserted, coalesce(updated, 0) AS updated,
       coalesce(unchanged, 0) AS unchanged, coalesce(deleted, 0) AS deleted,
       coalesce(not_found, 0) AS not_found
FROM months LEFT JOIN lc USING (yymm) LEFT JOIN acc USING (yymm) LEFT JOIN dc USING (yymm)"""
