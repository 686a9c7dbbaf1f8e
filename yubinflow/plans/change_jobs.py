"""Month review jobs over a folder of tables: kana, address and prefecture changes.

Each job applies the default month (the one after the master's state) to
the folder's master the way the sync does, and reports what changes; the
``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yubinflow.operators.change_reports import code_town_changes, kana_changes, prefecture_month_changes
from yubinflow.operators.delta import apply_delta, last_add_per_key
from yubinflow.plans.delta_jobs import MONTH_CTE, DEFAULT_MONTH, DEFAULT_RUN_ID, MASTER_AFTER_DELTA_SQL
from yubinflow.plans.months import month_adds, month_dels
from yubinflow.sources.tables import read_table


def _applied(spark: SparkSession, folder: str, month: str, run_id: int) -> tuple[DataFrame, DataFrame]:
    lines, master = read_table(spark, folder, "feed_lines"), read_table(spark, folder, "postal_codes")
    after = apply_delta(master, month_adds(lines, month), month_dels(lines, month), run_id=run_id).master
    return master, after


def kana_changes_job(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Master rows whose readings the month's add file changes, old and new."""
    lines, master = read_table(spark, folder, "feed_lines"), read_table(spark, folder, "postal_codes")
    return kana_changes(master, last_add_per_key(month_adds(lines, month)))


def code_town_changes_job(
    spark: SparkSession, folder: str, month: str = DEFAULT_MONTH, run_id: int = DEFAULT_RUN_ID
) -> DataFrame:
    """Postal codes that gain or lose addresses when the month is applied."""
    before, after = _applied(spark, folder, month, run_id)
    return code_town_changes(before, after)


def prefecture_month_changes_job(
    spark: SparkSession, folder: str, month: str = DEFAULT_MONTH, run_id: int = DEFAULT_RUN_ID
) -> DataFrame:
    """Rows inserted, updated and deleted per prefecture by the month."""
    before, after = _applied(spark, folder, month, run_id)
    return prefecture_month_changes(before, after)


# Matched rows of the default month whose kana the add changes.
KANA_CHANGES_SQL = "WITH " + MONTH_CTE + """SELECT m.id, m.postal_code, m.prefecture, m.city, m.town,
       m.prefecture_katakana AS old_prefecture_katakana, m.city_katakana AS old_city_katakana,
       m.town_katakana AS old_town_katakana,
       a.prefecture_katakana AS new_prefecture_katakana, a.city_katakana AS new_city_katakana,
       a.town_katakana AS new_town_katakana
FROM postal_codes m JOIN adds_last a USING (postal_code, prefecture, city, town)
WHERE m.prefecture_katakana IS DISTINCT FROM a.prefecture_katakana
   OR m.city_katakana IS DISTINCT FROM a.city_katakana
   OR m.town_katakana IS DISTINCT FROM a.town_katakana"""

# Codes whose distinct addresses differ between the master and the master
# after the default month.
CODE_TOWN_CHANGES_SQL = f"""WITH after AS ({MASTER_AFTER_DELTA_SQL}),
b AS (SELECT DISTINCT postal_code, prefecture, city, town, true AS mark FROM postal_codes),
a AS (SELECT DISTINCT postal_code, prefecture, city, town, true AS mark FROM after),
j AS (SELECT coalesce(b.postal_code, a.postal_code) AS postal_code,
             b.mark IS NOT NULL AS in_b, a.mark IS NOT NULL AS in_a
      FROM b FULL OUTER JOIN a
        ON b.postal_code IS NOT DISTINCT FROM a.postal_code AND b.prefecture IS NOT DISTINCT FROM a.prefecture
       AND b.city IS NOT DISTINCT FROM a.city AND b.town IS NOT DISTINCT FROM a.town),
g AS (SELECT postal_code, count(*) FILTER (WHERE in_b) AS towns_before, count(*) FILTER (WHERE in_a) AS towns_after,
             count(*) FILTER (WHERE in_a AND NOT in_b) AS gained, count(*) FILTER (WHERE in_b AND NOT in_a) AS lost
      FROM j GROUP BY postal_code)
SELECT * FROM g WHERE gained > 0 OR lost > 0"""

# Rows before and after the default month per prefecture, by (id, key).
PREFECTURE_MONTH_CHANGES_SQL = f"""WITH after AS ({MASTER_AFTER_DELTA_SQL}),
j AS (SELECT coalesce(b.prefecture, a.prefecture) AS prefecture, b.mark IS NOT NULL AS in_b, a.mark IS NOT NULL AS in_a,
             b.prefecture_katakana IS DISTINCT FROM a.prefecture_katakana
             OR b.city_katakana IS DISTINCT FROM a.city_katakana
             OR b.town_katakana IS DISTINCT FROM a.town_katakana AS changed
      FROM (SELECT *, true AS mark FROM postal_codes) b FULL OUTER JOIN (SELECT *, true AS mark FROM after) a
        ON b.id IS NOT DISTINCT FROM a.id AND b.postal_code IS NOT DISTINCT FROM a.postal_code
       AND b.prefecture IS NOT DISTINCT FROM a.prefecture AND b.city IS NOT DISTINCT FROM a.city
       AND b.town IS NOT DISTINCT FROM a.town)
SELECT prefecture, count(*) FILTER (WHERE in_b) AS rows_before, count(*) FILTER (WHERE in_a) AS rows_after,
       count(*) FILTER (WHERE in_a AND NOT in_b) AS inserted, count(*) FILTER (WHERE in_a AND in_b AND changed) AS updated,
       count(*) FILTER (WHERE in_b AND NOT in_a) AS deleted
FROM j GROUP BY prefecture"""
