"""Month jobs over a folder of tables: upsert, delete, apply, ids, full load.

Each job reads ``feed_lines`` and ``postal_codes`` from ``folder`` and
returns the resulting master (or the rows it numbers) as a DataFrame.  The
``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yubinflow.functions.periods import month_file_names
from yubinflow.operators.delta import (
    apply_delta,
    delete_keys,
    full_load,
    last_add_per_key,
    max_id,
    upsert,
)
from yubinflow.operators.ids import assign_ids
from yubinflow.plans.months import month_adds, month_dels
from yubinflow.schemas import FULL_FILE, KEY, MASTER_DATA
from yubinflow.sources.feed import FEED_LINES_CTE, current_loadable, for_files
from yubinflow.sources.tables import read_table

# The month after the master's state (it is published after 2412) and the
# run id stamped on rows a job inserts or changes.
DEFAULT_MONTH = "2501"
DEFAULT_RUN_ID = 1000


def _inputs(spark: SparkSession, folder: str):
    return read_table(spark, folder, "feed_lines"), read_table(spark, folder, "postal_codes")


def upsert_adds_job(
    spark: SparkSession, folder: str, month: str = DEFAULT_MONTH, run_id: int = DEFAULT_RUN_ID
) -> DataFrame:
    """The master after merging one month's add file (no deletes)."""
    lines, master = _inputs(spark, folder)
    return upsert(master, last_add_per_key(month_adds(lines, month)), run_id=run_id).master


def delete_keys_job(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """The master without the rows whose key is in one month's del file."""
    lines, master = _inputs(spark, folder)
    return delete_keys(master, month_dels(lines, month))


def apply_delta_job(
    spark: SparkSession,
    folder: str,
    month: str = DEFAULT_MONTH,
    run_id: int = DEFAULT_RUN_ID,
    order: str = "add_del",
) -> DataFrame:
    """The master after one month: upsert the adds, then delete the dels."""
    lines, master = _inputs(spark, folder)
    return apply_delta(
        master, month_adds(lines, month), month_dels(lines, month), order=order, run_id=run_id
    ).master


def apply_delta_del_add_job(
    spark: SparkSession, folder: str, month: str = DEFAULT_MONTH, run_id: int = DEFAULT_RUN_ID
) -> DataFrame:
    """The master after one month applied delete first, then upsert."""
    return apply_delta_job(spark, folder, month, run_id, order="del_add")


def assign_ids_job(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """The month's inserted rows with ids above the master's highest id."""
    lines, master = _inputs(spark, folder)
    adds = last_add_per_key(month_adds(lines, month))
    new_rows = adds.join(master.select(*KEY).distinct(), KEY, "left_anti")
    numbered, _ = assign_ids(new_rows, KEY, max_id(master))
    return numbered.select("id", *MASTER_DATA)


def full_load_job(spark: SparkSession, folder: str, run_id: int | None = DEFAULT_RUN_ID) -> DataFrame:
    """A master built from the full file alone, ids 1..n in key order."""
    lines = read_table(spark, folder, "feed_lines")
    n_rows = for_files(lines, FULL_FILE).count()
    return full_load(current_loadable(lines, FULL_FILE), run_id=run_id, n_rows=n_rows)


_ADD, _DEL = month_file_names(DEFAULT_MONTH)

MONTH_CTE = (
    FEED_LINES_CTE
    + f""",
adds_last AS (
  SELECT zip_code7 AS postal_code, prefecture, city, town,
         arg_max(prefecture_katakana, line_no) AS prefecture_katakana,
         arg_max(city_katakana, line_no) AS city_katakana,
         arg_max(town_katakana, line_no) AS town_katakana
  FROM cur_ok WHERE file_name = '{_ADD}' GROUP BY ALL),
del_keys AS (
  SELECT DISTINCT zip_code7 AS postal_code, prefecture, city, town
  FROM cur_ok WHERE file_name = '{_DEL}'),
hw AS (SELECT coalesce(max(id), 0) AS h FROM postal_codes),
updated AS (
  SELECT m.id, m.postal_code,
         coalesce(a.prefecture_katakana, m.prefecture_katakana) AS prefecture_katakana,
         coalesce(a.city_katakana, m.city_katakana) AS city_katakana,
         coalesce(a.town_katakana, m.town_katakana) AS town_katakana,
         m.prefecture, m.city, m.town,
         CASE WHEN a.postal_code IS NOT NULL AND (
                a.prefecture_katakana <> m.prefecture_katakana
                OR a.city_katakana <> m.city_katakana
                OR a.town_katakana <> m.town_katakana)
              THEN {DEFAULT_RUN_ID} ELSE m.run_id END AS run_id
  FROM postal_codes m LEFT JOIN adds_last a USING (postal_code, prefecture, city, town)),
inserted AS (
  SELECT (SELECT h FROM hw) + row_number() OVER (
           ORDER BY postal_code, prefecture, city, town) AS id,
         postal_code, prefecture_katakana, city_katakana, town_katakana,
         prefecture, city, town, CAST({DEFAULT_RUN_ID} AS BIGINT) AS run_id
  FROM adds_last a
  WHERE NOT EXISTS (SELECT 1 FROM postal_codes m WHERE m.postal_code = a.postal_code
        AND m.prefecture = a.prefecture AND m.city = a.city AND m.town = a.town)),
upserted AS (SELECT * FROM updated UNION ALL SELECT * FROM inserted)
"""
)

# Master after the default month's add file only.
UPSERTED_MASTER_SQL = "WITH " + MONTH_CTE + "SELECT * FROM upserted"

# Master without the rows keyed in the default month's del file.
MASTER_AFTER_DELETE_SQL = (
    "WITH "
    + MONTH_CTE
    + """SELECT * FROM postal_codes m WHERE NOT EXISTS (
  SELECT 1 FROM del_keys d WHERE d.postal_code = m.postal_code
  AND d.prefecture = m.prefecture AND d.city = m.city AND d.town = m.town)"""
)

# Master after the default month applied add first, then delete.
MASTER_AFTER_DELTA_SQL = (
    "WITH "
    + MONTH_CTE
    + """SELECT * FROM upserted u WHERE NOT EXISTS (
  SELECT 1 FROM del_keys d WHERE d.postal_code = u.postal_code
  AND d.prefecture = u.prefecture AND d.city = u.city AND d.town = u.town)"""
)

# Master after the default month applied delete first, then upsert.
MASTER_AFTER_DEL_ADD_SQL = (
    "WITH "
    + MONTH_CTE
    + f""",
kept AS (SELECT * FROM postal_codes m WHERE NOT EXISTS (
  SELECT 1 FROM del_keys d WHERE d.postal_code = m.postal_code
  AND d.prefecture = m.prefecture AND d.city = m.city AND d.town = m.town)),
kept_updated AS (
  SELECT m.id, m.postal_code,
         coalesce(a.prefecture_katakana, m.prefecture_katakana) AS prefecture_katakana,
         coalesce(a.city_katakana, m.city_katakana) AS city_katakana,
         coalesce(a.town_katakana, m.town_katakana) AS town_katakana,
         m.prefecture, m.city, m.town,
         CASE WHEN a.postal_code IS NOT NULL AND (
                a.prefecture_katakana <> m.prefecture_katakana
                OR a.city_katakana <> m.city_katakana
                OR a.town_katakana <> m.town_katakana)
              THEN {DEFAULT_RUN_ID} ELSE m.run_id END AS run_id
  FROM kept m LEFT JOIN adds_last a USING (postal_code, prefecture, city, town)),
kept_inserted AS (
  SELECT (SELECT h FROM hw) + row_number() OVER (
           ORDER BY postal_code, prefecture, city, town) AS id,
         postal_code, prefecture_katakana, city_katakana, town_katakana,
         prefecture, city, town, CAST({DEFAULT_RUN_ID} AS BIGINT) AS run_id
  FROM adds_last a
  WHERE NOT EXISTS (SELECT 1 FROM kept m WHERE m.postal_code = a.postal_code
        AND m.prefecture = a.prefecture AND m.city = a.city AND m.town = a.town))
SELECT * FROM kept_updated UNION ALL SELECT * FROM kept_inserted"""
)

# The default month's inserted rows numbered above the master's highest id.
INSERTED_IDS_SQL = "WITH " + MONTH_CTE + (
    "SELECT id, postal_code, prefecture_katakana, city_katakana, town_katakana, "
    "prefecture, city, town FROM inserted"
)

# Master from the full file: ids in key order, ties by line number.
FULL_LOAD_SQL = (
    "WITH "
    + FEED_LINES_CTE
    + f"""
SELECT row_number() OVER (ORDER BY zip_code7, prefecture, city, town, line_no) AS id,
       zip_code7 AS postal_code, prefecture_katakana, city_katakana, town_katakana,
       prefecture, city, town, CAST({DEFAULT_RUN_ID} AS BIGINT) AS run_id
FROM cur_ok WHERE file_name = '{FULL_FILE}'"""
)
