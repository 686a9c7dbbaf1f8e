"""Replays of pending months: as-of masters, diffs, drift and key history.

All months are replayed at once, as versions of the master's rows (see
:func:`~yubinflow.plans.months.replay_months`).  The ``*_SQL`` constants state the same results in DuckDB SQL; they chain one
block of CTEs per month, built by :func:`month_chain_sql`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yubinflow.functions.periods import month_file_names, month_range, previous_month, previous_yymm_text
from yubinflow.operators.compare import multiset_diff
from yubinflow.operators.delta import landed_to_master, max_id
from yubinflow.operators.history import combined_delta, first_row_readings, month_changes, standing_rows
from yubinflow.plans.delta_jobs import DEFAULT_MONTH, DEFAULT_RUN_ID
from yubinflow.plans.months import apply_month, replay_months
from yubinflow.schemas import FULL_FILE, KEY, MASTER_COLUMNS, MASTER_DATA
from yubinflow.sources.feed import FEED_LINES_CTE, current_loadable
from yubinflow.sources.tables import read_table

FIRST_PENDING, LAST_PENDING = "2501", "2506"


def _inputs(spark: SparkSession, folder: str):
    return read_table(spark, folder, "feed_lines"), read_table(spark, folder, "postal_codes")


def master_as_of(master: DataFrame, lines: DataFrame, month: str, first: str = FIRST_PENDING) -> DataFrame:
    """The master after replaying months ``first`` to ``month`` in order."""
    return standing_rows(replay_months(master, lines, month_range(first, month)))


def master_as_of_month_job(spark: SparkSession, folder: str, month: str = LAST_PENDING) -> DataFrame:
    """The master as it stands after ``month`` (replaying from 2501)."""
    lines, master = _inputs(spark, folder)
    return master_as_of(master, lines, month)


def snapshot_diff_job(spark: SparkSession, folder: str, month: str = FIRST_PENDING) -> DataFrame:
    """Rows on one side only of the master before and after one month."""
    lines, master = _inputs(spark, folder)
    after = apply_month(master, lines, month).master
    return multiset_diff(master, after, MASTER_DATA, "before", "after")


def full_vs_delta_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows on one side only of the full file and the master carried by deltas."""
    lines, master = _inputs(spark, folder)
    derived = master_as_of(master, lines, LAST_PENDING)
    full = landed_to_master(current_loadable(lines, FULL_FILE))
    return multiset_diff(derived, full, MASTER_DATA, "derived", "full")


def key_change_history(master: DataFrame, lines: DataFrame, months: list[str]) -> DataFrame:
    """Per month and touched key: the event and the kana before and after.

    The kana are those of the key's lowest-id row at both month ends.
    """
    names = [name for month in months for name in month_file_names(month)]
    touched = month_changes(current_loadable(lines, *names)).select("yymm", *KEY)
    start = previous_yymm_text(months[0])
    readings = first_row_readings(replay_months(master, lines, months), start)
    over_time = readings.groupBy(*KEY).agg(
        F.collect_list(F.struct("valid_from", "valid_to", F.col("town_katakana").alias("kana"))).alias("over_time")
    )

    def at(month: F.Column) -> F.Column:
        stood = F.filter("over_time", lambda v: (v["valid_from"] <= month) & (v["valid_to"].isNull() | (v["valid_to"] >= month)))
        return F.get(stood, F.lit(0))

    before, now = F.col("before"), F.col("now")
    event = (
        F.when(before.isNull() & now.isNotNull(), "insert")
        .when(before.isNotNull() & now.isNull(), "delete")
        .when(before.isNull() & now.isNull(), "delete_unknown")
        .when(before["kana"] != now["kana"], "update")
        .otherwise("unchanged")
    )
    return (
        touched.join(over_time, KEY, "left")
        .select("yymm", *KEY, at(previous_month(F.col("yymm"))).alias("before"), at(F.col("yymm")).alias("now"))
        .select("yymm", *KEY, event.alias("event"), before["kana"].alias("kana_before"), now["kana"].alias("kana_after"))
    )


def key_change_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each pending month did to every key it touched."""
    lines, master = _inputs(spark, folder)
    return key_change_history(master, lines, month_range(FIRST_PENDING, LAST_PENDING))


def combined_delta_job(spark: SparkSession, folder: str) -> DataFrame:
    """All pending months as one delta, for a copy of the master that was left behind."""
    names = [name for month in month_range(FIRST_PENDING, LAST_PENDING) for name in month_file_names(month)]
    return combined_delta(current_loadable(read_table(spark, folder, "feed_lines"), *names))


def address_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every address with the month ends at which it stood with the same readings."""
    lines, master = _inputs(spark, folder)
    versions = replay_months(master, lines, month_range(FIRST_PENDING, LAST_PENDING))
    return versions.select(*MASTER_DATA, "valid_from", "valid_to")


def rerun_month_noop_job(
    spark: SparkSession, folder: str, month: str = DEFAULT_MONTH, run_id: int = DEFAULT_RUN_ID
) -> DataFrame:
    """Rows differing between one and two applications of the same month."""
    lines, master = _inputs(spark, folder)
    once = apply_month(master, lines, month, run_id=run_id)
    first = once.master.checkpoint(eager=True)
    second = apply_month(first, lines, month, run_id=run_id, high_water=max(once.high_water, max_id(first)))
    columns = [c for c in MASTER_COLUMNS if c != "id"]
    return multiset_diff(first, second.master, columns, "first", "second")


def month_chain_sql(months: list[str], run_id: int | list[int | str] | None = None) -> str:
    """DuckDB CTEs ``m0`` (the master) to ``mN`` (after each month), after FEED_LINES_CTE.

    ``run_id`` is one id for every month, one per month (an id or an SQL
    expression), or None.
    """
    runs = run_id if isinstance(run_id, list) else [run_id] * len(months)
    parts = ["hw0 AS (SELECT coalesce(max(id), 0) AS h FROM postal_codes)", "m0 AS (SELECT * FROM postal_codes)"]
    key_eq = "{x}.postal_code = {y}.postal_code AND {x}.prefecture = {y}.prefecture AND {x}.city = {y}.city AND {x}.town = {y}.town"
    for i, month in enumerate(months, start=1):
        run = "NULL" if runs[i - 1] is None else str(runs[i - 1])
        add, dele = month_file_names(month)
        prev = f"m{i - 1}"
        changed = (
            "a.postal_code IS NOT NULL AND (a.prefecture_katakana <> m.prefecture_katakana "
            "OR a.city_katakana <> m.city_katakana OR a.town_katakana <> m.town_katakana)"
        )
        stamp = "m.run_id" if runs[i - 1] is None else f"CASE WHEN {changed} THEN {run} ELSE m.run_id END"
        parts.append(
            f"""a{i} AS (SELECT zip_code7 AS postal_code, prefecture, city, town,
        arg_max(prefecture_katakana, line_no) AS prefecture_katakana,
        arg_max(city_katakana, line_no) AS city_katakana,
        arg_max(town_katakana, line_no) AS town_katakana
    FROM cur_ok WHERE file_name = '{add}' GROUP BY ALL),
d{i} AS (SELECT DISTINCT zip_code7 AS postal_code, prefecture, city, town FROM cur_ok WHERE file_name = '{dele}'),
u{i} AS (SELECT m.id, m.postal_code,
        coalesce(a.prefecture_katakana, m.prefecture_katakana) AS prefecture_katakana,
        coalesce(a.city_katakana, m.city_katakana) AS city_katakana,
        coalesce(a.town_katakana, m.town_katakana) AS town_katakana,
        m.prefecture, m.city, m.town, {stamp} AS run_id
    FROM {prev} m LEFT JOIN a{i} a ON {key_eq.format(x="a", y="m")}),
n{i} AS (SELECT (SELECT h FROM hw{i - 1}) + row_number() OVER (ORDER BY postal_code, prefecture, city, town) AS id,
        postal_code, prefecture_katakana, city_katakana, town_katakana, prefecture, city, town,
        CAST({run} AS BIGINT) AS run_id
    FROM a{i} a WHERE NOT EXISTS (SELECT 1 FROM {prev} m WHERE {key_eq.format(x="m", y="a")})),
hw{i} AS (SELECT (SELECT h FROM hw{i - 1}) + (SELECT count(*) FROM n{i}) AS h),
m{i} AS (SELECT * FROM (SELECT * FROM u{i} UNION ALL SELECT * FROM n{i}) x
    WHERE NOT EXISTS (SELECT 1 FROM d{i} d WHERE {key_eq.format(x="d", y="x")}))"""
        )
    return ",\n".join(parts)


_DATA_COLS = ", ".join(MASTER_DATA)
_PENDING = month_range(FIRST_PENDING, LAST_PENDING)


def _diff_sql(left: str, right: str, cols: str, left_label: str, right_label: str) -> str:
    return f"""c AS (SELECT {cols}, sum(k) AS k, sum(j) AS j FROM (
    SELECT {cols}, 1 AS k, 0 AS j FROM {left} UNION ALL SELECT {cols}, 0, 1 FROM {right})
  GROUP BY ALL HAVING sum(k) <> sum(j))
SELECT side, {cols} FROM (
  SELECT CASE WHEN k > j THEN '{left_label}' ELSE '{right_label}' END AS side, {cols},
         unnest(range(CAST(abs(k - j) AS BIGINT))) AS copy FROM c)"""


# The master after replaying 2501 to 2506.
MASTER_AS_OF_SQL = f"WITH {FEED_LINES_CTE},\n{month_chain_sql(_PENDING)}\nSELECT * FROM m{len(_PENDING)}"

# Multiset difference of the master before and after 2501.
SNAPSHOT_DIFF_SQL = (
    f"WITH {FEED_LINES_CTE},\n{month_chain_sql([FIRST_PENDING])},\n"
    + _diff_sql("m0", "m1", _DATA_COLS, "before", "after")
)

# Multiset difference of the replayed master and the full file.
DRIFT_SQL = (
    f"WITH {FEED_LINES_CTE},\n{month_chain_sql(_PENDING)},\n"
    f"full_rows AS (SELECT zip_code7 AS postal_code, prefecture_katakana, city_katakana, town_katakana,"
    f" prefecture, city, town FROM cur_ok WHERE file_name = '{FULL_FILE}'),\n"
    + _diff_sql(f"m{len(_PENDING)}", "full_rows", _DATA_COLS, "derived", "full")
)

_KEY_COLS = ", ".join(KEY)


def _history_sql() -> str:
    blocks = []
    for i, month in enumerate(_PENDING, start=1):
        blocks.append(
            f"""SELECT '{month}' AS yymm, t.postal_code, t.prefecture, t.city, t.town,
       CASE WHEN b.p IS NULL AND a.p THEN 'insert'
            WHEN b.p AND a.p IS NULL THEN 'delete'
            WHEN b.p IS NULL AND a.p IS NULL THEN 'delete_unknown'
            WHEN b.k IS DISTINCT FROM a.k THEN 'update' ELSE 'unchanged' END AS event,
       b.k AS kana_before, a.k AS kana_after
FROM (SELECT {_KEY_COLS} FROM a{i} UNION SELECT {_KEY_COLS} FROM d{i}) t
LEFT JOIN (SELECT {_KEY_COLS}, arg_min(town_katakana, id) AS k, true AS p FROM m{i - 1} GROUP BY ALL) b
  USING ({_KEY_COLS})
LEFT JOIN (SELECT {_KEY_COLS}, arg_min(town_katakana, id) AS k, true AS p FROM m{i} GROUP BY ALL) a
  USING ({_KEY_COLS})"""
        )
    return f"WITH {FEED_LINES_CTE},\n{month_chain_sql(_PENDING)}\n" + "\nUNION ALL\n".join(blocks)


# Per pending month and touched key: event, kana before and after.
KEY_HISTORY_SQL = _history_sql()

_RUN_COLS = ", ".join(c for c in MASTER_COLUMNS if c != "id")

# Rows differing between applying the default month once and twice.
RERUN_DIFF_SQL = (
    f"WITH {FEED_LINES_CTE},\n{month_chain_sql([DEFAULT_MONTH, DEFAULT_MONTH], DEFAULT_RUN_ID)},\n"
    + _diff_sql("m1", "m2", _RUN_COLS, "first", "second")
)

# All pending months as one change per key.
COMBINED_DELTA_SQL = f"""WITH {FEED_LINES_CTE},
named AS (SELECT *, zip_code7 AS postal_code, substr(file_name, 9, 4) AS yymm, file_name LIKE 'utf_del%' AS gone
          FROM cur_ok WHERE regexp_full_match(file_name, 'utf_(add|del)_250[1-6]\\.csv')),
latest AS (SELECT * FROM named QUALIFY row_number() OVER (
             PARTITION BY {_KEY_COLS} ORDER BY yymm DESC, gone DESC, line_no DESC) = 1)
SELECT CASE WHEN gone THEN 'del' ELSE 'add' END AS action, postal_code,
       CASE WHEN NOT gone THEN prefecture_katakana END, CASE WHEN NOT gone THEN city_katakana END,
       CASE WHEN NOT gone THEN town_katakana END, prefecture, city, town
FROM latest"""

_MONTH_ENDS = "\nUNION ALL ".join(
    f"SELECT {i} AS n, '{month}' AS yymm, id, {_DATA_COLS} FROM m{i}"
    for i, month in enumerate([previous_yymm_text(FIRST_PENDING), *_PENDING])
)

# Every address over the month ends: one row per unbroken stretch with equal readings.
ADDRESS_HISTORY_SQL = f"""WITH {FEED_LINES_CTE},
{month_chain_sql(_PENDING)},
month_ends AS ({_MONTH_ENDS}),
stretches AS (SELECT *, n - row_number() OVER (PARTITION BY id, {_DATA_COLS} ORDER BY n) AS stretch FROM month_ends)
SELECT {_DATA_COLS}, min(yymm) AS valid_from, nullif(max(yymm), '{LAST_PENDING}') AS valid_to
FROM stretches GROUP BY id, stretch, {_DATA_COLS}"""
