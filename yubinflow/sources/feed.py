"""Feed lines: parsing, delivery selection and the load check.

A *delivery* is one ``(file_name, arrived_at)``: a file delivered twice has
two sets of lines.  Rows repeating ``(file_name, arrived_at, line_no)`` are
copies of one line.  Month jobs use each file's latest delivery.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yubinflow.functions.csvfields import bind_fields, line_fields
from yubinflow.functions.periods import file_kind, file_yymm
from yubinflow.schemas import FLAG_FIELDS, LANDED_FIELDS
from yubinflow.session import spread

DELIVERY = ["file_name", "arrived_at"]
LINE_ID = ["file_name", "arrived_at", "line_no"]
LINE_COLUMNS = ["file_name", "arrived_at", "line_no", "byte_offset", "line"]

# Reasons a line fails the load, in the order they are tested.
REJECT_REASONS = ["column_count", "null", "bad_boolean", "postal_code_too_long"]


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of feed lines."""
    return spark.read.parquet(path)


def read_feed_csv(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Feed CSV files under ``root`` as feed lines, one row per CRLF-ended line.

    ``arrived_at`` is the file's modification time.  Line numbers and byte
    offsets need a file's whole byte stream, so each file is split by one
    task (the feed's files are tens of megabytes, not terabytes).
    """
    from yubinflow.sources.archives import file_name_of, read_landing, split_text_files

    lines = split_text_files(read_landing(spark, root, glob))
    return lines.select(
        file_name_of(F.col("path")).alias("file_name"),
        "line_no",
        "byte_offset",
        "line",
        F.col("modification_time").cast("timestamp_ntz").alias("arrived_at"),
    )


def for_files(lines: DataFrame, *file_names: str) -> DataFrame:
    """Lines of the named files; the filter is pushed to the Parquet scan."""
    return lines.filter(F.col("file_name").isin(*file_names))


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Keep only each file's latest delivery.

    The per-file maximum is an aggregation with map-side combine, so one
    very large file costs one partial aggregate per task; the semi join
    against one row per file is planned by AQE from its measured size.
    """
    latest = lines.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    return lines.join(latest, DELIVERY, "left_semi")


def unique_lines(lines: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Count rows repeating ``(file_name, arrived_at, line_no)`` once.

    Such rows are copies of one line, so a distinct over all columns keeps
    one of each.  Hardly any line has copies, so combining them before the
    shuffle would only hold a whole file in one task's memory.  Rows are counted
    first to deal them out to enough tasks, unless ``n_rows`` is given.
    """
    return spread(lines, *LINE_ID, n_rows=lines.count() if n_rows is None else n_rows).distinct()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``n_fields`` and the 15 positional text fields to each line."""
    passthrough = [c for c in lines.columns if c != "_fields"]
    fields = lines.select(*passthrough, line_fields(F.col("line")).alias("_fields"))
    # Emitting the fields through a one-row generator makes them real
    # columns: filters on them cannot be rewritten into the regex
    # expression, so each line is split once however many fields a check
    # reads.
    bound = F.inline(F.array(F.struct(*bind_fields(F.col("_fields")))))
    return fields.select(*passthrough, bound)


def reject_reason() -> Column:
    """The first load-check failure of a parsed line, NULL when it loads."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in LANDED_FIELDS])
    bad_flag = reduce(
        lambda a, b: a | b, [~F.col(c).isin("0", "1") for c in FLAG_FIELDS]
    )
    return (
        F.when(F.col("n_fields") != 15, F.lit("column_count"))
        .when(any_null, F.lit("null"))
        .when(bad_flag, F.lit("bad_boolean"))
        .when(F.length("zip_code7") > 7, F.lit("postal_code_too_long"))
    )


def with_reason(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("reason", reject_reason())


def loadable(parsed: DataFrame) -> DataFrame:
    """Parsed lines that pass the load check."""
    return parsed.filter(reject_reason().isNull())


def with_file_info(df: DataFrame) -> DataFrame:
    """Add ``kind`` ('all', 'add', 'del') and ``yymm`` from the file name."""
    return df.withColumn("kind", file_kind(F.col("file_name"))).withColumn(
        "yymm", file_yymm(F.col("file_name"))
    )


def current_lines(lines: DataFrame, *file_names: str) -> DataFrame:
    """Parsed lines of the latest delivery of each named file, repeats once."""
    if file_names:
        lines = for_files(lines, *file_names)
    return parse_lines(unique_lines(latest_deliveries(lines), n_rows=lines.count()))


def current_loadable(lines: DataFrame, *file_names: str) -> DataFrame:
    """Like :func:`current_lines` but only the lines that pass the check."""
    return loadable(current_lines(lines, *file_names))


def month_lines(lines: DataFrame) -> DataFrame:
    """Lines of add and del files only, with ``kind`` and ``yymm``."""
    name = F.col("file_name")
    return with_file_info(
        lines.filter(name.startswith("utf_add_") | name.startswith("utf_del_"))
    )


def _duckdb_decode(token: str) -> str:
    return (
        f"CASE WHEN regexp_matches({token}, '^\"(?:[^\"]|\"\")*\"') "
        f"THEN replace(regexp_extract({token}, '(?s)^\"((?:[^\"]|\"\")*)\"', 1), '\"\"', '\"') "
        f"|| regexp_extract({token}, '(?s)^\"(?:[^\"]|\"\")*\"(.*)$', 1) "
        f"WHEN {token} = '' THEN NULL ELSE {token} END"
    )


def _duckdb_parsed(source: str) -> str:
    fields = ",\n    ".join(
        f"{_duckdb_decode(f't[{i + 1}]')} AS {name}"
        for i, name in enumerate(LANDED_FIELDS)
    )
    return (
        "SELECT file_name, arrived_at, line_no, byte_offset, line, "
        "CAST(len(t) AS INTEGER) AS n_fields,\n    " + fields + "\n"
        "  FROM (SELECT *, CASE WHEN line = '' THEN [NULL::VARCHAR] "
        "ELSE regexp_extract_all(',' || line, '" + FIELD_TOKEN_SQL + "', 1) END AS t "
        f"FROM {source})"
    )


FIELD_TOKEN_SQL = ''',("[^"]*(?:""[^"]*)*"[^,]*|[^,]*)'''

# DuckDB SQL of the load check's first failing reason, over parsed columns.
REJECT_REASON_SQL = (
    "CASE WHEN n_fields <> 15 THEN 'column_count' "
    "WHEN " + " OR ".join(f"{c} IS NULL" for c in LANDED_FIELDS) + " THEN 'null' "
    "WHEN " + " OR ".join(f"{c} NOT IN ('0', '1')" for c in FLAG_FIELDS)
    + " THEN 'bad_boolean' "
    "WHEN length(zip_code7) > 7 THEN 'postal_code_too_long' END"
)

# DuckDB CTEs: every feed line parsed (``all_parsed``), repeats once
# (``uniq_parsed``), and each file's latest delivery (``cur_parsed``), each
# with the load check's ``reason``.
FEED_LINES_CTE = (
    "latest_delivery AS (SELECT file_name, max(arrived_at) AS arrived_at "
    "FROM feed_lines GROUP BY file_name),\n"
    "all_parsed AS (SELECT *, " + REJECT_REASON_SQL + " AS reason FROM ("
    + _duckdb_parsed("feed_lines") + ")),\n"
    "uniq_parsed AS (SELECT DISTINCT * FROM all_parsed),\n"
    "cur_parsed AS (SELECT u.* FROM uniq_parsed u JOIN latest_delivery d "
    "USING (file_name, arrived_at)),\n"
    "cur_ok AS (SELECT * FROM cur_parsed WHERE reason IS NULL)"
)
