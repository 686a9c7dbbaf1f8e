"""Column layouts of the feed, the master and the ledger."""

from pyspark.sql import types as T

# The 15 positional fields of a feed CSV line, in file order.
LANDED_FIELDS = [
    "local_government_code",
    "old_zip_code5",
    "zip_code7",
    "prefecture_katakana",
    "city_katakana",
    "town_katakana",
    "prefecture",
    "city",
    "town",
    "is_multi_zip",
    "is_koaza",
    "is_chome",
    "is_multi_town",
    "update_status",
    "update_reason",
]

# The four 0/1 flag fields.
FLAG_FIELDS = ["is_multi_zip", "is_koaza", "is_chome", "is_multi_town"]

# The three kana (phonetic) name fields.
KANA_FIELDS = ["prefecture_katakana", "city_katakana", "town_katakana"]

# Logical key of the master: it is deliberately not unique.
KEY = ["postal_code", "prefecture", "city", "town"]

# Columns an add line may update on a matching master row.
KANA = list(KANA_FIELDS)

# The seven data columns of a master row (everything but id and run_id).
MASTER_DATA = [
    "postal_code",
    "prefecture_katakana",
    "city_katakana",
    "town_katakana",
    "prefecture",
    "city",
    "town",
]

MASTER_COLUMNS = ["id", *MASTER_DATA, "run_id"]

MASTER_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), False) for c in MASTER_DATA]
    + [T.StructField("run_id", T.LongType(), True)]
)

FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("version_date", T.DateType()),
        T.StructField("mode", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("landed_rows", T.LongType()),
        T.StructField("notes", T.StringType()),
        T.StructField("errors", T.StringType()),
    ]
)
RUN_COLUMNS = [f.name for f in RUNS_SCHEMA.fields]

FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("source_uri", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("hash_sha256", T.StringType()),
    ]
)
FILE_COLUMNS = [f.name for f in FILES_SCHEMA.fields]

SNAPSHOTS_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("snapshot_name", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("is_live", T.BooleanType()),
        T.StructField("location", T.StringType()),
    ]
)
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOTS_SCHEMA.fields]

# Landed (staging) layout: the 15 fields with the flags typed.
LANDED_SCHEMA = T.StructType(
    [
        T.StructField(
            c, T.BooleanType() if c in FLAG_FIELDS else T.StringType(), True
        )
        for c in LANDED_FIELDS
    ]
)

# Marks a column whose default is the current time.
NOW = object()

# The tables with declared column defaults.  A column has the default of its type
# (an empty text, false, 0) unless it is listed; None stands for NULL.
TABLE_SCHEMAS = {
    "postal_codes_landed": LANDED_SCHEMA,
    "postal_codes": MASTER_SCHEMA,
    "ingestion_runs": RUNS_SCHEMA,
    "ingestion_files": FILES_SCHEMA,
}
OTHER_DEFAULTS = {
    "postal_codes_landed": {"local_government_code": None},
    "postal_codes": {"id": None, "run_id": None},
    "ingestion_runs": {"run_id": None, "version_date": None, "started_at": NOW, "finished_at": None, "errors": "{}"},
    "ingestion_files": {"file_id": None},
}
TYPE_DEFAULTS = {"string": "", "boolean": False, "bigint": 0}

# Feed file names.
FULL_FILE = "utf_ken_all.csv"
FULL_ARCHIVE = "utf_ken_all.zip"
