"""yubinflow: keep a postal-code master in step with a monthly feed, on Spark.

The feed is published as a full snapshot file plus monthly *add* and *del*
files.  The library lands those files, validates every line, applies the
add file as an upsert and the del file as a keyed delete, publishes each
result as a new snapshot while keeping recent backups, and records every
run and fetched file in a ledger.  Everything is expressed with DataFrames
and Spark SQL so the work is partitioned and planned by Catalyst.

Packages:

* ``functions`` - column expressions (CSV field split, periods, labels).
* ``sources``   - readers and writers (feed lines, archives, snapshot store,
  ledger, JDBC export).
* ``operators`` - DataFrame-to-DataFrame steps (validation, projections,
  upsert and delete, id assignment, comparisons, reports).
* ``plans``     - whole jobs that read a folder of tables and compose
  operators (delta sync, full refresh, replays, reports).
* ``streaming`` - Structured Streaming jobs (line validation, archive
  manifest, month-by-month sync).
"""

from yubinflow.schemas import KANA, KEY, LANDED_FIELDS, MASTER_COLUMNS

__all__ = ["KEY", "KANA", "LANDED_FIELDS", "MASTER_COLUMNS"]
