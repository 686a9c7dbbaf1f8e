"""One month of the feed: its inputs, its readiness and its application."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yubinflow.functions.periods import month_file_names, previous_yymm_text
from yubinflow.operators.delta import apply_delta, landed_to_keys, landed_to_master
from yubinflow.operators.history import master_versions, month_changes
from yubinflow.sources.feed import (
    current_lines,
    current_loadable,
    reject_reason,
)


def month_adds(lines: DataFrame, yymm: str) -> DataFrame:
    """Loadable lines of the month's add file as master data plus line_no."""
    add_name, _ = month_file_names(yymm)
    return landed_to_master(current_loadable(lines, add_name))


def month_dels(lines: DataFrame, yymm: str) -> DataFrame:
    """Loadable lines of the month's del file as keys plus line_no."""
    _, del_name = month_file_names(yymm)
    return landed_to_keys(current_loadable(lines, del_name))


@dataclass
class MonthCheck:
    yymm: str
    add_present: bool
    del_present: bool
    add_lines: int
    del_lines: int
    rejected: int

    @property
    def ok(self) -> bool:
        return self.add_present and self.del_present and self.rejected == 0


def check_month(lines: DataFrame, yymm: str) -> MonthCheck:
    """Whether both files of the month are there and load without rejects.

    One aggregation over the month's latest deliveries; only three numbers
    per file reach the Spark driver.
    """
    add_name, del_name = month_file_names(yymm)
    parsed = current_lines(lines, add_name, del_name)
    stats = {
        r["file_name"]: r
        for r in parsed.groupBy("file_name")
        .agg(
            F.count("*").alias("n"),
            F.count_if(reject_reason().isNotNull()).alias("rejected"),
        )
        .collect()
    }
    add, dele = stats.get(add_name), stats.get(del_name)
    return MonthCheck(
        yymm,
        add is not None,
        dele is not None,
        int(add["n"]) if add else 0,
        int(dele["n"]) if dele else 0,
        int((add["rejected"] if add else 0) + (dele["rejected"] if dele else 0)),
    )


def apply_month(
    master: DataFrame,
    lines: DataFrame,
    yymm: str,
    run_id: int | None = None,
    order: str = "add_del",
    high_water: int | None = None,
):
    """Apply month ``yymm`` of ``lines`` to ``master`` (rejected lines dropped)."""
    return apply_delta(
        master,
        month_adds(lines, yymm),
        month_dels(lines, yymm),
        order=order,
        run_id=run_id,
        high_water=high_water,
    )


def replay_months(master: DataFrame, lines: DataFrame, months: list[str]) -> DataFrame:
    """Every version of every master row while ``months`` are applied in order.

    ``master`` is the state at the end of the month before.  The months' lines
    are parsed once and the master is joined once, see
    :func:`~yubinflow.operators.history.master_versions`.
    """
    names = [name for month in months for name in month_file_names(month)]
    return master_versions(master, month_changes(current_loadable(lines, *names)), start=previous_yymm_text(months[0]))
