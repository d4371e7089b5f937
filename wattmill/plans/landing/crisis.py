"""Grid crisis response: severity levels, repair priorities and backup battery availability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from wattmill.functions.numeric import null_to_zero
from wattmill.functions.rules import first_match, label_rank
from wattmill.operators.ordering import last_per_key, nulls_last, with_running_totals

# Fault severities, most urgent first.
SEVERITIES = ("Critique", "Majeure", "Mineure")
MAX_CRISIS_LEVEL = 3
AVAILABLE_STATE = "Disponible"
MIN_BACKUP_CHARGE_PCT = 50


def _crisis_level() -> Column:
    critical_count = col("critical_count")
    return first_match(
        (critical_count <= 5, 1), (critical_count <= 10, 2), otherwise=MAX_CRISIS_LEVEL
    )


def repair_priorities(faults: DataFrame) -> DataFrame:
    """Assign each crisis (one per folder) a level by critical fault count and rank its repairs.

    Level 1 covers critical faults, level 2 adds major faults and level 3 covers all faults.
    Excluded faults sort last, so ranking before filtering leaves no gaps in `repair_order`.
    """
    fault_columns = ["fault_id", "severity", "priority", "lost_mw"]
    severity_rank = label_rank("severity", SEVERITIES)
    level = _crisis_level()
    ranked_faults = with_running_totals(
        faults.select("line_id", "folder", *fault_columns),
        [severity_rank, nulls_last(col("priority")), "line_id"],
        so_far={"repair_order": lit(1)},
        keys=["folder"],
        in_all={"critical_count": (severity_rank == 1).cast("int")},
    )
    return ranked_faults.filter(
        (severity_rank <= level) | (level == MAX_CRISIS_LEVEL)
    ).select(
        "line_id",
        "folder",
        "critical_count",
        level.alias("crisis_level"),
        "repair_order",
        *fault_columns,
    )


def backup_batteries(batteries: DataFrame) -> DataFrame:
    """Return the available batteries charged above `MIN_BACKUP_CHARGE_PCT`.

    The charge is entered manually; anything other than a plain decimal number is parsed as null.
    """
    charge_text = col("charge_text")
    charge_pct = when(
        charge_text.rlike(r"\A *[+-]?\d+(?:\.\d+)? *\z"), charge_text
    ).try_cast("double")
    return batteries.filter(
        (col("unit_state") == AVAILABLE_STATE) & (charge_pct > MIN_BACKUP_CHARGE_PCT)
    ).select(
        "line_id",
        "folder",
        "battery_id",
        "zone_name",
        "capacity_mwh",
        charge_pct.alias("charge_pct"),
    )


def _deduplication_key(id_column: str) -> Column:
    """Build a deduplication key on `id_column`, using `line_id` to keep null IDs distinct."""
    return struct(
        id_column, when(isnull(id_column), col("line_id")).alias("line")
    ).alias("identity")


def situation_report(faults: DataFrame, batteries: DataFrame) -> DataFrame:
    """Compute the level, lost power and hours of battery backup for each crisis.

    Faults and batteries are deduplicated by ID, keeping the latest record. Only the critical count
    and the level derived from it include duplicates, consistent with `repair_priorities`.
    """
    keyed_batteries = batteries.select("*", _deduplication_key("battery_id"))
    stored_mwh = col("capacity_mwh") * col("charge_pct") / 100
    backup_totals = (
        backup_batteries(
            last_per_key(keyed_batteries, ["folder", "identity"], ["line_id"])
        )
        .groupBy("folder")
        .agg(count("*").alias("backup_units"), F.sum(stored_mwh).alias("backup_mwh"))
    )
    distinct_faults = faults.groupBy("folder", _deduplication_key("fault_id")).agg(
        count_if(col("severity") == SEVERITIES[0]).alias("critical_records"),
        max_by("lost_mw", "line_id").alias("lost_mw"),
    )
    fault_totals = distinct_faults.groupBy("folder").agg(
        count("*").alias("fault_count"),
        F.sum("critical_records").alias("critical_count"),
        F.sum("lost_mw").alias("lost_mw"),
    )
    return fault_totals.join(backup_totals, "folder", "left").select(
        "folder",
        "fault_count",
        "critical_count",
        _crisis_level().alias("crisis_level"),
        "lost_mw",
        null_to_zero("backup_units").alias("backup_units"),
        null_to_zero("backup_mwh").alias("backup_mwh"),
        try_divide(null_to_zero("backup_mwh"), "lost_mw").alias("backup_hours"),
    )
