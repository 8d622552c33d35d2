"""Load corrected lines from the provider and remove them from the quarantine table.

Each correction's outcome is logged first, then its event is inserted, and only then is the line removed from
quarantine. A reload interrupted at any point can therefore be rerun and completes with the same outcomes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, struct, when
from pyspark.sql.types import StructType

from tollbook.functions import utc
from tollbook.functions.keys import event_key
from tollbook.ingest import parsing
from tollbook.ingest.loading import get_line_quarantine_table
from tollbook.lifecycle import privacy
from tollbook.operators import dedup
from tollbook.operators.skew import LookupTable
from tollbook.schema import FILE_ORDER
from tollbook.storage import scratch
from tollbook.storage.table import Table
from tollbook.storage.warehouse import Warehouse

CORRECTION_LOG = "correction_log"
UNMATCHED_CORRECTIONS_TABLE = "unmatched_corrections"

_LINE_KEY = list(FILE_ORDER)
_CORRECTION_KEY = [*_LINE_KEY, "correction_id"]
_LOG_SCHEMA = """
    file_id bigint, line_no bigint, correction_id bigint, outcome string, event_uuid string, event_month string"""


def reload(warehouse: Warehouse, corrections: DataFrame) -> None:
    """Apply corrections (correction_id, file_id, line_no, raw_line) to the matching quarantined lines.

    Only the latest correction per line is applied, even if invalid. Unmatched corrections go to a separate table.
    """
    facts = warehouse.facts
    log = _log(warehouse)
    quarantine = get_line_quarantine_table(warehouse)
    with scratch.scope(warehouse.spark):
        latest_agg = F.max(struct("correction_id", "raw_line")).alias("newest")
        latest = scratch.materialize(
            corrections.groupBy(_LINE_KEY)
            .agg(latest_agg)
            .select(*_LINE_KEY, "newest.*")
        )
        unmatched = latest.join(quarantine.read(), _LINE_KEY, "anti").join(
            log.read(), _LINE_KEY, "anti"
        )
        warehouse.append_missing(
            UNMATCHED_CORRECTIONS_TABLE, unmatched, _CORRECTION_KEY
        )

        applied = (
            log.read()
            .groupBy(_LINE_KEY)
            .agg(F.max("correction_id").alias("applied_id"))
        )
        pending = latest.join(quarantine.read(), _LINE_KEY, "semi").join(
            applied, _LINE_KEY, "left"
        )
        parsed, row_count = scratch.materialize_with_metric(
            parsing.parse_lines(
                pending.filter("applied_id IS NULL OR correction_id >= applied_id")
            ),
            count("*"),
        )
        if not row_count:
            return
        allowed, erased = privacy.split_erased_rows(
            warehouse, parsing.select_valid_rows(parsed)
        )
        deduped = dedup.deduplicate_events(allowed, FILE_ORDER)
        new_events = scratch.materialize(
            dedup.find_new_events(
                deduped, dedup.find_candidate_matches(facts.read(), allowed)
            )
        )

        warehouse.append_missing(
            CORRECTION_LOG,
            _classify_outcomes(parsed, new_events, erased),
            _CORRECTION_KEY,
        )
        facts.insert(new_events, source_column="file_id")
        rejected_lines = parsing.select_rejected_lines(parsed)
        still_invalid = (
            quarantine.read()
            .drop("raw_line", "reason", "column_name")
            .join(rejected_lines, _LINE_KEY)
        )
        quarantine.replace_partitions(
            [],
            quarantine.read()
            .join(parsed, _LINE_KEY, "anti")
            .unionByName(still_invalid),
        )


def build_report(warehouse: Warehouse) -> DataFrame:
    """Report the outcome of every currently or previously quarantined line, based on the stored tables.

    The ``outcome`` is uncorrected or still_bad, with the ``reason``; inserted or duplicate, with the stored event's
    key and duration; or suppressed, if the event is covered by a customer erasure request.
    """
    latest_agg = F.max(
        struct("correction_id", "outcome", "event_uuid", "event_month")
    ).alias("newest")
    latest_outcomes, months = scratch.materialize_with_metric(
        _log(warehouse)
        .read()
        .groupBy(_LINE_KEY)
        .agg(latest_agg)
        .select(*_LINE_KEY, "newest.*"),
        collect_set("event_month"),
    )
    stored = warehouse.facts.in_months(months).select("event_uuid", "duration")
    event_lookup = LookupTable.computed(
        LookupTable.of(latest_outcomes.select("event_uuid")).join(
            stored, ["event_uuid"], "semi"
        )
    )
    return (
        event_lookup.join(latest_outcomes, ["event_uuid"], "left")
        .join(
            get_line_quarantine_table(warehouse).read().select(*_LINE_KEY, "reason"),
            _LINE_KEY,
            "full",
        )
        .selectExpr(
            *_CORRECTION_KEY,
            "coalesce(outcome, 'uncorrected') AS outcome",
            "reason",
            "event_uuid",
            "duration"
        )
    )


def _log(warehouse: Warehouse) -> Table:
    return warehouse.table(CORRECTION_LOG, StructType.fromDDL(_LOG_SCHEMA))


def _classify_outcomes(
    parsed: DataFrame, inserted: DataFrame, erased: DataFrame
) -> DataFrame:
    outcomes = inserted.selectExpr(*_LINE_KEY, "'inserted' AS fate").unionByName(
        erased.selectExpr(*_LINE_KEY, "'suppressed' AS fate")
    )
    is_stored = col("outcome").isin("inserted", "duplicate")
    return (
        parsed.join(outcomes, _LINE_KEY, "left")
        .withColumn(
            "outcome",
            expr("if(reason IS NULL, coalesce(fate, 'duplicate'), 'still_bad')"),
        )
        .withColumns(
            {
                "event_uuid": when(is_stored, event_key()),
                "event_month": when(is_stored, utc.month_of()),
            }
        )
        .select(*_CORRECTION_KEY, "outcome", "event_uuid", "event_month")
    )
