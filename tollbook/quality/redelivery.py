"""Detection of files that were fully or partially redelivered under a different id.

This is an exact set-overlap join with prefix filtering (Chaudhuri, Ganti and Kaushik, "A primitive
operator for similarity joins in data cleaning", 2006). If a file shares half of its lines with another,
any subset with more than half of its lines must contain a shared line. Candidate pairs are therefore
generated only from a file's least frequent lines, so a header common to all files produces no pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, explode, expr, sort_array

from tollbook.operators.skew import LookupTable
from tollbook.storage import scratch


def find_overlapping_files(lines: DataFrame) -> DataFrame:
    """Return pairs of files that share at least half of the smaller file's distinct, non-empty lines."""
    file_set_counts = scratch.materialize(_count_lines_by_file_set(lines))
    exploded = file_set_counts.selectExpr(
        "explode(holders) AS file_id", "size(holders) AS spread", "holders", "lines"
    )
    file_stats = LookupTable.computed(_profile_files(exploded))
    with_stats = file_stats.join(exploded, ["file_id"])

    # Generate each candidate pair from its smaller file only.
    candidates = (
        with_stats.filter("spread <= rare_spread")
        .select(
            "file_id", "file_lines", explode("holders").alias("partner_id"), "lines"
        )
        .groupBy("file_id", "file_lines", "partner_id")
        .agg(F.sum("lines").alias("rare_shared"))
        .join(
            file_stats.rows.selectExpr(
                "file_id AS partner_id", "file_lines AS partner_lines"
            ),
            "partner_id",
        )
        .filter(
            "file_lines < partner_lines OR (file_lines = partner_lines AND file_id < partner_id)"
        )
    )
    frequent_lines = with_stats.filter("spread > rare_spread").selectExpr(
        "file_id AS holder", "holders", "lines"
    )
    return (
        candidates.join(
            frequent_lines,
            expr("holder = file_id AND array_contains(holders, partner_id)"),
            "left",
        )
        .groupBy("file_id", "file_lines", "partner_id", "partner_lines", "rare_shared")
        .agg(expr("rare_shared + coalesce(sum(lines), 0) AS shared_lines"))
        .filter("shared_lines * 2 >= file_lines")
        .selectExpr(
            "least(file_id, partner_id) AS first_file_id",
            "greatest(file_id, partner_id) AS second_file_id",
            "if(file_id < partner_id, file_lines, partner_lines) AS first_lines",
            "if(file_id < partner_id, partner_lines, file_lines) AS second_lines",
            "shared_lines",
            "shared_lines = partner_lines AS same_content",
        )
    )


def _count_lines_by_file_set(lines: DataFrame) -> DataFrame:
    """Count distinct ``lines`` by the exact set of files containing them (``holders``), dropping the line text.

    Each set's size is bounded by the number of files, regardless of how often a line repeats.
    """
    return (
        lines.filter("raw_line <> ''")
        .groupBy("raw_line")
        .agg(sort_array(collect_set("file_id")).alias("holders"))
        .groupBy("holders")
        .agg(count("*").alias("lines"))
    )


def _profile_files(memberships: DataFrame) -> DataFrame:
    """Return each file's distinct line count and prefix-filter threshold, ``rare_spread``.

    The threshold is the smallest n such that more than half of the file's lines each occur in at most n files.
    """
    file_window = Window.partitionBy("file_id")
    return (
        memberships.groupBy("file_id", "spread")
        .agg(F.sum("lines").alias("lines"))
        .withColumns(
            {
                "file_lines": F.sum("lines").over(file_window),
                "as_rare": F.sum("lines").over(file_window.orderBy("spread")),
            }
        )
        .filter("as_rare * 2 > file_lines")
        .groupBy("file_id", "file_lines")
        .agg(F.min("spread").alias("rare_spread"))
    )
