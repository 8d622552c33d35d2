"""Assign stable IDs to deliveries that have no provider-supplied ID.

A delivery is keyed by its path and arrival time. A resent file is therefore a new delivery,
and adding or removing other files does not affect its ID.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import count

from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from tollbook.sources.deliveries import Delivery
from tollbook.sources.local import create_local_df
from tollbook.storage.warehouse import Warehouse

REGISTRY_TABLE = "received_files"
# Start far above provider-supplied IDs so both kinds can share a warehouse without collisions.
FIRST_FILE_ID = 10**12

_REGISTRY_SCHEMA = "file_id bigint, path string, received_at timestamp"


def assign_file_ids(
    warehouse: Warehouse, deliveries: Sequence[Delivery]
) -> list[Delivery]:
    """Replace provisional IDs with registered ones. New deliveries get sequential IDs in input order."""
    entries = [
        (
            delivery.file_id,
            delivery.entry.url_path if delivery.entry else delivery.file_name,
            delivery.received_at,
        )
        for delivery in deliveries
        if delivery.is_provisional
    ]
    if not entries:
        return list(deliveries)
    spark = warehouse.spark
    registry = warehouse.table(REGISTRY_TABLE, StructType.fromDDL(_REGISTRY_SCHEMA))
    join_key = struct("path", "received_at").alias("arrival")
    provisional = create_local_df(spark, entries, _REGISTRY_SCHEMA).select(
        join_key, col("file_id").alias("provisional")
    )
    id_map = dict(
        provisional.join(registry.read().select(join_key, "file_id"), "arrival")
        .drop("arrival")
        .collect()
    )

    if new_entries := [entry for entry in entries if entry[0] not in id_map]:
        (max_id,) = registry.read().agg(F.max("file_id")).first()
        id_map |= zip(
            (entry[0] for entry in new_entries),
            count(max_id + 1 if max_id else FIRST_FILE_ID),
        )
        registry.append(
            create_local_df(
                spark,
                [
                    (id_map[provisional_id], *rest)
                    for provisional_id, *rest in new_entries
                ],
                _REGISTRY_SCHEMA,
            ).coalesce(1)
        )
    return [
        (
            replace(delivery, file_id=id_map[delivery.file_id], is_provisional=False)
            if delivery.is_provisional
            else delivery
        )
        for delivery in deliveries
    ]
