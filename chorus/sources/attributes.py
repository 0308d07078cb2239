"""Species attributes, kept apart from detections while these are merged and sorted.

Every detection carries the names, links and texts of its species, which make up
most of its bytes and are the same for all detections of a species until one of
them is edited. :class:`SpeciesAttributes` numbers the different combinations, so
that a merge exchanges and sorts rows with a number and the texts return when the
rows are written. Numbers follow the order of the texts, so rows compare by number
as they do by text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus import schemas

NUMBER = "attributes"
#: Bytes of different attributes up to which they are numbered: every executor holds them.
LARGEST = 128 << 20


class SpeciesAttributes:
    """The attribute combinations of ``tables``; rows keep their texts if these are over ``largest`` bytes."""

    def __init__(self, *tables: DataFrame, largest: int = LARGEST):
        texts = tables[0].select(*schemas.SPECIES_FIELDS)
        for table in tables[1:]:
            texts = texts.unionByName(table.select(*schemas.SPECIES_FIELDS))
        length = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in schemas.SPECIES_FIELDS), F.lit(64))
        size = texts.groupBy(F.xxhash64(*schemas.SPECIES_FIELDS)).agg(F.max(length).alias("bytes")) \
            .agg(F.sum("bytes")).first()[0]
        self.numbered = None
        if (size or 0) <= largest:
            # Ids rise with the partition and the row in it, and so with the sorted texts.
            self.numbered = texts.distinct().orderBy(*[F.col(c).asc_nulls_first() for c in schemas.SPECIES_FIELDS]) \
                .withColumn(NUMBER, F.monotonically_increasing_id()).checkpoint(eager=True)

    def leave_out(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the number of their attributes in place of the texts."""
        if self.numbered is None:
            return rows
        # Structs are equal where the same fields are null.
        known = self.numbered.select(F.struct(*schemas.SPECIES_FIELDS).alias("_known"), NUMBER)
        return rows.withColumn("_own", F.struct(*schemas.SPECIES_FIELDS)).drop(*schemas.SPECIES_FIELDS) \
            .join(F.broadcast(known), F.col("_own") == F.col("_known")).drop("_own", "_known")

    def restore(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the texts again, in the order they came in."""
        if self.numbered is None:
            return rows
        columns = [c for name in rows.columns for c in (schemas.SPECIES_FIELDS if name == NUMBER else [name])]
        return rows.join(F.broadcast(self.numbered), NUMBER).select(*columns)


def detection_columns(rows: DataFrame) -> list[str]:
    """The columns of a detection as ``rows`` have them, with texts or with their number."""
    if NUMBER not in rows.columns:
        return schemas.DETECTION_COLUMNS
    first = schemas.DETECTION_COLUMNS.index(schemas.SPECIES_FIELDS[0])
    rest = [c for c in schemas.DETECTION_COLUMNS if c not in schemas.SPECIES_FIELDS]
    return [*rest[:first], NUMBER, *rest[first:]]
