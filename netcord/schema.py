"""Schemas for the six stored tables and the feeds, shared by all readers and validation checks."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

UNKNOWN_COUNTRY_CODE = "UNK"

_SPARK_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "date": DateType(),
}


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition, including constraints that Parquet cannot enforce."""

    name: str
    data_type: str
    max_length: int | None = None
    required: bool = True
    parent_table: str | None = None

    @property
    def placeholder(self) -> str:
        """The sentinel string for an unknown value in this column."""
        return UNKNOWN_COUNTRY_CODE if self.name == "country_code" else ""

    @property
    def field(self) -> StructField:
        constraints = {"max_length": self.max_length, "parent_table": self.parent_table}
        metadata = {
            name: value for name, value in constraints.items() if value is not None
        }
        return StructField(
            self.name, _SPARK_TYPES[self.data_type], not self.required, metadata
        )


class Layout(NamedTuple):
    """Physical table layout: partitioned by `partition_by`, with each file sorted by `sort_by`."""

    sort_by: str | None = None
    partition_by: str | None = None

    @property
    def lookup_columns(self) -> list[str]:
        return [name for name in (self.partition_by, self.sort_by) if name]


@dataclass(frozen=True)
class TableSpec:
    """A stored table definition. The first column is the primary key."""

    name: str
    columns: tuple[ColumnSpec, ...]
    layout: Layout = Layout()

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def value_names(self) -> list[str]:
        """The names of the non-key columns."""
        return self.column_names[1:]

    @property
    def foreign_keys(self) -> list[ColumnSpec]:
        return [column for column in self.columns if column.parent_table]

    @property
    def schema(self) -> StructType:
        return StructType([column.field for column in self.columns])

    @property
    def schema_with_origin(self) -> StructType:
        """The schema plus lineage columns, which are null for rows not loaded from a feed."""
        return StructType(self.schema.fields + ORIGIN_SCHEMA.fields)


def _foreign_key(name: str, parent_table: str) -> ColumnSpec:
    return ColumnSpec(name, "string", 50, required=False, parent_table=parent_table)


CATEGORIES = TableSpec(
    "categories",
    (
        ColumnSpec("category_id", "string", 50),
        ColumnSpec("category_name", "string", 100),
    ),
)
COMPETITIONS = TableSpec(
    "competitions",
    (
        ColumnSpec("competition_id", "string", 50),
        ColumnSpec("competition_name", "string", 100),
        _foreign_key("parent_id", "competitions"),
        ColumnSpec("type", "string", 20),
        ColumnSpec("gender", "string", 10),
        _foreign_key("category_id", "categories"),
    ),
    Layout(sort_by="category_id"),
)
COMPLEXES = TableSpec(
    "complexes",
    (
        ColumnSpec("complex_id", "string", 50),
        ColumnSpec("complex_name", "string", 100),
    ),
)
VENUES = TableSpec(
    "venues",
    (
        ColumnSpec("venue_id", "string", 50),
        ColumnSpec("venue_name", "string", 100),
        ColumnSpec("city_name", "string", 100),
        ColumnSpec("country_name", "string", 100),
        ColumnSpec("country_code", "string", 3),
        ColumnSpec("timezone", "string", 100),
        _foreign_key("complex_id", "complexes"),
    ),
    Layout(sort_by="country_code"),
)
COMPETITORS = TableSpec(
    "competitors",
    (
        ColumnSpec("competitor_id", "string", 50),
        ColumnSpec("name", "string", 100),
        ColumnSpec("country", "string", 100),
        ColumnSpec("country_code", "string", 3),
        ColumnSpec("abbreviation", "string", 10),
    ),
)
RANKINGS = TableSpec(
    "competitor_rankings",
    (
        ColumnSpec("rank_id", "bigint"),
        ColumnSpec("rank_pos", "int"),
        ColumnSpec("movement", "int"),
        ColumnSpec("points", "int"),
        ColumnSpec("competitions_played", "int"),
        _foreign_key("competitor_id", "competitors"),
        ColumnSpec("ranking_date", "date", required=False),
    ),
    Layout(sort_by="competitor_id", partition_by="ranking_date"),
)

# Parent tables are listed before the tables that reference them.
STORED_TABLES = {
    table.name: table
    for table in (CATEGORIES, COMPETITIONS, COMPLEXES, VENUES, COMPETITORS, RANKINGS)
}

RANKING_METRICS = ["rank_pos", "movement", "points", "competitions_played"]

# A feed holds one row per fetched response, called a document.
FEED_NAMES = ("competition_feed", "complex_feed", "ranking_feed")
FEED_SCHEMA = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

# Row lineage columns. Sorting by them gives source order, in which later rows take precedence.
ORIGIN_SCHEMA = StructType(
    [
        StructField("fetched_at", TimestampType()),
        StructField("doc_id", LongType()),
        StructField("pos", IntegerType()),
    ]
)
SOURCE_ORDER = ORIGIN_SCHEMA.fieldNames()
DOCUMENT_ORDER = SOURCE_ORDER[:2]


def get_schema(name: str) -> StructType:
    """Return the declared schema of a feed or stored table."""
    return FEED_SCHEMA if name in FEED_NAMES else STORED_TABLES[name].schema
