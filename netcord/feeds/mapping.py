"""Mappings from feed document fields to target tables and columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from netcord import schema
from netcord.schema import ColumnSpec, TableSpec


@dataclass(frozen=True)
class ItemSource:
    """Location of items in a document: the first non-empty array among the top-level `lists`.

    If `inner_list` or `inner_object` is set, items are read from that field of each element instead.
    """

    lists: tuple[str, ...]
    inner_list: str | None = None
    inner_object: str | None = None


@dataclass(frozen=True)
class FieldAliases:
    """Candidate source fields for a column, in priority order. The first populated one is used.

    If none is populated, the column falls back to `default`, a SQL literal, or to the last field's
    value if there is no default. `last_length` truncates the last field to that many code points.
    """

    paths: tuple[str, ...]
    default: str | None = None
    last_length: int | None = None


@dataclass(frozen=True)
class TableMapping:
    """Source-to-target mapping for one table. Rows are numbered across `sources` in order."""

    table: TableSpec
    sources: tuple[ItemSource, ...]
    spellings: Mapping[str, FieldAliases]

    @property
    def name(self) -> str:
        return self.table.name

    @property
    def columns(self) -> list[ColumnSpec]:
        """The table columns populated by the feed."""
        return [
            column for column in self.table.columns if column.name in self.spellings
        ]

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def has_key(self) -> bool:
        """Whether the feed provides the table's key. Rows are upserted if so, appended if not."""
        return self.table.key in self.spellings


@dataclass(frozen=True)
class Feed:
    """A series of documents that populate a parent table and a child table that references it."""

    name: str
    parent: TableMapping
    child: TableMapping

    @property
    def mappings(self) -> tuple[TableMapping, TableMapping]:
        return self.parent, self.child


def _field_aliases(
    *paths: str, default: str | None = None, last_length: int | None = None
) -> FieldAliases:
    return FieldAliases(paths, default, last_length)


_BLANK = "''"
_ZERO = "'0'"
_UNKNOWN_CODE = f"'{schema.UNKNOWN_COUNTRY_CODE}'"

# List names, field aliases and defaults for the three feeds.
_CATEGORY_LISTS = ("categories", "category")
_COMPETITION_LISTS = ("competitions", "items")
_COMPLEX_LISTS = ("complexes", "items")
_RANKING_LISTS = ("rankings", "items")

CATEGORY_MAPPING = TableMapping(
    schema.CATEGORIES,
    (ItemSource(_CATEGORY_LISTS),),
    {
        "category_id": _field_aliases("id"),
        "category_name": _field_aliases("name", "category_name", default=_BLANK),
    },
)
COMPETITION_MAPPING = TableMapping(
    schema.COMPETITIONS,
    (
        ItemSource(_CATEGORY_LISTS, inner_list="competitions"),
        ItemSource(_COMPETITION_LISTS),
    ),
    {
        "competition_id": _field_aliases("id", "competition_id"),
        "competition_name": _field_aliases("name", "competition_name", default=_BLANK),
        "parent_id": _field_aliases("parent_id"),
        "type": _field_aliases("type", "competition_type", default=_BLANK),
        "gender": _field_aliases("gender", "gender_type", default=_BLANK),
        "category_id": _field_aliases("category_id", "category.id"),
    },
)
COMPLEX_MAPPING = TableMapping(
    schema.COMPLEXES,
    (ItemSource(_COMPLEX_LISTS),),
    {
        "complex_id": _field_aliases("id"),
        "complex_name": _field_aliases("name", "complex_name", default=_BLANK),
    },
)
VENUE_MAPPING = TableMapping(
    schema.VENUES,
    (ItemSource(_COMPLEX_LISTS, inner_list="venues"),),
    {
        "venue_id": _field_aliases("id"),
        "venue_name": _field_aliases("name", "venue_name", default=_BLANK),
        "city_name": _field_aliases("city.name", "city_name", default=_BLANK),
        "country_name": _field_aliases("country.name", "country_name", default=_BLANK),
        "country_code": _field_aliases(
            "country.code", "country_code", default=_UNKNOWN_CODE
        ),
        "timezone": _field_aliases("timezone", "tz", default=_BLANK),
        "complex_id": _field_aliases("complex_id", "complex.id"),
    },
)
COMPETITOR_MAPPING = TableMapping(
    schema.COMPETITORS,
    (ItemSource(_RANKING_LISTS, inner_object="competitor"),),
    {
        "competitor_id": _field_aliases("id"),
        "name": _field_aliases("name", "full_name", default=_BLANK),
        "country": _field_aliases("country.name", "country_name", default=_BLANK),
        "country_code": _field_aliases(
            "country.code", "country_code", default=_UNKNOWN_CODE
        ),
        "abbreviation": _field_aliases(
            "abbreviation", "abbr", "name", default=_BLANK, last_length=10
        ),
    },
)
RANKING_MAPPING = TableMapping(
    schema.RANKINGS,
    (ItemSource(_RANKING_LISTS),),
    {
        "rank_pos": _field_aliases("rank"),
        "movement": _field_aliases("movement", default=_ZERO),
        "points": _field_aliases("points", default=_ZERO),
        "competitions_played": _field_aliases(
            "competitions_played", "competitions", default=_ZERO
        ),
        "competitor_id": _field_aliases("competitor.id", "competitor_id"),
        "ranking_date": _field_aliases("ranking_date", default="NULL"),
    },
)

COMPETITION_FEED = Feed("competition_feed", CATEGORY_MAPPING, COMPETITION_MAPPING)
COMPLEX_FEED = Feed("complex_feed", COMPLEX_MAPPING, VENUE_MAPPING)
RANKING_FEED = Feed("ranking_feed", COMPETITOR_MAPPING, RANKING_MAPPING)
FEEDS = (COMPETITION_FEED, COMPLEX_FEED, RANKING_FEED)
