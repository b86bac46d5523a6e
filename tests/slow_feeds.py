"""Sequential pure-Python reference implementation of the feed rules, to verify the Spark jobs."""

import json
import re
from dataclasses import dataclass
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from typing import NamedTuple

from netcord.schema import STORED_TABLES
from tests.support import read_table

FEED_TABLES = {
    "competition_feed": ("categories", "competitions"),
    "complex_feed": ("complexes", "venues"),
    "ranking_feed": ("competitors", "competitor_rankings"),
}


class Default(NamedTuple):
    value: object


class Prefix(NamedTuple):
    path: str
    length: int


BLANK, ZERO = Default(""), Default(0)

# Source fields and defaults for each table column, in priority order.
FIELD_FALLBACKS = {
    "categories": {
        "category_id": ["id"],
        "category_name": ["name", "category_name", BLANK],
    },
    "competitions": {
        "competition_id": ["id", "competition_id"],
        "competition_name": ["name", "competition_name", BLANK],
        "parent_id": ["parent_id"],
        "type": ["type", "competition_type", BLANK],
        "gender": ["gender", "gender_type", BLANK],
        "category_id": ["category_id", "category.id"],
    },
    "complexes": {
        "complex_id": ["id"],
        "complex_name": ["name", "complex_name", BLANK],
    },
    "venues": {
        "venue_id": ["id"],
        "venue_name": ["name", "venue_name", BLANK],
        "city_name": ["city.name", "city_name", BLANK],
        "country_name": ["country.name", "country_name", BLANK],
        "country_code": ["country.code", "country_code", Default("UNK")],
        "timezone": ["timezone", "tz", BLANK],
        "complex_id": ["complex_id", "complex.id"],
    },
    "competitors": {
        "competitor_id": ["id"],
        "name": ["name", "full_name", BLANK],
        "country": ["country.name", "country_name", BLANK],
        "country_code": ["country.code", "country_code", Default("UNK")],
        "abbreviation": ["abbreviation", "abbr", Prefix("name", 10), BLANK],
    },
    "competitor_rankings": {
        "rank_pos": ["rank"],
        "movement": ["movement", ZERO],
        "points": ["points", ZERO],
        "competitions_played": ["competitions_played", "competitions", ZERO],
        "competitor_id": ["competitor.id", "competitor_id"],
        "ranking_date": ["ranking_date", Default(None)],
    },
}


def parse_document(body):
    """Parse a JSON document into a dict, or return None if it is corrupt."""

    def raise_invalid(value):
        raise ValueError(value)

    def require_unique_keys(pairs):
        return dict(pairs) if len(dict(pairs)) == len(pairs) else raise_invalid(pairs)

    try:
        content = json.loads(
            body or "",
            object_pairs_hook=require_unique_keys,
            parse_constant=raise_invalid,
        )
    except ValueError:
        return None
    return content if isinstance(content, dict) else None


def get_nested_value(value, path):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    is_integral = isinstance(value, float) and value.is_integer()
    return json.dumps(
        int(value) if is_integral else value, ensure_ascii=False, separators=(",", ":")
    )


def as_int(value):
    is_numeric_string = isinstance(value, str) and re.fullmatch(
        r"[+-]?[0-9]+(\.[0-9]+)?", value
    )
    if not is_numeric_string and type(value) not in (int, float):
        return None
    rounded = int(Decimal(str(value)).to_integral_value(ROUND_HALF_UP))
    return rounded if -(2**31) <= rounded < 2**31 else None


def as_date(value):
    try:
        return date(
            *map(int, re.match(r"(\d{4})-(\d\d)-(\d\d)", value, re.ASCII).groups())
        )
    except (AttributeError, TypeError, ValueError):
        return None


def resolve_field(item, fallbacks):
    for fallback in fallbacks:
        match fallback:
            case Default(value):
                return value
            case Prefix(path, length):
                value = as_text(get_nested_value(item, path) or "")[:length]
            case path:
                value = get_nested_value(item, path)
        if value:
            break
    return value


def extract_items(content, table):
    """Return (source list, container or None, item) for each of a table's items in a document."""

    def extract_first_list(parent, *names):
        candidates = [(name, get_nested_value(parent, name)) for name in names]
        non_empty = [
            (name, items)
            for name, items in candidates
            if isinstance(items, list) and items
        ]
        return [(name, None, item) for name, items in non_empty[:1] for item in items]

    def extract_nested(parents, name):
        return [
            (source, parent, x)
            for source, _, parent in parents
            for _, _, x in extract_first_list(parent, name)
        ]

    categories = extract_first_list(content, "categories", "category")
    complexes = extract_first_list(content, "complexes", "items")
    rankings = extract_first_list(content, "rankings", "items")
    competitors = [
        (source, None, get_nested_value(item, "competitor"))
        for source, _, item in rankings
    ]
    return {
        "categories": categories,
        "competitions": extract_nested(categories, "competitions")
        + extract_first_list(content, "competitions", "items"),
        "complexes": complexes,
        "venues": extract_nested(complexes, "venues"),
        "competitors": [
            entry for entry in competitors if isinstance(entry[2], dict) and entry[2]
        ],
        "competitor_rankings": rankings,
    }[table]


def to_typed_row(item, table):
    columns = [
        column for column in STORED_TABLES[table].columns if column.name != "rank_id"
    ]
    row = {"problems": {}}
    for column in columns:
        raw_value = resolve_field(item, FIELD_FALLBACKS[table][column.name])
        value = {"string": as_text, "int": as_int, "date": as_date}[column.data_type](
            raw_value
        )
        row[column.name] = value
        if value is None and raw_value is not None:
            row["problems"][column.name] = "unreadable"
        elif value is None and column.required:
            row["problems"][column.name] = "missing"
        elif column.max_length and len(value or "") > column.max_length:
            row["problems"][column.name] = "too_long"
    return row


@dataclass
class ReferenceFeedLoader:
    """Expected load results for a folder: `batches` in source order and the final `tables`."""

    stored: dict
    batches: list
    tables: dict

    def rows(self, *tables):
        selected = [
            batch
            for batch in self.batches
            if not tables or batch["table_name"] in tables
        ]
        return [row for batch in selected for row in batch["rows"]]

    def valid_rows(self, table):
        return [row for row in self.rows(table) if not row["problems"]]

    def documents(self):
        """Return the (parent, child) pair of batches for each document."""
        return zip(self.batches[::2], self.batches[1::2])


@cache
def read_feeds(folder):
    stored = {
        name: {
            row[table.key]: row | {"doc_id": None} for row in read_table(folder, name)
        }
        for name, table in STORED_TABLES.items()
    }
    feeds = ReferenceFeedLoader(
        stored, [], {name: dict(rows) for name, rows in stored.items()}
    )
    for feed, tables in FEED_TABLES.items():
        deduplicated = {row["doc_id"]: row for row in read_table(folder, feed)}.values()
        for document in sorted(
            deduplicated, key=lambda row: (row["fetched_at"], row["doc_id"])
        ):
            for table in tables:
                batch = _read_batch(document | {"feed": feed, "table_name": table})
                feeds.batches.append(batch | _apply_batch(batch, feeds.tables))
    return feeds


def _read_batch(header):
    content = parse_document(header["body"])
    table = header["table_name"]
    rows = [
        header
        | to_typed_row(item, table)
        | dict(pos=pos, source_list=source, container=parent, item=item)
        for pos, (source, parent, item) in enumerate(extract_items(content, table))
    ]
    counts = {
        "row_count": len(rows),
        "invalid_rows": sum(bool(row["problems"]) for row in rows),
    }
    return header | counts | {"corrupt": content is None, "rows": rows}


def _apply_batch(batch, tables):
    """Load a batch into `tables` if it is valid. Return its status and unknown reference count."""
    table, rows = STORED_TABLES[batch["table_name"]], batch["rows"]
    batch_keys = {(table.name, row.get(table.key)) for row in rows}
    unknown_references = sum(
        row[column.name] is not None
        and row[column.name] not in tables[column.parent_table]
        and (column.parent_table, row[column.name]) not in batch_keys
        for row in rows
        for column in table.foreign_keys
    )
    if not rows:
        status = "failed" if batch["corrupt"] else "skipped"
    elif unknown_references or batch["invalid_rows"]:
        status = "rejected"
    else:
        status, target = "loaded", tables[table.name]
        if table.key == "rank_id":
            rows = [
                row | {"rank_id": n}
                for n, row in enumerate(rows, max(target, default=0) + 1)
            ]
        target.update({row[table.key]: row for row in rows})
    return {"unknown_references": unknown_references, "status": status}
