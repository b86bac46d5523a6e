"""Parse feed documents and explode them into one raw item per row."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from netcord.feeds.mapping import Feed, ItemSource, TableMapping
from netcord.feeds.parsing import DOCUMENT_PATH, is_corrupt, parse_body_expr
from netcord.functions.json_values import get, count_object_keys
from netcord.operators.joins import try_broadcast_keys

HEADER_COLUMNS = ["table_name", "doc_id", "fetched_at", "is_corrupt"]

_UNREADABLE_ERROR_EXPR = (
    "raise_error(concat('Document ', doc_id, ' is too deep or too large to read'))"
)


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate by doc_id. Rows that share an id are identical, so any one can be kept.

    Duplicates are detected from the id column alone. If their ids are few enough to broadcast, only
    the duplicated documents' bodies are shuffled.
    """
    duplicate_ids = try_broadcast_keys(
        documents.groupBy("doc_id").count().filter("count > 1").drop("count")
    )
    if duplicate_ids is None:
        return documents.dropDuplicates(["doc_id"])
    deduplicated = documents.join(duplicate_ids, "doc_id", "semi").dropDuplicates(
        ["doc_id"]
    )
    return documents.join(duplicate_ids, "doc_id", "anti").unionByName(deduplicated)


def extract_table_entries(
    documents: DataFrame,
    mappings: Sequence[TableMapping],
    build_entries_expr: Callable[[TableMapping], str],
    keep_unreadable: bool = False,
) -> DataFrame:
    """Return `HEADER_COLUMNS` and an `entries` array for each distinct document and table.

    Each document is parsed once, regardless of how many tables it populates. A possibly valid but
    unreadable document raises an error, unless `keep_unreadable` is set, in which case it has no
    entries and a null is_corrupt.
    """
    table_structs = (
        f"struct('{m.name}' AS table_name, {build_entries_expr(m)} AS entries)"
        for m in mappings
    )
    sources = [source for mapping in mappings for source in mapping.sources]
    parsed = _with_source_lists(
        deduplicate_documents(documents), sources, keep_unreadable
    )
    return parsed.selectExpr(
        *HEADER_COLUMNS[1:], f"inline(array({', '.join(table_structs)}))"
    )


def explode_entries(table_entries: DataFrame) -> DataFrame:
    """Return one row per entry with `HEADER_COLUMNS`, pos and the entry's fields.

    pos is zero-based within each document and table.
    """
    exploded = table_entries.selectExpr(
        *HEADER_COLUMNS, "posexplode(entries) AS (pos, entry)"
    )
    return exploded.selectExpr(*HEADER_COLUMNS, "pos", "entry.*")


def extract_items(documents: DataFrame, *mappings: TableMapping) -> DataFrame:
    """Return one row per feed item for the given tables, after deduplicating documents.

    Each item has source_list (its top-level JSON key), is_nested, container_id (the id of its
    enclosing element) and item, a VARIANT.
    """
    return explode_entries(extract_table_entries(documents, mappings, items_of))


def count_items(documents: DataFrame, feed: Feed) -> DataFrame:
    """Add is_corrupt, parent_rows and child_rows to each document without exploding it."""
    return _with_source_lists(
        documents, feed.parent.sources + feed.child.sources
    ).selectExpr(
        *documents.columns,
        "is_corrupt",
        f"size({items_of(feed.parent)}) AS parent_rows",
        f"size({items_of(feed.child)}) AS child_rows",
    )


def items_of(mapping: TableMapping, *further: str, placed: bool = True) -> str:
    """Build the SQL expression for the array of a table's items in a parsed document.

    Each element is a struct of the source location fields (if `placed`), the `item`, and any extra
    fields derived from it by the expressions in `further`.
    """
    return " || ".join(
        _source_items_expr(source, further, placed) for source in mapping.sources
    )


def _with_source_lists(
    documents: DataFrame, sources: Sequence[ItemSource], keep_unreadable: bool = False
) -> DataFrame:
    """Add is_corrupt and one struct(name, elements) per group of candidate top-level lists."""
    list_groups = dict.fromkeys(source.lists for source in sources)
    corrupt_expr = f"coalesce({is_corrupt('sealed')}, {'NULL' if keep_unreadable else _UNREADABLE_ERROR_EXPR})"
    # Use explode: a plain projection would inline the parse into every filter and union branch.
    return (
        documents.selectExpr("*", f"explode(array({parse_body_expr()})) AS sealed")
        .selectExpr("*", f"{corrupt_expr} AS is_corrupt")
        .selectExpr(
            "*",
            *(
                f"{_first_nonempty_list_expr(names)} AS {_list_column_name(names)}"
                for names in list_groups
            ),
        )
    )


def _list_column_name(names: Sequence[str]) -> str:
    return "_or_".join(names)


def _first_nonempty_list_expr(names: Sequence[str]) -> str:
    branches = []
    for name in names:
        first_element = get("sealed", f"{DOCUMENT_PATH}.{name}[0]")
        elements = get("sealed", f"{DOCUMENT_PATH}.{name}", "array<variant>")
        branches.append(
            f"WHEN NOT is_corrupt AND {first_element} IS NOT NULL"
            f" THEN struct('{name}' AS name, {elements} AS elements)"
        )
    default_expr = "struct('' AS name, CAST(array() AS array<variant>) AS elements)"
    return f"CASE {' '.join(branches)} ELSE {default_expr} END"


def _source_items_expr(source: ItemSource, further: Sequence[str], placed: bool) -> str:
    """Build SQL for a non-null array of struct([source_list, is_nested, container_id,] item, ...)."""
    list_column = _list_column_name(source.lists)

    def build_item_structs(items: str, container_id: str | None = None) -> str:
        location_fields = [
            f"{list_column}.name AS source_list",
            f"{container_id is not None} AS is_nested",
            f"CAST({container_id or 'NULL'} AS STRING) AS container_id",
        ]
        fields = [*(location_fields if placed else []), "item AS item", *further]
        return f"transform({items}, item -> struct({', '.join(fields)}))"

    if source.inner_list:
        inner_list = get("element", f"$.{source.inner_list}", "array<variant>")
        nested_items = build_item_structs(
            f"coalesce({inner_list}, array())", get("element", "$.id", "string")
        )
        return f"flatten(transform({list_column}.elements, element -> {nested_items}))"
    if source.inner_object:
        inner_object = get("element", f"$.{source.inner_object}")
        nested_objects = f"transform({list_column}.elements, element -> {inner_object})"
        return build_item_structs(
            f"filter({nested_objects}, member -> {count_object_keys('member')} > 0)"
        )
    return build_item_structs(f"{list_column}.elements")
