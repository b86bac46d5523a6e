"""Convert raw feed items to typed rows and validate them against the declared column rules.

Each document's items are converted before the array is exploded, so document-level metrics such as
the invalid row count need no extra aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from netcord.feeds.items import extract_table_entries, items_of, explode_entries
from netcord.feeds.mapping import FieldAliases, TableMapping
from netcord.functions import json_values
from netcord.schema import SOURCE_ORDER, ColumnSpec


def extract_table_rows(
    documents: DataFrame,
    *mappings: TableMapping,
    keep_unreadable: bool = False,
    explained: bool = True,
) -> DataFrame:
    """Return `extract_table_entries` output with typed rows as entries, plus `invalid_rows`.

    Each row has the columns of all mapped tables. If `explained` is true, it also has `is_nested`,
    `container_id`, `is_valid` and `problems`. `problems` contains a struct(column_name, rule) for
    each value that is 'unreadable' (not a valid int or date), 'missing' (null in a required column)
    or 'too_long'. Spark cannot prune fields inside entries, so pass `explained=False` when the
    validation details are not needed.
    """
    columns = [column for mapping in mappings for column in mapping.columns]
    table_entries = extract_table_entries(
        documents,
        mappings,
        lambda m: _typed_rows_expr(m, columns, explained),
        keep_unreadable,
    )
    invalid_conditions = {
        m.name: "NOT x.is_valid" if explained else _is_invalid_expr(m) for m in mappings
    }
    count_branches = " ".join(
        f"WHEN '{name}' THEN size(filter(entries, x -> {condition}))"
        for name, condition in invalid_conditions.items()
    )
    return table_entries.selectExpr(
        "*", f"bigint(CASE table_name {count_branches} END) AS invalid_rows"
    )


def feed_rows(documents: DataFrame, *mappings: TableMapping) -> DataFrame:
    """Return all valid and invalid feed rows for the given tables, deduplicating documents."""
    return explode_entries(extract_table_rows(documents, *mappings))


def valid_rows(documents: DataFrame, mapping: TableMapping) -> DataFrame:
    """Return a table's columns and source order, dropping invalid rows individually."""
    rows = feed_rows(documents, mapping)
    return rows.filter("is_valid").select(*mapping.column_names, *SOURCE_ORDER)


def _typed_rows_expr(
    mapping: TableMapping, columns: Sequence[ColumnSpec], explained: bool
) -> str:
    """Return SQL that converts a table's items to typed rows with chained `transform` steps.

    Each step builds a struct from `x`, the previous step's result. Spark interprets every step and
    copies its result, so the number of steps is kept low. Where needed, `has_<column>`
    distinguishes an unparseable value from a missing one.
    """
    aliases = mapping.spellings
    paths = [path for field_aliases in aliases.values() for path in field_aliases.paths]
    nesting_fields = (
        _passthrough_fields("is_nested", "container_id") if explained else []
    )
    value_exprs = {c.name: f"CAST(NULL AS {c.data_type})" for c in columns}
    text_exprs = value_exprs | {
        c.name: _resolved_text_expr(aliases[c.name]) for c in mapping.columns
    }
    value_exprs |= {
        c.name: _typed_value_expr(c, aliases[c.name]) for c in mapping.columns
    }
    presence_flags = {
        f"has_{c.name}": f"{text_exprs[c.name]} IS NOT NULL"
        for c in columns
        if c.data_type != "string" and (explained or not c.required)
    }
    steps = [
        [
            *nesting_fields,
            *(
                f"{expr} AS {name}"
                for name, expr in (value_exprs | presence_flags).items()
            ),
        ]
    ]
    if explained:
        rule_results = ", ".join(
            f"struct('{c.name}' AS column_name, {_violated_rule_expr(c)} AS rule)"
            for c in mapping.columns
        )
        problems = f"filter(array({rule_results}), finding -> finding.rule IS NOT NULL)"
        is_invalid = _is_invalid_expr(mapping)
        validation_fields = [
            f"NOT {is_invalid} AS is_valid",
            f"IF({is_invalid}, {problems}, array()) AS problems",
        ]
        steps.append(
            [*nesting_fields, *_passthrough_fields(*value_exprs), *validation_fields]
        )
    text_fields = f"{json_values.extract_text_fields('item', paths)} AS fields"
    rows_expr = items_of(mapping, text_fields, placed=explained)
    for fields in steps:
        rows_expr = f"transform({rows_expr}, x -> struct({', '.join(fields)}))"
    return rows_expr


def _passthrough_fields(*names: str) -> list[str]:
    return [f"x.{name} AS {name}" for name in names]


def _text_field_expr(path: str) -> str:
    return f"x.fields.{path}"


def _variant_field_expr(path: str) -> str:
    return json_values.get("x.item", f"$.{path}")


def _first_truthy_expr(
    aliases: FieldAliases, results: Sequence[str], default: str | None
) -> str:
    """Select the result for the first truthy path, else `default` if set, else the last result."""
    conditions = [
        json_values.is_truthy(_text_field_expr(path), _variant_field_expr(path))
        for path in aliases.paths
    ]
    if default is None:
        conditions, default = conditions[:-1], results[-1]
    elif aliases.default == "'0'":
        # Skip the type check for zeros: they are common, and 0 and "0" give the same result here.
        conditions[-1] = (
            f"{_text_field_expr(aliases.paths[-1])} != '0' AND {conditions[-1]}"
        )
    branches = " ".join(
        f"WHEN {condition} THEN {result}"
        for condition, result in zip(conditions, results)
    )
    return f"CASE {branches} ELSE {default} END" if branches else default


def _resolved_text_expr(aliases: FieldAliases) -> str:
    text_exprs = [_text_field_expr(path) for path in aliases.paths]
    if aliases.last_length:
        text_exprs[-1] = f"left({text_exprs[-1]}, {aliases.last_length})"
    return _first_truthy_expr(aliases, text_exprs, aliases.default)


def _typed_value_expr(column: ColumnSpec, aliases: FieldAliases) -> str:
    if column.data_type == "int":
        int_exprs = [
            json_values.to_int(_text_field_expr(p), _variant_field_expr(p))
            for p in aliases.paths
        ]
        return _first_truthy_expr(
            aliases, int_exprs, aliases.default and f"int({aliases.default})"
        )
    text_expr = _resolved_text_expr(aliases)
    return json_values.to_date(text_expr) if column.data_type == "date" else text_expr


def _build_violation_conditions(column: ColumnSpec) -> dict[str, str]:
    """Map each of a column's rules to the SQL condition that detects a violation."""
    value, conditions = f"x.{column.name}", {}
    if column.data_type != "string":
        conditions["unreadable"] = f"{value} IS NULL AND x.has_{column.name}"
    if column.required:
        conditions["missing"] = f"{value} IS NULL"
    if column.max_length:
        conditions["too_long"] = f"char_length({value}) > {column.max_length}"
    return conditions


def _violated_rule_expr(column: ColumnSpec) -> str:
    branches = (
        f"WHEN {condition} THEN '{rule}'"
        for rule, condition in _build_violation_conditions(column).items()
    )
    return f"CASE {' '.join(branches)} END"


def _is_invalid_expr(mapping: TableMapping) -> str:
    """Return a SQL predicate for rows violating any rule, including any null required column."""
    violations = [
        condition
        for column in mapping.columns
        for rule, condition in _build_violation_conditions(column).items()
        if rule != "unreadable" or not column.required
    ]
    return f"coalesce({' OR '.join(violations)}, false)"
