"""Rule definitions: one normalized ``RuleSpec`` per catalog row or JSON rule.

A rule's meaning comes from ``rule_type`` (or ``type``). Documented aliases
map to the same meaning, and alternative parameter names written by users
(``regex_pattern``, ``schema_name``, ``filter_condition``,
``statistical_function1``/``2``) are honoured, with the engine's own names
taking priority when both are present.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rule types users may write, and the check each one means.
RULE_KINDS = {
    "value_range": "range",
    "range_check": "range",
    "value_template": "pattern",
    "regex_check": "pattern",
    "data_continuity": "continuity",
    "same_statistical_comparison": "same_stat",
    "different_statistical_comparison": "different_stat",
    "null_check": "not_null",
    "duplicate_check": "duplicates",
    "uniqueness_check": "unique",
    "data_type_check": "type",
}

ROW_KINDS = {"range", "pattern", "not_null", "type"}
REPEAT_KINDS = {"duplicates", "unique"}
SINGLE_TABLE_KINDS = ROW_KINDS | REPEAT_KINDS | {"continuity"}
COMPARE_KINDS = {"same_stat", "different_stat"}

DEFAULT_SCHEMA = "public"


def parse_parameters(text) -> dict:
    """Parameters JSON to a dict; numbers with a fraction become Decimal (exact bounds)."""
    if text is None:
        return {}
    if isinstance(text, dict):
        return dict(text)
    text = str(text).strip()
    if not text:
        return {}
    value = json.loads(text, parse_float=Decimal)
    if not isinstance(value, dict):
        raise ValueError("rule parameters must be a JSON object")
    return value


@dataclass
class SideSpec:
    """One side of a comparison rule."""

    table: str | None
    schema: str | None
    columns: list[str]
    function: str
    filter: str | None


@dataclass
class RuleSpec:
    rule_id: str
    rule_type: str
    table_name: str | None = None
    target_column: str | None = None
    parameters: dict = field(default_factory=dict)
    rule_set: str | None = None
    rule_name: str | None = None
    severity: str = "error"
    enabled: bool = True

    @property
    def kind(self) -> str | None:
        return RULE_KINDS.get(self.rule_type or "")

    # -- single-table parameters -------------------------------------------
    @property
    def pattern(self) -> str:
        p = self.parameters
        if p.get("pattern") is not None:
            return str(p["pattern"])
        if p.get("regex_pattern") is not None:
            return str(p["regex_pattern"])
        return ".*"

    @property
    def sequence_type(self) -> str:
        return str(self.parameters.get("sequence_type") or "incremental")

    @property
    def is_sequence(self) -> bool:
        return self.sequence_type.strip().lower() == "incremental"

    @property
    def has_step(self) -> bool:
        p = self.parameters
        return p.get("start_value") is not None or p.get("increment") is not None

    @property
    def increment(self) -> int:
        inc = self.parameters.get("increment")
        return 1 if inc is None else int(inc)

    @property
    def start_value(self):
        return self.parameters.get("start_value")

    @property
    def max_gap_seconds(self):
        gap = self.parameters.get("max_gap_seconds")
        return 3600 if gap is None else gap

    @property
    def expected_type(self) -> str:
        p = self.parameters
        return str(p.get("expected_type") or p.get("data_type") or "string")

    # -- comparison parameters ---------------------------------------------
    @property
    def operator(self) -> str:
        return str(self.parameters.get("comparison_operator") or "=")

    def side(self, i: int) -> SideSpec:
        """Side ``i`` (1 or 2) of a comparison, with defaults and alternative names."""
        raw = self.parameters.get(f"table{i}") or {}
        if isinstance(raw, str):
            raw = {"table": raw}
        p = self.parameters
        if raw.get("columns"):
            cols = [str(c) for c in raw["columns"]]
        elif raw.get("column"):
            cols = [str(raw["column"])]
        elif self.target_column:
            cols = [self.target_column]
        else:
            cols = []
        if self.kind == "same_stat":
            function = p.get("function") or p.get("statistical_function") or raw.get("function") or "COUNT_DISTINCT"
        else:
            function = (raw.get("function") or raw.get(f"statistical_function{i}") or raw.get("statistical_function")
                        or p.get(f"function{i}") or p.get(f"statistical_function{i}") or p.get("function") or "SUM")
        flt = raw.get("filter") if raw.get("filter") is not None else raw.get("filter_condition")
        schema = raw.get("schema") if raw.get("schema") is not None else raw.get("schema_name")
        table = raw.get("table") or (self.table_name if i == 1 else None)
        return SideSpec(table=table, schema=schema, columns=cols, function=str(function), filter=flt)


def rule_from_row(row: dict) -> RuleSpec:
    """A RuleSpec from a catalog row or a JSON rule object."""
    rtype = row.get("rule_type") or row.get("type") or ""
    params = row.get("parameters")
    try:
        parsed = parse_parameters(params)
    except (ValueError, TypeError) as exc:
        parsed = {"__invalid__": str(exc)}
    enabled = row.get("enabled")
    return RuleSpec(
        rule_id=str(row.get("rule_id") or row.get("id")),
        rule_type=str(rtype),
        table_name=row.get("table_name") or row.get("table"),
        target_column=row.get("target_column"),
        parameters=parsed,
        rule_set=row.get("rule_set"),
        rule_name=row.get("rule_name") or row.get("name"),
        severity=row.get("severity") or "error",
        enabled=True if enabled is None else bool(enabled),
    )


def rules_from_catalog(catalog: DataFrame, rule_set: str | None = None, enabled_only: bool = True,
                       rule_ids: list[str] | None = None) -> list[RuleSpec]:
    """Rule definitions from a rule catalog table.

    Rules are configuration: the selected rows (filtered in Spark) come to the
    driver, where they become Column expressions.
    """
    q = catalog
    if rule_set is not None:
        q = q.where(F.col("rule_set") == rule_set)
    if enabled_only:
        q = q.where(F.col("enabled"))
    if rule_ids is not None:
        q = q.where(F.col("rule_id").isin(list(rule_ids)))
    cols = [c for c in ("rule_id", "rule_set", "rule_name", "rule_type", "table_name", "target_column",
                        "parameters", "severity", "enabled") if c in q.columns]
    rows = q.select(*cols).collect()
    return sorted((rule_from_row(r.asDict()) for r in rows), key=lambda r: r.rule_id)
