"""DuckDB statements that state what some queries return, used to test them.

Each ``.sql`` file holds one SELECT named for what it computes. A statement may read the
results of others by name; ``statement`` prepends those as common table expressions so that
the result runs over the feeds alone (registered as views under their feed names).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# The statements each statement reads, in dependency order.
_LOAD = ["load_ledger", "loaded_facts"]
_FINDINGS = ["report_periods", "card_expiry_dates", "period_findings"]
DEPENDS = {
    "load_ledger": [],
    "loaded_facts": ["load_ledger"],
    "fraud_report": [*_LOAD, *_FINDINGS],
    "load_history": ["load_ledger"],
    "load_quarantine": [],
    "watermark_after_each_batch": [],
    "batch_load_reconciliation": ["load_ledger", "load_quarantine"],
    "late_update_changes": ["load_ledger"],
    "quarantine_by_source_file": [],
    "staged_duplicate_keys": [],
    "monthly_city_activity": _LOAD,
    "approx_distinct_cards_per_city_day": _LOAD,
    "approx_distinct_merchants_per_client": _LOAD,
    "city_change_pairs": _LOAD,
    "card_expiry_dates": [],
    "expired_card_uses": [*_LOAD, "card_expiry_dates"],
    "report_periods": [],
    "period_findings": [*_LOAD, "report_periods", "card_expiry_dates"],
    "fraud_report_by_month": [*_LOAD, "report_periods", "card_expiry_dates", "period_findings"],
    "fraud_reports_for_requests": [*_LOAD, "report_periods", "card_expiry_dates", "period_findings"],
    "fraud_findings_per_client": [*_LOAD, *_FINDINGS, "fraud_report"],
    "validate_report_requests": [],
    "rule_hit_rate_on_disputes": [*_LOAD, "card_expiry_dates"],
    "cardholder_lines": [],
    "cardholder_load_rejects": ["cardholder_lines"],
    "mask_card_numbers": [],
    "card_mask_collisions": [],
    "required_field_violations": [],
    "duplicate_key_violations": [],
    "orphan_references": [],
    "text_length_violations": [],
    "first_batch_facts": [],
    "fraud_report_file": [*_LOAD, *_FINDINGS, "fraud_report"],
    "common_purchase_points": _LOAD,
    "expiry_month_review": [*_LOAD, "card_expiry_dates"],
    "match_disputes": [*_LOAD, "load_history", "load_quarantine"],
}


def text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def statement(name: str) -> str:
    """The complete DuckDB statement for ``name`` with its dependencies inlined."""
    deps = DEPENDS.get(name, [])
    body = _code(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_code(d)}\n)" for d in deps)
    if body.upper().startswith("WITH"):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def _code(name: str) -> str:
    # The statement without its leading comment lines or a trailing semicolon.
    lines = text(name).strip().rstrip(";").splitlines()
    while lines and lines[0].strip().startswith("--"):
        lines.pop(0)
    return "\n".join(lines).strip()


def names() -> list[str]:
    return sorted(DEPENDS)
