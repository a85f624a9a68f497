"""DuckDB SQL stating what some jobs return, over the tables registered as
views under their stored names (``sales_order``, ``address``, ... , ``txn``,
``stage_log``).

Tests compare the Spark jobs, run with their default parameters, with these
statements. Each ``sql/<job>.sql`` beside this module computes the result of
the job of that name. Files starting with ``_`` are shared fragments: ``{star}``
expands to the warehouse built as one run, ``{run_window}`` to the joined
dimension rows of the default run window.
"""

from __future__ import annotations

from importlib import resources

from starloom.functions.currency import iso_4217_pairs
from starloom.schemas import REFERENCES, SOURCE_ORDER, SOURCES

# The default run window of the jobs, as (lo, hi].
RUN_WINDOW = ("2025-06-01 00:00:00", "2025-07-01 00:00:00")


def _text(name: str) -> str:
    return resources.files("starloom.plans").joinpath("sql", name).read_text(encoding="utf-8")


def _fragment(name: str) -> str:
    lines = [ln for ln in _text(name).splitlines() if not ln.startswith("--")]
    return "\n".join(lines)


def reference_sql() -> dict[str, str]:
    names = ", ".join(f"('{code}', '{name.replace(chr(39), chr(39) * 2)}')" for code, name in iso_4217_pairs())
    star = _fragment("_star.sql").replace("{currency_names}", names)
    run_window = _fragment("_run_window.sql").replace("{hi}", RUN_WINDOW[1])
    out = {}
    folder = resources.files("starloom.plans").joinpath("sql")
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if not item.name.endswith(".sql") or item.name.startswith("_"):
            continue
        sql = item.read_text(encoding="utf-8")
        sql = sql.replace("{star}", star).replace("{run_window}", run_window).replace("{lo}", RUN_WINDOW[0])
        out[item.name[:-4]] = sql
    out.update(quality_sql())
    return out


def _per_log(template: str) -> str:
    """One SELECT per change log, joined with UNION ALL; the template names
    ``{name}`` (source name), ``{log}`` (stored name), ``{key}`` and ``{cols}``."""
    parts = []
    for name in SOURCE_ORDER:
        t = SOURCES[name]
        parts.append(template.replace("{name}", t.name).replace("{log}", t.log_name)
                     .replace("{key}", t.key).replace("{cols}", ", ".join(t.columns)))
    return "\nUNION ALL\n".join(parts)


def quality_sql() -> dict[str, str]:
    """Statements for the reports that cover every change log."""
    late = _per_log(
        "SELECT '{name}' AS table_name, {key} AS key_value, last_updated, checked_at, row_seq, "
        "floor(date_diff('microsecond', last_updated, checked_at) / 1000000)::BIGINT AS delay_seconds "
        "FROM (SELECT DISTINCT * FROM {log}) "
        "WHERE checked_at <> (SELECT min(checked_at) FROM {log}) "
        "AND date_diff('microsecond', last_updated, checked_at) > 960000000")
    conflicts = _per_log(
        "SELECT '{name}' AS table_name, {key} AS key_value, last_updated AS captured_updated, "
        "checked_at AS captured_at, newest_updated FROM (SELECT *, "
        "max(last_updated) OVER (PARTITION BY {key}) AS newest_updated, "
        "row_number() OVER (PARTITION BY {key} ORDER BY checked_at DESC, row_seq DESC) AS rn FROM {log}) "
        "WHERE rn = 1 AND last_updated < newest_updated")
    volume = _per_log(
        "SELECT '{name}' AS table_name, CAST(checked_at AS DATE) AS day, "
        "count(DISTINCT checked_at)::BIGINT AS checks, count(*)::BIGINT AS rows, "
        "count(DISTINCT k)::BIGINT AS keys, max(n)::BIGINT AS max_rows_per_check "
        "FROM (SELECT k, checked_at, count(*) OVER (PARTITION BY checked_at) AS n "
        "FROM (SELECT DISTINCT {key} AS k, checked_at, row_seq FROM {log})) GROUP BY 1, 2")
    ranked = (
        "(SELECT *, row_number() OVER (PARTITION BY {cols} ORDER BY checked_at, row_seq) AS rk FROM ("
        "SELECT {cols}, checked_at, row_seq, count(*)::BIGINT AS copies FROM {log} GROUP BY ALL))")
    duplicates = _per_log(
        "SELECT '{name}' AS table_name, {key} AS key_value, checked_at, row_seq, 'repeat' AS kind, copies "
        f"FROM {ranked} WHERE copies > 1 UNION ALL "
        "SELECT '{name}', {key}, checked_at, row_seq, 'recapture', copies "
        f"FROM {ranked} WHERE rk > 1")
    missing = []
    for child, col, parent in REFERENCES:
        c, p = SOURCES[child], SOURCES[parent]
        null_case = "FALSE" if child == "transaction" else f"{col} IS NULL"
        missing.append(
            f"SELECT '{c.name}' AS child_table, {c.key} AS child_key, '{col}' AS column_name, {col} AS missing_id "
            f"FROM (SELECT * FROM {c.log_name} QUALIFY row_number() OVER (PARTITION BY {c.key} "
            f"ORDER BY checked_at DESC, row_seq DESC) = 1) c "
            f"WHERE {null_case} OR ({col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {p.log_name} q WHERE q.{p.key} = c.{col}))")
    return {
        "late_changes": late,
        "version_order_conflicts": conflicts,
        "change_volume_by_day": volume,
        "changelog_duplicates": duplicates,
        "missing_parents": "\nUNION ALL\n".join(missing),
    }
