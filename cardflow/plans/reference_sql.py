"""DuckDB SQL stating what each job returns, kept beside the jobs as their test.

`sql/transactions.sql` defines the shared steps (distinct messages, decoded
payloads, typed transactions, staged archive lines) as common table
expressions; `sql/<job>.sql` holds the job's own query over them. The SQL runs
over views named after the input tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = "transactions"
TABLES = ["tx_messages", "tx_archive_lines", "detail_store", "merchant_weights", "country_weights"]


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != SHARED)


def reference_sql(name: str) -> str:
    """Complete DuckDB query for one job."""
    return with_shared_steps((SQL_DIR / f"{name}.sql").read_text())


def with_shared_steps(body: str) -> str:
    """A query that builds on the shared steps, made complete."""
    shared = (SQL_DIR / f"{SHARED}.sql").read_text()
    return f"WITH\n{shared}\n{body}"
