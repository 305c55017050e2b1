"""DuckDB reference for the database contents after publishing stored facts and two ingest runs."""

from datetime import datetime

import pyarrow as pa

from factorpanel.plans.catalog import load_reference_sql
from tests import brute_force
from tests.helpers import make_arrow_table, run_sql

CELLS_SQL = load_reference_sql("published_cells")


def compute_cells_in_two_runs(data_dir: str, cutoff: datetime) -> pa.Table:
    """Return the non-null cells after ingesting downloads before ``cutoff``, then the rest in a second run."""
    facts, units, _ = brute_force.load_statements(data_dir)
    parsed = {
        "ratio_facts": run_sql(data_dir, load_reference_sql("load_ratios")),
        "statement_facts": make_arrow_table("statement_facts", facts),
        "statement_units": make_arrow_table("statement_units", units),
    }
    sql = f"""
        SELECT * EXCLUDE (fetched_at)
        FROM (SELECT *, 0 AS run_no FROM published
              UNION ALL SELECT *, if(fetched_at < '{cutoff}', 1, 2) FROM ingested)
        QUALIFY (amount IS NOT NULL OR text_value IS NOT NULL) AND 1 = rank() OVER (
            PARTITION BY table_name, ticker, row_key ORDER BY fetched_at DESC, run_no DESC)"""
    cells = {
        "published": run_sql(data_dir, CELLS_SQL),
        "ingested": run_sql(data_dir, CELLS_SQL, **parsed),
    }
    return run_sql(data_dir, sql, **cells)
