"""DuckDB reference SQL for the only query in ``loads`` that does not parse log files."""

from adweir.plans.shared_sql import VALIDATED_RECORDS, COLUMNS, latest_per_key_sql

_STORED_AND_VALID_ROWS = f"""
SELECT {COLUMNS}, false AS is_archived FROM ad_data
UNION ALL SELECT {COLUMNS}, true FROM ({VALIDATED_RECORDS}) WHERE reasons = ''"""

BACKFILLED_TABLE = f"SELECT {COLUMNS} FROM ({latest_per_key_sql(_STORED_AND_VALID_ROWS, 'is_archived')})"
