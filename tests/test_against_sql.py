"""Check every query that has a SQL equivalent against the result of that SQL in DuckDB."""

import pytest

from addrforge.plans.cities import reports as city_reports
from addrforge.plans.cities import seed
from addrforge.plans.cities import sql as city_sql
from addrforge.plans.faces import export as face_export
from addrforge.plans.faces import reports as map_reports
from addrforge.plans.faces import sql as map_sql
from addrforge.plans.ledger import reports as ledger_reports
from addrforge.plans.ledger import sql as ledger_sql
from addrforge.plans.ledger import updates
from addrforge.plans.postal import publish
from addrforge.plans.postal import reports as postal_reports
from addrforge.plans.postal import sql as postal_sql
from addrforge.plans.service import access, deletion, quality, restore
from addrforge.plans.service import sql as service_sql
from addrforge.plans.streets import names
from addrforge.plans.streets import sql as street_sql
from addrforge.streaming import audit
from addrforge.streaming import postal as postal_streams
from addrforge.streaming import sql as stream_sql
from tests.support import assert_same_rows, run_sql

QUERY_MODULES = {
    city_sql: [city_reports, seed],
    map_sql: [map_reports, face_export],
    ledger_sql: [ledger_reports, updates],
    postal_sql: [postal_reports, publish],
    service_sql: [access, deletion, quality, restore],
    street_sql: [names],
    stream_sql: [audit, postal_streams],
}

# Each SQL constant is named after its query function, in uppercase.
CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for sql_module, modules in QUERY_MODULES.items()
    for module in modules
    for name, query in vars(module).items()
    if callable(query)
    and not name.startswith("_")
    and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_query_matches_reference_sql(result_of, data_dir, query, statement):
    assert_same_rows(result_of(query, data_dir), run_sql(statement, data_dir))
