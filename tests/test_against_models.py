"""Check the file ingestion and graph queries against their brute-force reference models."""

import pytest

from addrforge.plans import address_base, inventory
from addrforge.plans.cities import registry, seed
from addrforge.plans.faces import load as face_load
from addrforge.plans.faces.reports import street_network_components
from addrforge.plans.postal import load as postal_load
from addrforge.plans.service.quality import entity_graph_components
from addrforge.plans.streets.load import load_streets, street_load_report
from addrforge.streaming.faces import stream_face_reloads
from tests.models import ReferenceModel
from tests.support import assert_same_rows

QUERIES = [
    seed.audit_reference_lines,
    seed.seed_geography,
    registry.export_municipalities,
    postal_load.profile_postal_dialects,
    postal_load.scan_postal_csv,
    postal_load.load_postal_codes,
    postal_load.resume_postal_load,
    load_streets,
    street_load_report,
    inventory.delivery_inventory,
    face_load.scan_face_features,
    face_load.load_street_faces,
    face_load.resume_face_load,
    face_load.face_changes,
    stream_face_reloads,
    address_base.build_address_base,
    address_base.validation_scorecard,
    street_network_components,
    entity_graph_components,
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_model(result_of, data_dir, query):
    assert_same_rows(
        result_of(query, data_dir), getattr(ReferenceModel(data_dir), query.__name__)()
    )
