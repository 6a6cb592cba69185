import hashlib
import os

import pytest

from tideline.llm import queries

JOBS = [queries.near_duplicate_groups, queries.repeated_passages, queries.token_digests, queries.repeated_bytes, queries.document_licences, queries.source_mix, queries.document_quality, queries.personal_data_spans, queries.secret_spans]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_one_row_per_document(spark, job):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = {r.doc_id: r.text for r in queries.table(spark, root, "documents").collect()}
    rows = job(spark, root).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    for r in rows:
        if job is queries.token_digests:
            assert r.decoded_sha256 == hashlib.sha256(docs[r.doc_id].encode()).hexdigest()
        if job in (queries.personal_data_spans, queries.secret_spans) and not r.spans:
            assert r.base_sha256 == hashlib.sha256(b"").hexdigest()


def test_nearest_vectors(spark):
    found = queries.nearest_vectors(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).collect()
    assert found and all(r.query_id % 50 == 0 and r.vec_id != r.query_id and 1 <= r.rank <= 5 for r in found)
