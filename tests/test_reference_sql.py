"""Each job against SQL that states its result, run by DuckDB over the same tables."""

import collections
import glob
import os

import duckdb
import pytest

from manaflow.operators import catalog as C
from manaflow.operators import documents, edits
from manaflow.operators import normalize as N
from manaflow.operators import quality as Q
from manaflow.plans import collection_jobs as CJ
from manaflow.plans import feed_jobs as FJ
from manaflow.plans import load_jobs as LJ
from manaflow.plans import page_jobs as PJ
from manaflow.plans import quality_jobs as QJ
from manaflow.plans import sync_jobs as SJ
from manaflow.plans import upkeep_jobs as UJ
from manaflow.plans import warehouse_jobs as WJ

CASES = [
    (FJ.card_rows_job, N.CARD_ROWS_SQL), (FJ.card_faces_job, N.CARD_FACES_SQL),
    (FJ.faces_own_image_job, N.FACES_OWN_IMAGE_SQL),
    (FJ.faces_shared_image_job, N.FACES_SHARED_IMAGE_SQL),
    (FJ.card_parts_job, N.CARD_PARTS_SQL), (FJ.type_tokens_root_job, N.TYPE_TOKENS_ROOT_SQL),
    (FJ.type_tokens_faces_job, N.TYPE_TOKENS_FACES_SQL),
    (FJ.card_type_tokens_job, N.CARD_TYPE_TOKENS_SQL),
    (FJ.type_vocabulary_job, N.TYPE_VOCABULARY_SQL),
    (FJ.distinct_rarities_job, N.DISTINCT_RARITIES_SQL),
    (FJ.distinct_layouts_job, N.DISTINCT_LAYOUTS_SQL),
    (FJ.distinct_set_types_job, N.DISTINCT_SET_TYPES_SQL),
    (FJ.sets_from_cards_job, N.SETS_FROM_CARDS_SQL), (FJ.conform_sets_job, N.CONFORM_SETS_SQL),
    (FJ.feed_duplicate_ids_job, N.FEED_DUPLICATE_IDS_SQL),
    (SJ.incomplete_sets_job, C.INCOMPLETE_SETS_SQL),
    (SJ.set_backfill_candidates_job, C.SET_BACKFILL_CANDIDATES_SQL),
    (SJ.backfill_sets_job, C.BACKFILL_SETS_SQL), (SJ.cards_per_set_job, C.CARDS_PER_SET_SQL),
    (SJ.stale_sets_job, C.STALE_SETS_SQL), (SJ.new_catalog_sets_job, C.NEW_CATALOG_SETS_SQL),
    (SJ.set_sync_status_job, C.SET_SYNC_STATUS_SQL),
    (SJ.unresolved_card_sets_job, C.UNRESOLVED_CARD_SETS_SQL),
    (QJ.dangling_keys_job, Q.DANGLING_KEYS_SQL),
    (QJ.duplicate_source_ids_job, Q.DUPLICATE_SOURCE_IDS_SQL),
    (QJ.stored_parts_by_source_id_job, Q.STORED_PARTS_BY_SOURCE_ID_SQL),
    (QJ.unmatched_part_rows_job, Q.UNMATCHED_PART_ROWS_SQL),
    (QJ.incomplete_card_faces_job, Q.INCOMPLETE_CARD_FACES_SQL),
    (QJ.resolve_type_line_keys_job, Q.RESOLVE_TYPE_LINE_KEYS_SQL),
    (LJ.load_set_types_job, LJ.LOAD_SET_TYPES_SQL), (LJ.load_sets_job, LJ.LOAD_SETS_SQL),
    (LJ.load_rarities_job, LJ.LOAD_RARITIES_SQL), (LJ.load_layouts_job, LJ.LOAD_LAYOUTS_SQL),
    (LJ.load_card_types_job, LJ.LOAD_CARD_TYPES_SQL), (LJ.load_cards_job, LJ.LOAD_CARDS_SQL),
    (LJ.load_card_faces_job, LJ.LOAD_CARD_FACES_SQL),
    (LJ.load_card_parts_job, LJ.LOAD_CARD_PARTS_SQL),
    (LJ.load_type_lines_job, LJ.LOAD_TYPE_LINES_SQL),
    (LJ.load_catalog_set_types_job, LJ.LOAD_CATALOG_SET_TYPES_SQL),
    (LJ.load_catalog_sets_job, LJ.LOAD_CATALOG_SETS_SQL),
    (LJ.load_page_cards_job, LJ.LOAD_PAGE_CARDS_SQL),
    (PJ.scan_card_pages_job, PJ.SCAN_CARD_PAGES_SQL),
    (PJ.broken_page_chains_job, PJ.BROKEN_PAGE_CHAINS_SQL),
    (PJ.page_chain_order_job, PJ.PAGE_CHAIN_ORDER_SQL),
    (PJ.stale_set_card_diff_job, PJ.STALE_SET_CARD_DIFF_SQL),
    (PJ.set_card_count_drift_job, PJ.SET_CARD_COUNT_DRIFT_SQL),
    (QJ.card_type_usage_job, Q.CARD_TYPE_USAGE_SQL),
    (QJ.type_line_drift_job, Q.TYPE_LINE_DRIFT_SQL),
    (CJ.collection_set_progress_job, CJ.COLLECTION_SET_PROGRESS_SQL),
    (CJ.collection_history_job, CJ.COLLECTION_HISTORY_SQL),
    (CJ.collection_missing_parts_job, CJ.COLLECTION_MISSING_PARTS_SQL),
    (CJ.explain_rejected_items_job, CJ.EXPLAIN_REJECTED_ITEMS_SQL),
    (WJ.card_documents_job, documents.CARD_DOCUMENTS_SQL), (PJ.edited_sets_job, edits.EDITED_SETS_SQL),
    (UJ.merge_double_inserts_job, UJ.MERGE_DOUBLE_INSERTS_SQL),
    (UJ.refresh_stored_cards_job, UJ.REFRESH_STORED_CARDS_SQL),
    (CJ.collection_items_job, CJ.COLLECTION_ITEMS_SQL),
    (CJ.resolve_users_job, CJ.RESOLVE_USERS_SQL),
    (CJ.validate_collection_requests_job, CJ.VALIDATE_COLLECTION_REQUESTS_SQL),
    (CJ.apply_collection_deltas_job, CJ.APPLY_COLLECTION_DELTAS_SQL),
    (CJ.validate_signups_job, CJ.VALIDATE_SIGNUPS_SQL),
    (WJ.set_growth_job, WJ.SET_GROWTH_SQL),
    (WJ.collection_update_batch_job, CJ.COLLECTION_UPDATE_BATCH_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _bag(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, tables, job, sql):
    folder, con = tables
    df = job(spark, folder)
    got = _bag(df.collect())
    expected_rows = con.execute(sql).fetchall()
    assert df.columns == [d[0] for d in con.description]
    assert got == _bag(expected_rows)
