"""Each query against its reference SQL (DuckDB) on the sf0.01 tables and on the odd tables,
which carry nulls, repeated rows and repeated keys."""

import pytest

from linkflow.plans import counters as C
from linkflow.plans import network as N
from tests.compare import assert_same

CASES = [
    (N.directed_links, N.DIRECTED_LINKS_SQL),
    (N.direction_frequencies, N.DIRECTION_FREQUENCIES_SQL),
    (N.directed_link_numbering, N.DIRECTED_LINK_NUMBERING_SQL),
    (N.link_travel_costs, N.LINK_TRAVEL_COSTS_SQL),
    (N.node_index_reset, N.NODE_INDEX_RESET_SQL),
    (N.link_nodes_subset, N.LINK_NODES_SUBSET_SQL),
    (N.duplicate_link_ids, N.DUPLICATE_LINK_IDS_SQL),
    (N.removal_list_apply, N.REMOVAL_LIST_APPLY_SQL),
    (N.dangling_link_endpoints, N.DANGLING_LINK_ENDPOINTS_SQL),
    (N.road_number_extract, N.ROAD_NUMBER_EXTRACT_SQL),
    (N.link_planar_length, N.LINK_PLANAR_LENGTH_SQL),
    (N.explode_line_parts, N.EXPLODE_LINE_PARTS_SQL),
    (C.counter_headings, C.COUNTER_HEADINGS_SQL),
    (C.counter_on_link, C.COUNTER_ON_LINK_SQL),
    (C.counters_without_link, C.COUNTERS_WITHOUT_LINK_SQL),
    (C.links_with_several_counters, C.LINKS_WITH_SEVERAL_COUNTERS_SQL),
    (C.curve_aadt_read, C.CURVE_AADT_READ_SQL),
    (C.prefer_factor_curve, C.PREFER_FACTOR_CURVE_SQL),
    (C.counted_aadt_per_directed_link, C.COUNTED_AADT_PER_DIRECTED_LINK_SQL),
    (C.latest_aadt_per_counter, C.LATEST_AADT_PER_COUNTER_SQL),
    (C.directed_links_latest_count, C.DIRECTED_LINKS_LATEST_COUNT_SQL),
    (C.counts_for_counters, C.COUNTS_FOR_COUNTERS_SQL),
    (C.duplicate_counts, C.DUPLICATE_COUNTS_SQL),
    (C.aadt_heading_snapshot, C.AADT_HEADING_SNAPSHOT_SQL),
    (C.aadt_numeric_summary, C.AADT_NUMERIC_SUMMARY_SQL),
    (C.counter_commissions, C.COUNTER_COMMISSIONS_SQL),
    (C.counter_period_text, C.COUNTER_PERIOD_TEXT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, sf001, odd, query, sql):
    for root in (sf001, odd):
        assert_same(query(spark, root), root, sql)
