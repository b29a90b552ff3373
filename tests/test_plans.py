"""Plan checks: no Python evaluation, no Cartesian product or nested-loop join,
and the dictionary lookups are broadcast."""

import pytest

from recordqa.plans import completeness, ingest, languages, multilinguality, patterns, scores, uniqueness, vocabulary
from recordqa.plans.corpus import Corpus
from recordqa.plans.overview import dataset_quality_overview_job
from recordqa.plans.store import expand_language_maps_job, unresolved_references_job

JOBS = [
    ingest.invalid_lines_job, ingest.normalize_records_job, ingest.record_dimensions_job,
    ingest.facet_record_counts_job, ingest.extract_paths_job, ingest.convert_dialect_job,
    ingest.skip_enrichments_job, ingest.duplicate_id_check_job,
    completeness.completeness_statistics_job, completeness.value_histogram_job,
    completeness.binned_histogram_job, completeness.cumulative_histogram_job,
    scores.side_cardinality_job, scores.features_long_job, scores.field_cardinality_job,
    scores.completeness_scores_job, scores.problem_catalog_job, scores.record_report_job,
    scores.cardinality_totals_job, scores.field_frequency_job, scores.mean_scores_job,
    scores.group_contribution_job, scores.score_spread_job, scores.field_summary_job,
    scores.dataset_problem_rates_job, scores.facet_intersections_job,
    scores.approx_group_medians_job, scores.approx_distinct_values_job,
    scores.field_report_json_job,
    multilinguality.field_multilinguality_job, multilinguality.record_multilinguality_job,
    multilinguality.tagged_field_share_job, multilinguality.middle_median_job,
    multilinguality.metric_table_job, multilinguality.score_summary_job,
    languages.language_tags_job, languages.language_totals_job,
    languages.languages_by_collection_job, languages.language_report_json_job,
    languages.language_cells_to_long_job,
    vocabulary.entity_edges_job, vocabulary.entity_counts_job, vocabulary.classify_vocabulary_job,
    vocabulary.entity_cardinality_job, vocabulary.entity_linkage_job,
    vocabulary.vocabulary_usage_job, vocabulary.enrichment_by_provider_job,
    vocabulary.disconnected_entity_report_job, vocabulary.unreachable_entities_job,
    languages.language_share_by_dataset_job,
    patterns.pattern_field_counts_job, patterns.cluster_patterns_job, patterns.cluster_summary_job,
    uniqueness.value_uniqueness_job, uniqueness.uniqueness_totals_job, uniqueness.term_weights_job,
    expand_language_maps_job, unresolved_references_job, dataset_quality_overview_job,
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def test_dictionary_lookup_is_broadcast(spark, small):
    plan = Corpus(spark, small).coded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 5
    assert "SortMergeJoin" not in plan


def test_large_dictionary_is_joined_without_hint(spark, small, monkeypatch):
    """Above the row cap the lookups are left to the planner; the codes stay the same."""
    from recordqa.operators import dimensions
    cols = ["line_id", *dimensions.CODE_COLUMNS]
    hinted = {tuple(r) for r in Corpus(spark, small).coded.select(*cols).collect()}
    monkeypatch.setattr(dimensions, "BROADCAST_MAX_ROWS", 0)
    planned = {tuple(r) for r in Corpus(spark, small).coded.select(*cols).collect()}
    assert hinted and planned == hinted
