"""Job registry. Each job takes a session and a directory of landed tables and returns a DataFrame."""

from leadmill.models.forecast import clinic_revenue_forecast
from leadmill.models.intake import deal_price_estimate, lead_payment_scoring
from leadmill.models.loss_reason import loss_reason_from_comment
from leadmill.models.segments import patient_segments
from leadmill.plans.extraction.catalog import catalog_column_names
from leadmill.plans.extraction.crawls import (
    crawl_completeness,
    lead_pages_ingest,
    page_error_report,
)
from leadmill.plans.extraction.custom_fields import (
    cell_text_cleanup,
    custom_fields_pivot,
    custom_values_long,
    custom_values_typed,
)
from leadmill.plans.extraction.documents import lead_snapshot_cutoff
from leadmill.plans.extraction.export import lead_export_job
from leadmill.plans.extraction.field_profile import (
    custom_field_usage,
    frequent_field_values,
)
from leadmill.plans.extraction.flatten import flatten_leads
from leadmill.plans.extraction.link_audit import broken_links_audit
from leadmill.plans.extraction.lookup_errors import lookup_error_report
from leadmill.plans.extraction.lookups import lead_base_enriched
from leadmill.plans.extraction.parties import lead_party_slots, party_directory
from leadmill.plans.extraction.reach import export_party_reach
from leadmill.plans.funnel.conversion import lead_conversion_curve
from leadmill.plans.funnel.stages import (
    owner_handovers,
    stage_month_end,
    stage_transitions,
)
from leadmill.plans.funnel.visits import (
    doctor_conversion,
    loss_reasons,
    open_lead_backlog,
    visit_funnel,
)
from leadmill.plans.funnel.win_chances import stage_win_probability
from leadmill.plans.guarded_night import guarded_night_job
from leadmill.plans.loading.account_tables import city_table_load
from leadmill.plans.loading.combined_table import combined_table_refresh
from leadmill.plans.loading.export_checks import (
    export_day_changes,
    export_freshness_gate,
)
from leadmill.plans.loading.fact_restatement import fact_restatement_job
from leadmill.plans.loading.intake import export_file_intake
from leadmill.plans.loading.layout import clustered_lead_table, wide_csv_round_trip
from leadmill.plans.loading.lead_store import lead_history_intervals, lead_upsert
from leadmill.plans.loading.plausibility import export_plausibility
from leadmill.plans.loading.publish import database_publish
from leadmill.plans.loading.schemas import (
    column_type_inference,
    schema_alignment,
    schema_drift_report,
)
from leadmill.plans.loading.warehouse_load import warehouse_load_job
from leadmill.plans.nightly import nightly_run
from leadmill.plans.patients.affinity import service_affinity_rules
from leadmill.plans.patients.companies import company_portfolio
from leadmill.plans.patients.contacts import (
    contact_phone_book,
    latin_contact_names,
    similar_contact_pairs,
)
from leadmill.plans.patients.identity import (
    golden_patient_records,
    patient_identity_clusters,
    related_party_groups,
)
from leadmill.plans.patients.recall import patient_recall_job
from leadmill.plans.patients.retention import patient_data_retention
from leadmill.plans.patients.returns import duplicate_leads, primary_to_repeat
from leadmill.plans.patients.value import approx_distinct_patients, patient_value
from leadmill.plans.reporting.audits import fact_load_audit, unreported_revenue
from leadmill.plans.reporting.corrected_facts import (
    daily_facts_corrected,
    facts_backfill,
    revenue_misstatement,
)
from leadmill.plans.reporting.facts import (
    daily_facts_append,
    fact_history_repair,
    paying_leads_by_day,
)
from leadmill.plans.reporting.outbox import scorecard_outbox
from leadmill.plans.reporting.roster import roster_load
from leadmill.plans.reporting.scorecard import (
    fact_summary_history,
    manager_scorecard,
    scorecard_corrected,
)
from leadmill.plans.revenue.breakdowns import (
    approx_payment_quantiles,
    cohort_revenue,
    revenue_rollup,
)
from leadmill.plans.revenue.entries import (
    late_payment_entries,
    payment_corrections,
    payment_credit_as_of,
)
from leadmill.plans.revenue.ledger import (
    balance_reconciliation,
    payment_ledger,
    payment_slot_audit,
    receivables_aging,
)
from leadmill.plans.revenue.managers import (
    manager_leaderboard,
    plan_progress,
    rolling_manager_revenue,
)
from leadmill.plans.revenue.marketing import (
    channel_performance,
    multi_touch_attribution,
)
from leadmill.plans.revenue.mart import sales_mart_build
from leadmill.streaming.activity import stream_edit_sessions, stream_idle_lead_alerts
from leadmill.streaming.leads import (
    stream_contact_enrichment,
    stream_lead_state,
    stream_page_ingest,
)
from leadmill.streaming.totals import (
    stream_new_lead_counts,
    stream_payment_totals,
    stream_plan_attainment,
)

_JOB_FUNCTIONS = (
    lead_pages_ingest,
    page_error_report,
    crawl_completeness,
    lead_snapshot_cutoff,
    lead_base_enriched,
    party_directory,
    lead_party_slots,
    flatten_leads,
    broken_links_audit,
    export_party_reach,
    lookup_error_report,
    catalog_column_names,
    custom_values_long,
    custom_values_typed,
    custom_fields_pivot,
    cell_text_cleanup,
    custom_field_usage,
    frequent_field_values,
    lead_export_job,
    column_type_inference,
    schema_alignment,
    schema_drift_report,
    wide_csv_round_trip,
    clustered_lead_table,
    export_day_changes,
    lead_upsert,
    lead_history_intervals,
    city_table_load,
    combined_table_refresh,
    warehouse_load_job,
    export_freshness_gate,
    export_plausibility,
    fact_restatement_job,
    database_publish,
    roster_load,
    fact_history_repair,
    paying_leads_by_day,
    daily_facts_corrected,
    facts_backfill,
    scorecard_corrected,
    fact_summary_history,
    revenue_misstatement,
    unreported_revenue,
    fact_load_audit,
    daily_facts_append,
    manager_scorecard,
    scorecard_outbox,
    nightly_run,
    guarded_night_job,
    plan_progress,
    manager_leaderboard,
    rolling_manager_revenue,
    revenue_rollup,
    payment_ledger,
    payment_slot_audit,
    receivables_aging,
    balance_reconciliation,
    late_payment_entries,
    payment_credit_as_of,
    cohort_revenue,
    channel_performance,
    multi_touch_attribution,
    approx_payment_quantiles,
    payment_corrections,
    sales_mart_build,
    visit_funnel,
    doctor_conversion,
    loss_reasons,
    stage_transitions,
    stage_month_end,
    owner_handovers,
    open_lead_backlog,
    stage_win_probability,
    lead_conversion_curve,
    contact_phone_book,
    latin_contact_names,
    patient_value,
    duplicate_leads,
    primary_to_repeat,
    company_portfolio,
    patient_identity_clusters,
    golden_patient_records,
    related_party_groups,
    approx_distinct_patients,
    similar_contact_pairs,
    patient_data_retention,
    patient_recall_job,
    service_affinity_rules,
    stream_page_ingest,
    stream_lead_state,
    stream_new_lead_counts,
    stream_payment_totals,
    stream_plan_attainment,
    stream_edit_sessions,
    stream_idle_lead_alerts,
    stream_contact_enrichment,
    lead_payment_scoring,
    deal_price_estimate,
    loss_reason_from_comment,
    patient_segments,
    clinic_revenue_forecast,
)
JOBS = {job.__name__: job for job in _JOB_FUNCTIONS}

# These jobs read a directory of CSV exports instead of landed tables.
FILE_JOBS = {job.__name__: job for job in (export_file_intake,)}
