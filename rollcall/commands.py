"""Registry that maps CLI command names to job functions."""

from rollcall.maintenance import (
    bulk_load,
    count_store,
    exports,
    privacy,
    recovery,
    release,
    repair,
    user_store,
)
from rollcall.models import forecast, gender, linkage, segments
from rollcall.operators import profiles
from rollcall.plans import (
    account_history,
    count_series,
    data_quality,
    demographics,
    event_time,
    identity,
    reconcile,
    responses,
    sketches,
    stages,
    topic_health,
)
from rollcall.sources import datasets
from rollcall.streaming import (
    counts,
    current_profiles,
    dead_letters,
    distinct_events,
    follow,
    ingest,
    newcomers,
    phone_alerts,
    producer,
    resume,
    sessions,
    system,
    take_over,
    top_countries,
    watchdog,
)

COMMANDS = {
    # Core pipeline: API responses to the user and count stores.
    "run-all": system.start_system,
    "produce": producer.start_producer,
    "ingest": ingest.start_ingest,
    "count": counts.start_batch_counts,
    "console": follow.start_console,
    "take-over": take_over.start_take_over,
    "watchdog": watchdog.start_watchdog,
    # Alternative ingestion jobs.
    "ingest-declared": ingest.start_declared_ingest,
    "ingest-validated": ingest.start_validated_ingest,
    "ingest-guarded": dead_letters.start_guarded_ingest,
    "replay-dead-letters": dead_letters.replay_dead_letters,
    "resume-ingest": resume.start_resumed_ingest,
    "tail": follow.start_tail,
    "export-topic": follow.start_export,
    # Alternative aggregations and continuously updated tables.
    "count-running": counts.start_running_counts,
    "count-sliding": counts.start_sliding_counts,
    "count-closed": counts.start_closed_counts,
    "count-distinct": distinct_events.start_distinct_counts,
    "resume-count": resume.start_resumed_counts,
    "top-countries": top_countries.start_country_board,
    "newcomers": newcomers.start_newcomer_counts,
    "sessions": sessions.start_sessions,
    "current-profiles": current_profiles.start_current_profiles,
    "phone-alerts": phone_alerts.start_phone_alerts,
    # Store maintenance.
    "load-users": bulk_load.load_users,
    "load-counts": bulk_load.load_counts,
    "rebuild-counts": count_store.rebuild_counts,
    "compact-counts": count_store.compact_counts,
    "merge-by-id": user_store.merge_by_id,
    "remove-copies": user_store.remove_copies,
    "restore-fields": user_store.restore_lost_fields,
    "recover-missing": recovery.recover_missing,
    "salvage": recovery.salvage_renamed,
    "repair": repair.repair_stores,
    "republish": exports.republish_users,
    "archive": exports.archive_users,
    "erase": privacy.erase_users,
    "disclose": privacy.disclose_users,
    "release": release.release_groups,
    "read-table": datasets.read_job_table,
    "list-superseded": datasets.superseded_segments,
    # Pipeline monitoring and data quality.
    "inspect": stages.inspect_stage,
    "audit-responses": responses.audit_responses,
    "flatten-all": profiles.complete_profiles,
    "run-yield": responses.run_yield,
    "decode": data_quality.payload_texts,
    "schema-drift": data_quality.schema_drift,
    "post-codes": data_quality.post_code_formats,
    "field-quality": data_quality.field_quality,
    "offset-gaps": topic_health.offset_gaps,
    "silences": topic_health.silences,
    "lag": topic_health.lag_history,
    "check-users": reconcile.check_user_store,
    "check-counts": reconcile.check_count_store,
    "check-take-over": take_over.taken_over_minutes,
    "preview": event_time.preview_windows,
    "trigger-counts": event_time.trigger_counts,
    "true-time-counts": event_time.true_time_counts,
    "clocks": event_time.clock_offsets,
    "lateness": event_time.lateness_losses,
    "delays": sketches.delay_quantiles,
    "frequent-senders": sketches.frequent_senders,
    # Count and user reports.
    "rollup": count_series.count_rollup,
    "trend": count_series.count_trend,
    "spikes": count_series.count_spikes,
    "distinct-accounts": sketches.sketch_accounts,
    "regions": demographics.region_counts,
    "cities": demographics.top_cities,
    "ages": demographics.age_bands,
    "cohorts": demographics.cohorts,
    "history": account_history.build_history,
    "usernames": account_history.contested_usernames,
    "similar": identity.similar_accounts,
    "identities": identity.resolve_identities,
    "erasure-neighbours": identity.erasure_neighbours,
    # Models.
    "train-gender": gender.train_gender_model,
    "score-gender": gender.score_names,
    "forecast": forecast.forecast_last_day,
    "segments": segments.segment_users,
    "link": linkage.link_accounts,
}
