"""Names of the jobs the command line can run over a folder of raw tables."""

from __future__ import annotations

from forja.plans import catalog, changes, contracts, delivery, documents, entities, files, guarantees, quality, refresh, reports, speech, users
from forja.streaming import pages, positions, rejections
from forja.streaming import users as users_stream

JOBS = {
    "high_value_orders_report": reports.high_value_orders_report,
    "tax_id_rating_report": reports.tax_id_rating_report,
    "preview_rows": reports.preview_rows,
    "conform_contracts": entities.conform_contracts,
    "conform_participants": entities.conform_participants,
    "conform_identifications": entities.conform_identifications,
    "conform_registry": entities.conform_registry,
    "public_entities": contracts.public_entities,
    "ambiguous_registry_persons": contracts.ambiguous_registry_persons,
    "parties_by_role": contracts.parties_by_role,
    "prioritized_entities": contracts.prioritized_entities,
    "contract_positions": contracts.contract_positions,
    "add_contract_codes": contracts.add_contract_codes,
    "contracts_with_public_entity": contracts.contracts_with_public_entity,
    "contract_dataset": contracts.contract_dataset,
    "upsert_contract_snapshots": contracts.upsert_contract_snapshots,
    "contract_snapshot_history": contracts.contract_snapshot_history,
    "late_positions": contracts.late_positions,
    "public_entity_exposure": contracts.public_entity_exposure,
    "overdue_by_state": contracts.overdue_by_state,
    "guarantor_concentration": contracts.guarantor_concentration,
    "guarantee_groups": guarantees.guarantee_groups,
    "position_gaps": contracts.position_gaps,
    "restated_positions": contracts.restated_positions,
    "registro1_records": delivery.registro1_records,
    "snp_notifications": delivery.snp_notifications,
    "collapse_spaces": documents.collapse_spaces,
    "flatten_newlines": documents.flatten_newlines,
    "strip_emails": documents.strip_emails,
    "strip_labelled_ips": documents.strip_labelled_ips,
    "strip_marker_to_eol": documents.strip_marker_to_eol,
    "collapse_dots": documents.collapse_dots,
    "normalize_whitespace": documents.normalize_whitespace,
    "assemble_pages_keep_empty": documents.assemble_pages_keep_empty,
    "assemble_pages_skip_empty": documents.assemble_pages_skip_empty,
    "assemble_pages_plain": documents.assemble_pages_plain,
    "filter_page_range": documents.filter_page_range,
    "clean_documents": documents.clean_documents,
    "prepare_chunks_full": documents.prepare_chunks_full,
    "prepare_chunks_light": documents.prepare_chunks_light,
    "chunk_text": documents.chunk_text,
    "join_audio_segments": documents.join_audio_segments,
    "unreadable_audio_segments": documents.unreadable_audio_segments,
    "validate_required": users.validate_required,
    "validate_type": users.validate_type,
    "validate_minimum": users.validate_minimum,
    "validate_min_length": users.validate_min_length,
    "validate_pattern": users.validate_pattern,
    "validate_email": users.validate_email,
    "validate_nested": users.validate_nested,
    "validate_custom": users.validate_custom,
    "validate_unknown_fields": users.validate_unknown_fields,
    "validate_person_name": users.validate_person_name,
    "validate_users_typed_rules": users.validate_users_typed_rules,
    "validate_users_signup_rules": users.validate_users_signup_rules,
    "validate_users_required_rules": users.validate_users_required_rules,
    "validate_users_first_error": users.validate_users_first_error,
    "load_valid_users": users.load_valid_users,
    "quarantined_users": users.quarantined_users,
    "parquet_round_trip": files.parquet_round_trip_job,
    "write_with_format_options": files.write_with_format_options,
    "positions_by_day_partition": files.positions_by_day_partition,
    "streaming_positions_upsert": positions.streaming_positions_upsert,
    "streaming_validate_users": users_stream.streaming_validate_users,
    "streaming_prepare_chunks": pages.streaming_prepare_chunks,
    "deliver_contract_events": delivery.deliver_contract_events,
    "contract_dataset_changes": changes.contract_dataset_changes,
    "party_membership_spans": changes.party_membership_spans,
    "ipoc_code_changes": changes.ipoc_code_changes,
    "validate_contract_sources": quality.validate_contract_sources,
    "tax_id_master": reports.tax_id_master,
    "chunks_to_synthesize": speech.chunks_to_synthesize,
    "segments_without_chunk": speech.segments_without_chunk,
    "timed_transcript": speech.timed_transcript,
    "streaming_rejection_rates": rejections.streaming_rejection_rates,
    "validation_report": quality.validation_report,
    "refresh_contract_dataset": refresh.refresh_contract_dataset,
    "parties_on_position_day": refresh.parties_on_position_day,
    "replace_catalog_day": catalog.replace_catalog_day,
}
