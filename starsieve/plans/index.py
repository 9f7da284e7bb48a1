"""Registry of the jobs exposed by the CLI."""

from starsieve.plans import (
    audits,
    catalogs,
    evaluation,
    exports,
    forms,
    preparation,
    refinement,
    requests,
    serving,
    streams,
    studies,
    training,
    vetting,
)

JOBS = (
    exports.import_catalogs,
    catalogs.unify_catalogs,
    catalogs.catalog_eda_report,
    catalogs.dropped_columns_report,
    catalogs.feature_rationale_report,
    catalogs.clean_training_table,
    audits.numeric_coercion_audit,
    audits.disposition_label_audit,
    audits.duplicate_object_audit,
    audits.unify_row_funnel,
    audits.sparse_source_columns,
    audits.label_leakage_scan,
    audits.approx_distinct_objects,
    exports.unify_export_files,
    exports.unify_csv_folder,
    exports.read_export_records,
    exports.export_file_layouts,
    exports.export_column_roles,
    exports.export_depth_units,
    exports.approx_depth_units,
    exports.export_label_changes,
    exports.merge_export_updates,
    preparation.load_training_csv,
    preparation.class_balance_by_mission,
    preparation.missing_rates_by_mission,
    preparation.feature_correlation_matrix,
    preparation.fit_preprocessor,
    preparation.approx_feature_medians,
    preparation.stratified_folds,
    preparation.impute_out_of_fold,
    training.train_boosted_trees,
    training.train_adaboost,
    training.train_random_forest,
    training.train_extra_trees,
    training.train_stacking,
    training.train_from_csv,
    training.train_on_numeric_columns,
    training.score_csv,
    training.refit_and_register_models,
    training.resume_cross_validation,
    refinement.extend_saved_booster,
    refinement.tune_model_settings,
    studies.fit_base_tree,
    studies.adaboost_round_trace,
    studies.boosting_loss_curve,
    studies.fit_meta_learner,
    studies.trained_feature_importance,
    studies.compare_trained_models,
    studies.cross_mission_holdout,
    evaluation.run_confusion_metrics,
    evaluation.run_roc_auc,
    evaluation.run_pr_auc,
    evaluation.approx_run_auc,
    evaluation.run_curve_points,
    evaluation.run_report_text,
    evaluation.model_leaderboard,
    evaluation.metrics_by_mission,
    evaluation.fold_metric_spread,
    evaluation.fold_class_weights,
    evaluation.recall_target_cutoffs,
    evaluation.model_disagreement,
    evaluation.confidence_gate_sweep,
    evaluation.run_calibration,
    requests.validate_requests,
    requests.request_feature_coverage,
    requests.request_feature_drift,
    requests.align_records_to_training,
    serving.score_single_requests,
    serving.score_batch_requests,
    serving.failed_request_causes,
    serving.explain_predictions,
    serving.prediction_contributions,
    serving.score_three_class_records,
    serving.rule_classify_records,
    serving.score_requests_trained_models,
    serving.saved_model_importance,
    serving.feature_absence_impact,
    serving.served_model_overview,
    serving.service_feature_guide,
    forms.score_form_entries,
    forms.form_range_quarantine,
    forms.form_violation_counts,
    forms.point_score_forms,
    forms.rule_reasoning_forms,
    vetting.vet_unlabelled_objects,
    vetting.score_catalog_all_models,
    vetting.follow_up_shortlist,
    vetting.rules_versus_models,
    streams.stream_score_requests,
    streams.stream_request_traffic,
    streams.stream_run_metrics,
    streams.stream_form_gate_counts,
    streams.stream_export_upserts,
    streams.stream_unify_catalogs,
)
