"""Names of the jobs and where their reference SQL lives.

``JOBS`` maps a job name to its function ``(spark, source_dir) -> DataFrame``;
the command line and the tests look jobs up here.
"""

from __future__ import annotations

from importlib import resources

from claimlens.plans import (
    approximate,
    cohorts,
    contacts,
    diagnoses,
    drugs,
    loading,
    model_table,
    models,
    pathways,
    patients,
    rules,
)

JOBS = {
    "load_beneficiary_summary": loading.load_beneficiary_summary,
    "load_inpatient_claims": loading.load_inpatient_claims,
    "load_outpatient_claims": loading.load_outpatient_claims,
    "load_drug_events": loading.load_drug_events,
    "input_quality_report": loading.input_quality_report,
    "late_arrival_report": loading.late_arrival_report,
    "patient_extract": loading.patient_extract,
    "patient_register": patients.patient_register,
    "patient_period_labels": patients.patient_period_labels,
    "unknown_patient_claims": patients.unknown_patient_claims,
    "claims_after_death": patients.claims_after_death,
    "claim_diagnosis_table": diagnoses.claim_diagnosis_table,
    "claim_age_table": diagnoses.claim_age_table,
    "patient_chapter_table": diagnoses.patient_chapter_table,
    "outpatient_diagnosis_features": diagnoses.outpatient_diagnosis_features,
    "inpatient_diagnosis_features": diagnoses.inpatient_diagnosis_features,
    "patient_grain_diagnosis_features": diagnoses.patient_grain_diagnosis_features,
    "claim_chapter_counts": diagnoses.claim_chapter_counts,
    "diagnosis_code_catalog": diagnoses.diagnosis_code_catalog,
    "monthly_claim_counts": contacts.monthly_claim_counts,
    "provider_month_table": contacts.provider_month_table,
    "provider_month_table_full": contacts.provider_month_table_full,
    "distinct_provider_months": contacts.distinct_provider_months,
    "provider_period_counts": contacts.provider_period_counts,
    "provider_load_by_period": contacts.provider_load_by_period,
    "drug_features": drugs.drug_features,
    "product_period_costs": drugs.product_period_costs,
    "model_table": model_table.model_table,
    "inpatient_model_table": model_table.inpatient_model_table,
    "label_balance_by_period": model_table.label_balance_by_period,
    "code_events": cohorts.code_events,
    "cohort_code_rates": cohorts.cohort_code_rates,
    "code_mortality_contrast": cohorts.code_mortality_contrast,
    "chapter_mortality_contrast": cohorts.chapter_mortality_contrast,
    "condition_flag_table": cohorts.condition_flag_table,
    "code_baskets": rules.code_baskets,
    "frequent_code_sets": rules.frequent_code_sets,
    "all_association_rules": rules.all_association_rules,
    "target_code_rules": rules.target_code_rules,
    "target_code_rules_by_year": rules.target_code_rules_by_year,
    "sampled_code_rules": rules.sampled_code_rules,
    "stratified_folds": models.stratified_folds,
    "code_successions": diagnoses.code_successions,
    "provider_specialty_counts": contacts.provider_specialty_counts,
    "patient_level_folds": models.patient_level_folds,
    "mortality_risk_scores": models.mortality_risk_scores,
    "target_code_candidates": rules.target_code_candidates,
    "standardized_features": models.standardized_features,
    "naive_bayes_scores": models.naive_bayes_scores,
    "naive_bayes_cv_auc": models.naive_bayes_cv_auc,
    "logistic_scores": models.logistic_scores,
    "logistic_cv_auc": models.logistic_cv_auc,
    "forest_scores": models.forest_scores,
    "feature_importances": models.feature_importances,
    "recursive_feature_elimination": models.recursive_feature_elimination,
    "mortality_model_report": models.mortality_model_report,
    "model_report_by_feature_block": models.model_report_by_feature_block,
    "per_split_scaling_report": models.per_split_scaling_report,
    "feature_auc_screen": models.feature_auc_screen,
    "approx_distinct_products": approximate.approx_distinct_products,
    "approx_patients_per_product": approximate.approx_patients_per_product,
    "approx_drug_cost_quantiles": approximate.approx_drug_cost_quantiles,
    "approx_frequent_codes": approximate.approx_frequent_codes,
    "approx_patients_per_code": approximate.approx_patients_per_code,
    "approx_feature_auc": approximate.approx_feature_auc,
    "hospital_readmissions": pathways.hospital_readmissions,
    "survival_after_diagnosis": pathways.survival_after_diagnosis,
    "polypharmacy_features": pathways.polypharmacy_features,
    "provider_handoffs": pathways.provider_handoffs,
    "matched_code_odds": pathways.matched_code_odds,
    "risk_group_report": pathways.risk_group_report,
}

# Jobs whose result is also exported in a fixed text layout:
# name -> function(spark, source_dir, output_path).
EXPORTS = {
    "patient_extract": loading.write_patient_extract,
    "claim_diagnosis_table": diagnoses.write_claim_diagnosis_exports,
    "provider_month_table": contacts.write_provider_month_export,
    "code_mortality_contrast": cohorts.write_code_mortality_contrast,
    "condition_flag_table": cohorts.write_condition_flags,
    "target_code_rules": rules.write_target_code_rules,
}


def reference_sql(name: str) -> str | None:
    """The DuckDB SQL stating what job ``name`` returns, if it has one."""
    path = resources.files("claimlens.plans").joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    folder = resources.files("claimlens.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
