"""Re-identification risk reports on the masked data, and privacy-preserving releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veilflow import patients
from veilflow.policy import Policy
from veilflow.privacy import generalization, risk, statistics
from veilflow.queries.exchange import eligible_locations, unwrap_document_versions
from veilflow.sources.dataset import Dataset
from veilflow.sources.tables import read_table
from veilflow.storage.workspace import new_folder


def masking_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that still expose a name or full postcode after standard masking."""
    return risk.find_masking_leaks(
        Dataset(spark, data_dir).records(), patients.load_standard_chain()
    )


def privacy_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute k-anonymity, l-diversity and t-closeness per city and truncated postcode."""
    return risk.build_equivalence_class_report(_load_masked_records(spark, data_dir))


def postcode_narrowing_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the unmasked city narrows the candidates for each truncated postcode."""
    return risk.assess_narrowing_risk(
        _load_masked_records(spark, data_dir), eligible_locations(spark, data_dir)
    )


def linkage_attack_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count masked messages re-identified by linking to the store's raw documents, with and without the ID."""
    policy = Policy.load()
    targets_df = policy.accept(Dataset(spark, data_dir).table("topic_messages"))
    return risk.assess_linkage_risk(
        targets_df, unwrap_document_versions(spark, data_dir), policy.mask
    )


def generalisation_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the information loss of each city and postcode generalization level at k=5."""
    return generalization.compare_generalization_levels(
        _load_current_patients(spark, data_dir, "region", "city", "post_code")
    )


def k_anonymous_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release each patient with the most specific location shared by at least five patients."""
    path = new_folder(spark, "release")
    generalization.write_release(
        _load_current_patients(
            spark, data_dir, "region", "city", "post_code", "disease"
        ),
        path,
    )
    return read_table(spark, path)


def suppressed_disease_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by region, city and disease with subtotals, suppressing counts below five."""
    return statistics.compute_suppressed_counts(_load_masked_records(spark, data_dir))


def complementary_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current patients by city and disease with totals, suppressed so no count below five can be derived."""
    return statistics.build_protected_table(
        _load_current_patients(spark, data_dir, "city", "disease")
    )


def noisy_disease_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release differentially private counts of current patients per city and common disease."""
    current_df = _load_current_patients(spark, data_dir, "city", "disease")
    return statistics.release_noisy_counts(
        current_df, eligible_locations(spark, data_dir), new_folder(spark, "noisy")
    )


def disease_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten cities where each disease is most over-represented among current patients."""
    return statistics.find_hotspots(
        _load_current_patients(spark, data_dir, "city", "disease")
    )


def _load_masked_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return patients.masked(Dataset(spark, data_dir).records())


def _load_current_patients(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return patients.current(_load_masked_records(spark, data_dir), *columns)
