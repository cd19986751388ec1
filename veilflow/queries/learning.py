"""Jobs that train models on the records and location lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veilflow import patients
from veilflow.learning import cities, comorbidity, diseases, zones
from veilflow.sources.dataset import Dataset
from veilflow.sources.locations import parse_eligible_locations
from veilflow.storage.workspace import new_folder


def learn_missing_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the city from the postcode for records with no city and for a 20% holdout set."""
    return cities.predict_missing_cities(Dataset(spark, data_dir).records()).rows


def disease_inference_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the actual disease with the one predicted from the masked location, for a 20% holdout of patients."""
    masked = patients.masked(Dataset(spark, data_dir).records())
    return diseases.predict_diseases(
        patients.current(masked, "city", "post_code", "disease")
    ).rows


def disease_comorbidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disease pairs that co-occur in at least five patients, with their lift and order of occurrence."""
    return comorbidity.disease_pairs(Dataset(spark, data_dir).records())


def learn_geographic_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postcodes into eight zones by coordinates, save the zone mapping and return each postcode's zone."""
    responses = Dataset(spark, data_dir).table("location_responses")
    zone_assignments = zones.learn_zones(
        parse_eligible_locations(responses, with_coordinates=True)
    )
    zones.write_zone_mapping(zone_assignments, new_folder(spark, "zones"))
    return zone_assignments
