"""Entity resolution: group registry records that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, struct

from scanward.functions.text import has_text, name_key
from scanward.operators.components import connected_components
from scanward.operators.patients import count_predictions
from scanward.operators.skew import salted_join
from scanward.workspace import materialize

_CONTACT_COLUMNS = ("phone", "address")


def build_identity_groups(patients: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return each record with its identity group's minimum record id, record count and prediction count.

    Records are linked transitively by a shared patient id, or by a shared name together with a shared
    phone or address. Since records with the same id are always linked, the graph has one node
    per patient id.
    """
    person_mapping = connected_components(_build_contact_edges(patients)).toDF(
        "patient_id", "person"
    )
    person_id = coalesce("person", "patient_id")
    records = salted_join(
        patients.select("record_id", "patient_id"),
        person_mapping,
        "patient_id",
        spread_by="record_id",
    )
    records = materialize(records.withColumn("person", person_id))
    groups = (
        records.groupBy("patient_id")
        .agg(
            F.min("person").alias("person"),
            F.min("record_id").alias("oldest"),
            count("*").alias("records"),
        )
        .join(count_predictions(predictions), "patient_id", "left")
        .groupBy("person")
        .agg(
            F.min("oldest").alias("group_id"),
            F.sum("records").alias("group_size"),
            coalesce(F.sum("total_predictions"), lit(0)).alias("group_predictions"),
        )
    )
    return salted_join(
        records, groups, "person", spread_by="record_id", how="inner"
    ).select("record_id", "patient_id", "group_id", "group_size", "group_predictions")


def _build_contact_edges(patients: DataFrame) -> DataFrame:
    """Link each patient id to the smallest id with the same name and contact, forming a star instead of all pairs."""
    contacts = [
        struct(lit(column).alias("kind"), "name", col(column).alias("value"))
        for column in _CONTACT_COLUMNS
    ]
    patient_contacts = (
        patients.filter(has_text(col("patient_name")))
        .withColumn("name", name_key(col("patient_name")))
        .select("record_id", "patient_id", explode(array(*contacts)).alias("contact"))
        .filter(has_text(col("contact.value")))
    )
    hubs = (
        patient_contacts.groupBy("contact")
        .agg(F.min("patient_id").alias("hub"), F.max("patient_id").alias("highest"))
        .filter("hub < highest")
    )
    return salted_join(
        patient_contacts, hubs, "contact", spread_by="record_id", how="inner"
    ).select("patient_id", "hub")
