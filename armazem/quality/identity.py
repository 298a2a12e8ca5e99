"""Identity resolution: group customer IDs that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions.text import normalize_email, normalize_phone
from armazem.operators.graphs import connected_components
from armazem.operators.joins import lookup_join
from armazem.sources.tables import read_table
from armazem.storage.datasets import materialize

# An email or phone shared by more IDs than this is treated as a placeholder, such as an all-zero number.
MAX_IDS_PER_CONTACT = 20


def build_contact_edges(
    customers: DataFrame, max_holders: int = MAX_IDS_PER_CONTACT
) -> DataFrame:
    """Build edges between IDs sharing an email or phone, linking each to the minimum ID rather than pairwise."""
    normalized = [
        normalize_email(F.col("email")).alias("email"),
        normalize_phone(F.col("telefone")).alias("phone"),
    ]
    unpivoted = (
        customers.filter("id IS NOT NULL")
        .unpivot("id", normalized, "kind", "value")
        .filter("value <> ''")
    )
    contacts = materialize(unpivoted.distinct(), "contacts")
    shared_contacts = (
        contacts.groupBy("kind", "value")
        .agg(F.count("*").alias("holders"), F.min("id").alias("least_id"))
        .filter(F.col("holders").between(2, max_holders))
    )
    return lookup_join(contacts, shared_contacts, ["kind", "value"], "inner").select(
        "id", "least_id"
    )


def resolve_identities(
    customers: DataFrame, max_holders: int = MAX_IDS_PER_CONTACT
) -> DataFrame:
    """Label each ID with the minimum ID and size of its connected component in the shared-contact graph."""
    components = connected_components(build_contact_edges(customers, max_holders)).toDF(
        "id", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    ids = customers.select("id").filter("id IS NOT NULL").distinct()
    with_group_id = ids.join(components, "id", "left").withColumn(
        "group_id", F.coalesce("group_id", "id")
    )
    with_group_size = lookup_join(
        with_group_id, group_sizes, ["group_id"], sample_from=components
    )
    return with_group_size.select("id", "group_id", "group_size").fillna(
        1, "group_size"
    )


def customer_identity_groups(
    spark: SparkSession, data_dir: str, max_holders: int = MAX_IDS_PER_CONTACT
) -> DataFrame:
    """Group customer IDs by person, using all versions of their records."""
    return resolve_identities(read_table(spark, data_dir, "clientes"), max_holders)
