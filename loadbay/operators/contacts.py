"""Contact master data: standardization, identity resolution and golden records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.contacts import (
    clean_email,
    strict_email_key,
    phone_key,
    extract_postal_code,
)
from loadbay.functions.text import has_text, normalize_whitespace
from loadbay.operators.components import connected_components, relabel_nodes
from loadbay.operators.joins import skew_safe_join
from loadbay.operators.near_matches import find_near_duplicates
from loadbay.storage import materialize


def standardize_contacts(contacts: DataFrame) -> DataFrame:
    """Normalize contact fields for comparison, using null where there is no usable value."""
    normalized = contacts.withColumns(
        {
            "name_clean": normalize_whitespace("name"),
            "address_clean": normalize_whitespace("address"),
        }
    )
    return normalized.select(
        "id",
        "name_clean",
        "address_clean",
        extract_postal_code("address_clean").alias("postal_code"),
        phone_key("phone").alias("phone_digits"),
        clean_email("email").alias("email_clean"),
    )


def cluster_identities(contacts: DataFrame) -> DataFrame:
    """Cluster contacts that are transitively linked by shared emails or phone numbers.

    Graph nodes are match keys rather than rows: a contact is an edge between its email and phone
    only if both are shared with other contacts. Any number of duplicates therefore yields at most
    one edge, and most contacts yield none. ``cluster_id`` is the lowest ``id`` in the cluster.
    """
    shared_keys = materialize(_find_shared_keys(contacts))
    identities = shared_keys.select("id", F.coalesce("left", "right").alias("identity"))
    linked = relabel_nodes(
        identities.dropna(), "identity", connected_components(shared_keys.drop("id"))
    )
    clusters = linked.groupBy("identity").agg(
        F.min("id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    singletons = identities.filter("identity IS NULL").selectExpr(
        "id", "id AS cluster_id", "1L AS cluster_size"
    )
    return (
        skew_safe_join(linked, clusters, ["identity"])
        .drop("identity")
        .unionByName(singletons)
    )


def _find_shared_keys(contacts: DataFrame) -> DataFrame:
    """Return each contact's email label as ``left`` and phone label as ``right``, null if unshared.

    A key is labelled with the lowest contact ``id`` that has it. Two keys may get the same label,
    which is safe because that contact already links them.
    """
    keys = strict_email_key("email").alias("email"), phone_key("phone").alias("phone")
    labelled = contact_keys = materialize(contacts.select("id", *keys))
    for key, side in (("email", "left"), ("phone", "right")):
        by_key = contact_keys.dropna(subset=key).groupBy(key)
        key_counts = by_key.agg(F.min("id").alias(side), F.count("*").alias("holders"))
        shared_keys = key_counts.filter("holders > 1").drop("holders")
        labelled = skew_safe_join(labelled, shared_keys, [key], "left").drop(key)
    return labelled


def build_golden_records(contacts: DataFrame, master_ids: DataFrame) -> DataFrame:
    """Build one record per ``master_id``, taking each field's latest valid value independently."""
    validity_checks = {
        "name": has_text("name"),
        "address": has_text("address"),
        "phone": F.isnotnull(phone_key("phone")),
        "email": F.isnotnull(strict_email_key("email")),
    }

    def get_latest_valid(field: str) -> Column:
        return F.max_by(
            field, F.when(validity_checks[field], F.struct("date_created", "id"))
        ).alias(field)

    return (
        contacts.join(master_ids, "id")
        .groupBy("master_id")
        .agg(
            F.count("*").alias("row_count"),
            F.max("date_created").alias("last_loaded_at"),
            *map(get_latest_valid, validity_checks),
        )
    )


def find_typo_pairs(contacts: DataFrame) -> DataFrame:
    """Find contact pairs whose name and address differ by one or two edits in total, ignoring case.

    Contacts are first deduplicated by name and address, keeping the lowest ``id``.
    """
    fields = ("name", "address")
    normalized_fields = [
        F.replace(F.lower(name), F.lit("\n"), F.lit(" ")).alias(name) for name in fields
    ]
    non_empty = contacts.filter("name != '' AND address != ''")
    return find_near_duplicates(
        non_empty.groupBy(*normalized_fields).agg(F.min("id").alias("id")), *fields
    )
