"""Supplier mailing lists and clustering of supplier names by shared contacts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    inline_outer,
    isnotnull,
    length,
    lit,
    lower,
    min_by,
    regexp_replace,
    struct,
    trim,
)

from lotledger.functions.columns import coalesce_empty
from lotledger.operators.graphs import connected_components
from lotledger.operators.joins import lookup_join, measure
from lotledger.rules.catalogue import ABSENT, CONTACT_NUMBERS, MASTER_KEY
from lotledger.workspace import materialize

MIN_PHONE_DIGITS = 8

# Names and contacts are nodes in one graph. These prefixes avoid collisions and sort names first.
_NAME_TAG, _CONTACT_TAG = "1", "2"


def _normalize_email(number: int) -> Column:
    return lower(trim(f"email_contact_{number}"))


def _normalize_phone(number: int) -> Column:
    return regexp_replace(f"telephone_contact_{number}", "[^0-9]", "")


def build_mailing_list(master: DataFrame) -> DataFrame:
    """Return each supplier's valid email addresses with the absent product count for each.

    A supplier with no valid address gets one row with email '', so that it stays in the list.
    """

    def build_contact(number: int) -> Column:
        return struct(
            _normalize_email(number).alias("email"),
            lit(number).alias("contact_no"),
            col(f"nom_et_role_contact_{number}").alias("contact_name"),
            col(f"langues_parlees_contact{number}").alias("languages"),
        )

    contacts = array(*map(build_contact, CONTACT_NUMBERS))
    valid_contacts = F.filter(
        contacts, lambda contact: contact["email"].rlike(r"\A[^@ ]+@[^@ ]+\z")
    )
    details = struct("contact_no", "contact_name", "languages")
    addresses = materialize(
        master.filter((col("status") == ABSENT) & isnotnull("nom_fournisseur"))
        .select("nom_fournisseur", MASTER_KEY, inline_outer(valid_contacts))
        .groupBy("nom_fournisseur", coalesce_empty("email").alias("email"))
        .agg(
            count_distinct(MASTER_KEY).alias("absent_products"),
            min_by(details, struct("contact_no", MASTER_KEY)).alias("details"),
        )
        .select("nom_fournisseur", "email", "absent_products", "details.*")
    )
    with_email = addresses.filter("email != ''")
    without_email = addresses.filter("email = ''").join(
        with_email.select("nom_fournisseur").distinct(), "nom_fournisseur", "left_anti"
    )
    return with_email.union(without_email)


def cluster_by_shared_contacts(master: DataFrame) -> DataFrame:
    """Cluster supplier names connected by shared email addresses or phone numbers.

    The graph is bipartite (names link to contacts, not to each other), so an agent's address
    shared by thousands of names adds only one edge per name.
    """
    with_supplier = master.filter(isnotnull("nom_fournisseur"))
    emails = array(*map(_normalize_email, CONTACT_NUMBERS))
    phones = array(*map(_normalize_phone, CONTACT_NUMBERS))
    contacts = concat(
        F.filter(emails, lambda email: email.contains("@")),
        F.filter(phones, lambda digits: length(digits) >= MIN_PHONE_DIGITS),
    )
    node_ids = (
        concat(lit(_NAME_TAG), "nom_fournisseur"),
        concat(lit(_CONTACT_TAG), "contact"),
    )
    edges = with_supplier.select(
        "nom_fournisseur", explode(contacts).alias("contact")
    ).distinct()
    components = (
        connected_components(edges.select(*node_ids))
        .filter(col("node").startswith(_NAME_TAG))
        .selectExpr(
            "substr(node, 2) AS nom_fournisseur", "substr(component, 2) AS group_name"
        )
    )
    members = materialize(
        with_supplier.groupBy("nom_fournisseur")
        .agg(count_if(col("status") == ABSENT).alias("absent"))
        .join(components, "nom_fournisseur", "left")
        .withColumn("group_name", coalesce("group_name", "nom_fournisseur"))
    )
    totals = members.groupBy("group_name").agg(
        count("*").alias("group_size"), F.sum("absent").alias("group_absent_products")
    )
    with_totals = lookup_join(
        members, measure(totals), ["group_name"], spread_by="nom_fournisseur"
    )
    return with_totals.select("nom_fournisseur", *totals.columns)
