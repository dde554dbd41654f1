"""Member reports: eligibility, municipality profiles, mailbox names and duplicate detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count, explode, isnull

from varve.functions.dates import age_on
from varve.functions.federation import participation_weight
from varve.functions.text import email_key, phone_key, slugify
from varve.jobs.members import active_members
from varve.jobs.places import LOCATION_COLUMNS, profile_municipalities
from varve.model.calendar import RUN_DATE
from varve.model.feeds import ADDRESSES, AFFILIATIONS, MEMBERS, MEMBERSHIPS
from varve.operators.components import connected_components
from varve.operators.joins import lookup_join
from varve.operators.shape import union_all
from varve.session import materialize
from varve.sources.archive import FeedArchive


def eligible_member_pool(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the members eligible to register, with their location, age and participation weight.

    Each member has one row per open affiliation, or a single row if they have none.
    """
    archive = FeedArchive(spark, data_dir)
    members = active_members(*map(archive.current, (MEMBERS, MEMBERSHIPS, ADDRESSES)))
    open_affiliations = archive.current(AFFILIATIONS).where(isnull("end_date"))
    # Union an inner and an anti join: affiliations may be skewed, and Spark cannot split skewed
    # partitions on the nullable side of an outer join.
    eligible_df = union_all(
        [
            lookup_join(open_affiliations, members, "member_id", how="inner"),
            members.join(
                open_affiliations.select("member_id").distinct(),
                "member_id",
                "left_anti",
            ),
        ]
    )
    age = age_on(run_date)
    return eligible_df.select(
        "member_id",
        "affiliation_id",
        "club_id",
        *LOCATION_COLUMNS,
        age.alias("age"),
        participation_weight(age).alias("weight"),
    )


def municipality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's address count, centre and postal codes."""
    addresses = FeedArchive(spark, data_dir).current(ADDRESSES)
    return profile_municipalities(addresses).drop("first_postal_code")


def member_name_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a mailbox name from each member's name and count the members who would share it."""
    mailboxes = (
        FeedArchive(spark, data_dir)
        .current(MEMBERS)
        .select(
            "member_id",
            slugify("first_name").alias("first_slug"),
            slugify("last_name").alias("last_slug"),
        )
        .withColumn("mailbox", concat_ws(".", "first_slug", "last_slug"))
    )
    mailbox_counts = mailboxes.groupBy("mailbox").agg(count("*").alias("n_sharing"))
    return lookup_join(mailboxes, mailbox_counts, "mailbox").select(
        *mailboxes.columns, "n_sharing"
    )


def cluster_duplicates(members: DataFrame) -> DataFrame:
    """Cluster duplicate members and return each member's `cluster_id` and `cluster_size`.

    Members match on birth date plus either email address or phone number. Each is linked to the
    lowest member ID in its match group, which connects the group without generating all pairs.
    """
    contact = explode(array(email_key("email"), phone_key("phone"))).alias("contact")
    contacts = materialize(members.select("member_id", "birth_date", contact).dropna())
    shared_contacts = (
        contacts.groupBy("birth_date", "contact")
        .agg(F.min("member_id").alias("first_holder"), count("*").alias("n_holders"))
        .where("n_holders > 1")
    )
    edges = lookup_join(contacts, shared_contacts, "birth_date", "contact", how="inner")
    non_root_members = connected_components(edges.select("member_id", "first_holder"))
    non_root_members = non_root_members.toDF("member_id", "cluster_id")
    cluster_sizes = non_root_members.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    clustered_df = lookup_join(
        non_root_members, cluster_sizes, "cluster_id"
    ).unionByName(cluster_sizes.withColumn("member_id", col("cluster_id")))
    return members.join(clustered_df, "member_id", "left").selectExpr(
        "member_id",
        "coalesce(cluster_id, member_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def duplicate_member_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify duplicate members by transitively matching shared contact details."""
    return cluster_duplicates(FeedArchive(spark, data_dir).current(MEMBERS))
