"""Groups of members linked by a shared e-mail address or phone number.

Links form a bipartite graph between members and contact values; groups are
its connected components.  Expanding each shared contact into member pairs
would be quadratic in the size of a popular contact (a shared switchboard
number), so labels are propagated over the member-contact edges instead:
each contact takes the smallest label of its members, each member the
smallest label of its contacts, until nothing changes.  Every step is two
aggregations (combined map-side) and two joins on single-valued sides; the
number of steps grows with the logarithm of the longest chain of links
(labels also jump to their label's label), and labels are checkpointed
between steps so the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.session import checkpoint_root


def email_contact(col: str = "email_address") -> Column:
    """E-mail link key: leading and trailing blanks removed, case folded."""
    return F.lower(F.trim(F.col(col)))


def phone_contact(col: str = "telephone_number") -> Column:
    """Phone link key: every blank removed."""
    return F.regexp_replace(F.col(col), " ", "")


def contact_edges(members: DataFrame) -> DataFrame:
    """(member_id, contact) for every non-empty e-mail and phone, kept only
    when the contact is shared by two or more members."""
    email = email_contact()
    phone = phone_contact()
    edges = (
        members.select("member_id", F.when(email != "", F.concat(F.lit("e:"), email)).alias("contact"))
        .unionByName(
            members.select("member_id", F.when(phone != "", F.concat(F.lit("p:"), phone)).alias("contact"))
        )
        .filter(F.col("contact").isNotNull())
        .distinct()
    )
    shared = edges.groupBy("contact").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("contact")
    return edges.join(shared, "contact", "left_semi")


def connected_components(edges: DataFrame) -> DataFrame:
    """``member_id, group_id``: the smallest member id reachable through shared contacts.

    Each step spreads labels one contact further and then lets every member
    take its label's own label (pointer jumping), so a long chain of links
    collapses in a number of steps that grows with the logarithm of its
    length rather than with the length.  Labels only decrease and always
    name a member of the same group, so the fixpoint is the group minimum.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.checkpoint(eager=True)
    labels = edges.select("member_id").distinct().withColumn("label", F.col("member_id")).checkpoint(eager=True)
    while True:
        contact_label = edges.join(labels, "member_id").groupBy("contact").agg(F.min("label").alias("clabel"))
        proposed = (
            edges.join(contact_label, "contact")
            .groupBy("member_id")
            .agg(F.min("clabel").alias("candidate"))
        )
        spread = labels.join(proposed, "member_id", "left").select(
            "member_id",
            F.col("label").alias("old"),
            F.least("label", F.coalesce("candidate", "label")).alias("label"),
        )
        # The label's own label; a group's minimum is one hot key here, which
        # adaptive execution splits (the other side holds one row per member).
        jumps = labels.select(F.col("member_id").alias("label"), F.col("label").alias("jump"))
        updated = (
            spread.join(jumps, "label", "left")
            .select(
                "member_id",
                F.least("label", F.coalesce("jump", "label")).alias("label"),
                "old",
            )
            .withColumn("changed", F.col("label") < F.col("old"))
            .drop("old")
            .checkpoint(eager=True)
        )
        changed = not updated.filter(F.col("changed")).isEmpty()
        labels = updated.select("member_id", "label")
        if not changed:
            return labels.withColumnRenamed("label", "group_id")


def shared_contact_groups(members: DataFrame) -> DataFrame:
    """Members in a group of two or more: ``member_id, group_id, group_size``."""
    groups = connected_components(contact_edges(members))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("member_id", "group_id", F.col("group_size").cast("long"))


# Reference SQL (DuckDB): transitive closure over member pairs (test sizes only).
SHARED_CONTACT_GROUPS_SQL = """
WITH RECURSIVE ek AS (
  SELECT member_id, 'e:' || lower(trim(email_address)) AS k FROM members
  WHERE email_address IS NOT NULL AND trim(email_address) <> ''
  UNION
  SELECT member_id, 'p:' || replace(telephone_number, ' ', '') FROM members
  WHERE telephone_number IS NOT NULL AND replace(telephone_number, ' ', '') <> ''
),
pairs AS (SELECT DISTINCT a.member_id AS a, b.member_id AS b FROM ek a JOIN ek b ON a.k = b.k),
reach(a, b) AS (
  SELECT a, b FROM pairs
  UNION
  SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a
),
grp AS (SELECT a AS member_id, min(b) AS group_id FROM reach GROUP BY a)
SELECT member_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM grp
QUALIFY count(*) OVER (PARTITION BY group_id) >= 2
"""
