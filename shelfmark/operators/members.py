"""Member registration, detail updates and credential audits.

Registration processes applicants "one insert at a time in seq order", but
the outcome of an applicant depends only on earlier applicants with the same
e-mail key, so it is computed set-wise: the first applicant (lowest seq) of
each e-mail key that passes the other rules and is not already a member's
e-mail is accepted, every later one is rejected as a duplicate.  A null
e-mail is one value like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.crypto import new_salt, password_digest
from shelfmark.functions.text import collation_key, cut, email_shape_ok
from shelfmark.operators.identity import dense_number, high_water
from shelfmark.schema import APPLICANT_WIDTHS, MEMBERS
from shelfmark.session import checkpoint_root

# Applicant columns that registration requires, in the order they are checked.
REGISTRATION_REQUIRED = (
    "first_name",
    "last_name",
    "address_line1",
    "postcode",
    "city",
    "date_of_birth",
    "username",
    "password",
    "membership_start_date",
)

OUTCOME_COLUMNS = ("seq", "member_id", "username", "email_address", "salt", "password_hash", "rejected_rule")
OUTCOME_SCHEMA = (
    "seq long, member_id long, username string, email_address string, salt string, "
    "password_hash binary, rejected_rule string"
)


def cut_applicants(applicants: DataFrame) -> DataFrame:
    """Text cut to the declared widths, as the registration parameters do."""
    return applicants.select(
        *[cut(c, APPLICANT_WIDTHS[c]).alias(c) if c in APPLICANT_WIDTHS else F.col(c) for c in applicants.columns]
    )


def registration_rules(applicants: DataFrame, members: DataFrame) -> DataFrame:
    """Each (cut) applicant with ``rejected_rule`` (null when accepted)."""
    cand = cut_applicants(applicants).withColumn("_email", collation_key("email_address"))
    any_null = F.lit(False)
    for c in REGISTRATION_REQUIRED:
        any_null = any_null | F.col(c).isNull()
    early = F.when(any_null, F.lit("not_null")).when(~email_shape_ok("email_address"), F.lit("email_shape"))
    cand = cand.withColumn("_early", early)

    taken = members.select(collation_key("email_address").alias("_email")).distinct()
    passing = cand.filter(F.col("_early").isNull())
    fresh = passing.join(taken, passing["_email"].eqNullSafe(taken["_email"]), "left_anti")
    # First applicant per e-mail key wins; aggregated map-side, so a hot key
    # (many null e-mails) never gathers in one task.
    winners = fresh.groupBy("_email").agg(F.min("seq").alias("_first")).select(
        F.col("_first").alias("seq"), F.lit(True).alias("_won")
    )
    return (
        cand.join(winners, "seq", "left")
        .withColumn(
            "rejected_rule",
            F.coalesce(F.col("_early"), F.when(F.col("_won").isNull(), F.lit("unique_email"))),
        )
        .drop("_email", "_early", "_won")
    )


def register_members(
    applicants: DataFrame,
    members: DataFrame,
    last_key: int | None = None,
    salt_col: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Register applicants; returns ``(outcomes, new_member_rows)``.

    Accepted applicants get keys after ``last_key`` (default: the largest
    member_id) in seq order, a fresh upper-case GUID salt (or ``salt_col``)
    and the SHA-512 of the UTF-16LE password followed by the salt.  The
    salted rows are checkpointed once, so every later use (and any retried
    task) sees the same salts.  Plain passwords appear in neither output.
    """
    checkpoint_root(applicants.sparkSession)
    ruled = registration_rules(applicants, members)
    h = high_water(members, "member_id") if last_key is None else last_key
    accepted = ruled.filter(F.col("rejected_rule").isNull())
    keyed = dense_number(accepted, ["seq"], h, "member_id")
    salt = F.col(salt_col) if salt_col else new_salt()
    salted = (
        keyed.withColumn("salt", salt)
        .withColumn("password_hash", password_digest("password", "salt"))
        .drop("password")
        .checkpoint(eager=True)
    )
    new_rows = salted.select(*MEMBERS.names)
    outcomes = (
        ruled.select("seq", "username", "email_address", "rejected_rule")
        .join(salted.select("seq", "member_id", "salt", "password_hash"), "seq", "left")
        .select(*OUTCOME_COLUMNS)
    )
    return outcomes, new_rows


def latest_member_updates(updates: DataFrame) -> DataFrame:
    """Per member, the highest-seq update with a last name, values cut to width."""
    valid = updates.filter(F.col("last_name").isNotNull())
    return valid.groupBy("member_id").agg(
        F.max(
            F.struct(
                "seq",
                cut("last_name", APPLICANT_WIDTHS["last_name"]).alias("last_name"),
                cut("telephone_number", APPLICANT_WIDTHS["telephone_number"]).alias("telephone_number"),
            )
        ).alias("_u")
    )


def apply_member_updates(members: DataFrame, latest: DataFrame) -> DataFrame:
    """Overwrite last name and phone of matched members (a null phone clears it)."""
    joined = members.join(latest, "member_id", "left")
    hit = F.col("_u").isNotNull()
    return joined.select(
        *[
            F.when(hit, F.col(f"_u.{c}")).otherwise(F.col(c)).alias(c)
            if c in ("last_name", "telephone_number")
            else F.col(c)
            for c in MEMBERS.names
        ]
    )


def update_member_details(members: DataFrame, updates: DataFrame) -> DataFrame:
    """Members after the batch of updates; the latest valid update per member wins."""
    return apply_member_updates(members, latest_member_updates(updates))


def unsalted_password_members(members: DataFrame) -> DataFrame:
    """Members whose digest carries no salt (null or blank salt)."""
    return members.filter(F.col("salt").isNull() | (F.trim(F.col("salt")) == F.lit(""))).select(
        "member_id", "username", F.octet_length("password_hash").cast("int").alias("digest_bytes")
    )


# Reference SQL (DuckDB).
UPDATE_MEMBER_DETAILS_SQL = """
WITH u AS (
  SELECT member_id, left(last_name, 50) AS last_name, left(telephone_number, 20) AS telephone_number
  FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY seq DESC) AS rn
        FROM member_updates WHERE last_name IS NOT NULL)
  WHERE rn = 1
)
SELECT m.member_id, m.first_name,
       CASE WHEN u.member_id IS NOT NULL THEN u.last_name ELSE m.last_name END AS last_name,
       m.address_line1, m.address_line2, m.postcode, m.city, m.date_of_birth, m.username,
       m.password_hash, m.salt, m.email_address,
       CASE WHEN u.member_id IS NOT NULL THEN u.telephone_number ELSE m.telephone_number END AS telephone_number,
       m.membership_start_date, m.membership_end_date
FROM members m LEFT JOIN u ON m.member_id = u.member_id
"""

UNSALTED_PASSWORD_MEMBERS_SQL = """
SELECT member_id, username, CAST(octet_length(password_hash) AS INT) AS digest_bytes
FROM members WHERE salt IS NULL OR trim(salt) = ''
"""
