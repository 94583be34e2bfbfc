"""Member removal: matching, deletion, archiving, cascading and refusals.

A removal request names a member id or a last name (compared under the
library's collation).  Deleting a member archives ten of its columns under a
new archive key and, under the cascading policy, removes its loans and those
loans' fines.  The archive allows each e-mail (compared under the collation,
null counting as one value) only once, so a delete whose archive row would
repeat an e-mail is refused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import collation_key
from shelfmark.operators.dedupe import distinct_loans
from shelfmark.operators.identity import dense_number, high_water
from shelfmark.schema import ARCHIVED_COLUMNS, ARCHIVED_MEMBERS
from shelfmark.session import checkpoint_root


def email_token(col: str) -> Column:
    """The e-mail under the collation as a join key in which null is one value."""
    return F.coalesce(F.concat(F.lit("="), collation_key(col)), F.lit("null"))


def request_matches(members: DataFrame, requests: DataFrame, *request_cols: str) -> DataFrame:
    """(request columns..., member_id) for every member a request names.

    Requests are joined on the member id and on the collation key of the last
    name separately; nulls match nothing.
    """
    by_id = requests.filter(F.col("member_id").isNotNull()).select(*request_cols, "member_id")
    id_hits = by_id.join(members.select("member_id"), "member_id", "inner")
    names = requests.filter(F.col("last_name").isNotNull()).select(
        *request_cols, collation_key("last_name").alias("_name")
    ).distinct()  # many requests may name one name, and many members bear it
    keyed = members.select("member_id", collation_key("last_name").alias("_name"))
    name_hits = names.join(keyed, "_name", "inner").drop("_name")
    return id_hits.select(*request_cols, "member_id").unionByName(name_hits.select(*request_cols, "member_id"))


def matched_members(members: DataFrame, requests: DataFrame) -> DataFrame:
    """Members named by any request (each once), all columns."""
    ids = request_matches(members, requests).distinct()
    return members.join(ids, "member_id", "left_semi")


def delete_members(members: DataFrame, requests: DataFrame) -> DataFrame:
    """Members left after removing every requested one."""
    ids = request_matches(members, requests).distinct()
    return members.join(ids, "member_id", "left_anti")


def archive_rows_keyed(
    deleted: DataFrame,
    archived: DataFrame,
    order_cols: tuple[str, ...] = ("old_member_id",),
    last_key: int | None = None,
) -> DataFrame:
    """Archive rows for ``deleted`` members with their ``old_member_id``.

    New keys follow the archive's last key in ``order_cols`` order (by
    default the old member id); ``order_cols`` may name other columns of
    ``deleted``, such as the time of the request that removed the member.
    """
    h = high_water(archived, "member_id") if last_key is None else last_key
    staged = deleted.withColumnRenamed("member_id", "old_member_id")
    numbered = dense_number(staged, list(order_cols), h, "member_id")
    return numbered.select("old_member_id", *ARCHIVED_MEMBERS.names)


def archive_rows(deleted: DataFrame, archived: DataFrame, last_key: int | None = None) -> DataFrame:
    """Archive rows for ``deleted`` members, numbered after the archive's last key
    in ascending order of the old member id."""
    return archive_rows_keyed(deleted, archived, last_key=last_key).drop("old_member_id")


def archive_conflicts(deleted: DataFrame, archived: DataFrame) -> DataFrame:
    """Deleted members whose archive row would repeat an e-mail.

    ``archived`` when the e-mail is already in the archive, else ``batch``
    when a deleted member with a smaller id has the same e-mail.
    """
    keyed = deleted.select("member_id", "email_address", collation_key("email_address").alias("_email"))
    # Members without an e-mail share one value: a flag and the smallest id say all about it.
    none = F.col("_email").isNull()
    archived_without = not archived.filter(F.col("email_address").isNull()).isEmpty()
    first_without = keyed.filter(none).agg(F.min("member_id")).first()[0]
    without = keyed.filter(none).withColumns(
        {"_archived": F.lit(archived_without), "_first": F.lit(first_without).cast("long")}
    )
    keyed = keyed.filter(~none)
    in_archive = archived.select(collation_key("email_address").alias("_email")).distinct().withColumn(
        "_archived", F.lit(True)
    )
    first = keyed.groupBy("_email").agg(F.min("member_id").alias("_first"))
    tagged = keyed.join(in_archive, "_email", "left").join(first, "_email", "left").unionByName(without)
    reason = F.when(F.col("_archived"), F.lit("archived")).when(
        F.col("member_id") > F.col("_first"), F.lit("batch")
    )
    return tagged.select("member_id", "email_address", reason.alias("reason")).filter(F.col("reason").isNotNull())


def cascade_delete(loans: DataFrame, fines: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    """Loans of deleted members and those loans' fines: (table_name, row_id, member_id)."""
    gone_loans = distinct_loans(loans.select("loan_id", "member_id")).join(
        deleted_ids.select("member_id"), "member_id", "left_semi"
    )
    gone_fines = fines.select("fine_id", "loan_id").join(gone_loans, "loan_id", "inner")
    return gone_loans.select(
        F.lit("loans").alias("table_name"), F.col("loan_id").alias("row_id"), "member_id"
    ).unionByName(
        gone_fines.select(F.lit("fine_repayments").alias("table_name"), F.col("fine_id").alias("row_id"), "member_id")
    )


def surviving_loans(loans: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    return distinct_loans(loans).join(deleted_ids.select("member_id"), "member_id", "left_anti")


def surviving_fines(fines: DataFrame, loans: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    gone = loans.select("loan_id", "member_id").join(deleted_ids.select("member_id"), "member_id", "left_semi")
    return fines.join(gone.select("loan_id"), "loan_id", "left_anti").select(*fines.columns)


def restrict_delete(members: DataFrame, requests: DataFrame, loans: DataFrame) -> DataFrame:
    """Loans that block deleting the requested members under the restrict policy."""
    ids = request_matches(members, requests).distinct()
    return distinct_loans(loans.select("loan_id", "member_id")).join(ids, "member_id", "left_semi").select(
        "member_id", "loan_id"
    )


def replay_removal_requests(
    members: DataFrame, requests: DataFrame, archived: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Outcome of applying requests one at a time in (requested_at, request_id) order.

    Returns ``(outcomes, removals)``: ``request_id, outcome, members_removed``
    and ``member_id, request_id, requested_at`` of each removed member.

    Instead of one job per request, the outcomes are found as the fixpoint of
    a set-wise step: given which request removes which member, every request
    sees the members still present at its turn and the e-mails archived
    before it, and decides its outcome.  A request depends only on earlier
    requests, so each step fixes at least the next request in every chain
    of dependent requests, and the fixpoint is exact.  Each step is a few
    joins over the (request, member) matches; the state is checkpointed
    between steps to keep the lineage short.
    """
    spark = members.sparkSession
    checkpoint_root(spark)
    req = requests.select("request_id", "member_id", "last_name", "requested_at")
    m = request_matches(members, req, "request_id", "requested_at").distinct()
    emails = members.select("member_id", email_token("email_address").alias("_email"))
    m = m.join(emails, "member_id", "inner").withColumn("_t", F.struct("requested_at", "request_id"))
    archive_keys = archived.select(email_token("email_address").alias("_email")).distinct()
    m = (
        m.join(archive_keys.withColumn("_in_archive", F.lit(True)), "_email", "left")
        .withColumn("_in_archive", F.coalesce(F.col("_in_archive"), F.lit(False)))
        .checkpoint(eager=True)
    )

    removed_schema = "member_id long, _rt struct<requested_at:timestamp_ntz,request_id:long>"
    removed = spark.createDataFrame([], removed_schema)
    previous_count = -1
    while True:
        present = m.join(removed, "member_id", "left").filter(F.col("_rt").isNull() | (F.col("_rt") >= F.col("_t")))
        # Time an e-mail first entered the archive through an earlier removal.
        key_time = removed.join(emails, "member_id", "inner").groupBy("_email").agg(F.min("_rt").alias("_kt"))
        dup = present.groupBy("request_id", "_email").agg(F.count(F.lit(1)).alias("_n"))
        present = present.drop("_rt").join(key_time, "_email", "left").join(dup, ["request_id", "_email"], "left")
        conflict = F.col("_in_archive") | F.coalesce(F.col("_kt") < F.col("_t"), F.lit(False)) | (F.col("_n") > 1)
        decided = present.groupBy("request_id").agg(
            F.count(F.lit(1)).alias("n_present"), F.max(conflict.cast("int")).alias("any_conflict")
        )
        removing = decided.filter(F.col("any_conflict") == 0).select("request_id")
        new_removed = (
            present.join(removing, "request_id", "left_semi")
            .groupBy("member_id")
            .agg(F.min("_t").alias("_rt"))
            .checkpoint(eager=True)
        )
        count = new_removed.count()
        same = count == previous_count and new_removed.join(removed, ["member_id", "_rt"], "left_anti").isEmpty()
        removed, previous_count = new_removed, count
        if same:
            break
    decided = decided.checkpoint(eager=True)

    outcomes = (
        req.select("request_id")
        .join(decided, "request_id", "left")
        .select(
            "request_id",
            F.when(F.col("n_present").isNull(), F.lit("no_match"))
            .when(F.col("any_conflict") == 1, F.lit("refused"))
            .otherwise(F.lit("removed"))
            .alias("outcome"),
            F.when(F.col("any_conflict") == 0, F.col("n_present")).otherwise(F.lit(0)).cast("long").alias(
                "members_removed"
            ),
        )
    )
    removals = removed.select(
        "member_id",
        F.col("_rt.request_id").alias("request_id"),
        F.col("_rt.requested_at").alias("requested_at"),
    )
    return outcomes, removals


# Reference SQL (DuckDB).
_MATCHED_SQL = """
matched AS (
  SELECT DISTINCT m.* FROM members m
  WHERE m.member_id IN (SELECT member_id FROM removal_requests WHERE member_id IS NOT NULL)
     OR lower(rtrim(m.last_name)) IN (SELECT lower(rtrim(last_name)) FROM removal_requests WHERE last_name IS NOT NULL)
)"""

DELETE_MEMBERS_SQL = f"""WITH {_MATCHED_SQL}
SELECT * FROM members WHERE member_id NOT IN (SELECT member_id FROM matched)"""

ARCHIVE_DELETED_MEMBERS_SQL = f"""WITH {_MATCHED_SQL}
SELECT CAST((SELECT coalesce(max(member_id), 0) FROM archived_members)
            + row_number() OVER (ORDER BY member_id) AS BIGINT) AS member_id,
       first_name, last_name, address_line1, address_line2, postcode, city, date_of_birth,
       email_address, telephone_number, membership_end_date
FROM matched"""

ARCHIVE_CONFLICTS_SQL = f"""WITH {_MATCHED_SQL}
SELECT member_id, email_address,
       CASE WHEN EXISTS (SELECT 1 FROM archived_members a
                         WHERE lower(rtrim(a.email_address)) IS NOT DISTINCT FROM lower(rtrim(x.email_address)))
            THEN 'archived' ELSE 'batch' END AS reason
FROM matched x
WHERE EXISTS (SELECT 1 FROM archived_members a
              WHERE lower(rtrim(a.email_address)) IS NOT DISTINCT FROM lower(rtrim(x.email_address)))
   OR EXISTS (SELECT 1 FROM matched y
              WHERE y.member_id < x.member_id
                AND lower(rtrim(y.email_address)) IS NOT DISTINCT FROM lower(rtrim(x.email_address)))"""

CASCADE_DELETE_SQL = f"""WITH {_MATCHED_SQL},
gone AS (SELECT DISTINCT loan_id, member_id FROM loans WHERE member_id IN (SELECT member_id FROM matched))
SELECT 'loans' AS table_name, loan_id AS row_id, member_id FROM gone
UNION ALL
SELECT 'fine_repayments', f.fine_id, g.member_id FROM fine_repayments f JOIN gone g ON f.loan_id = g.loan_id"""

RESTRICT_DELETE_SQL = f"""WITH {_MATCHED_SQL}
SELECT DISTINCT member_id, loan_id FROM loans WHERE member_id IN (SELECT member_id FROM matched)"""
