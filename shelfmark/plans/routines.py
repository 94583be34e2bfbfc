"""The library's routines, callable by name from Spark SQL.

``register_routines`` makes temporary views of the tables and defines SQL
functions over them.  SQL functions compile to ordinary plan nodes (they are
inlined like views), so the optimizer prunes, pushes down and decorrelates
through them; no Python runs per row.

* ``catalogue_search(pattern)``: table function, LIKE with bracket classes.
* ``loan_history``: view, one row per fine with its loan and item.
* ``loans_on_date(d)``: number of distinct loans taken out on ``d`` (0 if none).
* ``overdue_days(due, as_of)``: signed days from ``due`` to ``as_of``'s date.
* ``fine_owed(due, rate, as_of)``: days late, never below 0, times ``rate``.
* ``like_regex(pattern)``: the regex a LIKE pattern (cut to 20) stands for.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.dates import AsOf
from shelfmark.operators.reports import loan_history
from shelfmark.sources.tables import read_tables

# LIKE pattern to Java regex, in SQL: tokens are bracket classes or single
# characters; '%' and '_' become wildcards, classes keep ranges and '^',
# every other character is quoted.  A range that runs backwards holds nothing.
_CLASS_MEMBERS_SQL = r"""nullif(regexp_replace(array_join(filter(
                regexp_extract_all(lower({members}), '(?s).-.|.', 0),
                m -> length(m) = 1 OR substr(m, 1, 1) <= substr(m, 3, 1)), ''), '([\\\\\\[&])', '\\\\$1'), '')"""

LIKE_REGEX_SQL = rf"""
CREATE OR REPLACE TEMPORARY FUNCTION like_regex(pattern STRING) RETURNS STRING
RETURN concat('(?s)(?iu)', array_join(transform(
  regexp_extract_all(left(pattern, 20), '(?s)\\[(\\^[^\\]]+|[^\\^\\]][^\\]]*)\\]|.', 0),
  t -> CASE WHEN t = '%' THEN '.*?'
            WHEN t = '_' THEN '.'
            WHEN length(t) > 1 AND substr(t, 2, 1) = '^'
              THEN coalesce('[^' || {_CLASS_MEMBERS_SQL.format(members="substr(t, 3, length(t) - 3)")} || ']', '.')
            WHEN length(t) > 1
              THEN coalesce('[' || {_CLASS_MEMBERS_SQL.format(members="substr(t, 2, length(t) - 2)")} || ']', '(?!)')
            ELSE concat('\\Q', t, '\\E') END), ''))
"""

CATALOGUE_SEARCH_FN_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION catalogue_search(pattern STRING)
RETURNS TABLE (item_id BIGINT, item_title STRING, item_type STRING, author STRING,
               year_of_publication INT, isbn STRING, added_date DATE, current_status STRING,
               lost_or_removed_date DATE)
RETURN SELECT * FROM catalogue
       WHERE coalesce(item_title RLIKE like_regex(pattern), false)
       ORDER BY year_of_publication DESC, item_id
"""

LOANS_ON_DATE_FN_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION loans_on_date(d DATE) RETURNS INT
RETURN (SELECT CAST(count(DISTINCT loan_id) AS INT) FROM loans WHERE loan_date = d)
"""

OVERDUE_DAYS_FN_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION overdue_days(due DATE, as_of TIMESTAMP_NTZ) RETURNS INT
RETURN datediff(CAST(as_of AS DATE), due)
"""

FINE_OWED_FN_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION fine_owed(due DATE, rate DECIMAL(19,4), as_of TIMESTAMP_NTZ)
RETURNS DECIMAL(19,4)
RETURN CAST(CAST(CASE WHEN datediff(CAST(as_of AS DATE), due) < 0 THEN 0
                      ELSE datediff(CAST(as_of AS DATE), due) END AS DECIMAL(10,0)) * rate AS DECIMAL(19,4))
"""


def register_routines(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Register the tables as temporary views and define the routines over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    loan_history(tables["loans"], tables["catalogue"], tables["fine_repayments"]).createOrReplaceTempView(
        "loan_history"
    )
    for statement in (LIKE_REGEX_SQL, CATALOGUE_SEARCH_FN_SQL, LOANS_ON_DATE_FN_SQL, OVERDUE_DAYS_FN_SQL, FINE_OWED_FN_SQL):
        spark.sql(statement)


def sql_routines(spark: SparkSession, root: str, pattern: str = "the ", as_of=None) -> DataFrame:
    """Register the routines and run one SQL report through all of them.

    For each fine of a loan whose item matches ``pattern``: the loan and
    item, days overdue and the fine owed at ``as_of``, and how many loans
    were taken out on the same day.
    """
    register_routines(spark, read_tables(spark, root, "catalogue", "loans", "fine_repayments"))
    moment = AsOf.parse(as_of)
    return spark.sql(
        """
        SELECT h.loan_id, h.item_id, h.item_title, h.loan_date, h.due_date,
               overdue_days(h.due_date, CAST(:as_of AS TIMESTAMP_NTZ)) AS overdue_days,
               fine_owed(h.due_date, CAST(0.10 AS DECIMAL(19,4)), CAST(:as_of AS TIMESTAMP_NTZ)) AS fine_owed,
               loans_on_date(h.loan_date) AS loans_that_day
        FROM loan_history h
        WHERE h.item_id IN (SELECT item_id FROM catalogue_search(:pattern))
        """,
        args={"as_of": moment.text(), "pattern": pattern},
    )
