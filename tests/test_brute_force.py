"""Jobs without reference SQL, checked against plain-Python versions or their error bounds.

Sequential rules (registration one applicant at a time, removals one request
at a time) are replayed row by row in Python over the small tables and
compared with the set-wise Spark jobs.  Estimates are compared with exact
counts under the error each job promises.
"""

from __future__ import annotations

import hashlib
import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import frame
from shelfmark.operators import approx, contacts
from shelfmark.plans import changes
from shelfmark.plans import reports as report_jobs
from shelfmark.schema import APPLICANT_WIDTHS
from shelfmark.sources.tables import read_table

FOLDERS = ["sf0.001", "odd"]


def pdf(spark, root: str, name: str) -> pd.DataFrame:
    return read_table(spark, root, name).toPandas()


def none_if_nan(value):
    return None if value is None or (isinstance(value, float) and math.isnan(value)) or value is pd.NaT else value


def collate(value):
    return None if value is None else value.rstrip(" ").lower()


def cut16(value, width: int):
    if value is None:
        return None
    out, units = [], 0
    for ch in value:
        units += 2 if ord(ch) > 0xFFFF else 1
        if units > width:
            break
        out.append(ch)
    return "".join(out)


# ---------------------------------------------------------------- dense keys


# ---------------------------------------------------------------- contact groups


def union_find_groups(pairs_by_contact: dict[str, list[int]]) -> dict[int, int]:
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for ids in pairs_by_contact.values():
        if len(set(ids)) < 2:
            continue
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {m for ids in pairs_by_contact.values() if len(set(ids)) > 1 for m in ids}
    return {m: find(m) for m in members}


def test_contact_groups_long_chain_and_hot_phone(spark):
    # A chain of 40 members linked alternately by e-mail and phone, plus 30
    # members sharing one switchboard number; contacts are made up for the test.
    rows = []
    for i in range(40):
        rows.append(
            {
                "member_id": 1000 - i,
                "email_address": f"chain{i // 2}@x.example " if i % 2 == 0 or i // 2 * 2 + 1 == i else None,
                "telephone_number": f"01 {(i + 1) // 2}",
            }
        )
    for i in range(30):
        rows.append({"member_id": 5000 + i, "email_address": f"solo{i}@y.example", "telephone_number": "0800 000"})
    rows.append({"member_id": 9999, "email_address": "  CHAIN0@X.example", "telephone_number": None})
    members = frame(spark, "members", rows)

    by_contact: dict[str, list[int]] = {}
    for r in rows:
        if r["email_address"] and r["email_address"].strip():
            by_contact.setdefault("e:" + r["email_address"].strip().lower(), []).append(r["member_id"])
        if r["telephone_number"] and r["telephone_number"].replace(" ", ""):
            by_contact.setdefault("p:" + r["telephone_number"].replace(" ", ""), []).append(r["member_id"])
    expected = union_find_groups(by_contact)

    got = {r.member_id: r.group_id for r in contacts.shared_contact_groups(members).collect()}
    assert got == expected
    sizes = pd.Series(expected).value_counts()
    for r in contacts.shared_contact_groups(members).collect():
        assert r.group_size == sizes[r.group_id]


# ---------------------------------------------------------------- registration


def replay_registrations(applicants: pd.DataFrame, members: pd.DataFrame) -> dict[int, tuple]:
    required = [
        "first_name",
        "last_name",
        "address_line1",
        "postcode",
        "city",
        "date_of_birth",
        "username",
        "password",
        "membership_start_date",
    ]
    shape = re.compile(r"^.+@.+\..+$", re.S)
    taken = {collate(none_if_nan(e)) for e in members["email_address"]}
    next_key = int(members["member_id"].max()) if len(members) else 0
    out = {}
    for row in applicants.sort_values("seq").to_dict("records"):
        row = {k: none_if_nan(v) for k, v in row.items()}
        for c, w in APPLICANT_WIDTHS.items():
            row[c] = cut16(row[c], w)
        if any(row[c] is None for c in required):
            out[row["seq"]] = (None, "not_null")
        elif row["email_address"] is not None and not shape.match(row["email_address"]):
            out[row["seq"]] = (None, "email_shape")
        elif collate(row["email_address"]) in taken:
            out[row["seq"]] = (None, "unique_email")
        else:
            taken.add(collate(row["email_address"]))
            next_key += 1
            out[row["seq"]] = (next_key, None)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_register_members_equals_one_at_a_time_replay(spark, data_root, folder, scratch):
    root = f"{data_root}/{folder}"
    applicants = pdf(spark, root, "applicants")
    expected = replay_registrations(applicants, pdf(spark, root, "members"))
    result = changes.register_members(spark, root, out=f"{scratch}/registered")
    got = {r.seq: r for r in result.collect()}
    assert set(got) == set(expected)
    passwords = {r["seq"]: cut16(none_if_nan(r["password"]), 50) for r in applicants.to_dict("records")}
    for seq, (key, rule) in expected.items():
        row = got[seq]
        assert (row.member_id, row.rejected_rule) == (key, rule), seq
        if key is not None:
            assert re.fullmatch(r"[0-9A-F]{8}(-[0-9A-F]{4}){3}-[0-9A-F]{12}", row.salt)
            digest = hashlib.sha512((passwords[seq] + row.salt).encode("utf-16-le")).digest()
            assert bytes(row.password_hash) == digest
    # Accepted rows were appended to the new members table, without plain passwords.
    new_members = read_table(spark, f"{scratch}/registered", "members")
    assert "password" not in new_members.columns
    accepted = sum(1 for key, _ in expected.values() if key is not None)
    assert new_members.count() == read_table(spark, root, "members").count() + accepted


# ---------------------------------------------------------------- removals


def replay_removals(members: pd.DataFrame, requests: pd.DataFrame, archived: pd.DataFrame) -> dict[int, tuple]:
    present = {}
    for r in members.to_dict("records"):
        present.setdefault(r["member_id"], []).append(
            (collate(none_if_nan(r["last_name"])), collate(none_if_nan(r["email_address"])))
        )
    archive = {collate(none_if_nan(e)) for e in archived["email_address"]}
    out = {}
    for req in requests.sort_values(["requested_at", "request_id"]).to_dict("records"):
        mid, name = none_if_nan(req["member_id"]), collate(none_if_nan(req["last_name"]))
        matched = [
            m
            for m, versions in present.items()
            if (mid is not None and m == mid) or (name is not None and any(v[0] == name for v in versions))
        ]
        if not matched:
            out[req["request_id"]] = ("no_match", 0)
            continue
        emails = [v[1] for m in matched for v in present[m]]
        if any(e in archive for e in emails) or len(set(emails)) < len(emails):
            out[req["request_id"]] = ("refused", 0)
            continue
        archive.update(emails)
        for m in matched:
            del present[m]
        out[req["request_id"]] = ("removed", len(matched))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_replay_removal_requests_equals_one_at_a_time_replay(spark, data_root, folder, scratch):
    root = f"{data_root}/{folder}"
    expected = replay_removals(
        pdf(spark, root, "members"), pdf(spark, root, "removal_requests"), pdf(spark, root, "archived_members")
    )
    got = {r.request_id: (r.outcome, r.members_removed) for r in changes.replay_removal_requests(
        spark, root, out=f"{scratch}/replayed").collect()}
    assert got == expected


def test_remove_members_reports_every_matched_member(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    deleted_ids = {r.member_id for r in read_table(spark, root, "members").collect()} - {
        r.member_id for r in changes.delete_members(spark, root).collect()
    }
    refused = {r.member_id for r in changes.archive_conflicts(spark, root).collect()}
    report = {r.member_id: r for r in changes.remove_members(spark, root, out=f"{scratch}/removed").collect()}
    assert set(report) == deleted_ids
    assert {m for m, r in report.items() if r.outcome == "refused"} == refused
    kept_loans = read_table(spark, f"{scratch}/removed", "loans")
    removed = {m for m, r in report.items() if r.outcome == "removed"}
    assert kept_loans.filter(F.col("member_id").isin(list(removed))).count() == 0
    loans = read_table(spark, root, "loans").distinct()
    by_member = {r.member_id: r["count"] for r in loans.groupBy("member_id").count().collect()}
    for m in removed:
        assert report[m].loans_removed == by_member.get(m, 0)
    keys = sorted(r.archive_id for r in report.values() if r.archive_id is not None)
    assert keys == list(range(keys[0], keys[0] + len(keys))) if keys else True


# ---------------------------------------------------------------- estimates


@pytest.fixture(scope="module")
def loans01(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.01", "loans")


def test_approx_borrowers_per_item_within_bound(loans01):
    exact = {r.item_id: r.n for r in loans01.groupBy("item_id").agg(F.countDistinct("member_id").alias("n")).collect()}
    got = {r.item_id: r.borrowers for r in approx.approx_borrowers_per_item(loans01).collect()}
    assert set(got) == set(exact)
    good = sum(1 for i, n in exact.items() if abs(got[i] - n) <= max(1, 0.05 * n))
    assert good >= 0.95 * len(exact)
    assert min(got.values()) >= 1


def test_approx_daily_active_members_within_bound(loans01):
    exact = {r.loan_date: r.n for r in loans01.groupBy("loan_date").agg(F.countDistinct("member_id").alias("n")).collect()}
    got = {r.loan_date: r.members for r in approx.approx_daily_active_members(loans01).collect()}
    assert set(got) == set(exact)
    good = sum(1 for d, n in exact.items() if abs(got[d] - n) <= max(1, 0.05 * n))
    assert good >= 0.95 * len(exact)


def test_approx_overdue_quantiles_rank_error(loans01):
    late = (
        loans01.distinct()
        .filter(F.col("return_date") > F.col("due_date"))
        .select(F.datediff("return_date", "due_date").alias("x"))
        .toPandas()["x"]
        .sort_values()
        .to_numpy()
    )
    n = len(late)
    for r in approx.approx_overdue_quantiles(loans01).collect():
        lo = (late < r.overdue_days).sum()
        hi = (late <= r.overdue_days).sum()
        target = r.probability * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_top_items_within_bound(loans01):
    exact = (
        loans01.select("loan_id", "item_id").distinct().groupBy("item_id").count().toPandas().set_index("item_id")["count"]
    )
    n = loans01.select("loan_id", "item_id").distinct().count()
    ck = exact.sort_values(ascending=False).iloc[99]
    got = {r.item_id: r.loans for r in approx.approx_top_items(loans01, 100).collect()}
    assert len(got) <= 100
    for item, est in got.items():
        assert exact[item] >= ck - 0.001 * n and abs(est - exact[item]) <= 0.001 * n
    for item in exact[exact > ck + 0.001 * n].index:
        assert item in got


def test_sample_is_uniform_distinct_and_reproducible(spark, loans01):
    f = 0.05
    a = approx.sample_loans_for_audit(loans01, f, seed=3)
    b = approx.sample_loans_for_audit(loans01.repartition(7), f, seed=3)
    rows_a = sorted(map(tuple, a.collect()))
    assert rows_a == sorted(map(tuple, b.collect()))
    ids = [r[0] for r in rows_a]
    assert len(ids) == len(set(ids))
    n = loans01.select("loan_id").distinct().count()
    assert abs(len(ids) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    assert a.subtract(loans01).count() == 0
    other = {r.loan_id for r in approx.sample_loans_for_audit(loans01, f, seed=4).collect()}
    assert other != set(ids)
    # Member 1 holds a large share of loans; its share in the sample stays close.
    share_all = loans01.distinct().filter("member_id = 1").count() / n
    share_sample = sum(1 for r in rows_a if r[1] == 1) / len(rows_a)
    assert abs(share_sample - share_all) < 0.05


def test_sample_report_job(spark, data_root):
    assert report_jobs.sample_loans_for_audit(spark, f"{data_root}/sf0.001").columns[0] == "loan_id"
