"""Matching people and titles, comparing snapshots, recording batches, and level changes, against brute force."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from helpers import frame, rows
from shelfmark.operators import deliveries, differences, levels, matching, repayments, titles
from shelfmark.plans import changes, reports
from shelfmark.sources.tables import read_table


def edits(a: str, b: str) -> int:
    row = [*range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def test_closest_titles_are_exact(spark):
    pick = random.Random(5)
    known = ["".join(pick.choices("ab c", k=pick.randint(1, 12))) for _ in range(150)] + ["Éa  B", "éa\tb ", "  ", "\n"]
    asked = {"".join(pick.choices("abc ", k=pick.randint(1, 13))) for _ in range(120)} | {"éb", ""}
    catalogue = frame(spark, "catalogue", [{"item_id": i, "item_title": t} for i, t in enumerate(known)])
    searches = spark.createDataFrame([(s,) for s in [*asked, None]], "search string")
    plain = [" ".join(t.lower().split()) for t in known]
    expected = []
    for search in asked:
        near = {t: edits(search, t) for t in plain if t}
        least = min(near.values())
        expected += [(search, t, d, plain.count(t)) for t, d in near.items() if d == least <= 2]
    assert rows(titles.closest_titles(searches, catalogue).collect()) == rows(expected)


def test_members_are_found_again(spark, data_root):
    members = read_table(spark, f"{data_root}/sf0.01", "members").toPandas()
    known, pick = spark.createDataFrame(members.drop(columns="password_hash")), random.Random(2)
    people = members.drop(columns=["password_hash", "email_address"]).sample(300, random_state=1)
    for at, (i, person) in enumerate(people.iterrows()):  # one detail in another form each
        if at % 3 == 0:
            people.loc[i, "last_name"] = person.last_name[:1] + pick.choice("xyz") + person.last_name[1:]
        elif at % 3 == 1:
            people.loc[i, "telephone_number"] = None
        else:
            people.loc[i, "date_of_birth"] = dt.date(1950, 1, 1 + at % 28)
    found = matching.likely_duplicates(spark.createDataFrame(people.rename(columns={"member_id": "record"})), known).collect()
    right = {r.record for r in found if r.record == r.member_id}
    assert len(right) >= 285 and len(right) >= 0.95 * len(found)
    assert all(0.5 <= r.match_probability <= 1 for r in found)
    assert matching.likely_duplicates(known.withColumnRenamed("member_id", "record").limit(0), known).count() == 0


@pytest.mark.parametrize("buckets", [1, 7, 1000])
def test_differences_are_those_of_the_rows(spark, buckets):
    pick = random.Random(buckets)
    make = lambda: {i: (pick.choice(["a", "A", "a ", None]), pick.choice([None, 1, 2]), pick.choice([None, dt.date(2024, 1, 2)])) for i in range(200) if pick.random() < 0.9}
    old, new = make(), make()
    new |= {i: row for i, row in old.items() if i % 3}
    old[500], new[500] = ("a", None, None), (None, 1, None)
    frames = [spark.createDataFrame([(i, *row) for i, row in side.items()], "id long, a string, b int, c date") for side in (old, new)]
    expected = [(i, "removed", None, None, None) for i in set(old) - set(new)] + [(i, "added", None, None, None) for i in set(new) - set(old)]
    text = lambda v: None if v is None else str(v)
    for i in set(old) & set(new):
        expected += [(i, "changed", name, text(a), text(b)) for name, a, b in zip("abc", old[i], new[i]) if a != b]
    assert rows(differences.row_differences(*frames, "id", buckets).collect()) == rows(expected)


def test_a_snapshot_is_compared_with_what_it_was_made_from(spark, library, scratch):
    for table, df in library.items():
        df.write.parquet(f"{scratch}/library/{table}.parquet")
    changes.remove_members(spark, f"{scratch}/library", out=f"{scratch}/after")
    found = reports.snapshot_differences(spark, f"{scratch}/after").collect()
    assert found and {r.change for r in found} == {"removed"}
    with pytest.raises(ValueError, match="isn't a snapshot"):
        reports.snapshot_differences(spark, f"{scratch}/library")


def test_repayments_in_one_batch_or_several(spark):
    pick = random.Random(1)
    fines = [{"fine_id": i, "loan_id": i // 2, "fine_owed": Decimal(5), "outstanding_balance": Decimal(5)} for i in range(20)]
    day = dt.datetime(2024, 1, 1)
    made = [(i, pick.choice([0, 1, 2, 3, 99]), pick.choice([Decimal(1), Decimal("2.5"), None]), day + dt.timedelta(i // 3), pick.choice(["Cash", None])) for i in range(60)]
    schema = "payment_id long, loan_id long, amount_repaid decimal(19,4), date_of_repayment timestamp_ntz, repayment_method string"
    batches = [made[:21], made[21:45] + made[30:33], made[45:]]

    def recorded(parts):
        table, aside = frame(spark, "fine_repayments", fines), 0
        for part in parts:
            matched, unknown = repayments.split_repayments(spark.createDataFrame(part, schema), table)
            table, aside = repayments.record_repayments(table, matched), aside + unknown.count()
        return rows(table.collect()), aside

    together, aside = recorded([made])
    assert recorded(batches) == (together, aside)
    assert aside == sum(loan == 99 and amount is not None for _, loan, amount, _, _ in made)
    for row in together:
        own = [p for p in made if row[0] == 2 * p[1] and p[2] is not None]
        total = sum(p[2] for p in own)
        assert row[3:] == ((total, 5 - total, own[-1][3], own[-1][4]) if own else (None, 5, None, None))


def test_delivered_items_get_the_next_keys(spark):
    items = [{"item_id": i, "item_title": t, "added_date": dt.date(2024, 1, 9 - i)} for i, t in enumerate(["x" * 80, "x" * 79 + "\U0001d11e", "short", None])]
    delivery = frame(spark, "catalogue", items).withColumnRenamed("item_id", "delivery_id")
    found = {r.delivery_id: (r.item_id, r.rejected_column) for r in deliveries.add_catalogue_items(delivery, 40).collect()}
    assert found == {3: (41, None), 2: (42, None), 1: (None, "item_title"), 0: (43, None)}


def test_stretches_cost_least():
    random_ = np.random.default_rng(3)
    for trial in range(60):
        n, least = int(random_.integers(1, 13)), int(random_.integers(1, 5))
        counts = random_.integers(0, 4, n) + (np.arange(n) > n // 2) * int(random_.integers(0, 9))
        price = np.log(n) * np.mean(np.diff(counts) ** 2.0) if n > 1 else 0.0
        options = []
        for cuts in (c for k in range(n) for c in combinations(range(1, n), k)):
            parts = np.split(counts, cuts)
            if len(parts) == 1 or min(map(len, parts)) >= least:
                options.append((round(sum(len(p) * p.var() for p in parts) + price * len(parts), 6), len(parts), (0, *cuts)))
        assert levels.stretches(counts, least) == list(min(options)[2]), (counts, least)


def test_level_changes_of_made_up_loans(spark):
    start, loans = dt.date(2024, 1, 3), []  # a Wednesday
    for day in range(300):
        for _ in range(2 if day < 140 else 6):
            loans.append({"loan_id": len(loans), "item_id": 1, "loan_date": start + dt.timedelta(day)})
    catalogue = frame(spark, "catalogue", [{"item_id": 1, "item_type": "Book "}, {"item_id": 2, "item_type": "dvd"}])
    found = levels.lending_level_changes(frame(spark, "loans", loans + loans[:5]), catalogue).collect()
    assert [(r.item_type, str(r.first_week), r.weeks) for r in sorted(found, key=lambda r: r.first_week)] == [("book", "2024-01-08", 19), ("book", "2024-05-20", 23)]
    assert levels.lending_level_changes(frame(spark, "loans", []), catalogue).count() == 0


def test_people_are_compared_by_hashes(spark):
    people = matching.details(frame(spark, "members", [{"member_id": 1, "first_name": " Ann"}, {"member_id": 2, "first_name": "ann"}]), "member_id")
    assert {f.dataType.simpleString() for f in people.schema["details"].dataType.elementType} == {"bigint"}
    one, two = people.collect()
    assert one.details == two.details and one.details[1].exact is None
