"""Ids of one person among many people, all of them made up for the test."""

from __future__ import annotations

import random

from matchpulse.operators.record_linkage import link_people, people

COLUMNS = ("ID long, name string, firstname string, lastname string, birth_date string, birth_place string, birth_country string, "
           "nationality string, height string, weight string")


def test_damaged_copies_are_linked(spark):
    pick = random.Random(14)
    part = lambda: pick.choice(["ka", "lo", "mir", "ten", "vas", "dri", "pel", "sun", "gor", "fi"])
    firsts = [(part() + part()).title() for _ in range(40)]
    rows, copies = [], 0
    for i in range(600):
        first, last, land = pick.choice(firsts), (part() + part() + part()).title(), f"Land {pick.randrange(9)}"
        row = [i, f"{first[0]}. {last}", first, last, f"{pick.randrange(1988, 2008)}-{pick.randrange(1, 13):02}-{pick.randrange(1, 29):02}",
               pick.choice([None, f"{part()}{part()}burg"]), land, land, f"{pick.randrange(165, 200)} cm", pick.choice([None, f"{pick.randrange(60, 95)} kg"])]
        rows.append(tuple(row))
        if i % 5 == 0:
            copies += 1
            for field in pick.sample(range(1, 10), 2):
                value = row[field]
                row[field] = None if not value or pick.random() < 0.4 else value[:2] + value[3:]
            rows.append((-1 - i, *row[1:]))
    found = [(r.ID, r.linked_ID, r.probability) for r in link_people(spark.createDataFrame(rows, COLUMNS)).collect()]
    right = [f for f in found if f[1] == -1 - f[0]]
    assert len(right) >= 0.9 * copies and len(right) >= 0.95 * len(found)
    assert all(a > b and 0.5 <= p <= 1 for a, b, p in found) and len(found) == len({f[:2] for f in found})


def test_few_or_no_people(spark):
    nobody = spark.createDataFrame([], COLUMNS)
    assert link_people(nobody).count() == 0
    empty = [(i, *[None] * 9) for i in range(3)]
    assert link_people(spark.createDataFrame(empty, COLUMNS)).count() == 0


def test_the_latest_entry_of_a_person_counts(spark):
    player = "struct<id:long,name:string,firstname:string,lastname:string,birth:struct<date:string,place:string,country:string>,nationality:string,height:string,weight:string>"
    entry = lambda i, name: (i, name, None, None, (None, None, None), None, None, None)
    rows = [(1, entry(7, "Old Name")), (2, entry(7, "New Name")), (3, entry(None, "Nobody"))]
    assert [(r.ID, r.name) for r in people(spark.createDataFrame(rows, f"fetched_at int, player {player}")).collect()] == [(7, "New Name")]
