"""Tables that are published as a whole: event versions, current events, the star schema."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dealerlake.plans import crm
from dealerlake.plans import market as m
from dealerlake.sources.tables import CRM_EVENTS
from tests.conftest import table_folders
from tests.oracle import assert_same


class Stopped(Exception):
    pass


def stop(*_):
    raise Stopped


def version(event, day, text="d"):
    return event, 1, "offer", "a.x", "x", text, datetime(2025, 1, 1), datetime(2025, 2, day)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", table_folders())
def test_history_matches_sql(spark, folder):
    assert assert_same(crm.event_history_job(spark, folder), folder, crm.EVENT_HISTORY_SQL) > 0


def test_late_versions_correct_their_neighbours(spark, scratch_dir):
    table = f"{scratch_dir}/history"
    batches = [[version(1, 1), version(1, 9)], [version(1, 5), version(2, 3)], [version(1, 9)]]
    for i, rows in enumerate(batches):
        crm.append_event_versions(table, spark.createDataFrame(rows, CRM_EVENTS), f"day-{i}",
                                  most_folders=2)
    got = crm.read_event_history(spark, table).orderBy("event_id", "version").collect()
    assert [(r.event_id, r.version, r.modified_at.day, r.valid_to and r.valid_to.day, r.is_current)
            for r in got] == [(1, 1, 1, 5, False), (1, 2, 5, 9, False), (1, 3, 9, None, True),
                              (2, 1, 3, None, True)]


def test_history_neither_depends_on_batches_nor_on_their_order(spark, sf001, scratch_dir):
    events = crm._events(spark, sf001)
    table = f"{scratch_dir}/history"
    parts = [events.where(F.pmod(F.xxhash64("event_id", "modified_at"), F.lit(3)) == i)
             for i in (2, 0, 1)]
    for i, part in enumerate([*parts, parts[0]]):
        crm.append_event_versions(table, part, f"part-{i}")
    history = crm.read_event_history(spark, table)
    assert same(history, crm.event_history(events))
    assert same(history.where("is_current").select(*crm.EVENT_COLUMNS), crm.merge_events(None, events))


def test_a_stop_before_publishing_loses_and_doubles_no_version(spark, scratch_dir, monkeypatch):
    table = f"{scratch_dir}/history"
    first = spark.createDataFrame([version(1, 1)], CRM_EVENTS)
    second = spark.createDataFrame([version(1, 2), version(2, 1)], CRM_EVENTS)
    crm.append_event_versions(table, first, "first")
    with monkeypatch.context() as patch:
        patch.setattr(crm, "publish", stop)
        with pytest.raises(Stopped):
            crm.append_event_versions(table, second, "second")
    assert crm.read_event_history(spark, table).count() == 1
    for _ in range(2):
        crm.append_event_versions(table, second, "second")
    assert crm.read_event_history(spark, table).count() == 3


def test_a_stop_in_an_upsert_keeps_the_earlier_events(spark, scratch_dir, monkeypatch):
    table = f"{scratch_dir}/events"
    crm.upsert_current_events(table, spark.createDataFrame([version(1, 1, "old")], CRM_EVENTS))
    newer = spark.createDataFrame([version(1, 2, "new")], CRM_EVENTS)
    with monkeypatch.context() as patch:
        patch.setattr(crm, "publish", stop)
        with pytest.raises(Stopped):
            crm.upsert_current_events(table, newer)
    assert [r.description for r in crm.read_current_state(spark, table).collect()] == ["old"]
    crm.upsert_current_events(table, newer)
    assert [r.description for r in crm.read_current_state(spark, table).collect()] == ["new"]


@pytest.mark.parametrize("folder", table_folders())
def test_star_facts_match_sql(spark, folder):
    assert assert_same(m.star_load_job(spark, folder), folder, m.MARKET_STAR_FACTS_SQL) > 0


def test_facts_and_dimensions_of_a_star_come_from_one_load(spark, scratch_dir, monkeypatch):
    def clean(*rows):
        return spark.createDataFrame(
            [("f", i, 1, year, 3, region, "T", None, 1.0, None, "Other")
             for i, (year, region) in enumerate(rows)],
            "path string, row int, col int, year int, month int, region string, type string, "
            "section string, quantity double, brand_quantity double, brand_label string")

    def facts():
        joined = (m.read_star(spark, scratch_dir, "facts")
                  .join(m.read_star(spark, scratch_dir, "year"), "year_id", "left")
                  .join(m.read_star(spark, scratch_dir, "region"), "region_id", "left"))
        return sorted((r.year, r.region or "") for r in joined.collect())

    m.load_star(clean((2020, "B"), (2021, None)), scratch_dir)
    assert facts() == [(2020, "B"), (2021, "")]
    with monkeypatch.context() as patch:
        patch.setattr(m, "publish", stop)
        with pytest.raises(Stopped):
            m.load_star(clean((2019, "A"), (2020, "B")), scratch_dir)
    assert facts() == [(2020, "B"), (2021, "")]
    m.load_star(clean((2019, "A"), (2020, "B")), scratch_dir)
    assert facts() == [(2019, "A"), (2020, "B")]
    assert m.read_star(spark, scratch_dir, "month").count() == 12
