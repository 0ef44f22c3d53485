"""CRM reports: client lists, event searches and sales-support KPIs.

The activity log arrives as an incremental extract: a later version of an event repeats
its ``event_id`` with a newer ``modified_at``. Every report works on current versions
(the latest row per event) and, unless it reports orphans, only on events whose client is
in the client master.

Text filters follow the CRM database's case-insensitive comparison: event types and
staff logins match ignoring case, but accented letters must match exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake.functions.numeric import ratio_half_up
from dealerlake.functions.temporal import month_start, week_start
from dealerlake.functions.text import (contains_all_ci, contains_any_ci, contains_ci,
                                       equals_any_ci)
from dealerlake.operators.materialize import materialize
from dealerlake.operators.ranking import rank_counts
from dealerlake.operators.versions import latest_version
from dealerlake.session import job_dir
from dealerlake.sources.releases import new_folder, publish, published, read_folders
from dealerlake.sources.tables import CRM_EVENTS, read_table

# Event types that count as client activities in the sales-support reports.
ACTIVITY_TYPES = ("offer", "visit", "contact", "note")

# Public holidays on weekdays in the first half of 2025.
HOLIDAYS_2025 = (date(2025, 1, 1), date(2025, 1, 6), date(2025, 4, 21), date(2025, 5, 1),
                 date(2025, 6, 19))

# Staff who work fewer than five days a week: part of the login, days.
PART_TIME_DAYS = (("ziwent", 3), ("borlak", 4))

EVENT_COLUMNS = ["event_id", "client_id", "event_type_id", "employees_collection",
                 "added_by_employee_id", "description", "event_date", "modified_at"]


# ---------------------------------------------------------------- building blocks

def current_events(events: DataFrame) -> DataFrame:
    """Latest version of every event (greatest ``modified_at`` per ``event_id``)."""
    return latest_version(events, "event_id", "modified_at")


def _current(events: DataFrame, versioned: bool) -> DataFrame:
    """The events to report on: the latest versions of an extract, or, when ``versioned``
    is false, a current-state table used as it is (it holds one row per event already)."""
    return current_events(events) if versioned else events


def _current_where(events: DataFrame, versioned: bool, passes: Column) -> DataFrame:
    """The current events that pass a filter.

    A current version that passes is itself a version that passes, so only events with such a
    version are looked at; the rest of the log is neither shuffled nor sorted.
    """
    if not versioned:
        return events.where(passes)
    some = events.where(passes).select(F.col("event_id").alias("_id")).distinct()
    candidates = events.join(some, F.col("event_id").eqNullSafe(F.col("_id")), "left_semi")
    return current_events(candidates).where(passes)


def with_known_client(events: DataFrame, clients: DataFrame) -> DataFrame:
    """Events whose client is in the client master (a semi-join: no client columns)."""
    return events.join(clients.select("client_id"), "client_id", "left_semi")


def with_client(events: DataFrame, clients: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Events joined to the listed client columns; events without a client are dropped.

    The client master is broadcast when it is small enough, which also keeps the one very
    busy client from concentrating in a single shuffle partition; otherwise adaptive
    execution splits that hot key.
    """
    side = clients.select("client_id", *[c for c in columns if c != "client_id"])
    return events.join(side, "client_id", "inner")


def wall_clock(moment: datetime):
    """A timestamp literal without time zone, the same whatever the session's zone is."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def in_period(c: str, start: datetime, end: datetime):
    """Inclusive timestamp range; callers wanting a whole last day pass a later end."""
    return F.col(c).between(wall_clock(start), wall_clock(end))


def _ordered(df: DataFrame, *cols: str) -> DataFrame:
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])


# ---------------------------------------------------------------- client master

def validate_clients(clients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the client master into valid rows and a quarantine with a reason.

    A row is valid when its ``client_id`` is not NULL and occurs once; every row of a
    repeated id is quarantined. Text is copied unchanged.
    """
    # Rows per id come from a map-side combined count joined back, so an id repeated many
    # times never has its rows buffered together.
    copies = (clients.where(F.col("client_id").isNotNull()).groupBy("client_id")
              .agg(F.count(F.lit(1)).alias("_copies")))
    tagged = clients.join(copies, "client_id", "left")
    reason = (F.when(F.col("client_id").isNull(), F.lit("null client_id"))
              .when(F.col("_copies") > 1, F.lit("repeated client_id")))
    tagged = tagged.withColumn("reason", reason).drop("_copies")
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine


def load_clients(clients: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write the validated client table (replacing the previous load) and its quarantine."""
    valid, quarantine = validate_clients(clients)
    valid.write.mode("overwrite").parquet(table_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return valid.sparkSession.read.parquet(table_path)


def client_directory(clients: DataFrame, area_id: str) -> DataFrame:
    """Clients of one sales area (area id compared ignoring case), by full name and city."""
    out = (clients.where(F.lower(F.col("area_id")) == F.lit(area_id.lower()))
           .select("client_id", "full_name", "city"))
    return _ordered(out, "full_name", "city")


# ---------------------------------------------------------------- event lists

def event_counts(clients: DataFrame, events: DataFrame, staff: Sequence[str],
                 start: datetime, end: datetime, versioned: bool = True) -> DataFrame:
    """Events per employee list and event type for the listed staff over a period."""
    ev = with_known_client(_current_where(
        events, versioned, F.col("event_type_id").isNotNull()
        & contains_any_ci("employees_collection", staff)
        & in_period("event_date", start, end)), clients)
    out = (ev.groupBy(F.lower("employees_collection").alias("employees_collection"),
                      F.lower("event_type_id").alias("event_type_id"))
           .agg(F.count(F.lit(1)).alias("event_count")))
    return _ordered(out, "employees_collection", "event_type_id")


def employee_events(clients: DataFrame, events: DataFrame, employee: str,
                    start: datetime, end: datetime, versioned: bool = True) -> DataFrame:
    """One employee's client activities in a period, with client details."""
    ev = _current_where(events, versioned, 
        equals_any_ci("event_type_id", ACTIVITY_TYPES)
        & contains_ci("employees_collection", employee)
        & in_period("event_date", start, end))
    ev = with_client(ev, clients, ["short_name", "full_name", "city", "rank"])
    out = ev.select("event_id", "client_id", "short_name", "employees_collection",
                    "event_type_id", "full_name", "description", "city", "event_date", "rank")
    return _ordered(out, "employees_collection", "event_type_id")


def event_search(clients: DataFrame, events: DataFrame, terms: Sequence[str],
                 versioned: bool = True) -> DataFrame:
    """Client activities whose description mentions every term (ignoring case), any date."""
    ev = _current_where(events, versioned, 
        equals_any_ci("event_type_id", ACTIVITY_TYPES) & contains_all_ci("description", terms))
    ev = with_client(ev, clients, ["short_name", "full_name", "city", "area_name"])
    out = ev.select("event_id", "client_id", "short_name", "employees_collection",
                    "event_type_id", "full_name", "description", "city", "area_name",
                    "event_date")
    return _ordered(out, "employees_collection", "event_type_id")


def client_offers(clients: DataFrame, events: DataFrame, client_id: int,
                  versioned: bool = True) -> DataFrame:
    """Every offer made to one client, oldest first, with the day it was made."""
    # The client filter must follow the version choice: a later version may move the
    # event to another client.
    ev = _current_where(events, versioned, (F.col("client_id") == F.lit(client_id))
                                      & equals_any_ci("event_type_id", ["offer"]))
    ev = with_client(ev, clients.where(F.col("client_id") == F.lit(client_id)), ["short_name"])
    out = (ev.orderBy(F.col("event_date").asc_nulls_first(),
                      F.col("employees_collection").asc_nulls_first())
           .select("event_id", "client_id", "short_name", "employees_collection",
                   "event_type_id", "description",
                   F.col("event_date").cast("date").alias("event_day")))
    return out


# ---------------------------------------------------------------- KPIs

def support_kpis(clients: DataFrame, events: DataFrame, staff: Sequence[str],
                 start: datetime, end: datetime, days: int = 5,
                 versioned: bool = True) -> DataFrame:
    """Activity count and daily rate per employee list and activity type over a period.

    ``daily`` is the count divided by the number of working days, rounded to one decimal
    with halves away from zero.
    """
    ev = _current_where(events, versioned, 
        equals_any_ci("event_type_id", ACTIVITY_TYPES)
        & contains_any_ci("employees_collection", staff)
        & in_period("event_date", start, end))
    ev = with_known_client(ev, clients)
    out = (ev.groupBy(F.lower("employees_collection").alias("employees_collection"),
                      F.lower("event_type_id").alias("event_type_id"))
           .agg(F.count(F.lit(1)).alias("event_count"))
           .withColumn("daily", ratio_half_up("event_count", days, 1)))
    return _ordered(out, "employees_collection", "event_type_id")


def on_behalf_kpis(clients: DataFrame, events: DataFrame, staff: Sequence[str],
                   start: datetime, end: datetime, days: int = 5,
                 versioned: bool = True) -> DataFrame:
    """Per author, events of any type entered on behalf of someone else, with a daily rate.

    An event counts when some staff login is in ``added_by_employee_id`` but not in
    ``employees_collection`` (both ignoring case); a NULL in either drops the event.
    """
    entered_for_other = F.lit(False)
    for s in staff:
        entered_for_other = entered_for_other | (
            contains_ci("added_by_employee_id", s) & ~contains_ci("employees_collection", s))
    ev = _current_where(events, versioned, 
        F.col("event_type_id").isNotNull()
        & F.col("added_by_employee_id").isNotNull()
        & F.col("employees_collection").isNotNull()
        & entered_for_other
        & in_period("event_date", start, end))
    ev = with_known_client(ev, clients)
    out = (ev.groupBy(F.lower("added_by_employee_id").alias("added_by_employee_id"))
           .agg(F.count(F.lit(1)).alias("event_count"))
           .withColumn("daily", ratio_half_up("event_count", days, 1)))
    return _ordered(out, "added_by_employee_id")


def weekly_kpis(clients: DataFrame, events: DataFrame, staff: Sequence[str],
                days: int = 5, versioned: bool = True) -> DataFrame:
    """Support KPIs for every working week of the log.

    Each Monday's window runs from Monday 00:00 to Friday 00:00 inclusive, the same
    boundaries as the single-week report, so later Friday and weekend events fall out.
    """
    ev = _current_where(events, versioned, 
        equals_any_ci("event_type_id", ACTIVITY_TYPES)
        & contains_any_ci("employees_collection", staff))
    ev = ev.withColumn("week_start", week_start("event_date"))
    friday = F.timestamp_add("DAY", F.lit(4), F.col("week_start").cast("timestamp_ntz"))
    ev = with_known_client(ev.where(F.col("event_date") <= friday), clients)
    out = (ev.groupBy("week_start",
                      F.lower("employees_collection").alias("employees_collection"),
                      F.lower("event_type_id").alias("event_type_id"))
           .agg(F.count(F.lit(1)).alias("event_count"))
           .withColumn("daily", ratio_half_up("event_count", days, 1)))
    return _ordered(out, "week_start", "employees_collection", "event_type_id")


def orphan_events(clients: DataFrame, events: DataFrame,
                  versioned: bool = True) -> DataFrame:
    """Current events whose client is missing from the client master."""
    ev = _current(events, versioned).join(clients.select("client_id"), "client_id",
                                     "left_anti")
    return ev.select("event_id", "client_id", "event_type_id", "event_date")


def monthly_activity(clients: DataFrame, events: DataFrame,
                     versioned: bool = True) -> DataFrame:
    """Events and distinct clients reached per month and (trimmed, lower-cased) event type."""
    ev = with_known_client(_current(events, versioned), clients)
    out = (ev.groupBy(month_start("event_date").alias("month"),
                      F.lower(F.trim("event_type_id")).alias("event_type_id"))
           .agg(F.count(F.lit(1)).alias("event_count"),
                F.count_distinct("client_id").alias("distinct_clients")))
    return _ordered(out, "month", "event_type_id")


def distinct_clients_approx(events: DataFrame) -> DataFrame:
    """Distinct clients per month and (lower-cased) employee list; the count is exact.

    (group, client) pairs are deduplicated before the shuffle, so each pair crosses the network
    at most once per task however many events repeat it, and the final count keeps a fixed-size
    buffer.
    """
    keys = ["month", "employees_collection"]
    pairs = events.select(month_start("event_date").alias("month"),
                          F.lower("employees_collection").alias("employees_collection"),
                          "client_id").distinct()
    return pairs.groupBy(*keys).agg(F.count("client_id").alias("approx_clients"))


def staff_daily_activity(clients: DataFrame, events: DataFrame, start: datetime,
                         end: datetime, versioned: bool = True) -> DataFrame:
    """Activity-type events per staff login and calendar day over a period.

    Employee lists are split into single logins (trimmed, lower-cased, each counted once
    per event), so shared events count for every login they list.
    """
    ev = _current_where(events, versioned, 
        equals_any_ci("event_type_id", ACTIVITY_TYPES) & in_period("event_date", start, end)
        & F.col("employees_collection").isNotNull())
    ev = with_known_client(ev, clients)
    logins = ev.select(F.explode(split_logins()).alias("login"),
                       F.col("event_date").cast("date").alias("day"), "client_id")
    return logins.groupBy("login", "day").agg(
        F.count(F.lit(1)).alias("activities"),
        F.count_distinct("client_id").alias("clients"))


def client_last_contact(clients: DataFrame, events: DataFrame,
                        versioned: bool = True) -> DataFrame:
    """Per client, the last activity-type event and the days from it to the log's end.

    The log's end is the latest ``event_date`` among current events, so the report does not
    depend on when it runs. Clients without any activity have NULL dates and days.
    """
    activity = F.when(equals_any_ci("event_type_id", ACTIVITY_TYPES), F.col("event_date"))
    last = (_current(events, versioned).groupBy("client_id")
            .agg(F.max("event_date").alias("latest"), F.max(activity).alias("last_activity"),
                 F.count_if(equals_any_ci("event_type_id", ACTIVITY_TYPES)).alias("activities")))
    log_end = last.agg(F.max("latest")).scalar()
    out = clients.select("client_id", "short_name", "city").join(last, "client_id", "left")
    return out.select(
        "client_id", "short_name", "city", "last_activity",
        F.coalesce("activities", F.lit(0)).cast("long").alias("activities"),
        F.datediff(log_end.cast("date"), F.col("last_activity").cast("date"))
        .alias("days_since"))


def split_logins(c: str = "employees_collection"):
    """Distinct trimmed, lower-cased logins of a comma-separated list (empty parts dropped)."""
    parts = F.transform(F.split(F.col(c), ","), lambda p: F.lower(F.trim(p)))
    return F.array_distinct(F.filter(parts, lambda p: p != F.lit("")))


def rep_leaderboard(clients: DataFrame, events: DataFrame, start: datetime,
                    end: datetime, versioned: bool = True) -> DataFrame:
    """Staff logins ranked by the activity events that list them over a period."""
    ev = _current_where(events, versioned, 
        equals_any_ci("event_type_id", ACTIVITY_TYPES) & in_period("event_date", start, end)
        & F.col("employees_collection").isNotNull())
    ev = with_known_client(ev, clients)
    logins = ev.select(F.explode(split_logins()).alias("login"))
    counts = logins.groupBy("login").agg(F.count(F.lit(1)).alias("event_count"))
    out = rank_counts(counts, "event_count", "rank")
    return out.select("login", "event_count", "rank").orderBy("rank", "login")


# ---------------------------------------------------------------- current-state table

def merge_events(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Apply an extract batch to a current-state event table.

    A newer ``modified_at`` replaces the stored version; an older or equal one changes
    nothing. The result depends neither on batch boundaries nor on replays.
    """
    rows = batch.select(*EVENT_COLUMNS)
    if current is not None:
        rows = current.select(*EVENT_COLUMNS).unionByName(rows)
    return current_events(rows)


# Events per id range of the current-state table: each range is one partition folder.
EVENT_RANGE_WIDTH = 100_000


def upsert_current_events(table_path: str, batch: DataFrame,
                          range_width: int = EVENT_RANGE_WIDTH) -> None:
    """Apply an extract batch to the current-state event table stored at ``table_path``.

    The table has a folder for each range of ``event_id``. Only the ranges that the batch touches
    are read, merged with it (newest ``modified_at`` wins, older or equal versions change nothing)
    and written to new folders, so a daily extract costs its own size plus the ranges it updates.
    Readers see the new folders once all of them are complete; a stop before that changes nothing.
    Applying a batch twice, or batches in another order, leaves the same table.
    """
    spark = batch.sparkSession
    keyed = batch.select(*EVENT_COLUMNS).withColumn(
        "event_range", F.floor(F.col("event_id") / range_width).cast("long"))
    # The touched range numbers: one small value per range, never the events themselves.
    touched = [str(r[0]) for r in keyed.select("event_range").distinct().collect()]
    if not touched:
        return
    ranges = published(spark, table_path)
    stored = read_folders(spark, table_path, [ranges[r] for r in touched if r in ranges],
                          CRM_EVENTS).select(*EVENT_COLUMNS)
    rows = stored.withColumn("event_range", F.floor(F.col("event_id") / range_width).cast("long"))
    # Dealt by range once: that also brings the versions of an event together.
    rows = rows.unionByName(keyed).repartition("event_range")
    folder = new_folder()
    (latest_version(rows, ["event_range", "event_id"], "modified_at")
     .sortWithinPartitions("event_range", "event_id")
     .write.partitionBy("event_range").parquet(f"{table_path}/{folder}"))
    publish(spark, table_path,
            ranges | {r: f"{folder}/event_range={r}" for r in touched})


def read_current_state(spark: SparkSession, table_path: str) -> DataFrame:
    """The events of a table that :func:`upsert_current_events` keeps."""
    return read_folders(spark, table_path, published(spark, table_path).values(),
                        CRM_EVENTS).select(*EVENT_COLUMNS)


# ---------------------------------------------------------------- every version

def event_history(versions: DataFrame) -> DataFrame:
    """Every version of every event with its number and the time until which it held.

    Rows equal in ``event_id`` and ``modified_at`` are copies and count once. ``valid_to`` is the
    next version's ``modified_at``, NULL for the current one.
    """
    rows = latest_version(versions.select(*EVENT_COLUMNS), ["event_id", "modified_at"], "modified_at")
    order = Window.partitionBy("event_id").orderBy("modified_at")
    return (rows.withColumn("version", F.row_number().over(order))
            .withColumn("valid_to", F.lead("modified_at").over(order))
            .withColumn("is_current", F.col("valid_to").isNull()))


def append_event_versions(table_path: str, batch: DataFrame, name: str,
                          most_folders: int = 30) -> None:
    """Add an extract batch to the table of all event versions at ``table_path``.

    A batch is written to a folder of its own and counts from the moment it is published; one whose
    ``name`` was published before is left out, so a job can simply be run again after a stop. When
    there are ``most_folders``, all are merged into one. Versions may arrive late and in any order:
    their periods are worked out when the table is read (:func:`read_event_history`).
    """
    spark = batch.sparkSession
    batches = published(spark, table_path)
    if name in batches:
        return

    def write(rows: DataFrame) -> str:
        folder = new_folder()
        (latest_version(rows, ["event_id", "modified_at"], "modified_at")
         .write.parquet(f"{table_path}/{folder}"))
        return folder

    batches[name] = write(batch.select(*EVENT_COLUMNS))
    if len(set(batches.values())) >= most_folders:
        merged = write(read_folders(spark, table_path, batches.values(), CRM_EVENTS))
        batches = dict.fromkeys(batches, merged)
    publish(spark, table_path, batches)


def read_event_history(spark: SparkSession, table_path: str) -> DataFrame:
    """The history over all published batches, as :func:`event_history` gives it."""
    return event_history(read_folders(spark, table_path, published(spark, table_path).values(),
                                      CRM_EVENTS))


# ---------------------------------------------------------------- staff

def _client_activities(clients: DataFrame, events: DataFrame, versioned: bool) -> DataFrame:
    """Current activity-type events of known clients."""
    return with_known_client(
        _current_where(events, versioned, equals_any_ci("event_type_id", ACTIVITY_TYPES)), clients)


def staff_idle_days(clients: DataFrame, events: DataFrame, start: date, end: date,
                    holidays: Sequence[date] = (), versioned: bool = True) -> DataFrame:
    """Per staff login, the working days from ``start`` to ``end`` without any client activity.

    Working days are Mondays to Fridays that are no ``holidays``. Staff are all logins that any
    activity lists, at any date. Each login gathers its distinct active days, at most as many as
    the period has; what they leave of the calendar is returned.
    """
    days = [start + timedelta(n) for n in range((end - start).days + 1)]
    working = F.array(*[F.lit(d) for d in days if d.weekday() < 5 and d not in holidays])
    day = F.col("event_date").cast("date")
    active = (_client_activities(clients, events, versioned)
              .select(F.explode(split_logins()).alias("login"),
                      F.when(day.between(start, end), day).alias("day"))
              .groupBy("login").agg(F.collect_set("day").alias("active")))
    return active.select("login", F.explode(F.array_except(working, "active")).alias("day"))


def staff_scorecard(clients: DataFrame, events: DataFrame, versioned: bool = True) -> DataFrame:
    """Per month and staff login: activities by type, clients reached, new clients and daily rate.

    A client is new in the month of its first activity, whoever that activity lists. The rate is
    over the days on which the login was active.
    """
    acts = _client_activities(clients, events, versioned).select(
        month_start("event_date").alias("month"), F.col("event_date").cast("date").alias("day"),
        F.lower("event_type_id").alias("kind"), "client_id", "employees_collection")
    first = acts.groupBy("client_id").agg(F.min("month").alias("first_month"))
    logins = acts.withColumn("login", F.explode(split_logins()))
    keys = ["month", "login"]
    counts = logins.groupBy(*keys).agg(
        *[F.count_if(F.col("kind") == kind).alias(f"{kind}s") for kind in ACTIVITY_TYPES],
        F.count_distinct("day").alias("active_days"), F.count(F.lit(1)).alias("events"))
    reached = (logins.select(*keys, "client_id").distinct().join(first, "client_id")
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("clients"),
                                   F.count_if(F.col("first_month") == F.col("month"))
                                   .alias("new_clients")))
    return counts.join(reached, keys).select(
        *keys, *[f"{kind}s" for kind in ACTIVITY_TYPES], "clients", "new_clients", "active_days",
        ratio_half_up("events", F.col("active_days"), 1).alias("daily"))


def support_report(clients: DataFrame, events: DataFrame,
                   part_time: Sequence[tuple[str, int]] = PART_TIME_DAYS, full_time: int = 5,
                   versioned: bool = True) -> DataFrame:
    """Per working week and login: own activities, records entered for others, and daily rates.

    A week runs from Monday to Friday 00:00, both included. A record of any type is entered for
    others if its employee list doesn't name the author. The rates are over the days that the
    person works: those of the first ``part_time`` entry found in the login, else ``full_time``.
    """
    week = week_start("event_date")
    friday = F.timestamp_add("DAY", F.lit(4), week.cast("timestamp_ntz"))
    ev = with_known_client(_current_where(
        events, versioned, F.col("event_type_id").isNotNull() & (F.col("event_date") <= friday)),
        clients)
    author, nobody = F.lower(F.trim("added_by_employee_id")), F.array().cast("array<string>")
    listed = F.coalesce(split_logins(), nobody)
    for_others = (F.col("employees_collection").isNotNull() & (author != "")
                  & ~F.array_contains(listed, author))
    own = F.when(equals_any_ci("event_type_id", ACTIVITY_TYPES), listed).otherwise(nobody)
    parts = F.concat(F.transform(own, lambda p: F.struct(p.alias("login"), F.lit(True).alias("own"))),
                     F.transform(F.when(for_others, F.array(author)).otherwise(nobody),
                                 lambda p: F.struct(p.alias("login"), F.lit(False).alias("own"))))
    counts = ev.select(week.alias("week_start"), F.inline(parts)).groupBy("week_start", "login").agg(
        F.count_if("own").alias("own"), F.count_if(~F.col("own")).alias("for_others"))
    days = F.coalesce(*[F.when(F.col("login").contains(name), n) for name, n in part_time],
                      F.lit(full_time))
    return counts.withColumn("work_days", days).select(
        "*", ratio_half_up("own", F.col("work_days"), 1).alias("own_daily"),
        ratio_half_up("for_others", F.col("work_days"), 1).alias("for_others_daily"))


def offer_followup(clients: DataFrame, events: DataFrame, versioned: bool = True) -> DataFrame:
    """For each offer, the client's last contact until then, earlier offers and next contact.

    Contacts are visits and contacts by anybody. Only calendar days count, since many events have
    no time: a contact on the offer's day is one before it. A client's events are first reduced to
    one row a day, so a busy client is no longer than the log has days.
    """
    kinds = equals_any_ci("event_type_id", ("offer", "visit", "contact"))
    is_offer = equals_any_ci("event_type_id", ("offer",))
    ev = materialize(with_known_client(_current_where(events, versioned, kinds), clients).select(
        "event_id", "client_id", F.col("event_date").cast("date").alias("day"),
        is_offer.alias("is_offer")), "offers-and-contacts")
    contact = F.when(~F.col("is_offer"), F.col("event_id"))
    days = ev.groupBy("client_id", "day").agg(F.max(contact).alias("contact_id"),
                                              F.count_if("is_offer").alias("offers"))
    by_day = Window.partitionBy("client_id").orderBy("day")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    after = by_day.rowsBetween(1, Window.unboundedFollowing)
    met = F.when(F.col("contact_id").isNotNull(), F.struct("contact_id", "day"))
    state = days.select(
        "client_id", F.col("day").alias("offer_day"),
        F.last(met, ignorenulls=True).over(by_day).alias("last"),
        F.coalesce(F.sum("offers").over(before), F.lit(0)).alias("earlier_offers"),
        F.min(met["day"]).over(after).alias("next_contact_day"))
    offers = ev.where("is_offer").select("event_id", "client_id", F.col("day").alias("offer_day"))
    return offers.join(state, ["client_id", "offer_day"]).select(
        "event_id", "client_id", "offer_day", F.col("last.contact_id").alias("last_contact_id"),
        F.col("last.day").alias("last_contact_day"), "earlier_offers", "next_contact_day")


# ---------------------------------------------------------------- client reach

def summarize_reach(events: DataFrame, table_path: str) -> None:
    """Write, per day and login, a mergeable sketch of the clients reached; NULL is the whole team.

    Every version of an activity counts; repeated rows change nothing. A sketch has at most 16 KB,
    with a standard error below 1 %.
    """
    logins = F.concat(F.array(F.lit(None).cast("string")),
                      F.coalesce(split_logins(), F.array().cast("array<string>")))
    (events.where(equals_any_ci("event_type_id", ACTIVITY_TYPES))
     .select(F.col("event_date").cast("date").alias("day"), F.explode(logins).alias("login"), "client_id")
     .groupBy("day", "login").agg(F.hll_sketch_agg("client_id", 14).alias("clients"))
     .write.parquet(table_path))


def clients_reached(summaries: DataFrame, start: date, end: date) -> DataFrame:
    """About how many clients each login and the team reached from ``start`` to ``end``."""
    return (summaries.where(F.col("day").between(start, end)).groupBy("login")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("clients")))


def rolling_reach(summaries: DataFrame, months: int = 12) -> DataFrame:
    """The same for the ``months`` up to each month of the log, given by its first day."""
    last = month_start(summaries.agg(F.max("day")).scalar())
    by_month = summaries.groupBy(month_start("day").alias("first"), "login").agg(
        F.hll_union_agg("clients").alias("clients"))
    until = F.least(F.add_months("first", months - 1), last)
    return (by_month.withColumn("_last", until)
            .select("login", "clients", F.explode(F.sequence("first", "_last", F.expr("INTERVAL 1 MONTH")))
                    .alias("month"))
            .groupBy("month", "login")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("clients")))


# ---------------------------------------------------------------- jobs over a folder

def _clients(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crm_clients")


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crm_events")


def client_directory_job(spark: SparkSession, folder: str, area_id: str = "bor") -> DataFrame:
    return client_directory(_clients(spark, folder), area_id)


def clients_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the valid clients and the quarantine, and return the client table."""
    path = job_dir(spark, "crm-clients")
    return load_clients(_clients(spark, folder), f"{path}/clients", f"{path}/quarantine")


def event_counts_job(spark: SparkSession, folder: str,
                     staff: Sequence[str] = ("borlak", "ziwent"),
                     start: datetime = datetime(2024, 5, 1),
                     end: datetime = datetime(2024, 5, 31)) -> DataFrame:
    return event_counts(_clients(spark, folder), _events(spark, folder), staff, start, end)


def employee_events_job(spark: SparkSession, folder: str, employee: str = "mekora",
                        start: datetime = datetime(2024, 4, 1),
                        end: datetime = datetime(2024, 4, 30)) -> DataFrame:
    return employee_events(_clients(spark, folder), _events(spark, folder), employee, start, end)


def event_search_job(spark: SparkSession, folder: str,
                     terms: Sequence[str] = ("używan", "kruszar")) -> DataFrame:
    return event_search(_clients(spark, folder), _events(spark, folder), terms)


def client_offers_job(spark: SparkSession, folder: str, client_id: int = 10017) -> DataFrame:
    return client_offers(_clients(spark, folder), _events(spark, folder), client_id)


SUPPORT_STAFF = ("borlak", "ziwent", "mekora")


def support_kpis_job(spark: SparkSession, folder: str, staff: Sequence[str] = SUPPORT_STAFF,
                     start: datetime = datetime(2025, 1, 13),
                     end: datetime = datetime(2025, 1, 17), days: int = 5) -> DataFrame:
    return support_kpis(_clients(spark, folder), _events(spark, folder), staff, start, end, days)


def on_behalf_kpis_job(spark: SparkSession, folder: str, staff: Sequence[str] = SUPPORT_STAFF,
                       start: datetime = datetime(2025, 1, 13),
                       end: datetime = datetime(2025, 1, 17), days: int = 5) -> DataFrame:
    return on_behalf_kpis(_clients(spark, folder), _events(spark, folder), staff, start, end,
                          days)


def weekly_kpis_job(spark: SparkSession, folder: str,
                    staff: Sequence[str] = SUPPORT_STAFF) -> DataFrame:
    return weekly_kpis(_clients(spark, folder), _events(spark, folder), staff)


def orphan_events_job(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_events(_clients(spark, folder), _events(spark, folder))


def monthly_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_activity(_clients(spark, folder), _events(spark, folder))


def distinct_clients_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_clients_approx(_events(spark, folder))


def rep_leaderboard_job(spark: SparkSession, folder: str,
                        start: datetime = datetime(2025, 1, 1),
                        end: datetime = datetime(2025, 3, 31)) -> DataFrame:
    return rep_leaderboard(_clients(spark, folder), _events(spark, folder), start, end)


def staff_daily_activity_job(spark: SparkSession, folder: str,
                             start: datetime = datetime(2025, 1, 1),
                             end: datetime = datetime(2025, 3, 31)) -> DataFrame:
    return staff_daily_activity(_clients(spark, folder), _events(spark, folder), start, end)


def client_last_contact_job(spark: SparkSession, folder: str) -> DataFrame:
    return client_last_contact(_clients(spark, folder), _events(spark, folder))


def events_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the activity extract to a current-state table, and return the table."""
    path = job_dir(spark, "crm-events")
    upsert_current_events(path, _events(spark, folder))
    return read_current_state(spark, path)


def event_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all versions of the activity extract to a history table, and return the history."""
    path = job_dir(spark, "crm-event-history")
    append_event_versions(path, _events(spark, folder), "extract")
    return read_event_history(spark, path)


def staff_idle_days_job(spark: SparkSession, folder: str) -> DataFrame:
    return staff_idle_days(_clients(spark, folder), _events(spark, folder), date(2025, 1, 1),
                           date(2025, 6, 30), HOLIDAYS_2025)


def support_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return support_report(_clients(spark, folder), _events(spark, folder))


def offer_followup_job(spark: SparkSession, folder: str) -> DataFrame:
    return offer_followup(_clients(spark, folder), _events(spark, folder))


def client_reach_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily summaries and return the reach of the twelve months up to each month."""
    path = job_dir(spark, "crm-client-reach")
    summarize_reach(_events(spark, folder), path)
    return rolling_reach(spark.read.parquet(path))


def staff_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    return staff_scorecard(_clients(spark, folder), _events(spark, folder))


# ---------------------------------------------------------------- the same reports in SQL
# The same reports written in plain SQL over the input tables (DuckDB dialect), used by
# the tests as an independent statement of what each report returns.

CURRENT_EVENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY modified_at DESC) AS rn
  FROM crm_events) WHERE rn = 1
"""

CLIENT_DIRECTORY_SQL = """
SELECT client_id, full_name, city FROM crm_clients
WHERE lower(area_id) = 'bor'
ORDER BY full_name NULLS FIRST, city NULLS FIRST
"""

CLIENTS_LOAD_SQL = """
SELECT * FROM crm_clients
WHERE client_id IN (SELECT client_id FROM crm_clients WHERE client_id IS NOT NULL
                    GROUP BY client_id HAVING count(*) = 1)
"""

EVENT_COUNTS_SQL = f"""
WITH cur AS ({CURRENT_EVENTS_SQL})
SELECT lower(employees_collection) AS employees_collection, lower(event_type_id) AS event_type_id,
       count(*) AS event_count
FROM cur WHERE client_id IN (SELECT client_id FROM crm_clients)
  AND event_type_id IS NOT NULL
  AND (lower(employees_collection) LIKE '%borlak%' OR lower(employees_collection) LIKE '%ziwent%')
  AND event_date BETWEEN TIMESTAMP '2024-05-01 00:00:00' AND TIMESTAMP '2024-05-31 00:00:00'
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

EMPLOYEE_EVENTS_SQL = f"""
WITH cur AS ({CURRENT_EVENTS_SQL})
SELECT e.event_id, e.client_id, c.short_name, e.employees_collection, e.event_type_id,
       c.full_name, e.description, c.city, e.event_date, c.rank
FROM cur e JOIN crm_clients c ON e.client_id = c.client_id
WHERE lower(e.event_type_id) IN ('offer', 'visit', 'contact', 'note')
  AND contains(lower(e.employees_collection), 'mekora')
  AND e.event_date BETWEEN TIMESTAMP '2024-04-01 00:00:00' AND TIMESTAMP '2024-04-30 00:00:00'
ORDER BY e.employees_collection NULLS FIRST, e.event_type_id NULLS FIRST
"""

EVENT_SEARCH_SQL = f"""
WITH cur AS ({CURRENT_EVENTS_SQL})
SELECT e.event_id, e.client_id, c.short_name, e.employees_collection, e.event_type_id,
       c.full_name, e.description, c.city, c.area_name, e.event_date
FROM cur e JOIN crm_clients c ON e.client_id = c.client_id
WHERE lower(e.event_type_id) IN ('offer', 'visit', 'contact', 'note')
  AND contains(lower(e.description), 'używan') AND contains(lower(e.description), 'kruszar')
ORDER BY e.employees_collection NULLS FIRST, e.event_type_id NULLS FIRST
"""

CLIENT_OFFERS_SQL = f"""
WITH cur AS ({CURRENT_EVENTS_SQL})
SELECT e.event_id, e.client_id, c.short_name, e.employees_collection, e.event_type_id,
       e.description, CAST(e.event_date AS DATE) AS event_day
FROM cur e JOIN crm_clients c ON e.client_id = c.client_id
WHERE e.client_id = 10017 AND lower(e.event_type_id) = 'offer'
ORDER BY e.event_date NULLS FIRST, e.employees_collection NULLS FIRST
"""

SUPPORT_KPIS_SQL = f"""
WITH cur AS ({CURRENT_EVENTS_SQL})
SELECT lower(employees_collection) AS employees_collection, lower(event_type_id) AS event_type_id,
       count(*) AS event_count,
       CAST(round(CAST(count(*) AS DECIMAL(20, 0)) / 5, 1) AS DOUBLE) AS daily
FROM cur WHERE client_id IN (SELECT client_id FROM crm_clients)
  AND lower(event_type_id) IN ('offer', 'visit', 'contact', 'note')
  AND (contains(lower(employees_collection), 'borlak') OR contains(lower(employees_collection), 'ziwent')
       OR contains(lower(employees_collection), 'mekora'))
  AND event_date BETWEEN TIMESTAMP '2025-01-13 00:00:00' AND TIMESTAMP '2025-01-17 00:00:00'
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

ON_BEHALF_KPIS_SQL = f"""
WITH cur AS ({CURRENT_EVENTS_SQL})
SELECT lower(added_by_employee_id) AS added_by_employee_id, count(*) AS event_count,
       CAST(round(CAST(count(*) AS DECIMAL(20, 0)) / 5, 1) AS DOUBLE) AS daily
FROM cur WHERE client_id IN (SELECT client_id FROM crm_clients)
  AND event_type_id IS NOT NULL
  AND added_by_employee_id IS NOT NULL AND employees_collection IS NOT NULL
  AND ((contains(lower(added_by_employee_id), 'borlak') AND NOT contains(lower(employees_collection), 'borlak'))
    OR (contains(lower(added_by_employee_id), 'ziwent') AND NOT contains(lower(employees_collection), 'ziwent'))
    OR (contains(lower(added_by_employee_id), 'mekora') AND NOT contains(lower(employees_collection), 'mekora')))
  AND event_date BETWEEN TIMESTAMP '2025-01-13 00:00:00' AND TIMESTAMP '2025-01-17 00:00:00'
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

WEEKLY_KPIS_SQL = f"""
WITH cur AS ({CURRENT_EVENTS_SQL}),
wk AS (SELECT *, CAST(date_trunc('week', event_date) AS DATE) AS week_start FROM cur)
SELECT week_start, lower(employees_collection) AS employees_collection,
       lower(event_type_id) AS event_type_id, count(*) AS event_count,
       CAST(round(CAST(count(*) AS DECIMAL(20, 0)) / 5, 1) AS DOUBLE) AS daily
FROM wk WHERE client_id IN (SELECT client_id FROM crm_clients)
  AND lower(event_type_id) IN ('offer', 'visit', 'contact', 'note')
  AND (contains(lower(employees_collection), 'borlak') OR contains(lower(employees_collection), 'ziwent')
       OR contains(lower(employees_collection), 'mekora'))
  AND event_date <= CAST(week_start AS TIMESTAMP) + INTERVAL 4 DAY
GROUP BY 1, 2, 3
"""

ORPHAN_EVENTS_SQL = f"""
WITH cur AS ({CURRENT_EVENTS_SQL})
SELECT event_id, client_id, event_type_id, event_date FROM cur
WHERE client_id NOT IN (SELECT client_id FROM crm_clients WHERE client_id IS NOT NULL)
"""

MONTHLY_ACTIVITY_SQL = f"""
WITH cur AS ({CURRENT_EVENTS_SQL})
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, lower(trim(event_type_id)) AS event_type_id,
       count(*) AS event_count, count(DISTINCT client_id) AS distinct_clients
FROM cur WHERE client_id IN (SELECT client_id FROM crm_clients)
GROUP BY 1, 2
"""

REP_LEADERBOARD_SQL = f"""
WITH cur AS ({CURRENT_EVENTS_SQL}),
ev AS (SELECT * FROM cur WHERE client_id IN (SELECT client_id FROM crm_clients)
       AND lower(event_type_id) IN ('offer', 'visit', 'contact', 'note')
       AND event_date BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-03-31 00:00:00'),
logins AS (SELECT DISTINCT event_id, lower(trim(unnest(string_split(employees_collection, ',')))) AS login
           FROM ev WHERE employees_collection IS NOT NULL),
counts AS (SELECT login, count(*) AS event_count FROM logins WHERE login <> '' GROUP BY login)
SELECT login, event_count, CAST(rank() OVER (ORDER BY event_count DESC) AS INTEGER) AS rank
FROM counts ORDER BY rank, login
"""

EVENTS_MERGE_SQL = CURRENT_EVENTS_SQL

EVENT_COUNTS_ALL_DATES_SQL = f"""
WITH cur AS ({CURRENT_EVENTS_SQL})
SELECT lower(employees_collection) AS employees_collection, lower(event_type_id) AS event_type_id,
       count(*) AS event_count
FROM cur WHERE client_id IN (SELECT client_id FROM crm_clients) AND event_type_id IS NOT NULL
GROUP BY 1, 2
"""

CLIENT_LAST_CONTACT_SQL = f"""
WITH cur AS ({CURRENT_EVENTS_SQL}),
endd AS (SELECT max(event_date) AS log_end FROM cur),
last AS (SELECT client_id, max(event_date) AS last_activity, count(*) AS activities FROM cur
         WHERE lower(event_type_id) IN ('offer', 'visit', 'contact', 'note') GROUP BY 1)
SELECT c.client_id, c.short_name, c.city, l.last_activity, CAST(coalesce(l.activities, 0) AS BIGINT) AS activities,
       CAST(date_diff('day', CAST(l.last_activity AS DATE), CAST((SELECT log_end FROM endd) AS DATE)) AS INTEGER)
         AS days_since
FROM crm_clients c LEFT JOIN last l ON l.client_id = c.client_id
"""

STAFF_DAILY_ACTIVITY_SQL = f"""
WITH cur AS ({CURRENT_EVENTS_SQL}),
ev AS (SELECT * FROM cur WHERE client_id IN (SELECT client_id FROM crm_clients)
       AND lower(event_type_id) IN ('offer', 'visit', 'contact', 'note')
       AND event_date BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-03-31 00:00:00'
       AND employees_collection IS NOT NULL),
l AS (SELECT DISTINCT event_id, client_id, CAST(event_date AS DATE) AS day,
             lower(trim(unnest(string_split(employees_collection, ',')))) AS login FROM ev)
SELECT login, day, count(*) AS activities, count(DISTINCT client_id) AS clients
FROM l WHERE login <> '' GROUP BY 1, 2
"""

EVENT_HISTORY_SQL = """
WITH v AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id, modified_at) AS rn FROM crm_events) WHERE rn = 1)
SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, lead(modified_at) OVER w AS valid_to,
       lead(modified_at) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY event_id ORDER BY modified_at)
"""

_STAFF_ACTIVITY_SQL = f"""
a AS (SELECT *, CAST(date_trunc('month', event_date) AS DATE) AS month, CAST(event_date AS DATE) AS day
      FROM ({CURRENT_EVENTS_SQL}) WHERE client_id IN (SELECT client_id FROM crm_clients)
        AND lower(event_type_id) IN ('offer', 'visit', 'contact', 'note')),
l AS (SELECT DISTINCT * FROM (
        SELECT event_id, client_id, month, day, lower(event_type_id) AS kind,
               lower(trim(unnest(string_split(employees_collection, ',')))) AS login FROM a)
      WHERE login <> '')
"""

STAFF_IDLE_DAYS_SQL = f"""
WITH {_STAFF_ACTIVITY_SQL},
d AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2025-07-01', INTERVAL 1 DAY) t(d)
      WHERE isodow(d) <= 5 AND d NOT IN ({', '.join(f"DATE '{d}'" for d in HOLIDAYS_2025)}))
SELECT s.login, d.day FROM (SELECT DISTINCT login FROM l) s CROSS JOIN d
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.login = s.login AND l.day = d.day)
"""

STAFF_SCORECARD_SQL = f"""
WITH {_STAFF_ACTIVITY_SQL}
SELECT month, login, count(*) FILTER (WHERE kind = 'offer') AS offers,
       count(*) FILTER (WHERE kind = 'visit') AS visits, count(*) FILTER (WHERE kind = 'contact') AS contacts,
       count(*) FILTER (WHERE kind = 'note') AS notes, count(DISTINCT client_id) AS clients,
       count(DISTINCT client_id) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM a WHERE a.client_id = l.client_id AND a.month < l.month)) AS new_clients,
       count(DISTINCT day) AS active_days,
       floor(count(*) * 10 / count(DISTINCT day) + 0.5) / 10 AS daily
FROM l GROUP BY month, login
"""

SUPPORT_REPORT_SQL = f"""
WITH cur AS (SELECT *, CAST(date_trunc('week', event_date) AS DATE) AS week_start,
                    lower(trim(added_by_employee_id)) AS author,
                    list_distinct(list_transform(string_split(employees_collection, ','), lambda p: lower(trim(p)))) AS listed
             FROM ({CURRENT_EVENTS_SQL}) WHERE client_id IN (SELECT client_id FROM crm_clients)),
wk AS (SELECT * FROM cur WHERE event_date <= CAST(week_start AS TIMESTAMP) + INTERVAL 4 DAY),
parts AS (SELECT week_start, unnest(listed) AS login, 1 AS own, 0 AS others FROM wk
          WHERE lower(event_type_id) IN ('offer', 'visit', 'contact', 'note')
          UNION ALL SELECT week_start, author, 0, 1 FROM wk
          WHERE event_type_id IS NOT NULL AND employees_collection IS NOT NULL AND NOT list_contains(listed, author)),
n AS (SELECT week_start, login, CAST(sum(own) AS BIGINT) AS own, CAST(sum(others) AS BIGINT) AS for_others,
             CASE WHEN contains(login, 'ziwent') THEN 3 WHEN contains(login, 'borlak') THEN 4 ELSE 5 END AS work_days
      FROM parts WHERE login <> '' GROUP BY 1, 2)
SELECT *, CAST(round(CAST(own AS DECIMAL(20, 0)) / work_days + 1e-9, 1) AS DOUBLE) AS own_daily,
       CAST(round(CAST(for_others AS DECIMAL(20, 0)) / work_days + 1e-9, 1) AS DOUBLE) AS for_others_daily
FROM n
"""

OFFER_FOLLOWUP_SQL = f"""
WITH cur AS (SELECT event_id, client_id, CAST(event_date AS DATE) AS day, lower(event_type_id) AS kind
             FROM ({CURRENT_EVENTS_SQL}) WHERE client_id IN (SELECT client_id FROM crm_clients)),
o AS (SELECT * FROM cur WHERE kind = 'offer'), c AS (SELECT * FROM cur WHERE kind IN ('visit', 'contact')),
past AS (SELECT o.event_id, max(struct_pack(day := c.day, id := c.event_id)) AS last
         FROM o JOIN c ON c.client_id = o.client_id AND c.day <= o.day GROUP BY 1),
future AS (SELECT o.event_id, min(c.day) AS next_contact_day
           FROM o JOIN c ON c.client_id = o.client_id AND c.day > o.day GROUP BY 1),
older AS (SELECT o.event_id, count(*) AS earlier_offers
          FROM o JOIN o p ON p.client_id = o.client_id AND p.day < o.day GROUP BY 1)
SELECT o.event_id, o.client_id, o.day AS offer_day, past.last.id AS last_contact_id,
       past.last.day AS last_contact_day, coalesce(earlier_offers, 0) AS earlier_offers, next_contact_day
FROM o LEFT JOIN past USING (event_id) LEFT JOIN future USING (event_id) LEFT JOIN older USING (event_id)
"""
