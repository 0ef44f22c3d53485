"""Reports that set the dealer's own sales activity against the market and its tenders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.functions.text import equals_any_ci
from dealerlake.plans import crm, deliveries, tenders
from dealerlake.sources.tables import read_table


def region_sales_effort(sales: DataFrame, clients: DataFrame, events: DataFrame,
                        first_month: str, last_month: str, versioned: bool = True) -> DataFrame:
    """Machines registered and client activities per month (``YYYY-MM``) and region.

    ``sales`` is the master delivery list. An activity belongs to its client's region. Region names are
    compared trimmed and in upper case; a missing one is a region of its own. Both sides are added
    up before they meet, and a region that only one of them knows has 0 for the other.
    """
    def region(name: str) -> Column:
        return F.upper(F.trim(name)).alias("region")

    none = F.lit(0).cast("long")
    machines = sales.groupBy(F.col("source_month").alias("month"), region("region")).agg(
        F.count(F.lit(1)).alias("machines"), none.alias("activities"), none.alias("clients"))
    kinds = equals_any_ci("event_type_id", crm.ACTIVITY_TYPES)
    visits = crm.with_client((crm.current_events(events) if versioned else events).where(kinds),
                             clients, ["area_name"])
    activities = (visits.groupBy(F.date_format("event_date", "yyyy-MM").alias("month"),
                                 region("area_name"))
                  .agg(none.alias("machines"), F.count(F.lit(1)).alias("activities"),
                       F.count_distinct("client_id").alias("clients")))
    both = machines.unionByName(activities).where(F.col("month").between(first_month, last_month))
    return both.groupBy("month", "region").agg(
        *[F.sum(c).alias(c) for c in ("machines", "activities", "clients")])


def plain_name(text: Column | str) -> Column:
    """A name or town for comparison: single blanks, none around it, lower case."""
    return F.lower(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))


def tender_winner_leads(report: DataFrame, clients: DataFrame, events: DataFrame,
                        versioned: bool = True) -> DataFrame:
    """Winners of high-value tenders with their wins, matching clients and the last contact.

    A winner is a name and town; clients match if both are equal (see :func:`plain_name`), so a
    winner without a town matches nobody. Winners and clients are each brought to one row for a name
    and town before they meet: wins count once, however many clients match. ``last_contact`` is
    the latest activity with one of them, NULL for a winner nobody has ever spoken to.
    """
    town = F.nullif(plain_name("winner_city"), F.lit(""))
    wins = (tenders.high_value_report(report).where(F.col("winner_name").isNotNull())
            .groupBy(plain_name("winner_name").alias("winner_name"), town.alias("winner_city"))
            .agg(F.count(F.lit(1)).alias("wins"), F.sum("high_value").alias("total_value"),
                 F.max("report_date").alias("last_win")))
    kinds = equals_any_ci("event_type_id", crm.ACTIVITY_TYPES)
    contacts = ((crm.current_events(events) if versioned else events).where(kinds)
                .groupBy("client_id").agg(F.max("event_date").alias("last_contact")))
    known = (clients.join(contacts, "client_id", "left")
             .groupBy(plain_name("full_name").alias("winner_name"),
                      plain_name("city").alias("winner_city"))
             .agg(F.count(F.lit(1)).alias("clients"), F.max("last_contact").alias("last_contact")))
    return wins.join(known, ["winner_name", "winner_city"], "left").select(
        "winner_name", "winner_city", "wins", "total_value", "last_win",
        F.coalesce("clients", F.lit(0)).alias("clients"), "last_contact")


# ---------------------------------------------------------------- jobs over a folder

def region_sales_effort_job(spark: SparkSession, folder: str, first_month: str = "2023-01",
                            last_month: str = "2024-12") -> DataFrame:
    sales = deliveries.delivery_master(read_table(spark, folder, "registrations"))
    return region_sales_effort(sales, read_table(spark, folder, "crm_clients"),
                               read_table(spark, folder, "crm_events"), first_month, last_month)


def tender_winner_leads_job(spark: SparkSession, folder: str) -> DataFrame:
    report = tenders.tender_report(read_table(spark, folder, "tender_messages"),
                                   read_table(spark, folder, "tender_rows"))
    return tender_winner_leads(report, read_table(spark, folder, "crm_clients"),
                               read_table(spark, folder, "crm_events"))


# ---------------------------------------------------------------- the same reports in SQL

REGION_SALES_EFFORT_SQL = f"""
WITH m AS (SELECT source_month AS month, upper(trim(region)) AS region, count(*) AS machines
           FROM ({deliveries.DELIVERY_MASTER_SQL}) GROUP BY 1, 2),
a AS (SELECT strftime(event_date, '%Y-%m') AS month, upper(trim(c.area_name)) AS region,
             count(*) AS activities, count(DISTINCT e.client_id) AS clients
      FROM ({crm.CURRENT_EVENTS_SQL}) e JOIN crm_clients c ON e.client_id = c.client_id
      WHERE lower(event_type_id) IN ('offer', 'visit', 'contact', 'note') GROUP BY 1, 2)
SELECT coalesce(m.month, a.month) AS month, coalesce(m.region, a.region) AS region,
       coalesce(machines, 0) AS machines, coalesce(activities, 0) AS activities,
       coalesce(clients, 0) AS clients
FROM m FULL JOIN a ON m.month = a.month AND m.region IS NOT DISTINCT FROM a.region
WHERE coalesce(m.month, a.month) BETWEEN '2023-01' AND '2024-12'
"""


def _plain_sql(column: str) -> str:
    return rf"lower(trim(regexp_replace({column}, '[\s\x0B\x{{85}}\p{{Z}}]+', ' ', 'g')))"


TENDER_WINNER_LEADS_SQL = f"""
WITH w AS (SELECT {_plain_sql('winner_name')} AS winner_name,
                  nullif({_plain_sql('winner_city')}, '') AS winner_city, high_value, report_date
           FROM ({tenders.TENDER_REPORT_SQL}) WHERE high_value IS NOT NULL AND winner_name IS NOT NULL),
g AS (SELECT winner_name, winner_city, count(*) AS wins, sum(high_value) AS total_value,
             max(report_date) AS last_win FROM w GROUP BY 1, 2),
e AS (SELECT client_id, event_date FROM ({crm.CURRENT_EVENTS_SQL})
      WHERE lower(event_type_id) IN ('offer', 'visit', 'contact', 'note'))
SELECT g.*, (SELECT count(*) FROM crm_clients c WHERE {_plain_sql('c.full_name')} = g.winner_name
             AND {_plain_sql('c.city')} = g.winner_city) AS clients,
       (SELECT max(event_date) FROM e JOIN crm_clients c ON e.client_id = c.client_id
        WHERE {_plain_sql('c.full_name')} = g.winner_name AND {_plain_sql('c.city')} = g.winner_city)
         AS last_contact
FROM g
"""
