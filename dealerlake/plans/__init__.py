"""Reports of each workload: CRM, deliveries, tenders, time tracking, market history, forecast."""
