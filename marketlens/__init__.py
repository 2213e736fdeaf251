"""Marketplace order analytics on Spark.

Raw order exports (orders, lines, buyers, products, sellers, payments, reviews, zip
geolocation, category names) become a seven-table star schema, quality audits and
reports on delivery, reviews, revenue, sellers and customers; every step is a
DataFrame function planned by Catalyst.

Entry points: `marketlens.plans.reports` (every report over a folder of raw tables),
`marketlens.plans.build.star_schema_build` (stored full refresh),
`marketlens.plans.upsert.upsert_batch` (batch merge), `marketlens.streaming.jobs`
(streaming jobs) and `python -m marketlens` on the command line.
"""
