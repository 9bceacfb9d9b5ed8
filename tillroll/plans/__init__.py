"""Multi-step jobs: ingest, warehouse load, KPI report, end-to-end day."""
