"""Multi-step jobs: the nightly ETL, the SQL-form report, extraction and conforming."""
