"""ETL steps that transform raw sheets into a published star schema."""
