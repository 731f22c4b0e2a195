"""The shop's data model: DataFrame transformations for staging tables, a star schema and aggregate marts."""
