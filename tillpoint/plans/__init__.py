"""Commerce models composed from the generic operators: bronze checks,
silver cleaning, the gold star schema, reports and data tests."""
