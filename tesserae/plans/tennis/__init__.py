"""Tennis results: the match star schema, quality checks, records, ratings and prediction."""
