"""DataFrame → DataFrame operators: joins, scores, checks, rates and rankings."""
