"""DataFrame operators: responses, records, request tables, merges and graphs."""
