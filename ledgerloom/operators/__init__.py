"""DataFrame -> DataFrame operators: cleaning, validation, joins, upsert, history, spend."""
