"""DataFrame operators: landing, staging, contracts, tables, transforms, joins and analyses."""
