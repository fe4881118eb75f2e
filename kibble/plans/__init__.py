"""Plans: the warehouse load, incremental merges, reports and audits,
each a composition of operators over DataFrames."""
