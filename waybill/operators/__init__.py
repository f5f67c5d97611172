"""Table-level building blocks: changes, integrity rules, referential actions, versioning,
model checks, graph jobs and ranking, each a function of DataFrames."""
